"""Mix sources according to target weights, with a cap on the epochs per source.

The word budget is allocated in proportion to the source weights. Sources that would exceed the
epoch cap are clamped, and the excess is redistributed until no source is over the cap.
Each document is then repeated once per whole epoch of its source. For the fractional epoch,
documents are sampled in seeded hash order for as long as they fit, and the remaining document that
best closes the gap is added. Each source ends up within half a document of its target.

The sampling plan has one row per source and is never collected to the driver. Running totals for
large sources are computed in slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from stockflow.llm.tables import broadcast_or_salted_join
from stockflow.llm.words import words
from stockflow.operators.joins import join_null_safe
from stockflow.operators.ordering import (
    number_rows,
    running_count,
    running_sum,
    with_running_totals,
)
from stockflow.storage import stored

# Adds a `weight` column to a DataFrame with one row per `source`.
SourceWeightFn = Callable[[DataFrame], DataFrame]


def cyclic_weights(weights: Sequence[float]) -> SourceWeightFn:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = number_rows(
            sources.withColumn("last", isnull("source")), ["last", "source"], "rank", 0
        )
        weight = lit([float(value) for value in weights])[
            (col("rank") % len(weights)).cast("int")
        ]
        return ranked.withColumn("weight", weight).drop("last", "rank")

    return add_weights


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> SourceWeightFn:
    """Assign weights by source name. Use the key None for the null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        return join_null_safe(sources, weights_df, ["source"], "left").fillna(
            {"weight": default_weight}
        )

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. The word budget is ``share`` times the corpus word count, subject to ``max_epochs``.

    Sources without a positive weight are excluded.
    """

    weights: SourceWeightFn
    share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self):
        if self.share < 0 or self.max_epochs <= 0:
            raise ValueError(
                "share must not be negative, and max_epochs must be positive"
            )


def compute_copy_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's word count (``size``), its source's ``source_size`` and ``target``, and its ``copies``.

    Null text has size 0, and a source with no words gets no copies. Documents are never split,
    however long they are. A null source is treated as a regular source. Duplicate rows (same id and
    text) are all counted, and only as many as fit are sampled. The result is deterministic for a
    given seed, regardless of partitioning.
    """
    sizes = _sizes(docs, config)
    with_copies = _with_copies(sizes, _build_sampling_plan(sizes, config))
    return with_copies.select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus, with each row unchanged and repeated according to :func:`compute_copy_counts`."""
    keyed = docs.select("source", _sampling_hash(config), struct("*").alias("document"))
    with_copies = _with_copies(
        keyed, _build_sampling_plan(_sizes(docs, config), config)
    )
    return with_copies.selectExpr(
        "document", "explode(array_repeat(0, int(copies)))"
    ).select("document.*")


def _sampling_hash(config: MixConfig) -> Column:
    return xxhash64(lit(config.seed), "doc_id", "text").alias("draw")


def _with_copies(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Join the sampling plan and add ``copies``. Rows in partially sampled duplicate groups are numbered first."""
    joined = broadcast_or_salted_join(df, plan, ["source"], "draw")
    partially_sampled = "closing.taken < closing.repeats"
    numbered = joined.withColumn("repeat", lit(1))
    if not plan.filter(partially_sampled).isEmpty():
        in_partial_group = expr(
            f"(draw = closing.draw AND {partially_sampled}) IS TRUE"
        )
        sort_keys = {
            "content": xxhash64(to_json(struct(*df.columns))),
            "row_no": monotonically_increasing_id(),
        }
        duplicates = stored(
            joined.filter(in_partial_group).withColumns(sort_keys), "repeats"
        )
        duplicates = with_running_totals(
            duplicates, ["source"], list(sort_keys), repeat=running_count()
        )
        numbered = numbered.filter(~in_partial_group).unionByName(
            duplicates.drop(*sort_keys)
        )
    in_fractional_epoch = (
        "draw <= last_draw OR (draw = closing.draw AND repeat <= closing.taken)"
    )
    return numbered.withColumn(
        "copies", expr(f"whole_epochs + if({in_fractional_epoch}, 1, 0)")
    )


def _sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    word_count = size(words("text")).cast("long")
    return stored(
        docs.select(
            "doc_id", "source", word_count.alias("size"), _sampling_hash(config)
        ),
        "sizes",
    )


def _build_sampling_plan(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target word count, whole epochs, and the hashes sampled for its fractional epoch."""
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("members")
    )
    sources = stored(config.weights(totals), "sources")
    max_words = col("source_size") * float(config.max_epochs)
    words_per_weight = _solve_words_per_weight(sources, max_words, config.share)
    targets = sources.withColumn(
        "target",
        when(
            col("weight") > 0, least(max_words, words_per_weight * col("weight"))
        ).otherwise(0.0),
    ).withColumn("whole_epochs", expr("nvl(floor(try_divide(target, source_size)), 0)"))
    targets = targets.withColumn("wanted", expr("target - whole_epochs * source_size"))

    hash_groups = stored(
        sizes.groupBy("source", "draw", "size").agg(count("*").alias("repeats")),
        "draws",
    )
    cumulative = with_running_totals(
        hash_groups, ["source"], ["draw"], so_far=running_sum(expr("size * repeats"))
    )
    cutoffs = (
        broadcast_or_salted_join(cumulative, targets, ["source"], "draw")
        .filter("so_far <= wanted AND wanted > 0")
        .groupBy("source")
        .agg(F.max("draw").alias("last_draw"), F.max("so_far").alias("fitted"))
    )
    plan = stored(join_null_safe(targets, cutoffs, ["source"], "left"), "mix-plan")
    gap_fillers = (
        broadcast_or_salted_join(hash_groups, plan, ["source"], "draw")
        .withColumn("gap", expr("wanted - nvl(fitted, 0)"))
        .filter("(draw <= last_draw) IS NOT TRUE AND size < 2 * gap")
        .withColumn(
            "taken", expr("least(bigint(round(try_divide(gap, size))), repeats)")
        )
        .groupBy("source")
        .agg(
            expr(
                "min_by((draw, taken, repeats), (abs(taken * size - gap), draw)) AS closing"
            )
        )
    )
    return stored(join_null_safe(plan, gap_fillers, ["source"], "left"), "mix-plan")


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, share: float
) -> float:
    """Solve for the words per unit of weight given to unclamped sources. Each iteration clamps more sources."""
    weight = col("weight")
    words_per_weight, prev_clamped_count = 0.0, None
    while True:
        is_clamped = (weight > 0) & (max_words <= words_per_weight * weight)
        clamped_count, remaining_words, unclamped_weight = sources.agg(
            count_if(is_clamped),
            F.sum("source_size") * share
            - F.sum(when(is_clamped, max_words).otherwise(0.0)),
            F.sum(when((weight > 0) & ~is_clamped, weight)),
        ).first()
        if clamped_count == prev_clamped_count or not unclamped_weight:
            return words_per_weight
        words_per_weight = max(words_per_weight, remaining_words / unclamped_weight)
        prev_clamped_count = clamped_count
