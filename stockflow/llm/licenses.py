"""Detect license notices with a trained paragraph classifier, confirmed by template matching.

Every paragraph is scored by logistic regression over its unigrams and bigrams. A paragraph classified
as a notice is assigned its most likely license family if the calibrated probability meets the threshold
and it contains most of the bigrams in one of that family's templates. Otherwise it is ``unknown``.

Scanning uses only Spark SQL functions. The model's size is bounded by the built-in training data, so
it is broadcast, and only n-grams in its vocabulary are shuffled.
"""

import json
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    exp,
    explode,
    explode_outer,
    flatten,
    from_json,
    greatest,
    inline,
    length,
    lit,
    posexplode,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stockflow.llm.license_model import (
    CLASSES,
    FAMILIES,
    MIN_OVERLAP,
    TEMPLATES,
    LicenseModel,
    fit_model,
    vocabulary,
)
from stockflow.llm.license_notices import NO_LICENSE, UNKNOWN
from stockflow.llm.tables import hash_sample_filter
from stockflow.llm.words import hash_elements, once, tokenize
from stockflow.operators.joins import join_null_safe
from stockflow.storage import stored

# Split only at blank lines and lines that end a sentence, so line-wrapped notices stay in one paragraph.
_PARAGRAPH_END = r"\n(?:(?<=[.!?]\n|[.!?]\r\n)\s*+|[ \t\r]*+\n\s*+)"

_PARAGRAPH_KEYS = ("doc_id", "text_hash", "paragraph")


def fit_license_model(docs_df: DataFrame, max_paragraphs: int = 20_000) -> LicenseModel:
    """Fit the classifier, sampling up to ``max_paragraphs`` from ``docs_df`` as candidate negative examples."""
    ngrams = vocabulary()
    vocab_df = _build_ngram_lookup(
        docs_df.sparkSession,
        "number int",
        [{"words": ngram, "number": i} for i, ngram in enumerate(ngrams)],
    )
    sample_df = _split_paragraphs(
        docs_df.filter(
            hash_sample_filter(col("doc_id"), max_paragraphs / 10, docs_df.count())
        )
    )
    sample_df = sample_df.orderBy(xxhash64(*_PARAGRAPH_KEYS)).limit(max_paragraphs)
    features_df = (
        sample_df.select(
            *_PARAGRAPH_KEYS, explode_outer(_ngram_hashes(col("text"))).alias("code")
        )
        .join(vocab_df, "code", "left")
        .groupBy(*_PARAGRAPH_KEYS)
        .agg(collect_set("number").alias("numbers"))
    )
    rows = features_df.select("numbers").collect()
    return fit_model(Counter(frozenset(ngrams[i] for i in row.numbers) for row in rows))


def find_notices(
    docs_df: DataFrame, model: LicenseModel, min_overlap: float = MIN_OVERLAP
) -> DataFrame:
    """Return one row per paragraph classified as a license notice.

    Columns: ``doc_id``, ``paragraph`` (zero-based), ``family``, and the supporting evidence: the
    ``predicted`` family, its ``probability``, its best-matching ``template`` and the ``overlap``, which
    is the fraction of that template's bigrams found in the paragraph. Null and empty texts produce no
    rows, and long texts are not truncated. Ties go to the alphabetically last family and to the
    longest template. Null IDs are preserved, and rows with the same ID and text are
    deduplicated.
    """
    template_bigrams = [template.pairs for template in TEMPLATES]
    weights_df = _build_ngram_lookup(
        docs_df.sparkSession,
        "weights array<double>, templates array<int>",
        [
            {
                "words": ngram,
                "weights": weights,
                "templates": [
                    i for i, bigrams in enumerate(template_bigrams) if ngram in bigrams
                ],
            }
            for ngram, weights in model.weights.items()
        ],
    )
    logits = array(
        *(F.sum(col("weights")[i]) + bias for i, bias in enumerate(model.intercepts))
    )
    scored_df = (
        _split_paragraphs(docs_df)
        .select(*_PARAGRAPH_KEYS, explode(_ngram_hashes(col("text"))).alias("code"))
        .join(weights_df, "code", "left_semi")
        .groupBy(*_PARAGRAPH_KEYS)
        .agg(collect_set("code").alias("codes"))
        .select(*_PARAGRAPH_KEYS, explode("codes").alias("code"))
        .join(weights_df, "code")
        .groupBy(*_PARAGRAPH_KEYS)
        .agg(logits.alias("odds"), flatten(collect_list("templates")).alias("matched"))
        .withColumn("chances", _softmax(col("odds")))
        .filter(col("chances")[CLASSES.index(NO_LICENSE)] < 0.5)
    )
    family_scores = (
        struct(col("chances")[i].alias("probability"), lit(family).alias("predicted"))
        for i, family in enumerate(FAMILIES)
    )
    predictions_df = scored_df.withColumn("best", greatest(*family_scores)).select(
        *_PARAGRAPH_KEYS, "matched", "best.*"
    )
    matches_df = predictions_df.withColumn(
        "closest",
        _best_matching_template([len(bigrams) for bigrams in template_bigrams]),
    )
    is_confirmed = (col("probability") >= model.threshold) & (
        col("closest.overlap") >= min_overlap
    )
    family = when(is_confirmed, col("predicted")).otherwise(UNKNOWN).alias("family")
    evidence_cols = ["predicted", "probability", "closest.template", "closest.overlap"]
    return matches_df.select("doc_id", "paragraph", family, *evidence_cols)


def scan_licenses(docs_df: DataFrame, model: LicenseModel) -> DataFrame:
    """Return ``doc_id``, ``license``, ``probability``, ``families`` and ``n_notices`` for each input row.

    ``license`` is the most likely confirmed family, falling back to ``unknown`` if there is a notice and
    ``none`` otherwise. ``probability`` is null unless a family is confirmed. Notices are aggregated by ID.
    """
    confirmed_family = when(col("family") != UNKNOWN, struct("probability", "family"))
    summary_df = (
        find_notices(docs_df, model)
        .groupBy("doc_id")
        .agg(
            F.max(confirmed_family).alias("best"),
            collect_set("family").alias("families"),
            count("*").alias("n_notices"),
        )
    )
    return join_null_safe(
        docs_df.select("doc_id"), summary_df, ["doc_id"], "left"
    ).select(
        "doc_id",
        coalesce(
            "best.family", when(col("n_notices") > 0, UNKNOWN), lit(NO_LICENSE)
        ).alias("license"),
        "best.probability",
        concat_ws(",", sort_array("families")).alias("families"),
        coalesce("n_notices", lit(0)).alias("n_notices"),
    )


def _split_paragraphs(docs_df: DataFrame) -> DataFrame:
    keyed_df = docs_df.select("doc_id", xxhash64("text").alias("text_hash"), "text")
    paragraphs = posexplode(split("text", _PARAGRAPH_END)).alias("paragraph", "text")
    return keyed_df.select("doc_id", "text_hash", paragraphs)


def _ngram_hashes(text: Column) -> Column:
    def hash_ngrams(tokens: Column) -> Column:
        next_tokens = F.slice(tokens, 2, size(tokens))
        return concat(
            hash_elements(tokens),
            zip_with(tokens, next_tokens, lambda a, b: xxhash64(a, b)),
        )

    return once(tokenize(replace(text, lit("icence"), lit("icense"))), hash_ngrams)


def _build_ngram_lookup(
    spark: SparkSession, value_schema: str, entries: list[dict]
) -> DataFrame:
    """Build a broadcast lookup table of n-gram attributes, keyed by ``code``, the hash of each entry's ``words``."""
    parsed = from_json(
        lit(json.dumps(entries)), f"array<struct<words array<string>, {value_schema}>>"
    )
    lookup_df = spark.range(1, numPartitions=1).select(inline(parsed))
    return broadcast(
        stored(
            lookup_df.withColumn("code", xxhash64("words")).drop("words"),
            "license-grams",
        )
    )


def _softmax(logits: Column) -> Column:
    def normalise(exp_logits: Column) -> Column:
        total = aggregate(exp_logits, lit(0.0), lambda acc, x: acc + x)
        return once(
            total, lambda denominator: transform(exp_logits, lambda x: x / denominator)
        )

    return once(transform(logits, lambda x: exp(x - array_max(logits))), normalise)


def _best_matching_template(bigram_counts: list[int]) -> Column:
    """Return the predicted family's template with the highest fraction of matched bigrams."""

    def score_template(family: Column, idx: Column) -> Column:
        n_matched = size(F.filter("matched", lambda template_idx: template_idx == idx))
        overlap = (n_matched / lit(bigram_counts)[idx]).alias("overlap")
        text = lit([template.text for template in TEMPLATES])[idx].alias("template")
        return when(family == col("predicted"), struct(overlap, length(text), text))

    return array_max(
        transform(lit([template.family for template in TEMPLATES]), score_template)
    )
