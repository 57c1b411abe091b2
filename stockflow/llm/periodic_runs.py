"""Detect and collapse consecutive repetitions of a word or passage in a text.

A *run* is a maximal periodic span of words. The lexicographically smallest rotation of its period is
a Lyndon word, called the run's root. Under either the ascending or the descending symbol order, the
root is the longest Lyndon word starting at its position (Bannai et al., 2017). Each position
therefore yields two candidates, which are extended forwards using the text's suffix tree and
backwards using that of the reversed text. This finds all runs without iterating over periods.

Each text is processed once and in full, and memory use depends only on its length. No shuffle is needed.
"""

import re
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrow_udf, coalesce, col, get, struct, when

from stockflow.llm.suffix_tree import SuffixTree
from stockflow.llm.tables import map_partition_rows

Run = tuple[int, int, int]

_SPACED_WORD = re.compile(rb"\s*\S+")


@dataclass(frozen=True)
class RepetitionThresholds:
    """Minimum size of a reported run: at least ``min_words`` words and ``min_exponent`` times its period."""

    min_words: int = 6
    min_exponent: float = 4

    def __post_init__(self):
        if self.min_exponent < 2:
            raise ValueError("a run holds its period at least twice")


def find_runs(
    docs: DataFrame, thresholds: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` and the ``collapsed`` text for each row.

    Words are split on ASCII whitespace and compared case-sensitively. Each run has a ``start``,
    ``length`` and smallest ``period``, measured in words. Runs may overlap or nest, and are sorted by
    start and period. The collapsed text keeps only the first period of each run and joins words with
    single spaces. Null or blank text has no runs and collapses to an empty string. Rows are processed
    independently, so null and duplicate ids are passed through.
    """

    def scan_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            words = (text or b"").split()
            runs = find_runs_in_sequence(words, thresholds)
            yield doc_id, len(words), runs, b" ".join(_collapse_word_runs(words, runs))

    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary"
    runs_df = map_partition_rows(
        docs.selectExpr("bigint(doc_id)", "binary(text)"), scan_partition, schema
    )
    return runs_df.withColumn("collapsed", col("collapsed").cast("string"))


def collapse_runs(
    docs: DataFrame, thresholds: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Collapse each run in ``text`` to its first period, preserving formatting and all rows and columns.

    Removes the same words as :func:`find_runs`, along with the whitespace preceding each. Texts with
    no runs, including null and blank ones, are left unchanged. If an ``n_chars`` column exists, it is
    recomputed for rows whose text changed.
    """

    def collapse_text(text: bytes) -> bytes | None:
        if not (runs := find_runs_in_sequence(text.split(), thresholds)):
            return None
        stripped = text.rstrip()
        return (
            b"".join(_collapse_word_runs(_SPACED_WORD.findall(stripped), runs))
            + text[len(stripped) :]
        )

    @arrow_udf("binary")
    def collapse_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (collapse_text(text.as_py() or b"") for text in texts), pa.binary()
        )

    document = col("document")
    new_text = col("new").cast("string")
    updated = document.withField("text", coalesce(new_text, document["text"]))
    if "n_chars" in docs.columns:
        new_length = F.length(new_text).cast(docs.schema["n_chars"].dataType)
        updated = updated.withField(
            "n_chars", coalesce(new_length, document["n_chars"])
        )
    with_new_text = docs.select(
        struct("*").alias("document"),
        collapse_udf(col("text").cast("binary")).alias("new"),
    )
    return with_new_text.select(updated.alias("document")).select("document.*")


def most_repeated_run(runs: Column | str) -> Column:
    """Return the run with the highest exponent (length / period), or null if there are none. Ties go to the first."""

    def max_by_exponent(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), max_by_exponent)


def find_runs_in_sequence(
    words: Sequence[Hashable], thresholds: RepetitionThresholds = RepetitionThresholds()
) -> list[Run]:
    """Return the (start, length, period) of each run in a sequence."""
    n_words = len(words)
    if n_words < max(thresholds.min_words, 2):
        return []
    symbols = list(map({}.setdefault, words, count()))
    starts, ends, right_extension = _find_lyndon_roots(SuffixTree(symbols))
    left_extension = SuffixTree(symbols[::-1]).common_lengths(
        n_words - starts, n_words - ends
    )
    periods = ends - starts
    lengths = left_extension + periods + right_extension
    # A run has one root per period. Keep only the first so that each run is reported once.
    mask = (left_extension < periods) & (
        lengths >= np.maximum(thresholds.min_exponent * periods, thresholds.min_words)
    )
    runs = zip(
        (starts - left_extension)[mask].tolist(),
        periods[mask].tolist(),
        lengths[mask].tolist(),
    )
    return [(start, length, period) for start, period, length in sorted(runs)]


def _find_lyndon_roots(tree: SuffixTree) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and forward extension lengths of the longest Lyndon words under both symbol orders.

    The longest Lyndon word at a position ends where the next smaller suffix starts. Reversing the
    symbol order also reverses the suffix order.
    """
    ends = np.array(
        [
            _next_smaller_indices(tree.order.tolist()),
            _next_smaller_indices((-tree.order).tolist()),
        ]
    )
    starts, ends = np.nonzero(ends)[1], ends[ends > 0]
    return starts, ends, tree.common_lengths(starts, ends)


def _next_smaller_indices(ranks: list[int]) -> list[int]:
    """Return the index of the next smaller rank for each position, or 0 if there is none."""
    next_smaller, stack = [0] * len(ranks), []
    for position, rank in enumerate(ranks):
        while stack and ranks[stack[-1]] > rank:
            next_smaller[stack.pop()] = position
        stack.append(position)
    return next_smaller


def _collapse_word_runs(words: list[bytes], runs: list[Run]) -> list[bytes]:
    if not runs:
        return words
    keep_mask = np.ones(len(words), bool)
    for start, length, period in runs:
        keep_mask[start + period : start + length] = False
    return list(compress(words, keep_mask.tolist()))
