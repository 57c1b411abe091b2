"""Word shingling, and shared helpers for operators that compare shingle sets."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by, monotonically_increasing_id

from stockflow.llm.components import with_components
from stockflow.llm.tables import (
    broadcast_if_small,
    broadcast_or_salted_join,
    map_partition_rows,
)
from stockflow.storage import stored

# Shingles one task compares at a time. Each text counts as at least MIN_SET_WEIGHT, which also caps texts per block.
BLOCK_SHINGLES = 1_000_000
MIN_SET_WEIGHT = 4_000

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_shingles(text: bytes | None, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a UTF-8 text's shingles. Only ASCII letters are lower-cased.

    A text with fewer than ``shingle_words`` words yields one shingle, and a text with no words yields none.
    """
    words = (text or b"").lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    if not words:
        return word_hashes
    width = min(shingle_words, len(words))
    shingle_count = len(words) - width + 1
    shingle_hashes = np.sort(
        combine([word_hashes[start : start + shingle_count] for start in range(width)])
    )
    return shingle_hashes[np.append(True, shingle_hashes[1:] != shingle_hashes[:-1])]


def combine(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine equal-length columns of 64-bit integers into one hash per row. Column order matters."""
    combined = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        combined += column
        combined *= _ODD_MULTIPLIER
        combined ^= combined >> np.uint64(29)
    return combined


class Sketches(NamedTuple):
    """Document sketches, with columns ``row_no``, ``doc_id``, ``text_hash``, ``n_shingles`` and ``sketch``.

    ``distinct`` is ``rows`` deduplicated by shingle set, excluding empty sets and null ids.
    ``copies`` maps the id of each duplicate to the id of its representative in ``distinct``.
    """

    rows: DataFrame
    distinct: DataFrame
    copies: DataFrame

    def grouped_by(self, edges: DataFrame) -> DataFrame:
        """Assign each row a ``component_id``: the lowest id connected to it by ``copies`` and ``edges``."""
        nodes_df = self.rows.select("doc_id", "text_hash", "n_shingles")
        return with_components(nodes_df, self.copies.union(edges), "component_id")


def build_sketches(
    docs: DataFrame, shingle_words: int, sketch_fn: Callable[[np.ndarray], np.ndarray]
) -> Sketches:
    """Shingle each text in a single pass, storing the output of ``sketch_fn`` instead of the full set."""

    def sketch_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text_hash, text in rows:
            shingles = hash_shingles(text, shingle_words)
            yield doc_id, text_hash, len(shingles), xxhash.xxh3_128_digest(
                shingles.tobytes()
            ), sketch_fn(shingles)

    schema = "doc_id long, text_hash long, n_shingles long, digest binary, sketch array<long>"
    sketched_df = map_partition_rows(
        _select_keyed_texts(docs), sketch_partition, schema
    )
    indexed_df = stored(
        sketched_df.withColumn("row_no", monotonically_increasing_id()), "sketches"
    )
    valid_df = indexed_df.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    groups_df = valid_df.groupBy("digest").agg(
        F.min("doc_id").alias("original"),
        min_by("row_no", "doc_id").alias("original_row"),
        count("*").alias("members"),
    )
    joined_df = broadcast_or_salted_join(
        valid_df,
        stored(groups_df.filter("members > 1"), "copies"),
        ["digest"],
        "row_no",
    )
    return Sketches(
        indexed_df,
        joined_df.filter("original IS NULL OR row_no = original_row").select(
            *indexed_df.columns
        ),
        joined_df.filter("doc_id != original").select("doc_id", "original"),
    )


def fetch_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join ``text``, as bytes, onto ``candidates``, a subset of :attr:`Sketches.distinct` with narrow rows."""
    lookup_df = stored(candidates, "candidates")
    texts_df = stored(
        _select_keyed_texts(docs).join(
            broadcast_if_small(lookup_df), ["doc_id", "text_hash"]
        ),
        "candidate-texts",
    )
    # Deduplicate if the join fanned out, since all duplicates of a row would end up in the same task.
    return (
        stored(texts_df.distinct(), "candidate-texts")
        if texts_df.count() > lookup_df.count()
        else texts_df
    )


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "xxhash64(text) AS text_hash",
        "binary(text) AS text",
    )
