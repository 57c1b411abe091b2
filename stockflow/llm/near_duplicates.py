"""Near-duplicate detection using min-max hash LSH with exact Jaccard verification.

1. Each text is sketched once. Texts with identical shingle sets are linked immediately, and one
   representative is used in the later steps.
2. Documents that share an LSH bucket are candidates. Each connected component of candidates is a
   *neighbourhood*, and documents are only compared within their neighbourhood.
3. A single task compares a neighbourhood's full shingle sets and returns a spanning forest, so
   pairs are never materialized and each candidate's text is shuffled only once.
4. Neighbourhoods too large for one task, such as big clusters of near-duplicates, are verified by
   the exact similarity join in :mod:`stockflow.llm.jaccard`, which splits the work into tiles.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from stockflow.llm.components import find_connected_components
from stockflow.llm.jaccard import JaccardThreshold, link_texts
from stockflow.llm.minmax import LshConfig
from stockflow.llm.shingles import (
    BLOCK_SHINGLES,
    MIN_SET_WEIGHT,
    fetch_texts,
    build_sketches,
)
from stockflow.llm.tables import broadcast_or_salted_join, map_partition_rows
from stockflow.storage import stored


def find_near_duplicates(
    docs: DataFrame,
    likeness: LshConfig = LshConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the lowest id in the connected component, and the document with that id is
    kept. Texts that are null or have no words never match, and long texts are compared without
    truncation. Rows with the same id are treated as versions of one document and share a component.
    Rows with a null id cannot be linked, so they are kept with a null component. ``block_shingles``
    bounds memory per task: each task holds two blocks, or two texts if they exceed the block size.
    """
    sketches = build_sketches(docs, likeness.shingle_words, likeness.buckets)
    candidates = stored(
        _find_candidate_neighbourhoods(sketches.distinct), "neighbourhoods"
    )
    total_weight = F.sum(greatest("n_shingles", lit(MIN_SET_WEIGHT)))
    sizes = candidates.groupBy("home").agg(
        (total_weight > block_shingles).alias("crowded"), count("*").alias("members")
    )
    oversized = stored(sizes.filter("crowded"), "crowded-neighbourhoods")
    texts = fetch_texts(
        docs, broadcast_or_salted_join(candidates, oversized, ["home"], "row_no")
    )
    edges = _confirm(texts.filter("crowded IS NULL"), likeness)
    if not oversized.isEmpty():
        threshold = JaccardThreshold(likeness.shingle_words, likeness.percent)
        edges = edges.union(
            link_texts(texts.filter("crowded"), threshold, block_shingles).select(
                "doc_id", "other_id"
            )
        )
    return sketches.grouped_by(edges).withColumn(
        "kept", expr("doc_id <=> component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: LshConfig = LshConfig()
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, deduplicated on id and text."""
    keys = ["doc_id", "text_hash"]
    keep_flags = (
        find_near_duplicates(docs, likeness)
        .groupBy(*keys, "kept")
        .agg(count("*").alias("members"))
    )
    duplicates = stored(keep_flags.filter("NOT kept OR members > 1"), "duplicates")
    keyed = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("document")
    )
    flagged = broadcast_or_salted_join(keyed, duplicates, keys, "doc_id")
    deduplicated = flagged.filter("kept IS NULL").select("document")
    if not duplicates.filter("kept").isEmpty():
        representative = min_by("document", to_json("document")).alias("document")
        deduplicated = deduplicated.union(
            flagged.filter("kept").groupBy(*keys).agg(representative).select("document")
        )
    return deduplicated.select("document.*")


def _find_candidate_neighbourhoods(distinct_sets: DataFrame) -> DataFrame:
    """Return the sets that share an LSH bucket with another, with the neighbourhood's lowest ``row_no`` as ``home``."""
    entries = distinct_sets.select("row_no", explode("sketch").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("row_no").alias("anchor"), count("*").alias("members")
    )
    with_anchors = broadcast_or_salted_join(
        entries, stored(buckets.filter("members > 1"), "buckets"), ["bucket"], "row_no"
    )
    components = find_connected_components(
        with_anchors.filter("row_no != anchor").select("row_no", "anchor").distinct()
    )
    return distinct_sets.select("row_no", "doc_id", "text_hash", "n_shingles").join(
        components.toDF("row_no", "home"), "row_no"
    )


def _confirm(texts: DataFrame, likeness: LshConfig) -> DataFrame:
    """Compare full shingle sets within each neighbourhood and link each document to its component's lowest id."""

    def emit_edges(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(rows, itemgetter(0)):
            _, ids, group_texts = zip(*group)
            labels = likeness.components(
                [likeness.shingles(text) for text in group_texts]
            )
            yield from (
                (doc_id, ids[label])
                for doc_id, label in zip(ids, labels)
                if doc_id != ids[label]
            )

    partitioned = (
        texts.select("home", "doc_id", "text")
        .repartition("home")
        .sortWithinPartitions("home", "doc_id")
    )
    return map_partition_rows(partitioned, emit_edges, "doc_id long, other_id long")
