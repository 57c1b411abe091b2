"""Exact Jaccard similarity self-join on documents' word shingles, using size-banded tiles.

Matching sets have similar sizes, so each pair is compared in the *size band* of the smaller set. A band
is split into *tiles* of bounded size. Only bitmaps are shuffled to a tile at first; the sorted arrays
follow for the sets that pass the bitmap filter (see :mod:`stockflow.llm.bitmaps`).

Comparing all pairs in a band would be quadratic. Three lossless optimisations keep it near linear:

1. A set with too many shingles that occur in no other set cannot match anything, and is pruned.
2. Prefix filtering: matching sets share one of their rarest shingles (Xiao et al., 2008). The sets in
   a band that do so form a *candidate group* (the ``party`` column), and a tile never mixes groups.
3. A group too large for one tile is split into blocks by set size. Each member probes the blocks in
   its compatible size range, more of them in each pass, and stops once it has joined the group's
   *core* component. A member that never joins is compared with all its candidates, so no link is lost.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    max_by,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from stockflow.llm.bitmaps import ComparisonTile, bitmap
from stockflow.llm.components import with_components
from stockflow.llm.shingles import (
    BLOCK_SHINGLES,
    MIN_SET_WEIGHT,
    fetch_texts,
    hash_shingles,
    build_sketches,
)
from stockflow.llm.tables import (
    broadcast_or_salted_join,
    join_salted,
    map_partition_rows,
)
from stockflow.storage import stored

# Ratio of the largest to the smallest set size in a band.
_BAND_RATIO = 1.2

# Unshared shingles are counted in a sample of the hash range, sized at this multiple of the fraction that rules out a match.
_PREFILTER_MARGIN = 2

# Each pass over an oversized group multiplies the total number of blocks probed per member by this factor.
_PASS_GROWTH = 8


@dataclass(frozen=True)
class JaccardThreshold:
    """Two texts match if the Jaccard similarity of their word shingle sets is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"out of range: {self}")


class SimilarityJoinResult(NamedTuple):
    """Connected components and matching pairs found by a similarity self-join.

    ``groups`` has each row's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its component.

    ``links`` has matching pairs (``doc_id``, ``other_id``) of distinct sets with their ``intersection`` and
    ``union`` sizes. It contains enough pairs to connect each component, not necessarily all of them.
    """

    groups: DataFrame
    links: DataFrame


def similarity_self_join(
    docs: DataFrame,
    threshold: JaccardThreshold = JaccardThreshold(),
    block_shingles: int = BLOCK_SHINGLES,
) -> SimilarityJoinResult:
    """Link all documents whose similarity is at or above the threshold.

    Null texts and texts without words match nothing, and long texts are never truncated. Duplicate
    rows are preserved. Rows that share an id are treated as versions of one document and share a
    component; a row with a null id has a null component. ``block_shingles`` bounds the memory of a
    task, which holds two blocks, or two texts longer than a block, at a time.
    """
    sample_percent = min(_PREFILTER_MARGIN * (100 - threshold.percent), 100)
    max_sampled_hash = np.uint64((2**64 - 1) * sample_percent // 100)
    sketches = build_sketches(
        docs,
        threshold.shingle_words,
        lambda hashes: hashes[hashes <= max_sampled_hash].view(np.int64),
    )
    links = link_texts(
        fetch_texts(docs, _prefilter_sets(sketches.distinct, threshold.percent)),
        threshold,
        block_shingles,
    )
    return SimilarityJoinResult(
        sketches.grouped_by(links.select("doc_id", "other_id")).drop("text_hash"), links
    )


def link_texts(
    texts: DataFrame, threshold: JaccardThreshold, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return the links between texts.

    Each row needs a unique ``row_no``, a ``doc_id`` and a binary ``text`` with at least one word.
    """
    sets = stored(build_shingle_sets(texts, threshold.shingle_words), "sets")
    members = _assign_blocks(
        stored(assign_candidate_groups(sets, threshold.percent), "parties"),
        block_shingles,
    )
    members = members.withColumns({"label": col("row_no"), "in_core": lit(False)})
    links = _compare(_assign_tiles(members, range(1)), sets, threshold.percent)
    members, blocks_probed = members.filter("block_size IS NOT NULL"), 1

    def has_pending_probes() -> bool:
        return not members.filter(f"NOT in_core AND blocks > {blocks_probed}").isEmpty()

    while has_pending_probes():
        members = _update_core_components(members, links)
        if has_pending_probes():
            probe_range = range(blocks_probed, _PASS_GROWTH * blocks_probed)
            links, blocks_probed = (
                links.union(
                    _compare(
                        _assign_tiles(members, probe_range), sets, threshold.percent
                    )
                ),
                probe_range.stop,
            )
    return links.drop("row_no", "other_row")


def _prefilter_sets(distinct_sets: DataFrame, percent: int) -> DataFrame:
    """Drop the sets whose ``sketch`` has too many unshared shingles for them to reach the threshold."""
    by_shingle = distinct_sets.select(
        "row_no", explode("sketch").alias("shingle")
    ).groupBy("shingle")
    unshared_shingles = by_shingle.agg(
        F.min("row_no").alias("row_no"), count("*").alias("holders")
    ).filter("holders = 1")
    return (
        distinct_sets.join(
            unshared_shingles.groupBy("row_no").agg(count("*").alias("unshared")),
            "row_no",
            "left",
        )
        .filter(f"100 * (n_shingles - nvl(unshared, 0)) >= {percent} * n_shingles")
        .select("row_no", "doc_id", "text_hash")
    )


def build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each text's set ``size``, sorted ``shingles`` and ``bitmap``."""

    def shingle_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row_no, doc_id, text in rows:
            hashes = np.sort(hash_shingles(text, shingle_words).view(np.int64))
            yield row_no, doc_id, len(hashes), hashes, bitmap(hashes)

    schema = "row_no long, doc_id long, size long, shingles array<long>, bitmap binary"
    return map_partition_rows(
        texts.select("row_no", "doc_id", "text"), shingle_partition, schema
    )


def assign_candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's candidate groups (``party``), with the size of its ``largest`` possible match in each.

    Given the rarest shingle that two sets share, their overlap is at most its rank (``reach``) in either
    set, counting from the most frequent shingle. This bounds the size of a match. Sets are bucketed by
    shingle in each band where one of them could be the smaller set of a matching pair. The group id is
    derived from the bucket's lowest ``row_no``, so the many buckets of one duplicate cluster collapse
    into a single group.
    """
    postings = sets.select("row_no", "size", explode("shingles").alias("shingle"))
    doc_freqs = stored(
        postings.groupBy("shingle")
        .agg(count("*").alias("members"))
        .filter("members > 1"),
        "counts",
    )
    max_overlap = (
        row_number()
        .over(Window.partitionBy("row_no").orderBy(desc("holders"), "shingle"))
        .cast("long")
    )
    bands = sequence(
        _size_band(_min_match_size(percent)), _size_band(least("size", "largest"))
    )
    prefixes = stored(
        join_salted(
            postings,
            doc_freqs.withColumn("holders", col("members")),
            ["shingle"],
            "row_no",
            "inner",
        )
        .withColumn("reach", max_overlap)
        .filter(col("reach") >= _min_match_size(percent))
        .selectExpr(
            "row_no",
            "size",
            "shingle",
            f"reach * {100 + percent} DIV {percent} - size AS largest",
        )
        .withColumn("band", explode(bands)),
        "rarest-shingles",
    )
    may_be_smaller = (col("largest") >= col("size")) & (
        col("band") == _size_band(col("size"))
    )
    buckets = prefixes.groupBy("shingle", "band").agg(
        xxhash64(F.min("row_no"), "band").alias("party"),
        F.min(when(may_be_smaller, col("size"))).alias("least_size"),
        count("*").alias("members"),
    )
    buckets = stored(
        buckets.filter("members > 1 AND least_size IS NOT NULL"), "gatherings"
    )
    return (
        join_salted(prefixes, buckets, ["shingle", "band"], "row_no", "inner")
        .filter("largest >= least_size")
        .groupBy("row_no", "party", "size")
        .agg(F.max("largest").alias("largest"))
        .withColumn("smallest", _min_match_size(percent))
    )


def _min_match_size(percent: int) -> Column:
    return expr(f"({percent} * size + 99) DIV 100")


def _size_band(size: Column) -> Column:
    return floor(log(size) / math.log(_BAND_RATIO))


def _assign_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each member a ``block``, and the number of ``blocks`` from ``first_block`` on that could hold a match.

    Positions in an oversized group come from its histogram of set sizes, which has fewer entries than
    its sets have shingles, so the group is never sorted. A group that fits in one block has no other
    blocks to probe and a null ``block_size``.
    """
    set_weight = greatest(F.max("size"), lit(MIN_SET_WEIGHT))
    group_stats = (
        members.groupBy("party", "size")
        .count()
        .groupBy("party")
        .agg(
            collect_list(struct("size", "count")).alias("histogram"),
            greatest(floor(block_shingles / set_weight), lit(1)).alias("block_size"),
            F.sum("count").alias("members"),
        )
    )
    oversized_groups = stored(group_stats.filter("members > block_size"), "crowds")

    def count_below(size: str) -> str:
        return f"aggregate(histogram, 0L, (total, bar) -> total + if(bar.size < {size}, bar.count, 0))"

    positions = broadcast_or_salted_join(
        members, oversized_groups, ["party"], "row_no", cells=F.size("histogram")
    ).selectExpr(
        "row_no",
        "party",
        "block_size",
        f"{count_below('size')} + pmod(xxhash64(row_no), {count_below('size + 1')} - {count_below('size')}) AS place",
        f"{count_below('smallest')} AS first_place",
        f"{count_below('largest + 1')} - 1 AS last_place",
    )
    blocks = positions.selectExpr(
        "row_no",
        "party",
        "block_size",
        "nvl(place DIV block_size, 0) AS block",
        "first_place DIV block_size AS first_block",
        "if(first_place <= last_place, last_place DIV block_size - first_place DIV block_size + 1, 0) AS blocks",
    )
    return stored(blocks, "blocks")


def _update_core_components(members: DataFrame, links: DataFrame) -> DataFrame:
    """Recompute each member's ``label`` and ``in_core``. A group's core starts as its largest component and only grows."""
    labelled = stored(
        with_components(
            members.drop("label"), links.select("row_no", "other_row"), "label"
        ),
        "labels",
    )
    components = labelled.groupBy("party", "label").agg(
        bool_or("in_core").alias("in_core"), count("*").alias("members")
    )
    cores = components.groupBy("party").agg(
        max_by("label", struct("in_core", "members", "label")).alias("core"),
        F.sum("members").alias("members"),
    )
    with_core = broadcast_or_salted_join(
        labelled, stored(cores, "cores"), ["party"], "row_no"
    )
    return with_core.withColumn("in_core", expr("label = core")).drop("core")


def _assign_tiles(members: DataFrame, probe_range: range) -> DataFrame:
    """Return the tile assignments for one pass, in which non-core members run the probes numbered in ``probe_range``.

    A tile is one block plus up to a block's worth of probing members; blocks with more are replicated
    across tiles. In the first pass, a block's own members are also compared with each other.
    """
    block_keys = ["party", "block"]
    is_first_pass = probe_range.start == 0
    probes = (
        members.filter(f"NOT in_core AND blocks > {probe_range.start}")
        .withColumn(
            "visit",
            expr(
                f"explode(sequence({probe_range.start}L, least({probe_range.stop}, blocks) - 1))"
            ),
        )
        .withColumn(
            "block",
            expr(
                "first_block + (pmod(xxhash64(row_no, party), blocks) + visit) % blocks"
            ),
        )
        .drop("visit")
    )
    num_tiles = expr("ceil(count(*) / min(block_size)) AS sittings")
    tile_counts = stored(
        probes.groupBy(*block_keys).agg(num_tiles, count("*").alias("members")),
        "sittings",
    )
    probe_side = broadcast_or_salted_join(
        probes, tile_counts, block_keys, "row_no"
    ).withColumns(
        {"sitting": expr("pmod(xxhash64(row_no, block), sittings)"), "asks": lit(True)}
    )
    build_side = (
        broadcast_or_salted_join(members, tile_counts, block_keys, "row_no")
        .filter(lit(is_first_pass) | isnotnull("sittings"))
        .withColumn("sitting", expr("explode(sequence(0L, nvl(sittings, 1) - 1))"))
        .withColumn("asks", lit(is_first_pass))
    )
    return probe_side.unionByName(build_side).select(
        xxhash64(*block_keys, "sitting").alias("tile"), "asks", "row_no", "label"
    )


def _compare(seats: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Apply the bitmap filter to each tile, then verify the remaining candidates by exact intersection.

    ``seats`` holds the tile assignments from :func:`_assign_tiles`.
    """

    def iter_tiles(
        rows: Iterator[tuple],
    ) -> Iterator[tuple[list[tuple], ComparisonTile]]:
        for _, group in groupby(rows, itemgetter(0)):
            if len(tile_rows := list(group)) > 1:
                _, probe_flags, _, labels, sizes, bitmaps, *_ = zip(*tile_rows)
                yield tile_rows, ComparisonTile(
                    sum(probe_flags), labels, sizes, bitmaps, percent
                )

    def filter_candidates(rows: Iterator[tuple]) -> Iterator[tuple]:
        for tile_rows, tile in iter_tiles(rows):
            yield from (tile_rows[position][:4] for position in tile.contenders())

    def verify_candidates(rows: Iterator[tuple]) -> Iterator[tuple]:
        for tile_rows, tile in iter_tiles(rows):
            _, _, row_nos, *_, doc_ids, shingle_sets = zip(*tile_rows)
            for a, b, overlap in tile.links(
                [np.array(hashes) for hashes in shingle_sets]
            ):
                yield row_nos[a], row_nos[b], doc_ids[a], doc_ids[b], overlap, len(
                    shingle_sets[a]
                ) + len(shingle_sets[b]) - overlap

    def partition_by_tile(assignments: DataFrame, *extra_cols: str) -> DataFrame:
        joined = assignments.join(sets, "row_no").select(
            *assignments.columns, "size", "bitmap", *extra_cols
        )
        return joined.repartition("tile").sortWithinPartitions(
            "tile", desc("asks"), "row_no"
        )

    candidates = map_partition_rows(
        partition_by_tile(seats),
        filter_candidates,
        "tile long, asks boolean, row_no long, label long",
    )
    schema = "row_no long, other_row long, doc_id long, other_id long, intersection long, union long"
    return stored(
        map_partition_rows(
            partition_by_tile(candidates, "doc_id", "shingles"),
            verify_candidates,
            schema,
        ),
        "links",
    )
