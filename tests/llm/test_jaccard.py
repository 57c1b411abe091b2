"""Tests that the tiled similarity join produces the same groups as a brute-force pairwise comparison."""

import random
from collections import defaultdict
from functools import partial
from itertools import combinations

import numpy as np
import pytest

from stockflow.llm import components, jobs
from stockflow.llm.bitmaps import ComparisonTile, bitmap, intersection_sizes
from stockflow.llm.jaccard import (
    JaccardThreshold,
    assign_candidate_groups,
    similarity_self_join,
    build_shingle_sets,
)
from stockflow.llm.shingles import BLOCK_SHINGLES
from tests.llm.similarity import (
    brute_force_clusters,
    make_near_duplicates,
    linked,
    make_boilerplate_corpus,
    shingles,
    make_mixed_similarity_corpus,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import run_concurrently, get_selected_param_values, to_sorted_tuples


def make_letter_set_corpus(num_docs, alphabet, sizes):
    """Generate texts with no rare words, where matching pairs are sparse and lie right at the threshold."""
    rng = random.Random(3)
    return [
        (n, " ".join(rng.sample(alphabet, rng.choice(sizes)))) for n in range(num_docs)
    ]


CASES = {
    "one block": (
        make_mixed_similarity_corpus(),
        jobs.SIMILARITY_THRESHOLD,
        BLOCK_SHINGLES,
    ),
    "small blocks": (make_mixed_similarity_corpus(), JaccardThreshold(), 40_000),
    "notice": (make_boilerplate_corpus(), jobs.SIMILARITY_THRESHOLD, 40_000),
    "stragglers": (make_near_duplicates(300), jobs.SIMILARITY_THRESHOLD, 20_000),
    "no core": (
        make_letter_set_corpus(300, "abcdefghijklmnopqr", range(6, 12)),
        JaccardThreshold(1, 75),
        12_000,
    ),
    "low threshold": (
        make_letter_set_corpus(40, [f"w{n}" for n in range(150)], range(1, 40)),
        JaccardThreshold(1, 20),
        12_000,
    ),
    "equal sets only": (
        make_mixed_similarity_corpus(),
        JaccardThreshold(2, 100),
        BLOCK_SHINGLES,
    ),
}


@pytest.fixture(scope="module")
def joined(request, spark):
    def run_join(rows, threshold, block_shingles):
        return [
            to_sorted_tuples(df)
            for df in similarity_self_join(
                documents(spark, rows), threshold, block_shingles
            )
        ]

    return run_concurrently(
        {
            name: partial(run_join, *CASES[name])
            for name in get_selected_param_values(request, "name")
        }
    )


@pytest.mark.parametrize("name", CASES)
def test_groups_match_brute_force_with_no_false_positive_edges(joined, name):
    (rows, threshold, _), (groups, edges) = CASES[name], joined[name].result()
    assert groups == [row[:3] for row in brute_force_clusters(rows, threshold)]
    assert 1 < len({component for *_, component in groups}) < len(rows)
    shingle_sets = {doc_id: shingles(text, threshold) for doc_id, text in rows}
    for a, b, intersection, union in edges:
        assert (intersection, union) == (
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        assert linked(shingle_sets[a], shingle_sets[b], threshold)


def test_bitmap_filter_upper_bounds_overlap_and_prunes_dissimilar_sets():
    rng = np.random.default_rng(0)
    hash_pool = rng.integers(-(2**63), 2**63, 400)
    shingle_sets = [
        np.sort(rng.choice(hash_pool, size, replace=False))
        for size in [1, 2, 15, 16, 17, *range(200, 400, 8)]
    ]
    for tile_sets in (shingle_sets, shingle_sets[5:]):
        tile = ComparisonTile(
            len(tile_sets),
            range(len(tile_sets)),
            list(map(len, tile_sets)),
            list(map(bitmap, tile_sets)),
            85,
        )
        for position, probe_set in enumerate(tile_sets):
            exact_overlaps = intersection_sizes(probe_set, tile_sets)
            assert exact_overlaps.tolist() == [
                len(set(probe_set) & set(other_set)) for other_set in tile_sets
            ]
            assert (
                tile.overlap_bounds(position, np.arange(len(tile_sets)))
                >= exact_overlaps
            ).all()
    assert all(len(tile_sets[position]) > 300 for position in tile.contenders())


def test_similarity_threshold_is_inclusive():
    shingle_sets = [
        np.arange(start, start + size)
        for start, size in [(0, 100), (0, 85), (500, 100), (500, 84)]
    ]
    tile = ComparisonTile(
        4, range(4), list(map(len, shingle_sets)), list(map(bitmap, shingle_sets)), 85
    )
    assert list(tile.links(shingle_sets)) == [(0, 1, 85)]


def test_candidate_groups_cover_similar_pairs_and_exclude_boilerplate_only_overlap(
    spark,
):
    threshold, rows = JaccardThreshold(1, 75), make_letter_set_corpus(
        300, "abcdefghijklmn", range(1, 13)
    )
    rows += [
        (300, "p q r"),
        (301, "p q r s"),
        (302, "t u v w x y 1"),
        (303, "t u v w x y 2"),
    ]
    rows += [(n, f"{generate_text(7, 14)} a{n} b{n} c{n}") for n in range(400, 420)]
    texts_df = documents(spark, rows).selectExpr(
        "doc_id AS row_no", "doc_id", "binary(text) AS text"
    )
    groups_by_doc = defaultdict(set)
    for row in assign_candidate_groups(
        build_shingle_sets(texts_df, 1), threshold.percent
    ).collect():
        groups_by_doc[row.row_no].add(row.party)
    shingle_sets = [(doc_id, shingles(text, threshold)) for doc_id, text in rows]
    edges = {
        (a, b)
        for (a, set_a), (b, set_b) in combinations(shingle_sets, 2)
        if linked(set_a, set_b, threshold)
    }
    assert {(300, 301), (302, 303)} < edges and all(
        groups_by_doc[a] & groups_by_doc[b] for a, b in edges
    )
    assert max(groups_by_doc) < 400


def test_handles_edge_cases_and_empty_input(spark):
    variant_rows = [
        (907, generate_text(903, 29_000)),
        (908, generate_text(1)),
        (908, generate_text(2)),
        (909, generate_text(1, 59)),
        (910, generate_text(2)),
    ]
    groups = to_sorted_tuples(
        similarity_self_join(
            documents(spark, [*EDGE_CASE_DOCUMENTS, *variant_rows])
        ).groups.drop("n_shingles")
    )
    self_labeled = [
        (doc_id, doc_id) for doc_id in (None, -5, 901, 902, 903, 904, 904, 905, 906)
    ]
    assert groups == [
        *self_labeled,
        (907, 903),
        (908, 908),
        (908, 908),
        (909, 908),
        (910, 908),
        (2**62, 905),
    ]
    assert all(df.isEmpty() for df in similarity_self_join(documents(spark, [])))


@pytest.mark.parametrize("links_per_task", [components.LINKS_PER_TASK, 30])
def test_connected_components_are_independent_of_task_count(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    path_nodes = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        (50, 51),
        (51, 50),
        (52, 51),
        (60, 60),
        (None, 61),
    ]
    components_df = components.find_connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    assert to_sorted_tuples(components_df) == [
        *((node, -20) for node in range(-20, 20)),
        (50, 50),
        (51, 50),
        (52, 50),
    ]
