"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

from collections import Counter
from functools import partial
from unittest.mock import Mock

import numpy as np
import pytest

from stockflow.llm import jaccard, jobs, near_duplicates
from stockflow.llm.minmax import LshConfig
from stockflow.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from stockflow.session import run_parallel
from tests.llm.similarity import (
    brute_force_clusters,
    make_near_duplicates,
    make_boilerplate_corpus,
    make_mixed_similarity_corpus,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_job_matches_its_sql,
    documents,
    generate_text,
)
from tests.support import column, get_data_dir, to_sorted_tuples


@pytest.mark.parametrize("block_shingles", [near_duplicates.BLOCK_SHINGLES, 60_000])
def test_groups_match_brute_force_regardless_of_block_size(spark, block_shingles):
    rows = make_mixed_similarity_corpus()
    groups_df = find_near_duplicates(
        documents(spark, rows), jobs.NEAR_DUPLICATE_CONFIG, block_shingles
    )
    assert to_sorted_tuples(groups_df.drop("text_hash")) == brute_force_clusters(
        rows, jobs.NEAR_DUPLICATE_CONFIG
    )


def test_splits_oversized_boilerplate_cluster_without_losing_matches(
    spark, monkeypatch
):
    rows = make_boilerplate_corpus()
    link_texts_spy = Mock(wraps=jaccard.link_texts)
    monkeypatch.setattr(near_duplicates, "link_texts", link_texts_spy)
    groups_df = find_near_duplicates(
        documents(spark, rows), jobs.NEAR_DUPLICATE_CONFIG, block_shingles=60_000
    )
    assert to_sorted_tuples(groups_df.drop("text_hash")) == brute_force_clusters(
        rows, jobs.NEAR_DUPLICATE_CONFIG
    )
    assert link_texts_spy.called


@pytest.mark.parametrize("likeness", [LshConfig(), jobs.NEAR_DUPLICATE_CONFIG])
def test_tile_assignments_scale_linearly_for_cluster_with_outliers(
    spark, monkeypatch, likeness
):
    assignments_by_size = Counter()
    original_compare = jaccard._compare

    def counting_compare(assignments_df, shingle_sets_df, percent):
        assignments_by_size[shingle_sets_df.count()] += assignments_df.count()
        return original_compare(assignments_df, shingle_sets_df, percent)

    monkeypatch.setattr(jaccard, "_compare", counting_compare)
    cluster_dfs = [
        documents(spark, make_near_duplicates(count)) for count in (2000, 16_000)
    ]
    run_parallel(
        spark,
        *(partial(find_near_duplicates, docs_df, likeness) for docs_df in cluster_dfs),
    )
    # A cluster forms up to three large candidate groups. In each, most members are assigned once per join side.
    assert len(assignments_by_size) == 2 and max(assignments_by_size) > 15_000
    assert all(
        count < 7 * cluster_size for cluster_size, count in assignments_by_size.items()
    )


def test_deduplicates_identical_rows_before_candidate_verification(spark, monkeypatch):
    confirm_spy = Mock(wraps=near_duplicates._confirm)
    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    docs_df = documents(
        spark,
        [(2, generate_text(1))] * 500
        + [(1, generate_text(1, 59)), (3, generate_text(3))],
    )
    assert column(find_near_duplicates(docs_df), "component_id") == [1] * 501 + [3]
    assert column(confirm_spy.call_args.args[0], "doc_id") == [1, 2]


def test_job_matches_reference_sql(spark, tmp_path):
    docs_df = jobs.read_table(spark, get_data_dir("sf0.01"), "documents")
    assert_job_matches_its_sql(
        jobs.near_duplicate_groups, "documents", docs_df, str(tmp_path)
    )


def test_similarity_threshold_is_inclusive():
    shingle_sets = [
        np.arange(size, dtype=np.uint64) + start
        for start, size in [(0, 100), (0, 85), (500, 100), (500, 84)]
    ]
    assert LshConfig(percent=85).components(shingle_sets).tolist() == [0, 0, 2, 3]


def test_min_max_hash_is_unbiased_with_lower_variance_than_minhash():
    signature_matches = []
    for seed in range(3000):
        config = LshConfig(shingle_words=1, percent=50, miss_rate=0.1, seed=seed)
        left, right = (
            config.shingles(text.encode())
            for text in (f"a{seed} b{seed}", f"a{seed} c{seed}")
        )
        signature_matches.append(config.signature(left) == config.signature(right))
    jaccard_estimates = np.mean(signature_matches, axis=1)
    assert jaccard_estimates.mean() == pytest.approx(1 / 3, abs=0.01)
    assert jaccard_estimates.var() < 0.7 * (1 / 3) * (2 / 3) / len(signature_matches[0])


def test_drop_near_duplicates_handles_edge_cases_and_empty_input(spark):
    docs_df = documents(
        spark, [*EDGE_CASE_DOCUMENTS, (907, generate_text(903, 29_000)), (908, None)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes and set(
        column(deduplicated_df, "kept")
    ) == {"extra"}
    assert column(deduplicated_df, "doc_id") == [
        None,
        -5,
        901,
        902,
        903,
        904,
        905,
        906,
        908,
    ]
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
