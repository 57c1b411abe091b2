"""Tests for source mixing: per-source targets match hand-computed values, and samples meet those targets."""

import random
from collections import Counter

import pytest

from stockflow.llm import jobs
from stockflow.llm.mixing import (
    MixConfig,
    compute_copy_counts,
    mix_sources,
    named_weights,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import column, get_data_dir, settings, to_sorted_tuples


def make_corpus(spark, docs_per_source):
    sources = [
        source for source, count in docs_per_source.items() for _ in range(count)
    ]
    return documents(
        spark, [(n, generate_text(n, 10), source) for n, source in enumerate(sources)]
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # 4000 words are split by weights 1, 2, 3, 1. "Z" is capped at 30 first, which pushes "é" over its cap of 1800.
    with settings(spark, {"spark.stockflow.minSplitRows": 1}):
        rows = compute_copy_counts(
            make_corpus(spark, {"a": 239, "Z": 1, None: 100, "é": 60}), jobs.MIX_CONFIG
        ).collect()
    targets = {row.source: row.target for row in rows}
    assert targets == pytest.approx(
        {"Z": 30, "a": 2170 * 2 / 3, "é": 1800, None: 2170 / 3}
    )
    for source, target in targets.items():
        copies = [row.copies for row in rows if row.source == source]
        assert abs(10 * sum(copies) - target) <= 5
        assert max(copies) <= min(min(copies) + 1, 3)


def test_oversized_budget_respects_caps_and_excludes_unweighted_sources(spark):
    config = MixConfig(named_weights({"a": 1, None: 5}), share=10, max_epochs=2)
    copy_counts_df = compute_copy_counts(
        make_corpus(spark, {"a": 3, "b": 3, None: 3}), config
    )
    assert set(
        to_sorted_tuples(copy_counts_df.select("source", "target", "copies"))
    ) == {("a", 60, 2), ("b", 0, 0), (None, 60, 2)}


def test_sample_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_corpus(spark, {"a": 100})
    config = MixConfig(named_weights({"a": 1}), share=0.5)
    sampled_ids = column(mix_sources(docs_df, config), "doc_id")
    assert (
        len(sampled_ids) == 50
        and column(mix_sources(docs_df.repartition(7), config), "doc_id") == sampled_ids
    )
    assert (
        column(
            mix_sources(docs_df, MixConfig(config.weights, share=0.5, seed=1)), "doc_id"
        )
        != sampled_ids
    )


def test_samples_duplicate_rows_only_up_to_target(spark):
    docs_df = documents(
        spark,
        [(1, generate_text(1, 10), "a")] * 200
        + [(2, generate_text(2, 10), None)] * 100,
    )
    config = MixConfig(named_weights({"a": 1, None: 2}), share=0.77)
    assert Counter(column(mix_sources(docs_df, config), "doc_id")) == {1: 77, 2: 154}
    copies = Counter(
        to_sorted_tuples(
            compute_copy_counts(docs_df, config).select("doc_id", "copies")
        )
    )
    assert copies == {(1, 0): 123, (1, 1): 77, (2, 1): 46, (2, 2): 54}


def brute_force_mix(rows, weights, max_epochs):
    """Compute capped targets by iterative water-filling, then assign copies to each source's rows in hash order."""
    sizes = {
        source: sum(size for row_source, _, size, _ in rows if row_source == source)
        for source in weights
    }
    targets, uncapped_weights, copies = {}, dict(weights), {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        if not (
            over_cap := [
                source
                for source in uncapped_weights
                if words_per_weight * uncapped_weights[source]
                > max_epochs * sizes[source]
            ]
        ):
            break
        targets |= {source: max_epochs * sizes[source] for source in over_cap}
        uncapped_weights = {
            source: weight
            for source, weight in uncapped_weights.items()
            if source not in over_cap
        }
    targets |= {
        source: words_per_weight * weight for source, weight in uncapped_weights.items()
    }
    for source, target in targets.items():
        epochs, remainder = divmod(target, sizes[source])
        queue = [
            (size, doc_id)
            for row_source, _, size, doc_id in rows
            if row_source == source
        ]
        copies |= {doc_id: epochs for _, doc_id in queue}
        while queue[0][0] <= remainder:
            size, doc_id = queue.pop(0)
            remainder, copies[doc_id] = remainder - size, epochs + 1
        size, doc_id = min(queue, key=lambda entry: abs(entry[0] - remainder))
        copies[doc_id] += size < 2 * remainder
    return targets, copies


def test_targets_and_copies_match_brute_force(spark):
    rng = random.Random(0)
    weights = {"a": 1, "b": 2, "c": 3, "d": 1, "e": 2}
    sources = rng.choices(list(weights), [50, 20, 10, 9, 1], k=400)
    docs_df = documents(
        spark,
        [
            (n, generate_text(n, rng.randint(1, 90)), source)
            for n, source in enumerate(sources)
        ],
    )
    hashed_df = docs_df.selectExpr(
        "source", "xxhash64(0, doc_id, text)", "size(split(text, ' '))", "doc_id"
    )
    targets, copies = brute_force_mix(
        to_sorted_tuples(hashed_df), weights, max_epochs=3
    )
    rows = compute_copy_counts(docs_df, jobs.MIX_CONFIG).collect()
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert {row.doc_id: row.copies for row in rows} == copies


def test_job_allocates_entire_word_budget(spark):
    rows = jobs.source_mix(spark, get_data_dir("sf0.001")).collect()
    sources = {(row.source_size, row.target) for row in rows}
    assert sum(target for _, target in sources) == pytest.approx(
        sum(row.size for row in rows)
    )
    for source in sources:
        source_rows = [row for row in rows if (row.source_size, row.target) == source]
        assert (
            abs(sum(row.taken for row in source_rows) - source[1])
            <= max(row.size for row in source_rows) / 2
        )


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = documents(spark, [*EDGE_CASE_DOCUMENTS, (907, "", "wordless")])
    copy_count_rows = compute_copy_counts(docs_df, jobs.MIX_CONFIG).collect()
    mixed_df = mix_sources(docs_df, jobs.MIX_CONFIG)
    assert (
        len(copy_count_rows) == len(EDGE_CASE_DOCUMENTS) + 1
        and mixed_df.dtypes == docs_df.dtypes
    )
    copies_by_id = Counter(column(mixed_df, "doc_id"))
    assert copies_by_id == Counter(
        row.doc_id for row in copy_count_rows for _ in range(row.copies)
    )
    assert (copies_by_id[None], copies_by_id[904], copies_by_id[907]) == (3, 6, 0)
    assert mix_sources(documents(spark, []), jobs.MIX_CONFIG).isEmpty()
