"""Test quality metrics against a Python reference and the label model against ground truth."""

import random
from collections import Counter

import pytest

from stockflow.llm import jobs, quality
from stockflow.llm.quality import ABSTAIN, BAD, GOOD
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    collect_by_id,
    documents,
    generate_text,
    uses_python_udf,
    split_words,
)
from tests.support import column, get_data_dir


def counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + offset
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_reference_without_python_udfs(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "A ", "é#", "\n", "\r\n", "\t", "|<\x0c"]
    rows = [(n, "".join(rng.choices(fragments, k=n))) for n in range(120)]
    rows += [
        *EDGE_CASE_DOCUMENTS,
        (200, "la " * 20_000),
        (201, "a a a a a"),
        (202, "a a a a a a"),
    ]
    metrics_df = quality.compute_text_metrics(documents(spark, rows))
    actual_df = metrics_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter(
        (row[0], *counts(row[1])) for row in rows
    )
    assert not uses_python_udf(metrics_df)


def test_expectation_maximisation_recovers_rule_accuracies():
    rng = random.Random(0)
    accuracies = [0.95, 0.85, 0.75, 0.65, 0.9]

    def sample_votes(true_label):
        return tuple(
            rng.choices(
                [ABSTAIN, true_label, -true_label], [0.4, accuracy, 1 - accuracy]
            )[0]
            for accuracy in accuracies
        )

    model = quality.fit_label_model(
        Counter(sample_votes(GOOD if n % 10 < 7 else BAD) for n in range(40_000)), 5
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)
    assert model.probability((GOOD, ABSTAIN, BAD, BAD, ABSTAIN)) > 0.5


def test_tolerates_one_failed_rule_but_rejects_low_quality_documents(spark):
    rows = [(n, generate_text(n)) for n in range(60)]
    rows += [(100 + n, generate_text(n).replace(" ", " | ")) for n in range(8)]
    rows += [
        (200, generate_text(200).rstrip(".")),
        (201, generate_text(201, 9)),
        (202, generate_text(202, 30) + " " + generate_text(202, 30)),
    ]
    scored_by_id = collect_by_id(quality.score_quality(documents(spark, rows)))
    assert scored_by_id[200].votes.count(BAD) == 1
    assert [doc_id for doc_id, row in sorted(scored_by_id.items()) if row.kept] == [
        *range(60),
        200,
    ]
    assert [
        doc_id for doc_id, row in sorted(scored_by_id.items()) if row.base_failed
    ] == [201, 202]


def test_predictions_match_unseen_labels(spark):
    data_dir = get_data_dir("sf0.01")
    predictions_df = (
        jobs.quality_verdicts(spark, data_dir)
        .filter("NOT base_failed")
        .select("doc_id", "kept")
    )
    joined_df = predictions_df.join(
        jobs.read_table(spark, data_dir, "labels"), "doc_id"
    )
    assert joined_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.98


def test_filter_preserves_input_columns_and_handles_edge_cases_and_empty_input(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    filtered_df = quality.filter_by_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes and set(
        column(filtered_df, "kept")
    ) == {"extra"}
    assert column(filtered_df, "doc_id") == [None, 903, 904, 904, 905, 2**62]
    assert quality.filter_by_quality(documents(spark, [])).isEmpty()
