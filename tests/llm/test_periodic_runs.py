"""Tests that periodic run detection matches a brute-force search over all periods."""

import random
from itertools import groupby, product
from os.path import commonprefix

import numpy as np
import pytest

from stockflow.llm.periodic_runs import (
    RepetitionThresholds,
    collapse_runs,
    find_runs,
    find_runs_in_sequence,
    most_repeated_run,
)
from stockflow.llm.suffix_tree import SuffixTree
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    collect_by_id,
    documents,
    generate_text,
    split_words,
)
from tests.support import to_sorted_tuples


def brute_force_periodic_runs(words, thresholds=RepetitionThresholds()):
    period_by_span = {}
    for period in range(1, int(len(words) / thresholds.min_exponent) + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            count = len(list(group))
            if is_match and count + period >= max(
                thresholds.min_words, thresholds.min_exponent * period
            ):
                period_by_span.setdefault((start, count + period), period)
            start += count
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed(words, runs):
    dropped_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return " ".join(
        word for index, word in enumerate(words) if index not in dropped_indices
    )


def generate_repetitive_words(seed):
    """Generate a word list with nested repeats from a small vocabulary."""
    rng, words = random.Random(seed), []
    while len(words) < 120:
        words += rng.choices("abcé", k=rng.randint(1, 3))
        words += (words[-rng.randint(1, len(words)) :] * 5)[: rng.randint(0, 40)]
    return words


def test_longest_common_extensions_match_brute_force():
    for seed in range(30):
        symbols = list(map(ord, generate_repetitive_words(seed)))[:60]
        pairs = [
            (a, b) for a, b in product(range(len(symbols) + 1), repeat=2) if a != b
        ]
        expected = [len(commonprefix([symbols[a:], symbols[b:]])) for a, b in pairs]
        assert (
            SuffixTree(symbols).common_lengths(*np.array(pairs).T).tolist() == expected
        )


def test_runs_match_brute_force_for_all_short_sequences():
    thresholds = RepetitionThresholds(min_words=2, min_exponent=2)
    for alphabet, max_length in (("ab", 11), ("abc", 7)):
        for words in (
            words
            for size in range(max_length + 1)
            for words in product(alphabet, repeat=size)
        ):
            assert find_runs_in_sequence(
                words, thresholds
            ) == brute_force_periodic_runs(words, thresholds)


@pytest.mark.parametrize(
    "repetition",
    [RepetitionThresholds(), RepetitionThresholds(min_words=3, min_exponent=2.5)],
)
def test_finds_and_collapses_nested_and_overlapping_runs(spark, repetition):
    words_by_id = {seed: generate_repetitive_words(seed) for seed in range(200)}
    actual = collect_by_id(
        find_runs(
            documents(
                spark, [(n, "\t \n".join(words)) for n, words in words_by_id.items()]
            ),
            repetition,
        )
    )
    for doc_id, words in words_by_id.items():
        runs = brute_force_periodic_runs(words, repetition)
        assert (list(map(tuple, actual[doc_id].runs)), actual[doc_id].collapsed) == (
            runs,
            collapsed(words, runs),
        )


def test_collapse_runs_drops_repeats_and_preserves_whitespace(spark):
    formatted_text = (
        "  Titre é\n\n" + "- buy now\n" * 5 + "\nso" + " so" * 6 + "\tends\x1cit \n"
    )
    words_by_id = {seed: generate_repetitive_words(seed) for seed in range(50)}
    docs_df = documents(
        spark,
        [
            (-1, formatted_text),
            *((n, "\n".join(words)) for n, words in words_by_id.items()),
        ],
    )
    actual = collect_by_id(
        collapse_runs(docs_df.selectExpr("*", "bigint(length(text)) AS n_chars"))
    )
    assert actual[-1].text == "  Titre é\n\n- buy now\n\nso\tends\x1cit \n"
    for doc_id, words in words_by_id.items():
        assert actual[doc_id].text == collapsed(
            words, brute_force_periodic_runs(words)
        ).replace(" ", "\n")
    assert all(row.n_chars == len(row.text) for row in actual.values())


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []])
def test_collapse_runs_leaves_rows_without_runs_unchanged(spark, rows):
    docs_df = documents(spark, rows)
    collapsed_df = collapse_runs(docs_df)
    assert collapsed_df.dtypes == docs_df.dtypes and to_sorted_tuples(
        collapsed_df
    ) == to_sorted_tuples(docs_df)


def test_handles_deep_suffix_trees_and_long_periods():
    assert find_runs_in_sequence(["a"] * 100_000) == [(0, 100_000, 1)]
    passage = generate_text(1, 20_000).split()
    assert find_runs_in_sequence(["start", *passage * 4, "end"]) == [
        (1, 80_000, 20_000)
    ]
    assert find_runs_in_sequence(["start", *(passage * 4)[:-1], "end"]) == []


def test_most_repeated_run_breaks_ties_by_earliest_start(spark):
    texts = ["x y " * 4 + "a " * 6 + "b c " * 6, "A a " * 3]
    most_repeated_df = find_runs(documents(spark, enumerate(texts))).select(
        "doc_id", most_repeated_run("runs")
    )
    assert to_sorted_tuples(most_repeated_df) == [
        (0, {"start": 8, "length": 6, "period": 1}),
        (1, None),
    ]


def test_handles_edge_cases_and_empty_input(spark):
    expected = [
        (doc_id, len(split_words(text)), [], " ".join(split_words(text)))
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert sorted(
        to_sorted_tuples(find_runs(documents(spark, EDGE_CASE_DOCUMENTS))), key=str
    ) == sorted(expected, key=str)
    assert find_runs(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        RepetitionThresholds(min_exponent=1.5)
