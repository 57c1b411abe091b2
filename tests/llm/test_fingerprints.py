"""Tests that fingerprint collision rates match the weighted Jaccard similarity of the texts."""

import math
import random
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from stockflow.llm import fingerprints
from stockflow.llm.fingerprints import fingerprint_texts, likeness
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    uses_python_udf,
)
from tests.support import column, to_sorted_tuples

# Word counts for pairs of texts. The texts in the first pair contain the same words and differ only in weights.
WORD_COUNT_PAIRS = [
    ([9, 1], [1, 9]),
    ([1], [3]),
    ([5, 2, 0, 1], [4, 2, 3, 1]),
    ([1] * 300 + [50], [2] * 150 + [0] * 150 + [90]),
]


def test_collision_rate_matches_weighted_jaccard_similarity(spark):
    def make_text(counts, trial):
        return " ".join(
            Counter(
                {f"w{trial}x{n}": count for n, count in enumerate(counts)}
            ).elements()
        )

    rows = [
        (1000 * pair_index + trial, make_text(counts, trial), side)
        for pair_index, count_pair in enumerate(WORD_COUNT_PAIRS)
        for side, counts in zip("ab", count_pair)
        for trial in range(150)
    ]
    fingerprints_df = fingerprint_texts(documents(spark, rows), ["doc_id", "source"])
    similarity_df = fingerprints_df.groupBy("doc_id").agg(
        likeness(F.min("fingerprint"), F.max("fingerprint")).alias("share")
    )
    collision_rates = to_sorted_tuples(
        similarity_df.groupBy(expr("doc_id DIV 1000")).avg("share")
    )
    expected = [
        sum(map(min, *count_pair)) / sum(map(max, *count_pair))
        for count_pair in WORD_COUNT_PAIRS
    ]
    assert [rate for _, rate in collision_rates] == pytest.approx(expected, abs=0.02)
    assert not uses_python_udf(similarity_df)


def spark_hash(content: bytes, seed: int = 42) -> int:
    return xxhash.xxh64_intdigest(content, seed)


def brute_force_sample(text, sample_index):
    """Return the sampled (word, level) by applying the consistent weighted sampling formulas to every word."""
    costs = {}
    for word, weight in Counter(text.split()).items():
        hash_bits = spark_hash(
            struct.pack("<Q", sample_index),
            spark_hash(struct.pack("<Q", spark_hash(word.encode()))),
        )
        uniforms = [
            ((hash_bits >> offset) % 2**width + 0.5) / 2**width
            for offset, width in fingerprints._VARIATE_BIT_FIELDS
        ]
        r = -math.log(uniforms[0] * uniforms[1])
        c = -math.log(uniforms[2] * uniforms[3])
        beta = -math.log(uniforms[1]) / r
        level = math.floor(math.log(weight) / r + beta)
        costs[word, level] = c / math.exp(r * (level - beta + 1))
    return min(costs, key=costs.get)


def test_sample_collisions_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        " ".join(
            rng.choices(
                generate_text(0, 12).split(), range(1, 13), k=rng.randint(1, 200)
            )
        )
        for _ in range(60)
    ]
    doc_fingerprints = column(
        fingerprint_texts(documents(spark, enumerate(texts)), samples=16), "fingerprint"
    )
    for sample_index in range(16):
        actual = [
            fingerprint[6 * sample_index : 6 * sample_index + 6]
            for fingerprint in doc_fingerprints
        ]
        expected = [brute_force_sample(text, sample_index) for text in texts]
        assert (
            len(set(actual))
            == len(set(expected))
            == len(set(zip(actual, expected)))
            > 1
        )


def test_pruning_high_cost_words_does_not_change_samples(spark, monkeypatch):
    rng = random.Random(0)
    docs_df = documents(
        spark,
        [
            (n, " ".join(rng.choices(generate_text(n, 300).split(), k=20 * n)))
            for n in range(60)
        ],
    )
    with_pruning = to_sorted_tuples(fingerprint_texts(docs_df, samples=16))
    monkeypatch.setattr(fingerprints, "_HIGHEST_COST", 1e12)
    assert to_sorted_tuples(fingerprint_texts(docs_df, samples=16)) == with_pruning
    assert (
        to_sorted_tuples(fingerprint_texts(docs_df, samples=16, seed=1)) != with_pruning
    )


def test_handles_edge_cases_and_empty_input(spark):
    long_suffix_rows = [(907, generate_text(903, 30_000) + " end" * 30_000)]
    rows = to_sorted_tuples(
        fingerprint_texts(
            documents(spark, EDGE_CASE_DOCUMENTS + long_suffix_rows), samples=16
        )
    )
    fingerprint_by_id = dict(rows)
    assert len(rows) == len(fingerprint_by_id) == len(EDGE_CASE_DOCUMENTS)
    assert (
        fingerprint_by_id[-5]
        == fingerprint_by_id[901]
        == fingerprint_by_id[902]
        == "0" * 96
    )
    assert (
        fingerprint_by_id[905] == fingerprint_by_id[2**62] != fingerprint_by_id[None]
        and fingerprint_by_id[903] != fingerprint_by_id[907]
    )
    assert fingerprint_texts(documents(spark, []), samples=4).isEmpty()
