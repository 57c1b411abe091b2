"""Tests that sequence packing preserves token IDs exactly and adds little padding."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from tokenizers import Tokenizer

from stockflow.llm import jobs, layouts
from stockflow.llm.packing import assemble_sequences, pack_pieces
from stockflow.llm.tokens import Vocabulary, tokenize_and_chunk
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import get_data_dir


def get_tokenizer_path(filename=jobs.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def load_reference_encoder(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(name):
    rng = random.Random(0)
    fragments = [
        *" \n\t\r\x0b\x1c\x85  ᠎\0é中😀٣²́.!",
        "  ",
        "the",
        "'s",
        "'LL",
        "42",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(8000)] + [
        "x" * 50_000,
        " " * 50_000 + "a",
    ]
    encode = Vocabulary(get_tokenizer_path(name)).encoder()
    reference_encode = load_reference_encoder(get_tokenizer_path(name))
    assert [encode(text).tolist() for text in texts] == list(
        map(reference_encode, texts)
    )


def test_enumerates_all_size_combinations_up_to_max_depth():
    sizes = [1, 2, 4, 5, 9]
    expected = [
        list(row)
        for row in combinations_with_replacement([0, *sizes], 3)
        if sum(row) == 10
    ]
    assert (
        layouts.enumerate_size_combinations(np.array(sizes), 10, 3).tolist() == expected
    )


@pytest.mark.parametrize("seed", range(5))
def test_combination_counts_satisfy_kkt_conditions(seed):
    histogram = np.append(
        0,
        np.random.default_rng(seed).integers(0, 1000, 24)
        // np.arange(1, 25) ** (seed % 3),
    )
    size_combinations = layouts.enumerate_size_combinations(
        np.flatnonzero(histogram), 24, 3
    )
    packing_matrix = np.array(
        [np.bincount(row, minlength=25)[1:] for row in size_combinations]
    )
    counts = layouts.solve_combination_counts(size_combinations, histogram)
    negative_gradient = packing_matrix @ (histogram[1:] - counts @ packing_matrix)
    assert (
        counts.min() >= 0
        and negative_gradient.max() < 1e-4
        and np.abs(negative_gradient[counts > 0]).max() < 1e-4
    )


def test_least_squares_fills_windows_that_greedy_packing_cannot():
    histogram = {4: 1000, 3: 2000}
    assert layouts.find_exact_fit_layouts(histogram, 10, 3) == [({4: 1, 3: 2}, 1000)]
    assert (
        sum(layout.windows for layout in layouts.best_fit_decreasing(histogram, 10))
        == 1167
    )


@pytest.mark.parametrize("window", [64, 300])
def test_edge_case_documents_round_trip_through_packing(spark, window):
    rows = [*EDGE_CASE_DOCUMENTS, *((n, generate_text(n, n % 40)) for n in range(300))]
    vocabulary = jobs.load_default_vocabulary()
    encode = load_reference_encoder(get_tokenizer_path())
    packed_df = pack_pieces(
        tokenize_and_chunk(documents(spark, rows), vocabulary, window, end_id=1), window
    )
    sequences = assemble_sequences(packed_df, vocabulary, window, pad_id=7).collect()
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))

    unpacked_tokens = Counter()
    for sequence in sequences:
        token_ids, offset = np.frombuffer(sequence.ids, vocabulary.id_type).tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            unpacked_tokens.update(
                (piece.doc_id, piece.start + n, token_ids[offset + n])
                for n in range(piece.length)
            )
            offset += piece.length
        assert offset <= window and token_ids[offset:] == (
            [] if offset.bit_count() == 1 else [7] * (window - offset)
        )
    assert unpacked_tokens == Counter(
        (row[0], n, token_id)
        for row in rows
        for n, token_id in enumerate([*encode(row[1]), 1])
    )


def test_job_produces_valid_checksums_and_minimal_padding(spark):
    data_dir = get_data_dir("sf0.01")
    encode = load_reference_encoder(get_tokenizer_path())
    token_ids_by_doc = {
        doc.doc_id: [*encode(doc.text), 1]
        for doc in jobs.read_table(spark, data_dir, "documents").collect()
    }
    sequence_lengths = defaultdict(int)
    for piece in jobs.packed_pieces(spark, data_dir).orderBy("offset").collect():
        token_ids = np.array(token_ids_by_doc[piece.doc_id], "<u4")
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(token_ids[piece.start :][: piece.length]),
            len(token_ids),
        )
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= jobs.CONTEXT_LENGTH
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, token_ids_by_doc.values()))
        > 0.99 * jobs.CONTEXT_LENGTH * len(sequence_lengths)
    )


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert pack_pieces(
        tokenize_and_chunk(documents(spark, []), jobs.load_default_vocabulary(), 64, 1),
        64,
    ).isEmpty()
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS start, 65 AS length"), 64)
