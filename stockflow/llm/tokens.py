"""Tokenize documents and split the token ids into chunks that fit a training context window."""

import json
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from stockflow.llm.tables import map_partition_rows

# Pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
)

# The tokenizer also splits before the last character of a whitespace run. Doing that first avoids a slow look-ahead.
_WHITESPACE_RUN = re.compile(r"[^\S\x1c-\x1f][^\S\x1c-\x1f]+")

# Bytes that a byte-level vocabulary maps to their own code point; the rest map to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Rank-based BPE merging is quadratic in the length of a word or whitespace run.
_LONG_RUN_CHARS = 2048


class Vocabulary:
    """Wraps a ``tokenizers`` file. Special tokens are never added, but any in the text encode to their own ids."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._ranks = _load_bpe_ranks(config)
        self._special = [token["content"] for token in config["added_tokens"]]
        vocab_size = len(config["model"]["vocab"]) + len(self._special)
        self.id_type = np.dtype("<u2" if vocab_size <= 2**16 else "<u4")

    def encoder(self) -> Callable[[str], np.ndarray]:
        """Return a function that encodes text to token ids.

        Plain byte-level vocabularies use tiktoken, which computes the same ids in a fifth of the time.
        """

        @cache
        def get_tokenizer() -> Tokenizer:
            tokenizer = Tokenizer.from_str(self._definition)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return tokenizer

        fast_encoding = self._ranks and tiktoken.Encoding(
            "vocabulary",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

        def encode(text: str) -> np.ndarray:
            if (
                not fast_encoding
                or _has_long_run(text)
                or any(token in text for token in self._special)
            ):
                return np.array(
                    get_tokenizer().encode(text, add_special_tokens=False).ids,
                    np.uint32,
                )
            split_points = [
                match.end() - 1
                for match in _WHITESPACE_RUN.finditer(text)
                if match.end() < len(text)
            ]
            parts = (
                text[start:end]
                for start, end in pairwise([0, *split_points, len(text)])
            )
            return np.concatenate(
                [
                    fast_encoding.encode_to_numpy(part, disallowed_special=())
                    for part in parts
                ]
            )

        return encode


def _load_bpe_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None if the config is not plain byte-level BPE with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(token["special"] for token in config["added_tokens"])
    )
    if not is_plain_bpe:
        return None
    non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(n): b for n, b in enumerate(non_printable, 256)
    }
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    merged_ids = [model["vocab"][token] for token in merged_tokens]
    if (
        merged_ids != sorted(set(merged_ids))
        or not char_to_byte.keys() <= model["vocab"].keys()
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in (*char_to_byte, *merged_tokens)
    }


def _has_long_run(text: str) -> bool:
    starts = range(0, len(text) - _LONG_RUN_CHARS, _LONG_RUN_CHARS)
    return any(
        " " not in text[start : start + _LONG_RUN_CHARS].strip() for start in starts
    )


def tokenize_and_chunk(
    docs: DataFrame, vocabulary: Vocabulary, window_size: int, end_id: int
) -> DataFrame:
    """Encode each text, append ``end_id``, and split the ids into full windows plus any remainder.

    Each chunk has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``ids_crc32``
    (the checksum of its ids as little-endian 32-bit integers), ``doc_tokens`` and ``ids``, serialised as
    the vocabulary's ``id_type``. Null or empty text yields only ``end_id``, and long texts are not
    truncated. Rows are chunked independently, so null and duplicate ids are passed through.
    """
    id_type = vocabulary.id_type

    def chunk_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        encode = vocabulary.encoder()
        for doc_id, text in rows:
            token_ids = np.append(encode(text or ""), end_id).astype("<u4")
            for start in range(0, len(token_ids), window_size):
                chunk = token_ids[start : start + window_size]
                yield doc_id, start, len(chunk), zlib.crc32(chunk), len(
                    token_ids
                ), chunk.astype(id_type).tobytes()

    return map_partition_rows(
        docs.select("doc_id", "text"),
        chunk_partition,
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary",
    )
