"""Secret detection and redaction.

Three plain patterns are always reported: ``assign`` (a value assigned to a name like *password*),
``access`` (a cloud access key) and ``hex`` (a long hexadecimal string). Any other base64 or
hexadecimal text is only a candidate. It is decoded, and reported if it passes structural validation:

- ``private_key``: a key encoding with consistent nested lengths. Certificates and public keys are ignored.
- ``signed_token``: a JSON web token whose signature length matches the algorithm in its header.
- ``basic_auth``: an HTTP credential that decodes to a username and a password.
- ``encoded``: text that contains a secret once decoded.

Each text is scanned in full within its partition, so no shuffle is needed.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, length, struct

from stockflow.llm.key_formats import (
    from_base64,
    decode_hex,
    is_private_key,
    is_signed_token,
)
from stockflow.llm.tables import map_partition_rows

PLAIN_KINDS = ("assign", "access", "hex")
KINDS = (*PLAIN_KINDS, "private_key", "signed_token", "basic_auth", "encoded")

PLACEHOLDER = "[REDACTED]"

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.ASCII,
)
_MIN_VALUE_LENGTH = 6
_AWS_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

# Allow backslashes, since a key's line breaks are escaped inside JSON strings and source files.
_PEM_BLOCK = re.compile(
    r"-----BEGIN ([A-Z0-9 ]+)-----([A-Za-z0-9+/=\s\\]++)-----END \1-----", re.ASCII
)
_LINE_BREAKS = re.compile(r"\s|\\[rn]?")
_BASE64_RUN = re.compile(r"[A-Za-z0-9+/_-]{20,}+={0,2}")
_WRAPPED_BASE64 = re.compile(r"(?:[A-Za-z0-9+/]{60,}+\r?\n)++[A-Za-z0-9+/]*+={0,2}")
_JWT = re.compile(r"e[yw](?<![\w-]..)[\w-]{10,}+\.[\w-]++\.[\w-]++", re.ASCII)
_BASIC_AUTH = re.compile(r"Basic +([A-Za-z0-9+/]{8,}+={0,2})")
_USER_AND_PASSWORD = re.compile(rb"[\w.@+-]{2,}:[\x20-\x7e]{4,}")


class SecretSpan(NamedTuple):
    """A secret's kind and offsets in code points; the end is exclusive."""

    kind: str
    start: int
    end: int


def find_secret_spans(text: str) -> list[SecretSpan]:
    """Return all secret spans, sorted by start and then by :data:`KINDS` order. Different kinds may overlap."""
    spans = {*_find_plain_secrets(text), *_find_validated_secrets(text)}
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _find_plain_secrets(text: str) -> Iterator[SecretSpan]:
    for match in _ASSIGNMENT.finditer(text):
        if len(match[2]) >= _MIN_VALUE_LENGTH:
            yield SecretSpan("assign", *match.span())
    yield from (
        SecretSpan("access", *match.span()) for match in _AWS_ACCESS_KEY.finditer(text)
    )
    yield from (SecretSpan("hex", *match.span()) for match in _HEX.finditer(text))


def _find_validated_secrets(text: str) -> Iterator[SecretSpan]:
    for match in _JWT.finditer(text):
        if is_signed_token(match[0]):
            yield SecretSpan("signed_token", *match.span())
    for match in _BASIC_AUTH.finditer(text):
        if _USER_AND_PASSWORD.fullmatch(from_base64(match[1])):
            yield SecretSpan("basic_auth", *match.span(1))
    offset = 0
    for match in _PEM_BLOCK.finditer(text):
        if is_private_key(from_base64(_LINE_BREAKS.sub("", match[2]))):
            yield from _find_bare_encoded_secrets(text, offset, match.start())
            yield SecretSpan("private_key", *match.span())
            offset = match.end()
    yield from _find_bare_encoded_secrets(text, offset, len(text))


def _find_bare_encoded_secrets(text: str, start: int, end: int) -> Iterator[SecretSpan]:
    """Yield secrets in encoded strings that have no header or prefix, whether single-line or line-wrapped."""
    last_wrapped_end = start
    while run_match := _BASE64_RUN.search(text, start, end):
        wrapped = (
            _WRAPPED_BASE64.match(text, run_match.start(), end)
            if run_match.start() >= last_wrapped_end
            else None
        )
        last_wrapped_end = wrapped.end() if wrapped else last_wrapped_end
        start = run_match.end()
        for match in filter(None, (wrapped, run_match)):
            if kind := _classify_encoded_secret("".join(match[0].split())):
                yield SecretSpan(kind, *match.span())
                start = match.end()
                break


def _classify_encoded_secret(candidate: str) -> str | None:
    for decoded in filter(None, (decode_hex(candidate), from_base64(candidate))):
        if is_private_key(decoded):
            return "private_key"
        # Decoding shortens the text, so the recursion terminates. Ignore hex matches to skip encoded checksums.
        if decoded.isascii() and any(
            span.kind != "hex" for span in find_secret_spans(decoded.decode())
        ):
            return "encoded"
    return None


def redact(text: str, placeholder: str = PLACEHOLDER) -> str:
    """Replace each secret, or group of overlapping secrets, with a single placeholder."""
    parts, offset = [], 0
    for _, start, end in find_secret_spans(text):
        if start >= offset:
            parts += [text[offset:start], placeholder]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, an array of (kind, start, end).

    Rows are scanned independently, so null and duplicate ids are passed through. Null or empty text
    has no spans.
    """
    return map_partition_rows(
        docs.select("doc_id", "text"),
        lambda rows: ((doc_id, find_secret_spans(text or "")) for doc_id, text in rows),
        "doc_id long, spans array<struct<kind: string, start: long, end: long>>",
    )


def redact_secrets(docs: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Return all rows with the secrets in ``text`` redacted. Null text stays null.

    If the ``n_chars`` column is present, it is recomputed for rows whose text changed.
    """

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        """Return the redacted text, or null if it is unchanged."""
        originals = (text.as_py() or "" for text in texts)
        replacements = (
            None if (redacted := redact(text, placeholder)) == text else redacted
            for text in originals
        )
        return pa.array(replacements, pa.string())

    document = col("document")
    redacted_text = col("new")
    updated_document = document.withField(
        "text", coalesce(redacted_text, document["text"])
    )
    if "n_chars" in docs.columns:
        redacted_length = length(redacted_text).cast(docs.schema["n_chars"].dataType)
        updated_document = updated_document.withField(
            "n_chars", coalesce(redacted_length, document["n_chars"])
        )
    scanned_df = docs.select(
        struct("*").alias("document"), redact_udf("text").alias("new")
    )
    return scanned_df.select(updated_document.alias("document")).select("document.*")
