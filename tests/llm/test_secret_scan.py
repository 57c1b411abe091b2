"""Test secret detection by pattern matching and structural validation. All credentials are fake."""

import base64
import hashlib
import json
import random
import re

import pytest
from pyspark.sql.functions import lit

from stockflow.llm import jobs
from stockflow.llm.secret_scan import (
    PLAIN_KINDS,
    redact,
    redact_secrets,
    scan_secrets,
    find_secret_spans,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, collect_by_id, documents
from tests.support import get_data_dir, to_sorted_tuples


def encode_der(tag, *parts):
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def integers(*values):
    return [
        encode_der(0x02, value.to_bytes(value.bit_length() // 8 + 1))
        for value in values
    ]


def encoded(data):
    return base64.b64encode(data).decode()


def encode_pem(label, data):
    return f"-----BEGIN {label}-----\n{base64.encodebytes(data).decode()}-----END {label}-----"


def make_jwt(algorithm, signature_length):
    parts = [
        json.dumps({"alg": algorithm}).encode(),
        b'{"sub":"nobody"}',
        bytes(range(signature_length)),
    ]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def encode_ssh_strings(*parts):
    return b"".join(len(part).to_bytes(4) + part for part in parts)


P, Q = 2**521 - 1, 2**607 - 1
RSA = encode_der(0x30, *integers(0, P * Q, 65537, 5, P, Q, 7, 11, 13))
PKCS8_KEY_DER = encode_der(
    0x30,
    *integers(0),
    encode_der(0x30, encode_der(0x06, b"\x2b\x65\x70")),
    encode_der(0x04, encode_der(0x04, bytes(range(32)))),
)
EC_KEY_DER = encode_der(
    0x30,
    *integers(1),
    encode_der(0x04, bytes(range(32))),
    encode_der(0xA0, encode_der(0x06, b"\x2b\x81\x04\x00\x0a")),
)
PUBLIC = encode_der(
    0x30,
    encode_der(0x30, encode_der(0x06, b"\x2b\x65\x70")),
    encode_der(0x03, bytes(range(33))),
)
OPENSSH = (
    b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_ssh_strings(b"a" * 51, b"b" * 90)
)


@pytest.mark.parametrize(
    "kind, secret",
    [
        ("private_key", encode_pem("RSA PRIVATE KEY", RSA)),
        ("private_key", encode_pem("PRIVATE KEY", PKCS8_KEY_DER).replace("\n", "\\n")),
        ("private_key", encode_pem("OPENSSH PRIVATE KEY", OPENSSH)),
        ("private_key", base64.encodebytes(RSA).decode().strip()),
        ("private_key", encoded(EC_KEY_DER)),
        (
            "private_key",
            encode_der(0x30, *integers(1), encode_der(0x04, b"\xab" * 32))
            .hex()
            .upper(),
        ),
        ("signed_token", make_jwt("HS256", 32)),
        ("signed_token", make_jwt("RS256", 256)),
        ("encoded", encoded(b"db password = madeup-value")),
        ("encoded", encoded(encoded(make_jwt("ES256", 64).encode()).encode())),
    ],
    ids=lambda value: value[:24],
)
def test_reports_well_formed_secrets_with_code_point_offsets(kind, secret):
    assert find_secret_spans(f"😀é {secret} end") == [(kind, 3, 3 + len(secret))]


@pytest.mark.parametrize(
    "lookalike",
    [
        encode_pem("PUBLIC KEY", PUBLIC),
        encode_pem("RSA PRIVATE KEY", RSA[:-1]),
        encode_pem(
            "RSA PRIVATE KEY",
            encode_der(0x30, *integers(0, P * Q + 2, 65537, 5, P, Q, 7, 11, 13)),
        ),
        encode_pem("OPENSSH PRIVATE KEY", OPENSSH + b"x"),
        encoded(EC_KEY_DER.replace(b"\x06\x05", b"\x06\x06")),
        make_jwt("HS256", 31),
        make_jwt("made-up", 32),
        encoded(b"just an ordinary sentence, encoded"),
        "Basic understanding",
        "Z" * 300_000,
        "ey" * 100_000,
        ("Zz" * 32 + "\n") * 5_000,
    ],
    ids=lambda value: value[:24],
)
def test_ignores_secret_lookalikes(lookalike):
    assert find_secret_spans(lookalike) == []


def test_random_bytes_produce_no_false_positives():
    rng = random.Random(0)
    assert not any(
        find_secret_spans(encoded(b"\x30" + rng.randbytes(rng.randrange(15, 90))))
        for _ in range(5000)
    )


def test_overlapping_secrets_are_redacted_once():
    text = f"a token={'ab' * 15} b Basic {encoded(b'someone:madeup')} c"
    assert redact(text) == "a [REDACTED] b Basic [REDACTED] c"


def find_reference_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", m)
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def test_plain_patterns_match_regex_and_length_filter_reference():
    rng = random.Random(0)
    fragments = [
        "Token",
        "toKen",
        "api_key",
        "=",
        ":",
        " ",
        '"',
        "AKIA",
        "ABCD1234",
        "0123456789ab",
        "x",
        "é",
    ]
    for _ in range(3000):
        text = "".join(rng.choices(fragments, k=25))
        assert [
            span for span in find_secret_spans(text) if span.kind in PLAIN_KINDS
        ] == find_reference_spans(text)


def test_job_reports_span_counts_digest_and_list(spark):
    findings_by_id = collect_by_id(jobs.secret_findings(spark, get_data_dir("sf0.01")))
    for doc in jobs.read_table(spark, get_data_dir("sf0.01"), "documents").collect():
        spans = find_reference_spans(doc.text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in PLAIN_KINDS]
        assert findings_by_id[doc.doc_id] == (
            doc.doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )


def test_handles_edge_cases_and_empty_input(spark):
    clean_df = documents(spark, EDGE_CASE_DOCUMENTS)
    assert to_sorted_tuples(redact_secrets(clean_df)) == to_sorted_tuples(clean_df)
    assert [row.spans for row in scan_secrets(clean_df).collect()] == [[]] * len(
        EDGE_CASE_DOCUMENTS
    )
    with_secret_df = documents(
        spark, [(1, "é " * 100_000 + "password=madeup1")]
    ).withColumn("n_chars", lit(0))
    (row,) = redact_secrets(with_secret_df).collect()
    assert (row.text, row.n_chars, row.new) == (
        "é " * 100_000 + "[REDACTED]",
        200_010,
        "extra",
    )
    assert (
        scan_secrets(documents(spark, [])).isEmpty()
        and redact_secrets(documents(spark, [])).isEmpty()
    )
