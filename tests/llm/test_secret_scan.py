"""Tests for secret scanning. All keys, tokens and passwords are synthetic and grant no access."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, row_counts, documents, get_executed_plan
from wellspark.llm import queries
from wellspark.llm.key_formats import private_key_kind
from wellspark.llm.secret_scan import (
    PREFILTER_PATTERN,
    REGEX_KINDS,
    find_secrets,
    redact_secrets,
    scan,
)


def encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    length = (
        bytes([len(body)])
        if len(body) < 128
        else b"\x82" + len(body).to_bytes(2, "big")
    )
    return bytes([tag]) + length + body


def encode_der_integers(*values: int) -> bytes:
    return b"".join(
        encode_der(2, value.to_bytes(value.bit_length() // 8 + 1, "big"))
        for value in values
    )


def encode_ssh_fields(*values: bytes) -> bytes:
    return b"".join(struct.pack(">I", len(value)) + value for value in values)


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def encode_pem(data: bytes, label: str = "PRIVATE KEY", headers: str = "") -> str:
    body = base64.encodebytes(data).decode()
    return f"-----BEGIN {label}-----\n{headers}{body}-----END {label}-----"


def web_token(header: object, signature_bytes: int = 32) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        b"\xfe" * signature_bytes,
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


P, Q = 2**521 - 1, 2**607 - 1
RSA_ALGORITHM_ID = encode_der(
    0x30, encode_der(6, bytes.fromhex("2a864886f70d010101")), encode_der(5)
)
RSA = encode_der(0x30, encode_der_integers(0, P * Q, 65537, 3, P, Q, 5, 7, 11))
OPENSSH_HEADER = (
    b"openssh-key-v1\0"
    + encode_ssh_fields(b"none", b"none", b"")
    + struct.pack(">I", 1)
)
VALID_KEYS = {
    "rsa_key": RSA,
    "dsa_key": encode_der(0x30, encode_der_integers(0, 6 * P + 1, P, 2, 3, 5)),
    "ec_key": encode_der(
        0x30,
        encode_der_integers(1),
        encode_der(4, b"\xee" * 32),
        encode_der(0xA0, encode_der(6, b"\x2b\x65")),
    ),
    "pkcs8_key": encode_der(
        0x30, encode_der_integers(0), RSA_ALGORITHM_ID, encode_der(4, RSA)
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, b"\xee" * 48),
    ),
    "openssh_key": OPENSSH_HEADER
    + encode_ssh_fields(b"\xee" * 51, b"samesame" + b"\xee" * 64),
}
INVALID_KEYS = {
    "cut short": RSA[:-9],
    "with bytes after it": RSA + b"\xff",
    "wrong factors": encode_der(
        0x30, encode_der_integers(0, P * Q + 2, 65537, 3, P, Q, 5, 7, 11)
    ),
    "inner length wrong": encode_der(
        0x30, encode_der_integers(0), RSA_ALGORITHM_ID, encode_der(4, RSA[:-1])
    ),
    "public key": encode_der(
        0x30,
        RSA_ALGORITHM_ID,
        encode_der(3, b"\0" + encode_der(0x30, encode_der_integers(P * Q, 65537))),
    ),
    "check numbers differ": OPENSSH_HEADER
    + encode_ssh_fields(b"\xee" * 51, b"thisthat" + b"\xee" * 64),
    "noise": hashlib.shake_128(b"noise").digest(300),
}
FRAGMENTS = [
    " ",
    *"""Token ſecret API_KEY passwd = : " ' é 😀 AKIA . - 0a1b2c3d Q7Z8Q7Z8""".split(),
]


def scan_validated_secrets(text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end in scan(text)
        if kind not in REGEX_KINDS
    ]


def reference_regex_spans(
    text: str, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    """Return the spans of regex-detected secrets, using a naive reference implementation."""
    keyword_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    rules = [
        (
            "assign",
            rf"""{keyword_pattern}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize("kind", VALID_KEYS)
def test_detects_valid_keys_in_every_encoding(kind):
    key = VALID_KEYS[kind]
    json_escaped = json.dumps(encode_pem(key)).strip('"')
    line_wrapped = base64.encodebytes(key).decode().strip()
    for encoded in (
        encode_pem(key),
        json_escaped,
        b64(key),
        line_wrapped,
        key.hex(),
        key.hex().upper(),
    ):
        assert scan_validated_secrets(f"é😀 is {encoded}, they say") == [
            (kind, encoded)
        ]


@pytest.mark.parametrize("fault", INVALID_KEYS)
def test_invalid_keys_fail_validation(fault):
    data = INVALID_KEYS[fault]
    assert scan_validated_secrets(f"{encode_pem(data)} {b64(data)} {data.hex()}") == []


def test_encrypted_pem_key_requires_complete_cipher_blocks():
    headers = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{'F0' * 16}\n\n"
    complete, truncated = (
        encode_pem(b"\xee" * size, "RSA PRIVATE KEY", headers) for size in (160, 157)
    )
    assert scan_validated_secrets(f"{complete} {truncated}") == [
        ("encrypted_key", complete)
    ]


def test_jwt_requires_algorithm_and_matching_signature_length():
    valid_tokens = [
        web_token({"alg": "HS256", "typ": "JWT"}),
        web_token({"alg": "RS256"}, 256),
    ]
    invalid_headers = (
        {"alg": "HS512"},
        {"alg": "none"},
        {"typ": "JWT"},
        {"alg": ["HS256"]},
    )
    text = " ".join([*valid_tokens, *map(web_token, invalid_headers)])
    assert scan_validated_secrets(text) == [
        ("signed_token", token) for token in valid_tokens
    ]


def test_detects_secrets_in_nested_encodings():
    encoded = b64(b"db_password = made-up-value")
    nested = b64(encoded.encode().hex().encode())
    benign = b64(b"nothing to see here, only the checksum " + b"ab" * 20)
    findings = scan_validated_secrets(f"{encoded} {benign} {nested}")
    assert findings == [("encoded_secret", encoded), ("encoded_secret", nested)]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_regex_kinds_match_reference_and_prefilter_has_no_false_negatives(text):
    assert [
        span for span in scan(text) if span.kind in REGEX_KINDS
    ] == reference_regex_spans(text)
    assert (
        not scan(text)
        or pc.match_substring_regex(pa.scalar(text.encode()), PREFILTER_PATTERN).as_py()
    )


@settings(max_examples=500, deadline=None)
@given(
    st.sampled_from(list(VALID_KEYS.values())),
    st.integers(0, 60),
    st.binary(max_size=3),
)
def test_corrupted_keys_never_raise(key, offset, replacement):
    assert private_key_kind(key[:offset] + replacement + key[offset + 1 :]) in (
        None,
        *VALID_KEYS,
    )


def test_scans_and_redacts_edge_case_rows_without_shuffle(spark):
    secret_row = (1, f"😀 token='{'ab' * 16}' and {encode_pem(RSA)}!")
    docs = documents(spark, [secret_row, *EDGE_CASE_ROWS]).checkpoint()
    scanned_df = find_secrets(docs)
    assert scanned_df.columns == docs.columns and "Exchange" not in get_executed_plan(
        scanned_df
    )
    [row] = scanned_df.where("size(secrets) > 0").collect()
    assert row.secrets == [
        ("assign", 9, 41),
        ("hex", 9, 41),
        ("rsa_key", 47, 47 + len(encode_pem(RSA))),
    ]
    redacted_row = (1, "😀 token='[REDACTED]' and [REDACTED]!")
    assert row_counts(redact_secrets(docs), "doc_id", "text") == Counter(
        [redacted_row, *EDGE_CASE_ROWS]
    )
    assert (
        find_secrets(docs.limit(0)).count()
        == redact_secrets(docs.limit(0)).count()
        == 0
    )


def test_report_matches_reference_regex_search(spark, medium_source):
    texts = (
        pq.read_table(f"{medium_source}/documents.parquet")
        .to_pandas()
        .set_index("doc_id")
        .text
    )
    rows = queries.secret_findings(spark, medium_source).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = reference_regex_spans(texts[row.doc_id], whole_matches=True)
        expected_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in REGEX_KINDS
        )
        assert (row.base_sha256, row.spans) == (
            hashlib.sha256(expected_spans.encode()).hexdigest(),
            expected_spans,
        )


def test_report_spans_full_assignment_but_applies_min_length_to_value(spark, tmp_path):
    text = f"😀 my_Token = '{'ab' * 12}' password=short"
    pq.write_table(
        pa.table({"doc_id": [1], "text": [text]}), tmp_path / "documents.parquet"
    )
    [row] = queries.secret_findings(spark, str(tmp_path)).collect()
    expected_spans = "assign:5:38,hex:14:38"
    assert tuple(row) == (
        1,
        1,
        0,
        1,
        hashlib.sha256(expected_spans.encode()).hexdigest(),
        expected_spans,
    )
