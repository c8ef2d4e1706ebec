"""Credential detection and redaction in a single pass, without a shuffle.

Three kinds are detected by regex alone: a value assigned to a name such as ``password``
(``assign``), an access key id (``access``) and a long hexadecimal string (``hex``). All other
kinds are reported only after the candidate has been decoded and its structure validated:

- ``rsa_key``, ``dsa_key``, ``ec_key``, ``pkcs8_key``, ``encrypted_key`` and ``openssh_key``,
  encoded as PEM, bare base64 or hexadecimal;
- ``signed_token``, a JSON Web Token;
- ``encoded_secret``, base64 or hexadecimal that decodes to text containing a secret.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from wellspark.llm.documents import text_bytes
from wellspark.llm.key_formats import decode_base64, is_signed_token, private_key_kind
from wellspark.llm.workers import make_batched_udf

SECRET_NAMES = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = (
    rf"""(?ai)(?:{SECRET_NAMES})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)

# Kinds detected by regex alone: (pattern that captures the secret, minimum secret length).
REGEX_KINDS = {
    "assign": (re.compile(ASSIGNMENT_PATTERN), 6),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}

PEM_BLOCK = re.compile(
    r"-----BEGIN ([A-Z0-9 ]{0,20}PRIVATE KEY)-----(?P<body>[^-]*(?:-[^-]+)*)-----END \1-----"
)
PEM_CIPHER_HEADER = re.compile(
    r"Proc-Type: 4,ENCRYPTED\s+DEK-Info: [A-Z0-9-]+,[0-9A-F]{16,32}\s"
)
CIPHER_BLOCK_BYTES = 8
ESCAPED_LINE_BREAK = re.compile(r"\\[rn]")

JWT_PATTERN = re.compile(r"(?a)(?<![\w-])e[wy][\w-]{10,}\.[\w-]*\.[\w-]{43,}")
BASE64_LINES = re.compile(
    r"(?<![A-Za-z0-9+/])(?:[A-Za-z0-9+/]{60,}\r?\n)+[A-Za-z0-9+/]+={0,2}"
)
BASE64_RUN = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
HEX_RUN = re.compile(r"[0-9A-Fa-f]{24,}")

# Every secret contains a match for this pattern, so texts without one skip the Python scan.
PREFILTER_PATTERN = rf"(?i:{SECRET_NAMES})|PRIVATE KEY|[A-Za-z0-9+/_-]{{20}}"

# Maximum depth to which nested encodings are decoded.
MAX_ENCODING_LAYERS = 3

SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _classify_decoded(data: bytes, layers: int) -> str | None:
    if kind := private_key_kind(data):
        return kind
    # Ignore hex matches: an encoded checksum is not evidence of a secret.
    contains_secret = any(
        span.kind != "hex" for span in scan(data.decode(), layers - 1)
    )
    return "encoded_secret" if contains_secret else None


def _validate_pem(match: re.Match, layers: int) -> str | None:
    body, encrypted = PEM_CIPHER_HEADER.subn(
        "", ESCAPED_LINE_BREAK.sub("\n", match["body"])
    )
    data = decode_base64("".join(body.split()))
    if encrypted:
        return "encrypted_key" if data and len(data) % CIPHER_BLOCK_BYTES == 0 else None
    return _classify_decoded(data, layers)


def _validate_jwt(match: re.Match, layers: int) -> str | None:
    return "signed_token" if is_signed_token(match[0]) else None


def _validate_base64(match: re.Match, layers: int) -> str | None:
    return _classify_decoded(decode_base64("".join(match[0].split())), layers)


def _validate_hex(match: re.Match, layers: int) -> str | None:
    return _classify_decoded(bytes.fromhex(match[0]), layers)


# Enclosing formats run first. Validated matches are masked so their parts are not reported again.
PATTERN_VALIDATORS = (
    (PEM_BLOCK, _validate_pem),
    (JWT_PATTERN, _validate_jwt),
    (BASE64_LINES, _validate_base64),
    (BASE64_RUN, _validate_base64),
    (HEX_RUN, _validate_hex),
)


def _find_validated_spans(text: str, layers: int) -> Iterator[Span]:
    for pattern, validate in PATTERN_VALIDATORS:
        segments, last_end = [], 0
        for match in pattern.finditer(text):
            try:
                kind = validate(match, layers)
            except ValueError:
                continue
            if kind:
                yield Span(kind, *match.span())
                segments += text[last_end : match.start()], " " * len(match[0])
                last_end = match.end()
        text = "".join([*segments, text[last_end:]])


def scan(
    text: str, layers: int = MAX_ENCODING_LAYERS, with_names: bool = False
) -> list[Span]:
    """Return secret spans sorted by start. Ties follow ``REGEX_KINDS``, with validated kinds last."""
    spans = [
        Span(kind, *match.span(0 if with_names else 1))
        for kind, (pattern, min_length) in REGEX_KINDS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    if layers:
        spans += _find_validated_spans(text, layers)
    return sorted(spans, key=lambda span: span.start)


def _prefilter_texts(texts: pa.Array) -> list[str]:
    """Decode the texts, substituting an empty string for any that cannot contain a secret."""
    candidates = pc.if_else(
        pc.match_substring_regex(texts, PREFILTER_PATTERN), texts, b""
    )
    return [text.decode(errors="replace") for text in candidates.to_pylist()]


def _redact(text: str, placeholder: str) -> str | None:
    """Replace each secret with a placeholder, merging overlaps. Return None if there are none."""
    segments, last_end = [], 0
    for span in scan(text):
        if span.start >= last_end:
            segments.append(text[last_end : span.start])
        last_end = max(last_end, span.end)
    return placeholder.join([*segments, text[last_end:]]) if segments else None


def find_secrets(docs: DataFrame, with_names: bool = False) -> DataFrame:
    """Add a ``secrets`` column of ``kind``, ``start`` and ``end`` structs, ordered as in ``scan``.

    Offsets are zero-based code point positions, and ends are exclusive. Spans of different kinds
    may overlap. All rows are preserved, including duplicates, and null or empty text yields an
    empty list. An ``assign`` span covers only the value, unless ``with_names`` is set, in which
    case it covers the whole assignment starting at the name.
    """

    def scan_batch(texts: pa.Array) -> list[list[Span]]:
        return [
            scan(text, with_names=with_names) if text else []
            for text in _prefilter_texts(texts)
        ]

    return docs.withColumn(
        "secrets",
        make_batched_udf(docs.sparkSession, scan_batch, SPANS_TYPE)(text_bytes()),
    )


def redact_secrets(docs: DataFrame, placeholder: str = "[REDACTED]") -> DataFrame:
    """Redact every secret in ``text``. All rows are preserved; null or clean text is unchanged."""

    def redact_batch(texts: pa.Array) -> list[str | None]:
        return [
            _redact(text, placeholder) if text else None
            for text in _prefilter_texts(texts)
        ]

    redacted_text = make_batched_udf(docs.sparkSession, redact_batch, pa.string())(
        text_bytes()
    )
    return docs.withColumn("text", coalesce(redacted_text, "text"))
