"""Structural validation of private keys and signed JSON Web Tokens (JWTs)."""

from __future__ import annotations

import base64
import json

# ASN.1 DER tags, and the bit that marks a constructed (nested) type.
INTEGER = 0x02
OCTETS = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
DER_CONSTRUCTED_BIT = 0x20
MAX_NESTING_DEPTH = 12

# OID prefixes for password-based encryption in PKCS #5 and PKCS #12.
PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)

# Private scalars of the standard elliptic curves have 160 to 521 bits.
EC_KEY_BYTES = range(20, 67)

OPENSSH_MAGIC = b"openssh-key-v1\0"
OPENSSH_TAG_BYTES = (0, 16)

# Valid signature sizes, in bytes, for each JSON Web Signature algorithm.
SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **dict.fromkeys(
        ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), range(128, 2049)
    ),
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not. Raise ``ValueError`` on invalid input."""
    unpadded = text.rstrip("=")
    return base64.b64decode(unpadded + "=" * (-len(unpadded) % 4), "-_", validate=True)


def _parse_der(data: bytes, depth: int = 0) -> list[tuple[int, bytes | list]]:
    """Recursively parse DER into ``(tag, value)`` pairs. Declared lengths must match exactly."""
    if depth > MAX_NESTING_DEPTH:
        raise ValueError("Nested more deeply than any key")
    elements, offset = [], 0
    while offset < len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length & 0x80:
            num_length_bytes = length & 0x7F
            length = int.from_bytes(data[offset : offset + num_length_bytes], "big")
            offset += num_length_bytes
        if offset + length > len(data):
            raise ValueError("An element is longer than its container")
        value = data[offset : offset + length]
        elements.append(
            (tag, _parse_der(value, depth + 1) if tag & DER_CONSTRUCTED_BIT else value)
        )
        offset += length
    return elements


def _der_key_kind(data: bytes) -> str | None:
    [(_, fields)] = _parse_der(data)
    tags = [tag for tag, _ in fields]
    values = [value for _, value in fields]
    integers = [int.from_bytes(value, "big") for tag, value in fields if tag == INTEGER]
    if tags[:9] == [INTEGER] * 9:
        version, modulus, _, _, p, q = integers[:6]
        has_valid_factors = min(p, q) > 1 and modulus > 0 and modulus % (p * q) == 0
        return "rsa_key" if version <= 1 and has_valid_factors else None
    if tags == [INTEGER] * 6:
        version, p, q = integers[:3]
        return "dsa_key" if version == 0 and p > q > 1 and (p - 1) % q == 0 else None
    if tags[:2] == [INTEGER, OCTETS]:
        return "ec_key" if integers[0] == 1 and len(values[1]) in EC_KEY_BYTES else None
    if tags[:3] == [INTEGER, SEQUENCE, OCTETS]:
        (algorithm_tag, _), *_ = values[1]
        [(inner_tag, _)] = _parse_der(values[2])
        wraps_key = inner_tag in (INTEGER, OCTETS) or private_key_kind(values[2])
        return (
            "pkcs8_key"
            if integers[0] <= 1 and algorithm_tag == OBJECT_ID and wraps_key
            else None
        )
    if tags == [SEQUENCE, OCTETS]:
        (scheme_tag, scheme), *_ = values[0]
        is_encrypted = scheme_tag == OBJECT_ID and scheme.startswith(PBE_OID_PREFIXES)
        return "encrypted_key" if is_encrypted else None
    return None


def _read_ssh_field(data: bytes) -> tuple[bytes, bytes]:
    """Read a length-prefixed field and return it with the remaining bytes."""
    end = 4 + int.from_bytes(data[:4], "big")
    if end > len(data):
        raise ValueError("A field is longer than the key")
    return data[4:end], data[end:]


def _openssh_key_kind(data: bytes) -> str | None:
    cipher, rest = _read_ssh_field(data.removeprefix(OPENSSH_MAGIC))
    _kdf_name, rest = _read_ssh_field(rest)
    _kdf_options, rest = _read_ssh_field(rest)
    key_count = int.from_bytes(rest[:4], "big")
    rest = rest[4:]
    _public_key, rest = _read_ssh_field(rest)
    private_section, auth_tag = _read_ssh_field(rest)
    # An unencrypted private section starts with two identical check integers.
    is_valid = len(private_section) > 8 and (
        cipher != b"none" or private_section[:4] == private_section[4:8]
    )
    return (
        "openssh_key"
        if key_count == 1 and is_valid and len(auth_tag) in OPENSSH_TAG_BYTES
        else None
    )


def private_key_kind(data: bytes) -> str | None:
    """Return the private key type, or None for other data, including public keys and certificates."""
    try:
        if data.startswith(OPENSSH_MAGIC):
            return _openssh_key_kind(data)
        return _der_key_kind(data) if data.startswith(bytes([SEQUENCE])) else None
    except ValueError:
        return None


def is_signed_token(token: str) -> bool:
    """Check that a JWT declares a known algorithm and has a signature of the expected length."""
    try:
        header, _, signature = map(decode_base64, token.split("."))
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return False
    algorithm = str(fields.get("alg")) if isinstance(fields, dict) else None
    return len(signature) in SIGNATURE_BYTES.get(algorithm, ())
