"""Detect private keys and signed tokens by validating their structure rather than measuring entropy."""

import base64
import binascii
import json

# ASN.1 tags, and the bit that marks a constructed element (one with nested elements).
_INTEGER = 0x02
_OCTETS = 0x04
_OID = 0x06
_SEQUENCE = 0x30
_DER_CONSTRUCTED_BIT = 0x20
_MAX_NESTING = 16

# OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_PASSWORD_CIPHERS = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid signature sizes, in bytes, for each JSON Web Signature (JWS) algorithm.
_SIGNATURE_BYTES = {
    **{f"HS{bits}": (bits // 8,) for bits in (256, 384, 512)},
    **{
        f"{padding}{bits}": range(128, 1025, 64)
        for padding in ("RS", "PS")
        for bits in (256, 384, 512)
    },
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes if it is invalid."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), b"-_", validate=True
        )
    except binascii.Error:
        return b""


def decode_hex(text: str) -> bytes:
    try:
        return bytes.fromhex(text)
    except ValueError:
        return b""


def is_private_key(data: bytes) -> bool:
    """Return whether ``data`` is exactly one PKCS #1, PKCS #8, SEC 1, DSA or OpenSSH private key."""
    return (
        _is_openssh_key(data) if data.startswith(_OPENSSH_MAGIC) else _is_der_key(data)
    )


def is_signed_token(token: str) -> bool:
    """Return whether ``header.payload.signature`` declares a known algorithm and has a matching signature size."""
    header, payload, signature = map(from_base64, token.split("."))
    try:
        header_fields = json.loads(header)
    except (ValueError, RecursionError):
        return False
    algorithm = str(header_fields.get("alg")) if isinstance(header_fields, dict) else ""
    return bool(payload) and len(signature) in _SIGNATURE_BYTES.get(algorithm, ())


def _is_der_key(data: bytes) -> bool:
    top_level = _parse_der_elements(data) if data[:1] == bytes([_SEQUENCE]) else None
    if not top_level or len(top_level) > 1 or not top_level[0][1]:
        return False
    tags, values = zip(*_parse_der_elements(top_level[0][1]))
    if tags == (_SEQUENCE, _OCTETS):
        return _parse_algorithm_oid(values[0]).startswith(_PASSWORD_CIPHERS)
    if tags[0] != _INTEGER or values[0] not in (b"\0", b"\1"):
        return False
    if tags[1:3] == (_SEQUENCE, _OCTETS):
        return bool(_parse_algorithm_oid(values[1]) and values[2])
    if tags[1:2] == (_OCTETS,):
        return values[0] == b"\1" and len(values[1]) >= 20
    integers = [int.from_bytes(value) for value in values]
    if tags[:9] == (_INTEGER,) * 9:
        modulus = integers[1]
        prime_product = integers[4] * integers[5]
        return prime_product > 1 and modulus % prime_product == 0
    if tags == (_INTEGER,) * 6:
        prime, subgroup_order = integers[1:3]
        return subgroup_order > 1 and prime % subgroup_order == 1
    return False


def _parse_algorithm_oid(algorithm_identifier: bytes) -> bytes:
    fields = _parse_der_elements(algorithm_identifier)
    return fields[0][1] if fields and fields[0][0] == _OID else b""


def _parse_der_elements(data: bytes, depth: int = 0) -> list[tuple[int, bytes]] | None:
    """Parse consecutive DER elements into (tag, content) pairs, or return None if any nested length is invalid."""
    elements, offset = [], 0
    while offset + 2 <= len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length > 0x80:
            n_length_bytes = length - 0x80
            length = int.from_bytes(data[offset : offset + n_length_bytes])
            offset += n_length_bytes
        content = data[offset : offset + length]
        offset += length
        if tag & _DER_CONSTRUCTED_BIT and (
            depth == _MAX_NESTING or _parse_der_elements(content, depth + 1) is None
        ):
            return None
        elements.append((tag, content))
    return elements if offset == len(data) else None


def _is_openssh_key(data: bytes) -> bool:
    """Validate the OpenSSH format: three cipher and KDF strings, a key count, the public keys and the private section."""

    def skip_strings(offset: int, n_strings: int) -> int:
        while n_strings and offset <= len(data):
            offset = offset + 4 + int.from_bytes(data[offset : offset + 4])
            n_strings = n_strings - 1
        return offset

    offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    n_keys = int.from_bytes(data[offset : offset + 4])
    return n_keys > 0 and skip_strings(offset + 4, n_keys + 1) == len(data)
