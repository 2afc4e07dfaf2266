"""Structural validation of encoded private keys and signed tokens."""

import base64
import binascii
import json
import re

# DER tag patterns for each private key format: PKCS #1 (RSA), DSA, SEC 1 (elliptic curve), PKCS #8, and
# encrypted PKCS #8. Brackets denote a SEQUENCE; 02 is INTEGER, 04 OCTET STRING and 06 OBJECT IDENTIFIER.
_KEY_FIELDS = (
    r"(02){9}(\[.*\])?",
    "(02){6}",
    "0204(a0|a1|a0a1)",
    r"02\[06.*\]04(a0)?(81|a1)?",
    r"\[06.+\]04",
)
_KEY_STRUCTURES = re.compile(rf"\[({'|'.join(_KEY_FIELDS)})\]")
_DER_SEQUENCE_TAG = 0x30
_MAX_DEPTH = 8
_MIN_KEY_BYTES = 48
_DIGEST_STRUCTURE = "[[0605]04]"

_OPENSSH_MAGIC = b"openssh-key-v1\0"
_PGP_SECRET_KEY_TAG = 5

# Signature lengths in bytes for each JSON Web Signature algorithm. RSA signature length equals the key size.
_SIGNATURE_BYTES = {
    "HS256": {32},
    "HS384": {48},
    "HS512": {64},
    "ES256": {64},
    "ES256K": {64},
    "ES384": {96},
    "ES512": {132},
    "EdDSA": {64, 114},
    **{
        f"{scheme}{bits}": {128, 256, 384, 512, 1024}
        for scheme in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding. Return empty bytes if it is not valid base64."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars="-_", validate=True
        )
    except binascii.Error:
        return b""


def is_private_key(data: bytes) -> bool:
    """Return whether ``data`` is exactly one DER, OpenSSH or OpenPGP private key with consistent length fields."""
    if len(data) < _MIN_KEY_BYTES:
        return False
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _is_openssh_key(data)
        if data[0] == _DER_SEQUENCE_TAG:
            structure = _parse_der_structure(memoryview(data), _MAX_DEPTH)
            return structure != _DIGEST_STRUCTURE and bool(
                _KEY_STRUCTURES.fullmatch(structure)
            )
        return _is_pgp_key(data)
    except (IndexError, ValueError):
        return False


def is_signed_token(token: str) -> bool:
    """Return whether a ``header.payload.signature`` token has a valid signature length for its declared algorithm."""
    header, _, signature = token.split(".")
    try:
        fields = json.loads(decode_base64(header))
    except (ValueError, RecursionError):
        return False
    algorithm = fields.get("alg") if isinstance(fields, dict) else None
    return isinstance(algorithm, str) and len(
        decode_base64(signature)
    ) in _SIGNATURE_BYTES.get(algorithm, ())


def _parse_der_structure(data: memoryview, max_depth: int) -> str:
    """Return the DER tags in ``data`` as a hex string, with the contents of each SEQUENCE in brackets."""
    parts = []
    while data:
        tag, length, start = data[0], data[1], 2
        if length & 0x80:
            start += length & 0x7F
            length = int.from_bytes(data[2:start])
        if start + length > len(data) or not max_depth:
            raise ValueError("a value overruns its container")
        content = data[start : start + length]
        data = data[start + length :]
        parts.append(
            f"[{_parse_der_structure(content, max_depth - 1)}]"
            if tag == _DER_SEQUENCE_TAG
            else f"{tag:02x}"
        )
    return "".join(parts)


def _is_openssh_key(data: bytes) -> bool:
    """Check the OpenSSH key layout: cipher, KDF, KDF options, a key count of 1, public key and private key."""

    def skip_fields(offset: int, num_fields: int) -> int:
        for _ in range(num_fields):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
        return offset

    offset = skip_fields(len(_OPENSSH_MAGIC), 3)
    return int.from_bytes(data[offset : offset + 4]) == 1 and skip_fields(
        offset + 4, 2
    ) == len(data)


def _is_pgp_key(data: bytes) -> bool:
    """Return whether ``data`` is a sequence of OpenPGP packets starting with a secret key of a known version."""
    tag, body_start, offset = _parse_pgp_packet(data, 0)
    if tag != _PGP_SECRET_KEY_TAG or data[body_start] not in (4, 5, 6):
        return False
    while offset < len(data):
        _, _, offset = _parse_pgp_packet(data, offset)
    return offset == len(data)


def _parse_pgp_packet(data: bytes, offset: int) -> tuple[int, int, int]:
    """Return the tag, body start and body end of the packet at ``offset`` (RFC 9580, section 4.2)."""
    tag_byte = data[offset]
    length_byte = data[offset + 1]
    if not tag_byte & 0x80:
        raise ValueError("not a packet")
    if not tag_byte & 0x40:
        body_start = offset + 1 + (1 << (tag_byte & 3))
        return (
            tag_byte >> 2 & 15,
            body_start,
            body_start + int.from_bytes(data[offset + 1 : body_start]),
        )
    if length_byte < 192:
        body_start, length = offset + 2, length_byte
    elif length_byte < 224:
        body_start = offset + 3
        length = ((length_byte - 192) << 8) + data[offset + 2] + 192
    else:
        body_start = offset + 6
        length = int.from_bytes(data[offset + 2 : offset + 6])
    return tag_byte & 63, body_start, body_start + length
