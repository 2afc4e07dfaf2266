"""Tests for secret scanning. All keys, tokens and passwords are synthetic and grant no access."""

import base64
import json
import random
import re
import textwrap

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import count_rows, index_by_key
from wingledger.llm import secret_scan
from wingledger.llm.secret_scan import PATTERN_KINDS, find_secrets

random_bytes = random.Random(0).randbytes


def der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def make_armored_block(
    label: str, data: bytes, headers: str = "", checksum: str = ""
) -> str:
    return f"-----BEGIN {label}-----\n{headers}{textwrap.fill(b64(data), 64)}\n{checksum}-----END {label}-----"


def token(header: object, signature_length: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        random_bytes(signature_length),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def fields(*values: bytes) -> bytes:
    return b"".join(len(value).to_bytes(4) + value for value in values)


ALGORITHM_IDENTIFIER = der(0x30, der(6, random_bytes(9)), der(5))
RSA = der(0x30, der(2, b"\0"), *(der(2, random_bytes(64)) for _ in range(8)))
PKCS8_KEY = der(0x30, der(2, b"\0"), ALGORITHM_IDENTIFIER, der(4, RSA))
EC_KEY = der(
    0x30, der(2, b"\1"), der(4, random_bytes(32)), der(0xA0, der(6, random_bytes(8)))
)
OPENSSH = (
    b"openssh-key-v1\0"
    + fields(b"none", b"none", b"")
    + (1).to_bytes(4)
    + fields(random_bytes(51), random_bytes(136))
)
PGP = b"\x94\x40\x04" + random_bytes(63) + b"\xcd\x06nobody"

VALID_SECRETS = [
    ("private_key", make_armored_block("RSA PRIVATE KEY", RSA)),
    ("private_key", make_armored_block("PRIVATE KEY", PKCS8_KEY).replace("\n", "\\n")),
    (
        "private_key",
        make_armored_block("OPENSSH PRIVATE KEY", OPENSSH).replace("\n", "\r\n  "),
    ),
    (
        "private_key",
        make_armored_block(
            "PGP PRIVATE KEY BLOCK", PGP, "Comment: made up\n\n", "=AbCd\n"
        ),
    ),
    (
        "private_key",
        make_armored_block(
            "RSA PRIVATE KEY",
            random_bytes(96),
            "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00\n\n",
        ),
    ),
    ("private_key", b64(EC_KEY)),
    ("private_key", textwrap.fill(b64(PKCS8_KEY), 76)),
    ("private_key", EC_KEY.hex().upper()),
    ("signed_token", token({"alg": "HS256", "typ": "JWT"}, 32)),
    ("signed_token", token({"alg": "RS256"}, 256)),
    (
        "encoded_secret",
        b64(b64(make_armored_block("EC PRIVATE KEY", EC_KEY).encode()).encode()),
    ),
    ("encoded_secret", b"password=made-up-for-a-test".hex()),
]
INVALID_SECRETS = [
    make_armored_block("RSA PRIVATE KEY", random_bytes(300)),
    make_armored_block("RSA PRIVATE KEY", RSA[:-1]),
    make_armored_block("RSA PRIVATE KEY", RSA[:8] + b"\x41" + RSA[9:]),
    make_armored_block("OPENSSH PRIVATE KEY", OPENSSH + b"\0"),
    make_armored_block(
        "PUBLIC KEY", der(0x30, ALGORITHM_IDENTIFIER, der(3, random_bytes(200)))
    ),
    b64(der(0x30, ALGORITHM_IDENTIFIER, der(4, random_bytes(64)))),
    b64(random_bytes(3_000)),
    b64(generate_text(0).encode()),
    token({"alg": "HS256"}, 33),
    token({"alg": ["HS256"]}, 32),
    "Basic understanding of extraordinarily_long_identifier_names",
]


def find_validated_secrets(text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end in find_secrets(text)
        if kind not in PATTERN_KINDS
    ]


def find_pattern_matches(text: str) -> set[tuple[str, int, int]]:
    assignment_regex = r"""(?ai:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", assignment_regex, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    )
    matches = (
        (kind, match, group, min_length)
        for kind, regex, group, min_length in rules
        for match in re.finditer(regex, text)
    )
    return {
        (kind, *match.span())
        for kind, match, group, min_length in matches
        if len(match[group]) >= min_length
    }


@pytest.mark.parametrize(
    ("kind", "secret"), VALID_SECRETS, ids=range(len(VALID_SECRETS))
)
def test_finds_exact_span_of_well_formed_secret(kind, secret):
    assert find_validated_secrets(f"Zoë 🛫 wrote {secret} and left") == [(kind, secret)]


@pytest.mark.parametrize("lookalike", INVALID_SECRETS, ids=range(len(INVALID_SECRETS)))
def test_lookalike_fails_validation(lookalike):
    assert find_validated_secrets(f"see {lookalike} here") == []


def test_scan_finds_all_secrets_in_edge_case_fuzzed_and_long_texts(spark):
    rng = random.Random(1)
    parts = [
        "token",
        "API_KEY",
        "paſſword",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "ABCDEFG",
        "0123abcd",
        "é",
        "🛫",
        "\n",
    ]
    fuzzed_texts = ["".join(rng.choices(parts, k=150)) for _ in range(200)]
    auth_header = f"Authorization: Basic {b64(b'nobody:made-up')}"
    long_texts = [
        f"{generate_text(1, 200_000)} {VALID_SECRETS[0][1]}",
        "A" * 1_000_000,
        "-----BEGIN X-----" * 20_000,
        "eyJ-" * 100_000,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzzed_texts,
        *(secret for _, secret in VALID_SECRETS),
        auth_header,
        *long_texts,
    ]
    spans_by_doc = index_by_key(
        secret_scan.scan(with_conflicting_columns(documents(spark, texts))),
        "doc_id",
        "spans",
    )
    for doc_id, text in enumerate(texts):
        assert list(map(tuple, spans_by_doc[doc_id])) == find_secrets(text or "")
        assert {
            tuple(span) for span in spans_by_doc[doc_id] if span.kind in PATTERN_KINDS
        } == find_pattern_matches(text or "")
    assert find_validated_secrets(auth_header) == [
        ("basic_auth", auth_header.split()[-1])
    ]


def test_overlapping_spans_are_ordered_and_redacted_once(spark):
    text = f'é token = "{"0f" * 10}" and {make_armored_block("RSA PRIVATE KEY", RSA)}.'
    assert [kind for kind, _, _ in find_secrets(text)] == [
        "assign",
        "hex",
        "private_key",
    ]
    redacted_df = documents(spark, [text, "clean", "", None]).withColumn(
        "text", secret_scan.redacted("text", "[X]")
    )
    assert index_by_key(redacted_df, "doc_id", "text") == {
        0: 'é token = "[X]" and [X].',
        1: "clean",
        2: "",
        3: None,
    }


def test_scan_preserves_all_rows_and_handles_empty_input(spark):
    assert count_rows(
        secret_scan.scan(documents(spark, ["a", "a", None], [1, 1, None])), "doc_id"
    ) == {1: 2, None: 1}
    assert secret_scan.scan(documents(spark, [])).collect() == []
