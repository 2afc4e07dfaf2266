"""Secret scanning: detect and redact credentials in text.

Three kinds are detected by regex alone:

- ``assign``: a password, secret, token or API key, from its name to the end of a value of 12 or more characters
- ``access``: an access key ID of 18 or more characters
- ``hex``: 16 or more lowercase hex digits

Encoded candidates are decoded, and reported only if they pass structural validation:

- ``private_key``: ASCII armor, raw base64 or hex that parses as a private key with consistent nested lengths
- ``signed_token``: a JWT whose header algorithm is consistent with its signature
- ``basic_auth``: a ``Basic`` authorization value that decodes to a username and password
- ``encoded_secret``: base64 or hex that decodes to text containing a secret

This keeps certificates, public keys, images and random identifiers from being reported as keys. No shuffle is needed.
"""

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wingledger.llm.batches import find_with_prefilter, slice_batches
from wingledger.llm.key_formats import decode_base64, is_private_key, is_signed_token

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "private_key", "signed_token", "basic_auth", "encoded_secret")

Span = tuple[str, int, int]

_SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"
# Maps each kind to its regex (group 1 captures the secret) and the minimum length of that group.
_PATTERNS = {
    "assign": (
        re.compile(
            rf"""(?:{_SECRET_KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        12,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile("([0-9a-f]{16,})"), 16),
}
_ARMORED_BLOCK = re.compile(
    r"-----BEGIN ([A-Z0-9 ]{1,40})-----((?:[^-]|-(?!----))*+)-----END \1-----"
)
_ARMOR_NON_PAYLOAD = re.compile(
    r"^[ \t]*(?:[\w-]+: .*|=[\w+/]{4}\s*)$|[\s\"',\\]", re.MULTILINE
)
_JWT = re.compile(r"(?<![\w-])e[wy][\w-]{8,}+\.[\w-]*+\.[\w-]{40,}", re.ASCII)
_BASIC_AUTH = re.compile(r"\b[Bb]asic ([A-Za-z0-9+/]{8,}={0,2})")
_USER_AND_PASSWORD = re.compile(rb"[\w.@+-]{2,}:[!-~]{3,}")
_BASE64_RUN = re.compile(r"[A-Za-z0-9+/_-]{24,}={0,2}")
_MULTILINE_BASE64 = re.compile(
    r"(?<![A-Za-z0-9+/])(?:[A-Za-z0-9+/]{60,}+\r?\n[ \t]*)++([A-Za-z0-9+/]*={0,2})"
)
_HEX_BYTES = re.compile("(?:0x)?((?:[0-9A-Fa-f]{2})++)")
_MAX_DECODE_DEPTH = 3

# Every secret contains a match for this pattern, so the prefilter has no false negatives.
_PREFILTER_PATTERN = f"""(?i:{_SECRET_KEYWORDS})["']? *[:=]|AKIA|[0-9a-f]{{16}}|-----BEGIN |[Bb]asic |[A-Za-z0-9+/_-]{{24}}"""
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def scan(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``spans``: each secret's ``kind``, ``start`` and exclusive ``end``, in code points.

    Spans are sorted by start, then in ``KINDS`` order. Only spans of different kinds can overlap.
    Returns one row per input row, including duplicates and null IDs. Null or empty text yields no spans,
    text is never truncated, and other columns are ignored.
    """

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def find_secret_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches):
            yield pa.array(
                find_with_prefilter(texts, _PREFILTER_PATTERN, find_secrets),
                _SPANS_TYPE,
            )

    return docs.select("doc_id", find_secret_spans("text").alias("spans"))


def redacted(text: Column | str, marker: str = "[REDACTED]") -> Column:
    """Replace each secret, or group of overlapping secrets, with a single ``marker``. Nulls are preserved.

    For assignments, only the value is redacted.
    """

    @F.arrow_udf("string")
    def redact_secrets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches):
            results = zip(
                texts.to_pylist(),
                find_with_prefilter(
                    texts, _PREFILTER_PATTERN, partial(find_secrets, values_only=True)
                ),
            )
            yield pa.array(
                [
                    _redact(value, spans, marker) if spans else value
                    for value, spans in results
                ],
                pa.string(),
            )

    return redact_secrets(text)


def find_secrets(
    text: str, encodings: int = _MAX_DECODE_DEPTH, values_only: bool = False
) -> list[Span]:
    """Return the secret spans in ``text``, decoding up to ``encodings`` layers of base64 or hex.

    An assignment's span starts at its name, or at its value if ``values_only`` is set.
    """
    spans = [
        (kind, *match.span(1 if values_only else 0))
        for kind, (pattern, min_length) in _PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    last_end = 0
    for kind, start, end in sorted(
        _find_validated_secrets(text, encodings), key=lambda span: (span[1], -span[2])
    ):
        if start >= last_end:
            spans.append((kind, start, end))
            last_end = end
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _find_validated_secrets(text: str, encodings: int) -> Iterator[Span]:
    for match in _ARMORED_BLOCK.finditer(text):
        if _is_armored_key(match[1], match[2]):
            yield "private_key", *match.span()
    for match in _JWT.finditer(text):
        if is_signed_token(match[0]):
            yield "signed_token", *match.span()
    for match in _BASIC_AUTH.finditer(text):
        if _USER_AND_PASSWORD.fullmatch(decode_base64(match[1])):
            yield "basic_auth", *match.span(1)
    for start, end in _find_encoded_candidates(text) if encodings else ():
        if kind := _classify_encoded_secret(
            "".join(text[start:end].split()), encodings
        ):
            yield kind, start, end


def _find_encoded_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Yield spans of base64 runs, and of multiline blocks with and without the last line, which may be prose."""
    yield from (match.span() for match in _BASE64_RUN.finditer(text))
    for match in _MULTILINE_BASE64.finditer(text):
        for end in (match.end(), match.start(1)):
            yield match.start(), match.start() + len(text[match.start() : end].rstrip())


def _is_armored_key(label: str, body: str) -> bool:
    data = decode_base64(
        _ARMOR_NON_PAYLOAD.sub("", body.replace("\\r", "").replace("\\n", "\n"))
    )
    # A fully encrypted key cannot be parsed, so check its cipher block alignment instead.
    is_encrypted = (
        label.endswith("PRIVATE KEY")
        and "DEK-Info: " in body
        and len(data) >= 48
        and len(data) % 8 == 0
    )
    return is_encrypted or is_private_key(data)


def _classify_encoded_secret(candidate: str, encodings: int) -> str | None:
    hex_match = _HEX_BYTES.fullmatch(candidate)
    data = bytes.fromhex(hex_match[1]) if hex_match else decode_base64(candidate)
    if is_private_key(data):
        return "private_key"
    try:
        nested_spans = find_secrets(data.decode(), encodings - 1)
    except UnicodeDecodeError:
        return None
    return (
        "encoded_secret" if any(kind != "hex" for kind, _, _ in nested_spans) else None
    )


def _redact(text: str, spans: list[Span], marker: str) -> str:
    parts, last_end = [], 0
    for _, start, end in spans:
        if start >= last_end:
            parts += text[last_end:start], marker
        last_end = max(last_end, end)
    return "".join([*parts, text[last_end:]])
