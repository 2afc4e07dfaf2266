"""Token counting for byte-level BPE vocabularies, without materializing the tokens.

Before the job starts, each vocabulary entry is encoded in isolation to find those that produce a single token.
Tasks split text into pre-tokens, count those entries as 1 via a lookup, and run BPE merges only on the rest.
"""

import json
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wingledger.llm.batches import slice_batches
from wingledger.llm.words import null_to_empty

# The byte-level pre-tokenizer's regex, with placeholders for the letter and digit character classes.
_PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"
_ASCII_PRE_TOKEN = re.compile(_PRE_TOKEN.format(L="A-Za-z", N="0-9"), re.ASCII)
_UNICODE_PRE_TOKEN = regex.compile(_PRE_TOKEN.format(L=r"\p{L}", N=r"\p{N}"))
_BEYOND_CYRILLIC = re.compile("[^\0-\u052f]")

# Vocabularies map printable bytes to themselves, and all other bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
]
_BYTE_TO_UNICODE = {
    byte: 0x100 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}

_MAX_CACHED_CHARS = 4_000_000


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition, its special tokens, and the strings verified to encode as a single token."""

    definition: str
    special: tuple[str, ...]
    whole_tokens: frozenset[str]

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file. Raises ``ValueError`` unless it is plain byte-level BPE."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        if not _is_plain_byte_bpe(config):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer that leaves its input as it is"
            )
        model = Tokenizer.from_str(definition).model
        single_tokens = (
            token
            for token in config["model"]["vocab"]
            if len(model.tokenize(token)) == 1
        )
        # A token that ends mid-character decodes to surrogates, so it never matches input text.
        decoded = (
            token.translate(_UNICODE_TO_BYTE)
            .encode("latin-1")
            .decode(errors="surrogateescape")
            for token in single_tokens
        )
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        return cls(definition, tuple(special_tokens), frozenset(decoded))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``, which exactly matches the tokenizer's count.

    No BOS or EOS token is added, and each special token in the text counts as one. Returns one row per input
    row, including duplicates and null IDs. Null text is treated as empty, text is never truncated, and other
    columns are ignored. There is no shuffle, and executors do not need the tokenizer file.
    """

    @F.arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _TokenCounter(vocabulary)
        for texts in slice_batches(batches):
            yield pa.array(
                [counter.count(text or "") for text in texts.to_pylist()], pa.int64()
            )

    n_bytes = F.octet_length(null_to_empty("text")).cast("long")
    return docs.select(
        "doc_id", n_bytes.alias("n_bytes"), token_count("text").alias("n_tokens")
    )


class _TokenCounter(dict):
    """Bounded cache of token counts per pre-token, seeded with the single-token strings. Runs BPE on a cache miss."""

    def __init__(self, vocabulary: Vocabulary):
        self._whole_tokens = vocabulary.whole_tokens
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._special = re.compile(
            "|".join(map(re.escape, vocabulary.special)) or "(?!)"
        )
        self._forget()

    def count(self, text: str) -> int:
        parts = self._special.split(text)
        return (
            len(parts)
            - 1
            + sum(sum(map(self.__getitem__, self._pre_tokens(part))) for part in parts)
        )

    def __missing__(self, pre_token: str) -> int:
        if self._room < 0:
            self._forget()
        self._room -= len(pre_token)
        self[pre_token] = len(
            self._tokenizer.model.tokenize(
                pre_token.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
            )
        )
        return self[pre_token]

    def _forget(self) -> None:
        self.clear()
        self.update(dict.fromkeys(self._whole_tokens, 1))
        self._room = _MAX_CACHED_CHARS

    def _pre_tokens(self, text: str) -> list[str]:
        if text.isascii():
            return _ASCII_PRE_TOKEN.findall(text)
        if any(
            unicodedata.category(char) == "Cn"
            for char in set(_BEYOND_CYRILLIC.findall(text))
        ):
            # An unassigned code point may be a letter in a newer Unicode version, so defer to the tokenizer.
            return [
                text[start:end]
                for _, (start, end) in self._tokenizer.pre_tokenizer.pre_tokenize_str(
                    text
                )
            ]
        return _UNICODE_PRE_TOKEN.findall(text)


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )
