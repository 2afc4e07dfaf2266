"""Helpers for building small test corpora. Text is generated from random syllables and stop words."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import frame
from wingledger.llm.corpus import SCHEMAS

STOP_WORDS = {
    "en": "the of and to a in is that it for".split(),
    "de": "der die und in den von zu das mit sich".split(),
}
_SYLLABLES = "ba ke li mo nu ra se ti vo wu an er is ol um".split()
# Column names the operators use internally, plus one that requires backtick quoting.
CONFLICTING_COLUMNS = (
    "words",
    "row",
    "kept",
    "node",
    "root",
    "spans",
    "count",
    "size",
    "start",
    "host",
    "key",
    "id_key",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "  Two  words\n",
    "Zoë 明山田 🛫 İß\xa0x y\x1c\x85 \0 é",
    "it's 12,345.6 they'll\r\n\r\n<|endoftext|> <s> a▁b",
]


def words(seed: int, num_words: int, lang: str = "en") -> list[str]:
    rng = random.Random(seed)
    stop_words = STOP_WORDS[lang]
    weights = [1 / rank for rank in range(1, 11)]

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choices(stop_words, weights)[0]
        return "".join(rng.choices(_SYLLABLES, k=3))

    return [generate_word() for _ in range(num_words)]


def generate_text(seed: int, num_words: int = 120, lang: str = "en") -> str:
    return " ".join(words(seed, num_words, lang))


def replace_words(text: str, *positions: int, mark: object = "x") -> str:
    """Replace the words at the given zero-based positions with ``edit<mark>``."""
    return " ".join(
        f"edit{mark}" if position in positions else word
        for position, word in enumerate(text.split(" "))
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def documents(
    spark: SparkSession,
    texts: Iterable,
    ids: Iterable | None = None,
    lang: str | None = "en",
) -> DataFrame:
    """Build a documents DataFrame, assigning sequential IDs from 0 unless ``ids`` is given."""
    texts = list(texts)
    id_text_pairs = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return frame(
        spark,
        SCHEMAS["documents"],
        [dict(doc_id=doc_id, text=text, lang=lang) for doc_id, text in id_text_pairs],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def naive_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component using label propagation."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while unconverged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unconverged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
