"""Benchmark decontamination: find documents that quote a test item, even with a few words replaced.

A spaced seed is a hash of the words under the 1s of a mask, so a replaced word under a 0 does not change it.
Documents and items are hashed under every mask at every position, and equal hashes are joined. Each hit lines a
document up with an item, and the words around it are then compared. Everything is a built-in expression.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wingledger.functions.binding import let
from wingledger.llm.steps import (
    join_without_sort,
    join_with_bloom_filter,
    scratch_tables,
)
from wingledger.llm.words import indexes, normalized_words
from wingledger.operators.frames import with_computed
from wingledger.operators.skew import skew_join
from wingledger.sources.scratch import materialize

# Rows are told apart by ID and text together, so that a missing or reused ID condemns no other text.
_ROW_KEY_COLUMNS = ["id_key", "text_key"]


@dataclass(frozen=True)
class OverlapConfig:
    """A document quotes an item if it has ``window`` consecutive words of it in place, but for ``substitutions``.

    A word that would lie beyond either end of the document counts as replaced. The ``masks`` must hit every such
    window, so none is missed. A shorter item is one window, with as many substitutions as the masks are sure to see
    through, in proportion at most. An item shorter than ``min_words`` could turn up by chance, and matches nothing.
    Up to ``broadcast_seeds`` seeds of the benchmark, of 24 bytes each, are broadcast; more are joined by a shuffle.
    """

    window: int = 16
    substitutions: int = 3
    min_words: int = 8
    masks: tuple[str, ...] = ("1110111", "110000010111")
    broadcast_seeds: int = 2_000_000

    def __post_init__(self) -> None:
        if not (
            self._always_hit(self.window, self.substitutions)
            and self._always_hit(self.min_words, 0)
        ):
            raise ValueError("these masks would miss some overlaps")

    def tolerance(self, words: int) -> int:
        """The substitutions allowed in a window of so many words; -1 if it is too short to count."""
        counts = (
            range(self.substitutions * words // self.window + 1)
            if words >= self.min_words
            else ()
        )
        return max(
            (count for count in counts if self._always_hit(words, count)), default=-1
        )

    def _always_hit(self, words: int, substitutions: int) -> bool:
        placed = [
            int(mask[::-1], 2) << shift
            for mask in self.masks
            for shift in range(words - len(mask) + 1)
        ]
        errors = (
            sum(1 << place for place in places)
            for places in combinations(range(words), substitutions)
        )
        return all(any(not seed & wrong for seed in placed) for wrong in errors)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """One row per place at which a document quotes an item of ``benchmark`` (``item_id``, ``text``).

    The columns are ``doc_id``, ``item_id``, the ``start`` and ``end`` of the overlap in the document's words, its
    ``item_start``, and the number of ``equal_words`` in it. Words are runs of letters and digits in any case.
    Repeated rows of either table are reported once.
    """
    return _compute_overlaps(docs, benchmark, overlap).drop(*_ROW_KEY_COLUMNS)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``contaminated``, ``n_items``, sorted ``item_ids`` and the most ``equal_words``.

    Each row is judged by its own text, even if it is repeated or its ID is null or reused. A null or empty text
    is clean, a null or empty item matches nothing, and an item without an ID counts but is not listed. Texts of
    any length are read whole, either table may be empty, and other columns are ignored.
    """
    items = F.sort_array(F.collect_set("item_id"))
    most = F.max("equal_words")
    found = (
        _compute_overlaps(docs, benchmark, overlap)
        .groupBy(_ROW_KEY_COLUMNS)
        .agg(items.alias("items"), most.alias("most"))
    )
    item_ids = F.coalesce("items", F.array())
    return join_without_sort(
        docs.select("doc_id", *_row_key()), materialize(found), _ROW_KEY_COLUMNS, "left"
    ).select(
        "doc_id",
        F.col("most").isNotNull().alias("contaminated"),
        F.size(item_ids).cast("long").alias("n_items"),
        item_ids.alias("item_ids"),
        F.coalesce("most", F.lit(0)).cast("long").alias("equal_words"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """The rows that ``judge`` finds clean, with all their columns, whatever those are called."""
    found = materialize(
        _compute_overlaps(docs, benchmark, overlap).select(_ROW_KEY_COLUMNS).distinct()
    )
    rows = docs.select(F.struct("*").alias("row"), *_row_key())
    return join_with_bloom_filter(rows, found, _ROW_KEY_COLUMNS, "left_anti").select(
        "row.*"
    )


def _row_key() -> list[Column]:
    return [F.xxhash64("doc_id").alias("id_key"), F.xxhash64("text").alias("text_key")]


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    texts = docs.select("doc_id", "text", *_row_key())
    with scratch_tables(docs.sparkSession) as keep:
        items = benchmark.select(
            "item_id", normalized_words("text").alias("words")
        ).distinct()
        items = items.filter(F.size("words") >= overlap.min_words)
        items = keep(items.withColumn("item", F.xxhash64("item_id", "words")))
        wanted = _generate_seeds(
            items.withColumn("length", F.size("words")), ["item", "length"], overlap
        )
        wanted = keep(wanted.withColumnRenamed("position", "item_position"))

        seeds = _generate_seeds(
            with_computed(texts, "words", normalized_words("text")),
            _ROW_KEY_COLUMNS,
            overlap,
        )
        if wanted.count() <= overlap.broadcast_seeds:
            hits = seeds.join(F.broadcast(wanted), "seed")
        else:
            hits = skew_join(seeds, wanted, ["seed"])
        shift = (F.col("position") - F.col("item_position")).alias("shift")
        aligned = keep(
            hits.groupBy(_ROW_KEY_COLUMNS).agg(
                F.collect_set(F.struct("item", "length", shift)).alias("hits")
            )
        )

        facing = keep(
            _extract_aligned_words(
                join_with_bloom_filter(texts, aligned, _ROW_KEY_COLUMNS)
            )
        )
        pairs = skew_join(
            facing, items.withColumnRenamed("words", "item_words"), ["item"]
        )
        return materialize(_verify_candidates(pairs, overlap).distinct())


def _generate_seeds(
    rows: DataFrame, keys: list[str], overlap: OverlapConfig
) -> DataFrame:
    """``keys``, ``position`` and ``seed`` for every mask at every position of ``words`` where it fits."""
    hashes = F.col("hashes")
    position = F.col("position")

    def seed(number: int, mask: str) -> Column:
        under_mask = (
            F.get(hashes, position + step)
            for step, bit in enumerate(mask)
            if bit == "1"
        )
        return F.when(
            position + len(mask) <= F.size(hashes),
            F.xxhash64(F.lit(number), *under_mask),
        )

    hashed = with_computed(
        rows, "hashes", F.transform("words", lambda word: F.xxhash64(word))
    )
    placed = hashed.select(
        *keys, hashes, F.explode(indexes(F.size(hashes))).alias("position")
    )
    seeds = F.array([seed(number, mask) for number, mask in enumerate(overlap.masks)])
    return placed.select(*keys, position, F.explode(seeds).alias("seed")).filter(
        F.col("seed").isNotNull()
    )


def _extract_aligned_words(texts: DataFrame) -> DataFrame:
    """Per hit, the document's ``words`` that face the item, and where they begin in both."""
    hits = with_computed(texts, "words", normalized_words("text")).select(
        *_ROW_KEY_COLUMNS, "doc_id", "words", F.inline("hits")
    )
    words, shift = F.col("words"), F.col("shift")
    first = F.greatest(shift, F.lit(0))
    end = F.least(shift + F.col("length"), F.size(words))
    facing = F.slice(words, first + 1, F.greatest(end - first, F.lit(0)))
    starts = first.alias("first"), (first - shift).alias("item_first")
    return hits.select(
        *_ROW_KEY_COLUMNS, "doc_id", "item", *starts, facing.alias("words")
    )


def _verify_candidates(pairs: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """The stretch from the first to the last equal word of the windows that are within the tolerance."""
    words = F.col("words")
    item_words = F.col("item_words")
    equal = F.col("equal")
    window = F.least(F.size(item_words), F.lit(overlap.window))
    needed = (
        window
        - F.lit([overlap.tolerance(length) for length in range(overlap.window + 1)])[
            window
        ]
    )
    places = F.filter(
        indexes(F.size(words)),
        lambda at: words[at] == item_words[at + F.col("item_first")],
    )

    def stretch(openers: Column) -> Column:
        first = F.array_min(openers)
        last = F.array_max(openers) + needed - 1
        return F.struct(
            (F.col("first") + equal[first]).alias("start"),
            (F.col("first") + equal[last] + 1).alias("end"),
            (F.col("item_first") + equal[first]).alias("item_start"),
            (last - first + 1).alias("equal_words"),
        )

    def opens_window(at: Column) -> Column:
        return equal[at + needed - 1] - equal[at] < window

    close_together = F.filter(indexes(F.size(equal) - needed + 1), opens_window)
    found = with_computed(
        with_computed(pairs, "equal", places), "stretch", let(close_together, stretch)
    )
    return found.select(*_ROW_KEY_COLUMNS, "doc_id", "item_id", "stretch.*").filter(
        F.col("start").isNotNull()
    )
