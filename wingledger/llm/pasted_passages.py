"""Find the boundaries of duplicate passages embedded in running text.

These passages are not delimited by line breaks, so their boundaries must be found before they can be compared as
paragraphs. Winnowing (Schleimer et al., 2003) selects the word n-gram with the minimum hash in each sliding window as
an anchor, so all copies of a sufficiently long passage share an anchor. Each occurrence of an anchor is aligned only
with its first occurrence in the corpus, avoiding an all-pairs comparison, and the surrounding words are compared.

The first occurrence may contain only part of a passage. A second pass therefore takes the passage-length windows
that extend past a match (overhangs) and aligns each with its own first occurrence. These windows match in full, so
no further pass is needed.

In highly repetitive text, the same window occurs at many overlapping positions. Only enough occurrences to cover the
same words are aligned, and nearby spans are compared using a single pair of excerpts.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wingledger.llm.batches import hashes_to_arrow, chunk_by_size
from wingledger.llm.shingles import digest, window_hashes, word_hashes
from wingledger.llm.steps import CheckpointFn, join_with_bloom_filter, join_to_groups
from wingledger.operators.skew import skew_join

ANCHOR_FIELDS = ("anchor", "position", "first_position")

# Block size in words. Spans that start and end in the same blocks share a pair of excerpts.
_BLOCK_WORDS = 256


def anchors(words: np.ndarray, anchor_words: int, passage_words: int) -> np.ndarray:
    """Return the anchors of one text as an array with one column of ``ANCHOR_FIELDS`` per anchor.

    Repetitive text produces the same anchor many times. Only the occurrences needed to cover the repeated words
    and each distinct surrounding context are retained.
    """
    if len(words) < passage_words:
        return np.empty((len(ANCHOR_FIELDS), 0), np.int64)
    hashes = window_hashes(words, anchor_words).view(np.int64)
    windows = sliding_window_view(hashes, passage_words - anchor_words + 1)
    is_anchor = np.zeros(len(hashes), bool)
    is_anchor[windows.argmin(axis=1) + np.arange(len(windows))] = True
    positions = np.flatnonzero(is_anchor)
    positions = positions[np.argsort(hashes[positions], kind="stable")]
    keys = hashes[positions]
    is_new_key = keys[1:] != keys[:-1]
    is_new_bucket = np.diff(positions // windows.shape[1]) != 0
    keep_mask = np.concatenate([[True], is_new_key | is_new_bucket]) | np.concatenate(
        [is_new_key, [True]]
    )
    if not keep_mask.all():
        margin = passage_words - anchor_words
        context_hashes = window_hashes(np.pad(words, margin), passage_words + margin)[
            positions
        ]
        keep_mask[1:] |= context_hashes[1:] != context_hashes[:-1]
    return np.array([keys, positions, positions[np.searchsorted(keys, keys)]])[
        :, keep_mask
    ]


def find_anchors_batch(
    words: np.ndarray, offsets: np.ndarray, anchor_words: int, passage_words: int
) -> Iterator[np.ndarray]:
    """Yield the ``anchors`` of each text in ``words``, where consecutive ``offsets`` delimit the texts.

    Minimum hashes are computed for the whole batch at once. Only texts with a repeated anchor need tie-breaking
    and pruning, so only those are processed individually.
    """
    margin = passage_words - anchor_words
    sentinel = np.iinfo(np.int64).min
    hashes = window_hashes(np.pad(words, (0, passage_words)), anchor_words).view(
        np.int64
    )
    minima = _rolling_extreme(np.minimum, hashes, margin + 1)
    invalid_starts = offsets[1:, None] - np.arange(1, passage_words)
    minima[invalid_starts[invalid_starts >= offsets[:-1, None]]] = sentinel
    is_anchor = (
        _rolling_extreme(
            np.maximum,
            np.pad(minima, (margin, 0), constant_values=sentinel),
            margin + 1,
        )
        == hashes[: len(minima)]
    )
    indices = np.flatnonzero(is_anchor[:-1])
    bounds = np.searchsorted(indices, offsets)
    positions = indices - np.repeat(offsets[:-1], np.diff(bounds))
    batch_anchors = np.array([hashes[indices], positions, positions])
    keys = hashes[indices].tolist()
    for (start, end), (first, last) in zip(
        pairwise(offsets.tolist()), pairwise(bounds.tolist())
    ):
        has_duplicates = len(set(keys[first:last])) < last - first
        yield (
            anchors(words[start:end], anchor_words, passage_words)
            if has_duplicates
            else batch_anchors[:, first:last]
        )


def _rolling_extreme(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = ufunc(values[:-step], values[step:])
        current_width = current_width + step
    return values


def find_alignments(
    anchors_df: DataFrame,
    anchor_words: int,
    passage_words: int,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Align word spans with earlier spans that share their anchors, given ``doc_id`` and ``ANCHOR_FIELDS``.

    Each output row identifies two excerpts, by ``doc_id``, ``start`` and ``end`` and their ``source_`` counterparts.
    The ``stretches`` column lists the aligned spans in the format ``compare_excerpts`` expects. Each span extends
    past its anchors as far as a match could continue without producing another anchor.
    """
    first_occurrences = anchors_df.groupBy("anchor").agg(
        F.min("doc_id").alias("source_doc_id"),
        F.min_by("first_position", "doc_id").alias("source_position"),
        F.count("*").alias("occurrences"),
    )
    repeated_anchors = checkpoint(first_occurrences.filter(F.col("occurrences") > 1))
    matches = join_to_groups(
        anchors_df.drop("first_position"), repeated_anchors, "anchor", "occurrences"
    )
    matches = matches.withColumn("shift", F.col("position") - F.col("source_position"))
    duplicates = matches.filter(
        (F.col("doc_id") != F.col("source_doc_id")) | (F.col("shift") != 0)
    )
    spans = duplicates.groupBy("doc_id", "source_doc_id", "shift").agg(
        F.greatest(F.min("position") - (passage_words - anchor_words), F.lit(0)).alias(
            "start"
        ),
        (F.max("position") + passage_words).alias("end"),
    )
    source_bounds = {
        f"source_{name}": F.greatest(F.col(name) - F.col("shift"), F.lit(0))
        for name in ("start", "end")
    }
    return _group_aligned_spans(spans.withColumns(source_bounds))


def _group_aligned_spans(spans: DataFrame) -> DataFrame:
    block_keys = (
        F.floor(F.col(name) / _BLOCK_WORDS) for name in ("start", "end", "source_start")
    )
    boundary_aggs = {
        "start": F.min,
        "end": F.max,
        "source_start": F.min,
        "source_end": F.max,
    }
    grouped = spans.groupBy("doc_id", "source_doc_id", *block_keys).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in boundary_aggs.items()),
        F.collect_list(F.struct("start", "end", "shift")).alias("stretches"),
    )

    def to_relative_offsets(span: Column) -> Column:
        offsets = {
            "start": span["start"],
            "end": span["end"],
            "shift": span["shift"] + F.col("source_start"),
        }
        return F.struct(
            [(offset - F.col("start")).alias(name) for name, offset in offsets.items()]
        )

    relative_spans = F.transform("stretches", to_relative_offsets).alias("stretches")
    return grouped.select("doc_id", "source_doc_id", *boundary_aggs, relative_spans)


def realign_overhangs(
    overhangs: DataFrame, passage_words: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Run ``find_alignments`` on overhanging windows, given ``doc_id``, ``edge``, ``position`` and ``windows``.

    Identical windows share an ``edge`` key, so windows whose key occurs only once do not need to be shuffled.

    Starting at a window's first occurrence, the text is split into buckets of the window's length. The first and
    last occurrences starting in a bucket cover all words of those in between, so only those two are aligned.
    """
    repeated_edges = checkpoint(
        overhangs.groupBy("edge").count().filter(F.col("count") > 1)
    )
    exploded = join_to_groups(overhangs, repeated_edges, "edge", "count").select(
        "doc_id", "position", F.posexplode("windows")
    )
    position = (F.col("position") + F.col("pos")).alias("position")
    windows = exploded.select(
        "doc_id", F.col("col").alias("anchor"), position
    ).distinct()
    first_position = F.min("position").over(Window.partitionBy("doc_id", "anchor"))
    bucket = F.floor((F.col("position") - F.col("first_position")) / passage_words)
    buckets = windows.withColumn("first_position", first_position).groupBy(
        "doc_id", "anchor", "first_position", bucket
    )
    bucket_bounds = buckets.agg(
        F.array_distinct(F.array(F.min("position"), F.max("position"))).alias(
            "positions"
        )
    )
    anchors_df = bucket_bounds.select(
        "doc_id", "anchor", F.explode("positions").alias("position"), "first_position"
    )
    return find_alignments(
        checkpoint(anchors_df), passage_words, passage_words, checkpoint
    )


def join_excerpt_pairs(
    alignments: DataFrame, texts: DataFrame, checkpoint: CheckpointFn
) -> DataFrame:
    """Add ``words`` and ``source_words`` to ``alignments``. Only excerpts are paired, never full texts."""
    target_keys = ["doc_id", "start", "end"]
    source_keys = [f"source_{name}" for name in target_keys]
    spans = alignments.select(*target_keys, F.lit(False).alias("is_source")).union(
        alignments.select(*source_keys, F.lit(True))
    )
    excerpts = checkpoint(extract_excerpts(texts, spans, checkpoint))
    sources = (
        excerpts.filter("is_source")
        .select(*target_keys, "words")
        .toDF(*source_keys, "source_words")
    )
    return skew_join(alignments, sources, source_keys).join(
        excerpts.filter("NOT is_source").drop("is_source"), target_keys
    )


def find_matching_runs(
    words: np.ndarray, other: np.ndarray, min_words: int
) -> list[tuple[int, int]]:
    """Return ``(start, end)`` for each run of at least ``min_words`` positions where two excerpts match."""
    length = min(len(words), len(other))
    mismatches = [-1, *(words[:length] != other[:length]).nonzero()[0].tolist(), length]
    return [
        (left + 1, right)
        for left, right in pairwise(mismatches)
        if right - left > min_words
    ]


def compare_excerpts(
    words: np.ndarray,
    source: np.ndarray,
    spans: list[tuple[int, int, int]],
    anchor_words: int,
    passage_words: int,
) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, np.ndarray]]]:
    """Return the matching runs within the aligned ``spans`` of two excerpts, and their overhanging windows.

    Spans and runs are ``(start, end, shift)`` tuples, where ``words[i]`` aligns with ``source[i - shift]``.

    A window of ``passage_words`` overhangs a run if it overlaps it by ``anchor_words`` and extends past it. Each run
    boundary has one entry: a hash of the words common to its windows, the first window's position, and the hash of
    each window.
    """
    runs, boundaries = [], set()
    for start, end, shift in spans:
        overlap_start = max(start, shift)
        end = min(end, len(words))
        for run in find_matching_runs(
            words[overlap_start:end], source[overlap_start - shift :], anchor_words
        ):
            run_start = overlap_start + run[0]
            run_end = overlap_start + run[1]
            runs.append((run_start, run_end, shift))
            for boundary in (run_start - 1, run_end - anchor_words):
                first = max(boundary + anchor_words + 1 - passage_words, start)
                last = min(boundary, end - passage_words)
                if first <= last:
                    boundaries.add((boundary, first, last))
    if not boundaries:
        return runs, []
    hashes = window_hashes(words, passage_words).view(np.int64)
    overhangs = []
    for boundary, first, last in sorted(boundaries):
        key = digest(words[boundary : boundary + anchor_words + 1])[:8]
        overhangs.append(
            (int.from_bytes(key, signed=True), first, hashes[first : last + 1])
        )
    return runs, overhangs


def extract_excerpts(
    texts: DataFrame,
    spans: DataFrame,
    checkpoint: CheckpointFn,
    convert: Callable[[np.ndarray], np.ndarray] = np.copy,
) -> DataFrame:
    """Deduplicate ``spans`` and add the ``words`` from ``start`` to ``end`` of document ``doc_id``.

    The ``words`` column holds word hashes, optionally transformed by ``convert``.
    """
    span_fields = spans.drop("doc_id")
    spans_by_doc = checkpoint(
        spans.groupBy("doc_id").agg(
            F.collect_set(F.struct(span_fields.columns)).alias("spans")
        )
    )

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _slice_spans(batch, convert)

    ddl_fields = [
        "doc_id bigint",
        *(f"`{name}` {dtype}" for name, dtype in span_fields.dtypes),
        "words array<bigint>",
    ]
    return join_with_bloom_filter(texts, spans_by_doc, ["doc_id"]).mapInArrow(
        extract_partition, ", ".join(ddl_fields)
    )


def _slice_spans(
    batch: pa.RecordBatch, convert: Callable[[np.ndarray], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Yield excerpts in chunks, since the excerpts of a heavily duplicated text can total many times its size."""

    @lru_cache(maxsize=1)
    def get_word_hashes(row: int) -> np.ndarray:
        return word_hashes((batch["text"][row].as_py() or "").encode())

    row_indices = np.repeat(
        np.arange(len(batch)), batch["spans"].value_lengths().to_numpy()
    )
    spans = pa.RecordBatch.from_struct_array(batch["spans"].flatten())
    spans = spans.add_column(0, "doc_id", batch["doc_id"].take(row_indices))
    starts = spans["start"].to_numpy()
    ends = spans["end"].to_numpy()
    for chunk in chunk_by_size(8 * (ends - starts)):
        locations = zip(row_indices[chunk].tolist(), starts[chunk], ends[chunk])
        excerpts = [
            convert(get_word_hashes(row)[start:end]) for row, start, end in locations
        ]
        yield spans[chunk].append_column("words", hashes_to_arrow(excerpts))
