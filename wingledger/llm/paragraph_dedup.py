"""Substring deduplication: remove exact and near-duplicate paragraphs, keeping the first occurrence of each.

A paragraph is either a long line or a passage copied into other text, with boundaries found by ``pasted_passages``.
Each paragraph gets a MinHash signature. Paragraphs that collide in a band are verified by the exact Jaccard
similarity of their shingles, and matches are merged into clusters. Only the first paragraph of a cluster is kept.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wingledger.llm import pasted_passages
from wingledger.llm.batches import (
    to_list_array,
    hashes_from_arrow,
    slice_batches,
    iter_tuple_lists,
    to_utf8_bytes,
)
from wingledger.llm.linking import LSHConfig, cluster_by_similarity
from wingledger.llm.pasted_passages import (
    ANCHOR_FIELDS,
    find_anchors_batch,
    compare_excerpts,
)
from wingledger.llm.shingles import (
    bands_needed,
    digest,
    distinct,
    minhash_signature,
    minhash_span_signatures,
    permutation_multipliers,
    shingle_set,
    window_hashes,
    word_hashes_by_line,
)
from wingledger.llm.steps import (
    CheckpointFn,
    join_without_sort,
    join_with_bloom_filter,
    merge_duplicate_ids,
    scratch_tables,
)
from wingledger.operators.skew import skew_join
from wingledger.sources.scratch import materialize

_BAND_BYTES = 8
_PARAGRAPHS_TYPE = pa.list_(
    pa.struct(
        [
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("digest", pa.binary()),
            ("signature", pa.binary()),
        ]
    )
)
_RUNS_TYPE = pa.list_(pa.struct([*_PARAGRAPHS_TYPE.value_type, ("shift", pa.int64())]))
_ANCHORS_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in ANCHOR_FIELDS]))
_OVERHANGS_TYPE = pa.list_(
    pa.struct(
        [
            ("edge", pa.int64()),
            ("position", pa.int64()),
            ("windows", pa.list_(pa.int64())),
        ]
    )
)
_CLEANED_TYPE = pa.struct(
    [
        ("text", pa.string()),
        *(
            (name, pa.int64())
            for name in ("n_words", "n_repeated_words", "n_removed_words")
        ),
    ]
)
_IS_WHITESPACE = bytes(bytes([byte]).isspace() for byte in range(256))


@dataclass(frozen=True)
class ParagraphDedupConfig:
    """Settings for paragraph detection and duplicate matching.

    Spans shorter than ``min_words`` are never removed, which preserves headings and common phrases. A line of at
    least that length is a paragraph. Verbatim passages of at least ``passage_words`` are always detected, within or
    across lines. The number of bands, each of ``band_rows`` rows, is chosen so that a pair exactly at ``threshold``
    is missed with probability at most ``miss_rate``.
    """

    min_words: int = 32
    passage_words: int = 50
    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 4
    miss_rate: float = 1e-3

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words <= self.passage_words:
            raise ValueError(
                "shingle_words, min_words and passage_words must be positive and must not decrease"
            )

    @cached_property
    def bands(self) -> int:
        """The number of bands in a signature."""
        return bands_needed(self.threshold, self.band_rows, self.miss_rate)

    def sketch(
        self, words: np.ndarray, spans: list[tuple[int, int]]
    ) -> list[tuple[int, int, bytes, bytes]]:
        """Return each span of ``words`` with its digest and signature (one hash per MinHash band).

        If a span has repeated shingles, its digest is computed from the shingle set, so spans that repeat the same
        phrase are exact duplicates regardless of length.
        """
        if not spans:
            return []
        shingles = window_hashes(words, self.shingle_words)
        overlap = self.shingle_words - 1
        hashed_spans, minhashes = [], {}
        for start, end in spans:
            span_shingles = distinct(shingles[start : end - overlap])
            span_digest = digest(
                span_shingles
                if len(span_shingles) < end - overlap - start
                else words[start:end]
            )
            hashed_spans.append((start, end, span_digest))
            if span_digest not in minhashes:
                minhashes[span_digest] = minhash_signature(
                    span_shingles, self._multipliers
                )
        signatures = dict(
            zip(minhashes, self._signatures(np.array(list(minhashes.values()))))
        )
        return [
            (start, end, span_digest, signatures[span_digest])
            for start, end, span_digest in hashed_spans
        ]

    def sketch_lines(
        self, words: np.ndarray, line_offsets: np.ndarray, text_offsets: np.ndarray
    ) -> pa.ListArray:
        """Return each text's long lines with their digests and signatures, hashing all ``words`` in one batch."""
        lines = np.column_stack([line_offsets[:-1], line_offsets[1:]])[
            np.diff(line_offsets) >= self.min_words
        ]
        shingles = window_hashes(words, self.shingle_words)
        spans = lines - [0, self.shingle_words - 1]
        signatures = self._signatures(
            minhash_span_signatures(shingles, spans, self._multipliers)
        )
        digests = [digest(words[start:end]) for start, end in lines.tolist()]
        counts = np.diff(np.searchsorted(lines[:, 0], text_offsets))
        starts, ends = lines.T - np.repeat(text_offsets[:-1], counts)
        columns = (
            starts,
            ends,
            pa.array(digests, pa.binary()),
            pa.array(signatures, pa.binary()),
        )
        return to_list_array(
            pa.StructArray.from_arrays(
                columns, fields=list(_PARAGRAPHS_TYPE.value_type)
            ),
            counts,
        )

    def _signatures(self, minhashes: np.ndarray) -> list[bytes]:
        keys = window_hashes(minhashes.ravel().astype(np.uint64), self.band_rows)[
            :: self.band_rows
        ]
        return [bands.tobytes() for bands in keys.reshape(-1, self.bands)]

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return permutation_multipliers(self.bands * self.band_rows)


def find_duplicate_paragraphs(
    docs: DataFrame, config: ParagraphDedupConfig = ParagraphDedupConfig()
) -> DataFrame:
    """Return one row per occurrence of a duplicated paragraph.

    The columns are ``doc_id``, ``start``, ``end``, ``first_doc_id``, ``first_start`` and ``removed``. Positions are
    end-exclusive word offsets, with words split on ASCII whitespace. Matching is case-insensitive for A to Z. A
    cluster is identified by its first paragraph, ordered by ``doc_id`` and then position. Every paragraph that does
    not overlap the first is marked ``removed``. Input rows are handled as in ``remove_duplicate_paragraphs``.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(
        F.col("doc_id").isNotNull()
    )
    texts = merge_duplicate_ids(texts, _drop_conflicting_ids)
    with scratch_tables(docs.sparkSession) as checkpoint:
        with scratch_tables(docs.sparkSession) as temp_checkpoint:
            paragraphs = _extract_paragraphs(texts, config, temp_checkpoint)
            paragraphs = checkpoint(
                paragraphs.withColumn("node", F.monotonically_increasing_id())
            )
        locations = paragraphs.select("node", "doc_id", "start", "end")

        def load_sets(nodes: DataFrame) -> DataFrame:
            spans = join_without_sort(locations, nodes, ["node"], "left_semi")
            excerpts = pasted_passages.extract_excerpts(
                texts,
                spans,
                checkpoint,
                partial(shingle_set, width=config.shingle_words),
            )
            return excerpts.select("node", F.col("words").alias("shingles"))

        lsh_config = LSHConfig(
            config.threshold, config.bands, _BAND_BYTES, unique_nodes=True
        )
        roots = cluster_by_similarity(paragraphs, load_sets, lsh_config)
        clustered = checkpoint(
            locations.join(roots.union(roots.select("root", "root").distinct()), "node")
        )
        earliest = F.min(
            F.struct("doc_id", "start", (-F.col("end")).alias("minus_end"))
        )
        first_occurrences = checkpoint(
            clustered.groupBy("root").agg(
                earliest.alias("first"), F.count("*").alias("copies")
            )
        )
        is_removed = (F.col("doc_id") != F.col("first.doc_id")) | (
            F.col("start") >= -F.col("first.minus_end")
        )
        cluster_key = F.col("first.doc_id").alias("first_doc_id"), F.col(
            "first.start"
        ).alias("first_start")
        joined = skew_join(clustered, first_occurrences, ["root"], counted_in="copies")
        return materialize(
            joined.select(
                "doc_id", "start", "end", *cluster_key, is_removed.alias("removed")
            )
        )


def remove_duplicate_paragraphs(
    docs: DataFrame, config: ParagraphDedupConfig = ParagraphDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and three word counts for each row of ``docs``.

    ``n_words`` counts words in the original text, ``n_repeated_words`` those in duplicated paragraphs (including
    first occurrences), and ``n_removed_words`` those removed. Duplicates within a document count like any other.

    Null, empty and short texts are returned unchanged, and long texts are never truncated. Rows with the same ID
    and text form one document, and each gets its result. Rows with a null ID, or whose ID has conflicting texts,
    are excluded from matching and returned unchanged. Empty input returns no rows. Other columns are ignored.
    """

    @F.arrow_udf(from_arrow_type(_CLEANED_TYPE))
    def remove_paragraphs(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            spans = iter_tuple_lists(spans)
            for batch in slice_batches([texts]):
                yield pa.array(
                    [_clean_text(text, next(spans)) for text in batch.to_pylist()],
                    _CLEANED_TYPE,
                )

    spans_agg = F.collect_list(F.struct("start", "end", "removed")).alias("spans")
    spans = materialize(
        find_duplicate_paragraphs(docs, config).groupBy("doc_id").agg(spans_agg)
    )
    rows = join_with_bloom_filter(
        docs.select("doc_id", "text"), spans, ["doc_id"], "left"
    )
    return rows.select(
        "doc_id", remove_paragraphs("text", "spans").alias("cleaned")
    ).select("doc_id", "cleaned.*")


def _drop_conflicting_ids(texts: DataFrame) -> DataFrame:
    text_bounds = texts.groupBy("doc_id").agg(
        F.min("text").alias("text"), F.max("text").alias("last")
    )
    return text_bounds.where(F.col("text") == F.col("last")).drop("last")


def _extract_paragraphs(
    texts: DataFrame, config: ParagraphDedupConfig, checkpoint: CheckpointFn
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``end``, ``digest`` and ``signature`` for all long lines and copied passages."""
    min_lengths = config.min_words, config.passage_words

    @F.arrow_udf(
        from_arrow_type(
            pa.struct([("lines", _PARAGRAPHS_TYPE), ("anchors", _ANCHORS_TYPE)])
        )
    )
    def sketch_lines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(batches):
            words, line_offsets, text_offsets = word_hashes_by_line(
                to_utf8_bytes(batch)
            )
            anchors_by_text = list(
                find_anchors_batch(words, text_offsets, *min_lengths)
            )
            anchor_structs = pa.StructArray.from_arrays(
                list(np.concatenate(anchors_by_text, axis=1)), ANCHOR_FIELDS
            )
            lines = config.sketch_lines(words, line_offsets, text_offsets)
            columns = lines, to_list_array(
                anchor_structs, [anchors.shape[1] for anchors in anchors_by_text]
            )
            yield pa.StructArray.from_arrays(columns, ["lines", "anchors"])

    @F.arrow_udf(
        from_arrow_type(
            pa.struct([("runs", _RUNS_TYPE), ("overhangs", _OVERHANGS_TYPE)])
        )
    )
    def sketch_shared_runs(
        targets: pa.Array, sources: pa.Array, span_lists: pa.Array
    ) -> pa.Array:
        sketches, overhang_lists = [], []
        for target, source, spans in zip(
            hashes_from_arrow(targets),
            hashes_from_arrow(sources),
            iter_tuple_lists(span_lists),
        ):
            runs, overhangs = compare_excerpts(target, source, spans, *min_lengths)
            run_sketches = config.sketch(
                target, [(start, end) for start, end, _ in runs]
            )
            sketches.append(
                [(*sketch, shift) for sketch, (_, _, shift) in zip(run_sketches, runs)]
            )
            overhang_lists.append(overhangs)
        columns = pa.array(sketches, _RUNS_TYPE), pa.array(
            overhang_lists, _OVERHANGS_TYPE
        )
        return pa.StructArray.from_arrays(columns, ["runs", "overhangs"])

    def find_shared_runs(alignments: DataFrame) -> DataFrame:
        with scratch_tables(texts.sparkSession) as temp_checkpoint:
            excerpt_pairs = pasted_passages.join_excerpt_pairs(
                temp_checkpoint(alignments), texts, temp_checkpoint
            )
            matches = excerpt_pairs.withColumn(
                "shared", sketch_shared_runs("words", "source_words", "stretches")
            )
            return checkpoint(
                matches.select(
                    "doc_id", "start", "source_doc_id", "source_start", "shared.*"
                )
            )

    def locate_run(prefix: str, shift: Column | int) -> Column:
        bounds = (
            (F.col(f"{prefix}start") + F.col(f"run.{bound}") - shift).alias(bound)
            for bound in ("start", "end")
        )
        return F.struct(F.col(f"{prefix}doc_id").alias("doc_id"), *bounds)

    parsed = checkpoint(
        texts.select("doc_id", sketch_lines("text").alias("read")).select(
            "doc_id", "read.*"
        )
    )
    anchor_matches = find_shared_runs(
        pasted_passages.find_alignments(
            parsed.select("doc_id", F.inline("anchors")), *min_lengths, checkpoint
        )
    )
    overhang_rows = anchor_matches.select("doc_id", "start", F.inline("overhangs"))
    overhang_rows = overhang_rows.withColumn(
        "position", F.col("start") + F.col("position")
    ).drop("start")
    window_matches = find_shared_runs(
        pasted_passages.realign_overhangs(
            overhang_rows, config.passage_words, checkpoint
        )
    )
    runs = anchor_matches.union(window_matches).withColumn("run", F.explode("runs"))
    run_locations = F.array(
        locate_run("", 0), locate_run("source_", F.col("run.shift"))
    )
    passages = runs.select(F.inline(run_locations), "run.digest", "run.signature")
    return parsed.select("doc_id", F.inline("lines")).unionByName(passages.distinct())


def _clean_text(
    text: str | None, spans: list[tuple[int, int, bool]]
) -> tuple[str | None, int, int, int]:
    data = (text or "").encode()
    is_whitespace = np.frombuffer((b" " + data + b" ").translate(_IS_WHITESPACE), bool)
    is_word_boundary = is_whitespace[1:] != is_whitespace[:-1]
    n_words = np.count_nonzero(is_word_boundary) // 2
    if not spans:
        return text, n_words, 0, 0
    repeated_mask, removed_mask = np.zeros((2, n_words), bool)
    for start, end, is_removed in spans:
        (removed_mask if is_removed else repeated_mask)[start:end] = True
    n_repeated = np.count_nonzero(repeated_mask | removed_mask)
    n_removed = np.count_nonzero(removed_mask)
    if n_removed:
        text = _remove_word_spans(
            data, np.flatnonzero(is_word_boundary), removed_mask
        ).decode()
    return text, n_words, n_repeated, n_removed


def _remove_word_spans(
    text: bytes, word_boundaries: np.ndarray, removed_mask: np.ndarray
) -> bytes:
    """Remove the masked word spans, keeping the adjacent whitespace with more line breaks to avoid merging lines."""
    offsets = np.concatenate([[0], word_boundaries, [len(text)]])
    parts = []
    cursor = 0
    padded = np.concatenate([[False], removed_mask, [False]])
    for start, end in np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2).tolist():
        parts.append(text[cursor : offsets[2 * start]])
        if start > 0 and end < len(removed_mask):
            separators = (
                text[offsets[2 * word] : offsets[2 * word + 1]] for word in (start, end)
            )
            parts.append(max(separators, key=lambda separator: separator.count(b"\n")))
        cursor = offsets[2 * end + 1]
    return b"".join([*parts, text[cursor:]])
