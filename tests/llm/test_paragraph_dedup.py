"""Tests for substring deduplication, using synthetic texts with injected duplicates and a brute-force reference."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    split_on_whitespace,
    documents,
    replace_words,
    naive_connected_components,
    generate_text,
    with_conflicting_columns,
    words,
)
from wingledger.llm import paragraph_dedup, pasted_passages, shingles

LINE = generate_text(1, 100)
PASSAGE = generate_text(2, 50)
PHRASE = generate_text(3, 31)
LONG = generate_text(4, 120_000)
WRAPPED_PASSAGE = PASSAGE.replace(" ", "\n", 9)

# Maps each case name to (input text, expected text after deduplication).
CASES = {
    "first": (f"{LINE}\n{generate_text(20)} first {PASSAGE} one\n{PHRASE}",) * 2,
    "line": (f"Zoë\n{LINE.upper()}\n🛫", "Zoë\n🛫"),
    "near line": (f"{replace_words(LINE, 30, 32)}\nend", "end"),
    "pasted": (
        f"{generate_text(5)} a {PASSAGE} b {generate_text(6)}",
        f"{generate_text(5)} a b {generate_text(6)}",
    ),
    "pasted twice across lines": (
        f"{generate_text(21)} c {PASSAGE} d {WRAPPED_PASSAGE}\ne",
        f"{generate_text(21)} c d\ne",
    ),
    "within one text": (f"{generate_text(7)}\n{generate_text(7)}", generate_text(7)),
    "short phrase": (f"{PHRASE}\n{generate_text(8)}",) * 2,
    "very long": (f"{LONG} f {PASSAGE}", f"{LONG} f"),
    "one word over and over": ("word " * 30_000,) * 2,
    "the same again": ("g " + "word " * 500, "g"),
    **{f"odd {n}": (text, text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)},
}
NULL_AND_DUPLICATE_ID_ROWS = [
    (None, LINE),
    (100, LINE),
    (100, LINE),
    (101, LINE),
    (101, f"{LINE}\nother"),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    ids, texts = zip(
        *enumerate(text for text, _ in CASES.values()), *NULL_AND_DUPLICATE_ID_ROWS
    )
    return paragraph_dedup.remove_duplicate_paragraphs(
        with_conflicting_columns(documents(spark, texts, ids))
    ).collect()


@pytest.mark.parametrize("case", CASES)
def test_removes_only_duplicate_spans(cleaned, case):
    (row,) = (row for row in cleaned if row.doc_id == list(CASES).index(case))
    n_before, n_after = (len(split_on_whitespace(text)) for text in CASES[case])
    assert (row.text, row.n_words, row.n_removed_words) == (
        CASES[case][1],
        n_before,
        n_before - n_after,
    )


def test_first_occurrence_counts_as_repeated(cleaned):
    assert [row.n_repeated_words for row in cleaned if row.doc_id == 0] == [150]


def test_treats_identical_rows_as_one_document_and_skips_null_or_ambiguous_ids(cleaned):
    removed_counts = {
        doc_id: [row.n_removed_words for row in cleaned if row.doc_id == doc_id]
        for doc_id, _ in NULL_AND_DUPLICATE_ID_ROWS
    }
    assert removed_counts == {None: [0], 100: [100, 100], 101: [0, 0]}


def test_clusters_match_brute_force_and_frequent_passage_is_kept_once(
    spark, no_broadcast
):
    rng = random.Random(0)
    lines = [
        replace_words(
            generate_text(10 + n % 8, 49),
            *rng.sample([0, 1, 2, 24, 46, 48], 2),
            mark=n % 3,
        )
        for n in range(160)
    ]
    passage_texts = [
        "\n".join([*words(n, n % 5), f"left{n}", *PASSAGE.split(), f"right{n}"])
        for n in range(1_200)
    ]
    duplicates = paragraph_dedup.find_duplicate_paragraphs(
        documents(spark, lines + passage_texts)
    ).collect()

    sets = [set(zip(*(line.split()[offset:] for offset in range(5)))) for line in lines]
    edges = [
        (a, b)
        for a, b in combinations(range(160), 2)
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    first_ids = {
        doc_id: root
        for doc_id, root in naive_connected_components(range(160), edges).items()
        if doc_id != root
    }
    first_ids |= dict.fromkeys(range(161, 1_360), 160)
    assert {
        row.doc_id: row.first_doc_id for row in duplicates if row.removed
    } == first_ids
    assert {row.end - row.start for row in duplicates} == {49, 50}


def test_removes_entire_duplicate_when_first_occurrence_is_partial(spark):
    texts = []
    for n in range(80):
        periodic_words = [f"la{n}x{pos % (1 + n % 3)}" for pos in range(40)]
        passage = (
            generate_text(200 + n, 50).split()
            if n < 40
            else [*words(n, 5), *periodic_words, *words(n + 40, 5)]
        )
        fragment = passage[n % 13 :][:38]
        for copy_index, body in enumerate([fragment, passage, passage]):
            padding = 20 + 7 * copy_index if copy_index or n % 2 else 0
            prefix, suffix = (
                [f"{side}{n}x{copy_index}x{pos}" for pos in range(padding)]
                for side in "ab"
            )
            texts.append(" ".join([*prefix, *body, *suffix]))
    rows = sorted(
        paragraph_dedup.remove_duplicate_paragraphs(documents(spark, texts)).collect()
    )
    assert {row.n_repeated_words for row in rows[1::3] + rows[2::3]} == {50}
    assert {row.n_removed_words for row in rows[2::3]} == {50}
    assert [row.text.split() for row in rows[2::3]] == [
        text.split()[:34] + text.split()[84:] for text in texts[2::3]
    ]


def test_periodic_text_is_covered_by_few_paragraphs_and_removed_after_the_first(spark):
    duplicates = paragraph_dedup.find_duplicate_paragraphs(
        documents(spark, ["start\n" + "la\n" * 3_000 + "end"])
    ).collect()
    assert len(duplicates) < 600
    assert {pos for row in duplicates for pos in range(row.start, row.end)} == set(
        range(1, 3_001)
    )
    assert {
        pos for row in duplicates if row.removed for pos in range(row.start, row.end)
    } == set(range(51, 3_001))


def test_batched_line_sketches_and_anchors_match_per_text_results():
    config = paragraph_dedup.ParagraphDedupConfig()
    interleaved_texts = [
        text for n in range(200) for text in ("", generate_text(n, 49 + n % 3))
    ]
    texts = [
        (text or "").encode()
        for text in (*(text for text, _ in CASES.values()), *interleaved_texts, "")
    ]
    hashes, line_offsets, text_offsets = shingles.word_hashes_by_line(texts)
    batch_lines = config.sketch_lines(hashes, line_offsets, text_offsets).to_pylist()
    batch_anchors = pasted_passages.find_anchors_batch(hashes, text_offsets, 32, 50)
    for text, lines, anchors in zip(texts, batch_lines, batch_anchors, strict=True):
        text_hashes, offsets = shingles.word_hashes(text), np.cumsum(
            [0, *(len(line.split()) for line in text.split(b"\n"))]
        )
        sketches = config.sketch(
            text_hashes,
            [(start, end) for start, end in pairwise(offsets) if end - start >= 32],
        )
        expected = [(start, end, signature) for start, end, _, signature in sketches]
        assert [
            (line["start"], line["end"], line["signature"]) for line in lines
        ] == expected
        assert sorted(anchors.T.tolist()) == sorted(
            pasted_passages.anchors(text_hashes, 32, 50).T.tolist()
        )


def test_empty_input_returns_no_rows_and_invalid_lengths_raise(spark):
    assert (
        paragraph_dedup.remove_duplicate_paragraphs(documents(spark, [])).collect()
        == []
    )
    with pytest.raises(ValueError):
        paragraph_dedup.ParagraphDedupConfig(min_words=60)
