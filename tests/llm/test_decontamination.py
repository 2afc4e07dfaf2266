"""Tests for benchmark decontamination against brute-force alignment, using synthetic documents and items."""

import random
from itertools import combinations

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import count_rows, index_by_key, frame
from wingledger.llm import decontamination
from wingledger.llm.corpus import SCHEMAS
from wingledger.llm.decontamination import OverlapConfig

BENCHMARK_ITEM = generate_text(1_000, 30)


def benchmark(spark, *items):
    return with_conflicting_columns(frame(spark, SCHEMAS["benchmark"], list(items)))


def has_matching_window(text: list[str], item: list[str], tolerance: int) -> bool:
    width, text = min(len(item), 16), [*"###", *text, *"###"]
    windows = [
        [words[i : i + width] for i in range(len(words) - width + 1)]
        for words in (text, item)
    ]
    return any(
        sum(map(str.__ne__, left, right)) <= tolerance
        for left in windows[0]
        for right in windows[1]
    )


@pytest.mark.parametrize("broadcast_seeds", [1_000_000, 0])
def test_overlaps_match_brute_force_with_and_without_broadcast(
    spark, no_broadcast, broadcast_seeds
):
    rng = random.Random(0)
    config = OverlapConfig(broadcast_seeds=broadcast_seeds)
    items = [generate_text(500 + length, length) for length in (7, 8, 11, 14, 16, 24)]
    tolerances = [config.tolerance(min(len(item.split()), 16)) for item in items]
    assert tolerances == [-1, 0, 1, 2, 3, 3]

    def make_text(seed: int) -> str:
        sampled_items = rng.sample(items, 2)
        mutated_items = (
            replace_words(item, *rng.sample(range(24), rng.randrange(9)))
            for item in sampled_items
        )
        return (
            " ".join([generate_text(seed, seed % 3), *mutated_items][seed % 2 :])
            .strip()
            .partition(" ")[2]
        )

    texts = [make_text(seed) for seed in range(250)]
    flagged_df = decontamination.flag_contaminated(
        documents(spark, texts), benchmark(spark, *enumerate(items)), config
    )
    indexed_items = list(enumerate(item.split() for item in items))
    expected = [
        [
            n
            for n, item in indexed_items
            if has_matching_window(text.split(), item, tolerances[n])
        ]
        for text in texts
    ]
    assert index_by_key(flagged_df, "doc_id", "item_ids") == dict(enumerate(expected))
    assert 50 < sum(map(bool, expected)) < 230


def test_masks_cover_every_combination_of_three_substitutions(spark):
    item = generate_text(1, 16)
    texts = [
        replace_words(item, *positions) for positions in combinations(range(16), 3)
    ]
    flagged_df = decontamination.flag_contaminated(
        documents(spark, texts), benchmark(spark, (1, item))
    )
    assert count_rows(flagged_df, "contaminated") == {True: 560}
    with pytest.raises(ValueError, match="would miss"):
        OverlapConfig(masks=("11111111",))


def test_locates_overlap_at_end_of_long_text_ignoring_case_and_punctuation(spark):
    excerpt = ", ".join(replace_words(BENCHMARK_ITEM, 12).upper().split()[5:])
    docs = documents(
        spark, [f"{generate_text(2, 150_000)} no {excerpt}!", *EDGE_CASE_TEXTS]
    )
    benchmark_df = benchmark(
        spark, (7, BENCHMARK_ITEM), (7, BENCHMARK_ITEM), (8, None), (9, ""), (10, "one")
    )
    assert count_rows(decontamination.find_overlaps(docs, benchmark_df)) == {
        (0, 7, 150_001, 150_026, 5, 24): 1
    }


def test_drop_contaminated_evaluates_each_row_independently(spark):
    ids, texts = zip(
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (1, "clean"),
        (None, BENCHMARK_ITEM),
        (None, "clean"),
        (2, None),
        (2, None),
    )
    docs = with_conflicting_columns(documents(spark, texts, ids))
    clean_df = decontamination.drop_contaminated(
        docs, benchmark(spark, (None, BENCHMARK_ITEM))
    )
    assert clean_df.columns == docs.columns
    assert count_rows(clean_df, "doc_id", "text") == {
        (1, "clean"): 1,
        (None, "clean"): 1,
        (2, None): 2,
    }


def test_handles_empty_documents_or_benchmark(spark):
    assert decontamination.flag_contaminated(
        documents(spark, [BENCHMARK_ITEM]), benchmark(spark)
    ).collect() == [(0, False, 0, [], 0)]
    assert (
        decontamination.flag_contaminated(
            documents(spark, []), benchmark(spark, (1, BENCHMARK_ITEM))
        ).collect()
        == []
    )
