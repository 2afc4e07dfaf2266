"""Tests for SetSketch and near-duplicate clustering against an all-pairs comparison, using synthetic texts."""

import random
from dataclasses import replace
from itertools import combinations
from operator import eq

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
from tests.rows import count_rows, index_by_key, frame
from wingledger.llm import linking, near_duplicates, setsketch
from wingledger.llm.linking import (
    LSHConfig,
    find_local_components,
    cluster_by_similarity,
)
from wingledger.llm.queries import NEAR_DEDUP_CONFIG
from wingledger.llm.shingles import bands_needed, permutation_multipliers

MULTIPLIERS = permutation_multipliers(180)


def shingles(text: str | None) -> set:
    tokens = [word.encode().lower() for word in split_on_whitespace(text)]
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))} - {()}


def make_sketch_pairs(
    n_shared: int, n_unique: int, n_pairs: int = 400
) -> tuple[np.ndarray, ...]:
    elements = np.random.default_rng(n_shared).integers(
        0, 2**64, (n_pairs, n_shared + 2 * n_unique), np.uint64
    )
    sides = (elements[:, : n_shared + n_unique], elements[:, n_unique:])
    left, right = (
        np.array([setsketch.compute_registers(row, MULTIPLIERS) for row in side])
        for side in sides
    )
    return left, right, *np.full((2, n_pairs), n_shared + n_unique)


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(0).integers(0, 2**64, 5_000, np.uint64)
    subsets = elements, elements[:3_000], elements[2_000:], elements[:0]
    union, left, right, empty = (
        setsketch.compute_registers(subset, MULTIPLIERS) for subset in subsets
    )
    assert (setsketch.merge(left, right) == union).all() and not empty.any()


@pytest.mark.parametrize(
    ("shared", "own"), [(20, 90), (100, 50), (170, 15), (17_000, 1_500)]
)
def test_jaccard_estimate_is_accurate_and_prunes_only_dissimilar_pairs(shared, own):
    sketches = make_sketch_pairs(shared, own, 100)
    jaccard = shared / (shared + 2 * own)
    errors = setsketch.estimate_jaccard(setsketch.compare_sketches(*sketches)) - jaccard
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.045
    assert (setsketch.may_reach(*sketches, 0.85) == (jaccard >= 0.85)).all()


def test_band_count_is_minimal_for_false_negative_rate():
    bands = bands_needed(0.85, 6, 1e-6)
    assert (1 - 0.85**6) ** bands <= 1e-6 < (1 - 0.85**6) ** (bands - 1)


def test_local_components_match_naive_implementation():
    src, dst = np.random.default_rng(0).integers(-300, 300, (2, 400))
    expected = naive_connected_components(range(-300, 300), zip(src, dst))
    assert dict(zip(*find_local_components(src, dst).to_pydict().values())) == {
        n: r for n, r in expected.items() if n != r
    }


def test_clusters_match_brute_force_with_skew_chains_threshold_ties_and_edge_cases(
    spark, no_broadcast
):
    rng = random.Random(0)
    base_text = generate_text(1, 150)
    chain_words = words(2, 400)
    long_text = generate_text(3, 100_000)
    variants = [
        replace_words(
            base_text, *rng.sample(range(150), rng.randrange(1, 5)), mark=n % 40
        )
        for n in range(300)
    ]
    boundary_texts = [" ".join(words(4, count)) for count in (24, 21)] + [
        " ".join(words(5, count)) for count in (24, 20)
    ]
    case_variants = ["Ab cd É", "aB\tCD É", "ab cd é", "ab cd"]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *case_variants,
        *boundary_texts,
        *variants,
        *[generate_text(6, 20)] * 1_200,
        long_text,
        replace_words(long_text, 99_000),
    ]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 200, 10)]
    rng.shuffle(texts)

    first_ids = {text: doc_id for doc_id, text in reversed(list(enumerate(texts)))}
    sets = {doc_id: shingles(text) for text, doc_id in first_ids.items()}
    candidates = (
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and 0.8 < len(sets[b]) / len(sets[a]) < 1.25
    )
    edges = [
        (a, b)
        for a, b in candidates
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    exact_duplicates = [
        (doc_id, first_ids[text])
        for doc_id, text in enumerate(texts)
        if sets[first_ids[text]]
    ]
    roots = naive_connected_components(range(len(texts)), edges + exact_duplicates)
    clusters_df = near_duplicates.find_duplicate_clusters(
        with_conflicting_columns(documents(spark, texts)), NEAR_DEDUP_CONFIG
    )
    expected = {
        doc_id: (len(sets[first_ids[texts[doc_id]]]), root, root == doc_id)
        for doc_id, root in roots.items()
    }
    assert (
        index_by_key(clusters_df, "doc_id", "n_shingles", "component_id", "kept")
        == expected
    )


def assert_bucket_links_preserved(
    spark, sets: list[set], get_buckets=lambda node: [0]
) -> None:
    rows = [
        (node, str(sorted(values)).encode(), bytes(get_buckets(node)), sorted(values))
        for node, values in enumerate(sets)
    ]
    df = frame(
        spark, "node long, digest binary, signature binary, shingles array<long>", rows
    )
    config = replace(
        LSHConfig(0.7, bands=len(get_buckets(0)), band_bytes=1), block_load=20_000
    )
    clusters_df = cluster_by_similarity(
        df, lambda nodes: df.join(nodes, "node").select("node", "shingles"), config
    )
    pairs = (
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if any(map(eq, get_buckets(a), get_buckets(b)))
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 10 * len(sets[a] & sets[b]) >= 7 * len(sets[a] | sets[b])
    ]
    roots = naive_connected_components(range(len(sets)), edges)
    assert index_by_key(clusters_df, "node", "root") == {
        node: root for node, root in roots.items() if node != root
    }


def test_splitting_bucket_into_tiles_preserves_all_links(spark):
    rng = random.Random(1)
    sets = [set(rng.sample(range(14), rng.randint(4, 9))) for _ in range(120)]
    assert_bucket_links_preserved(spark, sets)


@pytest.mark.parametrize(
    "least_own", [16, 15, 4], ids=["none alike", "a tie", "alike through one"]
)
def test_sets_sharing_a_template_skip_tiled_comparison(
    spark, no_broadcast, monkeypatch, least_own
):
    original_compare = linking._compare_in_tiles
    tiled_bucket_counts = []

    def compare_spy(members, buckets, *args):
        tiled_bucket_counts.append(buckets.count())
        return original_compare(members, buckets, *args)

    monkeypatch.setattr(linking, "_compare_in_tiles", compare_spy)
    unique_counts = [40, *(16 + n % 20 for n in range(200)), least_own, least_own]
    sets = [
        {*range(70), *range(100 * n, 100 * n + count)}
        for n, count in enumerate(unique_counts, 1)
    ]
    # These three sets share a separate bucket, and only a tiled comparison can link the last two.
    sets += [{-1}, set(range(-20, -10)), set(range(-21, -10))]
    assert_bucket_links_preserved(
        spark,
        sets,
        lambda node: [0, node % 40] if node < len(unique_counts) else [1, 40],
    )
    assert tiled_bucket_counts == [1]


def test_keeps_one_row_per_cluster_and_rows_with_null_id_or_no_words(spark):
    rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (2, generate_text(1)),
        (None, generate_text(1)),
        (3, generate_text(2)),
        (3, generate_text(3)),
        (4, generate_text(3)),
    ]
    ids, texts = zip(*rows, (5, None), (6, None))
    docs = with_conflicting_columns(documents(spark, texts, ids, lang=None))
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert count_rows(deduplicated_df, "doc_id") == {1: 1, None: 1, 3: 2, 5: 1, 6: 1}
