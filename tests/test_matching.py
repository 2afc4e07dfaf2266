"""Test record linkage and fuzzy matching against brute-force results. All member data is synthetic."""

import random
from itertools import product

import pytest

from tests.rows import count_rows, index_by_key, fact, frame, member, member_dim, report
from wingledger.operators import identity, similarity
from wingledger.operators.components import component_roots
from wingledger.operators.similarity import match_similar_names


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def test_connected_components_handle_chain_star_and_cycle_graphs(spark):
    chain = random.Random(0).sample(range(100, 140), 40)
    groups = [chain, list(range(200, 260)), [1, 2, 3]]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((259, leaf) for leaf in groups[1]),
        (1, 2),
        (2, 3),
        (3, 1),
        (9, 9),
    ]
    roots_df = component_roots(frame(spark, "a long, b long", edges * 2), "a", "b")
    expected = {
        node: min(group) for group in groups for node in group if node != min(group)
    }
    assert index_by_key(roots_df, "node", "root") == expected


@pytest.mark.parametrize(
    ("max_bucket_pairs", "signature_cost"), [(4_096, 4), (2, 4), (2, 0)]
)
def test_similarity_join_matches_brute_force_when_buckets_are_tiled_or_split(
    spark, monkeypatch, max_bucket_pairs, signature_cost
):
    monkeypatch.setattr(similarity, "_PAIRS_PER_SIGNATURE", signature_cost)
    monkeypatch.setattr(similarity, "_TILE_NAMES", 4)
    rng = random.Random(1)

    def generate_names() -> set[tuple[int, str]]:
        suffixes = (
            "".join(rng.choices("ab🛫", k=rng.randrange(7))) for _ in range(150)
        )
        return {
            (rng.randrange(2), rng.choice(["", "ila vo"]) + suffix)
            for suffix in suffixes
        }

    new, existing = generate_names(), generate_names()
    expected = {
        (new_block, new_name, existing_name, distance): 1
        for (new_block, new_name), (existing_block, existing_name) in product(
            new, existing
        )
        if new_block == existing_block
        and (distance := edit_distance(new_name, existing_name)) <= 2
    }
    input_dfs = (
        frame(spark, "block int, name string", [*rows, (None, "a"), (0, None)])
        for rows in (new, existing)
    )
    assert (
        count_rows(match_similar_names(*input_dfs, "block", max_bucket_pairs))
        == expected
    )


def test_similarity_join_matches_brute_force_for_names_with_long_common_prefix(spark):
    rng = random.Random(2)
    prefix = "".join(rng.choices("abcdefgh", k=994))
    new, existing = (
        {"".join(rng.choices("abcde", k=6)) for _ in range(300)} for _ in range(2)
    )
    distances = (
        (left, right, edit_distance(left, right))
        for left, right in product(new, existing)
    )
    expected = {
        (0, prefix + left, prefix + right, distance): 1
        for left, right, distance in distances
        if distance <= 2
    }
    input_dfs = (
        frame(
            spark,
            "block int, name string",
            [(0, prefix + suffix) for suffix in suffixes],
        )
        for suffixes in (new, existing)
    )
    assert count_rows(match_similar_names(*input_dfs, "block")) == expected


def test_duplicate_detection_returns_all_name_matches_for_new_members_only(spark):
    existing_df = member_dim(
        spark,
        member("s1"),
        member("s2", member_name="ILA VOSS"),
        member("s3", dob=None),
    )
    current_df = member_dim(
        spark,
        member("s1"),
        member("n1", member_name="Ila Vos"),
        member("n2"),
        member("n3", dob=None),
    )
    expected_pairs = {
        ("n1", "s1", 1),
        ("n1", "s2", 1),
        ("n2", "s1", 0),
        ("n2", "s2", 0),
    }
    assert count_rows(
        identity.probable_duplicates(current_df, existing_df)
    ) == dict.fromkeys(expected_pairs, 1)


def test_orphan_id_is_resolved_only_when_match_is_unique(spark):
    members_df = member_dim(spark, member("0007"), member("0008"), member("8"))
    fact_df = fact(
        spark,
        *(
            report(member_id=raw_id)
            for raw_id in ("0007", "7", "7", "M0007\t", "08", "70", "", "7x")
        ),
    )
    matches = index_by_key(
        identity.orphan_owners(fact_df, members_df),
        "orphan_member_id",
        "member_id",
        "orphan_miles",
    )
    assert matches == {"7": ("0007", 1000), "M0007\t": ("0007", 500)}
