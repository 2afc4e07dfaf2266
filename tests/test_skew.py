"""Tests that skew handling redistributes hot keys across tasks without changing results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.rows import count_rows
from wingledger.operators.sequences import neighbours
from wingledger.operators.skew import (
    salt_count_per_key,
    skew_join,
    skew_join_many_to_many,
)

ROWS = 12_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows have key 0, a sixth have a null key, and values repeat."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 > 0 THEN id % 500 END AS key"
    return spark.range(ROWS, numPartitions=8).selectExpr(key_expr, "id % 5000 AS value")


@pytest.fixture
def lookup(spark):
    return spark.range(300).selectExpr("id AS key", "-id AS found")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(skewed, lookup, no_broadcast, how):
    assert count_rows(skew_join(skewed, lookup, ["key"], how)) == count_rows(
        skewed.join(lookup, "key", how)
    )


def test_skew_join_splits_hot_key_across_partitions(
    spark, skewed, lookup, no_broadcast, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for df in (skewed, skewed.select("key")):
        hot_key_df = (
            skew_join(df, lookup, ["key"])
            .withColumn("task", F.spark_partition_id())
            .filter("found = 0")
        )
        assert max(count_rows(hot_key_df, "task").values()) <= ROWS / 4


@pytest.mark.parametrize(("threshold", "broadcast"), [("10m", True), ("1k", False)])
def test_lookup_is_broadcast_only_within_threshold(
    skewed, lookup, setting, capsys, threshold, broadcast
):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    skew_join(skewed, lookup, ["key"]).explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast


def test_uniformly_distributed_keys_are_not_salted(spark):
    assert (
        salt_count_per_key(spark.range(100_000).selectExpr("id % 50 AS key"), ["key"])
        is None
    )


def test_many_to_many_skew_join_matches_regular_join(spark, no_broadcast):
    left_df = spark.range(3_000).selectExpr(
        "CASE WHEN id < 1000 THEN 0 WHEN id < 2990 THEN 1 ELSE 2 END AS key", "id a"
    )
    right_df = spark.range(3_000).selectExpr(
        "CASE WHEN id < 1000 THEN 0 WHEN id < 2990 THEN 2 ELSE 1 END AS key", "id b"
    )

    def summarize(joined_df):
        return count_rows(
            joined_df.groupBy("key").agg(
                F.count("*"), F.sum(F.hash("a", "b")).alias("checksum")
            )
        )

    assert summarize(skew_join_many_to_many(left_df, right_df, ["key"])) == summarize(
        left_df.join(right_df, "key")
    )


def test_neighbours_pairs_consecutive_rows_across_hot_key_ranges(skewed):
    values_by_key = {}
    for key, value in sorted(count_rows(skewed), key=lambda row: row[1]):
        values_by_key.setdefault(key, []).append(value)
    expected = Counter(
        (key, *pair)
        for key, values in values_by_key.items()
        for pair in zip(values, values[1:], strict=False)
    )
    pairs_df = neighbours(skewed, "key", ["value"]).selectExpr(
        "key", "before.value AS one", "after.value AS other"
    )
    assert count_rows(pairs_df) == expected
