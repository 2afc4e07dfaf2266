"""Approximate aggregations that use fixed-size sketches where exact results would need a large shuffle."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingledger.operators.reports import SEGMENT_COLUMNS
from wingledger.operators.transactions import with_member

# 2^14 HyperLogLog buckets: a standard error of 0.8% in at most 8 KB.
_HLL_BITS = 14
# KLL sketches of this size have a normalized rank error below 0.15%.
_KLL_SIZE = 2_000
# Merge per-task frequent-items sketches in this many groups first, so no single task merges them all.
_MERGE_GROUPS = 512


def daily_member_sketches(fact_df: DataFrame) -> DataFrame:
    """Compute a row count and a mergeable HyperLogLog sketch of members per partner and feed date."""
    # Hash the IDs because the sketch ignores empty strings, which count as IDs here.
    sketch = F.hll_sketch_agg(F.xxhash64("member_id"), _HLL_BITS)
    return fact_df.groupBy("partner", "feed_date").agg(
        F.count("*").alias("row_count"), sketch.alias("member_sketch")
    )


def redeeming_members(daily_sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct members per partner and month from daily sketches. A null month marks the all-time total."""
    with_month_df = daily_sketches_df.withColumn(
        "feed_month", F.trunc("feed_date", "month")
    )
    return with_month_df.groupingSets(
        [["partner", "feed_month"], ["partner"]], "partner", "feed_month"
    ).agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("member_sketch")).alias("approx_members"),
    )


def miles_quantiles(
    fact_df: DataFrame, members_df: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate quantiles of positive miles by country and tier, with one column per entry in ``quantiles``."""
    redeemed_df = fact_df.filter(F.col("miles_redeemed") > 0).select(
        "member_id", "miles_redeemed"
    )
    grouped = with_member(redeemed_df, members_df, *SEGMENT_COLUMNS).groupBy(
        *SEGMENT_COLUMNS
    )
    summary_df = grouped.agg(
        F.count("*").alias("row_count"),
        F.max("miles_redeemed").alias("max_miles"),
        F.kll_sketch_agg_bigint("miles_redeemed", _KLL_SIZE).alias("sketch"),
    )
    estimates = {
        name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(q))
        for name, q in quantiles.items()
    }
    return summary_df.withColumns(estimates).drop("sketch")


def heavy_hitter_members(feed_df: DataFrame, min_share: float) -> DataFrame:
    """Find members with at least ``min_share`` of the feed's redemptions, in one pass that shuffles only sketches.

    The frequent-items sketch is sized for an error below 10% of ``min_share``. The reporting threshold
    is 75% of ``min_share`` to avoid false negatives.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError(f"min_share must lie between 0.0001 and 1, not {min_share}")
    max_items_tracked = F.lit(math.ceil(40 / min_share))
    top_k = F.lit(math.ceil(2 / min_share))
    # Explode a single nested field so that schema pruning skips the others.
    redemptions_df = feed_df.filter(F.isnotnull("member_id")).select(
        "member_id", F.explode("redemptions.miles_redeemed")
    )
    partial_sketches_df = (
        redemptions_df.select(
            "member_id", (F.spark_partition_id() % _MERGE_GROUPS).alias("group")
        )
        .groupBy("group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("member_id"), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("txns"),
        )
    )
    # Spark cannot combine zero sketches. Grouping by a constant makes an empty feed return no rows instead.
    merged_df = partial_sketches_df.groupBy(F.lit("all")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("txns").alias("total_txns"),
    )
    top_members_df = merged_df.select(
        F.inline(F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)),
        "total_txns",
    )
    heavy_hitters_df = top_members_df.filter(
        F.col("count") >= F.col("total_txns") * 0.75 * min_share
    )
    return heavy_hitters_df.toDF("member_id", "approx_txns", "total_txns")
