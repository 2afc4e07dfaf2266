"""SCD Type 2 history of member country and tier, which the current dimension overwrites."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wingledger.functions.text import is_country_code
from wingledger.operators.dimension import RANK_COLUMNS, latest_records, member_order
from wingledger.operators.frames import union
from wingledger.operators.ranking import rank_struct
from wingledger.operators.skew import skew_join
from wingledger.policy import Policy


def build_member_versions(initial_df: DataFrame, valid_df: DataFrame) -> DataFrame:
    """Return one row per member and run of consecutive batches with the same country and tier.

    A version is effective from ``from_batch_id`` (inclusive; null for the initial snapshot) to ``to_batch_id``
    (exclusive; null for the current version). Records are first deduplicated by member and batch, so the size
    of each window partition is bounded by the number of batches.
    """
    columns = ["member_id", "batch_id", *RANK_COLUMNS, "tier_code"]
    latest_per_batch = latest_records(
        union(df.select(columns) for df in (initial_df, valid_df)),
        ["member_id", "batch_id"],
    )

    member_window = Window.partitionBy("member_id").orderBy(
        F.col("batch_id").asc_nulls_first()
    )
    cumulative_window = member_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_latest = F.max(rank_struct([*member_order(), "country", "tier_code"])).over(
        cumulative_window
    )
    states = latest_per_batch.select(
        "member_id", "batch_id", running_latest.alias("winner")
    ).select(
        "member_id",
        "batch_id",
        F.struct("winner.country", "winner.tier_code").alias("state"),
    )
    has_changed = ~F.col("state").eqNullSafe(F.lag("state").over(member_window))
    version_starts = states.withColumn("changed", has_changed).filter("changed")
    return version_starts.select(
        "member_id",
        F.row_number().over(member_window).cast("long").alias("version_no"),
        "state.*",
        F.col("batch_id").alias("from_batch_id"),
        F.lead("batch_id").over(member_window).alias("to_batch_id"),
    )


def country_moves(versions: DataFrame) -> DataFrame:
    """Count moves and distinct members for each pair of origin and destination country codes."""
    moves = _count_transitions(versions, "country").filter(
        is_country_code("before") & is_country_code("after")
    )
    return moves.toDF("from_country", "to_country", "moves", "members")


def tier_changes(versions: DataFrame, policy: Policy) -> DataFrame:
    """Count upgrades or downgrades, and distinct members, for each pair of allowed tiers."""
    from_rank, to_rank = (
        F.array_position(F.lit(list(policy.tiers)), F.col(name))
        for name in ("before", "after")
    )
    changes = _count_transitions(versions, "tier_code").filter(
        (from_rank > 0) & (to_rank > 0)
    )
    with_direction = changes.withColumn(
        "direction", F.when(to_rank < from_rank, "upgrade").otherwise("downgrade")
    )
    return with_direction.withColumnsRenamed(
        {"before": "from_tier", "after": "to_tier"}
    )


def _count_transitions(versions: DataFrame, attribute: str) -> DataFrame:
    previous = F.lag(attribute).over(
        Window.partitionBy("member_id").orderBy("version_no")
    )
    transitions = versions.select(
        "member_id", previous.alias("before"), F.col(attribute).alias("after")
    )
    return (
        transitions.filter(F.col("before") != F.col("after"))
        .groupBy("before", "after")
        .agg(
            F.count("*").alias("changes"),
            F.count_distinct("member_id").alias("members"),
        )
    )


def with_member_version(df: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the member's country and tier as of each row's batch, along with the current values.

    Each member's few versions are collected into one array, so the point-in-time lookup needs no range join
    and cannot drop or duplicate rows.
    """
    version = F.struct("version_no", "from_batch_id", "country", "tier_code")
    timelines = versions.groupBy("member_id").agg(
        F.sort_array(F.collect_list(version)).alias("_timeline")
    )
    versions_to_date = F.filter(
        "_timeline",
        lambda v: F.coalesce(v["from_batch_id"] <= F.col("batch_id"), F.lit(True)),
    )
    joined = skew_join(df, timelines, ["member_id"], "left").withColumns(
        {
            "_then": F.try_element_at(versions_to_date, F.lit(-1)),
            "_now": F.try_element_at("_timeline", F.lit(-1)),
        }
    )
    return joined.select(
        *df.columns,
        F.col("_then").isNotNull().alias("member_known"),
        F.col("_then.country").alias("country_then"),
        F.col("_then.tier_code").alias("tier_then"),
        F.col("_now.country").alias("country_now"),
        F.col("_now.tier_code").alias("tier_now"),
    )
