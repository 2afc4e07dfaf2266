"""Deduplication, validation and member joins for the redemption fact table.

A *report* is one source record for a transaction. A transaction may have several, for example when it is first
pending and later settled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wingledger.functions.text import list_failed_rules, is_blank
from wingledger.operators.frames import union
from wingledger.operators.ranking import best_per_key
from wingledger.operators.skew import skew_join
from wingledger.policy import COMPLETED, Policy
from wingledger.schemas import REDEMPTION_FACT_FIELDS, TRANSACTIONS

# Sort columns for ranking a transaction's reports: descending, nulls last.
REPORT_ORDER = (
    "feed_date",
    "ingestion_ts",
    "member_id",
    "txn_date",
    "partner",
    "miles_redeemed",
    "status",
)


def latest_reports(
    reports: DataFrame, sort_prefix: Column | None = None, /, **aggregates: Column
) -> DataFrame:
    """Return the latest report per ``txn_id``, with ``aggregates`` computed over all of its reports.

    ``sort_prefix`` is passed to ``best_per_key`` to control the order in which rows are processed.
    """
    latest = best_per_key(
        reports.select(*REDEMPTION_FACT_FIELDS),
        ["txn_id"],
        REPORT_ORDER,
        sort_prefix,
        **aggregates,
    )
    return latest.select(*REDEMPTION_FACT_FIELDS, *aggregates)


def id_suffix(column: str = "txn_id") -> Column:
    """Return a sort prefix that keeps sequential IDs in order, which improves shuffle and file compression."""
    return F.substring(column, -8, 8)


def latest_reports_with(reports: DataFrame, annotations: DataFrame) -> DataFrame:
    """Return ``latest_reports`` left-joined to ``annotations`` on ``txn_id``.

    The join uses both ranking keys, so it reuses the reports' partitioning and avoids shuffling them again.
    """
    latest = latest_reports(reports, id_suffix(), _ending=id_suffix())
    condition = (F.col("_ending") == id_suffix("_noted")) & (
        F.col("txn_id") == F.col("_noted")
    )
    return latest.join(
        annotations.withColumnRenamed("txn_id", "_noted"), condition, "left"
    ).drop("_ending", "_noted")


def merge_reports(
    existing: DataFrame, reports: DataFrame, run_ts: Column, keep_batch_id: bool = False
) -> DataFrame:
    """Upsert reports into transaction table rows in a single shuffle. An exact tie keeps the existing row.

    ``first_feed_date`` is the earliest feed date seen for the ID. ``created_ts`` and ``updated_ts`` are the
    timestamps of the runs that inserted the ID and last replaced its report. With ``keep_batch_id``, reports retain
    their ``batch_id``, and the later batch takes precedence between otherwise identical reports.
    """
    incoming = reports.select(
        *REDEMPTION_FACT_FIELDS,
        *(["batch_id"] if keep_batch_id else []),
        F.col("feed_date").alias("first_feed_date"),
    )
    # Only existing rows have an ``updated_ts``. Nulls sort last, so ties keep the existing row.
    order_cols = [*REPORT_ORDER, "batch_id", "updated_ts"]
    min_aggregates = {name: F.min(name) for name in ("first_feed_date", "created_ts")}
    merged = best_per_key(
        union([existing, incoming]), ["txn_id"], order_cols, **min_aggregates
    )
    timestamped = merged.withColumns(
        {name: F.coalesce(name, run_ts) for name in ("created_ts", "updated_ts")}
    )
    return timestamped.select(TRANSACTIONS.names)


def merge_action(run_ts: Column) -> Column:
    """Classify a transaction row as inserted, updated or kept by the merge that ran at ``run_ts``."""
    return (
        F.when(F.col("created_ts") == run_ts, "inserted")
        .when(F.col("updated_ts") == run_ts, "updated")
        .otherwise("kept")
    )


def completed(transactions: DataFrame, min_miles: int = 0) -> DataFrame:
    """Return completed transactions that redeemed at least ``min_miles``."""
    return transactions.filter(
        (F.col("status") == COMPLETED) & (F.col("miles_redeemed") >= min_miles)
    )


def with_member(
    reports: DataFrame,
    members: DataFrame,
    *attributes: str,
    how: str = "inner",
    costly: bool = False,
    drawn_from: DataFrame | None = None,
    gathered: bool = False,
) -> DataFrame:
    """Add current member attributes to each row using ``skew_join``. An inner join drops orphan rows."""
    profiles = members.select("member_id", *attributes)
    return skew_join(
        reports,
        profiles,
        ["member_id"],
        how,
        costly,
        drawn_from=drawn_from,
        gathered=gathered,
    )


def enrich_with_members(fact: DataFrame, members: DataFrame) -> DataFrame:
    """Enrich transactions with each member's current name, country and tier, dropping orphan rows."""
    member_cols = ("member_name", "country", "tier_code")
    txn_cols = ("txn_id", "txn_date", "partner", "miles_redeemed", "status")
    return with_member(
        fact.select("member_id", *txn_cols), members, *member_cols
    ).select("member_id", *member_cols, *txn_cols)


def orphans(reports: DataFrame, members: DataFrame) -> DataFrame:
    """Return the rows whose ``member_id`` has no match in ``members``."""
    return with_member(reports, members, how="left_anti").select(reports.columns)


def with_member_known(reports: DataFrame, members: DataFrame) -> DataFrame:
    """Add a non-null ``member_known`` flag indicating whether the member exists in ``members``."""
    joined = with_member(
        reports,
        members.withColumn("member_known", F.lit(True)),
        "member_known",
        how="left",
    )
    return joined.select(
        *reports.columns, F.col("member_known").isNotNull().alias("member_known")
    )


def transaction_rules(policy: Policy) -> dict[str, Column]:
    """Return the row-level validation rules in reporting order. Null miles and a null status pass."""
    return {
        "member_id_missing": is_blank("member_id"),
        "txn_id_missing": is_blank("txn_id"),
        "bad_feed_date": F.isnull("feed_date"),
        "bad_txn_date": F.isnull("txn_date"),
        "negative_miles": F.col("miles_redeemed") < 0,
        "unknown_status": ~F.col("status").isin(*policy.statuses),
    }


def validate(reports: DataFrame, members: DataFrame, policy: Policy) -> DataFrame:
    """Add ``rejection_reason``, listing failed rules and then ``orphan`` for an unknown member. Null if valid."""
    is_orphan = ~is_blank("member_id") & ~F.col("member_known")
    reason = list_failed_rules({**transaction_rules(policy), "orphan": is_orphan})
    return (
        with_member_known(reports, members)
        .withColumn("rejection_reason", reason)
        .drop("member_known")
    )


def clean_reports(validated: DataFrame) -> DataFrame:
    """Return the reports that passed validation, without deduplicating by transaction."""
    return validated.filter(F.isnull("rejection_reason")).drop("rejection_reason")


def rejected_reports(validated: DataFrame) -> DataFrame:
    """Return all but the latest valid report per transaction, rejecting valid duplicates as ``duplicate_txn``.

    ``validated`` must have a unique, stable ``report_no``, such as one already persisted to storage.
    It distinguishes exact duplicates and provides a join key that cannot be skewed.
    """
    latest_valid = best_per_key(
        clean_reports(validated), ["txn_id"], [*REPORT_ORDER, "batch_id"]
    )
    rejected = validated.join(
        latest_valid.select("report_no"), "report_no", "left_anti"
    )
    reason = F.coalesce("rejection_reason", F.lit("duplicate_txn"))
    return rejected.select(
        "member_id", "txn_id", "batch_id", reason.alias("rejection_reason")
    )


def union_reports(*sources: DataFrame) -> DataFrame:
    """Union reports from several sources, keeping only the fact table columns."""
    return union(source.select(*REDEMPTION_FACT_FIELDS) for source in sources)
