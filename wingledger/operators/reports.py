"""Business reports.

Reports that need both tables aggregate the fact table to one row per member before joining the dimension.
This removes hot keys from the join and replaces a distinct member count with a plain count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wingledger.functions.dates import days_before
from wingledger.operators.frames import sum_by, total
from wingledger.operators.sequences import neighbours
from wingledger.operators.staging import with_age_and_staleness
from wingledger.operators.transactions import REPORT_ORDER, completed, latest_reports
from wingledger.policy import CANCELLED, COMPLETED, PENDING, Policy

SEGMENT_COLUMNS = ("country", "tier_code")


def _sort_report(report_df: DataFrame, *keys: str) -> DataFrame:
    return report_df.orderBy(*(F.col(key).asc_nulls_last() for key in keys))


def _sum_miles_with_status(status: str) -> Column:
    miles = F.col("miles_redeemed")
    return total(F.when((F.col("status") == status) & (miles > 0), miles))


def members_by_country(members_df: DataFrame) -> DataFrame:
    """Count members per country, sorted by country."""
    return _sort_report(
        members_df.groupBy("country").agg(F.count("*").alias("members")), "country"
    )


def member_totals(reports_df: DataFrame) -> DataFrame:
    """Compute each member's row count (``txns``) and total miles. Supports streaming."""
    return reports_df.groupBy("member_id").agg(
        F.count("*").alias("txns"), F.sum("miles_redeemed").alias("total_miles")
    )


def segment_totals(member_totals_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Aggregate ``member_totals`` by each member's current country and tier, excluding orphans."""
    return (
        member_totals_df.join(
            members_df.select("member_id", *SEGMENT_COLUMNS), "member_id"
        )
        .groupBy(*SEGMENT_COLUMNS)
        .agg(
            F.sum("txns").alias("txns"),
            F.count("*").alias("members"),
            F.sum("total_miles").alias("total_miles"),
        )
    )


def miles_by_country_tier(fact_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Count redeeming members and sum their miles by country and tier, including every fact row."""
    return _sort_report(
        segment_totals(member_totals(fact_df), members_df).drop("txns"),
        *SEGMENT_COLUMNS,
    )


def completed_miles_rollup(
    transactions_df: DataFrame, members_df: DataFrame
) -> DataFrame:
    """Roll up completed miles by tier, by country and overall. ``grain`` distinguishes subtotals from null groups."""
    measures = ("txns", "members", "total_miles")
    grain = F.elt(
        F.bit_count(F.grouping_id()) + 1,
        F.lit("tier"),
        F.lit("country"),
        F.lit("total"),
    )
    tier_totals_df = segment_totals(
        member_totals(completed(transactions_df)), members_df
    )
    rollup_df = tier_totals_df.rollup(*SEGMENT_COLUMNS).agg(
        grain.alias("grain"), *(F.sum(name).alias(name) for name in measures)
    )
    # A rollup produces no grand total row for empty input.
    zero_total_df = members_df.sparkSession.range(0, 1, 1, 1).select(
        F.lit("total").alias("grain")
    )
    return sum_by([rollup_df, zero_total_df], "grain", *SEGMENT_COLUMNS)


def top_redeemers(
    transactions_df: DataFrame, members_df: DataFrame, top_n: int
) -> DataFrame:
    """Return each country's ``top_n`` members by completed miles. Each task keeps only its local ``top_n`` per country."""
    profiles_df = members_df.select("member_id", "member_name", *SEGMENT_COLUMNS)
    rank = F.row_number().over(
        Window.partitionBy("country").orderBy(F.desc("total_miles"), "member_id")
    )
    ranked_df = (
        member_totals(completed(transactions_df))
        .join(profiles_df, "member_id")
        .withColumn("rank", rank)
    )
    return ranked_df.filter(F.col("rank") <= top_n).select(
        "country",
        F.col("rank").cast("long").alias("country_rank"),
        "member_id",
        "member_name",
        "tier_code",
        "txns",
        "total_miles",
    )


def member_activity(
    transactions_df: DataFrame, members_df: DataFrame, policy: Policy
) -> DataFrame:
    """Summarize each member's staleness, transactions, miles and most frequently used partner."""
    measures = ("txns", "completed_miles", "pending_miles")
    per_partner_df = transactions_df.groupBy("member_id", "partner").agg(
        F.count("*").alias("txns"),
        _sum_miles_with_status(COMPLETED).alias("completed_miles"),
        _sum_miles_with_status(PENDING).alias("pending_miles"),
        F.max("txn_date").alias("last_txn_date"),
    )
    partner_sort_key = F.when(
        F.col("partner").isNotNull(), F.struct(-F.col("txns"), "partner")
    )
    per_member_df = per_partner_df.groupBy("member_id").agg(
        *(F.sum(name).alias(name) for name in measures),
        F.max("last_txn_date").alias("last_txn_date"),
        F.min(partner_sort_key)["partner"].alias("top_partner"),
    )
    profiles_df = with_age_and_staleness(members_df, policy).select(
        "member_id", *SEGMENT_COLUMNS, "stale_member"
    )
    return profiles_df.join(per_member_df, "member_id", "left").fillna(
        0, list(measures)
    )


def staleness_by_segment(members_df: DataFrame, policy: Policy) -> DataFrame:
    """Count stale members (those with no recent flight) by country, tier and ten-year age band."""
    is_stale = F.col("stale_member")
    return (
        with_age_and_staleness(members_df, policy)
        .groupBy(*SEGMENT_COLUMNS, (F.floor(F.col("age") / 10) * 10).alias("age_band"))
        .agg(
            F.count("*").alias("members"),
            F.count_if(is_stale).alias("stale_members"),
            F.count_if(is_stale.isNull()).alias("unknown_members"),
            F.try_divide(F.count_if(is_stale), F.count(is_stale)).alias("stale_share"),
        )
    )


def partner_statements(transactions_df: DataFrame) -> DataFrame:
    """Aggregate transactions and miles by partner and month, with a running total of completed miles."""
    monthly_df = (
        transactions_df.filter(F.col("txn_date").isNotNull())
        .groupBy("partner", F.trunc("txn_date", "month").alias("txn_month"))
        .agg(
            F.count("*").alias("txns"),
            *(
                _sum_miles_with_status(status).alias(f"{status.lower()}_miles")
                for status in (COMPLETED, PENDING, CANCELLED)
            ),
        )
    )
    running_total = F.sum("completed_miles").over(
        Window.partitionBy("partner").orderBy("txn_month")
    )
    return monthly_df.withColumn("completed_to_date", running_total)


def status_transitions(reports_df: DataFrame) -> DataFrame:
    """Count status transitions between a transaction's consecutive reports, with elapsed days and field conflicts."""
    before, after = F.col("before"), F.col("after")
    ignored_fields = ("feed_date", "ingestion_ts", "status")
    elapsed_days = F.datediff(after["feed_date"], before["feed_date"]).cast("long")
    return (
        neighbours(reports_df, "txn_id", REPORT_ORDER)
        .groupBy(
            before["status"].alias("from_status"), after["status"].alias("to_status")
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_if(
                before.dropFields(*ignored_fields) != after.dropFields(*ignored_fields)
            ).alias("conflicts"),
            F.avg(elapsed_days).alias("mean_days"),
            F.max(elapsed_days).alias("max_days"),
        )
    )


def pending_aging(reports_df: DataFrame, policy: Policy) -> DataFrame:
    """Return transactions whose latest report is still pending, with the number of days pending."""
    is_pending = F.col("status") == PENDING
    latest_df = latest_reports(
        reports_df, pending_since=F.min(F.when(is_pending, F.col("feed_date")))
    )
    days_pending = days_before(policy.as_of, "pending_since").alias("days_pending")
    return latest_df.filter(is_pending).select(
        "txn_id",
        "member_id",
        "partner",
        "miles_redeemed",
        "pending_since",
        days_pending,
    )
