"""Queries for data quality audits and load metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wingledger.functions.dates import run_timestamp
from wingledger.operators import (
    audits,
    dimension,
    envelopes,
    metrics,
    staging,
    transactions,
)
from wingledger.operators.frames import union, where_computed
from wingledger.operators.landing import readable_rows
from wingledger.plans import monitoring
from wingledger.plans.quarantine import FILES_SOURCE, LINES_SOURCE
from wingledger.policy import Policy
from wingledger.queries.inputs import (
    POLICY,
    RUN_TS,
    STAGED_COLUMNS,
    Inputs,
    new_warehouse,
)
from wingledger.sources.dataset import FEEDS
from wingledger.sources.layouts import FORMAL, REGIONAL_LAYOUTS
from wingledger.sources.scratch import materialized

_ALL_LAYOUTS = (*REGIONAL_LAYOUTS, FORMAL)
_TIMINGS = ("duration_seconds", "records_per_second")


def audit_missing_mandatory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the central feed rows missing an ID, a name or an enrollment date."""
    normalized_df = staging.normalize(Inputs(spark, data_dir).formal_feed(), FORMAL)
    return audits.missing_mandatory(normalized_df).agg(
        F.count("*").alias("missing_mandatory")
    )


def audit_duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate member IDs in the central feed, across all batches."""
    return audits.repeated(
        staging.normalize(Inputs(spark, data_dir).formal_feed(), FORMAL), "member_id"
    )


def audit_duplicates_in_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return member IDs duplicated within the same source and batch, for all four sources."""
    return audits.duplicates_in_batch(
        staging.normalize_feeds(Inputs(spark, data_dir).member_feeds(_ALL_LAYOUTS))
    )


def audit_invalid_tier(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Return staged rows whose tier is non-null but not an accepted value."""
    return audits.invalid_tiers(
        Inputs(spark, data_dir).staged_formal(policy), policy
    ).select(*STAGED_COLUMNS)


def audit_flight_before_enrollment(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Return staged rows whose last flight date is before their enrollment date."""
    staged_df = Inputs(spark, data_dir).staged_formal(policy)
    return audits.rule_violations(staged_df, "flight_before_enrollment", policy).select(
        *STAGED_COLUMNS
    )


def audit_future_dob(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Return staged rows whose date of birth is after the as-of date."""
    staged_df = Inputs(spark, data_dir).staged_formal(policy)
    return audits.rule_violations(staged_df, "future_dob", policy).select(
        *STAGED_COLUMNS
    )


def audit_invalid_country(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Return staged rows whose country is missing, malformed or not listed in the policy."""
    return audits.invalid_countries(
        Inputs(spark, data_dir).staged_formal(policy), policy
    )


def audit_unreadable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dates that are present but cannot be parsed, across all four layouts."""
    return audits.malformed_dates(Inputs(spark, data_dir).member_feeds(_ALL_LAYOUTS))


def audit_unreadable_redemption_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dates and miles in the partners' JSON lines and files that are present but cannot be cast."""
    inputs = Inputs(spark, data_dir)

    def audit_source(
        source: str, parsed_df: DataFrame, id_column: str, envelope_no: Column
    ) -> DataFrame:
        source_table = F.lit(source).alias("source_table")
        lineage_cols = (
            source_table,
            F.col(id_column).alias("source_id"),
            envelope_no.alias("envelope_no"),
        )
        findings_df = audits.uncastable_values(readable_rows(parsed_df))
        return findings_df.select(
            *lineage_cols,
            "element_no",
            "field_name",
            "raw_value",
            "source_file",
            "batch_id"
        )

    lines = envelopes.parse_lines(inputs.table(LINES_SOURCE))
    files = envelopes.parse_files(inputs.table(FILES_SOURCE))
    line_findings_df = audit_source(
        LINES_SOURCE, lines, "record_id", F.lit(1).cast("long")
    )
    return union(
        [
            line_findings_df,
            audit_source(FILES_SOURCE, files, "file_id", F.col("part_no")),
        ]
    )


def audit_member_id_collisions(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Return member IDs that regional offices may have assigned to different people."""
    normalized_df = staging.normalize_feeds(Inputs(spark, data_dir).member_feeds())
    return audits.id_collisions(staging.valid_members(normalized_df, policy))


def audit_duplicate_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate transaction IDs in the fact table."""
    return audits.repeated(Inputs(spark, data_dir).fact(), "txn_id")


def audit_reused_txn_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction IDs associated with more than one member in the fact table."""
    return audits.reused_txn_ids(Inputs(spark, data_dir).fact())


def audit_negative_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with negative miles."""
    return audits.negative_miles(Inputs(spark, data_dir).fact())


def audit_orphan_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with no matching member in the dimension."""
    inputs = Inputs(spark, data_dir)
    return transactions.orphans(inputs.fact(), inputs.members())


def audit_unknown_statuses(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Return statuses in the fact table that are not accepted values."""
    return audits.unknown_statuses(Inputs(spark, data_dir).fact(), policy)


def warehouse_quality_checks(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Run the nine warehouse audits, persist their findings as tables and return the count per audit."""
    inputs = Inputs(spark, data_dir)
    staged_df = inputs.staged_formal(policy)
    with materialized(
        where_computed(staged_df, ~staging.is_valid(policy)).select(*STAGED_COLUMNS)
    ) as invalid_df:
        checks = audits.warehouse_audits(
            staged_df, inputs.members(), inputs.fact(), policy, invalid_df
        )
        return monitoring.record_audits(new_warehouse(spark), checks)


def member_batch_metrics(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Record and return input, valid, rejected, duplicate, target and per-country counts for each member batch."""
    metrics_df = metrics.member_batches(
        Inputs(spark, data_dir).staged_formal(policy), policy
    )
    return monitoring.record_metrics(
        new_warehouse(spark), "members", metrics_df, "input_rows"
    ).drop(*_TIMINGS)


def redemption_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record and return per-batch totals of envelopes, loaded and dropped elements, duplicates, orphans and miles."""
    inputs = Inputs(spark, data_dir)
    metrics_df = metrics.redemption_batches(inputs.redemption_feed(), inputs.members())
    return monitoring.record_metrics(
        new_warehouse(spark), "redemptions", metrics_df, "input_txns"
    ).drop(*_TIMINGS)


def reconcile_member_load(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Reconcile each regional file's row count against its rejected, superseded and current rows."""
    return metrics.reconcile_files(
        staging.normalize_feeds(Inputs(spark, data_dir).member_feeds()), policy
    )


def reconcile_member_sources(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Return members that differ between the regional targets and the central dimension after both are loaded."""
    inputs = Inputs(spark, data_dir)
    loaded_at = run_timestamp(RUN_TS)
    valid_df = staging.valid_members(
        staging.normalize_feeds(inputs.member_feeds()), policy
    )
    regional = dimension.merge(None, valid_df, loaded_at)
    central = dimension.merge(
        dimension.adopt(inputs.members()),
        inputs.valid_formal(policy),
        loaded_at,
        overwrite=True,
    )
    return audits.source_differences(regional, central)


def key_skew_profile(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Return the most frequent member IDs in the member feed, the redemption feed and the fact table."""
    inputs = Inputs(spark, data_dir)
    table_names = ("member_feed_formal", "redemption_feed", "redemption_fact")
    return metrics.most_frequent_keys(
        {name: inputs.table(name) for name in table_names}, "member_id", top
    )


def redemption_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's reporting lag in days, which determines the lookback window for incremental runs."""
    return metrics.feed_lateness(Inputs(spark, data_dir).fact())


def file_delivery_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late and redelivered file counts per feed and batch, and the days each batch took to complete."""
    inputs = Inputs(spark, data_dir)
    return metrics.delivery_timeliness({name: inputs.table(name) for name in FEEDS})
