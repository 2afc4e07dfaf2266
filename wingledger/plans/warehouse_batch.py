"""End-to-end warehouse batch job: land, stage, merge, append, audit, record metrics and report."""

import time
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingledger.operators import metrics, reports
from wingledger.operators.frames import batches_of
from wingledger.plans import member_load, monitoring
from wingledger.plans.parallel import run_concurrently
from wingledger.plans.redemption_load import FEED_SOURCE, load_redemptions
from wingledger.plans.warehouse import Warehouse
from wingledger.policy import Policy
from wingledger.sources.layouts import FORMAL


class WarehouseBatchResult(NamedTuple):
    """Finding counts per audit and the two standard reports."""

    findings: DataFrame
    members_by_country: DataFrame
    miles_by_country_tier: DataFrame


def run_warehouse_batch(
    warehouse: Warehouse,
    member_feed_df: DataFrame,
    redemption_feed_df: DataFrame,
    policy: Policy,
    batch_ids: Sequence[str] | None = None,
    run_ts: datetime | None = None,
) -> WarehouseBatchResult:
    """Load the given batches (all by default) from the formal member feed and the redemption feed.

    Each step overwrites earlier output for the same batches, even when it produces no rows, so a failed run can
    safely be retried. Daily incremental loads give the same result as one full load and rank only that day's
    members. Audits run last and only record their findings.
    """
    start_time = time.monotonic()
    if batch_ids:
        batch_filter = F.col("batch_id").isin(*batch_ids)
        member_feed_df, redemption_feed_df = member_feed_df.filter(
            batch_filter
        ), redemption_feed_df.filter(batch_filter)
    batch_ids = batch_ids or batches_of(member_feed_df, redemption_feed_df)
    warehouse.create()

    def load_members() -> DataFrame:
        staged_df = member_load.stage_members(
            warehouse, {FORMAL: member_feed_df}, policy, run_ts, batch_ids
        )
        member_load.merge_run(warehouse, staged_df, batch_ids, policy, run_ts)
        return staged_df

    def load_fact() -> tuple[DataFrame, DataFrame]:
        return (
            load_redemptions(
                warehouse, redemption_feed_df, FEED_SOURCE, run_ts, batch_ids
            ),
            warehouse.redemptions.read(),
        )

    staged_df, _, (appended_df, fact_df) = run_concurrently(
        warehouse.spark,
        load_members,
        lambda: member_load.land_members(warehouse, {FORMAL: member_feed_df}),
        load_fact,
    )

    members_df = warehouse.members.read()
    warehouse.create_country_views()
    member_metrics_df = metrics.member_batches(staged_df, policy)
    redemption_metrics_df = metrics.redemption_batches(
        redemption_feed_df, members_df, appended_df
    )
    findings_df, _, _ = run_concurrently(
        warehouse.spark,
        lambda: monitoring.audit_warehouse(warehouse, policy),
        lambda: monitoring.record_metrics(
            warehouse, "members", member_metrics_df, "input_rows", start_time
        ),
        lambda: monitoring.record_metrics(
            warehouse, "redemptions", redemption_metrics_df, "input_txns", start_time
        ),
    )
    miles_df = reports.miles_by_country_tier(fact_df, members_df)
    return WarehouseBatchResult(
        findings_df, reports.members_by_country(members_df), miles_df
    )
