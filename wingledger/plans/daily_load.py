"""Incrementally load daily batches of the two raw JSON feeds, tracking completed batches in a ledger."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingledger.operators import envelopes, landing, metrics
from wingledger.operators.frames import batches_of
from wingledger.operators.landing import readable_rows
from wingledger.plans import member_load
from wingledger.plans.parallel import run_concurrently
from wingledger.plans.quarantine import (
    LANDING_SOURCE,
    LINES_SOURCE,
    quarantine_unreadable,
)
from wingledger.plans.redemption_load import load_redemptions
from wingledger.plans.warehouse import Warehouse
from wingledger.policy import Policy
from wingledger.sources.layouts import PORTAL
from wingledger.sources.scratch import cached


def pending_batches(warehouse: Warehouse, *feeds: DataFrame) -> list[str]:
    """Return the feeds' batch IDs that are not yet in the ledger, oldest first."""
    return sorted(set(batches_of(*feeds)) - set(batches_of(warehouse.ledger.read())))


def run_daily_load(
    warehouse: Warehouse,
    member_landing: DataFrame,
    redemption_lines: DataFrame,
    policy: Policy,
    max_batches: int | None = None,
    run_ts: datetime | None = None,
) -> list[str]:
    """Load all pending batches, or only the oldest ``max_batches``, and return their IDs.

    Batches are loaded in a single pass, so backfilling a week rewrites the dimension once instead of seven
    times. The ledger is updated last. If the run fails before then, the next run reloads the batches:
    their staged, rejected and fact rows are overwritten, and the merge is idempotent.

    Batches in the ledger are never reread, so pass only complete batches and use streaming for late-arriving files.
    """
    batches = pending_batches(warehouse, member_landing, redemption_lines)[:max_batches]
    if not batches:
        return []
    batch_filter = F.col("batch_id").isin(batches)

    with (
        cached(
            landing.parse_records(member_landing.filter(batch_filter))
        ) as parsed_records,
        cached(
            envelopes.parse_lines_lenient(redemption_lines.filter(batch_filter))
        ) as lines,
    ):
        records = parsed_records.distinct()

        def load_members() -> DataFrame:
            staged = member_load.stage_members(
                warehouse, {PORTAL: readable_rows(records)}, policy, run_ts, batches
            )
            member_load.merge_batches(warehouse, staged, policy, run_ts)
            return staged

        quarantine_unreadable(
            warehouse, {LANDING_SOURCE: records, LINES_SOURCE: lines}, batches
        )
        staged, reports = run_concurrently(
            warehouse.spark,
            load_members,
            lambda: load_redemptions(
                warehouse, readable_rows(lines), LINES_SOURCE, run_ts, batches
            ),
        )

    batches_df = warehouse.spark.range(0, 1, 1, 1).select(
        F.explode(F.lit(batches)).alias("batch_id")
    )
    warehouse.ledger.append(
        metrics.ledger_entries(batches_df, staged, warehouse.members.read(), reports)
    )
    return batches
