"""Streaming jobs for member records.

A source CSV line with too few or too many fields is malformed. Jobs that load records quarantine such lines.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wingledger.functions.dates import run_timestamp
from wingledger.operators import dimension, metrics, staging
from wingledger.operators.frames import union
from wingledger.operators.landing import unreadable_rows
from wingledger.plans import pending
from wingledger.plans.warehouse import Warehouse
from wingledger.policy import Policy
from wingledger.sources.layouts import Layout
from wingledger.sources.scratch import cached
from wingledger.sources.tables import MicroBatch
from wingledger.streaming.inbox import CORRUPT_RECORD_COLUMNS, drop_malformed_records
from wingledger.streaming.micro_batches import start


def stage_arrivals(
    warehouse: Warehouse,
    feeds: Mapping[Layout, DataFrame],
    policy: Policy,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each incoming row to the staging table exactly once, and quarantine invalid rows."""
    table = warehouse.staged_members

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        staged_df = _quarantine_malformed_records(
            warehouse, batch_df, "stage_arrivals", batch
        )
        _quarantine_invalid_members(
            warehouse, table.read_run(table.append(staged_df, batch)), batch
        )

    return start(
        warehouse,
        "stage_arrivals",
        _stage_feeds(feeds, policy),
        process_batch,
        trigger_interval,
    )


def upsert_regional_members(
    warehouse: Warehouse,
    feeds: Mapping[Layout, DataFrame],
    policy: Policy,
    trigger_interval: str | None = None,
    compaction_ratio: float = pending.COMPACTION_RATIO,
) -> StreamingQuery:
    """Upsert members into the regional targets, and quarantine invalid rows.

    Each micro-batch appends only its own deduplicated changes, which are immediately visible through
    ``pending.current_members``. The targets are rewritten once pending changes reach ``compaction_ratio`` of their
    size. Both writes are atomic across countries, so a member who moves never appears in two.
    """

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            staged_df = _quarantine_malformed_records(
                warehouse, batch_df, "upsert_regional_members", batch
            )
            _quarantine_invalid_members(warehouse, staged_df, batch)
            changes_df = dimension.merge(
                None, staging.valid_members(staged_df, policy), run_timestamp()
            )
            warehouse.regional_changes.append(changes_df, batch)
        if pending.needs_compaction(
            warehouse.regional_changes, warehouse.regional_members, compaction_ratio
        ):
            pending.compact_members(warehouse, policy)

    return start(
        warehouse,
        "upsert_regional_members",
        _stage_feeds(feeds, policy),
        process_batch,
        trigger_interval,
    )


def monitor_quality(
    warehouse: Warehouse,
    feed_df: DataFrame,
    layout: Layout,
    policy: Policy,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain failed row counts per ingestion batch and rule. A late file counts toward the batch it belongs to."""
    table = warehouse.rule_failures
    failures_df = metrics.rule_failures(
        staging.normalize(drop_malformed_records(feed_df), layout), policy
    )
    return start(
        warehouse,
        "monitor_quality",
        failures_df,
        lambda counts_df, _: table.replace(counts_df),
        trigger_interval,
        "complete",
    )


def _stage_feeds(feeds: Mapping[Layout, DataFrame], policy: Policy) -> DataFrame:
    return union(
        staging.stage(
            raw_df,
            layout,
            policy,
            keep=[name for name in CORRUPT_RECORD_COLUMNS if name in raw_df.columns],
        )
        for layout, raw_df in feeds.items()
    )


def _quarantine_malformed_records(
    warehouse: Warehouse, batch_df: DataFrame, source: str, batch: MicroBatch
) -> DataFrame:
    if "refusal" in batch_df.columns:
        warehouse.unreadable.append(
            unreadable_rows(
                batch_df.withColumn("rejection_reason", F.col("refusal")), source
            ),
            batch,
        )
    return drop_malformed_records(batch_df)


def _quarantine_invalid_members(
    warehouse: Warehouse, staged_df: DataFrame, batch: MicroBatch
) -> None:
    warehouse.member_rejects.append(
        staging.rejected_members(staged_df, run_timestamp()), batch
    )
