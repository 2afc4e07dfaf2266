"""Load redemption feeds into the fact table (every transaction report) and the deduplicated transaction table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wingledger.functions.dates import run_timestamp
from wingledger.functions.text import list_failed_rules, is_one_of
from wingledger.operators import envelopes, transactions
from wingledger.operators.dimension import RANK_COLUMNS, latest_records
from wingledger.operators.frames import batches_of, partition_values, union
from wingledger.operators.skew import skew_join
from wingledger.plans.parallel import run_concurrently
from wingledger.plans.warehouse import Warehouse, rebalance_by_feed_date
from wingledger.policy import Policy
from wingledger.schemas import REDEMPTIONS, REDEMPTION_FACT_FIELDS
from wingledger.sources.scratch import cached, materialized

FEED_SOURCE = "redemption_feed"
VALIDATED_SOURCE = "validated_feed"
WAITING, RELEASED = "waiting", "released"


def build_fact_rows(
    feed_df: DataFrame, source: str, run_ts: datetime | None = None
) -> DataFrame:
    """Flatten envelopes into fact table rows, defaulting a missing ``ingestion_ts`` to ``run_ts``."""
    return _as_fact(envelopes.fact_rows(feed_df), source, run_ts)


def _as_fact(df: DataFrame, source: str, run_ts: datetime | None) -> DataFrame:
    ingestion_ts = F.coalesce(
        *(["ingestion_ts"] if "ingestion_ts" in df.columns else []),
        run_timestamp(run_ts)
    )
    df = df.withColumns({"source": F.lit(source), "ingestion_ts": ingestion_ts})
    return df.select([name for name in REDEMPTIONS.names if name in df.columns])


def load_redemptions(
    warehouse: Warehouse,
    feed_df: DataFrame,
    source: str = FEED_SOURCE,
    run_ts: datetime | None = None,
    batch_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Append complete batches of envelopes to the fact table without cleaning, replacing any earlier load of them.

    Only transactions missing a member ID, feed date or transaction ID are excluded; they go to the reject table.
    The feed is flattened once for both writes. Returns the appended rows as written.
    """
    table = warehouse.redemptions
    partition_filter = {
        "source": [source],
        "batch_id": batch_ids or batches_of(feed_df),
    }
    not_null_rules = {
        "member_id_missing": "member_id",
        "txn_id_missing": "txn_id",
        "bad_feed_date": "feed_date",
    }
    reason = list_failed_rules(
        {rule: F.col(column).isNull() for rule, column in not_null_rules.items()}
    )
    with cached(_as_fact(envelopes.transactions(feed_df), source, run_ts)) as fact_df:
        rejected_df = fact_df.filter(reason.isNotNull()).withColumn(
            "rejection_reason", reason
        )
        run, _ = run_concurrently(
            warehouse.spark,
            lambda: table.replace(
                rebalance_by_feed_date(fact_df.filter(reason.isNull())),
                **partition_filter
            ),
            lambda: warehouse.redemption_rejects.replace(
                _as_rejects(rejected_df, source, run_timestamp(run_ts)),
                **partition_filter
            ),
        )
    return table.read_run(run)


def load_validated(
    warehouse: Warehouse,
    feed_df: DataFrame,
    members_df: DataFrame,
    policy: Policy,
    run_ts: datetime | None = None,
) -> None:
    """Upsert the valid transactions of complete batches into the transaction table and quarantine the rest.

    Validation runs before deduplication, so a later invalid report never supersedes a valid one. Reports are also
    deduplicated against those stored from other batches, and the lower-ranked one is quarantined under its own
    batch. Loading incrementally therefore gives the same result as loading all batches at once.
    """
    batch_ids = batches_of(feed_df)
    with materialized(_validate_feed(feed_df, members_df, policy)) as validated_df:
        clean_df = transactions.clean_reports(validated_df)
        existing_df = warehouse.transactions.read().filter(
            ~is_one_of("batch_id", batch_ids)
        )
        matched_df = existing_df.join(
            clean_df.select("txn_id").distinct(), "txn_id", "left_semi"
        )
        numbered_df = matched_df.select(
            *REDEMPTION_FACT_FIELDS,
            "batch_id",
            (-1 - F.monotonically_increasing_id()).alias("report_no")
        )
        # Write rejects first: superseded reports can no longer be read once the upsert has replaced them.
        with materialized(numbered_df) as materialized_df:
            _write_rejects(
                warehouse, union([validated_df, materialized_df]), batch_ids, run_ts
            )
        upsert_transactions(warehouse, clean_df, run_ts, traced=True)


def quarantine_feed(
    warehouse: Warehouse,
    feed_df: DataFrame,
    members_df: DataFrame,
    policy: Policy,
    run_ts: datetime | None = None,
) -> None:
    """Write the rejects that ``load_validated`` would produce against an empty table, without loading valid rows."""
    with materialized(_validate_feed(feed_df, members_df, policy)) as validated_df:
        _write_rejects(warehouse, validated_df, batches_of(feed_df), run_ts)


def _validate_feed(
    feed_df: DataFrame, members_df: DataFrame, policy: Policy
) -> DataFrame:
    reports_df = envelopes.transactions(feed_df).select(
        *REDEMPTION_FACT_FIELDS, "batch_id"
    )
    return transactions.validate(reports_df, members_df, policy).withColumn(
        "report_no", F.monotonically_increasing_id()
    )


def _write_rejects(
    warehouse: Warehouse,
    reports_df: DataFrame,
    batch_ids: Sequence[str],
    run_ts: datetime | None,
) -> None:
    """Replace the rejects for ``batch_ids``. Superseded reports from other batches get the last ID as ``judged_in``."""
    table = warehouse.redemption_rejects
    rejected_df = transactions.rejected_reports(reports_df).dropna(subset="batch_id")
    rejecting_batch_id = F.when(
        is_one_of("batch_id", batch_ids), F.col("batch_id")
    ).otherwise(max(batch_ids, default=None))
    pending_run = table.write(
        _as_rejects(rejected_df, VALIDATED_SOURCE, run_timestamp(run_ts)).withColumn(
            "judged_in", rejecting_batch_id
        )
    )
    table.publish(
        pending_run,
        [
            *((batch_id, VALIDATED_SOURCE) for batch_id in batch_ids),
            *table.partitions_of(pending_run),
        ],
    )


def _as_rejects(df: DataFrame, source: str, rejected_ts: Column) -> DataFrame:
    selected_df = df.select(
        "member_id",
        "txn_id",
        "batch_id",
        F.col("batch_id").alias("judged_in"),
        "rejection_reason",
    )
    return selected_df.withColumns(
        {"source": F.lit(source), "rejected_ts": rejected_ts}
    )


def upsert_transactions(
    warehouse: Warehouse,
    reports_df: DataFrame,
    run_ts: datetime | None = None,
    traced: bool = False,
) -> None:
    """Upsert reports into the transaction table, keeping the top-ranked one per ID regardless of arrival order.

    A first pass over only the IDs finds the feed date partitions that contain an incoming transaction. Only those
    partitions are read in full and rewritten. If ``traced`` is true, reports keep their ``batch_id`` for lineage.
    """
    table, affected_dates = warehouse.transactions, []
    if table.newest_run():
        matched_df = table.read().join(
            reports_df.select("txn_id").distinct(), "txn_id", "left_semi"
        )
        affected_dates = partition_values(matched_df, "feed_date")
    existing_df = table.read().filter(table.is_in((day,) for day in affected_dates))
    merged_df = transactions.merge_reports(
        existing_df, reports_df, run_timestamp(run_ts), traced
    )
    table.replace(rebalance_by_feed_date(merged_df), feed_date=affected_dates)


def write_orphans(
    warehouse: Warehouse, fact_df: DataFrame, members_df: DataFrame
) -> None:
    """Overwrite the orphan table's ``waiting`` partition with the fact rows that have no matching member."""
    orphans_df = transactions.orphans(
        fact_df.select(*REDEMPTION_FACT_FIELDS), members_df
    ).withColumn("outcome", F.lit(WAITING))
    warehouse.orphans.replace(orphans_df, outcome=[WAITING])


def release_orphans(warehouse: Warehouse, valid_members_df: DataFrame) -> None:
    """Mark waiting orphans as ``released`` if they match a valid staged member; the rest remain ``waiting``.

    Both outcomes are published atomically, so each row is always in exactly one of the two partitions.
    """
    records_df = valid_members_df.select(
        "member_id", *RANK_COLUMNS, "tier_code", "batch_id"
    )
    latest_df = latest_records(records_df, released_batch_id=F.min("batch_id"))
    profiles_df = latest_df.select(
        "member_id", "released_batch_id", "country", "tier_code"
    )
    joined_df = skew_join(
        warehouse.orphans.read(outcome=[WAITING]).select(*REDEMPTION_FACT_FIELDS),
        profiles_df,
        ["member_id"],
        "left",
    )
    outcome = F.when(F.col("released_batch_id").isNull(), WAITING).otherwise(RELEASED)
    warehouse.orphans.replace(
        joined_df.withColumn("outcome", outcome), outcome=[WAITING]
    )
