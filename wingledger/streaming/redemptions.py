"""Streaming jobs for redemption envelopes.

A feed contains either typed envelopes or leniently parsed lines, in which case malformed lines are quarantined.
Jobs that need the member dimension take a function that reads it, and call it for every micro-batch.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wingledger.operators import envelopes, reports, staging, transactions
from wingledger.operators.frames import total, union
from wingledger.operators.landing import unreadable_rows, readable_rows
from wingledger.operators.reports import SEGMENT_COLUMNS
from wingledger.operators.skew import skew_join
from wingledger.plans import pending
from wingledger.plans.quarantine import LINES_SOURCE
from wingledger.plans.redemption_load import FEED_SOURCE, build_fact_rows
from wingledger.plans.warehouse import Warehouse
from wingledger.policy import Policy
from wingledger.sources.layouts import FORMAL
from wingledger.sources.scratch import cached, materialized
from wingledger.sources.tables import MicroBatch
from wingledger.streaming.inbox import drop_malformed_records
from wingledger.streaming.micro_batches import start


def ingest_lines(
    warehouse: Warehouse, lines_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Flatten incoming JSON lines into the fact table exactly once, and quarantine malformed lines."""

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            warehouse.redemptions.append(
                build_fact_rows(
                    _quarantine_malformed_envelopes(
                        warehouse, batch_df, LINES_SOURCE, batch
                    ),
                    LINES_SOURCE,
                ),
                batch,
            )

    return start(
        warehouse,
        "ingest_lines",
        envelopes.parse_lines_lenient(lines_df),
        process_batch,
        trigger_interval,
    )


def track_transactions(
    warehouse: Warehouse,
    feed_df: DataFrame,
    trigger_interval: str | None = None,
    compaction_ratio: float = pending.COMPACTION_RATIO,
) -> StreamingQuery:
    """Upsert the highest-ranked report for each transaction. Duplicate reports have no effect.

    Each micro-batch appends only its own reports, immediately visible through ``pending.current_transactions``.
    They are compacted into the transaction table once they reach ``compaction_ratio`` of its size.
    """

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            fact_df = envelopes.fact_rows(
                _quarantine_malformed_envelopes(
                    warehouse, batch_df, "track_transactions", batch
                )
            )
            warehouse.transaction_changes.append(
                transactions.union_reports(fact_df), batch
            )
        if pending.needs_compaction(
            warehouse.transaction_changes, warehouse.transactions, compaction_ratio
        ):
            pending.compact_transactions(warehouse)

    return start(
        warehouse, "track_transactions", feed_df, process_batch, trigger_interval
    )


def report_miles(
    warehouse: Warehouse,
    feed_df: DataFrame,
    read_members: Callable[[], DataFrame],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the report of row counts, distinct members and miles by country and tier.

    Each micro-batch is pre-aggregated by member to reduce skew from hot keys, then added to the running totals. A
    table of previously counted members keeps the distinct count exact. That table and the dimension are first
    filtered to the micro-batch's members, so neither is shuffled when the batch is small.
    """
    report_table = warehouse.miles_report
    counted_table = warehouse.counted_members

    def update_report(totals_df: DataFrame, batch: MicroBatch) -> None:
        profiles_df = _filter_by_members(
            read_members().select("member_id", *SEGMENT_COLUMNS), totals_df
        )
        with cached(totals_df.join(profiles_df, "member_id")) as matched_df:
            uncounted_df = matched_df.join(
                _filter_by_members(counted_table.read(), totals_df),
                "member_id",
                "left_anti",
            )
            new_members_df = counted_table.read_run(
                counted_table.append(
                    uncounted_df.select("member_id", *SEGMENT_COLUMNS), batch
                )
            )
            deltas = [
                matched_df.withColumnRenamed("txns", "txn_rows"),
                new_members_df.withColumn("members", F.lit(1)),
            ]
            agg_exprs = total("txn_rows"), total("members"), F.sum("total_miles")
            report_table.replace(
                union([report_table.read(), *deltas])
                .groupBy(*SEGMENT_COLUMNS)
                .agg(*agg_exprs)
                .toDF(*report_table.schema.names),
                batch,
            )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        fact_df = envelopes.fact_rows(
            _quarantine_malformed_envelopes(warehouse, batch_df, "report_miles", batch)
        )
        with materialized(reports.member_totals(fact_df)) as totals_df:
            update_report(totals_df, batch)

    return start(warehouse, "report_miles", feed_df, process_batch, trigger_interval)


def hold_orphans(
    warehouse: Warehouse,
    feed_df: DataFrame,
    member_feed_df: DataFrame,
    read_members: Callable[[], DataFrame],
    policy: Policy,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Write each transaction to the fact table once its member is known, buffering it in a backlog until then.

    A member is known if they are in the dimension or on a valid row of the formal feed. Each micro-batch first
    persists the newly known members and routes rows from that state, so replays are deterministic even if the
    dimension has changed. No table is rewritten: the backlog is append-only and is probed only for newly known
    members. A stream-stream join would keep every transaction in state indefinitely and put a hot key in one task.
    """
    backlog_table, known_members_table, dimension_files = (
        warehouse.backlog,
        warehouse.arrived_members,
        None,
    )
    is_member_record = F.col("joins")

    def find_new_members(batch_members_df: DataFrame, batch: MicroBatch) -> DataFrame:
        nonlocal dimension_files
        members_df, lookup_keys_df = read_members().select(
            "member_id"
        ), batch_members_df.select("member_id")
        if (current_files := sorted(members_df.inputFiles())) != dimension_files:
            lookup_keys_df = lookup_keys_df.union(
                waiting_rows(warehouse).select("member_id")
            ).distinct()
            # A replay reuses its previously written result, so the next micro-batch must recheck the backlog.
            dimension_files = None if batch.may_be_replay else current_files
        known_members_df = (
            _filter_by_members(members_df, lookup_keys_df)
            .union(batch_members_df.filter(is_member_record).select("member_id"))
            .distinct()
        )
        return known_members_df.join(
            _filter_by_members(known_members_table.read(), lookup_keys_df),
            "member_id",
            "left_anti",
        )

    def route_transactions(
        fact_df: DataFrame, batch_members_df: DataFrame, batch: MicroBatch
    ) -> None:
        new_members_df = known_members_table.read_run(
            known_members_table.append(find_new_members(batch_members_df, batch), batch)
        )
        resolved_df = skew_join(
            backlog_table.read(), new_members_df, ["member_id"], "left_semi"
        )
        with materialized(
            _filter_by_members(known_members_table.read(), batch_members_df)
        ) as known_members_df:
            with cached(
                transactions.with_member_known(fact_df, known_members_df)
            ) as flagged_df:
                warehouse.redemptions.append(
                    union(
                        [
                            flagged_df.filter("member_known").drop("member_known"),
                            resolved_df,
                        ]
                    ),
                    batch,
                )
                backlog_table.append(
                    flagged_df.filter("NOT member_known").drop("member_known"), batch
                )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            fact_df = build_fact_rows(
                _quarantine_malformed_envelopes(
                    warehouse,
                    batch_df.filter(is_member_record.isNull()),
                    "hold_orphans",
                    batch,
                ),
                FEED_SOURCE,
            )
            batch_members_df = (
                batch_df.dropna(subset="member_id")
                .groupBy("member_id")
                .agg(F.max(is_member_record).alias("joins"))
            )
            with materialized(batch_members_df) as materialized_members_df:
                route_transactions(fact_df, materialized_members_df, batch)

    valid_members_df = staging.valid_members(
        staging.normalize(drop_malformed_records(member_feed_df), FORMAL), policy
    )
    member_keys_df = valid_members_df.select("member_id", F.lit(True).alias("joins"))
    return start(
        warehouse,
        "hold_orphans",
        union([feed_df, member_keys_df]),
        process_batch,
        trigger_interval,
    )


def waiting_rows(warehouse: Warehouse) -> DataFrame:
    """Return the unresolved transactions in the ``hold_orphans`` backlog."""
    return transactions.orphans(
        warehouse.backlog.read(), warehouse.arrived_members.read()
    )


def get_orphan_backlog_by_member(warehouse: Warehouse) -> DataFrame:
    """Summarize the ``hold_orphans`` backlog for each member that is still unknown."""
    grouped_backlog = warehouse.backlog.read().groupBy("member_id")
    return grouped_backlog.agg(
        F.count("*").alias("waiting_rows"),
        total("miles_redeemed").alias("waiting_miles"),
        F.min("feed_date").alias("first_feed_date"),
    ).join(warehouse.arrived_members.read(), "member_id", "left_anti")


def _quarantine_malformed_envelopes(
    warehouse: Warehouse, batch_df: DataFrame, source: str, batch: MicroBatch
) -> DataFrame:
    if "rejection_reason" not in batch_df.columns:
        return batch_df
    warehouse.unreadable.append(unreadable_rows(batch_df, source), batch)
    return readable_rows(batch_df)


def _filter_by_members(df: DataFrame, members_df: DataFrame) -> DataFrame:
    return df.join(members_df.select("member_id"), "member_id", "left_semi")
