"""Load member feeds into the warehouse's landing, staging, quarantine and dimension tables."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingledger.functions.dates import run_timestamp
from wingledger.operators import branch_files, dimension, landing, staging
from wingledger.operators.frames import batches_of, union
from wingledger.operators.ranking import best_per_key
from wingledger.operators.skew import skew_join
from wingledger.plans.quarantine import (
    BRANCH_SOURCE,
    LANDING_SOURCE,
    quarantine_unreadable,
)
from wingledger.plans.warehouse import Warehouse
from wingledger.policy import Policy
from wingledger.schemas import PORTAL_MEMBERS, STRING
from wingledger.sources.layouts import FORMAL, PORTAL, REGIONAL_LAYOUTS, Layout
from wingledger.sources.scratch import cached, materialize, materialized


def land_members(warehouse: Warehouse, feeds: Mapping[Layout, DataFrame]) -> None:
    """Append deliveries that are not yet in the raw table. Existing rows are never modified.

    A delivery is a single ingestion of one file, so a late-arriving file is still added to an existing batch.
    """
    table = warehouse.raw_members
    records = landing.as_raw_records(feeds)
    if table.newest_run() is None:
        table.append(records)
        return
    delivery_keys = ["layout", "batch_id", "source_file", "ingestion_ts"]
    existing_deliveries = (
        table.read(batch_id=batches_of(records)).select(delivery_keys).distinct()
    )
    with materialized(existing_deliveries) as landed:
        table.append(skew_join(records, landed, delivery_keys, "left_anti"))


def stage_members(
    warehouse: Warehouse,
    feeds: Mapping[Layout, DataFrame],
    policy: Policy,
    run_ts: datetime | None = None,
    batches: Sequence[str] = (),
) -> DataFrame:
    """Stage complete batches and quarantine their invalid rows, overwriting earlier output for those batches.

    The listed ``batches`` are overwritten even if the feeds have no rows for them. Returns the staged rows read back
    from storage, so downstream steps do not reparse the feed.
    """
    requested_partitions = [
        (batch, layout.name) for batch in batches for layout in feeds
    ]
    return _write_staged(
        warehouse, staging.stage_feeds(feeds, policy), run_ts, requested_partitions
    )


def _write_staged(
    warehouse: Warehouse,
    df: DataFrame,
    run_ts: datetime | None,
    requested_partitions: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    table = warehouse.staged_members
    rejects = warehouse.member_rejects
    draft = table.write(df)
    partitions_to_replace = sorted({*table.partitions_of(draft), *requested_partitions})
    staged = table.read_run(table.publish(draft, partitions_to_replace))
    rejects.publish(
        rejects.write(staging.rejected_members(staged, run_timestamp(run_ts))),
        partitions_to_replace,
    )
    return staged


def quarantine_feed(
    warehouse: Warehouse,
    raw: DataFrame,
    layout: Layout,
    policy: Policy,
    run_ts: datetime | None = None,
) -> None:
    """Quarantine invalid rows from complete batches, overwriting their earlier rejects. Staging is not written."""
    rejected = staging.rejected_members(
        staging.stage(raw, layout, policy), run_timestamp(run_ts)
    )
    warehouse.member_rejects.replace(
        rejected, batch_id=batches_of(raw), layout=[layout.name]
    )


def stage_deliveries(
    warehouse: Warehouse,
    raw: DataFrame,
    layout: Layout,
    policy: Policy,
    run_ts: datetime | None = None,
) -> None:
    """Stage individual new or redelivered files, keeping only the latest delivery of each.

    Other files in the same batches are preserved, and other batches are not read.
    """
    file_keys = ["batch_id", "source_file"]
    existing = warehouse.staged_members.read(
        batch_id=batches_of(raw), layout=[layout.name]
    )
    incoming = staging.stage(raw, layout, policy)
    combined = union(
        [
            existing.withColumn("is_new", F.lit(False)),
            incoming.withColumn("is_new", F.lit(True)),
        ]
    )
    delivery_keys = [*file_keys, "ingestion_ts", "is_new"]
    with materialized(
        best_per_key(
            combined.select(delivery_keys).distinct(),
            file_keys,
            ["ingestion_ts", "is_new"],
        )
    ) as latest:
        _write_staged(
            warehouse,
            skew_join(combined, latest, delivery_keys, "left_semi").drop("is_new"),
            run_ts,
        )


def parse_landed(warehouse: Warehouse, landed: DataFrame) -> DataFrame:
    """Parse complete batches of landed portal records into a feed for staging, quarantining malformed payloads."""
    parsed = materialize(landing.parse_distinct_records(landed))
    quarantine_unreadable(warehouse, {LANDING_SOURCE: parsed}, batches_of(landed))
    return landing.readable_rows(parsed).select(PORTAL.schema.names)


def stage_with_schema_evolution(
    warehouse: Warehouse, landed: DataFrame, policy: Policy, admit: Sequence[str] = ()
) -> None:
    """Add the columns in ``admit`` to the table's schema, then stage complete batches of portal records.

    A payload key becomes a column only after it has been allowlisted through ``admit``; until then it is listed in
    ``refused_fields``. Previously staged batches are not rewritten and return null for new columns.
    """
    table = warehouse.portal_members
    table.widen(**dict.fromkeys(admit, STRING))
    added_cols = [
        name for name in table.schema.names if name not in PORTAL_MEMBERS.names
    ]
    records = landing.readable_rows(
        landing.parse_distinct_records(landed, admit=added_cols)
    )
    table.replace_present(
        staging.stage(records, PORTAL, policy, keep=[*added_cols, "refused_fields"])
    )


def stage_branch_files(
    warehouse: Warehouse,
    files: DataFrame,
    policy: Policy,
    layouts: Sequence[Layout] = REGIONAL_LAYOUTS,
) -> None:
    """Stage complete batches of mixed-layout CSV files, quarantining bad files and lines without failing the job."""
    batches = batches_of(files)
    with cached(branch_files.parse_lines(files, layouts)) as parsed:
        quarantine_unreadable(warehouse, {BRANCH_SOURCE: parsed}, batches)
        warehouse.branch_members.replace(
            branch_files.stage_lines(parsed, policy, layouts), batch_id=batches
        )


def merge_history(
    warehouse: Warehouse, policy: Policy, run_ts: datetime | None = None
) -> None:
    """Overwrite each member with their highest-ranked valid row from the full central staging history.

    Members without such a row are left unchanged.
    """
    valid = staging.valid_members(warehouse.central_history(), policy)
    warehouse.store_members(
        dimension.merge(
            warehouse.members.read(), valid, run_timestamp(run_ts), overwrite=True
        )
    )


def merge_run(
    warehouse: Warehouse,
    staged: DataFrame,
    batches: Sequence[str],
    policy: Policy,
    run_ts: datetime | None = None,
) -> None:
    """Incrementally merge the ``staged`` rows of ``batches``, with the same result as ``merge_history``.

    A current record from another batch already outranks the rest of its member's history. History is read only for
    members whose current record came from an earlier load of these batches, since the reload may have removed it.
    """
    existing = warehouse.members.read()
    batch_filter = F.col("batch_id").isin(*batches)
    reloaded_ids = existing.filter(batch_filter).select("member_id")
    if not reloaded_ids.isEmpty():
        history = skew_join(
            warehouse.central_history(),
            materialize(reloaded_ids),
            ["member_id"],
            "left_semi",
        )
        staged = union([staged, history])
    should_overwrite = F.col("batch_id").isNull() | batch_filter
    warehouse.store_members(
        dimension.merge(
            existing,
            staging.valid_members(staged, policy),
            run_timestamp(run_ts),
            should_overwrite,
        )
    )


def merge_batches(
    warehouse: Warehouse,
    staged: DataFrame,
    policy: Policy,
    run_ts: datetime | None = None,
) -> None:
    """Upsert staged rows into the dimension without reading older batches, and refresh all ages and staleness flags."""
    merged = dimension.merge(
        warehouse.members.read(),
        staging.valid_members(staged, policy),
        run_timestamp(run_ts),
    )
    warehouse.store_members(staging.with_age_and_staleness(merged, policy))


def replay_quarantine(
    warehouse: Warehouse,
    tier_corrections: Mapping[str, str],
    policy: Policy,
    run_ts: datetime | None = None,
    layout: Layout = FORMAL,
) -> DataFrame:
    """Reprocess a central layout's quarantined payloads with tier corrections and merge the records that now pass.

    Returns every previously quarantined record as a staged row with an ``outcome``: ``rejected`` if still invalid,
    otherwise ``current`` or ``superseded``. The quarantine table is updated last, so a failed run is safe to retry.
    """
    rejects = warehouse.member_rejects
    table = warehouse.staged_members
    records = staging.restage(rejects.read(), layout, policy)
    revalidated = materialize(staging.correct_tiers(records, tier_corrections, policy))
    valid = revalidated.filter(F.isnull("rejection_reason"))
    if batches := batches_of(valid):
        partitions = {"batch_id": batches, "layout": [layout.name]}
        merge_batches(warehouse, valid, policy, run_ts)
        table.replace(
            staging.correct_tiers(table.read(**partitions), tier_corrections, policy),
            **partitions,
        )
        still_rejected = staging.rejected_members(revalidated, run_timestamp(run_ts))
        rejects.replace(
            still_rejected.filter(F.col("batch_id").isin(batches)), **partitions
        )

    # Use a struct as the join key so that records with a null record ID still match.
    record_key = F.struct("member_id", "batch_id", *dimension.RANK_COLUMNS).alias(
        "record"
    )
    current_records = warehouse.members.read().select(
        record_key, F.lit("current").alias("outcome")
    )
    outcome = F.when(F.isnotnull("rejection_reason"), "rejected").otherwise(
        F.coalesce("outcome", F.lit("superseded"))
    )
    joined = skew_join(
        revalidated.select("*", record_key), current_records, ["record"], "left"
    )
    return joined.withColumn("outcome", outcome).drop("record")
