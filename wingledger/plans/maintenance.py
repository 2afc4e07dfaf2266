"""Table maintenance: dimension refresh, batch rollback and file compaction."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingledger.functions.dates import run_timestamp
from wingledger.operators import dimension, staging
from wingledger.operators.frames import union
from wingledger.operators.skew import skew_join
from wingledger.plans.warehouse import Warehouse
from wingledger.policy import Policy
from wingledger.sources.layouts import CENTRAL_LAYOUTS
from wingledger.sources.scratch import materialize
from wingledger.sources.tables import Snapshot, Table

DEFAULT_FILE_BYTES = 256 * 1024 * 1024


def refresh_members(
    warehouse: Warehouse, members: DataFrame, policy: Policy
) -> DataFrame:
    """Store ``members`` as the dimension with age and staleness for the as-of date, and return changed members."""
    warehouse.store_members(staging.with_age_and_staleness(members, policy))
    return dimension.find_outdated_members(members, policy)


def rollback_batch(
    warehouse: Warehouse,
    batch_id: str,
    policy: Policy,
    baseline: DataFrame | None = None,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Remove a bad batch from staging and recompute only the members whose dimension row depends on it.

    Only rows from central layouts are removed. If the batch overwrote a member seeded from the opening dimension,
    pass that dimension as the ``baseline`` fallback; otherwise ``ValueError`` is raised before any changes are made.
    Returns one row per member whose current record came from the batch, marked as ``reverted`` (with the restored
    record) or ``removed``. Safe to retry after a partial failure.
    """
    members = warehouse.members.read()
    is_from_batch = F.col("batch_id").eqNullSafe(batch_id)
    if (
        baseline is None
        and not members.filter(is_from_batch & F.isnull("first_batch_id")).isEmpty()
    ):
        raise ValueError(
            f"batch {batch_id} has overwritten adopted members, so the opening dimension is needed"
        )
    for table in (warehouse.staged_members, warehouse.member_rejects):
        table.drop(
            batch_id=[batch_id], layout=[layout.name for layout in CENTRAL_LAYOUTS]
        )

    is_affected = is_from_batch | F.col("first_batch_id").eqNullSafe(batch_id)
    affected_ids = materialize(members.filter(is_affected).select("member_id"))
    history = skew_join(
        warehouse.central_history(), affected_ids, ["member_id"], "left_semi"
    )
    fallback = (
        None
        if baseline is None
        else dimension.adopt(baseline.join(affected_ids, "member_id", "left_semi"))
    )
    repaired = materialize(
        dimension.merge(
            fallback, staging.valid_members(history, policy), run_timestamp(run_ts)
        )
    )
    warehouse.store_members(union([members.filter(~is_affected), repaired]))

    rolled_back = members.filter(is_from_batch).select(
        "member_id", F.col("record_id").alias("old_record_id")
    )
    repair_action = F.when(F.col("target_code").isNull(), "removed").otherwise(
        "reverted"
    )
    return rolled_back.join(repaired, "member_id", "left").withColumn(
        "repair", repair_action
    )


def partition_sizes(table: Table) -> DataFrame:
    """Return the file count (``files``) and total size (``bytes``) of each table partition."""
    partitions = table.files().groupBy(*table.partition_by)
    return partitions.agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))


def compact(table: Table, target_file_bytes: int = DEFAULT_FILE_BYTES) -> DataFrame:
    """Compact partitions that have too many files for their size. A snapshot with any is rewritten in full.

    Each source file is hashed to a single output file, so a partition is rewritten with one task per output
    file. The compacted copy is published only after its rows are verified against the source. Returns each
    partition's ``files`` and ``bytes`` from before compaction.
    """
    partition_cols = table.partition_by
    sizes = materialize(partition_sizes(table))
    target_file_count = F.ceil(F.col("bytes") / target_file_bytes)
    # Wrap the partition values in a struct to make the join null-safe.
    partition_key = F.struct(F.lit(0), *partition_cols).alias("_partition")
    needs_compaction = F.col("files") > target_file_count
    is_snapshot = isinstance(table, Snapshot)
    if sizes.filter(needs_compaction).isEmpty():
        return sizes

    plan = sizes.filter(needs_compaction | is_snapshot).select(
        partition_key, target_file_count.alias("_wanted")
    )
    plan_rows = plan.collect()
    partitions_to_rewrite = [tuple(row["_partition"][1:]) for row in plan_rows]
    source = table.read().filter(table.is_in(partitions_to_rewrite))
    with_file_hash = source.select(
        "*", partition_key, F.xxhash64(F.input_file_name()).alias("_file")
    )
    joined = skew_join(with_file_hash, plan, ["_partition"])
    shuffle_keys = [*partition_cols, F.pmod("_file", F.col("_wanted"))]
    draft = table.write(
        joined.repartition(
            sum(row["_wanted"] for row in plan_rows), *shuffle_keys
        ).select(source.columns)
    )
    if not same_rows(source, table.read_run(draft)):
        raise RuntimeError(
            f"the compacted copy of {table.path} differs from its source and was not published"
        )
    table.publish(draft, [()] if is_snapshot else partitions_to_rewrite)
    return sizes


def superseded_folders(table: Table) -> DataFrame:
    """List each data ``folder`` superseded by a later run. These can be deleted while no job is running."""
    folder = F.regexp_replace("path", "/[^/]*$", "").alias("folder")
    all_files = table.spark.read.load(
        table.path, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    return all_files.select(folder).subtract(table.files().select(folder))


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Compare two DataFrames, including duplicates, by row count and checksum without shuffling their rows."""
    # xxhash64 skips nulls, so hash the null flags too; otherwise a value could move to a null column undetected.
    row_hash = F.xxhash64(
        *left.columns, *(F.col(name).isNull() for name in left.columns)
    ).cast("decimal(20,0)")
    left_stats, right_stats = union(
        df.agg(F.count("*"), F.sum(row_hash).alias("checksum")) for df in (left, right)
    ).collect()
    return left_stats == right_stats
