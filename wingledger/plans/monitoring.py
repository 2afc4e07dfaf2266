"""Record audits, batch metrics and daily summaries without blocking or altering a load."""

import time
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingledger.operators import audits, sketches, staging
from wingledger.operators.frames import partition_values, total, union
from wingledger.plans.parallel import run_concurrently
from wingledger.plans.warehouse import Warehouse
from wingledger.policy import Policy
from wingledger.sources.layouts import CENTRAL_LAYOUTS
from wingledger.sources.scratch import cached, materialized


def record_audits(warehouse: Warehouse, findings: Mapping[str, DataFrame]) -> DataFrame:
    """Write each audit's findings to the table ``audits/<name>`` and return the finding count per audit."""

    def write_findings(name: str, df: DataFrame) -> DataFrame:
        table = warehouse.table_for(f"audits/{name}", df)
        return table.read_run(table.replace(df))

    written = run_concurrently(
        warehouse.spark,
        *(partial(write_findings, name, df) for name, df in findings.items()),
    )
    return audits.count_findings(dict(zip(findings, written, strict=True)))


def audit_warehouse(warehouse: Warehouse, policy: Policy) -> DataFrame:
    """Run and record the nine audits of the central staging, dimension and fact tables.

    Rows that fail member validation are already stored by batch in the quarantine table, so only the ID column
    is read from the full staging history.
    """
    rejects = warehouse.member_rejects.read()
    with materialized(
        union(staging.restage(rejects, layout, policy) for layout in CENTRAL_LAYOUTS)
    ) as invalid:
        tables = (
            warehouse.central_history(),
            warehouse.members.read(),
            warehouse.redemptions.read(),
        )
        return record_audits(
            warehouse, audits.warehouse_audits(*tables, policy, invalid)
        )


def record_metrics(
    warehouse: Warehouse,
    name: str,
    metrics: DataFrame,
    count_col: str,
    start_time: float | None = None,
) -> DataFrame:
    """Write one row of ``metrics`` per batch to the table ``metrics/<name>``, adding duration and throughput.

    ``start_time`` is the ``time.monotonic`` value from when processing began; by default only the metrics
    computation is timed. For batches processed together, the duration is allocated in proportion to the
    record counts in ``count_col``. Returns the written rows.
    """
    start_time = time.monotonic() if start_time is None else start_time
    with cached(metrics) as cached_metrics:
        total_records = cached_metrics.agg(total(count_col)).first()[0]
        rate = total_records / (time.monotonic() - start_time)
        timed_metrics = cached_metrics.withColumns(
            {
                "duration_seconds": F.try_divide(F.col(count_col), F.lit(rate)),
                "records_per_second": F.lit(rate),
            }
        )
        table = warehouse.table_for(f"metrics/{name}", timed_metrics, "batch_id")
        return table.read_run(table.replace_present(timed_metrics))


def record_member_sketches(warehouse: Warehouse, fact: DataFrame) -> DataFrame:
    """Store per-partner member sketches for the complete feed dates in ``fact`` and return all stored sketches.

    The table is unpartitioned because it only grows by a few rows per day.
    """
    daily_sketches = sketches.daily_member_sketches(fact)
    table = warehouse.table_for("member_sketches", daily_sketches)
    if table.newest_run():
        other_dates = table.read().filter(
            ~F.col("feed_date").isin(partition_values(fact, "feed_date"))
        )
        daily_sketches = daily_sketches.unionByName(other_dates)
    table.replace(daily_sketches)
    return table.read()
