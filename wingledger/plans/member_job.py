"""Regional office jobs that load CSV files into a table of current members partitioned by country."""

import re
from collections.abc import Mapping, Sequence
from datetime import datetime, time
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingledger.functions.dates import run_timestamp
from wingledger.operators import dimension, metrics, staging
from wingledger.operators.frames import union
from wingledger.plans import pending
from wingledger.plans.member_load import stage_members
from wingledger.plans.parallel import run_concurrently
from wingledger.plans.warehouse import Warehouse
from wingledger.policy import Policy
from wingledger.sources.filesystem import Folder
from wingledger.sources.layouts import REGIONAL_LAYOUTS, Layout, get_country_layout
from wingledger.sources.member_files import read_member_csv

ALL = "ALL"


class MemberJobResult(NamedTuple):
    """The result of a member job run.

    Holds the ``current`` members of the processed countries, the ``rejected`` records, and the ``unreadable`` files
    and lines. ``location`` is a plain Parquet directory with all countries' targets, or None if nothing was written.
    """

    current: DataFrame
    rejected: DataFrame
    unreadable: DataFrame
    location: str | None


class _InputBatch(NamedTuple):
    feeds: dict[Layout, DataFrame]
    unreadable: DataFrame
    sources: list[str]
    stamped: bool


def run_member_job(
    spark: SparkSession,
    inputs: str | Mapping[str, str],
    country: str,
    policy: Policy,
    output_path: str | None = None,
    run_ts: datetime | None = None,
    multi_line: bool = False,
    layouts: tuple[Layout, ...] = REGIONAL_LAYOUTS,
) -> MemberJobResult:
    """Read all files for one or all countries and keep each member's latest valid record.

    ``inputs`` is a file or directory. When ``country`` is ``ALL``, it is a mapping from country code to path, or a
    directory whose entry names contain a country token, such as ``USA/``, ``India.csv`` or ``late_aus.csv``;
    other entries are quarantined as unreadable. Members who moved are deduplicated across countries only with
    ``ALL``. Files without ingestion metadata get the as-of date's batch ID and ``run_ts`` as their ingestion time.

    With ``output_path``, the job writes staged rows, rejects and new targets, rebuilding the countries it read and
    leaving the others unchanged. Without it, the job returns lazy DataFrames. To load one day's files into the
    targets incrementally, use ``run_regional_day``.
    """
    batch = _read(spark, inputs, country, layouts, policy.batch_id, run_ts, multi_line)
    missing_countries = [
        layout.country for layout in layouts if layout not in batch.feeds
    ]
    if country == ALL and isinstance(inputs, str) and missing_countries:
        raise FileNotFoundError(
            f"{inputs} holds no file or folder for {', '.join(missing_countries)}"
        )
    warehouse = Warehouse(spark, output_path) if output_path else None
    if warehouse:
        staged = _stage(warehouse, batch, policy.batch_id, policy, run_ts)
    else:
        staged = staging.stage_feeds(batch.feeds, policy)
    current = dimension.merge(
        None, staging.valid_members(staged, policy), run_timestamp(run_ts)
    )
    location = None
    if warehouse:
        targets = warehouse.regional_members
        in_scope = F.col("country").isin([layout.country for layout in batch.feeds])
        pending.compact_members(warehouse, policy)
        targets.replace(union([targets.read().filter(~in_scope), current]))
        current = targets.read().filter(in_scope)
        location = targets.location()
    return MemberJobResult(
        current,
        staging.rejected_members(staged, run_timestamp(run_ts)),
        batch.unreadable,
        location,
    )


def run_regional_day(
    spark: SparkSession,
    inputs: str | Mapping[str, str],
    batch_id: str,
    policy: Policy,
    output_path: str,
    run_ts: datetime | None = None,
    multi_line: bool = False,
    layouts: tuple[Layout, ...] = REGIONAL_LAYOUTS,
) -> MemberJobResult:
    """Upsert one day's files into the existing targets without reading any other input.

    ``inputs`` is the same as for ``run_member_job`` with ``ALL``, except that countries may be missing. Members not
    in the files are retained, outdated records are ignored, and members who moved are removed from their old country.
    Per-country change counts are recorded in ``regional_runs`` on the batch's first load. ``run_ts`` defaults to the
    start of the as-of date so that reruns are idempotent.
    """
    run_ts = run_ts or datetime.combine(policy.as_of, time())
    warehouse = Warehouse(spark, output_path)
    batch = _read(spark, inputs, ALL, layouts, batch_id, run_ts, multi_line)
    if not batch.feeds:
        raise FileNotFoundError(f"{inputs} holds no file or folder of any country")
    staged = _stage(warehouse, batch, batch_id, policy, run_ts)
    targets = warehouse.regional_members
    pending.compact_members(warehouse, policy)
    existing = targets.read()
    merged = dimension.merge(
        existing, staging.valid_members(staged, policy), run_timestamp(run_ts)
    )
    draft = targets.write(staging.with_age_and_staleness(merged, policy))
    # Record the counts before publishing, since they cannot be recomputed once the targets have changed.
    if warehouse.regional_runs.read(batch_id=[batch_id]).isEmpty():
        countries = [layout.country for layout in layouts]
        counts = metrics.target_movements(
            existing, targets.read_run(draft), staged, batch_id, countries
        )
        warehouse.regional_runs.append(counts)
    targets.publish(draft, [()])
    rejected = staging.rejected_members(staged, run_timestamp(run_ts))
    return MemberJobResult(
        targets.read(), rejected, batch.unreadable, targets.location()
    )


def _stage(
    warehouse: Warehouse,
    batch: _InputBatch,
    batch_id: str,
    policy: Policy,
    run_ts: datetime | None,
) -> DataFrame:
    staged, _ = run_concurrently(
        warehouse.spark,
        lambda: stage_members(
            warehouse,
            batch.feeds,
            policy,
            run_ts,
            batches=[] if batch.stamped else [batch_id],
        ),
        lambda: warehouse.unreadable.replace(
            batch.unreadable, batch_id=[batch_id], source=batch.sources
        ),
    )
    return staged


def _read(
    spark: SparkSession,
    inputs: str | Mapping[str, str],
    country: str,
    layouts: tuple[Layout, ...],
    batch_id: str,
    run_ts: datetime | None,
    multi_line: bool,
) -> _InputBatch:
    paths = _paths_by_layout(spark, inputs, country, layouts)
    unmatched_files = spark.tvf.explode(
        F.lit(paths.pop(None, [])).cast("array<string>")
    ).toDF("source_file")
    rejection_fields = {
        "source": ALL,
        "batch_id": batch_id,
        "rejection_reason": "unknown_layout",
    }
    unmatched_files = unmatched_files.withColumns(
        {name: F.lit(value) for name, value in rejection_fields.items()}
    )
    readers = (
        partial(
            read_member_csv, spark, paths[layout], layout, batch_id, run_ts, multi_line
        )
        for layout in paths
    )
    results_by_layout = dict(zip(paths, run_concurrently(spark, *readers), strict=True))
    return _InputBatch(
        feeds={layout: result.records for layout, result in results_by_layout.items()},
        unreadable=union(
            [
                *(result.refused for result in results_by_layout.values()),
                unmatched_files,
            ]
        ),
        sources=[country, *(layout.name for layout in results_by_layout)],
        stamped=any(result.stamped for result in results_by_layout.values()),
    )


def _paths_by_layout(
    spark: SparkSession,
    inputs: str | Mapping[str, str],
    country: str,
    layouts: tuple[Layout, ...],
) -> dict[Layout | None, list[str]]:
    """Group input paths by layout. Paths that do not match exactly one layout are grouped under None."""
    if country != ALL:
        return {
            get_country_layout(country, layouts): [
                inputs if isinstance(inputs, str) else inputs[country]
            ]
        }
    if not isinstance(inputs, str):
        return {
            get_country_layout(code, layouts): [path] for code, path in inputs.items()
        }
    paths = {}
    for name in Folder(spark, inputs).glob("[!._]*"):
        paths.setdefault(_find_layout_by_name(name, layouts), []).append(
            f"{inputs.rstrip('/')}/{name}"
        )
    return paths


def _find_layout_by_name(name: str, layouts: Sequence[Layout]) -> Layout | None:
    tokens = set(re.findall(r"[^\W\d_]+", name.upper()))
    matches = [
        layout for layout in layouts if tokens & {layout.country, *layout.also_named}
    ]
    return matches[0] if len(matches) == 1 else None
