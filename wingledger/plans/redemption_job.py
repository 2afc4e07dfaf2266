"""Daily job that flattens partners' JSON envelopes into transactions partitioned by feed date."""

from hashlib import sha256
from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wingledger.operators import envelopes
from wingledger.operators.landing import readable_rows
from wingledger.plans.quarantine import (
    FILES_SOURCE,
    LINES_SOURCE,
    quarantine_unreadable,
)
from wingledger.plans.warehouse import Warehouse, rebalance_by_feed_date
from wingledger.schemas import FLAT_REDEMPTIONS
from wingledger.sources.files import read_json_lines, read_whole_files
from wingledger.sources.scratch import cached


class RedemptionJobResult(NamedTuple):
    """The ``transactions`` written by a run and the plain Parquet directory containing exactly those rows."""

    transactions: DataFrame
    location: str


def run_redemption_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    multi_line: bool = False,
    batch_id: str | None = None,
) -> RedemptionJobResult:
    """Flatten the envelopes at ``input_path`` and write them partitioned by feed date.

    The input is one envelope per line or, with ``multi_line``, one array of envelopes per file. Prefer JSON Lines,
    which is splittable across tasks. Rows are never filtered on their values; text that cannot be parsed as an
    envelope is quarantined.

    The input must contain complete feed dates, because a run overwrites the date partitions present in it and keeps
    the others. Undated rows and malformed records have no feed date, so a run overwrites only those with its own
    ``batch_id``, which defaults to the input's base name plus a hash of its full path.
    """
    warehouse = Warehouse(spark, output_path)
    path = PurePosixPath(input_path)
    batch_id = batch_id or f"{path.name}-{sha256(bytes(path)).hexdigest()[:12]}"
    if multi_line:
        source = FILES_SOURCE
        parsed_df = envelopes.parse_files(read_whole_files(spark, input_path, batch_id))
    else:
        source = LINES_SOURCE
        parsed_df = envelopes.parse_lines(read_json_lines(spark, input_path, batch_id))

    table = warehouse.flat_redemptions
    with cached(parsed_df) as cached_df:
        quarantine_unreadable(warehouse, {source: cached_df}, [batch_id])
        flattened_df = envelopes.flatten(readable_rows(cached_df)).select(
            FLAT_REDEMPTIONS.names
        )
        # Multi-line input arrives as many small files; rebalance to avoid writing as many small files per date.
        pending_run = table.write(
            rebalance_by_feed_date(flattened_df) if multi_line else flattened_df
        )
    replaced_partitions = {
        (day,) if day else ("", batch)
        for day, batch in table.partitions_of(pending_run)
    } | {("", batch_id)}
    run = table.publish(pending_run, sorted(replaced_partitions))
    return RedemptionJobResult(table.read_run(run), f"{table.path}/{run}")
