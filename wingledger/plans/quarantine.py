"""Quarantine malformed input so that a bad line or file never fails its batch."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wingledger.operators import envelopes, landing
from wingledger.operators.frames import batches_of, union
from wingledger.plans.warehouse import Warehouse

# Source names stored in the tables to identify where a raw record came from.
LANDING_SOURCE = "member_landing"
BRANCH_SOURCE = "member_csv_files"
LINES_SOURCE = "redemption_json_lines"
FILES_SOURCE = "redemption_json_files"


def quarantine_unreadable(
    warehouse: Warehouse,
    parsed_by_source: Mapping[str, DataFrame],
    batch_ids: Sequence[str],
) -> None:
    """Write each source's malformed records, replacing those previously quarantined for ``batch_ids``."""
    malformed_df = union(
        landing.unreadable_rows(df, source) for source, df in parsed_by_source.items()
    )
    warehouse.unreadable.replace(
        malformed_df, source=list(parsed_by_source), batch_id=batch_ids
    )


def quarantine_json(
    warehouse: Warehouse, landed_df: DataFrame, lines_df: DataFrame, files_df: DataFrame
) -> None:
    """Quarantine malformed portal records, partner JSON lines and whole export files without loading valid data."""
    parsed_by_source = {
        LANDING_SOURCE: landing.parse_distinct_records(landed_df),
        LINES_SOURCE: envelopes.parse_lines(lines_df),
        FILES_SOURCE: envelopes.rejected_files(files_df),
    }
    quarantine_unreadable(
        warehouse, parsed_by_source, batches_of(landed_df, lines_df, files_df)
    )
