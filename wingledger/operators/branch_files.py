"""Parse and stage member CSV files, each with its own layout and column order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wingledger.functions import csv_text
from wingledger.operators.frames import union, with_computed
from wingledger.operators.landing import readable_rows
from wingledger.operators.staging import stage
from wingledger.policy import Policy
from wingledger.schemas import INGESTION_METADATA_FIELDS
from wingledger.sources.layouts import REGIONAL_LAYOUTS, Layout


def parse_lines(
    files: DataFrame, layouts: Sequence[Layout] = REGIONAL_LAYOUTS
) -> DataFrame:
    """Parse CSV files into one row per data line, or a single row if the whole file is rejected.

    ``values`` holds a line's fields in the column order of the layout for the file's ``country``.
    ``part_no`` is the line number, or null for a rejected file. Rejected lines and files have a
    ``rejection_reason`` and keep their ``raw_text``.
    """
    is_accepted = F.col("_refusal").isNull()
    exploded_lines = F.posexplode(
        F.when(is_accepted, F.col("_lines")).otherwise(F.array("file_text"))
    ).alias("_index", "_text")
    is_data = (F.col("_index") > 0) & (F.col("_text") != "")
    lines = (
        _read_headers(files, layouts)
        .select("*", exploded_lines)
        .filter(~is_accepted | is_data)
    )

    fields = F.col("_fields")
    reason = F.coalesce("_refusal", csv_text.get_line_error(fields, F.col("_width")))
    return with_computed(
        lines, "_fields", F.when(is_accepted, csv_text.fields(F.col("_text")))
    ).select(
        "file_id",
        F.when(is_accepted, F.col("_index") + 1).cast("long").alias("part_no"),
        "country",
        *INGESTION_METADATA_FIELDS,
        F.when(
            reason.isNull(), F.transform("_places", lambda pos: F.get(fields, pos - 1))
        ).alias("values"),
        reason.alias("rejection_reason"),
        F.when(reason.isNotNull(), F.col("_text")).alias("raw_text"),
    )


def _read_headers(files: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Add each file's lines, header column count, layout column positions and rejection reason, if any."""
    lines = F.col("_lines")
    header = F.col("_header")
    expected_cols = F.col("_wanted")
    layout_cases = [
        F.when(F.col("country") == layout.country, F.lit(list(layout.columns)))
        for layout in layouts
    ]
    files = with_computed(files, "_lines", csv_text.lines(F.col("file_text")))
    files = with_computed(files, "_header", csv_text.fields(lines[0])).withColumn(
        "_wanted", F.coalesce(*layout_cases)
    )
    files = with_computed(
        files, "_refusal", _file_rejection_reason(lines, header, expected_cols)
    )
    positions = F.transform(
        expected_cols, lambda name: F.array_position(header, name).cast("int")
    )
    return files.withColumns({"_width": F.size(header), "_places": positions})


def _file_rejection_reason(
    lines: Column, header: Column, expected_cols: Column
) -> Column:
    return (
        F.when(expected_cols.isNull(), "unknown_layout")
        .when(lines.isNull() | (lines == F.lit([""])), "empty_file")
        .otherwise(csv_text.get_header_error(header, expected_cols))
    )


def stage_lines(
    parsed: DataFrame, policy: Policy, layouts: Sequence[Layout] = REGIONAL_LAYOUTS
) -> DataFrame:
    """Stage each successfully parsed line using its file's layout, keeping ``file_id`` and ``line_no``."""

    def stage_layout(layout: Layout) -> DataFrame:
        raw = readable_rows(parsed.filter(F.col("country") == layout.country)).select(
            "file_id",
            F.col("part_no").alias("line_no"),
            F.lit(None).cast("long").alias("record_id"),
            *(
                F.col("values")[index].alias(name)
                for index, name in enumerate(layout.columns)
            ),
            *INGESTION_METADATA_FIELDS,
        )
        return stage(raw, layout, policy, keep=("file_id", "line_no"))

    return union(stage_layout(layout) for layout in layouts)
