"""Read an office's CSV files, isolating malformed files and lines from the rest of the load.

Spark's CSV reader applies one header to all files, pads short lines and truncates long ones. To avoid this, files
are read as text and each line is joined to its own file's header.
"""

from datetime import datetime
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wingledger.functions import csv_text
from wingledger.functions.dates import run_timestamp
from wingledger.operators.frames import with_computed
from wingledger.operators.skew import skew_join
from wingledger.schemas import LONG, TIMESTAMP_NTZ
from wingledger.sources.layouts import Layout
from wingledger.sources.scratch import materialize


class MemberFiles(NamedTuple):
    """The result of reading member CSV files.

    ``records`` holds the parsed rows in the layout's schema and ``refused`` holds the rejected lines.
    ``stamped`` is true if any file has its own ``batch_id`` column.
    """

    records: DataFrame
    refused: DataFrame
    stamped: bool


def read_member_csv(
    spark: SparkSession,
    path: str | list[str],
    layout: Layout,
    batch_id: str,
    ingestion_ts: datetime | None = None,
    multi_line: bool = False,
) -> MemberFiles:
    """Read CSV files with headers, or directories of them, keeping every source column as a string.

    Columns are resolved by name, so their order can vary between files. Existing ingestion metadata is preserved.
    A line is rejected if its quoting is malformed, its field count differs from the header's, or the header does
    not match the layout. Raises ``ValueError`` if headers are found but none match, as the input is then assumed
    to come from a different source.

    ``multi_line`` allows line breaks in quoted fields, but requires each file to fit in a single task.
    """
    lines_df = _lines(spark, path, multi_line)
    first_split_df = lines_df.filter("at_start").withColumn(
        "place", F.monotonically_increasing_id()
    )
    headers_df = first_split_df.groupBy("file").agg(
        F.min_by("line", "place").alias("header")
    )
    headers_df = with_computed(
        headers_df, "names", csv_text.fields(csv_text.strip_bom(F.col("header")))
    )
    headers_df = materialize(
        headers_df.select("file", "header", *_build_header_metadata(layout))
    )
    has_valid_header, has_batch_id = headers_df.agg(
        F.bool_or(F.isnull("refusal")), F.bool_or("stamped")
    ).first()
    if has_valid_header is False:
        raise ValueError(
            f"{path} is not in the {layout.name} layout: it lacks the columns {list(layout.columns)}"
        )

    rows_df = skew_join(lines_df, headers_df, ["file"]).filter(
        F.col("line") != F.col("header")
    )
    fields = F.col("fields")
    rows_df = with_computed(
        rows_df, "fields", csv_text.fields(F.col("line"))
    ).withColumn(
        "rejection_reason",
        F.coalesce("refusal", csv_text.get_line_error(fields, F.col("width"))),
    )
    source_values = _extract_column_values(layout)
    is_rejected = F.isnotnull("rejection_reason")
    records_df = rows_df.filter(~is_rejected).select(
        source_values["record_id"].try_cast(LONG).alias("record_id"),
        *(source_values[name].alias(name) for name in layout.columns),
        F.coalesce(source_values["source_file"], "file").alias("source_file"),
        F.coalesce(source_values["batch_id"], F.lit(batch_id)).alias("batch_id"),
        F.coalesce(
            source_values["ingestion_ts"].try_cast(TIMESTAMP_NTZ),
            run_timestamp(ingestion_ts),
        ).alias("ingestion_ts"),
    )
    lineage_columns = (
        F.lit(layout.name).alias("source"),
        F.col("file").alias("source_file"),
        F.lit(batch_id).alias("batch_id"),
    )
    rejected_df = rows_df.filter(is_rejected).select(
        *lineage_columns, "rejection_reason", F.col("line").alias("raw_text")
    )
    return MemberFiles(records_df, rejected_df, bool(has_batch_id))


def _lines(spark: SparkSession, path: str | list[str], multi_line: bool) -> DataFrame:
    """Read each non-empty ``line`` with its ``file`` path. ``at_start`` flags lines in the file's first split."""
    text_df = spark.read.text(path, wholetext=multi_line, recursiveFileLookup=True)
    line = F.explode(csv_text.records(F.col("value"))) if multi_line else F.col("value")
    metadata_columns = F.col("_metadata.file_path").alias("file"), (
        F.col("_metadata.file_block_start") == 0
    ).alias("at_start")
    return text_df.select(*metadata_columns, line.alias("line")).filter(
        F.col("line") != ""
    )


@cache
def _build_header_metadata(layout: Layout) -> tuple[Column, ...]:
    header_names = F.col("names")
    positions = F.transform(
        F.lit(layout.schema.names),
        lambda name: F.array_position(header_names, name).cast("int") - 1,
    )
    return (
        F.size(header_names).alias("width"),
        positions.alias("places"),
        csv_text.get_header_error(header_names, F.lit(list(layout.columns))).alias(
            "refusal"
        ),
        F.array_contains(header_names, "batch_id").alias("stamped"),
    )


@cache
def _extract_column_values(layout: Layout) -> dict[str, Column]:
    """Map each layout column to an expression for its value, which is null if empty or missing from the file."""
    indexed_names = enumerate(layout.schema.names)
    return {
        name: F.nullif(F.get("fields", F.col("places")[index]), F.lit(""))
        for index, name in indexed_names
    }
