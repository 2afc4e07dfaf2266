"""Source file readers. Each returns a DataFrame with ingestion metadata columns."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wingledger.functions.dates import to_utc_ntz, run_timestamp
from wingledger.schemas import LONG, INGESTION_METADATA_FIELDS


def add_ingestion_metadata(
    df: DataFrame, batch_id: str, ingestion_ts: datetime | None = None
) -> DataFrame:
    """Add the source file, batch ID and ingestion timestamp to rows read from files.

    Values already set by an upstream loader, including ``record_id``, are preserved.
    """
    return _add_metadata_columns(df, F.lit(batch_id), run_timestamp(ingestion_ts))


def add_ingestion_metadata_from_mtime(df: DataFrame) -> DataFrame:
    """Like ``add_ingestion_metadata``, for files that can arrive at any time.

    The file modification time is used as the ingestion timestamp, and its UTC date as the batch ID.
    """
    modified_ts = to_utc_ntz("_metadata.file_modification_time")
    return _add_metadata_columns(
        df, F.date_format(modified_ts.cast("date"), "yyyyMMdd"), modified_ts
    )


def _add_metadata_columns(
    df: DataFrame, batch_id: Column, ingestion_ts: Column
) -> DataFrame:
    defaults = {
        "record_id": F.lit(None),
        "source_file": F.col("_metadata.file_path"),
        "batch_id": batch_id,
        "ingestion_ts": ingestion_ts,
    }
    columns = {}
    for name, data_type in dict(record_id=LONG, **INGESTION_METADATA_FIELDS).items():
        existing_values = (
            [F.col(name).try_cast(data_type)] if name in df.columns else []
        )
        columns[name] = F.coalesce(*existing_values, defaults[name].cast(data_type))
    return df.withColumns(columns)


def read_json_lines(
    spark: SparkSession, path: str, batch_id: str, ingestion_ts: datetime | None = None
) -> DataFrame:
    """Read JSON Lines files into a ``json_text`` column, one row per line. Large files are split across tasks."""
    return add_ingestion_metadata(
        spark.read.text(path), batch_id, ingestion_ts
    ).withColumnRenamed("value", "json_text")


def read_whole_files(
    spark: SparkSession, path: str, batch_id: str, ingestion_ts: datetime | None = None
) -> DataFrame:
    """Read each file into one ``file_text`` row. Partition directories such as ``country=USA`` become columns."""
    files_df = add_ingestion_metadata(
        spark.read.text(path, wholetext=True), batch_id, ingestion_ts
    )
    file_id = F.col("file_id") if "file_id" in files_df.columns else F.lit(None)
    return (
        files_df.withColumn("file_id", file_id.cast(LONG))
        .withColumnRenamed("value", "file_text")
        .drop("record_id")
    )
