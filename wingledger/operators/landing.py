"""Raw layer: serialize member records to JSON and parse them back into columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from wingledger.functions import json_text
from wingledger.operators.frames import union, with_computed
from wingledger.schemas import INGESTION_METADATA_FIELDS, STRING
from wingledger.sources.layouts import PORTAL, Layout

_PAYLOAD_TYPE = MapType(STRING, STRING)


def as_raw_records(feeds: Mapping[Layout, DataFrame]) -> DataFrame:
    """Serialize each feed row's unmodified source columns to a JSON object and union the feeds."""

    def serialize_feed(layout: Layout, feed_df: DataFrame) -> DataFrame:
        payload = json_text.to_json_with_nulls(F.struct(*layout.columns))
        return feed_df.select(
            F.lit(layout.name).alias("layout"),
            "record_id",
            *INGESTION_METADATA_FIELDS,
            payload.alias("raw_record"),
        )

    return union(serialize_feed(layout, feed_df) for layout, feed_df in feeds.items())


def parse_distinct_records(
    raw_df: DataFrame, layout: Layout = PORTAL, admit: Sequence[str] = ()
) -> DataFrame:
    """Apply ``parse_records`` and remove duplicates caused by retried loads."""
    return parse_records(raw_df, layout, admit).distinct()


def parse_records(
    raw_df: DataFrame, layout: Layout = PORTAL, admit: Sequence[str] = ()
) -> DataFrame:
    """Parse the layout's columns, plus any extra columns in ``admit``, from each JSON payload.

    ``refused_fields`` lists any other payload keys. A payload that is not a JSON object gets a
    ``rejection_reason`` and is preserved in ``raw_text``.
    """
    allowed_columns = [*layout.columns, *admit]
    payload = F.col("raw_record")
    fields = F.col("_fields")
    parsed_payload = json_text.parse_lossless(payload, _PAYLOAD_TYPE)
    unexpected_fields = F.array_sort(
        F.array_except(F.map_keys(fields), F.lit(allowed_columns))
    )
    return with_computed(raw_df, "_fields", parsed_payload).select(
        "record_id",
        *(fields[name].alias(name) for name in allowed_columns),
        *INGESTION_METADATA_FIELDS,
        F.array_join(unexpected_fields, ",").alias("refused_fields"),
        F.when(fields.isNull(), json_text.refusal(payload)).alias("rejection_reason"),
        F.when(fields.isNull(), payload).alias("raw_text"),
    )


def readable_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the rows that parsed successfully."""
    return parsed_df.filter(F.col("rejection_reason").isNull()).drop(
        "rejection_reason", "raw_text"
    )


def unreadable_rows(parsed_df: DataFrame, source: str) -> DataFrame:
    """Return the records, lines or files that failed to parse, with their source and rejection reason."""
    return parsed_df.filter(F.col("rejection_reason").isNotNull()).select(
        F.lit(source).alias("source"),
        F.col("file_id" if "file_id" in parsed_df.columns else "record_id").alias(
            "source_id"
        ),
        (
            F.col("part_no")
            if "part_no" in parsed_df.columns
            else F.lit(None).cast("long")
        ).alias("part_no"),
        "source_file",
        "batch_id",
        "rejection_reason",
        "raw_text",
    )


def first_batch_with(raw_df: DataFrame, field: str) -> str | None:
    """Return the earliest batch ID in which a payload has the top-level key ``field``."""
    has_field = F.map_contains_key(
        json_text.parse(F.col("raw_record"), _PAYLOAD_TYPE), field
    )
    return raw_df.filter(has_field).agg(F.min("batch_id")).first()[0]


def schema_drift(raw_df: DataFrame, layout: Layout = PORTAL) -> DataFrame:
    """Count records by batch, top-level key and JSON type."""
    # Extract field types before deduplicating retried records to avoid shuffling the full payloads.
    with_types_df = with_computed(
        raw_df, "types", json_text.field_types(F.col("raw_record"))
    )
    field_types_df = (
        with_types_df.select("record_id", "batch_id", "types")
        .distinct()
        .select("batch_id", F.inline("types"))
    )
    counts_df = field_types_df.groupBy("batch_id", "field_name", "json_type").agg(
        F.count("*").alias("records")
    )
    return counts_df.withColumns(
        {
            "is_expected": F.col("field_name").isin(*layout.columns),
            "first_batch_id": F.min("batch_id").over(
                Window.partitionBy("field_name", "json_type")
            ),
        }
    )
