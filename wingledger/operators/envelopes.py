"""Parse and flatten nested redemption envelopes, typed or raw JSON, into one row per transaction."""

from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wingledger.functions import json_text
from wingledger.functions.binding import let
from wingledger.functions.dates import YEAR_FIRST
from wingledger.functions.text import whole_number
from wingledger.operators.frames import with_computed
from wingledger.schemas import REDEMPTION_KEYS, STRING, envelope, build_schema

_RAW_ENVELOPE_SCHEMA = build_schema(**envelope(miles=STRING))
_REDEMPTIONS_TYPE = _RAW_ENVELOPE_SCHEMA["redemptions"].dataType


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``json_text`` into an envelope whose leaf fields are strings.

    Casting is deferred, so one bad value does not invalidate the record. A line that is not a valid envelope
    has a ``rejection_reason`` and keeps its ``raw_text``.
    """
    return _parse_envelopes(
        lines, _strict_envelope("json_text"), F.col("json_text")
    ).drop("json_text")


def parse_lines_lenient(lines: DataFrame) -> DataFrame:
    """Parse like ``parse_lines``, but set non-object elements to null instead of rejecting the whole line."""
    return _parse_envelopes(
        lines, _lenient_envelope("json_text"), F.col("json_text")
    ).drop("json_text")


@cache
def _strict_envelope(column: str) -> Column:
    return json_text.parse_lossless(F.col(column), _RAW_ENVELOPE_SCHEMA)


@cache
def _lenient_envelope(column: str) -> Column:
    def parse_per_element(text: Column) -> Column:
        """Parse each array element separately. This is slower, so it is only a fallback for lines that fail."""

        def parse_redemptions(raw: Column) -> Column:
            redemptions = F.zip_with(
                raw["redemptions"],
                json_text.get_object_flags(text, "redemptions"),
                lambda element, is_object: F.when(
                    is_object, F.from_json(element, _REDEMPTIONS_TYPE.elementType)
                ),
            )
            return raw.withField("redemptions", redemptions)

        shallow_schema = build_schema(
            member_id=STRING, feed_date=STRING, redemptions=ArrayType(STRING)
        )
        return let(json_text.parse(text, shallow_schema), parse_redemptions)

    def parse_with_fallback(text: Column) -> Column:
        return F.coalesce(
            json_text.parse(text, _RAW_ENVELOPE_SCHEMA), parse_per_element(text)
        )

    return json_text.parse_lossless(
        F.col(column), _RAW_ENVELOPE_SCHEMA, parse_with_fallback
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each ``file_text`` as one envelope or an array of them, validating each as ``parse_lines`` does.

    ``part_no`` is the envelope's 1-based position in its file, or null if the whole file is rejected.
    """
    values, text = F.col("_values"), F.col("_text")
    top_level_values = json_text.parse_lossless(
        F.col("file_text"), ArrayType(STRING), json_text.top_level_values
    )
    split_files = with_computed(files, "_values", top_level_values).withColumn(
        "_opened", values.isNotNull()
    )
    exploded_values = F.posexplode(F.coalesce(values, F.array("file_text"))).alias(
        "_index", "_text"
    )
    records = split_files.select("*", exploded_values).drop("file_text", "_values")
    records = records.withColumn(
        "part_no", F.when(F.col("_opened"), F.col("_index") + 1).cast("long")
    )
    parsed = F.when(F.col("_opened"), _strict_envelope("_text"))
    return _parse_envelopes(records, parsed, text).drop("_opened", "_index", "_text")


def rejected_files(files: DataFrame) -> DataFrame:
    """Return the files that ``parse_files`` rejects entirely, without parsing their envelopes."""
    text = F.col("file_text")
    rejected = files.filter(~json_text.is_container(text))
    return rejected.withColumns(
        {"rejection_reason": json_text.refusal(text), "raw_text": text}
    )


def _parse_envelopes(
    df: DataFrame, envelope_expr: Column, raw_text: Column
) -> DataFrame:
    parsed = F.col("_envelope")
    return with_computed(df, "_envelope", envelope_expr).select(
        *df.columns,
        "_envelope.*",
        F.when(parsed.isNull(), json_text.refusal(raw_text)).alias("rejection_reason"),
        F.when(parsed.isNull(), raw_text).alias("raw_text"),
    )


def as_variant_feed(lines: DataFrame) -> DataFrame:
    """Parse and validate JSON lines into a raw feed with ``redemptions`` as a VARIANT, preserving unknown keys.

    VARIANT does not allow duplicate keys and normalises fractional numbers. The few lines with either are parsed
    as in ``parse_lines_lenient`` and keep only the keys defined in the schema.
    """
    text = F.col("json_text")
    payload = F.col("_payload")
    fast_path = F.when(
        ~json_text.may_have_lossy_numbers(text) & text.rlike(r"\A\s*\{"),
        json_text.parse_variant(text),
    )
    payload_expr = F.coalesce(
        fast_path, F.to_variant_object(_lenient_envelope("json_text"))
    )
    return with_computed(lines, "_payload", payload_expr).select(
        *(
            F.try_variant_get(payload, f"$.{name}", "string").alias(name)
            for name in ("member_id", "feed_date")
        ),
        F.try_variant_get(payload, "$.redemptions", "variant").alias("redemptions"),
        *(name for name in lines.columns if name != "json_text"),
        F.when(payload.isNull(), json_text.refusal(text)).alias("rejection_reason"),
        F.when(payload.isNull(), text).alias("raw_text"),
    )


def from_variant(feed: DataFrame) -> DataFrame:
    """Cast a VARIANT ``redemptions`` column to the array of structs that ``flatten`` expects.

    Non-array values become null arrays, and non-object elements become null elements.
    """
    redemptions = F.try_variant_get(
        "redemptions", "$", _REDEMPTIONS_TYPE.simpleString()
    )
    return feed.withColumn("redemptions", redemptions)


def flatten(envelopes: DataFrame) -> DataFrame:
    """Explode ``redemptions`` into one typed row per element, passing the other columns through.

    A null element, or an envelope without elements, produces one row with null transaction fields and
    ``is_txn`` set to false. ``element_no`` is 1-based. Values that fail to cast become null.
    """
    passthrough_cols = [
        name for name in envelopes.columns if name not in _RAW_ENVELOPE_SCHEMA.names
    ]
    element_type = envelopes.schema["redemptions"].dataType.elementType
    element = F.col("_element")
    miles = F.col("_element.miles_redeemed")
    with_feed_date = envelopes.withColumn("feed_date", YEAR_FIRST.read("feed_date"))
    exploded = with_feed_date.select(
        "*", F.posexplode_outer("redemptions").alias("_index", "_element")
    )
    return exploded.select(
        "member_id",
        "feed_date",
        element["txn_id"].alias("txn_id"),
        YEAR_FIRST.read(element["txn_date"]).alias("txn_date"),
        element["partner"].alias("partner"),
        (
            whole_number(miles)
            if element_type["miles_redeemed"].dataType == STRING
            else miles
        ).alias("miles_redeemed"),
        F.upper(element["status"]).alias("status"),
        (F.col("_index") + 1).cast("long").alias("element_no"),
        element.isNotNull().alias("is_txn"),
        *passthrough_cols,
    )


def transactions(envelopes: DataFrame) -> DataFrame:
    """Return one row per non-null redemption, valid or not."""
    return flatten(envelopes).filter("is_txn").drop("is_txn")


def fact_rows(envelopes: DataFrame) -> DataFrame:
    """Return transactions with a non-null member ID, feed date and transaction ID."""
    has_keys = reduce(and_, (F.col(name).isNotNull() for name in REDEMPTION_KEYS))
    return flatten(envelopes).filter(has_keys).drop("is_txn")
