"""Column sets and table schemas, and the projection that enforces them.

A field that is not nullable is required: ``conform`` fails a write that leaves it null.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(required: Iterable[str] = (), **columns: DataType) -> StructType:
    """A schema from keyword arguments, in their order."""
    return StructType(
        [
            StructField(name, kind, name not in required)
            for name, kind in columns.items()
        ]
    )


INGESTION_METADATA_FIELDS = dict(
    source_file=STRING, batch_id=STRING, ingestion_ts=TIMESTAMP_NTZ
)

PROFILE_FIELDS = dict(
    member_id=STRING,
    member_name=STRING,
    enrollment_date=DATE,
    flight_date=DATE,
    tier_code=STRING,
    agent_name=STRING,
    state=STRING,
    country=STRING,
    post_code=LONG,
    dob=DATE,
    active_member=STRING,
)
DERIVED_FIELDS = dict(age=LONG, stale_member=BOOLEAN)
MANDATORY_COLUMNS = ("member_id", "member_name", "enrollment_date")

RULE_FLAGS = dict(
    dq_member_id_missing=BOOLEAN,
    dq_name_missing=BOOLEAN,
    dq_enrollment_missing=BOOLEAN,
    dq_invalid_tier=BOOLEAN,
    dq_flight_before_enrollment=BOOLEAN,
    dq_future_dob=BOOLEAN,
)
WARNING_FLAGS = dict(dq_invalid_country=BOOLEAN, dq_unreadable_date=BOOLEAN)

TRANSACTION_FIELDS = dict(
    member_id=STRING,
    feed_date=DATE,
    txn_id=STRING,
    txn_date=DATE,
    partner=STRING,
    miles_redeemed=LONG,
    status=STRING,
)
REDEMPTION_FACT_FIELDS = dict(**TRANSACTION_FIELDS, ingestion_ts=TIMESTAMP_NTZ)
REDEMPTION_KEYS = ("member_id", "feed_date", "txn_id")


def envelope(miles: DataType) -> dict[str, DataType]:
    """One member's transactions in one day's feed, with miles as a number or as unread text."""
    element = build_schema(
        txn_id=STRING,
        txn_date=STRING,
        partner=STRING,
        miles_redeemed=miles,
        status=STRING,
    )
    return dict(member_id=STRING, feed_date=STRING, redemptions=ArrayType(element))


# What the senders deliver. The member layouts are in ``sources.layouts``.
MEMBER_LANDING = build_schema(
    record_id=LONG, raw_record=STRING, **INGESTION_METADATA_FIELDS
)
MEMBER_CSV_FILES = build_schema(
    file_id=LONG, country=STRING, file_text=STRING, **INGESTION_METADATA_FIELDS
)
REDEMPTION_FEED = build_schema(**envelope(LONG), **INGESTION_METADATA_FIELDS)
REDEMPTION_LINES = build_schema(
    record_id=LONG, json_text=STRING, **INGESTION_METADATA_FIELDS
)
REDEMPTION_FILES = build_schema(
    file_id=LONG, file_text=STRING, **INGESTION_METADATA_FIELDS
)

# The dimension and the fact as other systems exchange them, without lineage.
MEMBER_DIM = build_schema(
    MANDATORY_COLUMNS, **PROFILE_FIELDS, **DERIVED_FIELDS, updated_ts=TIMESTAMP_NTZ
)
REDEMPTION_FACT = build_schema(REDEMPTION_KEYS, **REDEMPTION_FACT_FIELDS)

# The warehouse's own tables.
RAW_MEMBERS = build_schema(
    layout=STRING, record_id=LONG, **INGESTION_METADATA_FIELDS, raw_record=STRING
)
_STAGED_FIELDS = dict(
    record_id=LONG,
    **PROFILE_FIELDS,
    individual_or_corporate=STRING,
    **DERIVED_FIELDS,
    layout=STRING,
    **INGESTION_METADATA_FIELDS,
    **RULE_FLAGS,
    **WARNING_FLAGS,
    rejection_reason=STRING,
    raw_payload=STRING,
)
STAGED_MEMBERS = build_schema(**_STAGED_FIELDS)
BRANCH_MEMBERS = build_schema(file_id=LONG, line_no=LONG, **_STAGED_FIELDS)
PORTAL_MEMBERS = build_schema(**_STAGED_FIELDS, refused_fields=STRING)
MEMBERS = build_schema(
    MANDATORY_COLUMNS,
    **PROFILE_FIELDS,
    individual_or_corporate=STRING,
    **DERIVED_FIELDS,
    updated_ts=TIMESTAMP_NTZ,
    record_id=LONG,
    batch_id=STRING,
    ingestion_ts=TIMESTAMP_NTZ,
    first_batch_id=STRING,
    target_code=STRING,
)
COUNTRY_TARGETS = build_schema(
    MANDATORY_COLUMNS,
    target_code=STRING,
    **PROFILE_FIELDS,
    **DERIVED_FIELDS,
    updated_ts=TIMESTAMP_NTZ,
)
MEMBER_REJECTS = build_schema(
    record_id=LONG,
    member_id=STRING,
    layout=STRING,
    **INGESTION_METADATA_FIELDS,
    rejection_reason=STRING,
    raw_payload=STRING,
    rejected_ts=TIMESTAMP_NTZ,
)
FLAT_REDEMPTIONS = build_schema(
    source_file=STRING, **TRANSACTION_FIELDS, batch_id=STRING
)
COUNTRY_TRANSACTIONS = build_schema(
    REDEMPTION_KEYS,
    target_code=STRING,
    member_name=STRING,
    tier_code=STRING,
    **TRANSACTION_FIELDS,
)
REDEMPTIONS = build_schema(
    REDEMPTION_KEYS,
    **REDEMPTION_FACT_FIELDS,
    source=STRING,
    batch_id=STRING,
    record_id=LONG,
    element_no=LONG,
)
TRANSACTIONS = build_schema(
    REDEMPTION_KEYS,
    **REDEMPTION_FACT_FIELDS,
    batch_id=STRING,
    first_feed_date=DATE,
    created_ts=TIMESTAMP_NTZ,
    updated_ts=TIMESTAMP_NTZ,
)
ORPHANS = build_schema(
    REDEMPTION_KEYS,
    **REDEMPTION_FACT_FIELDS,
    outcome=STRING,
    released_batch_id=STRING,
    country=STRING,
    tier_code=STRING,
)
REDEMPTION_REJECTS = build_schema(
    member_id=STRING,
    txn_id=STRING,
    source=STRING,
    batch_id=STRING,
    judged_in=STRING,
    rejection_reason=STRING,
    rejected_ts=TIMESTAMP_NTZ,
)
MALFORMED_RECORDS = build_schema(
    source=STRING,
    source_id=LONG,
    part_no=LONG,
    source_file=STRING,
    batch_id=STRING,
    rejection_reason=STRING,
    raw_text=STRING,
)
BATCH_LEDGER = build_schema(
    batch_id=STRING,
    parsed_rows=LONG,
    valid_rows=LONG,
    rejected_rows=LONG,
    dimension_rows=LONG,
    fact_rows=LONG,
    orphan_rows=LONG,
)
REGIONAL_RUNS = build_schema(
    batch_id=STRING,
    country=STRING,
    input_rows=LONG,
    rejected_rows=LONG,
    members=LONG,
    inserted=LONG,
    moved_in=LONG,
    updated=LONG,
    kept=LONG,
    moved_out=LONG,
)
RULE_FAILURES = build_schema(
    batch_id=STRING,
    rule_name=STRING,
    input_rows=LONG,
    failed_rows=LONG,
    failed_share=DOUBLE,
)
MILES_REPORT = build_schema(
    country=STRING, tier_code=STRING, txn_rows=LONG, members=LONG, total_miles=LONG
)
COUNTED_MEMBERS = build_schema(member_id=STRING, country=STRING, tier_code=STRING)
MEMBER_IDS = build_schema(member_id=STRING)


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Project ``rows`` onto ``schema``.

    An absent column becomes null, and so does a value that does not fit its column's type. A column
    that the schema lacks raises ``ValueError`` here; a null in a required column fails the action.
    """
    present = {field.name: field.dataType for field in rows.schema}
    unknown = [name for name in present if name not in schema.names]
    if unknown:
        raise ValueError(
            f"columns {unknown} are not in the table's schema; add them to it first"
        )
    return rows.select(
        [_cast_to_field(field, present.get(field.name)) for field in schema]
    )


def _cast_to_field(field: StructField, given: DataType | None) -> Column | str:
    if given == field.dataType and field.nullable:
        return field.name
    value = F.lit(None) if given is None else F.col(field.name)
    if given != field.dataType:
        value = value.try_cast(field.dataType)
    if not field.nullable:
        value = F.coalesce(value, F.raise_error(f"{field.name} is required but null"))
    return value.alias(field.name)
