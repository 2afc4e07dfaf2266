"""Test row builders with valid defaults, so tests override only the fields they exercise. All data is synthetic."""

import json
from collections import Counter
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from wingledger import Policy, schemas
from wingledger.sources.layouts import FORMAL, Layout

POLICY = Policy(as_of=date(2022, 8, 15))
RUN_TS = datetime(2022, 8, 16)


def make_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema.toNullable()))


def frame(
    spark: SparkSession, schema: StructType | str, rows: list[dict] | list[tuple]
) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Missing dict keys become nulls."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each distinct row, keyed by tuple, or by scalar if a single column is given."""
    rows = df.select(*columns or df.columns).collect()
    return Counter(row[0] if len(columns) == 1 else tuple(row) for row in rows)


def index_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect ``columns`` into a dict indexed by the ``key`` column, which must be unique."""
    rows = df.select(key, *columns).collect()
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key} repeats"
    return values_by_key


def get_input_files(df: DataFrame) -> set[str]:
    """Return the source file paths of the DataFrame's rows."""
    return set(count_rows(df.select(F.input_file_name().alias("file")), "file"))


def stamps(day: int = 2, hour: int = 6, source_file: str = "a.csv") -> dict:
    """Return ingestion metadata for a file loaded on the given day of August 2022."""
    return dict(
        source_file=source_file,
        batch_id=f"202208{day:02}",
        ingestion_ts=datetime(2022, 8, day, hour),
    )


def formal(member_id: str | None = "1", day: int = 2, **changes: object) -> dict:
    defaults = dict(
        member_id=member_id,
        member_name="Ila Voss",
        enrollment_date_raw="20200110",
        flight_date_raw="20220701",
        tier_code="GLD",
        country="USA",
        post_code_raw="4075",
        dob_raw="25031990",
        active_member="Y",
    )
    return {**defaults, **stamps(day), **changes}


def member_feed(spark: SparkSession, *rows: dict, layout: Layout = FORMAL) -> DataFrame:
    """Build a member feed DataFrame. ``record_id`` defaults to the row's 1-based position."""
    return frame(
        spark,
        layout.schema,
        [{"record_id": n, **stamps(), **row} for n, row in enumerate(rows, 1)],
    )


def member(member_id: str = "1", **changes: object) -> dict:
    defaults = dict(
        member_id=member_id,
        member_name="Ila Voss",
        enrollment_date=date(2020, 1, 10),
        flight_date=date(2022, 6, 1),
        tier_code="SLV",
        country="USA",
        dob=date(1990, 3, 25),
        age=32,
        stale_member=False,
        updated_ts=datetime(2022, 7, 1),
    )
    return {**defaults, **changes}


def member_dim(spark: SparkSession, *rows: dict) -> DataFrame:
    return frame(spark, schemas.MEMBER_DIM, list(rows))


def txn(txn_id: str | None = "T1", **changes: object) -> dict:
    defaults = dict(
        txn_id=txn_id,
        txn_date="20220801",
        partner="Kestrel Inns",
        miles_redeemed=500,
        status="COMPLETED",
    )
    return {**defaults, **changes}


def envelope(
    member_id: str | None, *redemptions: dict | None, day: int = 2, **changes: object
) -> dict:
    defaults = dict(
        member_id=member_id, feed_date=f"202208{day:02}", redemptions=list(redemptions)
    )
    return {**defaults, **stamps(day), **changes}


def redemption_feed(spark: SparkSession, *envelopes: dict) -> DataFrame:
    return frame(spark, schemas.REDEMPTION_FEED, list(envelopes))


def report(
    txn_id: str = "T1", member_id: str = "1", day: int = 1, **changes: object
) -> dict:
    """Build a redemption fact row whose feed date is the given day of July 2022."""
    defaults = {
        **txn(txn_id),
        "txn_date": date(2022, 7, 1),
        "ingestion_ts": datetime(2022, 7, day, 6),
    }
    return {
        **defaults,
        "member_id": member_id,
        "feed_date": date(2022, 7, day),
        **changes,
    }


def fact(spark: SparkSession, *rows: dict) -> DataFrame:
    return frame(spark, schemas.REDEMPTION_FACT, list(rows))


def payload(row: dict) -> str:
    """Serialize a row to its source JSON payload, excluding ingestion metadata."""
    return json.dumps(
        {
            name: value
            for name, value in row.items()
            if name not in schemas.INGESTION_METADATA_FIELDS
        }
    )


def make_landing_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a portal landing DataFrame of raw JSON records from rows in the formal layout."""
    records = [
        {**row, "record_id": n, "raw_record": payload(row)}
        for n, row in enumerate(rows, 1)
    ]
    return frame(spark, schemas.MEMBER_LANDING, records)


def make_json_lines_df(spark: SparkSession, *envelopes: dict) -> DataFrame:
    """Build a DataFrame of partner JSON Lines records, one per envelope."""
    lines = [
        {**row, "record_id": n, "json_text": payload(row)}
        for n, row in enumerate(envelopes, 1)
    ]
    return frame(spark, schemas.REDEMPTION_LINES, lines)
