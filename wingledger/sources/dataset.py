"""A dataset directory with one Parquet table per feed, plus the target dimension and fact tables."""

from pyspark.sql import DataFrame, SparkSession

from wingledger import schemas
from wingledger.sources.layouts import AUS, FORMAL, IND, USA

MEMBER_FEEDS = {
    USA: "member_feed_usa",
    AUS: "member_feed_aus",
    IND: "member_feed_ind",
    FORMAL: "member_feed_formal",
}

SCHEMAS = {
    **{name: layout.schema for layout, name in MEMBER_FEEDS.items()},
    "member_landing": schemas.MEMBER_LANDING,
    "member_csv_files": schemas.MEMBER_CSV_FILES,
    "member_dim": schemas.MEMBER_DIM,
    "redemption_feed": schemas.REDEMPTION_FEED,
    "redemption_json_lines": schemas.REDEMPTION_LINES,
    "redemption_json_files": schemas.REDEMPTION_FILES,
    "redemption_fact": schemas.REDEMPTION_FACT,
}
FEEDS = tuple(name for name, schema in SCHEMAS.items() if "batch_id" in schema.names)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` (a file or directory) with the table's predefined schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
