"""Queries that land, parse and stage the member feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingledger.operators import landing, staging
from wingledger.plans import member_load, quarantine
from wingledger.policy import Policy
from wingledger.queries.inputs import (
    POLICY,
    REGIONAL_FIELDS,
    RUN_TS,
    STAGED_COLUMNS,
    TARGET_COLUMNS,
    Inputs,
    new_warehouse,
)
from wingledger.schemas import RULE_FLAGS
from wingledger.sources.layouts import FORMAL


def stage_formal_members(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Load the central feed into a typed staging table with age and staleness, retaining invalid rows."""
    table = new_warehouse(spark).staged_members
    table.replace_present(Inputs(spark, data_dir).staged_formal(policy))
    return table.read().select(*STAGED_COLUMNS)


def stage_regional_members(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Load the three regional layouts into one staging table, with a flag for each of the six validation rules."""
    table = new_warehouse(spark).staged_members
    table.replace_present(Inputs(spark, data_dir).staged_regional(policy))
    return table.read().select(
        "record_id",
        *TARGET_COLUMNS,
        "ingestion_ts",
        "individual_or_corporate",
        *RULE_FLAGS
    )


def eligible_members(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Return the staged central feed rows that pass all six validation rules and are eligible for the dimension."""
    return Inputs(spark, data_dir).valid_formal(policy).select(*STAGED_COLUMNS)


def member_quarantine(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Quarantine the central feed's invalid rows and return them with all rejection reasons and source fields."""
    warehouse = new_warehouse(spark)
    member_load.quarantine_feed(
        warehouse, Inputs(spark, data_dir).formal_feed(), FORMAL, policy, RUN_TS
    )
    return warehouse.member_rejects.read().drop("layout", "ingestion_ts", "rejected_ts")


def reload_resent_files(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Load each file's initial delivery, then its corrected redeliveries, and return the staging table."""
    warehouse = new_warehouse(spark)
    initial_df, resent_df = staging.split_deliveries(
        Inputs(spark, data_dir).formal_feed()
    )
    member_load.stage_members(warehouse, {FORMAL: initial_df}, policy, RUN_TS)
    member_load.stage_deliveries(warehouse, resent_df, FORMAL, policy, RUN_TS)
    return warehouse.staged_members.read().select(*STAGED_COLUMNS, "source_file")


def read_member_csv_files(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Parse member rows from branch office CSV files using each file's declared layout and header."""
    warehouse = new_warehouse(spark)
    member_load.stage_branch_files(
        warehouse, Inputs(spark, data_dir).table("member_csv_files"), policy
    )
    return warehouse.branch_members.read().select(
        "file_id", "batch_id", *REGIONAL_FIELDS
    )


def land_raw_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the regional feeds and return the raw table, which stores every record unchanged as JSON."""
    warehouse = new_warehouse(spark)
    member_load.land_members(warehouse, Inputs(spark, data_dir).member_feeds())
    return warehouse.raw_members.read()


def parse_landed_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the formal layout's eleven fields from each landed portal record that is a JSON object."""
    return member_load.parse_landed(
        new_warehouse(spark), Inputs(spark, data_dir).table("member_landing")
    )


def landed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types in each portal batch and when they were first seen."""
    return landing.schema_drift(Inputs(spark, data_dir).table("member_landing"))


def evolve_member_schema(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = POLICY,
    new_column: str = "home_airport",
) -> DataFrame:
    """Stage the portal records, adding ``new_column`` to the schema in the batch where it first appears."""
    warehouse = new_warehouse(spark)
    landed_df = Inputs(spark, data_dir).table("member_landing")
    first_batch_id = landing.first_batch_with(landed_df, new_column)
    is_earlier_batch = (
        F.lit(True) if first_batch_id is None else F.col("batch_id") < first_batch_id
    )
    member_load.stage_with_schema_evolution(
        warehouse, landed_df.filter(is_earlier_batch), policy
    )
    member_load.stage_with_schema_evolution(
        warehouse, landed_df.filter(~is_earlier_batch), policy, admit=[new_column]
    )
    return warehouse.portal_members.read().select(
        *STAGED_COLUMNS, new_column, "refused_fields"
    )


def quarantine_unreadable_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the landed records, lines and files that are blank, malformed or wrongly structured."""
    warehouse = new_warehouse(spark)
    table_names = ("member_landing", "redemption_json_lines", "redemption_json_files")
    quarantine.quarantine_json(
        warehouse, *map(Inputs(spark, data_dir).table, table_names)
    )
    return (
        warehouse.unreadable.read()
        .withColumnRenamed("source", "source_table")
        .drop("part_no", "raw_text")
    )
