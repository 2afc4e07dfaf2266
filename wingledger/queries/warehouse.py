"""Queries that run an end-to-end load from the existing tables and both feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingledger.operators.transactions import (
    union_reports,
    id_suffix,
    latest_reports,
    latest_reports_with,
)
from wingledger.plans import member_load
from wingledger.plans.daily_load import run_daily_load
from wingledger.plans.parallel import run_concurrently
from wingledger.plans.publication import publish_countries
from wingledger.plans.warehouse_batch import run_warehouse_batch
from wingledger.policy import Policy
from wingledger.queries.inputs import POLICY, RUN_TS, Inputs, new_warehouse
from wingledger.schemas import TRANSACTION_FIELDS
from wingledger.sources.scratch import materialize


def warehouse_batch(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Load all batches into the warehouse and return redeeming member counts and miles by country and tier."""
    inputs = Inputs(spark, data_dir)
    warehouse = new_warehouse(spark)
    run_concurrently(
        spark,
        lambda: warehouse.adopt_members(inputs.members()),
        lambda: warehouse.adopt_redemptions(inputs.fact()),
    )
    result = run_warehouse_batch(
        warehouse, inputs.formal_feed(), inputs.redemption_feed(), policy, run_ts=RUN_TS
    )
    return result.miles_by_country_tier


def restartable_daily_load(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY, stop_after: int = 7
) -> DataFrame:
    """Run the daily load for ``stop_after`` batches, restart it, and return the batch ledger."""
    inputs = Inputs(spark, data_dir)
    warehouse = new_warehouse(spark)
    warehouse.adopt_members(inputs.members())
    feeds = inputs.table("member_landing"), inputs.table("redemption_json_lines")
    run_daily_load(warehouse, *feeds, policy, max_batches=stop_after, run_ts=RUN_TS)
    run_daily_load(warehouse, *feeds, policy, run_ts=RUN_TS)
    return warehouse.ledger.read()


def publish_country_redemptions(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Load the feeds and return the transactions published by country, each with its previous target code."""
    inputs = Inputs(spark, data_dir)
    warehouse = new_warehouse(spark)
    warehouse.adopt_members(inputs.members())
    existing_df = materialize(latest_reports(inputs.fact(), id_suffix()))
    warehouse.create_country_views()
    before_load_df = publish_countries(
        warehouse, existing_df, drawn_from=existing_df
    ).transactions()

    member_load.merge_batches(warehouse, inputs.staged_formal(policy), policy, RUN_TS)
    reports_df = union_reports(existing_df, inputs.feed_reports())
    previous_targets_df = before_load_df.select(
        "txn_id", F.col("target_code").alias("previous_target_code")
    )
    latest_df = latest_reports_with(reports_df, previous_targets_df)
    after_load_df = publish_countries(
        warehouse, latest_df, drawn_from=reports_df, notes=["previous_target_code"]
    ).transactions()
    profile_columns = (
        "target_code",
        "previous_target_code",
        "member_id",
        "member_name",
        "tier_code",
    )
    txn_columns = (name for name in TRANSACTION_FIELDS if name not in profile_columns)
    return after_load_df.select(*profile_columns, *txn_columns)
