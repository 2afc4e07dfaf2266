"""Queries that build, maintain and analyze the member dimension."""

from collections.abc import Mapping
from datetime import datetime
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingledger.functions.dates import run_timestamp
from wingledger.operators import dimension, history, staging
from wingledger.operators.frames import batches_of, union
from wingledger.plans import country_targets, maintenance, member_load
from wingledger.plans.parallel import run_concurrently
from wingledger.policy import Policy
from wingledger.queries.inputs import (
    POLICY,
    RUN_TS,
    STAGED_COLUMNS,
    Inputs,
    new_warehouse,
)
from wingledger.schemas import DERIVED_FIELDS, MEMBER_DIM, PROFILE_FIELDS
from wingledger.sources.layouts import FORMAL
from wingledger.sources.scratch import cached

# Known tier misspellings mapped to their canonical codes.
TIER_CORRECTIONS = {"GOLD": "GLD", "P L T": "PLT"}


def latest_valid_members(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Return the latest valid record for each member in the central feed."""
    valid_df = Inputs(spark, data_dir).valid_formal(policy).select(*STAGED_COLUMNS)
    return dimension.latest_records(valid_df).select(*STAGED_COLUMNS)


def latest_member_records(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Return each member's latest record, valid or not, with its outcome: ``current``, ``held_back`` or ``dropped``."""
    return dimension.latest_records_with_outcome(
        Inputs(spark, data_dir).staged_formal(policy), policy, STAGED_COLUMNS
    )


def warehouse_member_load(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = POLICY,
    run_ts: datetime = RUN_TS,
) -> DataFrame:
    """Upsert every member with a valid staged row and return the resulting dimension."""
    inputs = Inputs(spark, data_dir)
    warehouse = new_warehouse(spark)
    run_concurrently(
        spark,
        lambda: warehouse.adopt_members(inputs.members()),
        lambda: member_load.stage_members(
            warehouse, {FORMAL: inputs.formal_feed()}, policy, run_ts
        ),
    )
    member_load.merge_history(warehouse, policy, run_ts)
    return warehouse.members.read().select(
        *MEMBER_DIM.names, dimension.merge_action().alias("merge_action")
    )


def incremental_member_merge(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = POLICY,
    batches_per_run: int = 7,
) -> DataFrame:
    """Merge the feed incrementally and return the resulting dimension. Each run reads only its own batches."""
    inputs = Inputs(spark, data_dir)
    warehouse = new_warehouse(spark)
    warehouse.adopt_members(inputs.members())
    staged_df = staging.normalize(inputs.formal_feed(), FORMAL)
    # Run once even if there are no batches, so that ages are refreshed.
    for batch_ids in list(batched(batches_of(staged_df), batches_per_run)) or [()]:
        with cached(
            staged_df.filter(F.col("batch_id").isin(*batch_ids))
        ) as incoming_df:
            member_load.merge_batches(warehouse, incoming_df, policy, RUN_TS)
    return warehouse.members.read().select(
        *PROFILE_FIELDS, *DERIVED_FIELDS, "record_id"
    )


def replay_member_quarantine(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = POLICY,
    corrections: Mapping[str, str] = TIER_CORRECTIONS,
) -> DataFrame:
    """Replay the central feed's quarantined records with tier corrections and return each record's outcome."""
    inputs = Inputs(spark, data_dir)
    warehouse = new_warehouse(spark)
    warehouse.adopt_members(inputs.members())
    staged_df = member_load.stage_members(
        warehouse, {FORMAL: inputs.formal_feed()}, policy, RUN_TS
    )
    member_load.merge_batches(warehouse, staged_df, policy, RUN_TS)
    replayed_df = member_load.replay_quarantine(warehouse, corrections, policy, RUN_TS)
    return replayed_df.select(
        "record_id", "batch_id", "member_id", "tier_code", "rejection_reason", "outcome"
    )


def withdraw_member_batch(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = POLICY,
    batch_id: str = "20220810",
) -> DataFrame:
    """Roll back ``batch_id`` and return the outcome for each member whose current record came from it."""
    warehouse = new_warehouse(spark)
    member_load.stage_members(
        warehouse, {FORMAL: Inputs(spark, data_dir).formal_feed()}, policy, RUN_TS
    )
    member_load.merge_history(warehouse, policy, RUN_TS)
    rollback_df = maintenance.rollback_batch(warehouse, batch_id, policy, run_ts=RUN_TS)
    restored_cols = (
        "record_id",
        "batch_id",
        "member_name",
        "enrollment_date",
        "flight_date",
        "tier_code",
        "country",
    )
    return rollback_df.select("member_id", "old_record_id", "repair", *restored_cols)


def refresh_age_and_staleness(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Recompute age and staleness for the as-of date and return the members whose values changed."""
    members_df = dimension.adopt(Inputs(spark, data_dir).members())
    return maintenance.refresh_members(new_warehouse(spark), members_df, policy)


def country_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the dimension's India, USA and Australia views."""
    views = dimension.create_country_views(Inputs(spark, data_dir).members())
    return union(
        view.select(F.lit(name).alias("view_name"), "*") for name, view in views.items()
    )


def country_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each member in the dimension to a physical country target and return the target rows."""
    warehouse = new_warehouse(spark)
    country_targets.route_members(warehouse, Inputs(spark, data_dir).members())
    return warehouse.country_targets.read()


def country_target_changes(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Return the inserts, updates and deletes that sync the physical country targets with the central feed."""
    inputs = Inputs(spark, data_dir)
    warehouse = new_warehouse(spark)
    country_targets.route_members(warehouse, inputs.members())
    merged_df = dimension.merge(
        dimension.adopt(inputs.members()),
        inputs.valid_formal(policy),
        run_timestamp(RUN_TS),
    )
    return country_targets.sync_targets(warehouse, merged_df).select(
        "target_code", "change_type", *PROFILE_FIELDS
    )


def member_history(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Return the SCD Type 2 history of member country and tier, with each version's effective batch range."""
    inputs = Inputs(spark, data_dir)
    return history.build_member_versions(
        dimension.adopt(inputs.members()), inputs.valid_formal(policy)
    )


def member_moves(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Count the members who moved between each pair of countries across the feed's batches."""
    return history.country_moves(member_history(spark, data_dir, policy))


def member_tier_changes(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Count the members upgraded or downgraded between each pair of tiers across the feed's batches."""
    return history.tier_changes(member_history(spark, data_dir, policy), policy)
