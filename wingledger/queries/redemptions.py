"""Queries that flatten, load and clean redemptions."""

from pyspark.sql import DataFrame, SparkSession

from wingledger.functions.dates import run_timestamp
from wingledger.operators import envelopes, history, transactions
from wingledger.operators.landing import readable_rows
from wingledger.plans import redemption_load
from wingledger.policy import Policy
from wingledger.queries.inputs import OPENING_TS, POLICY, RUN_TS, Inputs, new_warehouse
from wingledger.queries.members import member_history
from wingledger.schemas import REDEMPTION_FACT_FIELDS, TRANSACTION_FIELDS


def flatten_all_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the feed to one row per array element. Empty envelopes yield one row with null transaction fields."""
    return envelopes.flatten(Inputs(spark, data_dir).redemption_feed()).select(
        *TRANSACTION_FIELDS
    )


def flatten_redemption_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the feed to one fact row per transaction that has a member ID, feed date and transaction ID."""
    return (
        Inputs(spark, data_dir)
        .feed_reports()
        .select(*REDEMPTION_FACT_FIELDS, "batch_id")
    )


def flatten_json_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten partner JSON lines to fact rows, keeping each row's source record ID and array position."""
    parsed_df = readable_rows(
        envelopes.parse_lines_lenient(
            Inputs(spark, data_dir).table("redemption_json_lines")
        )
    )
    return envelopes.fact_rows(parsed_df).select(
        "record_id", "element_no", *TRANSACTION_FIELDS, "batch_id"
    )


def flatten_variant_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten partner JSON lines to fact rows via a raw feed that stores each array as a VARIANT."""
    variant_df = envelopes.as_variant_feed(
        Inputs(spark, data_dir).table("redemption_json_lines")
    )
    return envelopes.fact_rows(
        envelopes.from_variant(readable_rows(variant_df))
    ).select(*TRANSACTION_FIELDS)


def redemptions_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich existing fact rows with the member's current name, country and tier. Orphan rows are dropped."""
    inputs = Inputs(spark, data_dir)
    return transactions.enrich_with_members(inputs.fact(), inputs.members())


def warehouse_redemption_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed to the fact table and return its rows enriched with current member profiles."""
    inputs = Inputs(spark, data_dir)
    warehouse = new_warehouse(spark)
    warehouse.adopt_redemptions(inputs.fact())
    redemption_load.load_redemptions(warehouse, inputs.redemption_feed(), run_ts=RUN_TS)
    return transactions.enrich_with_members(
        warehouse.redemptions.read(), inputs.members()
    )


def validated_redemption_load(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Load only the feed's valid, deduplicated transactions for known members and return the transaction table."""
    inputs = Inputs(spark, data_dir)
    warehouse = new_warehouse(spark)
    redemption_load.load_validated(
        warehouse, inputs.redemption_feed(), inputs.members(), policy, RUN_TS
    )
    return warehouse.transactions.read().select(*REDEMPTION_FACT_FIELDS)


def redemption_quarantine(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Return the transactions rejected by the validated load, with their rejection reasons."""
    inputs = Inputs(spark, data_dir)
    warehouse = new_warehouse(spark)
    redemption_load.quarantine_feed(
        warehouse, inputs.redemption_feed(), inputs.members(), policy, RUN_TS
    )
    return warehouse.redemption_rejects.read().drop(
        "source", "judged_in", "rejected_ts"
    )


def dedupe_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the existing fact table, keeping the latest record for each transaction."""
    return Inputs(spark, data_dir).transactions()


def upsert_redemption_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the transaction table and return each row with its merge action."""
    inputs = Inputs(spark, data_dir)
    warehouse = new_warehouse(spark)
    redemption_load.upsert_transactions(warehouse, inputs.fact(), OPENING_TS)
    redemption_load.upsert_transactions(warehouse, inputs.feed_reports(), RUN_TS)
    action = transactions.merge_action(run_timestamp(RUN_TS))
    return warehouse.transactions.read().select(
        *REDEMPTION_FACT_FIELDS, action.alias("merge_action")
    )


def replay_orphan_redemptions(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Return orphan fact rows matched to late-arriving central feed members, with the batch that released them."""
    inputs = Inputs(spark, data_dir)
    warehouse = new_warehouse(spark)
    redemption_load.write_orphans(warehouse, inputs.fact(), inputs.members())
    redemption_load.release_orphans(warehouse, inputs.valid_formal(policy))
    return warehouse.orphans.read(outcome=[redemption_load.RELEASED]).drop(
        "ingestion_ts", "outcome"
    )


def redemptions_at_member_version(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Return feed transactions with the member's country and tier as of their batch, plus the current values."""
    txns_df = (
        Inputs(spark, data_dir)
        .feed_reports()
        .select("batch_id", "member_id", "txn_id", "miles_redeemed", "status")
    )
    return history.with_member_version(txns_df, member_history(spark, data_dir, policy))
