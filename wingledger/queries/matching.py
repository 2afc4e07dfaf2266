"""Entity resolution queries for member IDs and partner names."""

from pyspark.sql import DataFrame, SparkSession

from wingledger.operators import dimension, identity
from wingledger.policy import Policy
from wingledger.queries.inputs import POLICY, Inputs


def link_member_accounts(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Map each member ID in the central feed to a person, linking accounts transitively across name changes."""
    return identity.link_accounts(Inputs(spark, data_dir).valid_formal(policy))


def fuzzy_member_matches(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Fuzzy-match new members in the feed against existing members to find probable duplicates."""
    inputs = Inputs(spark, data_dir)
    valid_df = inputs.valid_formal(policy).select(
        "member_id", *dimension.RANK_COLUMNS, "member_name", "dob"
    )
    return identity.probable_duplicates(
        dimension.latest_records(valid_df), inputs.members()
    )


def match_orphan_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match orphan IDs in the fact table to existing members, ignoring padding, prefixes and leading zeros."""
    inputs = Inputs(spark, data_dir)
    return identity.orphan_owners(inputs.fact(), inputs.members())


def unify_partner_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each partner name variant in the fact table to its most frequent spelling."""
    return identity.partner_spellings(Inputs(spark, data_dir).fact())
