"""Business reports over the stored dimension and fact tables."""

from pyspark.sql import DataFrame, SparkSession

from wingledger.operators import reports, transactions
from wingledger.policy import Policy
from wingledger.queries.inputs import POLICY, Inputs


def members_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members by country."""
    return reports.members_by_country(Inputs(spark, data_dir).members())


def miles_by_country_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redeeming members and sum all their miles by current country and tier."""
    inputs = Inputs(spark, data_dir)
    return reports.miles_by_country_tier(inputs.fact(), inputs.members())


def completed_miles_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the miles of deduplicated, completed transactions by country and tier, with subtotals."""
    inputs = Inputs(spark, data_dir)
    return reports.completed_miles_rollup(inputs.transactions(), inputs.members())


def top_redeemers(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the ``top`` members in each country by completed miles."""
    inputs = Inputs(spark, data_dir)
    return reports.top_redeemers(inputs.transactions(), inputs.members(), top)


def member_redemption_summary(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Summarize each member's redemptions and staleness to identify members who redeem without flying."""
    inputs = Inputs(spark, data_dir)
    return reports.member_activity(inputs.transactions(), inputs.members(), policy)


def stale_members_by_segment(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Summarize member staleness by country, tier and ten-year age band."""
    return reports.staleness_by_segment(Inputs(spark, data_dir).members(), policy)


def partner_monthly_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction counts and miles by partner and month."""
    return reports.partner_statements(Inputs(spark, data_dir).transactions())


def txn_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize status transitions between successive reports to explain duplicate transaction IDs."""
    return reports.status_transitions(Inputs(spark, data_dir).fact())


def pending_redemption_aging(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Return the transactions still pending after the latest feed, with the number of days pending."""
    inputs = Inputs(spark, data_dir)
    return reports.pending_aging(
        transactions.union_reports(inputs.fact(), inputs.feed_reports()), policy
    )
