"""Queries that return estimates from sketches and models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wingledger.models import cancellations, outliers, segments
from wingledger.operators import sketches
from wingledger.plans import monitoring, training
from wingledger.policy import Policy
from wingledger.queries.inputs import POLICY, Inputs, new_warehouse
from wingledger.sources.scratch import materialize

_CUTOFF = date(2022, 7, 1)


def approx_redeeming_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct redeeming members per partner, by month and overall, by merging stored daily sketches."""
    daily_sketches_df = monitoring.record_member_sketches(
        new_warehouse(spark), Inputs(spark, data_dir).fact()
    )
    return sketches.redeeming_members(daily_sketches_df)


def approx_miles_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 redeemed miles by country and tier, for setting outlier thresholds."""
    inputs = Inputs(spark, data_dir)
    quantiles = {"p50_miles": 0.5, "p90_miles": 0.9, "p99_miles": 0.99}
    return sketches.miles_quantiles(inputs.fact(), inputs.members(), quantiles)


def approx_heavy_members(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: members whose share of the feed's transactions is large enough to skew a join."""
    return sketches.heavy_hitter_members(
        Inputs(spark, data_dir).redemption_feed(), min_share
    )


def predict_stale_members(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Predict each member's probability of having stopped flying, without using flight dates as features."""
    inputs = Inputs(spark, data_dir)
    return training.train_staleness(
        new_warehouse(spark), inputs.members(), inputs.fact(), policy
    ).scored


def predict_cancellations(
    spark: SparkSession, data_dir: str, cutoff: date = _CUTOFF
) -> DataFrame:
    """Predict the cancellation probability of transactions on or after ``cutoff``, training on earlier ones."""
    inputs = Inputs(spark, data_dir)
    return training.train_cancellations(
        new_warehouse(spark), inputs.transactions(), inputs.members(), cutoff
    ).scored


def forecast_returned_miles(
    spark: SparkSession, data_dir: str, cutoff: date = _CUTOFF
) -> DataFrame:
    """Return each partner's pending miles and the expected cancelled miles according to the saved model."""
    inputs = Inputs(spark, data_dir)
    warehouse = new_warehouse(spark)
    transactions_df = materialize(inputs.transactions())
    training.train_cancellations(warehouse, transactions_df, inputs.members(), cutoff)
    model = training.load_model(warehouse, training.CANCELLATIONS)
    return cancellations.expected_cancelled_miles(
        model, transactions_df, inputs.members()
    )


def segment_members(
    spark: SparkSession, data_dir: str, policy: Policy = POLICY
) -> DataFrame:
    """Assign redeeming members to five segments by recency, frequency and miles (RFM)."""
    inputs = Inputs(spark, data_dir)
    return segments.assign_segments(
        segments.build_rfm_features(inputs.transactions(), inputs.members(), policy)
    )


def score_unusual_redemptions(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = POLICY,
    min_deviation: float = outliers.MIN_DEVIATION,
) -> DataFrame:
    """Return valid transactions with outlier miles for manual review, most anomalous first."""
    inputs = Inputs(spark, data_dir)
    return outliers.filter_outliers(
        outliers.score_redemptions(inputs.transactions(), inputs.members(), policy),
        min_deviation,
    )
