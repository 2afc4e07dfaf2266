"""Predict redemption cancellations to estimate how many pending miles will be refunded."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingledger.models import classifier
from wingledger.operators.transactions import with_member
from wingledger.policy import CANCELLED, COMPLETED, PENDING

FEATURES = ["partner", "tier_code", "has_miles", "log_miles"]


def build_examples(transactions: DataFrame, members: DataFrame) -> DataFrame:
    """Build one row per transaction with its features, feed date, miles and ``is_cancelled`` label.

    All features are available at redemption time. The label is null until the transaction is settled.
    """
    miles = F.col("miles_redeemed")
    status = F.col("status")
    examples = transactions.select(
        "member_id",
        "txn_id",
        "feed_date",
        "miles_redeemed",
        F.when(status.isin(CANCELLED, COMPLETED), status == CANCELLED).alias(
            "is_cancelled"
        ),
        "partner",
        F.coalesce(miles > 0, F.lit(False)).alias("has_miles"),
        F.when(miles > 0, F.round(F.log(miles / 10_000), 1)).alias("log_miles"),
    )
    return with_member(examples, members, "tier_code", how="left", costly=True).drop(
        "member_id"
    )


def expected_cancelled_miles(
    model: PipelineModel, transactions: DataFrame, members: DataFrame
) -> DataFrame:
    """Return each partner's pending miles and how many of them ``model`` expects to be cancelled and refunded."""
    miles = F.col("miles_redeemed")
    pending = build_examples(
        transactions.filter((F.col("status") == PENDING) & (miles > 0)), members
    )
    return (
        classifier.score(model, pending, "probability")
        .groupBy("partner")
        .agg(
            F.count("*").alias("pending_txns"),
            F.sum(miles).alias("pending_miles"),
            F.sum(F.round(miles * F.col("probability")).cast("long")).alias(
                "expected_returned_miles"
            ),
        )
    )
