"""Profile and redemption features for predicting staleness when a member's last flight date is unknown."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wingledger.functions.dates import days_before
from wingledger.operators.staging import with_age_and_staleness
from wingledger.policy import Policy

FEATURES = [
    "tier_code",
    "active_member",
    "newcomer",
    "never_redeemed",
    "log_tenure",
    "log_reports",
    "log_idle_days",
]
_FOLDS = 5


def examples(members: DataFrame, fact: DataFrame, policy: Policy) -> DataFrame:
    """Return one row per member with the features, the ``is_stale`` label and the ``held_out`` flag.

    To avoid label leakage, no feature uses the flight date or anything derived from it. A fifth of the
    labelled members are held out by a hash of the ID, so the split is deterministic across runs.
    """
    activity = fact.groupBy("member_id").agg(
        F.count("*").alias("reports"), F.max("feed_date").alias("last_report")
    )
    tenure = F.greatest(days_before(policy.as_of, "enrollment_date"), F.lit(0))
    idle_days = F.greatest(days_before(policy.as_of, "last_report"), F.lit(0))
    is_stale = F.col("stale_member")
    return (
        with_age_and_staleness(members, policy)
        .join(activity, "member_id", "left")
        .select(
            "member_id",
            is_stale.alias("is_stale"),
            (
                is_stale.isNotNull()
                & (F.pmod(F.xxhash64("member_id"), F.lit(_FOLDS)) == 0)
            ).alias("held_out"),
            "tier_code",
            "active_member",
            (tenure <= policy.stale_after_days).alias("newcomer"),
            F.col("reports").isNull().alias("never_redeemed"),
            _log_bucket(tenure).alias("log_tenure"),
            _log_bucket(F.coalesce("reports", F.lit(0))).alias("log_reports"),
            _log_bucket(idle_days).alias("log_idle_days"),
        )
    )


def _log_bucket(count: Column) -> Column:
    """Bucket a count on a log scale, in steps of about 10%."""
    return F.round(F.log1p(count), 1)
