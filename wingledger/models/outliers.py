"""Detect redemptions that pass validation but have an anomalous amount for their partner, tier and member.

Amounts are compared on a log scale. The expected amount is the baseline for the partner and tier, adjusted
for the member's history. Each baseline is shrunk towards its parent's, more strongly for smaller samples,
so a new partner or a member's first redemption is scored against the broader population.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wingledger.functions.text import list_failed_rules
from wingledger.operators.skew import skew_join
from wingledger.operators.transactions import transaction_rules, with_member
from wingledger.policy import Policy
from wingledger.sources.scratch import materialize

MIN_DEVIATION = 3.0

# Prior strength: the number of transactions at which a group's own data has the same weight as its parent baseline.
_PRIOR_TXNS = 20
_MEMBER_PRIOR_TXNS = 10
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
_MIN_STDDEV = 0.05

_DETAIL_COLUMNS = (
    "txn_id",
    "member_id",
    "txn_date",
    "partner",
    "miles_redeemed",
    "status",
)


def score_redemptions(
    transactions: DataFrame, members: DataFrame, policy: Policy
) -> DataFrame:
    """Add ``expected_miles`` and ``deviation`` (a z-score) to each valid transaction with positive miles.

    Partner and tier baselines use quartiles, and the member adjustment is leave-one-out, so an outlier
    cannot mask itself by inflating its own baseline.
    """
    valid_txns = transactions.filter(
        F.isnull(list_failed_rules(transaction_rules(policy)))
        & (F.col("miles_redeemed") > 0)
    )
    with_tier = with_member(
        valid_txns.select(*_DETAIL_COLUMNS), members, "tier_code", costly=True
    )
    # Wrap partner and tier in a struct to make the join key null-safe.
    redemptions = materialize(with_tier).withColumn(
        "group", F.struct("partner", "tier_code")
    )
    log_miles = F.log("miles_redeemed")
    with_baselines = skew_join(
        redemptions, _group_baselines(redemptions, log_miles), ["group"]
    )

    baseline, stddev = F.col("usual"), F.col("spread")
    clipped_residual = F.greatest(
        -3 * stddev, F.least(3 * stddev, log_miles - baseline)
    )
    member_stats = with_baselines.groupBy("member_id").agg(
        F.sum(clipped_residual).alias("excess"), F.count("*").alias("member_txns")
    )
    expected_log_miles = baseline + (F.col("excess") - clipped_residual) / (
        F.col("member_txns") - 1 + _MEMBER_PRIOR_TXNS
    )
    return skew_join(with_baselines, materialize(member_stats), ["member_id"]).select(
        *_DETAIL_COLUMNS,
        "tier_code",
        "member_txns",
        F.round(F.exp(expected_log_miles)).try_cast("long").alias("expected_miles"),
        F.round((log_miles - expected_log_miles) / stddev, 6).alias("deviation"),
    )


def _group_baselines(redemptions: DataFrame, log_miles: Column) -> DataFrame:
    """Compute the smoothed median (``usual``) and robust standard deviation (``spread``) per partner and tier."""
    quartiles = F.percentile_approx(log_miles, [0.25, 0.5, 0.75], 1_000)
    txn_count = F.col("txns")
    stats = {
        "usual": quartiles[1],
        "spread": (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV,
    }
    weighted_stats = [(stat * F.count("*")).alias(name) for name, stat in stats.items()]
    group_stats = materialize(
        redemptions.groupBy("group").agg(F.count("*").alias("txns"), *weighted_stats)
    )
    global_stats = group_stats.agg(
        *((F.sum(name) / F.sum(txn_count)).alias(name) for name in stats)
    ).first()
    partner_window = Window.partitionBy("group.partner")

    def apply_shrinkage(name: str) -> Column:
        prior = _PRIOR_TXNS * (global_stats[name] or 0.0)
        partner_estimate = (F.sum(name).over(partner_window) + prior) / (
            F.sum(txn_count).over(partner_window) + _PRIOR_TXNS
        )
        return (F.col(name) + _PRIOR_TXNS * partner_estimate) / (
            txn_count + _PRIOR_TXNS
        )

    stddev = F.greatest(apply_shrinkage("spread"), F.lit(_MIN_STDDEV))
    return group_stats.select(
        "group", apply_shrinkage("usual").alias("usual"), stddev.alias("spread")
    )


def filter_outliers(
    scored: DataFrame, min_deviation: float = MIN_DEVIATION
) -> DataFrame:
    """Return transactions whose absolute deviation is at least ``min_deviation``, largest first."""
    finding = F.when(F.col("deviation") > 0, "too_many_miles").otherwise(
        "too_few_miles"
    )
    outliers = materialize(
        scored.filter(F.abs("deviation") >= min_deviation).withColumn(
            "finding", finding
        )
    )
    return outliers.orderBy(F.abs("deviation").desc(), "txn_id")
