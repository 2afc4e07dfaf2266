"""Test sketches against exact results and evaluate models on held-out data. All test data is synthetic."""

import random
from bisect import bisect_left, bisect_right
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.comparison import run_queries_concurrently, run_sql
from tests.rows import (
    POLICY,
    count_rows,
    index_by_key,
    fact,
    member,
    member_dim,
    report,
)
from wingledger.models import cancellations, outliers, staleness
from wingledger.operators import sketches
from wingledger.plans import monitoring, training
from wingledger.queries import estimates
from wingledger.queries.catalog import all_queries
from wingledger.queries.inputs_sql import AS_OF, STALE, STORED_TRANSACTIONS

QUERIES = {
    name: query
    for name, query in all_queries().items()
    if query.__module__ == estimates.__name__
}
LARGE_SCALE_FACTOR = "sf0.01"


@pytest.fixture(scope="module", params=[LARGE_SCALE_FACTOR, "odd", "empty"])
def dataset(request):
    return request.param


@pytest.fixture(scope="module")
def result(spark, datasets, dataset):
    futures = run_queries_concurrently(spark, QUERIES, datasets[dataset])
    return lambda name: futures[name].result().to_pylist()


@pytest.fixture(scope="module")
def exact(datasets, dataset):
    return lambda sql: [
        tuple(row.values()) for row in run_sql(sql, datasets[dataset]).to_pylist()
    ]


def columns(rows: list[dict], *names: str) -> list[tuple]:
    return sorted((tuple(row[name] for name in names) for row in rows), key=repr)


def roc_auc(pairs: list[tuple[bool, float]]) -> float:
    labels, scores = map(pd.Series, zip(*pairs, strict=True))
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_approx_distinct_member_count_is_within_five_percent(result, exact):
    actual = {
        (row["partner"], row["feed_month"]): row
        for row in result("approx_redeeming_members")
    }
    groups = exact("""
        SELECT partner, date_trunc('month', feed_date)::DATE AS month, count(*), count(DISTINCT member_id)
        FROM redemption_fact GROUP BY GROUPING SETS ((partner, month), (partner))""")
    assert len(actual) == len(groups)
    for partner, month, row_count, member_count in groups:
        assert actual[partner, month]["row_count"] == row_count
        assert abs(actual[partner, month]["approx_members"] - member_count) <= max(
            2, 0.05 * member_count
        )


def test_daily_sketches_merge_across_runs_and_rerun_overwrites_same_date(
    spark, warehouse
):
    monitoring.record_member_sketches(
        warehouse, fact(spark, report(member_id="1"), report(member_id="x", day=2))
    )
    corrected_df = fact(
        spark, report(member_id="1", day=2), report(member_id="", day=2)
    )
    counts_df = sketches.redeeming_members(
        monitoring.record_member_sketches(warehouse, corrected_df)
    )
    assert index_by_key(counts_df, "feed_month", "row_count", "approx_members") == {
        date(2022, 7, 1): (3, 2),
        None: (3, 2),
    }


def test_approx_quantiles_are_observed_values_within_rank_tolerance(result, exact):
    actual = {
        (row["country"], row["tier_code"]): row
        for row in result("approx_miles_quantiles")
    }
    groups = exact(
        """
        SELECT country, tier_code, list(miles_redeemed ORDER BY miles_redeemed)
        FROM redemption_fact JOIN member_dim USING (member_id) WHERE miles_redeemed > 0 GROUP BY ALL"""
    )
    assert len(actual) == len(groups)
    for country, tier, miles in groups:
        row, tolerance = actual[country, tier], 0.005 * len(miles) + 1
        assert (row["row_count"], row["max_miles"]) == (len(miles), miles[-1])
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}_miles"]
            min_rank = bisect_left(miles, estimate) + 1
            max_rank = bisect_right(miles, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= percentile / 100 * len(miles)
                <= max_rank + tolerance
            )


def test_heavy_hitters_include_all_frequent_members_and_exclude_infrequent_ones(
    result, exact
):
    sql = "SELECT member_id, coalesce(sum(len(redemptions)), 0)::BIGINT FROM redemption_feed GROUP BY ALL"
    txn_counts = {
        member_id: count for member_id, count in exact(sql) if member_id is not None
    }
    actual = result("approx_heavy_members")
    total = sum(txn_counts.values())
    assert {key for key, count in txn_counts.items() if count >= 0.01 * total} <= {
        row["member_id"] for row in actual
    }
    for member_id, estimate, total_txns in columns(
        actual, "member_id", "approx_txns", "total_txns"
    ):
        assert total_txns == total
        assert (
            txn_counts[member_id]
            >= 0.005 * total
            >= abs(estimate - txn_counts[member_id])
        )


def test_predicts_staleness_for_held_out_members(result, exact, dataset):
    predictions = result("predict_stale_members")
    labels = exact(f"SELECT member_id, {STALE} FROM member_dim")
    assert columns(predictions, "member_id", "is_stale") == sorted(labels, key=repr)
    assert all(0 <= row["stale_probability"] <= 1 for row in predictions)
    if dataset == LARGE_SCALE_FACTOR:
        held_out = columns(
            [row for row in predictions if row["held_out"]],
            "is_stale",
            "stale_probability",
        )
        assert (
            0.15
            <= len(held_out) / sum(is_stale is not None for _, is_stale in labels)
            <= 0.25
        )
        assert roc_auc(held_out) >= 0.82


def test_staleness_features_do_not_leak_last_flight_date(spark):
    stale_member = member(
        "2", flight_date=date(2020, 2, 1), stale_member=True, age=1, updated_ts=None
    )
    examples_df = staleness.examples(
        member_dim(spark, member("1"), stale_member), fact(spark), POLICY
    )
    assert list(count_rows(examples_df, *staleness.FEATURES).values()) == [2]


def test_predicts_cancellations_for_held_out_period(result, exact, dataset):
    predictions = result("predict_cancellations")
    labels = exact(f"""
        SELECT txn_id, CASE status WHEN 'CANCELLED' THEN true WHEN 'COMPLETED' THEN false END
        FROM ({STORED_TRANSACTIONS}) WHERE feed_date >= DATE '2022-07-01'""")
    assert columns(predictions, "txn_id", "is_cancelled") == sorted(labels, key=repr)
    assert all(0 <= row["cancel_probability"] <= 1 for row in predictions)
    if dataset == LARGE_SCALE_FACTOR:
        labelled = [
            pair
            for pair in columns(predictions, "is_cancelled", "cancel_probability")
            if pair[0] is not None
        ]
        cancellation_rate, mean_probability = np.mean(labelled, axis=0)
        assert (
            roc_auc(labelled) >= 0.65
            and abs(cancellation_rate - mean_probability) <= 0.03
        )


def test_forecast_covers_all_pending_miles(result, exact):
    forecast = result("forecast_returned_miles")
    pending = exact(
        f"""
        SELECT partner, count(*), sum(miles_redeemed)::BIGINT
        FROM ({STORED_TRANSACTIONS}) WHERE status = 'PENDING' AND miles_redeemed > 0 GROUP BY ALL"""
    )
    assert columns(forecast, "partner", "pending_txns", "pending_miles") == sorted(
        pending, key=repr
    )
    assert all(
        0 <= row["expected_returned_miles"] <= row["pending_miles"] for row in forecast
    )


def test_saved_model_reports_metrics_and_forecasts_cancellations_per_partner(
    spark, warehouse
):
    def make_txns(partner: str, num_cancelled: int, day: int) -> list[dict]:
        statuses = ["CANCELLED"] * num_cancelled + ["COMPLETED"] * (100 - num_cancelled)
        return [
            report(f"{partner}{day}-{n}", day=day, partner=partner, status=status)
            for n, status in enumerate(statuses)
        ]

    history = [
        row
        for day in (1, 20)
        for row in make_txns("shaky", 80, day) + make_txns("steady", 10, day)
    ]
    members_df = member_dim(spark, member())
    training_result = training.train_cancellations(
        warehouse, fact(spark, *history), members_df, date(2022, 7, 10)
    )
    metrics = training_result.quality.first()
    assert (metrics.labelled_rows, metrics.true_share) == (200, 0.45)
    assert metrics.roc_auc == pytest.approx(
        roc_auc([row[1:] for row in training_result.scored.collect()])
    )

    pending_df = fact(
        spark,
        *(report(name, partner=name, status="PENDING") for name in ("shaky", "steady")),
    )
    forecast_df = cancellations.expected_cancelled_miles(
        training.load_model(warehouse, training.CANCELLATIONS), pending_df, members_df
    )
    assert index_by_key(
        forecast_df, "partner", "expected_returned_miles"
    ) == pytest.approx({"shaky": 400, "steady": 50}, abs=15)


def test_clusters_are_compact_and_members_are_assigned_to_nearest_centroid(
    result, exact, dataset
):
    members = result("segment_members")
    feature_cols = ["txns", "total_miles", "recency_days"]
    expected_features = exact(f"""
        SELECT member_id, count(*), sum(miles_redeemed)::BIGINT, greatest({AS_OF} - max(feed_date), 0)
        FROM ({STORED_TRANSACTIONS}) SEMI JOIN member_dim USING (member_id)
        WHERE status = 'COMPLETED' AND miles_redeemed > 0 GROUP BY ALL""")
    assert columns(members, "member_id", *feature_cols) == sorted(
        expected_features, key=repr
    )
    assert all(1 <= row["segment_no"] <= 5 for row in members)
    if dataset == LARGE_SCALE_FACTOR:
        members_pdf = pd.DataFrame(members)
        log_features = np.log1p(members_pdf[feature_cols].to_numpy())
        labels = members_pdf.segment_no.to_numpy() - 1
        points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
        assert set(labels) == set(range(5))
        distances = np.array(
            [
                ((points - points[labels == n].mean(axis=0)) ** 2).sum(axis=1)
                for n in range(5)
            ]
        )
        assert (distances.argmin(axis=0) == labels).mean() >= 0.93
        assert np.choose(labels, distances).sum() <= 0.33 * (points**2).sum()


def test_outliers_are_sorted_by_absolute_deviation(result):
    deviations = [abs(row["deviation"]) for row in result("score_unusual_redemptions")]
    assert deviations == sorted(deviations, reverse=True)
    assert all(deviation >= outliers.MIN_DEVIATION for deviation in deviations)


@pytest.mark.parametrize("planted", [0, 1_500])
def test_detects_all_injected_outliers_without_false_positives(spark, planted):
    rng = random.Random(3)
    normal_rows = (
        report(f"T{n}", str(n % 500), miles_redeemed=rng.randrange(400, 900))
        for n in range(20_000)
    )
    outlier_rows = [
        report(f"huge{n}", str(n % 500), miles_redeemed=90_000) for n in range(planted)
    ]
    members_df = member_dim(spark, *(member(str(n)) for n in range(500)))
    outliers_df = outliers.filter_outliers(
        outliers.score_redemptions(
            fact(spark, *normal_rows, *outlier_rows), members_df, POLICY
        )
    )
    assert count_rows(outliers_df, "txn_id") == {
        row["txn_id"]: 1 for row in outlier_rows
    }


def test_outliers_are_scored_relative_to_partner_baseline(spark):
    rng = random.Random(2)
    baseline_miles = {"cafe": 300, "airline": 60_000}
    normal_rows = [
        report(
            f"{partner}{n}",
            str(n % 20),
            partner=partner,
            miles_redeemed=round(miles * rng.uniform(0.6, 1.6)),
        )
        for partner, miles in baseline_miles.items()
        for n in range(400)
    ]
    injected_rows = [
        report("huge", partner="cafe", miles_redeemed=60_000),
        report("tiny", partner="airline", miles_redeemed=300),
        report("broken", partner="cafe", miles_redeemed=9_000_000, status="REFUNDED"),
    ]
    members_df = member_dim(spark, *(member(str(n)) for n in range(20)))
    outliers_df = outliers.filter_outliers(
        outliers.score_redemptions(
            fact(spark, *normal_rows, *injected_rows), members_df, POLICY
        )
    )
    assert index_by_key(outliers_df, "txn_id", "finding") == {
        "huge": "too_many_miles",
        "tiny": "too_few_miles",
    }
