"""Tests for the warehouse batch and daily load, including reruns and failure recovery. All data is synthetic."""

from datetime import date

from tests.rows import (
    POLICY,
    RUN_TS,
    count_rows,
    index_by_key,
    envelope,
    formal,
    make_json_lines_df,
    make_landing_df,
    member,
    member_dim,
    member_feed,
    redemption_feed,
    txn,
)
from wingledger.plans import member_load
from wingledger.plans.daily_load import run_daily_load
from wingledger.plans.member_job import run_member_job
from wingledger.plans.warehouse_batch import run_warehouse_batch
from wingledger.sources.layouts import FORMAL


def test_warehouse_batch_loads_despite_audit_findings_and_reruns_without_duplicates(
    spark, warehouse
):
    members_df = member_feed(
        spark,
        formal("1"),
        formal("2", country=None),
        formal("3", tier_code="BRZ"),
        formal("1", day=3, country="ind", enrollment_date_raw="20220601"),
    )
    redemptions_df = redemption_feed(
        spark,
        envelope("1", txn("T1"), txn("T2", miles_redeemed=-100)),
        envelope("2", txn("T3", miles_redeemed=None), day=3),
        envelope("3", txn("T1", status="REFUNDED"), day=3),
    )
    first_result = run_warehouse_batch(
        warehouse, members_df, redemptions_df, POLICY, ["20220802"], RUN_TS
    )
    assert first_result.miles_by_country_tier.collect() == [("USA", "GLD", 1, 400)]

    result = run_warehouse_batch(
        warehouse, members_df, redemptions_df, POLICY, run_ts=RUN_TS
    )
    assert result.miles_by_country_tier.collect() == [
        ("IND", "GLD", 1, 400),
        (None, "GLD", 1, None),
    ]
    assert result.members_by_country.collect() == [("IND", 1), (None, 1)]
    tables = (
        warehouse.raw_members,
        warehouse.staged_members,
        warehouse.redemptions,
        warehouse.member_rejects,
    )
    assert [table.read().count() for table in tables] == [4, 4, 4, 1]
    assert count_rows(spark.table("table_india"), "member_id") == {"1": 1}
    assert spark.table("table_usa").isEmpty()

    failed_checks = [
        "duplicate_members",
        "invalid_tier",
        "duplicate_txns",
        "negative_miles",
        "orphan_redemptions",
    ]
    passed_checks = ["missing_mandatory", "flight_before_enrollment", "future_dob"]
    expected = {
        **dict.fromkeys([*failed_checks, "unknown_statuses"], 1),
        **dict.fromkeys(passed_checks, 0),
    }
    assert index_by_key(result.findings, "check_name", "findings") == expected
    assert count_rows(warehouse.open("audits/unknown_statuses").read(), "status") == {
        "REFUNDED": 1
    }

    metrics_df = warehouse.open("metrics/members").read()
    assert index_by_key(metrics_df, "batch_id", "input_rows", "rejected_rows") == {
        "20220802": (3, 1),
        "20220803": (1, 0),
    }
    assert all(
        row.duration_seconds > 0 and row.records_per_second > 0
        for row in metrics_df.collect()
    )


def test_dimension_and_audits_exclude_regional_rows_and_empty_rerun_clears_batch(
    spark, tmp_path, warehouse
):
    regional_file = tmp_path / "aus.csv"
    regional_file.write_text(
        "id,name,tier_code,enrollment_date,flight_date\n1,Oren Pike,GLD,1052022,\n1,Oren Pike,BRZ,,"
    )
    warehouse.adopt_members(member_dim(spark, member("1")))
    run_member_job(spark, str(regional_file), "AUS", POLICY, warehouse.root)
    members_df = member_feed(
        spark, formal("2", day=15), formal("3", day=15, dob_raw="01012050")
    )
    redemptions_df = redemption_feed(spark, envelope("1", txn(), day=15))
    result = run_warehouse_batch(
        warehouse, members_df, redemptions_df, POLICY, run_ts=RUN_TS
    )
    assert index_by_key(warehouse.members.read(), "member_id", "country") == {
        "1": "USA",
        "2": "USA",
    }
    assert count_rows(result.findings.filter("findings > 0")) == {("future_dob", 1): 1}

    run_warehouse_batch(
        warehouse,
        member_feed(spark),
        redemption_feed(spark),
        POLICY,
        ["20220815"],
        RUN_TS,
    )
    assert count_rows(warehouse.staged_members.read(), "layout") == {"AUS": 2}
    assert count_rows(warehouse.member_rejects.read(), "layout") == {"AUS": 1}
    assert warehouse.redemptions.read().isEmpty()


def test_incremental_merge_matches_full_history_merge_after_correction(
    spark, warehouse
):
    existing_df = member_dim(
        spark, member("adopted", enrollment_date=date(2022, 1, 1)), member("idle")
    )
    newer_fields = dict(enrollment_date_raw="20210101", country="IND")
    batches = [
        [formal("adopted"), formal("corrected"), formal("late", **newer_fields)],
        [
            formal("corrected", day=3, **newer_fields),
            formal("late", day=3),
            formal("new", day=3),
        ],
        [formal("new", day=3, tier_code="PLT")],
    ]
    warehouse.adopt_members(existing_df)
    for rows in batches:
        staged_df = member_load.stage_members(
            warehouse, {FORMAL: member_feed(spark, *rows)}, POLICY, RUN_TS
        )
        member_load.merge_run(
            warehouse, staged_df, [rows[0]["batch_id"]], POLICY, RUN_TS
        )
    incremental_result = count_rows(warehouse.members.read())
    warehouse.adopt_members(existing_df)
    member_load.merge_history(warehouse, POLICY, RUN_TS)
    assert incremental_result == count_rows(warehouse.members.read())


def test_daily_load_resumes_after_partially_written_batch(spark, warehouse, failing):
    warehouse.adopt_members(member_dim(spark, member("1")))
    landing_df = make_landing_df(
        spark, formal("2"), formal("x", tier_code=""), formal("3", day=4)
    )
    lines_df = make_json_lines_df(
        spark,
        envelope("2", txn("T1")),
        envelope("3", txn("T2"), day=3),
        envelope("3", txn("T3"), day=4),
    )

    def run_load(**options) -> list[str]:
        return run_daily_load(
            warehouse, landing_df, lines_df, POLICY, run_ts=RUN_TS, **options
        )

    with failing(warehouse.ledger):
        run_load()
    assert (
        warehouse.ledger.read().isEmpty() and warehouse.redemptions.read().count() == 3
    )
    assert run_load(max_batches=2) == ["20220802", "20220803"]
    assert run_load() == ["20220804"]
    assert run_load() == []

    assert sorted(count_rows(warehouse.ledger.read()).elements()) == [
        ("20220802", 2, 1, 1, 2, 1, 0),
        ("20220803", 0, 0, 0, 2, 1, 1),
        ("20220804", 1, 1, 0, 3, 1, 0),
    ]
    assert count_rows(warehouse.redemptions.read(), "txn_id") == {
        "T1": 1,
        "T2": 1,
        "T3": 1,
    }
    assert count_rows(warehouse.staged_members.read(), "member_id") == {
        "2": 1,
        "x": 1,
        "3": 1,
    }
    assert count_rows(warehouse.member_rejects.read(), "member_id") == {"x": 1}
