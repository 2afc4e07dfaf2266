"""Tests for audits, metrics and reports on inputs small enough to verify by hand. All data is synthetic."""

from datetime import date, datetime

import pytest

from tests.rows import (
    POLICY,
    RUN_TS,
    count_rows,
    index_by_key,
    envelope,
    fact,
    formal,
    make_json_lines_df,
    member,
    member_dim,
    member_feed,
    report,
    txn,
)
from wingledger.functions.dates import run_timestamp
from wingledger.operators import (
    audits,
    dimension,
    envelopes,
    identity,
    metrics,
    reports,
    staging,
)
from wingledger.operators.landing import readable_rows
from wingledger.sources.layouts import FORMAL


def stage_rows(spark, *rows):
    return staging.stage(member_feed(spark, *rows), FORMAL, POLICY)


def test_txn_id_is_flagged_as_reused_only_across_members(spark):
    fact_df = fact(
        spark,
        report("T1", "1"),
        report("T1", "1"),
        report("T1", "2"),
        report("T2", "1"),
        report("T2", "1"),
    )
    assert count_rows(audits.reused_txn_ids(fact_df)) == {("T1", 2, 3): 1}


def test_partner_names_map_to_most_frequent_spelling(spark):
    names = [
        "Kestrel Inns",
        "Kestrel Inns",
        "KESTREL-INNS",
        "b cars",
        "B Cars",
        "--",
        None,
    ]
    spellings_df = identity.partner_spellings(
        fact(spark, *(report(partner=name) for name in names))
    )
    assert index_by_key(spellings_df, "partner", "usual_spelling", "row_count") == {
        "Kestrel Inns": ("Kestrel Inns", 2),
        "KESTREL-INNS": ("Kestrel Inns", 1),
        "b cars": ("B Cars", 1),
        "B Cars": ("B Cars", 1),
    }


def test_delivery_timeliness_uses_last_correction_as_batch_completion(spark):
    resent = formal(ingestion_ts=datetime(2022, 8, 5))
    late = formal(source_file="b", ingestion_ts=datetime(2022, 8, 3))
    feed_df = member_feed(spark, formal(), formal(), resent, late)
    assert count_rows(metrics.delivery_timeliness({"feed": feed_df})) == {
        ("feed", "20220802", 4, 2, 1, 1, 3): 1
    }


def test_feed_lateness_excludes_early_and_undated_reports(spark):
    excluded_rows = report(txn_date=None), report(txn_date=date(2022, 7, 9))
    fact_df = fact(
        spark, *(report(day=1 + lag) for lag in (0, 1, 2, 20)), *excluded_rows
    )
    assert count_rows(metrics.feed_lateness(fact_df)) == {
        ("Kestrel Inns", 6, 1, 1, 1, 20, 20): 1
    }


def test_status_transitions_use_consecutive_reports_per_transaction(spark):
    pending_rows = (
        report(txn_id, status="PENDING") for txn_id in ("T1", "T2", "alone")
    )
    fact_df = fact(
        spark,
        *pending_rows,
        report("T1", day=3),
        report("T2", day=5, miles_redeemed=9),
        report("T1", day=4)
    )
    assert set(count_rows(reports.status_transitions(fact_df))) == {
        ("PENDING", "COMPLETED", 2, 1, 3.0, 4),
        ("COMPLETED", "COMPLETED", 1, 0, 1.0, 1),
    }


def test_rollup_sums_completed_miles_and_distinguishes_null_tier_from_subtotal(spark):
    members_df = member_dim(spark, member("1"), member("2", tier_code=None))
    excluded_rows = (
        report(status="PENDING"),
        report(miles_redeemed=-5),
        report(member_id="stranger"),
    )
    fact_df = fact(
        spark,
        report(),
        report(),
        report(member_id="2", miles_redeemed=70),
        *excluded_rows
    )
    columns = ("grain", "country", "tier_code", "txns", "members", "total_miles")
    assert set(
        count_rows(reports.completed_miles_rollup(fact_df, members_df), *columns)
    ) == {
        ("tier", "USA", "SLV", 2, 1, 1000),
        ("tier", "USA", None, 1, 1, 70),
        ("country", "USA", None, 3, 2, 1070),
        ("total", None, None, 3, 2, 1070),
    }


def test_file_reconciliation_counts_each_row_as_rejected_superseded_or_current(spark):
    staged_df = stage_rows(
        spark,
        formal("1"),
        formal("2"),
        formal("3", tier_code="BRZ"),
        formal("1", source_file="b.csv"),
    )
    count_columns = ("input_rows", "rejected_rows", "superseded_rows", "current_rows")
    counts_by_file = index_by_key(
        metrics.reconcile_files(staged_df, POLICY), "source_file", *count_columns
    )
    assert counts_by_file == {"a.csv": (3, 1, 1, 1), "b.csv": (1, 0, 0, 1)}


def test_id_collision_requires_different_name_and_country(spark):
    relocated_rows = formal("mover"), formal(
        "mover", country="IND", member_name="ILA VOSS"
    )
    renamed_rows = formal("renamed"), formal("renamed", member_name="Ila Pike")
    colliding_rows = formal("shared"), formal(
        "shared", country="AUS", member_name="Oren Pike", dob_raw="01011980"
    )
    collisions_df = audits.id_collisions(
        stage_rows(spark, *relocated_rows, *renamed_rows, *colliding_rows)
    )
    assert count_rows(collisions_df) == {("shared", 2, 2, 2, "AUS,USA", "AUS"): 1}


def test_uncastable_values_lists_only_non_blank_values_that_fail_to_cast(spark):
    valid_elements = (
        txn(miles_redeemed="-2.5", txn_date=" "),
        None,
        txn(miles_redeemed=None, txn_date=None),
    )
    lines_df = make_json_lines_df(
        spark,
        envelope(
            "1",
            *valid_elements,
            txn(miles_redeemed="1,000", txn_date="20220230"),
            feed_date=" 20220802"
        ),
        envelope(None, feed_date=True),
    )
    uncastable_df = audits.uncastable_values(
        readable_rows(envelopes.parse_lines(lines_df))
    )
    assert count_rows(
        uncastable_df, "record_id", "element_no", "field_name", "raw_value"
    ) == {
        (1, None, "feed_date", " 20220802"): 1,
        (1, 4, "txn_date", "20220230"): 1,
        (1, 4, "miles_redeemed", "1,000"): 1,
        (2, None, "feed_date", "true"): 1,
    }


def test_source_differences_compares_only_fields_in_regional_layout(spark):
    regional = (
        member("same", country="AUS", dob=None),
        member("stale", tier_code="GLD", flight_date=None),
        member("new"),
    )
    central = (
        member("same", country="AUS"),
        member("stale"),
        member("missed"),
        member("abroad", country="NZL"),
    )
    assert set(
        count_rows(
            audits.source_differences(
                member_dim(spark, *regional), member_dim(spark, *central)
            )
        )
    ) == {
        ("stale", "differs", "tier_code,flight_date", "central", "USA", "USA"),
        ("new", "regional_only", None, None, "USA", None),
        ("missed", "central_only", None, None, None, "USA"),
    }


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_merge_preserves_unmatched_duplicate_ids_with_or_without_broadcast(
    spark, setting, threshold
):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    duplicates = (
        member(member_id, country=country)
        for member_id in ("idle", "named")
        for country in ("USA", "AUS")
    )
    existing_df = dimension.adopt(member_dim(spark, *duplicates))
    updates_df = stage_rows(spark, formal("named", country="IND"))
    merged_counts = count_rows(
        dimension.merge(existing_df, updates_df, run_timestamp(RUN_TS)),
        "member_id",
        "country",
    )
    assert merged_counts == {
        ("idle", "USA"): 1,
        ("idle", "AUS"): 1,
        ("named", "IND"): 1,
    }
