"""Tests for member dimension deduplication, merges and SCD Type 2 history. All data is synthetic."""

from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.rows import (
    POLICY,
    RUN_TS,
    count_rows,
    index_by_key,
    formal,
    frame,
    member,
    member_dim,
    member_feed,
)
from wingledger.functions.dates import run_timestamp
from wingledger.operators import dimension, history, staging
from wingledger.sources.layouts import FORMAL


def valid(spark, *rows):
    return staging.valid_members(
        staging.stage(member_feed(spark, *rows), FORMAL, POLICY), POLICY
    )


def opening(spark, *rows):
    return dimension.adopt(member_dim(spark, *rows))


def merge(stored, incoming_df, **options):
    return dimension.merge(stored, incoming_df, run_timestamp(RUN_TS), **options)


def test_merge_keeps_latest_valid_record(spark):
    rows = [
        formal("moved", country="IND", enrollment_date_raw="20220601"),
        formal("moved", day=9),
        formal("spoilt", country="IND"),
        formal("spoilt", enrollment_date_raw="20220601", tier_code="BRZ"),
        formal("flew", country="IND"),
        formal("flew", day=9, flight_date_raw=None),
        formal("resent", day=9, country="IND"),
        formal("resent"),
        formal("repeated"),
        formal("repeated", country="IND"),
        formal("tied", record_id=0),
        formal("tied", record_id=0, country="IND"),
    ]
    target_by_member = index_by_key(
        merge(None, valid(spark, *rows)), "member_id", "target_code"
    )
    assert target_by_member == {row["member_id"]: "IND" for row in rows}


_RECORDS = st.builds(
    formal,
    st.sampled_from("1234"),
    st.integers(2, 4),
    enrollment_date_raw=st.sampled_from(["20190110", "20200110", "bad"]),
    flight_date_raw=st.sampled_from(["20220601", "20220701", None]),
    country=st.sampled_from(["USA", "IND", None]),
)


@settings(max_examples=3)
@given(
    st.lists(_RECORDS, min_size=20, max_size=30),
    st.permutations(["20220802", "20220803", "20220804"]),
)
def test_merge_is_order_independent_and_idempotent(spark, records, batch_ids):
    stored_df = opening(spark, member("1"), member("9"))
    incoming_df = valid(spark, *records)
    incremental_df = stored_df
    for batch_id in [*batch_ids, batch_ids[0]]:
        incremental_df = merge(
            incremental_df, incoming_df.filter(incoming_df.batch_id == batch_id)
        )
    assert count_rows(incremental_df) == count_rows(merge(stored_df, incoming_df))


def test_outdated_record_replaces_stored_record_only_with_overwrite(spark):
    stored_df = opening(
        spark, member("old", enrollment_date=date(2022, 1, 1)), member("idle")
    )
    incoming_df = valid(spark, formal("old", dob_raw=None), formal("new"))

    def get_merge_results(**options):
        merged_df = merge(stored_df, incoming_df, **options).withColumn(
            "action", dimension.merge_action()
        )
        return index_by_key(merged_df, "member_id", "action", "age")

    assert get_merge_results() == {
        "old": ("kept", 32),
        "idle": ("kept", 32),
        "new": ("inserted", 32),
    }
    assert get_merge_results(overwrite=True) == {
        "old": ("updated", None),
        "idle": ("kept", 32),
        "new": ("inserted", 32),
    }


def test_merge_result_is_unchanged_with_auto_broadcast_disabled(spark, setting):
    stored_df = opening(spark, *map(member, "123"))
    incoming_df = valid(spark, formal("3"), formal("4"))
    expected = count_rows(merge(stored_df, incoming_df))
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert count_rows(merge(stored_df, incoming_df)) == expected


def test_history_has_one_version_per_change_and_supports_point_in_time_join(spark):
    incoming_df = valid(
        spark,
        formal("1", day=3, tier_code="SLV"),
        formal("1", day=4, country="IND", enrollment_date_raw="20220601"),
        formal("1", day=5, country="AUS"),
        formal("2", day=4),
    )
    versions_df = history.build_member_versions(
        opening(spark, member("1")), incoming_df
    )
    assert set(count_rows(versions_df)) == {
        ("1", 1, "USA", "SLV", None, "20220804"),
        ("1", 2, "IND", "GLD", "20220804", None),
        ("2", 1, "USA", "GLD", "20220804", None),
    }
    assert count_rows(history.country_moves(versions_df)) == {("USA", "IND", 1, 1): 1}
    assert count_rows(history.tier_changes(versions_df, POLICY)) == {
        ("SLV", "GLD", 1, 1, "upgrade"): 1
    }

    rows = [
        ("a", "1", "20220803"),
        ("b", "1", "20220804"),
        ("c", "2", "20220803"),
        ("d", "3", "20220809"),
    ]
    enriched_df = history.with_member_version(
        frame(spark, "txn string, member_id string, batch_id string", rows), versions_df
    )
    assert index_by_key(
        enriched_df, "txn", "member_known", "country_then", "country_now"
    ) == {
        "a": (True, "USA", "IND"),
        "b": (True, "IND", "IND"),
        "c": (False, None, "USA"),
        "d": (False, None, None),
    }
