"""Tests for casting and validating member records. All data is synthetic."""

import json
from dataclasses import replace
from datetime import date

import pytest

from tests.rows import POLICY, count_rows, index_by_key, formal, member_feed
from wingledger.functions.dates import DateFormat
from wingledger.operators import staging
from wingledger.sources.layouts import AUS, FORMAL, IND, USA, Layout


def stage(spark, *rows, layout=FORMAL, policy=POLICY):
    return staging.stage(member_feed(spark, *rows, layout=layout), layout, policy)


def test_regional_layouts_normalize_to_same_member_record(spark):
    raw_values_by_layout = {
        USA: [" 7 ", " Ila Voss", "gld ", "null", "2021-03-04", "2022-07-01"],
        AUS: ["7", "Ila Voss", "Gld", "3042021", "07012022"],
        IND: ["7", "Ila Voss ", "", "GLD", "3/4/2021", "I", "07/1/2022"],
    }
    feeds = {
        layout: member_feed(
            spark, dict(zip(layout.columns, values, strict=True)), layout=layout
        )
        for layout, values in raw_values_by_layout.items()
    }
    fields = (
        "member_id",
        "member_name",
        "tier_code",
        "dob",
        "enrollment_date",
        "flight_date",
        "dq_unreadable_date",
    )
    expected = ("7", "Ila Voss", "GLD", None, date(2021, 3, 4), date(2022, 7, 1), False)
    assert index_by_key(staging.stage_feeds(feeds, POLICY), "country", *fields) == dict(
        USA=expected, AUS=expected, IND=expected
    )


def test_new_source_requires_only_a_layout(spark):
    columns = {
        "nr": "member_id",
        "who": "member_name",
        "level": "tier_code",
        "since": "enrollment_date",
    }
    deu_layout = Layout(
        "DEU",
        columns,
        DateFormat("dd.MM.yyyy", r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}"),
        country="DEU",
    )
    staged_df = stage(
        spark,
        dict(nr="7", who="Ila Voss", level="slv", since="04.03.2021"),
        layout=deu_layout,
    )
    assert index_by_key(
        staged_df, "country", "enrollment_date", "rejection_reason"
    ) == {"DEU": (date(2021, 3, 4), None)}


def test_member_is_stale_after_more_than_ninety_days(spark):
    flight_dates = dict(
        ninety="20220517", ninety_one="20220516", ahead="20220901", never=None
    )
    staged_df = stage(
        spark,
        *(
            formal(member_id, flight_date_raw=value)
            for member_id, value in flight_dates.items()
        )
    )
    assert index_by_key(staged_df, "member_id", "stale_member") == dict(
        ninety=False, ninety_one=True, ahead=False, never=None
    )


def test_validation_rules_reject_invalid_rows_and_accept_boundary_values(spark):
    cases = [
        (formal(flight_date_raw="20200110", dob_raw="15082022"), None),
        (formal("  "), "member_id_missing"),
        (formal(enrollment_date_raw="20211313"), "enrollment_missing"),
        (formal(tier_code=None), "invalid_tier"),
        (formal(flight_date_raw="20200109"), "flight_before_enrollment"),
        (formal(dob_raw="16082022"), "future_dob"),
        (formal(member_name="", tier_code="BRZ"), "name_missing,invalid_tier"),
    ]
    rows, expected_reasons = zip(*cases, strict=True)
    staged_df = stage(spark, *rows)
    assert index_by_key(staged_df, "record_id", "rejection_reason") == dict(
        enumerate(expected_reasons, 1)
    )
    assert count_rows(staging.valid_members(staged_df, POLICY), "record_id") == {1: 1}


def test_warnings_reject_rows_only_when_enforced_by_policy(spark):
    rows = (
        formal("1", country="NZL"),
        formal("2", dob_raw="1990"),
        formal("3", dob_raw=" "),
    )
    flags = index_by_key(
        stage(spark, *rows),
        "member_id",
        "dq_invalid_country",
        "dq_unreadable_date",
        "rejection_reason",
    )
    assert flags == {
        "1": (True, False, None),
        "2": (False, True, None),
        "3": (False, False, None),
    }

    strict_policy = replace(
        POLICY, enforced_warnings=["invalid_country", "unreadable_date"]
    )
    reasons = index_by_key(
        stage(spark, *rows, policy=strict_policy), "member_id", "rejection_reason"
    )
    assert reasons == {"1": "invalid_country", "2": "unreadable_date", "3": None}


def test_policy_raises_on_unknown_warning():
    with pytest.raises(ValueError, match="cannot enforce"):
        replace(POLICY, enforced_warnings=["invalid_planet"])


def test_rejected_row_preserves_raw_payload(spark):
    invalid_row = formal(" 2 ", tier_code=None)
    payloads = index_by_key(
        stage(spark, formal("1"), invalid_row), "member_id", "raw_payload"
    )
    assert payloads["1"] is None
    assert json.loads(payloads["2"]) == {
        column: invalid_row.get(column) for column in FORMAL.columns
    }


def test_future_dob_becomes_valid_with_later_as_of_date(spark):
    staged_df = stage(spark, formal(dob_raw="16082022"))
    later_policy = replace(POLICY, as_of=date(2023, 8, 16))
    assert index_by_key(
        staging.valid_members(staged_df, later_policy),
        "member_id",
        "age",
        "stale_member",
    ) == {"1": (1, True)}
