"""Test column expressions against the Python standard library. Inputs are synthetic and often deliberately malformed."""

import csv
import io
import json
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from tests.rows import frame
from wingledger.functions import csv_text, dates, json_text, text
from wingledger.schemas import STRING


def evaluate_expression(spark, expression, values, data_type="string") -> dict:
    df = frame(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", expression(F.col("value"))).collect())


@pytest.mark.parametrize(
    ("form", "readable", "unreadable"),
    [
        (
            dates.ISO,
            {"2020-02-29": date(2020, 2, 29)},
            ["2021-13-13", "2019-02-30", "2019-2-3", "2020-02-29 "],
        ),
        (
            dates.YEAR_FIRST,
            {"15821010": date(1582, 10, 10)},
            ["00000101", "2022011", "20220101\n", "٢٠٢٢٠١٠١"],
        ),
        (
            dates.DAY_FIRST,
            {"01121998": date(1998, 12, 1)},
            ["12131998", "1121998", "+1121998"],
        ),
        (
            dates.MONTH_FIRST,
            {"1112019": date(2019, 1, 11), "11012019": date(2019, 11, 1)},
            ["742019", "112520199"],
        ),
        (
            dates.MONTH_FIRST_SLASHED,
            {"11/2/1997": date(1997, 11, 2)},
            ["25/4/2019", "7/4/19", "2/29/2021"],
        ),
    ],
)
def test_date_parsing_requires_valid_date_and_exact_format(
    spark, form, readable, unreadable
):
    expected = {**readable, **dict.fromkeys([*unreadable, "", "NULL", None])}
    assert evaluate_expression(spark, form.read, expected) == expected


@pytest.mark.parametrize(
    "day", [date(2022, 8, 15), date(2023, 2, 28), date(2024, 2, 28), date(2024, 2, 29)]
)
def test_age_counts_completed_years(spark, day):
    def compute_age(dob: date) -> int:
        leap_day_in_common_year = (dob.month, dob.day) == (2, 29) and day.year % 4
        birthday = date(day.year, dob.month, 28 if leap_day_in_common_year else dob.day)
        return day.year - dob.year - (birthday > day)

    birth_dates = [date(2019, 12, 1) + timedelta(days) for days in range(1_900)]
    assert evaluate_expression(
        spark, lambda dob: dates.age_in_years(day, dob), birth_dates, "date"
    ) == {dob: compute_age(dob) for dob in birth_dates}


def test_timestamps_are_utc_regardless_of_session_time_zone(spark):
    timestamp = datetime(2022, 8, 16, 9, 30, tzinfo=timezone(timedelta(hours=10)))
    row = (
        spark.range(1)
        .select(dates.run_timestamp(timestamp), dates.to_utc_ntz(F.lit(timestamp)))
        .first()
    )
    assert list(row) == [datetime(2022, 8, 15, 23, 30)] * 2


@given(st.lists(st.decimals(-(10**20), 10**20, places=3), min_size=100, max_size=200))
def test_integer_parsing_rounds_half_up_and_returns_null_on_overflow(spark, numbers):
    def round_to_int64(number: Decimal) -> int | None:
        rounded = int(number.to_integral_value(ROUND_HALF_UP))
        return rounded if -(2**63) <= rounded < 2**63 else None

    expected = {str(number): round_to_int64(number) for number in numbers}
    assert evaluate_expression(spark, text.whole_number, expected) == expected


def test_integer_parsing_accepts_only_decimal_literals(spark):
    valid = {
        "0800": 800,
        " -12.5 ": -13,
        "+.5": 1,
        "7.": 7,
        "1e3": 1000,
        "1e-999999999": 0,
        "0e999": 0,
    }
    invalid = [
        "1,000",
        "12A",
        "\t5",
        "NaN",
        "1e999999999",
        "9223372036854775808",
        "١٢",
        ".",
        "",
        None,
    ]
    expected = {**valid, **dict.fromkeys(invalid)}
    assert evaluate_expression(spark, text.whole_number, expected) == expected


def test_trimming_removes_only_spaces(spark):
    expected = {
        " a b ": "a b",
        "\ta": "\ta",
        "\xa0": "\xa0",
        "  ": None,
        "": None,
        None: None,
    }
    assert evaluate_expression(spark, text.tidy, expected) == expected


@given(
    st.lists(
        st.lists(st.text('a é",\\', max_size=5), min_size=2, max_size=5),
        min_size=50,
        max_size=80,
    )
)
def test_csv_fields_round_trip(spark, records):
    def to_csv_line(record: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    expected = {to_csv_line(record): record for record in records}
    assert evaluate_expression(spark, csv_text.fields, expected) == expected


def test_csv_parsing_returns_null_for_malformed_quotes(spark):
    malformed_lines = ['1,"Ila', '1,"Ila"Voss', '1,Il"a']
    assert evaluate_expression(
        spark, csv_text.fields, malformed_lines
    ) == dict.fromkeys(malformed_lines)


def test_json_validation_matches_python_parser(spark):
    def is_valid_json(candidate: str) -> bool:
        try:
            json.loads(candidate, parse_constant=int)
        except ValueError:
            return False
        return True

    payload = '{"a": [1.50, {"b": null}, "c\\"}"], "d": true}'
    prefixes = [payload[:end] for end in range(len(payload) + 1)]
    deletions = [
        payload[:index] + payload[index + 1 :] for index in range(len(payload))
    ]
    edge_cases = [
        payload + suffix for suffix in (" ", "}", " x", payload, ',"e":1')
    ] + ["null", "7", "07", "NaN", "{'a':1}"]
    expected = {
        candidate: is_valid_json(candidate)
        for candidate in prefixes + deletions + edge_cases
    }
    assert evaluate_expression(spark, json_text.is_well_formed, expected) == expected


def test_json_rejection_returns_first_matching_reason(spark):
    expected = {
        None: "blank",
        " \t\r\n": "blank",
        "{": "malformed",
        "\xa0": "malformed",
        "null": "wrong_shape",
    }
    assert evaluate_expression(spark, json_text.refusal, expected) == expected


def test_json_numbers_in_string_fields_preserve_formatting(spark):
    def parse_field(payload):
        return json_text.parse_lossless(payload, MapType(STRING, STRING))["a"]

    expected = {
        f'{{"a": {number}}}': number
        for number in ("4075", "1.50", "1e3", "-0", "0.49999999999999999999")
    }
    assert evaluate_expression(spark, parse_field, expected) == expected


def test_field_types_distinguish_quoted_values_from_other_json_types(spark):
    payload = '{"a": "1", "b": 1, "c": "true", "d": true, "e": null, "f": [], "g": {"h": 1}, "": "{"}'
    expected_types = dict(
        a="string", b="number", c="string", d="boolean", e="null", f="array", g="object"
    )
    assert dict(
        evaluate_expression(spark, json_text.field_types, [payload])[payload]
    ) == {**expected_types, "": "string"}
