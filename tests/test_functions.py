"""Tests for column expressions, using hand-picked edge cases and Python reference calculations."""

from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgelake.functions import casts, numbers, text, times
from forgelake.operators.rows import constant_rows
from tests.support import collect_rows, utc, evaluate_expression


def assert_expression_results(
    spark, expression, cases: dict, data_type: str = "string"
) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, data_type)))
        == cases
    )


def test_safe_int_accepts_only_signed_64_bit_integer_strings(spark):
    valid_cases = {
        "0": 0,
        "+7": 7,
        "-07": -7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid_inputs = (
        None,
        "",
        "+",
        " 7",
        "7 ",
        "7\n",
        "1.0",
        "1e3",
        "0x1F",
        "1_000",
        "７",
        str(2**63),
    )
    assert_expression_results(
        spark, casts.safe_int, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_safe_date_requires_complete_valid_date(spark):
    invalid_inputs = (
        None,
        "2023-02-29",
        "2024-1-1",
        "2024-01",
        "0000-01-01",
        "2024-01-01T00:00",
        "2024-01-01\n",
    )
    assert_expression_results(
        spark,
        casts.safe_date,
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_inputs),
    )


def test_safe_timestamp_fills_missing_time_fields_and_normalizes_to_utc(spark):
    cases = {
        "2024-03-10T02:30:00Z": "2024-03-10T02:30:00",
        "2024-03-10": "2024-03-10T00:00:00",
        "2024-03-10 02:30": "2024-03-10T02:30:00",
        "2024-03-10T02:30Z": "2024-03-10T02:30:00",
        "2024-03-10T02:30:15": "2024-03-10T02:30:15",
        "2024-03-10T02:30:15.25 UTC": "2024-03-10T02:30:15.250",
        "2024-03-10T02:30:15.123456789Z": "2024-03-10T02:30:15.123456",
        "2024-03-10T02:30:00+05:30": "2024-03-09T21:00:00",
        "2024-03-10T02:30-0800": "2024-03-10T10:30:00",
        "2024-03-10T02:30:00+01": "2024-03-10T01:30:00",
        "1969-12-31T23:59:59Z": "1969-12-31T23:59:59",
    }
    assert_expression_results(
        spark,
        casts.safe_timestamp,
        {raw: utc(expected) for raw, expected in cases.items()},
    )


def test_safe_timestamp_returns_null_for_malformed_or_ambiguous_input(spark):
    invalid_inputs = (
        *(
            None,
            "",
            "soon",
            "now",
            "2024",
            "12:30:00",
            "1700000000",
            "10/03/2024 02:30",
            "2024-3-10",
        ),
        *("2024-02-30T00:00:00Z", "2024-03-10T25:00:00Z", "2024-03-10T02:30:00+25:00"),
        *(
            "2024-03-10T",
            "2024-03-10Z",
            " 2024-03-10",
            "2024-03-10T02:30:00Z\n",
            "2024-03-10T02:30:00 tomorrow",
        ),
    )
    assert_expression_results(
        spark, casts.safe_timestamp, dict.fromkeys(invalid_inputs)
    )


TIMESTAMPS = st.datetimes(
    datetime(1950, 1, 1), datetime(2100, 1, 1), timezones=st.just(timezone.utc)
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(TIMESTAMPS, TIMESTAMPS), min_size=30, max_size=30))
def test_date_parts_and_hours_between_match_python(spark, intervals):
    extractors = (
        times.date_of,
        times.week_of,
        times.month_of,
        times.hour_of,
        times.day_of_week,
        times.is_weekend,
    )
    df = constant_rows(spark, intervals, "start timestamp, end timestamp")
    actual = collect_rows(
        df.select(
            *(extract("start") for extract in extractors),
            times.hours_between("start", "end")
        )
    )
    assert actual == [
        (
            start.date(),
            start.date() - timedelta(start.weekday()),
            start.date().replace(day=1),
            start.hour,
            start.isoweekday() % 7 + 1,
            start.weekday() >= 5,
            int((end - start) / times.HOUR),
        )
        for start, end in intervals
    ]


@pytest.mark.parametrize(
    ("minutes", "hours"), [(59, 0), (60, 1), (240, 4), (-59, 0), (-90, -1)]
)
def test_hours_between_truncates_elapsed_time_toward_zero(spark, minutes, hours):
    # The session time zone has a DST transition 30 minutes after this timestamp.
    start = utc("2024-03-10T05:00:00")
    df = constant_rows(
        spark,
        [(start, start + timedelta(minutes=minutes))],
        "start timestamp, end timestamp",
    )
    assert collect_rows(df.select(times.hours_between("start", "end"))) == [(hours,)]


def test_rounded_ratio_rounds_exact_ties_away_from_zero(spark):
    df = constant_rows(
        spark,
        [(201, 200), (-201, 200), (7, 3), (None, 0), (1, 0)],
        "part long, whole long",
    )
    rounded_df = df.select(numbers.rounded_ratio(df["part"], df["whole"], 2))
    assert collect_rows(rounded_df) == [(1.01,), (-1.01,), (2.33,), (None,), (None,)]


@pytest.mark.parametrize(
    ("values", "total"),
    [([], 0), ([None], 0), ([1, None, 2], 3), ([2**63 - 1, 1], None)],
)
def test_total_is_zero_for_empty_input_and_null_on_overflow(spark, values, total):
    df = constant_rows(spark, [(value,) for value in values], "value long")
    assert collect_rows(df.agg(numbers.total("value"))) == [(total,)]


def test_lengths_and_previews_count_code_points(spark):
    assert_expression_results(
        spark, text.text_length, {None: None, "": 0, " é\U0001f680\n": 4}
    )
    cases = {None: None, "ab": "ab", "\U0001f680" * 3: "\U0001f680" * 2 + "..."}
    assert_expression_results(
        spark, lambda value: text.text_preview(value, 2, "..."), cases
    )


def test_coalesce_with_default_preserves_empty_strings(spark):
    assert_expression_results(
        spark,
        lambda value: text.coalesce_with_default(value, default="none"),
        {None: "none", "": "", "a": "a"},
    )


def test_plain_lower_strips_composed_and_decomposed_accents(spark):
    assert_expression_results(
        spark,
        text.plain_lower,
        {"Zo\u00eb": "zoe", "Zoe\u0308": "zoe", "ØŁ": "ol", "李": "李"},
    )
