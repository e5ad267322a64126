"""Tests for column expressions against hand-computed values. All addresses are fictitious."""

from __future__ import annotations

import csv
import io
import re
from datetime import date, datetime
from itertools import product

import pytest

from tests.support import create_df
from wardhouse.functions import numeric, temporal, text


@pytest.fixture
def check(spark):
    """Return a helper asserting that each ``cases`` key (scalar or tuple) maps to its value."""

    def assert_cases(function, input_types: str, cases: dict) -> None:
        schema = ", ".join(
            f"c{i} {data_type}" for i, data_type in enumerate(input_types.split())
        )
        df = create_df(
            spark, schema, (key if isinstance(key, tuple) else (key,) for key in cases)
        )
        actual = [row[0] for row in df.select(function(*df.columns)).collect()]
        assert dict(zip(cases, actual, strict=True)) == cases

    return assert_cases


def test_invalid_emails_are_tagged_and_kept(check):
    valid = ["ann.lee@example.com", "A-b_1@x.example-y.de", "é@例.jp"]
    invalid = [
        "ann.example.com",
        "ann@example",
        "ann+x@example.com",
        "ann@example.info",
        "a..b@example.com",
        "ann@example.com ",
        "ann@example.com\n",
        "ann@example-de",
        "ann@.com",
        "",
    ]
    expected = {email: email for email in valid} | {
        email: f"{email} (error)" for email in invalid
    }
    check(text.tag_invalid_email, "string", expected | {None: None})


def test_email_validation_matches_reference_regex(check):
    pattern = re.compile(r"\w+([.-]\w+)*@\w+([.-]\w+)*\.\w{2,3}")
    tokens = ["a", "é1", "_", ".", "-", "@", ".de"]
    emails = [
        "".join(parts)
        for length in range(6)
        for parts in product(tokens, repeat=length)
    ]
    check(
        text.is_valid_email,
        "string",
        {email: bool(pattern.fullmatch(email)) for email in emails},
    )


def test_email_validation_handles_long_invalid_input(check):
    check(
        text.is_valid_email,
        "string",
        {"a" * 50_000 + "!": False, "a." * 25_000 + "@": False},
    )


def test_match_key_ignores_only_case_and_trailing_spaces(check):
    check(
        text.match_key,
        "string",
        {"OaK  ": "oak", " Oak": " oak", "Öak": "öak", "a\t": "a\t"},
    )


def test_overlong_state_codes_are_tagged(check):
    cases = {" WA ": "WA", "Wash ": "(ERROR) Wash", "": "", None: None}
    check(lambda state: text.tag_overlong(state, 2), "string", cases)


def test_mark_deleted_is_idempotent(check):
    check(
        text.mark_deleted,
        "string",
        {"A": "A (Deleted)", "A (DELETED) b": "A (DELETED) b"},
    )


def test_full_name_requires_first_and_last_name(check):
    check(
        text.full_name,
        "string string",
        {("Ann ", "Lee"): "Ann  Lee", ("Ann", None): None},
    )


def test_truncation_counts_characters(check):
    check(lambda value: text.truncate(value, 2), "string", {"𝒜𝒜𝒜": "𝒜𝒜", "a": "a"})


def test_parent_folder(check):
    check(
        text.parent_folder,
        "string",
        {"a/Elm+Ash 1/x.csv": "Elm+Ash 1", "x": None, "/x": None},
    )


def test_formats_thousands_separators(check):
    check(
        text.thousands, "bigint", {0: "0", 11_323: "11,323", 2**40: "1,099,511,627,776"}
    )


def test_integer_division_truncates_toward_zero(check):
    check(
        lambda site: numeric.int_div(site, 100),
        "bigint",
        {250: 2, 3: 0, -150: -1, None: None},
    )


def test_hours_worked_counts_hour_boundaries(check):
    cases = {
        ("09:00:00", "17:00:00"): 8,
        ("09:45:00", "17:15:00"): 8,
        ("21:00:00", "05:00:00"): 8,
        ("09:00:00", "09:30:00"): 24,
    }
    check(temporal.hours_worked, "string string", cases)


def test_time_of_day_pads_valid_times_and_returns_null_otherwise(check):
    cases = {
        "9:00": "09:00:00",
        "23:59:59": "23:59:59",
        "24:00": None,
        "9:5": None,
        "٩:00": None,
    }
    check(temporal.time_of_day, "string", cases)


def test_parse_day_returns_null_for_invalid_dates(check):
    cases = {
        "20240229": date(2024, 2, 29),
        "20230229": None,
        "2024-1-1": None,
        "00000101": None,
    }
    check(temporal.parse_day, "string", cases)


def test_packed_datetime_parses_integer_date_and_time(check):
    cases = {
        (20220314, 10000): datetime(2022, 3, 14, 1),
        (20240310, 23000): datetime(2024, 3, 10, 2, 30),
        (20220230, 0): None,
        (220314, 0): None,
        (20220314, 240000): None,
        (20220314, 60): None,
        (2_147_483_647, -1): None,
        (None, 0): None,
    }
    check(temporal.packed_datetime, "int int", cases)


def test_packed_seconds_accepts_any_number_of_hours(check):
    check(
        temporal.packed_seconds,
        "int",
        {130: 90, 1_000_000: 360_000, 160: None, -1: None},
    )


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (temporal.full_date_name, "Sunday, 03-10-2024"),
        (temporal.long_date, "Sunday, March 10, 2024"),
        (temporal.month_name, "March - 2024"),
        (temporal.iso_date_text, "2024-03-10"),
        (temporal.clock_minutes, "02:30"),
        (temporal.month_id, 202403),
        (temporal.day_id, 20240310),
        (temporal.minute_number, 28_500_630),
    ],
)
def test_timestamp_in_dst_gap_is_not_shifted(check, function, expected):
    check(
        function,
        "timestamp_ntz",
        {datetime(2024, 3, 10, 2, 30, 59): expected, None: None},
    )
