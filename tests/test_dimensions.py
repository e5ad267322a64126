"""Tests for SCD Type 1 and Type 2 merge and replay against hand-computed results."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import create_df, collect_sorted_rows
from wardhouse.operators.constraints import first_violation, required, flag_rejects
from wardhouse.operators.dimensions import ScdType1, ScdType2
from wardhouse.operators.snapshots import build_change_feed, split_extracts_by_date
from wardhouse.session import cut_lineage

DAYS = D1, D2, D3, D4 = [date(2024, month, 1) for month in (1, 2, 3, 4)]
MEMBERS_SCHEMA = "key bigint, id bigint, name string, city string"
VERSIONS_SCHEMA = f"{MEMBERS_SCHEMA}, start_date date, end_date date, is_current int"

A = ("Ann", "Oak")
B = ("Ann", "Elm")
RENAMED = ("Eve", "Elm")
SHOUTED = ("ANN", "OAK ")
ABSENT, REJECTED = None, ("Eve", None)


def extracts(spark, histories):
    """Build extracts with one member per history (ids from 1) and a final, always-present one."""
    rows = [
        (member_id, day, *values)
        for member_id, history in enumerate([*histories, [A] * 4], 1)
        for day, values in zip(DAYS, history, strict=True)
        if values is not ABSENT
    ]
    source_df = create_df(
        spark, "id bigint, extract_date date, name string, city string", rows
    )
    return flag_rejects(source_df, first_violation(required("city")))


@pytest.fixture(params=["merged", "replayed"])
def load(request, spark):
    """Return a function that loads histories with an SCD policy and returns their members' rows."""

    def load_dimension(policy, schema, *histories):
        extracts_df = extracts(spark, histories)
        if request.param == "replayed":
            dimension_df = policy.with_keys(policy.replay(extracts_df))
        else:
            dimension_df = create_df(spark, schema, [])
            for day, extract_df in split_extracts_by_date(extracts_df):
                dimension_df = cut_lineage(policy.merge(dimension_df, extract_df, day))
        return dimension_df.filter(f"id <= {len(histories)}")

    return load_dimension


def test_scd1_overwrites_tracked_columns(load):
    members_df = load(
        ScdType1("key", "id", tracked=("name", "city"), marked="name"),
        MEMBERS_SCHEMA,
        [ABSENT, REJECTED, A, RENAMED],
        [A, SHOUTED, SHOUTED, REJECTED],
        [A, ABSENT, ABSENT, REJECTED],
        [A, ABSENT, ABSENT, SHOUTED],
        [REJECTED, ABSENT, REJECTED, ABSENT],
    )
    assert collect_sorted_rows(members_df) == [
        (1, 2, "Ann", "Oak"),
        (2, 3, "Ann (Deleted)", "Oak"),
        (3, 4, "ANN", "OAK "),
        (5, 1, "Eve", "Elm"),
    ]


def test_scd1_frozen_column_ignores_updates_and_keeps_soft_delete_marker(load):
    policy = ScdType1("key", "id", tracked=("city",), frozen=("name",), marked="name")
    members_df = load(
        policy, MEMBERS_SCHEMA, [A, ABSENT, ABSENT, RENAMED], [A, A, A, RENAMED]
    )
    assert collect_sorted_rows(members_df) == [
        (1, 1, "Ann (Deleted)", "Elm"),
        (2, 2, "Ann", "Elm"),
    ]


def test_scd1_without_marked_column_keeps_missing_members_unchanged(load):
    members_df = load(
        ScdType1("key", "id", ("name", "city")), MEMBERS_SCHEMA, [A, B, ABSENT, ABSENT]
    )
    assert collect_sorted_rows(members_df) == [(1, 1, *B)]


def test_scd2_tracks_version_history(load):
    versions_df = load(
        ScdType2("key", "id", tracked=("name", "city")),
        VERSIONS_SCHEMA,
        [A, B, A, SHOUTED],
        [A, ABSENT, REJECTED, A],
        [A, REJECTED, ABSENT, ABSENT],
    )
    assert collect_sorted_rows(versions_df) == [
        (1, 1, *A, D1, D2, 0),
        (2, 2, *A, D1, D2, 0),
        (3, 3, *A, D1, D3, 0),
        (5, 1, *B, D2, D3, 0),
        (6, 1, *A, D3, None, 1),
        (7, 2, *A, D4, None, 1),
    ]


def test_scd2_match_closed_shifts_end_dates_and_can_leave_no_current_version(load):
    policy = ScdType2("key", "id", tracked=("name", "city"), match_closed=True)
    versions_df = load(
        policy, VERSIONS_SCHEMA, [A, B, B, REJECTED], [A, B, A, REJECTED]
    )
    assert collect_sorted_rows(
        versions_df, "id", "start_date", "city", "end_date", "is_current"
    ) == [
        (1, D1, "Oak", D3, 0),
        (1, D2, "Elm", None, 1),
        (2, D1, "Oak", D2, 0),
        (2, D2, "Elm", D3, 0),
    ]


def test_change_feed_flags_changes_that_only_involve_nulls(spark):
    extracts_df = extracts(spark, [[A, SHOUTED, ABSENT, B], [RENAMED, REJECTED, A, A]])
    assert collect_sorted_rows(
        build_change_feed(extracts_df, "id", ["name", "city"]).filter("id <= 2")
    ) == [
        (1, D1, "insert", [], False),
        (1, D3, "delete", [], False),
        (1, D4, "insert", [], False),
        (2, D1, "insert", [], False),
        (2, D2, "update", ["city"], True),
        (2, D3, "update", ["name", "city"], False),
    ]
