"""Test row-level validation rules, unique keys and foreign keys."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from tests.support import create_df, collect_sorted_rows
from wardhouse.operators import constraints
from wardhouse.operators.audit import AuditResult, Constraints, audit_table

RULES = (
    *constraints.required("name"),
    *constraints.max_lengths(name=2),
    constraints.matches_pattern("name", "[a-z]*", "not_lower"),
    constraints.one_of("flag", (0, 1)),
)
SCHEMA = "id bigint, name string, flag int, parent bigint"
REJECTS_SCHEMA = "reject_reason string, source_row string"


def test_reports_all_rule_violations(spark):
    df = create_df(
        spark, SCHEMA, [(1, "", None, 1), (2, None, 2, 1), (3, "ab\n", 0, 1)]
    )
    assert collect_sorted_rows(constraints.find_violations(df, RULES, ["id"])) == [
        (2, "flag", "not_allowed", "2"),
        (2, "name", "missing", None),
        (3, "name", "not_lower", "ab\n"),
        (3, "name", "too_long", "ab\n"),
    ]


def test_rejects_include_full_source_row_and_first_violation(spark):
    df = create_df(spark, SCHEMA, [(1, "a", 0, 1), (2, None, 2, 1)])
    flagged_df = constraints.flag_rejects(df, constraints.first_violation(RULES))
    [(reason, source_row)] = collect_sorted_rows(constraints.rejected(flagged_df))
    assert reason == "name: missing"
    assert json.loads(source_row) == {"id": 2, "name": None, "flag": 2, "parent": 1}
    assert collect_sorted_rows(constraints.filter_accepted(flagged_df)) == [
        (1, "a", 0, 1)
    ]


def test_duplicate_key_check_uses_same_collation_as_merges(spark):
    df = create_df(
        spark, "name string", [("Oak",), ("OAK ",), ("Öak",), (None,), (None,)]
    )
    assert collect_sorted_rows(constraints.find_duplicate_keys(df, ["name"])) == [
        ("oak", 2)
    ]


def test_audit_counts_violations_by_type(spark):
    df = create_df(
        spark,
        SCHEMA,
        [(1, "a", 5, 1), (1, "b", 1, 0), (2, "c", 0, 2), (3, "d", 1, None)],
    )
    rejects_df = create_df(spark, REJECTS_SCHEMA, [("late", "{}")])
    checks = Constraints(RULES, unique={"id": "id"}, foreign_keys={"parent": "parents"})
    audit = audit_table(df, rejects_df, checks, {"parents": 1}, measure="flag")
    expected_violations = {
        "flag: not_allowed": 1,
        "id: repeated": 1,
        "parent: unknown": 2,
    }
    assert audit == AuditResult(4, Decimal(7), expected_violations, {"late": 1})


@pytest.mark.parametrize(
    ("ids", "broken"),
    [
        (range(1, 200), {}),
        ([1, 3], {"id: has_gaps": 2}),
        ([0, 1], {"id: has_gaps": 2}),
        (
            [*range(-70, 70), -1, 63, 63, 2**63 - 1],
            {"id: has_gaps": 144, "id: repeated": 3},
        ),
    ],
)
def test_audit_detects_gaps_and_duplicates_in_sequential_ids(spark, ids, broken):
    df = create_df(spark, SCHEMA, [(row_id, "a", 0, 1) for row_id in ids])
    checks = Constraints(RULES, unique={"id": "id"}, counter="id")
    assert (
        audit_table(df, create_df(spark, REJECTS_SCHEMA, []), checks, {}).broken
        == broken
    )
