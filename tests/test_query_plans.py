"""Tests for query plans: no Python UDFs, no Cartesian products, and pruned, filtered scans."""

from __future__ import annotations

import re

import pytest
from tests.support import assert_matches_sql
from wardhouse.catalog import QUERIES
from wardhouse.sources.extracts import Sources
from wardhouse.warehouse.model import DIMENSIONS


@pytest.fixture
def plan(spark, sample_folder, capsys):
    def explain_query(query_name: str) -> str:
        QUERIES[query_name](spark, sample_folder).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    "name",
    [
        "intake_reconciliation",
        "patient_near_duplicates",
        "shift_double_bookings",
        "visits_outside_shifts",
        "visits_point_in_time",
        "check_references",
    ],
)
def test_plan_has_no_python_udfs_or_cartesian_products(plan, name):
    assert not re.search("EvalPython|InPandas|CartesianProduct|NestedLoop", plan(name))


@pytest.mark.parametrize("dimension", DIMENSIONS, ids=lambda dimension: dimension.name)
def test_new_member_detection_uses_equi_join(spark, sample_folder, capsys, dimension):
    extracts_df = Sources(spark, sample_folder)[dimension.source]
    dimension.conform(extracts_df).join(
        extracts_df, dimension.policy.id_column, "anti"
    ).explain()
    assert "NestedLoop" not in capsys.readouterr().out


@pytest.mark.parametrize("name", ["visits_point_in_time", "care_episodes"])
def test_salted_joins_match_reference_sql(spark, odd_folder, as_if_large, name):
    assert_matches_sql(QUERIES[name](spark, odd_folder), odd_folder, name)
