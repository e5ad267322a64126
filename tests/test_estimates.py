"""Tests that approximate queries stay within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal

import pytest

from tests.support import create_df, collect_sorted_rows, run_duckdb
from wardhouse.analytics import queries, sketches
from wardhouse.crosscheck import build_duckdb_sql


@pytest.fixture(params=["larger_folder", "odd_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(folder, query_name):
    return [
        tuple(row.values())
        for row in run_duckdb(folder, build_duckdb_sql(query_name)).to_pylist()
    ]


def assert_last_column_is_close(estimated, expected):
    expected_by_key = {row[:-1]: row[-1] for row in expected}
    assert len(estimated) == len(expected_by_key)
    assert {row[:-1]: row[-1] for row in estimated} == pytest.approx(
        expected_by_key, rel=0.05, abs=2
    )


def test_approx_distinct_patients_within_tolerance(spark, folder):
    estimated = collect_sorted_rows(queries.approx_distinct_patients(spark, folder))
    assert_last_column_is_close(
        estimated, query_exact_rows(folder, "exact_distinct_patients")
    )


def test_approx_source_profile_within_tolerance(spark, folder):
    estimated = collect_sorted_rows(queries.approx_source_profile(spark, folder))
    assert_last_column_is_close(
        estimated, query_exact_rows(folder, "exact_source_profile")
    )


def test_approx_charge_quantiles_within_rank_tolerance(spark, folder):
    estimated = collect_sorted_rows(queries.approx_charge_quantiles(spark, folder))
    procedures = sorted(query_exact_rows(folder, "sorted_charges"))
    for row, (procedure, charges) in zip(estimated, procedures, strict=True):
        count = len(charges)
        assert row[:4] == (procedure, count, charges[0], charges[-1])
        for estimate, quantile in zip(row[4:], (0.5, 0.9, 0.99), strict=True):
            indices = range(
                bisect_left(charges, estimate), bisect_right(charges, estimate)
            )
            assert any(
                abs(index + 1 - quantile * count) <= 0.01 * count + 1
                for index in indices
            )


def test_quantiles_preserve_decimal_precision(spark):
    charge = Decimal("9999999999999999.99")
    visits_df = create_df(
        spark, "visits", [(1, date(2024, 1, 1), None, 1, 1, 1, 1, charge)]
    )
    assert collect_sorted_rows(sketches.estimate_charge_quantiles(visits_df)) == [
        (1, 1, *[charge] * 5)
    ]


def test_approx_frequent_keys_within_tolerance(spark, folder):
    total = len(run_duckdb(folder, build_duckdb_sql("latest_visits")))
    exact_counts = {
        row[:2]: row[2] for row in query_exact_rows(folder, "visits_per_id")
    }
    estimated = {
        row[:2]: row[2]
        for row in collect_sorted_rows(queries.approx_frequent_keys(spark, folder))
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * total
    } <= estimated.keys()
    for key, estimate in estimated.items():
        assert abs(estimate - exact_counts[key]) <= 0.005 * total <= exact_counts[key]
