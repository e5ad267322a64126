"""Tests that every query with an exact result matches its DuckDB reference SQL."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows, run_duckdb
from wardhouse.catalog import QUERIES
from wardhouse.crosscheck import build_duckdb_sql, has_duckdb_sql


@pytest.mark.parametrize("tables", ["sample_folder", "odd_folder", "empty_folder"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_duckdb_sql(name)])
def test_query_matches_reference_sql(request, results, name, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(
        results[name, folder].result(), run_duckdb(folder, build_duckdb_sql(name))
    )
