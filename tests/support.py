"""Helpers for building test tables and comparing results with Python values or DuckDB."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardhouse.crosscheck import build_duckdb_sql
from wardhouse.sources.extracts import SOURCE_SCHEMAS
from wardhouse.sources.tables import Table

Rows = Iterable[Sequence[Any]]


def create_arrow_table(schema: str, rows: Rows) -> pa.Table:
    """Create an Arrow table from rows and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or a source table name."""
    schema = SOURCE_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_sources(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Write every source table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SOURCE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting ``columns``."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def arrow_to_tuples(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to tuples, preserving row order."""
    return [tuple(row.values()) for row in table.to_pylist()]


def list_data_files(table: Table) -> list[Path]:
    """List the data files in the table's current version."""
    folders = (Path(folder.removeprefix("file:")) for folder in table.folders())
    return sorted(path for folder in folders for path in folder.glob("part-*"))


def run_duckdb(folder: str, query: str, **filters: str) -> pa.Table:
    """Run a DuckDB query on the source tables in ``folder``, with optional per-table filters."""
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            table_path = Path(folder, f"{name}.parquet")
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            relation = connection.read_parquet(str(files))
            relation.filter(filters.get(name, "true")).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, counting duplicates and ignoring row order."""
    assert actual.column_names == expected.column_names
    actual_counts, expected_counts = (
        Counter(map(_to_hashable, table.to_pylist())) for table in (actual, expected)
    )
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not unexpected and not missing, (
        f"{unexpected.total()} unexpected rows, such as {list(unexpected)[:3]}; "
        f"{missing.total()} missing rows, such as {list(missing)[:3]}"
    )


def assert_matches_sql(df: DataFrame, folder: str, query_name: str) -> None:
    """Assert that ``df`` matches the result of the library's named DuckDB query."""
    assert_same_rows(df.toArrow(), run_duckdb(folder, build_duckdb_sql(query_name)))


def _to_hashable(value: Any) -> Any:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return f"{value:.10g}" if isinstance(value, float) else value
