"""Reference DuckDB SQL for cross-checking the results of the Spark queries.

Each package keeps these statements in its ``sql`` directory. They favour readability over
performance and share no code with the Spark jobs. A statement references the source tables by name
and may declare dependencies on other statements in a ``-- uses:`` line.
"""

from __future__ import annotations

from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_DEPENDENCY_PREFIX = "-- uses:"


def has_duckdb_sql(name: str) -> bool:
    """Return whether the named query has reference SQL. Estimates and models have none."""
    return name in _SQL_FILES


def build_duckdb_sql(name: str) -> str:
    """Build the named SQL statement, including its transitive dependencies as CTEs."""
    *dependencies, (_, statement) = _load_with_dependencies(name).items()
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    statements: dict[str, str] = {}
    for line in sql.splitlines():
        if line.startswith(_DEPENDENCY_PREFIX):
            for dependency in line.removeprefix(_DEPENDENCY_PREFIX).split(","):
                statements |= _load_with_dependencies(dependency.strip())
    return statements | {name: sql}
