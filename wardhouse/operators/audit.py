"""Validate a candidate table against all of its constraints in a single Spark action."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal, localcontext

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wardhouse.operators.constraints import REJECT_REASON, Rule, first_violation
from wardhouse.operators.frames import union_by_name, union_labelled

# Blocks are wide enough for effective partial aggregation, yet keep each collected set small.
_BLOCK_BITS = 13


@dataclass(frozen=True)
class Constraints:
    """The constraints that a table must satisfy.

    ``unique`` maps a name to an integer SQL expression whose non-null values must be unique.
    ``counter`` names a unique, gap-free sequence column starting at 1. ``foreign_keys`` maps a
    column to the parent table whose counter it references, so it is validated against that table's
    row count instead of with a join.
    """

    rules: tuple[Rule, ...]
    unique: Mapping[str, str]
    counter: str | None = None
    foreign_keys: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class AuditResult:
    """A table's row count, measure total, and counts of constraint violations and rejected rows."""

    row_count: int
    measure_total: Decimal | None
    broken: Mapping[str, int]
    rejected: Mapping[str, int]


def audit_table(
    df: DataFrame,
    rejected_df: DataFrame,
    constraints: Constraints,
    parent_counts: Mapping[str, int],
    measure: str | None = None,
    existing_df: DataFrame | None = None,
) -> AuditResult:
    """Count and validate a table's rows. ``parent_counts`` holds the parent tables' row counts.

    ``existing_df`` holds previously validated rows of the table to include in the uniqueness
    checks. Only one row per type of finding is collected to the driver.
    """
    full_df = df if existing_df is None else union_by_name([df, existing_df])
    foreign_key_rules = (
        Rule(column, "unknown", f"{column} NOT BETWEEN 1 AND {parent_counts[parent]}")
        for column, parent in constraints.foreign_keys.items()
    )
    findings = {
        "stored": df.select(
            first_violation((*constraints.rules, *foreign_key_rules)).alias("finding"),
            F.expr("1L AS row_count"),
            F.expr(f"{measure or 0} AS amount"),
            F.expr(f"{constraints.counter or 0} AS counter"),
        ),
        "repeated": union_by_name(
            _count_duplicates(full_df, name, expr)
            for name, expr in constraints.unique.items()
        ),
        "rejected": rejected_df.selectExpr(
            f"{REJECT_REASON} AS finding", "1L AS row_count"
        ),
    }
    summary = (
        union_labelled(findings, "kind")
        .groupBy("kind", "finding")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("sum(amount) AS amount"),
            F.expr("array(min(counter), max(counter)) AS ends"),
        )
        .collect()
    )
    return _build_audit_result(summary, constraints.counter, measure)


def _build_audit_result(
    summary: list[Row], counter: str | None, measure: str | None
) -> AuditResult:
    violations, rejections = {}, {}
    for row in summary:
        if row.finding:
            (rejections if row.kind == "rejected" else violations)[
                row.finding
            ] = row.row_count
    stored_summary = [row for row in summary if row.kind == "stored"]
    row_count = sum(row.row_count for row in stored_summary)
    counter_bounds = [
        bound for row in stored_summary for bound in row.ends if bound is not None
    ]
    if counter and not all(1 <= bound <= row_count for bound in counter_bounds):
        violations[f"{counter}: has_gaps"] = row_count
    with localcontext(prec=38):
        total = sum((row.amount or 0 for row in stored_summary), Decimal(0))
    return AuditResult(row_count, total if measure else None, violations, rejections)


def _count_duplicates(df: DataFrame, name: str, value_expr: str) -> DataFrame:
    """Count the duplicate rows in each block of values, excluding first occurrences.

    Each task shuffles one row per block, with two bytes per distinct value. This stays cheap even
    after a join has scattered adjacent ids across tasks.
    """
    offset = f"smallint(value & {2**_BLOCK_BITS - 1})"
    return (
        df.selectExpr(f"bigint({value_expr}) AS value")
        .groupBy(F.expr(f"value >> {_BLOCK_BITS}"))
        .agg(F.expr(f"count(value) - size(collect_set({offset})) AS row_count"))
        .filter("row_count > 0")
        .selectExpr(f"'{name}: repeated' AS finding", "row_count")
    )
