"""Row-level, unique key and foreign key checks for tables whose file format can't enforce them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, struct, to_json, when
from pyspark.sql.types import StringType, StructField, StructType

from wardhouse.functions.conditions import comparable_column
from wardhouse.operators.frames import union_labelled

REJECT_REASON = "reject_reason"
SOURCE_ROW = "source_row"
REJECT_SCHEMA = StructType(
    [StructField(REJECT_REASON, StringType()), StructField(SOURCE_ROW, StringType())]
)


@dataclass(frozen=True)
class Rule:
    """A validation rule for one column.

    ``broken`` is a SQL predicate that is true for a violation. If it is null, the row passes.
    """

    column: str
    problem: str
    broken: str

    @property
    def label(self) -> str:
        """The rule's name in quarantine tables and logs."""
        return f"{self.column}: {self.problem}"


def required(*columns: str) -> tuple[Rule, ...]:
    """Build a not-null rule for each column."""
    return tuple(Rule(name, "missing", f"`{name}` IS NULL") for name in columns)


def max_lengths(**limits: int) -> tuple[Rule, ...]:
    """Build rules that limit each column to the given number of characters."""
    return tuple(
        Rule(name, "too_long", f"length(`{name}`) > {n}") for name, n in limits.items()
    )


def matches_pattern(column: str, pattern: str, problem: str) -> Rule:
    """Build a rule that requires the entire value to match a regular expression."""
    return Rule(column, problem, rf"NOT `{column}` RLIKE r'\A(?:{pattern})\z'")


def one_of(column: str, codes: Sequence[int]) -> Rule:
    """Build a rule that restricts the column to the given codes."""
    return Rule(
        column, "not_allowed", f"`{column}` NOT IN ({', '.join(map(str, codes))})"
    )


def first_violation(rules: Sequence[Rule]) -> Column:
    """Return the label of the first rule that the row violates, or null if all rules pass."""
    cases = " ".join(f"WHEN {rule.broken} THEN '{rule.label}'" for rule in rules)
    return expr(f"CASE {cases} END")


def flag_rejects(
    df: DataFrame, reason: Column, source_row: Column | None = None
) -> DataFrame:
    """Add ``reject_reason`` and, for rejected rows, ``source_row``: the row serialised as JSON.

    Pass a struct as ``source_row`` to serialise it instead of the current row. When the result is
    written to a stored table, its rejected rows go to that table's quarantine.
    """
    payload = struct(*df.columns) if source_row is None else source_row
    payload_json = to_json(payload, {"ignoreNullFields": "false"})
    flagged_df = df.withColumn(REJECT_REASON, reason)
    return flagged_df.withColumn(SOURCE_ROW, when(is_rejected(), payload_json))


def is_rejected() -> Column:
    """Return a condition that is true for rows that failed validation."""
    return expr(f"{REJECT_REASON} IS NOT NULL")


def filter_accepted(screened: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the reject columns."""
    return screened.filter(f"{REJECT_REASON} IS NULL").drop(REJECT_REASON, SOURCE_ROW)


def rejected(screened: DataFrame) -> DataFrame:
    """Return quarantine records for the rows that failed validation."""
    return screened.filter(is_rejected()).select(REJECT_REASON, SOURCE_ROW)


def find_violations(
    df: DataFrame, rules: Sequence[Rule], keep: Sequence[str]
) -> DataFrame:
    """Return one row per input row and violated rule.

    Each has the ``keep`` columns, ``column_name``, ``problem`` and the ``value`` as a string.
    """
    rule_structs = ", ".join(
        f"named_struct('column_name', '{rule.column}', 'problem', '{rule.problem}', "
        f"'value', CAST(`{rule.column}` AS string), '_broken', {rule.broken})"
        for rule in rules
    )
    invalid_df = df.filter(" OR ".join(f"({rule.broken})" for rule in rules))
    exploded_df = invalid_df.select(*keep, expr(f"inline(array({rule_structs}))"))
    return exploded_df.filter("_broken").drop("_broken")


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per duplicated key, with its ``row_count`` and any ``aggregates``.

    Strings are compared the same way as in merges. Rows with a null key column are skipped.
    """
    normalised_keys = [comparable_column(df.schema, name).alias(name) for name in keys]
    grouped = df.dropna(subset=list(keys)).groupBy(*normalised_keys)
    return grouped.agg(*aggregates, count("*").alias("row_count")).filter(
        "row_count > 1"
    )


def find_orphans(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rows whose ``parent_key`` is missing from the parent table for ``column_name``.

    Each parent is a single-column DataFrame of keys. One join checks all of a table's foreign keys.
    """
    keys = {
        column: parent_df.toDF("parent_key") for column, parent_df in parents.items()
    }
    return df.join(
        union_labelled(keys, "column_name"), ["column_name", "parent_key"], "anti"
    )
