"""Helpers for combining conditions and comparing rows for change detection."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import StringType, StructType

from wardhouse.functions.text import match_key


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none matches."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def comparable_column(
    schema: StructType, name: str, row: Column | None = None
) -> Column:
    """Normalise the named column, or that field of the ``row`` struct, for merge comparisons."""
    value = col(name) if row is None else row[name]
    return match_key(value) if isinstance(schema[name].dataType, StringType) else value


def comparable_struct(
    schema: StructType, columns: Sequence[str], row: Column | None = None
) -> Column:
    """Build a struct of normalised columns for null-safe comparison."""
    return struct(
        *(comparable_column(schema, name, row).alias(name) for name in columns)
    )


def rows_differ(
    left: Column, right: Column, columns: Sequence[str], null_safe: bool = True
) -> Column:
    """Return whether two comparable structs differ.

    If ``null_safe`` is false, changes to or from null are not detected, as with SQL's ``<>``.
    """
    if null_safe:
        return left != right
    return coalesce(any_of(left[name] != right[name] for name in columns), lit(False))
