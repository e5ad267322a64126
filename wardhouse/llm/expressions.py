"""Building blocks for column expressions over long arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    transform,
)

_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if a lambda references it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def split_into_blocks(values: Column) -> Column:
    """Split a non-empty array into small blocks to limit the cost of quadratic operations."""

    def slice_blocks(array: Column) -> Column:
        starts = sequence(lit(1), size(array), lit(_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(array, start, _BLOCK_SIZE))

    return let(values, slice_blocks)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return an initial 0, then the running results of ``combine`` over a non-empty int array."""

    def scan_value(acc: Column, value: Column) -> Column:
        return concat(acc, F.array(combine(element_at(acc, -1), value)))

    def scan_block(acc: Column, block: Column) -> Column:
        carry = F.slice(element_at(acc, -1), -1, 1)
        return concat(
            acc, F.array(F.slice(aggregate(block, carry, scan_value), 2, _BLOCK_SIZE))
        )

    initial = F.array(F.array(lit(0))).cast("array<array<int>>")
    return flatten(aggregate(split_into_blocks(values), initial, scan_block))
