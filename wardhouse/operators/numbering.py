"""Gap-free row numbers, surrogate keys and running totals over a whole table.

An unpartitioned window would send every row through one task. Instead, the rows are range
partitioned, each partition is numbered by its own task, and only one total per partition is
collected to compute the offsets. The partitions are checkpointed first: their bounds are sampled,
and the totals and the final pass must see identical partitions, even if an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from wardhouse.functions import ColumnOrName
from wardhouse.session import cut_lineage

# monotonically_increasing_id stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, name: str, order_by: Sequence[ColumnOrName], start: int | Column = 1
) -> DataFrame:
    """Prepend a column ``name`` that numbers the rows from ``start`` in the given order.

    The numbers are independent of the input's partitioning as long as the order has no ties.
    """
    sorted_df = cut_lineage(
        df.sort(*order_by).withColumn("_at", monotonically_increasing_id())
    )
    row_number = col("_at") % (1 << _ROW_BITS) + start
    if sorted_df.rdd.getNumPartitions() > 1:
        row_number += _range_offsets(sorted_df, shiftright("_at", _ROW_BITS), lit(1))
    return sorted_df.select(row_number.alias(name), "*").drop("_at")


def assign_surrogate_keys(
    new_df: DataFrame,
    existing_df: DataFrame,
    key: str,
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Assign consecutive surrogate keys after the maximum existing key, or from 1 if none exist."""
    return number_rows(new_df, key, order_by, start=_max_key(existing_df, key) + 1)


def is_new_key(previous_df: DataFrame, key: str) -> Column:
    """Return a condition that is true for keys assigned after the ``previous_df`` snapshot."""
    return col(key) > _max_key(previous_df, key)


def with_range_ids(
    df: DataFrame, name: str, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Repartition into ranges of similar size and add each row's partition id as ``name``.

    Grouping by it splits a skewed group while preserving its order. Read the result only once, or
    truncate its lineage: the range bounds differ between evaluations.
    """
    return df.repartitionByRange(*order_by).withColumn(name, spark_partition_id())


def with_running_total(
    df: DataFrame, name: str, amount: Column, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add the running total of an integer ``amount``, including the current row and its ties."""
    local_total = F.sum(amount).over(Window.partitionBy("_range").orderBy(*order_by))
    ranged_df = cut_lineage(
        with_range_ids(df, "_range", order_by).withColumn(name, local_total)
    )
    offset = _range_offsets(ranged_df, col("_range"), amount)
    return ranged_df.withColumn(name, offset + col(name)).drop("_range")


def _max_key(df: DataFrame, key: str) -> Column:
    return df.selectExpr(f"coalesce(max(`{key}`), 0)").scalar()


def _range_offsets(ranged_df: DataFrame, range_id: Column, amount: Column) -> Column:
    """Return the sum of ``amount`` over all range partitions preceding the row's own."""
    totals = dict(ranged_df.groupBy(range_id).agg(F.sum(amount)).collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        range_id.cast("int")
    ]
