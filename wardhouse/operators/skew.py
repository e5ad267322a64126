"""Detect hot keys and salt them to spread skewed joins across many tasks."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

Keys = str | Sequence[str]

# Salts are hash partitioned, so it takes many of them to balance even a few partitions.
_FEWEST_SALTS, _SALTS_PER_PARTITION = 128, 8
_SKETCH_MERGE_TASKS = 32
_MAX_ITEMS_TRACKED = 200_000
_LEAST_HOT_SHARE, _GREATEST_HOT_SHARE = 1e-4, 0.01


def key_names(keys: Keys) -> list[str]:
    """Normalise one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Find each column's frequent values.

    Returns every value that occurs in at least a ``support`` fraction of the rows, and none that
    occurs in half that fraction or less.

    Uses one pass with a frequent-items sketch per column, whose error is below the margin of
    ``support / 4`` on either side of the threshold. The per-partition sketches are merged in two
    stages, so no single task receives them all.
    """
    return _sketch_frequent_values(df, columns, support).drop("total")


def _sketch_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float
) -> DataFrame:
    k = math.ceil(2 / support)
    max_items = min(math.ceil(50 / support), _MAX_ITEMS_TRACKED)
    sketch_exprs = [
        f"approx_top_k_accumulate({name}, {max_items}) AS {name}" for name in columns
    ]
    merge_exprs = [
        f"approx_top_k_combine({name}, {max_items}) AS {name}" for name in columns
    ]
    top_k_entries = ", ".join(
        f"'{name}', approx_top_k_estimate({name}, {k})" for name in columns
    )
    # Spark can't merge zero sketches, so a row of nulls ensures that the final task gets one.
    null_row_df = df.sparkSession.range(1).selectExpr("0 AS _task", "0 AS _rows")
    return (
        df.selectExpr(
            *columns,
            f"spark_partition_id() % {_SKETCH_MERGE_TASKS} AS _task",
            "1 AS _rows",
        )
        .unionByName(null_row_df, allowMissingColumns=True)
        .groupBy("_task")
        .agg(F.sum("_rows").alias("total"), *map(expr, sketch_exprs))
        .repartition(1)
        .selectExpr("sum(total) AS total", *merge_exprs)
        .selectExpr("total", f"explode(map({top_k_entries})) AS (column_name, items)")
        .selectExpr("total", "column_name", "inline(items)")
        .filter(f"item IS NOT NULL AND count >= {0.75 * support}D * total")
        .selectExpr(
            "column_name", "item AS id_value", "count AS count_estimate", "total"
        )
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for the DataFrame; for a stored table, its total file size."""
    return df._jdf.queryExecution().analyzed().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


class KeyProfile:
    """The hot keys of a DataFrame, for each set of join keys that it will be joined on.

    They are detected lazily, in one pass over all the key columns. A key is hot if it would fill
    two shuffle partitions, with that threshold clamped to between 0.01% and 1% of the rows.
    """

    def __init__(self, df: DataFrame, *join_keys: Keys):
        self.rows = df
        self._columns = {
            tuple(key_names(keys)): f"key_{i}" for i, keys in enumerate(join_keys)
        }
        self._salts: dict[str, dict[int, list[int]]] | None = None

    def hashed(self, keys: Sequence[str]) -> Column:
        """Return a hash of the join key that is consistent across both sides of a join."""
        return xxhash64(
            *(col(name).try_cast(self.rows.schema[name].dataType) for name in keys)
        )

    def salts(self, keys: Sequence[str]) -> dict[int, list[int]]:
        """Return the hot key hashes, grouped by the number of salts their frequency requires."""
        if self._salts is None:
            self._salts = self._sketch()
        return self._salts[self._columns[tuple(keys)]]

    def _sketch(self) -> dict[str, dict[int, list[int]]]:
        num_partitions = int(
            self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        support = min(max(2 / num_partitions, _LEAST_HOT_SHARE), _GREATEST_HOT_SHARE)
        max_salts = max(num_partitions, _FEWEST_SALTS)
        hashes_df = self.rows.select(
            [self.hashed(keys).alias(n) for keys, n in self._columns.items()]
        )
        hot_keys = {name: defaultdict(list) for name in hashes_df.columns}
        for name, key_hash, count, total in _sketch_frequent_values(
            hashes_df, hashes_df.columns, support
        ).collect():
            num_salts = min(
                count,
                max_salts,
                math.ceil(_SALTS_PER_PARTITION * max_salts * count / total),
            )
            hot_keys[name][1 << (num_salts.bit_length() - 1)].append(key_hash)
        return hot_keys


def salt_hot_keys(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    salt_column: str,
    profile: KeyProfile,
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of a join, adding ``salt_column`` as an extra join key if any key is hot.

    A hot key's rows in ``df`` are distributed across its salts, and the matching rows in
    ``other_df`` are replicated once per salt. A salt depends only on the row and its input
    partition, so it is deterministic across task retries.
    """
    hot_keys = profile.salts(keys)
    if not hot_keys:
        return df, other_df
    cases = " ".join(
        f"WHEN {salt_column} IN ({', '.join(map(str, hot_keys[n]))}) THEN {n}"
        for n in hot_keys
    )
    num_salts = expr(f"CASE {cases} ELSE 1 END")
    key_hash = profile.hashed(keys)
    non_key_column = [name for name in df.columns if name not in keys][:1]
    row_salt = pmod(F.hash(spark_partition_id(), *non_key_column), num_salts)
    exploded_salts = explode(sequence(lit(0), num_salts - 1))
    return (
        df.withColumn(salt_column, key_hash).withColumn(salt_column, row_salt),
        other_df.withColumn(salt_column, key_hash).withColumn(
            salt_column, exploded_salts
        ),
    )
