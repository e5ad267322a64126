"""Helpers for creating and unioning DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline, lit, struct
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a typed DataFrame that Spark knows is empty, so joins with it are optimised away."""
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(nulls)} WHERE false")


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame that runs without Python workers; missing fields are null."""
    records_json = lit(json.dumps(records, default=str))
    parsed = from_json(
        records_json, f"array<{schema.simpleString()}>", {"mode": "FAILFAST"}
    )
    return spark.range(0, 1, 1, 1).select(inline(parsed))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames, recording each one's name in a leading ``label_column``."""
    return union_by_name(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns behind an optimiser barrier, so each is evaluated only once.

    A filter on an ordinary derived column repeats its expression at every reference. Passing the
    values through a single-element ``inline`` prevents that without a shuffle.
    """
    values = struct(*(expr.alias(name) for name, expr in columns.items()))
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, inline(array(values)))
