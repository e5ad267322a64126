"""Tests for row numbers, surrogate keys and running totals across multiple partitions."""

from __future__ import annotations

from itertools import accumulate

import pytest
from pyspark.sql.functions import expr

from tests.support import create_df, collect_sorted_rows
from wardhouse.operators.numbering import (
    assign_surrogate_keys,
    number_rows,
    with_running_total,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(spark, partitions):
    df = spark.range(500).selectExpr(
        "if(id % 3 = 0, 0, id % 17) AS day", "id * id AS id"
    )
    numbered_df = number_rows(df.repartition(partitions), "no", ["day", "id"], start=0)
    assert collect_sorted_rows(numbered_df) == [
        (i, *row) for i, row in enumerate(collect_sorted_rows(df))
    ]


def test_duplicate_rows_get_unique_row_numbers(spark):
    numbered_df = number_rows(
        create_df(spark, "name string", [("a",), (None,)] * 20), "no", ["name"]
    )
    assert collect_sorted_rows(numbered_df) == list(
        enumerate([None] * 20 + ["a"] * 20, 1)
    )


def test_row_numbers_are_stable_after_shuffle_output_loss(spark):
    tied_df = spark.range(500).repartition(7).selectExpr("id", "id % 9 AS day")
    numbered_df = number_rows(tied_df, "no", ["day"])
    rows_before = collect_sorted_rows(numbered_df)
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_sorted_rows(numbered_df) == rows_before


@pytest.mark.parametrize(("stored", "first"), [([], 1), ([(3,), (2**40,)], 2**40 + 1)])
def test_surrogate_keys_start_after_max_existing_key(spark, stored, first):
    new_df = create_df(spark, "name string", [("b",), ("a",)])
    keyed_df = assign_surrogate_keys(
        new_df, create_df(spark, "key bigint", stored), "key", ["name"]
    )
    assert collect_sorted_rows(keyed_df) == [(first, "a"), (first + 1, "b")]


def test_running_total_accumulates_across_partitions(spark):
    totals_df = with_running_total(
        spark.range(300), "total", expr("id % 7 - 3"), ["id"]
    )
    assert collect_sorted_rows(totals_df) == list(
        enumerate(accumulate(n % 7 - 3 for n in range(300)))
    )
