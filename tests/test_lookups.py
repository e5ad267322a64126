"""Tests that every lookup strategy matches a plain join and hot keys are spread across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.support import create_df, collect_sorted_rows
from wardhouse.operators.lookups import flag_match, lookup, lookup_as_of, skew_join
from wardhouse.operators.skew import KeyProfile, fits_broadcast


def create_skewed_df(spark, num_rows, hot_key="1"):
    """Create a DataFrame where every second row has ``hot_key`` and a few have a null key."""
    key_expr = f"CASE WHEN id % 2 = 0 THEN {hot_key} WHEN id % 101 > 0 THEN id END"
    return spark.range(num_rows, numPartitions=4).selectExpr("id", f"{key_expr} AS key")


def create_lookup_df(spark):
    return spark.range(1, 30_000, 3).selectExpr("id AS key", "-id AS value")


def max_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    "threshold", ["10MB", "20kB", "-1"], ids=["broadcast", "filter", "salt"]
)
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_every_lookup_strategy_matches_plain_join(spark, configure, how, threshold):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    df = create_skewed_df(spark, 600)
    assert fits_broadcast(create_lookup_df(spark)) == (threshold == "10MB")
    assert fits_broadcast(df) == (threshold != "-1")
    expected = collect_sorted_rows(df.join(create_lookup_df(spark), "key", how))
    assert (
        collect_sorted_rows(lookup(df, create_lookup_df(spark), "key", how)) == expected
    )


@pytest.mark.parametrize("hot", ["1", "NULL"])
def test_lookup_spreads_hot_key_across_partitions(spark, as_if_large, configure, hot):
    configure("spark.sql.shuffle.partitions", "32")
    df = create_skewed_df(spark, 20_000, hot)
    assert max_partition_share(df.join(create_lookup_df(spark), "key", "left")) > 0.5
    assert max_partition_share(lookup(df, create_lookup_df(spark), "key")) < 0.15


def test_hot_key_threshold_decreases_with_more_shuffle_partitions(spark, configure):
    df = spark.range(100_000).selectExpr("if(id % 200 = 0, -1, id) AS key")
    assert not KeyProfile(df, "key").salts(["key"])
    configure("spark.sql.shuffle.partitions", "2000")
    [(num_salts, hot_keys)] = KeyProfile(df, "key").salts(["key"]).items()
    assert len(hot_keys) == 1 and num_salts >= 2000 / 200


def test_skew_join_handles_hot_keys_on_either_or_both_sides(spark, as_if_large):
    left_df = spark.range(90).selectExpr("id AS a", "if(id < 60, id % 2, id) AS key")
    right_df = spark.range(90).selectExpr(
        "id AS b", "if(id > 30, id % 2 * 70, id) AS key"
    )
    assert collect_sorted_rows(
        skew_join(left_df, right_df, "key")
    ) == collect_sorted_rows(left_df.join(right_df, "key"))


def test_lookup_matches_int_and_bigint_join_keys(spark, as_if_large):
    df = create_df(spark, "key int, id int", [(1, 10), (1, 11), (2, 12)])
    lookup_df = create_df(spark, "key bigint, value int", [(1, 7), (2**40, 8)])
    assert collect_sorted_rows(lookup(df, lookup_df, "key"), "id", "value") == [
        (10, 7),
        (11, 7),
        (12, None),
    ]


def test_flag_match_does_not_fan_out_on_duplicate_keys(spark):
    df = create_df(spark, "key int", [(1,), (2,), (None,)])
    lookup_df = create_df(spark, "key int", [(1,), (1,), (None,)])
    assert collect_sorted_rows(flag_match(df, lookup_df, "key", "found")) == [
        (None, None),
        (1, True),
        (2, None),
    ]


def test_lookup_as_of_uses_inclusive_start_and_exclusive_end(spark, as_if_large):
    df = create_df(
        spark, "at int, key int", [(as_of, 1) for as_of in (None, 0, 5, 7, 8, 9)]
    )
    periods_df = create_df(
        spark,
        "key int, valid_from int, valid_until int, label string",
        [(1, None, 5, "first"), (1, 5, 7, "second"), (1, 9, None, "open")],
    )
    result_df = lookup_as_of(df, periods_df, "key", col("at"))
    expected_labels = {None: None, 0: "first", 5: "second", 7: None, 8: None, 9: "open"}
    assert collect_sorted_rows(result_df, "at", "label") == list(
        expected_labels.items()
    )
