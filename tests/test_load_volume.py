"""Tests for a load's shuffle and write volume when tables are too large to broadcast."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
from tests.support import create_df, collect_sorted_rows
from wardhouse.operators import dimensions
from wardhouse.operators.audit import Constraints, _count_duplicates, audit_table
from wardhouse.operators.constraints import REJECT_SCHEMA, required
from wardhouse.operators.frames import create_empty_df
from wardhouse.sources.tables import Table
from wardhouse.warehouse.model import DIM_DOCTORS, DIM_PATIENTS, FACT_VISITS


def test_duplicate_check_shuffles_few_rows_for_keys_spread_across_partitions(
    spark, capsys
):
    keys_df = spark.range(64_003, numPartitions=64).selectExpr(
        "id % 1000 * 64 + id div 1000 AS key"
    )
    duplicate_counts_df = _count_duplicates(keys_df, "key", "key")
    assert collect_sorted_rows(duplicate_counts_df) == [("key: repeated", 3)]
    duplicate_counts_df.explain("formatted")
    [shuffled_row_count] = re.findall(
        r"ShuffleQueryStage.*rowCount=([^,)]+)", capsys.readouterr().out
    )
    assert float(shuffled_row_count) < 1000


def test_duplicate_check_compares_all_64_key_bits(spark):
    distinct_keys = [
        0,
        -(2**63),
        2**63 - 1,
        *(sign * 2**bit for bit in range(63) for sign in (1, -1)),
    ]
    keys = [*distinct_keys, -(2**63), 2**63 - 1, -1, -1, None, None]
    df = create_df(spark, "key bigint", [(key,) for key in keys])
    constraints = Constraints(required("key"), unique={"key": "key"})
    audit = audit_table(df, create_empty_df(spark, REJECT_SCHEMA), constraints, {})
    assert audit.broken == {"key: repeated": 4, "key: missing": 2}
