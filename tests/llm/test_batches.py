"""Tests for the size limit on Arrow batches sent to Python workers."""

from __future__ import annotations

import pyarrow as pa

from tests.support import collect_sorted_rows
from wardhouse.llm.batches import limit_arrow_batch_size


def test_limits_arrow_batch_size_below_spark_default(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch([[batch.nbytes]], ["size"]) for batch in batches)

    texts_df = spark.range(4000, numPartitions=1).selectExpr(
        "repeat('x', 10000) AS text"
    )
    sizes_df = limit_arrow_batch_size(texts_df).mapInArrow(
        get_batch_sizes, "size bigint"
    )
    [(max_bytes, total_bytes)] = collect_sorted_rows(sizes_df, "max(size)", "sum(size)")
    assert max_bytes < 9 << 20 and total_bytes >= 4000 * 10000
