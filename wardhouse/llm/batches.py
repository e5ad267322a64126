"""Run NumPy code in Spark tasks on size-limited Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardhouse.llm.arrays import lengths_to_offsets

BatchFunction = Callable[[pa.RecordBatch], Sequence]

BATCH_BYTES = 2 << 20

_ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at 8 MB unless already set, and return ``df`` unchanged.

    Each task holds several off-heap copies of a batch, so Spark's default of 64 MB uses too much
    memory for a small executor.
    """
    if df.sparkSession.conf.get(_ARROW_MAX_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_ARROW_MAX_BYTES_CONF, "8m")
    return df


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of ``text`` each.

    A row that exceeds the limit gets its own batch. If there is no ``text`` column, the total batch
    size is used and all rows are assumed to be the same size.
    """
    for batch in filter(len, batches):
        if "text" in batch.column_names:
            offsets = lengths_to_offsets(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            )
        else:
            offsets = np.linspace(0, batch.nbytes, len(batch) + 1)
        start = 0
        while start < len(batch):
            end = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def map_batches(
    df: DataFrame, func: BatchFunction, schema: str, max_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Map each size-limited batch to the columns returned by ``func``. The row count may change."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max_bytes):
            yield pa.record_batch(
                _cast_columns(func(batch), arrow_schema), schema=arrow_schema
            )

    return limit_arrow_batch_size(df).mapInArrow(process_partition, spark_schema)


def annotate_rows(
    df: DataFrame, func: BatchFunction, schema: str, max_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return the first column of ``df``, followed by the values ``func`` computes for each row."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    columns = [df.columns[0], *spark_schema.names]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max_bytes):
            yield pa.record_batch(
                [batch[0], *_cast_columns(func(batch), arrow_schema)], columns
            )

    return limit_arrow_batch_size(df).mapInArrow(
        process_partition, StructType([df.schema[0], *spark_schema])
    )


def _cast_columns(columns: Sequence, schema: pa.Schema) -> list[pa.Array]:
    return [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
