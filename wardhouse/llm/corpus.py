"""Corpus table schemas, readers and helpers shared by all document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

from wardhouse.operators.skew import estimate_size_bytes

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
ROW_KEY = ["row_id", "row_hash"]

_NUM_FOLDS = 5
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read the named corpus table from ``<base_path>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_path}/{name}.parquet")


def read_documents(spark: SparkSession, base_path: str) -> DataFrame:
    """Read the documents table, repartitioning it if the input is too small to use all cores."""
    documents_df = read_table(spark, base_path, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if estimate_size_bytes(documents_df) < parallelism * _MIN_SPLIT_BYTES:
        return documents_df.repartition(parallelism)
    return documents_df


def fold_id() -> Column:
    """Hash ``doc_id`` into one of five folds (0 to 4) for holdout splits."""
    return crc32(col("doc_id").cast("string")) % _NUM_FOLDS


def text_bytes() -> Column:
    """Cast ``text`` to binary so that malformed UTF-8 survives the round trip to Python."""
    return col("text").cast("binary").alias("text")


def row_key() -> list[Column]:
    """Return join keys that distinguish documents even if ``doc_id`` is null or duplicated."""
    row_id, row_hash = ROW_KEY
    return [
        coalesce(col("doc_id").cast("bigint"), lit(0)).alias(row_id),
        xxhash64("doc_id", "text").alias(row_hash),
    ]


def document_struct() -> Column:
    """Pack all columns into a ``document`` struct to avoid name collisions with operator columns."""
    return struct("*").alias("document")
