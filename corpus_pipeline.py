"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate, redact, encode.

Each stage takes a Spark session, the previous stage's output, and the directory of corpus tables.
All stages except the last preserve their input columns, regardless of column names or null values.
Every stage processes texts in full, without truncation, and returns an empty DataFrame for empty
input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wardhouse.llm.corpus import read_documents, read_table
from wardhouse.llm.decontamination import drop_contaminated
from wardhouse.llm.pieces import encode
from wardhouse.llm.pii import redact_pii
from wardhouse.llm.quality_classifier import drop_low_quality, train_classifier
from wardhouse.llm.queries import (
    QUALITY_THRESHOLD,
    load_default_vocabulary,
    read_training_labels,
)
from wardhouse.llm.simhash import drop_near_duplicates
from wardhouse.session import materialise, releasing_shuffles


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``.

    Null text is scored as empty text, and duplicate rows are kept or dropped together. Documents
    scoring exactly the threshold are kept. If no document is labelled, all are kept.
    """
    network = train_classifier(docs, read_training_labels(spark, sf_dir))
    return drop_low_quality(docs, network, QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates.

    Null and empty texts form one group. Only one row is kept among exact duplicates or id ties.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window=13, percent=5
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute ``n_chars``.

    All rows are kept, including duplicates. Null text stays null and has a null ``n_chars``.
    """
    return redact_pii(docs).withColumn("n_chars", length("text").cast("bigint"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as piece ids, with its three next-best segmentations.

    Returns one row per input row, including duplicates. Null and empty texts have no ids.
    """
    return encode(docs, load_default_vocabulary(), n_best=4)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact),
    ("sentencepiece_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each output as Parquet."""
    docs = read_documents(spark, sf_dir)
    with releasing_shuffles(spark):
        for name, stage in STAGES:
            docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
