"""Queries that run each operator with its production settings on a folder of corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from wardhouse.llm.corpus import fold_id, read_documents, read_table
from wardhouse.llm.decontamination import find_overlaps
from wardhouse.llm.language_model import score_documents, train_language_model
from wardhouse.llm.pieces import encode
from wardhouse.llm.pii import detect_pii
from wardhouse.llm.quality_classifier import score_quality, train_classifier
from wardhouse.llm.quality_rules import evaluate_documents, train_line_crf
from wardhouse.llm.simhash import find_near_duplicate_groups
from wardhouse.llm.substrings import remove_repeated_spans
from wardhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    extract_page_links,
    create_rules_df,
)
from wardhouse.llm.vocabulary import Vocabulary
from wardhouse.llm.warc import (
    list_records,
    build_page_records,
    read_archives,
    write_archives,
)
from wardhouse.session import create_scratch_folder

QUALITY_THRESHOLD = 0.3
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

_HELD_OUT_LABELS, _HELD_OUT_TEXTS = 0, 1
_PAGE_CHUNK_BYTES = 64 << 10
_COUNTED_PII_TYPES = ("email", "ip", "card", "phone")


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the training labels, excluding the one fold in five that is held out for testing."""
    return read_table(spark, folder, "labels").filter(fold_id() != _HELD_OUT_LABELS)


def load_default_vocabulary(folder: str | None = None) -> Vocabulary:
    """The model ``piece_bpe_32k.model`` of a folder, by default the one in ``TOKENIZER_DIR``."""
    return Vocabulary(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, then read back each page's record."""
    archive_dir = create_scratch_folder(spark, "archives")
    records = build_page_records(
        read_table(spark, folder, "pages"), chunk_bytes=_PAGE_CHUNK_BYTES
    )
    write_archives(records, archive_dir)
    return list_records(read_archives(spark, archive_dir, _PAGE_CHUNK_BYTES))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_documents(spark, folder), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked, using the rules for its URL or its aliases."""
    pages = read_table(spark, folder, "pages")
    return classify_urls(
        pages, create_rules_df(spark, URL_RULES), extract_page_links(pages)
    )


def best_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's piece ids and its three next-best segmentations."""
    return encode(read_documents(spark, folder), load_default_vocabulary(), n_best=4)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document's benchmark contamination: overlapping words and matched items."""
    benchmark = read_table(spark, folder, "benchmark")
    return find_overlaps(
        read_documents(spark, folder), benchmark, window=13, percent=5
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train the quality classifier on the training labels and score every document."""
    labels = read_training_labels(spark, folder)
    network = train_classifier(read_table(spark, folder, "documents"), labels)
    return score_quality(read_documents(spark, folder), network).select(
        "doc_id",
        fold_id().eqNullSafe(_HELD_OUT_LABELS).alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition metrics, boilerplate lines and ``kept`` flag."""
    crf = train_line_crf(
        read_table(spark, folder, "documents"), read_training_labels(spark, folder)
    )
    metrics_df = evaluate_documents(read_documents(spark, folder), crf)
    detail_cols = ["content_share", "boilerplate_lines"]
    return metrics_df.select(*metrics_df.drop(*detail_cols).columns, *detail_cols)


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated spans; return per-document word counts and a hash of the remaining text."""
    whitespace_pattern = r"[\t-\r][ \t-\r]*| [ \t-\r]+"
    normalised = trim(
        regexp_replace(coalesce("text", lit("")), whitespace_pattern, " ")
    )
    cleaned_df = remove_repeated_spans(read_documents(spark, folder), window=35)
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", sha2(normalised, 256).alias("kept_sha256")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash for the four main PII types."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        formatted = transform(
            spans, lambda span: concat_ws(":", *(span[name] for name in fields))
        )
        return array_join(formatted, ",")

    return detect_pii(read_documents(spark, folder)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in _COUNTED_PII_TYPES
        ),
        sha2(format_spans(filter_spans(*_COUNTED_PII_TYPES)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 80% of the corpus."""
    documents = read_documents(spark, folder)
    is_held_out = fold_id().eqNullSafe(_HELD_OUT_TEXTS)
    model = train_language_model(documents.filter(~is_held_out))
    return score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.lexicon.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )
