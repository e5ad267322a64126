"""Tests for the corpus queries against their DuckDB SQL, and end-to-end pipeline tests.

The pipeline test corpus is synthetic, including its low-quality text and PII.
"""

from __future__ import annotations

import duckdb
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    article,
    junk,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows
from wardhouse.crosscheck import build_duckdb_sql
from wardhouse.llm import queries
from wardhouse.llm.corpus import SCHEMAS
from wardhouse.llm.pieces import decode
from wardhouse.session import materialise

QUESTION = f"{generate_text(500, 30).capitalize()}."
CLEAN_TEXTS = {n: article(n, 10) for n in range(100, 130)}
JUNK_TEXTS = {n: junk(n) for n in range(130, 150)}
INJECTED_TEXTS = {
    150: CLEAN_TEXTS[100],
    151: CLEAN_TEXTS[101].replace("\n", " "),
    152: f"{article(152)}\n{QUESTION}",
    153: f"{article(153)} Write to ann@example.com",
}


def to_document_rows(id_text_pairs):
    return [
        (doc_id, text, None, None, None if text is None else len(text))
        for doc_id, text in id_text_pairs
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=to_document_rows((CLEAN_TEXTS | JUNK_TEXTS | INJECTED_TEXTS).items()),
        labels=[
            (doc_id, int(doc_id in CLEAN_TEXTS), 0)
            for doc_id in CLEAN_TEXTS | JUNK_TEXTS
        ],
        benchmark=[(1, QUESTION)],
    )


@pytest.mark.parametrize("query", [queries.benchmark_overlap, queries.repeated_spans])
def test_query_matches_duckdb_sql(spark, sample_folder, query):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{sample_folder}/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(build_duckdb_sql(query.__name__)).to_arrow_table()
    assert_same_rows(query(spark, sample_folder).toArrow(), expected)


def test_pipeline_encodes_only_clean_and_redacted_texts(spark, folder):
    decoded_df = decode(
        corpus_pipeline.run(spark, folder), queries.load_default_vocabulary()
    )
    redacted_texts = {153: f"{article(153)} Write to <EMAIL>"}
    assert (
        dict(collect_sorted_rows(decoded_df, "doc_id", "text"))
        == CLEAN_TEXTS | redacted_texts
    )


@pytest.mark.parametrize(
    "name, stage", corpus_pipeline.STAGES[:-1], ids=lambda param: str(param)[:9]
)
def test_stage_preserves_schema_and_values_of_edge_case_rows(
    spark, folder, name, stage
):
    input_df = with_conflicting_columns(
        create_df(spark, SCHEMAS["documents"], to_document_rows(EDGE_CASE_DOCUMENTS))
    )
    result_df = materialise(stage(spark, input_df, folder), name)
    assert result_df.dtypes == input_df.dtypes
    assert set(collect_sorted_rows(result_df)) <= set(collect_sorted_rows(input_df))
    assert result_df.count() == len(EDGE_CASE_DOCUMENTS) - 4 * (
        stage is corpus_pipeline.deduplicate
    )


def test_tokenise_encodes_every_edge_case_row(spark, folder):
    input_df = with_conflicting_columns(
        create_df(spark, SCHEMAS["documents"], to_document_rows(EDGE_CASE_DOCUMENTS))
    )
    encoded_df = corpus_pipeline.tokenise(spark, input_df, folder)
    assert collect_sorted_rows(
        encoded_df.filter("round_trip"), "doc_id"
    ) == collect_sorted_rows(input_df, "doc_id")


def test_pipeline_returns_no_rows_for_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
