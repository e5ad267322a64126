"""Tests for n-best segmentation against brute-force enumeration and SentencePiece."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    sort_rows,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from wardhouse.llm import queries
from wardhouse.llm import vocabulary as vocabularies
from wardhouse.llm.pieces import decode, encode, explode_segmentations
from wardhouse.llm.vocabulary import SCORE_UNIT, Vocabulary

# Protobuf overrides appended to a model file: set the type to unigram, and remove extra whitespace.
AS_UNIGRAM = b"\x12\x02\x18\x01"
SQUEEZING = b"\x1a\x02\x20\x01"


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return Vocabulary(str(model_file))


def all_segmentations(text, model):
    if not text:
        yield []
    for end in range(1, len(text) + 1):
        prefix_ids = [model.piece_to_id(text[:end])]
        if prefix_ids == [model.unk_id()]:
            prefix_ids = [
                model.piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()
            ] * (end == 1)
        if prefix_ids:
            yield from (
                prefix_ids + suffix_ids
                for suffix_ids in all_segmentations(text[end:], model)
            )


@pytest.mark.parametrize("n_best", [1, 2, 4, 40])
def test_returns_n_best_segmentations_in_score_order(
    spark, model_file, vocabulary, n_best
):
    model = SentencePieceProcessor(model_file=str(model_file))
    texts = [
        "a",
        "unlikely",
        "to be, or",
        "aaaaaaa",
        "a a a a a",
        "  é\n𝒜 李",
        "7\t",
        "on, on; on",
    ]
    rows = collect_sorted_rows(
        explode_segmentations(
            encode(create_documents_df(spark, enumerate(texts)), vocabulary, n_best)
        )
    )
    for doc_id, text in enumerate(texts):
        segmentations = all_segmentations(f" {text}".replace(" ", "▁"), model)
        all_scores = {
            tuple(ids): vocabulary.scores[ids].sum() * SCORE_UNIT
            for ids in segmentations
        }
        actual_scores = {
            tuple(ids): score
            for row_doc_id, _, score, ids in rows
            if row_doc_id == doc_id
        }
        assert (
            list(actual_scores.values())
            == sorted(all_scores.values(), reverse=True)[:n_best]
        )
        assert actual_scores.items() <= all_scores.items()


def test_scores_match_sentencepiece_on_same_lattice(spark, model_file, monkeypatch):
    monkeypatch.setattr(
        vocabularies, "_log_probabilities", lambda raw_scores: raw_scores
    )
    model = SentencePieceProcessor(model_proto=model_file.read_bytes() + AS_UNIGRAM)
    text = "Tokenisers segment unfamiliar words, wie Größenwahn, in many ways."
    encoded_df = encode(
        create_documents_df(spark, [(1, text)]), Vocabulary(str(model_file)), n_best=12
    )
    expected = [
        sum(model.get_score(ids)) for ids in model.nbest_encode(text, nbest_size=12)
    ]
    assert [
        score
        for _, score in collect_sorted_rows(
            explode_segmentations(encoded_df), "rank", "score"
        )
    ] == expected


def test_sentencepiece_decodes_the_sample_corpus(spark, sample_folder, model_file):
    model = SentencePieceProcessor(model_file=str(model_file))
    encoded = queries.best_segmentations(spark, sample_folder).collect()
    assert all(row.round_trip and len(row.alternatives) == 3 for row in encoded)
    decoded = [(row.doc_id, model.decode(row.ids)) for row in encoded]
    assert sorted(decoded) == sorted(
        read_table_rows(sample_folder, "documents", "doc_id", "text")
    )


def test_all_segmentations_of_edge_case_rows_round_trip(spark, vocabulary):
    rows = [*EDGE_CASE_DOCUMENTS, (20, "ab" * 10_000), (21, " " * 3000)]
    encoded_df = encode(create_documents_df(spark, rows), vocabulary, n_best=3)
    decoded_df = decode(
        with_conflicting_columns(
            explode_segmentations(encoded_df).select("doc_id", "ids")
        ),
        vocabulary,
    )
    expected = [(doc_id, text or "") for doc_id, text in rows]
    assert collect_sorted_rows(encoded_df, "doc_id", "round_trip") == sort_rows(
        (row[0], True) for row in rows
    )
    assert set(collect_sorted_rows(decoded_df, "doc_id", "text")) == set(expected)


def test_encoding_is_independent_of_batching(spark, vocabulary):
    def collect_encoded_rows(partitions):
        return collect_sorted_rows(
            encode(
                create_documents_df(spark, EDGE_CASE_DOCUMENTS[:-1], partitions),
                vocabulary,
            )
        )

    assert collect_encoded_rows(1) == collect_encoded_rows(11)


def test_decode_handles_null_special_and_invalid_ids(spark, vocabulary):
    lead_byte_id = int(vocabulary.byte_ids[0xE2])
    rows = enumerate([None, [], [1, 2], [None, 32_000, -1], [lead_byte_id]])
    decoded_df = decode(create_df(spark, "n int, ids array<int>", rows), vocabulary)
    assert collect_sorted_rows(decoded_df, "n", "text") == list(
        enumerate([None, "", "", "⁇  ⁇  ⁇ ", "\ufffd"])
    )


def test_rejects_model_that_normalises_text(model_file, tmp_path):
    (tmp_path / "lossy.model").write_bytes(model_file.read_bytes() + SQUEEZING)
    with pytest.raises(ValueError, match="normalises"):
        Vocabulary(str(tmp_path / "lossy.model"))


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert decode(
        encode(create_documents_df(spark, []), vocabulary), vocabulary
    ).isEmpty()
