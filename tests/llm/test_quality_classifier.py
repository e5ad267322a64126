"""Tests for the byte-level quality classifier: gradients, full-text coverage, held-out accuracy."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    article,
    create_documents_df,
    junk,
    read_table_rows,
    write_corpus,
)
from tests.support import create_df, collect_sorted_rows
from wardhouse.llm import queries
from wardhouse.llm.corpus import SCHEMAS
from wardhouse.llm.quality_classifier import (
    ByteNetwork,
    Chunks,
    drop_low_quality,
    fit_network,
    score_quality,
    train_classifier,
)
from wardhouse.llm.training import LabelledExamples, sample_labelled_documents


@pytest.fixture(scope="module")
def network():
    texts = [generate(seed) for seed in range(40) for generate in (article, junk)]
    return fit_network(
        LabelledExamples(pa.array(texts), np.arange(80) % 2 == 0), steps=60
    )


def test_classifies_held_out_documents_accurately(spark, larger_folder):
    labels = dict(read_table_rows(larger_folder, "labels", "doc_id", "quality"))
    scores = queries.quality_scores(spark, larger_folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scores
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scores)
    eval_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) >= 0.95


def test_held_out_labels_and_other_columns_do_not_leak_into_scores(
    spark, tmp_path_factory
):
    def compute_scores(flip):
        rows = [
            (n, (junk if n % 3 else article)(n), str(flip), str(flip), n)
            for n in range(30)
        ]
        flip_mask = [flip and zlib.crc32(b"%d" % n) % 5 == 0 for n in range(30)]
        labels = [(n, int((n % 3 == 0) != flip_mask[n]), int(flip)) for n in range(30)]
        folder = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=rows, labels=labels
        )
        return dict(
            collect_sorted_rows(
                queries.quality_scores(spark, folder), "doc_id", "score"
            )
        )

    assert compute_scores(True) == pytest.approx(compute_scores(False), abs=1e-12)


def test_gradients_agree_with_finite_differences(network):
    rng = np.random.default_rng(1)
    network = ByteNetwork(*(rng.normal(0, 0.3, param.shape) for param in network))
    texts = pa.array([article(1)[:100], junk(1)[:128]])
    labels = np.array([True, False])
    gradients = network.gradients(Chunks(texts).take(slice(None)), labels)

    def compute_loss(name, delta):
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        return -np.log(abs(~labels - perturbed.probabilities(texts))).mean()

    for name, gradient in zip(network._fields, gradients, strict=True):
        step = rng.normal(0, 1e-7, getattr(network, name).shape)
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert np.sum(gradient * step) == pytest.approx(central_difference, rel=1e-4)


@pytest.mark.parametrize("length", [4, 127, 128, 129, 248, 249, 1000])
def test_chunks_cover_every_four_byte_window(length):
    text = np.random.default_rng(length).bytes(length)
    chunks = Chunks(pa.array([text])).take(slice(None)).T
    windows = {
        tuple(chunk[i : i + 4]) for chunk in chunks.tolist() for i in range(len(chunk))
    }
    assert all(tuple(text[i : i + 4]) in windows for i in range(length - 3))


def test_score_reflects_full_text_not_just_prefix(network):
    texts = [article(50, 100) + junk(51, 2000), junk(51, 100) + article(50, 2000)]
    assert (network.probabilities(pa.array(texts)) >= 0.3).tolist() == [False, True]


def test_edge_case_scores_match_single_text_inference(spark, network):
    scores = collect_sorted_rows(
        score_quality(create_documents_df(spark, EDGE_CASE_DOCUMENTS), network), "score"
    )
    expected = [
        network.probabilities(pa.array([text or ""]))[0]
        for _, text in EDGE_CASE_DOCUMENTS
    ]
    assert [score for (score,) in scores] == pytest.approx(sorted(expected))
    assert all(0 <= score <= 1 for score in expected)


def test_filter_keeps_high_quality_rows_unchanged(spark, network):
    input_df = create_documents_df(
        spark, [(1, article(60)), (2, junk(61)), (3, junk(62))]
    )
    assert collect_sorted_rows(
        drop_low_quality(input_df, network, 0.3)
    ) == collect_sorted_rows(input_df.filter("doc_id = 1"))


def test_untrained_classifier_scores_one_half_and_handles_empty_input(spark):
    input_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    labels = [(1, 1, 0), (4, None, 0), (None, 0, 0)]
    untrained = train_classifier(input_df, create_df(spark, SCHEMAS["labels"], labels))
    assert set(collect_sorted_rows(score_quality(input_df, untrained), "score")) == {
        (0.5,)
    }
    assert score_quality(create_documents_df(spark, []), untrained).isEmpty()


def test_sample_respects_example_and_byte_limits_regardless_of_partitioning(spark):
    rows = [(n, f"{n:0100d}") for n in range(100)]
    labels_df = create_df(spark, SCHEMAS["labels"], [(n, n % 2, 0) for n in range(200)])
    count_limited = sample_labelled_documents(
        create_documents_df(spark, rows), labels_df, max_examples=30, max_bytes=10_000
    )
    byte_limited = sample_labelled_documents(
        create_documents_df(spark, rows[::-1], 5), labels_df, 30, max_bytes=2050
    )
    assert (len(count_limited.texts), byte_limited.texts) == (
        30,
        count_limited.texts[:20],
    )
    assert count_limited.good.tolist() == [
        int(text) % 2 == 1 for text in count_limited.texts.to_pylist()
    ]


def test_sample_deduplicates_by_doc_id(spark):
    rows = [(n, f"text {n}") for n in range(10)]
    duplicates = [(n, f"text {n} again {i % 7}") for n in range(3) for i in range(100)]
    labels_df = create_df(spark, SCHEMAS["labels"], [(n, n % 2, 0) for n in range(10)])
    sample = sample_labelled_documents(
        create_documents_df(spark, rows + duplicates), labels_df, 10, max_bytes=10_000
    )
    assert sorted(sample.texts.to_pylist()) == [text.encode() for _, text in rows]


def test_detects_repetition_of_unseen_words():
    def repeat_words(text):
        return " ".join(word for word in text.split()[:12] for _ in range(9))

    texts = [
        text
        for seed in range(10)
        for text in (article(seed), repeat_words(article(seed)))
    ]
    network = fit_network(
        LabelledExamples(pa.array(texts), np.arange(20) % 2 == 0), steps=60
    )
    unseen_text = "Zwölf Boxkämpfer jagen Viktor quer über den großen Sylter Deich, quick as a lynx."
    scores = network.probabilities(pa.array([unseen_text, repeat_words(unseen_text)]))
    assert (scores >= 0.3).tolist() == [True, False]
