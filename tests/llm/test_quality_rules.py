"""Tests for quality metrics (against pure Python) and the line CRF (against brute force)."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    article,
    create_documents_df,
    sort_rows,
    junk,
    generate_text,
    read_table_rows,
    split_words,
)
from tests.support import create_df, collect_sorted_rows
from wardhouse.llm import queries
from wardhouse.llm.corpus import SCHEMAS
from wardhouse.llm.quality_rules import LineCRF, evaluate_documents, train_line_crf
from wardhouse.llm.sequences import PackedSequences

METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
LENGTHS = np.array([3, 0, 7, 1, 7, 4])


def expected_metrics(rows):
    for doc_id, text in rows:
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        repeat_starts = [i for i, window in enumerate(windows) if counts[window] > 1]
        n_repeat_words = len(
            {start + offset for start in repeat_starts for offset in range(8)}
        )
        n_symbols = sum(character in "#*$%&|<>" for character in text or "")
        base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
        n_dup_lines = len(lines) - len(set(lines))
        yield doc_id, len(words), sum(
            map(len, words)
        ), n_symbols, n_dup_lines, n_repeat_words, base_failed


@pytest.fixture(scope="module")
def field(spark):
    rows = [(n, (article if n % 3 else junk)(n)) for n in range(60)]
    labels_df = create_df(
        spark, SCHEMAS["labels"], [(n, int(n % 3 > 0), 0) for n in range(60)]
    )
    return train_line_crf(create_documents_df(spark, rows), labels_df)


@pytest.fixture
def labellings():
    """A random CRF, sequence features, and scores for every possible labelling of each sequence."""
    rng = np.random.default_rng(0)
    crf = LineCRF(rng.normal(size=(3, 2)), rng.normal(size=(2, 2)))
    features = rng.normal(size=(LENGTHS.sum(), 3))

    def score_labelling(sequence, labels):
        transition_score = sum(
            crf.transitions[transition] for transition in pairwise(labels)
        )
        return transition_score + sum(
            row @ crf.weights[:, label] for row, label in zip(sequence, labels)
        )

    sequences = np.split(features, LENGTHS.cumsum()[:-1])
    scores = [
        {
            labels: score_labelling(sequence, labels)
            for labels in product((0, 1), repeat=len(sequence))
        }
        for sequence in sequences
    ]
    return crf, features, scores


def test_viterbi_finds_highest_scoring_labelling(labellings):
    crf, features, scores = labellings
    best_labels = [
        label
        for sequence_scores in scores
        for label in max(sequence_scores, key=sequence_scores.get)
    ]
    assert crf.decode(features, LENGTHS).tolist() == best_labels
    assert best_labels != (features @ crf.weights).argmax(axis=1).tolist()


def test_expectations_match_brute_force_enumeration(labellings):
    crf, features, scores = labellings
    marginals = []
    transition_counts = np.zeros((2, 2))
    for sequence_scores in scores:
        weights = np.exp(list(sequence_scores.values()))
        marginals += list(weights @ np.array(list(sequence_scores)) / weights.sum())
        for labels, weight in zip(sequence_scores, weights / weights.sum()):
            for transition in pairwise(labels):
                transition_counts[transition] += weight
    layout = PackedSequences(LENGTHS)
    actual_marginals, actual_transition_counts = crf.expectations(
        layout.arrange(features), layout
    )
    assert actual_marginals[layout.places, 1] == pytest.approx(marginals)
    assert actual_transition_counts == pytest.approx(transition_counts)


def test_sample_corpus_metrics_are_exact_and_predictions_match_labels(
    spark, larger_folder
):
    rows_by_id = {
        row.doc_id: row for row in queries.line_quality(spark, larger_folder).collect()
    }
    expected = expected_metrics(
        read_table_rows(larger_folder, "documents", "doc_id", "text")
    )
    assert sort_rows(
        row[: len(METRIC_COLUMNS)] for row in rows_by_id.values()
    ) == sort_rows(expected)
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())
    labels = read_table_rows(larger_folder, "labels", "doc_id", "quality")
    is_correct = [
        rows_by_id[doc_id].kept == label
        for doc_id, label in labels
        if not rows_by_id[doc_id].base_failed
    ]
    assert np.mean(is_correct) >= 0.97


def test_metrics_are_exact_for_edge_case_and_boundary_rows(spark, field):
    repeated_text = f"{generate_text(1, 15)} {generate_text(1, 15)}"
    boundary_texts = [
        generate_text(1, 19),
        generate_text(1, 20),
        f"{repeated_text} {generate_text(2, 70)}",
        f"{repeated_text} {generate_text(2, 69)}",
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate([*boundary_texts, "a\na\r\na\n \n \na \n<#>", "ha " * 9], 20),
    ]
    result_df = evaluate_documents(create_documents_df(spark, rows), field)
    assert collect_sorted_rows(result_df, *METRIC_COLUMNS) == sort_rows(
        expected_metrics(rows)
    )


def test_content_share_determines_whether_document_is_kept(spark, field):
    rows = [
        (1, f"{article(70, 8)}\n\n{junk(71, 3)}"),
        (2, f"{junk(72, 8)}\n{article(73, 4)}"),
    ]
    result_df = evaluate_documents(
        create_documents_df(spark, [*rows, (3, None)]), field
    )
    assert collect_sorted_rows(result_df, "doc_id", "boilerplate_lines", "kept") == [
        (1, [9, 10, 11], True),
        (2, list(range(8)), False),
        (3, [], False),
    ]


def test_content_between_boilerplate_lines_is_not_misclassified(spark, field):
    lines = [line for n in range(80, 86) for line in (article(n, 1), "BUY!! NOW!!")]
    result_df = evaluate_documents(
        create_documents_df(spark, [(1, "\n".join(lines))]), field
    )
    assert collect_sorted_rows(result_df, "boilerplate_lines", "kept") == [
        ([1, 3, 5, 7, 9, 11], True)
    ]


def test_untrained_crf_labels_every_line_as_content(spark):
    untrained = train_line_crf(
        create_documents_df(spark, []), create_df(spark, SCHEMAS["labels"], [])
    )
    result_df = evaluate_documents(
        create_documents_df(spark, [(1, junk(1))]), untrained
    )
    assert collect_sorted_rows(result_df, "content_share", "kept") == [(1, True)]
    assert evaluate_documents(create_documents_df(spark, []), untrained).isEmpty()
