"""Test repeated span removal against a brute-force count of every n-gram."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    sort_rows,
    generate_text,
    split_words,
)
from tests.support import collect_sorted_rows
from wardhouse.llm.substrings import remove_repeated_spans
from wardhouse.llm.words import TokenizedTexts


def expected_rows(rows, window):
    def get_ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(split_words(text))
    )
    for doc_id, text in rows:
        words = split_words(text)
        starts = [i for i, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        yield doc_id, len(words), len(removed_indices), remaining_words


def assert_matches_reference(spark, rows, window):
    cleaned_rows = remove_repeated_spans(
        create_documents_df(spark, rows), window
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in cleaned_rows
    ]
    assert sort_rows(actual) == sort_rows(expected_rows(rows, window))


def test_handles_edge_case_documents_and_spans_near_window_size(spark):
    passages = {length: generate_text(length, length) for length in (34, 35, 36, 400)}
    rows = [
        (
            100 * length + copy,
            f"{generate_text(1000 * length + copy, 20 * copy)}\n{passage} end{copy}",
        )
        for length, passage in passages.items()
        for copy in range(2)
    ]
    repetitive_rows = [
        (20, "la " * 35),
        (21, "lo " * 36),
        (22, f"{generate_text(22, 9)} " * 12),
    ]
    assert_matches_reference(spark, EDGE_CASE_DOCUMENTS + rows + repetitive_rows, 35)


@pytest.mark.parametrize("window", [1, 4, 9])
def test_handles_highly_branched_graph_from_small_vocabulary(spark, window):
    rng = random.Random(window)
    vocabulary = [f"w{i}" for i in range({1: 900, 4: 6, 9: 2}[window])]
    rows = [
        (n, " ".join(rng.choices(vocabulary, k=rng.randrange(40)))) for n in range(40)
    ]
    assert_matches_reference(spark, rows, window)


def test_handles_frequent_span_and_large_duplicate_group(spark, as_if_large):
    shared_span_rows = [
        (n, f"{generate_text(n, 30)} {generate_text(0, 50)} {generate_text(-n, n % 7)}")
        for n in range(1, 200)
    ]
    assert_matches_reference(
        spark,
        shared_span_rows + [(n, generate_text(999, 80)) for n in range(200, 300)],
        35,
    )


def test_hash_collisions_do_not_remove_unique_text(spark, monkeypatch):
    original_hashes = TokenizedTexts.hashes
    monkeypatch.setattr(
        TokenizedTexts,
        "hashes",
        lambda words, width: original_hashes(words, width) >> 50,
    )
    rows = [
        (n, f"{generate_text(n, 200)} {generate_text(100 + n // 2, 12)}")
        for n in range(30)
    ]
    assert_matches_reference(spark, rows, 3)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, " Keep\tthis: x y  z\nand\n\nthis "), (2, "Here x y z"), (3, None)]
    cleaned_df = remove_repeated_spans(create_documents_df(spark, rows), window=3)
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "spans") == [
        (1, " Keep\tthis: and\n\nthis ", [(2, 5)]),
        (2, "Here ", [(1, 4)]),
        (3, None, []),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(create_documents_df(spark, [])).isEmpty()
