"""Tests for language model counts (against pure Python) and likelihoods (against brute force)."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import pairwise, product

import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    sort_rows,
    lower,
    generate_text,
    read_table_rows,
    split_words,
)
from tests.support import collect_sorted_rows
from wardhouse.llm import queries
from wardhouse.llm.language_model import score_documents, train_language_model

BILINGUAL_DOCUMENTS = [
    (n, generate_text(n, 80).replace("a", "ä" if n % 2 else "a")) for n in range(60)
]


def tokenize(text):
    return [*split_words(lower(text)), None]


def assert_unigram_scores(scores_df, train_rows, eval_rows):
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text in eval_rows:
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), base_score)
        )
    actual = collect_sorted_rows(
        scores_df, "doc_id", "n_tokens", "n_known", "base_score"
    )
    assert actual == [
        (*row[:3], pytest.approx(row[3], rel=1e-10)) for row in sort_rows(expected)
    ]
    return counts.total()


def test_sample_corpus_counts_are_exact_and_model_beats_unigram_baseline(
    spark, larger_folder
):
    rows = read_table_rows(larger_folder, "documents", "doc_id", "text")
    train_rows = [row for row in rows if zlib.crc32(b"%d" % row[0]) % 5 != 1]
    scores_df = queries.language_model_scores(spark, larger_folder)
    n_train_tokens = assert_unigram_scores(scores_df, train_rows, rows)
    held_out_df = scores_df.filter("held_out")
    gain_expr = "sum(score - base_score) / sum(n_tokens)"
    agg_exprs = ["count(*)", "collect_set(train_tokens)", f"{gain_expr} > 0.2"]
    assert collect_sorted_rows(held_out_df, *agg_exprs) == [
        (len(rows) - len(train_rows), [n_train_tokens], True)
    ]


@pytest.mark.parametrize("broadcast_tokens", [0, 40])
def test_counts_are_exact_for_tokens_beyond_broadcast_limit(
    spark, as_if_large, broadcast_tokens
):
    train_rows = [*EDGE_CASE_DOCUMENTS, (20, f"{'long' * 30} " * 9)]
    eval_rows = [*train_rows, (21, "ONE unseen " * 500)]
    model = train_language_model(
        create_documents_df(spark, train_rows),
        passes=1,
        max_broadcast_tokens=broadcast_tokens,
    )
    assert len(model.lexicon.frequent.value[0]) <= broadcast_tokens
    scores_df = score_documents(create_documents_df(spark, eval_rows), model)
    assert_unigram_scores(scores_df, train_rows, eval_rows)
    assert all(
        -math.inf < score < 0 for (score,) in collect_sorted_rows(scores_df, "score")
    )


def test_score_matches_likelihood_summed_over_all_state_paths(spark):
    train_rows = [
        (1, "a b a b a b c"),
        (2, "a a b d d"),
        *((n, "") for n in range(3, 7)),
    ]
    model = train_language_model(
        create_documents_df(spark, train_rows), states=3, passes=2
    )
    start_probs, transitions, emissions = model.chain
    # The end token, a and b each have a symbol. c, d and unseen tokens split the fourth 3:5:1.
    token_emissions = {None: emissions[0], "a": emissions[1], "b": emissions[2]}
    token_emissions |= {
        token: emissions[3] * weight / 9
        for token, weight in {"c": 3, "d": 5, "new": 1}.items()
    }
    assert sum(token_emissions.values()) == pytest.approx([1, 1, 1])

    def compute_likelihood(tokens):
        return sum(
            start_probs[path[0]]
            * math.prod(transitions[transition] for transition in pairwise(path))
            * math.prod(
                token_emissions[token][state] for token, state in zip(tokens, path)
            )
            for path in product(range(3), repeat=len(tokens))
        )

    texts = ["a b d new c a", None, "b b"]
    scores = collect_sorted_rows(
        score_documents(create_documents_df(spark, enumerate(texts)), model),
        "doc_id",
        "score",
    )
    expected = [math.log10(compute_likelihood(tokenize(text))) for text in texts]
    assert [score for _, score in scores] == pytest.approx(expected, rel=1e-10)


def test_more_passes_increase_likelihood_regardless_of_partitioning(spark):
    def train_and_score(passes, partitions):
        corpus_df = create_documents_df(spark, BILINGUAL_DOCUMENTS, partitions)
        model = train_language_model(corpus_df, states=2, passes=passes)
        return collect_sorted_rows(score_documents(corpus_df, model), "sum(score)")[0][
            0
        ]

    four_pass_score = train_and_score(4, partitions=5)
    assert (
        train_and_score(1, partitions=5)
        < four_pass_score
        == pytest.approx(train_and_score(4, partitions=1), rel=1e-10)
    )


def test_empty_tables(spark):
    model = train_language_model(create_documents_df(spark, []), passes=1)
    scores_df = score_documents(create_documents_df(spark, [(1, "any words")]), model)
    assert collect_sorted_rows(scores_df) == [(1, 3, 0, 0, pytest.approx(0))]
    assert score_documents(create_documents_df(spark, []), model).isEmpty()
