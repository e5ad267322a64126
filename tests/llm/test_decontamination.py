"""Tests for benchmark overlap detection against a brute-force sliding-window search."""

from __future__ import annotations

import re

import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    sort_rows,
    lower,
    generate_text,
)
from tests.support import create_df, collect_sorted_rows
from wardhouse.llm.corpus import SCHEMAS
from wardhouse.llm.decontamination import (
    remove_overlaps,
    drop_contaminated,
    find_overlaps,
)
from wardhouse.llm.words import TokenizedTexts

QUESTION = generate_text(100, 13)
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (9, QUESTION),
    (10, f"{QUESTION} {generate_text(101, 7)}"),
    (11, "Straße, 李𝒜!"),
    (12, "..."),
    (13, None),
    (None, "nameless item"),
]
ROWS = [
    *EDGE_CASE_DOCUMENTS,
    (20, f"{generate_text(20, 247)} {QUESTION}"),
    (21, f"{generate_text(21, 248)} {QUESTION}"),
    (22, f"{QUESTION} {generate_text(101, 7)}".upper().replace(" ", " -_\n")),
    (23, QUESTION.rpartition(" ")[0]),
    (24, "A nameless"),
    (25, "item, and a nameless item"),
]


def expected_rows():
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    for doc_id, text in ROWS:
        doc_words, hit_positions, matched_ids = tokenize(text), set(), set()
        for item_id, item_words in (
            (item_id, tokenize(item))
            for item_id, item in BENCHMARK_ITEMS
            if tokenize(item)
        ):
            for window in (
                item_words[i : i + 13] for i in range(max(len(item_words) - 12, 1))
            ):
                for start in (
                    i
                    for i in range(len(doc_words))
                    if doc_words[i : i + len(window)] == window
                ):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
        item_ids = sorted(str(item_id) for item_id in matched_ids - {None})
        yield doc_id, len(doc_words), len(hit_positions), item_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(doc_words)


@pytest.fixture
def benchmark(spark):
    return create_df(spark, SCHEMAS["benchmark"], BENCHMARK_ITEMS)


def collect_overlaps(spark, benchmark, **options):
    overlaps_df = find_overlaps(
        create_documents_df(spark, ROWS, partitions=1), benchmark, **options
    )
    return collect_sorted_rows(overlaps_df.drop("spans"))


def test_overlaps_match_brute_force_search(spark, benchmark):
    assert collect_overlaps(spark, benchmark) == sort_rows(expected_rows())


def test_shards_benchmark_exceeding_broadcast_limit(spark, benchmark):
    assert collect_overlaps(spark, benchmark, max_broadcast_bytes=1000) == sort_rows(
        expected_rows()
    )
    with pytest.raises(ValueError, match="max_broadcast_bytes"):
        collect_overlaps(spark, benchmark, max_broadcast_bytes=10)


def test_deduplicates_items_and_windows_before_broadcast(spark):
    benchmark_df = create_df(
        spark, SCHEMAS["benchmark"], [(1, "la " * 5000), *[(2, QUESTION)] * 1000]
    )
    input_df = create_documents_df(
        spark, [(1, "la " * 20), (2, QUESTION), (3, "la la")]
    )
    overlaps_df = find_overlaps(input_df, benchmark_df, max_broadcast_bytes=1000)
    expected = [(1, 20, ["1"]), (2, 13, ["2"]), (3, 0, [])]
    assert collect_sorted_rows(overlaps_df, "doc_id", "n_hit", "item_ids") == expected


def test_hash_collisions_do_not_cause_false_positives(spark, benchmark, monkeypatch):
    original_hashes = TokenizedTexts.hashes
    monkeypatch.setattr(
        TokenizedTexts, "hashes", lambda self, width: original_hashes(self, width) >> 60
    )
    assert collect_overlaps(spark, benchmark) == sort_rows(expected_rows())


def test_only_contaminated_documents_are_dropped(spark, benchmark):
    input_df = create_documents_df(spark, ROWS)
    clean_df = input_df.filter("(doc_id IN (5, 20, 22, 25)) IS NOT TRUE")
    assert collect_sorted_rows(
        drop_contaminated(input_df, benchmark)
    ) == collect_sorted_rows(clean_df)


def test_removes_overlapping_spans_from_text(spark, benchmark):
    input_df = create_documents_df(
        spark, [(1, f"Before:\n{QUESTION}? After."), (2, "Clean. "), (3, None)]
    )
    result_df = remove_overlaps(input_df, benchmark)
    assert result_df.columns == input_df.columns
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        (1, "Before:\nAfter."),
        (2, "Clean. "),
        (3, None),
    ]


def test_empty_tables(spark, benchmark):
    assert find_overlaps(create_documents_df(spark, []), benchmark).isEmpty()
    assert drop_contaminated(
        create_documents_df(spark, ROWS), benchmark.limit(0)
    ).count() == len(ROWS)
