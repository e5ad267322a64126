"""Test operators that avoid all-pairs comparisons against brute-force Python implementations."""

from __future__ import annotations

from collections import Counter
from datetime import date
from itertools import combinations, pairwise
from random import Random

import pytest

from tests.support import create_df, collect_sorted_rows
from wardhouse.operators.components import connected_components
from wardhouse.operators.periods import (
    count_overlaps,
    count_events_in_spans,
    fill_missing_days,
)
from wardhouse.operators.similarity import find_pairs_within_one_edit

pytestmark = pytest.mark.usefixtures("as_if_large")


def edit_distance(left, right):
    if not left or not right:
        return len(left + right)
    if left[0] == right[0]:
        return edit_distance(left[1:], right[1:])
    suffix_pairs = (left[1:], right), (left, right[1:]), (left[1:], right[1:])
    return 1 + min(edit_distance(*pair) for pair in suffix_pairs)


def test_finds_pairs_within_one_edit(spark):
    rng = Random(1)
    texts = ["".join(rng.choices("ab𝒜", k=rng.randrange(5))) for _ in range(100)] + [
        "ab"
    ] * 40
    rows = [(row_id, rng.choice("xy"), text) for row_id, text in enumerate(texts)]
    expected = [
        (a[0], b[0], distance)
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and (distance := edit_distance(a[2], b[2])) <= 1
    ]
    people_df = create_df(spark, "id bigint, zip string, name string", rows)
    pairs_df = find_pairs_within_one_edit(people_df, "id", "zip", "name", tile_rows=7)
    assert collect_sorted_rows(pairs_df, "low.id", "high.id", "distance") == expected


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = Random(2).sample(range(100, 400), 300)
    star = [(900, leaf) for leaf in range(500, 700)]
    edges_df = create_df(
        spark, "a bigint, b bigint", [*pairwise(chain), *star, *star, (7, 7)]
    )
    expected = [(node, 100) for node in range(101, 400)]
    expected += [(node, 500) for node in (*range(501, 700), 900)]
    assert collect_sorted_rows(connected_components(edges_df)) == expected


def test_counts_overlapping_spans(spark):
    rng = Random(3)
    spans = Counter(
        (rng.randrange(2), start, start + rng.randint(1, 4))
        for start in rng.choices(range(30), k=120)
    )
    expected = []
    for key, start, end in sorted(spans):
        overlap_count = sum(
            n for (k, s, e), n in spans.items() if k == key and s < end and start < e
        )
        expected.append((key, start, end, overlap_count - 1))
    spans_df = create_df(
        spark, "key int, s int, e int, n int", [(*span, n) for span, n in spans.items()]
    )
    actual_df = count_overlaps(spans_df, "s", "e", "n", {"others": ["key"]})
    assert collect_sorted_rows(actual_df.drop("n")) == expected


def test_counts_events_within_spans(spark):
    rng = Random(4)
    starts = rng.choices(range(50), k=80)
    spans = {(rng.randrange(3), start, start + rng.randrange(6)) for start in starts}
    events = [(rng.randrange(2), rng.randrange(50), event_id) for event_id in range(60)]
    expected = []
    for key, start, end in sorted(spans):
        matches = [
            (ts, event_id)
            for k, ts, event_id in events
            if k == key and start <= ts <= end
        ]
        if matches:
            expected.append((key, start, end, len(matches), min(matches)[1]))
    actual_df = count_events_in_spans(
        create_df(spark, "key int, s int, e int", spans),
        create_df(spark, "key int, at int, id bigint", events),
        *("key", "s", "e", "at", "id"),
    )
    assert collect_sorted_rows(actual_df) == expected


def test_fills_missing_days_only_within_per_key_date_range(spark):
    rows = [
        ("a", date(2024, 2, 28), 1),
        ("a", date(2024, 3, 1), 2),
        ("b", date(2024, 1, 1), 3),
    ]
    filled_df = fill_missing_days(
        create_df(spark, "key string, day date, n int", rows), "key", "day"
    )
    assert collect_sorted_rows(filled_df) == [
        rows[0],
        ("a", date(2024, 2, 29), None),
        *rows[1:],
    ]
