"""Test SimHash grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    sort_rows,
    lower,
    generate_text,
    read_table_rows,
    split_words,
)
from tests.support import create_df, collect_sorted_rows
from wardhouse.llm import queries, simhash
from wardhouse.operators.components import connected_components


def reference_fingerprint(text):
    words = split_words(lower(text))
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def group_fingerprints(fingerprints, max_distance=4):
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(groups, 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_distance and right not in groups[left]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def expected_rows(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = group_fingerprints(value for _, value in fingerprints)
    for doc_id, value in fingerprints:
        members = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in groups[value]
        ]
        min_id = min(
            (member_id for member_id in members if member_id is not None), default=None
        )
        yield doc_id, f"{value:016x}", min_id, len(members)


def test_sample_corpus_groups_match_brute_force(spark, sample_folder):
    expected = expected_rows(
        read_table_rows(sample_folder, "documents", "doc_id", "text")
    )
    assert collect_sorted_rows(
        queries.simhash_groups(spark, sample_folder)
    ) == sort_rows(expected)


def test_groups_edge_case_documents(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (10, "ONE"), (11, "a b c"), (12, "a b c d e")]
    groups_df = simhash.find_near_duplicate_groups(create_documents_df(spark, rows))
    hex_expr = "lower(lpad(hex(fingerprint), 16, '0'))"
    actual = collect_sorted_rows(
        groups_df, "doc_id", hex_expr, "component_id", "component_size"
    )
    assert actual == sort_rows(expected_rows(rows))


@pytest.mark.parametrize(
    "distance, key_bytes, block_size",
    [(4, 3, 1024), (4, 1, 1024), (4, 4, 16), (6, 3, 16)],
)
def test_spanning_edges_preserve_components_with_chains_and_skewed_buckets(
    spark, as_if_large, monkeypatch, distance, key_bytes, block_size
):
    monkeypatch.setattr(simhash, "_LINKS_AT_ONCE", 300)
    rng, fingerprints = random.Random(distance), []
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(15):
            # Flip each bit in a different byte, which is the worst case for the index.
            for position in rng.sample(
                range(8), rng.choice([distance] * 3 + [distance + 1])
            ):
                value ^= 1 << 8 * position + rng.randrange(8)
            fingerprints.append(value - 2**63)
    fingerprints += [rng.getrandbits(24) for _ in range(200)]
    df = create_df(spark, "fingerprint bigint", zip(fingerprints))
    components_df = connected_components(
        simhash.find_spanning_edges(df, distance, key_bytes, block_size)
    )
    expected = [
        (value, min(group))
        for value, group in group_fingerprints(fingerprints, distance).items()
    ]
    assert collect_sorted_rows(components_df) == sorted(
        pair for pair in expected if pair[0] != pair[1]
    )


def test_key_length_grows_with_corpus_size():
    sizes = [0, 10**6, 2**32, 2**32 + 1, 10**11]
    assert list(map(simhash.key_bytes_for, sizes)) == [3, 3, 3, 4, 4]


def test_key_length_is_capped_at_guaranteed_shared_bytes(spark, monkeypatch):
    monkeypatch.setattr(simhash, "key_bytes_for", lambda fingerprint_count: 6)
    df = create_df(spark, "fingerprint bigint", [(0,), (0x0100010001000100,), (-1,)])
    assert collect_sorted_rows(simhash.find_spanning_edges(df)) == [
        (0x0100010001000100, 0)
    ]


def test_deduplication_keeps_min_id_of_large_group(spark, as_if_large):
    duplicates = [
        (doc_id, generate_text(1, 2000) + " end" * (doc_id % 2))
        for doc_id in range(5, 105)
    ]
    input_df = create_documents_df(
        spark, [*duplicates, (200, generate_text(2, 50)), (201, None)]
    )
    deduped_df = simhash.drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(
        input_df.filter("doc_id IN (5, 200, 201)")
    )


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    input_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    deduped_df = simhash.drop_near_duplicates(input_df)
    drop_condition = "doc_id <=> 2 OR doc_id <=> 3 OR doc_id IS NULL AND text IS NULL"
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(
        input_df.filter(f"NOT ({drop_condition})").distinct()
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_rejects_max_distance_without_guaranteed_shared_byte(spark):
    with pytest.raises(ValueError, match="no shared byte"):
        simhash.find_spanning_edges(
            create_df(spark, "fingerprint bigint", []), max_distance=8
        )
