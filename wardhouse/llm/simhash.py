"""Near-duplicate detection using SimHash and an inverted index of fingerprint bytes.

Two fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight byte
positions. Fingerprints are indexed by (position, byte), and those that share a posting list form
candidate pairs. Pairs with fewer matching bytes than that bound are pruned, and the rest are
verified by exact Hamming distance.

A single-byte posting list holds 1/256 of the corpus, so lists are intersected before the shuffle by
using composite keys of ``key_bytes`` bytes. By the same bound, a near-duplicate pair matches in at
least that many of the first ``d + key_bytes`` positions, so indexing only combinations of those
positions misses no pairs. Longer keys produce more but shorter posting lists, so the key length
grows with the corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, expr, min_by

from wardhouse.llm import arrays
from wardhouse.llm.batches import annotate_rows
from wardhouse.llm.corpus import text_bytes, document_struct
from wardhouse.llm.words import LOWER_CASE, TokenizedTexts
from wardhouse.operators.components import connected_components
from wardhouse.operators.lookups import lookup
from wardhouse.session import materialise

_SEED = 42
_FINGERPRINT_BYTES = 8
_LINKS_AT_ONCE = 1 << 20
_MIN_KEY_BYTES = 3
_MAX_AVG_POSTING_LIST_SIZE = 256


def fingerprint_documents(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint`` of each row's full ``text``.

    A bit is set if it is set in the XXH64 hash of more than half the text's shingles, including
    duplicates. Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than
    ``shingle_words`` is a single shingle. Null texts and texts with no words have fingerprint zero.
    """
    batch_fn = partial(_compute_fingerprints, shingle_words)
    return annotate_rows(
        documents.select("doc_id", text_bytes()), batch_fn, "fingerprint bigint"
    )


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the minimum ``doc_id`` in the row's connected component, and is null only if
    all its ids are null. Empty and null texts are matched like any others. Duplicate rows are all
    returned and count towards the size. Other columns are ignored, and empty input returns no rows.
    """
    return _with_component_stats(
        _assign_components(documents, shingle_words, max_distance)
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, preserving all columns.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties are broken by the
    smallest fingerprint, then the smallest text.
    """
    members = _assign_components(documents, shingle_words, max_distance)
    ambiguous_ids = (
        members.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL")
    )
    if not ambiguous_ids.isEmpty():
        return _deduplicate_by_fingerprint(documents, members, shingle_words)
    duplicate_ids = (
        _with_component_stats(members).filter("doc_id != component_id").select("doc_id")
    )
    df = documents.select("doc_id", document_struct())
    return df.join(materialise(duplicate_ids, "copies"), "doc_id", "anti").select(
        "document.*"
    )


def key_bytes_for(fingerprints: int) -> int:
    """Return the shortest key length that keeps the average posting list size within the limit."""
    lengths = count(_MIN_KEY_BYTES)
    return next(
        n for n in lengths if fingerprints <= _MAX_AVG_POSTING_LIST_SIZE * 256**n
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = 4,
    key_bytes: int | None = None,
    block_size: int = 1024,
) -> DataFrame:
    """Return ``fingerprint`` edges with the same connectivity as the full near-duplicate graph.

    Fingerprints are deduplicated before indexing. Posting lists longer than ``block_size`` are
    split into blocks, and each pair of blocks is compared independently. Each task emits a spanning
    forest of the near-duplicate pairs it finds, rather than every pair. ``key_bytes`` and
    ``block_size`` only affect performance.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"A distance of {max_distance} bits guarantees no shared byte."
        )
    distinct_df = materialise(
        fingerprints.select("fingerprint").distinct(), "different"
    )
    key_bytes = min(
        key_bytes or key_bytes_for(distinct_df.count()),
        _FINGERPRINT_BYTES - max_distance,
    )
    # Each 8-byte fingerprint explodes into dozens of postings, so don't size tasks by input bytes.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distinct_df = distinct_df.repartition(n_partitions, "fingerprint")
    cells = _assign_cells(
        _build_postings(distinct_df, max_distance, key_bytes), block_size
    )
    schema = "node bigint, root bigint"
    forests = cells.mapInArrow(partial(_link_cells, max_distance), schema)
    forests = materialise(forests, "forests")
    # A pair can appear in several posting lists; merging forests leaves far fewer edges to process.
    n_tasks = max(1, math.ceil(forests.count() / _LINKS_AT_ONCE))
    return forests.coalesce(n_tasks).mapInArrow(_merge_forests, schema)


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``root`` (its group's min fingerprint)."""
    fingerprints = materialise(
        fingerprint_documents(documents, shingle_words), "fingerprints"
    )
    roots = connected_components(find_spanning_edges(fingerprints, max_distance)).toDF(
        "fingerprint", "root"
    )
    members = lookup(fingerprints, roots, "fingerprint").selectExpr(
        "doc_id", "fingerprint", "coalesce(root, fingerprint) AS root"
    )
    return materialise(members, "members")


def _with_component_stats(members: DataFrame) -> DataFrame:
    groups = members.groupBy("root").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("size")
    )
    return lookup(
        members, materialise(groups.filter("size > 1"), "groups"), "root"
    ).selectExpr(
        "doc_id",
        "fingerprint",
        "coalesce(least, doc_id) AS component_id",
        "coalesce(size, 1) AS component_size",
    )


def _deduplicate_by_fingerprint(
    documents: DataFrame, members: DataFrame, shingle_words: int
) -> DataFrame:
    """Deduplicate with ``fingerprint`` as the join key when ``doc_id`` is null or not unique."""
    roots = (
        members.filter("root != fingerprint").select("fingerprint", "root").distinct()
    )
    batch_fn = partial(_compute_fingerprints, shingle_words)
    df = annotate_rows(
        documents.select(document_struct(), text_bytes()),
        batch_fn,
        "fingerprint bigint",
    )
    sort_key = expr(
        "struct(document.doc_id IS NULL, document.doc_id, fingerprint, document.text)"
    )
    return (
        lookup(df, roots, "fingerprint", like=members)
        .groupBy(coalesce("root", "fingerprint"))
        .agg(min_by("document", sort_key).alias("document"))
        .select("document.*")
    )


def _compute_fingerprints(
    shingle_words: int, batch: pa.RecordBatch
) -> list[np.ndarray]:
    words = TokenizedTexts(batch["text"], LOWER_CASE)
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = arrays.concat_ranges(words.bounds[:-1], shingle_counts)
    ends = np.minimum(
        starts + shingle_words, np.repeat(words.bounds[1:], shingle_counts)
    )
    digests = map(xxhash.xxh64_intdigest, words.phrases(starts, ends), repeat(_SEED))
    hashes = np.fromiter(digests, np.uint64, len(starts)).view(np.int64)
    offsets = arrays.lengths_to_offsets(shingle_counts)
    fingerprints = np.zeros(len(batch), np.int64)
    for bit in range(8 * _FINGERPRINT_BYTES):
        majority = (
            2 * arrays.segment_sums((hashes >> bit) & 1, offsets) > shingle_counts
        )
        fingerprints |= majority.astype(np.int64) << bit
    return [fingerprints]


def _build_postings(
    fingerprints: DataFrame, max_distance: int, key_bytes: int
) -> DataFrame:
    """Explode each fingerprint into one row per posting ``list`` that it belongs to."""
    byte_exprs = [
        f"{i << 8} + (shiftright(fingerprint, {8 * i}) & 255)"
        for i in range(_FINGERPRINT_BYTES)
    ]
    keys = combinations(byte_exprs[: max_distance + key_bytes], key_bytes)
    key_hashes_sql = ", ".join(f"xxhash64({', '.join(key)})" for key in keys)
    return fingerprints.selectExpr(
        "fingerprint", f"explode(array({key_hashes_sql})) AS list"
    )


def _assign_cells(postings: DataFrame, block_size: int) -> DataFrame:
    """Partition and sort postings by ``cell``: a whole list, or a block pair of a skewed list."""
    skewed_lists = postings.groupBy("list").count().filter(col("count") > block_size)
    skewed_lists = skewed_lists.select(
        "list", ceil(col("count") / block_size).alias("blocks")
    )
    return (
        lookup(postings, materialise(skewed_lists, "crowded"), "list")
        .fillna(1, "blocks")
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), blocks) AS own",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .filter("own != other OR blocks = 1")
        .withColumn(
            "cell", expr("xxhash64(list, least(own, other), greatest(own, other))")
        )
        .select("cell", "fingerprint")
        .repartition("cell")
        .sortWithinPartitions("cell")
    )


def _link_cells(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cells, fingerprints in _align_batches_to_cells(batches):
        union_find = _UnionFind(fingerprints)
        left = np.arange(len(cells))
        remaining_in_cell = np.searchsorted(cells, cells, "right") - left
        for offset in count(1):
            left = left[remaining_in_cell[left] > offset]
            if not len(left):
                break
            diff_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(
                np.uint64
            )
            shared_bytes = np.bitwise_count(
                (diff_bits.view(np.uint8) == 0).view(np.uint64)
            )
            candidates = np.flatnonzero(
                shared_bytes >= _FINGERPRINT_BYTES - max_distance
            )
            matches = left[
                candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
            ]
            union_find.connect(matches, matches + offset)
        yield union_find.links()


def _align_batches_to_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Convert sorted batches to two-row (cell, fingerprint) arrays split on cell boundaries."""
    remainder = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        combined = np.hstack(
            [remainder, [column.to_numpy() for column in batch.columns]]
        )
        complete, remainder = np.hsplit(
            combined, [np.searchsorted(combined[0], combined[0, -1])]
        )
        yield complete
    yield remainder


def _merge_forests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_batches(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        nodes, roots = (
            column.to_numpy() for column in pa.Table.from_batches(edge_batches).columns
        )
        union_find = _UnionFind(np.concatenate([nodes, roots]))
        indices = np.arange(len(nodes))
        union_find.connect(indices, indices + len(nodes))
        return union_find.links()

    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _LINKS_AT_ONCE:
            yield merge_batches(buffer)
            buffer = []
    if buffer:
        yield merge_batches(buffer)


class _UnionFind:
    """Union-find over the elements of an array. Equal values map to the same node."""

    def __init__(self, values: np.ndarray):
        self._values, self._nodes = np.unique(values, return_inverse=True)
        self._roots = np.arange(len(self._values))

    def connect(self, left_indices: np.ndarray, right_indices: np.ndarray) -> None:
        left = self._nodes[left_indices]
        right = self._nodes[right_indices]
        while (is_disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[is_disjoint]]
            right = self._roots[right[is_disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def links(self) -> pa.RecordBatch:
        roots = self._values[self._roots]
        is_child = roots != self._values
        return pa.record_batch(
            [self._values[is_child], roots[is_child]], ["node", "root"]
        )
