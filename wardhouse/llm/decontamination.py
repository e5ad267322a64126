"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams are broadcast as a hash set. Each task computes the same rolling hash
over its documents and verifies hash matches against the actual words, so documents aren't shuffled.
The set's size is estimated first. If it exceeds ``max_broadcast_bytes``, it is split into shards
within that limit. Each shard needs a separate scan, but the result is the same.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An n-gram is
``window`` consecutive words of an item, or all the words of a shorter item. Items without words
produce no n-grams. Duplicate items count once. An item with a null ``item_id`` still matches words
but is omitted from ``item_ids``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    octet_length,
    pmod,
    struct,
)

from wardhouse.llm import arrays
from wardhouse.llm.batches import annotate_rows, map_batches
from wardhouse.llm.corpus import ROW_KEY, row_key, text_bytes, document_struct
from wardhouse.llm.words import LOWER_ALPHANUMERIC, SPANS_TYPE, TokenizedTexts
from wardhouse.operators.frames import union_by_name
from wardhouse.session import materialise

MAX_BROADCAST_BYTES = 128 << 20

_OVERLAP_SCHEMA = (
    f"n_words bigint, n_hit bigint, spans {SPANS_TYPE}, item_ids array<string>"
)
_ENTRY_BYTES = 200
_NUM_BUCKETS = 1 << 16
_FILTER_BITS = 22


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    percent: int = 5,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Measure the n-gram overlap between each row's full ``text`` and the benchmark.

    Returns ``doc_id``, ``n_words``, ``n_hit``, the ``spans`` of matched words, the sorted
    ``item_ids`` as strings, and ``contaminated``, which is true when there is a match and at least
    ``percent`` percent of the words match. Null and empty texts have no words and are never
    contaminated. Rows are evaluated independently, including duplicates and null ids. Other columns
    are ignored. Empty ``documents`` produces no rows, and an empty benchmark produces no matches.
    """
    overlaps = _compute_overlaps(
        documents, col("doc_id"), benchmark, window, max_broadcast_bytes
    )
    return overlaps.withColumn("contaminated", _is_contaminated(percent))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    percent: int = 5,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop rows that ``find_overlaps`` flags as contaminated, leaving all columns unchanged."""
    overlaps = _compute_overlaps(
        documents, document_struct(), benchmark, window, max_broadcast_bytes
    )
    return overlaps.filter(~_is_contaminated(percent)).select("document.*")


def remove_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove the words matched by ``find_overlaps`` from ``text``, keeping all rows and columns."""
    overlaps = _compute_overlaps(
        documents, document_struct(), benchmark, window, max_broadcast_bytes
    )
    with_spans = overlaps.selectExpr(
        "document", "binary(document.text) AS text", "spans"
    )
    cleaned = col("document").withField("text", col("text").cast("string"))
    return (
        annotate_rows(with_spans, _remove_spans, "text binary")
        .select(cleaned.alias("row"))
        .select("row.*")
    )


def _is_contaminated(percent: int) -> Column:
    return (col("n_hit") > 0) & (100 * col("n_hit") >= percent * col("n_words"))


def _compute_overlaps(
    documents: DataFrame,
    passthrough_col: Column,
    benchmark: DataFrame,
    window: int,
    max_bytes: int,
) -> DataFrame:
    """Scan the documents once per shard, merging earlier matches into the final scan."""
    *prior_shards, last_shard = _broadcast_shards(benchmark, window, max_bytes)
    match_cols = {
        "spans": lit(None).cast(SPANS_TYPE),
        "item_ids": lit(None).cast("array<string>"),
    }
    df = documents.select(passthrough_col, *row_key(), text_bytes())
    passthrough_name = df.columns[0]
    if prior_shards:
        keyed = df.select(struct(*ROW_KEY).alias("key"), "text").withColumns(match_cols)
        hits = union_by_name(
            annotate_rows(keyed, partial(_scan_batch, shard), _OVERLAP_SCHEMA)
            for shard in prior_shards
        )
        agg_exprs = [
            flatten(collect_set(column)).alias(column) for column in match_cols
        ]
        prior_hits = (
            hits.filter("n_hit > 0")
            .select("key.*", *match_cols)
            .groupBy(*ROW_KEY)
            .agg(*agg_exprs)
        )
        df = df.join(prior_hits, ROW_KEY, "left")
    else:
        df = df.withColumns(match_cols)
    return annotate_rows(
        df.select(passthrough_name, "text", *match_cols),
        partial(_scan_batch, last_shard),
        _OVERLAP_SCHEMA,
    )


def _broadcast_shards(
    benchmark: DataFrame, window: int, max_bytes: int
) -> Iterator[Broadcast]:
    """Yield one broadcast per shard: sorted hashes by n-gram width, and item ids by n-gram."""
    items = benchmark.select(col("item_id").cast("string"), text_bytes())
    schema = "item_id string, width int, hash bigint, phrase binary"
    # Deduplicate: identical n-grams hash to one bucket, which could otherwise exceed the shard limit.
    ngrams = map_batches(
        items, partial(_extract_item_windows, window), schema
    ).distinct()
    ngrams = materialise(
        ngrams.withColumn("bucket", pmod("hash", lit(_NUM_BUCKETS))), "windows"
    )
    for low, high in _bucket_ranges(ngrams, max_bytes):
        shard = ngrams.filter(col("bucket").between(low, high)).toArrow()
        widths, hashes = shard["width"].to_numpy(), shard["hash"].to_numpy()
        hashes_by_width = {
            int(width): np.unique(hashes[widths == width])
            for width in np.unique(widths)
        }
        ids_by_phrase: dict[bytes, list[str | None]] = {}
        for phrase, item_id in zip(
            shard["phrase"].to_numpy(), shard["item_id"].to_numpy()
        ):
            ids_by_phrase.setdefault(phrase, []).append(item_id)
        yield benchmark.sparkSession.sparkContext.broadcast(
            (hashes_by_width, ids_by_phrase)
        )


def _bucket_ranges(ngrams: DataFrame, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Yield inclusive ranges of hash buckets, each holding at most ``max_bytes``."""
    entry_bytes = (
        octet_length("phrase")
        + coalesce(octet_length("item_id"), lit(0))
        + _ENTRY_BYTES
    )
    low = shard_bytes = 0
    for bucket, bucket_bytes in sorted(
        ngrams.groupBy("bucket").agg(F.sum(entry_bytes)).collect()
    ):
        if bucket_bytes > max_bytes:
            raise ValueError(
                f"max_broadcast_bytes must be at least {bucket_bytes} for this benchmark."
            )
        if shard_bytes + bucket_bytes > max_bytes:
            yield low, bucket - 1
            low, shard_bytes = bucket, 0
        shard_bytes += bucket_bytes
    yield low, _NUM_BUCKETS - 1


def _extract_item_windows(window: int, batch: pa.RecordBatch) -> list:
    words = TokenizedTexts(batch["text"], LOWER_ALPHANUMERIC)
    ngram_counts = np.maximum(words.counts - window + 1, words.counts > 0)
    starts = arrays.concat_ranges(words.bounds[:-1], ngram_counts)
    widths = np.repeat(np.minimum(words.counts, window), ngram_counts)
    hashes = np.zeros(len(starts), np.int64)
    for width in np.unique(widths):
        hashes[widths == width] = words.hashes(width)[starts[widths == width]]
    item_ids = batch["item_id"].take(words.owners[starts])
    return [item_ids, widths, hashes, list(words.phrases(starts, starts + widths))]


def _scan_batch(shard: Broadcast, batch: pa.RecordBatch) -> list:
    hashes_by_width, ids_by_phrase = shard.value
    words = TokenizedTexts(batch["text"], LOWER_ALPHANUMERIC)
    hit_mask = words.marked(batch["spans"])
    item_ids = [set(prior_ids or ()) for prior_ids in batch["item_ids"].to_pylist()]
    for width, benchmark_hashes in hashes_by_width.items():
        starts = _find_matching_indices(words.hashes(width), benchmark_hashes)
        starts = starts[words.owners[starts] == words.owners[starts + width - 1]]
        phrases = list(words.phrases(starts, starts + width))
        for row_index, phrase in set(zip(words.owners[starts].tolist(), phrases)):
            item_ids[row_index].update(ids_by_phrase.get(phrase, ()))
        starts = starts[np.array([phrase in ids_by_phrase for phrase in phrases], bool)]
        hit_mask |= arrays.ranges_to_mask(starts, starts + width, len(words))
    sorted_ids = [sorted(ids - {None}) for ids in item_ids]
    return [
        words.counts,
        arrays.segment_sums(hit_mask, words.bounds),
        words.spans(hit_mask),
        sorted_ids,
    ]


def _find_matching_indices(
    hashes: np.ndarray, benchmark_hashes: np.ndarray
) -> np.ndarray:
    """Return the indices of ``hashes`` whose values occur in the sorted ``benchmark_hashes``.

    A bitmap prefilter avoids the binary search for most hashes.
    """
    shift = 64 - _FILTER_BITS
    bitmap = np.zeros(1 << _FILTER_BITS, bool)
    bitmap[benchmark_hashes >> shift] = True
    candidates = np.flatnonzero(bitmap[hashes >> shift])
    nearest = benchmark_hashes.take(
        np.searchsorted(benchmark_hashes, hashes[candidates]), mode="clip"
    )
    return candidates[nearest == hashes[candidates]]


def _remove_spans(batch: pa.RecordBatch) -> list[pa.Array]:
    words = TokenizedTexts(batch["text"], LOWER_ALPHANUMERIC)
    return [words.without(words.marked(batch["spans"]))]
