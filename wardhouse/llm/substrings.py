"""Exact substring deduplication using de Bruijn graph compaction.

Each window of ``k`` words is an edge of the graph, and each text is a walk through it.

1. Identical windows share a minimizer, the minimum hash of their short n-grams. Only text segments
   with a repeated minimizer can contain duplicates, so the graph is built from those segments
   alone, after deduplicating them.
2. An aggregation finds the repeated edges, each with its unique predecessor and successor, if any.
3. A self-join links adjacent edges wherever the graph doesn't branch. The unmatched edges are the
   endpoints of the repeated, non-branching paths.
4. The end of a walk counts as a branch, so a walk that enters such a path traverses all of it. One
   join of the endpoints with their positions in the segments therefore compacts every path,
   regardless of length, to a pair of source offsets per occurrence.
5. Edges are 64-bit hashes and may collide, so the words at those offsets are read back. An
   occurrence counts as a duplicate only if another has the same SHA-256.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    when,
)

from wardhouse.llm import arrays
from wardhouse.llm.batches import annotate_rows, map_batches
from wardhouse.llm.corpus import ROW_KEY, row_key, text_bytes
from wardhouse.llm.words import PRESERVE_CASE, SPANS_TYPE, TokenizedTexts
from wardhouse.operators.lookups import lookup
from wardhouse.session import materialise, releasing_shuffles

_ROW_KEY_SCHEMA = ", ".join(f"{name} bigint" for name in ROW_KEY)
_NO_EDGE = 0


def remove_repeated_spans(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the input
    and all occurrences are removed, including those within one document. Each output row has
    ``doc_id``, the remaining ``text`` with its original spacing, ``n_words``, ``n_removed`` and
    ``spans``, the removed word ranges.

    A null text stays null and has no words; a text shorter than the window is unchanged. Duplicate
    rows count as repeats, and rows with a null or duplicate ``doc_id`` are still processed
    individually. Other columns are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    texts = documents.select("doc_id", *row_key(), text_bytes())
    with releasing_shuffles(documents.sparkSession):
        candidates = materialise(_find_candidate_segments(texts, window), "places")
        segments = materialise(_deduplicate_segments(candidates), "stretches")
        edges = materialise(_find_repeated_edges(segments, window), "edges")
        endpoints = materialise(_find_path_endpoints(edges), "path-ends")
        paths = materialise(_compact_paths(segments, endpoints, window), "paths")
        spans = materialise(_verify_spans(paths, candidates), "spans")
    return annotate_rows(
        texts.join(spans, ROW_KEY, "left").select("doc_id", "text", "spans"),
        _remove_spans,
        f"text binary, n_words bigint, n_removed bigint, spans {SPANS_TYPE}",
    ).withColumn("text", col("text").cast("string"))


def _filter_repeated_keys(df: DataFrame, key: str, weight: Column) -> DataFrame:
    """Return the rows whose key has a total weight greater than one."""
    repeated_keys = (
        df.groupBy(key)
        .agg(F.sum(weight).alias("total"))
        .filter("total > 1")
        .select(key)
    )
    return lookup(df, materialise(repeated_keys, "recurring"), key, "semi")


def _aggregate_spans(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(collect_set(struct("start", "end")).alias("spans"))


def _text_digest() -> Column:
    return unhex(sha2("text", 256))


def _find_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Find the segments that may contain a repeated window.

    Returns the row key, ``offset``, ``text`` and ``digest`` of each segment.
    """
    schema = f"{_ROW_KEY_SCHEMA}, minimizer bigint, start int, end int"
    runs = materialise(
        map_batches(texts, partial(_minimizer_runs, window), schema), "minimizers"
    )
    candidates = texts.join(
        _aggregate_spans(_filter_repeated_keys(runs, "minimizer", lit(1)), *ROW_KEY),
        ROW_KEY,
    )
    segments = map_batches(
        candidates, _extract_segments, f"{_ROW_KEY_SCHEMA}, offset int, text binary"
    )
    return segments.withColumn("digest", _text_digest())


def _deduplicate_segments(candidates: DataFrame) -> DataFrame:
    counts = candidates.groupBy("text").agg(count("*").alias("copies"))
    return counts.withColumns(
        {"stretch": monotonically_increasing_id(), "digest": _text_digest()}
    )


def _build_graph_walks(segments: DataFrame, window: int) -> DataFrame:
    """Return one row per edge in each segment's walk through the graph."""
    return map_batches(
        segments.select("stretch", "copies", "text"),
        partial(_steps, window),
        "position int, stretch bigint, copies bigint, edge bigint, before bigint, after bigint",
    )


def _find_repeated_edges(segments: DataFrame, window: int) -> DataFrame:
    def unique_neighbour(column: str) -> Column:
        min_edge = F.min(column)
        return when(
            (min_edge == F.max(column)) & (min_edge != _NO_EDGE), min_edge
        ).alias(column)

    edges = _build_graph_walks(segments, window).groupBy("edge")
    counts = edges.agg(
        unique_neighbour("before"),
        unique_neighbour("after"),
        F.sum("copies").alias("copies"),
    )
    return counts.filter("copies > 1").drop("copies")


def _find_path_endpoints(edges: DataFrame) -> DataFrame:
    """Return each path's first and last ``edge`` as separate rows; ``opens`` flags the first."""
    outgoing = edges.selectExpr("edge AS tail", "after AS head", "true AS leaves")
    incoming = edges.selectExpr("before AS tail", "edge AS head", "true AS enters")
    return (
        outgoing.join(incoming, ["tail", "head"], "full")
        .filter("leaves IS NULL OR enters IS NULL")
        .selectExpr("if(leaves, tail, head) AS edge", "leaves IS NULL AS opens")
    )


def _compact_paths(segments: DataFrame, endpoints: DataFrame, window: int) -> DataFrame:
    """Return each path occurrence as a segment span, with its text's SHA-256 in ``spelling``."""
    walks = _build_graph_walks(segments, window).select("position", "stretch", "edge")
    endpoint_positions = lookup(walks, endpoints, "edge", "inner")
    path_bounds = endpoint_positions.groupBy("stretch").agg(
        expr("sort_array(collect_list(position) FILTER (WHERE opens)) AS firsts"),
        expr("sort_array(collect_list(position) FILTER (WHERE NOT opens)) AS lasts"),
    )
    return map_batches(
        segments.join(path_bounds, "stretch"),
        partial(_hash_paths, window),
        "digest binary, copies bigint, start int, end int, spelling binary",
    )


def _verify_spans(paths: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the row key and verified duplicate ``spans`` of each document that has any."""
    verified = _aggregate_spans(
        _filter_repeated_keys(paths, "spelling", col("copies")), "digest"
    )
    matched = lookup(
        candidates.drop("text"), materialise(verified, "verified"), "digest", "inner"
    )
    doc_spans = "transform(spans, span -> (span.start + offset AS start, span.end + offset AS end))"
    return matched.groupBy(*ROW_KEY).agg(
        flatten(collect_set(expr(doc_spans))).alias("spans")
    )


def _minimizer_runs(window: int, batch: pa.RecordBatch) -> list:
    """Find the runs of consecutive windows that share the same minimizer occurrence."""
    words = TokenizedTexts(batch["text"], PRESERVE_CASE)
    ngram_size = (window + 2) // 3
    hashes = words.hashes(ngram_size)
    windows = words.windows(window)
    minimizers = hashes
    width = 1
    ngrams_per_window = window - ngram_size + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    minimizers = minimizers[windows]
    # A run also ends when its minimizer leaves the window, even if an identical n-gram follows.
    is_run_start = np.ones(len(windows), bool)
    is_run_start[1:] = (
        (np.diff(windows) > 1)
        | (minimizers[1:] != minimizers[:-1])
        | (hashes[windows[:-1]] == minimizers[:-1])
    )
    first = windows[is_run_start]
    last = windows[np.roll(is_run_start, -1)]
    row_indices = words.owners[first]
    row_offsets = words.bounds[row_indices]
    keys = batch.select(ROW_KEY).take(row_indices).columns
    return [
        *keys,
        minimizers[is_run_start],
        first - row_offsets,
        last + window - row_offsets,
    ]


def _extract_segments(batch: pa.RecordBatch) -> list:
    words = TokenizedTexts(batch["text"], PRESERVE_CASE)
    start, end = words.runs(words.marked(batch["spans"]))
    row_indices = words.owners[start]
    keys = batch.select(ROW_KEY).take(row_indices).columns
    return [*keys, start - words.bounds[row_indices], list(words.phrases(start, end))]


def _steps(window: int, batch: pa.RecordBatch) -> list:
    words = TokenizedTexts(batch["text"], PRESERVE_CASE)
    windows = words.windows(window)
    row_indices = words.owners[windows]
    edges = words.hashes(window)[windows]
    positions = windows - words.bounds[row_indices]
    predecessors = np.where(positions == 0, _NO_EDGE, np.roll(edges, 1))
    successors = np.where(np.roll(positions, -1) == 0, _NO_EDGE, np.roll(edges, -1))
    segment_ids, copies = batch.select(["stretch", "copies"]).take(row_indices).columns
    return [positions, segment_ids, copies, edges, predecessors, successors]


def _hash_paths(window: int, batch: pa.RecordBatch) -> list:
    words = TokenizedTexts(batch["text"], PRESERVE_CASE)
    row_indices = arrays.lengths_to_segment_ids(
        batch["firsts"].value_lengths().to_numpy()
    )
    start = batch["firsts"].flatten().to_numpy()
    end = batch["lasts"].flatten().to_numpy() + window
    phrases = words.phrases(
        words.bounds[row_indices] + start, words.bounds[row_indices] + end
    )
    digest, copies = batch.select(["digest", "copies"]).take(row_indices).columns
    return [
        digest,
        copies,
        start,
        end,
        [hashlib.sha256(phrase).digest() for phrase in phrases],
    ]


def _remove_spans(batch: pa.RecordBatch) -> list:
    words = TokenizedTexts(batch["text"], PRESERVE_CASE)
    removal_mask = words.marked(batch["spans"])
    removed_counts = arrays.segment_sums(removal_mask, words.bounds)
    return [
        words.without(removal_mask),
        words.counts,
        removed_counts,
        words.spans(removal_mask),
    ]
