"""Encode documents as N-best SentencePiece segmentations, and decode ids back to text.

Text is split into segments, mostly words, between any two bytes that are never adjacent in a piece.
Every lattice path passes through these boundaries, so Viterbi runs once per distinct segment in a
batch. A text's N best paths can differ from its best path only in the N - 1 segments with the
smallest gap between their top two scores, so A* searches only those segments.

Segmentations are ranked by the sum of their piece scores. With a BPE model, the best one may
therefore differ from the result of applying the merge rules, though it decodes to the same text.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    make_valid_utf8,
    posexplode,
    reverse,
    size,
    struct,
)

from wardhouse.llm import arrays
from wardhouse.llm.batches import annotate_rows
from wardhouse.llm.corpus import text_bytes
from wardhouse.llm.lattice import NO_ALTERNATIVE, Lattice
from wardhouse.llm.vocabulary import SCORE_UNIT, Vocabulary

_EDIT_TYPE = "struct<start: int, end: int, ids: array<int>>"
_ALTERNATIVES_TYPE = f"array<struct<score: double, edits: array<{_EDIT_TYPE}>>>"


def encode(documents: DataFrame, vocabulary: Vocabulary, n_best: int = 4) -> DataFrame:
    """Encode each row's full ``text``, returning up to ``n_best`` top-scoring segmentations.

    Returns ``doc_id``, the best segmentation's ``ids`` and ``score``, the ``alternatives`` by
    descending score, and ``round_trip``, which is true if the ids decode to the original text. Each
    alternative has a ``score`` and ``edits`` that replace ranges of ``ids``; use
    ``explode_segmentations`` to expand them. Tie-breaking depends only on the text.

    Null text is treated as empty, with no ids and a score of 0. Special token names are encoded as
    ordinary text. Rows are encoded independently, including duplicates and null ids. Other columns
    are ignored, and empty input produces no rows.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1.")
    return annotate_rows(
        documents.select("doc_id", text_bytes()),
        partial(_encode_batch, vocabulary, n_best),
        f"ids array<int>, score double, alternatives {_ALTERNATIVES_TYPE}, round_trip boolean",
    )


def explode_segmentations(encoded: DataFrame) -> DataFrame:
    """Return a ``doc_id``, ``rank``, ``score`` and ``ids`` row per segmentation from ``encode``."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["end"] + 1, size(ids))
        return concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    best = array(struct("score", array())).cast(_ALTERNATIVES_TYPE)
    exploded = encoded.select("doc_id", "ids", posexplode(concat(best, "alternatives")))
    return exploded.select(
        "doc_id",
        (col("pos") + 1).alias("rank"),
        "col.score",
        aggregate(reverse("col.edits"), "ids", apply_edit).alias("ids"),
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into the ``text`` column, keeping all rows and columns.

    A null ``ids`` array decodes to null. Control tokens are skipped, a null or out-of-vocabulary id
    decodes to `` ⁇ ``, and invalid UTF-8 bytes become U+FFFD.
    """
    decoded = annotate_rows(
        df.select(struct("*").alias("row"), "ids"),
        lambda batch: [vocabulary.decode(batch["ids"])],
        "text binary",
    )
    text = make_valid_utf8(col("text").cast("string"))
    return decoded.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _encode_batch(vocabulary: Vocabulary, n_best: int, batch: pa.RecordBatch) -> list:
    texts = batch["text"].cast(pa.binary()).fill_null(b"")
    prefixed = pc.binary_join_element_wise(vocabulary.prefix, texts, b"")
    data, text_offsets = arrays.get_bytes_and_offsets(
        pc.if_else(pc.equal(texts, b""), texts, prefixed)
    )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = vocabulary.breaks(data)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    distinct_segments, segment_ids = arrays.distinct(
        arrays.to_binary_array(data, boundaries)
    )
    lattice = Lattice(distinct_segments, vocabulary)
    offsets = np.searchsorted(boundaries, text_offsets)

    piece_counts = lattice.counts[segment_ids]
    flat_ids = lattice.ids[
        arrays.concat_ranges(lattice.bounds[segment_ids], piece_counts)
    ]
    ids = arrays.to_list_array(flat_ids, arrays.segment_sums(piece_counts, offsets))
    text_scores = arrays.segment_sums(lattice.totals[segment_ids], offsets)
    alternatives = [
        _find_alternatives(lattice, text_segment_ids, text_score, n_best)
        for text_segment_ids, text_score in zip(
            np.split(segment_ids, offsets[1:-1]), text_scores.tolist()
        )
    ]
    return [
        ids,
        text_scores * SCORE_UNIT,
        alternatives,
        pc.equal(vocabulary.decode(ids), texts),
    ]


def _find_alternatives(
    lattice: Lattice, segment_ids: np.ndarray, text_score: int, n_best: int
) -> list[dict]:
    """Return a text's next-best segmentations, given its segments and its best score."""
    margins = lattice.margins[segment_ids]
    positions = np.argsort(margins, kind="stable")[: n_best - 1]
    positions = np.sort(positions[margins[positions] != NO_ALTERNATIVE])
    if not len(positions):
        return []
    starts = arrays.lengths_to_offsets(lattice.counts[segment_ids])[positions].tolist()
    (best_score, best_path), *alternatives = lattice.best_paths(
        segment_ids[positions], n_best
    )
    return [
        {
            "score": (text_score - best_score + score) * SCORE_UNIT,
            "edits": [
                {"start": start, "end": start + len(old_ids), "ids": new_ids}
                for start, old_ids, new_ids in zip(starts, best_path, path)
                if new_ids != old_ids
            ],
        }
        for score, path in alternatives
    ]
