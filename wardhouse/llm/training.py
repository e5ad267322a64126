"""Shared utilities for supervised models: bounded sampling of labelled texts and an optimiser."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from wardhouse.llm.corpus import text_bytes
from wardhouse.session import materialise


class LabelledExamples(NamedTuple):
    """Full document texts and their binary quality labels."""

    texts: pa.Array
    good: np.ndarray


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> LabelledExamples:
    """Sample up to ``max_examples`` labelled documents, totalling at most ``max_bytes``.

    Sampling uses a hash of ``doc_id``, so it is independent of row order and partitioning.
    ``quality`` values other than 0 or 1 are ignored, and a document with several labels gets the
    lowest. Documents with no text, or larger than ``max_bytes // 16``, are skipped. Rows are
    deduplicated by ``doc_id``, keeping the minimum text, so duplicates can't dominate the sample.
    """
    sample_key = xxhash64("doc_id").alias("draw")
    size = octet_length("text").alias("size")
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    matched_labels = valid_labels.join(documents.select("doc_id"), "doc_id", "semi")
    sampled_labels = (
        matched_labels.select("*", sample_key).sort("draw").limit(max_examples)
    )
    texts = documents.select("doc_id", text_bytes(), size)
    eligible_texts = texts.filter(col("size").between(1, max_bytes // 16))
    examples = eligible_texts.join(broadcast(sampled_labels), "doc_id").groupBy(
        "draw", "label"
    )
    examples = materialise(examples.agg(F.min("text").alias("text")), "examples")
    # Compute the cutoff from sizes alone, so the driver only collects texts within the byte limit.
    sizes = examples.select("draw", size).toArrow().sort_by("draw")
    excess_keys = sizes["draw"].filter(np.cumsum(sizes["size"].to_numpy()) > max_bytes)
    if len(excess_keys):
        examples = examples.filter(col("draw") < excess_keys[0].as_py())
    sample = examples.toArrow().sort_by("draw")
    return LabelledExamples(
        sample["text"].combine_chunks(), sample["label"].to_numpy() == 1
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015).

    The learning rate decays linearly to zero over ``steps``.
    """

    _MOMENTUM, _MEMORY, _FLOOR = 0.9, 0.99, 1e-8

    def __init__(self, weights: Sequence[np.ndarray], learning_rate: float, steps: int):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0

    def descend(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one optimisation step, updating the weights in place."""
        step_size = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        step_size *= (1 - self._MEMORY**self._taken) ** 0.5 / (
            1 - self._MOMENTUM**self._taken
        )
        for (weights, first_moment, second_moment), grad in zip(
            self._state, gradients, strict=True
        ):
            first_moment += (1 - self._MOMENTUM) * (grad - first_moment)
            second_moment += (1 - self._MEMORY) * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + self._FLOOR)
