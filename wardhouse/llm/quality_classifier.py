"""Document quality scoring with a small byte-level convolutional neural network.

Each text is split into overlapping chunks that cover all of it. Each chunk passes through a
convolution, max pooling and a hidden layer to produce a logit. The document's probability is
computed from the mean logit over all chunks, so document length does not bias the score.

The input has two channels: the byte value, and a flag for whether the 4-gram ending at that byte
repeats a recent one. Without the repeat channel, the filters could only detect repetition of words
seen during training.

The network is trained on a bounded sample. Its weights (100 kB) are serialised with the scoring
tasks, so scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wardhouse.llm import arrays
from wardhouse.llm.batches import annotate_rows
from wardhouse.llm.corpus import text_bytes, document_struct
from wardhouse.llm.training import (
    Adam,
    LabelledExamples,
    sample_labelled_documents,
    sigmoid,
)

_CHUNK_BYTES, _STRIDE = 128, 120
_WIDTH, _FILTERS, _HIDDEN = 4, 24, 16
_PADDING, _VALUES = 256, 257
_REPEAT_LOOKBACK = 24
_CHUNKS_PER_BATCH = 48
_TEXTS_PER_STEP, _CHUNKS_PER_TEXT = 96, 2


class Chunks:
    """Overlapping byte chunks, at least one per text. A text's last chunk is aligned to its end."""

    def __init__(self, texts: pa.Array):
        data, text_offsets = arrays.get_bytes_and_offsets(texts)
        self._symbols = np.append(data.astype(np.int16), np.int16(_PADDING))
        max_offsets = np.maximum(np.diff(text_offsets) - _CHUNK_BYTES, 0)
        self.counts = 1 + -(-max_offsets // _STRIDE)
        self.bounds = arrays.lengths_to_offsets(self.counts)
        text_ids = arrays.lengths_to_segment_ids(self.counts)
        offsets = np.minimum(
            _STRIDE * arrays.concat_ranges(0, self.counts), max_offsets[text_ids]
        )
        self._starts = text_offsets[text_ids] + offsets
        self._ends = text_offsets[text_ids + 1]

    def take(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return the bytes of the selected chunks, one chunk per column, padding short texts."""
        positions = self._starts[indices] + np.arange(_CHUNK_BYTES)[:, None]
        return self._symbols[
            np.where(positions < self._ends[indices], positions, -1)
        ].astype(np.intp)


class ByteNetwork(NamedTuple):
    """Weights of the byte-level CNN.

    ``filters`` is indexed by (offset, byte, filter). ``echoes`` holds the repeat channel's weights,
    indexed by (offset, filter).
    """

    filters: np.ndarray
    echoes: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def convolver(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that convolves the output of ``_encode_channels``.

        The resulting feature maps are indexed by (position, chunk, filter).
        """
        tables = np.concatenate(
            [self.filters, self.filters + self.echoes[:, None]], axis=1
        )

        def convolve(channels: np.ndarray) -> np.ndarray:
            n_positions = len(channels) - _WIDTH + 1
            feature_maps = tables[0].take(channels[:n_positions], axis=0)
            for offset in range(1, _WIDTH):
                feature_maps += tables[offset].take(
                    channels[offset : offset + n_positions], axis=0
                )
            return feature_maps

        return convolve

    def activate(self, pooled: np.ndarray) -> np.ndarray:
        """Compute the hidden layer activations from each chunk's pooled features."""
        return np.tanh(pooled @ self.hidden + self.hidden_bias)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability that each text is high quality, using all of its chunks."""
        chunks, convolve = Chunks(texts), self.convolver()
        pooled = np.empty((chunks.bounds[-1], _FILTERS))
        for start in range(0, len(pooled), _CHUNKS_PER_BATCH):
            batch_slice = slice(start, start + _CHUNKS_PER_BATCH)
            pooled[batch_slice] = convolve(
                _encode_channels(chunks.take(batch_slice))
            ).max(axis=0)
        logit_sums = arrays.segment_sums(
            self.activate(pooled) @ self.output, chunks.bounds
        )
        return sigmoid(logit_sums / chunks.counts + self.output_bias)

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Compute mean cross-entropy gradients. Every text must have the same number of chunks."""
        channels = _encode_channels(chunks)
        feature_maps = self.convolver()(channels)
        max_indices = feature_maps.argmax(axis=0)
        pooled = feature_maps.max(axis=0)
        activations = self.activate(pooled)
        logits = (activations @ self.output).reshape(len(labels), -1)
        errors = sigmoid(logits.mean(axis=1) + self.output_bias) - labels
        grad_logits = np.repeat(errors, logits.shape[1]) / logits.size
        grad_hidden = np.outer(grad_logits, self.output) * (1 - activations**2)
        grad_pooled = (grad_hidden @ self.hidden.T).ravel()
        grad_tables = np.empty((_WIDTH, 2, _VALUES, _FILTERS))
        for offset, grad_table in enumerate(grad_tables):
            inputs_at_max = np.take_along_axis(channels.T, max_indices + offset, 1)
            flat_indices = _FILTERS * inputs_at_max + np.arange(_FILTERS)
            grad_table.flat = np.bincount(
                flat_indices.ravel(), grad_pooled, grad_table.size
            )
        return ByteNetwork(
            filters=grad_tables.sum(axis=1),
            echoes=grad_tables[:, 1].sum(axis=1),
            hidden=pooled.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=activations.T @ grad_logits,
            output_bias=grad_logits.sum(),
        )


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    max_bytes: int = 16 << 20,
    steps: int = 400,
) -> ByteNetwork:
    """Train a ``quality`` classifier on a sample capped by ``max_examples`` and ``max_bytes``.

    The document text is the only input. If there is no labelled text, every score is 0.5.
    """
    return fit_network(
        sample_labelled_documents(documents, labels, max_examples, max_bytes), steps
    )


def fit_network(examples: LabelledExamples, steps: int, seed: int = 0) -> ByteNetwork:
    """Fit the network with Adam on mini-batches of chunks sampled at random from the examples."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork(
        filters=rng.normal(0, 0.05, (_WIDTH, _VALUES, _FILTERS)).astype(np.float32),
        echoes=np.tile(np.linspace(-0.5, 0.5, _FILTERS, dtype=np.float32), (_WIDTH, 1)),
        hidden=rng.normal(0, _FILTERS**-0.5, (_FILTERS, _HIDDEN)),
        hidden_bias=np.zeros(_HIDDEN),
        output=np.zeros(_HIDDEN),
        output_bias=np.zeros(1),
    )
    if len(examples.good):
        chunks = Chunks(examples.texts)
        optimiser = Adam(network, 0.02, steps)
        for _ in range(steps):
            sampled_ids = rng.integers(len(examples.good), size=_TEXTS_PER_STEP)
            text_ids = np.repeat(sampled_ids, _CHUNKS_PER_TEXT)
            batch = chunks.take(
                rng.integers(chunks.bounds[text_ids], chunks.bounds[text_ids + 1])
            )
            optimiser.descend(network.gradients(batch, examples.good[sampled_ids]))
    return network


def score_quality(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, computed from its full ``text``.

    Null and empty texts are both scored as a single chunk of padding. Rows are scored
    independently, including duplicates and rows with null ids. Other columns are ignored, and empty
    input returns no rows.
    """
    return _score_documents(documents, col("doc_id"), network)


def drop_low_quality(
    documents: DataFrame, network: ByteNetwork, threshold: float
) -> DataFrame:
    """Keep rows whose ``score_quality`` score is at least ``threshold``, preserving all columns."""
    scored_df = _score_documents(documents, document_struct(), network)
    return scored_df.filter(col("score") >= threshold).select("document.*")


def _encode_channels(chunks: np.ndarray) -> np.ndarray:
    """Add ``_VALUES`` to each byte that ends a 4-gram already seen in the lookback window."""
    codes = chunks.astype(np.uint32)
    ngrams = codes[:-3] << 24 ^ codes[1:-2] << 16 ^ codes[2:-1] << 8 ^ codes[3:]
    is_repeat = np.zeros(chunks.shape, bool)
    for lag in range(1, _REPEAT_LOOKBACK + 1):
        is_repeat[3 + lag :] |= ngrams[lag:] == ngrams[:-lag]
    return chunks + _VALUES * (is_repeat & (chunks != _PADDING))


def _score_documents(
    documents: DataFrame, passthrough_col: Column, network: ByteNetwork
) -> DataFrame:
    df = documents.select(passthrough_col, text_bytes())
    return annotate_rows(
        df, lambda batch: [network.probabilities(batch["text"])], "score double"
    )
