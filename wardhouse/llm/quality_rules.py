"""Document filtering by content share, using a conditional random field (CRF) to label lines.

Each non-blank line is represented by a few shape and repetition features. A linear-chain CRF
combines these with the labels of neighbouring lines, and Viterbi decoding finds the most likely
sequence of content and boilerplate labels for the document. The CRF is trained on a bounded sample;
inference needs no shuffle.
"""

from __future__ import annotations

import string
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardhouse.llm import arrays
from wardhouse.llm.batches import annotate_rows
from wardhouse.llm.corpus import text_bytes
from wardhouse.llm.sequences import PackedSequences
from wardhouse.llm.training import Adam, sample_labelled_documents
from wardhouse.llm.words import PRESERVE_CASE, TokenizedTexts

CONTENT, BOILERPLATE = 0, 1

_SYMBOLS = b"#*$%&|<>"
_SENTENCE_ENDS = b".?!\"'"
_CHAR_START_BYTES = bytes(
    code for code in range(256) if code & 0xC0 != 0x80 and code != ord(" ")
)
_REPEAT_WINDOW = 8
_SPLICE_LENGTH = 3
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, content_share double, boilerplate_lines array<int>"
)


class Lines:
    """Metrics and CRF features for the non-blank lines in a batch of texts."""

    def __init__(self, texts: pa.Array):
        self._words = words = TokenizedTexts(texts, PRESERVE_CASE)
        line_starts = np.concatenate(
            [[0], np.flatnonzero(words.source == ord("\n")) + 1]
        )
        word_counts = np.diff(np.searchsorted(words.origins, line_starts))
        non_blank = np.flatnonzero(word_counts)
        self.words = word_counts[non_blank]
        self._word_bounds = arrays.lengths_to_offsets(self.words)
        self.owners = words.owners[self._word_bounds[:-1]]
        self.counts = np.bincount(self.owners, minlength=len(texts))
        self.numbers = (
            non_blank - np.searchsorted(line_starts, words.text_bounds)[self.owners]
        )
        self.characters, self.symbols = self._count(_CHAR_START_BYTES), self._count(
            _SYMBOLS
        )
        self.repeated_words = arrays.segment_sums(
            _repeated_window_mask(words), self._word_bounds
        )
        uniques, codes = arrays.distinct(
            arrays.to_binary_array(words.source, line_starts)
        )
        _, first_indices = np.unique(
            self.owners * len(uniques) + codes[non_blank], return_index=True
        )
        self.duplicate = np.ones(len(non_blank), bool)
        self.duplicate[first_indices] = False

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum a per-line metric for each text."""
        return arrays.segment_sums(values, arrays.lengths_to_offsets(self.counts))

    def features(self) -> np.ndarray:
        """Build the feature matrix, with one row per line and most values between 0 and 1."""
        data = np.frombuffer(self._words.data, np.uint8)
        last_bytes = data[self._words.starts[self._word_bounds[1:]] - 2]
        char_classes = (string.ascii_uppercase, string.digits, string.punctuation)
        byte_counts = self._count(b" ", inside=False)
        hashes = self._words.hashes(1)
        repeats_previous = hashes == np.roll(hashes, 1)
        repeats_previous[self._word_bounds[:-1]] = False
        return np.column_stack(
            [
                np.ones(len(self.words)),
                np.minimum(np.log(self.words) / 4, 1),
                np.minimum(self.characters / self.words / 16, 1),
                np.minimum(self.symbols / self.words, 1),
                *(self._count(chars.encode()) / byte_counts for chars in char_classes),
                np.isin(last_bytes, list(_SENTENCE_ENDS)),
                self.duplicate,
                self.repeated_words / self.words,
                arrays.segment_sums(repeats_previous, self._word_bounds) / self.words,
            ]
        )

    def _count(self, byte_set: bytes, inside: bool = True) -> np.ndarray:
        table = bytes((code in byte_set) == inside for code in range(256))
        matches = np.frombuffer(self._words.data.translate(table), np.uint8)
        return arrays.segment_sums(matches, self._words.starts[self._word_bounds])


class LineCRF(NamedTuple):
    """A linear-chain CRF with ``weights`` per (feature, label), ``transitions`` per label pair."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most likely line labels using Viterbi decoding. Ties resolve to content."""
        packed = PackedSequences(lengths)
        best_scores = packed.arrange(features @ self.weights)
        backpointers = np.zeros(best_scores.shape, np.intp)
        for prev, curr in packed.steps():
            path_scores = best_scores[prev, :, None] + self.transitions
            backpointers[curr] = path_scores.argmax(axis=1)
            best_scores[curr] += path_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for prev, curr in packed.steps(backwards=True):
            labels[prev] = np.choose(labels[curr], backpointers[curr].T)
        return labels[packed.places]

    def expectations(
        self, features: np.ndarray, packed: PackedSequences
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute label marginals and expected transition counts using forward-backward.

        Both ``features`` and the returned marginals are in packed order.
        """
        scores = features @ self.weights
        potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
        return packed.posteriors(np.ones(2), np.exp(self.transitions), potentials)


def train_line_crf(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 2000,
    max_bytes: int = 8 << 20,
) -> LineCRF:
    """Train a CRF on a sample capped by ``max_examples`` documents and ``max_bytes``.

    ``quality`` is a document-level label, so lines get weak labels: a line is boilerplate if its
    document is low quality or it duplicates an earlier line. These labels rarely change within a
    text, so the CRF is trained on synthetic texts built by shuffling short runs of lines. If
    line-level labels are available, use ``fit_crf`` instead.
    """
    examples = sample_labelled_documents(documents, labels, max_examples, max_bytes)
    lines = Lines(examples.texts)
    is_boilerplate = ~examples.good[lines.owners] | lines.duplicate
    rng = np.random.default_rng(0)
    run_ids = np.cumsum(rng.random(len(is_boilerplate)) < 1 / _SPLICE_LENGTH)
    permutation = np.argsort(rng.random(len(run_ids) + 1)[run_ids], kind="stable")
    weak_labels = np.where(is_boilerplate, BOILERPLATE, CONTENT)
    return fit_crf(
        lines.features()[permutation], lines.counts, weak_labels[permutation]
    )


def fit_crf(
    features: np.ndarray, lengths: np.ndarray, labels: np.ndarray, steps: int = 100
) -> LineCRF:
    """Fit a CRF by maximising the label likelihood under a Gaussian prior.

    With no training labels, the model labels every line as content.
    """
    crf = LineCRF(np.zeros((features.shape[1], 2)), np.zeros((2, 2)))
    packed = PackedSequences(lengths)
    features = packed.arrange(features)
    observed = np.eye(2)[packed.arrange(labels)]
    observed_transitions = observed[packed.predecessors()].T @ observed[packed.later]
    optimiser, l2_penalty = Adam(crf, 0.3, steps), 0.1
    for _ in range(steps):
        expected, expected_transitions = crf.expectations(features, packed)
        grad_weights = features.T @ (expected - observed) + l2_penalty * crf.weights
        optimiser.descend(
            [
                grad_weights,
                expected_transitions
                - observed_transitions
                + l2_penalty * crf.transitions,
            ]
        )
    return crf


def evaluate_documents(
    documents: DataFrame,
    field: LineCRF,
    min_content_share: float = 0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Compute quality metrics, line labels and a ``kept`` flag from each row's full ``text``.

    Words are split on ASCII whitespace and lines on line feeds. Returns ``doc_id`` and:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words in 8-grams that occur more than once in the text;
    - ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` repeated;
    - ``boilerplate_lines``: the zero-based numbers of the lines labelled as boilerplate;
    - ``content_share``: the fraction of word characters in content lines;
    - ``kept``: not ``base_failed``, and ``content_share`` is at least ``min_content_share``.

    All metrics are zero for null and empty texts. Rows are evaluated independently, including
    duplicates and rows with null ids. Other columns are ignored, and empty input returns no rows.
    """
    texts_df = documents.select("doc_id", text_bytes())
    metrics_df = annotate_rows(
        texts_df, partial(_compute_metrics, field), _METRICS_SCHEMA
    )
    n_words = col("n_words")
    failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    is_kept = ~failed & (col("content_share") >= min_content_share)
    return metrics_df.withColumns({"base_failed": failed, "kept": is_kept})


def _compute_metrics(field: LineCRF, batch: pa.RecordBatch) -> list:
    lines = Lines(batch["text"])
    is_content = field.decode(lines.features(), lines.counts) == CONTENT
    metrics = (
        lines.words,
        lines.characters,
        lines.symbols,
        lines.duplicate,
        lines.repeated_words,
    )
    total_chars = np.maximum(lines.per_text(lines.characters), 1)
    return [
        *map(lines.per_text, metrics),
        lines.per_text(lines.characters * is_content) / total_chars,
        arrays.to_list_array(lines.numbers[~is_content], lines.per_text(~is_content)),
    ]


def _repeated_window_mask(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words in n-grams that occur more than once in the same text.

    Candidates are found by hash, then verified by exact comparison.
    """
    starts = words.windows(_REPEAT_WINDOW)
    starts = starts[
        _is_duplicated(words.hashes(_REPEAT_WINDOW)[starts] + words.owners[starts])
    ]
    ngrams = pa.array(words.phrases(starts, starts + _REPEAT_WINDOW), pa.large_binary())
    uniques, codes = arrays.distinct(ngrams)
    starts = starts[_is_duplicated(words.owners[starts] * len(uniques) + codes)]
    return arrays.ranges_to_mask(starts, starts + _REPEAT_WINDOW, len(words))


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    _, codes, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[codes] > 1
