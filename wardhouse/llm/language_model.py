"""Score documents with a word-level hidden Markov model.

Text is tokenized on ASCII whitespace, with A-Z lower-cased and an end token appended. All tokens
are counted in a table that stays distributed. The counts define the smoothed unigram model
``(c + 0.5) / (N + 0.5 * (V + 1))``, where ``c`` is a token's count, ``N`` is the total token count
and ``V`` is the vocabulary size.

The hidden states emit symbols. Each frequent token has its own symbol. All other tokens share one
symbol and split its probability in proportion to their unigram probabilities, so every token still
has its own probability. Each Baum-Welch iteration runs forward-backward over all training texts and
sums the per-partition expected counts in Spark. Scoring uses the scaled forward algorithm, which is
exact for any sequence length.

Only a bounded number of the most frequent tokens is broadcast. The rest are looked up with a join,
which has less skew because the hottest keys are excluded.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    log10,
    monotonically_increasing_id,
    octet_length,
    when,
)

from wardhouse.llm import arrays
from wardhouse.llm.batches import annotate_rows, split_batches, map_batches
from wardhouse.llm.corpus import text_bytes
from wardhouse.llm.sequences import PackedSequences
from wardhouse.llm.words import LOWER_CASE, TokenizedTexts
from wardhouse.operators.lookups import lookup
from wardhouse.session import materialise, releasing_shuffles

_PSEUDO_COUNT = 0.5
_MIN_SYMBOL_FREQUENCY = 4
_MAX_BROADCAST_TOKEN_LENGTH = 64
_PRIOR_TOKENS_PER_SYMBOL = 0.2
_SYMBOL_DTYPE = np.dtype("<u2")
_COUNTING_BYTES = 8 << 20
_SCORING_BYTES = 4 << 20
_TRAINING_BYTES = 1 << 20


class HiddenMarkovModel(NamedTuple):
    """Initial-state, transition and emission probabilities, with one emission row per symbol."""

    start: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """The training tokens and their counts.

    ``frequent`` is a broadcast of the most frequent tokens' ranks and counts, and ``rare`` is a
    DataFrame of the remaining tokens. The top ranks are also symbol ids. ``shares`` holds each
    symbol's unigram probability, with the shared symbol last. ``mass`` is the unigram model's
    denominator.
    """

    frequent: Broadcast
    rare: DataFrame
    shares: np.ndarray
    tokens: int
    mass: float


class LanguageModel(NamedTuple):
    """A trained model, valid for the lifetime of its Spark session."""

    lexicon: Lexicon
    chain: HiddenMarkovModel


def train_language_model(
    documents: DataFrame,
    states: int = 8,
    passes: int = 5,
    max_symbols: int = 1 << 15,
    max_broadcast_tokens: int = 1 << 18,
) -> LanguageModel:
    """Count the tokens in ``text``, then run ``passes`` Baum-Welch iterations over the full corpus.

    Null text is treated as empty and contains only the end token. Rows are not deduplicated. With
    no training rows, the vocabulary is empty and the unknown token has probability 1.
    """
    if max_symbols > np.iinfo(_SYMBOL_DTYPE).max:
        raise ValueError(f"There is room for {np.iinfo(_SYMBOL_DTYPE).max} symbols.")
    texts = documents.select(text_bytes())
    with releasing_shuffles(documents.sparkSession):
        lexicon = _build_lexicon(texts, max_symbols, max_broadcast_tokens)
        encode_fn = partial(_encode_batch, lexicon.frequent, len(lexicon.shares) - 1)
        # Batch texts of similar length, since the longest sequence sets a batch's number of steps.
        encoded = map_batches(texts, encode_fn, "text binary", _SCORING_BYTES)
        encoded = materialise(
            encoded.sortWithinPartitions(octet_length("text")), "symbols"
        )
        chain = _init_hmm(states, lexicon.shares)
        for _ in range(passes):
            chain = _baum_welch_step(encoded, chain, lexicon.shares)
    return LanguageModel(lexicon, chain)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log10 probability of each row's full ``text`` as ``score``.

    Also returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and the unigram
    model's ``base_score``. Null text is treated as empty. Rows are scored independently, including
    duplicates and null ids. Other columns are ignored, and empty input produces no rows.
    """
    lexicon, chain = model
    relative = chain._replace(emissions=chain.emissions / lexicon.shares[:, None])
    scored = annotate_rows(
        documents.select("doc_id", text_bytes()),
        partial(_score_batch, lexicon.frequent, lexicon.mass, relative),
        "n_tokens bigint, n_known bigint, base_score double, gain double, rare array<binary>",
        _SCORING_BYTES,
    )
    scored = materialise(
        scored.withColumn("row", monotonically_increasing_id()), "scored"
    )
    # Rare tokens were scored as unknown above; correct the scores using their actual counts.
    rare_tokens = scored.selectExpr("row", "explode(rare) AS token")
    matched = lookup(rare_tokens, lexicon.rare, "token", "inner")
    corrections = matched.groupBy("row").agg(
        count("*").alias("n_rare"),
        F.sum(log10(col("count") / _PSEUDO_COUNT + 1)).alias("correction"),
    )
    return scored.join(corrections, "row", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "n_known + coalesce(n_rare, 0) AS n_known",
        "base_score + coalesce(correction, 0) AS base_score",
        "base_score + coalesce(correction, 0) + gain AS score",
    )


def _build_lexicon(
    texts: DataFrame, max_symbols: int, max_broadcast_tokens: int
) -> Lexicon:
    partial_counts = map_batches(
        texts, _count_batch_tokens, "token binary, count bigint", _COUNTING_BYTES
    )
    counts = materialise(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")), "counts"
    )
    # Bucket token counts by powers of two and broadcast as many complete buckets as fit.
    is_short = octet_length("token") <= _MAX_BROADCAST_TOKEN_LENGTH
    bucket = when(is_short, length(F.bin("count"))).otherwise(0)
    histogram = sorted(
        counts.groupBy(bucket).agg(count("*"), F.sum("count")).collect(), reverse=True
    )
    vocab_size = n_tokens = cutoff = 0
    for bucket_id, bucket_vocab_size, bucket_tokens in histogram:
        vocab_size = vocab_size + bucket_vocab_size
        n_tokens = n_tokens + bucket_tokens
        if vocab_size > max_broadcast_tokens:
            cutoff = max(cutoff, bucket_id)
    top_tokens = counts.filter(bucket > cutoff).toArrow()
    top_tokens = top_tokens.sort_by([("count", "descending"), ("token", "ascending")])
    rank_by_token = {
        token: rank for rank, token in enumerate(top_tokens["token"].to_numpy())
    }
    ranked_counts = top_tokens["count"].to_numpy()
    mass = n_tokens + _PSEUDO_COUNT * (vocab_size + 1)
    symbol_counts = (
        ranked_counts[ranked_counts >= _MIN_SYMBOL_FREQUENCY][:max_symbols]
        + _PSEUDO_COUNT
    )
    return Lexicon(
        frequent=texts.sparkSession.sparkContext.broadcast(
            (rank_by_token, np.append(ranked_counts, 0))
        ),
        rare=counts.filter(bucket <= cutoff),
        shares=np.append(symbol_counts, mass - symbol_counts.sum()) / mass,
        tokens=n_tokens,
        mass=mass,
    )


def _init_hmm(states: int, symbol_probs: np.ndarray) -> HiddenMarkovModel:
    """Create an HMM with high self-transition probabilities and perturbed unigram emissions."""
    emissions = symbol_probs[:, None] * np.random.default_rng(0).lognormal(
        0, 0.3, (len(symbol_probs), states)
    )
    transitions = 0.98 * np.eye(states) + 0.02 / states
    return HiddenMarkovModel(
        np.full(states, 1 / states), transitions, emissions / emissions.sum(axis=0)
    )


def _baum_welch_step(
    encoded: DataFrame, chain: HiddenMarkovModel, symbol_probs: np.ndarray
) -> HiddenMarkovModel:
    """Run one Baum-Welch iteration, with weak priors that keep every probability above zero."""
    states = len(chain.start)
    names = [f"state_{state}" for state in range(states)]
    schema = ", ".join(["row bigint", *(f"{name} double" for name in names)])
    partial_counts = encoded.mapInArrow(partial(_expected_counts, chain, names), schema)
    row_indices, *columns = partial_counts.groupBy("row").sum(*names).toArrow().columns
    counts = np.zeros((1 + states + len(symbol_probs), states))
    counts[row_indices.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in columns]
    )
    start = counts[0] + 1 / states
    transitions = counts[1 : 1 + states] + 1 / states
    emissions = (
        counts[1 + states :]
        + _PRIOR_TOKENS_PER_SYMBOL * len(symbol_probs) * symbol_probs[:, None]
    )
    return HiddenMarkovModel(
        start / start.sum(),
        transitions / transitions.sum(axis=1)[:, None],
        emissions / emissions.sum(axis=0),
    )


def _expected_counts(
    chain: HiddenMarkovModel, names: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's expected counts (the E-step), with one column per state.

    Row 0 holds initial-state counts, followed by a transition row per state and an emission row
    per symbol.
    """
    states = len(chain.start)
    n_symbols = len(chain.emissions)
    counts = np.zeros((1 + states + n_symbols, states))
    for batch in split_batches(batches, _TRAINING_BYTES):
        data, offsets = arrays.get_bytes_and_offsets(batch["text"])
        packed = PackedSequences(np.diff(offsets) // _SYMBOL_DTYPE.itemsize)
        symbols = packed.arrange(data.view(_SYMBOL_DTYPE)).astype(np.intp)
        weights = chain.emissions.take(symbols, axis=0)
        posteriors, transition_counts = packed.posteriors(
            chain.start, chain.moves, weights
        )
        counts[0] += posteriors[packed.firsts].sum(axis=0)
        counts[1 : 1 + states] += transition_counts
        for state in range(states):
            counts[1 + states :, state] += np.bincount(
                symbols, posteriors[:, state], n_symbols
            )
    row_indices = np.flatnonzero(counts.any(axis=1))
    yield pa.record_batch([row_indices, *counts[row_indices].T], ["row", *names])


def _tokenize_batch(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, each token's dictionary index, and the token count per text."""
    words = TokenizedTexts(batch["text"], LOWER_CASE)
    ends = words.bounds[1:]
    offsets_with_eos = np.insert(words.starts, ends, words.starts[ends])
    return (
        *arrays.distinct(arrays.to_binary_array(words.data, offsets_with_eos)),
        words.counts + 1,
    )


def _lookup_ranks(tokens: pa.Array, rank_by_token: dict[bytes, int]) -> np.ndarray:
    ranks = map(
        rank_by_token.get,
        tokens.to_numpy(zero_copy_only=False),
        repeat(len(rank_by_token)),
    )
    return np.fromiter(ranks, np.intp, len(tokens))


def _count_batch_tokens(batch: pa.RecordBatch) -> list:
    distinct_tokens, codes, _ = _tokenize_batch(batch)
    return [distinct_tokens, np.bincount(codes)]


def _encode_batch(
    frequent: Broadcast, shared_symbol: int, batch: pa.RecordBatch
) -> list[pa.Array]:
    distinct_tokens, codes, lengths = _tokenize_batch(batch)
    symbols = np.minimum(
        _lookup_ranks(distinct_tokens, frequent.value[0]), shared_symbol
    ).astype(_SYMBOL_DTYPE)
    return [
        arrays.to_binary_array(
            symbols[codes], _SYMBOL_DTYPE.itemsize * arrays.lengths_to_offsets(lengths)
        )
    ]


def _score_batch(
    frequent: Broadcast, mass: float, relative: HiddenMarkovModel, batch: pa.RecordBatch
) -> list:
    """Score a batch of texts, treating tokens outside the broadcast as unknown.

    The emissions in ``relative`` are divided by the unigram probabilities, so the forward algorithm
    gives the log-likelihood gain over the unigram model.
    """
    rank_by_token, counts = frequent.value
    distinct_tokens, codes, lengths = _tokenize_batch(batch)
    ranks = _lookup_ranks(distinct_tokens, rank_by_token)[codes]
    offsets = arrays.lengths_to_offsets(lengths)
    packed = PackedSequences(lengths)
    weights = relative.emissions.take(packed.arrange(ranks), axis=0, mode="clip")
    scales = packed.forward(relative.start, relative.moves, weights)
    is_rare = ranks == len(rank_by_token)
    n_rare = arrays.segment_sums(is_rare, offsets)
    return [
        lengths,
        lengths - n_rare,
        arrays.segment_sums(np.log10((counts + _PSEUDO_COUNT) / mass)[ranks], offsets),
        arrays.segment_sums(np.log10(scales)[packed.places], offsets),
        arrays.to_list_array(distinct_tokens.take(codes[is_rare]), n_rare),
    ]
