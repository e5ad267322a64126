"""Tokenize a batch of texts into flat arrays.

Only ASCII characters act as delimiters or are lowercased, so all operations work on UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wardhouse.llm import arrays

SPANS_TYPE = "array<struct<start: int, end: int>>"

_SPACE = ord(" ")
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 64)
_NGRAM_BATCH_SIZE = 1 << 16


def _build_translation_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators))


# Translation tables that map every separator to a space.
PRESERVE_CASE = _build_translation_table(b"\t\n\v\f\r")
LOWER_CASE = PRESERVE_CASE.lower()
LOWER_ALPHANUMERIC = _build_translation_table(
    bytes(c for c in range(128) if not chr(c).isalnum())
).lower()


class TokenizedTexts:
    """The tokens of a batch of texts, indexed consecutively across texts. Null texts have none.

    ``data`` stores each token followed by a space, with token ``i`` at offset ``starts[i]``.
    ``source`` stores each original text followed by a line feed, with token ``i`` at offset
    ``origins[i]``. Text ``t`` has ``counts[t]`` tokens starting at token index ``bounds[t]``, and
    ``owners`` maps each token to its text index.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        self._texts = texts.cast(pa.binary())
        terminated = pc.binary_join_element_wise(self._texts.fill_null(b""), b"", b"\n")
        self.source, self.text_bounds = arrays.get_bytes_and_offsets(terminated)
        translated = np.frombuffer(
            self.source.tobytes().translate(translation_table), np.uint8
        )
        token_mask = translated != _SPACE
        boundaries = np.flatnonzero(np.diff(token_mask, prepend=False))
        self.origins = boundaries[0::2].copy()
        ends = boundaries[1::2]
        token_mask[ends] = True
        self.data = translated[token_mask].tobytes()
        self.starts = arrays.lengths_to_offsets(ends - self.origins + 1)
        self.bounds = np.searchsorted(self.origins, self.text_bounds)
        self.counts = np.diff(self.bounds)
        self.owners = arrays.lengths_to_segment_ids(self.counts)
        self._rolling: tuple[np.ndarray, np.ndarray] | None = None

    def __len__(self) -> int:
        return len(self.origins)

    def spelled(self) -> pa.Array:
        """Return the bytes of each token, including its trailing space."""
        return arrays.to_binary_array(self.data, self.starts)

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Yield the space-joined tokens of each non-empty, half-open token range."""
        data = self.data
        for i in range(0, len(starts), _NGRAM_BATCH_SIZE):
            byte_starts = self.starts[starts[i : i + _NGRAM_BATCH_SIZE]].tolist()
            byte_ends = (self.starts[ends[i : i + _NGRAM_BATCH_SIZE]] - 1).tolist()
            yield from [data[start:end] for start, end in zip(byte_starts, byte_ends)]

    def windows(self, n: int) -> np.ndarray:
        """Return the start index of every ``n``-gram that lies within a single text."""
        return arrays.concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - n + 1, 0)
        )

    def hashes(self, n: int) -> np.ndarray:
        """Return a 64-bit rolling hash of every ``n``-gram, including those that span texts."""
        if self._rolling is None:
            vocabulary, token_ids = arrays.distinct(self.spelled())
            digests = map(
                xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)
            )
            terms = np.fromiter(digests, np.uint64, len(vocabulary))[token_ids]
            terms *= _powers(_HASH_MULTIPLIER, len(self))
            prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
            self._rolling = prefix_sums, _powers(_HASH_MULTIPLIER_INVERSE, len(self))
        prefix_sums, inverse_powers = self._rolling
        window_sums = prefix_sums[n:] - prefix_sums[:-n]
        return (window_sums * inverse_powers[: len(window_sums)]).view(np.int64)

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end of each maximal run of masked tokens within a text."""
        continues_run = mask[1:] & mask[:-1] & (self.owners[1:] == self.owners[:-1])
        is_run_start = mask.copy()
        is_run_end = mask.copy()
        is_run_start[1:] &= ~continues_run
        is_run_end[:-1] &= ~continues_run
        return np.flatnonzero(is_run_start), np.flatnonzero(is_run_end) + 1

    def spans(self, mask: np.ndarray) -> pa.Array:
        """Convert a token mask to one ``SPANS_TYPE`` value per text, with text-relative indices."""
        starts, ends = self.runs(mask)
        text_ids = self.owners[starts]
        offsets = [
            (indices - self.bounds[text_ids]).astype(np.int32)
            for indices in (starts, ends)
        ]
        return arrays.to_list_array(
            pa.StructArray.from_arrays(offsets, ["start", "end"]),
            np.bincount(text_ids, minlength=len(self.counts)),
        )

    def marked(self, spans: pa.Array) -> np.ndarray:
        """Convert per-text ``SPANS_TYPE`` values to a token mask. Spans may overlap or be null."""
        base_indices = np.repeat(
            self.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
        )
        starts, ends = (
            base_indices + offsets.to_numpy() for offsets in spans.flatten().flatten()
        )
        return arrays.ranges_to_mask(starts, ends, len(self))

    def without(self, mask: np.ndarray) -> pa.Array:
        """Return the original texts with masked tokens and their trailing separators removed."""
        starts, ends = self.runs(mask)
        text_ids = self.owners[starts]
        text_ends = self.text_bounds[1:] - 1
        byte_starts = self.origins[starts]
        byte_ends = np.minimum(
            np.append(self.origins, len(self.source))[ends], text_ends[text_ids]
        )
        keep_mask = ~arrays.ranges_to_mask(byte_starts, byte_ends, len(self.source))
        keep_mask[text_ends] = False
        offsets = arrays.lengths_to_offsets(
            arrays.segment_sums(keep_mask, self.text_bounds)
        )
        texts = arrays.to_binary_array(self.source[keep_mask], offsets)
        return pc.if_else(self._texts.is_valid(), texts, None)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
