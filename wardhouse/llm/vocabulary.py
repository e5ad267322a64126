"""Array-backed SentencePiece vocabulary for vectorised matching and decoding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from wardhouse.llm import arrays

# Scores are fixed-point multiples of this unit, so sums are order-independent and ties are exact.
SCORE_UNIT = 2.0**-20

_SPACE_MARKER = "▁"
_UNKNOWN_TOKEN_TEXT = " ⁇ "
_NORMALISATION_PROBE = "A  ﬁ\té "


class Vocabulary:
    """Vocabulary of a model with byte fallback and no normalisation, which can encode any text.

    ``scores`` holds log probabilities indexed by token id. A unigram model provides them directly.
    A BPE model stores only ranks, so probabilities are proportional to ``1 / rank`` (Zipf's law).
    Byte tokens score ten below the rarest piece, matching SentencePiece's unknown-token penalty.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        normalised = model.normalize(_NORMALISATION_PROBE).replace(_SPACE_MARKER, " ")
        if (
            not normalised.endswith(_NORMALISATION_PROBE)
            or model.unk_id() in self.byte_ids
        ):
            raise ValueError(f"{model_file} normalises text or has no byte fallback.")
        self.prefix = normalised.removesuffix(_NORMALISATION_PROBE).encode()
        self._unknown_id = model.unk_id()

        special_tokens = {idx: b"" for idx in ids if model.is_control(idx)}
        special_tokens |= {
            idx: bytes([byte]) for byte, idx in enumerate(self.byte_ids.tolist())
        }
        special_tokens[self._unknown_id] = _UNKNOWN_TOKEN_TEXT.encode()
        piece_bytes = (
            model.id_to_piece(idx).replace(_SPACE_MARKER, " ").encode() for idx in ids
        )
        surfaces = [
            special_tokens.get(idx, piece) for idx, piece in enumerate(piece_bytes)
        ]
        self.surfaces = pa.array(surfaces, pa.large_binary())
        regular_ids = [
            idx for idx in ids if idx not in special_tokens and not model.is_unused(idx)
        ]
        self.is_character = np.array([len(model.id_to_piece(idx)) == 1 for idx in ids])

        scores = _log_probabilities(np.array(model.get_score(regular_ids)))
        self.scores = np.full(len(ids), round((scores.min() - 10) / SCORE_UNIT))
        self.scores[regular_ids] = np.round(scores / SCORE_UNIT)
        self._index({surfaces[idx]: idx for idx in regular_ids})

    def _index(self, pieces: dict[bytes, int]) -> None:
        """Build a trie with nodes numbered breadth-first, which also keeps its edges sorted."""
        prefixes = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        _, *non_root = ordered = sorted(
            prefixes, key=lambda prefix: (len(prefix), prefix)
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(ordered)}
        self._edges = np.array(
            [node_ids[prefix[:-1]] << 8 | prefix[-1] for prefix in non_root]
        )
        self._node_pieces = np.array(
            [pieces.get(prefix, -1) for prefix in ordered], np.int32
        )
        self._joined = np.zeros(1 << 16, bool)
        self._joined[
            [prefix[-2] << 8 | prefix[-1] for prefix in ordered if len(prefix) > 1]
        ] = True

    def breaks(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over adjacent byte pairs that is true where no piece contains the pair."""
        return ~self._joined[data[:-1].astype(np.uint16) << 8 | data[1:]]

    def matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the starts, ends and ids of pieces within each byte segment, shortest first."""
        starts = np.arange(len(data))
        limits = np.repeat(offsets[1:], np.diff(offsets))
        nodes, length = np.zeros(len(data), np.int64), 0
        while len(starts):
            edge_keys = nodes << 8 | data[starts + length]
            edges = np.searchsorted(self._edges, edge_keys)
            has_edge = self._edges.take(edges, mode="clip") == edge_keys
            starts = starts[has_edge]
            nodes = edges[has_edge] + 1
            length = length + 1
            piece_ids = self._node_pieces[nodes]
            is_terminal = piece_ids >= 0
            yield starts[is_terminal], starts[is_terminal] + length, piece_ids[
                is_terminal
            ]
            in_bounds = starts + length < limits[starts]
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes; null or out-of-range ids map to the unknown token."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.surfaces)),
            flat_ids,
            self._unknown_id,
        )
        data, token_offsets = arrays.get_bytes_and_offsets(self.surfaces.take(flat_ids))
        text_offsets = token_offsets[
            arrays.lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        texts = arrays.to_binary_array(data, text_offsets).to_numpy(
            zero_copy_only=False
        )
        texts = [text.removeprefix(self.prefix) for text in texts]
        return pa.array(
            texts, pa.large_binary(), ids.is_null().to_numpy(zero_copy_only=False)
        )


def _log_probabilities(stored: np.ndarray) -> np.ndarray:
    """Convert BPE ranks (all-integer scores) to log probabilities; return unigram scores as is."""
    if (stored % 1).any():
        return stored
    weights = 1 / (1 + np.argsort(np.argsort(-stored, kind="stable")))
    return np.log(weights / weights.sum())
