"""N-best search over a segmentation lattice, using forward Viterbi and backward A*.

The algorithm follows Nagata (1994). The forward pass computes the best score of any path to each
node. That score is an exact heuristic for the backward search, so complete paths are popped from
the priority queue in best-first order and only paths that end up in the results are expanded.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator
from itertools import accumulate
from operator import itemgetter

import numpy as np
import pyarrow as pa

from wardhouse.llm import arrays
from wardhouse.llm.sequences import PackedSequences
from wardhouse.llm.vocabulary import Vocabulary

NO_ALTERNATIVE = np.iinfo(np.int64).max

_START = -1


class Lattice:
    """Segmentation lattices for a batch of non-empty strings, with one node after each byte.

    The best path for string ``s`` scores ``totals[s]`` and consists of ``counts[s]`` pieces in
    ``ids``, starting at offset ``bounds[s]``. ``margins[s]`` is the score gap to the second-best
    path, or ``NO_ALTERNATIVE`` if there is none. Ties go to the path with the longer last piece.
    """

    def __init__(self, strings: pa.Array, vocabulary: Vocabulary):
        data, offsets = arrays.get_bytes_and_offsets(strings)
        packed = PackedSequences(np.diff(offsets))
        self._last_nodes = packed.places[offsets[1:] - 1]
        self._link(data, offsets, packed.places, vocabulary)
        best_edges, node_margins = self._viterbi(packed)

        on_path = np.zeros(len(data), bool)
        nodes = self._last_nodes
        while len(nodes):
            on_path[nodes] = True
            nodes = self._sources[best_edges[nodes]]
            nodes = nodes[nodes != _START]
        is_piece_end = on_path[packed.places]
        path = packed.places[is_piece_end]
        self.ids = self._pieces[best_edges[path]]
        self.counts = arrays.segment_sums(is_piece_end, offsets)
        self.bounds = arrays.lengths_to_offsets(self.counts)
        self.totals = self._forward[self._last_nodes]
        self.margins = np.minimum.reduceat(node_margins[path], self.bounds[:-1])

    def best_paths(
        self, string_indices: np.ndarray, n_best: int
    ) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield the N-best paths through the concatenated strings as (score, ids per string)."""
        last_nodes = self._last_nodes[string_indices].tolist()
        prefix_scores = [0, *accumulate(self.totals[string_indices].tolist())]
        queue = [(prefix_scores[-1], len(string_indices) - 1, last_nodes[-1], 0, None)]
        while queue and n_best:
            score, string_pos, node, backward_score, backpointer = queue.pop()
            if node == _START and string_pos == 0:
                yield score, _backtrack(backpointer, len(string_indices))
                n_best -= 1
                continue
            if node == _START:
                string_pos, node = string_pos - 1, last_nodes[string_pos - 1]
            for source, piece_id, edge_score, forward_score in self._edges_into(node):
                total = prefix_scores[string_pos] + forward_score + backward_score
                hypothesis = (
                    total,
                    string_pos,
                    source,
                    backward_score + edge_score,
                    (string_pos, piece_id, backpointer),
                )
                insort(queue, hypothesis, key=itemgetter(0))
            # Hypothesis scores are exact, so it is safe to prune all but the top n_best.
            del queue[:-n_best]

    def _edges_into(self, node: int) -> Iterator[tuple[int, int, int, int]]:
        edges = slice(self._edge_bounds[node], self._edge_bounds[node + 1])
        columns = (self._sources, self._pieces, self._scores, self._arrivals)
        return zip(*[column[edges].tolist() for column in columns])

    def _link(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        nodes: np.ndarray,
        vocabulary: Vocabulary,
    ) -> None:
        """Build the edge arrays, sorted by target node with shorter edges first."""
        matches = zip(*vocabulary.matches(data, offsets), [np.zeros(0, np.int32)] * 3)
        starts, ends, piece_ids = map(np.concatenate, matches)
        is_character = vocabulary.is_character[piece_ids]
        fallback_positions = np.flatnonzero(
            ~arrays.ranges_to_mask(starts[is_character], ends[is_character], len(data))
        )
        targets = nodes[np.concatenate([fallback_positions, ends - 1])]
        order = np.argsort(targets, kind="stable")
        previous_nodes = np.roll(nodes, 1)
        previous_nodes[offsets[:-1]] = _START
        self._sources = previous_nodes[
            np.concatenate([fallback_positions, starts])[order]
        ]
        fallback_ids = vocabulary.byte_ids[data[fallback_positions]]
        self._pieces = np.concatenate([fallback_ids, piece_ids], dtype=np.int32)[order]
        self._scores = vocabulary.scores[self._pieces]
        self._edge_bounds = arrays.lengths_to_offsets(
            np.bincount(targets, minlength=len(data))
        )

    def _viterbi(self, packed: PackedSequences) -> tuple[np.ndarray, np.ndarray]:
        """Score all nodes and return each node's best incoming edge and margin over the next best."""
        reachable = np.flatnonzero(np.diff(self._edge_bounds))
        first_edges = self._edge_bounds[reachable]
        self._forward = np.zeros(len(self._edge_bounds), np.int64)
        self._arrivals = self._scores.copy()
        edge_offsets = self._edge_bounds[packed.bounds].tolist()
        node_offsets = np.searchsorted(reachable, packed.bounds).tolist()
        for step in range(len(edge_offsets) - 1):
            edges = slice(*edge_offsets[step : step + 2])
            nodes = slice(*node_offsets[step : step + 2])
            path_scores = self._arrivals[edges]
            path_scores += self._forward[self._sources[edges]]
            best_scores = np.maximum.reduceat(
                path_scores, first_edges[nodes] - edges.start
            )
            self._forward[reachable[nodes]] = best_scores

        score_gaps = (
            np.repeat(self._forward[:-1], np.diff(self._edge_bounds)) - self._arrivals
        )
        best_edges, node_margins = np.zeros((2, len(self._forward)), np.int64)
        best_edges[reachable] = np.maximum.reduceat(
            np.where(score_gaps, 0, np.arange(len(score_gaps))), first_edges
        )
        score_gaps[best_edges[reachable]] = NO_ALTERNATIVE
        node_margins[reachable] = np.minimum.reduceat(score_gaps, first_edges)
        return best_edges, node_margins


def _backtrack(backpointer: tuple | None, n_strings: int) -> list[list[int]]:
    ids: list[list[int]] = [[] for _ in range(n_strings)]
    while backpointer:
        string_pos, piece_id, backpointer = backpointer
        ids[string_pos].append(piece_id)
    return ids
