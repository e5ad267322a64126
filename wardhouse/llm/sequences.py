"""Recurrences batched across sequences, since NumPy can't vectorise them along the time axis."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from wardhouse.llm import arrays


class PackedSequences:
    """A time-major layout of sequences: all first elements, then all second elements, and so on.

    Within a time step, sequences are sorted by descending length, so each step and its predecessors
    are both contiguous slices. ``places`` maps each element's sequence-major index to its packed
    index.
    """

    def __init__(self, lengths: np.ndarray):
        time_steps = arrays.concat_ranges(0, lengths)
        self.bounds = arrays.lengths_to_offsets(np.bincount(time_steps, minlength=1))
        ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        self.places = self.bounds[time_steps] + np.repeat(ranks, lengths)
        self.firsts = slice(0, self.bounds[1])
        self.later = slice(self.bounds[1], None)

    def arrange(self, values: np.ndarray) -> np.ndarray:
        """Reorder values from sequence-major order to packed order."""
        packed = np.empty_like(values)
        packed[self.places] = values
        return packed

    def predecessors(self) -> np.ndarray:
        """Return the packed index of the predecessor of each element in ``later``."""
        return arrays.concat_ranges(self.bounds[:-2], np.diff(self.bounds[1:]))

    def steps(self, backwards: bool = False) -> Iterator[tuple[slice, slice]]:
        """Yield the (predecessor, current) slices for each time step after the first."""
        offsets = self.bounds.tolist()
        time_steps = range(1, len(self.bounds) - 1)
        for step in reversed(time_steps) if backwards else time_steps:
            prev_start, start, end = offsets[step - 1 : step + 2]
            yield slice(prev_start, prev_start + end - start), slice(start, end)

    def forward(
        self, initial: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
    ) -> np.ndarray:
        """Run the scaled forward algorithm (Rabiner, 1989).

        ``emissions`` holds each packed element's weight for each state, and is overwritten in place
        with the state probabilities given the sequence so far. Returns each element's scaling
        factor; the product of a sequence's factors is the total weight of all its paths.
        """
        scales = np.empty((len(emissions), 1))
        ones = np.ones((len(initial), 1))

        def forward_step(curr: slice, prior: np.ndarray) -> None:
            alpha = emissions[curr]
            alpha *= prior
            alpha /= np.dot(alpha, ones, out=scales[curr])

        forward_step(self.firsts, initial)
        for prev, curr in self.steps():
            forward_step(curr, emissions[prev].dot(transitions))
        return scales[:, 0]

    def posteriors(
        self, initial: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute state posteriors and expected transition counts using forward-backward.

        Takes the same arguments as ``forward``, and also overwrites ``emissions``.
        """
        backward = emissions.copy()
        backward /= self.forward(initial, transitions, emissions)[:, None]
        transitions_t = np.ascontiguousarray(transitions.T)
        for prev, curr in self.steps(backwards=True):
            backward[prev] *= backward[curr].dot(transitions_t)
        prev_alpha = emissions.take(self.predecessors(), axis=0)
        expected_transitions = transitions * (prev_alpha.T @ backward[self.later])
        backward[self.firsts] *= initial
        backward[self.later] *= prev_alpha @ transitions
        return backward, expected_transitions
