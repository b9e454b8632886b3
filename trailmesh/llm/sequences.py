"""Variable-length sequences packed in time-major order, so each time step is vectorised across sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from trailmesh.llm import spans


class PackedSequences:
    """Time-major layout: the first item of every sequence, then the second, and so on, longest sequence first.

    The sequences active at each step are therefore a prefix of those active at the previous step.
    `order` gives each item's original index, `owners` its sequence index, and `steps` each step's slice.
    """

    def __init__(self, offsets: np.ndarray) -> None:
        lengths = np.diff(offsets)
        self.running = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step_offsets = spans.offsets_from_counts(self.running)
        step_ids = spans.group_ids_from_offsets(step_offsets)
        self.owners = np.argsort(-lengths, kind="stable")[
            np.arange(len(step_ids)) - step_offsets[step_ids]
        ]
        self.order = offsets[self.owners] + step_ids
        self.cuts = step_offsets

    def steps(self, backward: bool = False) -> Iterator[tuple[slice, slice]]:
        """Yield aligned (predecessor, current) item slices for every step except the first."""
        step_offsets = self.cuts
        step_indices = range(1, len(self.running))
        for step in reversed(step_indices) if backward else step_indices:
            prev_start, start, stop = step_offsets[step - 1 : step + 2].tolist()
            yield slice(prev_start, prev_start + stop - start), slice(start, stop)

    @property
    def first_step(self) -> slice:
        return slice(0, int(self.running[0]) if len(self.running) else 0)
