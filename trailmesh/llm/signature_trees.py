"""Signature trees over token sets, with a dual-tree traversal that finds all pairs of similar sets.

Each task's sets are divided into groups whose size is bounded upstream in Spark. A group has either one
tree for a self-join or two trees to join with each other. All trees are built and traversed together.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd

from trailmesh.kernels.arrays import expand_ranges
from trailmesh.llm import spans

FAN_OUT = 4
# Number of 64-bit bitmap words compared per traversal step.
STEP_WORDS = 1 << 18


class TreeLevel(NamedTuple):
    """The nodes at one height. The children of node ``i`` are in the range ``first_child[i]:first_child[i + 1]``."""

    tree: np.ndarray
    tokens: np.ndarray  # Bitwise OR of the subtree's token bitmaps
    marks: np.ndarray  # Bitwise AND of the subtree's mark bitmaps
    smallest: np.ndarray
    largest: np.ndarray
    first_child: np.ndarray


class BitmapLayout(NamedTuple):
    """The bit positions of each set within its group, and each group's bitmap width in 64-bit words."""

    member: np.ndarray
    bit: np.ndarray
    widths: np.ndarray

    @classmethod
    def assign(
        cls, values: np.ndarray, offsets: np.ndarray, group_ids: np.ndarray
    ) -> BitmapLayout:
        """Assign a unique bit to each value shared by multiple sets in a group, so that popcounts are exact."""
        set_ids = spans.group_ids_from_offsets(offsets)
        keys = pd.Series(spans.hash_with_keys(values, group_ids[set_ids]))
        is_shared = keys.duplicated(keep=False).to_numpy()
        set_ids = set_ids[is_shared]
        codes = pd.factorize(keys[is_shared])[0]
        # Sets are sorted by group, so each group's codes are contiguous.
        code_offsets = np.zeros(group_ids[-1] + 2, np.int64)
        np.maximum.at(code_offsets, group_ids[set_ids] + 1, codes + 1)
        code_offsets = np.maximum.accumulate(code_offsets)
        return cls(
            set_ids,
            codes - code_offsets[group_ids[set_ids]],
            np.diff(code_offsets) // 64 + 1,
        )

    def bitmaps(self, row_by_set: np.ndarray, width: int) -> np.ndarray:
        """Build bitmaps for the selected sets. `row_by_set` maps each set to its output row, or -1 to skip it."""
        bitmaps = np.zeros((row_by_set.max() + 1) * width, np.uint64)
        row = row_by_set[self.member]
        row, bit = row[row >= 0], self.bit[row >= 0]
        np.bitwise_or.at(
            bitmaps,
            row * width + (bit >> 6),
            np.uint64(1) << (bit & 63).astype(np.uint64),
        )
        return bitmaps.reshape(-1, width)


def find_similar_pairs(
    group_ids: np.ndarray,
    side: np.ndarray,
    sets: tuple[np.ndarray, np.ndarray],
    marks: tuple[np.ndarray, np.ndarray],
    threshold: Fraction,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, all pairs of sets within a group that meet the Jaccard `threshold` and share no mark.

    `group_ids` must ascend from 0. Sets on `side` 0 are self-joined, and those on side 1 are joined with
    those on side 2. `sets` and `marks` are (64-bit values, offsets) tuples. Sets must be non-empty.
    """
    token_layout = BitmapLayout.assign(*sets, group_ids)
    mark_layout = BitmapLayout.assign(*marks, group_ids)
    sizes = np.diff(sets[1])
    tree_ids = 3 * group_ids + side
    # Similar sets usually have the same minimum token, so this sort order keeps the signatures selective.
    order = np.lexsort([sizes, np.minimum.reduceat(sets[0], sets[1][:-1]), tree_ids])
    width_classes = np.ceil(np.log2(token_layout.widths))[group_ids[order]]
    for width_class in np.unique(width_classes):
        set_ids = order[width_classes == width_class]
        row_by_set = np.full(len(group_ids), -1)
        row_by_set[set_ids] = np.arange(len(set_ids))
        bitmaps = (
            layout.bitmaps(row_by_set, layout.widths[group_ids[set_ids]].max())
            for layout in (token_layout, mark_layout)
        )
        leaves = TreeLevel(
            tree_ids[set_ids],
            *bitmaps,
            sizes[set_ids],
            sizes[set_ids],
            np.zeros(0, np.int64),
        )
        for a, b in traverse(build_tree_levels(leaves), threshold):
            yield set_ids[a], set_ids[b]


def build_tree_levels(leaves: TreeLevel) -> list[TreeLevel]:
    """Build all tree levels bottom-up, from the `leaves` to the roots."""
    levels = [leaves]
    while len(spans.run_starts((children := levels[-1]).tree)) < len(children.tree):
        index_in_tree = np.arange(len(children.tree)) - np.searchsorted(
            children.tree, children.tree
        )
        first_child = np.flatnonzero(index_in_tree % FAN_OUT == 0)
        levels.append(
            TreeLevel(
                children.tree[first_child],
                np.bitwise_or.reduceat(children.tokens, first_child),
                np.bitwise_and.reduceat(children.marks, first_child),
                np.minimum.reduceat(children.smallest, first_child),
                np.maximum.reduceat(children.largest, first_child),
                np.append(first_child, len(children.tree)),
            )
        )
    return levels


def traverse(
    levels: list[TreeLevel], threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield similar leaf pairs by depth-first traversal, pruning node pairs that cannot contain similar sets."""
    tree_ids = levels[-1].tree
    self_join_roots = np.flatnonzero(tree_ids % 3 == 0)
    left_roots = np.flatnonzero((tree_ids[:-1] % 3 == 1) & (np.diff(tree_ids) == 1))
    batch_size = STEP_WORDS // levels[0].tokens.shape[1] + 1
    stack = [
        (
            len(levels) - 1,
            np.append(self_join_roots, left_roots),
            np.append(self_join_roots, left_roots + 1),
        )
    ]
    while stack:
        height, a, b = stack.pop()
        if len(a) > batch_size:
            stack.append((height, a[batch_size:], b[batch_size:]))
        a, b = _promising(levels[height], a[:batch_size], b[:batch_size], threshold)
        if height == 0:
            yield a[a != b], b[a != b]
        elif len(a):
            first_child = levels[height].first_child
            pair_ids, left = expand_ranges(first_child[a], first_child[a + 1])
            # When a node is paired with itself, pair each child only with itself and its later siblings.
            left_indices, right = expand_ranges(
                np.maximum(first_child[b[pair_ids]], left), first_child[b[pair_ids] + 1]
            )
            stack.append((height - 1, left[left_indices], right))


def _promising(
    level: TreeLevel, a: np.ndarray, b: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Keep node pairs that share no mark and whose Jaccard upper bound meets `threshold`. Exact for leaves."""
    no_shared_mark = ~(level.marks[a] & level.marks[b]).any(axis=1)
    a, b = a[no_shared_mark], b[no_shared_mark]
    overlap = np.bitwise_count(level.tokens[a] & level.tokens[b]).sum(
        axis=1, dtype=np.int64
    )
    overlap = np.minimum(overlap, np.minimum(level.largest[a], level.largest[b]))
    union = (
        np.maximum(level.smallest[a], overlap)
        + np.maximum(level.smallest[b], overlap)
        - overlap
    )
    meets_threshold = overlap * threshold.denominator >= union * threshold.numerator
    return a[meets_threshold], b[meets_threshold]
