"""Helpers shared by the kernels."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def columns(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [table[name].to_numpy(zero_copy_only=False) for name in names]


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range ids and element indices."""
    lengths = stops - starts
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) + (stops - np.cumsum(lengths))[range_ids],
    )


def flatten(lists: pa.ListArray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten a list-of-structs column into parent row indices and one array per struct field."""
    row_indices = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    return row_indices, [
        field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()
    ]


def sorted_groups(
    batch: pa.RecordBatch, keys: Sequence[str], *extra_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices that group rows by key, and each group's start offset. Null keys compare equal."""
    codes = [
        *(batch[key].dictionary_encode("encode").indices.to_numpy() for key in keys),
        *extra_keys,
    ]
    order = np.lexsort(codes[::-1])
    key_changed = np.logical_or.reduce(
        [code[order[1:]] != code[order[:-1]] for code in codes]
    )
    return order, np.flatnonzero(np.append(True, key_changed))


def distinct_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    order, starts = sorted_groups(batch, batch.column_names)
    return batch.take(order[starts])
