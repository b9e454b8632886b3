"""Vectorized word, line and n-gram spans over a batch of texts, stored as byte ranges to avoid Python objects."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trailmesh.kernels.arrays import expand_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Spans(NamedTuple):
    """Sorted byte ranges in `data`. The slice ``first[i]:first[i + 1]`` selects the spans of text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        return group_ids_from_offsets(self.first)

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each span as a zero-padded uint64."""
        return _read_uint64(self.data, self.starts, self.stops)

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.stops)

    def distinct(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the spans, returning the indices and distinct strings. Spans must not overlap."""
        offsets = np.append(
            np.column_stack([self.starts, self.stops]).ravel(), len(self.data)
        )
        encoded = (
            strings_from_buffer(self.data, offsets)
            .take(np.arange(0, len(offsets) - 1, 2))
            .dictionary_encode()
        )
        return encoded.indices.to_numpy(), encoded.dictionary


def hash_ranges(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of the full contents of each byte range."""
    lengths = stops - starts
    hashes = hash_with_keys(mix64(_read_uint64(data, starts, stops)), lengths)
    long_ids = np.flatnonzero(lengths > 8)
    ids, blocks = expand_ranges(
        np.ones(len(long_ids), np.int64), (lengths[long_ids] + 7) // 8
    )
    ids = long_ids[ids]
    np.add.at(
        hashes,
        ids,
        mix64(
            hash_with_keys(
                mix64(_read_uint64(data, starts[ids] + 8 * blocks, stops[ids])), blocks
            )
        ),
    )
    return mix64(hashes)


def _read_uint64(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    unaligned_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    return unaligned_view[starts] & LOW_BYTE_MASKS[np.minimum(stops - starts, 8)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_with_keys(hashes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Combine `hashes` with integer `keys`, so that equal hashes with different keys no longer match."""
    return hashes + keys.astype(np.uint64) * GOLDEN_GAMMA


def offsets_from_counts(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_ids_from_offsets(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the group `offsets`."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def to_byte_buffer(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from a byte buffer and offsets; the inverse of `to_byte_buffer`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def find_byte_runs(data: np.ndarray, offsets: np.ndarray, mask: np.ndarray) -> Spans:
    """Find the maximal runs of bytes where `mask` is true. Runs never cross text boundaries."""
    continues_run = np.zeros(len(data) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return Spans(
        data,
        starts,
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def in_range(data: np.ndarray, low: str, high: str) -> np.ndarray:
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def is_utf8_char_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def words(texts: pa.Array) -> Spans:
    """Tokenize the texts on ASCII whitespace."""
    data, offsets = to_byte_buffer(texts)
    return find_byte_runs(
        data, offsets, (data != ord(" ")) & ~in_range(data, "\t", "\r")
    )


def letter_runs(texts: pa.Array) -> Spans:
    """Tokenize the texts into runs of ASCII letters and non-ASCII characters."""
    data, offsets = to_byte_buffer(texts)
    return find_byte_runs(
        data, offsets, in_range(data | 0x20, "a", "z") | (data >= 0x80)
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of `width` hashes starting at each position, zero-padding past the end."""
    padded = np.append(hashes, np.zeros(width, np.uint64))
    combined = hashes.copy()
    for step in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += padded[step : step + len(hashes)]
    return mix64(combined)
