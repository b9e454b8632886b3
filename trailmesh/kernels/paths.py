"""Vectorised scans over multiple paths. Points are concatenated, and `starts` holds each path's start offset."""

from __future__ import annotations

import numpy as np

from trailmesh.kernels.arrays import expand_ranges


def douglas_peucker(
    x: np.ndarray, y: np.ndarray, starts: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of points to keep. Each pass splits all segments whose distance to their chord exceeds `tolerance`."""
    first = starts
    last = np.r_[starts[1:], len(x)] - 1
    keep = np.zeros(len(x), dtype=bool)
    keep[first] = keep[last] = True
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        segment, point = expand_ranges(first + 1, last)
        error = _squared_distance_to_chord(x, y, point, first[segment], last[segment])
        offsets = np.searchsorted(segment, np.arange(len(first) + 1))
        max_error = np.maximum.reduceat(error, offsets[:-1])
        # Break ties by choosing the point nearest the middle, so that zigzag paths need few passes.
        is_farthest = error == max_error[segment]
        segment = segment[is_farthest]
        point = point[is_farthest]
        point = point[np.lexsort([abs(2 * point - (first + last)[segment]), segment])]
        exceeds_tolerance = max_error > tolerance * tolerance
        split_points = point[np.searchsorted(segment, np.arange(len(first)))][
            exceeds_tolerance
        ]
        keep[split_points] = True
        first = np.r_[first[exceeds_tolerance], split_points]
        last = np.r_[split_points, last[exceeds_tolerance]]
    return keep


def _squared_distance_to_chord(
    x: np.ndarray, y: np.ndarray, point: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    px = x[point] - x[first]
    py = y[point] - y[first]
    dx = x[last] - x[first]
    dy = y[last] - y[first]
    squared_length = dx * dx + dy * dy
    projection = np.clip(
        (px * dx + py * dy) / np.where(squared_length > 0, squared_length, 1), 0, 1
    )
    return np.nan_to_num(
        (px - projection * dx) ** 2 + (py - projection * dy) ** 2, nan=np.inf
    )


def stay_runs(
    time: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    starts: np.ndarray,
    radius: float,
    min_duration: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return half-open index ranges of runs that stay within `radius` of their anchor for at least `min_duration`."""
    stops = np.r_[starts[1:], len(x)]
    path_stop = np.repeat(stops, stops - starts)
    # An anchor can only start a stay if the first point at least `min_duration` later is within the radius.
    elapsed = np.cumsum(np.clip(np.diff(time, prepend=time[0]), 0, min_duration))
    lookahead = np.searchsorted(elapsed, elapsed + min_duration)
    anchors = np.flatnonzero(lookahead < path_stop)
    lookahead = lookahead[anchors]
    anchors = anchors[
        (x[lookahead] - x[anchors]) ** 2 + (y[lookahead] - y[anchors]) ** 2
        <= radius * radius
    ]

    runs, prev_stop = [], 0
    for anchor in anchors.tolist():
        if anchor < prev_stop:
            continue
        stop = _first_index_outside_radius(x, y, anchor, path_stop[anchor], radius)
        if time[stop - 1] - time[anchor] >= min_duration:
            runs.append((anchor, stop))
            prev_stop = stop
    first, stop = np.array(runs, dtype=np.int64).reshape(-1, 2).T
    return first, stop


def _first_index_outside_radius(
    x: np.ndarray, y: np.ndarray, anchor: int, stop: int, radius: float
) -> int:
    start, window_size = anchor, 64
    while start < stop:
        window = slice(start, min(start + window_size, stop))
        is_outside = (x[window] - x[anchor]) ** 2 + (
            y[window] - y[anchor]
        ) ** 2 > radius * radius
        if is_outside.any():
            return start + int(is_outside.argmax())
        start, window_size = window.stop, 2 * window_size
    return stop
