"""Distances between a block of query points ``qx``, ``qy`` and its nearby targets ``tx``, ``ty``."""

from __future__ import annotations

import math

import numpy as np

from trailmesh.kernels.arrays import expand_ranges

QUERY_BATCH_SIZE = 4096
LEAF_PAIRS = 16_384


def sum_weights_within_radius(
    qx: np.ndarray,
    qy: np.ndarray,
    tx: np.ndarray,
    ty: np.ndarray,
    weight: np.ndarray,
    radius: float,
) -> np.ndarray:
    """Return the total weight of the targets within `radius` (inclusive) of each query point.

    The n targets are partitioned into about sqrt(n) horizontal strips. The part of a strip inside a query's
    circle is summed using prefix sums; only targets near the boundary need an exact distance check.
    """
    query_order = np.argsort(qy)
    qx, qy = qx[query_order], qy[query_order]
    totals = np.zeros(len(qx), dtype=np.int64)
    eps = 1e-9 * radius + 4 * np.spacing(
        max(np.abs(qx).max(initial=1), np.abs(qy).max(initial=1))
    )
    target_order = np.argsort(ty)
    strip_size = max(256, 2 * math.isqrt(len(tx)))

    for start in range(0, len(tx), strip_size):
        strip = target_order[start : start + strip_size]
        y_min, y_max = ty[strip[0]], ty[strip[-1]]
        strip = strip[np.argsort(tx[strip])]
        sx, sy, sw = tx[strip], ty[strip], weight[strip]
        prefix_sums = np.r_[0, np.cumsum(sw)]
        query_start, query_stop = qy.searchsorted(
            [y_min - radius - eps, y_max + radius + eps]
        )

        for batch_start in range(query_start, query_stop, QUERY_BATCH_SIZE):
            batch = slice(batch_start, min(batch_start + QUERY_BATCH_SIZE, query_stop))
            x, y = qx[batch], qy[batch]
            outer = _half_chord(
                radius + eps, np.maximum(np.maximum(y_min - y, y - y_max), 0)
            )
            inner = _half_chord(max(radius - eps, 0), np.maximum(y_max - y, y - y_min))
            outer_start, inner_start, inner_stop, outer_stop = (
                sx.searchsorted(x + dx) for dx in (-outer, -inner, inner, outer)
            )
            totals[batch] += prefix_sums[inner_stop] - prefix_sums[inner_start]
            for boundary_ranges in (
                (outer_start, inner_start),
                (inner_stop, outer_stop),
            ):
                query, target = expand_ranges(*boundary_ranges)
                in_radius = (x[query] - sx[target]) ** 2 + (
                    y[query] - sy[target]
                ) ** 2 <= radius * radius
                totals[batch] += np.bincount(
                    query, sw[target] * in_radius, len(x)
                ).astype(np.int64)

    return totals[np.argsort(query_order)]


def _half_chord(radius: float, offset: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(radius * radius - offset * offset, 0))


def nearest_ids(
    qx: np.ndarray,
    qy: np.ndarray,
    tx: np.ndarray,
    ty: np.ndarray,
    ids: np.ndarray,
    is_representative: np.ndarray,
    k: int,
) -> list[np.ndarray]:
    """Return query index, rank, id and distance for each query's `k` nearest distinct ids. Ties go to the smallest id.

    `is_representative` flags at most one target per id, unless `k` is 1. Queries are bisected until few pairs remain,
    and each half prunes targets that are farther than `k` representatives from anywhere in its bounding box.
    """
    results = []
    stack = [(np.arange(len(qx)), np.argsort(ids))]
    while stack:
        query, target = stack.pop()
        x, y = qx[query], qy[query]
        target = target[
            _knn_candidate_mask(
                x, y, tx[target], ty[target], is_representative[target], k
            )
        ]
        if len(query) > 1 and len(query) * len(target) > LEAF_PAIRS:
            order = np.argpartition(x if np.ptp(x) > np.ptp(y) else y, len(query) // 2)
            stack += [
                (half, target) for half in np.split(query[order], [len(query) // 2])
            ]
            continue

        distances = np.sqrt(
            (x[:, None] - tx[target]) ** 2 + (y[:, None] - ty[target]) ** 2
        )
        unique_ids, id_starts = np.unique(ids[target], return_index=True)
        if len(unique_ids) < len(target):
            distances = np.minimum.reduceat(distances, id_starts, axis=1)
        nearest = (
            distances.argmin(axis=1)[:, None]
            if k == 1
            else distances.argsort(axis=1, kind="stable")[:, :k]
        )
        row, rank = np.indices(nearest.shape)
        results.append(
            [
                part.ravel()
                for part in (
                    query[row],
                    rank + 1,
                    unique_ids[nearest],
                    distances[row, nearest],
                )
            ]
        )
    return [np.concatenate(part) for part in zip(*results)]


def _knn_candidate_mask(
    qx: np.ndarray,
    qy: np.ndarray,
    tx: np.ndarray,
    ty: np.ndarray,
    is_representative: np.ndarray,
    k: int,
) -> np.ndarray:
    left = qx.min() - tx
    right = tx - qx.max()
    below = qy.min() - ty
    above = ty - qy.max()
    min_dist_sq = (
        np.maximum(np.maximum(left, right), 0) ** 2
        + np.maximum(np.maximum(below, above), 0) ** 2
    )
    max_dist_sq = (np.minimum(left, right) ** 2 + np.minimum(below, above) ** 2)[
        is_representative
    ]
    return min_dist_sq <= (
        np.partition(max_dist_sq, k - 1)[k - 1] * (1 + 1e-12)
        if len(max_dist_sq) >= k
        else np.inf
    )


def nearest_in_ranges(
    qx: np.ndarray,
    qy: np.ndarray,
    tx: np.ndarray,
    ty: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
) -> np.ndarray:
    """Return the squared distance from each query to the nearest target in its index range, or infinity if empty.

    All ranges are scanned in lockstep, sorted longest first, to avoid materialising a distance matrix.
    """
    order = np.argsort(starts - stops)
    qx, qy, starts, lengths = (
        qx[order],
        qy[order],
        starts[order],
        (stops - starts)[order],
    )
    min_dist_sq = np.full(len(order), np.inf)
    for step, n in enumerate(
        np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    ):
        target = starts[:n] + step
        np.minimum(
            min_dist_sq[:n],
            (qx[:n] - tx[target]) ** 2 + (qy[:n] - ty[target]) ** 2,
            out=min_dist_sq[:n],
        )
    return min_dist_sq[np.argsort(order)]
