"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np

from tests.support import run_sql, connect_duckdb
from trailmesh.plans import sql


def read_paths(data_dir: str) -> dict[int, list[tuple]]:
    """Return the time-ordered ``(ts, lon, lat)`` points of each path, keyed by trajectory id."""
    paths = defaultdict(list)
    for tid, *point in run_sql(
        connect_duckdb(data_dir),
        f"WITH {sql.PATHS} SELECT * FROM paths ORDER BY tid, ts",
    ):
        paths[tid].append(tuple(point))
    return paths


def find_stay_ranges(
    path: list[tuple], radius: float, min_duration
) -> list[tuple[int, int]]:
    ranges, anchor = [], 0
    while anchor < len(path):
        end = anchor
        while end < len(path) and math.dist(path[end][1:], path[anchor][1:]) <= radius:
            end += 1
        if path[end - 1][0] - path[anchor][0] >= min_duration:
            ranges.append((anchor, end))
            anchor = end
        else:
            anchor += 1
    return ranges


def distance_to_segment(point: tuple, start: tuple, end: tuple) -> float:
    point, start, end = (complex(*position) for position in (point, start, end))
    fraction = (
        0 if start == end else min(max(((point - start) / (end - start)).real, 0), 1)
    )
    return abs(point - start - fraction * (end - start))


def douglas_peucker_size(line: list[tuple], tolerance: float) -> int:
    distances = [distance_to_segment(point, line[0], line[-1]) for point in line[1:-1]]
    if max(distances, default=0) <= tolerance:
        return min(len(line), 2)
    split_idx = 1 + distances.index(max(distances))
    return (
        douglas_peucker_size(line[: split_idx + 1], tolerance)
        + douglas_peucker_size(line[split_idx:], tolerance)
        - 1
    )


def move_durations(
    paths: dict[int, list[tuple]], cell_size: float
) -> dict[tuple, list[float]]:
    """Return the transition durations, in seconds, for each ordered pair of adjacent grid cells."""
    durations = defaultdict(list)
    for path in paths.values():
        prev_cell, entry_ts = None, None
        for ts, lon, lat in path:
            cell = (math.floor(lon / cell_size), math.floor(lat / cell_size))
            if cell != prev_cell:
                if (
                    prev_cell
                    and max(abs(cell[0] - prev_cell[0]), abs(cell[1] - prev_cell[1]))
                    == 1
                ):
                    durations[prev_cell, cell].append((ts - entry_ts).total_seconds())
                prev_cell, entry_ts = cell, ts
    return durations


def page_rank(weights: dict[tuple, int]) -> dict[tuple, float]:
    cell_index = {
        cell: i for i, cell in enumerate({cell for edge in weights for cell in edge})
    }
    transitions = np.zeros((len(cell_index), len(cell_index)))
    for (src, dst), weight in weights.items():
        transitions[cell_index[dst], cell_index[src]] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    transitions /= transitions.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(len(cell_index)) - 0.85 * transitions,
        np.full(len(cell_index), 0.15 / len(cell_index)),
    )
    return dict(zip(cell_index, scores))


def modularity(weights: dict[tuple, int], get_community) -> float:
    total_weight = sum(weights.values())
    internal_weight = 0
    degrees = defaultdict(int)
    for (src, dst), weight in weights.items():
        internal_weight += weight * (get_community(src) == get_community(dst))
        degrees[get_community(src)] += weight
        degrees[get_community(dst)] += weight
    return internal_weight / total_weight - sum(
        (degree / (2 * total_weight)) ** 2 for degree in degrees.values()
    )


def components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def group_by_label(assignments) -> set[frozenset]:
    """Group ``(member, label)`` pairs into one set of members per label."""
    members_by_label = defaultdict(set)
    for member, label in assignments:
        members_by_label[label].add(member)
    return set(map(frozenset, members_by_label.values()))
