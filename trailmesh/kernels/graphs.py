"""Graph algorithms for a single block. Edge ``i`` connects the node indices ``src[i]`` and ``dst[i]``."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd

from trailmesh.kernels.arrays import expand_ranges


def encode_nodes(*columns: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the distinct nodes in hash order (consistent across tasks), and each column as indices into them."""
    codes, nodes = pd.factorize(np.concatenate(columns))
    order = np.argsort(pd.util.hash_array(nodes))
    node_indices = np.argsort(order)[codes]
    return nodes[order], np.split(
        node_indices, np.cumsum([len(column) for column in columns])[:-1]
    )


def component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node index in each node's connected component, using hooking and pointer jumping."""
    root = np.arange(n_nodes)
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def earliest_arrival_times(
    src: np.ndarray,
    dst: np.ndarray,
    departure: np.ndarray,
    duration: np.ndarray,
    initial_times: np.ndarray,
) -> np.ndarray:
    """Compute earliest arrival times by repeatedly relaxing the outgoing edges of nodes whose time just improved.

    A NaN in `departure` means the edge can be traversed at any time.
    """
    order = np.argsort(src)
    edge_offsets = np.searchsorted(src[order], np.arange(len(initial_times) + 1))
    earliest = initial_times.copy()
    frontier = np.flatnonzero(initial_times < np.inf)
    while len(frontier):
        edges = order[
            expand_ranges(edge_offsets[frontier], edge_offsets[frontier + 1])[1]
        ]
        edges = edges[~(departure[edges] < earliest[src[edges]])]
        arrival = np.fmax(departure[edges], earliest[src[edges]]) + duration[edges]
        frontier = np.unique(dst[edges][arrival < earliest[dst[edges]]])
        np.minimum.at(earliest, dst[edges], arrival)
    return earliest


def louvain(
    src: np.ndarray,
    dst: np.ndarray,
    weight: np.ndarray,
    degree: np.ndarray,
    total_degree: int,
) -> np.ndarray:
    """Return each node's Louvain community id (Blondel et al., 2008). Degrees refer to the full graph.

    Each level splits its communities into connected components before contracting them.
    """
    community = np.arange(len(degree))
    while True:
        labels = _move_nodes(src, dst, weight, degree, total_degree)
        is_internal = labels[src] == labels[dst]
        roots, component = np.unique(
            component_roots(src[is_internal], dst[is_internal], len(degree)),
            return_inverse=True,
        )
        if len(roots) == len(degree):
            return community
        community = component[community]
        degree = np.bincount(component, degree).astype(np.int64)
        src = component[src[~is_internal]]
        dst = component[dst[~is_internal]]
        weight = weight[~is_internal]


def _move_nodes(
    src: np.ndarray,
    dst: np.ndarray,
    weight: np.ndarray,
    degree: np.ndarray,
    total_degree: int,
) -> np.ndarray:
    """Move each node to the neighbouring community with the highest modularity gain, until convergence."""
    neighbours = [[] for _ in degree]
    for u, v, edge_weight in zip(src.tolist(), dst.tolist(), weight.tolist()):
        neighbours[u].append((v, edge_weight))
        neighbours[v].append((u, edge_weight))
    labels = list(range(len(degree)))
    volume = degree.tolist()
    moved = True
    while moved:
        moved = False
        for node, node_degree in enumerate(degree.tolist()):
            old_label = labels[node]
            volume[old_label] -= node_degree
            label_weights = defaultdict(int, {old_label: 0})
            for v, edge_weight in neighbours[node]:
                label_weights[labels[v]] += edge_weight
            labels[node] = max(
                label_weights,
                key=lambda label: label_weights[label] * total_degree
                - volume[label] * node_degree,
            )
            volume[labels[node]] += node_degree
            moved |= labels[node] != old_label
    return np.array(labels)
