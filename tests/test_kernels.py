"""Check the NumPy kernels against brute force. Integer coordinates make ties and boundary cases common."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from trailmesh.kernels.graphs import component_roots, earliest_arrival_times, louvain
from trailmesh.kernels.paths import douglas_peucker, stay_runs
from trailmesh.kernels.proximity import nearest_ids, sum_weights_within_radius

property_test_settings = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)
generators = st.integers(0, 2**32).map(np.random.default_rng)
spreads = st.sampled_from([1, 6, 60, 2000])


def random_points(rng, n, spread):
    return (
        rng.integers(0, spread, n) - 339_220.0,
        rng.integers(0, spread, n) + 4_444_725.0,
    )


@property_test_settings
@given(
    generators,
    spreads,
    st.integers(0, 1500),
    st.sampled_from([0.0, 1.0, 5.0, 25.0, 1e4]),
)
def test_sum_weights_within_radius(rng, spread, n_targets, radius):
    (qx, qy), (tx, ty) = random_points(rng, 300, spread), random_points(
        rng, n_targets, spread
    )
    weights = rng.integers(1, 9, n_targets)
    expected = (
        (qx[:, None] - tx) ** 2 + (qy[:, None] - ty) ** 2 <= radius**2
    ) @ weights
    assert np.array_equal(
        sum_weights_within_radius(qx, qy, tx, ty, weights, radius), expected
    )


@property_test_settings
@given(
    generators,
    spreads,
    st.integers(1, 400),
    st.sampled_from([3, 1000]),
    st.sampled_from([1, 5]),
)
def test_nearest_ids(rng, spread, n_targets, n_ids, k):
    (qx, qy), (tx, ty) = random_points(rng, 150, 2 * spread), random_points(
        rng, n_targets, spread
    )
    ids = rng.integers(0, n_ids, n_targets)
    is_first_occurrence = np.isin(
        np.arange(n_targets), np.unique(ids, return_index=True)[1]
    )
    expected = []
    for query_idx, distances in enumerate(
        np.sqrt((qx[:, None] - tx) ** 2 + (qy[:, None] - ty) ** 2)
    ):
        min_distances = {}
        for distance, target_id in sorted(zip(distances.tolist(), ids.tolist())):
            min_distances.setdefault(target_id, distance)
        expected += [
            (query_idx, rank, *neighbour)
            for rank, neighbour in enumerate(list(min_distances.items())[:k], 1)
        ]
    assert (
        sorted(zip(*nearest_ids(qx, qy, tx, ty, ids, is_first_occurrence, k)))
        == expected
    )


def random_walks(rng):
    lengths = rng.integers(1, 120, 5)
    time = np.concatenate([rng.choice([1, 2, 5, 40], n).cumsum() for n in lengths])
    x, y = rng.integers(-3, 4, (2, lengths.sum())).cumsum(axis=1).astype(float)
    return time, x, y, lengths.cumsum() - lengths, lengths.cumsum()


@property_test_settings
@given(generators, st.sampled_from([0.0, 5.0, 50.0]))
def test_stay_runs(rng, radius):
    time, x, y, starts, stops = random_walks(rng)
    points = list(zip(time, x, y))
    expected = [
        (start + first, start + last)
        for start, stop in zip(starts, stops)
        for first, last in brute_force.find_stay_ranges(points[start:stop], radius, 20)
    ]
    assert list(zip(*stay_runs(time, x, y, starts, radius, 20))) == expected


@property_test_settings
@given(generators, st.sampled_from([0.0, 2.0, 500.0]))
def test_douglas_peucker_keeps_endpoints_and_stays_within_tolerance(rng, tolerance):
    _, x, y, starts, stops = random_walks(rng)
    keep_mask = douglas_peucker(x, y, starts, tolerance)
    assert keep_mask[starts].all() and keep_mask[stops - 1].all()
    kept_indices = np.flatnonzero(keep_mask)
    points = list(zip(x, y))
    for start, end in zip(kept_indices, kept_indices[1:]):
        for point in points[start:end]:
            assert (
                brute_force.distance_to_segment(point, points[start], points[end])
                <= tolerance + 1e-9
            )


@property_test_settings
@given(generators, st.integers(0, 80))
def test_component_roots(rng, n_edges):
    src, dst = rng.integers(0, 60, (2, n_edges))
    assert brute_force.group_by_label(
        enumerate(component_roots(src, dst, 60))
    ) == brute_force.components(range(60), zip(src, dst))


def test_timed_edge_requires_arrival_by_departure_time():
    src = np.array([0, 1, 1, 2])
    dst = np.array([1, 2, 3, 4])
    departures = np.array([5, 5, 4, np.nan])
    durations = np.array([0, 0, 0, 7.0])
    initial_arrivals = np.array([1, *[np.inf] * 4])
    assert earliest_arrival_times(
        src, dst, departures, durations, initial_arrivals
    ).tolist() == [1, 5, 5, math.inf, 12]


def test_louvain_separates_triangles_joined_by_low_weight_edge():
    src, dst, weights = np.array(
        [[0, 1, 2, 3, 4, 5, 2], [1, 2, 0, 4, 5, 3, 3], [5, 5, 5, 5, 5, 5, 1]]
    )
    degrees = np.bincount(np.r_[src, dst], np.r_[weights, weights]).astype(int)
    assert louvain(src, dst, weights, degrees, int(degrees.sum())).tolist() == [
        0,
        0,
        0,
        1,
        1,
        1,
    ]
