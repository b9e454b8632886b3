"""Test sequential and iterative queries against brute-force Python implementations."""

import math
import statistics
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest

from tests import brute_force
from tests.support import run_sql, timestamp_at, connect_duckdb, collect_sorted
from trailmesh.analytics import hot_spots
from trailmesh.analytics.flows import build_movement_edges
from trailmesh.analytics.stays import find_stays
from trailmesh.operators.lattice import page_rank
from trailmesh.plans import sql, traffic, trips
from trailmesh.sources.tables import read_table
from trailmesh.study import CENTRE


@pytest.fixture(params=["typical", "awkward", "awkward and cramped"])
def folder(request):
    if "cramped" in request.param:
        request.getfixturevalue("cramped")
    return request.getfixturevalue(
        "data_dir" if request.param == "typical" else "awkward_dir"
    )


def move_counts(data_dir, cell_size):
    return {
        edge: len(durations)
        for edge, durations in brute_force.move_durations(
            brute_force.read_paths(data_dir), cell_size
        ).items()
    }


def test_stay_points(spark, folder):
    expected = []
    for tid, path in brute_force.read_paths(folder).items():
        for start, stop in brute_force.find_stay_ranges(
            path, 100, timedelta(minutes=20)
        ):
            timestamps, *axes = zip(*path[start:stop])
            centroid = [
                pytest.approx(statistics.fmean(axis), abs=1e-6) for axis in axes
            ]
            expected.append(
                (tid, timestamps[0], timestamps[-1], *centroid, len(timestamps))
            )
    assert expected
    assert collect_sorted(trips.stay_points(spark, folder)) == expected


def test_stay_can_span_multiple_chunks(make_fixes, cramped):
    stationary_fixes = [
        (1, 1, 90 * (step % 2), 0, timestamp_at(30 * step)) for step in range(64)
    ]
    assert collect_sorted(
        find_stays(make_fixes([*stationary_fixes, (1, 1, 101, 0, timestamp_at(9000))]))
    ) == [(1, timestamp_at(0), timestamp_at(1890), 45, 0, 64)]


def test_simplified_paths_are_within_tolerance(spark, folder):
    simplified = defaultdict(list)
    for tid, *point in collect_sorted(trips.simplify_paths(spark, folder)):
        simplified[tid].append(tuple(point))
    for tid, path in brute_force.read_paths(folder).items():
        indices = [path.index(point) for point in simplified[tid]]
        assert (indices[0], indices[-1]) == (0, len(path) - 1)
        for start, end in pairwise(indices):
            for point in path[start + 1 : end]:
                assert (
                    brute_force.distance_to_segment(
                        point[1:], path[start][1:], path[end][1:]
                    )
                    <= 25 + 1e-6
                )


def test_simplified_point_count_is_comparable_to_douglas_peucker(spark, data_dir):
    paths = brute_force.read_paths(data_dir).values()
    reference_count = sum(
        brute_force.douglas_peucker_size([point[1:] for point in path], 25)
        for path in paths
    )
    assert trips.simplify_paths(spark, data_dir).count() <= 1.01 * reference_count


@pytest.mark.parametrize("fetch", [hot_spots.POSITIONS_PER_FETCH, 40])
def test_separate_hot_spots(spark, data_dir, monkeypatch, fetch):
    monkeypatch.setattr(hot_spots, "POSITIONS_PER_FETCH", fetch)
    ranking = run_sql(
        connect_duckdb(data_dir),
        f"""WITH season AS (SELECT lon, lat FROM track_points WHERE {sql.IN_SEASON})
        SELECT a.*, count(*) AS n FROM (SELECT DISTINCT * FROM season) a JOIN season b ON {sql.near("a.", "b.", 100)}
        GROUP BY ALL ORDER BY n DESC, a.lon, a.lat""",
    )
    expected = []
    for candidate in ranking:
        if len(expected) < 20 and all(
            math.dist(candidate[:2], selected[1:3]) > 500 for selected in expected
        ):
            expected.append((len(expected) + 1, *candidate))
    assert collect_sorted(traffic.separate_hot_spots(spark, data_dir)) == expected


def test_cell_flow_rank(spark, folder):
    scores = {
        (cx, cy): score
        for cx, cy, score in traffic.cell_flow_rank(spark, folder).collect()
    }
    assert scores == pytest.approx(
        brute_force.page_rank(move_counts(folder, 500)), rel=0.003
    )
    assert sum(scores.values()) == pytest.approx(1)


def test_page_rank_propagates_across_tiles(spark, data_dir):
    edges = build_movement_edges(read_table(spark, data_dir, "track_points"), 500)
    scores = {(cx, cy): score for cx, cy, score in page_rank(edges, tile=24).collect()}
    assert scores == pytest.approx(
        brute_force.page_rank(move_counts(data_dir, 500)), rel=0.003
    )


def test_travel_times(spark, folder):
    paths = brute_force.read_paths(folder)
    costs = {
        edge: statistics.median(durations)
        for edge, durations in brute_force.move_durations(paths, 1000).items()
    }
    central_points = (
        point
        for path in paths.values()
        for point in path
        if math.dist(point[1:], (CENTRE.lon, CENTRE.lat)) <= 2000
    )
    min_times = {(lon // 1000, lat // 1000): 0.0 for _, lon, lat in central_points}
    prev_times = None
    while min_times != prev_times:
        prev_times = dict(min_times)
        for (source, target), cost in costs.items():
            if source in min_times:
                min_times[target] = min(
                    min_times.get(target, math.inf), min_times[source] + cost
                )
    assert collect_sorted(traffic.travel_times_from_centre(spark, folder)) == sorted(
        (*cell, time) for cell, time in min_times.items()
    )


def test_districts_are_connected_and_exceed_grid_modularity(spark, folder):
    weights = move_counts(folder, 1000)
    districts = {
        (cx, cy): district
        for cx, cy, district in traffic.flow_districts(spark, folder).collect()
    }
    assert set(districts) == {cell for edge in weights for cell in edge}
    internal_edges = [
        (source, target)
        for source, target in weights
        if districts[source] == districts[target]
    ]
    assert brute_force.components(
        districts, internal_edges
    ) == brute_force.group_by_label(districts.items())
    grid_modularity = brute_force.modularity(
        weights, lambda cell: (cell[0] // 8, cell[1] // 8)
    )
    assert brute_force.modularity(weights, districts.get) >= grid_modularity + 0.01


def test_districts_do_not_depend_on_partitioning(spark, data_dir, configure):
    districts = collect_sorted(traffic.flow_districts(spark, data_dir))
    configure("spark.sql.adaptive.enabled", False)
    assert collect_sorted(traffic.flow_districts(spark, data_dir)) == districts
