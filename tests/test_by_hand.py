"""Edge case tests with hand-computed expected results, independent of any reference implementation."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.awkward import write_table
from tests.support import timestamp_at, collect_sorted
from trailmesh.plans import all_queries
from trailmesh.sources.tables import SCHEMAS

QUERIES = all_queries()
DAY, WEEK, YEAR = 86_400, 7 * 86_400, 364 * 86_400
NAN = float("nan")
AREAS = [
    (1, "rectangle", 0.0, 0.0, 100.0, 100.0, None, None, None),
    (2, "circle", None, None, None, None, 0.0, 0.0, 100.0),
    (3, "rectangle", 100.0, 0.0, 0.0, 100.0, None, None, None),
]


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on only the given rows and collects the selected columns."""

    def run_query(query, columns, **tables):
        for name in SCHEMAS:
            write_table(tmp_path, name, tables.get(name, []))
        return collect_sorted(
            QUERIES[query](spark, str(tmp_path)).select(columns.split())
        )

    return run_query


def path(tid, *points, oid=1):
    """Build a trajectory's GPS fixes from ``(seconds, lon)`` or ``(seconds, lon, lat)`` tuples."""
    return [
        (tid, oid, float(lon), float(sum(lat)), timestamp_at(seconds))
        for seconds, lon, *lat in points
    ]


def test_year_comparison_deduplicates_visitors_and_ranks_ties_equally(answer):
    pois = [(poi_id, None, 1000.0 * poi_id, 0.0) for poi_id in (0, 1, 2, 3)]
    fixes = path(1, (0, 100), (-YEAR, 0), (5 * DAY, 3000)) + path(
        2, (0, 0), (9, 1000), (-YEAR, 2000), oid=2
    )
    ranking = answer("poi_year_comparison", "*", pois=pois, track_points=fixes)
    assert ranking == [
        (0, 1, 2, 2, 1),
        (1, 0, 1, 1, 2),
        (2, 1, 0, 1, 2),
        (3, 0, 0, 0, 4),
    ]


def test_radius_sweep_includes_boundary_points(answer):
    fixes = (
        path(1, (0, 26), (1, 50), (2, 51), (3, 201))
        + path(None, (0, 60))
        + path(2, (0, 200))
    )
    pois = [(1, None, 0.0, 0.0)] * 2
    sweep = answer(
        "poi_radius_sweep",
        "radius n_points n_trajectories",
        pois=pois,
        track_points=fixes,
    )
    assert sweep == [(25, 0, 0), (50, 2, 1), (100, 4, 1), (200, 5, 2)]


def test_dwell_time_requires_both_endpoints_in_range_and_no_long_gap(answer):
    fixes = path(1, (0, 1), (300, 2), (601, 3), (611, 100), (621, 101)) + path(
        2, (0, -100), (7, 100)
    )
    dwell_times = answer(
        "poi_dwell_times",
        "*",
        pois=[(1, None, 0.0, 0.0), (2, None, 900.0, 0.0)],
        track_points=fixes,
    )
    assert dwell_times == [(1, 0, 0, 317, 2, 310)]


def test_nearest_poi_breaks_ties_by_smallest_id(answer):
    pois = [(9, None, -5000.0, 0.0), (4, None, 3000.0, 4000.0), (1, None, NAN, 0.0)]
    assert answer(
        "nearest_poi", "id distance_m", pois=pois, track_points=path(1, (0, 0), (1, 0))
    ) == [(4, 5000)]


def test_poi_colocation_excludes_self_matches(answer):
    pois = [
        (1, "shop=a, amenity = b ,name=c", 0.0, 0.0),
        (1, "shop=a", 10.0, 0.0),
        (2, "shop=a,tourism=", 100.0, 0.0),
    ]
    pois += [(3, "shop=a,shop=a", 5000.0, 0.0), (4, "amenity=b", NAN, 0.0)]
    assert answer("poi_colocation", "*", pois=pois) == [
        ("amenity=b", "shop=a", 1, 1, 1 / 3),
        ("shop=a", "amenity=b", 1, 1 / 3, 1 / 3),
        ("shop=a", "shop=a", 2, 2 / 3, 2 / 3),
    ]


def test_duplicate_pois_require_same_name_and_different_ids(answer):
    pois = [(1, "name=Inn", 0.0, 0.0), (1, "name=inn", 9.0, 0.0)]
    pois += [(2, "x=y,name= INN ", 59.0, 0.0), (3, "name=Bar", 0.0, 0.0)]
    assert answer("duplicate_pois", "*", pois=pois) == [(1, 2, 50)]


def test_trip_summary_keeps_smallest_position_per_timestamp(answer):
    fixes = path(1, (0, 0), (10, 99), (10, 30), (30, 30, 40)) + path(2, (0, 7))
    summary = answer(
        "trip_summary",
        "n_points length_m straight_m mean_speed max_speed",
        track_points=fixes,
    )
    assert summary == [(1, 0, 0, None, None), (3, 70, 50, 70 / 30, 3)]


def test_removes_gps_spike_but_keeps_trailing_jump(answer):
    fixes = path(1, (0, 0), (10, 9000), (20, 100), (25, 100), (35, 9100))
    assert answer("remove_gps_spikes", "lon speed", track_points=fixes) == [
        (0, None),
        (100, 0),
        (100, 5),
        (9100, 900),
    ]


def test_resampling_does_not_interpolate_across_long_gaps(answer):
    fixes = path(1, (30, 0), (150, 120), (480, 999))
    resampled = answer("resample_paths", "ts lon interpolated", track_points=fixes)
    assert resampled == [
        (timestamp_at(60), 30, True),
        (timestamp_at(120), 90, True),
        (timestamp_at(480), 999, False),
    ]


def test_similar_paths_match_in_both_directions(answer):
    fixes = (
        path(1, (0, 0), (9, 2000))
        + path(2, (0, 0, 300), (9, 2000))
        + path(3, (0, 0), (5, 1000), (9, 2000))
    )
    assert answer(
        "similar_paths", "*", track_points=fixes + path(4, (0, 2000), (9, 0))
    ) == [(1, 2, 300)]


def test_frequent_routes_count_each_trajectory_once(answer):
    repeated_route = [
        (time, 500 * cell) for time, cell in enumerate([0, 0, 1, 2, 7, 0, 1, 2])
    ]
    fixes = (
        path(1, *repeated_route)
        + path(2, *repeated_route)
        + path(3, *repeated_route[:4])
    )
    assert answer("frequent_routes", "*", track_points=fixes) == [("0:0>1:0>2:0", 3, 3)]


def test_session_ends_when_gap_exceeds_twenty_minutes(answer):
    fixes = path(1, (0, 0)) + path(2, (1200, 0), (2401, 0))
    assert answer("object_sessions", "start_ts end_ts", track_points=fixes) == [
        (timestamp_at(0), timestamp_at(1200)),
        (timestamp_at(2401), timestamp_at(2401)),
    ]


def test_encounter_spanning_midnight_is_assigned_to_later_date(answer):
    midnight = 16 * 3600
    fixes = path(1, (midnight - 30, 0), oid=5) + path(
        2, (midnight + 30, 30, 40), (midnight + 31, 0), oid=4
    )
    encounters = answer(
        "object_encounters",
        "*",
        track_points=fixes + path(3, (midnight - 30, -51), oid=6),
    )
    assert encounters == [
        (
            4,
            5,
            timestamp_at(midnight).date(),
            timestamp_at(midnight + 30),
            timestamp_at(midnight + 30),
            50,
        )
    ]


def test_companion_groups_require_encounters_on_three_dates(answer):
    days_by_oid = {1: (0, 1, 2), 2: (0, 1, 2, 3, 4, 5), 3: (3, 4, 5), 4: (0, 1)}
    fixes = [
        fix
        for oid, days in days_by_oid.items()
        for fix in path(oid, *((day * DAY, 0) for day in days), oid=oid)
    ]
    assert answer("companion_groups", "*", track_points=fixes) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
    ]


def test_contact_spread_does_not_propagate_backwards_in_time(answer):
    fixes = path(1, (-YEAR, -322357, 4463408), (500, 0)) + path(
        2, (0, 900), (510, 0), (999, 900), oid=2
    )
    fixes += path(3, (0, 900), oid=3) + path(4, (990, 900), oid=4)
    reached = answer("contact_spread", "*", track_points=fixes)
    assert reached == [
        (1, timestamp_at(-YEAR), True),
        (2, timestamp_at(510), False),
        (4, timestamp_at(999), False),
    ]


def test_midline_points_are_assigned_to_top_and_right_quadrants(answer):
    fixes = (
        path(1, (0, -324297.5, 4461397.5), (60, -339220, 4444725))
        + path(2, (0, 0), (9, 1))
        + path(3, (0, 0))
    )
    flows = answer(
        "quadrant_flow_matrix", "from_zone to_zone n_trips", track_points=fixes
    )
    assert flows == [("TR", "BL", 1), ("outside", "outside", 1)]


def test_travel_times_use_median_duration_per_edge(answer):
    fixes = [
        fix
        for tid, seconds in enumerate((10, 20, 600))
        for fix in path(
            tid,
            (0, -320400, 4463408),
            (seconds, -319900, 4463408),
            (seconds + 5, -318900, 4463408),
        )
    ]
    travel_times = answer(
        "travel_times_from_centre", "cx travel_seconds", track_points=fixes
    )
    assert travel_times == [(-321, 0), (-320, 20), (-319, 25)]


@pytest.mark.parametrize("query", ["top_k", "top_k_per_year"])
def test_top_k_excludes_null_object_ids_and_timestamps(answer, query):
    fixes = (
        path(1, (0, 0))
        + path(1, (0, 0), (1, 0), oid=None)
        + [(1, 1, 0.0, 0.0, None)] * 3
    )
    assert answer(query, "oid year month cnt", track_points=fixes) == [(1, 2009, 2, 1)]


def test_sorted_rows_and_exported_files_are_in_id_order(spark, data_dir, configure):
    configure("spark.sql.adaptive.enabled", False)
    ids = [row.id for row in QUERIES["sort_rows"](spark, data_dir).collect()]
    assert len(ids) > 1000 and ids == sorted(ids)
    part_files = sorted(
        urlparse(uri).path for uri in QUERIES["sink_csv"](spark, data_dir).inputFiles()
    )
    lines = [
        line
        for part_file in part_files
        for line in Path(part_file).read_bytes().split(b"\n")[:-1]
    ]
    assert len(part_files) > 1 and [int(line.split(b",")[0]) for line in lines] == ids
