"""Check that models beat baselines on held-out data, avoid data leakage and are reproducible."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.support import run_sql, timestamp_at, connect_duckdb, collect_sorted
from trailmesh import settings
from trailmesh.models.anomalies import score_trips
from trailmesh.models.corridors import find_corridors
from trailmesh.models.destinations import place_centres
from trailmesh.models.durations import predict_durations
from trailmesh.models.forecast import forecast_traffic
from trailmesh.models.recommendations import recommend_pois
from trailmesh.models.travel_modes import classify_modes
from trailmesh.plans import learning, sql
from trailmesh.sources import schemas
from trailmesh.sources.tables import read_table
from trailmesh.study import REGION

IS_PAST = "start_ts < '2009-07-01'"
VISITS_CTE = f"""visits AS MATERIALIZED (
    SELECT DISTINCT oid, id, ts < '2009-07-01' AS is_past FROM track_points f JOIN pois p ON {sql.near("f.", "p.", 100)}
    WHERE oid IS NOT NULL AND ts IS NOT NULL),
candidates AS (
    SELECT * FROM (
        FROM (SELECT DISTINCT oid FROM visits WHERE is_past),
            (SELECT id, count(*) AS n FROM visits WHERE is_past GROUP BY id))
    ANTI JOIN (FROM visits WHERE is_past) USING (oid, id))"""


def test_travel_mode_classifier_meets_accuracy_threshold(spark, large_dir):
    [(n_missing_or_extra, accuracy)] = run_sql(
        connect_duckdb(
            large_dir, predicted=learning.travel_mode_classifier(spark, large_dir)
        ),
        f"""WITH {sql.PATHS}, {sql.ENDPOINTS},
        labels AS (SELECT tid, min(travel_mode) AS label FROM trip_modes
            GROUP BY tid HAVING count(DISTINCT travel_mode) = 1)
        SELECT count(*) FILTER (start_ts IS NULL OR predicted_mode IS NULL), avg((label = predicted_mode)::INT)
        FROM (FROM ends WHERE n_points > 1 AND NOT {IS_PAST}) FULL JOIN predicted USING (tid)
        LEFT JOIN labels USING (tid)""",
    )
    assert n_missing_or_extra == 0
    assert accuracy >= 0.7


def test_duration_model_beats_median_baseline(spark, large_dir):
    [(all_matched, error, baseline_error)] = run_sql(
        connect_duckdb(
            large_dir, predicted=learning.trip_duration_model(spark, large_dir)
        ),
        f"""WITH {sql.PATHS}, {sql.ENDPOINTS},
            trips AS (SELECT *, epoch(end_ts - start_ts) AS s FROM ends WHERE n_points > 1)
        SELECT bool_and(s IS NOT DISTINCT FROM actual_seconds), avg(abs(ln(predicted_seconds / s))),
            avg(abs(ln((SELECT median(s) FROM trips WHERE {IS_PAST}) / s)))
        FROM (FROM trips WHERE NOT {IS_PAST}) FULL JOIN predicted USING (tid)""",
    )
    assert all_matched
    assert error <= 0.9 * baseline_error


def test_next_cell_model_beats_most_frequent_successor_baseline(spark, data_dir):
    [(all_matched, hits, baseline_hits)] = run_sql(
        connect_duckdb(data_dir, predicted=learning.next_cell_model(spark, data_dir)),
        f"""WITH {sql.PATHS}, {sql.entries(500)},
        moves AS (
            SELECT *, row_number() OVER along AS step_no, lead([cx, cy]) OVER along AS actual,
                min(ts) OVER along AS start_ts
            FROM entries {sql.TRAJECTORY_WINDOW} QUALIFY actual IS NOT NULL),
        usual AS (
            SELECT cx, cy, actual AS guess FROM moves WHERE {IS_PAST} GROUP BY cx, cy, actual
            QUALIFY row_number() OVER (PARTITION BY cx, cy ORDER BY count(*) DESC, actual) = 1)
        SELECT bool_and(actual IS NOT NULL AND next_cx + next_cy IS NOT NULL),
            count(*) FILTER (actual = [next_cx, next_cy]), count(*) FILTER (actual = guess)
        FROM (FROM moves WHERE NOT {IS_PAST}) FULL JOIN predicted USING (tid, step_no, cx, cy)
        LEFT JOIN usual USING (cx, cy)""",
    )
    assert all_matched
    assert hits >= 1.1 * baseline_hits


def test_forecast_beats_last_month_and_zero_baselines(spark, large_dir):
    [(all_matched, error, last_month_error, zero_baseline_error)] = run_sql(
        connect_duckdb(
            large_dir, predicted=learning.cell_traffic_forecast(spark, large_dir)
        ),
        f"""WITH visits AS (SELECT tid, ts, {sql.cell(1000)} FROM track_points WHERE tid IS NOT NULL AND {sql.HAS_VALID_COORDS}),
        cells AS (
            SELECT cx, cy, month, count(DISTINCT tid) FILTER (year(ts) = 2010 AND month(ts) = month) AS actual,
                count(DISTINCT tid) FILTER (year(ts) = 2009 AND month(ts) = 12) AS december
            FROM visits, range(1, 4) months(month) GROUP BY ALL HAVING min(ts) < '2010-01-01')
        SELECT bool_and(actual IS NOT NULL AND coalesce(forecast, -1) >= 0),
            sum((forecast - actual) ** 2), sum((december - actual) ** 2), sum(actual ** 2)
        FROM cells FULL JOIN predicted USING (cx, cy, month)""",
    )
    assert all_matched
    assert error < min(last_month_error, zero_baseline_error)


def test_recommendations_match_or_beat_popularity_baseline(spark, large_dir):
    [(hits, baseline_hits)] = run_sql(
        connect_duckdb(
            large_dir, offered=learning.poi_recommendations(spark, large_dir)
        ),
        f"""WITH {VISITS_CTE}, later AS (FROM visits WHERE NOT is_past),
        popular AS (FROM candidates QUALIFY row_number() OVER (PARTITION BY oid ORDER BY n DESC, id) <= 10)
        SELECT (SELECT count(*) FROM offered JOIN later USING (oid, id)),
            (SELECT count(*) FROM popular JOIN later USING (oid, id))""",
    )
    assert hits >= baseline_hits


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_recommends_up_to_ten_unvisited_pois_per_visitor(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    visitor_results = run_sql(
        connect_duckdb(
            input_dir, offered=learning.poi_recommendations(spark, input_dir)
        ),
        f"""WITH {VISITS_CTE} SELECT count(*), count(n), list(place ORDER BY place) FILTER (place IS NOT NULL)
        FROM candidates FULL JOIN offered USING (oid, id) GROUP BY oid""",
    )
    for n_rows, n_candidates, ranks in visitor_results:
        assert n_rows == n_candidates
        assert ranks == list(range(1, min(n_candidates, 10) + 1))


def test_centres_converge_and_beat_grid_baseline(spark, data_dir):
    rows = run_sql(
        connect_duckdb(data_dir, placed=learning.trip_end_centres(spark, data_dir)),
        f"""WITH {sql.PATHS}, {sql.ENDPOINTS} SELECT lon, lat, centre_lon, centre_lat, centre_id
        FROM (SELECT tid, end_lon AS lon, end_lat AS lat FROM ends WHERE {sql.IN_REGION})
        FULL JOIN placed USING (tid)""",
    )
    lon, lat, centre_lon, centre_lat, centre_ids = np.array(rows, dtype=float).T
    endpoints = lon + 1j * lat
    centres = centre_lon + 1j * centre_lat
    assert set(centre_ids) == set(range(16)) and len(set(centres)) == 16
    assert np.allclose(
        abs(endpoints - centres),
        abs(endpoints[:, None] - np.unique(centres)).min(axis=1),
    )
    assert all(
        abs(endpoints[centres == centre].mean() - centre) <= 25
        for centre in set(centres)
    )

    grid_cells = defaultdict(list)
    for endpoint in endpoints:
        norm_x = (endpoint.real - REGION.min_lon) / (REGION.max_lon - REGION.min_lon)
        norm_y = (endpoint.imag - REGION.min_lat) / (REGION.max_lat - REGION.min_lat)
        grid_cells[min(int(4 * norm_x), 3), min(int(4 * norm_y), 3)].append(endpoint)
    assert sum(abs(endpoints - centres) ** 2) <= 0.85 * sum(
        np.var(cell) * len(cell) for cell in grid_cells.values()
    )


def test_fewer_than_k_distinct_positions_get_one_centre_each(spark):
    endpoints = spark.createDataFrame(
        [(tid, float(tid % 3), 0.0) for tid in range(40)],
        "tid BIGINT, lon DOUBLE, lat DOUBLE",
    )
    assert collect_sorted(place_centres(endpoints)) == [
        (tid, tid % 3, tid % 3, 0) for tid in range(40)
    ]


@pytest.mark.parametrize(
    "query",
    [
        learning.travel_mode_classifier,
        learning.trip_duration_model,
        learning.trip_end_centres,
    ],
)
def test_seeded_fit_is_independent_of_partitioning(spark, data_dir, configure, query):
    expected = collect_sorted(query(spark, data_dir))
    configure("spark.sql.adaptive.enabled", False)
    assert collect_sorted(query(spark, data_dir)) == expected


@pytest.mark.parametrize(
    "query", [learning.travel_mode_classifier, learning.next_cell_model]
)
def test_splitting_long_paths_does_not_change_predictions(
    spark, awkward_dir, configure, query
):
    expected = collect_sorted(query(spark, awkward_dir))
    configure(settings.GROUP_ROWS, 20)
    assert collect_sorted(query(spark, awkward_dir)) == expected


def test_binary_mode_classifier_trains_in_session_with_observed_metrics(
    spark, awkward_dir
):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    modes = {
        mode
        for _, mode in learning.travel_mode_classifier(spark, awkward_dir).collect()
    }
    assert modes and modes <= {"walk", "bus"}


def test_future_fixes_do_not_leak_into_forecast(spark, data_dir):
    fixes = read_table(spark, data_dir, "track_points")
    np.testing.assert_allclose(
        collect_sorted(forecast_traffic(fixes.where("year(ts) < 2010"))),
        collect_sorted(forecast_traffic(fixes)),
    )


def test_predictions_are_null_without_training_data(spark, make_fixes):
    fixes = make_fixes(
        [(1, 1, 0, 0, timestamp_at(2e7)), (1, 1, 90, 0, timestamp_at(2e7 + 60))]
    )
    labels = spark.createDataFrame([(1, "walk")], "tid BIGINT, travel_mode STRING")
    assert collect_sorted(classify_modes(fixes, labels)) == [(1, None)]
    assert collect_sorted(predict_durations(fixes)) == [(1, 60, None)]


def make_trip(tid, waypoints, speed=10.0):
    """Generate fixes every 100 m along straight lines between waypoints."""
    waypoints = [complex(*waypoint) for waypoint in waypoints]
    legs = [
        np.linspace(a, b, round(abs(b - a) / 100), endpoint=False)
        for a, b in zip(waypoints, waypoints[1:])
    ]
    return [
        (tid, tid, p.real, p.imag, timestamp_at(step * 100 / speed))
        for step, p in enumerate([*np.concatenate(legs), waypoints[-1]])
    ]


def test_flags_injected_anomalies_but_not_gps_spike(make_fixes):
    normal_route = [(50, 50), (5050, 50), (5050, 5050)]
    fixes = [
        fix
        for tid in range(30)
        for fix in make_trip(tid, normal_route, speed=9 + tid % 3)
    ]
    fixes += make_trip(100, [(50, 50), (50, -6000), (5050, -6000), (5050, 5050)])
    fixes += make_trip(101, [(50, 50), (50, 5050), (5050, 5050)])
    fixes += make_trip(102, normal_route, speed=2)
    fixes += [
        (0, 0, 90_000, 0, timestamp_at(205)),
        *make_trip(103, [(20_000, 0), (20_500, 0)]),
    ]
    scored = score_trips(make_fixes(fixes))
    assert scored.count() == 34
    assert collect_sorted(scored.where("is_unusual").select("tid", "reason")) == [
        (100, "detour"),
        (101, "off_route"),
        (102, "slow"),
    ]


def test_flags_detour_on_rare_origin_destination_pair(make_fixes):
    fixes = [
        fix for tid in range(8) for fix in make_trip(tid, [(50, 50), (20_050, 50)])
    ]
    fixes += make_trip(100, [(4050, 50), (9050, 50)])
    fixes += make_trip(
        101, [(10_050, 50), (10_050, 2050), (15_050, 2050), (15_050, 50)]
    )
    scored = score_trips(make_fixes(fixes))
    assert scored.where("off_route_share IS NOT NULL").count() == 10
    assert collect_sorted(scored.where("is_unusual").select("tid", "reason")) == [
        (101, "off_route")
    ]


def point_on_circle(radius, degrees):
    return radius * math.cos(math.radians(degrees)), radius * math.sin(
        math.radians(degrees)
    )


def test_angled_circular_and_slow_roads_form_one_corridor_each(make_fixes):
    bearing_boundary_trips = [
        make_trip(tid, [(0, 0), point_on_circle(6000, 11.25 + (tid % 2 - 0.5) / 5)])
        for tid in range(40)
    ]
    circular_trips = [
        [
            (tid, tid, x - 9000, y, timestamp_at(5 * step))
            for step in range(73)
            for x, y in [point_on_circle(500, 5 * step + 9 * tid)]
        ]
        for tid in range(100, 140)
    ]
    slow_trips = [
        make_trip(tid, [(0, 9000), (9000, 9000)], speed=1.25) for tid in range(200, 203)
    ]
    signal_gap_trips = [
        [(tid, tid, x, 20_000, timestamp_at(x)) for x in (0, 100, 5000, 5100)]
        for tid in range(300, 305)
    ]
    corridors = find_corridors(
        make_fixes(
            sum(
                bearing_boundary_trips + circular_trips + slow_trips + signal_gap_trips,
                [],
            )
        )
    )
    rows = corridors.orderBy("length_m").collect()
    assert [
        (corridor.n_trajectories, corridor.peak_trajectories) for corridor in rows
    ] == [(40, 40), (40, 40), (3, 3)]
    assert [corridor.length_m for corridor in rows] == pytest.approx(
        [1000 * math.pi, 6000, 9000], abs=300
    )


def test_predicts_long_durations_despite_outliers_from_reused_ids(make_fixes):
    start_times = {tid: 1000 * tid + (2e7 if tid >= 200 else 0) for tid in range(220)}
    fixes = [
        (tid, 1, tid, 0, timestamp_at(start)) for tid, start in start_times.items()
    ]
    fixes += [
        (tid, 1, 90_000, 0, timestamp_at(start + (6 * 3600 if tid % 40 else 9e6)))
        for tid, start in start_times.items()
    ]
    predicted_hours = [
        row.predicted_seconds / 3600
        for row in predict_durations(make_fixes(fixes)).collect()
    ]
    assert predicted_hours == pytest.approx([6] * 20, rel=0.1)


def test_recommendations_match_brute_force_scoring(spark, make_fixes):
    rng = np.random.default_rng(0)
    poi_coords = {
        poi: (300.0 * (poi % 20) + 16_000 * (poi >= 160), 300.0 * (poi // 20))
        for poi in range(200)
    }
    visit_probability = {poi: 0.3 if 100 <= poi < 160 else 0.6 for poi in poi_coords}
    visits = {
        (oid, poi)
        for oid in range(1, 12)
        for poi in poi_coords
        if rng.random() < visit_probability[poi]
    }
    visits |= {(0, poi) for poi in range(110)} | {(12, 199)}
    visitor_counts = Counter(poi for _, poi in visits)
    visited_areas = {(oid, poi >= 160) for oid, poi in visits}
    expected = []
    for oid in range(13):
        scores = {
            poi: n * (1 + 4 * math.log(1 + ((oid, poi >= 160) in visited_areas)))
            for poi, n in visitor_counts.items()
        }
        ranked_pois = sorted(
            (poi for poi in scores if (oid, poi) not in visits),
            key=lambda poi: (-scores[poi], poi),
        )
        expected += [(oid, rank, poi) for rank, poi in enumerate(ranked_pois[:10], 1)]
    pois = spark.createDataFrame(
        [(poi, None, *coords) for poi, coords in poi_coords.items()], schemas.POI
    )
    fixes = make_fixes(
        [(oid, oid, *poi_coords[poi], timestamp_at(0)) for oid, poi in visits]
    )
    assert collect_sorted(recommend_pois(fixes, pois)) == expected


def test_crossing_roads_are_separate_corridors(make_fixes):
    horizontal = [
        make_trip(tid, [(0, 2000 + tid), (4000, 2000 + tid)][:: 1 if tid % 2 else -1])
        for tid in range(8)
    ]
    diagonal = [make_trip(tid, [(tid, 0), (3000 + tid, 3000)]) for tid in range(20, 25)]
    isolated = [make_trip(50, [(9000, 0), (9000, 5000)])]
    corridors = (
        find_corridors(make_fixes(sum(horizontal + diagonal + isolated, [])))
        .orderBy("n_trajectories")
        .collect()
    )
    assert [corridor.n_trajectories for corridor in corridors] == [5, 8]
    assert [corridor.length_m for corridor in corridors] == pytest.approx(
        [3000 * math.sqrt(2), 4000], abs=300
    )
    vertices = (
        corridors[1].line.removeprefix("LINESTRING (").removesuffix(")").split(", ")
    )
    assert {float(vertex.split()[1]) for vertex in vertices} == {2003.5}


def test_anomaly_and_corridor_detection_are_selective_on_typical_data(spark, data_dir):
    assert (
        0
        < learning.unusual_trips(spark, data_dir)
        .selectExpr("avg(int(is_unusual))")
        .first()[0]
        < 0.1
    )
    corridors = learning.common_corridors(spark, data_dir).collect()
    assert corridors and all(
        3 <= corridor.peak_trajectories <= corridor.n_trajectories
        for corridor in corridors
    )
