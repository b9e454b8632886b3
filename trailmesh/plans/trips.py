"""Per-trajectory analytics and shared route detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmesh import study
from trailmesh.analytics import routes, trips
from trailmesh.analytics.stays import find_stays
from trailmesh.jobs.trip_search import search_trips, write_trip_table
from trailmesh.operators.paths import build_paths
from trailmesh.plans import sql
from trailmesh.sources.tables import read_table, table_path
from trailmesh.workspace import new_folder_path


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the duration, length and speed of each trajectory."""
    return trips.summarize_trips(read_table(spark, data_dir, "track_points"))


TRIP_SUMMARY_SQL = f"""
WITH {sql.STEPS}, {sql.ENDPOINTS},
lengths AS (SELECT tid, coalesce(sum(metres), 0) AS length_m, max(speed) AS max_speed FROM steps GROUP BY tid)
SELECT tid, n_points, start_ts, end_ts, length_m, {sql.metres("start_", "end_")} AS straight_m,
    length_m / nullif(epoch(end_ts - start_ts), 0) AS mean_speed, max_speed
FROM ends JOIN lengths USING (tid)
"""


def remove_gps_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove invalid fixes, duplicates and single-point GPS spikes from each trajectory, then compute speeds."""
    return trips.clean_paths(read_table(spark, data_dir, "track_points"))


REMOVE_GPS_SPIKES_SQL = f"""
WITH {sql.STEPS},
kept AS (
    SELECT tid, ts, lon, lat FROM steps {sql.TRAJECTORY_WINDOW}
    QUALIFY (speed > 50 AND lag(speed) OVER along > 50) IS NOT TRUE)
SELECT *, sqrt((lon - lag(lon) OVER along) ** 2 + (lat - lag(lat) OVER along) ** 2) / epoch(ts - lag(ts) OVER along)
    AS speed
FROM kept {sql.TRAJECTORY_WINDOW}
"""


def stay_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stay points, where an object remained within 100 m for at least 20 minutes."""
    return find_stays(read_table(spark, data_dir, "track_points"))


def resample_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the trajectories to aligned one-minute intervals."""
    return trips.resample(read_table(spark, data_dir, "track_points"))


RESAMPLE_PATHS_SQL = f"""
WITH {sql.STEPS},
ticks AS (SELECT *, date_trunc('minute', ts) + to_minutes(unnest(range(1, 6))) AS tick FROM steps WHERE seconds <= 300)
SELECT *, false AS interpolated FROM paths WHERE ts = date_trunc('minute', ts)
UNION ALL
SELECT tid, tick, lon + (next_lon - lon) * epoch(tick - ts) / seconds,
    lat + (next_lat - lat) * epoch(tick - ts) / seconds, true
FROM ticks WHERE tick < next_ts
"""


def simplify_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each trajectory to the points that preserve its shape within a 25 m tolerance."""
    return trips.simplify(build_paths(read_table(spark, data_dir, "track_points"))).rows


def similar_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of trips with the same route and direction, within a Hausdorff distance of 300 m."""
    return routes.match_paths(read_table(spark, data_dir, "track_points"))


SIMILAR_PATHS_SQL = f"""
WITH {sql.PATHS}, {sql.ENDPOINTS},
trips AS (SELECT * FROM ends WHERE {sql.metres("start_", "end_")} >= 1000),
pairs AS MATERIALIZED (
    SELECT a.tid AS one, b.tid AS other FROM trips a JOIN trips b ON {sql.near("a.start_", "b.start_", 300)}
    WHERE a.tid <> b.tid AND {sql.metres("a.end_", "b.end_")} <= 300),
nearest AS (
    SELECT one, other, min({sql.metres("p.", "q.")}) AS metres
    FROM pairs JOIN paths p ON p.tid = one JOIN paths q ON q.tid = other GROUP BY one, other, p.ts)
SELECT least(one, other) AS tid_a, greatest(one, other) AS tid_b, max(metres) AS hausdorff_m
FROM nearest GROUP BY ALL HAVING hausdorff_m <= 300
"""


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of three to six consecutive 500 m cells shared by at least three trajectories."""
    return routes.mine_routes(read_table(spark, data_dir, "track_points"))


FREQUENT_ROUTES_SQL = f"""
WITH {sql.PATHS}, {sql.entries(500)},
ahead AS (
    SELECT tid, list(cx || ':' || cy) OVER (along ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING) AS cells
    FROM entries {sql.TRAJECTORY_WINDOW})
SELECT array_to_string(cells[:n_cells], '>') AS route, n_cells, count(DISTINCT tid) AS n_trajectories
FROM (SELECT *, unnest([3, 4, 5, 6]) AS n_cells FROM ahead)
WHERE n_cells <= len(cells) GROUP BY route, n_cells HAVING n_trajectories >= 3
"""


def search_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the POIs within 100 m of the origin of each trip from the study region into the central circle."""
    trips_path = new_folder_path(spark, "trips")
    pois_path = table_path(data_dir, "pois")
    write_trip_table(spark, table_path(data_dir, "track_points"), trips_path)
    return search_trips(
        spark,
        trips_path,
        pois_path,
        study.NEARBY_METRES,
        new_folder_path(spark, "origins"),
    )


SEARCH_TRIP_TABLE_SQL = f"""
WITH {sql.PATHS}, {sql.ENDPOINTS}
SELECT tid, start_lon AS from_lon, start_lat AS from_lat, end_lon AS to_lon, end_lat AS to_lat, id,
    min({sql.metres("start_", "")}) AS distance_m
FROM ends JOIN pois ON {sql.near("start_", "", 100)}
WHERE n_points > 1 AND start_lon BETWEEN -339220 AND -309375 AND start_lat BETWEEN 4444725 AND 4478070
    AND sqrt((end_lon + 322357) ** 2 + (end_lat - 4463408) ** 2) <= 2000
GROUP BY ALL
"""
