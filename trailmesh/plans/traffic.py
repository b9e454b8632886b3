"""Traffic analytics: flows, speeds, hot spots and the cell transition graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmesh import study
from trailmesh.analytics import flows, hot_spots
from trailmesh.analytics.quadrants import monthly_flow_matrix
from trailmesh.functions.temporal import in_months
from trailmesh.plans import sql
from trailmesh.sources.stored import PartitionedTable
from trailmesh.sources.tables import read_table
from trailmesh.workspace import new_folder_path


def quadrant_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly origin-destination matrix for the four quadrants and the zone outside them."""
    return monthly_flow_matrix(read_table(spark, data_dir, "track_points"))


QUADRANT_FLOW_MATRIX_SQL = f"""
WITH {sql.PATHS},
zones AS (
    SELECT tid, ts, IF({sql.IN_REGION}, IF(lat >= 4461397.5, 'T', 'B') || IF(lon >= -324297.5, 'R', 'L'), 'outside')
        AS z
    FROM paths),
trips AS (
    SELECT year(min(ts))::INT AS year, month(min(ts))::INT AS month, arg_min(z, ts) AS from_zone,
        arg_max(z, ts) AS to_zone
    FROM zones GROUP BY tid HAVING count(*) > 1)
SELECT *, count(*) AS n_trips FROM trips GROUP BY ALL
"""


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and median duration for each origin-destination pair of 1 km cells."""
    return flows.build_od_matrix(read_table(spark, data_dir, "track_points"))


ORIGIN_DESTINATION_FLOWS_SQL = f"""
WITH {sql.PATHS}, {sql.ENDPOINTS}
SELECT floor(start_lon / 1000)::BIGINT AS from_cx, floor(start_lat / 1000)::BIGINT AS from_cy,
    floor(end_lon / 1000)::BIGINT AS to_cx, floor(end_lat / 1000)::BIGINT AS to_cy,
    count(*) AS n_trips, median(epoch(end_ts - start_ts)) AS median_seconds
FROM ends WHERE n_points > 1 GROUP BY ALL
"""


def cell_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median weekday speed per 500 m cell and hour of day, for congestion mapping."""
    return flows.weekday_speeds(read_table(spark, data_dir, "track_points"))


CELL_SPEED_PROFILE_SQL = f"""
WITH {sql.STEPS}
SELECT {sql.cell(500)}, hour(ts)::INT AS hour,
    count(*) AS n_steps, sum(metres) / sum(seconds) AS mean_speed, median(speed) AS median_speed
FROM steps WHERE seconds <= 120 AND speed <= 50 AND {sql.IS_WEEKDAY} GROUP BY ALL
"""


def density_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write heat map cells at nine zoom levels, partitioned so that each level can be read independently."""
    schema = "cell_m INT, cx BIGINT, cy BIGINT, n_points BIGINT, n_objects BIGINT"
    pyramid_table = PartitionedTable(
        spark, new_folder_path(spark, "pyramid"), schema, ("cell_m",)
    )
    pyramid_table.replace(
        hot_spots.build_heat_map_pyramid(read_table(spark, data_dir, "track_points"))
    )
    return pyramid_table.read()


DENSITY_PYRAMID_SQL = f"""
SELECT cell_m, {sql.cell("cell_m")}, count(*) AS n_points, count(DISTINCT oid) AS n_objects
FROM (SELECT *, unnest([100, 200, 400, 800, 1600, 3200, 6400, 12800, 25600]) AS cell_m FROM track_points)
WHERE {sql.HAS_VALID_COORDS} GROUP BY ALL
"""


def hot_cell_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Getis-Ord Gi* z-score of each 500 m cell in the study region to identify hot and cold spots."""
    return hot_spots.cell_z_scores(read_table(spark, data_dir, "track_points"))


HOT_CELL_SCORES_SQL = f"""
WITH visits AS (SELECT tid, {sql.cell(500)} FROM track_points WHERE {sql.HAS_VALID_COORDS}),
cells AS (
    SELECT cx, cy, count(DISTINCT tid) AS n
    FROM (SELECT * FROM generate_series(-679, -619) x(cx), generate_series(8889, 8956) y(cy))
    LEFT JOIN visits USING (cx, cy) GROUP BY ALL),
overall AS (SELECT avg(n) AS mean, nullif(stddev_pop(n), 0) AS deviation FROM cells)
SELECT a.cx, a.cy, a.n AS n_trajectories,
    (sum(b.n) - count(*) * mean) / (deviation * sqrt(count(*) * (4148 - count(*)) / 4147)) AS z_score
FROM overall, cells a JOIN cells b ON b.cx BETWEEN a.cx - 1 AND a.cx + 1 AND b.cy BETWEEN a.cy - 1 AND a.cy + 1
GROUP BY a.cx, a.cy, a.n, mean, deviation
"""


def separate_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 densest February-to-June positions that are more than 500 m apart."""
    return hot_spots.spaced_hot_spots(
        read_table(spark, data_dir, "track_points").where(in_months(*study.SEASON))
    )


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centrality of each 500 m cell in the graph of observed transitions."""
    return flows.rank_cells(read_table(spark, data_dir, "track_points"))


def flow_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster 1 km cells into districts with mostly internal flows, as a data-driven alternative to quadrants."""
    return flows.find_districts(read_table(spark, data_dir, "track_points"))


def travel_times_from_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from the central circle to each 1 km cell, for an isochrone map."""
    return flows.travel_times(read_table(spark, data_dir, "track_points"))
