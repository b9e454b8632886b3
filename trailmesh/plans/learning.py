"""Queries that train models on the stored trajectories and return their predictions, clusters or scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmesh import study
from trailmesh.models.anomalies import score_trips
from trailmesh.models.corridors import find_corridors
from trailmesh.models.destinations import density_clusters, place_centres
from trailmesh.models.durations import predict_durations
from trailmesh.models.forecast import forecast_traffic
from trailmesh.models.next_cell import predict_next_cells
from trailmesh.models.recommendations import recommend_pois
from trailmesh.models.travel_modes import classify_modes
from trailmesh.operators.paths import destinations
from trailmesh.operators.search import search_rectangle
from trailmesh.plans import sql
from trailmesh.sources.tables import read_table


def travel_mode_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the travel mode of each trajectory from July 2009 onwards, training on earlier labelled trajectories."""
    return classify_modes(
        read_table(spark, data_dir, "track_points"),
        read_table(spark, data_dir, "trip_modes"),
    )


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each trip from July 2009 onwards using its origin, destination and start time."""
    return predict_durations(read_table(spark, data_dir, "track_points"))


def next_cell_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the next 500 m grid cell along each path from July 2009 onwards."""
    return predict_next_cells(read_table(spark, data_dir, "track_points"))


def cell_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the trajectory count per 1 km cell for the first three months of 2010."""
    return forecast_traffic(read_table(spark, data_dir, "track_points"))


def poi_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten POIs per object, excluding those it had visited by July 2009."""
    return recommend_pois(
        read_table(spark, data_dir, "track_points"), read_table(spark, data_dir, "pois")
    )


def trip_end_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 16 cluster centres for trip destinations in the study region, e.g. to locate service points."""
    return place_centres(
        search_rectangle(
            destinations(read_table(spark, data_dir, "track_points")), study.REGION
        )
    )


def trip_end_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find common destination areas of arbitrary shape using density-based clustering."""
    return density_clusters(destinations(read_table(spark, data_dir, "track_points")))


TRIP_END_CLUSTERS_SQL = f"""
WITH RECURSIVE {sql.PATHS}, {sql.ENDPOINTS},
links AS MATERIALIZED (SELECT p.tid AS a, q.tid AS b FROM ends p JOIN ends q ON {sql.near("p.end_", "q.end_", 100)}),
cores AS MATERIALIZED (SELECT a AS tid FROM links GROUP BY a HAVING count(*) >= 5),
reach(tid, source) AS (
    SELECT tid, tid FROM cores UNION SELECT b, source FROM reach JOIN cores USING (tid) JOIN links ON a = tid)
SELECT tid, CASE WHEN tid IN (FROM cores) THEN 'core' WHEN count(source) > 0 THEN 'border' ELSE 'noise' END AS role,
    min(source) AS cluster_id
FROM ends LEFT JOIN reach USING (tid) GROUP BY tid
"""


def unusual_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trip against comparable trips and flag detours, route deviations and slow trips."""
    return score_trips(read_table(spark, data_dir, "track_points"))


def common_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the main travel corridors, each with a representative line and its traffic volume."""
    return find_corridors(read_table(spark, data_dir, "track_points"))
