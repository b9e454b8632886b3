"""Approximate queries with known error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmesh import study
from trailmesh.analytics import sketches
from trailmesh.analytics.routes import find_similar_footprints
from trailmesh.operators.density import position_densities
from trailmesh.sources.stored import PartitionedTable
from trailmesh.sources.tables import read_table
from trailmesh.workspace import new_folder_path


def approx_cell_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct trajectory count per 1 km cell and year by merging persisted monthly sketches."""
    schema = "cx BIGINT, cy BIGINT, month INT, sketch BINARY, year INT"
    sketch_table = PartitionedTable(
        spark, new_folder_path(spark, "sketches"), schema, ("year",)
    )
    sketch_table.replace(
        sketches.monthly_visitor_sketches(read_table(spark, data_dir, "track_points"))
    )
    return sketches.estimate_visitors(sketch_table.read(), ["cx", "cy", "year"])


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 85th and 99th percentiles of speed per hour of day, for weekdays and weekends."""
    return sketches.speed_quantiles(read_table(spark, data_dir, "track_points"))


def approx_neighbor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of fixes near each position, bounded by the exact counts within 80 m and 120 m."""
    return position_densities(
        read_table(spark, data_dir, "track_points"), study.NEARBY_METRES, tolerance=20
    )


def approx_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fix count per search area from a persisted grid, accurate to within 50 m of the area boundary."""
    path = new_folder_path(spark, "grid")
    sketches.count_grid(read_table(spark, data_dir, "track_points")).write.parquet(path)
    grid = spark.read.schema("lon DOUBLE, lat DOUBLE, n_points BIGINT").parquet(path)
    return sketches.estimate_area_counts(
        read_table(spark, data_dir, "search_areas"), grid
    )


def approx_shared_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trajectory pairs with high spatial overlap, ignoring direction. A few pairs may be missed."""
    return find_similar_footprints(read_table(spark, data_dir, "track_points"))
