"""Spatial search over a trip table with configurable coordinate columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from trailmesh import study
from trailmesh.functions.spatial import coordinate_columns, distance, in_circle
from trailmesh.functions.text import quoted
from trailmesh.geometry import Circle, Rectangle, check_radius
from trailmesh.jobs.arguments import check_paths
from trailmesh.operators.distance_join import distance_join
from trailmesh.operators.paths import build_trips
from trailmesh.operators.search import search_rectangle
from trailmesh.sources import schemas

ORIGIN = ("from_lon", "from_lat")
DESTINATION = ("to_lon", "to_lat")


def write_trip_table(spark: SparkSession, fix_table: str, output: str) -> None:
    """Write a table with the origin and destination of each path that has at least two points."""
    check_paths(spark, [fix_table], [output])
    trips = build_trips(spark.read.schema(schemas.FIX).parquet(fix_table))
    trips = trips.select("tid", "start_lon", "start_lat", "end_lon", "end_lat").toDF(
        "tid", *ORIGIN, *DESTINATION
    )
    trips.write.mode("overwrite").parquet(output)


def search_trips(
    spark: SparkSession,
    trip_table: str,
    poi_table: str,
    radius: float,
    output: str,
    region: Rectangle = study.REGION,
    circle: Circle = study.CENTRE,
    origin: tuple[str, str] = ORIGIN,
    destination: tuple[str, str] = DESTINATION,
    poi_position: tuple[str, str] = ("lon", "lat"),
) -> DataFrame:
    """Write the POIs near the origin of each trip that starts in `region` and ends in `circle`, as Parquet.

    Each row has the trip's columns, a POI ``id`` and the minimum ``distance_m`` over the POI rows with that id.
    """
    check_radius(radius)
    check_paths(spark, [trip_table, poi_table], [output])
    trips = spark.read.parquet(trip_table)
    pois = spark.read.parquet(poi_table)
    _check_coordinates(trips, trip_table, [*origin, *destination])
    _check_coordinates(pois, poi_table, poi_position)

    site_cols = ("_site_x", "_site_y")
    sites = (
        pois.selectExpr("id", *coordinate_columns(poi_position))
        .toDF("id", *site_cols)
        .distinct()
    )
    inbound = search_rectangle(trips, region, origin).where(
        in_circle(circle, destination)
    )
    pairs = distance_join(
        inbound,
        sites,
        radius,
        left_position=origin,
        right_position=site_cols,
        prefix="poi_",
    )
    matches = pairs.groupBy(*map(quoted, pairs.drop(*site_cols).columns))
    matches = matches.agg(F.min(distance(origin, site_cols)).alias("distance_m"))
    matches.write.mode("overwrite").parquet(output)
    return spark.read.schema(matches.schema).parquet(output)


def _check_coordinates(df: DataFrame, path: str, column_names: Sequence[str]) -> None:
    float_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    for name in column_names:
        if name not in float_cols:
            raise ValueError(
                f"{path} has no floating-point column {name}; choose from {', '.join(float_cols)}"
            )
