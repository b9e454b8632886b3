"""Range searches, implemented as plain filters whose bounds are pushed down to the Parquet or CSV scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmesh.functions.spatial import (
    POSITION_COLUMNS,
    Position,
    in_circle,
    in_rectangle,
    squared_distance_to,
)
from trailmesh.geometry import Circle, Rectangle


def search_rectangle(
    points: DataFrame, rectangle: Rectangle, position: Position = POSITION_COLUMNS
) -> DataFrame:
    """Return the rows whose `position`, a pair of column names, is inside the rectangle."""
    return points.where(in_rectangle(rectangle, position))


def search_circle(
    points: DataFrame, circle: Circle, position: Position = POSITION_COLUMNS
) -> DataFrame:
    """Return the rows whose `position` is inside the circle, with their ``distance_m`` from its centre."""
    matches = points.where(in_circle(circle, position))
    return matches.withColumn(
        "distance_m", F.sqrt(squared_distance_to(circle.lon, circle.lat, position))
    )


def label_quadrants(points: DataFrame, region: Rectangle) -> DataFrame:
    """Return one row per point and containing ``quadrant``: two for a point on a mid-line, four at the centre."""
    labels = [
        F.when(in_rectangle(quadrant), name)
        for name, quadrant in region.quadrants().items()
    ]
    labelled = search_rectangle(points, region).withColumn(
        "quadrant", F.explode(F.array(*labels))
    )
    return labelled.where("quadrant IS NOT NULL")


def run_sql_on_view(df: DataFrame, view_name: str, sql: str) -> DataFrame:
    """Register `df`, such as a search result, as a temporary view and run `sql` against it."""
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.sql(sql)
