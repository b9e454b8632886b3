"""Hourly counts of distinct trajectories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmesh import study
from trailmesh.functions.spatial import in_circle
from trailmesh.functions.temporal import day_and_hour, is_weekday
from trailmesh.geometry import Circle


def trajectories_per_hour(
    fixes: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the exact distinct count of ``tid`` for each ``day`` and ``hour`` that has a fix."""
    timestamped = fixes.where("ts IS NOT NULL").withColumns(day_and_hour())
    return timestamped.groupBy(*group_cols, "day", "hour").agg(
        F.count_distinct("tid").alias("n_trajectories")
    )


def average_by_hour_of_day(hourly_counts: DataFrame) -> DataFrame:
    """Average `trajectories_per_hour` across days, rounding half up. Hours without fixes are excluded."""
    return hourly_counts.groupBy("hour").agg(
        F.expr("int(round(avg(n_trajectories))) AS avg_trajectories")
    )


def weekday_visitor_profile(
    fixes: DataFrame, circle: Circle = study.CENTRE
) -> DataFrame:
    """Return the average weekday trajectory count within `circle` for each hour of day that has data."""
    return average_by_hour_of_day(
        trajectories_per_hour(fixes.where(in_circle(circle) & is_weekday()))
    )
