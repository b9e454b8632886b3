"""Paths: each trajectory's valid fixes in time order, deduplicated by timestamp.

A fix is valid if it has a ``tid``, a ``ts`` and a valid position. When several fixes share a
timestamp, the one with the smallest ``lon``, then ``lat``, is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmesh import settings, workspace
from trailmesh.functions.spatial import distance, grid_cell, has_valid_position
from trailmesh.functions.temporal import seconds_between
from trailmesh.operators import skew
from trailmesh.operators.timelines import Timelines

POINT_COLUMNS = ("ts", "lon", "lat")
PATH_POINT_SCHEMA = "tid BIGINT, ts TIMESTAMP_NTZ, lon DOUBLE, lat DOUBLE"


def filter_valid_fixes(fixes: DataFrame) -> DataFrame:
    return (
        fixes.where("tid IS NOT NULL AND ts IS NOT NULL")
        .where(has_valid_position())
        .select("tid", *POINT_COLUMNS)
    )


def build_paths(fixes: DataFrame) -> Timelines:
    """Build timelines with the ``tid``, ``ts``, ``lon`` and ``lat`` of every path point."""
    fix_counts = fixes.where("tid IS NOT NULL").groupBy("tid").count()
    long_tids = workspace.checkpoint(
        fix_counts.where(
            F.col("count") > settings.get_group_split_threshold(fixes)
        ).select("tid")
    )
    short_paths, long_paths = filter_valid_fixes(fixes), None
    if not long_tids.isEmpty():
        short_paths, long_paths = (
            skew.join(short_paths, long_tids, ["tid"], how) for how in ("anti", "semi")
        )
        long_paths = long_paths.groupBy("tid", "ts").agg(
            F.expr("min(struct(lon, lat)) AS position")
        )
        long_paths = workspace.stage(long_paths.select("tid", "ts", "position.*"))
    # Later operations on the short paths reuse this window's shuffle and sort.
    prev_ts = F.lag("ts").over(Window.partitionBy("tid").orderBy(*POINT_COLUMNS))
    short_paths = (
        short_paths.withColumn("_earlier", prev_ts)
        .where("_earlier IS DISTINCT FROM ts")
        .drop("_earlier")
    )
    return Timelines(("tid",), short_paths, long_paths)


def path_endpoints(fixes: DataFrame) -> DataFrame:
    """Return one row per path with its ``start_`` and ``end_`` point, without sorting the path."""
    endpoints = (
        filter_valid_fixes(fixes)
        .groupBy("tid")
        .agg(
            F.expr("min(struct(ts, lon, lat)) AS first"),
            F.expr("max(struct(ts, -lon AS west, -lat AS south)) AS last"),
        )
    )
    return endpoints.selectExpr(
        "tid",
        *(f"first.{name} AS start_{name}" for name in POINT_COLUMNS),
        "last.ts AS end_ts",
        "-last.west AS end_lon",
        "-last.south AS end_lat",
    )


def destinations(fixes: DataFrame) -> DataFrame:
    """Return the ``tid``, ``lon`` and ``lat`` of each path's last point."""
    return path_endpoints(fixes).selectExpr("tid", "end_lon AS lon", "end_lat AS lat")


def build_trips(fixes: DataFrame) -> DataFrame:
    """Return `path_endpoints` for paths with at least two points, with their duration in ``seconds``."""
    return (
        path_endpoints(fixes)
        .where("start_ts < end_ts")
        .withColumn("seconds", seconds_between("start_ts", "end_ts"))
    )


def build_steps(paths: Timelines) -> DataFrame:
    """Pair each point with the ``next_`` point and add the ``metres``, ``seconds`` and ``speed`` between them.

    All added columns are null for the last point of a path.
    """
    steps = paths.shift(POINT_COLUMNS, next=1).rows
    steps = steps.withColumns(
        {"metres": distance("", "next_"), "seconds": seconds_between("ts", "next_ts")}
    )
    return steps.withColumn("speed", F.expr("metres / seconds"))


def cell_entries(paths: Timelines, cell_size: float) -> Timelines:
    """Return the grid cells (``cx``, ``cy``) that each path passes through, with their entry times."""
    cells = (
        paths.with_columns(grid_cell(cell_size))
        .select("cx", "cy")
        .shift(["cx", "cy"], prev=-1)
    )
    return cells.where("prev_cx IS NULL OR cx <> prev_cx OR cy <> prev_cy").select(
        "cx", "cy"
    )


def cell_moves(paths: Timelines, cell_size: float) -> DataFrame:
    """Return each transition to an adjacent ``next_`` cell, with the ``seconds`` spent in the origin cell."""
    transitions = cell_entries(paths, cell_size).shift(["ts", "cx", "cy"], next=1).rows
    adjacent = transitions.where("abs(next_cx - cx) <= 1 AND abs(next_cy - cy) <= 1")
    return adjacent.select(
        "cx",
        "cy",
        "next_cx",
        "next_cy",
        seconds_between("ts", "next_ts").alias("seconds"),
    )
