"""Profiles of moving objects. The data can be heavily skewed by object, so aggregations run in stages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmesh import workspace
from trailmesh.functions.spatial import grid_cell, has_valid_position
from trailmesh.functions.temporal import day_of, is_weekday
from trailmesh.operators.contacts import select_observations
from trailmesh.operators.ranking import top_k_per_group
from trailmesh.operators.sessions import number_sessions, session_slot
from trailmesh.sources.schemas import FIX_COLUMNS

SESSION_GAP_SECONDS = 1200


def audit_fixes(fixes: DataFrame) -> DataFrame:
    """Count duplicates, missing values, invalid positions and timestamp conflicts per ``oid``, including null.

    A conflict (``n_clashes``) is a trajectory with more than one position at the same timestamp.
    """
    records = (
        fixes.groupBy(*FIX_COLUMNS)
        .count()
        .withColumn("located", F.coalesce(has_valid_position(), F.lit(False)))
    )
    per_timestamp = records.groupBy("oid", "tid", "ts").agg(
        F.expr("sum(count) AS n_rows"),
        F.expr("sum(count - 1) AS n_repeats"),
        F.expr("sum(IF(located, 0, count)) AS n_no_position"),
        F.expr("sum(IF(lon = 0 AND lat = 0, count, 0)) AS n_at_origin"),
        F.expr("count_if(located) AS n_positions"),
    )
    return per_timestamp.groupBy("oid").agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("sum(n_repeats) AS n_repeats"),
        F.expr("sum(IF(tid IS NULL, n_rows, 0)) AS n_no_tid"),
        F.expr("sum(IF(ts IS NULL, n_rows, 0)) AS n_no_time"),
        F.expr("sum(n_no_position) AS n_no_position"),
        F.expr("sum(n_at_origin) AS n_at_origin"),
        F.expr(
            "count_if(tid IS NOT NULL AND ts IS NOT NULL AND n_positions > 1) AS n_clashes"
        ),
    )


def sessionize(fixes: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Group each object's fixes into sessions, splitting only on inactivity longer than `gap_seconds`."""
    time_bounds = [F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts")]
    events = fixes.where("oid IS NOT NULL AND ts IS NOT NULL").selectExpr(
        "oid", "tid", "ts AS start_ts", "ts AS end_ts"
    )
    partials = events.groupBy("oid", session_slot(gap_seconds), "tid").agg(
        *time_bounds, F.count("*").alias("n_points")
    )
    partials = workspace.checkpoint(partials)
    slots = number_sessions(
        partials.groupBy("oid", "slot").agg(*time_bounds), ["oid"], gap_seconds
    )
    sessions = partials.join(
        slots.select("oid", "slot", "session_no"), ["oid", "slot"]
    ).groupBy("oid", "session_no")
    return sessions.agg(
        *time_bounds,
        F.sum("n_points").alias("n_points"),
        F.count_distinct("tid").alias("n_trajectories"),
    )


def mobility_profiles(fixes: DataFrame, size: float = 500.0) -> DataFrame:
    """Compute each object's active days, centroid, radius of gyration, cells visited and top cell's share of fixes."""
    observations = (
        select_observations(fixes)
        .distinct()
        .withColumns(grid_cell(size) | {"day": day_of()})
    )
    groups = observations.groupingSets(
        [["oid"], ["oid", "day"], ["oid", "cx", "cy"]], "oid", "day", "cx", "cy"
    ).agg(
        F.count("*").alias("n"),
        F.avg("lon").alias("centre_lon"),
        F.avg("lat").alias("centre_lat"),
        F.expr(
            "IF(min(lon) = max(lon) AND min(lat) = max(lat), 0D, sqrt(var_pop(lon) + var_pop(lat))) AS gyration_m"
        ),
    )
    object_level_aggs = [
        F.expr(f"max({name}) FILTER (WHERE day IS NULL AND cx IS NULL) AS {name}")
        for name in ("centre_lon", "centre_lat", "gyration_m")
    ]
    return groups.groupBy("oid").agg(
        F.count("day").alias("n_days"),
        *object_level_aggs,
        F.count("cx").alias("n_cells"),
        F.expr("max(n) FILTER (WHERE cx IS NOT NULL) / max(n) AS top_cell_share"),
    )


def infer_home_and_work(fixes: DataFrame, size: float = 500.0) -> DataFrame:
    """Return the cells where each object is observed on the most days at night (home) and in working hours (work)."""
    kind = F.when(~F.hour("ts").between(8, 19), "home").when(
        F.hour("ts").between(9, 17) & is_weekday(), "work"
    )
    observations = (
        select_observations(fixes)
        .withColumns(grid_cell(size) | {"kind": kind})
        .where("kind IS NOT NULL")
    )
    cells = observations.groupBy("oid", "kind", "cx", "cy").agg(
        F.count_distinct(day_of()).alias("n_days")
    )
    return top_k_per_group(
        cells, ["oid", "kind"], [F.desc("n_days"), "cx", "cy"], 1
    ).drop("place")
