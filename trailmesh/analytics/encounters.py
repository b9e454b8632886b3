"""Proximity analytics for moving objects: encounters, companion groups, contact tracing and convoys."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmesh import study, workspace
from trailmesh.functions.spatial import in_circle
from trailmesh.functions.temporal import (
    EPOCH,
    day_of,
    is_before,
    seconds_between,
    slot_start,
    time_slot,
)
from trailmesh.geometry import Circle
from trailmesh.operators import skew
from trailmesh.operators.components import (
    cluster_points_by_distance,
    connected_components,
)
from trailmesh.operators.contacts import find_contacts, select_observations
from trailmesh.operators.distance_join import (
    cell_size,
    explode_to_neighbor_cells,
    own_cell,
)
from trailmesh.operators.reachability import earliest_arrivals

SECONDS_PER_DAY = 86_400


def daily_encounters(fixes: DataFrame) -> DataFrame:
    """Return the first and last contact times and the minimum distance per object pair and ``day``."""
    return (
        find_contacts(select_observations(fixes), SECONDS_PER_DAY)
        .groupBy("oid_a", "oid_b", day_of("first_ts").alias("day"))
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.min("distance_m").alias("min_distance_m"),
        )
    )


def group_companions(fixes: DataFrame, min_days: int = 3) -> DataFrame:
    """Group objects into connected components, linking pairs in contact on at least `min_days` dates.

    ``group_id`` is the group's smallest ``oid``. An object without companions forms a singleton group.
    """
    observations = select_observations(fixes)
    contact_days = (
        find_contacts(observations, SECONDS_PER_DAY)
        .groupBy("oid_a", "oid_b")
        .agg(F.count_distinct(day_of("first_ts")).alias("n_days"))
    )
    components = connected_components(
        contact_days.where(F.col("n_days") >= min_days).selectExpr(
            "oid_a AS a", "oid_b AS b"
        )
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    members = skew.join(components, groups, ["component"]).withColumnRenamed(
        "node", "oid"
    )
    all_objects = observations.select("oid").distinct().join(members, "oid", "left")
    return all_objects.selectExpr(
        "oid",
        "coalesce(group_id, oid) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def trace_spread(
    fixes: DataFrame,
    origin: Circle = study.CENTRE,
    start_date: date = date(2008, 1, 1),
    end_date: date = date(2008, 4, 1),
) -> DataFrame:
    """Return the earliest time each object is reachable from a source through time-ordered contacts.

    Sources are the objects observed in `origin` from `start_date` (inclusive) to `end_date` (exclusive).
    """
    observations = select_observations(fixes)
    epoch_seconds = seconds_between(EPOCH, "ts")
    source_observations = observations.where(
        in_circle(origin) & ~is_before(start_date) & is_before(end_date)
    )
    sources = workspace.checkpoint(
        source_observations.groupBy(F.col("oid").alias("node")).agg(
            F.min(epoch_seconds).alias("time")
        )
    )
    contacts = (
        find_contacts(observations)
        .selectExpr("oid_a", "oid_b", "first_ts AS ts")
        .distinct()
        .withColumn("departs", epoch_seconds)
    )
    edges = contacts.selectExpr(
        "stack(2, oid_a, oid_b, oid_b, oid_a) AS (a, b)",
        "departs",
        "0D AS duration",
        "departs AS locality",
    )
    arrivals = earliest_arrivals(edges, sources).join(
        sources.selectExpr("node", "true AS is_source"), "node", "left"
    )
    return arrivals.selectExpr(
        "node AS oid",
        f"{EPOCH} + make_dt_interval(0, 0, 0, CAST(time AS DECIMAL(18, 6))) AS reached_ts",
        "is_source IS NOT NULL AS is_source",
    )


def find_convoys(
    fixes: DataFrame, radius: float = 100.0, min_minutes: int = 5
) -> DataFrame:
    """Find clusters whose membership is unchanged for at least `min_minutes` consecutive minutes.

    Each minute, objects within `radius` are clustered transitively, using each object's first fix
    of that minute. Clusters are tracked over time by a 128-bit fingerprint of their members, so
    member lists are collected only for the convoys that are returned.
    """
    by_object_minute = select_observations(fixes).groupBy(
        "oid", time_slot(60).alias("minute")
    )
    positions = by_object_minute.agg(F.expr("min(struct(ts, lon, lat)) AS fix")).select(
        "oid", "minute", "fix.lon", "fix.lat"
    )
    members = cluster_points_by_distance(
        workspace.stage(_drop_isolated_positions(workspace.stage(positions), radius)),
        radius,
        by=["minute"],
    )
    members = workspace.stage(members.select("component", "minute", "oid"))

    clusters = members.groupBy("component", "minute").agg(
        F.count("*").alias("size"),
        F.min("oid").alias("first_oid"),
        F.expr(
            "struct(bit_xor(xxhash64(1, oid)), bit_xor(xxhash64(2, oid))) AS fingerprint"
        ),
    )
    # A member set occurs at most once per minute, so the data's time span bounds each window partition.
    cluster_key = ["first_oid", "size", "fingerprint"]
    run_id = F.col("minute") - F.row_number().over(
        Window.partitionBy(*cluster_key).orderBy("minute")
    )
    runs = (
        clusters.where("size > 1")
        .withColumn("run", run_id)
        .groupBy(*cluster_key, "run")
    )
    runs = runs.agg(
        F.min_by("component", "minute").alias("component"),
        F.count("*").alias("n_minutes"),
    )
    convoys = runs.where(F.col("n_minutes") >= min_minutes).select(
        "component", "first_oid", "n_minutes"
    )
    return (
        members.join(convoys, "component")
        .groupBy("first_oid", slot_start(60, "minute").alias("start_ts"), "n_minutes")
        .agg(F.sort_array(F.collect_list("oid")).alias("members"))
    )


def _drop_isolated_positions(positions: DataFrame, radius: float) -> DataFrame:
    """Prune the many positions whose grid cell has no other object within `radius` in the same minute."""
    cell_size_m = cell_size(radius, 4)
    candidate_cells = (
        explode_to_neighbor_cells(positions, radius, cell_size_m, "minute")
        .groupBy("_cell")
        .count()
        .where("count > 1")
    )
    positions_with_cell = positions.withColumn("_cell", own_cell(cell_size_m, "minute"))
    return skew.join(
        positions_with_cell,
        workspace.checkpoint(candidate_cells.drop("count")),
        ["_cell"],
        "semi",
    ).drop("_cell")
