"""Travel corridor detection by partitioning paths into line segments and clustering them (Lee et al., 2007).

Segments are grouped by grid cell instead of compared pairwise, so the cost per trip does not
grow with a road's traffic. Only grid cells are compared, each with a bounded number of
neighbouring cells.
"""

from __future__ import annotations

import math
from dataclasses import replace
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmesh import settings, workspace
from trailmesh.analytics.trips import MAX_SPEED, drop_spikes, simplify
from trailmesh.functions.spatial import distance
from trailmesh.functions.temporal import seconds_between
from trailmesh.operators import skew
from trailmesh.operators.components import connected_components
from trailmesh.operators.distance_join import distance_self_join
from trailmesh.operators.paths import POINT_COLUMNS, build_paths, build_steps

# Number of bearing bins; opposite directions share a bin. Each bin has its own grid, rotated to align with it.
BEARINGS = 8
# Direction is encoded as the cosine and sine of twice the angle, so opposite directions do not cancel when averaged.
PLACE = ("lon", "lat", "cos2", "sin2")
# Maximum difference in direction, in degrees, within one road and between consecutive corridor nodes.
SAME_ROAD_ANGLE, BEND_ANGLE = 20, 35
# A longer interval between two fixes is treated as a data gap rather than travel.
MAX_STEP_SECONDS = 900


def find_corridors(
    fixes: DataFrame,
    width: float = 150.0,
    min_paths: int = 3,
    min_length: float = 600.0,
) -> DataFrame:
    """Return one row per corridor with its traffic, length and representative ``line`` as WKT.

    Side-by-side cells with similar directions are merged into a node, across all grids. A corridor is a
    chain of nodes with at least `min_paths` trajectories each, linked where they are mutual nearest
    neighbours along the road. It follows bends, may form a loop, and continues through intersections.
    ``n_trajectories`` counts the trajectories that use any part of it, and ``peak_trajectories`` those at
    its busiest node.
    """
    traversals = workspace.stage(_cell_traversals(fixes, width))
    sums = [F.sum(name).alias(name) for name in ("n", *PLACE)]
    totals = workspace.checkpoint(
        traversals.withColumn("n", F.lit(1)).groupBy("node").agg(*sums)
    )
    cells = totals.select("node", F.col("n").alias("traffic"), *_mean_place())
    lateral_pairs = _find_aligned_pairs(
        cells, 1.2 * width, width, SAME_ROAD_ANGLE
    ).where(f"abs(along) <= {width / 2}")
    busiest = F.expr("max(struct(other_traffic, other_node AS b)) AS top")
    busiest = lateral_pairs.groupBy(F.col("node").alias("a")).agg(busiest)
    components = connected_components(busiest.select("a", "top.b"))
    merged_id = F.col("component").alias("node")
    # Node positions are derived from the per-cell sums, so only the traversals' id columns are shuffled again.
    visits = skew.join(traversals.select("node", "tid"), components, ["node"]).select(
        merged_id, "tid"
    )
    visits = workspace.stage(visits.distinct())
    traffic = (
        visits.groupBy("node")
        .agg(F.count("*").alias("traffic"))
        .where(F.col("traffic") >= min_paths)
    )
    nodes = (
        totals.join(components, "node")
        .groupBy(merged_id)
        .agg(*sums)
        .join(traffic, "node")
    )
    nodes = workspace.checkpoint(nodes.select("node", "traffic", *_mean_place()))

    aligned_pairs = _find_aligned_pairs(nodes, 2.5 * width, width, BEND_ANGLE).where(
        "node <> other_node"
    )
    nearest = aligned_pairs.groupBy("node", F.col("along") > 0).agg(
        F.expr(
            "min(struct(round(abs(along) + abs(across), 3), other_node AS node)) AS next"
        )
    )
    edges = nearest.groupBy(
        F.least("node", "next.node").alias("a"),
        F.greatest("node", "next.node").alias("b"),
    ).count()
    edges = workspace.checkpoint(edges.where("count > 1"))
    neighbours = edges.selectExpr("stack(2, a, b, b, a) AS (node, next)").groupBy(
        "node"
    )
    members = nodes.join(neighbours.agg(F.collect_set("next").alias("next")), "node")
    members = workspace.checkpoint(members.join(connected_components(edges), "node"))

    corridor_traffic = skew.join(visits, members.select("node", "component"), ["node"])
    corridor_traffic = corridor_traffic.groupBy("component").agg(
        F.count_distinct("tid").alias("n_trajectories")
    )
    schema = "component BIGINT, corridor_id BIGINT, peak_trajectories BIGINT, length_m DOUBLE, line STRING"
    corridors = (
        members.groupBy("component")
        .applyInArrow(_centre_line, schema)
        .where(F.col("length_m") >= min_length)
    )
    return corridors.join(corridor_traffic, "component").select(
        "corridor_id", "n_trajectories", "peak_trajectories", "length_m", "line"
    )


def _cell_traversals(fixes: DataFrame, width: float) -> DataFrame:
    """Return one row per trajectory and traversed cell (``node``), with the means of the `PLACE` columns."""
    points = drop_spikes(build_paths(fixes)).shift(POINT_COLUMNS, prev=-1)
    seconds = seconds_between("prev_ts", "ts")
    after_gap = (seconds > MAX_STEP_SECONDS) | (
        distance("prev_", "") > MAX_SPEED * seconds
    )
    legs = points.counting("leg", after_gap).transform(
        lambda df: df.select("tid", "leg", *POINT_COLUMNS), "leg"
    )
    vertices = simplify(legs, width / 6)
    # Partition short paths' vertices by tid, so the far more numerous sample points are grouped without a shuffle.
    partitioned = vertices.short.repartition(
        max(fixes.rdd.getNumPartitions(), settings.get_shuffle_partitions(fixes)), "tid"
    )
    segments = build_steps(replace(vertices, short=partitioned)).where("metres > 0")

    samples = segments.withColumn("n", F.ceil(2 * F.col("metres") / width))
    samples = samples.withColumn("mark", F.expr("explode(sequence(1, n))")).selectExpr(
        "tid",
        "atan2(next_lat - lat, next_lon - lon) AS angle",
        *(
            f"{axis} + (next_{axis} - {axis}) * (mark - 0.5D) / n AS {axis}"
            for axis in ("lon", "lat")
        ),
    )
    bearing = F.pmod(
        F.rint(F.col("angle") / math.pi * BEARINGS).cast("int"), F.lit(BEARINGS)
    )
    cell = (
        F.floor(offset / width)
        for offset in _rotate(F.col("lon"), F.col("lat"), bearing * math.pi / BEARINGS)
    )
    direction = {"cos2": F.cos(2 * F.col("angle")), "sin2": F.sin(2 * F.col("angle"))}
    samples = samples.withColumns(direction).groupBy(
        F.xxhash64(bearing, *cell).alias("node"), "tid"
    )
    return samples.agg(*(F.avg(name).alias(name) for name in PLACE))


def _mean_place() -> list[Column]:
    """Divide the summed `PLACE` columns by ``n``, rounding so that the means do not depend on summation order."""
    return [F.round(F.col(name) / F.col("n"), 4).alias(name) for name in PLACE]


def _rotate(x: Column, y: Column, angle: Column) -> tuple[Column, Column]:
    return x * F.cos(angle) + y * F.sin(angle), y * F.cos(angle) - x * F.sin(angle)


def _find_aligned_pairs(
    nodes: DataFrame, radius: float, width: float, max_degrees: float
) -> DataFrame:
    """Find pairs of nearby `nodes` with similar directions, with offsets ``along`` and ``across`` the first node."""
    pairs = distance_self_join(nodes, radius)
    angle = F.atan2("sin2", "cos2") / 2
    other_angle = F.atan2("other_sin2", "other_cos2") / 2
    along, across = _rotate(
        F.col("other_lon") - F.col("lon"), F.col("other_lat") - F.col("lat"), angle
    )
    pairs = pairs.where(
        F.abs(F.cos(angle - other_angle)) >= math.cos(math.radians(max_degrees))
    )
    return pairs.withColumns({"along": along, "across": across}).where(
        F.abs("across") <= width
    )


def _centre_line(chain: pa.Table) -> pa.Table:
    """Build a centre line by traversing `chain` end to end, or once around a loop. It has one node per cell length."""
    nodes = {node["node"]: node for node in chain.to_pylist()}
    start_id = min(nodes, key=lambda node_id: (len(nodes[node_id]["next"]), node_id))
    path = [nodes.pop(start_id)]
    while unvisited_ids := [
        node_id for node_id in path[-1]["next"] if node_id in nodes
    ]:
        path.append(nodes.pop(min(unvisited_ids)))
    if len(path) > 2 and start_id in path[-1]["next"]:
        path.append(path[0])
    vertices = [(round(node["lon"], 1), round(node["lat"], 1)) for node in path]
    corridor = {
        "component": path[0]["component"],
        "corridor_id": start_id,
        "peak_trajectories": max(node["traffic"] for node in path),
        "length_m": math.fsum(math.dist(*segment) for segment in pairwise(vertices)),
        "line": f"LINESTRING ({', '.join(f'{lon} {lat}' for lon, lat in vertices)})",
    }
    return pa.Table.from_pylist([corridor])
