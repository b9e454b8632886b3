"""Connected components of graphs, and single-linkage clustering of points by distance."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmesh import settings, workspace
from trailmesh.functions.spatial import (
    bounds,
    cell_index,
    min_squared_box_distance,
    min_squared_distance_to_box,
    within,
)
from trailmesh.kernels.arrays import columns
from trailmesh.kernels.graphs import component_roots, encode_nodes
from trailmesh.operators import skew
from trailmesh.operators.density import count_within
from trailmesh.operators.distance_join import distance_self_join

# Edges are small and cheap to process, so a task takes this multiple of the group split threshold.
GROUPS_PER_EDGE_BLOCK = 20
MIN_FULL_SIDE = 16
CLIQUE_COLUMNS = ("_clique_x", "_clique_y")


def count_edge_blocks(edges: DataFrame) -> int:
    """Return the number of partitions to use for a materialised edge table."""
    return max(
        1,
        math.ceil(
            edges.count()
            / (GROUPS_PER_EDGE_BLOCK * settings.get_group_split_threshold(edges))
        ),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``, ``b`` with a representative node of its ``component``.

    Each task contracts one range partition of the edges. Nodes that appear in several partitions link
    the local components into a much smaller graph, which is contracted recursively. Roots are chosen by
    hash, so even a long chain takes a logarithmic number of steps.
    """
    edges = workspace.checkpoint(edges.select("a", "b").distinct())
    n_blocks = count_edge_blocks(edges)
    dtype = edges.schema["a"].dataType.simpleString()
    local_components = edges.repartitionByRange(n_blocks, "a", "b").mapInArrow(
        _contract_edges, f"node {dtype}, component {dtype}"
    )
    local_components = workspace.checkpoint(local_components)
    if n_blocks == 1:
        return local_components

    labels = workspace.checkpoint(
        local_components.groupBy("node").agg(F.min("component").alias("a"))
    )
    component_edges = (
        local_components.join(labels, "node")
        .selectExpr("a", "component AS b")
        .where("a <> b")
    )
    merged = connected_components(component_edges).withColumnRenamed("node", "a")
    return workspace.checkpoint(
        skew.join(labels, merged, ["a"], "left").selectExpr(
            "node", "coalesce(component, a) AS component"
        )
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if block := list(batches):
        nodes, (a, b) = encode_nodes(*columns(pa.Table.from_batches(block), "a", "b"))
        yield pa.record_batch(
            {"node": nodes, "component": nodes[component_roots(a, b, len(nodes))]}
        )


def with_clique_cell(points: DataFrame, radius: float) -> DataFrame:
    """Add `CLIQUE_COLUMNS`, the indexes of a cell small enough that its points are within `radius` of each other."""
    if not 0.01 <= radius < math.inf:
        raise ValueError(
            f"radius must be finite and at least a centimetre, got {radius}"
        )
    size = radius / math.sqrt(2) * (1 - 1e-6)
    return points.withColumns(
        {"_clique_x": cell_index("lon", size), "_clique_y": cell_index("lat", size)}
    )


def cluster_points_by_distance(
    points: DataFrame, radius: float, by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``component`` label shared by points that are connected by hops of at most `radius`.

    Points must have valid positions, and connect only if their `by` columns match. The graph is built
    on clique cells, with at most 24 edges each, to avoid enumerating all pairs in dense areas.
    `points` is read several times.
    """
    points = with_clique_cell(points, radius)
    cell_keys = [*by, *CLIQUE_COLUMNS]
    extremes = [
        f"{agg}(struct(lon {sign} lat, lon, lat))"
        for agg in ("min", "max")
        for sign in "+-"
    ]
    cells = points.groupBy(*cell_keys).agg(
        *bounds(), F.expr(f"array_distinct(array({', '.join(extremes)})) AS outposts")
    )
    cells = workspace.stage(cells.withColumn("node", F.monotonically_increasing_id()))
    points = skew.join(points, cells.select(*cell_keys, "node"), cell_keys).drop(
        *CLIQUE_COLUMNS
    )

    grid = cells.selectExpr(
        "*", "double(_clique_x) AS lon", "double(_clique_y) AS lat"
    ).drop(*CLIQUE_COLUMNS)
    pairs = distance_self_join(grid, 2.9, by).where("node < other_node")
    pairs = pairs.where(min_squared_box_distance("", "other_") <= radius * radius)
    # Comparing the points nearest the corners resolves almost every cell pair, regardless of density.
    extremes_in_range = F.exists(
        "outposts",
        lambda p: F.exists(
            "other_outposts",
            lambda q: (p.lon - q.lon) * (p.lon - q.lon)
            + (p.lat - q.lat) * (p.lat - q.lat)
            <= radius * radius,
        ),
    )
    pairs = workspace.checkpoint(
        pairs.withColumn("linked", extremes_in_range).drop("outposts", "other_outposts")
    )
    edges = pairs.where("linked").select("node", "other_node")
    unresolved_pairs = pairs.where("NOT linked")
    if not unresolved_pairs.isEmpty():
        edges = edges.union(
            _filter_connected_cell_pairs(points, unresolved_pairs, radius)
        )

    labelled = skew.join(
        points, connected_components(edges.toDF("a", "b")), ["node"], "left"
    )
    return labelled.withColumn("component", F.coalesce("component", "node")).drop(
        "node"
    )


def _filter_connected_cell_pairs(
    points: DataFrame, pairs: DataFrame, radius: float
) -> DataFrame:
    """Keep the cell `pairs` where a point in one cell is within `radius` of a point in the other.

    Only points near the other cell's bounding box are checked. They are compared pairwise if the
    target side is small; otherwise a radius count avoids enumerating the pairs.
    """
    pair_keys = ["node", "other_node"]

    def select_candidates(prefix: str, box_prefix: str) -> DataFrame:
        box_columns = [
            f"{box_prefix}{bound}"
            for bound in ("min_lon", "min_lat", "max_lon", "max_lat")
        ]
        members = points.select(F.col("node").alias(f"{prefix}node"), "lon", "lat")
        members = skew.join(
            members, pairs.select(*pair_keys, *box_columns), [f"{prefix}node"]
        )
        return (
            members.where(min_squared_distance_to_box(box_prefix) <= radius * radius)
            .select(*pair_keys, "lon", "lat")
            .distinct()
        )

    left = select_candidates("", "other_")
    right = workspace.checkpoint(select_candidates("other_", ""))
    pairwise_limit = max(
        MIN_FULL_SIDE, math.isqrt(settings.get_group_split_threshold(points))
    )
    dense_pairs = (
        right.groupBy(*pair_keys).count().where(F.col("count") > pairwise_limit)
    )
    dense_pairs = workspace.checkpoint(dense_pairs.drop("count"))

    def compare_pairwise(targets: DataFrame) -> DataFrame:
        point_pairs = skew.join(
            left, targets.toDF(*pair_keys, "other_lon", "other_lat"), pair_keys
        )
        return point_pairs.where(within("", "other_", radius)).select(*pair_keys)

    if dense_pairs.isEmpty():
        return compare_pairwise(right)
    queries, targets = (
        workspace.stage(skew.join(side, dense_pairs, pair_keys, "semi"))
        for side in (left, right)
    )
    counts = count_within(
        queries, targets.withColumn("weight", F.lit(1)), radius, pair_keys
    )
    return compare_pairwise(skew.join(right, dense_pairs, pair_keys, "anti")).union(
        counts.where("n_points > 0").select(*pair_keys)
    )
