"""Count the rows within a radius of each point without enumerating pairs.

For a dense cluster of n distinct positions this costs O(n * sqrt(n)), compared with O(n * n) for all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from trailmesh import settings, workspace
from trailmesh.functions.spatial import MIN_CELL_SIZE, cell_centre, has_valid_position
from trailmesh.geometry import check_radius
from trailmesh.kernels.arrays import columns
from trailmesh.kernels.proximity import sum_weights_within_radius
from trailmesh.operators import skew
from trailmesh.operators.distance_join import explode_to_neighbor_cells, own_cell
from trailmesh.operators.neighborhoods import NeighborhoodSearch, search_neighborhoods
from trailmesh.operators.ranking import top_k


def neighbor_counts(points: DataFrame, radius: float) -> DataFrame:
    """Return each distinct record that has a valid position, with ``cnt``: its distance self-join matches minus one.

    A record that occurs m times, with n rows in range including its own, gets ``m * n - 1``.
    """
    return _with_neighbor_count(
        _count_within_radius(points.withColumn("weight", F.lit(1)), radius)
    )


def top_k_by_neighbor_count(points: DataFrame, radius: float, k: int) -> DataFrame:
    """Return the top `k` `neighbor_counts` in descending order, breaking ties by the record's columns, ascending."""

    def count_candidates(
        records: DataFrame, positions: DataFrame, radius: float
    ) -> DataFrame:
        return count_within(
            _top_k_candidates(records, positions, radius, k), positions, radius
        )

    counts = _count_within_radius(
        points.withColumn("weight", F.lit(1)), radius, count_candidates
    )
    return top_k(_with_neighbor_count(counts), [F.desc("cnt"), *points.columns], k)


def position_densities(
    points: DataFrame, radius: float, tolerance: float = 0.0
) -> DataFrame:
    """Return each distinct position with ``n_points``, the number of rows within `radius`, including its own.

    With a `tolerance`, the counted rows are snapped to the centres of small cells. This bounds the number
    of positions per search regardless of density, and every count lies between the exact counts for
    ``radius - tolerance`` and ``radius + tolerance``.
    """
    if not 0 <= tolerance <= check_radius(radius):
        raise ValueError(
            f"the tolerance must lie between 0 and the radius, got {tolerance}"
        )
    positions = points.where(has_valid_position()).selectExpr(
        "lon", "lat", "1 AS weight"
    )
    if tolerance < MIN_CELL_SIZE:
        return _count_within_radius(positions, radius).drop("weight")
    queries = positions.selectExpr("lon", "lat", "0 AS weight", "true AS is_query")
    targets = _snap_to_cell_centres(
        positions, 0.99 * tolerance * math.sqrt(2)
    ).withColumn("is_query", F.lit(False))
    return (
        _count_within_radius(queries.unionByName(targets), radius)
        .where("is_query")
        .drop("weight", "is_query")
    )


def count_within(
    queries: DataFrame,
    targets: DataFrame,
    radius: float,
    by: Sequence[str] = (),
    widen: float = 1.0,
) -> DataFrame:
    """Add ``n_points``, the total ``weight`` of targets within `radius`, to distinct `queries` with valid positions.

    Only targets with matching `by` columns are counted. Designed for arbitrarily dense data.

    Each spatial block costs one Python call per `by` group. With many small groups, use `widen` to scale
    up the block size; oversized blocks are still split.
    """
    size = widen * _block_size(radius)
    return search_neighborhoods(
        queries, targets, _RadiusWeightSearch(check_radius(radius)), radius, size, by
    )


def _block_size(radius: float) -> float:
    """Return a block size large enough that few points are within `radius` of another block."""
    return 40 * max(check_radius(radius), 100.0)


def _count_within_radius(
    points: DataFrame,
    radius: float,
    count_dense: Callable[[DataFrame, DataFrame, float], DataFrame] = count_within,
) -> DataFrame:
    """Return distinct rows with valid positions, their summed ``weight``, and the weight in range as ``n_points``.

    Spatial blocks that fit in one task are processed in a single shuffle, together with a margin of
    surrounding points. Only oversized blocks fall back to the more expensive `count_dense`.
    """
    size = _block_size(radius)
    record_columns = [name for name in points.columns if name != "weight"]
    replicated = explode_to_neighbor_cells(points, radius, size)
    dense_cells = (
        replicated.groupBy("_cell")
        .count()
        .where(F.col("count") > 3 * settings.get_group_split_threshold(points))
    )
    dense_cells = workspace.checkpoint(dense_cells.select("_cell"))

    def aggregate_records(df: DataFrame) -> DataFrame:
        records = df.groupBy("_cell", *record_columns).agg(
            F.sum("weight").alias("weight")
        )
        return records.withColumn("is_home", F.col("_cell") == own_cell(size))

    def count_in_block(block: pa.Table) -> pa.Table:
        queries = block.filter(block["is_home"]).select([*record_columns, "weight"])
        targets = block.filter(block["weight"].to_numpy() > 0)
        counts = sum_weights_within_radius(
            *columns(queries, "lon", "lat"),
            *columns(targets, "lon", "lat", "weight"),
            radius,
        )
        return queries.append_column("n_points", pa.array(counts))

    def count_by_block(df: DataFrame) -> DataFrame:
        blocks = aggregate_records(
            df.repartition(settings.get_shuffle_partitions(df), "_cell")
        )
        schema = blocks.selectExpr(
            *record_columns, "weight", "weight AS n_points"
        ).schema
        return blocks.groupBy("_cell").applyInArrow(count_in_block, schema)

    if dense_cells.isEmpty():
        return count_by_block(replicated)
    dense_records = workspace.stage(
        aggregate_records(skew.join(replicated, dense_cells, ["_cell"], "semi"))
    )
    positions = (
        dense_records.where("weight > 0")
        .groupBy("_cell", "lon", "lat")
        .agg(F.sum("weight").alias("weight"))
    )
    positions = positions.drop("_cell").distinct()
    dense_counts = count_dense(
        dense_records.where("is_home").select(*record_columns, "weight"),
        workspace.stage(positions),
        radius,
    )
    return count_by_block(
        skew.join(replicated, dense_cells, ["_cell"], "anti")
    ).unionByName(dense_counts)


def _with_neighbor_count(counts: DataFrame) -> DataFrame:
    return counts.withColumn("cnt", F.expr("weight * n_points - 1")).drop(
        "weight", "n_points"
    )


def _snap_to_cell_centres(positions: DataFrame, size: float) -> DataFrame:
    """Sum ``weight`` per cell, using the cell centre as the position."""
    return workspace.stage(
        positions.groupBy(*cell_centre(size)).agg(F.sum("weight").alias("weight"))
    )


def _top_k_candidates(
    records: DataFrame, positions: DataFrame, radius: float, k: int
) -> DataFrame:
    """Prune records that cannot be in the top `k`, using per-cell lower and upper bounds on their counts.

    The bounds come from counting between cell centres with the radius reduced or extended by a cell
    diagonal, so the cost depends on a cluster's area rather than its density.
    """
    size = radius / 10
    if size < MIN_CELL_SIZE:
        return records
    cells = _snap_to_cell_centres(positions, size)
    cell_keys = ["cell_lon", "cell_lat"]
    lower_bounds, upper_bounds = (
        _count_within_radius(cells, radius + diagonal)
        .drop("weight")
        .toDF(*cell_keys, name)
        for name, diagonal in (("_least", -1.42 * size), ("_most", 1.42 * size))
    )
    count_bounds = workspace.stage(lower_bounds.join(upper_bounds, cell_keys))
    bounded = skew.join(
        records.select("*", *cell_centre(size, "cell_")), count_bounds, cell_keys
    )
    cutoff = (
        top_k(bounded.selectExpr("weight * _least AS score"), [F.desc("score")], k)
        .agg(F.min("score"))
        .first()[0]
    )
    return workspace.stage(
        bounded.where(F.expr("weight * _most") >= F.lit(cutoff)).select(records.columns)
    )


@dataclass(frozen=True)
class _RadiusWeightSearch(NeighborhoodSearch):
    radius: float
    added_columns = {"n_points": LongType()}

    def squared_reach(self, query_cell: WindowSpec) -> Column:
        return F.lit(self.radius * self.radius)

    def is_covered(self) -> Column:
        return F.col("span") <= self.radius * self.radius

    def is_crowded(self, capacity: int) -> Column:
        return F.expr(f"q_rows > {2 * capacity} AND candidates > {4 * capacity}")

    def solve(self, queries: pa.Table, targets: pa.Table) -> pa.Table:
        lon, lat, covered_weight = columns(queries, "lon", "lat", "credit")
        matched_weight = sum_weights_within_radius(
            lon, lat, *columns(targets, "lon", "lat", "weight"), self.radius
        )
        return queries.append_column(
            "n_points", pa.array(covered_weight + matched_weight)
        )

    def merge(self, partial_results: DataFrame, query_columns: list[str]) -> DataFrame:
        return partial_results.groupBy(*query_columns).agg(
            F.sum("n_points").alias("n_points")
        )
