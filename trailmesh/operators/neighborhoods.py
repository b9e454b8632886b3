"""Cogroup query points with their candidate targets in blocks of bounded size.

Spark works on grid cell summaries: bounding boxes and row counts. Each query cell is linked to the
target cells within its search radius. Where that is too much data for one task, both sides are
recursively subdivided into finer cells, whose tighter bounding boxes prune most of the links. Only
then are the points shuffled, once, to the block of their query cell. Candidate point pairs are never
materialised as rows.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType

from trailmesh import settings, workspace
from trailmesh.functions.spatial import (
    GRID_LIMIT,
    POSITION_COLUMNS,
    MIN_CELL_SIZE,
    cell_index,
    min_squared_box_distance,
    max_squared_box_distance,
    min_squared_distance_to_box,
)
from trailmesh.operators import skew
from trailmesh.operators.cogroup import map_cogroups

# An oversized cell is subdivided into a 4 by 4 grid.
SPLIT = 4
# Cells of about a kilometre are far fewer than the points, but rarely need subdividing.
OUTLINE_CELL = 2.0**10
QUERY_CELL = ["q_cx", "q_cy"]
TARGET_CELL = ["t_cx", "t_cy"]
BLOCK = ["_size", *QUERY_CELL, "_query_slice", "_target_slice"]


class NeighborhoodSearch(ABC):
    """Base class for searches that compute a result for each query point from nearby targets."""

    #: Columns that `solve` appends to the query columns.
    added_columns: dict[str, DataType]

    @abstractmethod
    def squared_reach(self, cell_window: WindowSpec) -> Column:
        """Return the squared search radius of a query cell.

        Each link provides its maximum squared distance (``span``) and the cumulative target weight
        within that distance (``weight_so_far``).
        """

    def is_covered(self) -> Column:
        """Check whether only a link's total ``weight`` is needed. If so, it is added to the queries' ``credit``."""
        return F.lit(False)

    @abstractmethod
    def is_crowded(self, split_threshold: int) -> Column:
        """Check whether to subdivide a cell, given its query count (``q_rows``) and target count (``candidates``)."""

    @abstractmethod
    def solve(self, queries: pa.Table, targets: pa.Table) -> pa.Table:
        """Compute the results for one block."""

    @abstractmethod
    def merge(self, results: DataFrame, query_columns: list[str]) -> DataFrame:
        """Merge each query's partial results from multiple target slices."""

    def answer_schema(self, queries: DataFrame) -> StructType:
        added_fields = [
            StructField(name, data_type)
            for name, data_type in self.added_columns.items()
        ]
        return StructType([*queries.schema, *added_fields]).toNullable()


def compute_cell_outlines(
    queries: DataFrame, targets: DataFrame, by: Sequence[str] = ()
) -> list[DataFrame]:
    """Summarise each input as one bounding box per occupied `OUTLINE_CELL`, in a single scan.

    Any larger cell can be aggregated from these summaries.
    """
    min_corner = {"lon": F.col("min_lon"), "lat": F.col("min_lat")}
    cells = [
        _aggregate_cells(boxes, OUTLINE_CELL, "", by).drop("cx", "cy")
        for boxes in _points_to_boxes(queries, targets, by)
    ]
    return [workspace.checkpoint(df).withColumns(min_corner) for df in cells]


def search_neighborhoods(
    queries: DataFrame,
    targets: DataFrame,
    search: NeighborhoodSearch,
    span: float,
    size: float,
    by: Sequence[str] = (),
    outlines: Sequence[DataFrame] = (),
) -> DataFrame:
    """Run `search` for distinct `queries` against `targets` with a ``weight``. Both need valid positions.

    Targets are relevant only if they are within `span` on both axes and match on the `by` columns. The
    initial cells are about `size` wide. Both inputs are scanned once for block assignment, and once for
    each cell size that cannot be aggregated from their `outlines`.
    """
    size, point_boxes = _power_of_two_cell_size(
        max(size, OUTLINE_CELL if outlines else 1.0)
    ), _points_to_boxes(queries, targets, by)
    cells = [
        _aggregate_cells(boxes, size, side, by)
        for boxes, side in zip(outlines or point_boxes, ("q_", "t_"))
    ]
    links = _initial_links(
        *cells, _log2_ratio(size, max(size, _power_of_two_cell_size(span))), by
    )
    links_by_size, needs_merge = {}, False
    while True:
        links = workspace.checkpoint(_prune_links(links, search, size, by))
        summary = links.groupBy("crowded").agg(
            F.max("target_slices").alias("slices"), F.max("width").alias("width")
        )
        stats = {row.crowded: row for row in summary.collect()}
        if leaf_stats := stats.get(False):
            links_by_size[size] = links.where("NOT crowded").withColumn(
                "_size", F.lit(size)
            )
            needs_merge |= leaf_stats.slices > 1
        if not (crowded_stats := stats.get(True)):
            break
        # Skip cell sizes that are too coarse to split even the widest bounding box.
        child_size = max(
            min(size, _power_of_two_cell_size(crowded_stats.width)) / SPLIT,
            MIN_CELL_SIZE,
        )
        links = links.where("crowded AND needed")
        source_boxes = (
            outlines
            if outlines and child_size >= OUTLINE_CELL
            else _filter_to_linked_cells(point_boxes, links, size, by)
        )
        links, size = (
            _refine_links(links, *source_boxes, size, child_size, by),
            child_size,
        )

    schema = search.answer_schema(queries)
    arrow_schema = to_arrow_schema(schema)
    if not links_by_size:
        return queries.sparkSession.createDataFrame(arrow_schema.empty_table(), schema)

    def search_block(block_queries: pa.Table, block_targets: pa.Table) -> pa.Table:
        if not block_queries.num_rows:
            return arrow_schema.empty_table()
        return (
            search.solve(block_queries, block_targets)
            .select(arrow_schema.names)
            .cast(arrow_schema)
        )

    results = map_cogroups(
        *_assign_blocks(queries, targets, links_by_size, by),
        [*by, *BLOCK],
        search_block,
        schema,
    )
    return search.merge(results, queries.columns) if needs_merge else results


def _power_of_two_cell_size(length: float) -> float:
    """Round `length` up to a supported power-of-two cell size. Cells of these sizes nest exactly."""
    return 2.0 ** math.ceil(math.log2(min(max(length, MIN_CELL_SIZE), 2 * GRID_LIMIT)))


def _log2_ratio(small: float, large: float) -> int:
    return round(math.log2(large / small))


def _with_cell_indexes(points: DataFrame, size: float | str, side: str) -> DataFrame:
    return points.withColumns(
        {f"{side}cx": cell_index("lon", size), f"{side}cy": cell_index("lat", size)}
    )


def _points_to_boxes(
    queries: DataFrame, targets: DataFrame, by: Sequence[str]
) -> list[DataFrame]:
    """Convert each query and target point to a zero-area bounding box with a row count of 1."""
    bound_cols = [
        F.col(axis).alias(f"{bound}_{axis}")
        for bound in ("min", "max")
        for axis in POSITION_COLUMNS
    ]
    box_cols = [*by, *POSITION_COLUMNS, *bound_cols, F.lit(1).alias("rows")]
    return [queries.select(*box_cols), targets.select(*box_cols, "weight")]


def _aggregate_cells(
    boxes: DataFrame, size: float, side: str, by: Sequence[str]
) -> DataFrame:
    """Compute the bounding box and row count of each occupied cell, in columns prefixed with `side`."""
    bound_aggs = [
        F.expr(f"{bound}({bound}_{axis}) AS {side}{bound}_{axis}")
        for bound in ("min", "max")
        for axis in POSITION_COLUMNS
    ]
    weight_aggs = [F.sum("weight").alias("weight")] if "weight" in boxes.columns else []
    grouped = _with_cell_indexes(boxes, size, side).groupBy(
        *by, f"{side}cx", f"{side}cy"
    )
    return grouped.agg(*bound_aggs, F.sum("rows").alias(f"{side}rows"), *weight_aggs)


def _initial_links(
    query_cells: DataFrame, target_cells: DataFrame, tile_bits: int, by: Sequence[str]
) -> DataFrame:
    """Link query cells to target cells in the same or adjacent tiles, each ``2**tile_bits`` cells wide."""
    for axis in "xy":
        query_tile, target_tile = (
            f"shiftright({side}_c{axis}, {tile_bits})" for side in "qt"
        )
        query_cells = query_cells.withColumn(
            f"_{axis}", F.expr(f"explode(sequence({query_tile} - 1, {query_tile} + 1))")
        )
        target_cells = target_cells.withColumn(f"_{axis}", F.expr(target_tile))
    return query_cells.join(target_cells, [*by, "_x", "_y"], "left").withColumn(
        "credit", F.lit(0)
    )


def _prune_links(
    links: DataFrame, search: NeighborhoodSearch, size: float, by: Sequence[str]
) -> DataFrame:
    """Keep the ``needed`` links, plus one row per query cell (``is_head``) even if it has no needed links."""
    split_threshold = settings.get_group_split_threshold(links)
    cell_window = Window.partitionBy(*by, *QUERY_CELL)
    links = links.withColumns(
        {
            "gap": min_squared_box_distance("q_", "t_"),
            "span": max_squared_box_distance("q_", "t_"),
        }
    )
    links = links.withColumn(
        "weight_so_far", F.sum("weight").over(cell_window.orderBy("span"))
    )
    links = links.withColumns(
        {"reach": search.squared_reach(cell_window), "covered": search.is_covered()}
    )
    links = links.withColumn(
        "needed", F.expr("t_rows IS NOT NULL AND gap <= reach AND NOT covered")
    )
    links = links.withColumns(
        {
            "candidates": F.expr("sum(IF(needed, t_rows, 0))").over(cell_window),
            "credit": F.col("credit")
            + F.expr("sum(IF(covered, weight, 0))").over(cell_window),
            "is_head": F.row_number().over(cell_window.orderBy("span")) == 1,
        }
    )
    # Targets are replicated to every query slice, so use larger slices when there are more candidates.
    queries_per_slice = (
        f"least(greatest(candidates / 4, {split_threshold}), {2 * split_threshold})"
    )
    widths = ", ".join(
        f"{side}_max_{axis} - {side}_min_{axis}"
        for side in "qt"
        for axis in ("lon", "lat")
    )
    return links.where("needed OR is_head").select(
        *by,
        *QUERY_CELL,
        *TARGET_CELL,
        *(
            "q_min_lon",
            "q_min_lat",
            "q_max_lon",
            "q_max_lat",
            "reach",
            "credit",
            "needed",
            "is_head",
        ),
        (search.is_crowded(split_threshold) & F.lit(size > MIN_CELL_SIZE)).alias(
            "crowded"
        ),
        F.expr(f"greatest({widths}) AS width"),
        F.expr(f"ceil(q_rows / {queries_per_slice}) AS query_slices"),
        F.expr(
            f"greatest(1, ceil(candidates / {10 * split_threshold})) AS target_slices"
        ),
    )


def _filter_to_linked_cells(
    point_boxes: Sequence[DataFrame], links: DataFrame, size: float, by: Sequence[str]
) -> list[DataFrame]:
    """Filter the queries and targets to those in a cell referenced by `links`."""
    return [
        skew.join(
            _with_cell_indexes(boxes, size, side),
            links.select(*by, *cell_keys).distinct(),
            [*by, *cell_keys],
            "semi",
        )
        for boxes, side, cell_keys in zip(
            point_boxes, ("q_", "t_"), (QUERY_CELL, TARGET_CELL)
        )
    ]


def _refine_links(
    links: DataFrame,
    queries: DataFrame,
    targets: DataFrame,
    size: float,
    child_size: float,
    by: Sequence[str],
) -> DataFrame:
    """Expand each link between two cells into links between their child cells of `child_size`."""
    refined = links.select(*by, *QUERY_CELL, *TARGET_CELL, "credit")
    for boxes, side, cell_keys in (
        (targets, "t_", TARGET_CELL),
        (queries, "q_", QUERY_CELL),
    ):
        parent_keys = {"_parent_cx": cell_keys[0], "_parent_cy": cell_keys[1]}
        child_cells = _aggregate_cells(boxes, child_size, side, by).withColumns(
            {
                name: F.shiftright(index_col, _log2_ratio(child_size, size))
                for name, index_col in parent_keys.items()
            }
        )
        refined = (
            refined.withColumnsRenamed(dict(zip(cell_keys, parent_keys)))
            .join(child_cells, [*by, *parent_keys])
            .drop(*parent_keys)
        )
    return refined


def _assign_blocks(
    queries: DataFrame,
    targets: DataFrame,
    links_by_size: dict[float, DataFrame],
    by: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Add the `BLOCK` keys to both inputs, pairing each of a cell's query slices with each of its target slices."""
    slice_count_cols = ["query_slices", "target_slices"]
    links = reduce(DataFrame.unionByName, links_by_size.values())
    exploded_sizes = F.explode(F.lit(list(links_by_size)))

    query_cells = links.where("is_head").select(
        *by, "_size", *QUERY_CELL, "credit", *slice_count_cols
    )
    indexed_points = _with_cell_indexes(
        queries.withColumn("_size", exploded_sizes), "_size", "q_"
    )
    query_blocks = (
        skew.join(indexed_points, query_cells, [*by, "_size", *QUERY_CELL])
        .withColumn(
            "_query_slice", F.pmod(F.xxhash64(*queries.columns), "query_slices")
        )
        .withColumn("_target_slice", F.expr("explode(sequence(0, target_slices - 1))"))
        .select(
            *BLOCK,
            *queries.columns,
            F.expr("IF(_target_slice = 0, credit, 0) AS credit"),
        )
    )

    indexed_points = _with_cell_indexes(
        targets.withColumn("_size", exploded_sizes), "_size", "t_"
    )
    target_blocks = (
        skew.join(indexed_points, links.where("needed"), [*by, "_size", *TARGET_CELL])
        .where(min_squared_distance_to_box("q_") <= F.col("reach"))
        .withColumn(
            "_target_slice", F.pmod(F.xxhash64(*targets.columns), "target_slices")
        )
        .withColumn("_query_slice", F.expr("explode(sequence(0, query_slices - 1))"))
        .select(*BLOCK, *targets.columns)
    )
    return query_blocks, target_blocks
