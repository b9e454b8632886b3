"""Hot spot detection and heat maps of fix density."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from trailmesh import study, workspace
from trailmesh.functions.spatial import (
    grid_cell,
    has_valid_position,
    squared_distance_to,
)
from trailmesh.geometry import Rectangle
from trailmesh.operators.density import position_densities
from trailmesh.operators.ranking import top_k
from trailmesh.operators.search import search_rectangle

# Each task returns its own top rows, so both limits are needed to bound the rows collected per fetch.
POSITIONS_PER_FETCH = 5_000
TASKS_PER_FETCH = 1_000
HOT_SPOT = pa.schema(
    {
        "place": pa.int32(),
        "lon": pa.float64(),
        "lat": pa.float64(),
        "n_points": pa.int64(),
    }
)


def spaced_hot_spots(
    fixes: DataFrame,
    radius: float = study.NEARBY_METRES,
    spacing: float = 500.0,
    k: int = 20,
) -> DataFrame:
    """Greedily select the `k` densest positions, skipping any within `spacing` of one already selected.

    Each iteration collects only the top-ranked candidates and selects from them on the driver. Spark then
    filters out positions near the selected spots, so there are at most `k` iterations.
    """
    remaining = workspace.stage(position_densities(fixes, radius))
    densest_first = [F.desc("n_points"), "lon", "lat"]
    selected: list[Row] = []
    while len(selected) < k:
        candidates = top_k(
            remaining.coalesce(TASKS_PER_FETCH), densest_first, POSITIONS_PER_FETCH
        ).collect()
        for spot in candidates:
            if len(selected) < k and all(
                _squared_distance(spot, other) > spacing * spacing for other in selected
            ):
                selected.append(spot)
                remaining = remaining.where(
                    squared_distance_to(spot.lon, spot.lat) > spacing * spacing
                )
        if len(candidates) < POSITIONS_PER_FETCH:
            break
    ranked = [
        {"place": rank} | spot.asDict() for rank, spot in enumerate(selected, start=1)
    ]
    return fixes.sparkSession.createDataFrame(pa.Table.from_pylist(ranked, HOT_SPOT))


def _squared_distance(a: Row, b: Row) -> float:
    dx, dy = a[0] - b[0], a[1] - b[1]
    return dx * dx + dy * dy


def cell_z_scores(
    fixes: DataFrame, region: Rectangle = study.REGION, size: float = 500.0
) -> DataFrame:
    """Compute the Getis-Ord Gi* score of every cell covering the region, from distinct trajectory counts.

    A high ``z_score`` means the cell's 3x3 neighbourhood has more traffic than expected by chance.
    """
    min_cx, max_cx, min_cy, max_cy = (
        math.floor(edge / size)
        for edge in (region.min_lon, region.max_lon, region.min_lat, region.max_lat)
    )
    height = max_cy - min_cy + 1
    n = (max_cx - min_cx + 1) * height
    on_grid = f"cx BETWEEN {min_cx} AND {max_cx} AND cy BETWEEN {min_cy} AND {max_cy}"

    grid_extent = Rectangle(
        min_cx * size, min_cy * size, (max_cx + 1) * size, (max_cy + 1) * size
    )
    visits = (
        search_rectangle(fixes, grid_extent)
        .withColumns(grid_cell(size))
        .where(on_grid)
        .select("cx", "cy", "tid")
    )
    grid = fixes.sparkSession.range(n).selectExpr(
        f"{min_cx} + id DIV {height} AS cx", f"{min_cy} + id % {height} AS cy"
    )
    cells = visits.unionByName(grid, allowMissingColumns=True).groupBy("cx", "cy")
    cells = workspace.checkpoint(cells.agg(F.count_distinct("tid").alias("traffic")))
    stddev_or_null = F.expr(
        "IF(min(traffic) < max(traffic), stddev_pop(traffic), NULL)"
    )
    mean, stddev = cells.agg(F.avg("traffic"), stddev_or_null).first()

    neighbors = cells.withColumn("offset", F.expr("explode(sequence(0, 8))"))
    neighbors = neighbors.selectExpr(
        "cx + offset DIV 3 - 1 AS cx", "cy + offset % 3 - 1 AS cy", "offset", "traffic"
    )
    block_size = F.count("*")
    denominator = F.lit(stddev).cast("double") * F.sqrt(
        block_size * (n - block_size) / max(n - 1, 1)
    )
    return (
        neighbors.where(on_grid)
        .groupBy("cx", "cy")
        .agg(
            F.expr("sum(IF(offset = 4, traffic, 0)) AS n_trajectories"),
            F.try_divide(F.sum("traffic") - block_size * mean, denominator).alias(
                "z_score"
            ),
        )
    )


def build_heat_map_pyramid(
    fixes: DataFrame, base_size: int = 100, levels: int = 9
) -> DataFrame:
    """Count fixes and distinct objects per cell, doubling the cell size ``cell_m`` from `base_size` at each level.

    The fixes are scanned once; coarser levels are rolled up from per-object counts at the finest level.
    """
    cells = (
        fixes.where(has_valid_position())
        .withColumns(grid_cell(base_size))
        .groupBy("cx", "cy", "oid")
        .count()
    )
    level_cells = cells.withColumn(
        "level", F.expr(f"explode(sequence(0, {levels - 1}))")
    ).selectExpr(
        f"shiftleft({base_size}, level) AS cell_m",
        "shiftright(cx, level) AS cx",
        "shiftright(cy, level) AS cy",
        "oid",
        "count",
    )
    return level_cells.groupBy("cell_m", "cx", "cy").agg(
        F.sum("count").alias("n_points"), F.count_distinct("oid").alias("n_objects")
    )
