"""PageRank and community detection on graphs whose links connect adjacent grid cells.

A link runs from ``cx``, ``cy`` to ``next_cx``, ``next_cy`` and has an integer ``weight``. Because links
are local, the graph can be partitioned into square tiles, whose size bounds the data per task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmesh import workspace
from trailmesh.kernels.arrays import columns
from trailmesh.kernels.graphs import louvain
from trailmesh.operators import skew
from trailmesh.operators.cogroup import map_cogroups

CELL_COLUMNS = ["cx", "cy"]
TILE_COLUMNS = ["tile_x", "tile_y"]


def page_rank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 0.002, tile: int = 256
) -> DataFrame:
    """Compute each linked cell's PageRank ``score`` to within a relative `tolerance`.

    Every cell starts with unit mass. In each iteration, a cell adds its residual mass to a running
    total and propagates a `damping` fraction of that mass along its links. Once no residual exceeds
    `tolerance`, further iterations would add at most that fraction to any total, and the totals are
    normalised to sum to 1. Mass moves one cell per iteration, so a tile with a margin of n cells can
    run n exact iterations locally, allowing dozens of iterations per shuffle.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            f"need 0 <= damping < 1 and a positive tolerance, got {damping} and {tolerance}"
        )
    margin = max(tile // 4, 1)

    def explode_to_tiles(df: DataFrame) -> DataFrame:
        for name, index in zip(TILE_COLUMNS, CELL_COLUMNS):
            tiles = f"sequence(floor(({index} - {margin}) / {tile}), floor(({index} + {margin}) / {tile}))"
            df = df.withColumn(name, F.explode(F.expr(tiles)))
        return df

    def propagate_mass(
        key: tuple, tile_cells: pa.Table, tile_links: pa.Table
    ) -> pa.Table:
        left, bottom = (index.as_py() * tile for index in key)
        stride = tile + 2 * margin + 2

        def encode_cell(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            return (x - left + margin + 1) * stride + (y - bottom + margin + 1)

        x, y, accumulated, residual = columns(tile_cells, "cx", "cy", "record", "mass")
        cell_ids = [
            encode_cell(x, y),
            encode_cell(*columns(tile_links, "cx", "cy")),
            encode_cell(*columns(tile_links, "next_cx", "next_cy")),
        ]
        unique_ids = np.unique(np.concatenate(cell_ids))
        cell, source, target = (np.searchsorted(unique_ids, ids) for ids in cell_ids)
        share = tile_links["share"].to_numpy()
        mass = np.bincount(cell, residual, len(unique_ids))
        for _ in range(margin):
            accumulated = accumulated + mass[cell]
            mass = np.bincount(target, mass[source] * share, len(unique_ids)).astype(
                float
            )
        in_tile = (x // tile * tile == left) & (y // tile * tile == bottom)
        return pa.table(
            {"cx": x, "cy": y, "record": accumulated, "mass": mass[cell]}
        ).filter(in_tile)

    share = (
        damping
        * F.col("weight")
        / F.sum("weight").over(Window.partitionBy(*CELL_COLUMNS))
    )
    links = workspace.checkpoint(
        links.select(*CELL_COLUMNS, "next_cx", "next_cy", share.alias("share"))
    )
    cells = (
        _explode_link_endpoints(links)
        .select(*CELL_COLUMNS)
        .distinct()
        .selectExpr("*", "0D AS record", "1D AS mass")
    )
    while True:
        cells = map_cogroups(
            explode_to_tiles(cells),
            explode_to_tiles(links),
            TILE_COLUMNS,
            propagate_mass,
            cells.schema.toNullable(),
        )
        cells = workspace.checkpoint(cells)
        max_residual, total = cells.agg(F.max("mass"), F.sum("record")).first()
        if max_residual is None or max_residual <= tolerance:
            return cells.select(
                *CELL_COLUMNS, (F.col("record") / (total or 1.0)).alias("score")
            )


def communities(links: DataFrame, tile: int = 128) -> DataFrame:
    """Assign each linked cell to a connected ``community`` by optimising modularity. Link direction is ignored.

    The Louvain method runs in each tile. Each community is then contracted to a single node at its
    first cell, and the method runs twice more on shifted tiles to merge across earlier tile boundaries.
    """
    links = workspace.checkpoint(links)
    total_degree = 2 * (links.agg(F.sum("weight")).first()[0] or 0)

    def cluster_tile(tile_nodes: pa.Table, tile_links: pa.Table) -> pa.Table:
        tile_nodes = tile_nodes.sort_by([(name, "ascending") for name in CELL_COLUMNS])
        tile_links = tile_links.sort_by(
            [(name, "ascending") for name in (*CELL_COLUMNS, "next_cx", "next_cy")]
        )
        x, y, degree = columns(tile_nodes, "cx", "cy", "degree")

        def get_node_index(cx: np.ndarray, cy: np.ndarray) -> np.ndarray:
            return np.searchsorted((x - x[0]) * tile + y, (cx - x[0]) * tile + cy)

        a = get_node_index(*columns(tile_links, "cx", "cy"))
        b = get_node_index(*columns(tile_links, "next_cx", "next_cy"))
        community = louvain(a, b, tile_links["weight"].to_numpy(), degree, total_degree)
        representative = np.unique(community, return_index=True)[1][community]
        return pa.table(
            {
                "cx": x,
                "cy": y,
                "home_cx": x[representative],
                "home_cy": y[representative],
            }
        )

    assignments = None
    for shift in (0, tile // 3, 2 * tile // 3):
        tile_exprs = {
            name: F.expr(f"floor(({index} + {shift}) / {tile})")
            for name, index in zip(TILE_COLUMNS, CELL_COLUMNS)
        }
        nodes = (
            _explode_link_endpoints(links)
            .groupBy(*CELL_COLUMNS)
            .agg(F.sum("weight").alias("degree"))
            .withColumns(tile_exprs)
        )
        inner_links = links.withColumns(tile_exprs).where(
            f"tile_x = floor((next_cx + {shift}) / {tile}) AND tile_y = floor((next_cy + {shift}) / {tile}) "
            "AND (cx <> next_cx OR cy <> next_cy)"
        )
        mapping = map_cogroups(
            nodes,
            inner_links,
            TILE_COLUMNS,
            cluster_tile,
            "cx BIGINT, cy BIGINT, home_cx BIGINT, home_cy BIGINT",
        )
        mapping = workspace.checkpoint(mapping)
        assignments = (
            mapping
            if assignments is None
            else _remap_cells(assignments, "home_", mapping)
        )
        links = _remap_cells(_remap_cells(links, "", mapping), "next_", mapping)
        links = workspace.checkpoint(
            links.groupBy(*CELL_COLUMNS, "next_cx", "next_cy").agg(
                F.sum("weight").alias("weight")
            )
        )
    return assignments.select(
        *CELL_COLUMNS, F.xxhash64("home_cx", "home_cy").alias("community")
    )


def _explode_link_endpoints(links: DataFrame) -> DataFrame:
    """Return two rows per link, one with each endpoint as ``cx``, ``cy``."""
    endpoints = "inline(array(struct(cx, cy), struct(next_cx AS cx, next_cy AS cy)))"
    return links.selectExpr(
        endpoints, *(name for name in links.columns if name not in CELL_COLUMNS)
    )


def _remap_cells(df: DataFrame, prefix: str, mapping: DataFrame) -> DataFrame:
    """Replace the cell in the `prefix` columns with its community's representative cell from `mapping`."""
    cell_keys = [prefix + name for name in CELL_COLUMNS]
    remapped = skew.join(df, mapping.toDF(*cell_keys, "_x", "_y"), cell_keys).drop(
        *cell_keys
    )
    return remapped.withColumnsRenamed(dict(zip(("_x", "_y"), cell_keys)))
