"""Exact nearest-neighbour join without a distance limit."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, IntegerType, LongType

from trailmesh import settings, workspace
from trailmesh.functions.spatial import GRID_LIMIT, has_valid_position
from trailmesh.kernels.arrays import columns
from trailmesh.kernels.proximity import nearest_ids
from trailmesh.operators import skew
from trailmesh.operators.locality import arrange_by_location
from trailmesh.operators.neighborhoods import (
    NeighborhoodSearch,
    compute_cell_outlines,
    search_neighborhoods,
)
from trailmesh.operators.ranking import top_k_per_group

# The search starts on a coarse grid over the full extent, whose cell count does not grow with the data.
INITIAL_CELLS_PER_AXIS = 32
BATCHES_PER_CALL = 50


@dataclass(frozen=True)
class _NearestNeighborSearch(NeighborhoodSearch):
    k: int
    added_columns = {
        "place": IntegerType(),
        "id": LongType(),
        "distance_m": DoubleType(),
    }

    def squared_reach(self, cell_window: WindowSpec) -> Column:
        """Return a squared search radius guaranteed to include `k` ids from any point in the cell."""
        return F.coalesce(
            F.min(F.when(F.col("weight_so_far") >= self.k, F.col("span"))).over(
                cell_window
            )
            * (1 + 1e-12),
            F.lit(float("inf")),
        )

    def is_crowded(self, split_threshold: int) -> Column:
        """Check for too many targets to fit one task, or to replicate per query slice more cheaply than subdividing."""
        return F.expr(
            f"candidates > {10 * split_threshold} OR (candidates > {split_threshold} AND q_rows > {20 * split_threshold})"
        )

    def solve(self, queries: pa.Table, targets: pa.Table) -> pa.Table:
        if targets.num_rows:
            *site_arrays, weights = columns(targets, "lon", "lat", "id", "weight")
            query_indices, *result_arrays = nearest_ids(
                *columns(queries, "lon", "lat"), *site_arrays, weights > 0, self.k
            )
            queries = queries.take(query_indices)
        else:
            result_arrays = [[value] * queries.num_rows for value in (1, None, None)]
        for name, values in zip(("place", "id", "distance_m"), result_arrays):
            queries = queries.append_column(name, pa.array(values))
        return queries

    def merge(self, results: DataFrame, query_columns: list[str]) -> DataFrame:
        min_distances = results.groupBy(*query_columns, "id").agg(
            F.min("distance_m").alias("distance_m")
        )
        ranked = top_k_per_group(
            min_distances, query_columns, [F.asc_nulls_last("distance_m"), "id"], self.k
        )
        return ranked.where("id IS NOT NULL OR place = 1").select(results.columns)


def nearest_join(points: DataFrame, sites: DataFrame, k: int = 1) -> DataFrame:
    """Join each distinct row of `points` that has a valid position to its `k` nearest distinct site ids.

    Adds ``place`` (the 1-based rank), ``id`` and ``distance_m``. An id with several sites uses the
    minimum distance, and ties go to the smaller id. If no site has a valid position, each point gets
    one row with a null id and distance.

    Only the `k` smallest ids at each position can match, so the others are dropped. The remaining sites
    are broadcast if they are small enough; otherwise the join uses `search_neighborhoods`.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    points = points.where(has_valid_position()).distinct()
    sites = sites.where(has_valid_position() & F.isnotnull("id")).select(
        "id", "lon", "lat"
    )
    # When k is 1, keeping a single row per position already deduplicates the sites.
    sites = sites if k == 1 else sites.distinct()
    sites = workspace.checkpoint(
        top_k_per_group(sites, ["lon", "lat"], ["id"], k).drop("place")
    )
    if skew.fits_broadcast(sites):
        return _search_broadcast(points, sites, _NearestNeighborSearch(k))

    points = workspace.stage(points)
    sites = workspace.stage(_with_id_weight(sites, k))
    outlines = compute_cell_outlines(points, sites)
    all_outlines = outlines[0].unionByName(outlines[1].drop("weight"))
    span = all_outlines.selectExpr(
        "greatest(max(max_lon) - min(min_lon), max(max_lat) - min(min_lat), 0D)"
    ).first()[0]
    cell_size = min(span, GRID_LIMIT) / INITIAL_CELLS_PER_AXIS
    return search_neighborhoods(
        points, sites, _NearestNeighborSearch(k), span, cell_size, outlines=outlines
    )


def _search_broadcast(
    points: DataFrame, sites: DataFrame, search: _NearestNeighborSearch
) -> DataFrame:
    """Broadcast the sites and run the search on each partition of the points."""
    targets = sites.toArrow()
    if targets.num_rows > settings.get_group_split_threshold(points):
        # Spatially clustered points let each batch prune most sites, which is worth a shuffle if there are many sites.
        points = arrange_by_location(points, settings.get_shuffle_partitions(points))
    weights = np.bincount(
        np.unique(targets["id"].to_numpy(), return_index=True)[1],
        minlength=targets.num_rows,
    )
    broadcast_targets = points.sparkSession.sparkContext.broadcast(
        targets.append_column("weight", pa.array(weights))
    )
    schema = search.answer_schema(points)
    arrow_schema = to_arrow_schema(schema)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_CALL)):
            results = search.solve(
                pa.Table.from_batches(chunk), broadcast_targets.value
            )
            yield from results.select(arrow_schema.names).cast(
                arrow_schema
            ).to_batches()

    return points.mapInArrow(search_partition, schema)


def _with_id_weight(sites: DataFrame, k: int) -> DataFrame:
    """Add a ``weight`` of 1 to one site per id and 0 to the rest, so that summed weights count distinct ids."""
    if k == 1:
        # Any site guarantees at least one id, so every site can have weight 1.
        return sites.withColumn("weight", F.lit(1))
    first_sites = (
        sites.groupBy("id")
        .agg(F.expr("min(struct(lon, lat)) AS site"))
        .selectExpr("id", "site.*", "1 AS weight")
    )
    weighted_sites = sites.withColumn("weight", F.lit(0)).unionByName(first_sites)
    return weighted_sites.groupBy("id", "lon", "lat").agg(
        F.sum("weight").alias("weight")
    )
