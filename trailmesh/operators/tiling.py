"""Spatial partitioning into compact, balanced tiles using Sort-Tile-Recursive packing (Leutenegger et al., 1997).

The plane is split into vertical slabs, and each slab into tiles. Split points come from exact histograms
at one-metre resolution, so tile assignment is deterministic and the points are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmesh.functions.spatial import (
    bounds,
    cell_index,
    corner_and_size,
    has_valid_position,
)
from trailmesh.kernels.arrays import columns

MAX_TILES = 65_536
NO_CUT = 2**62
BIN_BITS, BINS_BITS_IN_ALL = 12, 21


def check_tile_count(n_tiles: int) -> None:
    if not 1 <= n_tiles <= MAX_TILES:
        raise ValueError(f"the tile count must be 1 to {MAX_TILES}, got {n_tiles}")


def assign_tiles(points: DataFrame, n_tiles: int = 16) -> DataFrame:
    """Filter to rows with valid coordinates and assign each a ``tile_id`` from 0 to ``n_tiles - 1``."""
    check_tile_count(n_tiles)
    tiles_per_slab = math.isqrt(n_tiles)
    tile_counts = [
        min(tiles_per_slab, n_tiles - offset)
        for offset in range(0, n_tiles, tiles_per_slab)
    ]

    points = points.where(has_valid_position()).withColumn("_slab", F.lit(0))
    [lon_splits] = _quantile_cuts(points, "lon", [n_tiles])
    points = points.withColumn(
        "_slab",
        _bucket_index("lon", [lon_splits[tiles_per_slab - 1 :: tiles_per_slab]]),
    )
    lat_bucket = _bucket_index("lat", _quantile_cuts(points, "lat", tile_counts))
    return points.withColumn(
        "tile_id", F.col("_slab") * tiles_per_slab + lat_bucket
    ).drop("_slab")


def bounding_boxes(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's bounding box (``x``, ``y``, ``w``, ``h``) and ``n_points``, ignoring invalid coordinates."""
    boxes = (
        points.where(has_valid_position())
        .groupBy(*keys)
        .agg(*bounds(), F.count("*").alias("n_points"))
    )
    return boxes.select(*keys, *corner_and_size(), "n_points")


def _quantile_cuts(
    points: DataFrame, axis: str, n_buckets: Sequence[int]
) -> list[list[int]]:
    """Return each slab's quantile split points along `axis`: the lower bound in metres of every bucket but the first.

    The initial histogram uses 4 km bins, with wider bins for extreme out-of-range values. Each later pass
    refines only the bins that contain a split point, so coordinates on Earth take two passes.
    """
    coords = points.select("_slab", cell_index(axis, 1.0).alias("metre"))
    initial_shift = f"greatest({BIN_BITS}, int(log2(abs(metre + 0.5D))) - {BIN_BITS})"
    # Bound the histogram size: more split points means fewer sub-bins for each.
    bits_per_pass = min(BIN_BITS, BINS_BITS_IN_ALL - sum(n_buckets).bit_length())
    resolved = []
    for refined_bits in count(0, bits_per_pass):
        shift = f"greatest(0, {initial_shift} - {refined_bits})"
        key = F.expr(
            f"shiftleft(shiftright(metre, {shift}), {shift}) * {len(n_buckets)} + _slab"
        )
        counts = coords.groupBy("_slab", key.alias("key")).agg(
            F.count("*").alias("n"),
            F.min("metre").alias("low"),
            F.max("metre").alias("high"),
        )
        bins = pa.concat_tables([*resolved, counts.toArrow()]).sort_by(
            [("_slab", "ascending"), ("low", "ascending")]
        )
        slab, n, low, high = columns(bins, "_slab", "n", "low", "high")
        cum_counts = np.append(0, np.cumsum(n))
        slab_buckets = np.array(n_buckets)[slab]
        start, end = cum_counts[np.searchsorted(slab, [slab, slab + 1])]
        offset = cum_counts[:-1] - start
        total = end - start
        has_split = (
            offset * slab_buckets // total < ((offset + n) * slab_buckets - 1) // total
        ) & (low < high)
        if not has_split.any():
            break
        coords = coords.where(key.isin(bins["key"].filter(has_split).to_pylist()))
        resolved = [bins.filter(~has_split)]

    # Points in the same one-metre bin are never separated: all go to the bucket of the bin's median rank.
    lower_bounds = np.full((len(n_buckets), max(n_buckets)), NO_CUT)
    np.minimum.at(
        lower_bounds, (slab, (2 * offset + n) * slab_buckets // (2 * total)), low
    )
    return np.minimum.accumulate(lower_bounds[:, :0:-1], axis=1)[:, ::-1].tolist()


def _bucket_index(axis: str, splits: Sequence[Sequence[int]]) -> Column:
    """Return a point's bucket index: the number of split points in its slab at or below its coordinate."""
    coord = cell_index(axis, 1.0)
    bucket = F.lit(0)
    for split_by_slab in zip(*splits):
        split = F.expr(
            f"array({', '.join(f'{value}L' for value in split_by_slab)})[_slab]"
        )
        bucket += (coord >= split).cast("int")
    return bucket
