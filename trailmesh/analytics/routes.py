"""Frequent route mining and trajectory similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmesh import settings, workspace
from trailmesh.functions.spatial import (
    bounds,
    cell_label,
    explode_cell_range,
    double,
    grid_cell,
    has_valid_position,
    min_squared_box_distance,
    squared_distance,
    within,
)
from trailmesh.geometry import with_rounding_margin
from trailmesh.kernels.arrays import columns, flatten
from trailmesh.kernels.proximity import nearest_in_ranges
from trailmesh.operators import skew
from trailmesh.operators.combine import map_batches
from trailmesh.operators.distance_join import (
    cell_size,
    distance_join,
    with_cell_key,
    explode_to_neighbor_cells,
)
from trailmesh.operators.paths import cell_entries, build_paths

PAIR_KEYS = ["tid_a", "tid_b"]
CHUNK_KEYS = ["tid", "other_tid", "_cell", "stretch"]
BBOX_COLUMNS = ("min_lon", "min_lat", "max_lon", "max_lat")

POINTS_PER_CHUNK = 512
PAIRS_PER_TASK = 2_000

# Two footprints with Jaccard similarity s share an LSH band with probability 1 - (1 - s^3)^20: 99% at s = 0.6.
BANDS, HASHES_PER_BAND = 20, 3


def mine_routes(
    fixes: DataFrame,
    size: float = 500.0,
    shortest: int = 3,
    longest: int = 6,
    min_paths: int = 3,
) -> DataFrame:
    """Find sequences of `shortest` to `longest` consecutive cells that occur in at least `min_paths` paths."""
    if not 2 <= shortest <= longest:
        raise ValueError(f"need 2 <= shortest <= longest, got {shortest} and {longest}")
    lead_offsets = {f"ahead{offset}": offset for offset in range(1, longest)}
    entries = (
        cell_entries(build_paths(fixes), size)
        .select(cell_label().alias("cell"))
        .shift(["cell"], **lead_offsets)
    )
    cell_columns = ["cell", *(f"{name}_cell" for name in lead_offsets)]
    separator = " || '>' || "
    route_exprs = [
        f"{separator.join(cell_columns[:length])}, {length}"
        for length in range(shortest, longest + 1)
    ]
    routes = entries.rows.selectExpr(
        "tid",
        f"stack({len(route_exprs)}, {', '.join(route_exprs)}) AS (route, n_cells)",
    )
    counts = (
        routes.where("route IS NOT NULL")
        .groupBy("route", "n_cells")
        .agg(F.count_distinct("tid").alias("n_trajectories"))
    )
    return counts.where(F.col("n_trajectories") >= min_paths)


def match_paths(
    fixes: DataFrame, max_distance: float = 300.0, min_displacement: float = 1000.0
) -> DataFrame:
    """Find pairs of paths whose start points, end points and Hausdorff distance are all within `max_distance`.

    Paths whose endpoints are less than `min_displacement` apart have no meaningful direction and are
    excluded. Points are compared only for pairs that pass the endpoint and bounding box filters.
    """
    points = workspace.stage(build_paths(fixes).numbered("number").rows.drop("ts"))
    trips = points.groupBy("tid").agg(
        *[F.expr(f"min_by({axis}, number) AS {axis}") for axis in ("lon", "lat")],
        *[F.expr(f"max_by({axis}, number) AS end_{axis}") for axis in ("lon", "lat")],
        *bounds(),
    )
    trips = workspace.checkpoint(
        trips.where(squared_distance("", "end_") >= min_displacement * min_displacement)
    )
    pairs = _find_candidate_pairs(trips, max_distance).selectExpr(
        "stack(2, tid_a, tid_b, tid_b, tid_a) AS (tid, other_tid)"
    )
    return _hausdorff(
        join_nearby_chunks(workspace.checkpoint(pairs), points, max_distance)
    ).where(F.col("hausdorff_m") <= max_distance)


def _find_candidate_pairs(trips: DataFrame, max_distance: float) -> DataFrame:
    """Self-join trips on both their start and end cells, so sharing one busy endpoint does not produce a pair."""
    size = cell_size(max_distance, 4)
    tolerance = double(with_rounding_margin(max_distance))
    other_trips = trips
    for cell_column, axis in (("end_cx", "end_lon"), ("end_cy", "end_lat")):
        other_trips = other_trips.withColumn(
            cell_column,
            explode_cell_range(f"{axis} - {tolerance}", f"{axis} + {tolerance}", size),
        )
    pairs = distance_join(
        trips.withColumns(grid_cell(size, "end_")),
        other_trips,
        max_distance,
        by=["end_cx", "end_cy"],
        radii_per_cell=4,
    )
    bbox_filter = " AND ".join(
        f"abs({edge} - other_{edge}) <= {tolerance}" for edge in BBOX_COLUMNS
    )
    pairs = pairs.where(f"tid < other_tid AND {bbox_filter}").where(
        within("end_", "other_end_", max_distance)
    )
    return pairs.selectExpr("tid AS tid_a", "other_tid AS tid_b")


def join_nearby_chunks(
    pairs: DataFrame, points: DataFrame, max_distance: float
) -> DataFrame:
    """For each pair, join every chunk of ``tid`` to the chunks of ``other_tid`` that may be within `max_distance`.

    A chunk holds up to `POINTS_PER_CHUNK` points of a path in one cell. Unmatched chunks are kept
    with an empty ``other_points``.
    """
    size = cell_size(max_distance, 8)
    points = skew.join(points, pairs.select("tid").distinct(), ["tid"], "semi")
    chunks, other_chunks = (
        cell_points.groupBy(
            "tid", "_cell", F.expr(f"number DIV {POINTS_PER_CHUNK} AS stretch")
        ).agg(F.expr("sort_array(collect_list(struct(lon, lat))) AS points"), *bounds())
        for cell_points in (
            with_cell_key(points, size),
            explode_to_neighbor_cells(points, max_distance, size),
        )
    )
    other_chunks = other_chunks.withColumn(
        "n_stretches", F.count("*").over(Window.partitionBy("tid", "_cell"))
    )
    other_chunks = other_chunks.toDF(
        *(name if name == "_cell" else f"other_{name}" for name in other_chunks.columns)
    )
    other_chunks = workspace.stage(other_chunks)
    pairs = pairs.repartition(
        settings.estimate_partition_count(pairs, pairs.count(), PAIRS_PER_TASK),
        "tid",
        "other_tid",
    )
    chunk_pairs = skew.join(
        skew.join(pairs, workspace.stage(chunks), ["tid"]),
        other_chunks,
        ["other_tid", "_cell"],
        "left",
    )
    in_range = F.isnotnull("other_points") & (
        min_squared_box_distance("", "other_")
        <= with_rounding_margin(max_distance) ** 2
    )
    return chunk_pairs.select(
        *CHUNK_KEYS,
        "points",
        F.when(in_range, F.col("other_points"))
        .otherwise(F.array())
        .alias("other_points"),
        F.expr("coalesce(other_n_stretches, 1) = 1 AS is_only"),
    )


def _hausdorff(stretches: DataFrame) -> DataFrame:
    """Compute ``hausdorff_m`` per pair: exact up to the `join_nearby_chunks` distance, overestimated beyond it."""
    schema = "tid BIGINT, other_tid BIGINT, _cell BIGINT, stretch BIGINT, point BIGINT, metres DOUBLE"
    distances = map_batches(stretches, _nearest_point_distances, schema)
    per_point = distances.groupBy(*CHUNK_KEYS, "point").agg(
        F.min("metres").alias("metres")
    )
    ordered_pair = F.least("tid", "other_tid").alias("tid_a"), F.greatest(
        "tid", "other_tid"
    ).alias("tid_b")
    return per_point.groupBy(*ordered_pair).agg(F.max("metres").alias("hausdorff_m"))


def _nearest_point_distances(stretches: pa.RecordBatch) -> pa.RecordBatch:
    """Return each point's distance to the paired chunk, or just the maximum if that chunk is the only candidate."""
    (row_idx, coords), (other_row_idx, other_coords) = flatten(
        stretches["points"]
    ), flatten(stretches["other_points"])
    metres = np.sqrt(
        nearest_in_ranges(
            *coords,
            *other_coords,
            *np.searchsorted(other_row_idx, [row_idx, row_idx + 1]),
        )
    )
    offsets, [is_only] = np.searchsorted(row_idx, np.arange(len(stretches))), columns(
        stretches, "is_only"
    )
    metres[offsets[is_only]] = np.maximum.reduceat(metres, offsets)[is_only]
    point_idx = np.arange(len(row_idx)) - offsets[row_idx]
    keep_mask = (point_idx == 0) | ~is_only[row_idx]
    keys = stretches.select(CHUNK_KEYS).take(row_idx[keep_mask])
    return pa.record_batch(
        [*keys.columns, point_idx[keep_mask], metres[keep_mask]],
        [*CHUNK_KEYS, "point", "metres"],
    )


def find_similar_footprints(
    fixes: DataFrame,
    size: float = 250.0,
    min_cells: int = 10,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Find trajectory pairs whose footprints (cell sets) have a Jaccard ``similarity`` of at least `min_similarity`.

    Identical footprints are deduplicated first. MinHash LSH generates candidate pairs, each from its first
    shared band only, and every candidate is verified exactly. A footprint is stored as one 64-bit mask per
    8x8 block of cells, so it never has to fit in a single row. A few pairs may be missed, and recall drops
    for thresholds well below the default.
    """
    cells = (
        fixes.where(has_valid_position() & F.isnotnull("tid"))
        .withColumns(grid_cell(size))
        .select("tid", "cx", "cy")
    )
    blocks = cells.groupBy(
        "tid", F.expr("shiftright(cx, 3) AS bx"), F.expr("shiftright(cy, 3) AS by")
    )
    masks = blocks.agg(
        F.expr("bit_or(shiftleft(1L, int((cx & 7) * 8 + (cy & 7)))) AS mask")
    )
    # Keep a trajectory's nearby blocks in one partition so its hashes are partially aggregated before the shuffle.
    masks = workspace.checkpoint(
        masks.repartition(
            settings.get_shuffle_partitions(masks),
            "tid",
            F.shiftright("bx", 6),
            F.shiftright("by", 6),
        )
    )

    fingerprint_sql = ", ".join(
        f"bit_xor(xxhash64({seed}, bx, by, mask))" for seed in (1, 2)
    )
    trips = masks.groupBy("tid").agg(
        F.expr(f"struct({fingerprint_sql}) AS shape"),
        F.expr("sum(bit_count(mask)) AS n"),
    )
    trips = workspace.checkpoint(trips.where(F.col("n") >= min_cells))
    footprints = workspace.checkpoint(
        trips.groupBy("shape").agg(F.min("tid").alias("first"))
    )
    masks = workspace.checkpoint(
        skew.join(masks, footprints.selectExpr("first AS tid"), ["tid"], "semi")
    )

    cells = masks.withColumn("bit", F.expr("explode(sequence(0, 63))")).where(
        "getbit(mask, bit) = 1"
    )
    minhash_exprs = [
        f"min(xxhash64(band, {row}, bx, by, bit))" for row in range(HASHES_PER_BAND)
    ]
    bands = cells.withColumn("band", F.expr(f"explode(sequence(1, {BANDS}))")).groupBy(
        "tid", "band"
    )
    bands = bands.agg(
        F.expr(f"xxhash64({', '.join(minhash_exprs)}) AS signature"),
        F.count("*").alias("n"),
    )
    signatures = workspace.stage(
        bands.groupBy("tid", "n").agg(
            F.expr("sort_array(collect_list(signature)) AS signatures")
        )
    )
    signatures = signatures.selectExpr("*", "posexplode(signatures)").selectExpr(
        "col", "tid", "n", "slice(signatures, 1, pos)"
    )

    sides = (
        signatures.toDF("signature", f"tid_{side}", f"n_{side}", f"earlier_{side}")
        for side in "ab"
    )
    candidates = skew.join(*sides, ["signature"]).where(
        f"tid_a < tid_b AND least(n_a, n_b) / greatest(n_a, n_b) >= {double(min_similarity)} "
        "AND NOT arrays_overlap(earlier_a, earlier_b)"
    )
    pairs = workspace.stage(candidates.selectExpr(*PAIR_KEYS, "n_a + n_b AS n_both"))
    pairs = skew.join(pairs, masks.toDF("tid_a", "bx", "by", "mask_a"), ["tid_a"])
    pairs = skew.join(
        pairs, masks.toDF("tid_b", "bx", "by", "mask_b"), ["tid_b", "bx", "by"]
    )
    overlaps = pairs.groupBy(*PAIR_KEYS, "n_both").agg(
        F.expr("sum(bit_count(mask_a & mask_b)) AS n_shared")
    )
    matches = overlaps.selectExpr(
        "tid_a AS first_a",
        "tid_b AS first_b",
        "n_shared / (n_both - n_shared) AS similarity",
    )
    matches = matches.where(F.col("similarity") >= min_similarity).union(
        footprints.selectExpr("first", "first", "1D")
    )

    members = workspace.checkpoint(
        skew.join(trips, footprints, ["shape"]).select("first", "tid")
    )
    pairs = workspace.stage(matches)
    for side in "ab":
        pairs = skew.join(pairs, members.toDF(f"first_{side}", side), [f"first_{side}"])
    pairs = pairs.where("first_a <> first_b OR a < b")
    return pairs.selectExpr(
        "least(a, b) AS tid_a", "greatest(a, b) AS tid_b", "similarity"
    )
