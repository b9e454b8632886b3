"""Daily segments: fixes grouped by date, trajectory and object. Segments are split at midnight."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmesh.functions.spatial import bounds, corner_and_size, has_valid_position
from trailmesh.functions.temporal import day_of
from trailmesh.kernels.arrays import distinct_rows, sorted_groups
from trailmesh.operators.combine import map_batches

SEGMENT_KEYS = ("day", "tid", "oid")


def segment_fixes(fixes: DataFrame) -> DataFrame:
    """Keep the fixes with a non-null ``tid``, ``oid`` and ``ts``, and add their ``day``."""
    return fixes.where(
        "tid IS NOT NULL AND oid IS NOT NULL AND ts IS NOT NULL"
    ).withColumn("day", day_of())


def segment_time_bounds(fixes: DataFrame) -> DataFrame:
    return (
        segment_fixes(fixes)
        .groupBy(*SEGMENT_KEYS)
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )


def segment_endpoints(fixes: DataFrame) -> DataFrame:
    """Return all distinct fixes at each segment's first or last timestamp, even those with invalid coordinates.

    Several positions can share a timestamp, so a segment may have more than two endpoints. The fixes are
    scanned once, and only each segment's per-batch endpoints are shuffled.
    """
    fixes = segment_fixes(fixes).select(*SEGMENT_KEYS, "ts", "lon", "lat")
    return merge_endpoint_candidates(
        map_batches(fixes, _endpoints_in_batch, fixes.schema)
    )


def merge_endpoint_candidates(candidates: DataFrame) -> DataFrame:
    """Reduce per-batch endpoints to global endpoints. A window is safe because each segment has few candidates."""
    segment_window = Window.partitionBy(*SEGMENT_KEYS)
    with_bounds = candidates.withColumn(
        "ends",
        F.array(F.min("ts").over(segment_window), F.max("ts").over(segment_window)),
    )
    return with_bounds.where("array_contains(ends, ts)").drop("ends").distinct()


def _endpoints_in_batch(fixes: pa.RecordBatch) -> pa.RecordBatch:
    sort_indices, group_starts = sorted_groups(fixes, SEGMENT_KEYS)
    timestamps = fixes["ts"].to_numpy()[sort_indices]
    group_sizes = np.diff(group_starts, append=len(sort_indices))
    first_ts, last_ts = (
        np.repeat(ufunc.reduceat(timestamps, group_starts), group_sizes)
        for ufunc in (np.minimum, np.maximum)
    )
    return distinct_rows(
        fixes.take(sort_indices[(timestamps == first_ts) | (timestamps == last_ts)])
    )


def segment_boxes(fixes: DataFrame) -> DataFrame:
    """Return each segment's ``n_points``, time span and bounding box of valid positions (null if there are none)."""
    has_position = has_valid_position()
    fixes = segment_fixes(fixes).withColumns(
        {axis: F.when(has_position, F.col(axis)) for axis in ("lon", "lat")}
    )
    segments = fixes.groupBy(*SEGMENT_KEYS).agg(
        F.count("*").alias("n_points"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        *bounds(),
    )
    return segments.select(
        *SEGMENT_KEYS, "n_points", "first_ts", "last_ts", *corner_and_size()
    )
