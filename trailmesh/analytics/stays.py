"""Stay point detection (Li et al., 2008): periods when a trajectory remains near one location."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmesh import workspace
from trailmesh.geometry import check_radius
from trailmesh.kernels.arrays import columns, expand_ranges
from trailmesh.kernels.paths import stay_runs
from trailmesh.operators.paths import build_paths
from trailmesh.operators.timelines import map_timelines

CHUNK_KEYS = ["tid", "piece"]
POINT_SCHEMA = (
    "tid BIGINT, piece BIGINT, ts TIMESTAMP_NTZ, lon DOUBLE, lat DOUBLE, weight BIGINT"
)
PARTIAL_STAY_SCHEMA = f"{POINT_SCHEMA}, leave_ts TIMESTAMP_NTZ"


def find_stays(
    fixes: DataFrame, radius: float = 100.0, min_seconds: int = 1200
) -> DataFrame:
    """Return one row per stay, with its arrival and departure times, centroid and point count.

    A run consists of an anchor point and the consecutive points after it within `radius` of it.
    A run lasting at least `min_seconds` is a stay, and the point after the run becomes the next
    anchor. Otherwise the anchor advances by one point.
    """
    if min_seconds <= 0:
        raise ValueError(f"a stay must last a positive time, got {min_seconds}")
    scanner = _StayScanner(check_radius(radius), round(min_seconds * 1e6))
    paths = build_paths(fixes).with_columns({"weight": F.expr("1L")})
    partial_stays = map_timelines(
        paths.short.withColumn("piece", F.expr("0L")),
        ["tid"],
        scanner.stay_parts,
        PARTIAL_STAY_SCHEMA,
    )
    if paths.long is not None:
        chunks = _with_carryover_state(paths.long_in_pieces(), scanner)
        partial_stays = partial_stays.union(
            map_timelines(chunks, CHUNK_KEYS, scanner.stay_parts, PARTIAL_STAY_SCHEMA)
        )
    return partial_stays.groupBy("tid", F.col("ts").alias("arrive_ts")).agg(
        F.max("leave_ts").alias("leave_ts"),
        F.expr("sum(lon) / sum(weight) AS lon"),
        F.expr("sum(lat) / sum(weight) AS lat"),
        F.sum("weight").alias("n_points"),
    )


def _with_carryover_state(chunks: DataFrame, scanner: _StayScanner) -> DataFrame:
    """Prepend the previous chunk's carryover points to each chunk of a long path.

    All chunks are scanned in parallel, initially with no carryover. A chunk is rescanned only if
    its incoming carryover changed. Scans converge after the first departure from a location, so two
    iterations usually suffice; a stay spanning several whole chunks needs one iteration per chunk.
    """
    points = workspace.stage(chunks)
    non_final_keys = workspace.checkpoint(
        points.where("piece > 0").selectExpr("tid", "piece - 1 AS piece").distinct()
    )
    carryover = points.limit(0)
    stale_keys = non_final_keys
    while not stale_keys.isEmpty():
        points_to_scan = points.unionByName(carryover).join(
            stale_keys, CHUNK_KEYS, "semi"
        )
        new_carryover = workspace.stage(
            map_timelines(points_to_scan, CHUNK_KEYS, scanner.handover, POINT_SCHEMA)
        )
        next_chunk_keys = stale_keys.withColumn("piece", F.col("piece") + 1)
        old_carryover = carryover.join(next_chunk_keys, CHUNK_KEYS, "semi")
        changed = (
            new_carryover.unionByName(old_carryover)
            .groupBy(points.columns)
            .count()
            .where("count = 1")
        )
        stale_keys = workspace.stage(non_final_keys.join(changed, CHUNK_KEYS, "semi"))
        carryover = workspace.stage(
            new_carryover.unionByName(
                carryover.join(next_chunk_keys, CHUNK_KEYS, "anti")
            )
        )
    return points.unionByName(carryover)


@dataclass(frozen=True)
class _StayScanner:
    radius: float
    microseconds: int

    def stay_parts(
        self, points: pa.RecordBatch, group_starts: np.ndarray
    ) -> pa.RecordBatch:
        """Return partial aggregates per stay and chunk: anchor ``ts``, last timestamp and weighted sums."""
        tid, chunk, ts, lon, lat, weight = columns(
            points, "tid", "piece", "ts", "lon", "lat", "weight"
        )
        stay_starts, stay_stops = stay_runs(
            ts.view(np.int64), lon, lat, group_starts, self.radius, self.microseconds
        )
        stay_idx, point_idx = expand_ranges(stay_starts, stay_stops)
        sums = {
            name: np.bincount(stay_idx, values[point_idx], len(stay_starts)).astype(
                values.dtype
            )
            for name, values in (
                ("lon", lon * weight),
                ("lat", lat * weight),
                ("weight", weight),
            )
        }
        return pa.record_batch(
            {
                "tid": tid[stay_starts],
                "piece": chunk[stay_starts],
                "ts": ts[stay_starts],
                **sums,
                "leave_ts": ts[stay_stops - 1],
            }
        )

    def handover(
        self, points: pa.RecordBatch, group_starts: np.ndarray
    ) -> pa.RecordBatch:
        """Return the carryover points that the next chunk needs to resume the scan.

        For an open stay, these are its anchor and latest point, with zero weight to avoid double
        counting. Otherwise they are the trailing points whose runs may still become stays.
        """
        tid, chunk, ts, lon, lat = columns(points, "tid", "piece", "ts", "lon", "lat")
        ts_micros = ts.view(np.int64)
        stay_starts, stay_stops = stay_runs(
            ts_micros, lon, lat, group_starts, self.radius, self.microseconds
        )
        group_stops = np.r_[group_starts[1:], len(ts_micros)]
        is_pending = (
            ts_micros
            > np.repeat(ts_micros[group_stops - 1], group_stops - group_starts)
            - self.microseconds
        )
        is_pending[expand_ranges(stay_starts, stay_stops)[1]] = False
        is_open = np.isin(stay_stops, group_stops)
        carryover_idx = np.r_[
            np.flatnonzero(is_pending), stay_starts[is_open], stay_stops[is_open] - 1
        ]
        return pa.record_batch(
            {
                "tid": tid,
                "piece": chunk + 1,
                "ts": ts,
                "lon": lon,
                "lat": lat,
                "weight": is_pending.astype(np.int64),
            }
        ).take(carryover_idx)
