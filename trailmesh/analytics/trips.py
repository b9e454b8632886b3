"""Summary statistics, cleaning, resampling and simplification of individual paths."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmesh import settings, workspace
from trailmesh.functions.spatial import distance, double
from trailmesh.functions.temporal import (
    within_seconds,
    seconds_between,
    slot_start,
    time_slot,
)
from trailmesh.kernels.arrays import columns
from trailmesh.kernels.paths import douglas_peucker
from trailmesh.operators import skew
from trailmesh.operators.paths import POINT_COLUMNS, build_paths, build_steps
from trailmesh.operators.timelines import Timelines, map_timelines

# Maximum plausible speed in an urban area, in metres per second.
MAX_SPEED = 50.0


def summarize_trips(fixes: DataFrame) -> DataFrame:
    """Return the time range, length and speeds of each path, without filtering out jumps or pauses."""
    endpoint_aggs = [
        F.expr(f"{agg_func}({name}, ts) AS {prefix}{name}")
        for prefix, agg_func in (("start_", "min_by"), ("end_", "max_by"))
        for name in POINT_COLUMNS
    ]
    trips = build_steps(build_paths(fixes)).groupBy("tid")
    trips = trips.agg(
        F.count("*").alias("n_points"),
        F.expr("coalesce(sum(metres), 0D) AS length_m"),
        F.max("speed").alias("max_speed"),
        *endpoint_aggs,
    )
    return trips.select(
        *("tid", "n_points", "start_ts", "end_ts", "length_m"),
        distance("start_", "end_").alias("straight_m"),
        F.try_divide("length_m", seconds_between("start_ts", "end_ts")).alias(
            "mean_speed"
        ),
        "max_speed",
    )


def clean_paths(fixes: DataFrame, max_speed: float = MAX_SPEED) -> DataFrame:
    """Remove spikes and compute each point's ``speed`` from the previous remaining point."""
    cleaned = drop_spikes(build_paths(fixes), max_speed).shift(POINT_COLUMNS, prev=-1)
    return cleaned.rows.select(
        "tid", *POINT_COLUMNS, _speed("prev_", "").alias("speed")
    )


def drop_spikes(paths: Timelines, max_speed: float = MAX_SPEED) -> Timelines:
    """Drop points whose incoming and outgoing speeds both exceed `max_speed`. Endpoints are always kept."""
    is_spike = (_speed("prev_", "") > max_speed) & (_speed("", "next_") > max_speed)
    return (
        paths.shift(POINT_COLUMNS, prev=-1, next=1)
        .where(~F.coalesce(is_spike, F.lit(False)))
        .select("lon", "lat")
    )


def _speed(from_prefix: str, to_prefix: str) -> Column:
    return distance(from_prefix, to_prefix) / seconds_between(
        f"{from_prefix}ts", f"{to_prefix}ts"
    )


def resample(fixes: DataFrame, period: int = 60, max_gap: float = 300) -> DataFrame:
    """Resample each path at multiples of `period` seconds, linearly interpolating gaps up to `max_gap`."""
    steps = build_paths(fixes).shift(POINT_COLUMNS, next=1).rows
    steps = steps.withColumn(
        "until",
        F.when(within_seconds("ts", "next_ts", max_gap), F.col("next_ts")).otherwise(
            F.col("ts")
        ),
    )
    samples = steps.withColumn(
        "slot", F.explode(F.sequence(time_slot(period), time_slot(period, "until")))
    )
    samples = samples.withColumn("tick", slot_start(period, "slot")).where(
        "tick = ts OR (tick > ts AND tick < until)"
    )
    samples = samples.withColumn(
        "part",
        F.try_divide(seconds_between("ts", "tick"), seconds_between("ts", "until")),
    )
    return samples.selectExpr(
        "tid",
        "tick AS ts",
        *(
            f"IF(tick = ts, {axis}, {axis} + (next_{axis} - {axis}) * part) AS {axis}"
            for axis in ("lon", "lat")
        ),
        "tick <> ts AS interpolated",
    )


def simplify(paths: Timelines, tolerance: float = 25.0) -> Timelines:
    """Simplify paths with Douglas-Peucker. Every dropped point is within `tolerance` of the simplified line.

    For very long paths, the top-level splits run in Spark until each segment fits in one task, so
    the result does not depend on which paths are classified as long.
    """
    keys = list(paths.keys)
    schema = paths.short.select(*keys, *POINT_COLUMNS).schema

    def simplify_batch(
        points: pa.RecordBatch, group_starts: np.ndarray
    ) -> pa.RecordBatch:
        keep_mask = douglas_peucker(
            *columns(points, "lon", "lat"), group_starts, tolerance
        )
        return points.select(schema.names).filter(keep_mask)

    simplified_short = map_timelines(
        paths.short, keys, simplify_batch, schema, together=keys[:1]
    )
    if paths.long is None:
        return Timelines(paths.keys, simplified_short)
    points = workspace.stage(paths.select("lon", "lat").numbered("number").long)
    segment_points = _join_segment_points(
        _split_long_paths(points, keys, tolerance), points, keys
    )
    segment_points = segment_points.where(
        "NOT is_straight OR number IN (first.number, last.number)"
    )
    segments = segment_points.select(
        *keys, *POINT_COLUMNS, F.col("first.number").alias("stretch")
    )
    return Timelines(
        paths.keys,
        simplified_short,
        map_timelines(segments, [*keys, "stretch"], simplify_batch, schema).distinct(),
    )


def _split_long_paths(
    points: DataFrame, keys: list[str], tolerance: float
) -> DataFrame:
    """Split paths into (``first``, ``last``) segments that each fit in one task or are within `tolerance`."""
    point_sql = "struct(number, lon, lat)"
    segments = points.groupBy(*keys).agg(
        F.expr(f"min({point_sql}) AS first"), F.expr(f"max({point_sql}) AS last")
    )
    segments = workspace.checkpoint(segments.withColumn("is_straight", F.lit(False)))
    is_pending = F.expr(
        f"NOT is_straight AND last.number - first.number > {settings.get_group_split_threshold(points)}"
    )
    split_priority = F.struct(
        _squared_distance_to_chord().alias("error"),
        F.expr("-abs(2 * number - first.number - last.number)"),
        -F.col("number"),
        F.expr(f"{point_sql} AS point"),
    )
    while not segments.where(is_pending).isEmpty():
        interior_points = _join_segment_points(
            segments.where(is_pending), points, keys
        ).where("number NOT IN (first.number, last.number)")
        farthest_points = interior_points.groupBy(*keys, "first", "last").agg(
            F.max(split_priority).alias("worst")
        )
        format_segment = (
            "named_struct('first', {}, 'last', {}, 'is_straight', {})".format
        )
        split_sql = f"array({format_segment('first', 'worst.point', False)}, {format_segment('worst.point', 'last', False)})"
        unsplit_sql = f"array({format_segment('first', 'last', True)})"
        new_segments = farthest_points.selectExpr(
            *keys,
            f"inline(IF(worst.error > {double(tolerance * tolerance)}, {split_sql}, {unsplit_sql}))",
        )
        segments = workspace.stage(
            segments.where(~is_pending).unionByName(new_segments)
        )
    return segments


def _join_segment_points(
    segments: DataFrame, points: DataFrame, keys: list[str]
) -> DataFrame:
    """Range join segments to their points, binning by point number so that no path becomes a hot key."""
    bin_size = settings.get_group_split_threshold(points)
    binned_segments = segments.withColumn(
        "page",
        F.expr(
            f"explode(sequence(first.number DIV {bin_size}, last.number DIV {bin_size}))"
        ),
    )
    binned_points = points.withColumn("page", F.expr(f"number DIV {bin_size}"))
    return skew.join(binned_points, binned_segments, [*keys, "page"]).where(
        "number BETWEEN first.number AND last.number"
    )


def _squared_distance_to_chord() -> Column:
    """Return the squared point-to-chord distance, using exactly the same arithmetic as the kernel."""
    px, py = (F.col(axis) - F.col(f"first.{axis}") for axis in ("lon", "lat"))
    dx, dy = (F.col(f"last.{axis}") - F.col(f"first.{axis}") for axis in ("lon", "lat"))
    length_sq = dx * dx + dy * dy
    fraction = F.least(
        F.greatest(
            (px * dx + py * dy) / F.when(length_sq > 0, length_sq).otherwise(1),
            F.lit(0),
        ),
        F.lit(1),
    )
    return (px - fraction * dx) * (px - fraction * dx) + (py - fraction * dy) * (
        py - fraction * dy
    )
