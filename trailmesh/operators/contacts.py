"""Detect contacts: fixes of different objects that are close in both space and time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmesh import settings, workspace
from trailmesh.functions.spatial import (
    bounds,
    has_valid_position,
    min_squared_box_distance,
)
from trailmesh.functions.temporal import MIN_TIMESTAMP, interval, time_slot
from trailmesh.kernels.arrays import flatten
from trailmesh.kernels.proximity import nearest_in_ranges
from trailmesh.operators import skew
from trailmesh.operators.combine import map_batches
from trailmesh.operators.distance_join import (
    cell_size,
    explode_to_neighbor_cells,
    own_cell,
)

CONTACT_METRES = 50.0
CONTACT_SECONDS = 60

# Width of a space-time cell in contact ranges. At this size, each fix is replicated about three times.
RANGES_PER_CELL = 4
FIXES_PER_TRAIL = 1_000
MICROSECOND, MICROS = interval(1e-6), 10**6


def select_observations(fixes: DataFrame) -> DataFrame:
    """Select ``oid``, ``ts``, ``lon`` and ``lat`` from fixes with an object ID, a timestamp and a valid position."""
    return (
        fixes.where("oid IS NOT NULL AND ts IS NOT NULL")
        .where(has_valid_position())
        .select("oid", "ts", "lon", "lat")
    )


def find_contacts(
    observations: DataFrame,
    period: float = 1e-6,
    metres: float = CONTACT_METRES,
    seconds: int = CONTACT_SECONDS,
) -> DataFrame:
    """Aggregate the contacts in the output of `select_observations` by object pair and window of `period` seconds.

    A contact's time is that of its later fix. Each row has ``oid_a`` < ``oid_b``, ``first_ts``, ``last_ts``
    and the minimum ``distance_m``; one pair and window may have several rows. If `observations` has an
    ``is_new`` column, an output row is marked ``is_new`` unless it includes a contact between two old fixes.
    """
    schema = "oid_a BIGINT, oid_b BIGINT, first BIGINT, last BIGINT, distance_m DOUBLE, is_new BOOLEAN"
    limits = metres * metres, seconds * MICROS, round(period * MICROS)
    contacts = map_batches(
        join_candidate_trails(observations, metres, seconds),
        lambda pairs: _compare_trails(pairs, *limits),
        schema,
    )
    timestamp_exprs = (
        f"{MIN_TIMESTAMP} + {bound} * {MICROSECOND} AS {bound}_ts"
        for bound in ("first", "last")
    )
    return contacts.selectExpr(
        "oid_a", "oid_b", *timestamp_exprs, "distance_m", "is_new"
    )


def join_candidate_trails(
    observations: DataFrame,
    metres: float = CONTACT_METRES,
    seconds: int = CONTACT_SECONDS,
) -> DataFrame:
    """Pair each trail (an object's ``fixes`` in a space-time cell) with nearby trails of other objects (``other_fixes``).

    Joining trails instead of individual fixes keeps higher sampling rates from inflating the row count.
    Objects are usually isolated, so single-object cells are filtered out first by a pre-aggregation.
    """
    size = cell_size(metres, RANGES_PER_CELL)
    slot_seconds = max(RANGES_PER_CELL * seconds, 1)
    observations = observations.select(
        "oid",
        "ts",
        "lon",
        "lat",
        "is_new" if "is_new" in observations.columns else F.lit(True).alias("is_new"),
    )
    slots = F.sequence(
        time_slot(slot_seconds), time_slot(slot_seconds, f"ts + {interval(seconds)}")
    )
    replicated = explode_to_neighbor_cells(
        observations.withColumn("_slot", F.explode(slots)), metres, size, "_slot"
    )
    cells = replicated.groupBy("_cell", "oid").count().groupBy("_cell")
    cells = cells.agg(
        F.count("*").alias("n_objects"),
        F.ceil(F.max("count") / FIXES_PER_TRAIL).alias("n_parts"),
    )
    replicated = skew.join(
        replicated,
        workspace.checkpoint(cells.where("n_objects > 1").drop("n_objects")),
        ["_cell"],
    )

    in_own_cell = F.col("_cell") == own_cell(size, time_slot(slot_seconds))
    replicated = replicated.withColumns(
        {"is_home": in_own_cell, "time": time_slot(1e-6)}
    ).distinct()
    trails = replicated.groupBy(
        "_cell", "oid", F.pmod(F.xxhash64("ts", "lon", "lat"), "n_parts").alias("part")
    ).agg(
        F.expr(
            "sort_array(collect_list(struct(time, lon, lat, is_new, is_home))) AS fixes"
        ),
        F.expr("min(IF(is_home, time, NULL)) AS home_from"),
        F.expr("max(IF(is_home, time, NULL)) AS home_until"),
        *bounds(),
    )
    trails = workspace.stage(trails)
    later = trails.where("home_from IS NOT NULL").repartition(
        settings.get_shuffle_partitions(observations), "_cell", "oid", "part"
    )
    earlier = trails.toDF("_cell", *(f"other_{name}" for name in trails.columns[1:]))
    window_end = f"element_at(other_fixes, -1).time + {seconds * MICROS}"
    overlaps_in_time = (
        f"other_fixes[0].time <= home_until AND home_from <= {window_end}"
    )
    pairs = skew.join(later, earlier, ["_cell"], together=["oid", "part"]).where(
        f"oid <> other_oid AND {overlaps_in_time}"
    )
    nearby_pairs = pairs.where(
        min_squared_box_distance("", "other_") <= metres * metres
    )
    return nearby_pairs.select("oid", "other_oid", "fixes", "other_fixes")


def _compare_trails(
    pairs: pa.RecordBatch, squared_radius: float, lookback: int, period: int
) -> pa.RecordBatch:
    """Find contacts between each fix in its own cell and the other trail's fixes up to `lookback` microseconds earlier."""
    pair_ids, (time, x, y, is_new, in_own_cell) = flatten(pairs["fixes"])
    pair_ids, time, x, y, is_new = (
        values[in_own_cell] for values in (pair_ids, time, x, y, is_new)
    )
    other_pair_ids, (other_time, other_x, other_y, other_is_new, _) = flatten(
        pairs["other_fixes"]
    )
    # Dense-rank the times into a composite key, so one binary search finds a range within each pair.
    unique_times, time_ranks = np.unique(other_time, return_inverse=True)
    keys = other_pair_ids * (len(unique_times) + 1) + time_ranks
    offsets = pair_ids * (len(unique_times) + 1)
    starts = np.searchsorted(
        keys, offsets + np.searchsorted(unique_times, time - lookback)
    )
    stops = np.searchsorted(
        keys, offsets + np.searchsorted(unique_times, time, "right")
    )
    nearest = nearest_in_ranges(x, y, other_x, other_y, starts, stops)
    old_x = np.where(other_is_new, np.inf, other_x)
    old_stops = np.where(is_new, starts, stops)
    nearest_old = nearest_in_ranges(x, y, old_x, other_y, starts, old_stops)

    pair_ids, time, nearest, nearest_old = (
        v[nearest <= squared_radius] for v in (pair_ids, time, nearest, nearest_old)
    )
    group_starts = np.flatnonzero(
        (np.diff(pair_ids, prepend=-1) != 0)
        | (np.diff(time // period, prepend=-1) != 0)
    )
    object_ids = np.sort(
        [
            pairs[name].to_numpy()[pair_ids[group_starts]]
            for name in ("oid", "other_oid")
        ],
        axis=0,
    )
    summaries = {
        "first": time[group_starts],
        "last": np.maximum.reduceat(time, group_starts),
        "distance_m": np.sqrt(np.minimum.reduceat(nearest, group_starts)),
        "is_new": np.minimum.reduceat(nearest_old, group_starts) > squared_radius,
    }
    return pa.record_batch(dict(zip(("oid_a", "oid_b"), object_ids)) | summaries)
