"""Sessions: periods of activity separated by an inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmesh.functions.temporal import within_seconds, time_slot


def session_slot(gap_seconds: int, ts_col: str = "start_ts") -> Column:
    """Bucket `ts_col` into slots of `gap_seconds`. Rows that start in the same slot belong to the same session."""
    if gap_seconds <= 0:
        raise ValueError(f"the gap must be positive, got {gap_seconds}")
    return time_slot(gap_seconds, ts_col).alias("slot")


def number_sessions(
    slots: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add ``session_no`` to ``start_ts`` to ``end_ts`` intervals. A gap of exactly `gap_seconds` continues the session.

    Aggregate to one interval per `session_slot` first. The size of each window partition is then bounded
    by the time range (72 rows a day for a 20-minute gap), regardless of the key's event volume.
    """
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("start_ts")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    continues_session = F.coalesce(
        within_seconds("_active_until", "start_ts", gap_seconds), F.lit(False)
    )
    return (
        slots.withColumn("_active_until", F.max("end_ts").over(preceding_window))
        .withColumn("session_no", F.count_if(~continues_session).over(running_window))
        .drop("_active_until")
    )
