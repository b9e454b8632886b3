"""Validation and watermarks for the live feed, whose files land in an input directory in ``received_ts`` order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmesh.functions.spatial import has_valid_position
from trailmesh.functions.temporal import (
    MIN_TIMESTAMP,
    within_seconds,
    interval,
    time_slot,
)

# A message is on time if it arrives no earlier than its event time and at most this many seconds after it.
ALLOWED_LATENESS_SECONDS = 3600


def is_on_time() -> Column:
    return F.expr("ts <= received_ts") & within_seconds(
        "ts", "received_ts", ALLOWED_LATENESS_SECONDS
    )


def rejection_reason() -> Column:
    """Return the reason a message is rejected, or null for a complete, on-time fix."""
    return (
        F.when(F.expr("tid IS NULL OR oid IS NULL OR ts IS NULL"), "missing_value")
        .when(~F.coalesce(has_valid_position(), F.lit(False)), "no_position")
        .when(F.expr("ts > received_ts"), "clock_ahead")
        .when(~is_on_time(), "late")
    )


def with_watermark(
    on_time_df: DataFrame, start_col: str = "ts", window_seconds: int = 1
) -> DataFrame:
    """Add a watermarked ``event_time`` for windows that begin at `start_col` and last `window_seconds`.

    Watermarks require a timezone-aware timestamp and treat values at or before the Unix epoch as late, so
    wall-clock seconds are added to the epoch. The delay is the allowed lateness plus one window, so state
    is evicted only when no on-time message can still need it.
    """
    event_time_df = on_time_df.withColumn(
        "event_time", F.timestamp_seconds(time_slot(1, start_col) + 1)
    )
    return event_time_df.withWatermark(
        "event_time", f"{ALLOWED_LATENESS_SECONDS + window_seconds} seconds"
    )


def get_watermark_literal(batch_df: DataFrame) -> str:
    """Return a SQL literal for the earliest ``ts`` that an on-time message can have after this micro-batch."""
    watermark = batch_df.selectExpr(
        f"string(max(received_ts) - {interval(ALLOWED_LATENESS_SECONDS)})"
    ).first()[0]
    return f"TIMESTAMP_NTZ '{watermark}'" if watermark else MIN_TIMESTAMP
