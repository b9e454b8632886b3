"""Column expressions for timezone-naive (wall-clock) timestamps.

``date_format``, ``date_trunc``, ``timestampdiff`` and casts to ``timestamp`` are avoided because
they convert through the session time zone and shift timestamps that fall in a DST gap.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MIN_TIMESTAMP = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def is_weekday(ts: str = "ts") -> Column:
    return F.expr(f"weekday({ts}) < 5")


def check_months(first: int, last: int) -> None:
    if not 1 <= first <= last <= 12:
        raise ValueError(
            f"months must run upwards within 1 to 12, got {first} to {last}"
        )


def in_months(first: int, last: int, ts: str = "ts") -> Column:
    """Return whether the month is between `first` and `last` inclusive, in any year."""
    check_months(first, last)
    return F.month(ts).between(first, last)


def in_years(years: Iterable[int], ts: str = "ts") -> Column:
    return F.year(ts).isin(list(years))


def is_before(cutoff_date: date, ts: str = "ts") -> Column:
    return F.expr(f"{ts} < TIMESTAMP_NTZ '{cutoff_date.isoformat()}'")


def day_of(ts: str = "ts") -> Column:
    return F.expr(f"CAST({ts} AS DATE)")


def year_and_month(ts: str = "ts") -> dict[str, Column]:
    return {"year": F.year(ts), "month": F.month(ts)}


def day_and_hour(ts: str = "ts") -> dict[str, Column]:
    return {"day": day_of(ts), "hour": F.hour(ts)}


def day_name(ts: str = "ts") -> Column:
    """Return the day of the week as ``Mon`` to ``Sun``, regardless of locale."""
    return F.expr(
        f"elt(weekday({ts}) + 1, 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun')"
    )


def hour_label(ts: str = "ts") -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH``."""
    return F.expr(f"left(CAST({ts} AS STRING), 13)")


def format_timestamp(ts: str = "ts") -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, dropping fractional seconds."""
    return F.expr(f"left(CAST({ts} AS STRING), 19)")


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds elapsed from `start` to `end`, including fractional seconds."""
    return F.expr(f"double(CAST({end} - {start} AS DECIMAL(18, 6)))")


def within_seconds(start: str, end: str, seconds: float) -> Column:
    """Return whether `end` is at most `seconds` after `start`."""
    return F.expr(f"{end} - {start} <= {interval(seconds)}")


def interval(seconds: float) -> str:
    """Format a duration as a SQL interval literal."""
    return f"INTERVAL '{seconds:.6f}' SECOND"


def time_slot(slot_seconds: float, ts: str = "ts") -> Column:
    """Return the index of the fixed-width time slot containing `ts`, counted from `MIN_TIMESTAMP`."""
    return F.expr(f"({ts} - {MIN_TIMESTAMP}) DIV {interval(slot_seconds)}")


def slot_start(slot_seconds: int, slot: str) -> Column:
    """Return the start timestamp of a `time_slot`."""
    return F.expr(f"{MIN_TIMESTAMP} + ({slot}) * {interval(slot_seconds)}")
