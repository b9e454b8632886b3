"""Skew-tolerant window operations (lag, lead, row numbers) over time-ordered rows per key.

A standard window processes each key in a single task, which is the fastest plan for small keys. Skewed
keys are handled separately and partitioned by hour; only the few boundary rows of each hour go
through a window over the entire key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailmesh import settings, workspace
from trailmesh.functions.temporal import time_slot


@dataclass(frozen=True)
class Timelines:
    """Rows split into regular (`short`) and skewed (`long`) keys. (`keys`, ``ts``) must be unique, with no nulls."""

    keys: tuple[str, ...]
    short: DataFrame
    long: DataFrame | None = None

    @property
    def rows(self) -> DataFrame:
        return self.short if self.long is None else self.short.unionByName(self.long)

    def transform(
        self, func: Callable[[DataFrame], DataFrame], *extra_keys: str
    ) -> Timelines:
        """Apply the row-wise transformation `func`. If it duplicates rows, `extra_keys` must make them unique."""
        return Timelines(
            (*self.keys, *extra_keys),
            func(self.short),
            None if self.long is None else func(self.long),
        )

    def where(self, condition: Column | str) -> Timelines:
        return self.transform(lambda df: df.where(condition))

    def select(self, *columns: Column | str) -> Timelines:
        """Select `columns` in addition to the keys and ``ts``."""
        return self.transform(lambda df: df.select(*self.keys, "ts", *columns))

    def with_columns(self, columns: Mapping[str, Column]) -> Timelines:
        return self.transform(lambda df: df.withColumns(dict(columns)))

    def shift(self, columns: Sequence[str], **offsets: int) -> Timelines:
        """Add lag or lead values of non-null `columns`: ``shift(["ts"], prev=-1)`` adds ``prev_ts``."""

        def build_shifts(window: WindowSpec) -> dict[str, Column]:
            return {
                f"{prefix}_{column}": F.lead(column, offset).over(window)
                for prefix, offset in offsets.items()
                for column in columns
            }

        key_shifts = build_shifts(self._window())
        short = self.short.withColumns(key_shifts)
        if self.long is None:
            return Timelines(self.keys, short)

        hourly = self._window("_hour")
        max_offset = max(map(abs, offsets.values()))
        is_boundary = (
            F.lag("ts", max_offset).over(hourly).isNull()
            | F.lead("ts", max_offset).over(hourly).isNull()
        )
        long = self.long.withColumn("_hour", time_slot(3600))
        long = workspace.stage(
            long.withColumns(build_shifts(hourly) | {"_end": is_boundary}).drop("_hour")
        )
        # Boundary rows suffice: a lag/lead target in another hour is a boundary row too, as is every row in between.
        filled = long.where("_end").withColumns(
            {name: F.coalesce(name, value) for name, value in key_shifts.items()}
        )
        return Timelines(
            self.keys, short, long.where("NOT _end").unionByName(filled).drop("_end")
        )

    def numbered(self, name: str) -> Timelines:
        """Add a 1-based row number within each key."""
        return self.counting(name, F.lit(True))

    def counting(self, name: str, condition: Column) -> Timelines:
        """Add a running count per key of the rows that match `condition`, including the current row."""

        def running_count(*extra_keys: str) -> Column:
            return F.count_if(condition).over(
                self._window(*extra_keys).rowsBetween(Window.unboundedPreceding, 0)
            )

        short = self.short.withColumn(name, running_count())
        if self.long is None:
            return Timelines(self.keys, short)

        long = self.long.withColumn("_hour", time_slot(3600))
        hours = long.groupBy(*self.keys, "_hour").agg(F.count_if(condition).alias(name))
        hours = hours.withColumn(
            name,
            F.sum(name).over(Window.partitionBy(*self.keys).orderBy("_hour"))
            - F.col(name),
        )
        long = long.join(hours.hint("merge"), [*self.keys, "_hour"])
        return Timelines(
            self.keys,
            short,
            long.withColumn(name, F.col(name) + running_count("_hour")).drop("_hour"),
        )

    def long_in_pieces(self) -> DataFrame:
        """Return the rows of skewed keys with a 0-based ``piece`` index that chunks them by the split threshold."""
        chunk_index = F.expr(
            f"(piece - 1) DIV {settings.get_group_split_threshold(self.short)}"
        )
        return self.numbered("piece").long.withColumn("piece", chunk_index)

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy("ts")


def map_timelines(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: StructType | str,
    together: Sequence[str] | None = None,
) -> DataFrame:
    """Apply `func` to Arrow batches of complete, short timelines, passing the start offset of each timeline.

    Each call processes many timelines, which is far cheaper than one call per group. If given, `together` is
    the subset of `keys` to partition by; input that is already partitioned this way avoids a shuffle.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remainder = None
        for batch in batches:
            if remainder is not None:
                batch = pa.concat_batches([remainder, batch])
            key_arrays = [batch[key].to_numpy() for key in keys]
            key_changed = np.any(
                [array[1:] != array[:-1] for array in key_arrays], axis=0
            )
            offsets = np.flatnonzero(np.r_[True, key_changed])
            if len(offsets) > 1:
                yield func(batch.slice(0, offsets[-1]), offsets[:-1])
            remainder = batch.slice(offsets[-1])
        if remainder is not None:
            yield func(remainder, np.zeros(1, dtype=np.int64))

    return (
        df.repartition(*(together or keys))
        .sortWithinPartitions(*keys, "ts")
        .mapInArrow(process_batches, schema)
    )
