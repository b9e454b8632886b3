"""Exact streaming counts of distinct visitors. Open windows are included and updated as data arrives."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from trailmesh import study, workspace
from trailmesh.analytics.footfall import poi_sites, join_visits_to_pois
from trailmesh.functions.spatial import grid_cell, in_circle
from trailmesh.functions.temporal import (
    day_and_hour,
    day_of,
    is_weekday,
    slot_start,
    time_slot,
)
from trailmesh.geometry import Circle
from trailmesh.operators.combine import deduplicate_within_batches
from trailmesh.operators.contacts import select_observations
from trailmesh.operators.paths import filter_valid_fixes
from trailmesh.sources.stored import ChangeLog, latest_version_resolver
from trailmesh.streaming.base import FinalizingStreamJob, StreamJob
from trailmesh.streaming.feed import is_on_time, with_watermark


def _count_distinct(
    df: DataFrame, id_col: str, count_col: str, window_seconds: int
) -> DataFrame:
    """Count distinct non-null `id_col` values per ``window_start`` and other columns. A watermark bounds the state."""
    deduplicated_df = with_watermark(
        deduplicate_within_batches(df), "window_start", window_seconds
    ).dropDuplicates()
    groups = deduplicated_df.groupBy(
        [column for column in deduplicated_df.columns if column != id_col]
    )
    return groups.agg(F.count(id_col).alias(count_col)).drop("event_time")


class HourlyVisitors(StreamJob):
    """Count distinct trajectories inside a circle on weekdays, per day and hour."""

    def __init__(
        self, spark: SparkSession, folder: str, circle: Circle = study.CENTRE
    ) -> None:
        super().__init__(spark, folder)
        self.circle = circle
        schema = "day DATE, hour INT, n_trajectories BIGINT"
        self.counts = ChangeLog(
            spark, f"{folder}/counts", schema, latest_version_resolver("day", "hour")
        )

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        in_circle_df = messages.where(
            is_on_time() & is_weekday() & in_circle(self.circle)
        )
        visits = in_circle_df.select("tid", time_slot(3600).alias("slot"))
        visits = visits.select("tid", slot_start(3600, "slot").alias("window_start"))
        counts = _count_distinct(visits, "tid", "n_trajectories", 3600)
        counts = counts.withColumns(day_and_hour("window_start")).drop("window_start")
        return {
            "counts": counts.writeStream.outputMode("update").foreachBatch(
                self.counts.write
            )
        }

    def result(self) -> DataFrame:
        return self.counts.read()


class CellOccupancy(StreamJob):
    """Count distinct objects per grid cell over a sliding window (default: 15 minutes with a 5-minute slide)."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        size: float = 500.0,
        slide_seconds: int = 300,
        slides_per_window: int = 3,
    ) -> None:
        super().__init__(spark, folder)
        self.size = size
        self.slide = slide_seconds
        self.slides_per_window = slides_per_window
        schema = "window_start TIMESTAMP_NTZ, cx BIGINT, cy BIGINT, n_objects BIGINT"
        self.counts = ChangeLog(
            spark,
            f"{folder}/counts",
            schema,
            latest_version_resolver("window_start", "cx", "cy"),
        )

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        slot = time_slot(self.slide)
        observations = select_observations(messages.where(is_on_time())).withColumns(
            grid_cell(self.size)
        )
        windowed_df = observations.withColumn(
            "slot", F.explode(F.sequence(slot - self.slides_per_window + 1, slot))
        )
        visits = windowed_df.select(
            slot_start(self.slide, "slot").alias("window_start"), "cx", "cy", "oid"
        )
        counts = _count_distinct(
            visits, "oid", "n_objects", self.slide * self.slides_per_window
        )
        return {
            "counts": counts.writeStream.outputMode("update").foreachBatch(
                self.counts.write
            )
        }

    def result(self) -> DataFrame:
        return self.counts.read()


class PoiFootfall(FinalizingStreamJob):
    """Count distinct nearby trajectories per POI ID and day, with the first and last visit timestamps."""

    result_schema = "id BIGINT, day DATE, n_trajectories BIGINT, first_ts TIMESTAMP_NTZ, last_ts TIMESTAMP_NTZ"
    carried_schema = (
        "id BIGINT, day DATE, tid BIGINT, first_ts TIMESTAMP_NTZ, last_ts TIMESTAMP_NTZ"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pois: DataFrame,
        radius: float = study.NEARBY_METRES,
    ) -> None:
        super().__init__(spark, folder)
        self.sites, self.radius = poi_sites(pois), radius

    def advance(
        self, state_df: DataFrame, on_time_df: DataFrame, watermark: str
    ) -> tuple[DataFrame, DataFrame]:
        fixes = filter_valid_fixes(on_time_df).withColumns(
            {"day": day_of(), "first_ts": F.col("ts"), "last_ts": F.col("ts")}
        )
        reducers = {"first_ts": np.minimum, "last_ts": np.maximum}
        new_visits = join_visits_to_pois(
            fixes.drop("ts"), self.sites, [self.radius], ["day", "tid"], reducers
        )
        visits = new_visits.select(state_df.columns).unionByName(state_df)
        visits = visits.groupBy("id", "day", "tid").agg(
            F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
        )
        visits = workspace.stage(visits)
        is_day_complete = F.col("day") < day_of(watermark)
        return self.provisional(visits.where(is_day_complete)), visits.where(
            ~is_day_complete
        )

    def provisional(self, state_df: DataFrame) -> DataFrame:
        return state_df.groupBy("id", "day").agg(
            F.count("*").alias("n_trajectories"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
