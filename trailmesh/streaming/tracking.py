"""Streaming jobs that maintain object and trajectory tables from out-of-order position fixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from trailmesh import study, workspace
from trailmesh.analytics.objects import SESSION_GAP_SECONDS
from trailmesh.analytics.quadrants import count_transitions
from trailmesh.functions.spatial import has_valid_position
from trailmesh.functions.temporal import within_seconds, day_of, year_and_month
from trailmesh.geometry import Rectangle
from trailmesh.operators.contacts import select_observations
from trailmesh.operators.segments import merge_endpoint_candidates, segment_endpoints
from trailmesh.operators.sessions import number_sessions, session_slot
from trailmesh.sources import schemas
from trailmesh.sources.stored import (
    ChangeLog,
    PartitionedTable,
    latest_version_resolver,
)
from trailmesh.streaming.base import FinalizingStreamJob, StreamJob


class LatestPositions(StreamJob):
    """Track each object's latest position by event time. A late fix never overwrites a newer one."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.positions = ChangeLog(
            spark, f"{folder}/positions", f"{schemas.FIX}, msg_id BIGINT", self._latest
        )

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        valid_fixes = messages.where("oid IS NOT NULL AND ts <= received_ts").where(
            has_valid_position()
        )
        return {
            "positions": valid_fixes.drop("received_ts").writeStream.foreachBatch(
                self.process
            )
        }

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the batch's latest fix for each object without reading the stored positions."""
        self.positions.write(self._latest(batch), batch_id)

    @staticmethod
    def _latest(fixes: DataFrame) -> DataFrame:
        return (
            fixes.groupBy("oid")
            .agg(F.expr("max(struct(ts, msg_id, tid, lon, lat)) AS fix"))
            .select("oid", "fix.*")
        )

    def result(self) -> DataFrame:
        return self.positions.read().select("oid", "tid", "ts", "lon", "lat")


class ObjectSessions(FinalizingStreamJob):
    """Sessionize each object's fixes and compute session bounding boxes. A late fix can merge two sessions."""

    result_schema = carried_schema = (
        "oid BIGINT, start_ts TIMESTAMP_NTZ, end_ts TIMESTAMP_NTZ, "
        "min_lon DOUBLE, min_lat DOUBLE, max_lon DOUBLE, max_lat DOUBLE"
    )

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = SESSION_GAP_SECONDS
    ) -> None:
        super().__init__(spark, folder)
        self.gap = gap_seconds

    def advance(
        self, state: DataFrame, on_time: DataFrame, watermark: str
    ) -> tuple[DataFrame, DataFrame]:
        min_cols = ("start_ts", "min_lon", "min_lat")
        max_cols = ("end_ts", "max_lon", "max_lat")
        extent_aggs = [
            *(F.min(name).alias(name) for name in min_cols),
            *(F.max(name).alias(name) for name in max_cols),
        ]
        fixes = (
            select_observations(on_time)
            .select("oid", *["ts", "lon", "lat"] * 2)
            .toDF("oid", *min_cols, *max_cols)
        )
        slots = (
            fixes.unionByName(state)
            .groupBy("oid", session_slot(self.gap))
            .agg(*extent_aggs)
        )
        sessions = (
            number_sessions(slots, ["oid"], self.gap)
            .groupBy("oid", "session_no")
            .agg(*extent_aggs)
        )
        sessions = workspace.stage(sessions.drop("session_no"))
        is_open = within_seconds("end_ts", watermark, self.gap)
        return sessions.where(~is_open), sessions.where(is_open)

    def provisional(self, state: DataFrame) -> DataFrame:
        return state


class QuadrantTransitions(StreamJob):
    """Maintain daily same-quadrant and different-quadrant counts, allowing arbitrarily late fixes.

    Days are never finalized, so state lives in a table partitioned by month rather than Spark's state store.
    The table holds only per-batch segment endpoints, and each batch recomputes only the affected days.
    """

    def __init__(
        self, spark: SparkSession, folder: str, region: Rectangle = study.REGION
    ) -> None:
        super().__init__(spark, folder)
        self.region = region
        self.endpoints = PartitionedTable(
            spark,
            f"{folder}/endpoints",
            f"{schemas.FIX}, year INT, month INT",
            ("year", "month"),
        )
        schema = "day DATE, same_quadrant BIGINT, different_quadrant BIGINT"
        self.counts = ChangeLog(
            spark, f"{folder}/counts", schema, latest_version_resolver("day")
        )

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        return {"counts": messages.writeStream.foreachBatch(self.process)}

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Append endpoints and recount affected days. Replays are safe: duplicate endpoints do not change counts."""
        with workspace.scope(batch.sparkSession):
            new_endpoints = workspace.stage(
                segment_endpoints(batch).withColumns(year_and_month())
            )
            self.endpoints.append(new_endpoints.drop("day"))
            days = new_endpoints.select("day").distinct()
            candidates = self.endpoints.read_partitions_of(new_endpoints).withColumn(
                "day", day_of()
            )
            counts = count_transitions(
                merge_endpoint_candidates(candidates.join(days, "day", "semi")),
                self.region,
                by=["day"],
            )
            # A day with no remaining qualifying segments gets a tombstone row with null counts.
            self.counts.write(counts.join(days, "day", "right"), batch_id)

    def result(self) -> DataFrame:
        return self.counts.read().where("same_quadrant IS NOT NULL")
