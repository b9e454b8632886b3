"""Streaming alerts for geofence crossings and proximity between objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmesh import study, workspace
from trailmesh.functions.spatial import in_circle
from trailmesh.functions.temporal import within_seconds, slot_start, time_slot
from trailmesh.geometry import Circle
from trailmesh.operators.contacts import (
    CONTACT_SECONDS,
    find_contacts,
    select_observations,
)
from trailmesh.operators.paths import PATH_POINT_SCHEMA, build_paths, filter_valid_fixes
from trailmesh.operators.timelines import Timelines
from trailmesh.streaming.base import FinalizingStreamJob


class CircleCrossings(FinalizingStreamJob):
    """Detect when a trajectory enters or exits a circular geofence, in event-time rather than arrival order.

    The state for each trajectory holds only its recent fixes and any entry that has no exit yet.
    """

    result_schema = "tid BIGINT, ts TIMESTAMP_NTZ, event STRING, lon DOUBLE, lat DOUBLE"
    carried_schema = PATH_POINT_SCHEMA

    def __init__(
        self, spark: SparkSession, folder: str, circle: Circle = study.CENTRE
    ) -> None:
        super().__init__(spark, folder)
        self.circle = circle

    def advance(
        self, state_df: DataFrame, on_time_df: DataFrame, watermark: str
    ) -> tuple[DataFrame, DataFrame]:
        points = self._with_events(filter_valid_fixes(on_time_df).unionByName(state_df))
        points = (
            points.where(f"event IS NOT NULL OR ts >= {watermark}")
            .shift(["ts"], next=1)
            .rows
        )
        is_open = f"ts >= {watermark} OR (event = 'enter' AND coalesce(next_ts >= {watermark}, true))"
        points = workspace.stage(points)
        return points.where(f"NOT ({is_open})").drop("next_ts"), points.where(
            is_open
        ).drop("next_ts", "event")

    def provisional(self, state_df: DataFrame) -> DataFrame:
        return self._with_events(state_df).rows.where("event IS NOT NULL")

    def _with_events(self, fixes: DataFrame) -> Timelines:
        flagged_paths = (
            build_paths(fixes)
            .with_columns({"inside": in_circle(self.circle)})
            .shift(["inside"], prev=-1)
        )
        event = F.expr(
            "CASE WHEN inside <> coalesce(prev_inside, false) THEN IF(inside, 'enter', 'exit') END"
        )
        return flagged_paths.select(event.alias("event"), "lon", "lat")


class Encounters(FinalizingStreamJob):
    """Emit one alert per object pair and minute with a contact, including contacts that span micro-batches."""

    result_schema = "oid_a BIGINT, oid_b BIGINT, minute_ts TIMESTAMP_NTZ"
    carried_schema = "oid BIGINT, ts TIMESTAMP_NTZ, lon DOUBLE, lat DOUBLE"

    def advance(
        self, state_df: DataFrame, on_time_df: DataFrame, watermark: str
    ) -> tuple[DataFrame, DataFrame]:
        observations = select_observations(on_time_df).withColumn("is_new", F.lit(True))
        observations = observations.unionByName(
            state_df.withColumn("is_new", F.lit(False))
        )
        contacts = find_contacts(observations, 60).groupBy(
            "oid_a", "oid_b", time_slot(60, "first_ts").alias("minute")
        )
        # A contact between two fixes already in state means this minute's alert has already been emitted.
        alerts = contacts.agg(F.bool_and("is_new").alias("is_first")).where("is_first")
        within_retention = within_seconds("ts", watermark, 60 + CONTACT_SECONDS)
        return (
            alerts.select(
                "oid_a", "oid_b", slot_start(60, "minute").alias("minute_ts")
            ),
            observations.where(within_retention).drop("is_new"),
        )

    def provisional(self, state_df: DataFrame) -> DataFrame:
        """Return an empty DataFrame, since alerts are final as soon as they are emitted."""
        return self.spark.createDataFrame([], self.result_schema).limit(0)
