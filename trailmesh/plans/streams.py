"""Streaming jobs backfilled from the archived feed. Each returns its final output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmesh.plans import sql
from trailmesh.sources.tables import read_table
from trailmesh.streaming import alerts, counts, ingest, tracking
from trailmesh.streaming.base import StreamJob
from trailmesh.streaming.replay import replay_feed, replay_lines
from trailmesh.workspace import new_folder_path

ON_TIME_CTE = f"on_time AS (SELECT * FROM track_feed WHERE {sql.IS_ON_TIME})"


def _backfill(
    job_cls: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    **job_kwargs: DataFrame,
) -> DataFrame:
    return replay_feed(
        job_cls(spark, new_folder_path(spark, "stream"), **job_kwargs),
        read_table(spark, data_dir, "track_feed"),
    )


def stream_load_track_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each valid line exactly once from trajectory files arriving in a landing directory."""
    return replay_lines(
        ingest.CsvIngest(spark, new_folder_path(spark, "stream")),
        read_table(spark, data_dir, "track_lines"),
    )


STREAM_LOAD_TRACK_CSV_SQL = f"""
WITH {sql.CSV_FIXES} SELECT * EXCLUDE f FROM checked_fixes WHERE len(f) = 5 AND COLUMNS(*) IS NOT NULL
"""


def stream_distinct_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, keeping only complete, on-time fixes."""
    return _backfill(ingest.DistinctFixes, spark, data_dir)


STREAM_DISTINCT_POINTS_SQL = f"""
WITH {ON_TIME_CTE}
SELECT DISTINCT tid, oid, lon, lat, ts FROM on_time WHERE tid IS NOT NULL AND oid IS NOT NULL AND {sql.HAS_VALID_COORDS}
"""


def stream_hourly_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts of weekday trajectories in the central circle."""
    return _backfill(counts.HourlyVisitors, spark, data_dir)


STREAM_HOURLY_VISITORS_SQL = f"""
WITH {ON_TIME_CTE}
SELECT ts::DATE AS day, hour(ts)::INT AS hour, count(DISTINCT tid) AS n_trajectories
FROM on_time WHERE {sql.IS_WEEKDAY} AND {sql.IN_CENTRE} GROUP BY ALL
"""


def stream_quadrant_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily quadrant transition counts, updating them when late fixes change a segment's endpoints."""
    return _backfill(tracking.QuadrantTransitions, spark, data_dir)


STREAM_QUADRANT_TRANSITIONS_SQL = f"""
WITH {sql.transitions("track_feed")}
SELECT day, sum(same)::BIGINT AS same_quadrant, sum(different)::BIGINT AS different_quadrant FROM transitions
GROUP BY day
"""


def stream_poi_footfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily counts of trajectories within 100 m of each POI."""
    return _backfill(
        counts.PoiFootfall, spark, data_dir, pois=read_table(spark, data_dir, "pois")
    )


STREAM_POI_FOOTFALL_SQL = f"""
WITH {ON_TIME_CTE}
SELECT id, ts::DATE AS day, count(DISTINCT tid) AS n_trajectories, min(ts) AS first_ts, max(ts) AS last_ts
FROM on_time f JOIN pois p ON {sql.near("f.", "p.", 100)} WHERE tid IS NOT NULL GROUP BY ALL
"""


def stream_latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the last known position of each object."""
    return _backfill(tracking.LatestPositions, spark, data_dir)


STREAM_LATEST_POSITION_SQL = f"""
SELECT oid, tid, ts, lon, lat FROM track_feed WHERE oid IS NOT NULL AND ts <= received_ts AND {sql.HAS_VALID_COORDS}
QUALIFY row_number() OVER (PARTITION BY oid ORDER BY ts DESC, msg_id DESC) = 1
"""


def stream_circle_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a geofence event whenever a trajectory enters or exits the central circle."""
    return _backfill(alerts.CircleCrossings, spark, data_dir)


STREAM_CIRCLE_CROSSINGS_SQL = f"""
WITH {ON_TIME_CTE}, {sql.paths("on_time")}
SELECT * FROM (SELECT tid, ts, IF({sql.IN_CENTRE}, 'enter', 'exit') AS event, lon, lat FROM paths) {sql.TRAJECTORY_WINDOW}
QUALIFY event <> lag(event, 1, 'exit') OVER along
"""


def stream_cell_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct objects per 500 m cell over a 15-minute sliding window."""
    return _backfill(counts.CellOccupancy, spark, data_dir)


STREAM_CELL_OCCUPANCY_SQL = f"""
WITH {ON_TIME_CTE}
SELECT window_start, {sql.cell(500)}, count(DISTINCT oid) AS n_objects
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTES, ts) - to_minutes(unnest([0, 5, 10])) AS window_start FROM on_time)
WHERE oid IS NOT NULL AND {sql.HAS_VALID_COORDS} GROUP BY ALL
"""


def stream_object_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each object's fixes with a 20-minute inactivity gap and compute each session's bounding box."""
    return _backfill(tracking.ObjectSessions, spark, data_dir)


STREAM_OBJECT_SESSIONS_SQL = f"""
WITH {ON_TIME_CTE}, seen AS (SELECT * FROM on_time WHERE oid IS NOT NULL AND {sql.HAS_VALID_COORDS}), {sql.sessions("seen")}
SELECT oid, min(ts) AS start_ts, max(ts) AS end_ts,
    min(lon) AS min_lon, min(lat) AS min_lat, max(lon) AS max_lon, max(lat) AS max_lat
FROM sessions GROUP BY oid, session_no
"""


def stream_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one proximity alert for each object pair and minute in which they were close together."""
    return _backfill(alerts.Encounters, spark, data_dir)


STREAM_ENCOUNTERS_SQL = f"""
WITH {ON_TIME_CTE}, {sql.contacts("on_time")}
SELECT DISTINCT oid_a, oid_b, date_trunc('minute', ts) AS minute_ts FROM contacts
"""
