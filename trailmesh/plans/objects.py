"""Moving object queries: data quality, mobility patterns and encounters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmesh.analytics import encounters, objects
from trailmesh.plans import sql
from trailmesh.sources.tables import read_table

IS_VALID_OBSERVATION = f"oid IS NOT NULL AND ts IS NOT NULL AND {sql.HAS_VALID_COORDS}"


def track_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, missing values, invalid positions and timestamp conflicts per object."""
    return objects.audit_fixes(read_table(spark, data_dir, "track_points"))


TRACK_QUALITY_REPORT_SQL = f"""
WITH clashes AS (
    SELECT oid FROM track_points WHERE tid IS NOT NULL AND ts IS NOT NULL AND {sql.HAS_VALID_COORDS}
    GROUP BY oid, tid, ts HAVING count(DISTINCT (lon, lat)) > 1)
SELECT oid, count(*) AS n_rows, count(*) - count(DISTINCT (tid, lon, lat, ts)) AS n_repeats,
    count(*) - count(tid) AS n_no_tid, count(*) - count(ts) AS n_no_time,
    count(*) FILTER (({sql.HAS_VALID_COORDS}) IS NOT TRUE) AS n_no_position,
        count(*) FILTER (lon = 0 AND lat = 0) AS n_at_origin,
    (SELECT count(*) FROM clashes c WHERE c.oid IS NOT DISTINCT FROM f.oid) AS n_clashes
FROM track_points f GROUP BY oid
"""


def object_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each object's fixes, starting a new session after a gap of more than 20 minutes."""
    return objects.sessionize(read_table(spark, data_dir, "track_points"))


OBJECT_SESSIONS_SQL = f"""
WITH timed AS (SELECT * FROM track_points WHERE oid IS NOT NULL AND ts IS NOT NULL), {sql.sessions("timed")}
SELECT oid, session_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_points,
    count(DISTINCT tid) AS n_trajectories
FROM sessions GROUP BY ALL
"""


def object_mobility_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mobility metrics per object, such as active days and radius of gyration."""
    return objects.mobility_profiles(read_table(spark, data_dir, "track_points"))


OBJECT_MOBILITY_PROFILE_SQL = f"""
WITH seen AS (SELECT DISTINCT oid, ts, lon, lat, {sql.cell(500)} FROM track_points WHERE {IS_VALID_OBSERVATION}),
centred AS (
    SELECT *, avg(lon) OVER (PARTITION BY oid) AS centre_lon, avg(lat) OVER (PARTITION BY oid) AS centre_lat,
        count(*) OVER (PARTITION BY oid, cx, cy) AS in_cell
    FROM seen)
SELECT oid, count(DISTINCT ts::DATE) AS n_days, centre_lon, centre_lat,
    sqrt(avg({sql.metres("", "centre_")} ** 2)) AS gyration_m, count(DISTINCT (cx, cy)) AS n_cells,
    max(in_cell) / count(*) AS top_cell_share
FROM centred GROUP BY ALL
"""


def home_and_work_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each object's home and work as its most frequent 500 m cells at night and during working hours."""
    return objects.infer_home_and_work(read_table(spark, data_dir, "track_points"))


HOME_AND_WORK_CELLS_SQL = f"""
WITH days AS (
    SELECT oid, CASE WHEN hour(ts) >= 20 OR hour(ts) <= 7 THEN 'home'
        WHEN hour(ts) BETWEEN 9 AND 17 AND {sql.IS_WEEKDAY} THEN 'work' END AS kind,
        {sql.cell(500)}, count(DISTINCT ts::DATE) AS n_days
    FROM track_points WHERE {IS_VALID_OBSERVATION} AND kind IS NOT NULL GROUP BY ALL)
SELECT * FROM days QUALIFY row_number() OVER (PARTITION BY oid, kind ORDER BY n_days DESC, cx, cy) = 1
"""


def object_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of objects observed within 50 m and 60 seconds of each other, per day."""
    return encounters.daily_encounters(read_table(spark, data_dir, "track_points"))


OBJECT_ENCOUNTERS_SQL = f"""
WITH {sql.contacts("track_points")}
SELECT oid_a, oid_b, ts::DATE AS day, min(ts) AS first_ts, max(ts) AS last_ts, min(metres) AS min_distance_m
FROM contacts GROUP BY ALL
"""


def companion_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group objects into connected components, linking pairs that meet on three or more days."""
    return encounters.group_companions(read_table(spark, data_dir, "track_points"))


COMPANION_GROUPS_SQL = f"""
WITH RECURSIVE {sql.contacts("track_points")},
companions AS (SELECT oid_a, oid_b FROM contacts GROUP BY ALL HAVING count(DISTINCT ts::DATE) >= 3),
links AS MATERIALIZED (SELECT oid_a AS a, oid_b AS b FROM companions UNION SELECT oid_b, oid_a FROM companions),
reach(oid, other) AS (SELECT DISTINCT oid, oid FROM seen UNION SELECT oid, b FROM reach JOIN links ON a = other)
SELECT oid, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY oid
"""


def contact_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute earliest exposure times by tracing contacts from objects seen in the central circle in Q1 2008."""
    return encounters.trace_spread(read_table(spark, data_dir, "track_points"))


CONTACT_SPREAD_SQL = f"""
WITH RECURSIVE {sql.contacts("track_points")},
links AS MATERIALIZED (SELECT oid_a AS a, oid_b AS b, ts FROM contacts UNION SELECT oid_b, oid_a, ts FROM contacts),
sources AS (SELECT oid, min(ts) FROM seen WHERE year(ts) = 2008 AND month(ts) <= 3 AND {sql.IN_CENTRE} GROUP BY oid),
reach(oid, since) AS (SELECT * FROM sources UNION SELECT b, ts FROM reach JOIN links ON a = oid AND since <= ts)
SELECT oid, min(since) AS reached_ts, oid IN (SELECT oid FROM sources) AS is_source FROM reach GROUP BY oid
"""


def moving_convoys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect convoys: groups of objects that stay together for at least five minutes."""
    return encounters.find_convoys(read_table(spark, data_dir, "track_points"))


MOVING_CONVOYS_SQL = f"""
WITH RECURSIVE positions AS (
    SELECT oid, date_trunc('minute', ts) AS tick, lon, lat FROM track_points WHERE {IS_VALID_OBSERVATION}
    QUALIFY row_number() OVER (PARTITION BY oid, tick ORDER BY ts, lon, lat) = 1),
links AS MATERIALIZED (
    SELECT tick, p.oid AS a, q.oid AS b FROM positions p JOIN positions q USING (tick)
    WHERE a <> b AND {sql.metres("p.", "q.")} <= 100),
reach(tick, oid, other) AS (
    SELECT * FROM links UNION SELECT r.tick, oid, b FROM reach r JOIN links l ON r.tick = l.tick AND a = other),
crowds AS (SELECT DISTINCT tick, list(other ORDER BY other) AS members FROM reach GROUP BY tick, oid),
runs AS (SELECT *, tick - to_minutes(row_number() OVER (PARTITION BY members ORDER BY tick)) AS run FROM crowds)
SELECT members[1] AS first_oid, min(tick) AS start_ts, count(*) AS n_minutes, members
FROM runs GROUP BY members, run HAVING n_minutes >= 5
"""
