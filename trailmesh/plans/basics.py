"""Individual report steps as standalone queries: filters, counts, joins and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmesh import study, workspace
from trailmesh.analytics.footfall import weekday_positions
from trailmesh.analytics.visitors import average_by_hour_of_day, trajectories_per_hour
from trailmesh.functions.spatial import in_rectangle
from trailmesh.functions.tags import tags_contain
from trailmesh.functions.temporal import (
    day_of,
    in_months,
    in_years,
    is_weekday,
    year_and_month,
)
from trailmesh.jobs.extracts import lines_of_months
from trailmesh.operators import ranking, sampling, segments, skew
from trailmesh.operators.search import search_rectangle, run_sql_on_view
from trailmesh.plans import sql
from trailmesh.plans.reports import EXTRACT_MONTH_LINES_SQL
from trailmesh.sources.schemas import FIX_COLUMNS
from trailmesh.sources.tables import read_table

IN_SEGMENT = "tid IS NOT NULL AND oid IS NOT NULL AND ts IS NOT NULL"


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GPS fixes with coordinates renamed to ``x`` and ``y`` and a date column added."""
    fixes = read_table(spark, data_dir, "track_points")
    return fixes.withColumnsRenamed({"lon": "x", "lat": "y"}).withColumn(
        "day", day_of()
    )


PROJECT_COLUMNS_SQL = (
    "SELECT tid, oid, lon AS x, lat AS y, ts, ts::DATE AS day FROM track_points"
)


def filter_tag_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all POIs tagged as restaurants, with no spatial filter."""
    return read_table(spark, data_dir, "pois").where(tags_contain(study.RESTAURANT_TAG))


FILTER_TAG_CONTAINS_SQL = f"SELECT * FROM pois WHERE {sql.IS_RESTAURANT}"


def filter_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fixes recorded Monday to Friday."""
    return read_table(spark, data_dir, "track_points").where(is_weekday())


FILTER_WEEKDAYS_SQL = f"SELECT * FROM track_points WHERE {sql.IS_WEEKDAY}"


def filter_month_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fixes recorded from February to June of any year."""
    return read_table(spark, data_dir, "track_points").where(in_months(*study.SEASON))


FILTER_MONTH_RANGE_SQL = f"SELECT * FROM track_points WHERE {sql.IN_SEASON}"


def filter_lines_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw trajectory lines for February to June, reading the month at a fixed character offset."""
    return lines_of_months(read_table(spark, data_dir, "track_lines"))


FILTER_LINES_BY_MONTH_SQL = EXTRACT_MONTH_LINES_SQL


def filter_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fixes recorded in 2008 and 2009."""
    return read_table(spark, data_dir, "track_points").where(in_years(study.YEARS))


FILTER_YEAR_SQL = "SELECT * FROM track_points WHERE year(ts) IN (2008, 2009)"


def filter_group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily segments that have more than one fix."""
    fixes = segments.segment_fixes(read_table(spark, data_dir, "track_points"))
    return (
        fixes.groupBy(*segments.SEGMENT_KEYS)
        .agg(F.count("*").alias("cnt"))
        .where("cnt > 1")
    )


FILTER_GROUP_SIZE_SQL = f"""
SELECT ts::DATE AS day, tid, oid, count(*) AS cnt FROM track_points WHERE {IN_SEGMENT} GROUP BY ALL HAVING cnt > 1
"""


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 10% of the raw trajectory lines, without writing the result."""
    return sampling.sample_exact(read_table(spark, data_dir, "track_lines"), "line_no")


def equi_join_using(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fixes at each daily segment's start time, including duplicates, to the segment's end time."""
    fixes = read_table(spark, data_dir, "track_points")
    segment_starts = segments.segment_time_bounds(fixes).withColumnRenamed(
        "first_ts", "ts"
    )
    return skew.join(
        fixes, workspace.checkpoint(segment_starts), ["tid", "oid", "ts"]
    ).select(*FIX_COLUMNS, "last_ts")


EQUI_JOIN_USING_SQL = f"""
SELECT *, max(ts) OVER segment AS last_ts FROM track_points WHERE {IN_SEGMENT}
WINDOW segment AS (PARTITION BY ts::DATE, tid, oid) QUALIFY ts = min(ts) OVER segment
"""


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct weekday positions per month and trajectory."""
    return weekday_positions(read_table(spark, data_dir, "track_points"))


DISTINCT_ROWS_SQL = f"""
SELECT DISTINCT year(ts)::INT AS year, month(ts)::INT AS month, tid, oid, lon, lat
FROM track_points WHERE {sql.IS_WEEKDAY} AND {sql.HAS_VALID_COORDS}
"""


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fixes per object and month."""
    fixes = read_table(spark, data_dir, "track_points").withColumns(year_and_month())
    return fixes.groupBy("oid", "year", "month").agg(F.count("*").alias("cnt"))


GROUP_COUNT_SQL = """
SELECT oid, year(ts)::INT AS year, month(ts)::INT AS month, count(*) AS cnt FROM track_points GROUP BY ALL
"""


def distinct_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active trajectories per date and hour, with no spatial filter."""
    return trajectories_per_hour(read_table(spark, data_dir, "track_points"))


DISTINCT_PER_HOUR_SQL = """
SELECT ts::DATE AS day, hour(ts)::INT AS hour, count(DISTINCT tid) AS n_trajectories
FROM track_points WHERE ts IS NOT NULL GROUP BY ALL
"""


def avg_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average number of active trajectories per hour of day, with no spatial filter."""
    return average_by_hour_of_day(distinct_per_hour(spark, data_dir))


AVG_BY_HOUR_OF_DAY_SQL = f"""
SELECT hour, floor(avg(n_trajectories) + 0.5)::INT AS avg_trajectories FROM ({DISTINCT_PER_HOUR_SQL}) GROUP BY hour
"""


def segment_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last timestamp of each daily segment."""
    return segments.segment_time_bounds(read_table(spark, data_dir, "track_points"))


SEGMENT_TIME_BOUNDS_SQL = f"""
SELECT ts::DATE AS day, tid, oid, min(ts) AS first_ts, max(ts) AS last_ts FROM track_points WHERE {IN_SEGMENT}
GROUP BY ALL
"""


def global_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all fixes, those in the study region, and the remainder."""
    total = F.count("*")
    matched = F.count_if(in_rectangle(study.REGION))
    fixes = read_table(spark, data_dir, "track_points")
    return fixes.agg(
        total.alias("total"), matched.alias("matched"), (total - matched).alias("rest")
    )


GLOBAL_COUNTS_SQL = f"""
SELECT count(*) AS total, count(*) FILTER ({sql.IN_REGION}) AS "matched", total - "matched" AS rest FROM track_points
"""


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all POIs sorted by id."""
    return read_table(spark, data_dir, "pois").orderBy("id")


SORT_ROWS_SQL = "SELECT * FROM pois ORDER BY id"


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 (object, month) pairs by fix count."""
    return ranking.top_k(
        group_count(spark, data_dir).dropna(),
        [F.desc("cnt"), "oid", "year", "month"],
        20,
    )


OBJECT_MONTHS = f"({GROUP_COUNT_SQL}) WHERE oid IS NOT NULL AND year IS NOT NULL"
TOP_K_SQL = (
    f"SELECT * FROM {OBJECT_MONTHS} ORDER BY cnt DESC, oid, year, month LIMIT 20"
)


def top_k_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 (object, month) pairs by fix count for each year."""
    monthly_counts = group_count(spark, data_dir).dropna()
    return ranking.top_k_per_group(
        monthly_counts, ["year"], [F.desc("cnt"), "oid", "month"], 10
    )


TOP_K_PER_YEAR_SQL = f"""
SELECT *, (row_number() OVER (PARTITION BY year ORDER BY cnt DESC, oid, month))::INT AS place
FROM {OBJECT_MONTHS} QUALIFY place <= 10
"""


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored fixes with the feed, keeping duplicates."""
    feed = read_table(spark, data_dir, "track_feed")
    return read_table(spark, data_dir, "track_points").unionByName(
        feed.select(*FIX_COLUMNS)
    )


UNION_ALL_SQL = (
    "SELECT * FROM track_points UNION ALL SELECT tid, oid, lon, lat, ts FROM track_feed"
)


def sql_over_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's average and peak daily trajectory count in the study region, using a SQL subquery."""
    query = """
        SELECT year(day) AS year, avg(n) AS mean_trajectories, max(n) AS peak_trajectories
        FROM (SELECT date(ts) AS day, count(DISTINCT tid) AS n FROM region_fixes WHERE ts IS NOT NULL GROUP BY day)
        GROUP BY year
    """
    return run_sql_on_view(
        search_rectangle(read_table(spark, data_dir, "track_points"), study.REGION),
        "region_fixes",
        query,
    )


SQL_OVER_VIEW_SQL = f"""
SELECT year(day)::INT AS year, avg(n) AS mean_trajectories, max(n) AS peak_trajectories
FROM (SELECT ts::DATE AS day, count(DISTINCT tid) AS n FROM track_points WHERE ts IS NOT NULL AND {sql.IN_REGION}
    GROUP BY day)
GROUP BY ALL
"""
