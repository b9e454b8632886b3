"""Derived date, numeric and string columns used by the reports, each computed over a full table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmesh.functions import temporal
from trailmesh.functions.spatial import (
    bounds,
    box_centre,
    corner_and_size,
    has_valid_position,
)
from trailmesh.functions.text import (
    extract_month,
    parse_number,
    format_two_digits,
    remove_line_breaks,
)
from trailmesh.plans import sql
from trailmesh.sources.csv import to_csv_line
from trailmesh.sources.tables import read_table


def fn_day_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the abbreviated day-of-week name for each fix."""
    return read_table(spark, data_dir, "track_points").select(
        "tid", "ts", temporal.day_name().alias("day_name")
    )


FN_DAY_NAME_SQL = "SELECT tid, ts, strftime(ts, '%a') AS day_name FROM track_points"


def fn_hour_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each fix's timestamp as a date and hour label."""
    return read_table(spark, data_dir, "track_points").select(
        "tid", "ts", temporal.hour_label().alias("date_hour")
    )


FN_HOUR_BUCKET_SQL = (
    "SELECT tid, ts, strftime(ts, '%Y-%m-%d %H') AS date_hour FROM track_points"
)


def fn_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hour of day from each fix's timestamp."""
    return read_table(spark, data_dir, "track_points").select(
        "tid", "ts", F.hour("ts").alias("hour")
    )


FN_HOUR_OF_DAY_SQL = "SELECT tid, ts, hour(ts)::INT AS hour FROM track_points"


def fn_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year and month from each fix's timestamp."""
    return (
        read_table(spark, data_dir, "track_points")
        .select("tid", "ts")
        .withColumns(temporal.year_and_month())
    )


FN_YEAR_MONTH_SQL = (
    "SELECT tid, ts, year(ts)::INT AS year, month(ts)::INT AS month FROM track_points"
)


def fn_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date from each fix's timestamp."""
    return read_table(spark, data_dir, "track_points").select(
        "tid", "ts", temporal.day_of().alias("day")
    )


FN_TO_DATE_SQL = "SELECT tid, ts, ts::DATE AS day FROM track_points"


def fn_round_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each fix's coordinates half up to whole metres; values that cannot be cast to int become null."""
    rounded = [F.round(axis).try_cast("int").alias(axis) for axis in ("lon", "lat")]
    return read_table(spark, data_dir, "track_points").select("tid", "ts", *rounded)


FN_ROUND_TO_INT_SQL = """
SELECT tid, ts, try_cast(round(lon) AS INT) AS lon, try_cast(round(lat) AS INT) AS lat FROM track_points
"""


def fn_box_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the corner, size and centre of each trajectory's bounding box."""
    boxes = (
        read_table(spark, data_dir, "track_points")
        .where(has_valid_position())
        .groupBy("tid")
        .agg(*bounds())
    )
    return boxes.select("tid", *corner_and_size(), *box_centre())


FN_BOX_GEOMETRY_SQL = f"""
SELECT tid, min(lon) AS x, min(lat) AS y, max(lon) - x AS w, max(lat) - y AS h, x + w / 2 AS mid_x, y + h / 2 AS mid_y
FROM track_points WHERE {sql.HAS_VALID_COORDS} GROUP BY tid
"""


def fn_zero_pad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour of day, zero-padded to two digits, for each fix with a non-null timestamp."""
    fixes = (
        read_table(spark, data_dir, "track_points")
        .where("ts IS NOT NULL")
        .withColumn("hour", F.hour("ts"))
    )
    return fixes.select("tid", "ts", format_two_digits("hour").alias("hour"))


FN_ZERO_PAD_SQL = (
    "SELECT tid, ts, strftime(ts, '%H') AS hour FROM track_points WHERE ts IS NOT NULL"
)


def fn_timestamp_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each fix's timestamp as a string with second precision."""
    return read_table(spark, data_dir, "track_points").select(
        "tid", temporal.format_timestamp().alias("time_text")
    )


FN_TIMESTAMP_TEXT_SQL = (
    "SELECT tid, strftime(ts, '%Y-%m-%d %H:%M:%S') AS time_text FROM track_points"
)


def fn_format_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each POI's id and tags as a CSV line."""
    return read_table(spark, data_dir, "pois").select(
        to_csv_line("id", "tags").alias("record")
    )


FN_FORMAT_RECORD_SQL = r"""
SELECT concat(id, ',', IF(regexp_matches(tags, '^$|[,"]'), '"' || regexp_replace(tags, '["\\]', '\\\0', 'g') || '"',
    tags)) AS record
FROM pois
"""


def fn_parse_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the field count, coordinates and month from each raw trajectory line."""
    lines = read_table(spark, data_dir, "track_lines").withColumn(
        "raw_line", remove_line_breaks("raw_line")
    )
    return lines.withColumn("fields", F.split("raw_line", ",")).select(
        "line_no",
        F.size("fields").alias("n_fields"),
        parse_number("get(fields, 2)").alias("lon"),
        parse_number("get(fields, 3)").alias("lat"),
        extract_month("raw_line").alias("month"),
    )


FN_PARSE_RECORD_SQL = rf"""
SELECT line_no, len(f)::INT AS n_fields, {sql.number("f[3]")} AS lon, {sql.number("f[4]")} AS lat,
    try_cast(regexp_extract(line, '(\d\d).{{12}}$', 1) AS INT) AS month
FROM (SELECT line_no, regexp_replace(raw_line, '[\r\n]', '', 'g') AS line, string_split(line, ',') AS f
    FROM track_lines)
"""
