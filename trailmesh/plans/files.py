"""Standalone queries for each reader and writer. Writer queries read their output back and return it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmesh import study, workspace
from trailmesh.analytics.footfall import busiest_poi_months
from trailmesh.analytics.quadrants import count_transitions
from trailmesh.jobs.reports import TRANSITION_LABELS, write_yearly_rankings
from trailmesh.operators.search import search_rectangle
from trailmesh.operators.segments import segment_endpoints
from trailmesh.operators.tiling import bounding_boxes
from trailmesh.plans import sql
from trailmesh.sources import csv, text
from trailmesh.sources.tables import read_table, restore_text_files
from trailmesh.workspace import new_folder_path


def scan_trajectory_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trajectory CSV into typed rows, with nulls for malformed fields."""
    return csv.read_fixes(spark, restore_text_files(spark, data_dir, "track_lines"))


SCAN_TRAJECTORY_CSV_SQL = f"WITH {sql.CSV_FIXES} SELECT * FROM csv_fixes"


def scan_poi_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the POI CSV into typed rows, with tags unquoted."""
    return csv.read_pois(spark, restore_text_files(spark, data_dir, "poi_lines"))


SCAN_POI_CSV_SQL = f"WITH {sql.CSV_POIS} SELECT * FROM csv_pois"


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the non-empty lines of the trajectory file with their original line numbers."""
    path = new_folder_path(spark, "lines")
    text.write_lines(read_table(spark, data_dir, "track_lines"), path)
    return text.read_lines(spark, path, skip_empty=True)


SCAN_TEXT_LINES_SQL = """
SELECT row_number() OVER (ORDER BY line_no) AS line_no, raw_line FROM track_lines QUALIFY raw_line NOT IN ('', chr(13))
"""


def scan_points_and_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the points and bounding boxes of the map file into typed rows."""
    return text.read_points_and_boxes(
        spark, restore_text_files(spark, data_dir, "plot_lines")
    )


SCAN_POINTS_AND_BOXES_SQL = f"WITH {sql.SHAPES} SELECT * FROM shapes"


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the POI table as CSV, sorted by id. Empty tags are read back as null."""
    path = new_folder_path(spark, "pois")
    csv.write_csv(read_table(spark, data_dir, "pois").orderBy("id"), path)
    return csv.read_pois(spark, path)


SINK_CSV_SQL = "SELECT id, nullif(tags, '') AS tags, lon, lat FROM pois"


def sink_csv_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank (POI, month) pairs from the stored tables and write one ``id,cnt`` file per year."""
    path = new_folder_path(spark, "rankings")
    ranking = busiest_poi_months(
        read_table(spark, data_dir, "track_points"), read_table(spark, data_dir, "pois")
    )
    write_yearly_rankings(
        workspace.checkpoint(ranking),
        {year: f"{path}/year={year}" for year in study.YEARS},
    )
    return csv.read_csv(spark, path, "id BIGINT, cnt BIGINT, year INT")


SINK_CSV_BY_YEAR_SQL = f"WITH {sql.poi_ranking('track_points', 'pois')} SELECT id, cnt, year FROM poi_ranking"


def sink_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quadrant transition counts for the stored fixes as labelled text lines."""
    path = new_folder_path(spark, "report")
    counts = count_transitions(
        segment_endpoints(read_table(spark, data_dir, "track_points"))
    )
    text.write_report(counts, TRANSITION_LABELS, path)
    return text.read_lines(spark, path)


SINK_TEXT_REPORT_SQL = f"""
WITH {sql.transitions("track_points")}
SELECT 1::BIGINT AS line_no, 'In the same quadrant: ' || coalesce(sum(same), 0) AS raw_line FROM transitions
UNION ALL SELECT 2, 'In different quadrants: ' || coalesce(sum(different), 0) FROM transitions
"""


def sink_points_and_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a map file with the fixes in the study region, followed by their bounding box per object."""
    path = new_folder_path(spark, "map")
    points = search_rectangle(read_table(spark, data_dir, "track_points"), study.REGION)
    text.write_points_and_boxes(points, bounding_boxes(points, ["oid"]), path)
    return text.read_points_and_boxes(spark, path)


SINK_POINTS_AND_BOXES_SQL = f"""
WITH points AS (SELECT * FROM track_points WHERE {sql.IN_REGION})
SELECT 'point' AS kind, lon AS x, lat AS y, NULL AS w, NULL AS h FROM points
UNION ALL SELECT 'box', min(lon), min(lat), max(lon) - min(lon), max(lat) - min(lat) FROM points GROUP BY oid
"""


def sink_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archived trajectory lines as text, preserving content and order."""
    path = new_folder_path(spark, "lines")
    text.write_lines(read_table(spark, data_dir, "track_lines"), path)
    return spark.read.text(path, lineSep="\n").select(F.col("value").alias("raw_line"))


SINK_TEXT_LINES_SQL = "SELECT raw_line FROM track_lines"
