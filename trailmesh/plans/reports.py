"""File-to-file jobs that read the archived text files and write their output to the shared directory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmesh import study
from trailmesh.jobs import extracts, maps, reports
from trailmesh.plans import sql
from trailmesh.sources.tables import RestoredFile, restore_text_files
from trailmesh.workspace import new_folder_path


def pois_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the POI file to restaurants in the study region and write them as CSV, sorted by id."""
    return reports.report_tagged_pois(
        spark,
        restore_text_files(spark, data_dir, "poi_lines"),
        new_folder_path(spark, "restaurants"),
    )


POIS_IN_REGION_SQL = f"WITH {sql.CSV_POIS} SELECT * FROM csv_pois WHERE {sql.IN_REGION} AND {sql.IS_RESTAURANT}"


def hourly_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average number of weekday trajectories in the central circle per hour of day."""
    fixes_path = restore_text_files(spark, data_dir, "track_lines")
    return reports.report_hourly_visitors(
        spark, fixes_path, new_folder_path(spark, "visitors")
    )


HOURLY_VISITORS_SQL = f"""
WITH {sql.CSV_FIXES},
hourly AS (
    SELECT ts::DATE, hour(ts)::INT AS hour, count(DISTINCT tid) AS n
    FROM csv_fixes WHERE {sql.IS_WEEKDAY} AND {sql.IN_CENTRE} GROUP BY ALL)
SELECT hour, floor(avg(n) + 0.5)::INT AS avg_trajectories FROM hourly GROUP BY hour
"""


def quadrant_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the daily segments that start and end in the same quadrant versus different quadrants."""
    fixes_path = restore_text_files(spark, data_dir, "track_lines")
    return reports.report_quadrant_transitions(
        spark, fixes_path, new_folder_path(spark, "transitions")
    )


QUADRANT_TRANSITIONS_SQL = f"""
WITH {sql.CSV_FIXES}, {sql.transitions("csv_fixes")}
SELECT coalesce(sum(same), 0)::BIGINT AS same_quadrant, coalesce(sum(different), 0)::BIGINT AS different_quadrant
FROM transitions
"""


def densest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 February-to-June records with the most neighbours within 100 m."""
    fixes_path = restore_text_files(spark, data_dir, "track_lines")
    return reports.report_densest_points(
        spark, fixes_path, study.NEARBY_METRES, new_folder_path(spark, "densest")
    )


DENSEST_POINTS_SQL = f"""
WITH {sql.CSV_FIXES}, season AS (SELECT * FROM csv_fixes WHERE {sql.IN_SEASON})
{sql.neighbor_counts("season")}
ORDER BY cnt DESC, a.tid NULLS FIRST, a.oid NULLS FIRST, a.lon, a.lat, a.ts LIMIT 20
"""


def popular_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten (POI, month) pairs by weekday positions within 100 m, for each of 2008 and 2009."""
    fixes_path, pois_path = (
        restore_text_files(spark, data_dir, name)
        for name in ("track_lines", "poi_lines")
    )
    output_paths = {
        year: new_folder_path(spark, f"popular-{year}") for year in study.YEARS
    }
    return reports.report_popular_pois(
        spark, fixes_path, pois_path, study.NEARBY_METRES, output_paths
    )


POPULAR_POIS_SQL = f"""
WITH {sql.CSV_FIXES}, {sql.CSV_POIS}, {sql.poi_ranking("csv_fixes", "csv_pois")}
SELECT * FROM poi_ranking
"""


def tile_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the trajectory file into 16 balanced tiles and return each tile's bounding box and size."""
    return maps.tile_file(
        spark,
        16,
        restore_text_files(spark, data_dir, "track_lines"),
        new_folder_path(spark, "tiles"),
    )


def sample_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample exactly 10% of the trajectory file's lines and write them in input order."""
    restored_file = RestoredFile(spark, data_dir, "track_lines")
    return restored_file.with_archived_numbers(
        extracts.sample_file(
            spark, restored_file.path, new_folder_path(spark, "sample")
        )
    )


def extract_month_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the February-to-June lines from the trajectory file without parsing them."""
    restored_file = RestoredFile(spark, data_dir, "track_lines")
    return restored_file.with_archived_numbers(
        extracts.extract_months(
            spark, restored_file.path, new_folder_path(spark, "months")
        )
    )


EXTRACT_MONTH_LINES_SQL = r"""
SELECT line_no, line AS raw_line FROM (SELECT line_no, regexp_replace(raw_line, '[\r\n]', '', 'g') AS line
    FROM track_lines)
WHERE regexp_matches(line, '0[2-6].{12}$')
"""


def plot_raster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points per pixel in a 960x720 scatter map of the points-and-boxes file."""
    return maps.rasterize_file(
        spark,
        restore_text_files(spark, data_dir, "plot_lines"),
        new_folder_path(spark, "raster"),
    )


PLOT_RASTER_SQL = f"""
WITH {sql.SHAPES}, points AS (SELECT x AS lon, y AS lat FROM shapes WHERE kind = 'point'), {sql.frame("points")}
{sql.pixels("points")}
"""


def map_outline_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the box outline pixels of the `plot_raster` map, with the number of outlines on each pixel."""
    return maps.read_box_outlines(
        spark, restore_text_files(spark, data_dir, "plot_lines")
    )


MAP_OUTLINE_PIXELS_SQL = f"""
WITH {sql.SHAPES}, points AS (SELECT x AS lon, y AS lat FROM shapes WHERE kind = 'point'), {sql.frame("points")},
boxes AS (
    SELECT row_number() OVER () AS box,
        list_sort([IF(x0 = x1, 0, floor((edge - x0) / (x1 - x0) * 960)) FOR edge IN [x, x + w]]) AS xs,
        list_sort([IF(y0 = y1, 0, floor((edge - y0) / (y1 - y0) * 720)) FOR edge IN [y, y + h]]) AS ys
    FROM shapes, frame WHERE kind = 'box' AND x0 IS NOT NULL),
outlines AS (
    SELECT box, px, unnest(ys) AS py FROM boxes, range(960) columns(px) WHERE px BETWEEN xs[1] AND xs[2]
    UNION SELECT box, unnest(xs), py FROM boxes, range(720) rows(py) WHERE py BETWEEN ys[1] AND ys[2])
SELECT px::INT AS px, py::INT AS py, count(*) AS n_boxes
FROM outlines WHERE px BETWEEN 0 AND 959 AND py BETWEEN 0 AND 719 GROUP BY ALL
"""


def sampled_tile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the trajectory file, tile the sample and prepare its map. Return one row per tile."""
    return maps.overview_file(
        spark,
        RestoredFile(spark, data_dir, "track_lines").path,
        new_folder_path(spark, "overview"),
    )


REPORT_COLUMNS = (
    "report, id, tags, tid, oid, lon, lat, ts, hour, avg_trajectories, same_quadrant, different_quadrant, "
    "year, place, month, cnt"
)


def reports_from_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both files into spatially clustered tables, write the five reports from them and return their union."""
    input_paths = (
        restore_text_files(spark, data_dir, name)
        for name in ("track_lines", "poi_lines")
    )
    table_paths = (new_folder_path(spark, name) for name in ("fixes", "pois"))
    reports_by_name = reports.store_and_report(
        spark,
        *input_paths,
        *table_paths,
        study.NEARBY_METRES,
        new_folder_path(spark, "reports"),
    )
    report_dfs = [
        df.withColumn("report", F.lit(name)) for name, df in reports_by_name.items()
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), report_dfs
    )
    return combined_df.select(REPORT_COLUMNS.split(", "))


REPORTS_FROM_STORED_TABLES_SQL = f"""
SELECT {REPORT_COLUMNS} FROM (
    SELECT 'pois_in_region' AS report, * FROM ({POIS_IN_REGION_SQL})
    UNION ALL BY NAME SELECT 'hourly_visitors' AS report, * FROM ({HOURLY_VISITORS_SQL})
    UNION ALL BY NAME SELECT 'quadrant_transitions' AS report, * FROM ({QUADRANT_TRANSITIONS_SQL})
    UNION ALL BY NAME SELECT 'densest_points' AS report, * FROM ({DENSEST_POINTS_SQL})
    UNION ALL BY NAME SELECT 'popular_pois' AS report, * FROM ({POPULAR_POIS_SQL}))
"""
