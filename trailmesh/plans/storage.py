"""Raw file ingestion and incremental table updates. Tables are written to the shared directory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmesh import study
from trailmesh.jobs import loading
from trailmesh.jobs.maintenance import FixHistory, FootfallTable, PoiTable
from trailmesh.operators.search import search_circle, search_rectangle
from trailmesh.plans import sql
from trailmesh.sources.tables import read_table, table_path, restore_text_files
from trailmesh.workspace import new_folder_path

EDIT_BATCHES = 3


def load_track_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trajectory file into month-partitioned and quarantine tables. Return each line with its status."""
    fixes_path = restore_text_files(spark, data_dir, "track_lines")
    return loading.load_fixes(
        spark,
        fixes_path,
        new_folder_path(spark, "fixes"),
        new_folder_path(spark, "quarantine"),
    )


LOAD_TRACK_CSV_SQL = f"""
WITH {sql.CSV_FIXES}
SELECT * EXCLUDE f, CASE WHEN len(f) <> 5 THEN 'field_count'
    WHEN tid IS NULL OR oid IS NULL OR lon IS NULL OR lat IS NULL OR ts IS NULL THEN 'bad_value' ELSE 'ok' END AS status
FROM checked_fixes
"""


def load_poi_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the POI file into a table, quarantining invalid lines. Return each line with its status."""
    pois_path = restore_text_files(spark, data_dir, "poi_lines")
    return loading.load_pois(
        spark,
        pois_path,
        new_folder_path(spark, "pois"),
        new_folder_path(spark, "quarantine"),
    )


LOAD_POI_CSV_SQL = f"""
WITH {sql.CSV_POIS}
SELECT * EXCLUDE f, CASE WHEN len(f) <> 4 THEN 'field_count'
    WHEN id IS NULL OR lon IS NULL OR lat IS NULL THEN 'bad_value' ELSE 'ok' END AS status
FROM checked_pois
"""


def spatial_cluster_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fixes to a spatially clustered table, then count them overall, in the region and in the circle."""
    clustered_df = loading.cluster_fixes(
        spark, table_path(data_dir, "track_points"), new_folder_path(spark, "clustered")
    )
    search_results = {
        "all": clustered_df,
        "region": search_rectangle(clustered_df, study.REGION),
        "circle": search_circle(clustered_df, study.CENTRE),
    }
    count_dfs = [
        df.selectExpr(
            f"'{name}' AS search",
            "count(*) AS n_points",
            "count(DISTINCT tid) AS n_trajectories",
        )
        for name, df in search_results.items()
    ]
    return reduce(DataFrame.union, count_dfs)


SPATIAL_CLUSTER_WRITE_SQL = f"""
SELECT 'all' AS search, count(*) AS n_points, count(DISTINCT tid) AS n_trajectories FROM track_points
UNION ALL SELECT 'region', count(*), count(DISTINCT tid) FROM track_points WHERE {sql.IN_REGION}
UNION ALL SELECT 'circle', count(*), count(DISTINCT tid) FROM track_points WHERE {sql.IN_CENTRE}
"""


def merge_late_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the history table, one batch per arrival year, and return the resulting daily counts."""
    history_table = FixHistory(spark, new_folder_path(spark, "history"))
    history_table.create(read_table(spark, data_dir, "track_points"))
    feed_df = read_table(spark, data_dir, "track_feed")
    for (year,) in sorted(feed_df.select(F.year("received_ts")).distinct().collect()):
        history_table.merge(feed_df.where(F.year("received_ts") == year))
    return history_table.daily_counts()


MERGE_LATE_POINTS_SQL = f"""
WITH records AS (
    SELECT tid, oid, lon, lat, ts, bool_and(from_feed) AS is_added
    FROM (SELECT *, false AS from_feed FROM track_points UNION ALL SELECT tid, oid, lon, lat, ts, true FROM track_feed)
    WHERE tid IS NOT NULL AND oid IS NOT NULL AND ts IS NOT NULL AND {sql.HAS_VALID_COORDS} GROUP BY ALL)
SELECT ts::DATE AS day, count(*) AS n_points, count(*) FILTER (is_added) AS n_added,
    count(DISTINCT tid) AS n_trajectories
FROM records GROUP BY day
"""


def upsert_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all POI edits in batches, in arrival order, and return the updated table."""
    poi_table = PoiTable(spark, new_folder_path(spark, "register"))
    poi_table.create(read_table(spark, data_dir, "pois"))
    edits_df = read_table(spark, data_dir, "poi_edits")
    min_edit_no, max_edit_no = edits_df.agg(F.min("edit_no"), F.max("edit_no")).first()
    if min_edit_no is not None:
        batch_size = (max_edit_no - min_edit_no) // EDIT_BATCHES + 1
        for start in range(min_edit_no, max_edit_no + 1, batch_size):
            poi_table.apply(
                edits_df.where(
                    F.col("edit_no").between(
                        start, min(start + batch_size - 1, max_edit_no)
                    )
                )
            )
    return poi_table.current()


UPSERT_POIS_SQL = """
SELECT DISTINCT *, NULL::TIMESTAMP AS edited_ts FROM pois WHERE id NOT IN (SELECT id FROM poi_edits)
UNION ALL
SELECT id, tags, lon, lat, edited_ts FROM poi_edits
QUALIFY row_number() OVER (PARTITION BY id ORDER BY edited_ts DESC, edit_no DESC) = 1 AND NOT is_deleted
"""


def refresh_poi_footfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly footfall per POI before and after refreshing the stored counts with late-arriving fixes."""
    footfall_table = FootfallTable(
        spark, new_folder_path(spark, "footfall"), read_table(spark, data_dir, "pois")
    )
    footfall_table.create(read_table(spark, data_dir, "track_points"))
    footfall_table.refresh(read_table(spark, data_dir, "track_feed"))
    return footfall_table.current()


REFRESH_POI_FOOTFALL_SQL = f"""
WITH fixes AS (SELECT *, true AS was_stored FROM track_points UNION ALL SELECT tid, oid, lon, lat, ts, false
    FROM track_feed)
SELECT id, year(ts)::INT AS year, month(ts)::INT AS month,
    count(DISTINCT (tid, oid, f.lon, f.lat)) FILTER (was_stored) AS cnt_before,
    count(DISTINCT (tid, oid, f.lon, f.lat)) AS cnt_after
FROM fixes f JOIN pois p ON {sql.near("f.", "p.", 100)} WHERE {sql.IS_WEEKDAY} GROUP BY ALL
"""
