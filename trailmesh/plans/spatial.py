"""Range queries, distance joins, tiling and extents over the GPS fixes table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmesh import study, workspace
from trailmesh.functions.temporal import day_name, hour_label, in_months
from trailmesh.operators import density, raster, search, segments, tiling
from trailmesh.operators import distance_join as joins
from trailmesh.operators.sampling import sample_exact, sample_groups
from trailmesh.plans import sql
from trailmesh.sources.csv import parse_fixes
from trailmesh.sources.tables import get_line_positions, read_fixes_for_join, read_table


def range_rectangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fixes inside the study region."""
    return search.search_rectangle(
        read_table(spark, data_dir, "track_points"), study.REGION
    )


RANGE_RECTANGLE_SQL = f"SELECT * FROM track_points WHERE {sql.IN_REGION}"


def range_circle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fixes in the central circle, with their distance from its centre."""
    return search.search_circle(
        read_table(spark, data_dir, "track_points"), study.CENTRE
    )


RANGE_CIRCLE_SQL = f"SELECT *, {sql.CENTRE_DISTANCE} AS distance_m FROM track_points WHERE {sql.IN_CENTRE}"


def quadrant_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fix in the study region once per quadrant that contains it."""
    return search.label_quadrants(
        read_table(spark, data_dir, "track_points"), study.REGION
    )


QUADRANT_MEMBERSHIP_SQL = f"""
WITH {sql.QUADRANTS} SELECT track_points.*, quadrant FROM track_points JOIN quadrants ON {sql.IN_QUADRANT}
"""


def distance_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all (POI, fix) pairs at most 100 m apart."""
    fixes_df = read_fixes_for_join(spark, data_dir)
    pairs_df = joins.distance_join(
        fixes_df,
        read_table(spark, data_dir, "pois"),
        study.NEARBY_METRES,
        prefix="poi_",
    )
    return pairs_df.select("id", "tags", "poi_lon", "poi_lat", *fixes_df.columns)


DISTANCE_JOIN_SQL = f"""
SELECT id, tags, p.lon AS poi_lon, p.lat AS poi_lat, f.* FROM pois p JOIN track_points f ON {sql.near("f.", "p.", 100)}
"""


def distance_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ordered pairs of February-to-June fixes at most 10 m apart."""
    return joins.distance_self_join(
        read_fixes_for_join(spark, data_dir).where(in_months(*study.SEASON)), 10
    )


DISTANCE_SELF_JOIN_SQL = f"""
WITH season AS (SELECT * FROM track_points WHERE {sql.IN_SEASON})
SELECT a.*, b.tid AS other_tid, b.oid AS other_oid, b.lon AS other_lon, b.lat AS other_lat, b.ts AS other_ts
FROM season a JOIN season b ON {sql.near("a.", "b.", 10)}
"""


def neighbor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct record with its exact number of neighbours within 100 m."""
    return density.neighbor_counts(
        read_table(spark, data_dir, "track_points"), study.NEARBY_METRES
    )


NEIGHBOR_COUNT_SQL = sql.neighbor_counts("track_points")


def segment_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end points of each trajectory per day."""
    return segments.segment_endpoints(read_table(spark, data_dir, "track_points"))


SEGMENT_ENDPOINTS_SQL = f"WITH {sql.endpoints('track_points')} SELECT * FROM endpoints"


def segment_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time span and bounding box of each daily segment, for use as a search index."""
    return segments.segment_boxes(read_table(spark, data_dir, "track_points"))


SEGMENT_BOXES_SQL = f"""
SELECT ts::DATE AS day, tid, oid, count(*) AS n_points, min(ts) AS first_ts, max(ts) AS last_ts,
    min(lon) FILTER (located) AS x, min(lat) FILTER (located) AS y,
    max(lon) FILTER (located) - x AS w, max(lat) FILTER (located) - y AS h
FROM (SELECT *, {sql.HAS_VALID_COORDS} AS located FROM track_points)
WHERE tid IS NOT NULL AND oid IS NOT NULL AND ts IS NOT NULL GROUP BY day, tid, oid
"""


def padded_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map extent of all fixes, padded with a 5% margin."""
    return raster.padded_extent(read_table(spark, data_dir, "track_points"))


PADDED_EXTENT_SQL = f"WITH {sql.frame('track_points')} SELECT * FROM frame"


def density_raster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fixes per pixel in a 960x720 raster of their padded extent."""
    fixes_df = read_table(spark, data_dir, "track_points")
    return raster.pixel_counts(fixes_df, raster.padded_extent(fixes_df).first())


DENSITY_RASTER_SQL = f"WITH {sql.frame('track_points')} {sql.pixels('track_points')}"


def spatial_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each fix with valid coordinates to one of 16 compact, balanced tiles."""
    return tiling.assign_tiles(read_table(spark, data_dir, "track_points"))


def tile_mbrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounding boxes of 16 tiles over a 10% sample of trajectory lines, without intermediate files."""
    lines_df = read_table(spark, data_dir, "track_lines")
    sampled_line_numbers_df = sample_exact(
        workspace.checkpoint(get_line_positions(lines_df)), "place"
    )
    sampled_fixes_df = parse_fixes(
        lines_df.join(sampled_line_numbers_df, "line_no", "semi"), parse_times=False
    )
    tiled_df = tiling.assign_tiles(
        workspace.stage(sampled_fixes_df.select("lon", "lat"))
    )
    return tiling.bounding_boxes(tiled_df, ["tile_id"]).drop("n_points")


def bounding_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounding box of each object's fixes."""
    return tiling.bounding_boxes(read_table(spark, data_dir, "track_points"), ["oid"])


BOUNDING_BOX_SQL = f"""
SELECT oid, min(lon) AS x, min(lat) AS y, max(lon) - x AS w, max(lat) - y AS h, count(*) AS n_points
FROM track_points WHERE {sql.HAS_VALID_COORDS} GROUP BY oid
"""


def sample_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 10% of the trajectories and return all of their fixes."""
    return sample_groups(read_table(spark, data_dir, "track_points"), "tid")


def sql_visitors_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trajectories and objects in the central circle per date and hour, using SQL on the search results."""
    central_fixes_df = search.search_circle(
        read_table(spark, data_dir, "track_points"), study.CENTRE
    )
    query = """
        SELECT date_hour, day_name, count(DISTINCT tid) AS n_trajectories, count(DISTINCT oid) AS n_objects
        FROM central_fixes WHERE ts IS NOT NULL GROUP BY date_hour, day_name
    """
    return search.run_sql_on_view(
        central_fixes_df.withColumns(
            {"date_hour": hour_label(), "day_name": day_name()}
        ),
        "central_fixes",
        query,
    )


SQL_VISITORS_BY_HOUR_SQL = f"""
SELECT strftime(ts, '%Y-%m-%d %H') AS date_hour, strftime(ts, '%a') AS day_name,
    count(DISTINCT tid) AS n_trajectories, count(DISTINCT oid) AS n_objects
FROM track_points WHERE ts IS NOT NULL AND {sql.IN_CENTRE} GROUP BY ALL
"""
