"""Point of interest (POI) queries: tags, visitor counts and nearest-neighbour search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmesh.analytics import footfall, pois
from trailmesh.plans import sql
from trailmesh.sources.tables import read_fixes_for_join, read_table

SITES = (
    f"sites AS (SELECT DISTINCT id, lon, lat FROM pois WHERE {sql.HAS_VALID_COORDS})"
)


def poi_year_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each POI's weekday visitors in 2008 and 2009, and rank by distinct visitors across both years."""
    return footfall.compare_years(
        read_fixes_for_join(spark, data_dir), read_table(spark, data_dir, "pois")
    )


POI_YEAR_COMPARISON_SQL = f"""
WITH visits AS (
    SELECT id, oid, year(ts) AS year FROM pois p JOIN track_points f ON {sql.near("f.", "p.", 100)}
    WHERE {sql.IS_WEEKDAY} AND year IN (2008, 2009))
SELECT id, count(DISTINCT oid) FILTER (year = 2008) AS visitors_2008,
    count(DISTINCT oid) FILTER (year = 2009) AS visitors_2009, count(DISTINCT oid) AS visitors_combined,
    rank() OVER (ORDER BY count(DISTINCT oid) DESC) AS place
FROM (SELECT DISTINCT id FROM pois) LEFT JOIN visits USING (id) GROUP BY id
"""


def poi_radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fixes and distinct trajectories within 25, 50, 100 and 200 m of each POI."""
    return footfall.count_by_radius(
        read_fixes_for_join(spark, data_dir), read_table(spark, data_dir, "pois")
    )


POI_RADIUS_SWEEP_SQL = f"""
WITH {SITES},
pairs AS (
    SELECT p.*, tid, {sql.metres("f.", "p.")} AS metres FROM sites p
    LEFT JOIN track_points f ON {sql.near("f.", "p.", 200)})
SELECT id, lon, lat, radius, count(*) FILTER (metres <= radius) AS n_points,
    count(DISTINCT tid) FILTER (metres <= radius) AS n_trajectories
FROM (SELECT *, unnest([25, 50, 100, 200]) AS radius FROM pairs) GROUP BY ALL
"""


def poi_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell time near each POI, a metric that is not inflated by devices with high sampling rates."""
    return footfall.dwell_times(
        read_table(spark, data_dir, "track_points"), read_table(spark, data_dir, "pois")
    )


POI_DWELL_TIMES_SQL = f"""
WITH {sql.STEPS}, {SITES},
per_trip AS (
    SELECT p.*, tid, sum(seconds) AS seconds FROM sites p JOIN steps s ON {sql.near("s.", "p.", 100)}
    WHERE s.seconds <= 300 AND {sql.metres("s.next_", "p.")} <= 100 GROUP BY ALL)
SELECT id, lon, lat, sum(seconds) AS dwell_seconds, count(*) AS n_trajectories, max(seconds) AS longest_seconds
FROM per_trip GROUP BY ALL
"""


def nearest_poi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest POI to each recorded position, with no distance limit."""
    return pois.find_nearest_to_positions(
        read_table(spark, data_dir, "track_points"), read_table(spark, data_dir, "pois")
    )


NEAREST_POI_SQL = f"""
WITH {SITES}, positions AS (SELECT DISTINCT lon, lat FROM track_points WHERE {sql.HAS_VALID_COORDS})
SELECT lon, lat, best.id, best.distance_m FROM (
    SELECT f.lon, f.lat, min({{distance_m: {sql.metres("f.", "p.")}, id: id}}) AS best
    FROM positions f LEFT JOIN sites p ON true GROUP BY ALL)
"""


def restaurants_near_trip_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five restaurants nearest to each trajectory's destination."""
    return pois.find_nearest_to_destinations(
        read_table(spark, data_dir, "track_points"), read_table(spark, data_dir, "pois")
    )


RESTAURANTS_NEAR_TRIP_ENDS_SQL = f"""
WITH {sql.PATHS}, {sql.ENDPOINTS},
distances AS (
    SELECT tid, id, min({sql.metres("end_", "")}) AS distance_m
    FROM ends, pois WHERE {sql.HAS_VALID_COORDS} AND {sql.IS_RESTAURANT} GROUP BY ALL)
SELECT tid, (row_number() OVER (PARTITION BY tid ORDER BY distance_m, id))::INT AS place, id, distance_m
FROM distances QUALIFY place <= 5
"""


def poi_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count POIs per tag, overall and in the study region."""
    return pois.tag_catalogue(read_table(spark, data_dir, "pois"))


POI_TAG_COUNTS_SQL = f"""
SELECT trim(split_part(item, '=', 1), ' ') AS tag_key, trim(substring(item, instr(item, '=') + 1), ' ') AS tag_value,
    count(DISTINCT id) AS n_pois, count(DISTINCT id) FILTER ({sql.IN_REGION}) AS n_in_region
FROM (SELECT *, unnest(string_split(tags, ',')) AS item FROM pois)
WHERE contains(item, '=') AND tag_key <> '' GROUP BY ALL
"""


def duplicate_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate POIs: pairs with the same name and different ids within 50 m of each other."""
    return pois.find_likely_duplicates(read_table(spark, data_dir, "pois"))


DUPLICATE_POIS_SQL = f"""
WITH named AS (
    SELECT *, lower(trim([item[6:] FOR item IN string_split(tags, ',') IF starts_with(item, 'name=')][1], ' ')) AS name
    FROM pois)
SELECT a.id AS id_a, b.id AS id_b, min({sql.metres("a.", "b.")}) AS distance_m
FROM named a JOIN named b USING (name) WHERE name <> '' AND a.id < b.id AND {sql.metres("a.", "b.")} <= 50 GROUP BY ALL
"""


def poi_colocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of POI categories co-located within 100 m, with each category's participation ratio."""
    return pois.colocations(read_table(spark, data_dir, "pois"))


POI_COLOCATION_SQL = f"""
WITH items AS (SELECT id, lon, lat, unnest(string_split(tags, ',')) AS item FROM pois WHERE {sql.HAS_VALID_COORDS}),
places AS (
    SELECT DISTINCT id, lon, lat, key || '=' || value AS kind
    FROM (SELECT *, trim(split_part(item, '=', 1), ' ') AS key, trim(item[instr(item, '=') + 1:], ' ') AS value
          FROM items WHERE contains(item, '='))
    WHERE key IN ('amenity', 'highway', 'leisure', 'railway', 'shop', 'tourism') AND value <> ''),
shares AS (
    SELECT a.kind, b.kind AS other_kind, count(DISTINCT a.id) AS n_near,
        n_near / (SELECT count(DISTINCT id) FROM places WHERE kind = a.kind) AS share
    FROM places a JOIN places b ON {sql.near("a.", "b.", 100)} WHERE a.id <> b.id GROUP BY a.kind, b.kind)
SELECT a.*, least(a.share, b.share) AS participation
FROM shares a JOIN shares b ON a.kind = b.other_kind AND a.other_kind = b.kind
"""
