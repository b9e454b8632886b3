"""Fragments shared by the reference SQL queries. They favour readability over performance."""

IN_REGION = "lon BETWEEN -339220 AND -309375 AND lat BETWEEN 4444725 AND 4478070"
CENTRE_DISTANCE = "sqrt((lon + 322357) ** 2 + (lat - 4463408) ** 2)"
IN_CENTRE = f"{CENTRE_DISTANCE} <= 2000"
HAS_VALID_COORDS = "isfinite(lon) AND isfinite(lat)"
IS_WEEKDAY = "isodow(ts) <= 5"
IN_SEASON = "month(ts) BETWEEN 2 AND 6"
IS_RESTAURANT = "contains(tags, 'amenity=restaurant')"
IS_ON_TIME = "received_ts BETWEEN ts AND ts + INTERVAL 3600 SECONDS"


def metres(left_prefix: str, right_prefix: str) -> str:
    """Build a distance expression for two positions, given their ``lon`` and ``lat`` column prefixes."""
    return f"sqrt(({left_prefix}lon - {right_prefix}lon) ** 2 + ({left_prefix}lat - {right_prefix}lat) ** 2)"


def near(left_prefix: str, right_prefix: str, radius: float) -> str:
    return (
        f"{left_prefix}lon BETWEEN {right_prefix}lon - {radius + 1} AND {right_prefix}lon + {radius + 1} "
        f"AND {left_prefix}lat BETWEEN {right_prefix}lat - {radius + 1} AND {right_prefix}lat + {radius + 1} "
        f"AND {metres(left_prefix, right_prefix)} <= {radius}"
    )


def cell(cell_size: int | str) -> str:
    return f"floor(lon / {cell_size})::BIGINT AS cx, floor(lat / {cell_size})::BIGINT AS cy"


def parse_integer(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN try_cast({field} AS BIGINT) END"


def number(field: str) -> str:
    cast_expr = f"try_cast(trim({field}, ' ' || chr(9) || chr(13)) AS DOUBLE)"
    return f"CASE WHEN isfinite({cast_expr}) THEN {cast_expr} END"


QUADRANTS = """quadrants(quadrant, west, south, east, north) AS (VALUES
    ('TL', -339220.0, 4461397.5, -324297.5, 4478070.0), ('TR', -324297.5, 4461397.5, -309375.0, 4478070.0),
    ('BL', -339220.0, 4444725.0, -324297.5, 4461397.5), ('BR', -324297.5, 4444725.0, -309375.0, 4461397.5))"""
IN_QUADRANT = "lon BETWEEN west AND east AND lat BETWEEN south AND north"

CSV_FIXES = rf"""fix_fields AS (
    SELECT string_split(regexp_replace(raw_line, '\r$', ''), ',') AS f
    FROM track_lines WHERE regexp_matches(raw_line, '\S')),
checked_fixes AS (
    SELECT {parse_integer("f[1]")} AS tid, {parse_integer("f[2]")} AS oid, {number("f[3]")} AS lon, {number("f[4]")} AS lat,
        CASE WHEN regexp_full_match(f[5], '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(f[5], '%Y-%m-%d %H:%M:%S') END AS ts,
        f
    FROM fix_fields),
csv_fixes AS (SELECT tid, oid, try_cast(f[3] AS DOUBLE) AS lon, try_cast(f[4] AS DOUBLE) AS lat, ts
    FROM checked_fixes)"""

CSV_POIS = rf"""poi_fields AS (
    SELECT regexp_extract_all(regexp_replace(raw_line, '\r$', '') || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1) AS f
    FROM poi_lines WHERE regexp_matches(raw_line, '\S')),
checked_pois AS (
    SELECT {parse_integer("f[1]")} AS id,
        nullif(CASE WHEN f[2] LIKE '"%"' THEN replace(f[2][2:-2], '\"', '"') ELSE f[2] END, '') AS tags,
        {number("f[3]")} AS lon, {number("f[4]")} AS lat, f
    FROM poi_fields),
csv_pois AS (SELECT id, tags, try_cast(f[3] AS DOUBLE) AS lon, try_cast(f[4] AS DOUBLE) AS lat FROM checked_pois)"""

SHAPES = f"""shape_fields AS (SELECT string_split(raw_line, ',') AS f FROM plot_lines),
shapes AS (
    SELECT IF(len(f) = 2, 'point', 'box') AS kind,
        {number("f[1]")} AS x, {number("f[2]")} AS y, {number("f[3]")} AS w, {number("f[4]")} AS h
    FROM shape_fields
    WHERE x IS NOT NULL AND y IS NOT NULL AND (len(f) = 2 OR (len(f) = 4 AND w IS NOT NULL AND h IS NOT NULL)))"""


def paths(source: str = "track_points") -> str:
    return f"""paths AS (
    SELECT tid, ts, lon, lat FROM {source} WHERE tid IS NOT NULL AND ts IS NOT NULL AND {HAS_VALID_COORDS}
    QUALIFY row_number() OVER (PARTITION BY tid, ts ORDER BY lon, lat) = 1)"""


PATHS = paths()
TRAJECTORY_WINDOW = "WINDOW along AS (PARTITION BY tid ORDER BY ts)"

STEPS = f"""{PATHS},
steps AS (
    SELECT *, epoch(next_ts - ts) AS seconds, {metres("", "next_")} AS metres, metres / seconds AS speed
    FROM (SELECT *, lead(ts) OVER along AS next_ts, lead(lon) OVER along AS next_lon, lead(lat) OVER along AS next_lat
          FROM paths {TRAJECTORY_WINDOW}))"""

ENDPOINTS = """ends AS (
    SELECT tid, count(*) AS n_points, min(ts) AS start_ts, max(ts) AS end_ts,
        arg_min(lon, ts) AS start_lon, arg_min(lat, ts) AS start_lat,
        arg_max(lon, ts) AS end_lon, arg_max(lat, ts) AS end_lat
    FROM paths GROUP BY tid)"""


def entries(cell_size: int) -> str:
    """Build a CTE of the cells visited by each trajectory in ``paths``, without consecutive duplicates."""
    return f"""entries AS (
    SELECT * FROM (SELECT tid, ts, {cell(cell_size)} FROM paths) {TRAJECTORY_WINDOW}
    QUALIFY [cx, cy] IS DISTINCT FROM lag([cx, cy]) OVER along)"""


def endpoints(source: str) -> str:
    return f"""endpoints AS (
    SELECT DISTINCT ts::DATE AS day, tid, oid, ts, lon, lat FROM {source}
    WHERE tid IS NOT NULL AND oid IS NOT NULL AND ts IS NOT NULL
    WINDOW segment AS (PARTITION BY ts::DATE, tid, oid)
    QUALIFY ts = min(ts) OVER segment OR ts = max(ts) OVER segment)"""


def transitions(source: str) -> str:
    """Build CTEs whose ``same`` and ``different`` columns sum to the two quadrant transition counts."""
    return f"""{QUADRANTS}, {endpoints(source)},
transitions AS (
    SELECT day, 0 AS same, 1 AS different FROM endpoints WHERE {IN_REGION} GROUP BY day, tid, oid HAVING count(*) > 1
    UNION ALL
    SELECT day, 1, -1 FROM endpoints JOIN quadrants ON {IN_QUADRANT}
    GROUP BY day, tid, oid, quadrant HAVING count(*) > 1)"""


def contacts(source: str) -> str:
    return f"""seen AS (SELECT oid, ts, lon, lat FROM {source} WHERE oid IS NOT NULL AND ts IS NOT NULL AND {HAS_VALID_COORDS}),
contacts AS (
    SELECT a.oid AS oid_a, b.oid AS oid_b, greatest(a.ts, b.ts) AS ts, {metres("a.", "b.")} AS metres
    FROM seen a JOIN seen b ON a.ts BETWEEN b.ts - INTERVAL 60 SECONDS AND b.ts + INTERVAL 60 SECONDS
    WHERE a.oid < b.oid AND metres <= 50)"""


def neighbor_counts(source: str) -> str:
    """Build a full SELECT that counts the pairs within 100 m, minus one, per record with valid coordinates."""
    return f"""SELECT a.tid, a.oid, a.lon, a.lat, a.ts, count(*) - 1 AS cnt
FROM {source} a JOIN {source} b ON {near("a.", "b.", 100)} GROUP BY ALL"""


def frame(source: str) -> str:
    return f"""frame AS (
    SELECT min(lon) - (max(lon) - min(lon)) * 0.05 AS x0, min(lat) - (max(lat) - min(lat)) * 0.05 AS y0,
        max(lon) + (max(lon) - min(lon)) * 0.05 AS x1, max(lat) + (max(lat) - min(lat)) * 0.05 AS y1
    FROM {source} WHERE {HAS_VALID_COORDS})"""


def pixels(source: str) -> str:
    """Build a full SELECT that counts points per pixel. Requires the `frame` CTE for the same source."""
    return f"""SELECT IF(x0 = x1, 0, floor((lon - x0) / (x1 - x0) * 960))::INT AS px,
    IF(y0 = y1, 0, floor((lat - y0) / (y1 - y0) * 720))::INT AS py, count(*) AS cnt
FROM {source}, frame WHERE {HAS_VALID_COORDS} GROUP BY ALL"""


def poi_ranking(fixes_table: str, pois_table: str) -> str:
    return f"""positions AS (
    SELECT DISTINCT year(ts)::INT AS year, month(ts)::INT AS month, tid, oid, lon, lat
    FROM {fixes_table} WHERE {IS_WEEKDAY} AND year(ts) IN (2008, 2009)),
poi_ranking AS (
    SELECT year,
        (row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, id NULLS FIRST, month, p.lon, p.lat))::INT
            AS place,
        month, id, count(*) AS cnt
    FROM positions f JOIN (SELECT DISTINCT * FROM {pois_table}) p ON {near("f.", "p.", 100)}
    GROUP BY year, month, id, p.lon, p.lat QUALIFY place <= 10)"""


def sessions(source: str) -> str:
    return f"""sessions AS (
    SELECT *, count(*) FILTER (is_first) OVER (PARTITION BY oid ORDER BY ts) AS session_no
    FROM (SELECT *, (epoch(ts - lag(ts) OVER (PARTITION BY oid ORDER BY ts)) <= 1200) IS NOT TRUE AS is_first
          FROM {source}))"""
