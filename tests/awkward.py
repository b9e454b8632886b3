"""Small synthetic tables covering the edge cases that the schemas allow.

The data is skewed: one trajectory has a third of the fixes and one record is heavily duplicated. Trips cross
the origin, quadrant boundaries, midnight and a DST gap. Some timestamps have fractional seconds.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from trailmesh.sources.tables import SCHEMAS
from trailmesh.study import CENTRE, REGION

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
EDGE_CASE_POSITIONS = [
    (0.0, 0.0),
    (REGION.mid_lon, REGION.mid_lat),
    (REGION.min_lon, REGION.max_lat),
    (CENTRE.lon + CENTRE.radius, CENTRE.lat),
]
EDGE_CASE_TIMESTAMPS = [
    datetime(2008, 2, 29, 23, 45),
    datetime(2009, 3, 8, 1, 50),
    datetime(2009, 12, 31, 23, 50),
    datetime(1969, 12, 31, 23, 50),
]
BAD_NUMBERS = [None, math.nan, math.inf, -math.inf]
TAGS = [
    "amenity=restaurant,name=Élan",
    'name= ÉLAN ,amenity=restaurant;bar,note="a=b"',
    " disused:amenity=restaurant ",
    "amenity=Restaurant,name=,name=late",
    "old_name=Élan,=x,plain,empty=,name=咭剏🙂",
    "",
    None,
]


def write_table(output_dir: Path, table_name: str, rows: list[tuple]) -> None:
    fields = [column.split() for column in SCHEMAS[table_name].split(",")]
    columns = {
        column: pa.array([row[i] for row in rows], ARROW_TYPES[dtype])
        for i, (column, dtype) in enumerate(fields)
    }
    pq.write_table(pa.table(columns), output_dir / f"{table_name}.parquet")


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    fixes = _generate_fixes(rng)
    pois = _generate_pois(rng)
    delays = [0, 1, 20, 900, 2500, 3600, 3601, -1, 40 * 86400]
    feed = [
        (
            i,
            (fix[4] or EDGE_CASE_TIMESTAMPS[0]) + timedelta(seconds=rng.choice(delays)),
            *fix,
        )
        for i, fix in enumerate(_generate_fixes(rng) + fixes[:60])
    ]
    edits = [
        (
            3 * i,
            EDGE_CASE_TIMESTAMPS[0] + timedelta(hours=rng.randrange(3)),
            rng.random() < 0.3,
            rng.randrange(40, 70),
            *poi[1:],
        )
        for i, poi in enumerate(_generate_pois(rng))
    ]
    # Synthetic malformed input lines.
    malformed_lines = [
        "",
        "\r",
        "tid,oid,lon,lat,time",
        "7",
        "7,8\r",
        ",,,,",
        "1,2,3,4,2009-02-30 10:00:00",
        "1.5,x,?,4,2009-02-03",
        "~" * 3000,
    ]
    tables = {
        "track_points": fixes,
        "track_feed": feed + feed[:40],
        "trip_modes": [
            (rng.randrange(60), rng.choice(["walk", "bus", None])) for _ in range(50)
        ],
        "pois": pois,
        "poi_edits": edits,
        "search_areas": _generate_areas(rng),
        "track_lines": _build_line_rows(
            rng,
            [",".join(map(_format_csv_field, fix)) for fix in fixes] + malformed_lines,
        ),
        "poi_lines": _build_line_rows(
            rng,
            [",".join(map(_format_csv_field, poi)) for poi in pois]
            + malformed_lines
            + [f"n/a,{TAGS[2]},-324300,4461400"],
        ),
        "plot_lines": _build_line_rows(
            rng,
            [
                f"{_format_csv_field(fix[2])}, {_format_csv_field(fix[3])} "
                for fix in fixes
            ]
            + malformed_lines
            + ["1e3,-2.5E2,0,-1"],
        ),
    }
    for table_name, rows in tables.items():
        write_table(output_dir, table_name, rows)


def _generate_fixes(rng: random.Random) -> list[tuple]:
    """Generate random walks on a 10 m grid, so that many distances fall exactly on a threshold."""
    fixes = []
    for trip in range(90):
        tid, oid = (0, 7) if trip % 3 == 0 else (trip, rng.randrange(14))
        (lon, lat), ts = rng.choice(EDGE_CASE_POSITIONS), rng.choice(
            EDGE_CASE_TIMESTAMPS
        ) + timedelta(seconds=rng.choice([0, 60, 1200, 86400]))
        drift = rng.choice([0, 0, 0, 150])
        intervals = rng.choice([[60], [60], [0, 0.5, 30, 120, 300, 301, 1200, 1201]])
        for _ in range(rng.choice([1, 2, 14, 14, 30])):
            fixes.append((tid, oid, lon + 9000 * (rng.random() < 0.01), lat, ts))
            lon = lon + drift + 10 * rng.randint(-3, 3)
            lat = lat + 10 * rng.randint(-4, 4)
            ts += timedelta(seconds=rng.choice(intervals))
    for fix in rng.sample(fixes, 60):
        col_idx = rng.randrange(5)
        fixes.append(
            (
                *fix[:col_idx],
                rng.choice(BAD_NUMBERS) if col_idx in (2, 3) else None,
                *fix[col_idx + 1 :],
            )
        )
    fixes += (
        [fixes[5]] * 80
        + rng.sample(fixes, 40)
        + [(2**62, -(2**62), 1e12, -1e12, EDGE_CASE_TIMESTAMPS[0])]
    )
    rng.shuffle(fixes)
    return fixes


def _generate_pois(rng: random.Random) -> list[tuple]:
    pois = []
    for _ in range(90):
        lon, lat = (
            coord + 20 * rng.randint(-6, 6) for coord in rng.choice(EDGE_CASE_POSITIONS)
        )
        pois.append(
            (
                rng.randrange(60),
                rng.choice(TAGS),
                rng.choice(BAD_NUMBERS) if rng.random() < 0.1 else lon,
                lat,
            )
        )
    return (
        pois
        + pois[:15]
        + [(2**40 + i, TAGS[0], *EDGE_CASE_POSITIONS[1]) for i in range(8)]
    )


def _generate_areas(rng: random.Random) -> list[tuple]:
    areas = [("triangle", -10.0, -10.0, 10.0, 10.0, 0.0, 0.0, 10.0)]
    for size in [0.0, 50.0, 100.0, 300.0, 5000.0, 1e7, 1e13, -50.0, *BAD_NUMBERS]:
        lon, lat = rng.choice(EDGE_CASE_POSITIONS)
        areas.append(("circle", None, None, None, None, lon, lat, size))
        areas.append(
            (
                "rectangle",
                lon,
                lat - 40,
                None if size is None else lon + size,
                lat + 40,
                None,
                None,
                None,
            )
        )
    return [(area_id, *area) for area_id, area in enumerate(areas)]


def _format_csv_field(value: object) -> str:
    text = "" if value is None else str(value)
    if isinstance(value, float):
        return text.replace("nan", "NaN").replace("inf", "Infinity")
    return '"' + text.replace('"', '\\"') + '"' if "," in text or '"' in text else text


def _build_line_rows(rng: random.Random, lines: list[str]) -> list[tuple]:
    suffixes = [""] * 8 + ["\r", ",extra"]
    return [
        (5 * i, line + rng.choice(suffixes) * (len(line) > 20))
        for i, line in enumerate(lines)
    ]
