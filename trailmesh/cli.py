"""Command-line interface: ``python -m trailmesh JOB ARGUMENTS``."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from trailmesh import study, workspace
from trailmesh.functions.temporal import check_months
from trailmesh.geometry import Circle, Rectangle, check_radius
from trailmesh.jobs import (
    adhoc,
    drawing,
    extracts,
    live,
    loading,
    maintenance,
    maps,
    reports,
    trip_search,
)
from trailmesh.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    job = arguments.pop("job")
    spark = start_session(
        f"trailmesh {arguments.pop('name')}",
        arguments.pop("master"),
        arguments.pop("partitions"),
    )
    try:
        with workspace.scope(spark):
            job(spark, **arguments)
    except (ValueError, FileNotFoundError) as exc:
        parser.exit(2, f"{parser.prog}: error: {exc}\n")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trailmesh", description="Analytics for GPS trajectories and POIs."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[4]; by default that of spark-submit",
    )
    parser.add_argument("--partitions", type=count, help="number of shuffle partitions")
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="JOB")

    def add_job(name: str, job: Callable, *arguments: str) -> None:
        summary = job.__doc__.splitlines()[0].replace("`", "")
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        for argument in arguments:
            subparser.add_argument(
                argument, **ARGUMENTS[argument.removeprefix("--").replace("-", "_")]
            )
        subparser.set_defaults(job=job)

    ranking_args = ("--top", "--from-table")
    storage_args = ("fixes", "pois", "fix_table", "poi_table")
    search_args = (
        "--region",
        "--circle",
        "--origin",
        "--destination",
        "--poi-position",
    )
    add_job(
        "pois-in-region",
        reports.report_tagged_pois,
        "pois",
        "output",
        "--region",
        "--tag",
        "--from-table",
    )
    add_job(
        "hourly-visitors",
        reports.report_hourly_visitors,
        "fixes",
        "output",
        "--circle",
        "--from-table",
    )
    add_job(
        "quadrant-transitions",
        reports.report_quadrant_transitions,
        "fixes",
        "output",
        "--region",
        "--from-table",
    )
    add_job(
        "densest-points",
        reports.report_densest_points,
        "fixes",
        "radius",
        "output",
        "--months",
        *ranking_args,
    )
    add_job(
        "popular-pois",
        popular_pois,
        "fixes",
        "pois",
        "radius",
        "outputs",
        "--years",
        *ranking_args,
    )
    add_job("store-tables", loading.store_by_location, *storage_args, "--n-files")
    add_job(
        "all-reports",
        reports.store_and_report,
        *storage_args,
        "radius",
        "output",
        "--n-files",
    )
    add_job("trip-table", trip_search.write_trip_table, "fix_table", "output")
    add_job(
        "search-trips",
        trip_search.search_trips,
        "trip_table",
        "poi_table",
        "radius",
        "output",
        *search_args,
    )
    add_job(
        "sample-lines", extracts.sample_file, "source", "output", "--one-in", "--seed"
    )
    add_job("extract-months", extracts.extract_months, "source", "output", "--months")
    add_job("tile-boxes", maps.tile_file, "n_tiles", "fixes", "output")
    add_job(
        "plot-raster", maps.rasterize_file, "shapes", "output", "--width", "--height"
    )
    add_job("draw-map", drawing.draw_map, "raster", "image")
    add_job("overview", maps.overview_file, "fixes", "output", "--n-tiles", "--seed")
    add_job("load-fixes", loading.load_fixes, "fixes", "table", "quarantine")
    add_job("load-pois", loading.load_pois, "pois", "table", "quarantine")
    add_job("cluster-fixes", loading.cluster_fixes, "fix_table", "output", "--n-files")
    add_job("cluster-pois", loading.cluster_pois, "poi_table", "output", "--n-files")
    add_job("merge-fixes", maintenance.merge_fixes, "fix_table", "stored", "--create")
    add_job("upsert-pois", maintenance.upsert_pois, "poi_table", "stored", "--create")
    add_job("export-pois", maintenance.export_pois, "stored", "output")
    add_job(
        "refresh-footfall",
        maintenance.refresh_footfall,
        "fix_table",
        "poi_table",
        "stored",
        "--create",
    )
    add_job(
        "sql",
        adhoc.ask_sql,
        "fixes",
        "statement",
        "output",
        "--region",
        "--circle",
        "--view",
        "--from-table",
    )
    add_job("query", adhoc.save_query, "query", "data_dir", "output")
    add_job(
        "stream",
        live.follow,
        "stream",
        "inbox",
        "folder",
        "--poi-table",
        "--files-per-batch",
        "--once",
    )
    return parser


def popular_pois(
    spark: SparkSession,
    outputs: Sequence[str],
    years: Sequence[int] = study.YEARS,
    **arguments,
) -> None:
    """Write each year's busiest POI-months to a separate output as ``id,cnt``, by descending count."""
    if len(set(years)) != len(years) or len(outputs) != len(years):
        raise ValueError(
            f"give one output for each of the distinct years {list(years)}"
        )
    reports.report_popular_pois(spark, outputs=dict(zip(years, outputs)), **arguments)


def count(text: str) -> int:
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


def radius(text: str) -> float:
    return check_radius(float(text))


def rectangle(text: str) -> Rectangle:
    return Rectangle(*map(float, text.split(",")))


def circle(text: str) -> Circle:
    return Circle(*map(float, text.split(",")))


def column_pair(text: str) -> tuple[str, str]:
    x, y = text.split(",")
    return x, y


def month_range(text: str) -> tuple[int, int]:
    first, last = map(int, text.split("-"))
    check_months(first, last)
    return first, last


# Each argument is passed to the job as a keyword of the same name. Omitted options use the job's default.
ARGUMENTS = {
    "fixes": {"help": "CSV file or folder of tid,oid,lon,lat,ts lines"},
    "pois": {"help": "CSV file or folder of id,tags,lon,lat lines"},
    "shapes": {"help": "text file or folder of x,y and x,y,w,h lines"},
    "source": {"help": "UTF-8 text file or folder"},
    "fix_table": {"help": "Parquet table of fixes"},
    "poi_table": {"help": "Parquet table of POIs, or of edits to them"},
    "raster": {"help": "output folder of plot-raster"},
    "image": {"help": "the .png file to write"},
    "stored": {"help": "folder of the table to keep current"},
    "create": {
        "action": "store_true",
        "help": "start the stored table afresh from this input",
    },
    "from_table": {
        "action": "store_true",
        "help": "read Parquet tables, such as those of store-tables, not CSV",
    },
    "trip_table": {
        "help": "Parquet table with a row per trip, such as that of trip-table"
    },
    "origin": {
        "type": column_pair,
        "help": "the columns of a trip's start (default from_lon,from_lat)",
    },
    "destination": {
        "type": column_pair,
        "help": "the columns of a trip's end (default to_lon,to_lat)",
    },
    "poi_position": {
        "type": column_pair,
        "help": "the columns of a POI's position (default lon,lat)",
    },
    "n_files": {"type": count, "help": "default: the number of shuffle partitions"},
    "output": {"help": "output folder; an earlier output is replaced"},
    "outputs": {"nargs": "+", "help": "one output folder per year"},
    "table": {"help": "folder for the Parquet table"},
    "quarantine": {"help": "folder for the bad lines"},
    "radius": {"type": radius, "help": "in metres"},
    "n_tiles": {"type": count, "help": "number of tiles"},
    "region": {
        "type": rectangle,
        "help": "write as --region=MIN_LON,MIN_LAT,MAX_LON,MAX_LAT",
    },
    "circle": {"type": circle, "help": "write as --circle=LON,LAT,RADIUS"},
    "tag": {"help": f"text to find in the tags (default {study.RESTAURANT_TAG})"},
    "months": {"type": month_range, "help": "first and last month (default 2-6)"},
    "years": {"type": int, "nargs": "+", "help": "default 2008 2009"},
    "top": {"type": count, "help": "length of the ranking"},
    "one_in": {"type": count, "help": "draw one line in this many (default 10)"},
    "seed": {"type": int, "help": "default 42"},
    "width": {"type": count, "help": "in pixels (default 960)"},
    "height": {"type": count, "help": "in pixels (default 720)"},
    "statement": {"help": "Spark SQL"},
    "view": {"help": "name under which the SQL sees the search result (default fixes)"},
    "query": {"help": "name of a function in trailmesh.plans"},
    "data_dir": {"help": "folder of Parquet tables"},
    "stream": {"choices": live.STREAMS},
    "inbox": {"help": "folder in which the input files land"},
    "folder": {"help": "folder for the job's tables and checkpoints"},
    "files_per_batch": {"type": count, "help": "the most files to take in one batch"},
    "once": {"action": "store_true", "help": "take what has landed, then stop"},
}
