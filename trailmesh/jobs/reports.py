"""The five standard reports, written as CSV or text. Each returns the rows it wrote.

Reports read CSV files or, if `from_table` is set, the tables written by `store_by_location`.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmesh import study, workspace
from trailmesh.analytics.footfall import busiest_poi_months
from trailmesh.analytics.pois import find_tagged
from trailmesh.analytics.quadrants import count_transitions
from trailmesh.analytics.visitors import weekday_visitor_profile
from trailmesh.functions.temporal import in_months
from trailmesh.functions.text import format_two_digits
from trailmesh.geometry import Circle, Rectangle, check_radius
from trailmesh.jobs.arguments import check_paths
from trailmesh.jobs.loading import store_by_location
from trailmesh.operators.density import top_k_by_neighbor_count
from trailmesh.operators.segments import segment_endpoints
from trailmesh.sources import csv, schemas, text
from trailmesh.sources.clustered import read_fixes, read_pois

# Line labels for the quadrant report.
TRANSITION_LABELS = {
    "same_quadrant": "In the same quadrant",
    "different_quadrant": "In different quadrants",
}


def report_tagged_pois(
    spark: SparkSession,
    pois: str,
    output: str,
    region: Rectangle = study.REGION,
    tag: str = study.RESTAURANT_TAG,
    from_table: bool = False,
) -> DataFrame:
    """Write the POIs in `region` whose tags contain `tag`, as ``id,tags,lon,lat`` sorted by id."""
    check_paths(spark, [pois], [output])
    # A global sort samples its input first, so checkpoint it to avoid parsing the files twice.
    tagged_pois = workspace.checkpoint(
        find_tagged(read_pois(spark, pois, from_table), region, tag)
    )
    csv.write_csv(tagged_pois.orderBy("id", "lon", "lat", "tags"), output)
    return csv.read_pois(spark, output)


def report_hourly_visitors(
    spark: SparkSession,
    fixes: str,
    output: str,
    circle: Circle = study.CENTRE,
    from_table: bool = False,
) -> DataFrame:
    """Write the average number of weekday trajectories in `circle`, as ``HH,average`` sorted by hour."""
    check_paths(spark, [fixes], [output])
    profile = weekday_visitor_profile(read_fixes(spark, fixes, from_table), circle)
    sorted_profile = profile.repartition(1).sortWithinPartitions("hour")
    csv.write_csv(
        sorted_profile.select(format_two_digits("hour"), "avg_trajectories"), output
    )
    return csv.read_csv(spark, output, "hour INT, avg_trajectories INT")


def report_quadrant_transitions(
    spark: SparkSession,
    fixes: str,
    output: str,
    region: Rectangle = study.REGION,
    from_table: bool = False,
) -> DataFrame:
    """Write the counts of daily segments that start and end in the same quadrant and in different quadrants."""
    check_paths(spark, [fixes], [output])
    endpoints = segment_endpoints(read_fixes(spark, fixes, from_table))
    text.write_report(count_transitions(endpoints, region), TRANSITION_LABELS, output)
    return text.read_report(spark, TRANSITION_LABELS, output)


def report_densest_points(
    spark: SparkSession,
    fixes: str,
    radius: float,
    output: str,
    months: tuple[int, int] = study.SEASON,
    top: int = 20,
    from_table: bool = False,
) -> DataFrame:
    """Write the fixes with the most neighbours within `radius`, as ``tid,oid,lon,lat,ts,cnt`` by descending count."""
    check_radius(radius)
    check_paths(spark, [fixes], [output])
    season_fixes = workspace.stage(
        read_fixes(spark, fixes, from_table).where(in_months(*months))
    )
    csv.write_csv(top_k_by_neighbor_count(season_fixes, radius, top), output)
    return csv.read_csv(spark, output, f"{schemas.FIX}, cnt BIGINT")


def report_popular_pois(
    spark: SparkSession,
    fixes: str,
    pois: str,
    radius: float,
    outputs: Mapping[int, str],
    top: int = 10,
    from_table: bool = False,
) -> DataFrame:
    """Write each year's busiest POI-months to a separate output, as ``id,cnt`` by descending count."""
    check_radius(radius)
    if not outputs:
        raise ValueError("name an output for at least one year")
    check_paths(spark, [fixes, pois], list(outputs.values()))
    inputs = read_fixes(spark, fixes, from_table), read_pois(spark, pois, from_table)
    ranking = workspace.checkpoint(
        busiest_poi_months(*inputs, radius, list(outputs), top)
    )
    write_yearly_rankings(ranking, outputs)
    return ranking


def store_and_report(
    spark: SparkSession,
    fixes: str,
    pois: str,
    fix_table: str,
    poi_table: str,
    radius: float,
    output: str,
    n_files: int | None = None,
) -> dict[str, DataFrame]:
    """Load both CSV inputs into spatially clustered tables, then write all five reports from those tables."""
    check_radius(radius)
    single_output_reports = {
        "pois_in_region": partial(report_tagged_pois, spark, poi_table),
        "hourly_visitors": partial(report_hourly_visitors, spark, fix_table),
        "quadrant_transitions": partial(report_quadrant_transitions, spark, fix_table),
        "densest_points": partial(report_densest_points, spark, fix_table, radius),
    }
    yearly_paths = {year: f"{output}/popular_pois_{year}" for year in study.YEARS}
    outputs = [
        *(f"{output}/{name}" for name in single_output_reports),
        *yearly_paths.values(),
    ]
    check_paths(spark, [fixes, pois], [fix_table, poi_table, *outputs])
    store_by_location(spark, fixes, pois, fix_table, poi_table, n_files)
    results = {
        name: report(f"{output}/{name}", from_table=True)
        for name, report in single_output_reports.items()
    }
    return results | {
        "popular_pois": report_popular_pois(
            spark, fix_table, poi_table, radius, yearly_paths, from_table=True
        )
    }


def write_yearly_rankings(ranking: DataFrame, outputs: Mapping[int, str]) -> None:
    """Write a small top-k ranking as one ``id,cnt`` file per ``year``, sorted by ``place``."""
    for year, output in outputs.items():
        year_ranking = (
            ranking.where(F.col("year") == year)
            .coalesce(1)
            .sortWithinPartitions("place")
        )
        csv.write_csv(year_ranking.select("id", "cnt"), output)
