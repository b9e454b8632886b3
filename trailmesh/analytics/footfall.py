"""Footfall metrics for points of interest (POIs), based on nearby fixes.

For metrics that need the individual visitors of each POI, a visitor's fixes in one small cell are joined
to the POIs as a single bounding box, and the pairs feed directly into a partial aggregation.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmesh import settings, study, workspace
from trailmesh.functions.spatial import (
    has_valid_position,
    min_squared_distance_to_box,
    max_squared_distance_to_box,
    within,
)
from trailmesh.functions.temporal import in_years, is_weekday, year_and_month
from trailmesh.geometry import with_rounding_margin
from trailmesh.operators import skew
from trailmesh.operators.combine import group_points_by_cell, explode_point_groups
from trailmesh.operators.density import count_within
from trailmesh.operators.distance_join import (
    cell_size,
    distance_join,
    with_cell_key,
    explode_to_neighbor_cells,
    join_cells,
)
from trailmesh.operators.paths import build_paths, build_steps
from trailmesh.operators.ranking import top_k_per_group, with_running_total
from trailmesh.sources.schemas import POI_COLUMNS

MONTH_COLUMNS = ("year", "month")
MONTHLY_POSITION_COLUMNS = (*MONTH_COLUMNS, "tid", "oid", "lon", "lat")
SITE_COLUMNS = ("poi_lon", "poi_lat")


def poi_sites(pois: DataFrame) -> DataFrame:
    """Return the distinct ``id``, ``lon``, ``lat`` rows with a valid position, checkpointed for reuse."""
    return workspace.checkpoint(
        pois.where(has_valid_position()).select("id", "lon", "lat").distinct()
    )


def flag_multi_site_ids(sites: DataFrame) -> DataFrame:
    """Add ``has_twin`` to the `poi_sites` output, true for ids with multiple sites. Checkpointed for reuse."""
    multi_site_ids = workspace.checkpoint(
        sites.groupBy("id").agg(F.expr("count(*) > 1 AS has_twin")).where("has_twin")
    )
    return workspace.checkpoint(
        skew.join(sites, multi_site_ids, ["id"], "left").fillna(False)
    )


def join_nearby_pois(
    points: DataFrame, sites: DataFrame, radius: float, **join_options
) -> DataFrame:
    """Join each point to all `sites` within `radius`, with the site coordinates in `SITE_COLUMNS`."""
    return distance_join(points, sites, radius, prefix="poi_", **join_options)


def join_visits_to_pois(
    points: DataFrame,
    sites: DataFrame,
    radii: Sequence[float],
    visitor_keys: Sequence[str],
    merge_funcs: Mapping[str, np.ufunc] | None = None,
    also: Sequence[str] = (),
) -> DataFrame:
    """Join like `join_nearby_pois` at the largest of the `radii`, pre-aggregating points by `visitor_keys`.

    A group from `group_points_by_cell` is exploded only if it straddles a radius boundary. Otherwise it is
    represented by one of its points, with values aggregated by `merge_funcs`. `also` lists the column
    prefixes of additional positions that must be in range too.
    """
    size = cell_size(max(radii))
    point_groups = group_points_by_cell(
        points.where(has_valid_position()), visitor_keys, size / 2, merge_funcs, also
    )
    site_cells = explode_to_neighbor_cells(sites, max(radii), size).withColumnsRenamed(
        dict(zip(("lon", "lat"), SITE_COLUMNS))
    )
    pairs = join_cells(
        with_cell_key(point_groups, size),
        site_cells,
        (),
        visitor_keys,
        hosts_are_costly=True,
    )
    min_dist_sq = min_squared_distance_to_box("clump_", SITE_COLUMNS)
    max_dist_sq = max_squared_distance_to_box("clump_", SITE_COLUMNS)
    squared_radii = [float(radius) * radius for radius in radii]
    is_uniform = reduce(
        operator.and_,
        [(max_dist_sq <= r_sq) | (min_dist_sq > r_sq) for r_sq in squared_radii],
    )
    pairs = explode_point_groups(
        pairs.where(min_dist_sq <= max(squared_radii)), is_uniform
    )
    return pairs.where(
        reduce(
            operator.and_,
            [within(prefix, SITE_COLUMNS, max(radii)) for prefix in ("", *also)],
        )
    )


def poi_visits(points: DataFrame, sites: DataFrame, radius: float) -> DataFrame:
    """Return the ``id`` of each `poi_sites` row in range of a point, with the point's non-coordinate columns.

    The result is deduplicated and materialized, with a bounded number of rows per task. Ids are joined
    last so that many ids at one position do not multiply the pairs.
    """
    visitor_keys = [name for name in points.columns if name not in ("lon", "lat")]
    locations = workspace.checkpoint(sites.drop("id").distinct())
    with settings.scale_partitions_for_pairs(
        points, _estimate_max_visits(points, locations, radius)
    ):
        pairs = join_visits_to_pois(points, locations, [radius], visitor_keys)
        visits = workspace.stage(pairs.select(*SITE_COLUMNS, *visitor_keys).distinct())
    with settings.scale_partitions_for_pairs(visits, visits.count()):
        return workspace.stage(
            skew.join(visits, sites.toDF("id", *SITE_COLUMNS), SITE_COLUMNS)
            .drop(*SITE_COLUMNS)
            .distinct()
        )


def _estimate_max_visits(points: DataFrame, locations: DataFrame, radius: float) -> int:
    """Return an upper bound on visits without building pairs: visitors times nearby locations, summed over cells."""
    size = cell_size(radius)
    visitor_counts = (
        with_cell_key(points, size)
        .drop("lon", "lat")
        .distinct()
        .groupBy("_cell")
        .agg(F.count("*").alias("n"))
    )
    location_counts = (
        explode_to_neighbor_cells(locations, radius, size).groupBy("_cell").count()
    )
    return (
        visitor_counts.join(location_counts, "_cell")
        .agg(F.sum(F.col("n") * F.col("count")))
        .first()[0]
        or 0
    )


def weekday_positions(fixes: DataFrame) -> DataFrame:
    """Return distinct weekday `MONTHLY_POSITION_COLUMNS` rows, so stationary fixes count once per month."""
    return (
        fixes.where(is_weekday() & has_valid_position())
        .withColumns(year_and_month())
        .select(*MONTHLY_POSITION_COLUMNS)
        .distinct()
    )


def busiest_poi_months(
    fixes: DataFrame,
    pois: DataFrame,
    radius: float = study.NEARBY_METRES,
    years: Sequence[int] = study.YEARS,
    k: int = 10,
) -> DataFrame:
    """Return each year's top `k` POI-months by `weekday_positions` in range, with the rank in ``place``.

    A POI is identified by id and position, so an id can appear several times. Rows of a POI with
    different tags each contribute to its count.
    """
    sites = (
        pois.select(*POI_COLUMNS)
        .distinct()
        .groupBy("id", "lon", "lat")
        .agg(F.count("*").alias("variants"))
    )
    positions = weekday_positions(fixes.where(in_years(years)))
    counts = _monthly_counts(
        positions, workspace.checkpoint(sites), radius, positions_are_costly=True
    )
    counts = counts.withColumn("cnt", F.expr("variants * n_points"))
    ranked = top_k_per_group(
        counts, ["year"], [F.desc("cnt"), "id", "month", "lon", "lat"], k
    )
    return ranked.select("year", "place", "month", "id", "cnt")


def monthly_footfall(
    positions: DataFrame, sites: DataFrame, radius: float = study.NEARBY_METRES
) -> DataFrame:
    """Count the `weekday_positions` in range of any of an id's `poi_sites`, as ``cnt`` per ``id`` and month.

    `positions` is scanned more than once, so pass a materialized table rather than an expensive plan.
    """
    # Only a multi-site id can match the same position twice, so only its pairs need deduplication.
    sites = sites if "has_twin" in sites.columns else flag_multi_site_ids(sites)
    single_site_counts = _monthly_counts(
        positions, sites.where("NOT has_twin"), radius
    ).select("id", *MONTH_COLUMNS, "n_points")
    multi_site_pairs = join_nearby_pois(
        positions, sites.where("has_twin"), radius, radii_per_cell=4
    ).select("id", *MONTHLY_POSITION_COLUMNS)
    return single_site_counts.union(
        multi_site_pairs.distinct().groupBy("id", *MONTH_COLUMNS).count()
    ).withColumnRenamed("n_points", "cnt")


def find_affected_locations(
    positions: DataFrame, sites: DataFrame, radius: float
) -> DataFrame:
    """Return the locations to recount per month: the `positions`, plus all sites of any multi-site id in range.

    Every site of an affected id is within `radius` of a returned location. `sites` comes from `flag_multi_site_ids`.
    """
    locations = positions.select(*MONTH_COLUMNS, "lon", "lat")
    multi_site_pois = sites.where("has_twin")
    affected = workspace.checkpoint(
        join_nearby_pois(locations, multi_site_pois, radius, radii_per_cell=4)
        .select("id", *MONTH_COLUMNS)
        .distinct()
    )
    return locations.union(
        skew.join(multi_site_pois, affected, ["id"]).select(locations.columns)
    )


def _monthly_counts(
    positions: DataFrame,
    sites: DataFrame,
    radius: float,
    positions_are_costly: bool = False,
) -> DataFrame:
    """Count the positions in range as ``n_points`` per distinct site and month, omitting zero counts.

    The distance join is used only in cells with few sites, which bounds the fan-out per position.
    Sites in dense cells are counted without building pairs.
    """
    size = cell_size(radius)
    positions = positions.select(*MONTH_COLUMNS, "lon", "lat")
    site_cells = with_cell_key(sites, size)
    sites_per_cell = site_cells.groupBy("_cell").count()
    dense_cells = sites_per_cell.where(
        F.col("count") > math.isqrt(settings.get_group_split_threshold(sites))
    ).drop("count")

    def count_via_join(
        points: DataFrame, site_subset: DataFrame, is_costly: bool
    ) -> DataFrame:
        pairs = join_nearby_pois(
            points, site_subset, radius, left_is_costly=is_costly
        ).drop("lon", "lat")
        pairs = pairs.withColumnsRenamed(dict(zip(SITE_COLUMNS, ("lon", "lat"))))
        return pairs.groupBy(*sites.columns, *MONTH_COLUMNS).agg(
            F.count("*").alias("n_points")
        )

    if dense_cells.isEmpty():
        return count_via_join(positions, sites, positions_are_costly)
    positions = workspace.stage(positions) if positions_are_costly else positions
    dense_cells = workspace.checkpoint(dense_cells)
    nearby = skew.join(
        explode_to_neighbor_cells(positions, radius, size),
        dense_cells,
        ["_cell"],
        "semi",
    )
    nearby = workspace.stage(
        nearby.groupBy(nearby.columns).agg(F.count("*").alias("weight"))
    )
    site_months = skew.join(
        site_cells, nearby.select("_cell", *MONTH_COLUMNS).distinct(), ["_cell"]
    ).drop("_cell")
    dense_counts = count_within(
        workspace.stage(site_months),
        workspace.stage(nearby.drop("_cell").distinct()),
        radius,
        MONTH_COLUMNS,
    )
    sparse_sites = skew.join(site_cells, dense_cells, ["_cell"], "anti").drop("_cell")
    return count_via_join(positions, sparse_sites, is_costly=False).unionByName(
        dense_counts.where("n_points > 0")
    )


def compare_years(
    fixes: DataFrame,
    pois: DataFrame,
    radius: float = study.NEARBY_METRES,
    years: Sequence[int] = study.YEARS,
) -> DataFrame:
    """Count each id's distinct weekday visitors per year and across all `years`, ranked by the combined count."""
    points = fixes.where(in_years(years) & is_weekday() & F.isnotnull("oid"))
    points = points.selectExpr("oid", "year(ts) AS year", "lon", "lat")
    visits = poi_visits(points, poi_sites(pois), radius).groupBy("id", "oid")
    visits = visits.agg(
        *[F.expr(f"bool_or(year = {year}) AS in_{year}") for year in years]
    )
    counts = visits.unionByName(pois.select("id"), allowMissingColumns=True).groupBy(
        "id"
    )
    counts = workspace.checkpoint(
        counts.agg(
            *[F.count_if(f"in_{year}").alias(f"visitors_{year}") for year in years],
            F.count("oid").alias("visitors_combined"),
        )
    )
    ranks = with_running_total(
        counts.groupBy("visitors_combined").count(), "visitors_combined", "count"
    )
    ranks = ranks.selectExpr("visitors_combined", "total - before - count + 1 AS place")
    return skew.join(counts, workspace.checkpoint(ranks), ["visitors_combined"]).select(
        *counts.columns, "place"
    )


def count_by_radius(
    fixes: DataFrame, pois: DataFrame, radii: Sequence[int] = (25, 50, 100, 200)
) -> DataFrame:
    """Count fixes and distinct trajectories per POI site and radius, using a single join at the largest radius."""
    sites = poi_sites(pois)
    points = fixes.selectExpr("tid", "lon", "lat", "1L AS n")
    pairs = join_visits_to_pois(
        points, sites.drop("id").distinct(), radii, ["tid"], {"n": np.add}
    )
    count_exprs = [
        F.sum(F.when(within("", SITE_COLUMNS, r), F.col("n")).otherwise(0)).alias(
            f"within_{r}"
        )
        for r in radii
    ]
    per_trip = pairs.groupBy(*SITE_COLUMNS, "tid").agg(*count_exprs)
    per_site = per_trip.groupBy(*SITE_COLUMNS).agg(
        *[F.expr(f"sum(within_{r}) AS points_{r}") for r in radii],
        *[
            F.expr(f"count_if(within_{r} > 0 AND tid IS NOT NULL) AS trips_{r}")
            for r in radii
        ],
    )
    stack_args = ", ".join(
        f"{r}, coalesce(points_{r}, 0), coalesce(trips_{r}, 0)" for r in radii
    )
    return _join_site_metrics(sites, per_site, "left").selectExpr(
        "id",
        "lon",
        "lat",
        f"stack({len(radii)}, {stack_args}) AS (radius, n_points, n_trajectories)",
    )


def dwell_times(
    fixes: DataFrame,
    pois: DataFrame,
    radius: float = study.NEARBY_METRES,
    max_gap: float = 300,
) -> DataFrame:
    """Compute dwell time per POI site from steps of at most `max_gap` seconds with both endpoints in range."""
    sites = poi_sites(pois)
    steps = build_steps(build_paths(fixes))
    steps = steps.where(
        (F.col("seconds") <= max_gap)
        & (F.col("metres") <= with_rounding_margin(2 * radius))
    )
    steps = steps.select("tid", "lon", "lat", "next_lon", "next_lat", "seconds")
    pairs = join_visits_to_pois(
        steps,
        sites.drop("id").distinct(),
        [radius],
        ["tid"],
        {"seconds": np.add},
        also=["next_"],
    )
    per_trip = pairs.groupBy(*SITE_COLUMNS, "tid").agg(
        F.sum("seconds").alias("seconds")
    )
    per_site = per_trip.groupBy(*SITE_COLUMNS).agg(
        F.sum("seconds").alias("dwell_seconds"),
        F.count("*").alias("n_trajectories"),
        F.max("seconds").alias("longest_seconds"),
    )
    return _join_site_metrics(sites, per_site, "inner")


def _join_site_metrics(sites: DataFrame, per_site: DataFrame, how: str) -> DataFrame:
    """Join metrics computed once per position back to every id at that position."""
    metrics = workspace.checkpoint(
        per_site.withColumnsRenamed(dict(zip(SITE_COLUMNS, ("lon", "lat"))))
    )
    return skew.join(sites, metrics, ["lon", "lat"], how).select("id", *metrics.columns)
