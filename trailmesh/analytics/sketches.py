"""Approximate queries over sketches and pre-aggregates that are much smaller than the raw fixes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmesh.analytics.flows import MAX_STEP_SECONDS
from trailmesh.functions.spatial import cell_centre, grid_cell, has_valid_position
from trailmesh.functions.temporal import is_weekday, year_and_month
from trailmesh.operators.area_join import join_areas
from trailmesh.operators.paths import build_paths, build_steps, filter_valid_fixes

# 2^13 HyperLogLog registers: at most 8 KB per sketch, with a standard error of 1.1%.
SKETCH_BITS = 13


def monthly_visitor_sketches(fixes: DataFrame, size: float = 1000.0) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the trajectory ids in each cell and month."""
    keys = grid_cell(size) | year_and_month()
    visits = filter_valid_fixes(fixes).withColumns(keys)
    return visits.groupBy(*keys).agg(
        F.hll_sketch_agg("tid", SKETCH_BITS).alias("sketch")
    )


def estimate_visitors(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge sketches to estimate distinct trajectories over any set of cells and months without double counting."""
    return sketches.groupBy(*by).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_trajectories")
    )


def speed_quantiles(
    fixes: DataFrame,
    percentiles: Sequence[int] = (50, 85, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate speed percentiles by weekday/weekend and hour, using mergeable summaries with bounded rank error."""
    steps = build_steps(build_paths(fixes)).where(F.col("seconds") <= MAX_STEP_SECONDS)
    speeds = F.percentile_approx(
        "speed", [p / 100 for p in percentiles], round(1 / rank_error)
    )
    return steps.groupBy(
        (~is_weekday()).alias("is_weekend"), F.hour("ts").alias("hour")
    ).agg(
        F.count("*").alias("n_steps"),
        *[speeds[index].alias(f"p{p}") for index, p in enumerate(percentiles)],
    )


def count_grid(fixes: DataFrame, size: float = 64.0) -> DataFrame:
    """Snap fixes to cell centres and count ``n_points`` per cell. The position error is at most ``size / sqrt(2)``."""
    return (
        fixes.where(has_valid_position())
        .groupBy(*cell_centre(size))
        .agg(F.count("*").alias("n_points"))
    )


def estimate_area_counts(areas: DataFrame, grid: DataFrame) -> DataFrame:
    """Estimate the fix count per area from the `count_grid` output. Only fixes near a border can be misassigned."""
    matched_cells = join_areas(grid, areas, merges={"n_points": np.add}).select(
        "area_id", "n_points"
    )
    counts = matched_cells.unionByName(areas.selectExpr("area_id", "0L AS n_points"))
    return counts.groupBy("area_id").agg(F.sum("n_points").alias("n_points"))
