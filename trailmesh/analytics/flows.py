"""Flow analytics for movement between and through grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmesh import study
from trailmesh.analytics.trips import MAX_SPEED
from trailmesh.functions.spatial import cell_index, cell_label, grid_cell, in_circle
from trailmesh.functions.temporal import is_weekday
from trailmesh.geometry import Circle
from trailmesh.operators.lattice import communities, page_rank
from trailmesh.operators.medians import aggregate_with_median
from trailmesh.operators.paths import cell_moves, build_paths, build_steps, build_trips
from trailmesh.operators.reachability import earliest_arrivals

# Longer steps give an unreliable estimate of the speed at their start point.
MAX_STEP_SECONDS = 120


def build_od_matrix(fixes: DataFrame, cell_size_m: float = 1000.0) -> DataFrame:
    """Build the origin-destination matrix: trip count and median duration for each pair of cells."""
    cell_columns = {
        f"{prefix}_{index_col}": cell_index(f"{endpoint}_{axis}", cell_size_m)
        for prefix, endpoint in (("from", "start"), ("to", "end"))
        for index_col, axis in (("cx", "lon"), ("cy", "lat"))
    }
    trips = (
        build_trips(fixes).withColumns(cell_columns).select(*cell_columns, "seconds")
    )
    return aggregate_with_median(
        trips,
        list(cell_columns),
        "seconds",
        "median_seconds",
        F.count("*").alias("n_trips"),
    )


def weekday_speeds(fixes: DataFrame, cell_size_m: float = 500.0) -> DataFrame:
    """Compute the mean and median speed of plausible weekday steps by start cell and hour of day."""
    is_plausible = F.expr(f"seconds <= {MAX_STEP_SECONDS} AND speed <= {MAX_SPEED}")
    steps = build_steps(build_paths(fixes)).where(is_plausible & is_weekday())
    steps = steps.withColumns(grid_cell(cell_size_m)).selectExpr(
        "cx", "cy", "hour(ts) AS hour", "metres", "seconds", "speed"
    )
    extra_aggs = F.count("*").alias("n_steps"), F.expr(
        "sum(metres) / sum(seconds) AS mean_speed"
    )
    return aggregate_with_median(
        steps, ["cx", "cy", "hour"], "speed", "median_speed", *extra_aggs
    )


def build_movement_edges(fixes: DataFrame, cell_size_m: float) -> DataFrame:
    """Build directed edges between adjacent cells, with the number of moves as ``weight``."""
    return (
        cell_moves(build_paths(fixes), cell_size_m)
        .groupBy("cx", "cy", "next_cx", "next_cy")
        .agg(F.count("*").alias("weight"))
    )


def rank_cells(fixes: DataFrame, cell_size_m: float = 500.0) -> DataFrame:
    """Compute each cell's PageRank in the movement graph."""
    return page_rank(build_movement_edges(fixes, cell_size_m))


def find_districts(fixes: DataFrame, cell_size_m: float = 1000.0) -> DataFrame:
    """Use community detection to group cells into connected districts where most moves are internal."""
    return communities(build_movement_edges(fixes, cell_size_m)).withColumnRenamed(
        "community", "district_id"
    )


def travel_times(
    fixes: DataFrame, origin: Circle = study.CENTRE, cell_size_m: float = 1000.0
) -> DataFrame:
    """Compute the shortest travel time from the cells visited inside `origin` to every reachable cell.

    Each edge is weighted by the median time spent in its source cell before moving to its target cell.
    """
    paths = build_paths(fixes)
    edges = aggregate_with_median(
        cell_moves(paths, cell_size_m),
        ["cx", "cy", "next_cx", "next_cy"],
        "seconds",
        "duration",
    )
    edges = edges.select(
        cell_label().alias("a"),
        cell_label("next_").alias("b"),
        F.expr("double(NULL) AS departs"),
        "duration",
        F.expr("struct(shiftright(cx, 8), cy) AS locality"),
    )
    origin_fixes = paths.rows.where(in_circle(origin)).withColumns(
        grid_cell(cell_size_m)
    )
    sources = origin_fixes.select(cell_label().alias("node"), F.lit(0.0).alias("time"))
    return earliest_arrivals(edges, sources).selectExpr(
        "bigint(split_part(node, ':', 1)) AS cx",
        "bigint(split_part(node, ':', 2)) AS cy",
        "time AS travel_seconds",
    )
