"""Distance joins, implemented as equi-joins on grid cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmesh import workspace
from trailmesh.functions.spatial import (
    POSITION_COLUMNS,
    MIN_CELL_SIZE,
    Position,
    coordinate_columns,
    cell_index,
    cell_key,
    explode_cell_range,
    double,
    has_valid_position,
    within,
)
from trailmesh.geometry import check_radius, with_rounding_margin
from trailmesh.operators import skew


def distance_join(
    left: DataFrame,
    right: DataFrame,
    radius: float,
    *,
    left_position: tuple[str, str] = POSITION_COLUMNS,
    right_position: tuple[str, str] = POSITION_COLUMNS,
    prefix: str = "other_",
    by: Sequence[str] = (),
    radii_per_cell: float = 1.0,
    together: Sequence[str] | None = None,
    left_is_costly: bool = False,
) -> DataFrame:
    """Join left and right rows that are at most `radius` apart and match on the `by` columns.

    Each side's position is a pair of column names. Conflicting right column names get the `prefix`.
    Duplicate rows produce duplicate matches, and rows without a valid position never match. Pass the
    smaller side as `right`.

    Left rows are keyed by their own cell and right rows are replicated to every cell in range, so each
    pair is produced exactly once. Larger cells mean less replication but more distance checks.
    """
    size = cell_size(radius, radii_per_cell)
    left_names = {name.lower() for name in left.columns}
    renames = {
        name: prefix + name
        for name in right.columns
        if name.lower() in left_names and name not in by
    }
    other_position = tuple(
        prefix + name if name.lower() in left_names else name for name in right_position
    )
    keyed = with_cell_key(left, size, left_position)
    replicated = explode_to_neighbor_cells(
        right.withColumnsRenamed(renames), radius, size, position=other_position
    )
    return join_cells(keyed, replicated, by, together, left_is_costly).where(
        within(left_position, other_position, radius)
    )


def join_cells(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    together: Sequence[str] | None,
    hosts_are_costly: bool,
) -> DataFrame:
    """Join on `by` and ``_cell``, broadcasting `right` if it is small enough.

    Otherwise use `skew.salted_join`, staging `left` first if it is expensive to recompute (`hosts_are_costly`).
    """
    join_keys = [*by, "_cell"]
    if skew.fits_broadcast(right):
        return left.join(F.broadcast(right), join_keys).drop("_cell")
    left = workspace.stage(left) if hosts_are_costly else left
    return skew.salted_join(left, right, join_keys, together=together).drop("_cell")


def distance_self_join(
    points: DataFrame, radius: float, by: Sequence[str] = ()
) -> DataFrame:
    """Self-join `points` with `distance_join`. Each row matches itself, and other pairs appear in both orders."""
    return distance_join(points, points, radius, by=by, radii_per_cell=4)


def prefilter_by_proximity(
    points: DataFrame, centres: DataFrame, radius: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return a superset of the `points` within `radius` of a centre, using a grid cell semi-join to avoid pairs.

    A centre applies only to points that match it on the integer `by` columns.
    """
    size = cell_size(radius, 2)
    cells = workspace.checkpoint(
        explode_to_neighbor_cells(centres, radius, size, *by).select("_cell").distinct()
    )
    return skew.join(
        points.withColumn("_cell", own_cell(size, *by)), cells, ["_cell"], "semi"
    ).drop("_cell")


def cell_size(radius: float, radii_per_cell: float = 1.0) -> float:
    return max(check_radius(radius) * radii_per_cell, MIN_CELL_SIZE)


def own_cell(
    size: float, *extra_indexes: Column | str, position: Position = POSITION_COLUMNS
) -> Column:
    """Return the ``_cell`` key of the cell that contains a row's position."""
    return cell_key(
        *(cell_index(axis, size) for axis in coordinate_columns(position)),
        *extra_indexes,
    )


def with_cell_key(
    points: DataFrame, size: float, position: Position = POSITION_COLUMNS
) -> DataFrame:
    return points.where(has_valid_position(position)).withColumn(
        "_cell", own_cell(size, position=position)
    )


def explode_to_neighbor_cells(
    points: DataFrame,
    radius: float,
    size: float,
    *extra_indexes: str,
    position: Position = POSITION_COLUMNS,
) -> DataFrame:
    """Replicate each row with a valid position to every ``_cell`` that may contain a point within `radius` of it.

    `extra_indexes` names columns with additional grid dimensions, which are included in the key and then dropped.
    """
    padded_radius, (x, y) = double(with_rounding_margin(radius)), coordinate_columns(
        position
    )
    return (
        points.where(has_valid_position(position))
        .withColumn(
            "_cx",
            explode_cell_range(
                f"{x} - {padded_radius}", f"{x} + {padded_radius}", size
            ),
        )
        .withColumn(
            "_cy",
            explode_cell_range(
                f"{y} - {padded_radius}", f"{y} + {padded_radius}", size
            ),
        )
        .withColumn("_cell", cell_key("_cx", "_cy", *extra_indexes))
        .drop("_cx", "_cy", *extra_indexes)
    )
