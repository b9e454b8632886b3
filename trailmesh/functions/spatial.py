"""Planar geometry as column expressions.

Boundaries are inclusive and distance is Euclidean. Null, NaN and infinite coordinates match no shape.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailmesh.functions.text import quoted
from trailmesh.geometry import Circle, Rectangle

# Coordinates are clamped to this limit, far beyond any real map, so cell index arithmetic cannot overflow.
GRID_LIMIT = 2.0**50
MIN_CELL_SIZE = 2.0**-10

# A pair of coordinate column names, or a prefix for the ``lon`` and ``lat`` columns.
Position = tuple[str, str] | str
POSITION_COLUMNS = ("lon", "lat")


def coordinate_columns(position: Position) -> list[str]:
    """Return the two column names of a position, quoted for SQL."""
    names = (
        [position + axis for axis in POSITION_COLUMNS]
        if isinstance(position, str)
        else position
    )
    return [quoted(name) for name in names]


def double(value: float) -> str:
    """Format `value` as a SQL double literal; a bare ``1.5`` would be parsed as a decimal."""
    return f"({float(value)!r}D)"


def is_finite(*values: str) -> Column:
    return F.expr(" AND ".join(f"abs({value}) < double('inf')" for value in values))


def has_valid_position(position: Position = POSITION_COLUMNS) -> Column:
    """Return whether both coordinates are finite."""
    return is_finite(*coordinate_columns(position))


def squared_distance(left: Position, right: Position) -> Column:
    return _squared_length(
        *(
            f"{left_col} - {right_col}"
            for left_col, right_col in zip(
                coordinate_columns(left), coordinate_columns(right)
            )
        )
    )


def distance(left: Position, right: Position) -> Column:
    return F.sqrt(squared_distance(left, right))


def within(left: Position, right: Position, radius: float) -> Column:
    return squared_distance(left, right) <= float(radius) * radius


def squared_distance_to(
    lon: float, lat: float, position: Position = POSITION_COLUMNS
) -> Column:
    x, y = coordinate_columns(position)
    return _squared_length(f"{x} - {double(lon)}", f"{y} - {double(lat)}")


def _squared_length(dx: str, dy: str) -> Column:
    return F.expr(f"({dx}) * ({dx}) + ({dy}) * ({dy})")


def in_rectangle(rectangle: Rectangle, position: Position = POSITION_COLUMNS) -> Column:
    x, y = coordinate_columns(position)
    return F.expr(
        f"{x} >= {double(rectangle.min_lon)} AND {x} <= {double(rectangle.max_lon)} AND "
        f"{y} >= {double(rectangle.min_lat)} AND {y} <= {double(rectangle.max_lat)}"
    )


def in_circle(circle: Circle, position: Position = POSITION_COLUMNS) -> Column:
    """Return whether a position is within `circle`.

    The bounding box is also tested because, unlike the distance predicate, it can be pushed down to the scan.
    """
    is_within_radius = (
        squared_distance_to(circle.lon, circle.lat, position)
        <= float(circle.radius) * circle.radius
    )
    return in_rectangle(circle.bounds(), position) & is_within_radius


def cell_index(coordinate: str, cell_size: float | str) -> Column:
    """Return the grid cell index of a finite coordinate; `cell_size` may be a column name."""
    cell_size = cell_size if isinstance(cell_size, str) else double(cell_size)
    return F.expr(
        f"floor(greatest({double(-GRID_LIMIT)}, least({double(GRID_LIMIT)}, {coordinate})) / {cell_size})"
    )


def grid_cell(cell_size: float | str, prefix: str = "") -> dict[str, Column]:
    """Return the ``cx`` and ``cy`` indexes of the square cell containing a position, for ``withColumns``."""
    return {
        f"{prefix}cx": cell_index(f"{prefix}lon", cell_size),
        f"{prefix}cy": cell_index(f"{prefix}lat", cell_size),
    }


def cell_centre(cell_size: float, prefix: str = "") -> list[Column]:
    """Snap a position to its cell centre, aliased as ``lon`` and ``lat`` with the given `prefix`.

    Coordinates outside the grid are left unchanged.
    """
    return [
        F.coalesce(
            F.when(
                F.abs(axis) < GRID_LIMIT,
                (cell_index(axis, cell_size) + 0.5) * cell_size,
            ),
            axis,
        ).alias(prefix + axis)
        for axis in POSITION_COLUMNS
    ]


def explode_cell_range(
    min_coord: str, max_coord: str, cell_size: float | str
) -> Column:
    """Generate one row per cell index covering `min_coord` to `max_coord`, inclusive."""
    return F.explode(
        F.sequence(cell_index(min_coord, cell_size), cell_index(max_coord, cell_size))
    )


def cell_key(*indexes: Column | str) -> Column:
    """Pack the low bits of grid indexes into a single integer, which Spark hashes and sorts fastest.

    Keys can collide, though only for very distant cells, so follow up with an exact predicate.
    """
    bits = 64 // len(indexes)
    return reduce(
        lambda acc, part: acc.bitwiseOR(part),
        [
            F.shiftrightunsigned(F.shiftleft(index, 64 - bits), i * bits)
            for i, index in enumerate(indexes)
        ],
    )


def cell_label(prefix: str = "") -> Column:
    """Format a cell as a string, such as ``-645:8926``."""
    return F.expr(f"concat({prefix}cx, ':', {prefix}cy)")


def bounds(prefix: str = "") -> list[Column]:
    """Return a group's bounding box aggregates: ``min_lon``, ``min_lat``, ``max_lon`` and ``max_lat``."""
    return [
        F.expr(f"{agg_func}({axis}) AS {prefix}{agg_func}_{axis}")
        for agg_func in ("min", "max")
        for axis in ("lon", "lat")
    ]


def corner_and_size() -> list[Column]:
    """Convert a bounding box to its lower-left corner ``x``, ``y``, width ``w`` and height ``h``."""
    exprs = (
        "min_lon AS x",
        "min_lat AS y",
        "max_lon - min_lon AS w",
        "max_lat - min_lat AS h",
    )
    return [F.expr(expr) for expr in exprs]


def box_centre() -> list[Column]:
    return [
        F.expr("(min_lon + max_lon) / 2 AS mid_x"),
        F.expr("(min_lat + max_lat) / 2 AS mid_y"),
    ]


def min_squared_box_distance(left_prefix: str, right_prefix: str) -> Column:
    """Return the minimum squared distance between points of two bounding boxes."""
    gap = "greatest(0D, {0}min_{2} - {1}max_{2}, {1}min_{2} - {0}max_{2})"
    return _squared_length(
        gap.format(left_prefix, right_prefix, "lon"),
        gap.format(left_prefix, right_prefix, "lat"),
    )


def max_squared_box_distance(left_prefix: str, right_prefix: str) -> Column:
    """Return the maximum squared distance between points of two bounding boxes."""
    span = "greatest({0}max_{2} - {1}min_{2}, {1}max_{2} - {0}min_{2})"
    return _squared_length(
        span.format(left_prefix, right_prefix, "lon"),
        span.format(left_prefix, right_prefix, "lat"),
    )


def min_squared_distance_to_box(
    box_prefix: str, position: Position = POSITION_COLUMNS
) -> Column:
    """Return the squared distance from a position to the nearest point of a bounding box."""
    gap = "greatest(0D, {0}min_{1} - {2}, {2} - {0}max_{1})"
    return _squared_length(
        *(
            gap.format(box_prefix, *names)
            for names in zip(POSITION_COLUMNS, coordinate_columns(position))
        )
    )


def max_squared_distance_to_box(
    box_prefix: str, position: Position = POSITION_COLUMNS
) -> Column:
    """Return the squared distance from a position to the farthest corner of a bounding box."""
    span = "greatest({0}max_{1} - {2}, {2} - {0}min_{1})"
    return _squared_length(
        *(
            span.format(box_prefix, *names)
            for names in zip(POSITION_COLUMNS, coordinate_columns(position))
        )
    )
