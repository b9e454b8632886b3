"""Rasterisation for scatter maps: the map extent and per-pixel counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from trailmesh.functions.spatial import bounds, double, has_valid_position

# The map's size in pixels, and its margin as a fraction of each axis's range.
WIDTH, HEIGHT = 960, 720
MARGIN = 0.05


def padded_extent(points: DataFrame, margin: float = MARGIN) -> DataFrame:
    """Return the padded extent as one row of ``x0``, ``y0``, ``x1``, ``y1``, all null if no position is valid."""
    pad_x, pad_y = (
        f"(max_{axis} - min_{axis}) * {double(margin)}" for axis in ("lon", "lat")
    )
    extent = points.where(has_valid_position()).agg(*bounds())
    return extent.selectExpr(
        f"min_lon - {pad_x} AS x0",
        f"min_lat - {pad_y} AS y0",
        f"max_lon + {pad_x} AS x1",
        f"max_lat + {pad_y} AS y1",
    )


def pixel_counts(
    points: DataFrame, extent: Row, width: int = WIDTH, height: int = HEIGHT
) -> DataFrame:
    """Return ``px``, ``py`` and ``cnt`` for each occupied pixel, given the `extent` row from `padded_extent`."""
    px = F.least(pixel_index("lon", extent.x0, extent.x1, width), F.lit(width - 1))
    py = F.least(pixel_index("lat", extent.y0, extent.y1, height), F.lit(height - 1))
    return (
        points.where(has_valid_position())
        .groupBy(px.alias("px"), py.alias("py"))
        .agg(F.count("*").alias("cnt"))
    )


def outline_pixels(
    boxes: DataFrame, extent: Row, width: int = WIDTH, height: int = HEIGHT
) -> DataFrame:
    """Rasterise the borders of ``x``, ``y``, ``w``, ``h`` boxes to ``px``, ``py`` and ``n_boxes`` within `extent`.

    Each edge emits only a start and an end delta, and a running sum along each pixel row and column
    fills in the rest, so the cost per box is independent of its size. A null extent yields no pixels.
    """
    xs = [pixel_index(x, extent.x0, extent.x1, width) for x in ("x", "x + w")]
    ys = [pixel_index(y, extent.y0, extent.y1, height) for y in ("y", "y + h")]
    pixel_bounds = (
        bound_fn(*coords) for coords in (xs, ys) for bound_fn in (F.least, F.greatest)
    )
    boxes = boxes.where(F.lit(extent.x0 is not None)).select(*pixel_bounds)
    # To avoid double counting, corners belong to the horizontal edges and coincident edges are deduplicated.
    edges = boxes.toDF("west", "east", "south", "north").selectExpr(
        """stack(4, true, south, west, east, true, nullif(north, south), west, east,
        false, west, south + 1, north - 1, false, nullif(east, west), south + 1, north - 1)
        AS (level, line, first, last)"""
    )
    deltas = edges.where("line IS NOT NULL AND first <= last")
    deltas = deltas.selectExpr(
        "level", "line", "stack(2, first, 1, last + 1, -1) AS (place, change)"
    )
    line_window = Window.partitionBy("level", "line").orderBy("place")
    runs = deltas.groupBy("level", "line", "place").agg(F.sum("change").alias("change"))
    runs = runs.withColumns(
        {
            "n_boxes": F.sum("change").over(line_window),
            "stop": F.lead("place").over(line_window),
        }
    )
    pixels = runs.where("n_boxes > 0").withColumn(
        "place", F.expr("explode(sequence(place, stop - 1))")
    )
    pixels = pixels.selectExpr(
        "IF(level, place, line) AS px", "IF(level, line, place) AS py", "n_boxes"
    )
    pixels = pixels.where(
        f"px BETWEEN 0 AND {width - 1} AND py BETWEEN 0 AND {height - 1}"
    )
    return pixels.groupBy("px", "py").agg(F.sum("n_boxes").alias("n_boxes"))


def pixel_index(
    coordinate: str, low: float | None, high: float | None, n_pixels: int
) -> Column:
    """Return the pixel index on one axis: -1 below `low`, `n_pixels` at or above `high`, 0 if the bounds are equal."""
    if low == high:
        return F.lit(0)
    scaled = f"({coordinate} - {double(low)}) / {double(high - low)} * {n_pixels}"
    return F.expr(f"int(greatest(-1, least({n_pixels}, floor({scaled}))))")
