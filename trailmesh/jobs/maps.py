"""Overview maps: sample the fixes, tile them, and count the points per pixel.

Each stage writes its output to files, so stages can be rerun independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmesh import workspace
from trailmesh.jobs.arguments import check_paths
from trailmesh.jobs.extracts import sample_file
from trailmesh.operators.raster import (
    HEIGHT,
    WIDTH,
    outline_pixels,
    padded_extent,
    pixel_counts,
)
from trailmesh.operators.tiling import assign_tiles, bounding_boxes, check_tile_count
from trailmesh.sources import csv, text

RASTER_SCHEMAS = {
    "pixels": "px INT, py INT, cnt BIGINT",
    "frame": "x0 DOUBLE, y0 DOUBLE, x1 DOUBLE, y1 DOUBLE, width INT, height INT",
    "boxes": "x DOUBLE, y DOUBLE, w DOUBLE, h DOUBLE",
}


def tile_file(spark: SparkSession, n_tiles: int, fixes: str, output: str) -> DataFrame:
    """Partition a trajectory file into balanced tiles; write ``x,y`` points, then ``x,y,w,h`` bounding boxes."""
    check_tile_count(n_tiles)
    check_paths(spark, [fixes], [output])
    points = workspace.stage(
        csv.read_fixes(spark, fixes, parse_times=False).select("lon", "lat")
    )
    tiled = assign_tiles(points, n_tiles)
    boxes = workspace.checkpoint(bounding_boxes(tiled, ["tile_id"]))
    text.write_points_and_boxes(
        tiled, boxes.coalesce(1).sortWithinPartitions("tile_id"), output
    )
    return boxes


def rasterize_file(
    spark: SparkSession,
    shapes: str,
    output: str,
    width: int = WIDTH,
    height: int = HEIGHT,
) -> DataFrame:
    """Rasterize a file of points and boxes into the ``pixels``, ``frame`` and ``boxes`` outputs of a scatter map."""
    if min(width, height) < 1:
        raise ValueError(f"the map needs at least one pixel, got {width} by {height}")
    check_paths(spark, [shapes], [f"{output}/{part}" for part in RASTER_SCHEMAS])
    parsed = workspace.stage(text.read_points_and_boxes(spark, shapes))
    points = parsed.where("kind = 'point'").selectExpr("x AS lon", "y AS lat")

    csv.write_csv(
        padded_extent(points).withColumns(
            {"width": F.lit(width), "height": F.lit(height)}
        ),
        f"{output}/frame",
    )
    extent = read_raster_part(spark, output, "frame").first()
    csv.write_csv(pixel_counts(points, extent, width, height), f"{output}/pixels")
    csv.write_csv(parsed.where("kind = 'box'").drop("kind"), f"{output}/boxes")
    return read_raster_part(spark, output, "pixels")


def read_box_outlines(
    spark: SparkSession, shapes: str, width: int = WIDTH, height: int = HEIGHT
) -> DataFrame:
    """Read a file of points and boxes and return the boxes' `outline_pixels`, using the points' padded extent."""
    parsed = workspace.stage(text.read_points_and_boxes(spark, shapes))
    extent = padded_extent(
        parsed.where("kind = 'point'").selectExpr("x AS lon", "y AS lat")
    ).first()
    return outline_pixels(parsed.where("kind = 'box'"), extent, width, height)


def read_raster_part(spark: SparkSession, raster_path: str, part: str) -> DataFrame:
    return csv.read_csv(spark, f"{raster_path}/{part}", RASTER_SCHEMAS[part])


def overview_file(
    spark: SparkSession, fixes: str, output: str, n_tiles: int = 16, seed: int = 42
) -> DataFrame:
    """Run all stages on a trajectory file, writing to ``sample``, ``tiles`` and ``raster`` under `output`."""
    check_tile_count(n_tiles)
    stages = ["sample", "tiles", *(f"raster/{part}" for part in RASTER_SCHEMAS)]
    check_paths(spark, [fixes], [f"{output}/{stage}" for stage in stages])
    sampled = sample_file(spark, fixes, f"{output}/sample", seed=seed)
    boxes = tile_file(spark, n_tiles, f"{output}/sample", f"{output}/tiles")
    rasterize_file(spark, f"{output}/tiles", f"{output}/raster")
    return boxes.withColumn("sampled_lines", F.lit(sampled.count()).cast("long"))
