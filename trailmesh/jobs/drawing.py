"""Overview map rendering. Spark rasterizes points and boxes; only pixels are collected to the driver."""

from __future__ import annotations

import struct
import zlib

import numpy as np
from pyspark.sql import SparkSession

from trailmesh.jobs.arguments import check_paths
from trailmesh.jobs.maps import RASTER_SCHEMAS, read_raster_part
from trailmesh.kernels.arrays import columns
from trailmesh.operators.raster import outline_pixels
from trailmesh.sources import files

MAX_PIXELS = 4096 * 4096

# Translucent blue points and red box outlines on a transparent background.
POINT_COLOUR, POINT_OPACITY = (0, 0, 255), 0.2
BOX_COLOUR = (255, 0, 0)


def draw_map(spark: SparkSession, raster: str, image: str) -> None:
    """Render the pixels and boxes of a raster as a PNG image."""
    if not image.endswith(".png"):
        raise ValueError(f"the image's name must end in .png, got {image}")
    check_paths(spark, [f"{raster}/{part}" for part in RASTER_SCHEMAS], [])
    frame = read_raster_part(spark, raster, "frame").first()
    if frame.width * frame.height > MAX_PIXELS:
        raise ValueError(
            f"{frame.width} by {frame.height} pixels are too many for one image"
        )

    canvas = np.zeros((frame.height, frame.width, 4), dtype=np.uint8)
    px, py, count = columns(
        read_raster_part(spark, raster, "pixels").toArrow(), "px", "py", "cnt"
    )
    canvas[py, px, :3] = POINT_COLOUR
    canvas[py, px, 3] = np.rint(255 * (1 - (1 - POINT_OPACITY) ** count))
    outlines = outline_pixels(
        read_raster_part(spark, raster, "boxes"), frame, frame.width, frame.height
    )
    px, py = columns(outlines.toArrow(), "px", "py")
    canvas[py, px] = (*BOX_COLOUR, 255)
    files.write_bytes(spark, image, _png(canvas[::-1]))


def _png(rgba: np.ndarray) -> bytes:
    def encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    height, width, _ = rgba.shape
    header = struct.pack(">IIBBBBB", width, height, 8, 6, 0, 0, 0)
    image_data = zlib.compress(b"".join(b"\0" + row.tobytes() for row in rgba))
    return (
        b"\x89PNG\r\n\x1a\n"
        + encode_chunk(b"IHDR", header)
        + encode_chunk(b"IDAT", image_data)
        + encode_chunk(b"IEND", b"")
    )
