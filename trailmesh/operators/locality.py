"""Partition and sort rows for spatial locality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmesh.functions.spatial import cell_index

# Shifts and masks that spread the low 32 bits of an integer over the even bits of a 64-bit integer.
_SPREAD_STEPS = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


def arrange_by_location(
    points: DataFrame, n_partitions: int, *sort_keys: str
) -> DataFrame:
    """Split points into balanced range partitions, sorted by `sort_keys` and then by Z-order."""
    # Break ties by source partition ID, so that one hot position can span several partitions.
    keyed = _with_z_order(points).withColumn("_source", F.spark_partition_id())
    ordered = keyed.repartitionByRange(
        n_partitions, *sort_keys, "_z", "_source"
    ).sortWithinPartitions(*sort_keys, "_z")
    return ordered.drop("_z", "_source")


def _with_z_order(points: DataFrame) -> DataFrame:
    """Add the Z-order key ``_z`` by interleaving the bits of the whole-metre coordinates."""
    axes = {"_x": "lon", "_y": "lat"}
    points = points.withColumns(
        {
            name: (cell_index(axis, 1.0) + 2**30).bitwiseAND(2**31 - 1)
            for name, axis in axes.items()
        }
    )
    for shift, mask in _SPREAD_STEPS:
        points = points.withColumns(
            {
                name: F.expr(f"({name} | shiftleft({name}, {shift})) & {mask}")
                for name in axes
            }
        )
    return points.withColumn("_z", F.expr("_x | shiftleft(_y, 1)")).drop(*axes)
