"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmesh import settings, workspace
from trailmesh.operators import skew

BINS = 1024


def aggregate_with_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str, *aggs: Column
) -> DataFrame:
    """Group by `keys` and compute `aggs` plus the exact median of `value_col` as `output_col`.

    Keys must be non-null and values must be finite.

    Spark's ``median`` holds each distinct value of a group in memory. For large groups, histograms
    first narrow down the range containing the median. Values are then clamped to that range, which
    preserves the median while reducing the number of distinct values.
    """
    keys = list(keys)
    df = workspace.stage(df)
    group_stats = df.groupBy(*keys).agg(
        F.count("*").alias("_inside"),
        F.min(value_col).alias("_low"),
        F.max(value_col).alias("_high"),
    )
    needs_narrowing = F.expr(
        f"_inside > {settings.get_group_split_threshold(df)} AND _low < _high"
    )
    ranges = workspace.checkpoint(group_stats.where(needs_narrowing))
    if ranges.isEmpty():
        return df.groupBy(*keys).agg(*aggs, F.median(value_col).alias(output_col))

    while not (wide_ranges := ranges.where(needs_narrowing)).isEmpty():
        narrowed_ranges = _narrow_median_range(
            skew.join(df.select(*keys, value_col), wide_ranges, keys), keys, value_col
        )
        ranges = workspace.checkpoint(
            ranges.where(~needs_narrowing).unionByName(narrowed_ranges)
        )
    clamped_value = F.greatest("_low", F.least("_high", value_col))
    return (
        skew.join(df, ranges, keys, "left")
        .groupBy(*keys)
        .agg(*aggs, F.median(clamped_value).alias(output_col))
    )


def _narrow_median_range(df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Narrow each group's range to the histogram bins containing its one or two middle values."""
    histogram = df.groupBy(
        *keys, F.width_bucket(value_col, "_low", "_high", BINS).alias("bin")
    ).agg(
        F.count("*").alias("n"),
        F.min(value_col).alias("least"),
        F.max(value_col).alias("most"),
    )
    window = Window.partitionBy(*keys)
    histogram = histogram.withColumns(
        {
            "upto": F.sum("n").over(window.orderBy("bin")),
            "total": F.sum("n").over(window),
        }
    )
    median_bins = histogram.where("2 * upto >= total AND 2 * (upto - n) <= total")
    # If the middle values fall in two bins, they are the lower bin's maximum and the upper bin's minimum.
    return median_bins.groupBy(*keys).agg(
        F.expr("IF(count(*) = 1, sum(n), 0) AS _inside"),
        F.expr("IF(count(*) = 1, min(least), min(most)) AS _low"),
        F.expr("IF(count(*) = 1, max(most), max(least)) AS _high"),
    )
