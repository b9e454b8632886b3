"""Top-k reports and running totals that never sort a whole table in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmesh import workspace

BLOCK_BITS = 12


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first `k` rows by `order_by`. Each task keeps a heap of `k` rows, and only the heaps are merged."""
    return df.orderBy(*order_by).limit(k)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with their 1-based row number as ``place``.

    For `k` up to 1,000 Spark also applies the limit before the shuffle, so each task shuffles at
    most `k` rows per group, however large the group is.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= k)


def with_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group. Large groups are range-partitioned across tasks."""
    partitioned = workspace.checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("_range")
    ) - F.col("count")
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .count()
        .select(*keys, "_range", preceding_count.alias("rank"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy(*keys, "_range").orderBy(*order_by)
    )
    return (
        partitioned.join(offsets, [*keys, "_range"])
        .withColumn("rank", F.col("rank") + local_rank)
        .drop("_range")
    )


def with_running_total(
    histogram: DataFrame, key: str, weight_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the cumulative weight ``before`` each integer `key` and the ``total`` weight, per `by` group.

    Keys must be unique within their group. Weights are pre-aggregated in blocks of 4,096 consecutive
    key values, so the group-wide window processes only one row per block.
    """
    bucketed = histogram.withColumn("_block", F.shiftright(key, BLOCK_BITS))
    group_window = Window.partitionBy(*by)
    block_totals = bucketed.groupBy(*by, "_block").agg(F.sum(weight_col).alias("_sum"))
    block_totals = block_totals.select(
        *by,
        "_block",
        (F.sum("_sum").over(group_window.orderBy("_block")) - F.col("_sum")).alias(
            "before"
        ),
        F.sum("_sum").over(group_window).alias("total"),
    )
    local_prefix_sum = F.sum(weight_col).over(
        Window.partitionBy(*by, "_block").orderBy(key)
    ) - F.col(weight_col)
    return (
        bucketed.join(block_totals, [*by, "_block"])
        .withColumn("before", F.col("before") + local_prefix_sum)
        .drop("_block")
    )
