"""Session settings, mainly the two thresholds at which operators switch to their plans for large data.

Neither threshold affects the result of an exact query.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

BROADCAST_BYTES = "spark.trailmesh.broadcastBytes"
GROUP_ROWS = "spark.trailmesh.groupRows"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
COALESCE_PARTITIONS = "spark.sql.adaptive.coalescePartitions.enabled"
# ID pairs are narrow rows, so a task can process this multiple of the group split threshold.
GROUPS_PER_PAIR_TASK = 20


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the maximum size, in bytes, of a broadcast hash table."""
    return int(df.sparkSession.conf.get(BROADCAST_BYTES, str(64 << 20)))


def get_group_split_threshold(df: DataFrame) -> int:
    """Return the row count at which a group, such as a trajectory or grid cell, is split across tasks."""
    return int(df.sparkSession.conf.get(GROUP_ROWS, "50000"))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))


def estimate_partition_count(df: DataFrame, n_rows: int, rows_per_task: int) -> int:
    """Estimate a partition count for work Spark cannot size by bytes, capped at the session's shuffle partitions."""
    return min(n_rows // rows_per_task + 1, get_shuffle_partitions(df))


def scale_partitions_for_pairs(
    df: DataFrame, n_pairs: int
) -> AbstractContextManager[None]:
    """Return a context manager that scales shuffle partitions when `n_pairs` needs more tasks than there are cores.

    Spark sizes tasks by input bytes, which is a poor predictor of how many pairs a join produces.
    """
    n_tasks = n_pairs // (GROUPS_PER_PAIR_TASK * get_group_split_threshold(df)) + 1
    if n_tasks <= min(
        df.sparkSession.sparkContext.defaultParallelism, get_shuffle_partitions(df)
    ):
        return nullcontext()
    n_partitions = max(n_tasks, get_shuffle_partitions(df))
    return temporarily(
        df.sparkSession, {SHUFFLE_PARTITIONS: n_partitions, COALESCE_PARTITIONS: False}
    )


@contextmanager
def temporarily(
    spark: SparkSession, overrides: Mapping[str, int | bool]
) -> Iterator[None]:
    """Override session settings and restore them on exit. Streams started in the block keep the overrides."""
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
