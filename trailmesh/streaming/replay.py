"""Backfill a streaming job by replaying archived input in batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmesh import settings
from trailmesh.functions.temporal import time_slot
from trailmesh.sources import files
from trailmesh.streaming.base import StreamJob

REPLAY_BATCHES = 3
ROWS_PER_STATE_PARTITION = 10_000


def replay_feed(
    job: StreamJob, messages: DataFrame, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay archived messages through a new job in arrival order, and return its result."""
    return _replay(
        job,
        messages.withColumn("_order", time_slot(1, "received_ts")),
        "parquet",
        n_batches,
    )


def replay_lines(
    job: StreamJob, lines: DataFrame, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay archived lines through a new job as text files, and return its result."""
    return _replay(job, lines.withColumnRenamed("line_no", "_order"), "text", n_batches)


def _replay(
    job: StreamJob, df: DataFrame, file_format: str, n_batches: int
) -> DataFrame:
    """Replay `df` in similarly sized batches by ``_order``, stopping and resuming the job between batches."""
    if n_batches < 1:
        raise ValueError(f"need at least one delivery, got {n_batches}")
    quantiles = [index / n_batches for index in range(1, n_batches + 1)]
    n_rows, boundaries = df.agg(
        F.count("*"), F.percentile_approx("_order", quantiles, 100)
    ).first()
    batch_index = sum(
        (
            (F.col("_order") > boundary).cast("int")
            for boundary in (boundaries or [])[:-1]
        ),
        F.lit(0),
    )
    backlog_dir = f"{job.folder}/backlog"
    input_dir = f"{job.folder}/inbox"
    df.withColumn("delivery", batch_index).drop("_order").write.partitionBy(
        "delivery"
    ).save(backlog_dir, file_format)
    files.make_folder(job.spark, input_dir)

    # Spark never coalesces state partitions, and even an empty one writes files in every micro-batch.
    partitions = settings.estimate_partition_count(
        df, n_rows // n_batches, ROWS_PER_STATE_PARTITION
    )
    for index in range(n_batches):
        if files.exists(job.spark, batch_dir := f"{backlog_dir}/delivery={index}"):
            files.rename(job.spark, batch_dir, f"{input_dir}/{index}")
            job.catch_up(input_dir, partitions=partitions)
    return job.result()
