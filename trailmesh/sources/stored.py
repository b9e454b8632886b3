"""Parquet tables updated incrementally, by overwriting partitions or appending changed rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from trailmesh.sources import files


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet directory, or return an empty DataFrame if it does not exist yet."""
    empty_df = spark.createDataFrame([], schema).limit(0)
    return (
        spark.read.schema(schema).parquet(path).select(empty_df.columns)
        if files.exists(spark, path)
        else empty_df
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table with integer partition columns. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...]

    def read(self) -> DataFrame:
        """Read the table, overlaying any in-progress or interrupted update. Nothing is written."""
        stored_df, (version, is_published) = (
            read_or_empty(self.spark, self.path, self.schema),
            self._last_update(),
        )
        if is_published:
            return stored_df
        pending_df = self._pending_rows(version)
        return stored_df.where(~self._in_partitions_of(pending_df)).unionByName(
            pending_df
        )

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the table partitions present in `df`. All other partitions are pruned."""
        return self.read().where(self._in_partitions_of(df))

    def replace(self, df: DataFrame) -> None:
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(self.path)

    def append(self, df: DataFrame) -> None:
        self._publish()
        self._writer(df).mode("append").parquet(self.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, which may be derived from this table.

        Overwriting multiple partitions is not atomic, so the new rows are staged first. If the
        overwrite is interrupted, the next write retries it from the staging directory.
        """
        self._publish()
        version = self._last_update()[0] + 1
        df.write.mode("overwrite").parquet(self._pending(version))
        files.write_marker_file(self.spark, self._state, f"{version} publishing")
        self._publish()

    def _publish(self) -> None:
        version, is_published = self._last_update()
        if not is_published:
            writer = self._writer(self._pending_rows(version))
            writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(self.path)
            files.write_marker_file(self.spark, self._state, f"{version} published")

    def _last_update(self) -> tuple[int, bool]:
        version, state = (
            files.read_marker_file(self.spark, self._state) or "0 published"
        ).split()
        return int(version), state == "published"

    def _pending(self, version: int) -> str:
        """Return the staging path. Two paths alternate because an update may read from the previous one."""
        return f"{self.path}/_update/rows-{version % 2}"

    def _pending_rows(self, version: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._pending(version))

    def _in_partitions_of(self, df: DataFrame) -> Column:
        partition_key = F.concat_ws("/", *self.partition_by)
        affected_partitions = (
            df.select(*self.partition_by).distinct().select(partition_key).collect()
        )
        return partition_key.isin([row[0] for row in affected_partitions])

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that rebalances so small partitions get one file and large ones span many tasks."""
        return df.hint("rebalance", *self.partition_by).write.partitionBy(
            *self.partition_by
        )

    @property
    def _state(self) -> str:
        return f"{self.path}/_update/state"


@dataclass(frozen=True)
class ChangeLog:
    """A merge-on-read table where each batch writes only changed rows. Concurrent writers are not supported.

    `resolve` merges all row versions, each tagged with its ``batch`` ID, into the current rows. These are
    compacted into a snapshot every `compact_after` batches, so a read scans one snapshot and at most
    that many batches. Snapshots and batches rotate through a fixed set of directories, large enough that
    nothing is overwritten until the snapshot after next.
    """

    spark: SparkSession
    path: str
    schema: str
    resolve: Callable[[DataFrame], DataFrame]
    compact_after: int = 16

    def reset(self, df: DataFrame) -> None:
        """Replace the table contents with a new snapshot of `df`."""
        generation, _, last_batch_id = self._state()
        self._snapshot(df, generation + 1, last_batch_id)

    def write(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Write the next batch, or overwrite the last batch when it is retried with the same ID."""
        generation, snapshot_batch_id, last_batch_id = self._state()
        batch_id = last_batch_id + 1 if batch_id is None else batch_id
        if batch_id not in (last_batch_id, last_batch_id + 1):
            raise ValueError(
                f"batch {batch_id} cannot follow batch {last_batch_id} of {self.path}"
            )
        self._save(changes_df, batch_id, self._changes(batch_id))
        files.write_marker_file(
            self.spark, self._note, f"{generation} {snapshot_batch_id} {batch_id}"
        )
        if batch_id - snapshot_batch_id >= self.compact_after:
            self._snapshot(self.read(), generation + 1, batch_id)

    def read(self) -> DataFrame:
        generation, snapshot_batch_id, last_batch_id = self._state()
        paths = [
            self._changes(batch_id)
            for batch_id in range(snapshot_batch_id + 1, last_batch_id + 1)
        ]
        paths += [f"{self.path}/snapshot={generation % 2}"] if generation else []
        return self.resolve(
            self.spark.read.schema(f"{self.schema}, batch BIGINT").parquet(*paths)
        )

    def _snapshot(self, df: DataFrame, generation: int, snapshot_batch_id: int) -> None:
        self._save(df, snapshot_batch_id, f"{self.path}/snapshot={generation % 2}")
        files.write_marker_file(
            self.spark,
            self._note,
            f"{generation} {snapshot_batch_id} {snapshot_batch_id}",
        )

    def _state(self) -> list[int]:
        """Return the snapshot generation, the last batch ID in that snapshot, and the last batch ID written."""
        return [
            int(value)
            for value in (
                files.read_marker_file(self.spark, self._note) or "0 -1 -1"
            ).split()
        ]

    def _changes(self, batch_id: int) -> str:
        return f"{self.path}/changes={batch_id % (2 * self.compact_after)}"

    @staticmethod
    def _save(df: DataFrame, batch_id: int, path: str) -> None:
        df.withColumn("batch", F.lit(batch_id).cast("long")).write.mode(
            "overwrite"
        ).parquet(path)

    @property
    def _note(self) -> str:
        return f"{self.path}/_update/state"


def latest_version_resolver(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a `ChangeLog` resolver that keeps the row with the highest batch ID for each key."""

    def resolve(versions_df: DataFrame) -> DataFrame:
        value_cols = versions_df.drop(*keys, "batch").columns
        return versions_df.groupBy(*keys).agg(
            *(F.max_by(name, "batch").alias(name) for name in value_cols)
        )

    return resolve
