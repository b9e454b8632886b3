"""Exact deduplication against a persistent index of text digests, using only DataFrame operations."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmesh import settings, workspace
from trailmesh.llm.columns import lower_ascii, one_row_per_key, null_to_empty, row_key
from trailmesh.operators import skew
from trailmesh.sources import files

DIGEST_COLUMN = "text_sha256"


def text_digest(text: str = "text") -> Column:
    """Return the hex SHA-256 digest of the text with A to Z lowercased. Null is treated as empty."""
    return F.sha2(lower_ascii(null_to_empty(text)), 256)


class DigestIndex:
    """A persistent index that maps each text digest to the ``keep_id`` of the retained document.

    The directory at `path` is a Parquet table, bucketed and sorted by digest, that any later session
    can open. Joins read it bucket by bucket, so only the new data is ever shuffled. `n_buckets` is
    fixed when the index is created, and defaults to the session's shuffle partitions.

    Concurrent writers are not supported. Writes are idempotent: adding the same documents again appends
    only missing entries and returns the same results, so a failed run can safely be retried.
    """

    def __init__(
        self, spark: SparkSession, path: str, n_buckets: int | None = None
    ) -> None:
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        marker_path = f"{self.path}/_buckets"
        stored_buckets = files.read_marker_file(spark, marker_path)
        if stored_buckets and n_buckets not in (None, int(stored_buckets)):
            raise ValueError(
                f"the index at {path} has {stored_buckets} buckets, not {n_buckets}"
            )
        self.n_buckets = int(
            stored_buckets or n_buckets or spark.conf.get(settings.SHUFFLE_PARTITIONS)
        )
        if not stored_buckets:
            files.write_marker_file(spark, marker_path, str(self.n_buckets))

    @contextmanager
    def table(self) -> Iterator[str]:
        """Register the index as an external table and yield its name. Spark reads bucketing only from its catalog."""
        table_name = (
            f"digest_index_{hashlib.sha256(self.path.encode()).hexdigest()[:24]}"
        )
        location = self.path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({DIGEST_COLUMN} STRING, keep_id BIGINT) USING parquet
            CLUSTERED BY ({DIGEST_COLUMN}) SORTED BY ({DIGEST_COLUMN}) INTO {self.n_buckets} BUCKETS LOCATION '{location}'"""
        )
        try:
            yield table_name
        finally:
            # The table is external, so this removes the catalog entry but keeps the data files.
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def add(
        self,
        docs: DataFrame,
        waves: int = 1,
        id_column: str = "doc_id",
        text: str = "text",
    ) -> DataFrame:
        """Append the new texts in `docs` to the index and return a deduplication result for every row.

        The output columns are the integer id, ``keep_id``, ``group_size`` (rows of `docs` with the same
        text), ``kept`` and ``text_sha256``. A text that is already indexed retains its existing
        ``keep_id``. Otherwise the largest id is kept; null ids rank last, and exactly one of any duplicate
        rows is kept. Null and empty texts are equal, texts are hashed in full, other columns are
        ignored, and empty input produces empty output.

        Set `waves` to append a large backlog in that many batches, largest ids first. This makes each
        join and write smaller without changing the results.
        """
        results = self._verdicts(docs, waves, id_column, text)
        return results.select(
            F.col("key.id").alias(id_column),
            "keep_id",
            "group_size",
            "kept",
            DIGEST_COLUMN,
        )

    def deduplicate(
        self,
        docs: DataFrame,
        waves: int = 1,
        id_column: str = "doc_id",
        text: str = "text",
    ) -> DataFrame:
        """Like `add`, but return the retained rows with all their columns."""
        retained_keys = (
            self._verdicts(docs, waves, id_column, text).where("kept").select("key")
        )
        return one_row_per_key(docs, row_key(id_column, text), retained_keys)

    def _verdicts(
        self, docs: DataFrame, waves: int, id_column: str, text: str
    ) -> DataFrame:
        if waves < 1:
            raise ValueError(f"waves must be at least 1, got {waves}")
        digests = docs.select(
            row_key(id_column, text).alias("key"),
            text_digest(text).alias(DIGEST_COLUMN),
        )
        # Stage to keep the generated serial numbers stable. They only break ties between duplicate rows.
        digests = workspace.stage(
            digests.withColumn("serial", F.monotonically_increasing_id())
        )
        groups = digests.groupBy(DIGEST_COLUMN).agg(
            F.max(F.struct("key", "serial")).alias("best"), F.count("*").alias("size")
        )
        groups = workspace.stage(
            groups.selectExpr(
                DIGEST_COLUMN,
                "bigint(best.key.id) AS best_id",
                "best.serial AS best",
                "size AS group_size",
            )
        )
        with self.table() as table_name:
            for batch in _split_into_batches(
                groups.select(DIGEST_COLUMN, F.col("best_id").alias("keep_id")), waves
            ):
                self._append(table_name, unseen(batch, self.spark.table(table_name)))
            groups = workspace.stage(
                groups.join(self.spark.table(table_name).hint("merge"), DIGEST_COLUMN)
            )
        is_kept = F.expr("serial = best AND best_id <=> keep_id")
        return skew.salted_join(digests, groups, [DIGEST_COLUMN]).withColumn(
            "kept", is_kept
        )

    def _append(self, table_name: str, entries: DataFrame) -> None:
        """Write one sorted file per bucket. Entries are staged first so that a retry never reads its own output."""
        with workspace.scope(self.spark):
            writer = (
                workspace.stage(entries)
                .repartition(self.n_buckets, DIGEST_COLUMN)
                .write.format("parquet")
            )
            writer.bucketBy(self.n_buckets, DIGEST_COLUMN).sortBy(DIGEST_COLUMN).mode(
                "append"
            ).saveAsTable(table_name)


def unseen(entries: DataFrame, index: DataFrame) -> DataFrame:
    """Return the `entries` whose digest is not in the index, using a sort-merge anti-join."""
    return entries.join(index.hint("merge"), DIGEST_COLUMN, "anti")


def _split_into_batches(entries: DataFrame, waves: int) -> list[DataFrame]:
    """Split `entries` into batches of roughly equal size, largest ids first."""
    boundaries = (
        entries.approxQuantile("keep_id", [i / waves for i in range(1, waves)], 0.01)
        if waves > 1
        else []
    )
    batch_id = sum(
        (
            F.when(F.col("keep_id") > boundary, 0).otherwise(1)
            for boundary in boundaries
        ),
        F.lit(0),
    )
    return [entries.where(batch_id == i) for i in range(len(boundaries) + 1)]
