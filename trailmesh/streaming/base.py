"""Base classes for streaming jobs, providing query startup and idempotent sinks."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from trailmesh import settings, workspace
from trailmesh.sources import files, schemas
from trailmesh.sources.stored import read_or_empty
from trailmesh.streaming.feed import get_watermark_literal, is_on_time


class StreamJob(ABC):
    """A job that streams files from an input directory and stores its tables and checkpoints in `folder`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def read(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        return reader.schema(schemas.FEED_MESSAGE).parquet(input_dir)

    @abstractmethod
    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by query name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed micro-batch."""

    def start(
        self, input_dir: str, files_per_batch: int | None = None, **trigger: str | bool
    ) -> list[StreamingQuery]:
        """Start the queries or resume them from checkpoints. `trigger` is passed to ``DataStreamWriter.trigger``."""
        reader = self.spark.readStream.option("recursiveFileLookup", True)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return [
            writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start()
            for name, writer in self.writers(self.read(reader, input_dir)).items()
        ]

    def catch_up(
        self,
        input_dir: str,
        files_per_batch: int | None = None,
        partitions: int | None = None,
    ) -> None:
        """Process all unprocessed files, then stop. `partitions` is fixed by the job's first run."""
        # A final no-data micro-batch would only evict state, which the next run does anyway.
        overrides = {"spark.sql.streaming.noDataMicroBatches.enabled": False}
        if partitions:
            overrides[settings.SHUFFLE_PARTITIONS] = partitions
        with settings.temporarily(self.spark, overrides):
            queries = self.start(input_dir, files_per_batch, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def append_to(self, table: str, df: DataFrame) -> DataStreamWriter:
        """Return a writer for Spark's file sink, whose commit log guarantees exactly-once output."""
        return df.writeStream.format("parquet").option("path", f"{self.folder}/{table}")


class FinalizingStreamJob(StreamJob):
    """A job whose results stay provisional while a message within the allowed lateness could change them.

    Each micro-batch appends finalized results and saves the remaining rows as state. Because the state
    is an ordinary table, micro-batches can reuse the skew-aware batch operators, and provisional
    results can be read at any time, even when the feed is idle. State writes alternate between two
    directories, so a retried micro-batch finds its input state intact.
    """

    result_schema: str
    carried_schema: str

    @abstractmethod
    def advance(
        self, state_df: DataFrame, on_time_df: DataFrame, watermark: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the newly finalized results and the next state. No future ``ts`` precedes `watermark`."""

    @abstractmethod
    def provisional(self, state_df: DataFrame) -> DataFrame:
        """Return the provisional results, assuming no further messages arrive."""

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        return {"settle": messages.writeStream.foreachBatch(self.process)}

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with workspace.scope(batch_df.sparkSession):
            state_df = self._carried(batch_df.sparkSession, batch_id - 1)
            final_df, state_df = self.advance(
                state_df, batch_df.where(is_on_time()), get_watermark_literal(batch_df)
            )
            final_df.write.mode("overwrite").parquet(
                f"{self.folder}/settled/batch={batch_id}"
            )
            state_df.write.mode("overwrite").parquet(
                f"{self.folder}/carried/{batch_id % 2}"
            )
        files.write_marker_file(self.spark, f"{self.folder}/last_batch", str(batch_id))

    def result(self) -> DataFrame:
        last_batch_id = int(
            files.read_marker_file(self.spark, f"{self.folder}/last_batch") or -1
        )
        final_df = read_or_empty(
            self.spark, f"{self.folder}/settled", f"{self.result_schema}, batch BIGINT"
        )
        final_df = final_df.where(F.col("batch") <= last_batch_id).drop("batch")
        return final_df.unionByName(
            self.provisional(self._carried(self.spark, last_batch_id))
        )

    def _carried(self, spark: SparkSession, batch_id: int) -> DataFrame:
        state_df = read_or_empty(
            spark, f"{self.folder}/carried/{batch_id % 2}", self.carried_schema
        )
        return state_df if batch_id >= 0 else state_df.limit(0)
