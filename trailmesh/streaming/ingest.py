"""Streaming jobs that ingest GPS fixes into tables and quarantine rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from trailmesh.operators.combine import deduplicate_within_batches
from trailmesh.sources import csv, schemas
from trailmesh.sources.stored import read_or_empty
from trailmesh.streaming.base import StreamJob
from trailmesh.streaming.feed import rejection_reason, with_watermark


class CsvIngest(StreamJob):
    """Ingest each trajectory CSV file in the input directory exactly once, and quarantine invalid lines."""

    def read(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        return csv.read_validated_fixes(reader, input_dir)

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        is_valid = F.col("status") == csv.OK
        tables = {
            "fixes": messages.where(is_valid).select(*schemas.FIX_COLUMNS),
            "quarantine": messages.where(~is_valid).select("raw_line", "status"),
        }
        return {name: self.append_to(name, df) for name, df in tables.items()}

    def result(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.folder}/fixes", schemas.FIX)

    def quarantine(self) -> DataFrame:
        return read_or_empty(
            self.spark, f"{self.folder}/quarantine", "raw_line STRING, status STRING"
        )


class DistinctFixes(StreamJob):
    """Deduplicate and store complete, on-time fixes, and quarantine all other messages."""

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        validated = messages.withColumn("reason", rejection_reason())
        accepted = with_watermark(
            deduplicate_within_batches(
                validated.where("reason IS NULL").select(*schemas.FIX_COLUMNS)
            )
        )
        # State keys are compared as bytes; adding zero normalizes -0.0 to 0.0.
        accepted = accepted.withColumns(
            {axis: F.col(axis) + 0.0 for axis in ("lon", "lat")}
        )
        tables = {
            "fixes": accepted.dropDuplicates().drop("event_time"),
            "set_aside": validated.where("reason IS NOT NULL"),
        }
        return {name: self.append_to(name, df) for name, df in tables.items()}

    def result(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.folder}/fixes", schemas.FIX)

    def set_aside(self) -> DataFrame:
        return read_or_empty(
            self.spark,
            f"{self.folder}/set_aside",
            f"{schemas.FEED_MESSAGE}, reason STRING",
        )
