"""Read Parquet tables from a data directory, where each is stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmesh import workspace
from trailmesh.functions.temporal import day_of
from trailmesh.operators.ranking import with_running_total
from trailmesh.sources import schemas, text

SCHEMAS = {
    "track_points": schemas.FIX,
    "track_feed": schemas.FEED_MESSAGE,
    "trip_modes": schemas.TRIP_MODE,
    "pois": schemas.POI,
    "poi_edits": schemas.POI_EDIT,
    "search_areas": schemas.SEARCH_AREA,
    "track_lines": schemas.LINE,
    "poi_lines": schemas.LINE,
    "plot_lines": schemas.LINE,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_fixes_for_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``track_points`` for joins whose per-row cost far exceeds that of the scan.

    A table with fewer file splits than cores is repartitioned to use every core; a larger one is not
    shuffled.
    """
    fixes = read_table(spark, data_dir, "track_points")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        fixes
        if fixes.rdd.getNumPartitions() >= parallelism
        else fixes.repartition(parallelism, "tid", day_of())
    )


def restore_text_files(spark: SparkSession, data_dir: str, name: str) -> str:
    """Restore a table of archived lines to text files and return the output directory.

    The lines are not sorted, so use this only for jobs that do not depend on line order.
    """
    path = workspace.new_scratch_path(spark, name)
    text.write_text(read_table(spark, data_dir, name).select("raw_line"), path)
    return path


class RestoredFile:
    """A table of archived lines, restored to text files at `path` in their original order."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str) -> None:
        self.lines = read_table(spark, data_dir, name)
        self.path = workspace.new_scratch_path(spark, name)
        text.write_lines(self.lines, self.path)

    def with_archived_numbers(self, lines: DataFrame) -> DataFrame:
        """Map the restored files' consecutive line numbers back to the archived ``line_no`` values."""
        joined_df = lines.withColumnRenamed("line_no", "place").join(
            get_line_positions(self.lines), "place"
        )
        return joined_df.select("line_no", "raw_line")


def get_line_positions(lines: DataFrame) -> DataFrame:
    """Return each archived ``line_no`` with its 1-based position in the file as ``place``."""
    running_totals = with_running_total(
        lines.select("line_no", F.lit(1).alias("n")), "line_no", "n"
    )
    return running_totals.selectExpr("line_no", "before + 1 AS place")
