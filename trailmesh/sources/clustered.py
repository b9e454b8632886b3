"""Spatially clustered Parquet tables whose file statistics serve as a spatial index for data skipping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailmesh import settings
from trailmesh.functions.spatial import has_valid_position
from trailmesh.operators.locality import arrange_by_location
from trailmesh.sources import csv, schemas

ROW_GROUP_ROWS = 100_000


def write_clustered(
    points_df: DataFrame, path: str, n_files: int | None = None
) -> None:
    """Overwrite `path` with all rows, Z-ordered by their coordinates.

    Each file, row group and page then covers a compact area, so range queries can skip those out of range.
    Rows without valid coordinates go to a separate partition, as a single NaN invalidates a file's statistics.
    `n_files` defaults to the session's shuffle partitions.
    """
    flagged_df = points_df.withColumn(
        "located", F.coalesce(has_valid_position(), F.lit(False))
    )
    (
        arrange_by_location(
            flagged_df, n_files or settings.get_shuffle_partitions(points_df), "located"
        )
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("parquet.block.row.count.limit", ROW_GROUP_ROWS)
        .partitionBy("located")
        .parquet(path)
    )


def read_clustered(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns in `schema` from a clustered table, omitting its partition columns."""
    return (
        spark.read.schema(schema).parquet(path).select(StructType.fromDDL(schema).names)
    )


def read_fixes(spark: SparkSession, path: str, from_table: bool) -> DataFrame:
    """Read fixes from a Parquet table if `from_table` is true, otherwise from CSV files."""
    return (
        read_clustered(spark, path, schemas.FIX)
        if from_table
        else csv.read_fixes(spark, path)
    )


def read_pois(spark: SparkSession, path: str, from_table: bool) -> DataFrame:
    return (
        read_clustered(spark, path, schemas.POI)
        if from_table
        else csv.read_pois(spark, path)
    )
