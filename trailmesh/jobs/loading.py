"""Load raw CSV into typed tables. Every non-blank line is written to either the table or the quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmesh import workspace
from trailmesh.functions.temporal import year_and_month
from trailmesh.jobs.arguments import check_paths
from trailmesh.sources import csv, schemas
from trailmesh.sources.clustered import read_clustered, write_clustered
from trailmesh.sources.stored import PartitionedTable

IS_OK = f"status = '{csv.OK}'"


def load_fixes(
    spark: SparkSession, fixes: str, table: str, quarantine: str
) -> DataFrame:
    """Load trajectory CSV into a table partitioned by year and month, and quarantine invalid lines."""
    check_paths(spark, [fixes], [table, quarantine])
    valid, rejected = _quarantine_invalid_rows(
        csv.read_validated_fixes(spark.read, fixes), quarantine
    )
    target_table = PartitionedTable(
        spark, table, f"{schemas.FIX}, year INT, month INT", ("year", "month")
    )
    target_table.replace(valid.withColumns(year_and_month()))
    return _union_with_rejected(target_table.read().drop("year", "month"), rejected)


def load_pois(spark: SparkSession, pois: str, table: str, quarantine: str) -> DataFrame:
    """Load POI CSV into a table and quarantine invalid lines."""
    check_paths(spark, [pois], [table, quarantine])
    valid, rejected = _quarantine_invalid_rows(
        csv.read_validated_pois(spark, pois), quarantine
    )
    valid.write.mode("overwrite").parquet(table)
    return _union_with_rejected(spark.read.schema(schemas.POI).parquet(table), rejected)


def cluster_fixes(
    spark: SparkSession, fix_table: str, output: str, n_files: int | None = None
) -> DataFrame:
    """Write a spatially clustered copy of a fix table so that range queries can skip most of the data."""
    check_paths(spark, [fix_table], [output])
    write_clustered(
        spark.read.schema(schemas.FIX).parquet(fix_table).select(*schemas.FIX_COLUMNS),
        output,
        n_files,
    )
    return read_clustered(spark, output, schemas.FIX)


def cluster_pois(
    spark: SparkSession, poi_table: str, output: str, n_files: int | None = None
) -> DataFrame:
    """Write a spatially clustered copy of a POI table so that range queries can skip most of the data."""
    check_paths(spark, [poi_table], [output])
    write_clustered(read_clustered(spark, poi_table, schemas.POI), output, n_files)
    return read_clustered(spark, output, schemas.POI)


def store_by_location(
    spark: SparkSession,
    fixes: str,
    pois: str,
    fix_table: str,
    poi_table: str,
    n_files: int | None = None,
) -> None:
    """Write all records from the trajectory and POI CSV files to spatially clustered tables."""
    if n_files is not None and n_files < 1:
        raise ValueError(f"need at least one file, got {n_files}")
    check_paths(spark, [fixes, pois], [fix_table, poi_table])
    for records, table in (
        (csv.read_fixes(spark, fixes), fix_table),
        (csv.read_pois(spark, pois), poi_table),
    ):
        # Clustering samples its input first, so stage it to avoid parsing the files twice.
        with workspace.scope(spark):
            write_clustered(workspace.stage(records), table, n_files)


def _quarantine_invalid_rows(
    validated: DataFrame, quarantine: str
) -> tuple[DataFrame, DataFrame]:
    """Quarantine invalid rows, parsing the input only once. Return the valid and rejected rows."""
    validated = workspace.stage(
        validated.withColumn("raw_line", F.expr(f"IF({IS_OK}, NULL, raw_line)"))
    )
    validated.where(f"NOT {IS_OK}").hint("rebalance").write.mode("overwrite").parquet(
        quarantine
    )
    rejected = validated.sparkSession.read.schema(validated.schema).parquet(quarantine)
    return validated.where(IS_OK).drop("status", "raw_line"), rejected


def _union_with_rejected(loaded: DataFrame, rejected: DataFrame) -> DataFrame:
    return loaded.withColumn("status", F.lit(csv.OK)).unionByName(
        rejected.drop("raw_line")
    )
