"""Read and write text files: numbered lines, count reports, and point and box geometries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmesh.functions.text import once, parse_number
from trailmesh.sources import files


def read_numbered_lines(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """Return the lines of UTF-8 files, numbered from 1 across files in name order, and the total line count.

    Each row has ``line_no``, ``raw_line`` and ``split``, the number of lines in all preceding file
    splits. LF is the only line separator, so a trailing CR is kept. A first pass counts the lines per split.
    The lines are not materialized; each action rereads the files.
    """
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS start",
        "monotonically_increasing_id() AS position",
        "value AS raw_line",
    )
    # Split sizes depend on the executors available at the time. An RDD round trip pins the splits for all passes.
    lines = DataFrame(
        spark._jsparkSession.createDataFrame(lines._jdf.rdd(), lines._jdf.schema()),
        spark,
    )
    lines = lines.withColumn("key", F.xxhash64("file", "start"))
    # Safe to collect: there is one row per split, and the driver already holds the list of splits.
    splits = lines.groupBy("file", "start", "key").agg(
        F.count("*").alias("n"), F.min("position").alias("first")
    )
    splits = splits.toArrow().sort_by([("file", "ascending"), ("start", "ascending")])
    counts = splits["n"].to_numpy()
    offsets = spark.createDataFrame(
        splits.select(["key", "first"]).append_column(
            "split", [counts.cumsum() - counts]
        )
    )
    numbered_df = lines.join(F.broadcast(offsets), "key")
    return numbered_df.selectExpr(
        "split + position - first + 1 AS line_no", "raw_line", "split"
    ), int(counts.sum())


def read_lines(spark: SparkSession, path: str, skip_empty: bool = False) -> DataFrame:
    """Return the ``line_no`` and ``raw_line`` columns from `read_numbered_lines`."""
    numbered_df = read_numbered_lines(spark, path)[0].drop("split")
    return (
        numbered_df.where(~F.col("raw_line").isin("", "\r"))
        if skip_empty
        else numbered_df
    )


def write_by_split(lines: DataFrame, path: str) -> None:
    """Overwrite `path` with a subset of the rows from `read_numbered_lines`, preserving order without a shuffle.

    Each split is written to its own file, and the files are then renamed to sort in split order.
    """
    spark = lines.sparkSession
    sorted_df = lines.sortWithinPartitions("split", "line_no").select(
        "split", "raw_line"
    )
    writer = sorted_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("split").text(path, lineSep="\n")
    for split_dir in [
        name for name in files.entries(spark, path) if name.startswith("split=")
    ]:
        files.move_part_files_to_parent(
            spark,
            f"{path}/{split_dir}",
            f"part-{split_dir.removeprefix('split='):0>19}-",
        )


def write_text(lines: DataFrame, path: str) -> None:
    """Overwrite `path` with a single-column DataFrame, writing each value as an LF-terminated line."""
    lines.write.mode("overwrite").text(path, lineSep="\n")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ``raw_line`` unchanged, in ``line_no`` order across the numbered part files."""
    write_text(lines.orderBy("line_no").select("raw_line"), path)


def write_report(counts: DataFrame, labels: Mapping[str, str], path: str) -> None:
    """Write a one-row DataFrame as ``label: value`` lines, in the order of `labels`."""
    lines = [
        F.concat(F.lit(f"{label}: "), F.col(name).cast("string"))
        for name, label in labels.items()
    ]
    write_text(counts.select(F.explode(F.array(*lines))), path)


def read_report(spark: SparkSession, labels: Mapping[str, str], path: str) -> DataFrame:
    """Read a report written by `write_report` into a one-row DataFrame of counts."""
    count = F.substring_index("value", ": ", -1).cast("long")
    return spark.read.text(path).agg(
        *[
            F.max(F.when(F.col("value").startswith(f"{label}: "), count)).alias(name)
            for name, label in labels.items()
        ]
    )


def read_points_and_boxes(spark: SparkSession, path: str) -> DataFrame:
    """Read ``x,y`` lines as points and ``x,y,w,h`` lines as boxes, distinguished by the ``kind`` column.

    Lines with any other field count, or with a field that is not a finite number, are skipped.
    """
    raw_df = spark.read.text(path, lineSep="\n").select(
        F.split("value", ",", 5).alias("fields")
    )
    numeric_cols = [
        parse_number(f"get(fields, {index})").alias(name)
        for index, name in enumerate("xywh")
    ]
    shapes = raw_df.select(
        once(F.struct(F.size("fields").alias("n"), *numeric_cols)).alias("shape")
    ).select("shape.*")
    return shapes.where(
        "x IS NOT NULL AND y IS NOT NULL AND (n = 2 OR (n = 4 AND w IS NOT NULL AND h IS NOT NULL))"
    ).selectExpr("IF(n = 2, 'point', 'box') AS kind", "x", "y", "w", "h")


def write_points_and_boxes(points: DataFrame, boxes: DataFrame, path: str) -> None:
    """Write all ``lon,lat`` lines, then all ``x,y,w,h`` lines.

    A union concatenates partitions in input order, which orders the part files without a sort.
    """
    point_lines = points.select(F.concat_ws(",", "lon", "lat"))
    box_lines = boxes.select(F.concat_ws(",", "x", "y", "w", "h"))
    write_text(point_lines.union(box_lines), path)
