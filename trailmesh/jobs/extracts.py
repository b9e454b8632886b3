"""Jobs that extract subsets of a trajectory file. Lines are copied as text in their original order."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmesh import study
from trailmesh.functions.temporal import check_months
from trailmesh.functions.text import extract_month, once, remove_line_breaks
from trailmesh.jobs.arguments import check_paths
from trailmesh.operators.sampling import sample_numbered
from trailmesh.sources import text

log = logging.getLogger(__name__)

# Spark's readers skip directories with a leading underscore, so the output directory stays readable as is.
BAD_LINES_FOLDER = "_bad_lines"


def sample_file(
    spark: SparkSession, source: str, output: str, one_in: int = 10, seed: int = 42
) -> DataFrame:
    """Write an exact 1-in-N random sample (default 1 in 10) of a text file's lines, unchanged and in order."""
    check_paths(spark, [source], [output])
    lines, n_lines = text.read_numbered_lines(spark, source)
    sampled = sample_numbered(lines, "line_no", n_lines, one_in, seed)
    text.write_by_split(sampled, output)
    return sampled.drop("split")


def extract_months(
    spark: SparkSession,
    source: str,
    output: str,
    months: tuple[int, int] = study.SEASON,
) -> DataFrame:
    """Copy the lines in a month range, reading the month at a fixed offset from the end of each line.

    Lines whose month cannot be parsed are written to ``_bad_lines`` in the output directory, and
    their count is logged as a warning.
    """
    check_months(*months)
    check_paths(spark, [source], [output])
    lines, _ = text.read_numbered_lines(spark, source)
    filtered = lines_of_months(lines, months)
    text.write_by_split(filtered, output)

    bad_lines_path = f"{output}/{BAD_LINES_FOLDER}"
    _with_month(lines).where("month IS NULL").select("line_no", "raw_line").write.json(
        bad_lines_path
    )
    if n_bad_lines := spark.read.text(f"{bad_lines_path}/part-*").count():
        log.warning(
            "%d lines have no readable month; see %s", n_bad_lines, bad_lines_path
        )
    return filtered.drop("split")


def lines_of_months(
    lines: DataFrame, months: tuple[int, int] = study.SEASON
) -> DataFrame:
    """Filter numbered lines to an inclusive month range, removing any CR and LF characters."""
    check_months(*months)
    return _with_month(lines).where(F.col("month").between(*months)).drop("month")


def _with_month(lines: DataFrame) -> DataFrame:
    cleaned = lines.withColumn("raw_line", once(remove_line_breaks("raw_line"))).where(
        "raw_line <> ''"
    )
    return cleaned.withColumn("month", once(extract_month("raw_line")))
