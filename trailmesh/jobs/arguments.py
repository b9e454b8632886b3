"""Argument validation that runs before a job reads or overwrites any data."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import combinations, product

from pyspark.sql import SparkSession

from trailmesh.sources import files

# Matches the entries that Spark's writers and this library's jobs create in an output directory.
JOB_OUTPUT_PATTERN = re.compile(
    r"part-\d{5}.*|\..+\.crc|\.spark-staging-.+|_(SUCCESS|temporary|bad_lines|update)"
)


def check_paths(
    spark: SparkSession, inputs: Sequence[str], outputs: Sequence[str]
) -> None:
    """Raise unless all inputs exist and every output is safe to overwrite."""
    for path in (*inputs, *outputs):
        if not str(path).strip():
            raise ValueError("a path is empty")
    for path in inputs:
        if not files.exists(spark, path):
            raise FileNotFoundError(f"input not found: {path}")
    for path, other_path in (*product(outputs, inputs), *combinations(outputs, 2)):
        if files.paths_overlap(spark, path, other_path):
            raise ValueError(f"output {path} overlaps {other_path}")
    for path in outputs:
        if files.exists(spark, path) and (
            name := next(_find_unexpected_entries(spark, path), None)
        ):
            raise ValueError(
                f"will not replace {path}: {name} is not the output of an earlier run"
            )


def _find_unexpected_entries(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the entries under `path` that are not job output, recursing into partition directories."""
    for name in files.entries(spark, path):
        if (
            "=" in name
            and files.is_folder(spark, path)
            and files.is_folder(spark, f"{path}/{name}")
        ):
            yield from (
                f"{name}/{child}"
                for child in _find_unexpected_entries(spark, f"{path}/{name}")
            )
        elif not JOB_OUTPUT_PATTERN.fullmatch(name):
            yield name
