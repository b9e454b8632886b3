"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import atexit
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context
from functools import cache

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from trailmesh.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BULKY_ROWS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}

_staged_in_scope: ContextVar[list[str] | None] = ContextVar(
    "staged_in_scope", default=None
)


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return this process's temporary folder, which is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="trailmesh-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if current_dir and (
        not configured_dir or files.is_within(spark, current_dir, configured_dir)
    ):
        return current_dir
    if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(configured_dir or _get_local_temp_folder().name)
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a new unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly materialize `rows` and truncate lineage. Cheaper than `stage` for aggregates and iteration state."""
    if _staged_in_scope.get() is not None:
        return stage(rows)
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path that is deleted when the enclosing `scope` exits, or at process exit if there is none."""
    path = new_folder_path(spark, purpose)
    if (staged_paths := _staged_in_scope.get()) is not None:
        staged_paths.append(path)
    else:
        atexit.register(_remove_at_exit, *files.get_fs_and_path(spark, path))
    return path


def _remove_at_exit(system: JavaObject, location: JavaObject) -> None:
    # The JVM may have already shut down, leaving the filesystem unreachable.
    with suppress(Py4JError, ConnectionError):
        system.delete(location, True)


def stage(rows: DataFrame, bulky: bool = False) -> DataFrame:
    """Eagerly materialize `rows` as Parquet. Cheaper than `checkpoint` for large, frequently read results.

    Set `bulky` for rows of a megabyte or more, so that writers and readers buffer only a few at a time.
    """
    path = new_scratch_path(rows.sparkSession, "stage")
    # Coordinates, timestamps and hashes have high cardinality, so dictionary encoding only adds overhead.
    rows.write.option("parquet.enable.dictionary", False).options(
        **(BULKY_ROWS if bulky else {})
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the folders allocated by `checkpoint`, `stage` and `new_scratch_path` inside the block.

    Use it around work whose results are written before the block ends, such as a streaming micro-batch.
    It yields a variant of `stage` for results that must outlive the block.
    """
    staged_paths: list[str] = []
    outer_context = copy_context()
    token = _staged_in_scope.set(staged_paths)
    try:
        yield lambda rows: outer_context.run(stage, rows)
    finally:
        _staged_in_scope.reset(token)
        for path in staged_paths:
            fs, hadoop_path = files.get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)
