"""Utilities for any file system that Spark can access through its Hadoop client."""

from __future__ import annotations

from collections.abc import Iterator
from fnmatch import fnmatchcase

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether `path` is `folder` or one of its descendants."""
    return f"{qualify_path(spark, path)}/".startswith(
        qualify_path(spark, folder).rstrip("/") + "/"
    )


def paths_overlap(spark: SparkSession, path: str, pattern: str) -> bool:
    """Return whether `path` equals, contains or is inside a path matching `pattern` (a literal path or glob)."""
    path_parts, glob_parts = (
        qualify_path(spark, name).rstrip("/").split("/") for name in (path, pattern)
    )
    return all(
        part == glob_part or fnmatchcase(part, glob_part)
        for part, glob_part in zip(path_parts, glob_parts)
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def entries(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the name of each entry in a directory, or the file name if `path` is a file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        yield statuses.next().getPath().getName()


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, get_fs_and_path(spark, target)[1]):
        raise OSError(f"cannot rename {source} to {target}")


def move_part_files_to_parent(spark: SparkSession, folder: str, prefix: str) -> None:
    """Move newly written part files from `folder` to its parent, replacing ``part-`` with `prefix`."""
    for name in [name for name in entries(spark, folder) if name.startswith("part-")]:
        rename(
            spark,
            f"{folder}/{name}",
            f"{folder.rpartition('/')[0]}/{prefix}{name.removeprefix('part-')}",
        )
    fs, hadoop_path = get_fs_and_path(spark, folder)
    # A non-recursive delete removes only the directory itself, and only if it is now empty.
    fs.delete(hadoop_path, False)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_marker_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically overwrite a short, single-line marker file, so readers never see a partial write."""
    write_bytes(spark, f"{path}.next", text.encode("ascii"))
    source, target = (
        get_fs_and_path(spark, qualify_path(spark, name))[1]
        for name in (f"{path}.next", path)
    )
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    rename_options[0] = rename_enum.OVERWRITE
    context_cls = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
    context_cls.getFileContext(target.toUri(), spark._jsc.hadoopConfiguration()).rename(
        source, target, rename_options
    )


def read_marker_file(spark: SparkSession, path: str) -> str | None:
    """Return the line written by `write_marker_file`, or None if there is none."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return stream.readLine()
    finally:
        stream.close()
