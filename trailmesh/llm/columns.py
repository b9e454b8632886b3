"""Column expressions and row selection shared by the text operators. Everything here runs in the JVM."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmesh.functions.text import quoted

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z only. Pure ASCII strings use `lower`, which is much faster than `translate`."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def null_to_empty(text: str) -> Column:
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def word_count(text: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("long")


def in_fold(fold: int, n_folds: int, id_column: str = "doc_id") -> Column:
    """Check whether the CRC-32 of the id as a string, modulo `n_folds`, equals `fold`. Null ids match no fold."""
    return (F.crc32(F.col(id_column).cast("string")) % n_folds).eqNullSafe(fold)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def row_key(id_column: str, text: str) -> Column:
    """Build a composite key that distinguishes documents with null or duplicate ids. Struct equality is null-safe."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(null_to_empty(text)).alias("text_hash")
    )


def one_row_per_key(docs: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return one row of `docs` for each `key` listed in the single-column `keys_df`.

    Duplicates are dropped both before and after the shuffle, and the join reuses that shuffle.
    The choice among rows with the same key depends only on their values.
    """
    key_column = unique_column_name(docs, "key")
    rank_column = unique_column_name(docs, "place")
    hashable_columns = [
        quoted(name) for name, dtype in docs.dtypes if "map<" not in dtype
    ]
    row_number = F.row_number().over(
        Window.partitionBy(key_column).orderBy(F.xxhash64(*hashable_columns))
    )
    deduplicated = (
        docs.withColumn(key_column, key)
        .withColumn(rank_column, row_number)
        .where(F.col(rank_column) == 1)
    )
    return deduplicated.join(
        keys_df.toDF(key_column).hint("merge"), key_column, "semi"
    ).drop(key_column, rank_column)
