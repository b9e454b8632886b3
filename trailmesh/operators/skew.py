"""Equi-joins that keep partitions balanced when the join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from trailmesh import settings, workspace
from trailmesh.functions.text import quoted

# Per-row overhead in a broadcast hash table, excluding the row's values.
ROW_OVERHEAD_BYTES = 48
# Inputs whose files exceed this multiple of the broadcast threshold are treated as too large without a scan.
BROADCAST_CUTOFF_FACTOR = 256

# Key frequencies are estimated from a sample. This affects only partitioning, never the join result.
SAMPLE_RATE = 0.01
MIN_SLICE_ROWS = 4_000
MAX_HOT_KEYS = 100_000


def join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    together: Sequence[str] | None = None,
) -> DataFrame:
    """Join a large, possibly skewed `left` to `right` on `keys`; `how` is inner, left, semi or anti.

    The size of `right` is measured first, so materialise it if it is expensive to compute. If it is small
    enough, it is broadcast and `left` is not shuffled. Otherwise this falls back to `salted_join`.
    """
    if fits_broadcast(right):
        return left.join(F.broadcast(right), list(keys), how)
    return salted_join(left, right, keys, how, together)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    together: Sequence[str] | None = None,
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of `left` and replicates the matching `right` rows per salt.

    Finding the hot keys takes an extra scan of `left`. Rows in the same input partition with equal
    `together` columns get the same salt, which helps a later aggregation by those columns.
    """
    keys = list(keys)
    hot_keys = _find_hot_keys(left, keys)
    if hot_keys is None:
        return left.join(right.hint("merge"), keys, how)

    # Hash the values and partition id instead of using random numbers, so the salt is stable across task retries.
    hashable_cols = [
        quoted(name) for name, data_type in left.dtypes if "map<" not in data_type
    ]
    salt_hash = F.xxhash64(
        F.spark_partition_id(), *(hashable_cols if together is None else together)
    )
    n_salts = F.coalesce("_slices", F.lit(1))
    salted = left.join(F.broadcast(hot_keys), keys, "left").withColumn(
        "_salt", F.pmod(salt_hash, n_salts)
    )
    replicated = right.join(F.broadcast(hot_keys), keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted.drop("_slices")
        .join(replicated.drop("_slices").hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether `df` fits within the broadcast threshold.

    The size is measured because Spark's own estimate does not account for exploded rows or compressed text.
    """
    if _scanned_bytes(df) > BROADCAST_CUTOFF_FACTOR * max(
        settings.get_broadcast_threshold(df), 1 << 20
    ):
        return False
    size_exprs = [
        _byte_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    ]
    size_bytes = df.selectExpr(
        f"sum({ROW_OVERHEAD_BYTES}L + {' + '.join(size_exprs)})"
    ).first()[0]
    return (size_bytes or 0) <= settings.get_broadcast_threshold(df)


def _scanned_bytes(df: DataFrame) -> int:
    """Return the source file size if `df` is a file scan with only projections and filters, otherwise 0."""
    plan = df._jdf.queryExecution().analyzed()
    while (node_name := plan.nodeName()) in ("Project", "Filter"):
        plan = plan.child()
    return plan.relation().sizeInBytes() if node_name == "LogicalRelation" else 0


def _byte_size_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the in-row size of `expr` in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _byte_size_sql(f"{expr}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        return f"24 + coalesce(aggregate({expr}, 0L, (total, item) -> total + {_byte_size_sql('item', data_type.elementType)}), 0)"
    return "8"


def _find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return the keys worth salting with their salt bucket count (``_slices``), or None if there are none.

    The target bucket size is at least 1 / MAX_HOT_KEYS of the frequent keys' sampled rows, which bounds
    the size of the result.
    """
    min_sample_count = MIN_SLICE_ROWS * SAMPLE_RATE
    key_counts = (
        df.select(*keys)
        .sample(SAMPLE_RATE, seed=0)
        .groupBy(*keys)
        .agg(F.count("*").alias("_weight"))
    )
    frequent_keys = workspace.checkpoint(
        key_counts.where(F.col("_weight") > min_sample_count)
    )
    total_count = frequent_keys.agg(F.sum("_weight")).first()[0]
    if total_count is None:
        return None
    bucket_size = max(
        min_sample_count,
        total_count / min(MAX_HOT_KEYS, 16 * settings.get_shuffle_partitions(df)),
    )
    return frequent_keys.select(
        *keys, F.ceil(F.col("_weight") / bucket_size).alias("_slices")
    ).where("_slices > 1")
