"""Cogroup two DataFrames and process each group as Arrow tables. Callers must bound the group size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    solve: Callable[..., pa.Table],
    schema: StructType | str,
) -> DataFrame:
    # Assign new column IDs; Spark rejects two sides with shared lineage as ambiguous.
    right = right.toDF(*right.columns)
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(solve, schema)
