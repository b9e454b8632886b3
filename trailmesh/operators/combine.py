"""Map-side reductions that Spark has no operator for. Each works on one Arrow batch at a time.

They need no shuffle, are unaffected by key skew, and use memory bounded by the batch size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from trailmesh.kernels.arrays import columns, distinct_rows, sorted_groups

POINT_GROUP_BOX_COLUMNS = [
    f"clump_{side}_{axis}" for side in ("min", "max") for axis in ("lon", "lat")
]


def map_batches(
    df: DataFrame,
    reduce_batch: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    return df.mapInArrow(
        lambda batches: (reduce_batch(batch) for batch in batches if len(batch)), schema
    )


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch. Unlike `distinct`, this is stateless in a streaming query."""
    return map_batches(df, distinct_rows, df.schema)


def group_points_by_cell(
    points: DataFrame,
    by: Sequence[str],
    size: float,
    aggregations: Mapping[str, np.ufunc] | None = None,
    extra_prefixes: Sequence[str] = (),
) -> DataFrame:
    """Group points with valid positions by cell and `by` columns, so that a join handles each group as one row.

    A group has the `by` columns, one member's ``lon`` and ``lat``, and a bounding box in
    `POINT_GROUP_BOX_COLUMNS`. The box covers the members' positions, including those named by
    `extra_prefixes`; a null coordinate makes it unbounded. The other columns are stored in two forms for
    `explode_point_groups`: per member, and as one representative row whose `aggregations` columns hold
    the group's sums, minima or maxima.
    """
    value_columns = [name for name in points.columns if name not in by]
    members_type = ArrayType(points.select(value_columns).schema.toNullable())
    added_fields = [StructField(name, DoubleType()) for name in POINT_GROUP_BOX_COLUMNS]
    added_fields += [StructField(name, members_type) for name in ("_one", "_all")]
    schema = StructType([*points.select(*by, "lon", "lat").schema, *added_fields])

    def group_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        order, starts = sorted_groups(
            batch, by, *(np.floor(axis / size) for axis in columns(batch, "lon", "lat"))
        )
        batch, counts = batch.take(order), np.diff(starts, append=len(order))
        first_rows = batch.take(starts)
        box = [
            ufunc.reduceat(np.where(np.isnan(values), fill_value, values), starts)
            for ufunc, fill_value in ((np.minimum, -np.inf), (np.maximum, np.inf))
            for values in (
                ufunc.reduce(columns(batch, *(p + axis for p in ("", *extra_prefixes))))
                for axis in ("lon", "lat")
            )
        ]
        aggregates = {
            name: ufunc.reduceat(*columns(batch, name), starts)
            for name, ufunc in (aggregations or {}).items()
        }
        representatives = pa.record_batch(
            {name: aggregates.get(name, first_rows[name]) for name in value_columns}
        )
        members = batch.select(value_columns).filter(np.repeat(counts > 1, counts))
        list_arrays = [
            pa.ListArray.from_arrays(
                np.append(0, np.cumsum(lengths)).astype(np.int32),
                rows.to_struct_array(),
            )
            for rows, lengths in (
                (representatives, np.ones_like(counts)),
                (members, counts * (counts > 1)),
            )
        ]
        return pa.record_batch(
            [*first_rows.select([*by, "lon", "lat"]).columns, *box, *list_arrays],
            schema.names,
        )

    return map_batches(points, group_batch, schema)


def explode_point_groups(groups: DataFrame, is_uniform: Column) -> DataFrame:
    """Return one representative row for each group where `is_uniform` holds, and one row per member otherwise."""
    members = F.when(is_uniform | (F.size("_all") == 0), F.col("_one")).otherwise(
        F.col("_all")
    )
    return groups.select(
        *groups.drop("lon", "lat", *POINT_GROUP_BOX_COLUMNS, "_one", "_all").columns,
        F.inline(members),
    )
