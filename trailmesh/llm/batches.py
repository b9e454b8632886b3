"""Apply vectorised functions to a DataFrame column in chunks of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from trailmesh.functions.text import quoted
from trailmesh.llm.spans import offsets_from_counts, to_byte_buffer

CHUNK_BYTES = 2 << 20
CHUNK_ROWS = 1 << 15


def chunk_ranges(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices of at most CHUNK_ROWS rows and `max_size` total size. An oversized row gets its own slice."""
    offsets, start = offsets_from_counts(sizes), 0
    while start < len(sizes):
        stop = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        stop = min(max(stop, start + 1), start + CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def value_sizes(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or the element count of each list."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def iter_chunks(
    batches: Iterator[pa.RecordBatch], column: str, max_size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield all rows of `batches` in chunks that hold about `max_size` bytes of `column`."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in chunk_ranges(value_sizes(batch[column]), max_size)
        )
        _release_memory()


def _release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise retain their peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    output_ddl: str,
    compute: Callable[[pa.Array], Mapping],
    max_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Add or replace the columns declared in `output_ddl` by applying `compute` to chunks of `input_col`.

    Only `input_col` is sent to the Python workers, and no shuffle is required.
    """
    schema = StructType.fromDDL(output_ddl)
    arrow_type = to_arrow_type(schema)

    def process_chunk(values: pa.Array) -> pa.Array:
        computed = compute(values)
        if values.nbytes > 4 * CHUNK_BYTES:
            _release_memory()
        return pa.StructArray.from_arrays(
            [pa.array(computed[f.name], f.type) for f in arrow_type],
            fields=list(arrow_type),
        )

    def process_batch(values: pa.Array) -> pa.Array:
        chunks = [
            process_chunk(values[row_slice])
            for row_slice in chunk_ranges(value_sizes(values), max_size)
        ]
        _release_memory()
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    # Wrap the UDF in a Spark generator so it is evaluated once, however many filters and columns use its result.
    computed_cols = F.inline(F.array(F.arrow_udf(process_batch, schema)(input_col)))
    return df.select(
        *(quoted(name) for name in df.columns if name.lower() not in schema.names),
        computed_cols,
    )


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each group of numbers into one binary value, which Spark transfers much faster than an array."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def unpack(
    packed: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack` into flat values and group offsets."""
    data, byte_offsets = to_byte_buffer(packed)
    return data.view(dtype), byte_offsets // np.dtype(dtype).itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
