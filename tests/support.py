"""Shared test helpers for running reference SQL, comparing results and building input rows."""

from __future__ import annotations

from datetime import datetime, timedelta

import duckdb
import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmesh import settings
from trailmesh.sources.tables import SCHEMAS

MONDAY = datetime(2009, 2, 2, 8)

# Low thresholds force small inputs to use the query plans intended for large or skewed data.
LOW_MEMORY_CONF = {
    settings.BROADCAST_BYTES: "0",
    settings.GROUP_ROWS: "12",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after the `MONDAY` base time."""
    return MONDAY + timedelta(seconds=seconds)


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def with_read_counter(df: DataFrame, counter: Accumulator) -> DataFrame:
    """Return the same rows, incrementing `counter` each time a row is read."""

    def count_row() -> bool:
        counter.add(1)
        return True

    return df.where(F.udf(count_row, "boolean").asNondeterministic()())


def connect_duckdb(data_dir: str, **results: DataFrame) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table and each named Spark result."""
    conn = duckdb.connect()
    for name in SCHEMAS:
        conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    for name, df in results.items():
        conn.register(name, df.toArrow())
    return conn


def run_sql(conn: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return conn.execute(sql).fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` matches the SQL result's schema and rows, ignoring row order and floating-point rounding."""
    actual = df.toArrow()
    expected = pa.table(connect_duckdb(data_dir).sql(sql))
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(actual_col.type):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
            continue
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-11,
                atol=1e-6,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), name


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-floating-point columns first so that rounding cannot change the row order."""
    sort_fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
