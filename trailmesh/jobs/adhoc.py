"""Ad hoc jobs that run user-supplied SQL or a predefined query."""

from __future__ import annotations

from pyspark.sql import SparkSession

from trailmesh.geometry import Circle, Rectangle
from trailmesh.jobs.arguments import check_paths
from trailmesh.operators.search import search_circle, search_rectangle, run_sql_on_view
from trailmesh.plans import all_queries
from trailmesh.sources import csv
from trailmesh.sources.clustered import read_fixes


def ask_sql(
    spark: SparkSession,
    fixes: str,
    statement: str,
    output: str,
    region: Rectangle | None = None,
    circle: Circle | None = None,
    view: str = "fixes",
    from_table: bool = False,
) -> None:
    """Run SQL over fixes, optionally filtered by a rectangle, a circle or both, and write the result as CSV."""
    check_paths(spark, [fixes], [output])
    fixes_df = read_fixes(spark, fixes, from_table)
    if region:
        fixes_df = search_rectangle(fixes_df, region)
    if circle:
        fixes_df = search_circle(fixes_df, circle)
    csv.write_csv(run_sql_on_view(fixes_df, view, statement), output)


def save_query(spark: SparkSession, query: str, data_dir: str, output: str) -> None:
    """Run a predefined query over a directory of Parquet tables and write the result as Parquet."""
    queries = all_queries()
    if query not in queries:
        raise ValueError(
            f"unknown query {query}; choose from {', '.join(sorted(queries))}"
        )
    check_paths(spark, [data_dir], [output])
    queries[query](spark, data_dir).write.mode("overwrite").parquet(output)
