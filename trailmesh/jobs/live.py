"""Entry point for running a streaming job by name."""

from __future__ import annotations

from pyspark.sql import SparkSession

from trailmesh.jobs.arguments import check_paths
from trailmesh.sources import files, schemas
from trailmesh.streaming import alerts, counts, ingest, tracking

STREAMS = {
    "load-csv": ingest.CsvIngest,
    "distinct-fixes": ingest.DistinctFixes,
    "hourly-visitors": counts.HourlyVisitors,
    "cell-occupancy": counts.CellOccupancy,
    "poi-footfall": counts.PoiFootfall,
    "latest-positions": tracking.LatestPositions,
    "object-sessions": tracking.ObjectSessions,
    "quadrant-transitions": tracking.QuadrantTransitions,
    "circle-crossings": alerts.CircleCrossings,
    "encounters": alerts.Encounters,
}


def follow(
    spark: SparkSession,
    stream: str,
    inbox: str,
    folder: str,
    poi_table: str | None = None,
    files_per_batch: int | None = None,
    once: bool = False,
) -> None:
    """Run a streaming job on an input directory, resuming from its last checkpoint."""
    if (stream == "poi-footfall") != bool(poi_table):
        raise ValueError(
            "poi-footfall needs a POI table, and no other stream takes one"
        )
    check_paths(spark, [inbox, *filter(None, [poi_table])], [])
    if files.is_within(spark, folder, inbox):
        raise ValueError(f"the job's folder {folder} lies inside its inbox")
    options = (
        {"pois": spark.read.schema(schemas.POI).parquet(poi_table)} if poi_table else {}
    )
    job = STREAMS[stream](spark, folder, **options)
    if once:
        job.catch_up(inbox, files_per_batch)
    else:
        job.start(inbox, files_per_batch)
        spark.streams.awaitAnyTermination()
