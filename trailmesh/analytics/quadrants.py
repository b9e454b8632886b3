"""Movement within and between the four quadrants of a region."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmesh import study
from trailmesh.functions.spatial import in_rectangle
from trailmesh.functions.temporal import year_and_month
from trailmesh.geometry import Rectangle
from trailmesh.operators.paths import build_trips
from trailmesh.operators.search import search_rectangle
from trailmesh.operators.segments import SEGMENT_KEYS


def count_transitions(
    endpoints: DataFrame, region: Rectangle = study.REGION, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``same_quadrant`` and ``different_quadrant`` segments from the `segment_endpoints` output.

    A segment is included if two of its endpoints lie in the region. It adds 1 to ``same_quadrant`` for
    each quadrant that contains two of them, and ``different_quadrant`` is the remainder. Quadrants share
    borders, so a segment along a midline adds 2 to ``same_quadrant`` and -1 to ``different_quadrant``.
    """
    n_containing_quadrants = sum(
        (F.count_if(in_rectangle(quadrant)) >= 2).cast("int")
        for quadrant in region.quadrants().values()
    )
    segments = search_rectangle(endpoints, region).groupBy(*SEGMENT_KEYS)
    segments = segments.agg(
        F.count("*").alias("n_endpoints"), n_containing_quadrants.alias("same")
    ).where("n_endpoints >= 2")
    return segments.groupBy(*by).agg(
        F.expr("coalesce(sum(same), 0) AS same_quadrant"),
        F.expr("coalesce(sum(1 - same), 0) AS different_quadrant"),
    )


def monthly_flow_matrix(
    fixes: DataFrame, region: Rectangle = study.REGION
) -> DataFrame:
    """Count trips per start month, ``from_zone`` and ``to_zone``, where a zone is a quadrant or ``outside``.

    Each point maps to exactly one zone, with points on a midline assigned to the top or right quadrant.
    """

    def get_zone(prefix: str) -> Column:
        row = F.when(F.col(f"{prefix}lat") >= region.mid_lat, "T").otherwise("B")
        side = F.when(F.col(f"{prefix}lon") >= region.mid_lon, "R").otherwise("L")
        return F.when(in_rectangle(region, prefix), F.concat(row, side)).otherwise(
            "outside"
        )

    keys = year_and_month("start_ts") | {
        "from_zone": get_zone("start_"),
        "to_zone": get_zone("end_"),
    }
    return (
        build_trips(fixes)
        .withColumns(keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("n_trips"))
    )
