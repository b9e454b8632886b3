"""Recommend POIs that an object has not visited yet but is likely to."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmesh import settings, study, workspace
from trailmesh.analytics.footfall import poi_sites, poi_visits
from trailmesh.functions.spatial import grid_cell
from trailmesh.functions.temporal import day_of, is_before
from trailmesh.operators import skew
from trailmesh.operators.contacts import select_observations
from trailmesh.operators.ranking import with_rank, top_k_per_group

# Weight of ln(1 + days spent in a POI's district) in the POI's score.
FAMILIARITY_WEIGHT = 4.0
# Candidate ranks per page. Paging limits skew from objects that have visited almost every POI.
PAGE_SIZE = 10_000
DISTRICT_COLUMNS = ["cx", "cy"]


def recommend_pois(
    fixes: DataFrame,
    pois: DataFrame,
    k: int = 10,
    training_end: date = study.TRAINING_END,
    radius: float = study.NEARBY_METRES,
    district_size: float = 16_000.0,
) -> DataFrame:
    """Recommend the top `k` unvisited POIs, ranked by ``place``, for each object with a visit before `training_end`.

    POIs visited by other objects are scored by visitor count and by the days the object spent in their district.
    The result is equivalent to scoring every object-POI pair, but the global popularity ranking and those of
    the object's districts are only read about as deep as needed to find `k` unvisited POIs in each.
    """
    history = select_observations(fixes).where(is_before(training_end))
    sites = poi_sites(pois)
    visits = poi_visits(history.drop("ts"), sites, radius)
    with settings.scale_partitions_for_pairs(visits, visits.count()):
        popularity = workspace.checkpoint(
            visits.groupBy("id").agg(F.count("*").alias("visitors"))
        )
        visitors = workspace.checkpoint(visits.select("oid").distinct())

        district_pois = (
            sites.withColumns(grid_cell(district_size))
            .select(*DISTRICT_COLUMNS, "id")
            .distinct()
        )
        district_pois = workspace.checkpoint(district_pois.join(popularity, "id"))
        district_days = history.withColumns(grid_cell(district_size)).groupBy(
            "oid", *DISTRICT_COLUMNS
        )
        district_days = district_days.agg(
            F.count_distinct(day_of()).alias("days")
        ).join(visitors, "oid", "semi")

        candidates = _popular_candidates(
            district_days, visits, district_pois, DISTRICT_COLUMNS, k
        ).unionByName(
            _popular_candidates(
                visitors.withColumn("days", F.lit(0)), visits, popularity, [], k
            )
        )
        score = F.expr(f"visitors * (1 + {FAMILIARITY_WEIGHT} * ln(1 + days))")
        candidates = candidates.groupBy("oid", "id").agg(F.max(score).alias("score"))
        top_pois = top_k_per_group(
            candidates.join(visits, ["oid", "id"], "anti"),
            ["oid"],
            [F.desc("score"), "id"],
            k,
        )
        return workspace.stage(top_pois.select("oid", "place", "id"))


def _popular_candidates(
    objects: DataFrame, visits: DataFrame, pois: DataFrame, area_keys: list[str], k: int
) -> DataFrame:
    """Return the most popular POIs per object and area, down to at least the `k`-th unvisited one."""
    ranking = workspace.checkpoint(
        with_rank(pois, area_keys, [F.desc("visitors"), "id"])
    )
    objects = objects.join(
        _visited_count_bounds(visits, ranking, area_keys, k),
        ["oid", *area_keys],
        "left",
    )
    objects = workspace.checkpoint(objects.fillna(0, "n_visited"))
    page_starts = F.expr(f"explode(sequence(1, n_visited + {k}, {PAGE_SIZE}))")
    pages = objects.withColumn("top", page_starts).repartition("oid", "top")
    ranks = pages.withColumn(
        "rank",
        F.expr(
            f"explode(sequence(top, least(top + {PAGE_SIZE - 1}, n_visited + {k})))"
        ),
    )
    return skew.join(ranks, ranking, [*area_keys, "rank"]).select(
        "oid", "id", "visitors", "days"
    )


def _visited_count_bounds(
    visits: DataFrame, ranking: DataFrame, area_keys: list[str], k: int
) -> DataFrame:
    """Compute ``n_visited`` per object and area so that the top ``n_visited + k`` ranks include `k` unvisited POIs.

    Visits are counted in rank buckets that double in size. Buckets preceded by `k` unvisited ranks
    cannot affect the result and are skipped.
    """
    ranked_visits = skew.join(visits, ranking.select("id", *area_keys, "rank"), ["id"])
    buckets = ranked_visits.groupBy("oid", *area_keys, F.floor(F.log2("rank")))
    buckets = buckets.agg(F.min("rank").alias("first"), F.count("*").alias("n"))
    visited_before = F.sum("n").over(
        Window.partitionBy("oid", *area_keys).orderBy("first")
    ) - F.col("n")
    buckets = buckets.withColumn(
        "new_before", F.col("first") - 1 - visited_before
    ).where(F.col("new_before") < k)
    return buckets.groupBy("oid", *area_keys).agg(F.sum("n").alias("n_visited"))
