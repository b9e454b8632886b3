"""Skewed locations, high sampling rates and very long paths do not cause row explosion."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import timestamp_at, collect_sorted
from trailmesh import settings
from trailmesh.analytics.encounters import daily_encounters
from trailmesh.analytics.footfall import join_visits_to_pois
from trailmesh.analytics.routes import (
    match_paths,
    join_nearby_chunks,
    find_similar_footprints,
)
from trailmesh.analytics.trips import simplify
from trailmesh.models.destinations import place_centres
from trailmesh.operators.combine import deduplicate_within_batches
from trailmesh.operators.components import cluster_points_by_distance
from trailmesh.operators.contacts import join_candidate_trails
from trailmesh.operators.paths import build_paths
from trailmesh.operators.ranking import with_rank


def timestamp_sql(seconds: str) -> str:
    return f"TIMESTAMP_NTZ '{timestamp_at(0)}' + ({seconds}) * INTERVAL 1 SECOND AS ts"


def test_higher_sampling_rate_does_not_add_candidate_pairs(spark):
    def make_dense_fixes(interval_s):
        fixes = spark.range(20 * 600 // interval_s)
        return fixes.selectExpr(
            "id % 20 AS oid",
            timestamp_sql(f"id DIV 20 * {interval_s}"),
            "90D + id % 20 AS lon",
            "99D AS lat",
        )

    assert (
        join_candidate_trails(make_dense_fixes(1)).count()
        == join_candidate_trails(make_dense_fixes(10)).count()
        == 20 * 19 * 3
    )
    expected = [
        (a, b, timestamp_at(0).date(), timestamp_at(0), timestamp_at(599), b - a)
        for a in range(20)
        for b in range(a + 1, 20)
    ]
    assert collect_sorted(daily_encounters(make_dense_fixes(1))) == expected


@pytest.fixture(scope="module")
def halts(spark):
    """Return one trajectory with 5,000 fixes near the origin and 100 around a point 300 m east."""
    lon_expr = "IF(id < 5000, 1 + id / 1e3, 295.05 + (id - 5000) / 1e1) AS lon"
    return spark.range(0, 5100, 1, 1).selectExpr(
        "1L AS tid", lon_expr, "0D AS lat", "1L AS n"
    )


def test_poi_join_preaggregates_fixes_except_near_radius_boundary(spark, halts):
    pois = spark.sql("SELECT 100D AS lon, 0D AS lat")
    visits = join_visits_to_pois(halts, pois, [202], ["tid"], {"n": np.add})
    assert collect_sorted(visits.groupBy("n").count()) == [(1, 70), (5000, 1)]


def test_long_paths_compare_only_nearby_chunks(spark):
    parallel_path_exprs = "id DIV 2 * 1e1 AS lon", "id % 2 * 7e1 AS lat"
    fixes = spark.range(40_000).selectExpr(
        "id % 2 AS tid", timestamp_sql("id DIV 2"), *parallel_path_exprs
    )
    assert collect_sorted(match_paths(fixes)) == [(0, 1, 70)]
    pairs = spark.sql("SELECT 0L AS tid, 1L AS other_tid")
    chunk_pairs = join_nearby_chunks(
        pairs, build_paths(fixes).numbered("number").rows, 300
    )
    assert (
        chunk_pairs.selectExpr("sum(size(points) * size(other_points))").first()[0]
        < 20_000**2 / 50
    )


def test_simplify_reduces_long_straight_path_to_endpoints(spark):
    fixes = spark.range(200_000).selectExpr(
        "1L AS tid", timestamp_sql("id"), "id * 3D AS lon", "id * 4D AS lat"
    )
    assert collect_sorted(simplify(build_paths(fixes)).rows.select("ts")) == [
        (timestamp_at(0),),
        (timestamp_at(199_999),),
    ]


def test_simplify_is_independent_of_path_split_threshold(make_fixes, configure):
    walk = np.random.default_rng(0).integers(-40, 41, (400, 2)).cumsum(axis=0)
    fixes = [(1, 1, x, y, timestamp_at(30 * step)) for step, (x, y) in enumerate(walk)]
    fixes = make_fixes(
        fixes + [(2, 1, 0, 90 * (step % 2), timestamp_at(step)) for step in range(151)]
    )
    expected = collect_sorted(simplify(build_paths(fixes)).rows)
    configure(settings.GROUP_ROWS, 100)
    assert collect_sorted(simplify(build_paths(fixes)).rows) == expected


@pytest.mark.parametrize("bulge, n_components", [(0.9, 2), (1.1, 1)])
def test_dense_cells_merge_only_within_distance_threshold(spark, bulge, n_components):
    # Two rotated parallel lines of 3,000 points are 101 m apart. One midpoint is offset `bulge` m towards the other line.
    along = "(id DIV 2 / 1e2)"
    across = f"(id % 2 * 101 + IF(id = 3000, {bulge}, 0))"
    points = spark.range(6000).selectExpr(
        f"10 + 0.96D * {across} - 0.28D * {along} AS lon",
        f"1 + 0.28D * {across} + 0.96D * {along} AS lat",
    )
    assert (
        cluster_points_by_distance(points, 100).select("component").distinct().count()
        == n_components
    )


def test_identical_footprints_are_all_paired(spark):
    fixes = spark.range(60 * 12).selectExpr(
        "id DIV 12 AS tid", "(id % 12 + id DIV 600) * 250D AS lon", "0D AS lat"
    )
    pair_counts = (
        find_similar_footprints(fixes)
        .groupBy("similarity")
        .agg(F.count("*"), F.count_distinct("tid_a", "tid_b"))
    )
    assert collect_sorted(pair_counts) == [
        (11 / 13, 500, 500),
        (1, 50 * 49 // 2 + 45, 50 * 49 // 2 + 45),
    ]


def test_centres_are_weighted_by_destination_frequency(spark):
    lon_expr = "CASE id WHEN 0 THEN 9e4 WHEN 1 THEN 3e2 ELSE 0 END AS lon"
    endpoints = spark.range(30_002).selectExpr("id AS tid", lon_expr, "0D AS lat")
    cluster_sizes = place_centres(endpoints, k=2).groupBy(F.round("centre_lon")).count()
    assert collect_sorted(cluster_sizes) == [(0, 30_001), (90_000, 1)]


def test_hot_key_is_deduplicated_map_side(spark):
    df = spark.range(0, 40_000, 1, 2).selectExpr(
        "IF(id = 7, 1, NULL) AS key", "0D AS lon"
    )
    assert collect_sorted(deduplicate_within_batches(df)) == [(None, 0)] * 4 + [(1, 0)]


def test_large_group_is_ranked_correctly_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    ranked = with_rank(
        spark.range(3000).selectExpr("id", "id < 2900 AS hot"), ["hot"], [F.desc("id")]
    )
    assert ranked.where("rank = IF(hot, 2900, 3000) - id").count() == 3000
