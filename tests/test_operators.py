"""Tests for the core operators on skewed data, covering both small-data and large-data plans."""

import math
import random
import statistics
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import timestamp_at, collect_sorted, with_read_counter
from trailmesh import settings, workspace
from trailmesh.operators import skew
from trailmesh.operators.components import (
    cluster_points_by_distance,
    connected_components,
)
from trailmesh.operators.contacts import find_contacts, join_candidate_trails
from trailmesh.operators.density import position_densities
from trailmesh.operators.distance_join import distance_join
from trailmesh.operators.medians import aggregate_with_median
from trailmesh.operators.nearest import nearest_join
from trailmesh.operators.ranking import with_running_total
from trailmesh.operators.timelines import Timelines

POINT_SCHEMA = "id BIGINT, lon DOUBLE, lat DOUBLE"


def lattice_points(n, max_coord, seed=1):
    rng = random.Random(seed)
    return [
        (
            point_id,
            float(rng.randint(-max_coord, max_coord)),
            float(rng.randint(-max_coord, max_coord)),
        )
        for point_id in range(n)
    ]


@pytest.mark.parametrize(
    "how, n_rows",
    [("inner", 400_000), ("left", 500_000), ("semi", 200_000), ("anti", 100_000)],
)
def test_skew_join_spreads_hot_key_across_partitions_without_losing_rows(
    spark, cramped, configure, how, n_rows
):
    configure("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(300_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    uniform_df = spark.range(300_000).selectExpr("id DIV 2 AS key", "id AS other_id")
    partition_sizes = [
        n
        for _, n in skew.join(skewed_df, uniform_df, ["key"], how)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == n_rows
    assert max(partition_sizes) < n_rows / 4


def test_fits_broadcast_accounts_for_variable_length_columns(spark, configure):
    configure(settings.BROADCAST_BYTES, 10_000)
    df = spark.range(10)
    assert skew.fits_broadcast(df.selectExpr("id", "'short' AS text"))
    assert not skew.fits_broadcast(df.selectExpr("id", "repeat('x', 2000) AS text"))
    assert not skew.fits_broadcast(
        df.selectExpr("id", "struct(sequence(0, 500) AS items) AS nested")
    )


@pytest.mark.parametrize("radius, radii_per_cell", [(0, 1), (5, 1), (5, 4), (13, 0.5)])
def test_distance_join_finds_each_pair_once(spark, radius, radii_per_cell):
    left = lattice_points(150, 15)
    right = lattice_points(60, 15, seed=2) * 2
    invalid_points = [(-1, math.nan, math.nan), (-2, None, 0.0), (-3, math.inf, 0.0)]
    input_dfs = [
        spark.createDataFrame(side + invalid_points, POINT_SCHEMA)
        for side in (left, right)
    ]
    pairs = distance_join(*input_dfs, radius, radii_per_cell=radii_per_cell)
    assert collect_sorted(pairs) == sorted(
        a + b for a in left for b in right if math.dist(a[1:], b[1:]) <= radius
    )


@pytest.mark.parametrize("radius", [-1, math.nan, math.inf])
def test_distance_join_rejects_invalid_radius(spark, radius):
    points = spark.createDataFrame([], POINT_SCHEMA)
    with pytest.raises(ValueError, match="radius"):
        distance_join(points, points, radius)


def test_position_densities_match_brute_force_on_skewed_data(spark, any_limits):
    points = (
        lattice_points(2500, 90)
        + lattice_points(300, 4000)
        + [(0, 5.0, 5.0)] * 1200
        + [(0, 1e300, -1e300)]
    )
    actual = np.array(
        position_densities(spark.createDataFrame(points, POINT_SCHEMA), 100).collect()
    )
    _, lon, lat = np.array(points).T
    assert len(actual) == len({point[1:] for point in points})
    assert np.array_equal(
        actual[:, 2],
        (np.hypot(actual[:, [0]] - lon, actual[:, [1]] - lat) <= 100).sum(axis=1),
    )


def test_nearest_join_deduplicates_sites_by_id(spark, any_limits):
    sites = [(1, lon, lat) for _, lon, lat in lattice_points(200, 30)] + [
        (5, 900.0, 0.0),
        (4, 0.0, 900.0),
        (3, 9e5, 0.0),
    ]
    point = spark.createDataFrame([(0.0, 0.0)], "lon DOUBLE, lat DOUBLE")
    actual = nearest_join(point, spark.createDataFrame(sites, POINT_SCHEMA), k=5)
    assert collect_sorted(actual.select("place", "id")) == [
        (1, 1),
        (2, 4),
        (3, 5),
        (4, 3),
    ]


def test_nearest_join_with_many_broadcast_sites(spark, configure):
    configure(settings.GROUP_ROWS, 100)
    points = lattice_points(400, 60)
    sites = lattice_points(300, 40, seed=2)
    input_dfs = spark.createDataFrame(
        points, "tid BIGINT, lon DOUBLE, lat DOUBLE"
    ), spark.createDataFrame(sites, POINT_SCHEMA)
    expected = [
        (tid, min(sites, key=lambda s: (s[1] - x) ** 2 + (s[2] - y) ** 2)[0])
        for tid, x, y in points
    ]
    assert collect_sorted(nearest_join(*input_dfs).select("tid", "id")) == expected


def test_nearest_join_splits_dense_cells_without_rescanning_points(
    spark, cramped, monkeypatch
):
    points = lattice_points(60, 40_000) + [(60, 4e6, 0.0)]
    sites = lattice_points(200, 40_000, seed=2)
    input_dfs = spark.createDataFrame(
        points, "tid BIGINT, lon DOUBLE, lat DOUBLE"
    ), spark.createDataFrame(sites, POINT_SCHEMA)
    rows_read = spark.sparkContext.accumulator(0)
    original_stage = workspace.stage
    monkeypatch.setattr(
        workspace, "stage", lambda df: with_read_counter(original_stage(df), rows_read)
    )
    nearest_join(*input_dfs)
    # Two scans run before rows are assigned to cells: one for cell bounds and one to detect hot keys.
    assert rows_read.value == 2 * len(points + sites)


@pytest.mark.parametrize("k", [1, 2])
def test_nearest_join_handles_duplicate_and_invalid_rows_at_mixed_densities(
    spark, cramped, k
):
    points = lattice_points(30, 40_000) + lattice_points(30, 300) + [(None, 4e6, 0.0)]
    sites = [
        (n % 150, x, y)
        for n, x, y in lattice_points(200, 40_000, seed=2)
        + lattice_points(200, 300, seed=3)
    ]
    invalid_points = [(0, None, 0.0), (0, math.nan, 0.0), (0, 0.0, math.inf)]
    actual = nearest_join(
        spark.createDataFrame(
            2 * points + invalid_points, "tid BIGINT, lon DOUBLE, lat DOUBLE"
        ),
        spark.createDataFrame(
            2 * sites + invalid_points + [(None, 0.0, 0.0)], POINT_SCHEMA
        ),
        k,
    )
    expected = []
    for _, x, y in points:
        ranked_ids = dict.fromkeys(
            site[0]
            for site in sorted(
                sites, key=lambda s: ((s[1] - x) ** 2 + (s[2] - y) ** 2, s[0])
            )
        )
        expected += [
            (x, y, rank, site_id)
            for rank, site_id in enumerate(list(ranked_ids)[:k], 1)
        ]
    assert collect_sorted(actual.select("lon", "lat", "place", "id")) == sorted(
        expected
    )


def test_nearest_join_is_empty_without_valid_points(spark, cramped):
    points = spark.createDataFrame([(None, 2.0)], "lon DOUBLE, lat DOUBLE")
    assert (
        collect_sorted(
            nearest_join(points, spark.createDataFrame([(1, 0.0, 0.0)], POINT_SCHEMA))
        )
        == []
    )


def test_nearest_join_returns_null_match_without_valid_sites(spark):
    point = spark.createDataFrame([(1.0, 2.0)], "lon DOUBLE, lat DOUBLE")
    assert collect_sorted(
        nearest_join(point, spark.createDataFrame([(1, None, 0.0)], POINT_SCHEMA))
    ) == [(1, 2, 1, None, None)]


def test_contact_join_skips_self_comparisons_for_skewed_object(spark):
    # A self-join of these fixes would take 40 billion comparisons.
    observations = spark.range(200_001).selectExpr(
        "bigint(id = 0) AS oid",
        "TIMESTAMP_NTZ '2009-02-02 08:00:00' AS ts",
        "id / 1e4 + 60 AS lon",
        "99D AS lat",
    )
    comparison_stats = join_candidate_trails(observations).selectExpr(
        "sum(size(fixes) * size(other_fixes))", "max(size(fixes)) < 2000"
    )
    assert collect_sorted(comparison_stats) == [(2 * 200_000, True)]
    contacts = (
        find_contacts(observations).groupBy("oid_a", "oid_b").agg(F.min("distance_m"))
    )
    assert collect_sorted(contacts) == [(0, 1, pytest.approx(1e-4))]


def test_connected_components_on_chain_and_star_graphs(spark, any_limits):
    chain = random.Random(3).sample(range(700), 700)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 1400)),
        (9000, 9001),
        (9001, 9000),
        (9002, 9002),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a BIGINT, b BIGINT")
    ).collect()
    assert brute_force.group_by_label(actual) == brute_force.components(
        {node for edge in edges for node in edge}, edges
    )


def test_distance_clustering_matches_brute_force(spark):
    # These two cells are linked only through points that are not their corner representatives.
    cell_points = [
        (x + side * 139.0, y)
        for side in (0, 1)
        for x in (7075.0, 7110.0)
        for y in (1.0, 69.0)
    ]
    cell_points += [(7115.0, 35.0), (7213.0, 35.0)]
    points = lattice_points(500, 1000) + [
        (1000 + i, *position) for i, position in enumerate(cell_points)
    ]
    actual = (
        cluster_points_by_distance(spark.createDataFrame(points, POINT_SCHEMA), 100)
        .select("id", "component")
        .collect()
    )
    edges = [
        (a[0], b[0])
        for a, b in combinations(points, 2)
        if math.dist(a[1:], b[1:]) <= 100
    ]
    assert brute_force.group_by_label(actual) == brute_force.components(
        [point[0] for point in points], edges
    )
    assert frozenset(range(1000, 1010)) in brute_force.group_by_label(actual)


def test_medians_are_exact(spark, any_limits):
    rng = random.Random(4)
    groups = [
        [rng.random() for _ in range(301)],
        [rng.random() * 1e-6 for _ in range(399)] + [1e3],
        [1.0] * 50 + [9.0] * 50,
        [0.0] * 200 + [rng.random() for _ in range(100)],
        [7.0] * 40,
        [2.0, 3.0],
    ]
    df = spark.createDataFrame(
        [(key, value) for key, group in enumerate(groups) for value in group],
        "key INT, value DOUBLE",
    )
    actual = aggregate_with_median(df, ["key"], "value", "median", F.count("*"))
    assert collect_sorted(actual) == [
        (key, len(group), statistics.median(group)) for key, group in enumerate(groups)
    ]


def test_bucketed_timelines_match_plain_window_functions(spark):
    rng = random.Random(5)
    events = {
        (key, rng.choice([0, 3600, 90_000]) * rng.randrange(6) + rng.randrange(4))
        for key in (1, 2)
        for _ in range(40)
    }
    events |= {(2, 7200 + second) for second in range(30)} | {(3, 0)}
    df = spark.createDataFrame(
        [(key, timestamp_at(offset), offset) for key, offset in events],
        "key INT, ts TIMESTAMP_NTZ, value INT",
    )
    unbucketed, bucketed = (
        Timelines(("key",), *parts).numbered("n").shift(["value"], a=-2, b=1, c=5)
        for parts in (
            [df],
            [df.limit(0), df],
        )
    )
    assert collect_sorted(bucketed.rows) == collect_sorted(unbucketed.rows)


def test_running_totals_span_blocks(spark):
    histogram = spark.createDataFrame(
        [(-9000, 1), (-1, 2), (0, 4), (1, 8), (10**12, 16)], "key BIGINT, n BIGINT"
    )
    totals = with_running_total(histogram, "key", "n").select("before", "total")
    assert collect_sorted(totals) == [
        (prefix_sum, 31) for prefix_sum in (0, 1, 3, 7, 15)
    ]
