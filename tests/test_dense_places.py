"""Test that visitor-location pairs in dense areas are not shuffled and do not cause task skew."""

import math
import re

import pytest

from tests.support import timestamp_at, collect_sorted
from trailmesh import settings, workspace
from trailmesh.analytics import footfall
from trailmesh.analytics.pois import colocations
from trailmesh.models import corridors, recommendations
from trailmesh.operators import neighborhoods
from trailmesh.sources import schemas


@pytest.fixture
def shuffles_of(capsys):
    def get_shuffle_input_columns(df):
        """Return the input column names of each shuffle in the physical plan."""
        df.explain("formatted")
        inputs = re.findall(
            r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)",
            capsys.readouterr().out,
            re.MULTILINE,
        )
        return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]

    return get_shuffle_input_columns


@pytest.fixture
def circles(spark):
    """Build four circles of equal radius, each centred in a different tile around the origin."""
    rows = [
        (area_id, "circle", *[None] * 4, area_id % 2 - 0.5, area_id // 2 - 0.5, 250.0)
        for area_id in range(4)
    ]
    return spark.createDataFrame(rows, schemas.SEARCH_AREA)


@pytest.fixture
def crossings(make_fixes):
    """Build 30 trips for 10 objects, 10 per day from Monday to Wednesday, each with 5 of 9 fixes inside `circles`."""
    steps = [(tid, step) for tid in range(30) for step in range(9)]
    return make_fixes(
        [
            (
                tid,
                tid % 10,
                100 * step - 400,
                0,
                timestamp_at(86_400 * (tid % 3) + step),
            )
            for tid, step in steps
        ]
    )


def test_task_count_scales_with_poi_visits(spark, configure):
    configure(settings.GROUP_ROWS, 50)
    points = spark.range(0, 200, 1, 1).selectExpr(
        "id AS oid", "10D AS lon", "10D AS lat"
    )
    pois = spark.range(0, 100, 1, 1).selectExpr("id", "id / 2 AS lon", "0D AS lat")
    visits = footfall.poi_visits(points, pois, 100)
    rows_per_task = [
        n for _, n in collect_sorted(visits.groupBy("_metadata.file_name").count())
    ]
    assert sum(rows_per_task) == 20_000 and max(rows_per_task) < 1_500
    assert settings.get_shuffle_partitions(visits) == 8


def test_colocations_use_one_block_per_sparse_category(spark, monkeypatch):
    blocks = []
    original_map_cogroups = neighborhoods.map_cogroups

    def spy_map_cogroups(queries, targets, keys, *args):
        blocks.extend(collect_sorted(queries.select(keys).distinct()))
        return original_map_cogroups(queries, targets, keys, *args)

    monkeypatch.setattr(neighborhoods, "map_cogroups", spy_map_cogroups)
    pois = [
        (n, f"shop={n % 2}", 5000.0 * (n // 2 % 5), 5000.0 * (n // 10))
        for n in range(50)
    ]
    result_df = colocations(spark.createDataFrame(pois, schemas.POI))
    assert collect_sorted(result_df) == [
        ("shop=0", "shop=1", 25, 1, 1),
        ("shop=1", "shop=0", 25, 1, 1),
    ]
    assert len(blocks) == 2


def test_colocations_handle_duplicate_and_null_ids(spark, any_limits):
    pois = [
        (1, "shop=a,shop=b", 0.0, 0.0),
        (1, "shop=a", 50.0, 0.0),
        (1, "shop=a", 50.0, 0.0),
    ]
    pois += [
        (1, "shop=a", 900.0, 0.0),
        (2, "shop=b", 1000.0, 0.0),
        (3, None, 0.0, 0.0),
        (4, "shop=a", None, 0.0),
    ]
    pois += [(None, "shop=c", 5000.0, 0.0), (5, "shop=c", 7000.0, 0.0)]
    pois += [(n, "shop=d", 32_768.0 - n % 2, 0.0) for n in range(10, 50)]
    assert collect_sorted(colocations(spark.createDataFrame(pois, schemas.POI))) == [
        ("shop=a", "shop=b", 1, 1, 0.5),
        ("shop=b", "shop=a", 1, 0.5, 0.5),
        ("shop=c", "shop=c", 0, 0, 0),
        ("shop=d", "shop=d", 40, 1, 1),
    ]


def test_colocations_are_empty_without_categories(spark):
    assert (
        collect_sorted(
            colocations(
                spark.createDataFrame(
                    [(1, None, 0.0, 0.0), (2, "", 0.0, 0.0)], schemas.POI
                )
            )
        )
        == []
    )


def test_visits_to_low_ranked_pois_do_not_expand_candidate_set(spark):
    pois = spark.range(1000).selectExpr("id", "1000 - id AS visitors")
    visits = pois.where("id = 1 OR id >= 100").selectExpr("1L AS oid", "id")
    candidates = recommendations._popular_candidates(
        spark.sql("SELECT 1L AS oid, 0 AS days"), visits, pois, [], 10
    )
    assert collect_sorted(candidates.select("id")) == [
        (poi_id,) for poi_id in range(11)
    ]


def test_corridor_positions_are_not_shuffled_per_trajectory(
    make_fixes, shuffles_of, monkeypatch
):
    shuffles = []

    def make_spy(func):
        def record_shuffles(df):
            shuffles.extend(shuffles_of(df))
            return func(df)

        return record_shuffles

    for name in ("stage", "checkpoint"):
        monkeypatch.setattr(workspace, name, make_spy(getattr(workspace, name)))
    fixes = make_fixes(
        [
            (tid, tid, 100 * step, tid, timestamp_at(10 * step))
            for tid in range(5)
            for step in range(31)
        ]
    )
    [corridor] = corridors.find_corridors(fixes).collect()
    assert corridor.n_trajectories == 5 and math.isclose(
        corridor.length_m, 3000, abs_tol=300
    )
    assert all(
        columns == {"node", "tid"} for columns in shuffles if {"node", "tid"} <= columns
    )
