"""Tests for physical plan properties that matter at scale, such as pushdown, join strategy and shuffles."""

import re

import pytest

from trailmesh.operators.distance_join import distance_join
from trailmesh.plans import all_queries
from trailmesh.sources.tables import read_table

QUERIES = all_queries()


@pytest.fixture
def explain(spark, awkward_dir, capsys):
    def get_plan(query):
        (
            QUERIES[query](spark, awkward_dir) if isinstance(query, str) else query
        ).explain("formatted")
        return capsys.readouterr().out

    return get_plan


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    ["range_rectangle", "range_circle", "quadrant_membership", "sql_visitors_by_hour"],
)
def test_search_bounds_are_pushed_down_to_scan(explain, name):
    [pushed_filters] = re.findall("PushedFilters: .*", explain(name))
    assert all(
        f"{comparison}ThanOrEqual({axis}" in pushed_filters
        for comparison in ("Greater", "Less")
        for axis in ("lon", "lat")
    )


def test_padded_extent_reads_only_coordinate_columns(explain):
    assert "ReadSchema: struct<lon:double,lat:double>" in explain("padded_extent")


def test_distance_join_with_small_poi_table_avoids_shuffle(spark, awkward_dir, explain):
    fixes, pois = (
        read_table(spark, awkward_dir, name) for name in ("track_points", "pois")
    )
    assert count_shuffles(explain(distance_join(fixes, pois, 100))) == 0


@pytest.mark.parametrize(
    "name", ["distance_join", "distance_self_join", "object_encounters"]
)
def test_spatial_joins_use_equi_joins_when_too_large_to_broadcast(
    explain, cramped, name
):
    plan = explain(name)
    assert "SortMergeJoin" in plan
    assert not re.search("NestedLoop|Cartesian|Python", plan)


@pytest.mark.parametrize(
    "name", ["trip_summary", "remove_gps_spikes", "resample_paths", "simplify_paths"]
)
def test_queries_on_short_paths_use_one_shuffle(explain, name):
    assert count_shuffles(explain(name)) == 1


@pytest.mark.parametrize("name", ["spatial_tiles", "sample_trajectories"])
def test_tiling_and_sampling_avoid_shuffle(explain, name):
    assert count_shuffles(explain(name)) == 0


def test_top_k_applies_limit_before_shuffle(explain):
    assert "TakeOrderedAndProject" in explain("top_k")
    assert re.search(r"row_number\(\), 10, Partial", explain("top_k_per_year"))


def test_segment_endpoints_uses_one_scan_and_one_shuffle(explain):
    plan = explain("segment_endpoints")
    assert plan.count("ReadSchema") == count_shuffles(plan) == 1


def test_sketches_are_built_before_the_first_shuffle(explain):
    assert "tid" not in "".join(
        re.findall("hashpartitioning.*", explain("approx_cell_visitors"))
    )
