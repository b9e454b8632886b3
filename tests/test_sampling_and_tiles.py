"""Check that sample sizes are exact, tiles are balanced, and both are independent of input partitioning."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.support import run_sql, assert_matches_sql, connect_duckdb, collect_sorted
from trailmesh.operators.sampling import sample_exact, sample_groups
from trailmesh.operators.tiling import assign_tiles, bounding_boxes
from trailmesh.plans import basics, reports, spatial, sql
from trailmesh.sources.tables import read_table


def assert_uniform_sample(sample, population):
    assert len(sample) == len(set(sample)) == len(population) // 10
    for decile in np.array_split(sorted(population), 10):
        assert abs(np.isin(decile, sample).sum() - len(decile) / 10) <= 5 * math.sqrt(
            len(decile) / 10
        )


def assert_valid_tiles(boxes, points, n_tiles=16):
    max_ties = max(
        max(Counter(math.floor(point[axis]) for point in points).values())
        for axis in (0, 1)
    )
    assert {box.tile_id for box in boxes} <= set(range(n_tiles))
    assert sum(box.n_points for box in boxes) == len(points)
    assert max(box.n_points for box in boxes) <= len(points) / n_tiles + 2 * max_ties
    for a, b in combinations(boxes, 2):
        overlap = min(
            a.x + a.w - b.x, b.x + b.w - a.x, a.y + a.h - b.y, b.y + b.h - a.y
        )
        assert overlap <= 0


@pytest.mark.parametrize(
    "n, one_in", [(0, 10), (9, 10), (10, 10), (19, 10), (7, 1), (50_001, 10)]
)
def test_sample_size_is_exact(spark, n, one_in):
    assert sample_exact(spark.range(n), "id", one_in).distinct().count() == n // one_in


def test_sampling_is_deterministic_for_a_given_seed(spark):
    df = spark.range(3000)
    sample = collect_sorted(sample_exact(df, "id"))
    assert collect_sorted(sample_exact(df.repartition(5), "id")) == sample
    assert collect_sorted(sample_groups(df.union(df), "id").distinct()) == sample
    assert collect_sorted(sample_exact(df, "id", seed=43)) != sample


def test_sample_exact_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="not unique"):
        sample_exact(spark.range(20).selectExpr("id * 0 AS id"), "id")


@pytest.mark.parametrize("query", [reports.sample_lines, basics.sample_exact])
def test_sampled_lines_are_unchanged_and_uniformly_distributed(spark, data_dir, query):
    lines = dict(run_sql(connect_duckdb(data_dir), "FROM track_lines"))
    sample = query(spark, data_dir).collect()
    assert all(lines[line_number] == text for line_number, text in sample)
    assert_uniform_sample([line_number for line_number, _ in sample], list(lines))


def test_sampled_trajectories_are_complete(spark, data_dir):
    sample = spatial.sample_trajectories(spark, data_dir)
    sampled_tids = [tid for (tid,) in sample.select("tid").distinct().collect()]
    all_tids = run_sql(
        connect_duckdb(data_dir),
        "SELECT DISTINCT tid FROM track_points WHERE tid IS NOT NULL",
    )
    assert_uniform_sample(sampled_tids, [tid for (tid,) in all_tids])
    assert_matches_sql(
        sample,
        f"SELECT * FROM track_points WHERE tid IN {tuple(sampled_tids)}",
        data_dir,
    )


def test_tiling_preserves_all_rows_with_valid_coordinates(spark, awkward_dir):
    tiled_df = spatial.spatial_tiles(spark, awkward_dir)
    assert_matches_sql(
        tiled_df.drop("tile_id"),
        f"SELECT * FROM track_points WHERE {sql.HAS_VALID_COORDS}",
        awkward_dir,
    )
    assert_valid_tiles(
        bounding_boxes(tiled_df, ["tile_id"]).collect(),
        tiled_df.select("lon", "lat").collect(),
    )
    assert collect_sorted(
        assign_tiles(read_table(spark, awkward_dir, "track_points").repartition(5))
    ) == collect_sorted(tiled_df)


@pytest.mark.parametrize("n_tiles", [1, 2, 7, 30])
def test_tiles_are_balanced_for_any_tile_count(spark, n_tiles):
    points = spark.range(3000).selectExpr(
        "double(id * id % 100003) AS lon", "double(hash(id) % 99991) AS lat"
    )
    boxes = bounding_boxes(assign_tiles(points, n_tiles), ["tile_id"]).collect()
    assert len(boxes) == n_tiles
    assert_valid_tiles(boxes, points.collect(), n_tiles)


def test_tile_boxes_cover_all_valid_csv_fixes(spark, data_dir):
    points = run_sql(
        connect_duckdb(data_dir),
        f"WITH {sql.CSV_FIXES} SELECT lon, lat FROM csv_fixes WHERE {sql.HAS_VALID_COORDS}",
    )
    assert_valid_tiles(reports.tile_boxes(spark, data_dir).collect(), points)


def test_tile_overview_matches_sampled_lines(spark, data_dir):
    connection = connect_duckdb(data_dir, drawn=reports.sample_lines(spark, data_dir))
    points = run_sql(
        connection,
        f"WITH track_lines AS (FROM drawn), {sql.CSV_FIXES} SELECT lon, lat FROM csv_fixes WHERE {sql.HAS_VALID_COORDS}",
    )
    overview = reports.sampled_tile_overview(spark, data_dir)
    assert_valid_tiles(overview.collect(), points)
    assert collect_sorted(overview.select("sampled_lines").distinct()) == run_sql(
        connection, "SELECT count(*) FROM drawn"
    )
    assert collect_sorted(spatial.tile_mbrs(spark, data_dir)) == collect_sorted(
        overview.drop("n_points", "sampled_lines")
    )
