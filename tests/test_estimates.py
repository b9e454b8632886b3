"""Test that approximate query results stay within their error bounds."""

import pytest

from tests.support import run_sql, connect_duckdb, collect_sorted
from trailmesh import settings
from trailmesh.plans import estimates, sql


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_cell_visitors(spark, folder):
    rows = run_sql(
        connect_duckdb(folder, estimate=estimates.approx_cell_visitors(spark, folder)),
        f"""WITH exact AS (
            SELECT {sql.cell(1000)}, year(ts) AS year, count(DISTINCT tid) AS n FROM track_points
            WHERE tid IS NOT NULL AND ts IS NOT NULL AND {sql.HAS_VALID_COORDS} GROUP BY ALL)
        SELECT n, n_trajectories FROM exact FULL JOIN estimate USING (cx, cy, year)""",
    )
    assert all(
        abs(estimate - exact) <= max(0.05 * exact, 1) for exact, estimate in rows
    )


def test_speed_quantiles(spark, folder):
    groups = run_sql(
        connect_duckdb(
            folder, estimate=estimates.approx_speed_quantiles(spark, folder)
        ),
        f"""WITH {sql.STEPS}, exact AS (
            SELECT NOT {sql.IS_WEEKDAY} AS is_weekend, hour(ts) AS hour, list(speed) AS speeds
            FROM steps WHERE seconds <= 120 GROUP BY ALL)
        SELECT speeds, n_steps, [p50, p85, p99] FROM exact FULL JOIN estimate USING (is_weekend, hour)""",
    )
    for speeds, n_steps, quantiles in groups:
        assert n_steps == len(speeds)
        for probability, value in zip((0.5, 0.85, 0.99), quantiles):
            n_below, n_at_or_below = (
                sum(speed < value + epsilon for speed in speeds)
                for epsilon in (-1e-9, 1e-9)
            )
            assert n_below < n_at_or_below
            assert (
                n_below / n_steps <= probability + 0.005
                and n_at_or_below / n_steps >= probability - 0.005
            )


def test_neighbor_counts(spark, folder, configure):
    baseline = collect_sorted(estimates.approx_neighbor_count(spark, folder))
    # Lower the row limit so that the denser blocks are treated as skewed.
    configure(settings.GROUP_ROWS, 100)
    estimate_df = estimates.approx_neighbor_count(spark, folder).checkpoint()
    assert collect_sorted(estimate_df) == baseline
    rows = run_sql(
        connect_duckdb(folder, estimate=estimate_df),
        f"""WITH exact AS (
            SELECT a.*, count(*) FILTER ({sql.metres("a.", "b.")} <= 80) AS low, count(*) AS high
            FROM (SELECT DISTINCT lon, lat FROM track_points) a JOIN track_points b ON {sql.near("a.", "b.", 120)}
            GROUP BY ALL)
        SELECT low, n_points, high FROM exact FULL JOIN estimate USING (lon, lat)""",
    )
    assert all(low <= estimate <= high for low, estimate, high in rows)


def test_shared_routes(spark, folder):
    rows = run_sql(
        connect_duckdb(folder, found=estimates.approx_shared_routes(spark, folder)),
        f"""WITH cells AS (SELECT DISTINCT tid, {sql.cell(250)} FROM track_points WHERE {sql.HAS_VALID_COORDS}),
        sized AS (SELECT *, count(*) OVER (PARTITION BY tid) AS n FROM cells QUALIFY n >= 10),
        exact AS (
            SELECT a.tid AS tid_a, b.tid AS tid_b, count(*) / (a.n + b.n - count(*)) AS jaccard
            FROM sized a JOIN sized b USING (cx, cy) WHERE a.tid < b.tid
            GROUP BY a.tid, b.tid, a.n, b.n HAVING jaccard >= 0.6)
        SELECT jaccard, similarity FROM exact FULL JOIN found USING (tid_a, tid_b)""",
    )
    false_negatives = [exact for exact, actual in rows if actual is None]
    assert all(actual in (None, exact) for exact, actual in rows)
    assert len(false_negatives) <= 0.05 * len(rows) and 1 not in false_negatives
