"""Trip anomaly detection, relative to other trips with the same origin and destination."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmesh import workspace
from trailmesh.analytics.trips import drop_spikes
from trailmesh.functions.spatial import cell_label, distance, grid_cell
from trailmesh.operators import skew
from trailmesh.operators.paths import build_paths, build_steps, build_trips

CONNECTION = ["origin", "destination"]
MEASURES = ("length_m", "seconds")

# Lower bound on the log-scale standard deviation, so that small differences do not produce
# extreme z-scores in low-variance peer groups.
MIN_SPREAD = 0.15
# A cell is off route if less than this fraction of the peers visit it.
USUAL_CELL_SHARE = 0.1


def score_trips(
    fixes: DataFrame,
    zone_size: float = 2000.0,
    cell_size: float = 500.0,
    min_peers: int = 5,
    threshold: float = 3.0,
) -> DataFrame:
    """Score trips against their peers, returning one row per trip with an ``is_unusual`` flag and ``reason``.

    Peers are the other trips with the same origin and destination zones or, if there are fewer than
    `min_peers`, those with a similar straight-line distance. A trip is a ``detour`` if the z-score of its
    log length exceeds `threshold`, and ``slow`` if that of its log duration does. It is ``off_route`` if
    most of its cells are rarely visited between those zones. For zone pairs with too few trips, it is
    off route if it starts and ends in busy cells but mostly uses cells that no other trip visits.
    GPS spikes are dropped first, so that a bad fix is not flagged as a detour.
    """
    steps = workspace.stage(
        build_steps(drop_spikes(build_paths(fixes))).select(
            "tid", "ts", "lon", "lat", "metres"
        )
    )
    trips = build_trips(steps).join(
        steps.groupBy("tid").agg(F.sum("metres").alias("length_m")), "tid"
    )
    trips = trips.withColumns(
        grid_cell(zone_size, "start_") | grid_cell(zone_size, "end_")
    ).select(
        "tid",
        cell_label("start_").alias("origin"),
        cell_label("end_").alias("destination"),
        F.floor(4 * F.log2(1 + distance("start_", "end_") / cell_size)).alias("range"),
        *MEASURES,
    )
    trips = workspace.checkpoint(trips)
    frequent_pairs = (
        trips.groupBy(*CONNECTION)
        .agg(F.count("*").alias("n_trips"))
        .where(F.col("n_trips") > min_peers)
    )
    trips = skew.join(trips, frequent_pairs, CONNECTION, "left")
    frequent = trips.where("n_trips IS NOT NULL")
    rare = trips.where("n_trips IS NULL")

    scored = _score_against_peers(frequent, frequent, CONNECTION).unionByName(
        _score_against_peers(rare, trips, ["range"])
    )
    cells = steps.withColumns(grid_cell(cell_size)).groupBy("tid", "cx", "cy")
    cells = workspace.stage(
        cells.agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )
    shares = _off_route_shares(cells, frequent).unionByName(
        _unvisited_cell_shares(cells, rare, min_peers)
    )
    scored = scored.join(shares, "tid")
    reason = F.expr(
        f"""CASE WHEN n_peers >= {min_peers} AND length_m_score > {threshold} THEN 'detour'
        WHEN off_route_share > 0.5 THEN 'off_route'
        WHEN n_peers >= {min_peers} AND seconds_score > {threshold} THEN 'slow' END"""
    )
    return scored.withColumns({"reason": reason, "is_unusual": reason.isNotNull()})


def _score_against_peers(
    trips: DataFrame, population: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute leave-one-out baselines and z-scores within each group of `population`, which must include `trips`."""
    sums = [
        F.expr(f"sum(pow(log1p({name}), {power})) AS {name}_{power}")
        for name in MEASURES
        for power in (1, 2)
    ]
    group_stats = population.groupBy(*keys).agg(
        F.expr("count(*) - 1 AS n_peers"), *sums
    )
    score_exprs = []
    for name in MEASURES:
        mean, mean_square = (
            f"try_divide({name}_{power} - pow(log1p({name}), {power}), n_peers)"
            for power in (1, 2)
        )
        stddev = f"sqrt(greatest({mean_square} - pow({mean}, 2), {MIN_SPREAD**2}))"
        score_exprs += [
            name,
            f"expm1({mean}) AS usual_{name}",
            f"(log1p({name}) - {mean}) / {stddev} AS {name}_score",
        ]
    return skew.join(trips, workspace.checkpoint(group_stats), keys).selectExpr(
        "tid", *CONNECTION, "n_peers", *score_exprs
    )


def _off_route_shares(cells: DataFrame, trips: DataFrame) -> DataFrame:
    cells = workspace.stage(
        cells.select("tid", "cx", "cy").join(
            trips.select("tid", *CONNECTION, "n_trips"), "tid"
        )
    )
    join_keys = [*CONNECTION, "cx", "cy"]
    visits = skew.join(
        cells, cells.groupBy(*join_keys).agg(F.count("*").alias("n_passing")), join_keys
    )
    is_off_route = f"n_passing - 1 < {USUAL_CELL_SHARE} * (n_trips - 1)"
    return visits.groupBy("tid").agg(
        F.expr(f"avg(int({is_off_route})) AS off_route_share")
    )


def _unvisited_cell_shares(
    cells: DataFrame, trips: DataFrame, min_peers: int
) -> DataFrame:
    traffic = workspace.checkpoint(
        cells.groupBy("cx", "cy").agg(F.expr("count(*) - 1 AS n_others"))
    )
    visits = skew.join(cells.join(trips, "tid", "semi"), traffic, ["cx", "cy"])
    has_busy_endpoints = (
        f"least(min_by(n_others, first_ts), max_by(n_others, last_ts)) >= {min_peers}"
    )
    return visits.groupBy("tid").agg(
        F.expr(
            f"IF({has_busy_endpoints}, avg(int(n_others = 0)), 0) AS off_route_share"
        )
    )
