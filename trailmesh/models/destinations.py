"""Trip destination clustering with DBSCAN or k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmesh import workspace
from trailmesh.functions.spatial import double
from trailmesh.models.training import SEED, training_set
from trailmesh.operators import skew
from trailmesh.operators.components import (
    CLIQUE_COLUMNS,
    cluster_points_by_distance,
    with_clique_cell,
)
from trailmesh.operators.distance_join import distance_join


def density_clusters(
    points: DataFrame, radius: float = 100.0, min_neighbors: int = 5
) -> DataFrame:
    """Run DBSCAN (Ester et al., 1996), returning the ``role`` and ``cluster_id`` of each ``tid``.

    Expects one point with valid coordinates per ``tid``. A cluster's id is its smallest core ``tid``, and
    a border point takes the smallest cluster id in range. Points in a dense clique cell are core without
    a neighbour search. The other cells hold few points each, so every distance join has one sparse side.
    """
    points = workspace.checkpoint(with_clique_cell(points, radius))
    sparse_cells = (
        points.groupBy(*CLIQUE_COLUMNS)
        .count()
        .where(F.col("count") < min_neighbors)
        .drop("count")
    )
    sparse_points = workspace.checkpoint(
        skew.join(points, sparse_cells, CLIQUE_COLUMNS, "semi").drop(*CLIQUE_COLUMNS)
    )
    points = points.drop(*CLIQUE_COLUMNS)

    neighbor_counts = (
        distance_join(points.drop("tid"), sparse_points, radius)
        .groupBy("tid", "other_lon", "other_lat")
        .count()
    )
    non_core = workspace.checkpoint(
        neighbor_counts.where(F.col("count") < min_neighbors)
        .drop("count")
        .toDF("tid", "lon", "lat")
    )
    core = workspace.checkpoint(
        cluster_points_by_distance(
            workspace.checkpoint(points.join(non_core, "tid", "anti")), radius
        )
    )
    cluster_ids = core.groupBy("component").agg(F.min("tid").alias("cluster_id"))
    core = skew.join(core, cluster_ids, ["component"])

    border_matches = distance_join(
        core.select("cluster_id", "lon", "lat"), non_core, radius
    ).select("tid", "cluster_id")
    non_core_labels = border_matches.unionByName(
        non_core.select("tid"), allowMissingColumns=True
    ).groupBy("tid")
    non_core_labels = non_core_labels.agg(
        F.expr("IF(count(cluster_id) > 0, 'border', 'noise') AS role"),
        F.min("cluster_id").alias("cluster_id"),
    )
    return core.selectExpr("tid", "'core' AS role", "cluster_id").unionByName(
        non_core_labels
    )


def place_centres(points: DataFrame, k: int = 16, tolerance: float = 25.0) -> DataFrame:
    """Assign each ``tid`` to the nearest of `k` centres, capped at the number of distinct positions.

    k-means provides the initial centres. Further iterations enforce what it does not guarantee: that
    there are `k` clusters, none is empty, and each centre is within `tolerance` of its cluster's mean.
    """
    if k < 2:
        raise ValueError(f"k must be at least 2, got {k}")
    points = workspace.checkpoint(points)
    examples = training_set(
        points.groupBy("lon", "lat").agg(F.count("*").alias("weight"))
    )
    if examples is None:
        return _with_nearest_centre(points, [(0.0, 0.0)]).select(
            "tid", "centre_id", "centre_lon", "centre_lat"
        )
    vectors = examples.select(
        array_to_vector(F.array("lon", "lat")).alias("features"), "weight"
    )
    model = KMeans(
        k=k, seed=SEED, maxIter=50, tol=tolerance / 2, weightCol="weight"
    ).fit(vectors)
    centres = sorted({tuple(map(float, centre)) for centre in model.clusterCenters()})

    while True:
        clusters = _with_nearest_centre(examples, centres).groupBy(
            "centre_id", "centre_lon", "centre_lat"
        )
        means = [
            F.expr(f"sum({axis} * weight) / sum(weight) AS {axis}")
            for axis in ("lon", "lat")
        ]
        clusters = clusters.agg(
            *means, F.expr("max(struct(squared, lon, lat)) AS outlier")
        ).collect()
        outliers = sorted(
            (cluster.outlier for cluster in clusters if cluster.outlier.squared > 0),
            reverse=True,
        )
        new_centres = [
            (outlier.lon, outlier.lat) for outlier in outliers[: k - len(clusters)]
        ]
        max_shift = max(
            abs(complex(row.lon - row.centre_lon, row.lat - row.centre_lat))
            for row in clusters
        )
        if new_centres:
            centres = sorted(
                [(row.centre_lon, row.centre_lat) for row in clusters] + new_centres
            )
        elif max_shift > tolerance:
            centres = sorted((round(row.lon, 3), round(row.lat, 3)) for row in clusters)
        else:
            centres = sorted((row.centre_lon, row.centre_lat) for row in clusters)
            return _with_nearest_centre(points, centres).select(
                "tid", "centre_id", "centre_lon", "centre_lat"
            )


def _with_nearest_centre(
    points: DataFrame, centres: list[tuple[float, float]]
) -> DataFrame:
    candidates = [
        f"struct(pow(lon - {double(lon)}, 2) + pow(lat - {double(lat)}, 2) AS squared, "
        f"{centre_id} AS centre_id, {double(lon)} AS centre_lon, {double(lat)} AS centre_lat)"
        for centre_id, (lon, lat) in enumerate(centres)
    ]
    return points.selectExpr(
        "*", f"inline(array(array_min(array({', '.join(candidates)}))))"
    )
