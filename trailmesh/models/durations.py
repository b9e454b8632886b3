"""Trip duration prediction from features known at departure."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

from trailmesh import study, workspace
from trailmesh.functions.spatial import distance
from trailmesh.functions.temporal import is_before
from trailmesh.models.training import SEED, feature_vector, training_set
from trailmesh.operators.paths import build_trips

FEATURES = (
    "straight_m",
    "abs(end_lon - start_lon) + abs(end_lat - start_lat)",
    "hour(start_ts) + minute(start_ts) / 60",
    "weekday(start_ts)",
    "start_lon",
    "start_lat",
    "end_lon",
    "end_lat",
)
# Log-duration residuals are clipped to this magnitude to limit the influence of outliers.
HUBER_DELTA = 0.7


def predict_durations(
    fixes: DataFrame, training_end: date = study.TRAINING_END
) -> DataFrame:
    """Return the actual and predicted seconds of each trip starting on or after `training_end`.

    A random forest is trained on log duration, so errors are relative to a trip's duration. A trajectory
    id reused months later looks like a months-long trip, so the forest is refitted with Huber-clipped
    residuals to limit the influence of such outliers. Predictions are null if there are no earlier trips.
    """
    trips = build_trips(fixes).withColumn("straight_m", distance("start_", "end_"))
    trips = workspace.checkpoint(
        trips.select("tid", "start_ts", "seconds", feature_vector(FEATURES))
    )
    is_train = is_before(training_end, "start_ts")
    examples = training_set(
        trips.where(is_train).selectExpr("features", "ln(seconds) AS label")
    )
    if examples is None:
        return trips.where(~is_train).selectExpr(
            "tid", "seconds AS actual_seconds", "double(NULL) AS predicted_seconds"
        )

    forest = RandomForestRegressor(
        numTrees=30,
        maxDepth=6,
        minInstancesPerNode=15,
        featureSubsetStrategy="0.5",
        seed=SEED,
    )
    clipped_residual = (
        f"greatest(-{HUBER_DELTA}, least({HUBER_DELTA}, label - prediction))"
    )
    clipped_examples = (
        forest.fit(examples)
        .transform(examples)
        .selectExpr("features", f"prediction + {clipped_residual} AS label")
    )
    predictions = forest.fit(clipped_examples).transform(trips.where(~is_train))
    return predictions.selectExpr(
        "tid", "seconds AS actual_seconds", "exp(prediction) AS predicted_seconds"
    )
