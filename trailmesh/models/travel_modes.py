"""Classify paths as walking, cycling, bus, car or rail from their movement features."""

from __future__ import annotations

from datetime import date
from itertools import pairwise

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmesh import study, workspace
from trailmesh.analytics.trips import MAX_SPEED
from trailmesh.functions.temporal import is_before
from trailmesh.models.training import SEED, feature_vector, training_set
from trailmesh.operators.paths import build_paths, build_steps

# Speed class boundaries in metres per second. Speeds up to the first count as stationary.
SPEED_CLASSES = (0.6, 2, 3.5, 5.5, 8, 11, 15, MAX_SPEED)


def movement_features(fixes: DataFrame) -> DataFrame:
    """Return ``tid``, ``start_ts`` and ``features`` for every path with at least two points."""
    moving_filter = (
        f"FILTER (WHERE speed > {SPEED_CLASSES[0]} AND speed <= {MAX_SPEED})"
    )
    distance = f"sum(metres) {moving_filter}"
    features = [
        f"try_divide({distance}, sum(seconds) {moving_filter})",
        f"try_divide(sum(speed * metres) {moving_filter}, {distance})",
        f"avg(speed) {moving_filter}",
        f"try_divide(stddev_pop(speed) {moving_filter}, avg(speed) {moving_filter})",
        f"count_if(speed <= {SPEED_CLASSES[0]}) / count(*)",
        distance,
        *(
            f"try_divide(sum(metres) FILTER (WHERE speed > {low} AND speed <= {high}), {distance})"
            for low, high in pairwise(SPEED_CLASSES)
        ),
    ]
    steps = build_steps(build_paths(fixes)).where("speed IS NOT NULL")
    vector = feature_vector([f"coalesce({feature}, 0)" for feature in features])
    return steps.groupBy("tid").agg(F.min("ts").alias("start_ts"), vector)


def classify_modes(
    fixes: DataFrame, labels: DataFrame, training_end: date = study.TRAINING_END
) -> DataFrame:
    """Return a ``predicted_mode`` for each path from `training_end` on, using a random forest fit on earlier paths.

    Only paths with exactly one distinct label are used for training. If there are none, predictions are null.
    """
    paths = workspace.checkpoint(movement_features(fixes))
    is_train = is_before(training_end, "start_ts")
    labels = labels.groupBy("tid").agg(
        F.min("travel_mode").alias("mode"), F.max("travel_mode").alias("rival")
    )
    examples = training_set(
        paths.where(is_train)
        .join(labels.where("mode = rival"), "tid")
        .select("features", "mode")
    )
    if examples is None:
        return paths.where(~is_train).selectExpr(
            "tid", "string(NULL) AS predicted_mode"
        )

    label_indexer = StringIndexer(inputCol="mode", outputCol="label").fit(examples)
    classifier = RandomForestClassifier(
        numTrees=40, maxDepth=6, minInstancesPerNode=2, seed=SEED
    )
    model = classifier.fit(label_indexer.transform(examples))
    if model.numClasses <= 2:
        # Reload to drop the binary model's training summary, whose session reference is not always serializable.
        model.save(model_path := workspace.new_folder_path(fixes.sparkSession, "model"))
        model = RandomForestClassificationModel.load(model_path)
    predictions = model.transform(paths.where(~is_train))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_mode", labels=label_indexer.labels
    )
    return label_decoder.transform(predictions).select("tid", "predicted_mode")
