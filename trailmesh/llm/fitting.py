"""Utilities for fitting small models: bounded, deterministic sampling of training data, and an optimiser."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmesh import workspace
from trailmesh.llm.columns import null_to_empty
from trailmesh.operators import skew


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: Column,
    limit: int,
    id_column: str,
    text: str,
) -> DataFrame:
    """Return the ``id``, ``text`` and ``label`` of at most `limit` documents, sampled by id hash.

    Null ids and labels are skipped. If an id has several labels or texts, the maximum is used. The labels
    are sampled first, so that the corpus is scanned but not shuffled.
    """
    valid_labels = labels.select(
        F.col(id_column).alias("id"), label.alias("label")
    ).dropna()
    valid_labels = valid_labels.groupBy("id").agg(F.max("label").alias("label"))
    sampled_labels = workspace.stage(
        valid_labels.orderBy(F.xxhash64("id"), "id").limit(limit)
    )
    texts = docs.select(F.col(id_column).alias("id"), null_to_empty(text).alias("text"))
    return (
        skew.join(texts, sampled_labels, ["id"])
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
    )


def adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    n_steps: int,
    rate: float,
) -> np.ndarray:
    """Minimise with Adam (Kingma and Ba, 2015), decaying the learning rate linearly from `rate` towards zero."""
    params = initial_params.astype(np.float64)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, n_steps + 1):
        gradient = gradient_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params -= rate * (1 - (step - 1) / n_steps) * direction
    return params


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
