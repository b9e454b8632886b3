"""Prepare training data for reproducible Spark ML fits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmesh import workspace

SEED = 42
EXAMPLES_PER_TASK = 100_000


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble SQL expressions into a ``features`` vector, cast to float to remove summation-order noise."""
    return array_to_vector(
        F.expr(f"array({', '.join(f'float({feature})' for feature in features)})")
    ).alias("features")


def training_set(examples: DataFrame) -> DataFrame | None:
    """Partition and sort the examples deterministically by value, or return None if there are none.

    Seeded estimators draw random numbers per partition and row, so reproducibility needs a fixed layout too.
    """
    n_examples = examples.count()
    if not n_examples:
        return None
    partitioned = examples.repartition(
        n_examples // EXAMPLES_PER_TASK + 1, *examples.columns
    )
    workspace.get_shared_folder(examples.sparkSession)
    return partitioned.sortWithinPartitions(*examples.columns).checkpoint()
