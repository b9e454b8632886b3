"""Dense clusters (crowds): large groups of distinct texts proven similar without pairwise comparison.

A cluster's *core* is the set of shingles found in most of its texts. Two sets that contain h and k of a
core's c shingles share at least h + k - c. So if each of them independently satisfies

    (1 + t) * (2 * overlap - c) >= 2 * t * size,

their Jaccard similarity is at least t. This holds for any core: a poor one only makes the cluster smaller
and leaves more work for the signature trees.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmesh import workspace
from trailmesh.llm import spans
from trailmesh.llm.batches import iter_chunks, pack, unpack
from trailmesh.operators import skew
from trailmesh.operators.ranking import top_k_per_group

# Number of texts, sampled by digest, that determine a cluster's core by majority vote.
CORE_SAMPLE_SIZE = 9


def find_cluster_members(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``digest`` and ``crowd`` for `candidates` whose packed ``shingles`` are close to their cluster's core."""

    def filter_close_to_core(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "shingles"):
            yield chunk.select(["digest", "crowd"]).filter(
                _is_close_to_core(chunk, threshold)
            )

    candidates = workspace.stage(
        candidates.select("digest", "crowd", "shingles"), bulky=True
    )
    sample = top_k_per_group(candidates, ["crowd"], ["digest"], CORE_SAMPLE_SIZE)
    cores = workspace.stage(
        sample.groupBy("crowd").applyInArrow(
            _compute_cluster_core, "crowd long, core binary"
        ),
        bulky=True,
    )
    # A set cannot match a core over twice its size, so filter here to avoid copying long cores to short texts.
    joined = skew.join(candidates, cores, ["crowd"]).where(
        "length(core) <= 2L * length(shingles)"
    )
    return joined.mapInArrow(filter_close_to_core, "digest binary, crowd long")


def crowd_links(members: DataFrame, copies: DataFrame) -> DataFrame:
    """Return each member's cluster ``root`` and its number of ``links`` to all ``copies`` of the other members."""
    members = workspace.stage(members.join(copies, "digest"))
    totals = members.groupBy("crowd").agg(
        F.min("digest").alias("root"), F.sum("copies").alias("total")
    )
    members_with_totals = skew.join(members, workspace.stage(totals), ["crowd"])
    return members_with_totals.selectExpr("digest", "root", "total - copies AS links")


def _compute_cluster_core(voters: pa.Table) -> pa.Table:
    shingles, counts = np.unique(
        unpack(voters["shingles"], np.uint64)[0], return_counts=True
    )
    core = shingles[2 * counts > len(voters)]
    return pa.table({"crowd": voters["crowd"][:1], "core": pack(core, [0, len(core)])})


def _is_close_to_core(batch: pa.RecordBatch, threshold: Fraction) -> np.ndarray:
    (shingles, offsets), (cores, core_offsets) = (
        unpack(batch[name], np.uint64) for name in ("shingles", "core")
    )
    row_ids = spans.group_ids_from_offsets(offsets)
    in_core = pd.Index(spans.hash_with_keys(shingles, row_ids)).isin(
        spans.hash_with_keys(cores, spans.group_ids_from_offsets(core_offsets))
    )
    overlap = np.bincount(row_ids[in_core], minlength=len(batch))
    numerator, denominator = threshold.as_integer_ratio()
    return (denominator + numerator) * (
        2 * overlap - np.diff(core_offsets)
    ) >= 2 * numerator * np.diff(offsets)
