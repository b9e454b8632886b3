"""Earliest arrival times in a directed graph whose edges have a duration, a departure time, or both."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmesh import settings, workspace
from trailmesh.kernels.arrays import flatten
from trailmesh.kernels.graphs import earliest_arrival_times, encode_nodes
from trailmesh.operators import skew

# Updates from this many iterations are compacted into one table.
STEPS_PER_MERGE = 8


def earliest_arrivals(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the earliest arrival ``time`` at each ``node`` reachable from `sources` (``node``, ``time``).

    An edge leads from ``a`` to ``b`` and takes ``duration``. If it has a ``departs`` time, it can only be
    used when ``a`` is reached by then. The edges are range-partitioned once into equal-sized blocks by
    ``locality``, which should be similar for consecutive edges. Each iteration joins the newly improved
    nodes to their blocks, searches each block to convergence, and writes only further improvements. The
    number of iterations therefore depends on how often an optimal route crosses blocks, not on how many
    edges it has.
    """
    edges = workspace.checkpoint(edges)
    edges = edges.repartitionByRange(
        edges.count() // settings.get_group_split_threshold(edges) + 1,
        "locality",
        "a",
        "b",
    )
    edges = workspace.stage(
        edges.drop("locality").withColumn("block", F.spark_partition_id())
    )
    entry_nodes = workspace.stage(edges.selectExpr("block", "a AS node").distinct())
    blocks = edges.groupBy("block").agg(
        F.expr("collect_list(struct(a, b, departs, duration)) AS links")
    )
    blocks = workspace.stage(blocks, bulky=True)
    schema = f"node {edges.schema['a'].dataType.simpleString()}, time DOUBLE"

    updates = [frontier := workspace.stage(_min_time_per_node([sources]))]
    while not frontier.isEmpty():
        seeds = entry_nodes.join(frontier, "node").groupBy("block")
        seeds = seeds.agg(F.expr("collect_list(struct(node, time)) AS seeds"))
        candidates = skew.join(
            blocks, workspace.checkpoint(seeds), ["block"]
        ).mapInArrow(_search_blocks, schema)
        known_arrivals = reduce(DataFrame.union, updates).toDF(
            "known_node", "known_time"
        )
        is_dominated = F.expr("node = known_node AND time >= known_time")
        frontier = workspace.stage(
            _min_time_per_node([candidates]).join(known_arrivals, is_dominated, "anti")
        )
        updates = (
            [*updates, frontier]
            if len(updates) < STEPS_PER_MERGE
            else [workspace.stage(_min_time_per_node(updates)), frontier]
        )
    return _min_time_per_node(updates)


def _min_time_per_node(dfs: list[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.unionByName, dfs)
        .groupBy("node")
        .agg(F.min("time").alias("time"))
    )


def _search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        (src, dst, departures, durations), (seed_nodes, seed_times) = (
            flatten(block[name])[1] for name in ("links", "seeds")
        )
        nodes, (src, dst, seed_nodes) = encode_nodes(src, dst, seed_nodes)
        initial_times = np.full(len(nodes), np.inf)
        initial_times[seed_nodes] = seed_times
        arrival_times = earliest_arrival_times(
            src, dst, departures, durations, initial_times
        )
        if (is_improved := arrival_times < initial_times).any():
            yield pa.record_batch(
                {"node": nodes[is_improved], "time": arrival_times[is_improved]}
            )
