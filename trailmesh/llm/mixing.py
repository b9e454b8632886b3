"""Temperature-based sampling of sources to a token budget, using only DataFrame operations."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmesh import workspace
from trailmesh.functions.text import once
from trailmesh.llm.columns import unique_column_name, word_count
from trailmesh.operators import skew

BISECTION_STEPS = 50
# Running totals over an epoch's blocks are split into 2**LANE_BITS hash ranges, so no task processes a whole source.
LANE_BITS = 10


class SourceSizes:
    """Compute normalised ``share ** exponent`` weights from a histogram of per-source token counts."""

    def __init__(self, sources_by_tokens: Mapping[int, int]) -> None:
        self.counts = dict(sorted(sources_by_tokens.items()))
        self.tokens = sum(size * n for size, n in self.counts.items())

    def normaliser(self, exponent: float) -> float:
        return math.fsum(
            n * (size / self.tokens) ** exponent for size, n in self.counts.items()
        )

    def entropy(self, exponent: float) -> float:
        """Return the entropy of the weights relative to uniform weights. Decreases as the exponent increases."""
        n_sources = sum(self.counts.values())
        total = self.normaliser(exponent)
        weights = (
            ((size / self.tokens) ** exponent / total, n)
            for size, n in self.counts.items()
        )
        return (
            -math.fsum(n * w * math.log(w) for w, n in weights) / math.log(n_sources)
            if n_sources > 1
            else 1.0
        )

    def most_epochs(self, exponent: float, budget_share: float) -> float:
        """Return the number of epochs over the smallest source. Decreases as the exponent increases."""
        return (
            budget_share
            * (min(self.counts) / self.tokens) ** (exponent - 1)
            / self.normaliser(exponent)
        )

    def exponent_for(
        self, target_entropy: float, max_epochs: float, budget_share: float
    ) -> float:
        """Find the exponent closest to 1 that meets `target_entropy`, then increase it if `max_epochs` requires."""
        if not self.counts:
            return 1.0
        entropy_exponent = _bisect_boundary(
            lambda exponent: self.entropy(exponent) >= target_entropy,
            safe=0.0,
            wanted=1.0,
        )
        return _bisect_boundary(
            lambda exponent: self.most_epochs(exponent, budget_share) <= max_epochs,
            1.0,
            entropy_exponent,
        )


def _bisect_boundary(
    predicate: Callable[[float], bool], safe: float, wanted: float
) -> float:
    """Find the value closest to `wanted` that satisfies a monotonic predicate, which must be true at `safe`."""
    if predicate(wanted):
        return wanted
    for _ in range(BISECTION_STEPS):
        midpoint = (safe + wanted) / 2
        safe, wanted = (midpoint, wanted) if predicate(midpoint) else (safe, midpoint)
    return safe


def mix_sources(
    docs: DataFrame,
    budget_share: float = 0.8,
    target_entropy: float = 0.99,
    max_epochs: float = 4.0,
    block_tokens: int = 1 << 16,
    seed: int = 42,
    tokens: Column | None = None,
    source: str = "source",
    id_column: str = "doc_id",
) -> DataFrame:
    """Sample `budget_share` times the corpus token count, rebalancing sources by temperature scaling.

    The exponent is found by bisection so that the weights reach `target_entropy` (1 means uniform).
    The limit of `max_epochs` passes over any source takes precedence over that target. Each source's
    documents are hashed into blocks of about `block_tokens` tokens. Every epoch reads the blocks in
    its own shuffled order until the source's quota is reached, and the last block is truncated at a
    document boundary. Each source therefore falls short of its quota by less than one document, and
    the sample counts of its documents differ by at most one.

    Returns one row of `docs` per sample, with ``n_tokens``, ``epoch``, ``block``, the source's
    ``weight``, the ``exponent`` and a ``position`` from 0 to 1. Existing columns with these names are
    replaced. Sorting by position interleaves the blocks so that any contiguous range has the target weights.

    `tokens` defaults to the word count of the full ``text``. Documents without tokens, such as null and
    empty texts, are never sampled. A null source is treated as a regular source. Rows with the same
    source, id (including null) and length count as one document and are sampled together. Sampling is
    independent of partitioning, and empty input produces empty output.
    """
    if not (
        0 < budget_share <= max_epochs and 0 <= target_entropy <= 1 and block_tokens > 0
    ):
        raise ValueError(
            "need 0 < budget_share <= max_epochs, a target_entropy from 0 to 1 and block_tokens above 0"
        )
    item_col, key_col, plan_col = (
        unique_column_name(docs, name) for name in ("item", "key", "plan")
    )
    token_count = (word_count() if tokens is None else tokens).cast("long")
    docs = docs.withColumn(item_col, once(token_count)).where(F.col(item_col) > 0)
    item_struct = F.struct(
        F.struct(F.col(source).alias("name")).alias("source"),
        F.xxhash64(F.lit(seed), id_column, item_col).alias("draw"),
        F.col(item_col).alias("tokens"),
    )
    docs = docs.withColumn(item_col, item_struct)

    with workspace.scope(docs.sparkSession) as persist:
        items = workspace.stage(docs.select(f"{item_col}.*"))
        totals = workspace.stage(
            items.groupBy("source").agg(F.sum("tokens").alias("total"))
        )
        # Safe to collect: distinct totals sum to at most the corpus's N tokens, so there are fewer than sqrt(2 N).
        sizes = SourceSizes(dict(totals.groupBy("total").count().collect()))
        exponent = sizes.exponent_for(target_entropy, max_epochs, budget_share)
        weight = F.pow(F.col("total") / sizes.tokens, exponent) / sizes.normaliser(
            exponent
        )
        quota = F.least(
            F.round(weight * budget_share * sizes.tokens),
            F.col("total") * float(max_epochs),
        )
        n_blocks = F.ceil(F.col("total") / block_tokens)
        quotas = persist(
            totals.withColumns(
                {"weight": weight, "quota": quota.cast("long"), "n_blocks": n_blocks}
            )
        )
        schedule = persist(_schedule_block_reads(items, quotas, seed))

    item, plan = F.col(item_col), F.col(plan_col)
    docs = skew.join(
        docs.withColumn(key_col, item.source),
        quotas.select("source", "n_blocks").toDF(key_col, plan_col),
        [key_col],
    )
    docs = docs.withColumn(
        key_col,
        F.struct(item.source.alias("source"), F.pmod(item.draw, plan).alias("block")),
    )
    block_reads = schedule.select(
        F.struct("source", "block"),
        F.struct("epoch", "position", "weight", "first_left_out"),
    )
    sampled = skew.join(
        docs.drop(plan_col), block_reads.toDF(key_col, plan_col), [key_col]
    )
    sampled = sampled.where(
        plan.first_left_out.isNull() | (item.draw < plan.first_left_out)
    )
    new_columns = {
        "n_tokens": item.tokens,
        "epoch": plan.epoch,
        "block": F.col(key_col).block,
        "position": plan.position,
    }
    return sampled.withColumns(
        new_columns | {"weight": plan.weight, "exponent": F.lit(exponent)}
    ).drop(item_col, key_col, plan_col)


def _schedule_block_reads(items: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Return one row per block read. ``first_left_out`` is the exclusive hash cutoff for a source's last read."""
    items = skew.join(items, quotas, ["source"]).withColumn(
        "block", F.pmod("draw", "n_blocks")
    )
    blocks = items.groupBy("source", "total", "weight", "quota", "block").agg(
        F.sum("tokens").alias("size")
    )
    blocks = blocks.withColumn(
        "epoch", F.explode(F.expr("sequence(0, int(quota DIV total))"))
    )
    blocks = blocks.withColumn(
        "turn", F.xxhash64(F.lit(seed), "source", "epoch", "block")
    )
    blocks = workspace.stage(
        blocks.withColumn("lane", F.shiftright("turn", 64 - LANE_BITS))
    )

    lane_keys = ["source", "epoch", "lane"]
    lanes = blocks.groupBy(*lane_keys).agg(F.sum("size").alias("size"))
    lanes = lanes.select(
        *lane_keys,
        _exclusive_running_sum("size", ["source", "epoch"], ["lane"]).alias(
            "lane_start"
        ),
    )
    start = (
        F.col("epoch") * F.col("total")
        + F.col("lane_start")
        + _exclusive_running_sum("size", lane_keys, ["turn", "block"])
    )
    block_reads = workspace.stage(
        blocks.join(lanes, lane_keys).withColumn("start", start).where("start < quota")
    )

    partial_reads = block_reads.where("start + size > quota").selectExpr(
        "source", "block", "epoch", "quota - start AS room"
    )
    read_keys = ["source", "block", "epoch"]
    candidates = skew.join(
        items.select("source", "block", "draw", "tokens"),
        partial_reads,
        ["source", "block"],
    )
    candidates = candidates.groupBy(*read_keys, "room", "draw").agg(
        F.sum("tokens").alias("tokens")
    )
    candidates = candidates.withColumn(
        "before", _exclusive_running_sum("tokens", read_keys, ["draw"])
    )
    cutoffs = (
        candidates.where("before + tokens > room")
        .groupBy(*read_keys)
        .agg(F.min("draw").alias("first_left_out"))
    )
    position = F.expr("(start + least(start + size, quota)) / (2 * quota)").alias(
        "position"
    )
    return block_reads.join(cutoffs, read_keys, "left").select(
        *read_keys, "weight", position, "first_left_out"
    )


def _exclusive_running_sum(
    value_col: str, partition_by: list[str], order_by: list[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window) - F.col(value_col)
