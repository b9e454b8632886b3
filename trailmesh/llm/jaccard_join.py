"""An exact self-join of texts on the Jaccard similarity of their word shingles, using signature trees."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmesh import workspace
from trailmesh.kernels.arrays import columns
from trailmesh.kernels.graphs import component_roots
from trailmesh.llm import spans
from trailmesh.llm.batches import with_computed_columns, pack, unpack
from trailmesh.llm.columns import one_row_per_key, null_to_empty
from trailmesh.llm.crowds import CORE_SAMPLE_SIZE, crowd_links, find_cluster_members
from trailmesh.llm.shingles import (
    block_memberships,
    set_sizes,
    shard_texts,
    shingle_sets,
)
from trailmesh.llm.signature_trees import find_similar_pairs
from trailmesh.operators import skew
from trailmesh.operators.components import connected_components

# Fixed overhead, in shingles, added to each set's size so that the number of sets per tree is also bounded.
SET_OVERHEAD = 256
# Finding dense clusters costs a corpus scan. Blocks with up to this many trees just replicate each set per tree.
FEW_TREES = 8


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    tree_shingles: int = 750_000,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Link all documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Every row is returned with its integer id, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component, including its own) and ``n_links`` (the number of other rows it matches). There are no false
    negatives, and no false positives unless two shingles of a pair have a 64-bit hash collision. Links are
    counted and contracted within each task, so pairs are never shuffled.

    Identical texts are joined once. Distinct texts are compared within the blocks described in `shingles`. A
    block becomes one signature tree, or several if it exceeds `tree_shingles`, and its tree pairs are
    traversed by different tasks. The tree size does not affect the result. If a block with many trees contains
    a dense cluster of texts guaranteed to match each other (see `crowds`), the cluster's trees are compared only
    with the remaining trees, so its cost is linear rather than quadratic in its number of texts.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than `width` words
    forms one shingle; a null text or one without words has no shingles and matches nothing. Duplicate
    rows match each other. Rows with null ids match normally but never supply a component id. Other columns
    are ignored, and empty input produces empty output.
    """
    components = _assign_components(
        docs, threshold, width, tree_shingles, id_column, text
    )
    return components.select(
        F.col("doc_id").alias(id_column), "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    tree_shingles: int = 750_000,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_join` component, with all its columns."""
    components = _assign_components(
        docs, threshold, width, tree_shingles, id_column, text
    )
    key = F.struct(
        F.col(id_column).cast("long").alias("doc_id"), _digest(text).alias("digest")
    )
    return one_row_per_key(
        docs,
        key,
        components.where("is_first").select(F.struct("doc_id", "digest")).distinct(),
    )


def _digest(text: str) -> Column:
    return F.unhex(F.md5(null_to_empty(text)))


def _assign_components(
    docs: DataFrame,
    threshold: float,
    width: int,
    tree_shingles: int,
    id_column: str,
    text: str,
) -> DataFrame:
    if not (0 < threshold <= 1 and width > 0 and tree_shingles > 0):
        raise ValueError(
            "need a threshold above 0 and at most 1, and a width and tree_shingles above 0"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(
        F.col(id_column).cast("long"), _digest(text), null_to_empty(text)
    ).toDF("doc_id", "digest", "text")
    with workspace.scope(docs.sparkSession) as stage_result:
        with workspace.scope(docs.sparkSession) as stage_intermediate:
            shards = shard_texts(texts, width)
            doc_sizes = stage_result(set_sizes(shards))
            memberships = stage_intermediate(block_memberships(shards, exact_threshold))
        copies = (
            doc_sizes.where("size > 0")
            .groupBy("digest")
            .agg(F.count("*").alias("copies"), F.min("doc_id").alias("id"))
        )
        copies = workspace.stage(copies)
        clusters = _find_dense_clusters(
            texts, memberships, exact_threshold, width, tree_shingles
        )
        memberships = skew.join(memberships, clusters, ["digest"], "left")
        bundles = _tree_pairs(texts, memberships, copies, width, tree_shingles).groupBy(
            "bundle"
        )
        edges = bundles.applyInArrow(
            lambda bundle: _find_bundle_components(bundle, exact_threshold),
            "digest binary, root binary, links long",
        )
        if not clusters.isEmpty():
            edges = edges.unionByName(crowd_links(clusters, copies))
        components = stage_result(_resolve_components(copies, workspace.stage(edges)))

    return skew.salted_join(doc_sizes, components, ["digest"], "left").selectExpr(
        "doc_id",
        "digest",
        "size AS n_shingles",
        "if(size = 0, doc_id, first.id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
        "size = 0 OR first.digest = digest AND first.id <=> doc_id AS is_first",
    )


def _with_shingles(wanted: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Add the packed ``shingles`` to a staged table of distinct digests. Only the matching texts are shuffled."""
    matched_texts = skew.join(
        texts.drop("doc_id"), wanted.select("digest"), ["digest"], "semi"
    ).dropDuplicates(["digest"])
    return with_computed_columns(
        matched_texts.join(wanted, "digest"),
        F.col("text"),
        "shingles binary",
        lambda chunk: {"shingles": pack(*shingle_sets(chunk, width))},
    )


def _size_aggregates() -> list[Column]:
    return [F.sum(F.col("size") + SET_OVERHEAD).alias("load"), F.count("*").alias("n")]


def _find_dense_clusters(
    texts: DataFrame,
    memberships: DataFrame,
    threshold: Fraction,
    width: int,
    tree_shingles: int,
) -> DataFrame:
    """Return ``digest`` and ``crowd`` for texts in dense clusters. A text is a candidate only in its largest block."""
    block_sizes = memberships.groupBy("block").agg(*_size_aggregates())
    with workspace.scope(texts.sparkSession) as stage_result:
        large_blocks = workspace.stage(
            block_sizes.where(
                f"load > {FEW_TREES * tree_shingles} AND n > {CORE_SAMPLE_SIZE}"
            )
        )
        if large_blocks.isEmpty():
            return memberships.selectExpr("digest", "block AS crowd").where(
                F.lit(False)
            )
        candidates = skew.join(memberships, large_blocks, ["block"]).groupBy("digest")
        candidates = workspace.stage(
            candidates.agg(F.expr("max(struct(load, block)).block AS crowd"))
        )
        return stage_result(
            find_cluster_members(_with_shingles(candidates, texts, width), threshold)
        )


def _plan_blocks(memberships: DataFrame, tree_shingles: int) -> DataFrame:
    """Return the blocks that need comparisons, with the number of shingles ``sent`` to their tree pairs.

    The first ``n_mixed`` of a block's ``n_trees`` contain the texts outside its largest (``main``) cluster.
    """
    cluster_sizes = memberships.groupBy("block", "crowd").agg(
        *_size_aggregates(), F.max("leads").alias("leads")
    )
    blocks = cluster_sizes.groupBy("block").agg(
        F.sum("load").alias("load"),
        F.sum("n").alias("n"),
        F.max("leads").alias("leads"),
        F.expr("max(struct(load, n, crowd)) FILTER (WHERE crowd IS NOT NULL) AS main"),
    )
    main_load, main_count = (
        F.coalesce(f"main.{name}", F.lit(0)) for name in ("load", "n")
    )
    mixed_load = F.col("load") - main_load
    n_mixed = F.least(F.ceil(mixed_load / tree_shingles), F.col("n") - main_count)
    n_trees = n_mixed + F.least(F.ceil(main_load / tree_shingles), main_count)
    return blocks.where(F.expr("leads AND n > 1") & (n_mixed > 0)).select(
        "block",
        F.col("main.crowd").alias("main"),
        n_mixed.alias("n_mixed"),
        n_trees.alias("n_trees"),
        (mixed_load * n_trees + main_load * n_mixed).alias("sent"),
    )


def _tree_pairs(
    texts: DataFrame,
    memberships: DataFrame,
    copies: DataFrame,
    width: int,
    tree_shingles: int,
) -> DataFrame:
    """Replicate each shingle set for every tree pair (``low``, ``high``) it belongs to, and assign a ``bundle``."""
    blocks = workspace.stage(_plan_blocks(memberships, tree_shingles))
    n_bundles = (blocks.agg(F.sum("sent")).first()[0] or 0) // tree_shingles + 1

    members = skew.salted_join(memberships, blocks.drop("sent"), ["block"]).groupBy(
        "digest", "crowd"
    )
    members = members.agg(
        F.expr(
            "sort_array(collect_list(struct(block, main, n_mixed, n_trees))) AS blocks"
        )
    )
    sets = _with_shingles(workspace.stage(members.join(copies, "digest")), texts, width)
    sets = sets.selectExpr(
        "digest",
        "crowd",
        "copies",
        "shingles",
        "blocks",
        "posexplode(blocks) AS (place, own)",
    )
    # Two texts may share several blocks or a cluster. To avoid linking them twice, `marks` records the earlier
    # block ids and the cluster id, which is bitwise inverted to distinguish it from any block id.
    sets = sets.selectExpr(
        "digest",
        "copies",
        "shingles",
        "own.block",
        "own.n_mixed",
        "array_compact(array_append(slice(blocks.block, 1, place), ~crowd)) AS marks",
        """if(crowd = own.main, own.n_mixed + pmod(xxhash64(digest), own.n_trees - own.n_mixed),
            pmod(xxhash64(digest), own.n_mixed)) AS tree""",
        "explode(sequence(0, if(crowd = own.main, own.n_mixed, own.n_trees) - 1)) AS other",
    )
    sets = sets.withColumns(
        {
            "low": F.least("tree", "other"),
            "high": F.greatest("tree", "other"),
            "side": F.expr(
                "CASE WHEN tree = other THEN 0 WHEN tree < other THEN 1 ELSE 2 END"
            ),
        }
    )
    # Assign each block's tree pairs to bundles round-robin to balance the load.
    capped_high = "least(high, n_mixed)"
    pair_index = f"{capped_high} * ({capped_high} + 1) DIV 2 + (high - {capped_high}) * n_mixed + low"
    bundle_id = F.expr(
        f"pmod(shiftright(xxhash64(block), 2) + {pair_index}, {n_bundles})"
    )
    return sets.withColumn("bundle", bundle_id).drop("tree", "other", "n_mixed")


def _find_bundle_components(bundle: pa.Table, threshold: Fraction) -> pa.Table:
    bundle = bundle.sort_by([(name, "ascending") for name in ("block", "low", "high")])
    *tree_pair, side, copies = columns(bundle, "block", "low", "high", "side", "copies")
    group_ids = spans.group_ids_from_offsets(
        np.append(spans.run_starts(*tree_pair), len(bundle))
    )
    marks = bundle["marks"].combine_chunks()
    marks = marks.flatten().to_numpy().astype(np.uint64), spans.offsets_from_counts(
        marks.value_lengths().to_numpy()
    )

    link_counts = np.zeros(len(bundle), np.int64)
    roots = np.arange(len(bundle))
    for left, right in find_similar_pairs(
        group_ids, side, unpack(bundle["shingles"], np.uint64), marks, threshold
    ):
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = component_roots(roots[left], roots[right], len(bundle))[roots]
    return pa.table(
        {
            "digest": bundle["digest"],
            "root": bundle["digest"].take(roots),
            "links": link_counts,
        }
    ).filter(link_counts > 0)


def _resolve_components(copies: DataFrame, found: DataFrame) -> DataFrame:
    """For each distinct text with words, return ``n_links`` and its component's representative (``first``)."""
    labels = connected_components(
        found.selectExpr("hex(digest) AS a", "hex(root) AS b").where("a <> b")
    )
    labels = labels.selectExpr("unhex(node) AS digest", "unhex(component) AS component")
    link_counts = found.groupBy("digest").agg(F.sum("links").alias("links"))
    texts = copies.join(link_counts, "digest", "left").join(labels, "digest", "left")
    texts = workspace.stage(
        texts.selectExpr(
            "digest",
            "id",
            "coalesce(component, digest) AS component",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )
    representatives = texts.groupBy("component").agg(
        F.expr("min(struct(id IS NULL AS nameless, id, digest)) AS first")
    )
    # Stage the aggregate first: in a direct join, adaptive query execution could not split a skewed component.
    return skew.salted_join(
        texts, workspace.stage(representatives), ["component"]
    ).select("digest", "n_links", "first")
