"""Search and audit queries for points of interest (POIs)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmesh import study, workspace
from trailmesh.functions.spatial import distance, in_rectangle, has_valid_position
from trailmesh.functions.tags import normalized_name, tag_key, tag_value, tags_contain
from trailmesh.geometry import Rectangle
from trailmesh.operators import skew
from trailmesh.operators.density import count_within
from trailmesh.operators.distance_join import (
    cell_size,
    distance_join,
    distance_self_join,
    with_cell_key,
    explode_to_neighbor_cells,
)
from trailmesh.operators.nearest import nearest_join
from trailmesh.operators.paths import destinations
from trailmesh.operators.search import search_rectangle

# Tag keys that define a POI's category.
CATEGORY_KEYS = ("amenity", "highway", "leisure", "railway", "shop", "tourism")
# A single category is much sparser than the full POI set, so it is searched in larger spatial blocks.
CATEGORY_BLOCK_SCALE = 8


def find_tagged(
    pois: DataFrame, region: Rectangle = study.REGION, tag: str = study.RESTAURANT_TAG
) -> DataFrame:
    return search_rectangle(pois, region).where(tags_contain(tag))


def tag_catalogue(pois: DataFrame, region: Rectangle = study.REGION) -> DataFrame:
    """Count distinct ids per ``tag_key`` and ``tag_value``, both overall and within the region."""
    items = pois.select(
        "id",
        in_rectangle(region).alias("inside"),
        F.explode(F.split("tags", ",")).alias("item"),
    )
    tags = items.withColumns(
        {"tag_key": tag_key("item"), "tag_value": tag_value("item")}
    ).where("tag_key IS NOT NULL")
    per_id = tags.groupBy("tag_key", "tag_value", "id").agg(
        F.bool_or("inside").alias("inside")
    )
    return per_id.groupBy("tag_key", "tag_value").agg(
        F.count("*").alias("n_pois"), F.count_if("inside").alias("n_in_region")
    )


def colocations(
    pois: DataFrame,
    radius: float = study.NEARBY_METRES,
    keys: Sequence[str] = CATEGORY_KEYS,
) -> DataFrame:
    """Count the ids in category ``kind`` that have a different id of ``other_kind`` in range, as ``n_near``.

    ``share`` is their fraction of all ids in the category, and ``participation`` is the smaller share of
    the two directions. To avoid building POI pairs, each site counts the POIs in range per category, and
    has a neighbour in that category if the count exceeds its own id's contribution.
    """
    items = pois.where(has_valid_position()).select(
        "id", "lon", "lat", F.explode(F.split("tags", ",")).alias("item")
    )
    items = items.where(tag_key("item").isin(*keys) & (tag_value("item") != ""))
    category = F.concat(tag_key("item"), F.lit("="), tag_value("item")).alias("kind")
    categories, sites = _encode_categories(
        workspace.stage(items.select("id", "lon", "lat", category))
    )
    targets = sites.withColumnRenamed("kind", "other_kind")
    target_keys = ["lon", "lat", "other_kind"]
    size = cell_size(radius, 2)

    cell_categories = workspace.checkpoint(
        explode_to_neighbor_cells(targets, radius, size)
        .select("_cell", "other_kind")
        .distinct()
    )
    queries = workspace.stage(
        skew.join(with_cell_key(sites, size), cell_categories, ["_cell"]).drop("_cell")
    )
    weights = workspace.stage(
        targets.groupBy(*target_keys).agg(F.count("*").alias("weight"))
    )
    neighbor_counts = count_within(
        queries, weights, radius, ["other_kind"], CATEGORY_BLOCK_SCALE
    )

    # Every site matches itself in its own category. Only an id with multiple sites can have more self-matches.
    colocated = workspace.stage(
        neighbor_counts.where("n_points > int(id IS NOT NULL AND kind = other_kind)")
    )
    colocated = skew.join(
        colocated, _count_own_sites(sites, radius), ["id", *target_keys], "left"
    ).where("n_points > coalesce(n_own, 0)")
    colocated = colocated.groupBy("kind", "other_kind").agg(
        F.count_distinct("id").alias("n_near")
    )
    shares = workspace.checkpoint(
        colocated.join(categories, "kind").withColumn("share", F.expr("n_near / n_ids"))
    )
    reverse_shares = shares.select("other_kind", "kind", "name", "share").toDF(
        "kind", "other_kind", "other_name", "reverse"
    )
    return shares.join(reverse_shares, ["kind", "other_kind"]).selectExpr(
        "name AS kind",
        "other_name AS other_kind",
        "n_near",
        "share",
        "least(share, reverse) AS participation",
    )


def _encode_categories(sites: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Encode each ``kind`` as an integer, which is cheaper to shuffle and sort than a string.

    Returns the category lookup table with ``name`` and ``n_ids``, and the distinct `sites` with ``kind`` encoded.
    """
    named = sites.withColumnRenamed("kind", "name")
    categories = named.groupBy("name").agg(F.count_distinct("id").alias("n_ids"))
    categories = workspace.checkpoint(
        categories.withColumn("kind", F.monotonically_increasing_id())
    )
    return categories, workspace.stage(
        skew.join(named, categories, ["name"]).select(sites.columns).distinct()
    )


def _count_own_sites(sites: DataFrame, radius: float) -> DataFrame:
    """For ids with multiple `sites`, count their own sites in range as ``n_own`` per position and ``other_kind``."""
    multi_site_ids = workspace.checkpoint(
        sites.groupBy("id").count().where("count > 1").select("id")
    )
    multi_site_pois = workspace.checkpoint(
        skew.join(sites, multi_site_ids, ["id"], "semi").withColumnRenamed(
            "kind", "other_kind"
        )
    )
    self_matches = distance_join(
        multi_site_pois.select("id", "lon", "lat").distinct(),
        multi_site_pois,
        radius,
        by=["id"],
        radii_per_cell=4,
    )
    return workspace.checkpoint(
        self_matches.groupBy(multi_site_pois.columns).agg(F.count("*").alias("n_own"))
    )


def find_likely_duplicates(pois: DataFrame, radius: float = 50.0) -> DataFrame:
    """Return pairs of ids with the same normalized name within `radius`, and their minimum ``distance_m``."""
    named = pois.select("id", "lon", "lat", normalized_name().alias("name")).where(
        "name IS NOT NULL"
    )
    pairs = distance_self_join(
        workspace.checkpoint(named.distinct()), radius, by=["name"]
    ).where("id < other_id")
    return pairs.groupBy(
        F.col("id").alias("id_a"), F.col("other_id").alias("id_b")
    ).agg(F.min(distance("", "other_")).alias("distance_m"))


def find_nearest_to_positions(fixes: DataFrame, pois: DataFrame) -> DataFrame:
    """Return the ``id`` of the POI nearest to each distinct position, with no distance limit."""
    return nearest_join(fixes.select("lon", "lat"), pois).drop("place")


def find_nearest_to_destinations(
    fixes: DataFrame, pois: DataFrame, tag: str = study.RESTAURANT_TAG, k: int = 5
) -> DataFrame:
    """Return the `k` POIs matching `tag` that are nearest to each path's destination."""
    nearest = nearest_join(destinations(fixes), pois.where(tags_contain(tag)), k)
    return nearest.where("id IS NOT NULL").select("tid", "place", "id", "distance_m")
