"""Incremental table updates for late-arriving data. Every update is idempotent and safe to retry after a failure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmesh import study, workspace
from trailmesh.analytics.footfall import (
    MONTH_COLUMNS,
    MONTHLY_POSITION_COLUMNS,
    flag_multi_site_ids,
    monthly_footfall,
    poi_sites,
    find_affected_locations,
    weekday_positions,
)
from trailmesh.functions.spatial import has_valid_position
from trailmesh.functions.temporal import day_of, year_and_month
from trailmesh.jobs.arguments import check_paths
from trailmesh.operators import skew
from trailmesh.operators.distance_join import prefilter_by_proximity
from trailmesh.sources import files, schemas
from trailmesh.sources.stored import ChangeLog, PartitionedTable


def merge_fixes(
    spark: SparkSession, fix_table: str, stored: str, create: bool = False
) -> None:
    """Merge new, late and re-sent fixes into the history table without creating duplicates."""
    _check_table_paths(spark, [fix_table], stored, create)
    fixes = spark.read.schema(schemas.FIX).parquet(fix_table)
    history = FixHistory(spark, stored)
    if create:
        history.create(fixes)
    else:
        history.merge(fixes)


def upsert_pois(
    spark: SparkSession, poi_table: str, stored: str, create: bool = False
) -> None:
    """Apply a table of edits to the stored POIs, or initialise them from a POI table."""
    _check_table_paths(spark, [poi_table], stored, create)
    source_df = spark.read.parquet(poi_table)
    target_table = PoiTable(spark, stored)
    if create:
        target_table.create(source_df)
    else:
        target_table.apply(source_df)


def refresh_footfall(
    spark: SparkSession,
    fix_table: str,
    poi_table: str,
    stored: str,
    create: bool = False,
) -> None:
    """Update the monthly footfall table with late fixes, or initialise it from a fix table."""
    for subdir in ("positions", "counts"):
        _check_table_paths(spark, [fix_table, poi_table], f"{stored}/{subdir}", create)
    fixes = spark.read.schema(schemas.FIX).parquet(fix_table)
    footfall_table = FootfallTable(
        spark, stored, spark.read.schema(schemas.POI).parquet(poi_table)
    )
    if create:
        footfall_table.create(fixes)
    else:
        footfall_table.refresh(fixes)


def export_pois(spark: SparkSession, stored: str, output: str) -> None:
    """Export the current snapshot of the table maintained by upsert-pois as plain Parquet."""
    check_paths(spark, [stored], [output])
    PoiTable(spark, stored).current().write.mode("overwrite").parquet(output)


def _check_table_paths(
    spark: SparkSession, inputs: list[str], stored: str, create: bool
) -> None:
    check_paths(spark, inputs, [stored])
    if not create and not files.exists(spark, stored):
        raise FileNotFoundError(f"no stored table at {stored}; create it first")


class FixHistory:
    """Deduplicated, complete fixes, partitioned by month. ``is_added`` flags rows inserted by a merge."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = PartitionedTable(
            spark,
            path,
            f"{schemas.FIX}, is_added BOOLEAN, year INT, month INT",
            MONTH_COLUMNS,
        )

    def create(self, fixes: DataFrame) -> None:
        self.table.replace(self._records(fixes).withColumn("is_added", F.lit(False)))

    def merge(self, fixes: DataFrame) -> None:
        """Append fixes that are not yet in the table, scanning only the batch's month partitions.

        Existing files are never rewritten, so a retry skips any rows that an interrupted run already appended.
        """
        batch = workspace.checkpoint(self._records(fixes))
        new_fixes = batch.join(
            self.table.read_partitions_of(batch), list(schemas.FIX_COLUMNS), "anti"
        )
        self.table.append(new_fixes.withColumn("is_added", F.lit(True)))

    def daily_counts(self) -> DataFrame:
        return (
            self.table.read()
            .groupBy(day_of().alias("day"))
            .agg(
                F.count("*").alias("n_points"),
                F.count_if("is_added").alias("n_added"),
                F.count_distinct("tid").alias("n_trajectories"),
            )
        )

    @staticmethod
    def _records(fixes: DataFrame) -> DataFrame:
        return (
            fixes.select(*schemas.FIX_COLUMNS)
            .dropna()
            .where(has_valid_position())
            .distinct()
            .withColumns(year_and_month())
        )


class PoiTable:
    """A POI table backed by a `ChangeLog`, to which each batch appends one row per edited id.

    The latest edit per id is retained, including deletions as tombstones, so that an older edit arriving
    out of order can neither overwrite it nor restore a deleted id.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = ChangeLog(spark, path, schemas.POI_EDIT, self._resolve)

    def create(self, pois: DataFrame) -> None:
        initial_snapshot = (
            pois.select(*schemas.POI_COLUMNS)
            .distinct()
            .selectExpr(
                "bigint(NULL) AS edit_no",
                "CAST(NULL AS TIMESTAMP_NTZ) AS edited_ts",
                "false AS is_deleted",
                "*",
            )
        )
        self.table.reset(initial_snapshot)

    def apply(self, edits: DataFrame) -> None:
        """Replace all rows of each edited id with its latest edit, ordered by ``edited_ts`` and then ``edit_no``."""
        self.table.write(self._deciding(edits))

    @staticmethod
    def _deciding(edits: DataFrame) -> DataFrame:
        latest_edit = F.expr(
            "max(struct(edited_ts, edit_no, is_deleted, tags, lon, lat)) AS edit"
        )
        return edits.groupBy("id").agg(latest_edit).select("id", "edit.*")

    def _resolve(self, versions: DataFrame) -> DataFrame:
        edits = versions.where("edit_no IS NOT NULL")
        unedited = skew.join(
            versions.where("edit_no IS NULL").drop("batch"),
            edits.select("id"),
            ["id"],
            "anti",
        )
        return unedited.unionByName(self._deciding(edits))

    def current(self) -> DataFrame:
        return (
            self.table.read()
            .where("NOT is_deleted")
            .select(*schemas.POI_COLUMNS, "edited_ts")
        )


class FootfallTable:
    """Monthly footfall per POI id, stored with the underlying positions to prevent double counting.

    ``cnt_before`` is the count at creation and ``cnt_after`` is the current count. The POIs must not change.
    ``is_added`` flags positions inserted by a refresh, and ``cnt_added`` is their contribution to ``cnt_after``.
    Both are null in rows that no refresh has changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        pois: DataFrame,
        radius: float = study.NEARBY_METRES,
    ) -> None:
        position_ddl = (
            "tid BIGINT, oid BIGINT, lon DOUBLE, lat DOUBLE, is_added BOOLEAN"
        )
        count_ddl = "id BIGINT, cnt_before BIGINT, cnt_after BIGINT, cnt_added BIGINT"
        self.positions = PartitionedTable(
            spark,
            f"{path}/positions",
            f"{position_ddl}, year INT, month INT",
            MONTH_COLUMNS,
        )
        self.counts = PartitionedTable(
            spark, f"{path}/counts", f"{count_ddl}, year INT, month INT", MONTH_COLUMNS
        )
        self.sites = flag_multi_site_ids(poi_sites(pois))
        self.radius = radius

    def create(self, fixes: DataFrame) -> None:
        self.positions.replace(weekday_positions(fixes))
        counts = monthly_footfall(self.positions.read(), self.sites, self.radius)
        self.counts.replace(
            counts.selectExpr(
                "id", *MONTH_COLUMNS, "cnt AS cnt_before", "cnt AS cnt_after"
            )
        )

    def refresh(self, late_fixes: DataFrame) -> None:
        """Append new positions and recompute the counts of all POI-months affected by the fixes.

        Only the ``cnt_added`` component can change, and it is recomputed from the positions. An interrupted refresh
        is therefore completed by any later one that includes its fixes. Unchanged partitions are not rewritten.
        """
        join_keys = ["id", *MONTH_COLUMNS]
        incoming = workspace.checkpoint(weekday_positions(late_fixes))
        months = workspace.checkpoint(incoming.select(*MONTH_COLUMNS).distinct())
        added = workspace.checkpoint(
            self._added_around(incoming, self.positions.read_partitions_of(months))
        )
        self.positions.append(added.where("is_new").drop("is_new"))

        added_counts = monthly_footfall(
            added.select(*MONTHLY_POSITION_COLUMNS),
            self.sites.where("id IS NOT NULL"),
            self.radius,
        )
        merged = workspace.checkpoint(
            self.counts.read_partitions_of(months).join(added_counts, join_keys, "full")
        )
        # An unaffected POI-month may be only partially recounted. Counts never decrease, so keep its stored value.
        merged = merged.withColumn(
            "gain", F.expr("greatest(cnt - nvl(cnt_added, 0), 0)")
        )
        changed_months = merged.where("gain > 0").select(*MONTH_COLUMNS).distinct()
        self.counts.replace_partitions(
            merged.join(
                F.broadcast(changed_months), list(MONTH_COLUMNS), "semi"
            ).selectExpr(
                *join_keys,
                "nvl(cnt_before, 0) AS cnt_before",
                "nvl(cnt_after, 0) + gain AS cnt_after",
                "greatest(cnt, cnt_added) AS cnt_added",
            )
        )

    def _added_around(self, incoming: DataFrame, stored: DataFrame) -> DataFrame:
        """Return added positions that may count towards an affected POI-month. ``is_new`` flags those not yet stored."""
        # Sites to recount are within one radius of an affected location, so their positions are within two radii.
        existing = prefilter_by_proximity(
            stored,
            find_affected_locations(incoming, self.sites, self.radius),
            2 * self.radius,
            MONTH_COLUMNS,
        )
        existing = existing.selectExpr(
            *MONTHLY_POSITION_COLUMNS,
            "nvl(is_added, false) AS is_added",
            "false AS is_new",
        )
        combined = existing.unionByName(
            incoming.selectExpr("*", "true AS is_added", "true AS is_new")
        )
        flag_aggs = [F.bool_and(name).alias(name) for name in ("is_added", "is_new")]
        return (
            combined.groupBy(*MONTHLY_POSITION_COLUMNS)
            .agg(*flag_aggs)
            .where("is_added")
        )

    def current(self) -> DataFrame:
        return self.counts.read().select(
            "id", *MONTH_COLUMNS, "cnt_before", "cnt_after"
        )
