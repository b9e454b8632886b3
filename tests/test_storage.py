"""Check that stored tables avoid unnecessary I/O, update idempotently and recover from interrupted writes."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.support import timestamp_at, collect_sorted, with_read_counter
from trailmesh import settings, workspace
from trailmesh.analytics.footfall import monthly_footfall
from trailmesh.jobs.loading import store_by_location
from trailmesh.jobs.maintenance import FixHistory, FootfallTable, PoiTable
from trailmesh.operators.search import search_circle
from trailmesh.sources import files, schemas
from trailmesh.sources.clustered import read_fixes, write_clustered
from trailmesh.sources.stored import (
    ChangeLog,
    PartitionedTable,
    latest_version_resolver,
)
from trailmesh.sources.tables import read_table, restore_text_files
from trailmesh.study import CENTRE

MARCH_OFFSET_SECONDS = 28 * 86400


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def stop(*_):
    raise InterruptedError


def test_fix_merge_is_idempotent_and_skips_unaffected_partitions(
    spark, make_fixes, tmp_path
):
    history = FixHistory(spark, str(tmp_path))
    history.create(
        make_fixes(
            [
                (1, 1, 0, 0, timestamp_at(0)),
                (1, 1, 0, 0, timestamp_at(0)),
                (2, 1, 0, 0, timestamp_at(MARCH_OFFSET_SECONDS)),
            ]
        )
    )
    february_files = list_data_files(tmp_path / "year=2009/month=2")
    for _ in range(2):
        history.merge(
            make_fixes(
                [
                    (2, 1, 0, 0, timestamp_at(MARCH_OFFSET_SECONDS)),
                    (2, 1, 5, 0, timestamp_at(MARCH_OFFSET_SECONDS)),
                    (3, None, 0, 0, timestamp_at(0)),
                ]
            )
        )
    assert collect_sorted(history.daily_counts()) == [
        (timestamp_at(0).date(), 1, 0, 1),
        (timestamp_at(MARCH_OFFSET_SECONDS).date(), 2, 1, 1),
    ]
    assert (
        february_files
        and list_data_files(tmp_path / "year=2009/month=2") == february_files
    )


def test_stale_edits_do_not_override_newer_updates_or_deletes(spark, tmp_path):
    poi_table = PoiTable(spark, str(tmp_path))
    poi_table.create(
        spark.createDataFrame(
            [(1, "a", 0.0, 0.0), (1, "b", 0.0, 0.0), (2, "c", 0.0, 0.0)], schemas.POI
        )
    )
    newer_edits = spark.createDataFrame(
        [
            (1, timestamp_at(9), True, 1, None, None, None),
            (2, timestamp_at(9), False, 2, "new", 1.0, 1.0),
        ],
        schemas.POI_EDIT,
    )
    older_edits = spark.createDataFrame(
        [
            (poi_id + 2, timestamp_at(0), False, poi_id, "old", 2.0, 2.0)
            for poi_id in (1, 2, 3)
        ],
        schemas.POI_EDIT,
    )
    for edits in (newer_edits, older_edits, older_edits):
        poi_table.apply(edits)
    assert collect_sorted(poi_table.current()) == [
        (2, "new", 1, 1, timestamp_at(9)),
        (3, "old", 2, 2, timestamp_at(0)),
    ]


def test_interrupted_footfall_refresh_completes_on_retry(
    spark, make_fixes, tmp_path, monkeypatch
):
    footfall_table = FootfallTable(
        spark,
        str(tmp_path),
        spark.createDataFrame([(1, "", 0.0, 0.0), (1, "", 9.0, 0.0)], schemas.POI),
    )
    footfall_table.create(
        make_fixes(
            [
                (1, 1, 0, 0, timestamp_at(0)),
                (None, 1, 0, 0, timestamp_at(MARCH_OFFSET_SECONDS)),
            ]
        )
    )
    february_files = list_data_files(tmp_path / "counts/year=2009/month=2")
    late_fixes = make_fixes(
        [
            (1, 1, 0, 0, timestamp_at(60)),
            (None, 1, 0, 0, timestamp_at(MARCH_OFFSET_SECONDS)),
            (2, 1, 0, 0, timestamp_at(MARCH_OFFSET_SECONDS)),
        ]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "replace_partitions", stop)
        footfall_table.refresh(late_fixes)
    for _ in range(2):
        footfall_table.refresh(late_fixes)
        assert collect_sorted(footfall_table.current()) == [
            (1, 2009, 2, 1, 1),
            (1, 2009, 3, 1, 2),
        ]
    footfall_table.refresh(
        late_fixes.union(make_fixes([(3, 1, 0, 0, timestamp_at(MARCH_OFFSET_SECONDS))]))
    )
    assert collect_sorted(footfall_table.current()) == [
        (1, 2009, 2, 1, 1),
        (1, 2009, 3, 1, 3),
    ]
    assert (
        february_files
        and list_data_files(tmp_path / "counts/year=2009/month=2") == february_files
    )


def test_footfall_refresh_reads_each_stored_row_once(
    spark, make_fixes, tmp_path, monkeypatch
):
    pois = spark.createDataFrame(
        [(1, "", 0.0, 0.0), (1, "", 9.0, 0.0), (2, "", 5.0, 0.0)], schemas.POI
    )
    footfall_table = FootfallTable(spark, str(tmp_path), pois)
    footfall_table.create(
        make_fixes([(tid, 1, tid, 0, timestamp_at(0)) for tid in range(20)])
    )
    rows_read = spark.sparkContext.accumulator(0)
    original_read = PartitionedTable.read
    monkeypatch.setattr(
        PartitionedTable,
        "read",
        lambda table: with_read_counter(original_read(table), rows_read),
    )
    footfall_table.refresh(
        make_fixes([(0, 1, 0, 0, timestamp_at(0)), (20, 1, 0, 0, timestamp_at(0))])
    )
    assert rows_read.value == 20 + 2
    assert collect_sorted(footfall_table.current()) == [
        (1, 2009, 2, 20, 21),
        (2, 2009, 2, 20, 21),
    ]


def test_footfall_create_counts_stored_positions_without_staging(
    spark, make_fixes, tmp_path, monkeypatch, configure
):
    configure(settings.BROADCAST_BYTES, 0)
    monkeypatch.setattr(workspace, "stage", stop)
    footfall_table = FootfallTable(
        spark, str(tmp_path), spark.createDataFrame([(1, "", 0.0, 0.0)], schemas.POI)
    )
    footfall_table.create(make_fixes([(1, 1, 0, 0, timestamp_at(0))]))
    assert collect_sorted(footfall_table.current()) == [(1, 2009, 2, 1, 1)]


def test_footfall_refresh_recounts_only_added_positions_near_affected_pois(
    spark, make_fixes, tmp_path, monkeypatch
):
    pois = spark.createDataFrame(
        [(1, "", 0.0, 0.0), (2, "", 5000.0, 0.0), (None, "", 0.0, 0.0)], schemas.POI
    )
    footfall_table = FootfallTable(spark, str(tmp_path), pois)
    footfall_table.create(make_fixes([(1, 1, 0, 0, timestamp_at(0))]))
    footfall_table.refresh(
        make_fixes([(2, 1, 0, 0, timestamp_at(0)), (3, 1, 5000, 0, timestamp_at(0))])
    )
    recounted_tids = []

    def spy_monthly_footfall(positions, *args):
        recounted_tids.extend(collect_sorted(positions.select("tid")))
        return monthly_footfall(positions, *args)

    monkeypatch.setattr(
        "trailmesh.jobs.maintenance.monthly_footfall", spy_monthly_footfall
    )
    footfall_table.refresh(
        make_fixes([(1, 1, 0, 0, timestamp_at(0)), (4, 1, 0, 0, timestamp_at(0))])
    )
    assert collect_sorted(footfall_table.current()) == [
        (None, 2009, 2, 1, 1),
        (1, 2009, 2, 1, 3),
        (2, 2009, 2, 0, 1),
    ]
    assert recounted_tids == [(2,), (4,)]


def test_footfall_refresh_is_exact_with_duplicate_and_invalid_late_fixes(
    spark, make_fixes, tmp_path, any_limits
):
    sites = [(lon, lon) for lon in range(-700, 900, 50)] + [
        (7, 300),
        (7, 5000),
        (7, 5000),
    ]
    pois = [(poi_id, None, float(lon), 0.0) for poi_id, lon in sites] + [
        (8, None, None, 0.0)
    ]
    initial_fixes = [
        (None, None, lon, 0, timestamp_at(offset))
        for lon in [*range(-800, 1000, 50), 5000]
        for offset in (0, MARCH_OFFSET_SECONDS)
    ]
    first_late_batch = [(5, *fix[1:]) for fix in initial_fixes]
    second_late_batch = [
        (None, None, 200, 0, timestamp_at(60)),
        (5, None, 200, 0, timestamp_at(60)),
        *[(None, 1, 200, 0, timestamp_at(0))] * 2,
    ]
    invalid_fixes = [
        (1, 1, None, 0, timestamp_at(0)),
        (1, 1, float("nan"), 0, timestamp_at(0)),
        (1, 1, 0, 0, None),
    ]
    footfall_table = FootfallTable(
        spark, str(tmp_path), spark.createDataFrame(pois, schemas.POI)
    )
    footfall_table.create(make_fixes(initial_fixes + invalid_fixes))
    for fixes in (first_late_batch, second_late_batch + invalid_fixes, []):
        footfall_table.refresh(make_fixes(fixes))

    def count_footfall(poi_id, month, fixes):
        nearby_fixes = [
            fix
            for fix in fixes
            for site_id, lon in sites
            if site_id == poi_id and abs(fix[2] - lon) <= 100
        ]
        return len({fix[:4] for fix in nearby_fixes if fix[4].month == month})

    assert collect_sorted(footfall_table.current()) == [
        (
            poi_id,
            2009,
            month,
            count_footfall(poi_id, month, initial_fixes),
            count_footfall(
                poi_id, month, initial_fixes + first_late_batch + second_late_batch
            ),
        )
        for poi_id in sorted(dict(sites))
        for month in (2, 3)
    ]
    assert (
        footfall_table.positions.read().count()
        == len(initial_fixes + first_late_batch) + 1
    )


def test_partition_is_recovered_after_interrupted_overwrite(
    spark, tmp_path, monkeypatch
):
    table = PartitionedTable(spark, str(tmp_path), "id BIGINT, part INT", ("part",))
    table.replace(spark.range(4).selectExpr("id", "int(id % 2) AS part"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_writer", stop)
        table.replace_partitions(
            table.read().where("part = 1").selectExpr("id + 10 AS id", "part")
        )
    for part_file in list_data_files(tmp_path / "part=1"):
        part_file.unlink()
    paths_before_read = set(tmp_path.rglob("*"))
    assert collect_sorted(table.read()) == [(0, 0), (2, 0), (11, 1), (13, 1)]
    assert set(tmp_path.rglob("*")) == paths_before_read
    table.replace_partitions(
        table.read().where("id = 11").selectExpr("id", "0 AS part")
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path))) == [
        (11, 0),
        (11, 1),
        (13, 1),
    ]


def test_edit_batch_writes_only_changed_ids(spark, data_dir, tmp_path):
    poi_table = PoiTable(spark, str(tmp_path))
    poi_table.create(read_table(spark, data_dir, "pois"))
    initial_files = list_data_files(tmp_path)
    poi_table.apply(
        spark.createDataFrame(
            [(n, timestamp_at(n), False, n % 3, "a", 0.0, 0.0) for n in range(9)],
            schemas.POI_EDIT,
        )
    )
    assert initial_files < list_data_files(tmp_path)
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in list_data_files(tmp_path) - initial_files
        )
        == 3
    )


def test_compaction_bounds_change_log_size(spark, tmp_path):
    change_log = ChangeLog(
        spark,
        str(tmp_path),
        "key INT, value INT",
        latest_version_resolver("key"),
        compact_after=2,
    )
    assert change_log.read().collect() == []
    expected = {}
    for batch_id in (0, 1, 1, 2, 2, 3, 4, 5, 6):
        change_log.write(
            spark.sql(f"SELECT {min(batch_id, 2)} AS key, {batch_id} AS value"),
            batch_id,
        )
        expected[min(batch_id, 2)] = batch_id
        assert dict(change_log.read().collect()) == expected
    assert len({Path(path).parent for path in change_log.read().inputFiles()}) == 2
    assert len({path.parent for path in list_data_files(tmp_path)}) == 6
    with pytest.raises(ValueError, match="cannot follow"):
        change_log.write(change_log.read(), 3)


def test_small_range_query_overlaps_few_clustered_files(spark, data_dir, tmp_path):
    write_clustered(
        read_table(spark, data_dir, "track_points"), str(tmp_path), n_files=32
    )
    n_overlapping = 0
    for part_file in list_data_files(tmp_path / "located=true"):
        lon_stats, lat_stats = (
            pq.read_metadata(part_file).row_group(0).column(index).statistics
            for index in (2, 3)
        )
        n_overlapping += (
            lon_stats.min <= -330_000
            and lon_stats.max >= -330_500
            and lat_stats.min <= 4_470_500
            and lat_stats.max >= 4_470_000
        )
    assert 1 <= n_overlapping <= 5


def test_circle_search_skips_most_clustered_data(spark, data_dir, tmp_path):
    input_paths = (
        restore_text_files(spark, data_dir, name)
        for name in ("track_lines", "poi_lines")
    )
    store_by_location(
        spark, *input_paths, str(tmp_path / "fixes"), str(tmp_path / "pois"), n_files=32
    )
    stored_fixes = read_fixes(spark, str(tmp_path / "fixes"), from_table=True)
    matches = search_circle(stored_fixes, CENTRE)
    assert matches.collect()
    scan = matches._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < stored_fixes.count() / 2


def test_stage_writes_to_configured_checkpoint_directory(spark):
    [staged_file] = workspace.stage(spark.range(1).coalesce(1)).inputFiles()
    assert files.is_within(
        spark, staged_file, spark.conf.get(workspace.CHECKPOINT_SETTING)
    )


def test_cluster_requires_shared_checkpoint_directory():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=fake_context, conf={}))


def test_scope_cleans_up_only_its_own_staged_files(spark):
    outer_df = workspace.stage(spark.range(3))
    with workspace.scope(spark) as retain:
        scoped_files = workspace.checkpoint(outer_df).inputFiles()
        retained_df = retain(outer_df)
    assert outer_df.count() == retained_df.count() == 3
    assert scoped_files and not any(files.exists(spark, path) for path in scoped_files)
