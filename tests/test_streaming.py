"""Tests for streaming jobs across micro-batch boundaries, restarts and batch replays."""

from itertools import count

import pytest

from tests.awkward import write_table
from tests.support import timestamp_at, collect_sorted
from trailmesh.cli import main
from trailmesh.sources import schemas
from trailmesh.streaming import alerts, counts, ingest, tracking
from trailmesh.study import CENTRE

INSIDE = (CENTRE.lon, CENTRE.lat)
OUTSIDE = (CENTRE.lon - 5000, CENTRE.lat)
DAY = timestamp_at(0).date()


@pytest.fixture
def play(spark, tmp_path):
    """Feed batches of ``(arrival_time, tid, oid, position, event_time)`` to a job, restarting it for each.

    Then delete the last commit to simulate a crash just before committing, and check that
    replaying the batch leaves the result unchanged.
    """

    def run_batches(job_cls, *batches, **options):
        message_ids = count()
        for batch_index, batch in enumerate(batches):
            batch_dir = tmp_path / "inbox" / str(batch_index)
            batch_dir.mkdir(parents=True)
            rows = [
                (
                    next(message_ids),
                    timestamp_at(arrival_time),
                    tid,
                    oid,
                    *position,
                    timestamp_at(event_time),
                )
                for arrival_time, tid, oid, position, event_time in batch
            ]
            write_table(batch_dir, "track_feed", rows)
            job = job_cls(spark, str(tmp_path / "job"), **options)
            job.catch_up(str(tmp_path / "inbox"))
        result_before_replay = collect_sorted(job.result())
        for commits_dir in tmp_path.glob("job/checkpoints/*/commits"):
            last_batch_id = max(
                int(commit_file.name) for commit_file in commits_dir.glob("[0-9]*")
            )
            for commit_file in (
                commits_dir / str(last_batch_id),
                commits_dir / f".{last_batch_id}.crc",
            ):
                commit_file.unlink()
        job.catch_up(str(tmp_path / "inbox"))
        assert collect_sorted(job.result()) == result_before_replay
        return job

    return run_batches


def test_files_are_loaded_once_across_runs(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for name in ("a.csv", "b.csv"):
        (tmp_path / "inbox" / name).write_text(
            f"1,2,3,4,2009-02-02 08:00:00\n\nmade-up junk in {name}\n"
        )
        main(
            [
                "stream",
                "load-csv",
                str(tmp_path / "inbox"),
                str(tmp_path / "job"),
                "--once",
            ]
        )
    job = ingest.CsvIngest(spark, str(tmp_path / "job"))
    assert collect_sorted(job.result()) == [(1, 2, 3, 4, timestamp_at(0))] * 2
    assert collect_sorted(job.quarantine()) == [
        (f"made-up junk in {name}.csv", "field_count") for name in "ab"
    ]


def test_fix_resent_at_lateness_limit_is_deduplicated(play):
    job = play(
        ingest.DistinctFixes,
        [
            (0, 1, 1, INSIDE, 0),
            (3600, 2, 1, INSIDE, 3600),
            (3600, 9, 1, INSIDE, 99_999),
        ],
        [(3600, None, 1, INSIDE, 3600)],
        [
            (3600, 1, 1, INSIDE, 0),
            (3600, 3, 1, INSIDE, 0),
            (3601, 4, 1, INSIDE, 0),
            (3601, 5, 1, (None, 0.0), 3601),
        ],
    )
    assert collect_sorted(job.result().select("tid")) == [(1,), (2,), (3,)]
    rejection_reasons = job.set_aside().select("tid", "reason")
    assert collect_sorted(rejection_reasons) == [
        (None, "missing_value"),
        (4, "late"),
        (5, "no_position"),
        (9, "clock_ahead"),
    ]


def test_hourly_counts_update_within_allowed_lateness(play):
    job = play(
        counts.HourlyVisitors,
        [(0, 1, 1, INSIDE, 0), (7199, None, 1, INSIDE, 7199)],
        [],
        [
            (7199, 1, 1, INSIDE, 3599),
            (7199, 2, 1, INSIDE, 3599),
            (7200, 3, 1, INSIDE, 3599),
        ],
    )
    assert collect_sorted(job.result()) == [(DAY, 8, 2), (DAY, 9, 0)]


def test_object_is_counted_once_per_sliding_window(play):
    job = play(
        counts.CellOccupancy,
        [(0, 1, 1, INSIDE, 0)],
        [(300, 1, 1, INSIDE, 300), (300, 2, 2, INSIDE, 299)],
    )
    windows = job.result().select("window_start", "n_objects")
    assert collect_sorted(windows) == [
        (timestamp_at(-600), 2),
        (timestamp_at(-300), 2),
        (timestamp_at(0), 2),
        (timestamp_at(300), 1),
    ]


def test_daily_footfall_accepts_delayed_fixes_after_midnight(spark, play):
    midnight = 16 * 3600
    job = play(
        counts.PoiFootfall,
        [(0, 1, 1, INSIDE, 0), (midnight + 3599, 1, 1, OUTSIDE, midnight)],
        [(midnight + 3599, tid, 1, INSIDE, midnight - 1) for tid in (1, 2)]
        + [(9 * midnight, 1, 1, INSIDE, 0)],
        pois=spark.createDataFrame([(5, None, *INSIDE)] * 2, schemas.POI),
    )
    assert collect_sorted(job.result()) == [
        (5, DAY, 2, timestamp_at(0), timestamp_at(midnight - 1))
    ]


def test_out_of_order_fix_does_not_overwrite_latest_position(play):
    job = play(
        tracking.LatestPositions,
        [(9, 1, 1, INSIDE, 9)],
        [(99_999, 2, 1, OUTSIDE, 8), (99_999, 3, 2, OUTSIDE, 0)],
    )
    assert collect_sorted(job.result()) == [
        (1, 1, timestamp_at(9), *INSIDE),
        (2, 3, timestamp_at(0), *OUTSIDE),
    ]


def test_delayed_fix_merges_two_sessions(play):
    job = play(
        tracking.ObjectSessions,
        [(0, 1, 1, INSIDE, 0), (2400, 1, 1, INSIDE, 2400), (4800, 1, 1, INSIDE, 3601)],
        [(4800, 1, 1, OUTSIDE, 1200)],
    )
    assert collect_sorted(job.result()) == [
        (1, timestamp_at(0), timestamp_at(2400), *OUTSIDE, *INSIDE),
        (1, timestamp_at(3601), timestamp_at(3601), *INSIDE, *INSIDE),
    ]


def test_very_late_fix_updates_or_retracts_daily_transitions(play):
    job = play(
        tracking.QuadrantTransitions,
        [(offset, 1, 1, INSIDE, offset) for offset in (0, 10, 86_400, 86_410)],
        [(9e6, 1, 1, OUTSIDE, 20), (9e6, 1, 1, (0.0, 0.0), 86_420)],
    )
    assert collect_sorted(job.result()) == [(DAY, 0, 1)]


def test_crossings_use_event_time_order_and_retain_state_while_idle(play):
    job = play(
        alerts.CircleCrossings,
        [(20, 1, 1, INSIDE, 20)],
        [(30, 1, 1, INSIDE, 10), (1e6, 2, 1, OUTSIDE, 1e6)],
        [(2e6, 1, 1, INSIDE, 2e6), (3e6, 1, 1, OUTSIDE, 3e6)],
    )
    assert collect_sorted(job.result()) == [
        (1, timestamp_at(10), "enter", *INSIDE),
        (1, timestamp_at(3e6), "exit", *OUTSIDE),
    ]


def test_encounter_is_detected_across_batches_and_emitted_once(play):
    job = play(
        alerts.Encounters,
        [(0, 1, 1, INSIDE, 0)],
        [(60, 2, 2, INSIDE, 60), (3719, 3, 3, OUTSIDE, 3719)],
        [(3719, 1, 1, INSIDE, 119), (3720, 1, 1, INSIDE, 120)],
    )
    assert collect_sorted(job.result()) == [
        (1, 2, timestamp_at(60)),
        (1, 2, timestamp_at(120)),
    ]
