"""Test the stateful streaming monitors, stopping and restarting the query for every batch."""

import random
from functools import partial

import pytest

from tests.helpers import (
    START,
    CrashAfterWrite,
    StreamInputDir,
    at,
    expect_crash,
    collect_sorted_tuples,
)
from tilth.operators import series
from tilth.operators.frames import read_frames
from tilth.operators.keys import last_per_key
from tilth.schemas import POSITION_COLUMNS, READING
from tilth.sources.topics import COMMIT_ID, FileTopic
from tilth.storage import materialize
from tilth.streaming import alarms, cooldown, incidents, serving
from tilth.streaming.cooldown import start_cooldown
from tilth.streaming.relay import start_reordering
from tilth.streaming.runner import Run, finish


def minute_offset_sql(column: str) -> str:
    return f"(unix_seconds({column}) - {int(START.timestamp())}) DIV 60"


def record(minutes, sensor="s", **fields):
    return {"record_ts": at(minutes=minutes), "sensor_id": sensor, **fields}


def hot(minutes, **fields):
    return record(minutes, alert_type="HIGH_TEMPERATURE", **fields)


def dry(minutes):
    return record(minutes, alert_type="LOW_HUMIDITY")


@pytest.fixture
def output(tmp_path):
    return FileTopic(f"{tmp_path}/output")


@pytest.fixture
def feeder(spark, tmp_path, run):
    """Return a factory for functions that run a job on one batch and return all output so far.

    With crash=True, the job first crashes after publishing and is then restarted.
    """

    def make_feeder(dataset, start_job, destination):
        input_dir = StreamInputDir(tmp_path, dataset)

        def run_batch(*records, crash=False):
            input_dir.send(*records)
            stream_df = input_dir.source.stream(spark)
            if crash:
                expect_crash(
                    start_job(stream_df, CrashAfterWrite(destination, "publish"), run)
                )
            finish(start_job(stream_df, destination, run))
            return destination.read(spark)

        return run_batch

    return make_feeder


def test_suppressed_alerts_do_not_extend_cooldown_or_count_twice(feeder, output):
    run_batch = feeder("alert_log", start_cooldown, output)
    run_batch(hot(0), hot(0), dry(1), hot(59, log_offset=3), hot(59, log_offset=3))
    notifications_df = run_batch(
        hot(59, log_offset=3), hot(60), dry(60), hot(119), hot(125), crash=True
    )
    assert collect_sorted_tuples(
        notifications_df,
        minute_offset_sql("record_ts"),
        "log_offset",
        "suppressed_before",
    ) == [
        (0, 0, 0),
        (1, 2, 0),
        (60, 6, 2),
        (125, 9, 1),
    ]


def test_cooldown_can_be_shorter_than_a_minute(feeder, output):
    run_batch = feeder("alert_log", partial(start_cooldown, cooldown_ms=20_000), output)
    notifications_df = run_batch(*(hot(seconds / 60) for seconds in range(0, 90, 15)))
    assert collect_sorted_tuples(
        notifications_df, "log_offset", "suppressed_before"
    ) == [(0, 0), (2, 1), (4, 1)]


def test_skewed_key_is_throttled_across_tasks(large_scale, tmp_path, run, output):
    rng = random.Random(0)
    input_dir = StreamInputDir(tmp_path, "alert_log")
    seconds = sorted(rng.randrange(100_000) for _ in range(3_000))
    sensors = rng.choices(["busy", "a", "b"], [90, 9, 1], k=len(seconds))
    expected, states = [], {}
    for offset, (second, sensor) in enumerate(zip(seconds, sensors)):
        expiry, suppressed = states.get(sensor, (0, 0))
        states[sensor] = (
            (expiry, suppressed + 1) if second < expiry else (second + 3_600, 0)
        )
        expected += [] if second < expiry else [(offset, suppressed)]
    alerts = [
        hot(0, sensor=sensor, record_ts=at(seconds=s))
        for s, sensor in zip(seconds, sensors)
    ]
    for batch in (alerts[:2_000], alerts[2_000:2_010], alerts[2_010:]):
        input_dir.send(*batch)
        finish(start_cooldown(input_dir.source.stream(large_scale), output, run))
    assert (
        collect_sorted_tuples(
            output.read(large_scale), "log_offset", "suppressed_before"
        )
        == expected
    )


def test_short_bursts_are_throttled_without_repeated_full_passes(
    feeder, output, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    for module in (cooldown, series):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    alerts = [hot(100 * burst + minute) for burst in range(20) for minute in range(10)]
    notifications_df = feeder("alert_log", start_cooldown, output)(*alerts)
    assert collect_sorted_tuples(notifications_df, "log_offset") == [
        (offset,) for offset in range(0, 200, 10)
    ]
    assert sum(df.count() for df in materialized_dfs) < 3 * len(alerts)


@pytest.mark.parametrize("rows_per_block", [3, 40])
def test_bursts_and_tied_timestamps_are_throttled_across_blocks(
    feeder, output, monkeypatch, rows_per_block
):
    monkeypatch.setattr(series, "ROWS_PER_BLOCK", rows_per_block)
    rng = random.Random(rows_per_block)
    alerts = []
    expected = []
    for sensor, gaps in {
        "a": [0, 0, 1, 2],
        "b": [0, 1, 20, 59, 60, 61],
        "c": [10, 30],
    }.items():
        minute = expiry = suppressed = 0
        for gap in rng.choices(gaps, k=300):
            minute += gap
            expected += [] if minute < expiry else [(len(alerts), suppressed)]
            expiry, suppressed = (
                (expiry, suppressed + 1) if minute < expiry else (minute + 60, 0)
            )
            alerts.append(hot(minute, sensor=sensor))
    notifications_df = feeder("alert_log", start_cooldown, output)(*alerts)
    assert (
        collect_sorted_tuples(notifications_df, "log_offset", "suppressed_before")
        == expected
    )


def test_cooldown_state_survives_nulls_duplicates_and_late_alerts(feeder, output):
    run_batch = feeder("alert_log", start_cooldown, output)
    run_batch(hot(10), hot(20), hot(20, record_ts=None), hot(20, sensor=""))
    run_batch(hot(20, log_offset=1), hot(30, sensor=None), record(30))
    notifications_df = run_batch(
        hot(20, log_offset=1), hot(-100), hot(70), hot(80, sensor="")
    )
    assert collect_sorted_tuples(
        notifications_df, "log_offset", "suppressed_before"
    ) == [(0, 0), (3, 0), (9, 3), (10, 0)]


def test_dryness_alarm_does_not_flap_near_threshold(feeder, output):
    run_batch = feeder("sensor_telemetry", alarms.start_dryness_alarms, output)
    readings = [
        record(i, humidity=h) for i, h in enumerate([30, 20, 19.9, 21, 19, 22, 21, 5])
    ]
    run_batch(*readings[:4])
    transitions_df = run_batch(*readings[4:], crash=True)
    assert collect_sorted_tuples(
        transitions_df, "log_offset", "transition", "alarm_no"
    ) == [
        (2, "raised", 1),
        (5, "cleared", 1),
        (7, "raised", 2),
    ]


def test_reordering_delivers_late_reading_to_alarm_in_event_time_order(
    spark, tmp_path, feeder, output
):
    ordered_topic = FileTopic(f"{tmp_path}/ordered")
    run_batch = feeder(
        "sensor_telemetry", partial(start_reordering, delay_ms=600_000), ordered_topic
    )
    batches = [
        [record(0, humidity=30), record(12, humidity=30)],
        [record(5, humidity=10), record(22, humidity=21)],
        [record(23, humidity=5)],
    ]
    emitted_counts = []
    for i, batch in enumerate(batches):
        emitted_counts.append(run_batch(*batch, crash=i == 1).count())
        finish(
            alarms.start_dryness_alarms(
                ordered_topic.stream(spark), output, Run(f"{tmp_path}/alarm")
            )
        )
    assert emitted_counts == [1, 2, 3]
    transitions = collect_sorted_tuples(
        output.read(spark), minute_offset_sql("record_ts"), "transition"
    )
    assert transitions == [(5, "raised"), (12, "cleared")]


def test_inactivity_is_reported_once_before_sensor_resumes(feeder, output):
    run_batch = feeder("sensor_telemetry", alarms.start_silence_watch, output)
    columns = (
        "sensor_id",
        minute_offset_sql("last_seen_at"),
        minute_offset_sql("resumed_at"),
    )
    assert (
        collect_sorted_tuples(run_batch(record(0, "quiet"), record(0), record(90)))
        == []
    )
    assert collect_sorted_tuples(run_batch(record(91), crash=True), *columns) == [
        ("quiet", 0, None)
    ]
    assert run_batch(record(150)).count() == 1
    inactivity_df = run_batch(record(200, "quiet"))
    assert collect_sorted_tuples(inactivity_df, *columns) == [
        ("quiet", 0, 200),
        ("quiet", 0, None),
    ]


def test_late_alert_merges_two_sessions(feeder, tmp_path):
    topic = FileTopic(f"{tmp_path}/sessions", incidents.SESSION_VERSION)
    run_batch = feeder("alert_log", incidents.start_sessions, topic)

    def collect_sessions(versions_df):
        columns = (
            minute_offset_sql("first_at"),
            minute_offset_sql("last_at"),
            "alerts",
            "dry_alerts",
        )
        return collect_sorted_tuples(
            incidents.get_current_sessions(versions_df), *columns
        )

    assert len(collect_sessions(run_batch(hot(10), hot(70), hot(101)))) == 3
    merged_df = run_batch(dry(40), hot(10, log_offset=0), crash=True)
    assert collect_sessions(merged_df) == [(10, 70, 3, 1), (101, 101, 1, 0)]
    assert collect_sessions(run_batch(hot(0), hot(71))) == [(0, 101, 6, 1)]


def test_closer_dryness_alert_in_later_batch_updates_published_match(feeder, output):
    run_batch = feeder("alert_log", incidents.start_stress_matching, output)

    def collect_matches(versions_df):
        latest_df = last_per_key(versions_df, POSITION_COLUMNS, [COMMIT_ID])
        return collect_sorted_tuples(
            latest_df, minute_offset_sql("record_ts"), minute_offset_sql("dry_at")
        )

    assert collect_matches(run_batch(dry(11), hot(20), hot(100))) == [
        (20, 11),
        (100, None),
    ]
    assert collect_matches(run_batch(dry(30), crash=True)) == [(20, 11), (100, None)]
    assert collect_matches(run_batch(dry(25), dry(90))) == [(20, 25), (100, 90)]


def test_late_alert_republishes_only_nearby_matches(feeder, output):
    run_batch = feeder("alert_log", incidents.start_stress_matching, output)
    initial_count = run_batch(
        hot(-1), hot(5, sensor="other"), hot(60), hot(3_000), hot(6_000)
    ).count()
    versions_df = run_batch(dry(2), hot(9_000))
    assert versions_df.count() == initial_count + 2
    assert collect_sorted_tuples(
        versions_df.where("dry_at IS NOT NULL"), minute_offset_sql("record_ts")
    ) == [(-1,)]


def test_older_reading_does_not_overwrite_sensor_tombstone(feeder, tmp_path):
    table = serving.sensor_state_table(f"{tmp_path}/table")
    run_batch = feeder("sensor_telemetry", serving.start_sensor_state, table)
    measures = dict(zip(READING.names[1:], [0, 36.0, 30.0, 50.0]))
    run_batch(record(1, **measures), record(5, None, record_key="s"))
    assert collect_sorted_tuples(
        run_batch(record(4, **measures)), "sensor_id", "is_deleted"
    ) == [("s", True)]
    assert collect_sorted_tuples(
        run_batch(record(6, **measures)), "is_deleted", "is_alerting"
    ) == [(False, True)]


def test_malformed_frame_is_not_treated_as_tombstone(spark, tmp_path, run):
    """The malformed payload is an arbitrary byte; a frame with a null value is a real tombstone."""
    input_dir = StreamInputDir(tmp_path, "telemetry_frames")
    table = serving.sensor_state_table(f"{tmp_path}/table")
    input_dir.send(
        {"record_key": "garbled", "frame_bytes": b"\x07"}, {"record_key": "gone"}
    )
    readings_df = read_frames(
        input_dir.source.stream(spark), "frame_bytes", {1: READING}, READING
    )
    finish(serving.start_sensor_state(readings_df, table, run))
    assert collect_sorted_tuples(table.read(spark), "sensor_id", "is_deleted") == [
        ("gone", True)
    ]
