"""Stateful monitoring jobs over the telemetry and alert streams.

Order-sensitive jobs are replayed in two parts, with a restart in between.
Sessionization and alert matching accept input in any order, but replaying
a backlog in time order keeps each batch's lookback short.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.analytics.fields import compute_hourly_baselines
from tilth.operators.keys import last_per_key
from tilth.schemas import MEASURES, POSITION_COLUMNS
from tilth.sources.datasets import get_dataset_source, read_dataset, stream_dataset
from tilth.sources.files import FileSource
from tilth.sources.replay import Replay, slice_by_timestamp
from tilth.sources.topics import COMMIT_ID, FileTopic
from tilth.storage import create_workspace, write_if_absent
from tilth.streaming import alarms, incidents, serving
from tilth.streaming.cooldown import start_cooldown
from tilth.streaming.runner import Run, finish, run_replay

HISTORY_END = datetime(2025, 7, 10, tzinfo=UTC)


def _replay_by_time(
    spark: SparkSession,
    data_dir: str,
    name: str,
    workspace: str,
    *fields: str,
    parts: int = 2,
) -> Replay:
    order = slice_by_timestamp("record_ts")
    columns = ["record_ts", *fields]
    return Replay(
        spark, get_dataset_source(data_dir, name), order, workspace, columns, parts
    )


def _replay_alerts(
    spark: SparkSession, data_dir: str, workspace: str, parts: int
) -> Replay:
    fields = (*POSITION_COLUMNS, "sensor_id", "alert_type")
    return _replay_by_time(
        spark, data_dir, "alert_log", workspace, *fields, parts=parts
    )


def alert_cooldown(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Throttle alerts to at most one notification per hour for each sensor and alert type."""
    workspace = workspace or create_workspace(spark, "cooldown")
    notifications = FileTopic(f"{workspace}/notifications")
    run = Run(f"{workspace}/progress")
    replay = _replay_alerts(spark, data_dir, workspace, parts=2)
    run_replay(replay, lambda alerts: start_cooldown(alerts, notifications, run))
    return notifications.read(spark).drop(COMMIT_ID)


def dryness_alarm_transitions(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """List the readings that raise or clear a sensor's dryness alarm."""
    workspace = workspace or create_workspace(spark, "dryness-alarms")
    transitions = FileTopic(f"{workspace}/transitions")
    run = Run(f"{workspace}/progress")
    fields = (*POSITION_COLUMNS, "sensor_id", "humidity")
    replay = _replay_by_time(spark, data_dir, "sensor_telemetry", workspace, *fields)
    run_replay(
        replay, lambda readings: alarms.start_dryness_alarms(readings, transitions, run)
    )
    return transitions.read(spark).drop(COMMIT_ID)


def sensor_silence_alerts(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """List each sensor's reporting gaps longer than 90 minutes, including ongoing gaps."""
    workspace = workspace or create_workspace(spark, "silences")
    gaps = FileTopic(f"{workspace}/silences")
    run = Run(f"{workspace}/progress")
    replay = _replay_by_time(
        spark, data_dir, "sensor_telemetry", workspace, "sensor_id"
    )
    run_replay(replay, lambda records: alarms.start_silence_watch(records, gaps, run))
    grouped_gaps = gaps.read(spark).groupBy("sensor_id", "last_seen_at")
    return grouped_gaps.agg(F.max("resumed_at").alias("resumed_at"))


def alert_sessions(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Sessionize each sensor's alerts into incidents using a 30-minute inactivity gap."""
    workspace = workspace or create_workspace(spark, "sessions")
    sessions = FileTopic(f"{workspace}/sessions", incidents.SESSION_VERSION)
    replay = _replay_alerts(spark, data_dir, workspace, parts=1)
    run = Run(f"{workspace}/progress")
    run_replay(replay, lambda alerts: incidents.start_sessions(alerts, sessions, run))
    return incidents.get_current_sessions(sessions.read(spark))


def heat_with_drought_join(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Join each heat alert to the same sensor's nearest dryness alert within 10 minutes."""
    workspace = workspace or create_workspace(spark, "crop-stress")
    matches = FileTopic(f"{workspace}/matches")
    replay = _replay_alerts(spark, data_dir, workspace, parts=1)
    run = Run(f"{workspace}/progress")
    run_replay(
        replay, lambda alerts: incidents.start_stress_matching(alerts, matches, run)
    )
    return last_per_key(matches.read(spark), POSITION_COLUMNS, [COMMIT_ID]).drop(
        COMMIT_ID
    )


def sensor_latest_state(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Maintain a table of each sensor's latest reading and return it without tombstoned sensors."""
    workspace = workspace or create_workspace(spark, "sensor-state")
    table = serving.sensor_state_table(f"{workspace}/table")
    telemetry = stream_dataset(spark, data_dir, "sensor_telemetry")
    finish(serving.start_sensor_state(telemetry, table, Run(f"{workspace}/progress")))
    active_sensors = table.read(spark).where("NOT is_deleted")
    return active_sensors.select(
        "sensor_id", "record_ts", "timestamp_ms", *MEASURES, "is_alerting"
    )


def baseline_deviation_alerts(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Alert on streamed readings over three degrees above the sensor's hour-of-day baseline."""
    workspace = workspace or create_workspace(spark, "baseline-alerts")
    is_history = F.col("record_ts") < HISTORY_END
    history = read_dataset(spark, data_dir, "sensor_telemetry").where(is_history)
    computed_baselines = compute_hourly_baselines(history)
    write_if_absent(spark, f"{workspace}/baselines", computed_baselines.write.parquet)
    baselines = FileSource(f"{workspace}/baselines", computed_baselines.schema).read(
        spark
    )
    readings = stream_dataset(spark, data_dir, "sensor_telemetry").where(~is_history)
    alerts = FileTopic(f"{workspace}/alerts")
    finish(
        alarms.start_baseline_alerts(
            readings, baselines, alerts, Run(f"{workspace}/progress")
        )
    )
    return alerts.read(spark).drop(COMMIT_ID)
