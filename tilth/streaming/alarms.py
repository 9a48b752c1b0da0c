"""Streaming alarms for dryness (with hysteresis), sensor outages and above-baseline temperature."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tilth.analytics.fleet import OUTAGE_GAP_MS
from tilth.functions.numeric import is_finite
from tilth.functions.times import part_of_day
from tilth.operators.gaps import build_activity_spans, with_gap_bounds
from tilth.operators.joins import join_lookup
from tilth.operators.keys import last_per_key
from tilth.operators.rules import DRYNESS_LIMIT
from tilth.operators.series import Series
from tilth.schemas import POSITION_COLUMNS
from tilth.sources.topics import Destination
from tilth.storage import cached, materialize
from tilth.streaming.carry import VersionedStateTable, union_with_state
from tilth.streaming.runner import Run, start

RECOVERY_LIMIT = 22

_ALARM_STATE_SCHEMA = "sensor_id STRING, is_raised BOOLEAN, earlier_alarms BIGINT"
_LAST_SEEN_SCHEMA = "sensor_id STRING, last BIGINT, announced BIGINT"


def _detect_state_changes(
    readings: DataFrame, previous_state: DataFrame | None
) -> Series:
    """Return the state rows and the readings whose `is_raised` differs from the previous row.

    A state row has no timestamp, so it sorts first and summarizes all earlier readings.
    """
    series = Series.balanced(
        union_with_state(
            readings.withColumn("earlier_alarms", F.lit(None).cast("bigint")),
            previous_state,
        ),
        ["sensor_id"],
        ["record_ts", *POSITION_COLUMNS],
    )
    is_state_or_change = (
        "earlier_alarms IS NOT NULL OR is_raised != coalesce(was_raised, false)"
    )
    lagged_series = series.with_neighbours(was_raised=("is_raised", -1))
    return lagged_series.transform(lambda df: materialize(df.where(is_state_or_change)))


def start_dryness_alarms(
    readings: DataFrame,
    transitions: Destination,
    run: Run,
    raise_below: float = DRYNESS_LIMIT,
    clear_from: float = RECOVERY_LIMIT,
) -> StreamingQuery:
    """Publish the readings that raise or clear a sensor's dryness alarm.

    Batches must arrive in (record_ts, position) order. A reading between the two
    thresholds leaves the state unchanged; any other reading fully determines it.
    Transitions therefore occur exactly where such a reading's state differs from
    the previous one's, so they can be detected in parallel.
    """
    if clear_from < raise_below:
        raise ValueError("an alarm cannot clear at a humidity that raises it")
    state_table = VersionedStateTable(f"{run.checkpoint}/alarms")

    def process_batch(batch_df: DataFrame, commit_id: str) -> None:
        previous_state = state_table.before(
            batch_df.sparkSession, commit_id, _ALARM_STATE_SCHEMA
        )
        alarm_increment = F.expr("coalesce(earlier_alarms, int(is_raised))")
        numbered_changes = _detect_state_changes(batch_df, previous_state).with_running(
            alarm_no=(F.sum, alarm_increment)
        )
        with cached(numbered_changes.rows) as changes_df:
            transitions_df = changes_df.where("earlier_alarms IS NULL").selectExpr(
                *POSITION_COLUMNS,
                "sensor_id",
                "record_ts",
                "humidity",
                "IF(is_raised, 'raised', 'cleared') AS transition",
                "alarm_no",
            )
            new_state = last_per_key(
                changes_df, ["sensor_id"], ["record_ts", *POSITION_COLUMNS]
            ).selectExpr("sensor_id", "is_raised", "alarm_no AS earlier_alarms")
            transitions.publish(transitions_df, commit_id)
            state_table.save(new_state, commit_id)

    trigger_readings = (
        readings.where(F.col("sensor_id").isNotNull() & is_finite("humidity"))
        .select(*POSITION_COLUMNS, "sensor_id", "record_ts", "humidity")
        .withColumn("is_raised", F.expr(f"humidity < float({raise_below})"))
        .where(f"is_raised OR humidity >= float({clear_from})")
    )
    return start(trigger_readings, process_batch, run)


def start_silence_watch(
    records: DataFrame, silences: Destination, run: Run, silence_ms: int = OUTAGE_GAP_MS
) -> StreamingQuery:
    """Publish sensor outages: gaps in a sensor's records longer than `silence_ms`.

    Batches must arrive in `record_ts` order. As soon as other sensors' records
    show that a sensor is overdue, its outage is published with a null
    `resumed_at`. If it resumes, the outage is published again with its end time.
    """
    state_table = VersionedStateTable(f"{run.checkpoint}/last_seen")
    gap_us = 1000 * silence_ms

    def process_batch(batch_df: DataFrame, commit_id: str) -> None:
        spans_df = build_activity_spans(
            batch_df, "sensor_id", F.unix_micros("record_ts"), gap_us
        )
        # A state row has a null `first`, so it sorts before the sensor's new spans.
        spans_df = union_with_state(
            spans_df.withColumn("announced", F.lit(None).cast("bigint")),
            state_table.before(batch_df.sparkSession, commit_id, _LAST_SEEN_SCHEMA),
        )
        last_reported = F.max("announced").over(Window.partitionBy("sensor_id"))
        with cached(
            with_gap_bounds(spans_df, "sensor_id").withColumn(
                "announced", last_reported
            )
        ) as gaps_df:
            max_event_time = F.lit(gaps_df.agg(F.max("seen")).first()[0]).cast("bigint")
            is_outage = F.coalesce("resumed", max_event_time) - F.col("seen") > gap_us
            is_unreported = F.expr("resumed IS NOT NULL OR NOT announced <=> seen")
            outages_df = gaps_df.where(is_outage & is_unreported).selectExpr(
                "sensor_id",
                "timestamp_micros(seen) AS last_seen_at",
                "timestamp_micros(resumed) AS resumed_at",
            )
            new_state = gaps_df.where("resumed IS NULL").select(
                "sensor_id",
                F.col("seen").alias("last"),
                F.when(is_outage, F.col("seen")).alias("announced"),
            )
            silences.publish(outages_df, commit_id)
            state_table.save(new_state, commit_id)

    heartbeats_df = records.where("sensor_id IS NOT NULL").select(
        "sensor_id", "record_ts"
    )
    return start(heartbeats_df, process_batch, run)


def start_baseline_alerts(
    readings: DataFrame,
    baselines: DataFrame,
    alerts: Destination,
    run: Run,
    margin: float = 3,
) -> StreamingQuery:
    """Publish readings over `margin` degrees above their baseline (`compute_hourly_baselines`)."""
    columns = [*POSITION_COLUMNS, "sensor_id", "record_ts", "temperature"]

    def process_batch(batch_df: DataFrame, commit_id: str) -> None:
        with_hour_df = batch_df.withColumn(
            "hour_of_day", part_of_day(F.unix_millis("record_ts"))
        )
        joined_df = join_lookup(with_hour_df, baselines, ["sensor_id", "hour_of_day"])
        above_baseline_df = joined_df.where(f"temperature - baseline > {margin}")
        alerts.publish(above_baseline_df.select(*columns, "baseline"), commit_id)

    valid_df = readings.where(F.col("sensor_id").isNotNull() & is_finite("temperature"))
    return start(valid_df.select(*columns), process_batch, run)
