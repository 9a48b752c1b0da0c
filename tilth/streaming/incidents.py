"""Sessionize and correlate each sensor's alerts, regardless of arrival order.

Neither job drops late alerts. Both publish changelogs: when a late alert changes
an earlier result, the new version is published under a later commit id.
Each batch reads history only for the days and sensors that its alerts can affect.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType

from tilth.functions.times import MINUTE_MS, epoch_day, floor_to
from tilth.operators.gaps import build_activity_spans, with_session_numbers
from tilth.operators.joins import join_lookup
from tilth.operators.keys import last_per_key
from tilth.operators.nearest import with_nearest_time
from tilth.operators.rules import DRYNESS_RULE, HEAT_RULE
from tilth.schemas import POSITION_COLUMNS, record
from tilth.session import run_concurrently
from tilth.sources.topics import COMMIT_ID, Destination
from tilth.storage import cached
from tilth.streaming.carry import DailyPartitionedHistory, union_with_state
from tilth.streaming.relay import start_first_record_per_key
from tilth.streaming.runner import Run, start

SESSION_GAP_MS = 30 * MINUTE_MS
STRESS_TOLERANCE_MS = 10 * MINUTE_MS

_IS_HOT = f"alert_type = '{HEAT_RULE.alert_type}'"
_IS_DRY = f"alert_type = '{DRYNESS_RULE.alert_type}'"
_COUNT_CONDITIONS = {"alerts": "true", "hot_alerts": _IS_HOT, "dry_alerts": _IS_DRY}

# Schema of a session changelog record; `first` and `last` are epoch microseconds.
SESSION_VERSION = record(
    sensor_id=StringType(),
    first=LongType(),
    last=LongType(),
    **{name: LongType() for name in _COUNT_CONDITIONS},
    is_absorbed=BooleanType(),
)


def _get_active_sessions(versions: DataFrame) -> DataFrame:
    latest = last_per_key(versions, ["sensor_id", "first"], [COMMIT_ID])
    return latest.where("NOT is_absorbed").select(
        "sensor_id", "first", "last", *_COUNT_CONDITIONS
    )


def get_current_sessions(versions: DataFrame) -> DataFrame:
    """Return the current sessions from the changelog published by `start_sessions`."""
    return _get_active_sessions(versions).selectExpr(
        "sensor_id",
        "timestamp_micros(first) AS first_at",
        "timestamp_micros(last) AS last_at",
        *_COUNT_CONDITIONS,
    )


def _build_session_versions(spans: DataFrame) -> DataFrame:
    """Return new and updated sessions, plus tombstones for existing sessions merged into them."""
    fields = ", ".join(["first", "last", *_COUNT_CONDITIONS])
    merged = spans.groupBy("sensor_id", "session_no").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        *(F.sum(name).alias(name) for name in _COUNT_CONDITIONS),
        F.expr(
            f"collect_list(IF(is_known, struct({fields}, true AS is_absorbed), NULL)) AS parts"
        ),
        F.every("is_known").alias("is_unchanged"),
    )
    merged_session_expr = f"array(struct({fields}, false AS is_absorbed))"
    return merged.where("NOT is_unchanged").selectExpr(
        "sensor_id",
        f"inline(concat({merged_session_expr}, filter(parts, part -> part.first != first)))",
    )


def start_sessions(
    alerts: DataFrame, sessions: Destination, run: Run, gap_ms: int = SESSION_GAP_MS
) -> StreamingQuery:
    """Group each sensor's alerts into sessions that end after more than `gap_ms` of inactivity.

    `sessions` receives `SESSION_VERSION` records. A session is keyed by sensor and
    start time. If a late alert merges it into an earlier session or changes its
    start time, it is retracted with an `is_absorbed` tombstone.
    """
    gap_us = 1000 * gap_ms
    counts = [
        F.count_if(F.expr(condition)).alias(name)
        for name, condition in _COUNT_CONDITIONS.items()
    ]

    history = DailyPartitionedHistory(f"{run.checkpoint}/sessions")

    def micros_to_epoch_day(micros: Column) -> Column:
        return epoch_day(F.floor(micros / 1000))

    def read_nearby_sessions(spans: DataFrame, commit_id: str) -> DataFrame | None:
        """Read existing sessions that `spans` may merge with. Versions are partitioned by end day."""
        spark, days = spans.sparkSession, history.days(spans.sparkSession)
        time_bounds = spans.groupBy("sensor_id").agg(
            (F.min("first") - gap_us).alias("earliest"),
            (F.max("last") + gap_us).alias("latest"),
        )
        first_day = (
            time_bounds.agg(micros_to_epoch_day(F.min("earliest"))).first()[0]
            if days
            else None
        )
        days = [] if first_day is None else [day for day in days if day >= first_day]
        versions = history.before(spark, commit_id, days, SESSION_VERSION)
        if versions is None:
            return None
        # Sessions only grow, so this filter never keeps an old version while dropping the latest.
        nearby = versions.join(time_bounds, "sensor_id").where(
            "last >= earliest AND first <= latest"
        )
        return _get_active_sessions(nearby).withColumn("is_known", F.lit(True))

    def process_batch(batch: DataFrame, commit_id: str) -> None:
        event_time_us = F.unix_micros("record_ts")
        with cached(
            build_activity_spans(batch, "sensor_id", event_time_us, gap_us, counts)
        ) as spans:
            all_spans = union_with_state(
                spans.withColumn("is_known", F.lit(False)),
                read_nearby_sessions(spans, commit_id),
            )
            sessionized = with_session_numbers(all_spans, "sensor_id", gap_us)
            with cached(_build_session_versions(sessionized)) as versions:
                sessions.publish(versions, commit_id)
                history.append(versions, micros_to_epoch_day(F.col("last")), commit_id)

    sensor_alerts = alerts.where("sensor_id IS NOT NULL")
    projected = sensor_alerts.select(
        *POSITION_COLUMNS, "sensor_id", "alert_type", "record_ts"
    )
    return start_first_record_per_key(projected, POSITION_COLUMNS, process_batch, run)


def start_stress_matching(
    alerts: DataFrame,
    matches: Destination,
    run: Run,
    tolerance_ms: int = STRESS_TOLERANCE_MS,
) -> StreamingQuery:
    """Publish each heat alert with `dry_at`, the time of its sensor's nearest dryness alert.

    A stream-stream join would produce every pair within the tolerance. Instead,
    the job stores past alerts and recomputes the matches that a batch can affect.
    The latest version published for a log position is the current result.
    """
    stress_alerts = alerts.where(
        f"sensor_id IS NOT NULL AND ({_IS_HOT} OR {_IS_DRY})"
    ).selectExpr(
        *POSITION_COLUMNS,
        "sensor_id",
        "record_ts",
        "unix_millis(record_ts) AS at_ms",
        f"{_IS_HOT} AS is_hot",
    )
    history = DailyPartitionedHistory(f"{run.checkpoint}/seen")
    bucket_ms = tolerance_ms + 1
    time_bucket = floor_to("at_ms", bucket_ms).alias("stretch")

    def get_nearby_buckets(alerts: DataFrame, radius: int) -> DataFrame:
        """Return each sensor's time buckets within `radius` buckets of any of its `alerts`."""
        margin_ms = radius * bucket_ms
        bucket_range_expr = (
            f"sequence(stretch - {margin_ms}, stretch + {margin_ms}, {bucket_ms})"
        )
        alert_buckets = alerts.select("sensor_id", time_bucket).distinct()
        return alert_buckets.selectExpr(
            "sensor_id", f"explode({bucket_range_expr}) AS stretch"
        ).distinct()

    def filter_to_nearby_alerts(past_alerts: DataFrame, alerts: DataFrame) -> DataFrame:
        nearby = join_lookup(
            past_alerts.select("*", time_bucket),
            get_nearby_buckets(alerts, 1),
            ["sensor_id", "stretch"],
        )
        return nearby.select(*stress_alerts.columns)

    def process_batch(batch: DataFrame, commit_id: str) -> None:
        spark = batch.sparkSession
        hot_alerts = batch.where("is_hot")
        dry_alerts = batch.where("NOT is_hot")
        days = get_nearby_buckets(batch, 2).select(
            F.explode(
                F.sequence(
                    epoch_day("stretch"), epoch_day(F.col("stretch") + tolerance_ms)
                )
            )
        )
        past_alerts = history.before(
            spark,
            commit_id,
            [day for (day,) in days.distinct().collect()],
            stress_alerts.schema,
        )
        if past_alerts is not None:
            hot_alerts = hot_alerts.union(
                filter_to_nearby_alerts(past_alerts.where("is_hot"), dry_alerts)
            )
            dry_alerts = dry_alerts.union(
                filter_to_nearby_alerts(past_alerts.where("NOT is_hot"), hot_alerts)
            )
        events = hot_alerts.select(
            *POSITION_COLUMNS, "sensor_id", "record_ts"
        ).distinct()
        matched = with_nearest_time(
            events, dry_alerts, "sensor_id", "record_ts", tolerance_ms, "dry_at"
        )
        run_concurrently(
            spark,
            lambda: matches.publish(matched, commit_id),
            lambda: history.append(batch, epoch_day("at_ms"), commit_id),
        )

    return start(stress_alerts, process_batch, run)
