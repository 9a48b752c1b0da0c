"""Windowed aggregation and exact detection of late records."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilth.functions.times import DAY_MS, MINUTE_MS, floor_to, period_start
from tilth.operators.joins import join_lookup
from tilth.operators.series import ROWS_PER_BLOCK, Series

# Window size and late-arrival grace period for the sales summary.
WINDOW_MS = MINUTE_MS
GRACE_MS = MINUTE_MS

_MIN_OFFSET = -(1 << 63)
# Spark's watermark starts at 1970. Shifting event times by this much puts even year 1 after it.
_WATERMARK_LEAD_MS = 2000 * 365 * DAY_MS


def windowed_aggregate(
    records: DataFrame,
    keys: Sequence[str],
    time_column: str,
    aggregates: Sequence[Column],
    size_ms: int = WINDOW_MS,
    slide_ms: int | None = None,
    grace_ms: int = GRACE_MS,
) -> DataFrame:
    """Aggregate batch or streaming records by `keys` and epoch-aligned windows of `time_column`.

    Uses tumbling windows unless `slide_ms` is given. `window_start` and `window_end`
    (exclusive) are epoch milliseconds. For streaming input, `grace_ms` is the watermark
    delay after which windows close and their state is evicted. Batch input has no late rows.
    """
    slide_ms, shift_ms = slide_ms or size_ms, 0
    if records.isStreaming:
        shift_ms = math.ceil(_WATERMARK_LEAD_MS / slide_ms) * slide_ms
        shifted_time = F.timestamp_micros(F.unix_micros(time_column) + 1000 * shift_ms)
        time_column = "_moved_time"
        records = records.withColumn(time_column, shifted_time).withWatermark(
            time_column, f"{grace_ms} milliseconds"
        )
    window = F.window(
        time_column, f"{size_ms} milliseconds", f"{slide_ms} milliseconds"
    )
    aggregated = records.groupBy(*keys, window).agg(*aggregates)
    return aggregated.select(
        *keys,
        (F.unix_millis("window.start") - shift_ms).alias("window_start"),
        (F.unix_millis("window.end") - shift_ms).alias("window_end"),
        *aggregated.columns[len(keys) + 1 :],
    )


def with_stream_time(records: DataFrame) -> DataFrame:
    """Add `stream_time_ms`, the running maximum of `record_ts` within each log partition."""
    log_series = Series.by_width(
        records, ["log_partition"], "log_offset", ROWS_PER_BLOCK
    )
    return log_series.with_running(
        stream_time_ms=(F.max, F.unix_millis("record_ts"))
    ).rows


def compute_tick_offsets(records: DataFrame, tick_ms: int) -> DataFrame:
    """Return the first offset (`reached_at`) per log partition and non-empty time bucket (`_tick`)."""
    grouped = records.groupBy(
        "log_partition", period_start("record_ts", tick_ms).alias("_tick")
    )
    return grouped.agg(F.min("log_offset").alias("reached_at"))


def compute_partition_stream_times(
    tick_offsets: DataFrame, prior_stream_times: DataFrame | None = None
) -> DataFrame:
    """Return each log partition's latest `stream_time_ms` across `tick_offsets` and `prior_stream_times`."""
    stream_times = tick_offsets.selectExpr("log_partition", "_tick AS stream_time_ms")
    if prior_stream_times is not None:
        stream_times = stream_times.unionByName(prior_stream_times)
    return stream_times.groupBy("log_partition").agg(
        F.max("stream_time_ms").alias("stream_time_ms")
    )


def mark_late_records(
    records: DataFrame,
    grace_periods_ms: Mapping[str, int],
    size_ms: int = WINDOW_MS,
    prior_stream_times: DataFrame | None = None,
    tick_offsets: DataFrame | None = None,
) -> DataFrame:
    """Add `window_start` and a boolean late-record flag for each named grace period.

    A record is late if an earlier record in its log partition has a timestamp
    at or after its window end plus the grace period. `prior_stream_times` is the
    output of `compute_partition_stream_times` for the data read before `records`.

    To avoid sorting the records, `compute_tick_offsets` aggregates the log into
    time buckets (ticks), which give the offset at which each window closed. A
    record is late if and only if it comes after that offset. The tick size is the
    greatest common divisor of the window size and the grace periods. Callers may
    pass precomputed `tick_offsets` for that tick size.
    """
    tick_ms = math.gcd(size_ms, *grace_periods_ms.values())
    bucketed = records.withColumns(
        {
            "window_start": period_start("record_ts", size_ms),
            "_tick": period_start("record_ts", tick_ms),
        }
    )
    if tick_offsets is None:
        tick_offsets = compute_tick_offsets(records, tick_ms)
    # Emit two events per tick: one advances stream time, one looks up its window's close offset.
    events = tick_offsets.withColumn(
        "window_start", floor_to("_tick", size_ms)
    ).selectExpr(
        "log_partition",
        """stack(2, _tick, reached_at, NULL, window_start, NULL, _tick)
           AS (stream_time_ms, reached_at, _tick)""",
    )
    if prior_stream_times is not None:
        prior_events = prior_stream_times.withColumn("reached_at", F.lit(_MIN_OFFSET))
        events = events.unionByName(prior_events, allowMissingColumns=True)

    newest_first = Window.partitionBy("log_partition").orderBy(F.desc("stream_time_ms"))
    close_offset_columns = [
        F.min("reached_at")
        .over(
            newest_first.rangeBetween(Window.unboundedPreceding, -(size_ms + grace_ms))
        )
        .alias(name)
        for name, grace_ms in grace_periods_ms.items()
    ]
    close_offsets = events.select(
        "log_partition", "_tick", *close_offset_columns
    ).where("_tick IS NOT NULL")
    late_flags = {
        name: F.expr(f"coalesce(log_offset >= {name}, false)")
        for name in grace_periods_ms
    }
    flagged = join_lookup(
        bucketed, close_offsets, ["log_partition", "_tick"], "left"
    ).withColumns(late_flags)
    return flagged.select(*records.columns, "window_start", *grace_periods_ms)
