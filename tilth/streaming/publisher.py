"""Publish every row of a table exactly once, regardless of commit order.

Each poll anti-joins the table against a ledger of published rows. To keep the join
small, it scans only rows from a watermark that lags the latest timestamp, plus any
ranges reported in writer notifications. When writers are idle, daily row counts are
reconciled to detect late rows that arrived without a notification.
"""

import math
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tilth.functions.times import DAY_MS, MICROSECOND, from_micros, to_micros
from tilth.operators.transforms import SALES_FEED_TRANSFORMS, Transform
from tilth.sources.files import batch_bytes
from tilth.sources.tables import ReadableTable, Stamps, to_utc_day, filter_by_time_range
from tilth.sources.topics import COMMIT_ID, Destination
from tilth.storage import SharedPath
from tilth.streaming.carry import DailyPartitionedHistory
from tilth.streaming.poller import polled_records
from tilth.streaming.runner import Run, make_commit_id_factory, start

HOLD_BACK = timedelta(hours=1)
IDLE_AFTER = timedelta(seconds=30)

# Estimated row size, used to keep each poll within the batch size limit.
_ROW_BYTES = 32
_DAY_US = 1000 * DAY_MS
_MAX_WAIT_SECONDS = 3600


def _merge_stamps(time_ranges: Sequence[Stamps]) -> Stamps:
    starts, ends, days = zip(*time_ranges)
    return Stamps(min(starts), max(ends), sorted(set().union(*days)))


@dataclass(frozen=True)
class TablePublisher:
    """Polls an append-only table; see `poller.polled_records` for the output format.

    Polls are bounded in size and run in timestamp order. Rows within `hold_back` of
    the latest timestamp are deferred, so rows up to `hold_back` late are still
    published in order. Rows that arrive later than that are published by the next poll.
    """

    table: ReadableTable
    destination: Destination
    run: Run
    transforms: Sequence[Transform] = SALES_FEED_TRANSFORMS
    hold_back: timedelta = HOLD_BACK
    idle_after: timedelta = IDLE_AFTER

    @property
    def _stamp(self) -> str:
        return self.table.definition.stamp

    @property
    def _ledger(self) -> DailyPartitionedHistory:
        return DailyPartitionedHistory(f"{self.run.checkpoint}/published")

    def _path(self, spark: SparkSession, name: str) -> SharedPath:
        return SharedPath(spark, f"{self.run.checkpoint}/{name}")

    def _progress(self, spark: SparkSession, **changes: object) -> dict:
        """Persist any `changes` to the checkpointed progress and return the result."""
        progress_path = self._path(spark, "progress.json")
        progress = progress_path.read_json(
            {"polls": 0, "planned": None, "mark": None, "notice": ""}
        )
        if progress | changes != progress:
            progress_path.write_json(progress | changes)
        return progress | changes

    def announce(self, spark: SparkSession, time_range: Stamps, commit_id: str) -> None:
        """Notify the publisher of new rows of any age. Call after commit, from a single writer."""
        self._path(spark, f"notices/{commit_id}.json").write_json(time_range)

    def _unpublished(self, spark: SparkSession, time_range: Stamps) -> DataFrame:
        definition = self.table.definition
        rows = self.table.read_at(spark, time_range)
        published = self._ledger.read(spark, time_range.days, definition.schema)
        if published is None:
            return rows
        published = filter_by_time_range(published, self._stamp, *time_range.span)
        return rows.join(published, list(definition.primary_key), "left_anti")

    def _complete_planned_poll(self, spark: SparkSession) -> None:
        """Write the poll's rows to the ledger and publish from it, so retries emit the same rows."""
        progress = self._progress(spark)
        definition = self.table.definition
        time_range = Stamps(*progress["planned"])
        poll_no = progress["polls"] + 1
        commit_id = make_commit_id_factory(spark, self.run.checkpoint)(poll_no)
        unpublished = self._unpublished(spark, time_range)
        self._ledger.append(
            unpublished, to_utc_day(self._stamp), commit_id, time_range.days
        )
        ledger_rows = self._ledger.read(spark, time_range.days, definition.schema)
        rows = ledger_rows.where(F.col(COMMIT_ID) == commit_id).drop(COMMIT_ID)
        self.destination.publish(
            polled_records(rows, definition, poll_no, self.transforms), commit_id
        )
        self._progress(spark, polls=poll_no, planned=None)

    def _short_days(self, spark: SparkSession) -> list[Stamps]:
        """Return a time range for each day on which the table has more rows than the ledger."""
        time_columns = [
            to_utc_day(self._stamp).alias("day"),
            F.unix_micros(self._stamp).alias("at"),
        ]
        count_deltas = self.table.read(spark).select(
            *time_columns, F.lit(1).alias("rows")
        )
        published = self._ledger.read(
            spark, self._ledger.days(spark), self.table.definition.schema
        )
        if published is not None:
            count_deltas = count_deltas.union(
                published.select(*time_columns, F.lit(-1))
            )
        daily_stats = count_deltas.groupBy("day").agg(
            F.min("at"), F.max("at"), F.sum("rows").alias("missing")
        )
        incomplete_days = daily_stats.where("missing > 0").collect()
        return [
            Stamps(first, last + 1, [day]) for day, first, last, _ in incomplete_days
        ]

    def _cut_into_polls(
        self, spark: SparkSession, time_range: Stamps, row_count: int
    ) -> list[Stamps]:
        """Split `row_count` unpublished rows into balanced ranges, keeping equal timestamps together."""
        num_polls = math.ceil(row_count * _ROW_BYTES / batch_bytes(spark))
        bounds = [time_range.first, time_range.end] if num_polls else []
        if num_polls > 1:
            rows = self._unpublished(spark, time_range)
            quantiles = [i / num_polls for i in range(1, num_polls)]
            splits_ms = rows.agg(
                F.percentile_approx(F.unix_millis(self._stamp), quantiles)
            ).first()[0]
            bounds = sorted(
                {
                    *bounds,
                    *(max(1000 * split_ms, time_range.first) for split_ms in splits_ms),
                }
            )
        return [
            Stamps(
                first,
                end,
                [
                    day
                    for day in time_range.days
                    if first - _DAY_US < day * _DAY_US < end
                ],
            )
            for first, end in pairwise(bounds)
        ]

    def catch_up(
        self,
        spark: SparkSession,
        flush: bool = False,
        after_poll: Callable[[], object] = lambda: None,
    ) -> int:
        """Publish rows before the watermark, or all rows if `flush`; return the number deferred.

        Future timestamps are capped at the current time so they cannot advance the
        watermark prematurely.
        """
        if self._progress(spark)["planned"]:
            self._complete_planned_poll(spark)
        progress = self._progress(spark)
        watermark = progress["mark"]
        notifications_dir = self._path(spark, "notices")
        notification_files = [
            name
            for name in notifications_dir.names()
            if name.endswith(".json") and name > progress["notice"]
        ]
        time_ranges = [
            Stamps(*(notifications_dir / name).read_json())
            for name in notification_files
        ]
        if flush and watermark is not None:
            time_ranges += self._short_days(spark)
        recent_rows = self.table.read(
            spark, None if watermark is None else from_micros(watermark)
        )
        if recent_range := Stamps.of(recent_rows, self._stamp):
            time_ranges.append(recent_range)
            cutoff_us = (
                min(recent_range.end, to_micros(datetime.now(UTC)))
                - self.hold_back // MICROSECOND
            )
            watermark = cutoff_us if watermark is None else max(watermark, cutoff_us)
        if not time_ranges:
            return 0
        scan_range = _merge_stamps(time_ranges)
        end = scan_range.end if flush else min(scan_range.end, watermark)
        is_due = F.unix_micros(self._stamp) < end
        unpublished = self._unpublished(spark, scan_range)
        due_count, deferred_count = unpublished.agg(
            F.count_if(is_due), F.count_if(~is_due)
        ).first()
        for poll_range in self._cut_into_polls(
            spark, scan_range._replace(end=end), due_count
        ):
            self._progress(spark, planned=poll_range)
            self._complete_planned_poll(spark)
            after_poll()
        self._progress(
            spark, mark=watermark, notice=max([progress["notice"], *notification_files])
        )
        return deferred_count

    def start(self, spark: SparkSession) -> StreamingQuery:
        """Call `catch_up` at the run's trigger interval, and flush after `idle_after` of inactivity.

        A flush scans the whole table, so flushes that find nothing back off exponentially.
        """
        last_activity, idle_since, backoff_seconds = None, 0.0, 0.0

        def on_trigger(*_: object) -> None:
            nonlocal last_activity, idle_since, backoff_seconds
            activity = self.catch_up(spark), self._progress(spark)["polls"]
            if activity != last_activity:
                last_activity = activity
                idle_since, backoff_seconds = (
                    time.monotonic(),
                    self.idle_after.total_seconds(),
                )
            elif time.monotonic() >= idle_since + backoff_seconds:
                self.catch_up(spark, flush=True)
                idle_since, backoff_seconds = time.monotonic(), min(
                    2 * backoff_seconds, _MAX_WAIT_SECONDS
                )

        timer = spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=1, numPartitions=1
        )
        return start(timer, on_trigger, self.run)
