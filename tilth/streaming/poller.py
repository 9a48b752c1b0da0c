"""Publish a relational table's new rows by polling on their insert timestamp."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, TimestampType

from tilth.functions.times import from_micros, to_micros
from tilth.operators.transforms import (
    SALES_FEED_TRANSFORMS,
    Transform,
    apply_transforms,
)
from tilth.schemas import STORED_SALE, record
from tilth.sources.tables import ReadableTable, TableDefinition
from tilth.sources.topics import Destination
from tilth.storage import SharedPath
from tilth.streaming.runner import make_commit_id_factory

_log = logging.getLogger(__name__)

POLL_INTERVAL = timedelta(seconds=2)

# Schema of the records published by polling the sales table.
POLLED_SALE = record(
    STORED_SALE,
    poll_no=IntegerType(),
    topic=StringType(),
    record_ts=TimestampType(),
    record_key=StringType(),
)


def polled_records(
    rows: DataFrame,
    definition: TableDefinition,
    poll_no: int,
    transforms: Sequence[Transform],
) -> DataFrame:
    """Sort a poll's rows by timestamp, add metadata columns and apply `transforms`.

    The metadata columns are `poll_no`, `topic` (the table name) and `record_ts`
    (the insert timestamp).
    """
    metadata_columns = {
        "poll_no": F.lit(poll_no),
        "topic": F.lit(definition.name),
        "record_ts": F.col(definition.stamp),
    }
    return apply_transforms(
        rows.orderBy(definition.stamp).withColumns(metadata_columns), transforms
    )


@dataclass(frozen=True)
class TablePoller:
    """Reads a table in contiguous timestamp ranges and publishes each range once.

    Its only state is a watermark. It captures inserts only, and misses rows committed
    with a timestamp before the watermark, so the methods for live tables delay the
    watermark by `hold_back`. `publisher.TablePublisher` also captures such late rows.
    """

    table: ReadableTable
    destination: Destination
    checkpoint: str
    transforms: Sequence[Transform] = SALES_FEED_TRANSFORMS

    def _progress(self, spark: SparkSession) -> tuple[SharedPath, dict]:
        progress_path = SharedPath(spark, f"{self.checkpoint}/mark.json")
        return progress_path, progress_path.read_json(
            {"polls": 0, "mark": None, "planned_end": None}
        )

    def mark(self, spark: SparkSession) -> datetime | None:
        """Return the watermark (exclusive end of the published range), or None before any poll."""
        micros = self._progress(spark)[1]["mark"]
        return None if micros is None else from_micros(micros)

    def poll(self, spark: SparkSession, end: datetime) -> None:
        """Publish rows from the watermark up to `end` (exclusive), then advance it to `end`.

        The range is checkpointed before it is read. An interrupted poll is retried
        with the same range and commit id before a new one begins.
        """
        self._complete_planned_poll(spark)
        progress_path, progress = self._progress(spark)
        if progress["mark"] is None or progress["mark"] < to_micros(end):
            progress_path.write_json({**progress, "planned_end": to_micros(end)})
            self._complete_planned_poll(spark)

    def _complete_planned_poll(self, spark: SparkSession) -> None:
        progress_path, progress = self._progress(spark)
        end = progress["planned_end"]
        poll_no = progress["polls"] + 1
        if end is None:
            return
        rows = self.table.read(spark, self.mark(spark), from_micros(end))
        records = polled_records(rows, self.table.definition, poll_no, self.transforms)
        self.destination.publish(
            records, make_commit_id_factory(spark, self.checkpoint)(poll_no)
        )
        progress_path.write_json({"polls": poll_no, "mark": end, "planned_end": None})
        _log.info("poll %d published the rows up to %s", poll_no, from_micros(end))

    def catch_up(self, spark: SparkSession, hold_back: timedelta | None = None) -> None:
        """Publish all new rows, except those within `hold_back` (if set) of the latest timestamp.

        With `hold_back`, future timestamps are capped at the current time so they cannot
        advance the watermark prematurely.
        """
        unread_range = self.table.stamps_from(spark, self.mark(spark))
        if unread_range is None:
            return
        start, end = unread_range
        if hold_back is not None:
            end = min(end, datetime.now(UTC)) - hold_back
        if start < end:
            self.poll(spark, end)

    def follow(
        self,
        spark: SparkSession,
        stop: Event,
        hold_back: timedelta,
        interval: timedelta = POLL_INTERVAL,
        clock: Callable[[], datetime] = lambda: datetime.now(UTC),
    ) -> None:
        """Poll a live table until `stop` is set, lagging the clock by `hold_back`.

        No row is missed as long as it is committed within `hold_back` of its
        timestamp. Empty polls are skipped.
        """
        while True:
            end = clock() - hold_back
            if not self.table.read(spark, self.mark(spark), end).isEmpty():
                self.poll(spark, end)
            if stop.wait(interval.total_seconds()):
                return
