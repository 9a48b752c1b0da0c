"""End-to-end sensor and sales flows.

    telemetry -> alerts -> document store
    raw sales -> relational table -> incremental feed -> summary per category and minute

Each stage has its own checkpoint and passes data downstream through a topic or
table, so a flow can be stopped and restarted at any point.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tilth.analytics.sales import WINDOW_KEY
from tilth.operators.rules import STANDARD_RULES, Rule
from tilth.operators.transforms import SALES_FEED_TRANSFORMS, Transform
from tilth.operators.validation import with_errors_field
from tilth.schemas import FRAME_DIAGNOSTICS, LOG, RAW_SALE, READING, record
from tilth.sources.documents import DocumentStore
from tilth.sources.tables import ParquetTable, Table
from tilth.sources.topics import FileTopic, Topic
from tilth.streaming.alerter import PUBLISHED_ALERT, start_alerter
from tilth.streaming.delivery import start_document_writer
from tilth.streaming.loader import KEY_FAULTS, start_table_loader
from tilth.streaming.poller import POLLED_SALE
from tilth.streaming.publisher import HOLD_BACK, IDLE_AFTER, TablePublisher
from tilth.streaming.runner import Run, finish
from tilth.streaming.summary import PUBLISHED_SUMMARY, SalesSummaryJob

QUARANTINED_READING = with_errors_field(record(LOG, READING, FRAME_DIAGNOSTICS))
REJECTED_SALE = with_errors_field(record(LOG, RAW_SALE, FRAME_DIAGNOSTICS))


class DeliveryMismatch(RuntimeError):
    """Raised when the record counts of a sink and its source differ."""


def _count_records_by_stage(**stage_dfs: DataFrame) -> DataFrame:
    """Return one row per `stage` with its row count in `records`."""
    count_dfs = (
        df.selectExpr(f"'{stage}' AS stage", "count(*) AS records")
        for stage, df in stage_dfs.items()
    )
    return reduce(DataFrame.union, count_dfs)


def _require_equal_counts(**stage_dfs: DataFrame) -> None:
    counts = dict(_count_records_by_stage(**stage_dfs).collect())
    if len(set(counts.values())) > 1:
        raise DeliveryMismatch(
            ", ".join(f"{counts[stage]} {stage}" for stage in stage_dfs)
        )


@dataclass(frozen=True)
class SensorFlow:
    """Generate alerts from sensor readings and write them to a document store.

    Without a `quarantine`, an invalid record fails the flow.
    """

    alerts: Topic
    documents: DocumentStore
    quarantine: Topic | None
    run: Run
    rules: Sequence[Rule] = STANDARD_RULES

    @classmethod
    def under(cls, root: str, interval: str | None = None) -> "SensorFlow":
        """Create a flow with all sinks and checkpoints under the shared `root` directory."""
        return cls(
            alerts=FileTopic(f"{root}/topics/sensor-alerts", PUBLISHED_ALERT),
            documents=DocumentStore(f"{root}/documents/sensor_alerts"),
            quarantine=FileTopic(f"{root}/quarantine/telemetry", QUARANTINED_READING),
            run=Run(f"{root}/progress/sensors", interval),
        )

    def start_alerter(self, readings_df: DataFrame) -> StreamingQuery:
        run = self.run.stage("alerter")
        return start_alerter(readings_df, self.alerts, self.quarantine, run, self.rules)

    def start_delivery(self, spark: SparkSession) -> StreamingQuery:
        run = self.run.stage("delivery")
        return start_document_writer(
            self.alerts.stream(spark), self.documents, None, run
        )

    def catch_up(self, readings_df: DataFrame) -> None:
        """Process the available readings through both stages. Use without a trigger interval."""
        finish(self.start_alerter(readings_df))
        finish(self.start_delivery(readings_df.sparkSession))

    def tally(self, readings_df: DataFrame) -> DataFrame:
        """Count the records in the input (a batch DataFrame) and in each sink."""
        spark = readings_df.sparkSession
        quarantined_df = (
            self.quarantine.read(spark) if self.quarantine else spark.range(0)
        )
        return _count_records_by_stage(
            telemetry_read=readings_df,
            telemetry_quarantined=quarantined_df,
            alerts_published=self.alerts.read(spark),
            documents_stored=self.documents.read(spark),
        )

    def check_delivery(self, spark: SparkSession) -> None:
        """Verify that alert and document counts match. Call after the flow has caught up."""
        _require_equal_counts(
            alerts=self.alerts.read(spark), documents=self.documents.read(spark)
        )


@dataclass(frozen=True)
class SalesFlow:
    """Load raw sales into a table, publish them to a feed and aggregate them into a summary.

    Without a `quarantine`, an invalid sale fails the flow.

    Each table row is published to the feed once and included in the summary. Rows
    use their source record's timestamp. To preserve order, the feed waits `hold_back`
    for late rows unless the table has been idle for `idle_after`. With
    `stamp_on_arrival`, rows use their ingestion time instead, as with a database
    column default, and are published immediately.
    """

    table: Table
    feed: Topic
    summary: Topic
    quarantine: Topic | None
    run: Run
    hold_back: timedelta = HOLD_BACK
    idle_after: timedelta = IDLE_AFTER
    stamp_on_arrival: bool = False
    transforms: Sequence[Transform] = SALES_FEED_TRANSFORMS

    @classmethod
    def under(cls, root: str, interval: str | None = None) -> "SalesFlow":
        """Create a flow with all sinks and checkpoints under the shared `root` directory."""
        return cls(
            table=ParquetTable(f"{root}/tables/sales_transactions"),
            feed=FileTopic(f"{root}/topics/sales-transactions", POLLED_SALE),
            summary=FileTopic(f"{root}/topics/sales-summary", PUBLISHED_SUMMARY),
            quarantine=FileTopic(f"{root}/quarantine/raw-sales", REJECTED_SALE),
            run=Run(f"{root}/progress/sales", interval),
        )

    @property
    def publisher(self) -> TablePublisher:
        hold_back = timedelta(0) if self.stamp_on_arrival else self.hold_back
        run = self.run.stage("poller")
        return TablePublisher(
            self.table, self.feed, run, self.transforms, hold_back, self.idle_after
        )

    def start_loader(self, sales_df: DataFrame) -> StreamingQuery:
        if self.stamp_on_arrival:
            # In a streaming query this is the micro-batch timestamp, so it is stable on retry.
            sales_df = sales_df.withColumn("record_ts", F.current_timestamp())
        run = self.run.stage("loader")
        return start_table_loader(
            sales_df, self.table, self.quarantine, run, self.publisher.announce
        )

    def start_poller(self, spark: SparkSession) -> StreamingQuery:
        """Poll the table periodically and publish new rows from any writer."""
        self.table.create_if_absent(spark)
        return self.publisher.start(spark)

    def start_summary(self, spark: SparkSession) -> StreamingQuery:
        job = SalesSummaryJob(
            self.summary, None, self.run.stage("summary"), drops_late=False
        )
        return job.start(self.feed.stream(spark))

    def publish_and_summarise(self, spark: SparkSession, flush: bool = False) -> None:
        """Publish new table rows, updating the summary after each poll.

        Use without a trigger interval. `flush` also publishes rows that are still
        within the hold-back period.
        """

        def update_summary() -> None:
            finish(self.start_summary(spark))

        self.publisher.catch_up(spark, flush, after_poll=update_summary)
        update_summary()

    def check_feed(self, spark: SparkSession) -> None:
        """Verify that table and feed record counts match. Call after the poller has caught up."""
        _require_equal_counts(
            rows=self.table.read(spark), records=self.feed.read(spark)
        )

    def catch_up(self, sales_df: DataFrame, flush: bool = False) -> None:
        """Process the available sales through all stages. Use without a trigger interval."""
        finish(self.start_loader(sales_df))
        self.publish_and_summarise(sales_df.sparkSession, flush)

    def tally(self, sales_df: DataFrame) -> DataFrame:
        """Count the records in the input (a batch DataFrame) and in the sinks."""
        spark = sales_df.sparkSession
        self.table.create_if_absent(spark)
        rejected_df = conflicts_df = spark.range(0)
        if self.quarantine is not None:
            quarantined_df = self.quarantine.read(spark)
            is_conflict = F.expr("faults[0].reason").isin(*KEY_FAULTS)
            rejected_df = quarantined_df.where(~is_conflict)
            conflicts_df = quarantined_df.where(is_conflict)
        return _count_records_by_stage(
            sales_read=sales_df,
            sales_rejected=rejected_df,
            key_conflicts=conflicts_df,
            rows_inserted=self.table.read(spark),
            summary_windows=self.summary.read(spark).select(*WINDOW_KEY).distinct(),
        )
