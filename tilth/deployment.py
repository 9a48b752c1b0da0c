"""Connect both flows to their sources, run them concurrently and report record counts."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tilth.flows import SalesFlow, SensorFlow
from tilth.session import run_concurrently
from tilth.sources.files import FileSource
from tilth.sources.replay import Replay, slice_by_timestamp
from tilth.sources.topics import Topic
from tilth.streaming.runner import run_replay, run_until

STAGES = ("alerter", "delivery", "loader", "poller", "summary")


@dataclass(frozen=True)
class Deployment:
    """The two input logs and the flows that consume them."""

    telemetry: FileSource | Topic
    raw_sales: FileSource | Topic
    sensors: SensorFlow
    sales: SalesFlow

    def catch_up(self, spark: SparkSession, flush: bool = False) -> None:
        """Process all available input in both flows, then stop. Use without a trigger interval."""
        run_concurrently(
            spark,
            lambda: self.sensors.catch_up(self.telemetry.stream(spark)),
            lambda: self.sales.catch_up(self.raw_sales.stream(spark), flush),
        )

    def backfill(self, spark: SparkSession) -> None:
        """Backfill from a complete, file-based raw sales log, like `catch_up` with `flush=True`.

        Sales are replayed in time slices, so key conflicts resolve to the record with
        the lowest log position regardless of which file contains it.
        """

        def run_sales() -> None:
            checkpoint_dir = self.sales.run.checkpoint
            replay = Replay(
                spark, self.raw_sales, slice_by_timestamp("record_ts"), checkpoint_dir
            )
            run_replay(replay, self.sales.start_loader)
            self.sales.publish_and_summarise(spark, flush=True)

        run_concurrently(
            spark,
            lambda: self.sensors.catch_up(self.telemetry.stream(spark)),
            run_sales,
        )

    def run(
        self, spark: SparkSession, stop_event: Event, stages: Collection[str] = STAGES
    ) -> None:
        """Run `stages` concurrently; stop when `stop_event` is set, one fails or all finish."""
        query_starters: dict[str, Callable[[], StreamingQuery]] = {
            "alerter": lambda: self.sensors.start_alerter(self.telemetry.stream(spark)),
            "delivery": lambda: self.sensors.start_delivery(spark),
            "loader": lambda: self.sales.start_loader(self.raw_sales.stream(spark)),
            "poller": lambda: self.sales.start_poller(spark),
            "summary": lambda: self.sales.start_summary(spark),
        }
        run_until(stop_event, *(query_starters[stage] for stage in stages))

    def tally(self, spark: SparkSession) -> DataFrame:
        """Return the number of `records` at each `stage` of both flows, based on persisted data."""
        sensor_counts_df = self.sensors.tally(self.telemetry.read(spark))
        return sensor_counts_df.union(self.sales.tally(self.raw_sales.read(spark)))
