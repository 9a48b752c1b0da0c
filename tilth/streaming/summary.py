"""Streaming sales summary: running quantity and revenue totals per category and window."""

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, StringType

from tilth.analytics.sales import (
    WINDOW_KEY,
    to_summary_records,
    sales_aggregates,
    validate_sales,
)
from tilth.functions.times import DAY_MS, epoch_day, period_start
from tilth.operators.keys import last_per_key
from tilth.operators.windows import (
    GRACE_MS,
    WINDOW_MS,
    compute_tick_offsets,
    mark_late_records,
    compute_partition_stream_times,
    windowed_aggregate,
)
from tilth.schemas import POSITION_COLUMNS, PRICE, SUMMARY, record
from tilth.session import run_concurrently
from tilth.sources.topics import COMMIT_ID, Destination
from tilth.storage import SharedPath, cached
from tilth.streaming.carry import (
    VersionedStateTable,
    DailyPartitionedHistory,
    union_with_state,
)
from tilth.streaming.runner import Run, handle_validated_batch, start, start_stateful

PUBLISHED_SUMMARY = record(SUMMARY, record_key=StringType())

_STREAM_TIME_SCHEMA = "log_partition BIGINT, stream_time_ms BIGINT"


def get_current_totals(published_df: DataFrame) -> DataFrame:
    """Return the latest published version per window. Versions are cumulative; do not sum them."""
    return last_per_key(published_df, WINDOW_KEY, [COMMIT_ID]).drop(
        COMMIT_ID, "record_key"
    )


def _as_keyed_summary(totals_df: DataFrame, size_ms: int) -> DataFrame:
    return to_summary_records(totals_df, size_ms).withColumn(
        "record_key", F.col("category")
    )


@dataclass
class SalesSummaryJob:
    """Streaming job that publishes the window totals updated by each batch, keyed by category.

    Stream time is tracked per log partition as the maximum `record_ts` of its valid
    sales so far. A sale is late if that stream time has reached the end of its window
    plus the grace period. Late sales are dropped or routed to `late_output`. Lateness
    is evaluated per record, so batch boundaries do not affect the totals as long as
    each partition arrives in offset order. If `drops_late` is False, late sales count too.

    A window's state is evicted once the window has closed in every partition, ignoring
    partitions more than `idle_ms` behind the maximum stream time. Its exact totals move
    to a history partitioned by day and are restored if a later sale updates the window.

    `price` names a column that is either numeric or a binary-encoded `price_type` decimal.
    """

    summary: Destination
    quarantine: Destination | None
    run: Run
    price: str = "price"
    size_ms: int = WINDOW_MS
    grace_ms: int = GRACE_MS
    idle_ms: int = DAY_MS
    late_output: Destination | None = None
    drops_late: bool = True
    price_type: DecimalType = PRICE
    clocks: VersionedStateTable = field(init=False)
    open_totals: VersionedStateTable = field(init=False)
    released_totals: DailyPartitionedHistory = field(init=False)

    def __post_init__(self) -> None:
        self.clocks = VersionedStateTable(f"{self.run.checkpoint}/clocks")
        self.open_totals = VersionedStateTable(f"{self.run.checkpoint}/open_totals")
        self.released_totals = DailyPartitionedHistory(
            f"{self.run.checkpoint}/released_totals"
        )

    def start(self, records: DataFrame) -> StreamingQuery:
        """Start the streaming query.

        Input without offsets is treated as one partition, ordered by timestamp within each batch.
        """
        if "log_offset" not in records.columns:
            position_exprs = [
                "0L AS log_partition",
                "unix_micros(record_ts) AS log_offset",
            ]
            records = records.selectExpr("*", *position_exprs)

        def process_batch(batch_df: DataFrame, commit_id: str) -> None:
            validation_result = validate_sales(batch_df, self.price, self.price_type)
            handle_validated_batch(
                validation_result, self._add, self.quarantine, commit_id
            )

        return start(records, process_batch, self.run)

    def _add(self, valid_df: DataFrame, commit_id: str) -> None:
        stream_times_df = self.clocks.before(
            valid_df.sparkSession, commit_id, _STREAM_TIME_SCHEMA
        )
        if not self.drops_late:
            window_start = period_start("record_ts", self.size_ms).alias("window_start")
            delta_df = valid_df.groupBy("category", window_start).agg(
                *sales_aggregates()
            )
            ticks_df = delta_df.selectExpr(
                "0L AS log_partition", "window_start AS _tick"
            )
            self._commit(
                delta_df,
                compute_partition_stream_times(ticks_df, stream_times_df),
                commit_id,
            )
            return
        if self.late_output is None:
            valid_df = valid_df.select(
                *POSITION_COLUMNS, "record_ts", "category", "quantity", "price"
            )
        with cached(
            compute_tick_offsets(valid_df, math.gcd(self.size_ms, self.grace_ms))
        ) as ticks_df:
            sales_df = mark_late_records(
                valid_df,
                {"is_late": self.grace_ms},
                self.size_ms,
                stream_times_df,
                ticks_df,
            )
            if self.late_output is not None:
                self.late_output.publish(
                    sales_df.where("is_late").drop("is_late"), commit_id
                )
            delta_df = (
                sales_df.where("NOT is_late")
                .groupBy(*WINDOW_KEY)
                .agg(*sales_aggregates())
            )
            self._commit(
                delta_df,
                compute_partition_stream_times(ticks_df, stream_times_df),
                commit_id,
            )

    def _commit(
        self, delta_df: DataFrame, stream_times_df: DataFrame, commit_id: str
    ) -> None:
        with cached(delta_df), cached(
            self._accumulated(delta_df, commit_id)
        ) as totals_df:
            changed_df = _as_keyed_summary(totals_df.where("is_changed"), self.size_ms)
            _, eviction_cutoff = run_concurrently(
                delta_df.sparkSession,
                lambda: self.summary.publish(changed_df, commit_id),
                lambda: self._advance(stream_times_df, commit_id),
            )
            state_df = totals_df.to(delta_df.schema)
            is_open = F.col("window_start") > eviction_cutoff
            day = epoch_day("window_start")
            run_concurrently(
                delta_df.sparkSession,
                lambda: self.open_totals.save(state_df.where(is_open), commit_id),
                lambda: self.released_totals.append(
                    state_df.where(~is_open), day, commit_id
                ),
            )

    def _released(self, spark: SparkSession) -> SharedPath:
        """Return the path that stores the highest eviction cutoff so far, as a window start."""
        return SharedPath(spark, f"{self.run.checkpoint}/released_through.json")

    def _advance(self, stream_times_df: DataFrame, commit_id: str) -> int | None:
        """Save the stream times and return the latest window start eligible for eviction."""
        with cached(stream_times_df):
            self.clocks.save(stream_times_df, commit_id)
            min_ms, max_ms = stream_times_df.agg(
                F.min("stream_time_ms"), F.max("stream_time_ms")
            ).first()
        if min_ms is None:
            return None
        eviction_cutoff = (
            max(min_ms, max_ms - self.idle_ms) - self.size_ms - self.grace_ms
        )
        cutoff_path = self._released(stream_times_df.sparkSession)
        cutoff_path.write_json(
            max(eviction_cutoff, cutoff_path.read_json(eviction_cutoff))
        )
        return eviction_cutoff

    def _accumulated(self, delta_df: DataFrame, commit_id: str) -> DataFrame:
        """Return totals for open and updated windows, flagging updated ones with `is_changed`."""
        open_totals_df = self.open_totals.before(
            delta_df.sparkSession, commit_id, delta_df.schema
        )
        updates_df = delta_df.withColumn("is_changed", F.lit(True))
        if open_totals_df is None:
            return updates_df
        state_df = union_with_state(
            open_totals_df, self._reopened(delta_df, open_totals_df, commit_id)
        )
        return (
            union_with_state(updates_df, state_df)
            .groupBy(*WINDOW_KEY)
            .agg(
                F.sum("total_quantity").alias("total_quantity"),
                F.sum("total_revenue").alias("total_revenue"),
                F.max("is_changed").alias("is_changed"),
            )
        )

    def _reopened(
        self, delta_df: DataFrame, open_totals_df: DataFrame, commit_id: str
    ) -> DataFrame | None:
        """Return this job's latest totals for evicted windows the batch updates; usually None."""
        spark = delta_df.sparkSession
        eviction_cutoff = self._released(spark).read_json()
        if eviction_cutoff is None:
            return None
        expired_df = delta_df.where(F.col("window_start") <= eviction_cutoff)
        days = expired_df.agg(F.collect_set(epoch_day("window_start"))).first()[0]
        history_df = self.released_totals.before(
            spark, commit_id, days, delta_df.schema
        )
        if history_df is None:
            return None
        matched_df = history_df.join(
            expired_df.join(open_totals_df, WINDOW_KEY, "left_anti"),
            WINDOW_KEY,
            "left_semi",
        )
        return last_per_key(matched_df, WINDOW_KEY, [COMMIT_ID]).drop(COMMIT_ID)


def start_live_summary(
    records: DataFrame,
    destination: Destination,
    run: Run,
    price_col: str = "price",
    size_ms: int = WINDOW_MS,
    grace_ms: int = GRACE_MS,
) -> StreamingQuery:
    """Publish updated window totals once per trigger, using Spark's built-in watermark.

    This is the low-latency alternative to `SalesSummaryJob`, with one aggregation and
    one write per batch. The watermark is shared by all partitions and advances only
    between batches, so which sales count as late depends on batch boundaries.
    Invalid records are skipped.
    """
    sales_df = validate_sales(records, price_col).clean
    totals_df = windowed_aggregate(
        sales_df,
        ["category"],
        "record_ts",
        sales_aggregates(),
        size_ms,
        grace_ms=grace_ms,
    )
    return start_stateful(
        _as_keyed_summary(totals_df, size_ms), destination.publish, run
    )
