"""Log audits and reconciliation of the sales table against its feed."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.functions.numeric import decimal_from_bytes
from tilth.functions.times import HOUR_MS, period_start
from tilth.operators.series import ROWS_PER_BLOCK, Series
from tilth.operators.windows import with_stream_time
from tilth.schemas import POSITION_COLUMNS
from tilth.sources.tables import SALES_TABLE

_SALE_KEY = list(SALES_TABLE.primary_key)
# The primary key allows one row per id per second, which bounds the rows per id in a block.
_REUSE_BLOCK_MS = 6 * HOUR_MS


def compute_partition_health(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Count records, redeliveries, offset gaps and out-of-order records per log and partition."""
    labelled_logs = (
        log.select(F.lit(name).alias("log_name"), *POSITION_COLUMNS, "record_ts")
        for name, log in logs.items()
    )
    partition_cols = ["log_name", "log_partition"]
    records = (
        reduce(DataFrame.union, labelled_logs)
        .groupBy(
            *partition_cols, "log_offset", F.unix_millis("record_ts").alias("at_ms")
        )
        .agg(F.count("*").alias("deliveries"))
    )
    ordered = Series.by_width(
        records, partition_cols, "log_offset", ROWS_PER_BLOCK
    ).with_running(
        inclusive=False,
        clock_ms=(F.max, F.col("at_ms")),
        offset_before=(F.max, F.col("log_offset")),
    )
    return ordered.rows.groupBy(*partition_cols).agg(
        F.count("*").alias("records"),
        F.expr("sum(deliveries - 1) AS redelivered"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        F.expr("count_if(log_offset > offset_before + 1) AS offset_gaps"),
        F.expr("count_if(at_ms < clock_ms) AS out_of_order"),
        F.expr("greatest(max(clock_ms - at_ms), 0) AS max_delay_ms"),
    )


def compare_watermark_delays(
    log: DataFrame, watermark_delays_seconds: Sequence[int]
) -> DataFrame:
    """Count records that lag their partition's stream time by more than each candidate delay.

    In a table timestamped with `record_ts`, such a record may arrive behind the
    poller's watermark and never be read.
    """
    delays = with_stream_time(log.select(*POSITION_COLUMNS, "record_ts")).selectExpr(
        "stream_time_ms - unix_millis(record_ts) AS delay_ms"
    )
    outcomes_sql = ", ".join(
        f"""struct({seconds} AS hold_back_seconds, count(*) AS records,
                   count_if(delay_ms > {1000 * seconds}) AS records_at_risk)"""
        for seconds in watermark_delays_seconds
    )
    return delays.selectExpr(f"array({outcomes_sql}) AS outcomes").select(
        F.inline("outcomes")
    )


def unmatched_sales(table: DataFrame, feed: DataFrame) -> DataFrame:
    """Return keys not published exactly once with matching values, with `status` and `feed_records`.

    The status is 'unpublished', 'feed_only', 'changed' or 'repeated'. The two
    sides are unioned and aggregated rather than joined: a key's versions match
    if their minimum and maximum are equal.
    """
    version_sql = "struct(product_id, category, quantity, price) AS version"
    published = feed.dropna(subset=_SALE_KEY).withColumn(
        "price", decimal_from_bytes("price_bytes")
    )
    versions = table.selectExpr(*_SALE_KEY, version_sql, "false AS in_feed").union(
        published.selectExpr(*_SALE_KEY, version_sql, "true")
    )
    status_sql = """CASE WHEN NOT max(in_feed) THEN 'unpublished' WHEN min(in_feed) THEN 'feed_only'
                     WHEN min(version) != max(version) THEN 'changed'
                     WHEN count_if(in_feed) > 1 THEN 'repeated' END"""
    return (
        versions.groupBy(*_SALE_KEY)
        .agg(
            F.expr(f"{status_sql} AS status"),
            F.count_if("in_feed").alias("feed_records"),
        )
        .where("status IS NOT NULL")
    )


def build_publishing_report(table: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Count keys and feed records per hour and status; rows not in `unmatched` are 'matched'."""
    hour = period_start("inserted_at", HOUR_MS).alias("hour_start")

    def to_matched_deltas(df: DataFrame, sign: int) -> DataFrame:
        return df.select(hour, F.lit("matched"), F.lit(sign), F.lit(sign))

    return (
        unmatched.select(hour, "status", F.lit(1).alias("sale_keys"), "feed_records")
        .union(to_matched_deltas(table, 1))
        .union(to_matched_deltas(unmatched.where("status != 'feed_only'"), -1))
        .groupBy("hour_start", "status")
        .agg(
            F.sum("sale_keys").alias("sale_keys"),
            F.sum("feed_records").alias("feed_records"),
        )
        .where("sale_keys > 0")
    )


def find_duplicate_transaction_ids(sales: DataFrame) -> DataFrame:
    """Find transaction ids with multiple stored sales and sum the revenue of all but the first."""
    transactions = sales.selectExpr(
        *_SALE_KEY,
        "product_id",
        "unix_millis(inserted_at) AS at_ms",
        "quantity * price AS revenue",
    )
    block = period_start("inserted_at", _REUSE_BLOCK_MS)
    ordered = Series.by_block(transactions, ["transaction_id"], ["inserted_at"], block)
    return (
        ordered.with_neighbours(before_ms=("at_ms", -1))
        .rows.groupBy("transaction_id")
        .agg(
            F.count("*").alias("uses"),
            F.count_distinct("product_id").alias("products"),
            F.min("inserted_at").alias("first_at"),
            F.max("inserted_at").alias("last_at"),
            F.expr("min(at_ms - before_ms) AS closest_gap_ms"),
            F.expr(
                "double(sum(IF(before_ms IS NULL, NULL, revenue))) AS revenue_at_risk"
            ),
        )
        .where("uses > 1")
    )
