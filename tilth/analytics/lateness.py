"""Record-level analysis of how the summary's grace period affects a stored sales log.

The functions expect valid sales, as returned by `validate_sales`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.analytics.sales import WINDOW_KEY, to_summary_records, sales_aggregates
from tilth.functions.times import DAY_MS, period_start
from tilth.operators.series import ROWS_PER_BLOCK, Series
from tilth.operators.windows import (
    GRACE_MS,
    WINDOW_MS,
    mark_late_records,
    with_stream_time,
)
from tilth.schemas import POSITION_COLUMNS
from tilth.sources.keyed_table import KeyedTable
from tilth.storage import materialize


def _flag_late_sales(
    sales: DataFrame, grace_ms_by_flag: Mapping[str, int], window_ms: int
) -> DataFrame:
    projected = sales.select(
        *POSITION_COLUMNS, "record_ts", "category", "quantity", "price"
    )
    return mark_late_records(projected, grace_ms_by_flag, window_ms)


def find_late_sales(
    sales: DataFrame, window_ms: int = WINDOW_MS, grace_ms: int = GRACE_MS
) -> DataFrame:
    """Return late sales with their partition's stream time and the delay past the grace period."""
    return (
        with_stream_time(
            sales.select(*POSITION_COLUMNS, "record_ts", "category", "quantity")
        )
        .withColumn("window_start", period_start("record_ts", window_ms))
        .selectExpr(
            *POSITION_COLUMNS,
            "category",
            "quantity",
            "window_start",
            "stream_time_ms",
            f"stream_time_ms - window_start - {window_ms + grace_ms} AS overdue_ms",
        )
        .where("overdue_ms >= 0")
    )


def summarise_on_time_sales(
    sales: DataFrame, window_ms: int = WINDOW_MS, grace_ms: int = GRACE_MS
) -> DataFrame:
    """Compute the final totals the summary job would produce, excluding late sales."""
    on_time_sales = _flag_late_sales(sales, {"is_late": grace_ms}, window_ms).where(
        "NOT is_late"
    )
    return to_summary_records(
        on_time_sales.groupBy(*WINDOW_KEY).agg(*sales_aggregates()), window_ms
    )


def compute_running_totals(
    sales: DataFrame, window_ms: int = WINDOW_MS, grace_ms: int = GRACE_MS
) -> DataFrame:
    """Compute the summary's full changelog: window totals after each on-time sale, in log order."""
    on_time_sales = _flag_late_sales(sales, {"is_late": grace_ms}, window_ms).where(
        "NOT is_late"
    )
    block = F.expr(f"struct(log_partition, log_offset DIV {ROWS_PER_BLOCK} AS part)")
    totals = Series.by_block(
        on_time_sales, WINDOW_KEY, POSITION_COLUMNS, block
    ).with_running(
        total_quantity=(F.sum, F.col("quantity")),
        total_revenue=(F.sum, F.expr("quantity * price")),
    )
    return to_summary_records(totals.rows, window_ms, *POSITION_COLUMNS)


def compare_grace_periods(
    sales: DataFrame, grace_periods_seconds: Sequence[int], window_ms: int = WINDOW_MS
) -> DataFrame:
    """Report the dropped sales, dropped revenue and affected windows per candidate grace period."""
    grace_ms_by_flag = {
        f"late_{seconds}": 1000 * seconds for seconds in grace_periods_seconds
    }
    aggregates = [F.count("*").alias("sales")]
    for late_flag in grace_ms_by_flag:
        aggregates.append(F.expr(f"count_if({late_flag}) AS {late_flag}"))
        aggregates.append(
            F.expr(
                f"sum(IF({late_flag}, quantity * price, NULL)) AS {late_flag}_revenue"
            )
        )
    per_window = (
        _flag_late_sales(sales, grace_ms_by_flag, window_ms)
        .groupBy(*WINDOW_KEY)
        .agg(*aggregates)
    )
    outcomes_sql = ", ".join(
        f"""struct(
            {grace_ms // 1000} AS grace_seconds,
            coalesce(sum(sales - {late_flag}), 0) AS kept_sales,
            coalesce(sum({late_flag}), 0) AS dropped_sales,
            double(coalesce(sum({late_flag}_revenue), 0)) AS dropped_revenue,
            count_if({late_flag} > 0) AS affected_windows)"""
        for late_flag, grace_ms in grace_ms_by_flag.items()
    )
    return per_window.selectExpr(f"array({outcomes_sql}) AS outcomes").select(
        F.inline("outcomes")
    )


def open_correctable_summary(path: str) -> KeyedTable:
    """Open a summary table that stores both published totals and totals including late sales.

    The late sale count is the version column, so a correction replaces the
    on-time row and reapplying it is idempotent.
    """
    return KeyedTable(
        path, WINDOW_KEY, ["late_sales"], cluster_by=f"window_start DIV {DAY_MS}"
    )


def write_corrected_summary(
    sales: DataFrame,
    table: KeyedTable,
    window_ms: int = WINDOW_MS,
    grace_ms: int = GRACE_MS,
) -> None:
    """Upsert on-time totals into an `open_correctable_summary` table, then merge in late sales."""
    totals = materialize(
        _flag_late_sales(sales, {"is_late": grace_ms}, window_ms)
        .groupBy(*WINDOW_KEY, "is_late")
        .agg(F.count_if("is_late").alias("late_sales"), *sales_aggregates())
    )
    on_time_totals = totals.where("NOT is_late").selectExpr(
        *WINDOW_KEY,
        "late_sales",
        "total_quantity AS published_quantity",
        "total_revenue AS published_revenue",
        "total_quantity",
        "total_revenue",
    )
    table.upsert(on_time_totals)

    published = table.read(sales.sparkSession).drop(
        "late_sales", "total_quantity", "total_revenue"
    )
    corrections = (
        totals.where("is_late")
        .join(published, WINDOW_KEY, "left")
        .withColumn(
            "total_quantity", F.expr("total_quantity + coalesce(published_quantity, 0)")
        )
        .withColumn(
            "total_revenue", F.expr("total_revenue + coalesce(published_revenue, 0)")
        )
    )
    table.upsert(corrections)


def compare_window_clocks(feed: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Compare quantities per category and window by publish time versus insert time.

    Also counts the records whose two timestamps fall in different windows.
    """
    window_assignments = (
        feed.dropna(subset=["category", "quantity", "inserted_at"])
        .select(
            "category",
            "quantity",
            period_start("record_ts", window_ms).alias("published"),
            period_start("inserted_at", window_ms).alias("inserted"),
        )
        .selectExpr(
            "*",
            "published != inserted AS has_moved",
            "stack(2, published, true, inserted, false) AS (window_start, by_publishing)",
        )
    )
    return window_assignments.groupBy(*WINDOW_KEY).agg(
        F.expr("sum(IF(by_publishing, quantity, 0)) AS published_quantity"),
        F.expr("sum(IF(by_publishing, 0, quantity)) AS inserted_quantity"),
        F.expr("count_if(has_moved AND by_publishing) AS moved_in"),
        F.expr("count_if(has_moved AND NOT by_publishing) AS moved_out"),
    )
