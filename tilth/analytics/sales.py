"""Sales validation and aggregation by category and window."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DecimalType

from tilth.functions.numeric import (
    to_double,
    decimal_from_bytes,
    decimal_from_bytes_sql,
    to_exact_number,
)
from tilth.functions.text import quote_identifier
from tilth.functions.times import DAY_MS, MINUTE_MS, period_start
from tilth.operators.validation import (
    Check,
    ValidationResult,
    finite,
    required,
    validate_records,
)
from tilth.operators.windows import WINDOW_MS, windowed_aggregate
from tilth.schemas import POSITION_COLUMNS, PRICE

WINDOW_KEY = ["category", "window_start"]


def validate_sales(
    records: DataFrame, price_col: str, decimal_type: DecimalType = PRICE
) -> ValidationResult:
    """Split records into valid sales, with a numeric `price` column, and invalid records.

    A valid sale has a category, a quantity and a usable price. `price_col` may be
    any numeric type or a binary-encoded decimal of `decimal_type`; any other type
    raises an error immediately.
    """
    field = records.schema[price_col]
    numeric_price = to_exact_number(field, decimal_type)
    checks = required("category", "quantity", price_col)
    if isinstance(field.dataType, BinaryType):
        length_sql = f"length({quote_identifier(price_col)})"
        decoded_sql = decimal_from_bytes_sql(quote_identifier(price_col), decimal_type)
        checks.append(Check(price_col, "empty", f"{length_sql} = 0"))
        # Values up to this length cannot overflow, so nearly all prices skip a second decode.
        max_safe_bytes = (10**decimal_type.precision).bit_length() // 8
        checks.append(
            Check(
                price_col,
                "overflow",
                f"{length_sql} > {max_safe_bytes} AND {decoded_sql} IS NULL",
            )
        )
    else:
        checks.append(finite(price_col))
    valid, invalid = validate_records(records, checks)
    return ValidationResult(valid.withColumn("price", numeric_price), invalid)


def sales_aggregates() -> list[Column]:
    """Return quantity and revenue sums. Decimal sums are exact, so row order does not matter."""
    return [
        F.expr("sum(quantity) AS total_quantity"),
        F.expr("sum(quantity * price) AS total_revenue"),
    ]


def to_summary_records(
    totals: DataFrame, window_ms: int = WINDOW_MS, *leading_cols: str
) -> DataFrame:
    """Format `sales_aggregates` per category and `window_start` as summary records.

    Any `leading_cols` are passed through as the first columns.
    """
    return totals.selectExpr(
        *leading_cols,
        "category",
        "total_quantity",
        "double(total_revenue) AS total_revenue",
        "window_start",
        f"window_start + {window_ms} AS window_end",
    )


def summarise_sales(
    sales: DataFrame, time_col: str, window_ms: int = WINDOW_MS
) -> DataFrame:
    """Summarise a sales table by category and `time_col` window, treating no sale as late."""
    totals = windowed_aggregate(
        sales, ["category"], time_col, sales_aggregates(), window_ms
    )
    return to_summary_records(totals, window_ms)


def decode_prices(feed: DataFrame) -> DataFrame:
    """Decode each feed record's `price`, adding exact `line_revenue` and a decode `status`."""
    status_sql = """CASE WHEN price_bytes IS NULL THEN 'missing'
                     WHEN length(price_bytes) = 0 THEN 'empty'
                     WHEN price IS NULL THEN 'overflow' ELSE 'ok' END"""
    return feed.withColumn("price", decimal_from_bytes("price_bytes")).selectExpr(
        *POSITION_COLUMNS,
        f"{status_sql} AS status",
        "price",
        "quantity * price AS line_revenue",
    )


def unify_prices(sources: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Union prices as doubles from `sources`, a mapping of name to (DataFrame, price column)."""
    price_dfs = (
        df.select(
            F.lit(name).alias("source_table"),
            "transaction_id",
            to_double(df.schema[price_col]).alias("unit_price"),
        )
        for name, (df, price_col) in sources.items()
    )
    return reduce(DataFrame.union, price_dfs)


def build_minute_series(sales: DataFrame, trailing_minutes: int = 15) -> DataFrame:
    """Build a gap-filled minute series with trailing quantity and cumulative daily revenue.

    Covers each category's days with sales. Each day is its own window partition,
    padded with the last minutes of the previous day so that the trailing total
    spans midnight.
    """
    minute = period_start("inserted_at", MINUTE_MS).alias("window_start")
    totals = sales.groupBy("category", minute).agg(*sales_aggregates())
    lookback_ms = (trailing_minutes - 1) * MINUTE_MS
    day_minutes_sql = (
        f"sequence(day - {lookback_ms}, day + {DAY_MS - MINUTE_MS}, {MINUTE_MS})"
    )
    grid = (
        sales.select("category", period_start("inserted_at", DAY_MS).alias("day"))
        .distinct()
        .selectExpr("*", f"explode({day_minutes_sql}) AS window_start")
    )
    day_window = Window.partitionBy("category", "day").orderBy("window_start")
    trailing_window = day_window.rowsBetween(1 - trailing_minutes, 0)
    quantity = F.expr("coalesce(total_quantity, 0)")
    same_day_revenue = F.expr("IF(window_start >= day, coalesce(total_revenue, 0), 0)")
    return (
        grid.join(totals, WINDOW_KEY, "left")
        .select(
            *WINDOW_KEY,
            "day",
            quantity.alias("total_quantity"),
            F.sum(quantity).over(trailing_window).alias("trailing_quantity"),
            F.sum(same_day_revenue)
            .over(day_window)
            .cast("double")
            .alias("day_revenue"),
        )
        .where("window_start >= day")
        .drop("day")
    )
