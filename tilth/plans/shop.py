"""Reports for the farm shop: products, prices and demand."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.analytics import demand, products, sketches
from tilth.analytics.sales import build_minute_series
from tilth.operators.keys import last_per_key
from tilth.sources.datasets import read_dataset, stream_dataset
from tilth.sources.files import write_table
from tilth.sources.topics import COMMIT_ID, FileTopic
from tilth.storage import create_workspace
from tilth.streaming.runner import Run, finish, start_stateful

FORECAST_DAY = datetime(2025, 7, 10, tzinfo=UTC)


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "sales_transactions")


def _run_streaming_aggregate(aggregate_df: DataFrame, workspace: str) -> DataFrame:
    """Run a streaming aggregation over all available input and return every emitted update."""
    updates_topic = FileTopic(f"{workspace}/updates", aggregate_df.schema)
    finish(
        start_stateful(
            aggregate_df, updates_topic.publish, Run(f"{workspace}/progress")
        )
    )
    return updates_topic.read(aggregate_df.sparkSession)


def top_products_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue for each category and hour."""
    return products.get_top_products(_read_sales(spark, data_dir))


def sales_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled per-minute series for each category, with rolling and daily totals."""
    return build_minute_series(_read_sales(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each product's price history, with validity intervals, from its sales."""
    return products.build_price_history(_read_sales(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers (likely data entry errors) and their effect on revenue."""
    return products.find_price_outliers(_read_sales(spark, data_dir))


def product_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and compute their cumulative share for Pareto analysis."""
    return products.rank_products_by_revenue(_read_sales(spark, data_dir))


def misfiled_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the revenue booked outside each product's most frequent category."""
    return products.find_miscategorised_sales(_read_sales(spark, data_dir))


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly demand per category for `FORECAST_DAY` from earlier sales."""
    return demand.forecast_next_day(_read_sales(spark, data_dir), FORECAST_DAY)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    return demand.estimate_elasticity(_read_sales(spark, data_dir))


def heat_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate hourly units sold per category with the share of hot readings, lagged 0-6 hours."""
    readings_df = read_dataset(spark, data_dir, "sensor_telemetry")
    return demand.correlate_with_heat(readings_df, _read_sales(spark, data_dir))


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly sketches and use them to estimate distinct products sold per hour and day."""
    sketches_df = sketches.build_hourly_product_sketches(
        read_dataset(spark, data_dir, "sales_feed")
    )
    return sketches.estimate_distinct_products(
        write_table(sketches_df, create_workspace(spark, "product-sketches"))
    )


def approx_publish_lag(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Estimate hourly percentiles of insert-to-publish lag on the sales stream."""
    lag_df = sketches.estimate_publish_lag(
        stream_dataset(spark, data_dir, "sales_feed")
    )
    updates_df = _run_streaming_aggregate(
        lag_df, workspace or create_workspace(spark, "publish-lag")
    )
    return last_per_key(updates_df, ["hour_start", "percent_point"], [COMMIT_ID]).drop(
        COMMIT_ID
    )


def heavy_hitter_products(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Track products that account for at least 1% of the sales stream, using bounded memory."""
    heavy_hitters_df = sketches.dominant_products(
        stream_dataset(spark, data_dir, "sales_feed")
    )
    updates_df = _run_streaming_aggregate(
        heavy_hitters_df, workspace or create_workspace(spark, "dominant-products")
    )
    return (
        updates_df.orderBy(F.desc(COMMIT_ID))
        .limit(1)
        .select(F.inline("products"), "total_records")
    )
