"""Approximate aggregations using bounded-size sketches, built per task and merged by Spark."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.functions.numeric import is_finite
from tilth.functions.times import DAY_MS, HOUR_MS, floor_to, period_start, utc_date
from tilth.schemas import MEASURES

# 2^14 registers: at most 16 kB per sketch, and a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A percentile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
# A frequent-items sketch with n counters has a maximum error of this factor * total records / n.
_FREQUENT_ITEMS_ERROR = 3.5


def build_hourly_product_sketches(feed: DataFrame) -> DataFrame:
    """Count records and build a mergeable HLL `sketch` of product ids per category and hour."""
    # Hash the id because the sketch ignores empty strings, which are valid product ids.
    sketch = F.hll_sketch_agg(F.xxhash64("product_id"), DISTINCT_SKETCH_BITS)
    return (
        feed.dropna(subset=["category", "product_id"])
        .groupBy(period_start("record_ts", HOUR_MS).alias("period_start"), "category")
        .agg(F.count("*").alias("records"), sketch.alias("sketch"))
    )


def estimate_distinct_products(hourly: DataFrame) -> DataFrame:
    """Estimate distinct products per category at hourly and daily grain.

    Expects the output of `build_hourly_product_sketches`.
    """
    daily = hourly.groupBy(
        floor_to("period_start", DAY_MS).alias("period_start"), "category"
    ).agg(F.sum("records").alias("records"), F.hll_union_agg("sketch").alias("sketch"))
    periods = hourly.selectExpr("'hour' AS grain", "*").union(
        daily.selectExpr("'day'", "*")
    )
    return periods.withColumn("products", F.hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


def _percentiles_sql(value_sql: str, percentiles: Sequence[int]) -> str:
    """Build a SQL aggregate that returns an array of (`percent_point`, `estimate`) structs."""
    fractions_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    estimates_sql = (
        f"percentile_approx({value_sql}, array({fractions_sql}), {PERCENTILE_ACCURACY})"
    )
    pair_sql = "(percent_point, estimate) -> struct(percent_point, estimate)"
    return f"zip_with(array({', '.join(map(str, percentiles))}), {estimates_sql}, {pair_sql}) AS percentiles"


def estimate_daily_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate percentiles of each measure's finite values per UTC day."""
    return (
        readings.select(utc_date("record_ts").alias("reading_date"), *MEASURES)
        .unpivot("reading_date", list(MEASURES), "measure_name", "value")
        .where(is_finite("value"))
        .groupBy("reading_date", "measure_name")
        .agg(
            F.count("*").alias("readings"),
            F.expr(_percentiles_sql("double(value)", percentiles)),
        )
        .select("*", F.inline("percentiles"))
        .select("reading_date", "measure_name", "percent_point", "readings", "estimate")
    )


def estimate_publish_lag(
    feed: DataFrame, percentiles: Sequence[int] = (50, 90, 95)
) -> DataFrame:
    """Estimate hourly percentiles of insert-to-publish lag for a batch or streaming feed."""
    lag_sql = "unix_millis(record_ts) - unix_millis(inserted_at)"
    return (
        feed.where("inserted_at IS NOT NULL")
        .groupBy(period_start("record_ts", HOUR_MS).alias("hour_start"))
        .agg(
            F.count("*").alias("records"),
            F.expr(f"max({lag_sql}) AS max_lag_ms"),
            F.expr(_percentiles_sql(lag_sql, percentiles)),
        )
        .select("*", F.inline("percentiles"))
        .select("hour_start", "percent_point", "records", "max_lag_ms", "estimate")
    )


def dominant_products(feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the heavy-hitter products in a batch or streaming feed.

    Returns one row with `total_records` and a `products` array. The array includes
    every product with at least `min_share` of the records and none with less than
    half of that. The sketch is sized for a maximum error of `min_share / 4`, and
    the threshold is midway between the two bounds.
    """
    threshold = 0.75 * min_share
    num_counters = math.ceil(_FREQUENT_ITEMS_ERROR / (min_share / 4))
    top_k_sql = f"approx_top_k(product_id, {math.ceil(2 / min_share)}, {num_counters})"
    product_sql = "struct(found.item AS product_id, found.count AS estimated_records)"
    dominant_sql = (
        f"filter(frequent, found -> found.count >= {threshold}D * total_records)"
    )
    return (
        feed.where("product_id IS NOT NULL")
        .agg(F.count("*").alias("total_records"), F.expr(f"{top_k_sql} AS frequent"))
        .selectExpr(
            "total_records",
            f"transform({dominant_sql}, found -> {product_sql}) AS products",
        )
    )
