"""Demand analytics: hourly forecasts, price elasticity and weather correlation."""

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilth.functions.numeric import in_declared_range, is_finite
from tilth.functions.times import DAY_MS, HOUR_MS, part_of_day, period_start, to_micros
from tilth.operators.rules import HEAT_LIMIT
from tilth.storage import materialize

# Daily units at which a category's own profile and the shop-wide prior have equal weight.
PROFILE_PRIOR_UNITS = 30_000
HISTORY_DAYS = 28
# History is assumed to start once cumulative units exceed this fraction of the total.
_OUTLIER_DAY_FRACTION = 0.01


def _compute_day_weights(shop_units: np.ndarray) -> np.ndarray:
    """Compute each historical day's weight per hour of day from a (day, hour) array of units.

    Days are weighted by sales volume, so outlier dates have little effect. Hours before
    the start of the history get zero weight unless no other day covers that hour.
    """
    preceding_units = shop_units.cumsum().reshape(shop_units.shape) - shop_units
    in_history = preceding_units > _OUTLIER_DAY_FRACTION * shop_units.sum()
    weights = shop_units.sum(axis=1, keepdims=True) * (
        in_history | ~in_history.any(axis=0)
    )
    return weights / np.maximum(weights.sum(axis=0), 1)


def forecast_next_day(sales: DataFrame, day_start: datetime) -> DataFrame:
    """Forecast hourly units per category for the 24 hours from `day_start`, using earlier sales.

    Each category's weighted average daily volume over the last `HISTORY_DAYS` days is
    distributed across hours using a blend of its own daily profile and the shop-wide
    profile. Returns and bulk orders are excluded. Actual units for each hour and for
    the same hour on the previous day are included for comparison.
    """
    start_ms = to_micros(day_start) // 1000
    if start_ms % HOUR_MS:
        raise ValueError(f"a forecast begins on the hour, not at {day_start}")
    hourly = materialize(
        sales.where(in_declared_range("quantity"))
        .groupBy("category", period_start("inserted_at", HOUR_MS).alias("hour_start"))
        .agg(F.sum("quantity").alias("units"))
        .withColumn("hour_no", part_of_day(F.col("hour_start") - start_ms))
        .withColumn("day_no", F.expr(f"floor((hour_start - {start_ms}) / {DAY_MS})"))
    )
    history = hourly.where("day_no < 0")
    shop_units = np.zeros((HISTORY_DAYS, 24))
    recent = history.where(F.col("day_no") >= -HISTORY_DAYS)
    for day_no, hour_no, units_sold in (
        recent.groupBy("day_no", "hour_no").sum("units").collect()
    ):
        shop_units[day_no, hour_no] = units_sold
    weights = _compute_day_weights(shop_units)
    avg_hourly_units = (weights * shop_units).sum(axis=0)
    shop_profile = (avg_hourly_units / (avg_hourly_units.sum() or 1)).tolist()
    weight_literals = ", ".join(f"{weight!r}D" for weight in weights.ravel().tolist())
    weight = f"get(array({weight_literals}), try_cast((day_no + {HISTORY_DAYS}) * 24 + hour_no AS INT))"

    category_units = (
        history.select("category")
        .distinct()
        .selectExpr("category", "explode(sequence(0, 23)) AS hour_no")
        .join(hourly, ["category", "hour_no"], "left")
        .groupBy("category", "hour_no")
        .agg(
            F.expr("sum(IF(day_no = 0, units, 0)) AS actual_quantity"),
            F.expr("sum(IF(day_no = -1, units, 0)) AS previous_day_quantity"),
            F.expr(f"zeroifnull(sum(units * {weight})) AS learned"),
        )
    )
    avg_daily_units = F.sum("learned").over(Window.partitionBy("category"))
    shop_share = F.get(F.lit(shop_profile).cast("array<double>"), "hour_no")
    smoothed_share = (F.col("learned") + PROFILE_PRIOR_UNITS * shop_share) / (
        avg_daily_units + PROFILE_PRIOR_UNITS
    )
    return category_units.select(
        "category",
        F.expr(f"{start_ms}L + hour_no * {HOUR_MS} AS hour_start"),
        "actual_quantity",
        "previous_day_quantity",
        (smoothed_share * avg_daily_units).alias("forecast_quantity"),
    )


def estimate_elasticity(sales: DataFrame, min_sales: int = 30) -> DataFrame:
    """Estimate price elasticity per category by log-log regression with product fixed effects."""
    product_stats = (
        sales.where(in_declared_range("quantity", "price"))
        .groupBy("category", "product_id")
        .agg(
            F.count("*").alias("sales"),
            F.expr("min(price) < max(price) AS price_varies"),
            F.expr("min(quantity) < max(quantity) AS quantity_varies"),
            F.expr("regr_sxy(ln(quantity), ln(price)) AS covariation"),
            F.expr("regr_sxx(ln(quantity), ln(price)) AS variation"),
        )
        .where("price_varies")
    )
    return (
        product_stats.groupBy("category")
        .agg(
            F.count("*").alias("products"),
            F.sum("sales").alias("sale_count"),
            F.expr(
                "sum(IF(quantity_varies, covariation, 0)) / sum(variation) AS elasticity"
            ),
        )
        .where(F.col("sale_count") >= min_sales)
    )


def correlate_with_heat(
    readings: DataFrame, sales: DataFrame, max_lag_hours: int = 6
) -> DataFrame:
    """Compute the Pearson correlation between the hourly share of hot readings and later sales.

    Returns one row per category and lag. Every hour with a temperature is included,
    with zero units if nothing was sold. Those hours contribute nothing to sums over
    units, so they do not need zero-filled rows.
    """
    hourly_heat = materialize(
        readings.where(is_finite("temperature"))
        .groupBy(period_start("record_ts", HOUR_MS).alias("heat_hour"))
        .agg(F.expr(f"count_if(temperature > {HEAT_LIMIT}) / count(*) AS heat"))
    )
    num_hours, mean_heat, heat_stddev = hourly_heat.selectExpr(
        "count(*)",
        "coalesce(avg(heat), 0)",
        "IF(min(heat) < max(heat), stddev_pop(heat), 0)",
    ).first()

    lagged = (
        sales.groupBy(
            "category", period_start("inserted_at", HOUR_MS).alias("sales_hour")
        )
        .agg(F.sum("quantity").cast("decimal(19,0)").alias("units"))
        .selectExpr("*", f"explode(sequence(0, {max_lag_hours})) AS lag_hours")
        .selectExpr("*", f"sales_hour - lag_hours * {HOUR_MS}L AS heat_hour")
        .join(hourly_heat, "heat_hour", "left")
        .withColumn("units", F.expr("IF(heat IS NULL, 0, units)"))
    )
    # Integer arithmetic keeps the variance term exact, so it is exactly zero for constant units.
    scaled_units_stddev = F.expr(
        f"sqrt({num_hours} * sum(units * units) - sum(units) * sum(units))"
    )
    scaled_covariance = F.sum((F.col("heat") - mean_heat) * F.col("units"))
    return lagged.groupBy("category", "lag_hours").agg(
        F.lit(num_hours).cast("bigint").alias("paired_hours"),
        F.try_divide(scaled_covariance, heat_stddev * scaled_units_stddev).alias(
            "correlation"
        ),
    )
