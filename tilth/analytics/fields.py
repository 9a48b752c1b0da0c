"""Per-sensor models of field conditions. Retransmitted readings are not deduplicated."""

from datetime import datetime
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilth.functions.numeric import in_declared_range, is_finite
from tilth.functions.times import DAY_MS, HOUR_MS, part_of_day, period_start, to_micros
from tilth.operators.joins import join_lookup
from tilth.operators.robust_fit import fit_huber_regression
from tilth.operators.rules import HEAT_LIMIT, violates_any_rule
from tilth.operators.segmentation import segment_by_level_shifts
from tilth.schemas import DECLARED_RANGES, MEASURES, POSITION_COLUMNS
from tilth.storage import materialize

# Prior weight of the fleet-wide slope of humidity on temperature, on the same scale as a
# sensor's sum of squared temperature deviations.
FLEET_SLOPE_WEIGHT = 25

# Width, in degrees, of the calibration bins for expected temperature.
BAND_DEGREES = 0.5
# Weight, in hours per bin, of the logistic prior centered on the heat threshold.
CURVE_WEIGHT_HOURS = 10


def _filter_valid_readings(readings: DataFrame, condition: Column) -> DataFrame:
    return readings.where(F.col("sensor_id").isNotNull() & condition)


def fit_fertility_trends(
    readings: DataFrame, min_readings: int = 30, min_span_ms: int = DAY_MS
) -> DataFrame:
    """Fit a least-squares fertility trend per sensor, with current and week-ahead estimates."""
    slope_sql = "IF(min(fertility) < max(fertility), regr_slope(fertility, at_ms), 0)"
    trends = (
        _filter_valid_readings(readings, in_declared_range("soil_fertility"))
        .selectExpr(
            "sensor_id",
            "unix_millis(record_ts) AS at_ms",
            "soil_fertility AS fertility",
        )
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("readings"),
            F.expr(f"{slope_sql} * {DAY_MS} AS slope_per_day"),
            F.avg("fertility").alias("mean"),
            F.expr(f"(max(at_ms) - avg(at_ms)) / {DAY_MS} AS days_past_mean"),
            F.expr("max(at_ms) - min(at_ms) AS span_ms"),
        )
    )
    return trends.where(
        f"readings >= {min_readings} AND span_ms >= {min_span_ms}"
    ).selectExpr(
        "sensor_id",
        "readings",
        "slope_per_day",
        "mean + slope_per_day * days_past_mean AS current_fertility",
        "mean + slope_per_day * (days_past_mean + 7) AS week_ahead_fertility",
    )


def segment_fertility_levels(
    readings: DataFrame, min_hours: int = 6, min_shift: float = 3
) -> DataFrame:
    """Segment each sensor's hourly mean fertility at level shifts."""
    hourly = (
        _filter_valid_readings(readings, in_declared_range("soil_fertility"))
        .groupBy(
            F.col("sensor_id").alias("key"),
            period_start("record_ts", HOUR_MS).alias("time"),
        )
        .agg(F.avg("soil_fertility").alias("value"))
    )
    segments = segment_by_level_shifts(hourly, min_hours, min_shift)
    return segments.toDF(
        "sensor_id", "first_hour", "last_hour", "points", "mean_fertility"
    )


def fit_humidity_lines(
    readings: DataFrame, delta: float = 2, min_readings: int = 30
) -> DataFrame:
    """Fit a Huber regression of humidity on temperature for each sensor."""
    points = _filter_valid_readings(
        readings, in_declared_range("temperature", "humidity")
    ).select(*POSITION_COLUMNS, "sensor_id", "temperature", "humidity")
    models = fit_huber_regression(
        points, "sensor_id", "temperature", "humidity", delta, min_readings
    )
    return models.withColumnRenamed("points", "readings")


def impute_humidity(readings: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Impute missing or out-of-range humidity from temperature.

    Each sensor has its own linear model, with the slope shrunk toward the fleet-wide
    slope when history is sparse. Sensors with no history use the fleet-wide model.
    Readings where `held_out` is true are excluded from training and also imputed,
    so the estimates can be evaluated against `true_humidity`.
    """
    has_valid_humidity = F.coalesce(in_declared_range("humidity"), F.lit(False))
    is_training = (
        has_valid_humidity if held_out is None else has_valid_humidity & ~held_out
    )
    valid = _filter_valid_readings(readings, in_declared_range("temperature"))
    sensor_stats = materialize(
        valid.where(is_training)
        .groupBy("sensor_id")
        .agg(
            F.avg("temperature").alias("usual_temperature"),
            F.avg("humidity").alias("usual_humidity"),
            F.regr_sxx("humidity", "temperature").alias("variation"),
            F.regr_sxy("humidity", "temperature").alias("covariation"),
        )
    )
    low, high = DECLARED_RANGES["humidity"]
    fleet_model = sensor_stats.selectExpr(
        "coalesce(avg(usual_temperature), 0) AS usual_temperature",
        f"coalesce(avg(usual_humidity), {(low + high) / 2}) AS usual_humidity",
        "coalesce(try_divide(sum(covariation), sum(variation)), 0) AS slope",
    ).first()

    prior_weight = FLEET_SLOPE_WEIGHT
    models = sensor_stats.withColumn(
        "slope",
        (F.col("covariation") + prior_weight * fleet_model.slope)
        / (F.col("variation") + prior_weight),
    )
    true_humidity = F.when(has_valid_humidity, F.col("humidity")).alias("true_humidity")
    to_impute = valid.where(~is_training).select(
        *POSITION_COLUMNS, "sensor_id", "temperature", true_humidity
    )
    estimate_sql = "usual_humidity + slope * (temperature - usual_temperature)"
    return (
        join_lookup(to_impute, models, ["sensor_id"], "left")
        .fillna(fleet_model.asDict())
        .selectExpr(
            *POSITION_COLUMNS,
            "sensor_id",
            "true_humidity",
            f"least(greatest({estimate_sql}, {low}), {high}) AS estimated_humidity",
        )
    )


def find_multivariate_anomalies(
    readings: DataFrame,
    min_score: float = 16,
    min_readings: int = 30,
    ridge: float = 0.01,
) -> DataFrame:
    """Return readings whose squared Mahalanobis distance from the sensor mean exceeds `min_score`.

    The mean and covariance are estimated from in-range readings. `ridge` is added to
    each variance so that constant measures can still be scored.
    """
    indexed_measures = list(enumerate(MEASURES, 1))
    means = [F.avg(measure).alias(f"mean{i}") for i, measure in indexed_measures]
    covariances = [
        F.expr(
            f"covar_pop({measure_i}, {measure_j}) + {ridge if i == j else 0}D AS c{i}{j}"
        )
        for (i, measure_i), (j, measure_j) in combinations_with_replacement(
            indexed_measures, 2
        )
    ]
    # Use the LDL' decomposition of the covariance matrix so the score is a sum of three squares.
    models = (
        _filter_valid_readings(readings, in_declared_range(*MEASURES))
        .groupBy("sensor_id")
        .agg(F.count("*").alias("readings"), *means, *covariances)
        .where(F.col("readings") >= min_readings)
        .selectExpr(
            "sensor_id",
            *(f"mean{i}" for i, _ in indexed_measures),
            "c11 AS d1",
            "c12 / d1 AS l21",
            "c13 / d1 AS l31",
            "c22 - l21 * c12 AS d2",
            "(c23 - l31 * c12) / d2 AS l32",
            "c33 - l31 * c13 - l32 * l32 * d2 AS d3",
        )
    )
    finite_readings = _filter_valid_readings(readings, is_finite(*MEASURES)).select(
        *POSITION_COLUMNS, "sensor_id", *MEASURES
    )
    breaks_fixed_rule = violates_any_rule(finite_readings.schema).alias(
        "breaks_fixed_rule"
    )
    return (
        join_lookup(finite_readings, models, ["sensor_id"])
        .selectExpr(
            "*",
            "temperature - mean1 AS z1",
            "humidity - mean2 - l21 * z1 AS z2",
            "soil_fertility - mean3 - l31 * z1 - l32 * z2 AS z3",
            "z1 * z1 / d1 + z2 * z2 / d2 + z3 * z3 / d3 AS score",
        )
        .where(F.col("score") > min_score)
        .select(*POSITION_COLUMNS, "sensor_id", "score", breaks_fixed_rule)
    )


def compute_hourly_baselines(history: DataFrame, min_readings: int = 3) -> DataFrame:
    """Compute the mean in-range temperature (`baseline`) per sensor and UTC `hour_of_day`."""
    return (
        _filter_valid_readings(history, in_declared_range("temperature"))
        .groupBy(
            "sensor_id", part_of_day(F.unix_millis("record_ts")).alias("hour_of_day")
        )
        .agg(F.avg("temperature").alias("baseline"), F.count("*").alias("readings"))
        .where(F.col("readings") >= min_readings)
        .drop("readings")
    )


def _pair_consecutive_hours(readings: DataFrame) -> DataFrame:
    """Pair each sensor's consecutive hours, with mean temperature, its change and heat flags."""
    low, high = DECLARED_RANGES["temperature"]
    valid_temperature = F.when(in_declared_range("temperature"), F.col("temperature"))
    clipped_temperature = F.expr(f"least(greatest(temperature, {low}), {high})")
    hourly = (
        _filter_valid_readings(readings, is_finite("temperature"))
        .groupBy("sensor_id", period_start("record_ts", HOUR_MS).alias("hour_start"))
        .agg(
            F.coalesce(F.avg(valid_temperature), F.avg(clipped_temperature)).alias(
                "level"
            ),
            F.expr(f"max(temperature) > {HEAT_LIMIT} AS hot_now"),
        )
    )
    sensor_window = Window.partitionBy("sensor_id").orderBy("hour_start")
    next_hour = F.lead(F.struct("hour_start", "level", "hot_now")).over(sensor_window)
    return (
        hourly.withColumns(
            {"next": next_hour, "hour_of_day": part_of_day("hour_start")}
        )
        .where(f"next.hour_start = hour_start + {HOUR_MS}")
        .selectExpr(
            "* EXCEPT (next)",
            "next.level - level AS change",
            "next.hot_now AS hot_next",
        )
    )


def predict_heat(readings: DataFrame, training_cutoff: datetime) -> DataFrame:
    """Predict the probability that each sensor exceeds the heat threshold in the next hour.

    Predictions cover hours from `training_cutoff` onward. The expected temperature is the
    current hourly mean plus the average change at that hour of day. The probability is the
    smoothed rate at which training hours in the same expected-temperature bin were followed
    by a hot hour.
    """
    cutoff_ms = to_micros(training_cutoff) // 1000
    is_training = F.col("hour_start") + 2 * HOUR_MS <= cutoff_ms
    hour_pairs = materialize(_pair_consecutive_hours(readings))

    # Both tables are small enough to broadcast: 24 hours of the day, and bins over a clipped range.
    drifts = (
        hour_pairs.where(is_training)
        .groupBy("hour_of_day")
        .agg(F.avg("change").alias("drift"))
    )
    forecasts = hour_pairs.join(F.broadcast(drifts), "hour_of_day", "left").selectExpr(
        "*",
        "level + coalesce(drift, 0) AS expected",
        f"floor(expected / {BAND_DEGREES}) AS band",
    )
    calibration_bins = (
        forecasts.where(is_training)
        .groupBy("band")
        .agg(F.count("*").alias("seen"), F.count_if("hot_next").alias("turned_hot"))
    )
    prior_sql = f"1 / (1 + exp(({HEAT_LIMIT} - expected) / {BAND_DEGREES}))"
    probability_sql = f"""(coalesce(turned_hot, 0) + {CURVE_WEIGHT_HOURS} * {prior_sql})
                 / (coalesce(seen, 0) + {CURVE_WEIGHT_HOURS})"""
    return (
        forecasts.where(F.col("hour_start") >= cutoff_ms)
        .join(F.broadcast(calibration_bins), "band", "left")
        .selectExpr(
            "sensor_id",
            "hour_start",
            "hot_now",
            "hot_next",
            f"{probability_sql} AS probability",
        )
    )
