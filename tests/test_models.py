"""Test fitted models against brute-force reference implementations or on held-out data."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, run_sql
from tests.helpers import frame, to_pandas, collect_sorted_tuples
from tilth.analytics.demand import forecast_next_day
from tilth.analytics.fields import impute_humidity, predict_heat
from tilth.operators.robust_fit import fit_huber_regression
from tilth.operators.segmentation import segment_by_level_shifts
from tilth.plans import shop, shop_sql, telemetry, telemetry_sql
from tilth.schemas import DECLARED_RANGES, MEASURES, POSITION_COLUMNS
from tilth.sources.datasets import read_dataset


def _load_readings(data_dir: str, *range_checked_columns: str) -> pd.DataFrame:
    """Load readings that have a sensor ID, ordered by log position, with measures as doubles.

    Drop rows where any of the given columns is outside its declared range.
    """
    readings = run_sql(data_dir, telemetry_sql.IDENTIFIED_READINGS_SQL).to_pandas()
    readings = readings.astype(dict.fromkeys(MEASURES, float))
    for column in range_checked_columns:
        readings = readings[
            readings[column].between(*DECLARED_RANGES[column], inclusive="left")
        ]
    return readings


def _assert_close(result_df, expected: list[tuple]) -> None:
    """Assert that rows are equal, allowing floating-point error in the last column."""
    actual, expected = collect_sorted_tuples(result_df), sorted(expected)
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    np.testing.assert_allclose(
        [row[-1] for row in actual], [row[-1] for row in expected], 1e-12
    )


def test_smoothed_temperature_matches_recursive_formula(spark, data_dir):
    keys = ["sensor_id", "timestamp_ms"]
    readings = (
        _load_readings(data_dir, "temperature")
        .dropna(subset=keys)
        .drop_duplicates(keys)
    )
    expected, levels = [], {}
    for sensor, ms, temperature in sorted(
        readings[[*keys, "temperature"]].itertuples(index=False)
    ):
        levels[sensor] = 0.2 * temperature + 0.8 * levels.get(sensor, temperature)
        expected.append((sensor, ms, temperature, levels[sensor]))
    _assert_close(telemetry.smoothed_temperature(spark, data_dir), expected)


def _brute_force_segment_lengths(values: np.ndarray) -> list[int]:
    """Return segment lengths from binary segmentation, evaluating every candidate split."""
    splits = range(6, len(values) - 5)
    costs = [
        sum(part.var() * len(part) for part in np.split(values, [split]))
        for split in splits
    ]
    if costs:
        left, right = np.split(values, [splits[np.argmin(np.round(costs, 8))]])
        if abs(left.mean() - right.mean()) >= 3:
            return _brute_force_segment_lengths(left) + _brute_force_segment_lengths(
                right
            )
    return [len(values)]


def test_fertility_level_shifts_match_brute_force_segmentation(spark, data_dir):
    expected = []
    for sensor, readings in _load_readings(data_dir, "soil_fertility").groupby(
        "sensor_id"
    ):
        hourly = readings.groupby("hour_start").soil_fertility.mean()
        for length in _brute_force_segment_lengths(hourly.to_numpy()):
            segment = hourly.iloc[:length]
            hourly = hourly.iloc[length:]
            expected.append(
                (sensor, segment.index[0], segment.index[-1], length, segment.mean())
            )
    _assert_close(telemetry.fertility_level_shifts(spark, data_dir), expected)


def test_segmentation_picks_earliest_tied_split_and_min_shift_is_inclusive(spark):
    series = {
        "tied": [0, 0, 9, 18, 18],
        "least": [50, 50, 53, 53],
        "less": [50, 50, 53, 52.9],
    }
    rows = [
        (key, *point) for key, values in series.items() for point in enumerate(values)
    ]
    segments_df = segment_by_level_shifts(
        frame(spark, "key STRING, time BIGINT, value DOUBLE", rows), 2, 3
    )
    assert collect_sorted_tuples(segments_df, "key", "first", "last") == [
        ("least", 0, 1),
        ("least", 2, 3),
        ("less", 0, 3),
        ("tied", 0, 1),
        ("tied", 2, 4),
    ]


def test_anomaly_scores_match_squared_mahalanobis_distance(spark, data_dir):
    measures = list(MEASURES)
    readings = _load_readings(data_dir)
    expected = []
    finite_readings = readings[np.isfinite(readings[measures]).all(axis=1)]
    for sensor, baseline in _load_readings(data_dir, *measures).groupby("sensor_id"):
        if len(baseline) >= 30:
            group = finite_readings[finite_readings.sensor_id == sensor]
            centered = (group[measures] - baseline[measures].mean()).to_numpy()
            inverse_cov = np.linalg.inv(
                baseline[measures].cov(ddof=0) + 0.01 * np.eye(3)
            )
            expected.append(
                group.assign(score=(centered @ inverse_cov * centered).sum(axis=1))
            )
    anomalies = (
        pd.concat(expected).query("score > 16").sort_values(list(POSITION_COLUMNS))
    )
    result = to_pandas(
        telemetry.multivariate_reading_anomalies(spark, data_dir).sort(
            *POSITION_COLUMNS
        )
    )
    assert result.log_offset.tolist() == anomalies.log_offset.tolist()
    assert result.score.tolist() == pytest.approx(anomalies.score.tolist(), rel=1e-9)
    violates_rule = anomalies.eval("temperature > 35 or humidity < 20")
    assert result.breaks_fixed_rule.tolist() == violates_rule.tolist()


def _huber_loss(residuals: np.ndarray) -> float:
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= 2, abs_residuals**2 / 2, 2 * (abs_residuals - 1)
    ).mean()


def _assert_optimal_fit(fit, x: np.ndarray, y: np.ndarray) -> None:
    weights = np.ones(len(x))
    for _ in range(300):
        residuals = y - np.polyval(np.polyfit(x, y, 1, w=np.sqrt(weights)), x)
        weights = 2 / np.maximum(np.abs(residuals), 2)
    assert fit.mean_loss == pytest.approx(
        _huber_loss(y - fit.intercept - fit.slope * x)
    )
    assert fit.mean_loss <= 1.001 * _huber_loss(residuals) + 1e-9


def test_humidity_regression_minimises_huber_loss(spark, data_dir):
    fits = telemetry.robust_humidity_fit(spark, data_dir).collect()
    fits_by_sensor = {fit.sensor_id: fit for fit in fits}
    sensor_groups = _load_readings(data_dir, "temperature", "humidity").groupby(
        "sensor_id"
    )
    assert {sensor: fit.readings for sensor, fit in fits_by_sensor.items()} == {
        sensor: len(group) for sensor, group in sensor_groups if len(group) >= 30
    }
    for sensor, fit in fits_by_sensor.items():
        group = sensor_groups.get_group(sensor)
        _assert_optimal_fit(
            fit, group.temperature.to_numpy(), group.humidity.to_numpy()
        )


@pytest.mark.parametrize("partitions", [1, 7])
def test_huber_fit_is_optimal_regardless_of_partitioning(large_scale, partitions):
    rng = np.random.default_rng(0)
    x = rng.uniform(15, 45, 600)
    y_spiked = 60 - x + rng.normal(size=600) + 25 * ((x > 38) & (rng.random(600) < 0.3))
    points = {
        "spiked": (x, y_spiked),
        "exact": (x, 3 + x / 2),
        "small": (x[:50], y_spiked[:50]),
    }
    points["scattered"] = (x[:30], rng.uniform(10, 50, 30))
    rows = [(key, *point) for key, xy in points.items() for point in zip(*xy)]
    rows += [("vertical", 20.0, float(i)) for i in range(200)]
    df = frame(large_scale, "name STRING, x DOUBLE, y DOUBLE", rows).repartition(
        partitions
    )
    fits = fit_huber_regression(df, "name", "x", "y", 2).collect()
    assert sorted(fit.name for fit in fits) == sorted(points)
    for fit in fits:
        _assert_optimal_fit(fit, *points[fit.name])


def test_humidity_is_imputed_for_exactly_the_missing_and_held_out_readings(
    spark, data_dir
):
    result = telemetry.impute_missing_humidity(spark, data_dir).toArrow()
    expected = run_sql(data_dir, telemetry_sql.READINGS_TO_ESTIMATE_SQL)
    assert_same_rows(result.drop_columns("estimated_humidity"), expected)
    assert result.to_pandas().estimated_humidity.between(10, 50).all()


def test_humidity_imputation_halves_baseline_error_without_target_leakage(
    spark, medium_dir
):
    is_held_out = F.expr("log_offset % 10 = 0")
    readings_df = read_dataset(spark, medium_dir, "sensor_telemetry")
    result = to_pandas(
        impute_humidity(readings_df, is_held_out).sort(*POSITION_COLUMNS)
    )
    training = _load_readings(medium_dir, "temperature", "humidity").query(
        "log_offset % 10 != 0"
    )
    sensor_means = result.sensor_id.map(training.groupby("sensor_id").humidity.mean())
    mae = (result.estimated_humidity - result.true_humidity).abs().mean()
    assert mae <= (sensor_means - result.true_humidity).abs().mean() / 2

    masked_df = readings_df.withColumn(
        "humidity", F.when(~is_held_out, F.col("humidity"))
    )
    masked_result = to_pandas(impute_humidity(masked_df).sort(*POSITION_COLUMNS))
    assert masked_result.estimated_humidity.tolist() == pytest.approx(
        result.estimated_humidity.tolist()
    )


def test_heat_is_predicted_for_every_pair_of_consecutive_hours(spark, data_dir):
    result = telemetry.heat_alert_prediction(spark, data_dir).toArrow()
    expected = run_sql(data_dir, telemetry_sql.HOURS_TO_PREDICT_SQL)
    assert_same_rows(result.drop_columns("probability"), expected)
    assert result.to_pandas().probability.between(0, 1).all()


def test_heat_predictions_beat_persistence_baseline_without_lookahead(
    spark, medium_dir
):
    readings_df = read_dataset(spark, medium_dir, "sensor_telemetry")
    sort_columns = ["sensor_id", "hour_start"]
    result = to_pandas(
        predict_heat(readings_df, telemetry.TRAINING_END).sort(sort_columns)
    )
    brier_score = ((result.probability - result.hot_next) ** 2).mean()
    assert brier_score <= 0.9 * (result.hot_now != result.hot_next).mean()

    noon = telemetry.TRAINING_END.replace(hour=12)
    lowered_temp = F.when(F.col("record_ts") >= noon, F.col("temperature") - 30)
    modified_df = readings_df.withColumn(
        "temperature", F.coalesce(lowered_temp, "temperature")
    )
    modified_result = to_pandas(
        predict_heat(modified_df, telemetry.TRAINING_END).sort(sort_columns)
    )
    is_morning = result.hour_start < noon.timestamp() * 1000
    np.testing.assert_allclose(
        modified_result.probability[is_morning], result.probability[is_morning]
    )


def test_forecast_covers_every_hour_of_every_known_category(spark, data_dir):
    result = shop.category_demand_forecast(spark, data_dir).toArrow()
    expected = run_sql(data_dir, shop_sql.SALES_OF_FORECAST_HOURS_SQL)
    assert_same_rows(result.drop_columns("forecast_quantity"), expected)
    assert result.to_pandas().forecast_quantity.between(0, 1e9).all()


@pytest.mark.parametrize("history", ["whole", "stray dates", "partial first day"])
def test_forecast_beats_previous_day_baseline_without_lookahead(
    spark, medium_dir, history
):
    sales_df = read_dataset(spark, medium_dir, "sales_transactions")
    if history == "partial first day":
        sales_df = sales_df.where(
            F.col("inserted_at") >= shop.FORECAST_DAY - timedelta(hours=57)
        )
    if history != "whole":
        outlier_dates = [
            shop.FORECAST_DAY - timedelta(days=days)
            for days in (2.99, 4, 9, 39, 20_500)
        ]
        single_sale_df = sales_df.where("quantity = 1").limit(1)
        sales_df = sales_df.union(
            single_sale_df.withColumn("inserted_at", F.explode(F.lit(outlier_dates)))
        )
    result, history_only_result = (
        to_pandas(
            forecast_next_day(df, shop.FORECAST_DAY).sort("category", "hour_start")
        )
        for df in (sales_df, sales_df.where(F.col("inserted_at") < shop.FORECAST_DAY))
    )
    total_abs_error = (result.forecast_quantity - result.actual_quantity).abs().sum()
    assert (
        total_abs_error
        <= (result.previous_day_quantity - result.actual_quantity).abs().sum()
    )
    assert (
        history_only_result.forecast_quantity.tolist()
        == result.forecast_quantity.tolist()
    )
