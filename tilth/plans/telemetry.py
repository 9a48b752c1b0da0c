"""Batch analyses of the sensor readings."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.analytics import fields, fleet, sketches, timelines
from tilth.operators.sampling import sample_per_key
from tilth.operators.validation import explode_errors, required, validate_records
from tilth.schemas import POSITION_COLUMNS, READING
from tilth.session import run_concurrently
from tilth.sources.datasets import read_dataset
from tilth.sources.files import write_table
from tilth.storage import create_workspace

TRAINING_END = datetime(2025, 7, 10, tzinfo=UTC)
INSPECTION_SAMPLE_SIZE = 50


def _read_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "sensor_telemetry")


def telemetry_quarantine(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    destination: str | None = None,
) -> DataFrame:
    """Write valid and invalid readings to separate tables and return the validation errors.

    With `strict`, a missing field fails the job before anything is written.
    """
    readings = _read_telemetry(spark, data_dir)
    if strict:
        validate_records(readings, required(*READING.names)).strict()
    destination = destination or create_workspace(spark, "telemetry-quarantine")
    valid_df, invalid_df = validate_records(readings, fleet.READING_CHECKS)
    _, quarantined_df = run_concurrently(
        spark,
        lambda: write_table(valid_df, f"{destination}/clean"),
        lambda: write_table(invalid_df, f"{destination}/quarantine"),
    )
    return explode_errors(quarantined_df, POSITION_COLUMNS)


def telemetry_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly statistics per sensor and measure as a table for long-term storage."""
    statistics = timelines.compute_hourly_statistics(_read_telemetry(spark, data_dir))
    return write_table(statistics, create_workspace(spark, "hourly-telemetry"))


def heat_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive hot readings into episodes with start, end and peak."""
    return timelines.find_heat_episodes(_read_telemetry(spark, data_dir))


def daily_heat_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration and degree-hours above the heat threshold per sensor and day."""
    return timelines.compute_heat_exposure(_read_telemetry(spark, data_dir))


def frozen_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect flatlines, where a sensor repeats the same values and so cannot raise alerts."""
    return timelines.find_flatlines(_read_telemetry(spark, data_dir))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings that deviate sharply from the sensor's rolling baseline."""
    return timelines.find_spikes(_read_telemetry(spark, data_dir))


def telemetry_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample temperatures to 15-minute intervals, interpolating gaps of up to an hour."""
    return timelines.resample_temperature(_read_telemetry(spark, data_dir))


def smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each sensor's temperature so that alerts can track the underlying level."""
    return timelines.smooth_temperature(_read_telemetry(spark, data_dir))


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily quantiles of each measure for threshold tuning."""
    return sketches.estimate_daily_quantiles(_read_telemetry(spark, data_dir))


def telemetry_sample_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 50 records per sensor, with sampling weights."""
    records = _read_telemetry(spark, data_dir).where("sensor_id IS NOT NULL")
    projected_df = records.select(
        *POSITION_COLUMNS, "sensor_id", "timestamp_ms", "temperature"
    )
    return sample_per_key(
        projected_df, "sensor_id", POSITION_COLUMNS, INSPECTION_SAMPLE_SIZE
    )


def sensor_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensor clock skew by comparing event time with publish time."""
    return fleet.estimate_clock_skew(_read_telemetry(spark, data_dir))


def shared_outage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sensors that recover from outages together to identify shared gateways."""
    return fleet.find_outage_groups(_read_telemetry(spark, data_dir))


def similar_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sensor's five nearest neighbours by daily climate profile."""
    return fleet.find_climate_neighbours(_read_telemetry(spark, data_dir))


def sensor_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the sensors into five clusters by field climate."""
    return fleet.cluster_sensors(_read_telemetry(spark, data_dir))


def fertility_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each sensor's soil fertility trend and forecast one week ahead."""
    return fields.fit_fertility_trends(_read_telemetry(spark, data_dir))


def fertility_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each sensor's fertility at level shifts to show when a field was fertilised."""
    return fields.segment_fertility_levels(_read_telemetry(spark, data_dir))


def robust_humidity_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust regression of humidity on temperature for each sensor."""
    return fields.fit_humidity_lines(_read_telemetry(spark, data_dir))


def impute_missing_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing humidity, holding out every tenth reading to measure the error."""
    is_holdout = F.expr("log_offset % 10 = 0")
    return fields.impute_humidity(_read_telemetry(spark, data_dir), is_holdout)


def multivariate_reading_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings that are multivariate outliers for their sensor across the three measures."""
    return fields.find_multivariate_anomalies(_read_telemetry(spark, data_dir))


def heat_alert_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict, per sensor and hour, whether a heat alert will be raised in the next hour."""
    return fields.predict_heat(_read_telemetry(spark, data_dir), TRAINING_END)
