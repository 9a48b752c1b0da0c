"""Synthetic data for the two input logs, with the same row counts as the real datasets."""

from pyspark.sql import DataFrame, SparkSession

from tilth.sources.datasets import read_dataset
from tilth.sources.generator import TELEMETRY_DOMAINS, TRANSACTION_DOMAINS, generate

SEED = 42


def generate_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate seeded, uniformly distributed readings matching the telemetry log's row count."""
    row_count = read_dataset(spark, data_dir, "sensor_telemetry").count()
    return generate(spark, TELEMETRY_DOMAINS, "sensor_id", row_count, SEED)


def generate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate seeded, uniformly distributed sales matching the raw sales log's row count."""
    row_count = read_dataset(spark, data_dir, "raw_transactions").count()
    return generate(spark, TRANSACTION_DOMAINS, "transaction_id", row_count, SEED)
