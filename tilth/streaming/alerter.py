"""Streaming job that evaluates alert rules on readings and publishes keyed alerts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType

from tilth.operators.rules import STANDARD_RULES, Rule, detect_alerts
from tilth.operators.validation import required, validate_records
from tilth.schemas import ALERT, LOG, READING, record
from tilth.sources.topics import Destination
from tilth.streaming.runner import Run, handle_validated_batch, start

# An alert is uniquely identified by its reading's log position and the rule number.
PUBLISHED_ALERT = record(LOG, ALERT, rule_no=IntegerType())


def start_alerter(
    readings: DataFrame,
    alerts: Destination,
    quarantine: Destination | None,
    run: Run,
    rules: Sequence[Rule] = STANDARD_RULES,
) -> StreamingQuery:
    """Publish one alert, keyed by sensor, for each rule that a complete reading violates."""

    def publish_alerts(valid_df: DataFrame, commit_id: str) -> None:
        alerts_df = detect_alerts(valid_df, rules).withColumn(
            "record_key", F.col("sensor_id")
        )
        alerts.publish(alerts_df.select(*PUBLISHED_ALERT.names), commit_id)

    def process_batch(batch_df: DataFrame, commit_id: str) -> None:
        handle_validated_batch(
            validate_records(batch_df, required(*READING.names)),
            publish_alerts,
            quarantine,
            commit_id,
        )

    return start(readings, process_batch, run)
