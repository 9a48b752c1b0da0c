"""Plans for detecting alerts, storing them as documents and maintaining the document store."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.analytics import alert_rates, alert_store
from tilth.flows import SensorFlow
from tilth.operators.rules import (
    DRYNESS_RULE,
    HEAT_RULE,
    Rule,
    above,
    below,
    detect_alerts,
)
from tilth.schemas import ALERT, POSITION_COLUMNS
from tilth.sources.datasets import read_dataset, stream_dataset
from tilth.sources.documents import DocumentStore
from tilth.sources.files import write_table
from tilth.sources.topics import FileTopic
from tilth.storage import create_workspace, write_if_absent
from tilth.streaming.delivery import start_document_writer
from tilth.streaming.runner import Run, finish, stop_after_first_batch

GROWER_RULES = (
    Rule("EXTREME_HEAT", above("temperature", 40.2)),
    Rule("COLD", below("temperature", 18)),
    Rule("POOR_SOIL", below("soil_fertility", 50.1)),
    Rule("HOT_AND_DRY", HEAT_RULE.threshold, also=[DRYNESS_RULE.threshold]),
)

CANDIDATE_RULES = (
    *(
        replace(HEAT_RULE, threshold=above("temperature", limit))
        for limit in range(30, 41)
    ),
    *(
        replace(DRYNESS_RULE, threshold=below("humidity", limit))
        for limit in range(15, 26)
    ),
)


def sensor_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect alerts in the stored telemetry in batch mode, for example for a backfill."""
    readings = alert_rates.filter_complete_readings(
        read_dataset(spark, data_dir, "sensor_telemetry")
    )
    return detect_alerts(readings).select(*POSITION_COLUMNS, *ALERT.names)


def sensor_alerter_stream(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Run the alerter on the telemetry stream and return the published alerts."""
    workspace = workspace or create_workspace(spark, "alerter")
    flow = SensorFlow.under(workspace)
    finish(flow.start_alerter(stream_dataset(spark, data_dir, "sensor_telemetry")))
    return flow.alerts.read(spark).select(*POSITION_COLUMNS, "record_key", *ALERT.names)


def sensor_alerts_end_to_end(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Run the sensor flow, restarting after the first batch, and return the stored documents."""
    workspace = workspace or create_workspace(spark, "sensor-flow")
    flow = SensorFlow.under(workspace)
    telemetry = stream_dataset(spark, data_dir, "sensor_telemetry")
    stop_after_first_batch(flow.start_alerter(telemetry))
    finish(flow.start_delivery(spark))
    flow.catch_up(telemetry)
    flow.check_delivery(spark)
    return flow.documents.read(spark).select("doc_id", *ALERT.names)


def latest_delivered_alerts(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Run the sensor flow and return the five latest documents with the total document count."""
    flow = SensorFlow.under(workspace or create_workspace(spark, "sensor-flow"))
    flow.catch_up(stream_dataset(spark, data_dir, "sensor_telemetry"))
    return alert_store.get_latest_deliveries(flow.documents.read(spark))


def custom_rule_alerts(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] = GROWER_RULES
) -> DataFrame:
    """Apply custom alert rules, numbered from 1, to all readings with a non-null `sensor_id`."""
    readings = read_dataset(spark, data_dir, "sensor_telemetry").where(
        "sensor_id IS NOT NULL"
    )
    return detect_alerts(readings, rules).selectExpr(
        *POSITION_COLUMNS,
        "rule_no + 1 AS rule_no",
        "alert_type",
        "sensor_id",
        "timestamp_ms",
        "observed",
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare alert rates for temperature and humidity thresholds within five of the defaults."""
    readings = read_dataset(spark, data_dir, "sensor_telemetry")
    return alert_rates.compare_rules(readings, CANDIDATE_RULES)


def top_alerting_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 sensors by alert count for each day."""
    return alert_rates.rank_alerting_sensors(
        read_dataset(spark, data_dir, "sensor_telemetry")
    )


def store_alert_documents(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Stream the alert log into a copy of the document store and flag the new documents."""
    workspace = workspace or create_workspace(spark, "document-writer")
    existing_documents = read_dataset(spark, data_dir, "alert_documents")
    store = DocumentStore(f"{workspace}/documents")
    write_if_absent(
        spark, store.path, lambda path: DocumentStore(path).insert(existing_documents)
    )
    alerts = stream_dataset(spark, data_dir, "alert_log")
    quarantine = FileTopic(f"{workspace}/quarantine")
    finish(
        start_document_writer(alerts, store, quarantine, Run(f"{workspace}/progress"))
    )
    existing_ids = existing_documents.select("doc_id", F.lit(False).alias("is_new"))
    stored_documents = store.read(spark).drop("record_ts")
    return stored_documents.join(existing_ids, "doc_id", "left").fillna(
        {"is_new": True}
    )


def latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recently stored documents."""
    return alert_store.get_latest_documents(
        read_dataset(spark, data_dir, "alert_documents")
    )


def alert_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored documents, in total and by alert type."""
    return alert_store.count_documents(read_dataset(spark, data_dir, "alert_documents"))


def reconcile_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored document count with the alert log's end offset for each partition."""
    return alert_store.compare_with_end_offsets(
        read_dataset(spark, data_dir, "alert_log"),
        read_dataset(spark, data_dir, "alert_documents"),
    )


def alert_store_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and earliest timestamp of alerts pending delivery in each partition."""
    return alert_store.compute_delivery_backlog(
        read_dataset(spark, data_dir, "alert_log"),
        read_dataset(spark, data_dir, "alert_documents"),
    )


def repair_alert_store(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write a copy of the store reconciled with the alert log and return the applied repairs."""
    destination = destination or create_workspace(spark, "store-repair")
    documents = read_dataset(spark, data_dir, "alert_documents")
    planned_repairs = alert_store.plan_repairs(
        read_dataset(spark, data_dir, "alert_log"), documents
    )
    repairs = write_table(planned_repairs, f"{destination}/repairs")
    DocumentStore(f"{destination}/documents").insert(
        alert_store.apply_repairs(documents, repairs)
    )
    return repairs.drop("alert")
