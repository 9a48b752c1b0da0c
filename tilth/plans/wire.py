"""Encode and decode readings, alerts, sales and summaries in the topics' framed wire format."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tilth import schemas
from tilth.operators.frames import decode_frames, encode_frame
from tilth.operators.rules import detect_alerts
from tilth.operators.validation import required, validate_records
from tilth.schemas import ALERT, POSITION_COLUMNS, READING, SUMMARY
from tilth.sources.datasets import read_dataset, stream_dataset
from tilth.sources.files import write_table
from tilth.storage import create_workspace
from tilth.streaming.framed import FrameIngestor
from tilth.streaming.runner import Run, finish


def _keyed_frame_columns(
    key: str, writer_schema: StructType, schema_id: int
) -> list[Column]:
    frame_hex = F.hex(encode_frame(writer_schema, schema_id))
    return [F.col(key).alias("record_key"), frame_hex.alias("frame_hex")]


def decode_telemetry_frames(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Decode telemetry frames of all schema versions and quarantine those that fail."""
    destination = destination or create_workspace(spark, "telemetry-frames")
    frames = read_dataset(spark, data_dir, "telemetry_frames").select(
        *POSITION_COLUMNS, "frame_bytes"
    )
    decoded_df = decode_frames(
        frames.distinct(), "frame_bytes", schemas.READING_WRITER_SCHEMAS, READING
    )
    invalid_bytes = F.expr("IF(status = 'ok', NULL, frame_bytes)")
    stored_df = write_table(
        decoded_df.withColumn("frame_bytes", invalid_bytes), f"{destination}/decoded"
    )
    invalid_df = stored_df.where("status != 'ok'").drop(*READING.names)
    invalid_df.write.parquet(f"{destination}/quarantine")
    return stored_df.drop("frame_bytes")


def encode_alert_frames(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Serialise alerts as keyed frames, quarantining those with missing fields."""
    alerts = read_dataset(spark, data_dir, "alert_log").select(
        *POSITION_COLUMNS, *ALERT.names
    )
    valid_df, invalid_df = validate_records(alerts.distinct(), required(*ALERT.names))
    invalid_df.write.parquet(
        f"{destination or create_workspace(spark, 'alert-frames')}/quarantine"
    )
    return valid_df.select(
        *POSITION_COLUMNS,
        *_keyed_frame_columns("sensor_id", ALERT, schemas.ALERT_SCHEMA_ID),
    )


def encode_summary_frames(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Serialise summaries as frames keyed by category, quarantining those with missing fields."""
    changelog = read_dataset(spark, data_dir, "summary_changelog")
    valid_df, invalid_df = validate_records(changelog, required(*SUMMARY.names))
    invalid_df.write.parquet(
        f"{destination or create_workspace(spark, 'summary-frames')}/quarantine"
    )
    frame_columns = _keyed_frame_columns("category", SUMMARY, schemas.SUMMARY_SCHEMA_ID)
    return valid_df.select("log_offset", *frame_columns)


def alerts_from_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode telemetry frames, detect alerts and serialise the alerts as frames."""
    alerts = detect_alerts(
        decode_telemetry_frames(spark, data_dir).where("status = 'ok'")
    )
    frame_columns = _keyed_frame_columns("sensor_id", ALERT, schemas.ALERT_SCHEMA_ID)
    return alerts.select(*POSITION_COLUMNS, "alert_type", *frame_columns)


def encode_sales_frames(
    spark: SparkSession,
    data_dir: str,
    layouts: Mapping[int, StructType] = schemas.SALE_WRITER_SCHEMAS,
) -> DataFrame:
    """Serialise each stored sale with every writer schema's field order and price scale."""
    frames = (
        F.struct(
            F.lit(schema_id).cast("long").alias("schema_id"),
            *_keyed_frame_columns("transaction_id", writer_schema, schema_id),
        )
        for schema_id, writer_schema in layouts.items()
    )
    sales = read_dataset(spark, data_dir, "sales_transactions")
    return sales.select("transaction_id", "inserted_at", F.inline(F.array(*frames)))


def replay_quarantined_frames(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Ingest telemetry with only schema 1, then replay quarantined frames with all schemas."""
    workspace = workspace or create_workspace(spark, "frame-intake")
    ingestor = FrameIngestor(
        f"{workspace}/readings", f"{workspace}/quarantine", READING
    )
    frames = stream_dataset(spark, data_dir, "telemetry_frames")
    finish(
        ingestor.start(
            frames, {1: schemas.READING_WRITER_SCHEMAS[1]}, Run(f"{workspace}/progress")
        )
    )
    ingestor.replay(spark, schemas.READING_WRITER_SCHEMAS)
    combined_df = ingestor.records(spark).unionByName(
        ingestor.quarantined(spark), allowMissingColumns=True
    )
    return combined_df.selectExpr(
        *POSITION_COLUMNS,
        "coalesce(frame_status, IF(replays = 0, 'first_run', 'recovered')) AS status",
        *READING.names,
        "hex(frame_bytes) AS frame_hex",
    )
