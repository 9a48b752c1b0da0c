"""Streaming upserts into serving tables for window totals and the latest reading per sensor."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tilth.functions.times import DAY_MS
from tilth.operators.rules import STANDARD_RULES, Rule, violates_any_rule
from tilth.operators.validation import required, validate_records
from tilth.schemas import POSITION_COLUMNS, READING, SUMMARY
from tilth.sources.keyed_table import KeyedTable
from tilth.streaming.runner import Run, start


def summary_table(path: str) -> KeyedTable:
    """Return the table of current window totals, which keeps the highest-offset row per key."""
    return KeyedTable(
        path,
        ["category", "window_start"],
        ["log_offset"],
        cluster_by=f"window_start DIV {DAY_MS}",
    )


def start_summary_upserts(
    changelog_df: DataFrame, table: KeyedTable, run: Run
) -> StreamingQuery:
    """Upsert summary changelog records into a `summary_table`, skipping any with missing fields."""
    valid_df = validate_records(changelog_df, required(*SUMMARY.names)).clean
    updates_df = valid_df.select(*SUMMARY.names, "log_offset")
    return start(updates_df, lambda batch_df, _: table.upsert(batch_df), run)


def sensor_state_table(path: str) -> KeyedTable:
    """Return the table that stores the latest update or tombstone for each sensor.

    Nearly every sensor reports in every batch, so using multiple buckets has no benefit.
    """
    return KeyedTable(
        path, ["sensor_id"], ["record_ts", *POSITION_COLUMNS], "sensor_id", buckets=1
    )


def start_sensor_state(
    records: DataFrame,
    table: KeyedTable,
    run: Run,
    rules: Sequence[Rule] = STANDARD_RULES,
) -> StreamingQuery:
    """Upsert telemetry records into a `sensor_state_table`.

    A complete reading updates its sensor, and an empty record is a tombstone for
    the sensor identified by its key. Tombstones are retained with `is_deleted` set,
    so that an older reading arriving out of order cannot restore a deleted sensor.
    Records that are empty only because deserialization failed are ignored.
    """
    is_update = " AND ".join(f"{name} IS NOT NULL" for name in READING.names)
    is_empty = " AND ".join(f"{name} IS NULL" for name in READING.names)
    if "frame_status" in records.columns:
        is_empty += " AND coalesce(frame_status = 'no_value', true)"
    changes_df = (
        records.where(f"({is_update}) OR ({is_empty} AND record_key IS NOT NULL)")
        .withColumns(
            {
                "is_deleted": F.col("sensor_id").isNull(),
                "is_alerting": violates_any_rule(records.schema, rules),
                "sensor_id": F.coalesce("sensor_id", "record_key"),
            }
        )
        .drop("record_key")
    )
    return start(changes_df, lambda batch_df, _: table.upsert(batch_df), run)
