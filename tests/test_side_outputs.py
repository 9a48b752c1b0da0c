"""Test the side outputs that batch plans write to their destination."""

import pytest

from tests import avro_bytes
from tests.comparison import run_sql
from tests.helpers import collect_sorted_tuples
from tilth.analytics.alert_store import plan_repairs
from tilth.plans import alerts, records, telemetry, wire
from tilth.schemas import ALERT, POSITION_COLUMNS, STORED_SALE, SUMMARY
from tilth.sources.datasets import read_dataset
from tilth.sources.documents import DocumentStore


@pytest.mark.parametrize(
    ("plan", "source", "fields"),
    [
        (wire.encode_alert_frames, "SELECT DISTINCT * FROM alert_log", ALERT.names),
        (wire.encode_summary_frames, "FROM summary_changelog", SUMMARY.names),
        (records.record_transform_chain, "FROM polled_records", ["payload"]),
        (
            records.upsert_polled_rows,
            "SELECT payload.* FROM polled_records",
            STORED_SALE.names,
        ),
    ],
)
def test_incomplete_records_are_quarantined(
    spark, tmp_path, medium_dir, plan, source, fields
):
    plan(spark, medium_dir, destination=str(tmp_path))
    is_incomplete = " OR ".join(f"{name} IS NULL" for name in fields)
    expected = collect_sorted_tuples(
        run_sql(medium_dir, f"FROM ({source}) WHERE {is_incomplete}").select(fields)
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert expected and collect_sorted_tuples(quarantine_df, *fields) == expected
    for row in quarantine_df.collect():
        assert row.faults == [(name, "missing") for name in fields if row[name] is None]


def test_undecodable_frames_are_quarantined_with_raw_bytes(spark, tmp_path, medium_dir):
    wire.decode_telemetry_frames(spark, medium_dir, destination=str(tmp_path))
    frames = run_sql(
        medium_dir,
        "SELECT DISTINCT log_partition, log_offset, frame_bytes FROM telemetry_frames",
    )
    rows_with_status = [
        (*row, avro_bytes.decode_reading(row[-1])["status"])
        for row in collect_sorted_tuples(frames)
    ]
    quarantined = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/quarantine"),
        *POSITION_COLUMNS,
        "frame_bytes",
        "status",
    )
    assert quarantined == [row for row in rows_with_status if row[-1] != "ok"]


def test_every_reading_is_either_clean_or_quarantined(spark, tmp_path, medium_dir):
    errors_df = telemetry.telemetry_quarantine(
        spark, medium_dir, destination=str(tmp_path)
    )
    invalid_positions = set(collect_sorted_tuples(errors_df, *POSITION_COLUMNS))
    all_positions = collect_sorted_tuples(
        read_dataset(spark, medium_dir, "sensor_telemetry"), *POSITION_COLUMNS
    )
    clean_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("clean", "quarantine")
    )
    assert collect_sorted_tuples(clean_df, *POSITION_COLUMNS) == [
        position for position in all_positions if position not in invalid_positions
    ]
    assert collect_sorted_tuples(quarantine_df, *POSITION_COLUMNS) == sorted(
        invalid_positions
    )


def test_repaired_store_needs_no_further_repairs(spark, tmp_path, medium_dir):
    assert not alerts.repair_alert_store(
        spark, medium_dir, destination=str(tmp_path)
    ).isEmpty()
    repaired_df = DocumentStore(f"{tmp_path}/documents").read(spark).drop("record_ts")
    assert plan_repairs(
        read_dataset(spark, medium_dir, "alert_log"), repaired_df
    ).isEmpty()
