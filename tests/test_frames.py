import json
import math
from decimal import Decimal
from itertools import compress

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from tests import avro_bytes
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import (
    START,
    SimulatedCrash,
    CrashAfterWrite,
    StreamInputDir,
    at,
    frame,
    collect_sorted_tuples,
)
from tilth.config import open_topic
from tilth.functions.times import to_micros
from tilth.operators.frames import decode_frames, encode_frame
from tilth.operators.rules import STANDARD_RULES
from tilth.operators.validation import validate_records
from tilth.plans import wire
from tilth.plans.shared_sql import COMPLETE_ALERTS
from tilth.schemas import (
    ALERT,
    FRAME_DIAGNOSTICS,
    LOG,
    POSITION_COLUMNS,
    READING,
    READING_WRITER_SCHEMAS,
    SALE_WRITER_SCHEMAS,
    STORED_SALE,
    SUMMARY,
)
from tilth.sources.kafka import FramedAvroSerde, JsonSerde, KafkaTopic
from tilth.sources.topics import FileTopic
from tilth.streaming.framed import FrameIngestor, start_framed_summary
from tilth.streaming.runner import finish


def test_telemetry_decoding_matches_reference_decoder(spark, data_dir):
    result = wire.decode_telemetry_frames(spark, data_dir).toArrow()
    frames = run_sql(data_dir, "SELECT DISTINCT * FROM telemetry_frames").to_pylist()
    expected = [row | avro_bytes.decode_reading(row["frame_bytes"]) for row in frames]
    assert len({row["status"] for row in expected}) == 5
    assert_same_rows(result, pa.Table.from_pylist(expected, result.schema))


def test_alert_encoding_matches_reference_encoder(spark, data_dir):
    result = wire.encode_alert_frames(spark, data_dir).toArrow()
    expected = [
        {
            **alert,
            "record_key": alert["sensor_id"],
            "frame_hex": avro_bytes.write_frame(4, avro_bytes.ALERT_FIELDS, alert)
            .hex()
            .upper(),
        }
        for alert in run_sql(data_dir, f"FROM {COMPLETE_ALERTS}").to_pylist()
    ]
    assert_same_rows(result, pa.Table.from_pylist(expected, result.schema))


def test_summary_encoding_matches_reference_encoder(spark, data_dir):
    result = wire.encode_summary_frames(spark, data_dir).toArrow()
    fields = list(zip(SUMMARY.names, ["string", "long", "double", "long", "long"]))
    expected = [
        {
            **summary,
            "record_key": summary["category"],
            "frame_hex": avro_bytes.write_frame(7, fields, summary).hex().upper(),
        }
        for summary in run_sql(data_dir, "FROM summary_changelog").to_pylist()
        if all(summary[name] is not None for name in SUMMARY.names)
    ]
    assert_same_rows(result, pa.Table.from_pylist(expected, result.schema))


def test_framed_readings_produce_framed_alerts(spark, medium_dir):
    expected = []
    for row in run_sql(
        medium_dir, "SELECT DISTINCT * FROM telemetry_frames"
    ).to_pylist():
        reading = avro_bytes.decode_reading(row["frame_bytes"])
        if reading["status"] != "ok":
            continue
        fired = (reading["temperature"] > 35, reading["humidity"] < 20)
        for rule in compress(STANDARD_RULES, fired):
            value = str(np.float32(reading[rule.threshold.measure])).replace(
                "inf", "Infinity"
            )
            alert = {
                **reading,
                "alert_type": rule.alert_type,
                "details": rule.message + value,
            }
            frame_hex = (
                avro_bytes.write_frame(4, avro_bytes.ALERT_FIELDS, alert).hex().upper()
            )
            position = (row[name] for name in POSITION_COLUMNS)
            expected.append(
                (*position, rule.alert_type, reading["sensor_id"], frame_hex)
            )
    assert collect_sorted_tuples(wire.alerts_from_frames(spark, medium_dir)) == sorted(
        expected
    )


def test_encode_frame_matches_known_bytes_and_returns_null_for_null_field(spark):
    alerts_df = frame(spark, ALERT, [("a", "B", -1, ""), ("a", "B", None, "")])
    assert collect_sorted_tuples(alerts_df.select(encode_frame(ALERT, 4))) == [
        (bytes.fromhex("0000000004026102420100"),),
        (None,),
    ]


def test_rejects_invalid_utf8_even_in_skipped_field(spark):
    """The invalid sequences are synthetic: surrogate, overlong and out of range."""
    texts = [
        b"\xed\xa0\x80",
        b"\xc0\x80",
        b"\xf4\x90\x80\x80",
        "\ufffd\U0010ffff".encode(),
    ]
    rows = [
        (avro_bytes.write_frame(1, [("text", "bytes")], {"text": text}),)
        for text in texts
    ]
    writer_schemas = {1: StructType.fromDDL("text STRING")}
    decoded_df = decode_frames(
        frame(spark, "frame BINARY", rows), "frame", writer_schemas, StructType()
    )
    assert [row.status for row in decoded_df.collect()] == ["bad_body"] * 3 + ["ok"]


def _edge_values(avro_type: str) -> list:
    rng = np.random.default_rng(0)
    if avro_type == "long":
        return [
            sign * 2**bits + step
            for bits in range(63)
            for sign in (1, -2)
            for step in (0, 1)
        ]
    dtype = np.dtype("float32" if avro_type == "float" else "float64")
    limits = np.finfo(dtype)
    powers = np.ldexp(
        dtype.type(1), np.arange(limits.minexp - limits.nmant, limits.maxexp)
    )
    random_values = np.frombuffer(rng.bytes(500 * dtype.itemsize), dtype)
    boundaries = [powers, np.nextafter(powers, 0), -np.nextafter(powers, np.inf)]
    finite = np.concatenate(
        [*boundaries, random_values[np.isfinite(random_values)], [limits.max]]
    )
    return [*finite.tolist(), -0.0, math.inf, -math.inf, math.nan]


@pytest.mark.parametrize("kind", ["long", "float", "double"])
def test_numeric_values_round_trip_losslessly(spark, kind):
    schema = StructType.fromDDL(f"value {kind}")
    rows = [
        (value, avro_bytes.write_frame(2**32 - 1, [("value", kind)], {"value": value}))
        for value in _edge_values(kind)
    ]
    numbers_df = frame(spark, f"value {kind}, frame BINARY", rows)
    encoded = numbers_df.select(encode_frame(schema, 2**32 - 1)).toArrow()[0]
    assert encoded.to_pylist() == [frame_bytes for _, frame_bytes in rows]
    decoded = decode_frames(
        numbers_df.drop("value"), "frame", {2**32 - 1: schema}, schema
    ).toArrow()
    assert list(map(repr, decoded["value"].to_pylist())) == [
        repr(value) for value, _ in rows
    ]


def test_schema_resolution_widens_skips_and_defaults_fields(spark):
    reading = dict(zip(READING.names, ["s", 7, 35.5, 20.0, 50.0]), firmware="v2")
    rows = [
        (avro_bytes.write_frame(schema_id, fields, reading),)
        for schema_id, fields in avro_bytes.READING_SCHEMAS.items()
    ]
    reader_schema = StructType.fromDDL(
        "firmware STRING, temperature DOUBLE, unit STRING"
    )
    decoded_df = decode_frames(
        frame(spark, "frame BINARY", rows),
        "frame",
        READING_WRITER_SCHEMAS,
        reader_schema,
    )
    assert collect_sorted_tuples(
        decoded_df.where("status = 'ok'"), "schema_id", *reader_schema.names
    ) == [
        (1, None, 35.5, None),
        (2, None, 35.5, None),
        (3, "v2", 35.5, None),
    ]


@pytest.mark.parametrize(
    "values", [FramedAvroSerde(STORED_SALE, 6), JsonSerde(STORED_SALE)]
)
def test_kafka_round_trip_preserves_key_payload_and_commit_id(spark, values):
    """Simulate the broker by adding its columns. The second message is deliberately malformed."""
    sale = ("tx1", "", "jardinería", -3, Decimal("-1.28"), at(milliseconds=1))
    records_df = frame(spark, STORED_SALE, [sale]).selectExpr(
        "*", "transaction_id AS record_key"
    )
    topic = KafkaTopic("unused:9092", "sales", values)
    sent_df = topic.to_messages(records_df, "commit-1").selectExpr("*", "0L AS offset")
    malformed_df = sent_df.selectExpr("NULL", "X'07'", "NULL", "1L")
    received_df = topic.from_messages(
        sent_df.union(malformed_df).selectExpr(
            "*", "3 AS partition", f"TIMESTAMP '{START}' AS timestamp"
        )
    )
    assert received_df.columns == [
        *LOG.names,
        "commit_id",
        *STORED_SALE.names,
        *FRAME_DIAGNOSTICS.names,
    ]
    status = "bad_header" if isinstance(values, FramedAvroSerde) else "bad_body"
    assert collect_sorted_tuples(received_df) == [
        (3, 0, START, "tx1", "commit-1", *sale, None, None),
        (3, 1, START, *[None] * 8, status, b"\x07"),
    ]
    assert collect_sorted_tuples(
        validate_records(received_df, []).faulty, "inline(faults)"
    ) == [("frame", status)]


def _encode_sale_frame(schema_id: int, sale: dict) -> bytes:
    fields = list(zip(STORED_SALE.names, ["string"] * 3 + ["long", "bytes", "long"]))
    unscaled = int(sale["price"].scaleb(2 if schema_id == 5 else 4))
    price_bytes = unscaled.to_bytes(
        max(unscaled, ~unscaled).bit_length() // 8 + 1, signed=True
    )
    values = sale | {
        "price": price_bytes,
        "inserted_at": to_micros(sale["inserted_at"]) // 1000,
    }
    return avro_bytes.write_frame(
        schema_id, fields if schema_id == 5 else fields[::-1], values
    )


def test_sales_encoding_uses_writer_schema_decimal_scale(spark, data_dir):
    expected = [
        (
            sale["transaction_id"],
            sale["inserted_at"],
            schema_id,
            sale["transaction_id"],
            _encode_sale_frame(schema_id, sale).hex().upper(),
        )
        for sale in run_sql(data_dir, "FROM sales_transactions").to_pylist()
        for schema_id in (5, 6)
    ]
    assert collect_sorted_tuples(wire.encode_sales_frames(spark, data_dir)) == sorted(
        expected
    )


def test_framed_summary_preserves_price_precision_and_quarantines_bad_frames(
    spark, tmp_path, run
):
    """The frame with unknown schema ID 9 is synthetic."""
    sale = dict(
        zip(STORED_SALE.names, ["tx1", "prod_1", "soil", 2, Decimal("12.34"), START])
    )
    frames = [
        _encode_sale_frame(5, sale),
        _encode_sale_frame(6, sale | {"price": Decimal("0.0005")}),
        _encode_sale_frame(9, sale),
    ]
    input_dir = StreamInputDir(tmp_path, "telemetry_frames")
    input_dir.send(*({"frame_bytes": frame_bytes} for frame_bytes in frames))
    summary = FileTopic(f"{tmp_path}/summary")
    quarantine = FileTopic(f"{tmp_path}/quarantine")
    finish(
        start_framed_summary(
            input_dir.source.stream(spark),
            SALE_WRITER_SCHEMAS,
            summary,
            quarantine,
            run,
        )
    )
    totals_df = decode_frames(summary.read(spark), "frame_bytes", {7: SUMMARY}, SUMMARY)
    assert collect_sorted_tuples(
        totals_df, "record_key", "total_quantity", "total_revenue"
    ) == [("soil", 4, 24.681)]
    assert collect_sorted_tuples(quarantine.read(spark), *FRAME_DIAGNOSTICS.names) == [
        ("unknown_schema", frames[2])
    ]


def test_loads_writer_schemas_from_avsc_files(tmp_path):
    price_type = {"type": "bytes", "logicalType": "decimal", "precision": 9, "scale": 3}
    fields = [
        {"name": "price", "type": price_type},
        {"name": "category", "type": "string"},
    ]
    (tmp_path / "12.avsc").write_text(
        json.dumps({"type": "record", "name": "sale", "fields": fields})
    )
    topic = open_topic(
        f"kafka://unused:9092/sales?schema_id=5&schemas={tmp_path}", STORED_SALE
    )
    writer_schema = topic.values.other_layouts[12]
    assert writer_schema.simpleString() == "struct<price:decimal(9,3),category:string>"


def test_quarantine_replay_is_idempotent(spark, tmp_path, data_dir):
    expected = []
    for row in run_sql(data_dir, "SELECT DISTINCT * FROM telemetry_frames").to_pylist():
        decoded = avro_bytes.decode_reading(row["frame_bytes"])
        if decoded["status"] == "ok":
            decoded["status"] = (
                "first_run" if decoded["schema_id"] == 1 else "recovered"
            )
        elif row["frame_bytes"] is not None:
            decoded["frame_hex"] = row["frame_bytes"].hex().upper()
        expected.append(row | decoded)
    for _ in range(2):
        result = wire.replay_quarantined_frames(
            spark, data_dir, str(tmp_path)
        ).toArrow()
        assert_same_rows(result, pa.Table.from_pylist(expected, result.schema))


def test_interrupted_replay_is_safe_to_retry(spark, tmp_path, run, monkeypatch):
    reading = dict(zip(READING.names, ["s", 7, 35.5, 20.0, 50.0]))
    input_dir = StreamInputDir(tmp_path, "telemetry_frames")
    input_dir.send(
        {
            "frame_bytes": avro_bytes.write_frame(
                2, avro_bytes.READING_SCHEMAS[2], reading
            )
        }
    )
    ingestor = FrameIngestor(f"{tmp_path}/readings", f"{tmp_path}/quarantine", READING)
    finish(ingestor.start(input_dir.source.stream(spark), {1: READING}, run))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(ingestor, "_table", CrashAfterWrite(ingestor._table, "upsert"))
        ingestor.replay(spark, READING_WRITER_SCHEMAS)
    ingestor.replay(spark, READING_WRITER_SCHEMAS)
    assert collect_sorted_tuples(ingestor.records(spark), *READING.names) == [
        tuple(reading.values())
    ]
    assert ingestor.quarantined(spark).isEmpty()
