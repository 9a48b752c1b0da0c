"""Pure-Python reference codec for framed Avro records, used to verify the column expressions."""

import io
import struct

READING_FIELDS = [
    ("sensor_id", "string"),
    ("timestamp_ms", "long"),
    ("temperature", "float"),
    ("humidity", "float"),
    ("soil_fertility", "float"),
]
READING_SCHEMAS = {
    1: READING_FIELDS,
    2: READING_FIELDS[::-1],
    3: [*READING_FIELDS, ("firmware", "string")],
}
ALERT_FIELDS = [
    ("sensor_id", "string"),
    ("alert_type", "string"),
    ("timestamp_ms", "long"),
    ("details", "string"),
]


def encode_value(avro_type: str, value) -> bytes:
    if avro_type in ("float", "double"):
        return struct.pack(f"<{avro_type[0]}", value)
    if avro_type in ("string", "bytes"):
        content = value.encode() if avro_type == "string" else value
        return encode_value("long", len(content)) + content
    zigzag = 2 * value if value >= 0 else -2 * value - 1
    encoded = bytearray()
    while zigzag >= 128:
        zigzag, low_bits = divmod(zigzag, 128)
        encoded.append(low_bits + 128)
    return bytes([*encoded, zigzag])


def write_frame(schema_id: int, fields: list, record: dict) -> bytes:
    body = b"".join(encode_value(avro_type, record[name]) for name, avro_type in fields)
    return struct.pack(">BI", 0, schema_id) + body


def _take(body: io.BytesIO, size: int) -> bytes:
    content = body.read(size)
    if len(content) != size:
        raise ValueError("cut short")
    return content


def _decode_value(avro_type: str, body: io.BytesIO):
    if avro_type == "float":
        return struct.unpack("<f", _take(body, 4))[0]
    if avro_type == "string":
        return _take(body, _decode_value("long", body)).decode()
    zigzag = 0
    for byte_index in range(10):
        byte = _take(body, 1)[0]
        zigzag = (zigzag + byte % 128 * 128**byte_index) % 2**64
        if byte < 128:
            return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2
    raise ValueError("integer too long")


def decode_reading(frame: bytes | None) -> dict:
    defaults = dict.fromkeys(["schema_id", *(name for name, _ in READING_FIELDS)])
    if frame is None:
        return {"status": "no_value", **defaults}
    if len(frame) < 5 or frame[0] != 0:
        return {"status": "bad_header", **defaults}
    defaults["schema_id"] = int.from_bytes(frame[1:5])
    if defaults["schema_id"] not in READING_SCHEMAS:
        return {"status": "unknown_schema", **defaults}
    body = io.BytesIO(frame[5:])
    try:
        record = {
            name: _decode_value(avro_type, body)
            for name, avro_type in READING_SCHEMAS[defaults["schema_id"]]
        }
    except ValueError:
        return {"status": "bad_body", **defaults}
    record.pop("firmware", None)
    return {"status": "ok", **defaults, **record}
