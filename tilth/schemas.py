"""Record schemas and their declared value ranges.

A log record consists of the four `LOG` columns followed by its payload. The pair
(`log_partition`, `log_offset`) is the record's position: offsets give the
arrival order within a partition, and rows that share a position are duplicates.
"""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def record(*parts: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `parts`, followed by `fields`."""
    base_fields = [field for part in parts for field in part.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


POSITION_COLUMNS = ("log_partition", "log_offset")
PRICE = DecimalType(10, 2)

LOG = record(
    log_partition=LongType(),
    log_offset=LongType(),
    record_ts=TimestampType(),
    record_key=StringType(),
)

READING = record(
    sensor_id=StringType(),
    timestamp_ms=LongType(),
    temperature=FloatType(),
    humidity=FloatType(),
    soil_fertility=FloatType(),
)

ALERT = record(
    sensor_id=StringType(),
    alert_type=StringType(),
    timestamp_ms=LongType(),
    details=StringType(),
)

ALERT_DOCUMENT = record(
    record(doc_id=StringType(), log_partition=LongType(), log_offset=LongType()), ALERT
)

_SALE_BASE_FIELDS = record(
    transaction_id=StringType(),
    product_id=StringType(),
    category=StringType(),
    quantity=IntegerType(),
)
RAW_SALE = record(_SALE_BASE_FIELDS, price=FloatType())
STORED_SALE = record(_SALE_BASE_FIELDS, price=PRICE, inserted_at=TimestampType())
PUBLISHED_SALE = record(
    _SALE_BASE_FIELDS, price_bytes=BinaryType(), inserted_at=TimestampType()
)

SUMMARY = record(
    category=StringType(),
    total_quantity=LongType(),
    total_revenue=DoubleType(),
    window_start=LongType(),
    window_end=LongType(),
)

# Writer schemas, keyed by the schema id in the frame header.
READING_WRITER_SCHEMAS = {
    1: READING,
    2: StructType(READING.fields[::-1]),
    3: record(READING, firmware=StringType()),
}
ALERT_SCHEMA_ID = 4
_HIGH_PRECISION_SALE = record(
    _SALE_BASE_FIELDS, price=DecimalType(12, 4), inserted_at=TimestampType()
)
SALE_WRITER_SCHEMAS = {5: STORED_SALE, 6: StructType(_HIGH_PRECISION_SALE.fields[::-1])}
SUMMARY_SCHEMA_ID = 7

# The error status and raw bytes of a frame that failed to decode; both are null on success.
FRAME_DIAGNOSTICS = record(frame_status=StringType(), frame_bytes=BinaryType())
FRAME_ERROR_STATUSES = ("no_value", "bad_header", "unknown_schema", "bad_body")

# Declared value ranges: lower bound inclusive, upper bound exclusive.
DECLARED_RANGES = {
    "timestamp_ms": (1_700_000_000_000, 1_800_000_000_000),
    "temperature": (15, 45),
    "humidity": (10, 50),
    "soil_fertility": (40, 100),
    "quantity": (1, 10),
    "price": (10, 200),
}

MEASURES = ("temperature", "humidity", "soil_fertility")

# The shop's product categories.
CATEGORIES = ("fertilizers", "seeds", "pesticides", "equipment", "supplies", "soil")
