"""Framed Avro records: a zero magic byte, a four-byte big-endian schema id, then a flat record.

A writer schema is a Spark schema whose fields are all required. Multiple schema
versions are decoded in one scan, and a malformed frame gets an error status instead
of failing the task. Spark handles headers, strings, decimals and timestamps; only
splitting a record into raw fields and concatenating them is done on Arrow batches.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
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

from tilth.functions.binary import FieldReader, write_field
from tilth.functions.numeric import decimal_from_bytes_sql, decimal_to_bytes_sql
from tilth.functions.text import quote_identifier

_HEADER_BYTES = 5


class _WireCodec(NamedTuple):
    """The Arrow wire type of a value, with SQL expressions to encode and decode it."""

    raw_type: pa.DataType
    to_raw: str
    from_raw: str


def _build_wire_codec(data_type: DataType, sql: str = "") -> _WireCodec:
    """Build the `data_type` codec for expression `sql`; `from_raw` is null for invalid values."""
    match data_type:
        case FloatType():
            return _WireCodec(pa.float32(), f"float({sql})", sql)
        case DoubleType():
            return _WireCodec(pa.float64(), f"double({sql})", sql)
        case IntegerType() | LongType():
            return _WireCodec(
                pa.int64(),
                f"bigint({sql})",
                f"try_cast({sql} AS {data_type.typeName()})",
            )
        case TimestampType():
            timestamp_sql = f"timestamp_micros(try_multiply({sql}, 1000))"
            return _WireCodec(pa.int64(), f"unix_millis({sql})", timestamp_sql)
        case BinaryType():
            return _WireCodec(pa.binary(), sql, sql)
        case StringType():
            return _WireCodec(
                pa.binary(), f"binary({sql})", f"try_validate_utf8(string({sql}))"
            )
        case DecimalType():
            decimal_sql = decimal_from_bytes_sql(sql, data_type)
            return _WireCodec(
                pa.binary(), decimal_to_bytes_sql(sql, data_type), decimal_sql
            )
    raise TypeError(f"a frame cannot hold a field of type {data_type.simpleString()}")


def encode_frame(schema: StructType, schema_id: int) -> Column:
    """Encode the columns named in `schema` as a frame, or null if any of them is null."""
    header = b"\x00" + schema_id.to_bytes(_HEADER_BYTES - 1)

    @F.arrow_udf("BINARY")
    def encode_batch(records: pa.Array) -> pa.Array:
        return pc.binary_join_element_wise(
            header, *map(write_field, records.flatten()), b""
        )

    raw_exprs = (
        _build_wire_codec(field.dataType, quote_identifier(field.name)).to_raw
        for field in schema
    )
    return encode_batch(F.struct(*map(F.expr, raw_exprs)))


def _extract_raw_fields(
    column: str, slots_by_id: Mapping[int, list[str]], slots: pa.StructType
) -> Column:
    """Parse each frame into the `slots` listed for its `schema_id`, or null if it is malformed."""

    @F.arrow_udf(from_arrow_type(slots))
    def decode_batch(frames: pa.Array, schema_ids: pa.Array) -> pa.Array:
        ids = schema_ids.fill_null(-1).to_numpy()
        chunks = [pa.nulls(1, slots)]
        take_indices = np.zeros(len(frames), int)
        for schema_id in slots_by_id.keys() & set(np.unique(ids).tolist()):
            rows = np.flatnonzero(ids == schema_id)
            reader = FieldReader(frames.take(rows), _HEADER_BYTES)
            fields = {slot.name: pa.nulls(len(rows), slot.type) for slot in slots}
            fields |= {
                name: reader.read(slots[name].type) for name in slots_by_id[schema_id]
            }
            take_indices[rows] = (
                sum(map(len, chunks)) + np.arange(len(rows))
            ) * reader.is_intact
            chunks.append(
                pa.StructArray.from_arrays(list(fields.values()), fields=list(slots))
            )
        return pa.concat_arrays(chunks).take(take_indices)

    return decode_batch(column, "schema_id")


def decode_frames(
    df: DataFrame,
    column: str,
    writer_schemas: Mapping[int, StructType],
    reader_schema: StructType,
) -> DataFrame:
    """Decode the frames in `column`, adding `status`, `schema_id` and the `reader_schema` fields.

    `writer_schemas` is keyed by schema id. Fields are resolved by name:
    writer-only fields are read and dropped, and reader-only fields are null.
    `status` is 'no_value', 'bad_header', 'unknown_schema', 'bad_body' or 'ok',
    and the fields are null unless it is 'ok'. Trailing bytes are ignored.
    """
    # Allocate one slot per distinct field name and type across the writer schemas.
    writer_fields = dict.fromkeys(
        field for schema in writer_schemas.values() for field in schema
    )
    slots = {field: f"slot{i}" for i, field in enumerate(writer_fields)}
    raw_fields = _extract_raw_fields(
        column,
        {
            schema_id: [slots[field] for field in schema]
            for schema_id, schema in writer_schemas.items()
        },
        pa.struct(
            {
                slot: _build_wire_codec(field.dataType).raw_type
                for field, slot in slots.items()
            }
        ),
    )
    values = {
        field: _build_wire_codec(field.dataType, f"_raw.{slots[field]}").from_raw
        for field in slots
    }
    invalid_exprs = (
        f"_raw.{slots[field]} IS NOT NULL AND {values[field]} IS NULL"
        for field in slots
    )

    frame = quote_identifier(column)
    has_header = f"length({frame}) >= {_HEADER_BYTES} AND substr({frame}, 1, 1) = X'00'"
    schema_id_sql = f"bigint(conv(hex(substr({frame}, 1, {_HEADER_BYTES})), 16, 10))"
    status_sql = f"""CASE WHEN {frame} IS NULL THEN 'no_value'
        WHEN schema_id IS NULL THEN 'bad_header'
        WHEN schema_id NOT IN ({", ".join(map(str, writer_schemas))}) THEN 'unknown_schema'
        WHEN _raw IS NULL OR {" OR ".join(invalid_exprs)} THEN 'bad_body' ELSE 'ok' END"""

    output_cols = []
    for reader_field in reader_schema:
        matches = [
            values[field] for field in slots if field.name == reader_field.name
        ] or ["NULL"]
        value = F.expr(f"IF(status = 'ok', coalesce({', '.join(matches)}), NULL)")
        output_cols.append(value.cast(reader_field.dataType).alias(reader_field.name))
    return (
        df.withColumn("schema_id", F.expr(f"IF({has_header}, {schema_id_sql}, NULL)"))
        .withColumn("_raw", raw_fields)
        .withColumn("status", F.expr(status_sql))
        .select(*df.columns, "status", "schema_id", *output_cols)
    )


def read_frames(
    df: DataFrame,
    column: str,
    writer_schemas: Mapping[int, StructType],
    reader_schema: StructType,
) -> DataFrame:
    """Replace `column` with the decoded `reader_schema` fields and `schemas.FRAME_DIAGNOSTICS`.

    An undecodable frame has null payload fields and is rejected by `validation.validate_records`.
    """
    decoded_df = decode_frames(df, column, writer_schemas, reader_schema)
    decode_failed = F.col("status") != "ok"
    return decoded_df.select(
        *df.drop(column).columns,
        *reader_schema.names,
        F.when(decode_failed, F.col("status")).alias("frame_status"),
        F.when(decode_failed, F.col(column)).alias("frame_bytes"),
    )


def widen_reader_schema(
    reader_schema: StructType, writer_schemas: Mapping[int, StructType]
) -> StructType:
    """Widen each decimal field of `reader_schema` to fit the values of every writer schema."""

    def widen_field(field: StructField) -> StructField:
        if not isinstance(field.dataType, DecimalType):
            return field
        writer_fields = (
            schema[field.name]
            for schema in writer_schemas.values()
            if field.name in schema.names
        )
        decimal_types = [
            f.dataType
            for f in (field, *writer_fields)
            if isinstance(f.dataType, DecimalType)
        ]
        scale = max(dtype.scale for dtype in decimal_types)
        integer_digits = max(dtype.precision - dtype.scale for dtype in decimal_types)
        return StructField(field.name, DecimalType(integer_digits + scale, scale))

    return StructType([widen_field(field) for field in reader_schema])
