"""Read and write Avro data files with explicit reader and writer schemas."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from tilth.functions.times import utc_date
from tilth.schemas import record
from tilth.sources.files import replace_partitions
from tilth.sources.tables import TableDefinition

# The short name "avro" needs an extra package; the implementing class ships with Spark.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

_AVRO_TYPES = {
    BooleanType(): "boolean",
    IntegerType(): "int",
    LongType(): "long",
    FloatType(): "float",
    DoubleType(): "double",
    StringType(): "string",
    BinaryType(): "bytes",
    DateType(): {"type": "int", "logicalType": "date"},
    TimestampType(): {"type": "long", "logicalType": "timestamp-micros"},
}


def _to_avro_type(spark_type: DataType) -> Any:
    if isinstance(spark_type, DecimalType):
        decimal_attrs = {"precision": spark_type.precision, "scale": spark_type.scale}
        return {"type": "bytes", "logicalType": "decimal", **decimal_attrs}
    if spark_type not in _AVRO_TYPES:
        raise TypeError(f"a flat Avro record cannot hold {spark_type.simpleString()}")
    return _AVRO_TYPES[spark_type]


def _to_spark_type(avro_type: Any) -> DataType:
    type_spec = avro_type if isinstance(avro_type, dict) else {"type": avro_type}
    logical_type = type_spec.get("logicalType")
    if logical_type == "decimal" and type_spec["type"] == "bytes":
        return DecimalType(type_spec["precision"], type_spec.get("scale", 0))
    if logical_type == "timestamp-millis":
        return TimestampType()
    for spark_type, avro_name in _AVRO_TYPES.items():
        if logical_type is None and avro_name == type_spec["type"]:
            return spark_type
    raise TypeError(f"a frame cannot hold a field of the Avro type {avro_type}")


def parse_writer_schema(writer_schema: str) -> StructType:
    """Parse a frame's Avro writer schema from JSON into a Spark schema."""
    fields = json.loads(writer_schema)["fields"]
    return record(**{field["name"]: _to_spark_type(field["type"]) for field in fields})


def build_avro_schema(
    name: str,
    schema: StructType,
    optional: bool = False,
    defaults: Mapping[str, Any] | None = None,
) -> str:
    """Return the Avro schema of a flat record as JSON.

    `defaults` supplies values for fields that are missing from a file. With
    `optional`, all other fields are nullable and default to null.
    """
    fields = []
    for column in schema.fields:
        avro_type = _to_avro_type(column.dataType)
        if column.name in (defaults or {}):
            fields.append(
                {
                    "name": column.name,
                    "type": avro_type,
                    "default": defaults[column.name],
                }
            )
        elif optional:
            fields.append(
                {"name": column.name, "type": ["null", avro_type], "default": None}
            )
        else:
            fields.append({"name": column.name, "type": avro_type})
    return json.dumps(
        {"type": "record", "name": name, "namespace": "tilth", "fields": fields}
    )


# Current reader schema for all reading versions: widens temperature to double and adds its unit.
READING_READER_SCHEMA = build_avro_schema(
    "reading",
    record(
        log_partition=LongType(),
        log_offset=LongType(),
        sensor_id=StringType(),
        timestamp_ms=LongType(),
        temperature=DoubleType(),
        soil_fertility=FloatType(),
        temperature_unit=StringType(),
    ),
    optional=True,
    defaults={"temperature_unit": "celsius"},
)


def write_avro(df: DataFrame, path: str, writer_schema: str) -> None:
    """Append `df` to the Avro dataset at `path`, writing only the columns in `writer_schema`."""
    columns = [field["name"] for field in json.loads(writer_schema)["fields"]]
    df.select(*columns).write.save(
        path, AVRO_FORMAT, "append", avroSchema=writer_schema
    )


def read_avro(spark: SparkSession, path: str, reader_schema: str) -> DataFrame:
    """Read the files of all schema versions under `path` into one DataFrame.

    Fields are matched by name and numeric types are widened. Fields missing from
    the reader schema are skipped, and those missing from a file take their default.
    """
    return spark.read.load(
        path, AVRO_FORMAT, avroSchema=reader_schema, recursiveFileLookup=True
    )


def archive_by_day(
    df: DataFrame, table: TableDefinition, path: str, date_column: str
) -> DataFrame:
    """Archive a table's rows partitioned by UTC date and return the full archive.

    Only the partitions present in `df` are overwritten. `date_column` names
    the added partition column.
    """
    dated_df = df.select(*table.schema.names, utc_date(table.stamp).alias(date_column))
    writer_schema = build_avro_schema(table.name, table.schema)
    replace_partitions(
        dated_df, path, date_column, AVRO_FORMAT, avroSchema=writer_schema
    )
    archive_schema = record(table.schema, **{date_column: DateType()})
    return df.sparkSession.read.load(path, AVRO_FORMAT, archive_schema)
