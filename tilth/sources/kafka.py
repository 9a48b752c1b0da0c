"""Kafka source and sink. Requires the `spark-sql-kafka` package on the cluster."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tilth.operators.frames import encode_frame, widen_reader_schema, read_frames
from tilth.schemas import FRAME_DIAGNOSTICS, record
from tilth.sources.topics import COMMIT_ID

_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


@dataclass(frozen=True)
class FramedAvroSerde:
    """Serde for framed Avro values, written with `schema` and tagged with `schema_id`.

    `other_layouts` maps ids to additional writer schemas accepted on read.
    Decimals are read at the writer schema's scale, without rounding.
    """

    schema: StructType
    schema_id: int
    other_layouts: Mapping[int, StructType] = field(default_factory=dict)

    def encode(self, records: DataFrame) -> Column:
        return encode_frame(self.schema, self.schema_id)

    def decode(self, messages: DataFrame) -> DataFrame:
        schemas = {**self.other_layouts, self.schema_id: self.schema}
        return read_frames(
            messages, "value", schemas, widen_reader_schema(self.schema, schemas)
        )


@dataclass(frozen=True)
class JsonSerde:
    """Serde for JSON values. `schema` is optional for encoding but required for decoding."""

    schema: StructType | None = None

    def encode(self, records: DataFrame) -> Column:
        return F.to_json(
            F.struct(*(self.schema or records.schema).names), _JSON_OPTIONS
        )

    def decode(self, messages: DataFrame) -> DataFrame:
        if self.schema is None:
            raise ValueError("JSON values can be read only under a schema")
        schema = record(self.schema, _unparsed=StringType())
        options = {**_JSON_OPTIONS, "columnNameOfCorruptRecord": "_unparsed"}
        status_sql = """CASE WHEN value IS NULL THEN 'no_value'
            WHEN payload IS NULL OR payload._unparsed IS NOT NULL THEN 'bad_body' END"""
        is_parsed = F.isnull("frame_status")
        return (
            messages.withColumn(
                "payload", F.from_json(F.col("value").cast("string"), schema, options)
            )
            .withColumn("frame_status", F.expr(status_sql))
            .select(
                *messages.drop("value").columns,
                *(
                    F.when(is_parsed, F.col("payload")[name]).alias(name)
                    for name in self.schema.names
                ),
                "frame_status",
                F.when(~is_parsed, F.col("value")).alias("frame_bytes"),
            )
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery.

    Reads include the message metadata as log columns. A value that cannot be
    decoded yields a record with null payload fields plus its `frame_status` and
    `frame_bytes`, which downstream jobs quarantine.
    `start` sets the starting offsets for a new consumer: 'earliest' or 'latest'.
    """

    servers: str
    name: str
    values: FramedAvroSerde | JsonSerde
    start: str = "earliest"
    options: Mapping[str, str] = field(default_factory=dict)

    def to_messages(self, records: DataFrame, commit_id: str) -> DataFrame:
        missing = (
            column for column in FRAME_DIAGNOSTICS if column.name not in records.columns
        )
        records = records.select(
            "*", *(F.lit(None).cast(c.dataType).alias(c.name) for c in missing)
        )
        key = F.col("record_key") if "record_key" in records.columns else F.lit(None)
        header = F.struct(
            F.lit(COMMIT_ID).alias("key"), F.lit(commit_id.encode()).alias("value")
        )
        return records.select(
            key.cast("binary").alias("key"),
            self.values.encode(records).cast("binary").alias("value"),
            F.array(header).alias("headers"),
        )

    def from_messages(self, messages: DataFrame) -> DataFrame:
        commit_header = f"get(filter(headers, header -> header.key = '{COMMIT_ID}'), 0)"
        records = messages.selectExpr(
            "CAST(partition AS BIGINT) AS log_partition",
            "offset AS log_offset",
            "timestamp AS record_ts",
            "CAST(key AS STRING) AS record_key",
            f"CAST({commit_header}.value AS STRING) AS {COMMIT_ID}",
            "value",
        )
        return self.values.decode(records)

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def publish(self, records: DataFrame, commit_id: str) -> None:
        messages = self.to_messages(records, commit_id)
        messages.write.save(
            format="kafka", mode="append", topic=self.name, **self._connection()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format("kafka").options(**self._connection())
        return self.from_messages(reader.load(subscribe=self.name, includeHeaders=True))

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format("kafka").options(**self._connection())
        messages = reader.load(
            subscribe=self.name, includeHeaders=True, startingOffsets=self.start
        )
        return self.from_messages(messages).drop(COMMIT_ID)
