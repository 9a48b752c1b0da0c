"""Document store for alerts."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tilth.schemas import ALERT_DOCUMENT, record
from tilth.storage import SharedPath


@dataclass(frozen=True)
class DocumentStore:
    """An alert document store, backed by JSON Lines files under `path` by default.

    For a document database, omit `path`, set `format` and `options` for its Spark
    connector, and set `id_field`. If present, `record_ts` is stored as epoch
    microseconds, which any backend can represent without losing precision.
    """

    path: str | None = None
    format: str = "json"
    id_field: str = "doc_id"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        if self.path is not None:
            SharedPath(spark, self.path).make_folder()
        fields = StructType(
            [StructField(self.id_field, StringType()), *ALERT_DOCUMENT.fields[1:]]
        )
        schema = record(fields, record_us=LongType())
        documents = spark.read.load(self.path, self.format, schema, **self.options)
        return documents.withColumnRenamed(self.id_field, "doc_id").select(
            *ALERT_DOCUMENT.names, F.timestamp_micros("record_us").alias("record_ts")
        )

    def insert(self, documents: DataFrame) -> None:
        ts_exprs = (
            ["unix_micros(record_ts) AS record_us"]
            if "record_ts" in documents.columns
            else []
        )
        projected_df = documents.selectExpr(*ALERT_DOCUMENT.names, *ts_exprs)
        output_df = projected_df.withColumnRenamed("doc_id", self.id_field)
        output_df.write.save(self.path, self.format, "append", **self.options)
