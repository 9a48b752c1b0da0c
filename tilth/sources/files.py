"""Batch and streaming reads of externally produced files, and helpers for writing tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tilth.storage import SharedPath

BATCH_BYTES_SETTING = "spark.tilth.batchBytes"
BATCH_BYTES_PER_CORE = 512 << 20


def batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch size limit in bytes. The default scales with cluster parallelism."""
    limit = spark.conf.get(BATCH_BYTES_SETTING, None)
    return (
        int(limit)
        if limit
        else spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE
    )


@dataclass(frozen=True)
class FileSource:
    """A source backed by a file, directory or glob. If omitted, `schema` is inferred.

    A stream processes its backlog in bounded micro-batches with no row ordering
    guarantee. With `whole_backlog`, all available data is read in one batch.
    """

    path: str
    schema: StructType | None = None
    format: str = "parquet"
    whole_backlog: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.load(self.path, self.format, self.schema)

    def stream(self, spark: SparkSession) -> DataFrame:
        path = self.path
        if SharedPath(spark, path).is_file():
            # Spark only streams directories and globs; braces turn the file name into a glob.
            parent, separator, name = path.rpartition("/")
            path = f"{parent}{separator}{{{name}}}"
        rate_limits = (
            {} if self.whole_backlog else {"maxBytesPerTrigger": batch_bytes(spark)}
        )
        schema = self.schema or self.read(spark).schema
        return spark.readStream.load(path, self.format, schema, **rate_limits)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as a new Parquet table and return a DataFrame that reads from it."""
    rows.write.parquet(path)
    return FileSource(path, rows.schema).read(rows.sparkSession)


def replace_partitions(
    rows: DataFrame, path: str, partition: str, format: str = "parquet", **options: str
) -> None:
    """Write `rows` partitioned by `partition`, overwriting only the partitions they contain."""
    writer = rows.write.options(partitionOverwriteMode="dynamic", **options)
    writer.save(path, format, "overwrite", partition)
