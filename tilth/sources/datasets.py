"""The farm's datasets, each a Parquet file or directory at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StringType, StructType, TimestampType

from tilth import schemas
from tilth.schemas import LOG, record
from tilth.sources.files import FileSource

DATASETS = {
    "sensor_telemetry": record(LOG, schemas.READING),
    "telemetry_frames": record(LOG, frame_bytes=BinaryType()),
    "alert_log": record(LOG, schemas.ALERT),
    "alert_documents": schemas.ALERT_DOCUMENT,
    "raw_transactions": record(LOG, schemas.RAW_SALE),
    "sales_transactions": schemas.STORED_SALE,
    "polled_records": record(
        topic=StringType(), polled_at=TimestampType(), payload=schemas.STORED_SALE
    ),
    "sales_feed": record(LOG, schemas.PUBLISHED_SALE),
    # This log has a single partition, so it has no `log_partition` column.
    "summary_changelog": record(StructType(LOG.fields[1:]), schemas.SUMMARY),
}


def get_dataset_source(
    data_dir: str, name: str, *, schema_from_data: bool = False
) -> FileSource:
    """Return a dataset's source, using its declared schema or inferring one from its files."""
    path = f"{str(data_dir).rstrip('/')}/{name}.parquet"
    return FileSource(path, None if schema_from_data else DATASETS[name])


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return get_dataset_source(data_dir, name).read(spark)


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return get_dataset_source(data_dir, name).stream(spark)
