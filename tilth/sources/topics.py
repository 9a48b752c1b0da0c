"""Topics: append-only streams of keyed records that connect one job to the next."""

import hashlib
import re
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tilth.schemas import FRAME_DIAGNOSTICS, record
from tilth.storage import ManagedFolder, SharedPath, write_once

COMMIT_ID = "commit_id"


class Destination(Protocol):
    def publish(self, records: DataFrame, commit_id: str) -> None:
        """Append one batch. Commit IDs increase with each batch, and a retry reuses its ID."""


class Topic(Destination, Protocol):
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records published so far, each with its `commit_id`."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a streaming DataFrame."""


@dataclass
class FileTopic:
    """A topic on shared storage, with exactly-once delivery.

    Each commit is published atomically as one folder, and duplicate commits are
    discarded. If `schema` is omitted, it is inferred from the published or stored
    records. Records that were not decoded from frames may omit the
    `FRAME_DIAGNOSTICS` columns, which are then read as null.
    """

    path: str
    schema: StructType | None = None
    format: str = "parquet"

    def publish(self, records: DataFrame, commit_id: str) -> None:
        if self.schema is None:
            self.schema = records.drop(COMMIT_ID).schema
        missing_cols = set(FRAME_DIAGNOSTICS.names) - set(records.columns)
        output_df = records.select(
            *(name for name in self.schema.names if name not in missing_cols)
        )
        writer = output_df.write.format(self.format)
        folder = SharedPath(records.sparkSession, self.path)
        write_once(folder, f"{COMMIT_ID}={commit_id}", writer.save)

    def read(self, spark: SparkSession) -> DataFrame:
        SharedPath(spark, self.path).make_folder()
        schema = self.schema and record(self.schema, **{COMMIT_ID: StringType()})
        return spark.read.load(self.path, self.format, schema)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic. Each micro-batch reads whole commits, preserving commit order."""
        schema = self.read(spark).drop(COMMIT_ID).schema
        return spark.readStream.load(
            self.path, self.format, schema, recursiveFileLookup=True
        )


@dataclass(frozen=True)
class TopicFolder:
    """File topics under one root, with records routed by their `topic` column.

    A topic name that is safe on every file system is used as the folder name.
    Any other name, such as an empty, long or mixed-case one, is replaced by its hash.
    """

    root: str

    _SAFE_NAME = "[a-z][a-z0-9._-]{0,100}[a-z0-9]"

    def topic(self, name: str, schema: StructType | None = None) -> FileTopic:
        if not re.fullmatch(self._SAFE_NAME, name):
            name = "sha256-" + hashlib.sha256(name.encode()).hexdigest()
        return FileTopic(f"{self.root}/{name}", schema)

    def publish(self, records: DataFrame, commit_id: str) -> None:
        """Stage all topics in one pass, then commit them one by one."""
        folder_name = F.when(
            F.col("topic").rlike(rf"\A{self._SAFE_NAME}\z"), F.col("topic")
        ).otherwise(F.concat(F.lit("sha256-"), F.sha2("topic", 256)))
        root = SharedPath(records.sparkSession, self.root)
        staging_dir = ManagedFolder(root / "_drafts")
        records.withColumn("_folder", folder_name).write.partitionBy("_folder").parquet(
            staging_dir.location
        )
        for name in staging_dir.names():
            if name.startswith("_folder="):
                target = (
                    root / name.removeprefix("_folder=") / f"{COMMIT_ID}={commit_id}"
                )
                if not target.exists():
                    (staging_dir / name).move_to(target)
        staging_dir.remove()

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the records of all topics into one DataFrame."""
        return spark.read.load(self.root, "parquet", schema, recursiveFileLookup=True)
