"""State tables that a job persists between micro-batches.

Spark's custom stateful operators send all records for a key to one task. Jobs
with order-dependent logic and potentially skewed keys instead run the batch
operators, which split hot keys, on each micro-batch. They store the state for
the next batch in a small Parquet table next to their checkpoint.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tilth.schemas import record
from tilth.sources.topics import COMMIT_ID
from tilth.storage import ManagedFolder, SharedPath, write_once

_VERSION_PREFIX = "after-"
_DAY = "epoch_day"


class VersionedStateTable:
    """A state table with one version per commit, so a retried batch starts from the same state."""

    def __init__(self, path: str):
        self.path = path
        self._saved_in_this_run: list[ManagedFolder] = []

    def before(
        self, spark: SparkSession, commit_id: str, schema: StructType | str
    ) -> DataFrame | None:
        """Return the latest state saved before `commit_id`, or None for the first batch."""
        names = SharedPath(spark, self.path).names()
        prior_versions = [
            name
            for name in names
            if _VERSION_PREFIX < name < _VERSION_PREFIX + commit_id
        ]
        return (
            spark.read.schema(schema).parquet(f"{self.path}/{prior_versions[-1]}")
            if prior_versions
            else None
        )

    def save(self, rows: DataFrame, commit_id: str) -> None:
        """Save the state as of `commit_id`, and delete this run's versions that no retry needs."""
        folder = SharedPath(rows.sparkSession, self.path)
        version = write_once(folder, _VERSION_PREFIX + commit_id, rows.write.parquet)
        if version is not None:
            self._saved_in_this_run.append(version)
        while len(self._saved_in_this_run) > 2:
            self._saved_in_this_run.pop(0).remove()


@dataclass(frozen=True)
class DailyPartitionedHistory:
    """Rarely accessed history, partitioned by UTC day so a job reads only the days it needs."""

    path: str

    def append(
        self,
        rows: DataFrame,
        day_col: Column,
        commit_id: str,
        days: Collection[int] = (),
    ) -> None:
        """Append rows to their day partitions, skipping any that already contain this commit.

        The commit is also recorded for each of `days`, even if it has no rows for them.
        """
        folder = SharedPath(rows.sparkSession, self.path)
        staging_dir = ManagedFolder(folder / "_drafts")
        rows.withColumn(_DAY, day_col).write.partitionBy(_DAY).parquet(
            staging_dir.location
        )
        for day in {
            *days,
            *DailyPartitionedHistory(staging_dir.location).days(rows.sparkSession),
        }:
            staged_partition = staging_dir / f"{_DAY}={day}"
            target = folder / f"{_DAY}={day}/{COMMIT_ID}={commit_id}"
            if not target.exists():
                staged_partition.make_folder()
                staged_partition.move_to(target)
        staging_dir.remove()

    def days(self, spark: SparkSession) -> list[int]:
        names = SharedPath(spark, self.path).names()
        return [int(name.partition("=")[2]) for name in names if name.startswith(_DAY)]

    def read(
        self, spark: SparkSession, days: Collection[int], schema: StructType
    ) -> DataFrame | None:
        """Return the rows for `days` with their commit IDs, or None if no such partition exists."""
        partition_paths = [
            f"{self.path}/{_DAY}={day}" for day in set(days) & set(self.days(spark))
        ]
        if not partition_paths:
            return None
        reader = spark.read.schema(record(schema, **{COMMIT_ID: StringType()}))
        return reader.option("basePath", self.path).parquet(*partition_paths).drop(_DAY)

    def before(
        self,
        spark: SparkSession,
        commit_id: str,
        days: Collection[int],
        schema: StructType,
    ) -> DataFrame | None:
        """Like `read`, but only for commits before `commit_id`, so a retry ignores its own rows."""
        df = self.read(spark, days, schema)
        return None if df is None else df.where(F.col(COMMIT_ID) < commit_id)


def union_with_state(rows: DataFrame, state_df: DataFrame | None) -> DataFrame:
    """Union `rows` with the state rows, if any, filling missing columns with null."""
    return (
        rows
        if state_df is None
        else rows.unionByName(state_df, allowMissingColumns=True)
    )
