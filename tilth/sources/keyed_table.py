"""A Parquet table that stores the latest version of each key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tilth.operators.keys import last_per_key
from tilth.schemas import record
from tilth.sources.files import replace_partitions, write_table
from tilth.storage import ManagedFolder, SharedPath

_BUCKET = "key_bucket"
_APPLIED = "_applied.json"
_WRITERS_PER_BUCKET = 16


@dataclass
class KeyedTable:
    """A table that keeps the row with the highest `version` for each `key`.

    Upserts are idempotent and order-independent. Rows are hashed into `buckets`
    partitions by `cluster_by`, a SQL expression over the key columns. An upsert
    rewrites only the affected partitions, so the expression should co-locate
    keys that change together, such as those from the same day. Concurrent
    writers are not supported.
    """

    path: str
    key: Sequence[str]
    version: Sequence[str]
    cluster_by: str
    buckets: int = 1024
    schema: StructType | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        schema = self.schema and record(self.schema, **{_BUCKET: LongType()})
        return spark.read.load(self.path, "parquet", schema).drop(_BUCKET)

    def upsert(self, changes: DataFrame) -> None:
        """Insert new keys and replace existing rows with newer versions."""
        self.schema = self.schema or changes.schema
        bucket = F.expr(
            f"pmod(xxhash64({self.cluster_by}), {self.buckets}) AS {_BUCKET}"
        )
        columns = (F.col(column.name).cast(column.dataType) for column in self.schema)
        changes = changes.select(*columns, bucket)
        table_dir = SharedPath(changes.sparkSession, self.path)
        if table_dir.exists():
            self._merge(table_dir, changes)
        else:
            self._replace_buckets(self._newest(changes))

    def _newest(self, rows: DataFrame) -> DataFrame:
        return last_per_key(rows, self.key, self.version)

    def _replace_buckets(self, rows: DataFrame) -> None:
        """Overwrite buckets, salting each across a few write tasks that Spark rebalances by size."""
        salt = F.pmod(F.xxhash64(*self.key), _WRITERS_PER_BUCKET)
        rebalanced_df = rows.withColumn("_writer", salt).hint(
            "rebalance", _BUCKET, "_writer"
        )
        replace_partitions(rebalanced_df.drop("_writer"), self.path, _BUCKET)

    def _merge(self, table_dir: SharedPath, changes: DataFrame) -> None:
        """Write the merged buckets to a staging directory, then overwrite the existing ones.

        A run that fails during the overwrite leaves its staged data behind. The
        next upsert merges that data as well, so no rows are lost.
        """
        reader = changes.sparkSession.read.schema(changes.schema)
        merges_dir = table_dir / "_merges"
        pending_dirs = [
            merges_dir / name
            for name in merges_dir.names()
            if not (merges_dir / name / _APPLIED).exists()
        ]
        for pending_dir in pending_dirs:
            changes = changes.unionByName(reader.parquet(pending_dir.location))

        affected_buckets = changes.agg(F.collect_set(_BUCKET)).first()[0]
        if affected_buckets:
            existing_df = reader.parquet(self.path).where(
                F.col(_BUCKET).isin(affected_buckets)
            )
            staging_dir = ManagedFolder(merges_dir)
            merged_df = write_table(
                self._newest(existing_df.unionByName(changes)), staging_dir.location
            )
            self._replace_buckets(merged_df)
            staging_dir.remove()
        for pending_dir in pending_dirs:
            (pending_dir / _APPLIED).write_json(True)
