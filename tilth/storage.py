"""Shared storage utilities: job workspaces, lineage truncation and small metadata files.

Paths use the Hadoop FileSystem API, so they can point to any storage that the
cluster can reach. Like Spark's own streaming checkpoints, publishing requires
the file system to support atomic renames.
"""

import atexit
import json
import logging
import shutil
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

_log = logging.getLogger(__name__)


class SharedPath:
    """A file or folder on storage that all executors can reach."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._path = self._java("org.apache.hadoop.fs.Path")(location)
        self._store = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.location}/{name}")

    def _java(self, name: str) -> Any:
        return getattr(self.spark._jvm, name)

    def uri(self) -> str:
        """Return the fully qualified URI, for readers other than Spark."""
        return self._store.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._store.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._store.getFileStatus(self._path).isFile()

    def make_folder(self) -> None:
        self._store.mkdirs(self._path)

    def size_bytes(self) -> int:
        return self._store.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._store.listStatus(self._path)
        )

    def move_to(self, target: "SharedPath") -> None:
        """Rename to a path that does not exist yet."""
        self._store.mkdirs(target._path.getParent())
        if target.exists() or not self._store.rename(self._path, target._path):
            raise OSError(f"cannot move {self.location} to {target.location}")

    def read_json(self, default: Any = None) -> Any:
        """Read a small JSON file, or return `default` if it does not exist."""
        if not self.exists():
            return default
        stream = self._store.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        """Write a small JSON file atomically, so readers never see a partial write."""
        temp_file = SharedPath(self.spark, f"{self.location}.{uuid.uuid4().hex}.tmp")
        stream = self._store.create(temp_file._path)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
        rename_options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        self._java("org.apache.hadoop.fs.FileUtil").rename(
            self._store, temp_file._path, self._path, rename_options
        )


class ManagedFolder(SharedPath):
    """A folder created by the current run; the only kind of path the library deletes."""

    def __init__(self, parent: SharedPath):
        super().__init__(parent.spark, f"{parent.location}/{uuid.uuid4().hex}")

    def move_to(self, target: SharedPath) -> None:
        super().move_to(target)
        self.location, self._path = target.location, target._path

    def remove(self) -> None:
        self._store.delete(self._path, True)


def write_once(
    parent: SharedPath, name: str, write_fn: Callable[[str], None]
) -> ManagedFolder | None:
    """Write the folder `name` atomically, unless an earlier attempt already committed it.

    `write_fn` always runs, because Spark commits the state of a streaming operator
    only when its output is consumed. Returns the new folder, or None if it existed.
    """
    staging_dir = ManagedFolder(parent / "_drafts")
    write_fn(staging_dir.location)
    target = parent / name
    if target.exists():
        _log.info("%s was written by an earlier attempt and is kept", target.location)
        staging_dir.remove()
        return None
    staging_dir.move_to(target)
    return staging_dir


def write_if_absent(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Write the folder `path` atomically on a job's first start; restarts leave it unchanged."""
    if not SharedPath(spark, path).exists():
        parent, _, name = path.rpartition("/")
        write_once(SharedPath(spark, parent), name, write_fn)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names in `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then gets a temporary folder,
    which lasts as long as the process.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if root is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="tilth-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if current_dir is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def create_workspace(spark: SparkSession, label: str) -> str:
    """Return a unique shared path for the tables, topics and checkpoints of one job run."""
    return f"{get_checkpoint_root(spark)}/tilth/{label}-{uuid.uuid4().hex}"


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the Spark optimizer's size estimate for `rows`."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage so the result survives executor loss."""
    spark = rows.sparkSession
    get_checkpoint_root(spark)
    checkpointed_df = rows.checkpoint()
    if estimate_size_bytes(checkpointed_df) <= sys.maxsize:
        return checkpointed_df
    # A checkpoint keeps its plan's size estimate, and joins multiply estimates. In a loop the digit
    # count would double every iteration, so rebuild the DataFrame to reset an inflated estimate.
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            checkpointed_df._jdf.rdd(), checkpointed_df._jdf.schema()
        ),
        spark,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
