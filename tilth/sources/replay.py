"""Replay stored records as a stream of ordered micro-batches.

A file stream does not pick up files in the order of their rows. Jobs with
order-dependent state therefore receive their history in slices: each slice is
one micro-batch of many files, and all its records precede those of the next.
Within a batch, the jobs sort the records by their ordering columns.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilth.functions.times import floor_to
from tilth.operators.joins import join_lookup
from tilth.operators.windows import with_stream_time
from tilth.sources.files import FileSource, batch_bytes
from tilth.storage import ManagedFolder, SharedPath, write_once

_SLICE_COLUMN = "replay_slice"

# Takes a DataFrame and a slice count, and adds the zero-based slice column.
Slicer = Callable[[DataFrame, int], DataFrame]


def slice_by_expression(expression: str) -> Slicer:
    """Slice by approximate quantiles of an integer SQL expression; equal values share a slice."""

    def assign_slices(rows: DataFrame, count: int) -> DataFrame:
        quantiles = [i / count for i in range(1, count)]
        bounds = (
            rows.agg(F.percentile_approx(F.expr(expression), quantiles)).first()[0]
            or []
        )
        bounds_below = F.filter(
            F.lit(bounds).cast("array<bigint>"),
            lambda bound: bound < F.expr(expression),
        )
        return rows.withColumn(_SLICE_COLUMN, F.size(bounds_below))

    return assign_slices


def slice_by_timestamp(timestamp_col: str) -> Slicer:
    """Slice by a timestamp column; records in the same second share a slice."""
    return slice_by_expression(f"unix_seconds({timestamp_col})")


def _get_partition_offset_ranges(rows: DataFrame) -> DataFrame:
    return rows.groupBy("log_partition").agg(
        F.min("log_offset").cast("decimal(20,0)").alias("_low"),
        F.max("log_offset").alias("_high"),
        F.count("*").alias("_rows"),
    )


def in_arrival_order(rows: DataFrame, count: int) -> DataFrame:
    """Split each log partition's offset range evenly, so all partitions advance together."""
    slice_index = F.expr(f"(log_offset - _low) * {count} DIV (_high - _low + 1)").alias(
        _SLICE_COLUMN
    )
    offset_ranges = _get_partition_offset_ranges(rows)
    return join_lookup(rows, offset_ranges, ["log_partition"]).select(
        *rows.columns, slice_index
    )


def in_position_order(rows: DataFrame, count: int) -> DataFrame:
    """Slice by log partition and then offset; a large partition spans several slices."""
    preceding_window = Window.orderBy("log_partition").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_ranges = _get_partition_offset_ranges(rows).withColumns(
        {
            "_before": F.sum("_rows").over(preceding_window),
            "_all": F.sum("_rows").over(Window.partitionBy()),
        }
    )
    position_sql = (
        "zeroifnull(_before) + (log_offset - _low) * _rows DIV (_high - _low + 1)"
    )
    slice_index = F.expr(f"({position_sql}) * {count} DIV _all").alias(_SLICE_COLUMN)
    return join_lookup(rows, offset_ranges, ["log_partition"]).select(
        *rows.columns, slice_index
    )


def _write_slices(sliced_df: DataFrame, folder: SharedPath) -> ManagedFolder | None:
    return write_once(
        folder,
        "slices",
        sliced_df.hint("rebalance", _SLICE_COLUMN)
        .write.partitionBy(_SLICE_COLUMN)
        .parquet,
    )


class Replay:
    """Replays a source through `stream`, one slice per iteration of `deliveries()`.

    The records are split into `parts`, and each part into enough slices to keep
    a batch within `batch_bytes`. A source that fits in a single slice is read in
    place; otherwise its `columns` are staged once in `workspace`. Reusing the
    workspace of an earlier replay resumes from the first unfinished slice.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: FileSource,
        slicer: Slicer,
        workspace: str,
        columns: Sequence[str] = ("*",),
        parts: int = 1,
    ):
        folder = SharedPath(spark, f"{workspace}/replay")
        self._saved = folder / "progress.json"
        self._copy = folder / "slices"
        self._own_copy: ManagedFolder | None = None

        source_bytes = SharedPath(spark, source.path).size_bytes()
        num_slices = parts * max(
            1, math.ceil(source_bytes / parts / batch_bytes(spark))
        )
        progress = self._saved.read_json({"slices": num_slices, "finished": 0})
        self._slices = progress["slices"]
        self._finished = progress["finished"]
        self._slices_per_part = self._slices // parts
        self._save_progress()

        if self._slices > 1:
            self._rows = source.read(spark).select(*columns)
            if not self._finished and not self._copy.exists():
                self._own_copy = _write_slices(slicer(self._rows, self._slices), folder)
            source = FileSource(f"{self._copy.location}/delivered/*", self._rows.schema)
        self.stream = replace(source, whole_backlog=True).stream(spark).select(*columns)

    def deliveries(self, part: int | None = None) -> Iterator[int]:
        """Deliver slices through `part` (default: all), marking each finished on the next step."""
        end = self._slices if part is None else (part + 1) * self._slices_per_part
        while self._finished < end:
            if self._slices > 1:
                self._deliver(self._finished)
            yield self._finished
            self._finished += 1
            self._save_progress()
        if self._finished == self._slices and self._own_copy is not None:
            self._own_copy.remove()

    def _save_progress(self) -> None:
        self._saved.write_json({"slices": self._slices, "finished": self._finished})

    def _deliver(self, index: int) -> None:
        pending = self._copy / f"{_SLICE_COLUMN}={index}"
        delivered = self._copy / f"delivered/{index}"
        if delivered.exists():
            return
        if not pending.exists():
            self._rows.limit(0).write.parquet(pending.location)
        pending.move_to(delivered)


def replay_by_stream_time(
    log_df: DataFrame, step_ms: int, workspace: str
) -> tuple[DataFrame, Iterator[int]]:
    """Return a stream of `log_df` and an iterator that feeds it by per-partition stream time.

    Batch boundaries depend only on the records, not on data size or the cluster.
    All partitions advance together in steps of `step_ms`, so the global watermark
    never drops a record that is on time in its own partition.
    """
    spark = log_df.sparkSession
    slice_start = floor_to("stream_time_ms", step_ms).alias(_SLICE_COLUMN)
    slices_dir = _write_slices(
        with_stream_time(log_df).select(*log_df.columns, slice_start),
        ManagedFolder(SharedPath(spark, workspace)),
    )

    def deliver_slices() -> Iterator[int]:
        for start in sorted(
            int(name.partition("=")[2])
            for name in slices_dir.names()
            if _SLICE_COLUMN in name
        ):
            (slices_dir / f"{_SLICE_COLUMN}={start}").move_to(
                slices_dir / f"delivered/{start}"
            )
            yield start
        slices_dir.remove()

    source = FileSource(
        f"{slices_dir.location}/delivered/*", log_df.schema, whole_backlog=True
    )
    return source.stream(spark), deliver_slices()
