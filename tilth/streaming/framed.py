"""Jobs that read or write framed binary records in the `frame_bytes` column."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructType

from tilth.operators.frames import encode_frame, widen_reader_schema, read_frames
from tilth.schemas import (
    FRAME_DIAGNOSTICS,
    LOG,
    POSITION_COLUMNS,
    STORED_SALE,
    SUMMARY,
    SUMMARY_SCHEMA_ID,
    record,
)
from tilth.sources.keyed_table import KeyedTable
from tilth.sources.topics import Destination
from tilth.storage import materialize
from tilth.streaming.runner import Run, start
from tilth.streaming.summary import SalesSummaryJob

# Consecutive offsets arrive together, so keyed tables are bucketed by offset range.
_OFFSETS_PER_BUCKET = 1 << 22


@dataclass(frozen=True)
class FramedDestination:
    """Publishes each record as its `record_key` and a frame encoded with the `layout` schema."""

    destination: Destination
    layout: StructType
    schema_id: int

    def publish(self, records: DataFrame, commit_id: str) -> None:
        frame = encode_frame(self.layout, self.schema_id).alias("frame_bytes")
        self.destination.publish(records.select("record_key", frame), commit_id)


def start_framed_summary(
    frames: DataFrame,
    writer_schemas: Mapping[int, StructType],
    summary: Destination,
    quarantine: Destination | None,
    run: Run,
) -> StreamingQuery:
    """Run `SalesSummaryJob` on framed sales and publish framed totals.

    Each sale's field order and decimal scale come from its schema in `writer_schemas`.
    Frames that cannot be decoded are quarantined with their status and bytes.
    """
    sales = read_frames(
        frames,
        "frame_bytes",
        writer_schemas,
        widen_reader_schema(STORED_SALE, writer_schemas),
    )
    framed_destination = FramedDestination(summary, SUMMARY, SUMMARY_SCHEMA_ID)
    return SalesSummaryJob(framed_destination, quarantine, run).start(sales)


class FrameIngestor:
    """Decodes frames into a table and quarantines failures for later replay.

    Both tables hold one row per log position, with the frame's replay count in `replays`.
    Writes are idempotent, so an interrupted load or replay can be rerun. A replay must
    not run concurrently with the load.
    """

    def __init__(self, table_path: str, quarantine_path: str, payload: StructType):
        def build_keyed_table(path: str, fields: StructType) -> KeyedTable:
            schema = record(LOG, fields, replays=IntegerType())
            bucket_expr = f"log_partition, log_offset DIV {_OFFSETS_PER_BUCKET}"
            return KeyedTable(
                path, POSITION_COLUMNS, ["replays"], bucket_expr, schema=schema
            )

        self._payload = payload
        self._table = build_keyed_table(table_path, payload)
        self._quarantine = build_keyed_table(quarantine_path, FRAME_DIAGNOSTICS)

    def records(self, spark: SparkSession) -> DataFrame:
        return self._table.read(spark)

    def quarantined(self, spark: SparkSession) -> DataFrame:
        return self._quarantine.read(spark).where("frame_status IS NOT NULL")

    def _admit(
        self, frames: DataFrame, writer_schemas: Mapping[int, StructType]
    ) -> DataFrame:
        """Upsert the successfully decoded frames and return the decode results for all frames."""
        decode_results = materialize(
            read_frames(frames, "frame_bytes", writer_schemas, self._payload)
        )
        self._table.upsert(decode_results.where("frame_status IS NULL"))
        return decode_results

    def start(
        self, frames: DataFrame, writer_schemas: Mapping[int, StructType], run: Run
    ) -> StreamingQuery:
        """Load a stream of frames using the currently known writer schemas."""

        def process_batch(batch: DataFrame, _: str) -> None:
            self._quarantine.upsert(
                self._admit(batch, writer_schemas).where("frame_status IS NOT NULL")
            )

        return start(frames.withColumn("replays", F.lit(0)), process_batch, run)

    def replay(
        self, spark: SparkSession, writer_schemas: Mapping[int, StructType]
    ) -> None:
        """Reprocess quarantined frames, clearing each only after its record is in the table."""
        frames = self.quarantined(spark).drop("frame_status")
        self._quarantine.upsert(
            self._admit(
                frames.withColumn("replays", F.col("replays") + 1), writer_schemas
            )
        )
