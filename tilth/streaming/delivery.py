"""Write a stream of alerts to the document store, one document per alert."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tilth.operators.validation import required, validate_records
from tilth.schemas import ALERT, POSITION_COLUMNS
from tilth.sources.documents import DocumentStore
from tilth.sources.topics import Destination
from tilth.storage import materialize
from tilth.streaming.runner import Run, handle_validated_batch, start


def _as_documents(alerts: DataFrame) -> DataFrame:
    """Convert alerts to distinct documents, keyed by log position and `rule_no` if present."""
    id_columns = (
        [*POSITION_COLUMNS, "rule_no"]
        if "rule_no" in alerts.columns
        else POSITION_COLUMNS
    )
    doc_id = F.concat_ws(":", *id_columns).alias("doc_id")
    return alerts.select(
        doc_id, *POSITION_COLUMNS, *ALERT.names, "record_ts"
    ).distinct()


def _get_reserved_ids(stored_documents: DataFrame) -> DataFrame:
    """Return the ids unavailable to new documents: each stored document's id and log position."""
    ids = stored_documents.selectExpr(
        "explode(array(doc_id, log_partition || ':' || log_offset)) AS doc_id"
    )
    return ids.where("contains(doc_id, ':')")


def _get_max_offsets(positions: DataFrame) -> DataFrame:
    return positions.groupBy("log_partition").agg(
        F.max("log_offset").alias("log_offset")
    )


@dataclass
class _DocumentWriter:
    """Inserts alerts that are not yet in the store, while minimizing store reads.

    A run's first batch may be a retry, so it is deduplicated against the whole store.
    After that, the writer tracks a high-water mark per partition and checks a batch
    against the store only if it has an offset at or below that mark.
    """

    store: DocumentStore
    has_written: bool = False
    highest: DataFrame | None = None

    def insert(self, alerts: DataFrame, commit_id: str) -> None:
        documents = _as_documents(alerts)
        if not self.has_written or self._reaches_back(alerts):
            reserved_ids = _get_reserved_ids(
                self.store.read(alerts.sparkSession)
            ).distinct()
            documents = documents.join(reserved_ids, "doc_id", "left_anti")
        self.store.insert(documents)
        self.has_written = True

    def _reaches_back(self, alerts: DataFrame) -> bool:
        """Advance the high-water marks and return whether any offset is at or below its old mark."""
        previous_max_offsets = self.highest
        if previous_max_offsets is None:
            reserved_positions = _get_reserved_ids(
                self.store.read(alerts.sparkSession)
            ).selectExpr(
                "try_cast(split_part(doc_id, ':', 1) AS BIGINT) AS log_partition",
                "try_cast(split_part(doc_id, ':', 2) AS BIGINT) AS log_offset",
            )
            previous_max_offsets = materialize(_get_max_offsets(reserved_positions))
        self.highest = materialize(
            _get_max_offsets(
                previous_max_offsets.union(alerts.select(*POSITION_COLUMNS))
            )
        )
        min_offsets = alerts.groupBy("log_partition").agg(
            F.min("log_offset").alias("lowest")
        )
        return (
            not min_offsets.join(previous_max_offsets, "log_partition")
            .where("lowest <= log_offset")
            .isEmpty()
        )


def start_document_writer(
    alerts: DataFrame, store: DocumentStore, quarantine: Destination | None, run: Run
) -> StreamingQuery:
    """Store each complete alert exactly once, despite redeliveries and batch retries.

    An alert is skipped if a stored document has the same id or log position.
    """
    writer = _DocumentWriter(store)

    def process_batch(batch: DataFrame, commit_id: str) -> None:
        handle_validated_batch(
            validate_records(batch, required(*ALERT.names)),
            writer.insert,
            quarantine,
            commit_id,
        )

    return start(alerts, process_batch, run)
