"""Insert a stream of records into a relational table, enforcing the table's constraints."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tilth.operators.primary_keys import mark_key_conflicts
from tilth.operators.validation import ValidationResult, build_error, validate_records
from tilth.schemas import POSITION_COLUMNS
from tilth.sources.tables import Stamps, Table
from tilth.sources.topics import Destination
from tilth.storage import cached
from tilth.streaming.runner import Run, start

# Primary key conflict reasons: a replay of the existing row, or a different sale with its key.
KEY_FAULTS = ("replayed_key", "duplicate_key")

# Callback invoked with a batch's timestamp range and commit id after its rows are written.
Listener = Callable[[SparkSession, Stamps, str], object]


def load_batch(
    batch: DataFrame,
    table: Table,
    quarantine: Destination | None,
    commit_id: str,
    listener: Listener | None = None,
) -> None:
    """Append valid records with no primary key conflict, using `record_ts` as the insert time.

    Rejected records are quarantined unchanged, with their errors. The quarantine
    is committed before any row is appended, so a retry keeps the first attempt's
    results and skips the keys already written. Without a quarantine, any rejection
    other than a harmless replay fails the batch.
    """
    definition = table.definition
    key_columns = list(definition.primary_key)
    valid_records, invalid_records = validate_records(batch, definition.checks())
    rows = valid_records.select(
        *POSITION_COLUMNS,
        *definition.conformed_columns("record_ts"),
        F.struct("*").alias("_record")
    )
    time_range = Stamps.of(rows, definition.stamp)
    with cached(
        mark_key_conflicts(rows, table.rivals_of(rows, time_range), key_columns)
    ) as checked_rows:
        rejected = checked_rows.where(
            "held_by IS NOT NULL" if quarantine else "NOT is_replay"
        )
        reason = F.when(F.col("is_replay"), KEY_FAULTS[0]).otherwise(KEY_FAULTS[1])
        errors = F.array(build_error(", ".join(key_columns), reason)).alias("faults")
        result = ValidationResult(
            clean=checked_rows.where("held_by IS NULL"),
            faulty=invalid_records.unionByName(rejected.select("_record.*", errors)),
        )
        if quarantine is None:
            result.strict()
        else:
            quarantine.publish(result.faulty, commit_id)
        table.append(result.clean)
    if listener and time_range:
        listener(batch.sparkSession, time_range, commit_id)


def start_table_loader(
    records: DataFrame,
    table: Table,
    quarantine: Destination | None,
    run: Run,
    listener: Listener | None = None,
) -> StreamingQuery:
    """Create the table if it does not exist and load the stream into it; see `load_batch`."""
    table.create_if_absent(records.sparkSession)

    def process_batch(batch: DataFrame, commit_id: str) -> None:
        load_batch(batch, table, quarantine, commit_id, listener)

    return start(records, process_batch, run)
