"""Jobs that republish a log: re-keyed, deduplicated, reordered or from a given start position."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tilth.functions.text import quote_identifier
from tilth.operators.joins import join_lookup
from tilth.operators.transforms import KeyBy
from tilth.operators.validation import required, validate_records
from tilth.schemas import POSITION_COLUMNS
from tilth.sources.files import FileSource
from tilth.sources.topics import Destination, FileTopic
from tilth.storage import materialize, write_if_absent
from tilth.streaming.carry import VersionedStateTable, union_with_state
from tilth.streaming.runner import (
    LARGE_STATE_SETTINGS,
    Run,
    handle_validated_batch,
    start,
    start_stateful,
)


def start_rekeying(
    records: DataFrame,
    field: str,
    destination: Destination,
    quarantine: Destination | None,
    run: Run,
) -> StreamingQuery:
    """Republish records keyed by the required `field`, keeping the old key in `previous_key`."""

    def publish(valid_records: DataFrame, commit_id: str) -> None:
        with_previous_key = valid_records.withColumn(
            "previous_key", F.col("record_key")
        )
        destination.publish(KeyBy(field)(with_previous_key), commit_id)

    def process_batch(batch: DataFrame, commit_id: str) -> None:
        handle_validated_batch(
            validate_records(batch, required(field)), publish, quarantine, commit_id
        )

    return start(records, process_batch, run)


def start_first_record_per_key(
    records: DataFrame,
    key_columns: Sequence[str],
    batch_handler: Callable[[DataFrame, str], None],
    run: Run,
) -> StreamingQuery:
    """Deduplicate by key, keeping the lowest log position in the first batch containing the key.

    Records with a null key column cannot be matched and all pass through. The state holds
    keys and positions, not full records: an aggregation emits each new key's first position,
    which is unioned with the batch and used to filter it. `dropDuplicates` would keep an
    arbitrary record from the batch, and shuffle all duplicates of a key to one task.
    """
    has_key = F.expr(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in key_columns)
    )
    first_positions = (
        records.where(has_key)
        .withColumn("_batch_time", F.current_timestamp())
        .groupBy(*key_columns)
        .agg(
            F.min(F.struct(*POSITION_COLUMNS)).alias("_first"),
            (F.min("_batch_time") == F.max("_batch_time")).alias("_is_pick"),
        )
        .where("_is_pick")
        .select("_first.*", "_is_pick")
    )

    def deduplicate_batch(batch: DataFrame, commit_id: str) -> None:
        # Evaluate the whole batch exactly once, since that commits the aggregation state.
        batch = materialize(batch)
        incoming = batch.where("_is_pick IS NULL").select(*records.columns)
        first_records = incoming.join(
            batch.where("_is_pick"), list(POSITION_COLUMNS), "left_semi"
        ).distinct()
        batch_handler(incoming.where(~has_key).unionByName(first_records), commit_id)

    combined = records.unionByName(first_positions, allowMissingColumns=True)
    return start_stateful(
        combined, deduplicate_batch, run, settings=LARGE_STATE_SETTINGS
    )


def start_deduplication(
    records: DataFrame, key_columns: Sequence[str], destination: Destination, run: Run
) -> StreamingQuery:
    """Publish only the first record for each key, no matter how late its duplicates arrive."""
    return start_first_record_per_key(records, key_columns, destination.publish, run)


def start_reordering(
    records: DataFrame, destination: Destination, run: Run, delay_ms: int
) -> StreamingQuery:
    """Republish a live log in commits ordered by `record_ts`, for jobs that need ordered input.

    A record is buffered until the maximum event time is more than `delay_ms` past it.
    Records that arrive later than that are published immediately. Future timestamps
    advance the maximum event time only as far as the current time.
    """
    with_event_time = records.withColumn(
        "_reached_ms", F.unix_millis(F.least("record_ts", F.current_timestamp()))
    )
    buffer_table = VersionedStateTable(f"{run.checkpoint}/waiting")

    def process_batch(batch: DataFrame, commit_id: str) -> None:
        pending = union_with_state(
            batch,
            buffer_table.before(batch.sparkSession, commit_id, with_event_time.schema),
        )
        max_event_time_ms = pending.agg(F.max("_reached_ms")).first()[0]
        is_due = F.unix_millis("record_ts") + delay_ms < max_event_time_ms
        destination.publish(pending.where(is_due).drop("_reached_ms"), commit_id)
        buffer_table.save(pending.where(~is_due), commit_id)

    return start(with_event_time, process_batch, run)


def start_offsets(log: DataFrame, start_at: str, now: datetime) -> DataFrame:
    """Return each log partition's starting offset for a consumer that first starts at `now`.

    'earliest' is the lowest offset. 'latest' is the first record published at
    or after `now`, or the end of the partition if there is none yet.
    """
    if start_at == "earliest":
        offset = F.min("log_offset")
    elif start_at == "latest":
        first_new_offset = F.min(F.when(F.col("record_ts") >= now, F.col("log_offset")))
        offset = F.coalesce(first_new_offset, F.max("log_offset") + 1)
    else:
        raise ValueError(
            f"a start position is 'earliest' or 'latest', not {start_at!r}"
        )
    return log.groupBy("log_partition").agg(offset.alias("start_offset"))


def start_consumer(
    spark: SparkSession,
    log: FileSource | FileTopic,
    destination: Destination,
    run: Run,
    start_at: str = "earliest",
    now: datetime | None = None,
) -> StreamingQuery:
    """Republish a log's records from a start position, each with its partition's `start_offset`.

    The offsets are checkpointed on the first run, and restarts ignore
    `start_at`. Partitions added later are read from the beginning.
    """
    offsets_path = f"{run.checkpoint}/start_offsets"
    offsets = start_offsets(log.read(spark), start_at, now or datetime.now(UTC))
    write_if_absent(spark, offsets_path, offsets.write.parquet)
    saved_offsets = FileSource(offsets_path, offsets.schema).read(spark)

    def process_batch(batch: DataFrame, commit_id: str) -> None:
        with_start_offset = join_lookup(batch, saved_offsets, ["log_partition"], "left")
        destination.publish(
            with_start_offset.where("coalesce(log_offset >= start_offset, true)"),
            commit_id,
        )

    return start(log.stream(spark), process_batch, run)
