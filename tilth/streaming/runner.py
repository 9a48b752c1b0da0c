"""Helpers for starting, awaiting and stopping streaming queries."""

import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from threading import Event, Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tilth.operators.validation import ValidationResult
from tilth.session import run_concurrently
from tilth.sources.replay import Replay
from tilth.sources.topics import Destination
from tilth.storage import SharedPath

# Use RocksDB for operators whose state grows with the data, to keep it on disk and off the heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Let AQE coalesce the partitions of small cached batches, which reduces tasks and output files.
_BATCH_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SETTINGS_LOCK = Lock()
_POLL_INTERVAL_SECONDS = 0.2


@dataclass(frozen=True)
class Run:
    """Checkpoint location and trigger configuration for a streaming job.

    With a trigger `interval` such as "2 seconds", the job runs until it is stopped.
    Without one, it processes all available data and terminates. For jobs that use
    Spark's state store, `state_partitions` is fixed when the job first starts.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def stage(self, name: str) -> "Run":
        """Return a copy for one pipeline stage, with its own checkpoint subdirectory."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


def make_commit_id_factory(
    spark: SparkSession, checkpoint: str
) -> Callable[[int], str]:
    """Return a function that maps batch IDs to commit IDs that are stable across restarts.

    Commit IDs are prefixed with the time the job first started. If the job is
    restarted with a new checkpoint, its commits therefore sort after the
    previous run's commits instead of being treated as retries of them.
    """
    producer_path = SharedPath(spark, f"{checkpoint}/producer.json")
    producer_id = producer_path.read_json()
    if producer_id is None:
        producer_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        producer_path.write_json(producer_id)
    return lambda batch_id: f"{producer_id}-{batch_id:012d}"


@contextmanager
def _query_settings(
    spark: SparkSession, defaults: Mapping[str, str], run: Run
) -> Iterator[None]:
    """Temporarily apply the run's settings and any unset `defaults` for a new query to inherit."""
    overrides = {
        key: defaults[key] for key in defaults if spark.conf.get(key, None) is None
    }
    if run.state_partitions:
        overrides[_SHUFFLE_PARTITIONS_KEY] = str(run.state_partitions)
    original_values = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    run: Run,
    mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that calls `handler(batch_df, commit_id)` for each micro-batch.

    A failed batch is retried on restart. The checkpoint path is used as the query
    name in Spark's progress reports. `settings` apply only to this query and do
    not override values already set on the session.
    """
    spark = stream_df.sparkSession
    to_commit_id = make_commit_id_factory(spark, run.checkpoint)
    trigger = (
        {"processingTime": run.interval} if run.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.trigger(**trigger)
        .outputMode(mode)
        .queryName(run.checkpoint)
    )
    with _SETTINGS_LOCK, _query_settings(
        spark, {**_BATCH_SETTINGS, **(settings or {})}, run
    ):
        writer.foreachBatch(
            lambda batch_df, batch_id: handler(batch_df, to_commit_id(batch_id))
        )
        return writer.start(checkpointLocation=f"{run.checkpoint}/query")


def start_stateful(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    run: Run,
    mode: str = "update",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that aggregates in Spark's state store. See `start`.

    Unless the run or the session sets the number of state partitions, a fixed-size
    cluster uses one per core, and a cluster with dynamic allocation uses Spark's default.
    """
    sc = stream_df.sparkSession.sparkContext
    if sc.getConf().get("spark.dynamicAllocation.enabled", "false").lower() != "true":
        settings = {
            _SHUFFLE_PARTITIONS_KEY: str(sc.defaultParallelism),
            **(settings or {}),
        }
    return start(stream_df, handler, run, mode, settings)


def finish(query: StreamingQuery) -> None:
    """Wait for a query to terminate, and stop it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def wait_for_input(query: StreamingQuery) -> None:
    """Block until a running query has processed all data currently in its source."""
    # The first call can return early because of a source poll that was already in progress.
    query.processAllAvailable()
    query.processAllAvailable()


def stop_after_batch(query: StreamingQuery, patience_seconds: float = 60) -> None:
    """Stop a query after its current batch. If the wait times out, the batch reruns on restart."""
    deadline = time.monotonic() + patience_seconds

    def get_last_batch_id() -> int | None:
        return (query.lastProgress or {}).get("batchId")

    initial_id = get_last_batch_id()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_last_batch_id() == initial_id
    ):
        if time.monotonic() > deadline:
            break
        time.sleep(_POLL_INTERVAL_SECONDS)
    query.stop()


def stop_after_first_batch(query: StreamingQuery) -> None:
    """Stop a newly started query after one batch, leaving remaining input for the next run."""
    try:
        while query.lastProgress is None and not query.awaitTermination(
            _POLL_INTERVAL_SECONDS
        ):
            continue
    finally:
        query.stop()


def run_until(
    stop_event: Event, *query_factories: Callable[[], StreamingQuery]
) -> None:
    """Run queries concurrently until `stop_event` is set, one fails or all end, then stop them."""
    with ExitStack() as stack:
        queries = []
        for start_query in query_factories:
            queries.append(start_query())
            stack.callback(stop_after_batch, queries[-1])
        while queries and not stop_event.wait(_POLL_INTERVAL_SECONDS):
            for terminated_query in [query for query in queries if not query.isActive]:
                finish(terminated_query)
                queries.remove(terminated_query)


def run_replay(
    replay: Replay,
    start_job: Callable[[DataFrame], StreamingQuery],
    part: int | None = None,
) -> None:
    """Run a job over all or part of a replay, restarting it for each delivered slice."""
    for _ in replay.deliveries(part):
        finish(start_job(replay.stream))


def handle_validated_batch(
    validation_result: ValidationResult,
    handler: Callable[[DataFrame, str], None],
    quarantine: Destination | None,
    commit_id: str,
) -> None:
    """Process a batch's valid records and concurrently quarantine the invalid ones.

    If `quarantine` is None, validation is strict: any invalid record fails the
    batch before anything is written.
    """
    if quarantine is None:
        handler(validation_result.strict(), commit_id)
    else:
        run_concurrently(
            validation_result.clean.sparkSession,
            lambda: handler(validation_result.clean, commit_id),
            lambda: quarantine.publish(validation_result.faulty, commit_id),
        )
