"""Tests for exactly-once delivery: jobs must not lose or duplicate records on crash recovery."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from threading import Event

import pytest

from tests.helpers import (
    SimulatedCrash,
    CrashAfterWrite,
    StreamInputDir,
    at,
    expect_crash,
    frame,
    collect_sorted_tuples,
)
from tilth.analytics.alert_store import apply_repairs, plan_repairs
from tilth.flows import DeliveryMismatch, SensorFlow
from tilth.plans.records import dedupe_sales_stream
from tilth.schemas import ALERT, POSITION_COLUMNS, RAW_SALE, READING, STORED_SALE
from tilth.sources.datasets import read_dataset
from tilth.sources.documents import DocumentStore
from tilth.sources.tables import ParquetTable, Stamps
from tilth.sources.topics import FileTopic
from tilth.storage import materialize
from tilth.streaming import relay
from tilth.streaming.delivery import start_document_writer
from tilth.streaming.loader import start_table_loader
from tilth.streaming.poller import POLLED_SALE, TablePoller
from tilth.streaming.publisher import TablePublisher
from tilth.streaming.runner import finish

HOT_AND_DRY = dict(zip(READING.names, ["sensor_001", 0, 36.0, 10.0, 50.0]))
SAMPLE_ALERT = dict(zip(ALERT.names, ["sensor_001", "LOW_HUMIDITY", 0, "dry"]))


def raw_sale(transaction_id, price=1.0, **elapsed):
    payload = zip(RAW_SALE.names, [transaction_id, "prod_1", "soil", 1, price])
    return dict(payload, record_ts=at(**elapsed))


def make_stored_sales(spark, *seconds):
    rows = [(f"tx{s}", "prod_1", "soil", 1, Decimal(1), at(seconds=s)) for s in seconds]
    return frame(spark, STORED_SALE, rows)


def test_sensor_flow_recovers_from_crash_in_either_stage(spark, tmp_path):
    input_dir = StreamInputDir(tmp_path, "sensor_telemetry")
    flow = SensorFlow.under(str(tmp_path))
    input_dir.send(HOT_AND_DRY, HOT_AND_DRY | {"humidity": None})
    readings_df = input_dir.source.stream(spark)
    expect_crash(
        replace(flow, alerts=CrashAfterWrite(flow.alerts, "publish")).start_alerter(
            readings_df
        )
    )
    with pytest.raises(DeliveryMismatch, match="2 alerts, 0 documents"):
        flow.check_delivery(spark)
    crashing_flow = replace(flow, documents=CrashAfterWrite(flow.documents, "insert"))
    expect_crash(crashing_flow.start_delivery(spark))

    input_dir.send(HOT_AND_DRY)
    flow.catch_up(readings_df)
    flow.check_delivery(spark)
    ids = [
        doc_id
        for (doc_id,) in collect_sorted_tuples(flow.documents.read(spark), "doc_id")
    ]
    assert ids == ["0:0:0", "0:0:1", "0:2:0", "0:2:1"]
    assert collect_sorted_tuples(
        flow.quarantine.read(spark), "log_offset", "inline(faults)"
    ) == [(1, "humidity", "missing")]


def test_alerter_without_quarantine_fails_on_incomplete_reading(spark, tmp_path):
    input_dir = StreamInputDir(tmp_path, "sensor_telemetry")
    flow = replace(SensorFlow.under(str(tmp_path)), quarantine=None)
    input_dir.send(HOT_AND_DRY, HOT_AND_DRY | {"sensor_id": None})
    expect_crash(
        flow.start_alerter(input_dir.source.stream(spark)), "sensor_id is missing"
    )
    assert flow.alerts.read(spark).isEmpty()


def test_document_writer_is_idempotent_on_redelivery_and_new_checkpoint(
    spark, tmp_path, run
):
    input_dir = StreamInputDir(tmp_path, "alert_log")
    store = DocumentStore(f"{tmp_path}/documents")
    for offsets, run_config in (
        ([0, 0, 1], run),
        ([1, 2], run),
        ([2], run.stage("anew")),
    ):
        input_dir.send(*(SAMPLE_ALERT | {"log_offset": offset} for offset in offsets))
        finish(
            start_document_writer(
                input_dir.source.stream(spark), store, None, run_config
            )
        )
    assert collect_sorted_tuples(store.read(spark), "doc_id") == [
        ("0:0",),
        ("0:1",),
        ("0:2",),
    ]


def test_running_writer_rereads_store_only_on_redelivery(spark, tmp_path, run):
    read_counts = []

    class CountingStore(DocumentStore):
        def read(self, spark):
            read_counts[-1] += 1
            return super().read(spark)

    input_dir = StreamInputDir(tmp_path, "alert_log")
    path = f"{tmp_path}/documents"
    interval_run = replace(run, interval="100 milliseconds")
    query = start_document_writer(
        input_dir.source.stream(spark), CountingStore(path), None, interval_run
    )
    try:
        for offsets in ([0], [1], [2, 5], [6], [5, 4, 7]):
            read_counts.append(0)
            input_dir.send(
                *(SAMPLE_ALERT | {"log_offset": offset} for offset in offsets)
            )
            while (
                not query.lastProgress
                or query.lastProgress.batchId < len(read_counts) - 1
            ):
                query.processAllAvailable()
    finally:
        query.stop()
    assert read_counts == [1, 1, 0, 0, 1]
    stored = collect_sorted_tuples(DocumentStore(path).read(spark), "log_offset")
    assert stored == [(offset,) for offset in (0, 1, 2, 4, 5, 6, 7)]


def test_store_repair_is_idempotent(spark, data_dir):
    log_df = read_dataset(spark, data_dir, "alert_log")
    docs_df = read_dataset(spark, data_dir, "alert_documents")
    repairs_df = materialize(plan_repairs(log_df, docs_df))
    repaired_df = materialize(apply_repairs(docs_df, repairs_df))
    assert plan_repairs(log_df, repaired_df).isEmpty()
    count_delta = repairs_df.selectExpr(
        "count_if(is_inserted) - sum(deleted_documents)"
    ).first()[0]
    assert (
        repaired_df.select("doc_id").distinct().count() == docs_df.count() + count_delta
    )
    unaffected_dfs = (
        df.join(repairs_df, list(POSITION_COLUMNS), "left_anti")
        for df in (docs_df, repaired_df)
    )
    assert collect_sorted_tuples(next(unaffected_dfs)) == collect_sorted_tuples(
        next(unaffected_dfs)
    )


def test_retry_completes_partial_batch_with_original_validation_results(
    spark, tmp_path, run, table
):
    class CrashAfterPartialWrite(CrashAfterWrite):
        def append(self, df):
            table.append(df.where("transaction_id = 'a'"))
            raise SimulatedCrash("crashed after writing")

    input_dir = StreamInputDir(tmp_path, "raw_transactions")
    rejects = FileTopic(f"{tmp_path}/rejects")
    input_dir.send(
        raw_sale("a", 33.335),
        raw_sale("a", 2.0, milliseconds=999),
        raw_sale("a", 10.125, seconds=1),
        raw_sale("b", -10.125),
        raw_sale("c" * 51),
    )
    sales_df = input_dir.source.stream(spark)
    expect_crash(
        start_table_loader(
            sales_df, CrashAfterPartialWrite(table, "append"), rejects, run
        )
    )
    input_dir.send(raw_sale("b", -10.125))
    finish(start_table_loader(sales_df, table, rejects, run))

    assert collect_sorted_tuples(
        table.read(spark), "transaction_id", "inserted_at", "string(price)"
    ) == [
        ("a", at(), "33.33"),
        ("a", at(seconds=1), "10.13"),
        ("b", at(), "-10.13"),
    ]
    reasons = collect_sorted_tuples(
        rejects.read(spark), "log_offset", "faults[0].reason"
    )
    assert reasons == [(1, "duplicate_key"), (4, "too_long"), (5, "replayed_key")]


def test_strict_loader_skips_replays_and_fails_on_key_conflict(
    spark, tmp_path, run, table
):
    input_dir = StreamInputDir(tmp_path, "raw_transactions")
    input_dir.send(raw_sale("a"), raw_sale("a"))
    finish(start_table_loader(input_dir.source.stream(spark), table, None, run))
    input_dir.send(raw_sale("b"), raw_sale("a", 2.0))
    expect_crash(
        start_table_loader(input_dir.source.stream(spark), table, None, run),
        "duplicate_key",
    )
    assert collect_sorted_tuples(table.read(spark), "transaction_id") == [("a",)]


@pytest.fixture
def poller(spark, tmp_path, table):
    table.create_if_absent(spark)
    return TablePoller(
        table, FileTopic(f"{tmp_path}/feed", POLLED_SALE), f"{tmp_path}/progress"
    )


def test_interrupted_poll_is_retried_with_original_range(spark, poller):
    poller.table.append(make_stored_sales(spark, 1, 2, 3))
    crashing_poller = replace(
        poller, destination=CrashAfterWrite(poller.destination, "publish")
    )
    with pytest.raises(SimulatedCrash):
        crashing_poller.poll(spark, at(seconds=2))
    assert poller.mark(spark) is None
    for seconds in (3, 3, 1):
        poller.poll(spark, at(seconds=seconds))
    poller.catch_up(spark)
    published = collect_sorted_tuples(
        poller.destination.read(spark), "poll_no", "record_key", "topic"
    )
    assert published == [(i, f"tx{i}", "sales-transactions") for i in (1, 2, 3)]


def test_future_timestamp_does_not_advance_watermark_past_now(spark, poller):
    poller.table.append(make_stored_sales(spark, 1, 10**10))
    poller.catch_up(spark, hold_back=timedelta(minutes=1))
    assert collect_sorted_tuples(poller.destination.read(spark), "record_key") == [
        ("tx1",)
    ]
    assert poller.mark(spark) < datetime.now(UTC)


def test_watermark_delay_captures_late_commit(spark, poller):
    """The row with timestamp 8s is committed only after the poll at 10s."""
    steps = [(10, [1, 9]), (11, []), (20, [8, 19])]
    stop_event = Event()

    def fake_clock():
        now, committed = steps.pop(0)
        poller.table.append(make_stored_sales(spark, *committed))
        if not steps:
            stop_event.set()
        return at(seconds=now)

    poller.follow(spark, stop_event, timedelta(seconds=5), timedelta(0), fake_clock)
    published = collect_sorted_tuples(
        poller.destination.read(spark), "poll_no", "record_key"
    )
    assert published == [(1, "tx1"), (2, "tx8"), (2, "tx9")]


def test_row_arriving_during_crashed_poll_is_published_exactly_once(spark, run, poller):
    table, topic = poller.table, poller.destination
    publisher = TablePublisher(table, topic, run, hold_back=timedelta(0))
    table.append(make_stored_sales(spark, 1, 200_000))
    with pytest.raises(SimulatedCrash):
        replace(publisher, destination=CrashAfterWrite(topic, "publish")).catch_up(
            spark
        )
    table.append(make_stored_sales(spark, 2, 100_000))
    publisher.catch_up(spark)
    backfill_df = make_stored_sales(spark, -(10**8))
    table.append(backfill_df)
    publisher.announce(spark, Stamps.of(backfill_df, "inserted_at"), "commit")
    publisher.catch_up(spark)
    published = collect_sorted_tuples(topic.read(spark), "poll_no", "record_key")
    assert published == [
        (1, "tx1"),
        (1, "tx200000"),
        (2, "tx100000"),
        (2, "tx2"),
        (3, "tx-100000000"),
    ]


def test_future_timestamp_does_not_prevent_publisher_from_idling(spark, tmp_path, run):
    table = ParquetTable(f"{tmp_path}/table")
    topic = FileTopic(f"{tmp_path}/feed", POLLED_SALE)
    table.append(make_stored_sales(spark, 1, 10**10))
    interval_run = replace(run, interval="100 milliseconds")
    query = TablePublisher(table, topic, interval_run, idle_after=timedelta(0)).start(
        spark
    )
    try:
        while not query.lastProgress or query.lastProgress.batchId < 1:
            query.awaitTermination(1)
    finally:
        query.stop()
    assert topic.read(spark).count() == 2


@pytest.mark.parametrize(
    ("first", "offsets"), [("latest", [1, 2, 4, 5]), ("earliest", range(6))]
)
def test_consumer_reuses_starting_offsets_from_first_run(
    spark, tmp_path, run, first, offsets
):
    input_dir = StreamInputDir(tmp_path, "raw_transactions")
    sink = FileTopic(f"{tmp_path}/consumed")
    input_dir.send({}, {"record_ts": at(hours=1)}, {}, {"log_partition": 1})
    finish(relay.start_consumer(spark, input_dir.source, sink, run, first, at(hours=1)))
    input_dir.send({"log_partition": 1}, {"log_partition": 2})
    finish(
        relay.start_consumer(spark, input_dir.source, sink, run, "latest", at(days=9))
    )
    assert collect_sorted_tuples(sink.read(spark), "log_offset") == [
        (offset,) for offset in offsets
    ]


def test_deduplication_recovers_state_after_crash(spark, tmp_path, run):
    input_dir = StreamInputDir(tmp_path, "sales_feed")
    sink = FileTopic(f"{tmp_path}/unique")
    records_df = input_dir.source.stream(spark)
    key_cols = ["transaction_id"]
    input_dir.send(
        {"transaction_id": "a", "log_offset": 9}, {"transaction_id": "a"}, {}
    )
    expect_crash(
        relay.start_deduplication(
            records_df, key_cols, CrashAfterWrite(sink, "publish"), run
        )
    )
    input_dir.send(
        {"transaction_id": "a", "record_ts": at(days=400)}, {"transaction_id": "b"}, {}
    )
    finish(relay.start_deduplication(records_df, key_cols, sink, run))
    assert collect_sorted_tuples(sink.read(spark), "log_offset") == [
        (1,),
        (2,),
        (4,),
        (5,),
    ]
    state_df = spark.read.format("statestore").load(f"{run.checkpoint}/query")
    assert "product_id" not in state_df.schema.simpleString()


def test_single_partition_log_is_deduplicated_in_multiple_batches(spark, tmp_path):
    input_dir = StreamInputDir(tmp_path, "sales_feed")
    input_dir.send(
        *({"transaction_id": tx_id, "inserted_at": at()} for tx_id in "abbacd")
    )
    (tmp_path / "sales_feed.parquet").symlink_to(input_dir.folder)
    dedupe_sales_stream(spark, str(tmp_path), f"{tmp_path}/job")
    by_commit = FileTopic(f"{tmp_path}/job/unique").read(spark).groupBy("commit_id")
    assert [
        sorted(row[1])
        for row in collect_sorted_tuples(by_commit.agg({"log_offset": "collect_list"}))
    ] == [[0, 1], [4, 5]]


def test_rekeying_resumes_without_duplicates(spark, tmp_path, run):
    input_dir = StreamInputDir(tmp_path, "sales_feed")
    sink = FileTopic(f"{tmp_path}/rekeyed")
    records_df = input_dir.source.stream(spark)
    quarantine = FileTopic(f"{tmp_path}/quarantine")
    input_dir.send({"category": "", "record_key": "tx1"}, {})
    crashing_sink = CrashAfterWrite(sink, "publish")
    expect_crash(
        relay.start_rekeying(records_df, "category", crashing_sink, quarantine, run)
    )
    finish(relay.start_rekeying(records_df, "category", sink, quarantine, run))
    assert collect_sorted_tuples(sink.read(spark), "record_key", "previous_key") == [
        ("", "tx1")
    ]
    assert quarantine.read(spark).count() == 1
