"""Tests for the streaming sales summary. The query is stopped and restarted for every batch."""

from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, run_sql
from tests.helpers import (
    START,
    CrashAfterWrite,
    StreamInputDir,
    at,
    expect_crash,
    collect_sorted_tuples,
)
from tilth.operators.windows import windowed_aggregate
from tilth.plans import summaries, summaries_sql
from tilth.sources.files import BATCH_BYTES_SETTING
from tilth.sources.topics import FileTopic
from tilth.streaming.runner import finish, start_stateful
from tilth.streaming.summary import (
    PUBLISHED_SUMMARY,
    SalesSummaryJob,
    get_current_totals,
    start_live_summary,
)

WINDOW_MINUTE_SQL = f"(window_start - {int(START.timestamp()) * 1000}) DIV 60000"


def sale(category, elapsed_ms, quantity, cents=100, partition=0):
    return {
        "log_partition": partition,
        "record_ts": at(milliseconds=elapsed_ms),
        "category": category,
        "quantity": quantity,
        "price_bytes": cents.to_bytes(5, signed=True),
    }


# The third sale arrives out of order while its window is still open. The fourth closes that
# window for all categories.
GRACE_BOUNDARY_SALES = [
    sale("seeds", 10_000, 1),
    sale("soil", 119_999, 2),
    sale("seeds", 20_000, 4),
    sale("soil", 120_000, 8),
    sale("seeds", 30_000, 16),
    sale("seeds", 40_000, 32),
    sale("seeds", 60_000, 64),
]


@pytest.fixture
def inbox(tmp_path):
    return StreamInputDir(tmp_path, "sales_feed")


@pytest.fixture
def job(tmp_path, run):
    summary = FileTopic(f"{tmp_path}/summary", PUBLISHED_SUMMARY)
    return SalesSummaryJob(
        summary, FileTopic(f"{tmp_path}/quarantine"), run, "price_bytes"
    )


@pytest.fixture
def deliver(spark, inbox, job):
    """Provide a helper that runs one batch on a new job instance and returns current quantities."""

    def run_batch(*records, **overrides):
        inbox.send(*records)
        finish(replace(job, **overrides).start(inbox.source.stream(spark)))
        return collect_sorted_tuples(
            get_current_totals(job.summary.read(spark)),
            "category",
            WINDOW_MINUTE_SQL,
            "total_quantity",
        )

    return run_batch


def test_window_start_is_inclusive_and_revenue_is_exact(spark, job, deliver):
    deliver(
        sale("soil", 0, 2, 1010),
        sale("soil", 59_999, 1, 1010),
        sale("soil", 60_000, 4, 1250),
    )
    columns = (
        "record_key",
        WINDOW_MINUTE_SQL,
        "total_revenue",
        "window_end - window_start",
    )
    assert collect_sorted_tuples(job.summary.read(spark), *columns) == [
        ("soil", 0, 30.3, 60_000),
        ("soil", 1, 50.0, 60_000),
    ]


@pytest.mark.parametrize("cuts", [[7], [2, 4, 7]])
def test_late_sale_detection_is_independent_of_batch_boundaries(
    spark, tmp_path, deliver, cuts
):
    late_topic = FileTopic(f"{tmp_path}/late")
    for start, end in zip([0, *cuts], cuts):
        totals = deliver(*GRACE_BOUNDARY_SALES[start:end], late_output=late_topic)
    assert totals == [("seeds", 0, 5), ("seeds", 1, 64), ("soil", 1, 2), ("soil", 2, 8)]
    assert collect_sorted_tuples(late_topic.read(spark), "quantity") == [(16,), (32,)]


def test_invalid_records_are_quarantined_without_advancing_stream_time(
    spark, job, deliver
):
    invalid = [sale(None, 900_000, 1), sale("soil", 900_000, 1, cents=10**10)]
    assert deliver(*invalid) == []
    assert deliver(sale("soil", 0, 3)) == [("soil", 0, 3)]
    reasons = collect_sorted_tuples(job.quarantine.read(spark), "inline(faults)")
    assert reasons == [("category", "missing"), ("price_bytes", "overflow")]


def test_closed_windows_are_evicted_from_state_and_reopened_by_new_partition(
    spark, job, deliver
):
    def get_open_window_minutes():
        return collect_sorted_tuples(
            job.open_totals.before(spark, "~", "window_start BIGINT"), WINDOW_MINUTE_SQL
        )

    deliver(sale("soil", 0, 1), sale("soil", 60_000, 2), sale("soil", 600_000, 4))
    assert get_open_window_minutes() == [(10,)]
    deliver(sale("soil", 0, 8, partition=1))
    assert get_open_window_minutes() == [(0,), (10,)]
    totals = deliver(
        *(sale("soil", ms, 16, partition=1) for ms in (0, 60_000, 600_000))
    )
    assert totals == [("soil", 0, 25), ("soil", 1, 18), ("soil", 10, 20)]
    assert get_open_window_minutes() == [(10,)]


def test_idle_partition_state_is_evicted_and_restored_on_resume(spark, job, deliver):
    deliver(sale("soil", 0, 1, partition=1), sale("soil", 600_000, 2), idle_ms=60_000)
    assert collect_sorted_tuples(
        job.open_totals.before(spark, "~", "window_start BIGINT"), WINDOW_MINUTE_SQL
    ) == [(10,)]
    assert deliver(sale("soil", 1, 4, partition=1)) == [("soil", 0, 5), ("soil", 10, 2)]


@pytest.mark.parametrize(
    "batches", [[[0, 1, 2, 3, 4]], [[0, 1, 3], [2, 4]], [[0], [3], [1], [4, 2]]]
)
def test_reopened_window_preserves_revenue_precision(spark, inbox, job, batches):
    max_qty = 2**31 - 1
    max_cents = 10**10 - 1
    three_days_ms = 3 * 86_400_000
    sales = [
        sale("soil", 0, max_qty, max_cents),
        sale("soil", 1, 1, 1234),
        sale("soil", 2, -max_qty, max_cents),
    ]
    sales += [sale("soil", three_days_ms, 1, partition=1)] * 2
    write_only_sink = SimpleNamespace(publish=job.summary.publish)
    for batch in batches:
        inbox.send(*(sales[i] for i in batch))
        finish(replace(job, summary=write_only_sink).start(inbox.source.stream(spark)))
    assert collect_sorted_tuples(
        get_current_totals(job.summary.read(spark)), "total_revenue"
    ) == [(2.0,), (12.34,)]


def test_job_with_new_checkpoint_ignores_previous_totals(tmp_path, spark, job, deliver):
    deliver(sale("soil", 0, 1, partition=1))
    inbox = StreamInputDir(tmp_path / "anew", "sales_feed")
    new_job = replace(job, run=job.run.stage("anew"))
    for record in (sale("soil", 600_000, 2), sale("soil", 0, 1, partition=1)):
        inbox.send(record)
        finish(new_job.start(inbox.source.stream(spark)))
    totals = get_current_totals(job.summary.read(spark))
    assert collect_sorted_tuples(totals, WINDOW_MINUTE_SQL, "total_quantity") == [
        (0, 1),
        (10, 2),
    ]


def test_crash_after_publish_does_not_double_count_batch(spark, inbox, job, deliver):
    deliver(sale("soil", 0, 1))
    inbox.send(sale("soil", 1, 2))
    crashing_job = replace(job, summary=CrashAfterWrite(job.summary, "publish"))
    expect_crash(crashing_job.start(inbox.source.stream(spark)))
    assert deliver(sale("soil", 2, 4)) == [("soil", 0, 7)]
    assert collect_sorted_tuples(job.summary.read(spark), "total_quantity") == [
        (1,),
        (3,),
        (7,),
    ]


def test_float_price_is_summed_as_double(spark, inbox, job):
    for _ in range(2):
        inbox.send(sale("soil", 0, 3))
        stream = inbox.source.stream(spark).withColumn(
            "amount", F.lit(10.1).cast("float")
        )
        finish(replace(job, price="amount").start(stream))
    revenue = collect_sorted_tuples(
        get_current_totals(job.summary.read(spark)), "total_revenue"
    )
    assert revenue == [(6 * 10.100000381469727,)]


def test_live_totals_update_once_per_batch_and_respect_watermark(
    spark, inbox, job, run
):
    for batch in (
        GRACE_BOUNDARY_SALES[:3],
        GRACE_BOUNDARY_SALES[3:5],
        GRACE_BOUNDARY_SALES[5:],
    ):
        inbox.send(*batch)
        query = start_live_summary(
            inbox.source.stream(spark), job.summary, run, "price_bytes"
        )
        finish(query)
    published = job.summary.read(spark).where("category = 'seeds'")
    assert collect_sorted_tuples(published, WINDOW_MINUTE_SQL, "total_quantity") == [
        (0, 5),
        (0, 21),
        (1, 64),
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 3


@pytest.mark.parametrize("batch_bytes", [30_000, 1 << 30])
def test_live_totals_drop_only_records_behind_watermark(spark, data_dir, batch_bytes):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, batch_bytes)
    expected = run_sql(data_dir, summaries_sql.SALES_SUMMARY_LIVE_UPDATES_SQL)
    assert_same_rows(summaries.sales_summary_live_updates(session, data_dir), expected)
    assert session.streams.active == []


@pytest.mark.parametrize(("mode", "windows"), [("update", 10), ("append", 5)])
def test_pre_epoch_windows_are_retained(spark, tmp_path, inbox, run, mode, windows):
    inbox.send(
        sale("soil", 0, 1), sale("soil", -1000 * int(START.timestamp()) - 3_600_000, 1)
    )
    stream = inbox.source.stream(spark)
    topic = FileTopic(f"{tmp_path}/windows")
    counts = windowed_aggregate(
        stream,
        ["category"],
        "record_ts",
        [F.count("*").alias("sales")],
        300_000,
        60_000,
    )
    finish(
        start_stateful(counts, topic.publish, replace(run, state_partitions=3), mode)
    )
    assert collect_sorted_tuples(
        topic.read(spark), "count(*)", "min(window_start)"
    ) == [(windows, -3_840_000)]
    assert len(list(tmp_path.glob("progress/query/state/0/[0-9]*"))) == 3


def test_append_mode_emits_window_once_after_grace_period(spark, tmp_path, inbox, run):
    topic = FileTopic(f"{tmp_path}/closed")
    snapshots = []
    for ms in (0, 119_999, 120_000, 120_001):
        inbox.send(sale("soil", ms, 1))
        counts = [F.count("*").alias("sales")]
        windows = windowed_aggregate(
            inbox.source.stream(spark), ["category"], "record_ts", counts
        )
        finish(start_stateful(windows, topic.publish, run, mode="append"))
        snapshots.append(
            collect_sorted_tuples(topic.read(spark), WINDOW_MINUTE_SQL, "sales")
        )
    assert snapshots == [[], [], [(0, 1)], [(0, 1)]]
