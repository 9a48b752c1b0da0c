"""Integration tests for configuration, the CLI, and the sensor and sales flows."""

import os
import re
import subprocess
import sys
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from threading import Event

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

from tests.comparison import assert_same_rows, run_sql
from tests.helpers import CrashAfterWrite, StreamInputDir, at, collect_sorted_tuples
from tilth import cli, config
from tilth.analytics.sales import summarise_sales
from tilth.flows import SalesFlow
from tilth.functions.binary import write_field
from tilth.operators.rules import STANDARD_RULES
from tilth.operators.transforms import SALES_FEED_TRANSFORMS
from tilth.plans import alerts_sql, ingest, summaries_sql
from tilth.plans.catalog import all_plans
from tilth.schemas import RAW_SALE, READING, READING_WRITER_SCHEMAS
from tilth.sources.datasets import read_dataset
from tilth.sources.files import BATCH_BYTES_SETTING
from tilth.sources.kafka import FramedAvroSerde, KafkaTopic
from tilth.sources.topics import FileTopic
from tilth.streaming.runner import run_until, start
from tilth.streaming.summary import get_current_totals

ROOT = Path(__file__).parents[1]
EXAMPLES = ROOT / "examples"


def sale(seconds, quantity):
    payload = zip(RAW_SALE.names, ["tx1", "prod_1", "soil", quantity, 1.0])
    return dict(payload, record_ts=at(seconds=seconds))


@contextmanager
def running(job):
    """Run `job(stop_event)` in a background thread and yield a `wait_until(condition)` helper."""
    stop_event = Event()

    def wait_until(condition):
        deadline = time.monotonic() + 180
        while not condition():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(1)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, stop_event)
        try:
            yield wait_until
        finally:
            stop_event.set()
            future.result()


@pytest.fixture
def small_batches(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, 12_000)
    return session


@pytest.fixture
def command(spark, monkeypatch):
    """Return a CLI runner that uses the test SparkSession and leaves signal handling to pytest."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    monkeypatch.setattr(cli, "_stop_on_signal", Event)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_full_example_config_builds_standard_flows(monkeypatch):
    # Dummy password used only in this test.
    monkeypatch.setenv("SHOP_PASSWORD", "made-up")
    deployment = config.build_deployment(config.read_settings(EXAMPLES / "farm.toml"))
    serde = FramedAvroSerde(READING, 1, READING_WRITER_SCHEMAS)
    assert deployment.telemetry == KafkaTopic(
        "broker.example:9092", "sensor-telemetry", serde
    )
    assert deployment.raw_sales.start == "latest"
    assert deployment.sensors.rules == list(STANDARD_RULES)
    assert deployment.sales.transforms == list(SALES_FEED_TRANSFORMS)
    assert deployment.sales.hold_back == timedelta(minutes=1)
    assert deployment.sales.table.options["password"] == "made-up"
    assert "made-up" not in repr(deployment)


def test_rejects_unknown_config_key():
    settings = config.read_settings(EXAMPLES / "local.toml")
    settings["sales"]["holdback"] = {"seconds": 5}
    with pytest.raises(ValueError, match="unknown settings .'holdback'"):
        config.build_deployment(settings)


def test_both_flows_process_generated_logs_exactly_once(spark, tmp_path, command):
    for log in ("telemetry", "sales"):
        command("generate", log, tmp_path / "farm/input" / log, "--rows", 600)
    config_path = tmp_path / "farm.toml"
    config_path.write_text(
        (EXAMPLES / "local.toml").read_text().replace('"farm', f'"{tmp_path}/farm')
    )
    for _ in range(2):
        command("catch-up", config_path, "--flush")

    deployment = config.build_deployment(config.read_settings(config_path))
    counts = dict(deployment.tally(spark).collect())
    assert (
        counts["documents_stored"]
        == counts["alerts_published"]
        == pytest.approx(350, abs=60)
    )
    assert (
        counts["rows_inserted"] + counts["key_conflicts"] == counts["sales_read"] == 600
    )
    summary_df = deployment.sales.summary.read(spark)
    table_df = deployment.sales.table.read(spark)
    assert collect_sorted_tuples(
        get_current_totals(summary_df), "sum(total_quantity)"
    ) == collect_sorted_tuples(table_df, "sum(quantity)")


def test_running_flows_process_new_input_and_stop_cleanly(spark, tmp_path):
    readings = StreamInputDir(tmp_path / "readings", "sensor_telemetry")
    sales = StreamInputDir(tmp_path / "sales", "raw_transactions")
    deployment = config.build_deployment(
        {
            "root": f"{tmp_path}/output",
            "interval": "200 milliseconds",
            "sensors": {"source": readings.source.path},
            "sales": {"source": sales.source.path, "hold_back": {"seconds": 30}},
        }
    )
    with running(lambda stop_event: deployment.run(spark, stop_event)) as wait_until:

        def wait_for_value(sink, column, value):
            wait_until(
                lambda: (value,) in collect_sorted_tuples(sink.read(spark), column)
            )

        readings.send(dict(zip(READING.names, ["sensor_001", 0, 36.0, 30.0, 50.0])))
        sales.send(sale(0, 1), sale(50, 2))
        wait_for_value(deployment.sensors.documents, "doc_id", "0:0:0")
        wait_for_value(deployment.sales.summary, "total_quantity", 1)
        sales.send(sale(40, 4), sale(100, 8))
        wait_for_value(deployment.sales.summary, "total_quantity", 7)
    assert spark.streams.active == []


def test_out_of_order_backlog_is_fully_published_and_summarised(
    small_batches, tmp_path, small_dir
):
    spark = small_batches
    raw_sales = pq.read_table(f"{small_dir}/raw_transactions.parquet").sort_by(
        "record_ts"
    )
    chunk_size = len(raw_sales) // 4 + 1
    (tmp_path / "input").mkdir()
    for mtime_offset, part in enumerate([3, 0, 2, 1]):
        pq.write_table(
            raw_sales.slice(part * chunk_size, chunk_size),
            tmp_path / f"input/{part}.parquet",
        )
        os.utime(
            tmp_path / f"input/{part}.parquet", (time.time() - 100 + mtime_offset,) * 2
        )
    source = {"source": f"{tmp_path}/input"}
    settings = {"sensors": source, "sales": source | {"idle_after": {"seconds": 1}}}
    deployment = config.build_deployment(
        {"root": str(tmp_path), "interval": "1 second", **settings}
    )
    flow = deployment.sales

    def is_summary_complete():
        counts = dict(flow.tally(deployment.raw_sales.read(spark)).collect())
        processed = (
            counts["sales_rejected"] + counts["key_conflicts"] + counts["rows_inserted"]
        )
        expected = collect_sorted_tuples(
            summarise_sales(flow.table.read(spark), "inserted_at")
        )
        return (
            processed == len(raw_sales)
            and collect_sorted_tuples(get_current_totals(flow.summary.read(spark)))
            == expected
        )

    flow.table.create_if_absent(spark)
    with running(
        lambda stop_event: deployment.run(
            spark, stop_event, ["loader", "poller", "summary"]
        )
    ) as wait_until:
        wait_until(is_summary_complete)
    assert len(list(tmp_path.glob("progress/sales/loader/query/commits/[0-9]*"))) > 1
    table_df = flow.table.read(spark)
    assert collect_sorted_tuples(
        flow.feed.read(spark), *table_df.columns
    ) == collect_sorted_tuples(table_df)


def test_standalone_poller_publishes_externally_written_rows_of_any_age(
    spark, tmp_path, small_dir
):
    flow = replace(
        SalesFlow.under(str(tmp_path), "1 second"), idle_after=timedelta(seconds=1)
    )
    sales_df = read_dataset(spark, small_dir, "sales_transactions")
    with running(
        lambda stop_event: run_until(stop_event, lambda: flow.start_poller(spark))
    ) as wait_until:
        for predicate in ("quantity % 2 = 0", "quantity % 2 != 0"):
            flow.table.append(sales_df.where(predicate))
            wait_until(
                lambda: flow.feed.read(spark).count() == flow.table.read(spark).count()
            )
    assert collect_sorted_tuples(
        flow.feed.read(spark), *sales_df.columns
    ) == collect_sorted_tuples(sales_df)


def test_backlog_is_published_in_order_in_bounded_batches(
    small_batches, tmp_path, small_dir
):
    ingest.sales_end_to_end(small_batches, small_dir, str(tmp_path))
    files = sorted(tmp_path.glob("topics/sales-transactions/commit_id=*/*.parquet"))
    timestamps = [
        ts for file in files for ts in pq.read_table(file)["inserted_at"].to_pylist()
    ]
    assert len({file.parent for file in files}) > 2
    assert timestamps == sorted(timestamps)


def test_summary_includes_late_sales_when_using_ingestion_time(spark, tmp_path):
    input_dir = StreamInputDir(tmp_path, "raw_transactions")
    flow = replace(SalesFlow.under(str(tmp_path)), stamp_on_arrival=True)
    assert {
        count for _, count in flow.tally(input_dir.source.read(spark)).collect()
    } == {0}
    for seconds, quantity in ((9000, 1), (0, 2)):
        input_dir.send(sale(seconds, quantity))
        flow.catch_up(input_dir.source.stream(spark))
    assert collect_sorted_tuples(
        get_current_totals(flow.summary.read(spark)), "sum(total_quantity)"
    ) == [(3,)]


def test_sales_flow_recovers_from_crash_in_each_stage(spark, tmp_path):
    input_dir = StreamInputDir(tmp_path, "raw_transactions")
    flow = replace(SalesFlow.under(str(tmp_path)), hold_back=timedelta(0))
    write_methods = (("table", "append"), ("feed", "publish"), ("summary", "publish"))
    for i, (stage, method) in enumerate(write_methods):
        input_dir.send(sale(i, 2**i))
        crashing_flow = replace(
            flow, **{stage: CrashAfterWrite(getattr(flow, stage), method)}
        )
        with pytest.raises(Exception, match="crashed after writing"):
            crashing_flow.catch_up(input_dir.source.stream(spark))
    flow.catch_up(input_dir.source.stream(spark))
    assert flow.table.read(spark).count() == flow.feed.read(spark).count() == 3
    assert collect_sorted_tuples(
        get_current_totals(flow.summary.read(spark)), "total_quantity"
    ) == [(7,)]


def test_graceful_shutdown_completes_in_flight_batch(spark, tmp_path, run):
    input_dir = StreamInputDir(tmp_path, "alert_log")
    stop_event = Event()
    counts = []
    input_dir.send({})

    def process_batch_slowly(batch_df, _):
        stop_event.set()
        delayed_df = batch_df.selectExpr("reflect('java.lang.Thread', 'sleep', 2000L)")
        counts.append(len(delayed_df.collect()))

    interval_run = replace(run, interval="1 second")
    run_until(
        stop_event,
        lambda: start(
            input_dir.source.stream(spark), process_batch_slowly, interval_run
        ),
    )
    assert counts == [1]
    assert (tmp_path / "progress/query/commits/0").exists()


def test_stage_failure_stops_all_queries(spark, tmp_path):
    readings = StreamInputDir(tmp_path, "sensor_telemetry")
    readings.send({})
    source = {"source": readings.source.path, "quarantine": False}
    settings = {
        "root": str(tmp_path),
        "interval": "1 second",
        "sensors": source,
        "sales": source,
    }
    with pytest.raises(Exception, match="sensor_id is missing"):
        config.build_deployment(settings).run(spark, Event(), ["delivery", "alerter"])
    assert spark.streams.active == []


def test_cli_runs_alerter_standalone(spark, tmp_path, small_dir, command):
    options = [
        "--checkpoint",
        tmp_path / "progress",
        "--quarantine",
        tmp_path / "quarantine",
    ]
    command(
        "alerter",
        f"{small_dir}/sensor_telemetry.parquet",
        tmp_path / "alerts",
        *options,
    )
    expected = run_sql(small_dir, alerts_sql.SENSOR_ALERTER_STREAM_SQL)
    published_df = FileTopic(f"{tmp_path}/alerts").read(spark)
    assert_same_rows(published_df.select(expected.column_names), expected)


@pytest.mark.parametrize("mode", [[], ["--replay"]])
def test_cli_runs_summary_standalone(spark, tmp_path, small_dir, command, mode):
    options = [
        "--checkpoint",
        tmp_path / "progress",
        "--quarantine",
        tmp_path / "quarantine",
    ]
    options += ["--price", "price_bytes", *mode]
    command(
        "summary", f"{small_dir}/sales_feed.parquet", tmp_path / "summary", *options
    )
    totals_df = get_current_totals(FileTopic(f"{tmp_path}/summary").read(spark))
    assert_same_rows(
        totals_df, run_sql(small_dir, summaries_sql.SALES_SUMMARY_STREAM_SQL)
    )


def test_cli_lists_and_runs_plans(spark, tmp_path, small_dir, command, capsys):
    command("plans")
    assert "alert_count" in capsys.readouterr().out
    command("plan", "alert_count", small_dir, "--output", tmp_path / "result")
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert_same_rows(result_df, run_sql(small_dir, alerts_sql.ALERT_COUNT_SQL))


def test_every_plan_is_documented():
    documented = re.findall(
        r"^- \*\*`(\w+)`", (ROOT / "docs/plans.md").read_text(), re.MULTILINE
    )
    assert sorted(documented) == sorted(all_plans())


def test_pickled_task_runs_without_package_installed(tmp_path):
    script = (
        "import pickle, sys, pyarrow; pickle.load(sys.stdin.buffer)(pyarrow.array([1]))"
    )
    isolated_script = f"import sys; sys.modules['tilth'] = None; {script}"
    pickled_task = cloudpickle.dumps(write_field)
    subprocess.run(
        [sys.executable, "-c", isolated_script],
        input=pickled_task,
        cwd=tmp_path,
        check=True,
    )
