import json
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    SimulatedCrash,
    StreamInputDir,
    at,
    frame,
    collect_sorted_tuples,
)
from tilth.plans.summaries import sales_summary_backfill
from tilth.schemas import READING, STORED_SALE
from tilth.sources import keyed_table
from tilth.sources.avro import (
    AVRO_FORMAT,
    READING_READER_SCHEMA,
    archive_by_day,
    build_avro_schema,
    read_avro,
    write_avro,
)
from tilth.sources.documents import DocumentStore
from tilth.sources.keyed_table import KeyedTable
from tilth.sources.replay import Replay, in_arrival_order, slice_by_timestamp
from tilth.sources.tables import SALES_TABLE, ParquetTable, TableDefinition
from tilth.sources.topics import FileTopic, TopicFolder
from tilth.storage import get_checkpoint_root, create_workspace
from tilth.streaming.carry import VersionedStateTable
from tilth.streaming.runner import (
    Run,
    make_commit_id_factory,
    finish,
    run_replay,
    start,
)


def _make_sale(transaction_id: str, price: str = "1.00", **elapsed: float) -> tuple:
    return (transaction_id, " ñ", "", -1, Decimal(price), at(**elapsed))


def test_workspace_is_unique_and_under_checkpoint_root(spark):
    assert create_workspace(spark, "job").startswith(get_checkpoint_root(spark))
    assert create_workspace(spark, "job") != create_workspace(spark, "job")


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_topic_ignores_duplicate_commit_id(spark, tmp_path):
    topic = FileTopic(f"{tmp_path}/topic")
    topic.publish(spark.range(2), "a")
    topic.publish(spark.range(5), "a")
    topic.publish(spark.range(1), "b")
    assert collect_sorted_tuples(FileTopic(topic.path).read(spark)) == [
        (0, "a"),
        (0, "b"),
        (1, "a"),
    ]
    assert list((tmp_path / "topic/_drafts").iterdir()) == []


def test_avro_topic_supports_streaming_reads(spark, tmp_path, run):
    sales = [_make_sale("a", "-1.28"), _make_sale("b", microseconds=1)]
    source = FileTopic(f"{tmp_path}/a", STORED_SALE, AVRO_FORMAT)
    sink = FileTopic(f"{tmp_path}/b")
    for sale in sales:
        source.publish(frame(spark, STORED_SALE, [sale]), commit_id=sale[0])
        finish(start(source.stream(spark), sink.publish, run))
    assert collect_sorted_tuples(sink.read(spark), *STORED_SALE.names) == sales


def test_commit_ids_are_stable_across_restarts_and_increase_across_jobs(
    spark, tmp_path
):
    old, resumed, new = (
        make_commit_id_factory(spark, f"{tmp_path}/{name}") for name in ("a", "a", "b")
    )
    assert old(9) == resumed(9) < resumed(10) < new(0)


def test_topic_names_map_to_distinct_directories_under_root(spark, tmp_path):
    names = [
        "sales.north",
        "Sales.north",
        "",
        "2024",
        "../outside",
        "_hidden",
        "x" * 300,
    ]
    records = frame(spark, "topic STRING", [(name,) for name in names])
    topics = TopicFolder(f"{tmp_path}/topics")
    for _ in range(2):
        topics.publish(records, "a")
    assert [path.name for path in tmp_path.iterdir()] == ["topics"]
    assert (tmp_path / "topics/sales.north").is_dir()
    for name in names:
        assert collect_sorted_tuples(
            topics.topic(name, records.schema).read(spark)
        ) == [(name, "a")]


def test_state_table_reads_previous_version_on_retry_and_prunes_only_own_versions(
    spark, tmp_path
):
    VersionedStateTable(str(tmp_path)).save(spark.range(1), "1")
    state_table = VersionedStateTable(str(tmp_path))
    assert state_table.before(spark, "1", "id BIGINT") is None
    for version in range(2, 6):
        state_table.save(spark.range(version), str(version))
    assert state_table.before(spark, "5", "id BIGINT").count() == 4
    assert {path.name for path in tmp_path.glob("after-*")} == {
        "after-1",
        "after-4",
        "after-5",
    }


@pytest.mark.parametrize(
    ("order", "expected"),
    [
        (in_arrival_order, [[0, 1, 2, 7], [3, 4]]),
        (slice_by_timestamp("record_ts"), [[3, 4, 7], [0, 1, 2]]),
    ],
)
def test_replay_delivers_batches_in_order(spark, tmp_path, order, expected):
    inbox = StreamInputDir(tmp_path, "alert_log")
    batches = []
    inbox.send(*({"record_ts": at(seconds=9 - i)} for i in range(5)))
    inbox.send({"log_partition": 1, "log_offset": 7})

    def record_offsets(batch, _):
        batches.append(
            [offset for (offset,) in collect_sorted_tuples(batch, "log_offset")]
        )

    replay = Replay(spark, inbox.source, order, str(tmp_path), parts=2)
    run_replay(
        replay, lambda stream: start(stream, record_offsets, Run(f"{tmp_path}/run"))
    )
    assert batches == expected
    assert list((tmp_path / "replay").rglob("*.parquet")) == []
    assert inbox.source.read(spark).count() == 6


def test_replay_resumes_from_failed_batch(spark, tmp_path, run):
    inbox = StreamInputDir(tmp_path, "alert_log")
    seen_offsets = []
    inbox.send({}, {}, {})

    def record_offset_and_crash_once(batch, _):
        seen_offsets.append(batch.first().log_offset)
        if seen_offsets == [0, 1]:
            raise SimulatedCrash

    def replay_all():
        replay = Replay(spark, inbox.source, in_arrival_order, str(tmp_path), parts=3)
        run_replay(
            replay, lambda stream: start(stream, record_offset_and_crash_once, run)
        )

    with pytest.raises(StreamingQueryException):
        replay_all()
    replay_all()
    replay_all()
    assert seen_offsets == [0, 1, 1, 2]


class TestKeyedTable:
    SCHEMA = "key INT, version INT, value STRING"
    OLD = [(1, 1, "old"), (2, 5, "kept"), (11, 1, "elsewhere")]
    NEW = [(1, 2, "new"), (2, 4, "stale"), (3, 1, "inserted")]
    MERGED = [(1, 2, "new"), (2, 5, "kept"), (3, 1, "inserted"), (11, 1, "elsewhere")]

    def table(self, base_dir: Path) -> KeyedTable:
        return KeyedTable(
            f"{base_dir}/table", ["key"], ["version"], cluster_by="key DIV 10"
        )

    @pytest.mark.parametrize("loads", [[OLD, NEW, OLD], [[], NEW, OLD]])
    def test_upsert_keeps_latest_version_regardless_of_load_order(
        self, spark, tmp_path, loads
    ):
        for rows in loads:
            self.table(tmp_path).upsert(frame(spark, self.SCHEMA, rows))
        assert collect_sorted_tuples(self.table(tmp_path).read(spark)) == self.MERGED

    def test_untouched_buckets_are_not_rewritten(self, spark, tmp_path):
        self.table(tmp_path).upsert(frame(spark, self.SCHEMA, self.OLD))
        files_before = set(tmp_path.rglob("*.parquet"))
        self.table(tmp_path).upsert(frame(spark, self.SCHEMA, self.NEW))
        assert len(files_before & set(tmp_path.rglob("*.parquet"))) == 1

    def test_upsert_recovers_from_crash_during_bucket_overwrite(
        self, spark, tmp_path, monkeypatch
    ):
        original_replace = keyed_table.replace_partitions

        def replace_partially_and_crash(df, *args):
            original_replace(df.where("key = 3"), *args)
            raise SimulatedCrash

        self.table(tmp_path).upsert(frame(spark, self.SCHEMA, self.OLD))
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(
                keyed_table, "replace_partitions", replace_partially_and_crash
            )
            self.table(tmp_path).upsert(frame(spark, self.SCHEMA, self.NEW))
        self.table(tmp_path).upsert(frame(spark, self.SCHEMA, []))
        assert collect_sorted_tuples(self.table(tmp_path).read(spark)) == self.MERGED


def test_table_creation_is_idempotent_and_reads_use_half_open_ranges(spark, table):
    sales = [
        _make_sale("a", days=1, seconds=-1),
        _make_sale("b", days=1),
        _make_sale("c", days=3),
    ]
    table.create_if_absent(spark)
    assert collect_sorted_tuples(table.read(spark)) == []
    table.append(frame(spark, STORED_SALE, sales).select(STORED_SALE.names[::-1]))
    table.create_if_absent(spark)
    assert collect_sorted_tuples(table.read(spark)) == sales
    assert collect_sorted_tuples(table.read(spark, end=at(days=1))) == sales[:1]
    assert (
        collect_sorted_tuples(table.read(spark, at(days=1), at(days=3))) == sales[1:2]
    )
    plan = table.read(spark, at(days=1))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(" in plan


def test_table_creation_rejects_schema_mismatch(spark, tmp_path):
    ParquetTable(str(tmp_path)).create_if_absent(spark)
    mismatched_definition = TableDefinition(
        "readings", READING, ["sensor_id"], "timestamp_ms"
    )
    with pytest.raises(ValueError, match="has the columns"):
        ParquetTable(str(tmp_path), mismatched_definition).create_if_absent(spark)


def test_document_is_stored_as_single_json_line(spark, tmp_path):
    document = ("0:1", 0, 1, "", "LOW_HUMIDITY", -(2**63), 'a "b"\r\n35°C')
    store = DocumentStore(str(tmp_path), id_field="_id")
    store.insert(frame(spark, store.read(spark).schema, [document]))
    (line,) = [
        line
        for path in tmp_path.glob("*.json")
        for line in path.read_bytes().splitlines()
    ]
    assert json.loads(line)["_id"] == "0:1"
    assert collect_sorted_tuples(store.read(spark)) == [(*document, None)]


def test_archive_overwrites_only_affected_date_partitions(spark, tmp_path):
    first = _make_sale("a")
    second = _make_sale("b", days=1)
    updated = _make_sale("b", "-99999999.99", days=1)
    for sales in ([first, second], [updated]):
        df = frame(spark, STORED_SALE, sales)
        archive = archive_by_day(df, SALES_TABLE, str(tmp_path), "day")
    assert collect_sorted_tuples(archive) == [
        (*first, date(2024, 1, 1)),
        (*updated, date(2024, 1, 2)),
    ]
    header = next(tmp_path.glob("day=2024-01-02/*.avro")).read_bytes()
    assert b'"type":"bytes","logicalType":"decimal","precision":10,"scale":2' in header


def test_avro_reader_resolves_fields_by_name_across_schema_versions(spark, tmp_path):
    versions = [
        frame(spark, READING, [("a", 1, 35.1, 20.0, 50.5)]),
        frame(spark, "temperature FLOAT, sensor_id STRING", [(None, "b")]),
    ]
    for df in versions:
        write_avro(
            df, str(tmp_path), build_avro_schema("reading", df.schema, optional=True)
        )
    assert collect_sorted_tuples(
        read_avro(spark, str(tmp_path), READING_READER_SCHEMA)
    ) == [
        (None, None, "a", 1, 35.099998474121094, 50.5, "celsius"),
        (None, None, "b", None, None, None, "celsius"),
    ]


def test_backfill_overwrites_only_affected_date_partitions(spark, tmp_path):
    loads = [
        [_make_sale("a"), _make_sale("b", days=1)],
        [_make_sale("b", "7.00", days=1, minutes=5)],
    ]
    for i, sales in enumerate(loads):
        df = frame(spark, STORED_SALE, sales)
        df.write.parquet(f"{tmp_path}/{i}/sales_transactions.parquet")
        summary = sales_summary_backfill(
            spark, f"{tmp_path}/{i}", f"{tmp_path}/summary"
        )
    assert collect_sorted_tuples(summary, "total_revenue") == [(-7.0,), (-1.0,)]
