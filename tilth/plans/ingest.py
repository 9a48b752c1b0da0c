"""Plans for loading and exporting the relational sales table, as single stages or end to end."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.analytics.reconciliation import compare_watermark_delays
from tilth.deployment import Deployment
from tilth.flows import SalesFlow, SensorFlow
from tilth.functions.numeric import decimal_to_bytes
from tilth.operators.primary_keys import mark_key_conflicts
from tilth.operators.validation import explode_errors, validate_records
from tilth.schemas import POSITION_COLUMNS
from tilth.sources.avro import archive_by_day
from tilth.sources.datasets import get_dataset_source, read_dataset
from tilth.sources.replay import Replay, slice_by_timestamp
from tilth.sources.tables import SALES_TABLE, ExportedTable, ParquetTable
from tilth.sources.topics import TopicFolder
from tilth.storage import create_workspace, write_if_absent
from tilth.streaming.poller import POLLED_SALE, TablePoller
from tilth.streaming.runner import run_replay
from tilth.streaming.summary import get_current_totals

DAILY_POLL_ENDS = [datetime(2025, 7, day, tzinfo=UTC) for day in (8, 9, 10)]
HOLD_BACKS_SECONDS = (0, 2, 10, 60, 300, 900, 3600)


def _replay_raw_sales(spark: SparkSession, data_dir: str, workspace: str) -> Replay:
    """Build a replay of the raw sales, sliced by timestamp.

    Records with the same primary key fall in the same second, and therefore in the same batch.
    """
    raw_sales = get_dataset_source(data_dir, "raw_transactions")
    return Replay(spark, raw_sales, slice_by_timestamp("record_ts"), workspace)


def _build_flow_with_stored_sales(
    spark: SparkSession, data_dir: str, workspace: str
) -> SalesFlow:
    stored_sales = read_dataset(spark, data_dir, "sales_transactions")
    table_path = f"{workspace}/table"
    write_if_absent(
        spark, table_path, lambda path: ParquetTable(path).append(stored_sales)
    )
    return replace(SalesFlow.under(workspace), table=ParquetTable(table_path))


def constraint_violations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """List the column constraint violations of each raw sale, or raise on any if `strict`."""
    validation_result = validate_records(
        read_dataset(spark, data_dir, "raw_transactions"), SALES_TABLE.checks()
    )
    if strict:
        validation_result.strict()
    return explode_errors(validation_result.faulty, POSITION_COLUMNS)


def primary_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw sales that violate the primary key, distinguishing replays from key collisions."""
    valid_sales = validate_records(
        read_dataset(spark, data_dir, "raw_transactions"), SALES_TABLE.checks()
    ).clean
    incoming_rows = valid_sales.select(
        *POSITION_COLUMNS, *SALES_TABLE.conformed_columns("record_ts")
    )
    key_columns = list(SALES_TABLE.primary_key)
    existing_rows = ExportedTable(
        get_dataset_source(data_dir, "sales_transactions")
    ).rivals_of(incoming_rows)
    flagged = mark_key_conflicts(incoming_rows, existing_rows, key_columns)
    return flagged.where("held_by IS NOT NULL").select(
        *POSITION_COLUMNS, *key_columns, "held_by", "is_replay"
    )


def load_transactions_table(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Stream the raw sales into a copy of the sales table, and return the table."""
    workspace = workspace or create_workspace(spark, "table-loader")
    flow = _build_flow_with_stored_sales(spark, data_dir, workspace)
    run_replay(_replay_raw_sales(spark, data_dir, workspace), flow.start_loader)
    return flow.table.read(spark)


def publish_sales_increments(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Publish the sales table in daily polls and a final catch-up poll, with a restart midway."""
    workspace = workspace or create_workspace(spark, "table-poller")
    table = ExportedTable(get_dataset_source(data_dir, "sales_transactions"))
    topics = TopicFolder(f"{workspace}/topics")

    initial_poller = TablePoller(table, topics, f"{workspace}/progress")
    for poll_end in DAILY_POLL_ENDS[:2]:
        initial_poller.poll(spark, poll_end)
    restarted_poller = TablePoller(table, topics, f"{workspace}/progress")
    for poll_end in DAILY_POLL_ENDS[2:]:
        restarted_poller.poll(spark, poll_end)
    restarted_poller.catch_up(spark)

    published_sales = topics.topic("sales-transactions", POLLED_SALE).read(spark)
    return published_sales.select(
        "poll_no",
        "topic",
        "record_key",
        "transaction_id",
        "product_id",
        "category",
        "quantity",
        F.hex(decimal_to_bytes("price")).alias("price_hex"),
        "inserted_at",
    )


def poll_hold_back_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving raw sales for each candidate watermark delay of the sales flow."""
    raw_sales = read_dataset(spark, data_dir, "raw_transactions")
    return compare_watermark_delays(
        validate_records(raw_sales, SALES_TABLE.checks()).clean, HOLD_BACKS_SECONDS
    )


def sales_end_to_end(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Run the sales flow seeded with the stored sales, and return the final summary."""
    workspace = workspace or create_workspace(spark, "sales-flow")
    flow = _build_flow_with_stored_sales(spark, data_dir, workspace)
    run_replay(_replay_raw_sales(spark, data_dir, workspace), flow.start_loader)
    flow.publish_and_summarise(spark, flush=True)
    return get_current_totals(flow.summary.read(spark))


def run_both_flows(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Backfill the sensor and sales flows into empty sinks, and count the records at each stage."""
    workspace = workspace or create_workspace(spark, "both-flows")
    deployment = Deployment(
        telemetry=get_dataset_source(data_dir, "sensor_telemetry"),
        raw_sales=get_dataset_source(data_dir, "raw_transactions"),
        sensors=SensorFlow.under(workspace),
        sales=SalesFlow.under(workspace),
    )
    deployment.backfill(spark)
    return deployment.tally(spark)


def avro_sales_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the sales table as Avro files partitioned by day, and read the archive back."""
    sales = read_dataset(spark, data_dir, "sales_transactions")
    return archive_by_day(
        sales, SALES_TABLE, create_workspace(spark, "sales-archive"), "sale_date"
    )
