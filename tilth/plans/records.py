"""Plans for record pipelines: keying, routing, price decoding, offsets and reconciliation."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.analytics import reconciliation, sales
from tilth.functions.times import DAY_MS
from tilth.operators.transforms import (
    SALES_FEED_TRANSFORMS,
    Route,
    Transform,
    apply_transforms,
)
from tilth.operators.validation import required, validate_records
from tilth.schemas import POSITION_COLUMNS, RAW_SALE, STORED_SALE
from tilth.sources.datasets import get_dataset_source, read_dataset
from tilth.sources.files import write_table
from tilth.sources.keyed_table import KeyedTable
from tilth.sources.replay import Replay, in_position_order
from tilth.sources.tables import SALES_TABLE
from tilth.sources.topics import FileTopic, TopicFolder
from tilth.storage import create_workspace
from tilth.streaming import relay
from tilth.streaming.runner import Run, make_commit_id_factory, finish, run_replay

SHOP_ROUTE = Route("sales_transactions_([a-z0-9]+)", "sales-transactions.$1")
CONSUMER_FIRST_START = datetime(2025, 7, 12, 10, 32, tzinfo=UTC)
SECOND_REPLICA_LOAD = datetime(2025, 7, 1, tzinfo=UTC)
INPUT_LOGS = ("sensor_telemetry", "raw_transactions", "sales_feed", "alert_log")
PRICE_FIELDS = {
    "raw_transactions": "price",
    "sales_transactions": "price",
    "sales_feed": "price_bytes",
}


def decode_price_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the sales feed's binary prices and compute exact line revenue."""
    return sales.decode_prices(read_dataset(spark, data_dir, "sales_feed"))


def normalize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the float, decimal and binary prices of the three sales datasets to doubles."""
    return sales.unify_prices(
        {
            name: (read_dataset(spark, data_dir, name), field)
            for name, field in PRICE_FIELDS.items()
        }
    )


def record_transform_chain(
    spark: SparkSession,
    data_dir: str,
    transforms: Sequence[Transform] = SALES_FEED_TRANSFORMS,
    destination: str | None = None,
) -> DataFrame:
    """Apply key and topic transforms to polled records, quarantining those without a payload."""
    valid_df, invalid_df = validate_records(
        read_dataset(spark, data_dir, "polled_records"), required("payload")
    )
    invalid_df.write.parquet(
        f"{destination or create_workspace(spark, 'transform-chain')}/quarantine"
    )
    records_df = valid_df.select("topic", "polled_at", "payload.*")
    transformed_df = apply_transforms(records_df, transforms)
    return transformed_df.select("topic", "record_key", "polled_at", *STORED_SALE.names)


def route_by_pattern(
    spark: SparkSession, data_dir: str, route: Route = SHOP_ROUTE
) -> DataFrame:
    """Route polled records to topics by source table name and return per-topic totals."""
    workspace = create_workspace(spark, "routing")
    routed_df = route(read_dataset(spark, data_dir, "polled_records"))
    topics = TopicFolder(f"{workspace}/topics")
    topics.publish(routed_df, make_commit_id_factory(spark, f"{workspace}/progress")(0))
    return (
        topics.read(spark, routed_df.schema)
        .groupBy(F.col("topic").alias("destination"))
        .agg(
            F.count("*").alias("records"),
            F.expr("coalesce(sum(payload.quantity), 0) AS total_quantity"),
        )
    )


def upsert_polled_rows(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Upsert polled rows into a replica in two loads, keeping the latest version per key."""
    destination = destination or create_workspace(spark, "replica")
    polled_df = read_dataset(spark, data_dir, "polled_records").select(
        "topic", "payload.*", "polled_at"
    )
    valid_df, invalid_df = validate_records(polled_df, required(*STORED_SALE.names))
    invalid_df.write.parquet(f"{destination}/quarantine")
    replica = KeyedTable(
        f"{destination}/table",
        key=["topic", *SALES_TABLE.primary_key],
        version=["polled_at", "price", "quantity", "product_id", "category"],
        cluster_by=f"unix_millis(inserted_at) DIV {DAY_MS}",
    )
    in_first_load = F.col("polled_at") < SECOND_REPLICA_LOAD
    replica.upsert(valid_df.where(in_first_load))
    replica.upsert(valid_df.where(~in_first_load))
    return replica.read(spark)


def rekey_sales_by_category(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Republish the sales feed keyed by category."""
    workspace = workspace or create_workspace(spark, "rekeying")
    feed_df = get_dataset_source(data_dir, "sales_feed", schema_from_data=True).stream(
        spark
    )
    output_topic = FileTopic(f"{workspace}/rekeyed")
    quarantine_topic = FileTopic(f"{workspace}/quarantine")
    run = Run(f"{workspace}/progress")
    finish(
        relay.start_rekeying(feed_df, "category", output_topic, quarantine_topic, run)
    )
    return output_topic.read(spark).selectExpr(
        *POSITION_COLUMNS,
        "record_key",
        "previous_key",
        "transaction_id",
        "product_id",
        "category",
        "quantity",
        "hex(price_bytes) AS price_hex",
        "inserted_at",
    )


def dedupe_sales_stream(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Deduplicate and republish the sales feed across a query restart."""
    workspace = workspace or create_workspace(spark, "deduplication")
    output_topic = FileTopic(f"{workspace}/unique")
    run = Run(f"{workspace}/progress")
    source = get_dataset_source(data_dir, "sales_feed")
    key = SALES_TABLE.primary_key
    replay = Replay(spark, source, in_position_order, workspace, parts=2)
    run_replay(replay, lambda df: relay.start_deduplication(df, key, output_topic, run))
    deduped_df = output_topic.read(spark)
    return deduped_df.select(
        *POSITION_COLUMNS, "record_ts", *key, "product_id", "category", "quantity"
    )


def consume_from_latest(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Start a new consumer of raw sales from the latest offsets, skipping the backlog."""
    workspace = workspace or create_workspace(spark, "consumer")
    output_topic = FileTopic(f"{workspace}/consumed")
    run = Run(f"{workspace}/progress")
    source = get_dataset_source(data_dir, "raw_transactions")
    finish(
        relay.start_consumer(
            spark, source, output_topic, run, "latest", CONSUMER_FIRST_START
        )
    )
    return output_topic.read(spark).select(
        *POSITION_COLUMNS, "start_offset", "record_ts", *RAW_SALE.names
    )


def log_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every input log for offset gaps, redelivered records and out-of-order timestamps."""
    logs = {name: read_dataset(spark, data_dir, name) for name in INPUT_LOGS}
    return reconciliation.compute_partition_health(logs)


def reconcile_table_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sales that are missing, duplicated or mismatched in the feed; return hourly counts."""
    sales_df = read_dataset(spark, data_dir, "sales_transactions")
    unmatched_df = reconciliation.unmatched_sales(
        sales_df, read_dataset(spark, data_dir, "sales_feed")
    )
    materialised_df = write_table(
        unmatched_df, create_workspace(spark, "unmatched-sales")
    )
    return reconciliation.build_publishing_report(sales_df, materialised_df)


def transaction_id_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reused transaction IDs and the revenue that deduplicating by ID alone would drop."""
    sales_df = read_dataset(spark, data_dir, "sales_transactions")
    return reconciliation.find_duplicate_transaction_ids(sales_df)
