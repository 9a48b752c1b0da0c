"""Plans for the sales summary: streaming and batch aggregation, late data and the changelog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.analytics import changelog, lateness
from tilth.analytics.sales import (
    WINDOW_KEY,
    sales_aggregates,
    validate_sales,
    summarise_sales,
)
from tilth.functions.times import DAY_MS, MINUTE_MS, utc_date
from tilth.operators.windows import windowed_aggregate
from tilth.schemas import POSITION_COLUMNS, SUMMARY
from tilth.sources.datasets import get_dataset_source, read_dataset, stream_dataset
from tilth.sources.files import FileSource, replace_partitions, write_table
from tilth.sources.replay import (
    Replay,
    in_arrival_order,
    slice_by_timestamp,
    replay_by_stream_time,
)
from tilth.sources.topics import COMMIT_ID, FileTopic
from tilth.storage import create_workspace
from tilth.streaming import serving
from tilth.streaming.runner import (
    LARGE_STATE_SETTINGS,
    Run,
    finish,
    run_replay,
    start_stateful,
    wait_for_input,
)
from tilth.streaming.summary import (
    PUBLISHED_SUMMARY,
    SalesSummaryJob,
    get_current_totals,
    start_live_summary,
)

CANDIDATE_GRACES_SECONDS = (0, 30, 60, 120, 300, 900, 3600)
LIVE_INTERVAL = "500 milliseconds"


def _read_valid_feed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_sales(
        read_dataset(spark, data_dir, "sales_feed"), "price_bytes"
    ).clean


def _replay_feed(
    spark: SparkSession, data_dir: str, workspace: str, parts: int = 1
) -> Replay:
    source = get_dataset_source(data_dir, "sales_feed", schema_from_data=True)
    return Replay(spark, source, in_arrival_order, workspace, parts=parts)


def _build_summary_job(workspace: str) -> SalesSummaryJob:
    return SalesSummaryJob(
        summary=FileTopic(f"{workspace}/summary", PUBLISHED_SUMMARY),
        quarantine=FileTopic(f"{workspace}/quarantine"),
        run=Run(f"{workspace}/progress"),
        price="price_bytes",
    )


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary job's final totals in batch, excluding late sales."""
    return lateness.summarise_on_time_sales(_read_valid_feed_sales(spark, data_dir))


def sales_summary_stream(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Run the summary job on the sales feed and return the latest published totals."""
    workspace = workspace or create_workspace(spark, "summary")
    job = _build_summary_job(workspace)
    run_replay(_replay_feed(spark, data_dir, workspace), job.start)
    return get_current_totals(job.summary.read(spark))


def sales_summary_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the summary job halfway through every partition and resume it as a new job."""
    workspace = create_workspace(spark, "summary-restart")
    replay = _replay_feed(spark, data_dir, workspace, parts=2)
    first_job = _build_summary_job(workspace)
    second_job = _build_summary_job(workspace)

    run_replay(replay, first_job.start, part=0)
    # Spark lists input files when a DataFrame is created, so this remains a pre-restart snapshot.
    snapshot_df = get_current_totals(first_job.summary.read(spark)).selectExpr(
        *WINDOW_KEY, "total_quantity AS quantity_at_stop"
    )
    run_replay(replay, second_job.start, part=1)

    return (
        get_current_totals(second_job.summary.read(spark))
        .join(snapshot_df, WINDOW_KEY, "left")
        .select(*WINDOW_KEY, "quantity_at_stop", "total_quantity", "total_revenue")
    )


def sales_summary_live_updates(
    spark: SparkSession, data_dir: str, step_ms: int = DAY_MS
) -> DataFrame:
    """Publish running totals on a processing-time trigger and return the latest per window.

    Each micro-batch covers `step_ms` of stream time in every partition.
    """
    workspace = create_workspace(spark, "live-summary")
    sales_df = _read_valid_feed_sales(spark, data_dir).select(
        *POSITION_COLUMNS, "record_ts", "category", "quantity", "price"
    )
    stream_df, batches = replay_by_stream_time(sales_df, step_ms, workspace)
    summary_topic = FileTopic(f"{workspace}/summary", PUBLISHED_SUMMARY)
    run = Run(f"{workspace}/progress", LIVE_INTERVAL)
    query = start_live_summary(stream_df, summary_topic, run)
    try:
        for _ in batches:
            wait_for_input(query)
    finally:
        query.stop()
    return get_current_totals(summary_topic.read(spark))


def sales_summary_backfill(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Backfill the summary from stored sales, overwriting only the date partitions they cover."""
    destination = destination or create_workspace(spark, "summary-backfill")
    summary_df = summarise_sales(
        read_dataset(spark, data_dir, "sales_transactions"), "inserted_at"
    )
    with_date_df = summary_df.withColumn(
        "sale_date", utc_date(F.timestamp_millis("window_start"))
    )
    replace_partitions(
        with_date_df.hint("rebalance", "sale_date"), destination, "sale_date"
    )
    return (
        FileSource(destination, with_date_df.schema).read(spark).select(*SUMMARY.names)
    )


def sales_hopping_windows(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Aggregate the sales stream by category in five-minute windows that slide every minute."""
    workspace = workspace or create_workspace(spark, "hopping-windows")
    source = get_dataset_source(data_dir, "sales_transactions")
    columns = ["category", "quantity", "price", "inserted_at"]
    replay = Replay(
        spark, source, slice_by_timestamp("inserted_at"), workspace, columns
    )
    aggregates = [F.count("*").alias("sale_count"), *sales_aggregates()]
    totals_df = windowed_aggregate(
        replay.stream,
        ["category"],
        "inserted_at",
        aggregates,
        5 * MINUTE_MS,
        slide_ms=MINUTE_MS,
    ).withColumn("total_revenue", F.col("total_revenue").cast("double"))
    topic = FileTopic(f"{workspace}/totals")
    run = Run(f"{workspace}/progress")
    run_replay(
        replay, lambda _: start_stateful(totals_df, topic.publish, run, mode="update")
    )
    return get_current_totals(topic.read(spark))


def closed_product_windows(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Emit per-product sales and price aggregates once for each 15-minute window as it closes."""
    workspace = workspace or create_workspace(spark, "product-windows")
    source = get_dataset_source(data_dir, "sales_transactions")
    replay = Replay(spark, source, slice_by_timestamp("inserted_at"), workspace)
    sort_key = F.struct("inserted_at", "transaction_id")
    aggregates = [
        F.count("*").alias("sale_count"),
        F.sum("quantity").alias("total_quantity"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
        F.min_by("price", sort_key).alias("first_price"),
        F.max_by("price", sort_key).alias("last_price"),
    ]
    windows_df = windowed_aggregate(
        replay.stream, ["product_id"], "inserted_at", aggregates, size_ms=15 * MINUTE_MS
    )
    topic = FileTopic(f"{workspace}/windows")
    run = Run(f"{workspace}/progress")
    run_replay(
        replay,
        lambda _: start_stateful(
            windows_df, topic.publish, run, "append", LARGE_STATE_SETTINGS
        ),
    )
    return topic.read(spark).drop(COMMIT_ID)


def late_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sales that arrive after the grace period to a side output, and return them."""
    late_df = lateness.find_late_sales(_read_valid_feed_sales(spark, data_dir))
    return write_table(late_df, create_workspace(spark, "late-sales"))


def sales_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the summary's running totals after each on-time sale."""
    return lateness.compute_running_totals(_read_valid_feed_sales(spark, data_dir))


def late_sales_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the late sales into the on-time summary table, and return the corrected windows."""
    table = lateness.open_correctable_summary(
        create_workspace(spark, "corrected-summary")
    )
    lateness.write_corrected_summary(_read_valid_feed_sales(spark, data_dir), table)
    revenue_casts = {
        name: F.col(name).cast("double")
        for name in ("published_revenue", "total_revenue")
    }
    return table.read(spark).where("late_sales > 0").withColumns(revenue_casts)


def grace_period_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sales dropped as late under grace periods from zero to one hour."""
    sales_df = _read_valid_feed_sales(spark, data_dir)
    return lateness.compare_grace_periods(sales_df, CANDIDATE_GRACES_SECONDS)


def window_clock_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-minute quantities when windowing by publish time versus insert time."""
    return lateness.compare_window_clocks(read_dataset(spark, data_dir, "sales_feed"))


def summary_table_upsert(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Upsert the summary changelog into a serving table, and return the table."""
    workspace = workspace or create_workspace(spark, "serving-table")
    table = serving.summary_table(f"{workspace}/table")
    changelog_df = stream_dataset(spark, data_dir, "summary_changelog")
    finish(
        serving.start_summary_upserts(changelog_df, table, Run(f"{workspace}/progress"))
    )
    return table.read(spark)


def summary_changelog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the changelog for missing fields, invalid windows or keys, and decreasing totals."""
    return changelog.audit_changelog(read_dataset(spark, data_dir, "summary_changelog"))


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the changelog by hour and day without double-counting running totals."""
    return changelog.roll_up_changelog(
        read_dataset(spark, data_dir, "summary_changelog")
    )
