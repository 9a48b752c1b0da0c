"""Test the Spark physical plan properties that the library relies on to scale."""

import re

import pytest

from tilth.analytics.sales import summarise_sales
from tilth.operators.frames import decode_frames
from tilth.operators.joins import join_lookup
from tilth.operators.rules import detect_alerts
from tilth.operators.windows import mark_late_records
from tilth.plans import alerts, records, shop, summaries, synthetic, telemetry
from tilth.schemas import READING, READING_WRITER_SCHEMAS
from tilth.sources.datasets import read_dataset


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_alert_detection_uses_one_column_pruned_scan_and_no_shuffle(spark, small_dir):
    readings_df = read_dataset(spark, small_dir, "sensor_telemetry")
    plan = get_physical_plan(detect_alerts(readings_df).select("details"))
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan
    assert "ReadSchema: struct<temperature:float,humidity:float>" in plan


def test_alert_thresholds_are_pushed_down_to_scan(spark, small_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    pushed_filters = get_physical_plan(
        alerts.sensor_alerts(session, small_dir)
    ).partition("PushedFilters")[2]
    assert (
        "GreaterThan(temperature,35.0)" in pushed_filters
        and "LessThan(humidity,20.0)" in pushed_filters
    )


@pytest.mark.parametrize(
    ("plan", "scans"),
    [
        (records.log_partition_health, 4),
        (shop.price_outliers, 2),
        (summaries.sales_changelog, 2),
        (telemetry.sensor_clock_skew, 2),
        (telemetry.smoothed_temperature, 1),
    ],
)
def test_plan_branches_reuse_scans(spark, small_dir, plan, scans):
    result_df = plan(spark, small_dir)
    result_df.toArrow()
    assert (
        get_physical_plan(result_df).partition("== Initial Plan")[0].count("FileScan")
        == scans
    )


def test_sales_summary_partially_aggregates_before_its_only_shuffle(spark, small_dir):
    sales_df = read_dataset(spark, small_dir, "sales_transactions")
    _, pre_shuffle_plan = get_physical_plan(
        summarise_sales(sales_df, "inserted_at")
    ).split("Exchange")
    assert "partial_sum" in pre_shuffle_plan


def test_late_record_detection_does_not_sort_by_offset(spark, small_dir):
    plan = get_physical_plan(
        mark_late_records(
            read_dataset(spark, small_dir, "sales_feed"), {"late": 60_000}
        )
    )
    assert not re.search(r"Sort \[[^\]]*log_offset", plan)


def test_frames_of_all_schema_versions_are_decoded_in_one_pass(spark, small_dir):
    frames_df = read_dataset(spark, small_dir, "telemetry_frames")
    plan = get_physical_plan(
        decode_frames(frames_df, "frame_bytes", READING_WRITER_SCHEMAS, READING)
    )
    assert plan.count("FileScan") == plan.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize(("text_length", "is_salted"), [(1, False), (100, True)])
def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(
    spark, text_length, is_salted
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 1000)
    df = session.range(10_000).selectExpr("id", "id % 10 AS key")
    lookup_df = (
        df.select("key")
        .distinct()
        .selectExpr("key", f"repeat('x', {text_length}) AS text")
    )
    joined_df = join_lookup(df, lookup_df, ["key"])
    plan = get_physical_plan(joined_df)
    assert ("_salt" in plan) == ("Exchange hashpartitioning" in plan) == is_salted
    assert joined_df.count() == 10_000


@pytest.mark.parametrize(
    "plan",
    [
        alerts.top_alerting_sensors,
        shop.top_products_hourly,
        telemetry.telemetry_sample_per_sensor,
    ],
)
def test_per_key_limit_is_applied_before_shuffle(spark, small_dir, plan):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_physical_plan(plan(spark, small_dir))
    )


@pytest.mark.parametrize(
    "plan",
    [
        alerts.threshold_sweep,
        records.decode_price_bytes,
        shop.heat_sales_correlation,
        shop.sales_minute_series,
        summaries.grace_period_sweep,
        synthetic.generate_transactions,
        telemetry.multivariate_reading_anomalies,
        telemetry.smoothed_temperature,
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(large_scale, small_dir, plan):
    physical_plan = get_physical_plan(plan(large_scale, small_dir))
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", physical_plan)
