"""Test that sketches, samples and synthetic data stay within their documented bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import run_sql
from tests.helpers import StreamInputDir, to_pandas, collect_sorted_tuples
from tilth.analytics.sketches import (
    estimate_distinct_products,
    dominant_products,
    build_hourly_product_sketches,
)
from tilth.operators.sampling import sample_per_key
from tilth.plans import shop, shop_sql, synthetic, telemetry, telemetry_sql
from tilth.schemas import DECLARED_RANGES, MEASURES, POSITION_COLUMNS
from tilth.sources.generator import (
    TELEMETRY_DOMAINS,
    FloatDomain,
    generate,
    generate_stream,
)
from tilth.sources.topics import FileTopic
from tilth.streaming.runner import Run, finish, start, start_stateful


def _assert_percentile(values: list, percentile: int, estimate: float) -> None:
    values = np.array(values)
    assert values.min() <= estimate <= values.max()
    assert 100 * np.sum(values < estimate) <= (percentile + 1) * len(values)
    assert 100 * np.sum(values <= estimate) >= (percentile - 1) * len(values)


def test_daily_quantile_rank_error_is_within_one_percent(spark, data_dir):
    daily_values = run_sql(data_dir, telemetry_sql.DAILY_MEASURE_VALUES_SQL)
    exact = {
        (day, measure): values
        for day, measure, values in collect_sorted_tuples(daily_values)
    }
    rows = telemetry.approx_reading_quantiles(spark, data_dir).collect()
    assert len(rows) == 5 * len(exact)
    for row in rows:
        values = exact[row.reading_date, row.measure_name]
        assert row.readings == len(values)
        _assert_percentile(values, row.percent_point, row.estimate)


def test_publish_lag_rank_error_is_within_one_percent(spark, data_dir):
    exact = dict(
        collect_sorted_tuples(run_sql(data_dir, shop_sql.HOURLY_PUBLISH_LAGS_SQL))
    )
    rows = shop.approx_publish_lag(spark, data_dir).collect()
    assert len(rows) == 3 * len(exact)
    for row in rows:
        lags = exact[row.hour_start]
        assert (row.records, row.max_lag_ms) == (len(lags), max(lags))
        _assert_percentile(lags, row.percent_point, row.estimate)


def test_approx_distinct_products_are_within_tolerance(spark, data_dir):
    exact = collect_sorted_tuples(
        run_sql(data_dir, shop_sql.EXACT_DISTINCT_PRODUCTS_SQL)
    )
    estimated = collect_sorted_tuples(shop.approx_distinct_products(spark, data_dir))
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    assert [row[4] for row in estimated] == pytest.approx(
        [row[4] for row in exact], 0.05, 1
    )


def test_product_sketches_have_bounded_size_and_merge_without_double_counting(spark):
    feed_df = spark.range(400_000).selectExpr(
        "'seeds' AS category",
        "string(id % 150000) AS product_id",
        "timestamp_seconds(id DIV 100000 * 3600) AS record_ts",
    )
    sketches_df = build_hourly_product_sketches(feed_df)
    assert max(collect_sorted_tuples(sketches_df, "length(sketch)"))[0] < 17_000
    estimates = [
        count
        for _, count in collect_sorted_tuples(
            estimate_distinct_products(sketches_df), "grain", "products"
        )
    ]
    assert estimates == pytest.approx([150_000] + [100_000] * 4, rel=0.03)


def test_heavy_hitters_include_all_products_above_one_percent(spark, data_dir):
    counts = dict(
        collect_sorted_tuples(run_sql(data_dir, shop_sql.RECORDS_PER_PRODUCT_SQL))
    )
    total = sum(counts.values())
    rows = collect_sorted_tuples(shop.heavy_hitter_products(spark, data_dir))
    assert {row[0] for row in rows} >= {
        name for name in counts if counts[name] >= total / 100
    }
    for product, estimate, reported_total in rows:
        assert reported_total == total
        assert counts[product] >= total / 200 >= abs(estimate - counts[product])


def test_detects_heavy_hitter_in_long_tail_across_restarts(spark, tmp_path):
    input_dir = StreamInputDir(tmp_path, "sales_feed")
    updates_topic = FileTopic(f"{tmp_path}/updates")
    for batch in range(2):
        products = [
            f"brief-{batch}" if i < 290 else f"{batch}-{i}" for i in range(30_000)
        ]
        products[::100] = ["steady"] * 300
        input_dir.send(*({"product_id": product} for product in products))
        heavy_hitters_df = dominant_products(input_dir.source.stream(spark))
        query = start_stateful(
            heavy_hitters_df, updates_topic.publish, Run(f"{tmp_path}/run")
        )
        finish(query)
        assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    latest_update = updates_topic.read(spark).sort(F.desc("commit_id")).first()
    assert latest_update.total_records == 60_000
    assert dict(latest_update.products) == {"steady": pytest.approx(600, abs=150)}


def test_per_sensor_sample_is_uniform_and_weights_sum_to_row_count(spark, data_dir):
    sample = to_pandas(telemetry.telemetry_sample_per_sensor(spark, data_dir))
    records = run_sql(data_dir, telemetry_sql.RECORD_PLACES_SQL).to_pandas()
    joined = sample.merge(
        records, on=[*POSITION_COLUMNS, "sensor_id"], validate="one_to_one"
    )
    counts = records.groupby("sensor_id").size()
    assert (
        joined.groupby("sensor_id").size().to_dict() == counts.clip(upper=50).to_dict()
    )
    assert joined.groupby("sensor_id").weight.sum().to_dict() == pytest.approx(
        counts.to_dict()
    )
    assert abs(joined.place.mean() - 0.5) <= 1.5 / math.sqrt(len(joined))


def test_sample_is_independent_of_row_order(spark):
    df = spark.range(1000).selectExpr("id", "id % 3 AS key")
    input_dfs = (df, df.repartition(7).sortWithinPartitions(F.desc("id")))
    first, second = (
        collect_sorted_tuples(sample_per_key(input_df, "key", ["id"], 10))
        for input_df in input_dfs
    )
    assert first == second


def _assert_uniform(counts, num_bins: int) -> None:
    expected = sum(counts) / num_bins
    assert len(counts) <= num_bins
    observed = np.pad(np.array(counts), (0, num_bins - len(counts)))
    assert np.abs(observed - expected).max() <= 5 + 6 * math.sqrt(expected)


def _assert_uniform_in_range(values, column: str) -> None:
    assert values.between(*DECLARED_RANGES[column], inclusive="left").all()
    _assert_uniform(np.histogram(values, 10, DECLARED_RANGES[column])[0], 10)


def test_generated_readings_are_uniform_and_independent(spark, medium_dir):
    readings = to_pandas(synthetic.generate_telemetry(spark, medium_dir))
    assert sorted(readings.row_id) == list(
        range(len(run_sql(medium_dir, "FROM sensor_telemetry")))
    )
    assert readings.sensor_id.str.fullmatch("sensor_[0-9]{3}").all()
    assert readings.record_key.equals(readings.sensor_id)
    _assert_uniform(readings.sensor_id.value_counts(), 1000)
    for column in ("timestamp_ms", *MEASURES):
        _assert_uniform_in_range(readings[column], column)
    _assert_uniform(
        readings.groupby(
            [(readings.temperature - 15) // 10, readings.humidity // 10]
        ).size(),
        12,
    )


def test_generated_sales_are_uniform_and_independent(spark, medium_dir):
    sales = to_pandas(synthetic.generate_transactions(spark, medium_dir))
    assert sales.transaction_id.str.fullmatch("tx[1-9]{5}").all()
    assert sales.product_id.str.fullmatch("prod_[1-9]{3}").all()
    assert sales.record_key.equals(sales.transaction_id)
    assert set(sales.quantity) == set(range(1, 10))
    _assert_uniform(sales.product_id.value_counts(), 9**3)
    _assert_uniform(sales.groupby(["category", "quantity"]).size(), 6 * 9)
    _assert_uniform_in_range(sales.price, "price")


def test_float_domain_upper_bound_is_exclusive(spark):
    bounds_df = spark.range(-1, 1).select(FloatDomain(15, 45).draw(F.col("id")))
    assert collect_sorted_tuples(bounds_df) == [
        (15.0,),
        (float(np.float32(44.999996)),),
    ]


def test_generated_row_depends_only_on_seed_and_id(spark, tmp_path):
    def generate_rows(num_rows, seed):
        return collect_sorted_tuples(
            generate(spark, TELEMETRY_DOMAINS, "sensor_id", num_rows, seed)
        )

    assert generate_rows(30, 1) == generate_rows(500, 1)[:30] != generate_rows(30, 2)
    topic = FileTopic(f"{tmp_path}/generated")
    stream_df = generate_stream(
        spark, TELEMETRY_DOMAINS, "sensor_id", rows_per_batch=30, seed=1
    )
    finish(start(stream_df, topic.publish, Run(f"{tmp_path}/run")))
    assert collect_sorted_tuples(topic.read(spark).drop("commit_id")) == generate_rows(
        30, 1
    )
