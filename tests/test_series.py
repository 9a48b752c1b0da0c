"""Test that operators that split skewed keys match the equivalent unsplit computation."""

import random
import statistics
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from tests.helpers import at, frame, collect_sorted_tuples
from tilth.analytics import timelines
from tilth.operators.joins import join_lookup
from tilth.operators.medians import lower_median
from tilth.operators.nearest import with_nearest_time
from tilth.operators.series import BLOCK, Series
from tilth.operators.smoothing import smooth_exponentially
from tilth.operators.windows import (
    compute_tick_offsets,
    mark_late_records,
    compute_partition_stream_times,
)
from tilth.sources.datasets import DATASETS


def _generate_points() -> dict:
    """Generate points per key with increasing, irregular times and frequently repeated values."""
    rng = random.Random(0)
    lengths = {"busy": 300, "short": 7, "single": 1, None: 20}
    return {
        key: [
            (time, rng.choice([1, 1, 1, 1, 2, None]))
            for time in sorted(rng.sample(range(-length, length), length))
        ]
        for key, length in lengths.items()
    }


POINTS = _generate_points()


@pytest.fixture(params=[1, 4, 25, "balanced"])
def series(request, large_scale):
    rows = [(key, *point) for key, points in POINTS.items() for point in points]
    df = frame(large_scale, "key STRING, time BIGINT, value INT", rows)
    if request.param == "balanced":
        return Series.balanced(df, ["key"], ["time"])
    return Series.by_width(df, ["key"], "time", request.param)


def test_lag_and_lead_cross_block_boundaries(series):
    def value_at(points, index):
        return points[index][1] if 0 <= index < len(points) else None

    assert series.blocked.where("key = 'busy'").select(BLOCK).distinct().count() > 2
    result_df = series.with_neighbours(
        a=("value", -3), b=("value", -1), c=("value", 2)
    ).rows
    expected = [
        (key, *point, *(value_at(points, index + offset) for offset in (-3, -1, 2)))
        for key, points in POINTS.items()
        for index, point in enumerate(points)
    ]
    assert collect_sorted_tuples(result_df) == expected


def test_running_aggregates_carry_across_blocks(series):
    result = series.with_running(
        total=(F.sum, F.expr("coalesce(value, 0)")), first=(F.min, F.col("time"))
    )
    expected = [
        (key, *point, total, points[0][0])
        for key, points in POINTS.items()
        for point, total in zip(points, accumulate(value or 0 for _, value in points))
    ]
    assert collect_sorted_tuples(result.rows) == expected


@pytest.mark.parametrize("max_gap", [None, 3])
def test_runs_are_merged_across_blocks(series, max_gap):
    expected = []
    for key, points in POINTS.items():
        gaps = (
            current[0] - previous[0]
            for previous, current in zip(points[:1] + points, points)
        )
        session_ids = accumulate(max_gap is not None and gap > max_gap for gap in gaps)
        for (_, value), run in groupby(
            zip(session_ids, points), lambda item: (item[0], item[1][1])
        ):
            times = [time for _, (time, _) in run]
            expected.append((key, times[0], times[-1], len(times), value))
    runs_df = series.runs(same=["value"], max_gap=max_gap).rows
    assert (
        collect_sorted_tuples(
            runs_df, "key", "run_start", "run_end", "run_length", "value"
        )
        == expected
    )


@pytest.mark.parametrize("weight", [0.05, 0.2, 0.99])
def test_exponential_smoothing_matches_recursive_formula_on_long_series(spark, weight):
    rng = random.Random(1)
    values = [rng.uniform(15, 45) for _ in range(15_000)]
    df = frame(spark, "time BIGINT, value DOUBLE", list(enumerate(values)))
    series = Series.by_width(df.withColumn("key", F.lit("a")), ["key"], "time", 700)
    expected = accumulate(
        values, lambda level, value: weight * value + (1 - weight) * level
    )
    smoothed = collect_sorted_tuples(
        smooth_exponentially(series, "value", weight), "time", "smoothed"
    )
    assert [level for _, level in smoothed] == pytest.approx(list(expected), rel=1e-13)


def test_medians_are_exact_for_wide_ranges_and_repeated_values(large_scale):
    rng = random.Random(2)
    values = {
        "even": [1, 2],
        "repeated": [5] * 50 + [-7] * 50,
        "wide": [rng.randrange(-(10**6), 10**6) for _ in range(999)],
    }
    rows = [(key, value) for key in values for value in [*values[key], None]]
    medians_df = lower_median(
        frame(large_scale, "key STRING, value BIGINT", rows), ["key"], "value"
    )
    assert collect_sorted_tuples(medians_df) == [
        (k, statistics.median_low(v), len(v)) for k, v in values.items()
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(large_scale, how):
    keys = ["busy"] * 60 + ["unknown"] * 30 + [None] * 30 + ["rare"]
    df = frame(large_scale, "no INT, key STRING", list(enumerate(keys)))
    lookup_rows = [("busy", 1), ("busy", 2), ("rare", 3), (None, 4), ("unused", 5)]
    lookup_df = frame(large_scale, "key STRING, value INT", lookup_rows)
    joined_df = join_lookup(df, lookup_df, ["key"], how, rows_per_salt=5)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        df.join(lookup_df, "key", how)
    )
    if how != "left_anti":
        assert (
            len(
                set(
                    collect_sorted_tuples(
                        joined_df.where("key = 'busy'"), "spark_partition_id()"
                    )
                )
            )
            > 2
        )


@pytest.mark.parametrize("size_ms", [60_000, 7_000])
def test_late_record_flags_match_sequential_replay(spark, size_ms):
    rng = random.Random(3)
    grace_periods_ms = {"none": 0, "short": 2_500, "long": 60_000}
    rows = [
        (i % 3, i, 500 * (i - rng.choice([0, 0, 0, 14, 120, 240]))) for i in range(900)
    ]
    schema = "log_partition BIGINT, log_offset BIGINT, ms BIGINT"
    records_df = frame(spark, schema, rows).selectExpr(
        "*", "timestamp_millis(ms) AS record_ts"
    )

    expected, stream_times = [], {}
    for partition, offset, ms in rows:
        stream_times[partition] = max(ms, stream_times.get(partition, ms))
        lateness_ms = stream_times[partition] - (ms // size_ms + 1) * size_ms
        expected.append(
            (offset, *(grace <= lateness_ms for grace in grace_periods_ms.values()))
        )

    assert (
        collect_sorted_tuples(
            mark_late_records(records_df, grace_periods_ms, size_ms),
            "log_offset",
            *grace_periods_ms,
        )
        == expected
    )
    prior_stream_times = compute_partition_stream_times(
        compute_tick_offsets(records_df.where("log_offset < 450"), 1)
    )
    resumed_df = mark_late_records(
        records_df.where("log_offset >= 450"),
        grace_periods_ms,
        size_ms,
        prior_stream_times,
    )
    assert (
        collect_sorted_tuples(resumed_df, "log_offset", *grace_periods_ms)
        == expected[450:]
    )


def test_nearest_time_has_inclusive_bounds_and_prefers_earlier_on_tie(spark):
    def make_times_df(*seconds):
        return frame(
            spark, "key INT, time TIMESTAMP", [(1, at(seconds=s)) for s in seconds]
        )

    events_df = make_times_df(-10.000001, -10, 0, 10, 10.000001, 30, 30, 31)
    matched_df = with_nearest_time(
        events_df, make_times_df(0, 20, 20), "key", "time", 10_000, "nearest"
    )
    first, second = at(seconds=0), at(seconds=20)
    expected = [None, first, first, first, second, second, second, None]
    assert [nearest for _, _, nearest in collect_sorted_tuples(matched_df)] == expected


def test_timeline_analytics_handle_int64_min_and_max_timestamps(spark):
    timestamps_ms = [-(2**63), 0, 2**63 - 1]
    rows = [
        (0, i, at(), None, "s", ms, 36.0, 30.0, 50.0)
        for i, ms in enumerate(timestamps_ms)
    ]
    readings_df = frame(spark, DATASETS["sensor_telemetry"], rows)
    assert collect_sorted_tuples(
        timelines.compute_heat_exposure(readings_df), "sum(hot_ms)"
    ) == [(3 * 1_800_000,)]
    assert collect_sorted_tuples(
        timelines.find_heat_episodes(readings_df), "peak_ms"
    ) == [(ms,) for ms in timestamps_ms]
    assert collect_sorted_tuples(timelines.resample_temperature(readings_df)) == [
        ("s", 0, 36.0, 0)
    ]
    assert timelines.compute_hourly_statistics(readings_df).count() == 9
