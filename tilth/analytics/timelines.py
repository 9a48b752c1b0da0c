"""Per-sensor time series analytics, ordered by device time (`timestamp_ms`), even if out of range.

A re-sent reading has the same sensor id and timestamp, so every analysis first
deduplicates on that key, keeping the record with the lowest log position.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.functions.numeric import in_declared_range, is_finite
from tilth.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, floor_to
from tilth.operators.keys import first_per_key
from tilth.operators.rules import HEAT_LIMIT
from tilth.operators.series import Series
from tilth.operators.smoothing import smooth_exponentially
from tilth.schemas import MEASURES, POSITION_COLUMNS

_READING_KEY = ["sensor_id", "timestamp_ms"]
# There is at most one reading per sensor per millisecond, so this bounds the rows per block.
_BLOCK_MS = 3 * HOUR_MS


def _deduplicate_readings(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    keyed_readings = readings.dropna(subset=_READING_KEY).select(
        *_READING_KEY, *POSITION_COLUMNS, *measures
    )
    return first_per_key(keyed_readings, _READING_KEY, POSITION_COLUMNS).drop(
        *POSITION_COLUMNS
    )


def _build_sensor_series(
    readings: DataFrame, measures: Sequence[str] = ("temperature",)
) -> Series:
    deduplicated = _deduplicate_readings(readings, measures)
    return Series.by_width(deduplicated, ["sensor_id"], "timestamp_ms", _BLOCK_MS)


def compute_hourly_statistics(readings: DataFrame) -> DataFrame:
    """Compute the count, min, max and mean of finite values per sensor, hour and measure."""
    stat_exprs = []
    for measure in MEASURES:
        value_sql = f"IF(abs({measure}) < double('inf'), {measure}, NULL)"
        stat_exprs.append(
            f"""struct('{measure}' AS measure_name, count({value_sql}) AS readings,
                min({value_sql}) AS min_value, max({value_sql}) AS max_value, avg({value_sql}) AS mean_value)"""
        )
    return (
        _deduplicate_readings(readings, MEASURES)
        .groupBy("sensor_id", floor_to("timestamp_ms", HOUR_MS).alias("hour_start"))
        .agg(F.expr(f"array({', '.join(stat_exprs)}) AS measures"))
        .select("sensor_id", "hour_start", F.inline("measures"))
        .where("readings > 0")
    )


def find_heat_episodes(
    readings: DataFrame, threshold: float = HEAT_LIMIT, max_gap_ms: int = HOUR_MS
) -> DataFrame:
    """Find runs of consecutive readings above `threshold`, with each run's earliest peak time."""
    # Bitwise NOT reverses the timestamp's sort order, so the max struct is the earliest peak.
    flagged = _build_sensor_series(readings.where(is_finite("temperature"))).transform(
        lambda df: df.selectExpr(
            "*",
            f"temperature > float({threshold}) AS is_hot",
            "struct(temperature, ~timestamp_ms AS inverted_ms) AS peak",
        )
    )
    runs = flagged.runs(
        same=["is_hot"], totals={"peak": F.max}, max_gap=max_gap_ms, keep="is_hot"
    )
    return runs.rows.selectExpr(
        "sensor_id",
        "run_start AS start_ms",
        "run_end AS end_ms",
        "run_length AS readings",
        "peak.temperature AS peak_temperature",
        "~peak.inverted_ms AS peak_ms",
    )


def find_flatlines(readings: DataFrame, min_readings: int = 6) -> DataFrame:
    """Find runs of at least `min_readings` in which none of a sensor's measures changes."""
    series = _build_sensor_series(readings.where(is_finite(*MEASURES)), MEASURES)
    runs = series.runs(same=MEASURES, keep=f"run_length >= {min_readings}")
    return runs.rows.selectExpr(
        "sensor_id",
        "run_start AS start_ms",
        "run_end AS end_ms",
        "run_length AS readings",
        *MEASURES,
    )


def find_spikes(
    readings: DataFrame, lookback: int = 5, min_deviation: float = 5
) -> DataFrame:
    """Find temperatures that differ from their baseline by more than `min_deviation`.

    The baseline is the lower median of the previous `lookback` readings.
    """
    lag_specs = {
        f"before_{lag}": ("temperature", -lag) for lag in range(1, lookback + 1)
    }
    baseline_sql = f"sort_array(array({', '.join(lag_specs)}))[{(lookback - 1) // 2}]"
    return (
        _build_sensor_series(readings.where(is_finite("temperature")))
        .with_neighbours(**lag_specs)
        .rows.where(f"before_{lookback} IS NOT NULL")
        .selectExpr(*_READING_KEY, "temperature", f"{baseline_sql} AS baseline")
        .where(f"abs(double(temperature) - double(baseline)) > {min_deviation}")
        .selectExpr(
            "*",
            f"temperature > {HEAT_LIMIT} AND baseline <= {HEAT_LIMIT} AS is_doubtful_alert",
        )
    )


def compute_heat_exposure(
    readings: DataFrame,
    threshold: float = HEAT_LIMIT,
    max_hold_ms: int = 30 * MINUTE_MS,
) -> DataFrame:
    """Compute time covered, time above `threshold` and degree hours per sensor and UTC day.

    Each reading is carried forward until the next one, for at most `max_hold_ms`.
    """
    # Times are relative to midnight of the reading's day, so extreme timestamps cannot overflow.
    intervals = (
        _build_sensor_series(readings.where(is_finite("temperature")))
        .with_neighbours(next_ms=("timestamp_ms", 1))
        .rows.selectExpr(
            "*",
            f"pmod(timestamp_ms, {DAY_MS}) AS from_ms",
            f"from_ms + least(try_subtract(next_ms, timestamp_ms), {max_hold_ms}) AS until_ms",
            f"greatest(double(temperature) - float({threshold}), 0) AS excess",
        )
    )
    return (
        intervals.selectExpr(
            "*", f"explode(sequence(0, until_ms - 1, {DAY_MS}L)) AS midnight"
        )
        .selectExpr(
            "*",
            "try_add(timestamp_ms, midnight - from_ms) AS day_start",
            f"least(until_ms, midnight + {DAY_MS}) - greatest(from_ms, midnight) AS held_ms",
        )
        .groupBy("sensor_id", "day_start")
        .agg(
            F.sum("held_ms").alias("covered_ms"),
            F.expr("sum(IF(excess > 0, held_ms, 0)) AS hot_ms"),
            F.expr(f"sum(excess * held_ms) / {HOUR_MS} AS degree_hours"),
        )
    )


def resample_temperature(
    readings: DataFrame, step_ms: int = 15 * MINUTE_MS, max_gap_ms: int = HOUR_MS
) -> DataFrame:
    """Resample temperatures at multiples of `step_ms`, interpolating gaps up to `max_gap_ms`."""
    pairs = (
        _build_sensor_series(readings.where(in_declared_range("temperature")))
        .with_neighbours(
            next_ms=("timestamp_ms", 1), next_temperature=("temperature", 1)
        )
        .rows.selectExpr(
            "*",
            "try_subtract(next_ms, timestamp_ms) AS to_next_ms",
            f"pmod(-(timestamp_ms % {step_ms}), {step_ms}) AS to_grid_ms",
            f"IF(to_next_ms <= {max_gap_ms}, to_next_ms - 1, 0) AS reach_ms",
        )
    )
    delta_sql = "(double(next_temperature) - temperature) * (ahead_ms / to_next_ms)"
    return (
        pairs.where("to_grid_ms <= reach_ms")
        .selectExpr(
            "*", f"explode(sequence(to_grid_ms, reach_ms, {step_ms})) AS ahead_ms"
        )
        .selectExpr(
            "sensor_id",
            "timestamp_ms + ahead_ms AS grid_ms",
            f"temperature + IF(ahead_ms = 0, 0D, {delta_sql}) AS temperature",
            "IF(ahead_ms = 0, 0, to_next_ms) AS gap_ms",
        )
    )


def smooth_temperature(readings: DataFrame, alpha: float = 0.2) -> DataFrame:
    """Return each in-range temperature with its exponential moving average as `smoothed`."""
    series = _build_sensor_series(readings.where(in_declared_range("temperature")))
    return smooth_exponentially(series, "temperature", alpha)
