"""DuckDB reference queries for the plans in `telemetry` that have exact results."""

from tilth.plans.shared_sql import (
    floor_to_multiple_sql,
    epoch_millis_sql,
    period_start_sql,
)

_TEMPERATURE_IN_RANGE = "temperature >= 15 AND temperature < 45"
_HUMIDITY_IN_RANGE = "humidity >= 10 AND humidity < 50"
_FERTILITY_IN_RANGE = "soil_fertility >= 40 AND soil_fertility < 100"
_TIMESTAMP_IN_RANGE = "timestamp_ms >= 1700000000000 AND timestamp_ms < 1800000000000"
_ALL_FINITE = (
    "isfinite(temperature) AND isfinite(humidity) AND isfinite(soil_fertility)"
)
_TIMELINE_WINDOW = "WINDOW timeline AS (PARTITION BY sensor_id ORDER BY timestamp_ms)"


def _deduplicated_readings_sql(condition: str) -> str:
    return f"""(
        FROM sensor_telemetry
        WHERE sensor_id IS NOT NULL AND timestamp_ms IS NOT NULL AND {condition}
        QUALIFY row_number() OVER (
            PARTITION BY sensor_id, timestamp_ms ORDER BY log_partition, log_offset) = 1
    )"""


def _measure_error_sql(name: str, range_condition: str) -> str:
    return f"""CASE WHEN {name} IS NULL THEN 'missing' WHEN NOT isfinite({name}) THEN 'not_finite'
                    WHEN NOT ({range_condition}) THEN 'out_of_range' END AS {name}"""


TELEMETRY_QUARANTINE_SQL = f"""
SELECT * FROM (
    SELECT log_partition, log_offset,
           CASE WHEN sensor_id IS NULL THEN 'missing'
                WHEN NOT regexp_full_match(sensor_id, 'sensor_[0-9]{{3,}}') THEN 'bad_pattern'
           END AS sensor_id,
           CASE WHEN timestamp_ms IS NULL THEN 'missing'
                WHEN NOT ({_TIMESTAMP_IN_RANGE}) THEN 'out_of_range' END AS timestamp_ms,
           {_measure_error_sql("temperature", _TEMPERATURE_IN_RANGE)},
           {_measure_error_sql("humidity", _HUMIDITY_IN_RANGE)},
           {_measure_error_sql("soil_fertility", _FERTILITY_IN_RANGE)}
    FROM sensor_telemetry
)
UNPIVOT (reason FOR field_name IN (sensor_id, timestamp_ms, temperature, humidity, soil_fertility))
"""

TELEMETRY_HOURLY_ROLLUP_SQL = f"""
SELECT sensor_id, {floor_to_multiple_sql("timestamp_ms", 3600000)} AS hour_start, measure_name,
       count(*) AS readings, min(value) AS min_value, max(value) AS max_value,
       avg(value::DOUBLE) AS mean_value
FROM {_deduplicated_readings_sql("true")}
UNPIVOT (value FOR measure_name IN (temperature, humidity, soil_fertility))
WHERE isfinite(value)
GROUP BY ALL
"""

HEAT_EPISODES_SQL = f"""
WITH marked AS (
    SELECT *, (lag(temperature) OVER timeline > 35
               AND timestamp_ms - lag(timestamp_ms) OVER timeline <= 3600000) IS NOT TRUE AS is_new
    FROM {_deduplicated_readings_sql("isfinite(temperature)")} {_TIMELINE_WINDOW}
),
numbered AS (SELECT *, count(*) FILTER (is_new) OVER timeline AS no FROM marked {_TIMELINE_WINDOW})
SELECT sensor_id, min(timestamp_ms) AS start_ms, max(timestamp_ms) AS end_ms, count(*) AS readings,
       max(temperature) AS peak_temperature,
       first(timestamp_ms ORDER BY temperature DESC, timestamp_ms) AS peak_ms
FROM numbered WHERE temperature > 35 GROUP BY sensor_id, no
"""

DAILY_HEAT_EXPOSURE_SQL = f"""
WITH held AS (
    SELECT *, least(lead(timestamp_ms) OVER timeline, timestamp_ms + 1800000) AS until_ms,
           {floor_to_multiple_sql("timestamp_ms", 86400000)} + 86400000 AS midnight
    FROM {_deduplicated_readings_sql("isfinite(temperature)")} {_TIMELINE_WINDOW}
),
parts AS (
    SELECT sensor_id, temperature, midnight - 86400000 AS day_start,
           least(until_ms, midnight) - timestamp_ms AS ms
    FROM held
    UNION ALL
    SELECT sensor_id, temperature, midnight, until_ms - midnight FROM held WHERE until_ms > midnight
)
SELECT sensor_id, day_start, sum(ms)::BIGINT AS covered_ms,
       sum(if(temperature > 35, ms, 0))::BIGINT AS hot_ms,
       sum(if(temperature > 35, (temperature::DOUBLE - 35) * ms / 3600000, 0)) AS degree_hours
FROM parts GROUP BY ALL
"""

FROZEN_SENSORS_SQL = f"""
SELECT sensor_id, min(timestamp_ms) AS start_ms, max(timestamp_ms) AS end_ms, count(*) AS readings,
       temperature, humidity, soil_fertility
FROM (
    SELECT *, row_number() OVER timeline - row_number() OVER (
        PARTITION BY sensor_id, temperature, humidity, soil_fertility ORDER BY timestamp_ms) AS run
    FROM {_deduplicated_readings_sql(_ALL_FINITE)} {_TIMELINE_WINDOW}
)
GROUP BY sensor_id, run, temperature, humidity, soil_fertility HAVING count(*) >= 6
"""

TEMPERATURE_SPIKES_SQL = f"""
SELECT sensor_id, timestamp_ms, temperature,
       quantile_disc(temperature, 0.5) OVER (timeline ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
           AS baseline,
       temperature > 35 AND baseline <= 35 AS is_doubtful_alert
FROM {_deduplicated_readings_sql("isfinite(temperature)")} {_TIMELINE_WINDOW}
QUALIFY row_number() OVER timeline > 5 AND abs(temperature::DOUBLE - baseline::DOUBLE) > 5
"""

TELEMETRY_RESAMPLE_SQL = f"""
WITH pairs AS (
    SELECT sensor_id, timestamp_ms AS t0, temperature::DOUBLE AS v0,
           lead(timestamp_ms) OVER timeline AS t1, lead(temperature::DOUBLE) OVER timeline AS v1
    FROM {_deduplicated_readings_sql(_TEMPERATURE_IN_RANGE)} {_TIMELINE_WINDOW}
)
SELECT sensor_id, t0 AS grid_ms, v0 AS temperature, 0 AS gap_ms FROM pairs WHERE t0 % 900000 = 0
UNION ALL
SELECT sensor_id, grid_ms, v0 + (v1 - v0) * (grid_ms - t0) / (t1 - t0), t1 - t0
FROM (SELECT *, unnest(range({floor_to_multiple_sql("t0", 900000)} + 900000, t1, 900000)) AS grid_ms
      FROM pairs WHERE t1 - t0 <= 3600000)
"""

SENSOR_CLOCK_SKEW_SQL = f"""
SELECT sensor_id, count(*) AS records, count(*) - count(skew) AS implausible,
       list_sort(list(skew) FILTER (skew IS NOT NULL))[(count(skew) + 1) // 2] AS median_skew_ms,
       coalesce(abs(median_skew_ms) > 60000, false) AS is_skewed
FROM (SELECT *, if({_TIMESTAMP_IN_RANGE}, timestamp_ms - {epoch_millis_sql("record_ts")}, NULL) AS skew
      FROM sensor_telemetry)
WHERE sensor_id IS NOT NULL GROUP BY sensor_id
"""

FERTILITY_TREND_SQL = f"""
SELECT sensor_id, count(*) AS readings, regr_slope(fertility, days) AS slope_per_day,
       regr_intercept(fertility, days) AS current_fertility,
       current_fertility + 7 * slope_per_day AS week_ahead_fertility
FROM (
    SELECT sensor_id, soil_fertility::DOUBLE AS fertility, {epoch_millis_sql("record_ts")} AS ms,
           (ms - max(ms) OVER (PARTITION BY sensor_id)) / 86400000 AS days
    FROM sensor_telemetry WHERE sensor_id IS NOT NULL AND {_FERTILITY_IN_RANGE}
)
GROUP BY sensor_id HAVING count(*) >= 30 AND min(days) <= -1
"""

# Ground-truth queries for validating the approximate, sampled and iterative results.

IDENTIFIED_READINGS_SQL = f"""
SELECT *, {period_start_sql("record_ts", 3600000)} AS hour_start FROM sensor_telemetry
WHERE sensor_id IS NOT NULL ORDER BY log_partition, log_offset
"""

DAILY_MEASURE_VALUES_SQL = """
SELECT (record_ts AT TIME ZONE 'UTC')::DATE AS reading_date, measure_name, list(value) AS values
FROM sensor_telemetry UNPIVOT (value FOR measure_name IN (temperature, humidity, soil_fertility))
WHERE isfinite(value) GROUP BY ALL
"""

RECORD_PLACES_SQL = """
SELECT log_partition, log_offset, sensor_id,
       (row_number() OVER (sensor ORDER BY log_partition, log_offset) - 0.5) / count(*) OVER sensor
           AS place
FROM sensor_telemetry WHERE sensor_id IS NOT NULL
WINDOW sensor AS (PARTITION BY sensor_id)
"""

CLIMATE_PROFILES_SQL = f"""
SELECT sensor_id, flatten(list(means ORDER BY quarter)) AS profile
FROM (
    SELECT sensor_id, hour(record_ts AT TIME ZONE 'UTC') // 6 AS quarter,
           [avg(temperature::DOUBLE), avg(humidity::DOUBLE)] AS means
    FROM sensor_telemetry WHERE {_TEMPERATURE_IN_RANGE} AND {_HUMIDITY_IN_RANGE} GROUP BY ALL
)
WHERE sensor_id IS NOT NULL GROUP BY sensor_id HAVING count(*) = 4
"""

LINKED_SENSORS_SQL = f"""
WITH returns AS (
    SELECT sensor_id, {epoch_millis_sql("record_ts")} AS ms FROM sensor_telemetry WHERE sensor_id IS NOT NULL
    QUALIFY ms - lag(ms) OVER (PARTITION BY sensor_id ORDER BY ms) > 5400000
)
SELECT one.sensor_id, other.sensor_id AS linked_to
FROM returns AS one JOIN returns AS other ON other.ms BETWEEN one.ms - 100 AND one.ms + 100
UNION SELECT sensor_id, sensor_id FROM sensor_telemetry WHERE sensor_id IS NOT NULL
"""

READINGS_TO_ESTIMATE_SQL = f"""
SELECT log_partition, log_offset, sensor_id,
       if({_HUMIDITY_IN_RANGE}, humidity, NULL) AS true_humidity
FROM sensor_telemetry
WHERE sensor_id IS NOT NULL AND {_TEMPERATURE_IN_RANGE}
  AND (true_humidity IS NULL OR log_offset % 10 = 0)
"""

HOURS_TO_PREDICT_SQL = f"""
WITH hours AS (
    SELECT sensor_id, {period_start_sql("record_ts", 3600000)} AS hour_start, max(temperature) > 35 AS hot
    FROM sensor_telemetry
    WHERE isfinite(temperature) AND record_ts >= TIMESTAMPTZ '2025-07-10 00:00:00+00'
    GROUP BY ALL
)
SELECT sensor_id, this.hour_start, this.hot AS hot_now, later.hot AS hot_next
FROM hours AS this JOIN hours AS later USING (sensor_id)
WHERE later.hour_start = this.hour_start + 3600000
"""
