"""DuckDB reference queries for the plans in `monitors`."""

from tilth.plans.shared_sql import COMPLETE_READINGS

ALERT_COOLDOWN_SQL = """
WITH RECURSIVE alerts AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY sensor_id, alert_type ORDER BY record_ts, log_partition, log_offset) AS place
    FROM (SELECT DISTINCT log_partition, log_offset, sensor_id, alert_type, record_ts
          FROM alert_log WHERE sensor_id IS NOT NULL AND alert_type IS NOT NULL)
),
notified AS (
    SELECT sensor_id, alert_type, place, record_ts AS sent_at, 0::BIGINT AS suppressed_before
    FROM alerts WHERE place = 1
    UNION ALL
    SELECT sensor_id, alert_type, min(alerts.place), min(record_ts),
           min(alerts.place - notified.place - 1)
    FROM notified JOIN alerts USING (sensor_id, alert_type)
    WHERE epoch_us(record_ts) - epoch_us(sent_at) >= 3600000000
    GROUP BY sensor_id, alert_type
)
SELECT log_partition, log_offset, sensor_id, alert_type, record_ts, suppressed_before
FROM notified JOIN alerts USING (sensor_id, alert_type, place)
"""

DRYNESS_ALARM_TRANSITIONS_SQL = """
WITH changes AS (
    SELECT * FROM sensor_telemetry
    WHERE sensor_id IS NOT NULL AND isfinite(humidity) AND (humidity < 20 OR humidity >= 22)
    QUALIFY (humidity < 20) != lag(humidity < 20, 1, false) OVER (
        PARTITION BY sensor_id ORDER BY record_ts, log_partition, log_offset)
)
SELECT log_partition, log_offset, sensor_id, record_ts, humidity,
       if(humidity < 20, 'raised', 'cleared') AS transition,
       count(*) FILTER (humidity < 20) OVER (
           PARTITION BY sensor_id ORDER BY record_ts, log_partition, log_offset) AS alarm_no
FROM changes
"""

SENSOR_SILENCE_ALERTS_SQL = """
SELECT sensor_id, record_ts AS last_seen_at,
       lead(record_ts) OVER (PARTITION BY sensor_id ORDER BY record_ts) AS resumed_at
FROM (SELECT DISTINCT sensor_id, record_ts FROM sensor_telemetry WHERE sensor_id IS NOT NULL)
QUALIFY epoch_us(coalesce(resumed_at, max(record_ts) OVER ())) - epoch_us(record_ts) > 5400000000
"""

ALERT_SESSIONS_SQL = """
WITH marked AS (
    SELECT *, epoch_us(record_ts) - lag(epoch_us(record_ts)) OVER (
        PARTITION BY sensor_id ORDER BY record_ts) > 1800000000 AS starts_anew
    FROM (SELECT DISTINCT * FROM alert_log WHERE sensor_id IS NOT NULL)
),
numbered AS (
    SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY sensor_id ORDER BY record_ts) AS no
    FROM marked
)
SELECT sensor_id, min(record_ts) AS first_at, max(record_ts) AS last_at, count(*) AS alerts,
       count(*) FILTER (alert_type = 'HIGH_TEMPERATURE') AS hot_alerts,
       count(*) FILTER (alert_type = 'LOW_HUMIDITY') AS dry_alerts
FROM numbered GROUP BY sensor_id, no
"""

HEAT_WITH_DROUGHT_JOIN_SQL = """
SELECT hot.log_partition, hot.log_offset, hot.sensor_id, hot.record_ts, dry.record_ts AS dry_at
FROM alert_log AS hot
LEFT JOIN (FROM alert_log WHERE alert_type = 'LOW_HUMIDITY') AS dry
    ON dry.sensor_id = hot.sensor_id
    AND abs(epoch_us(dry.record_ts) - epoch_us(hot.record_ts)) <= 600000000
WHERE hot.alert_type = 'HIGH_TEMPERATURE' AND hot.sensor_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY hot.log_partition, hot.log_offset
    ORDER BY abs(epoch_us(dry.record_ts) - epoch_us(hot.record_ts)), dry.record_ts) = 1
"""

SENSOR_LATEST_STATE_SQL = f"""
SELECT sensor_id, record_ts, timestamp_ms, temperature, humidity, soil_fertility,
       is_hot OR is_dry AS is_alerting
FROM (
    FROM {COMPLETE_READINGS}
    UNION ALL BY NAME
    SELECT record_key AS sensor_id, record_ts, log_partition, log_offset FROM sensor_telemetry
    WHERE record_key IS NOT NULL AND sensor_telemetry.sensor_id IS NULL
      AND coalesce(timestamp_ms, temperature, humidity, soil_fertility) IS NULL
)
QUALIFY timestamp_ms IS NOT NULL AND row_number() OVER (
    PARTITION BY sensor_id ORDER BY record_ts DESC, log_partition DESC, log_offset DESC) = 1
"""

BASELINE_DEVIATION_ALERTS_SQL = """
WITH readings AS (
    SELECT *, hour(record_ts AT TIME ZONE 'UTC') AS hour_of_day,
           record_ts < TIMESTAMPTZ '2025-07-10 00:00:00+00' AS is_history
    FROM sensor_telemetry WHERE isfinite(temperature)
),
baselines AS (
    SELECT sensor_id, hour_of_day, avg(temperature::DOUBLE) AS baseline FROM readings
    WHERE is_history AND temperature >= 15 AND temperature < 45
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT log_partition, log_offset, sensor_id, record_ts, temperature, baseline
FROM readings JOIN baselines USING (sensor_id, hour_of_day)
WHERE NOT is_history AND temperature::DOUBLE - baseline > 3
"""
