"""DuckDB reference queries for the plans in `alerts`."""

from tilth.plans.shared_sql import COMPLETE_ALERTS, COMPLETE_READINGS


def _shortest_float_sql(column: str) -> str:
    """Build SQL that formats a float with the fewest decimal places (1 to 12) that round-trip."""
    notation = f"if({column} = 0 OR abs({column}) >= 0.001::FLOAT AND abs({column}) < 1e7, 'f', 'E')"
    candidates = f"[printf('%.' || places || {notation}, {column}::DOUBLE) FOR places IN range(1, 13)]"
    shortest = (
        f"[text FOR text IN {candidates} IF try_cast(text AS FLOAT) = {column}][1]"
    )
    return (
        rf"replace(regexp_replace({shortest}, 'E[+]?(-?)0*', 'E\1'), 'INF', 'Infinity')"
    )


_ALERTS = f"""(
    SELECT *, 0 AS rule_no, 'HIGH_TEMPERATURE' AS alert_type,
           'Temperatura superior a 35°C: ' || {_shortest_float_sql("temperature")} AS details
    FROM {COMPLETE_READINGS} WHERE is_hot
    UNION ALL
    SELECT *, 1, 'LOW_HUMIDITY', 'Humedad inferior al 20%: ' || {_shortest_float_sql("humidity")}
    FROM {COMPLETE_READINGS} WHERE is_dry
)"""

SENSOR_ALERTS_SQL = f"""
SELECT log_partition, log_offset, sensor_id, alert_type, timestamp_ms, details FROM {_ALERTS}
"""

SENSOR_ALERTER_STREAM_SQL = f"""
SELECT log_partition, log_offset, sensor_id AS record_key, sensor_id, alert_type, timestamp_ms,
       details
FROM {_ALERTS}
"""

SENSOR_ALERTS_END_TO_END_SQL = f"""
SELECT concat_ws(':', log_partition, log_offset, rule_no) AS doc_id, sensor_id, alert_type,
       timestamp_ms, details
FROM {_ALERTS}
"""

LATEST_DELIVERED_ALERTS_SQL = f"""
SELECT concat_ws(':', log_partition, log_offset, rule_no) AS doc_id,
       (row_number() OVER newest_first)::INT AS recency, record_ts, sensor_id, alert_type,
       timestamp_ms, details, count(*) OVER () AS documents
FROM {_ALERTS}
WINDOW newest_first AS (ORDER BY record_ts DESC, log_partition DESC, log_offset DESC, rule_no DESC)
QUALIFY recency <= 5
"""

CUSTOM_RULE_ALERTS_SQL = """
SELECT log_partition, log_offset, rule_no, alert_type, sensor_id, timestamp_ms, observed
FROM (
    SELECT *, 1 AS rule_no, 'EXTREME_HEAT' AS alert_type, temperature AS observed
    FROM sensor_telemetry WHERE temperature > 40.2::FLOAT
    UNION ALL SELECT *, 2, 'COLD', temperature FROM sensor_telemetry WHERE temperature < 18
    UNION ALL SELECT *, 3, 'POOR_SOIL', soil_fertility
    FROM sensor_telemetry WHERE soil_fertility < 50.1::FLOAT
    UNION ALL SELECT *, 4, 'HOT_AND_DRY', temperature
    FROM sensor_telemetry WHERE temperature > 35 AND humidity < 20
)
WHERE sensor_id IS NOT NULL AND NOT isnan(observed)
"""

THRESHOLD_SWEEP_SQL = f"""
WITH readings AS {COMPLETE_READINGS},
limits AS (
    SELECT 'HIGH_TEMPERATURE' AS alert_type, unnest(range(30, 41))::INT AS threshold
    UNION ALL SELECT 'LOW_HUMIDITY', unnest(range(15, 26))::INT
)
SELECT alert_type, threshold, count(sensor_id) AS alerts, count(DISTINCT sensor_id) AS sensors,
       count(sensor_id) / nullif((SELECT count(*) FROM readings), 0) AS alert_share
FROM limits LEFT JOIN readings ON if(alert_type = 'LOW_HUMIDITY', humidity < threshold,
                                     temperature > threshold AND NOT isnan(temperature))
GROUP BY alert_type, threshold
"""

TOP_ALERTING_SENSORS_SQL = f"""
SELECT reading_date, sensor_id,
       row_number() OVER (PARTITION BY reading_date ORDER BY alerts DESC, sensor_id)::INT
           AS day_rank,
       * EXCLUDE (reading_date, sensor_id)
FROM (
    SELECT (record_ts AT TIME ZONE 'UTC')::DATE AS reading_date, sensor_id, count(*) AS readings,
           count(*) FILTER (is_hot) AS hot_readings, count(*) FILTER (is_dry) AS dry_readings,
           count(*) FILTER (is_hot AND is_dry) AS both_readings,
           hot_readings + dry_readings AS alerts, avg((is_hot OR is_dry)::INT) AS breach_share
    FROM {COMPLETE_READINGS} GROUP BY 1, 2
)
WHERE alerts > 0
QUALIFY day_rank <= 20
"""

STORE_ALERT_DOCUMENTS_SQL = f"""
SELECT *, false AS is_new FROM alert_documents
UNION ALL
SELECT log_partition || ':' || log_offset AS new_id, *, true
FROM {COMPLETE_ALERTS} ANTI JOIN alert_documents USING (log_partition, log_offset)
WHERE new_id NOT IN (SELECT doc_id FROM alert_documents)
"""

LATEST_ALERTS_SQL = """
SELECT doc_id, row_number() OVER (ORDER BY doc_id DESC)::INT AS recency, sensor_id, alert_type,
       timestamp_ms, details
FROM alert_documents
QUALIFY recency <= 5
"""

ALERT_COUNT_SQL = """
SELECT count(*) AS documents,
       count(*) FILTER (alert_type = 'HIGH_TEMPERATURE') AS high_temperature,
       count(*) FILTER (alert_type = 'LOW_HUMIDITY') AS low_humidity,
       count(*) FILTER (coalesce(alert_type, '') NOT IN ('HIGH_TEMPERATURE', 'LOW_HUMIDITY'))
           AS other_types
FROM alert_documents
"""

RECONCILE_ALERT_COUNTS_SQL = """
SELECT log_partition, coalesce(published, 0) AS end_offset, coalesce(stored, 0) AS documents,
       documents - end_offset AS difference, difference = 0 AS in_sync
FROM (SELECT log_partition, max(log_offset) + 1 AS published FROM alert_log GROUP BY 1)
FULL JOIN (SELECT log_partition, count(*) AS stored FROM alert_documents GROUP BY 1)
USING (log_partition)
"""

ALERT_STORE_BACKLOG_SQL = f"""
SELECT log_partition, stored_through,
       count(DISTINCT log_offset) FILTER (is_waiting) AS waiting_alerts,
       min(record_ts) FILTER (is_waiting) AS waiting_since
FROM (
    SELECT *, (log_offset <= stored_through) IS NOT TRUE AS is_waiting
    FROM alert_log SEMI JOIN {COMPLETE_ALERTS} USING (log_partition, log_offset)
    LEFT JOIN (SELECT log_partition, max(log_offset) AS stored_through FROM alert_documents
               GROUP BY log_partition) USING (log_partition)
)
GROUP BY ALL
"""

REPAIR_ALERT_STORE_SQL = f"""
WITH kept AS (
    SELECT *, count(*) OVER place AS copies FROM alert_documents
    WINDOW place AS (PARTITION BY log_partition, log_offset)
    QUALIFY doc_id = min(doc_id) OVER place
)
SELECT log_partition, log_offset, doc_id AS kept_doc_id, doc_id IS NULL AS is_inserted,
       coalesce(copies - 1, 0) AS deleted_documents,
       doc_id IS NOT NULL AND (
           alert.sensor_id = kept.sensor_id AND alert.alert_type = kept.alert_type
           AND alert.timestamp_ms = kept.timestamp_ms AND alert.details = kept.details
       ) IS NOT TRUE AS is_restored
FROM {COMPLETE_ALERTS} AS alert LEFT JOIN kept USING (log_partition, log_offset)
WHERE is_inserted OR deleted_documents > 0 OR is_restored
"""
