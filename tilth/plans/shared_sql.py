"""DuckDB expressions and subqueries shared by the reference queries in this package."""


def period_start_sql(timestamp: str, period_ms: int) -> str:
    """Return SQL that truncates a timestamp to the start of its period, in epoch milliseconds."""
    return floor_to_multiple_sql(epoch_millis_sql(timestamp), period_ms)


def epoch_millis_sql(timestamp: str) -> str:
    """Return SQL for a timestamp's epoch milliseconds, rounded towards negative infinity."""
    return f"({floor_to_multiple_sql(f'epoch_us({timestamp})', 1000)} // 1000)"


def floor_to_multiple_sql(expr: str, multiple: int) -> str:
    return f"({expr} - ({expr} % {multiple} + {multiple}) % {multiple})"


COMPLETE_READINGS = """(
    SELECT *, temperature > 35 AND NOT isnan(temperature) AS is_hot, humidity < 20 AS is_dry
    FROM sensor_telemetry
    WHERE COLUMNS(['sensor_id', 'timestamp_ms', 'temperature', 'humidity', 'soil_fertility'])
          IS NOT NULL
)"""

COMPLETE_ALERTS = """(
    SELECT DISTINCT log_partition, log_offset, sensor_id, alert_type, timestamp_ms, details
    FROM alert_log
    WHERE COLUMNS(['sensor_id', 'alert_type', 'timestamp_ms', 'details']) IS NOT NULL
)"""

PRICED_FEED = """(
    SELECT * EXCLUDE (is_negative, digits, cents),
           CASE WHEN octet_length(price_bytes) > 0 AND abs(cents) < 10000000000
                THEN (cents * 0.01)::DECIMAL(10, 2) END AS price
    FROM (
        SELECT *, hex(price_bytes) >= '8' AS is_negative,
               ltrim(hex(price_bytes), if(is_negative, 'F', '0')) AS digits,
               CASE WHEN length(digits) <= 12 THEN ('0x0' || digits)::BIGINT
                    - if(is_negative, 1::BIGINT << (4 * length(digits)), 0) END AS cents
        FROM sales_feed
    )
)"""

VALID_RAW_SALES = f"""(
    SELECT log_partition, log_offset, transaction_id, product_id, category, quantity,
           ((sign(price) * floor(abs(price::DOUBLE) * 100 + 0.5))::BIGINT * 0.01)::DECIMAL(10, 2)
               AS price,
           to_timestamp({period_start_sql("record_ts", 1000)} // 1000) AS inserted_at
    FROM raw_transactions
    WHERE length(transaction_id) <= 50 AND length(product_id) <= 50 AND length(category) <= 100
      AND quantity IS NOT NULL AND abs(price) < 100000000
)"""

LOADED_TABLE = f"""(
    SELECT transaction_id, product_id, category, quantity, price, inserted_at
    FROM (FROM sales_transactions UNION ALL BY NAME FROM {VALID_RAW_SALES})
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id, inserted_at ORDER BY log_partition NULLS FIRST, log_offset) = 1
)"""
