"""DuckDB reference queries for the plans in `ingest`."""

from tilth.plans.shared_sql import (
    COMPLETE_READINGS,
    VALID_RAW_SALES,
    LOADED_TABLE,
    epoch_millis_sql,
    period_start_sql,
)


def _text_error_sql(column: str, max_length: int) -> str:
    return f"""CASE WHEN {column} IS NULL THEN 'missing'
                    WHEN length({column}) > {max_length} THEN 'too_long' END AS {column}"""


CONSTRAINT_VIOLATIONS_SQL = f"""
SELECT * FROM (
    SELECT log_partition, log_offset, {_text_error_sql("transaction_id", 50)},
           {_text_error_sql("product_id", 50)}, {_text_error_sql("category", 100)},
           CASE WHEN quantity IS NULL THEN 'missing' END AS quantity,
           CASE WHEN price IS NULL THEN 'missing' WHEN NOT isfinite(price) THEN 'not_finite'
                WHEN abs(price) >= 100000000 THEN 'out_of_range' END AS price
    FROM raw_transactions
)
UNPIVOT (reason FOR field_name IN (transaction_id, product_id, category, quantity, price))
"""

PRIMARY_KEY_CONFLICTS_SQL = f"""
SELECT log_partition, log_offset, transaction_id, inserted_at,
       if(first(log_offset) OVER claims IS NULL, 'table', 'log') AS held_by,
       (product_id, category, quantity, price)
           = first((product_id, category, quantity, price)) OVER claims AS is_replay
FROM (FROM sales_transactions UNION ALL BY NAME FROM {VALID_RAW_SALES})
WINDOW claims AS (
    PARTITION BY transaction_id, inserted_at ORDER BY log_partition NULLS FIRST, log_offset)
QUALIFY row_number() OVER claims > 1
"""

LOAD_TRANSACTIONS_TABLE_SQL = f"SELECT * FROM {LOADED_TABLE}"

PUBLISH_SALES_INCREMENTS_SQL = """
SELECT least(greatest((inserted_at AT TIME ZONE 'UTC')::DATE - DATE '2025-07-06', 1), 4)::INT
           AS poll_no,
       'sales-transactions' AS topic, transaction_id AS record_key, transaction_id, product_id,
       category, quantity, right(lpad(hex(cents), 16, '0'), 2 * size) AS price_hex, inserted_at
FROM (
    SELECT *, (price * 100)::BIGINT AS cents,
           length(bin(if(cents < 0, -cents - 1, cents))) // 8 + 1 AS size
    FROM sales_transactions
)
"""

POLL_HOLD_BACK_SWEEP_SQL = f"""
WITH delays AS (
    SELECT {epoch_millis_sql("record_ts")} AS ms,
           max(ms) OVER (PARTITION BY log_partition ORDER BY log_offset) - ms AS delay
    FROM raw_transactions SEMI JOIN {VALID_RAW_SALES} USING (log_partition, log_offset)
)
SELECT hold_back_seconds, count(delay) AS records,
       count(*) FILTER (delay > 1000 * hold_back_seconds) AS records_at_risk
FROM (SELECT unnest([0, 2, 10, 60, 300, 900, 3600]) AS hold_back_seconds) LEFT JOIN delays ON true
GROUP BY ALL
"""

SALES_END_TO_END_SQL = f"""
SELECT category, sum(quantity)::BIGINT AS total_quantity,
       sum(quantity * price::DECIMAL(28, 2))::DOUBLE AS total_revenue,
       window_start, window_start + 60000 AS window_end
FROM (SELECT *, {period_start_sql("inserted_at", 60000)} AS window_start FROM {LOADED_TABLE})
GROUP BY category, window_start
"""

RUN_BOTH_FLOWS_SQL = f"""
WITH complete AS {COMPLETE_READINGS},
fitting AS {VALID_RAW_SALES},
inserted AS (
    FROM fitting QUALIFY row_number() OVER (
        PARTITION BY transaction_id, inserted_at ORDER BY log_partition, log_offset) = 1
),
alerts AS (FROM complete WHERE is_hot UNION ALL FROM complete WHERE is_dry)
SELECT 'telemetry_read' AS stage, count(*) AS records FROM sensor_telemetry
UNION ALL SELECT 'telemetry_quarantined', count(*) - (SELECT count(*) FROM complete)
          FROM sensor_telemetry
UNION ALL SELECT 'alerts_published', count(*) FROM alerts
UNION ALL SELECT 'documents_stored', count(*) FROM alerts
UNION ALL SELECT 'sales_read', count(*) FROM raw_transactions
UNION ALL SELECT 'sales_rejected', count(*) - (SELECT count(*) FROM fitting) FROM raw_transactions
UNION ALL SELECT 'key_conflicts', count(*) - (SELECT count(*) FROM inserted) FROM fitting
UNION ALL SELECT 'rows_inserted', count(*) FROM inserted
UNION ALL SELECT 'summary_windows', count(DISTINCT (category, {period_start_sql("inserted_at", 60000)}))
          FROM inserted
"""

AVRO_SALES_ARCHIVE_SQL = """
SELECT *, (inserted_at AT TIME ZONE 'UTC')::DATE AS sale_date FROM sales_transactions
"""
