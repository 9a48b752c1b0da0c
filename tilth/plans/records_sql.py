"""DuckDB reference queries for the plans in `records`."""

from tilth.plans.shared_sql import PRICED_FEED, epoch_millis_sql, period_start_sql

DECODE_PRICE_BYTES_SQL = f"""
SELECT log_partition, log_offset,
       CASE WHEN price_bytes IS NULL THEN 'missing' WHEN octet_length(price_bytes) = 0 THEN 'empty'
            WHEN price IS NULL THEN 'overflow' ELSE 'ok' END AS status,
       price, (quantity * price::DECIMAL(28, 2))::DECIMAL(21, 2) AS line_revenue
FROM {PRICED_FEED}
"""

NORMALIZE_PRICES_SQL = f"""
SELECT 'raw_transactions' AS source_table, transaction_id, price::DOUBLE AS unit_price
FROM raw_transactions
UNION ALL SELECT 'sales_transactions', transaction_id, price::DOUBLE FROM sales_transactions
UNION ALL SELECT 'sales_feed', transaction_id, price::DOUBLE FROM {PRICED_FEED}
"""

RECORD_TRANSFORM_CHAIN_SQL = """
SELECT if(topic = 'sales_transactions', 'sales-transactions', topic) AS topic,
       payload.transaction_id AS record_key, polled_at, payload.*
FROM polled_records WHERE payload IS NOT NULL
"""

ROUTE_BY_PATTERN_SQL = """
SELECT if(regexp_full_match(topic, 'sales_transactions_[a-z0-9]+'),
          'sales-transactions.' || topic[20:], topic) AS destination,
       count(*) AS records, coalesce(sum(payload.quantity), 0)::BIGINT AS total_quantity
FROM polled_records GROUP BY 1
"""

UPSERT_POLLED_ROWS_SQL = """
SELECT * FROM (SELECT topic, payload.*, polled_at FROM polled_records)
WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY topic, transaction_id, inserted_at
    ORDER BY polled_at DESC, price DESC, quantity DESC, product_id DESC, category DESC) = 1
"""

REKEY_SALES_BY_CATEGORY_SQL = """
SELECT log_partition, log_offset, category AS record_key, record_key AS previous_key,
       transaction_id, product_id, category, quantity, hex(price_bytes) AS price_hex, inserted_at
FROM sales_feed WHERE category IS NOT NULL
"""

DEDUPE_SALES_STREAM_SQL = """
SELECT log_partition, log_offset, record_ts, transaction_id, inserted_at, product_id, category,
       quantity
FROM sales_feed
QUALIFY transaction_id IS NULL OR inserted_at IS NULL OR row_number() OVER (
    PARTITION BY transaction_id, inserted_at ORDER BY log_partition, log_offset) = 1
"""

CONSUME_FROM_LATEST_SQL = """
SELECT log_partition, log_offset,
       min(log_offset) FILTER (record_ts >= TIMESTAMPTZ '2025-07-12 10:32:00+00')
           OVER (PARTITION BY log_partition) AS start_offset,
       record_ts, transaction_id, product_id, category, quantity, price
FROM raw_transactions
QUALIFY log_offset >= start_offset
"""

LOG_PARTITION_HEALTH_SQL = f"""
WITH distinct_records AS (
    SELECT log_name, log_partition, log_offset, {epoch_millis_sql("record_ts")} AS ms, count(*) AS copies
    FROM (
        SELECT 'sensor_telemetry' AS log_name, * FROM sensor_telemetry
        UNION ALL BY NAME SELECT 'raw_transactions' AS log_name, * FROM raw_transactions
        UNION ALL BY NAME SELECT 'sales_feed' AS log_name, * FROM sales_feed
        UNION ALL BY NAME SELECT 'alert_log' AS log_name, * FROM alert_log
    )
    GROUP BY ALL
),
compared AS (
    SELECT *, log_offset - lag(log_offset) OVER arrival AS step,
           max(ms) OVER (arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ms AS delay
    FROM distinct_records
    WINDOW arrival AS (PARTITION BY log_name, log_partition ORDER BY log_offset)
)
SELECT log_name, log_partition, count(*) AS records, sum(copies - 1)::BIGINT AS redelivered,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       count(*) FILTER (step > 1) AS offset_gaps, count(*) FILTER (delay > 0) AS out_of_order,
       greatest(max(delay), 0) AS max_delay_ms
FROM compared GROUP BY ALL
"""

RECONCILE_TABLE_WITH_FEED_SQL = f"""
WITH keys AS (
    SELECT inserted_at, count(feed.log_offset) AS records,
           CASE WHEN records = 0 THEN 'unpublished' WHEN count(stored.price) = 0 THEN 'feed_only'
                WHEN bool_or((stored.product_id = feed.product_id AND stored.price = feed.price
                              AND stored.category = feed.category
                              AND stored.quantity = feed.quantity) IS NOT TRUE) THEN 'changed'
                WHEN records > 1 THEN 'repeated' ELSE 'matched' END AS status
    FROM sales_transactions AS stored
    FULL JOIN {PRICED_FEED} AS feed USING (transaction_id, inserted_at)
    WHERE transaction_id IS NOT NULL AND inserted_at IS NOT NULL
    GROUP BY transaction_id, inserted_at
)
SELECT {period_start_sql("inserted_at", 3600000)} AS hour_start, status, count(*) AS sale_keys,
       sum(records)::BIGINT AS feed_records
FROM keys GROUP BY ALL
"""

TRANSACTION_ID_REUSE_SQL = f"""
SELECT transaction_id, count(*) AS uses, count(DISTINCT product_id) AS products,
       min(inserted_at) AS first_at, max(inserted_at) AS last_at, min(gap) AS closest_gap_ms,
       (sum(quantity * price::DECIMAL(28, 2)) FILTER (gap IS NOT NULL))::DOUBLE AS revenue_at_risk
FROM (
    SELECT *, {epoch_millis_sql("inserted_at")} AS ms,
           ms - lag(ms) OVER (PARTITION BY transaction_id ORDER BY inserted_at) AS gap
    FROM sales_transactions
)
GROUP BY transaction_id HAVING count(*) > 1
"""
