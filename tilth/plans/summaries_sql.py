"""DuckDB reference queries for the plans in `summaries` that have exact results."""

from tilth.plans.shared_sql import (
    PRICED_FEED,
    floor_to_multiple_sql,
    epoch_millis_sql,
    period_start_sql,
)

_SALES_WITH_STREAM_TIME = f"""(
    SELECT *, quantity * price::DECIMAL(28, 2) AS revenue,
           {period_start_sql("record_ts", 60000)} AS window_start,
           max({epoch_millis_sql("record_ts")}) OVER (
               PARTITION BY log_partition ORDER BY log_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time_ms,
           coalesce(window_start + 120000 <= stream_time_ms, false) AS is_late
    FROM {PRICED_FEED} WHERE category IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
)"""

_STORED_SALES = f"""(
    SELECT *, quantity * price::DECIMAL(28, 2) AS revenue, {period_start_sql("inserted_at", 60000)} AS minute
    FROM sales_transactions
)"""

_TOTALS = (
    "sum(quantity)::BIGINT AS total_quantity, sum(revenue)::DOUBLE AS total_revenue"
)

_COMPLETE_VERSIONS = """(
    FROM summary_changelog
    WHERE COLUMNS(['category', 'total_quantity', 'total_revenue', 'window_start', 'window_end'])
          IS NOT NULL
)"""

SALES_SUMMARY_SQL = f"""
SELECT category, {_TOTALS}, window_start, window_start + 60000 AS window_end
FROM {_SALES_WITH_STREAM_TIME} WHERE NOT is_late GROUP BY category, window_start
"""

SALES_SUMMARY_STREAM_SQL = SALES_SUMMARY_SQL

_SALES_SPLIT_AT_MIDPOINT = f"""(
    SELECT *, 2 * log_offset <= ends AS in_first_half FROM {_SALES_WITH_STREAM_TIME}
    JOIN (SELECT log_partition, min(log_offset) + max(log_offset) AS ends FROM sales_feed
          GROUP BY log_partition) USING (log_partition)
)"""

SALES_SUMMARY_RESTART_SQL = f"""
SELECT category, window_start,
       (sum(quantity) FILTER (in_first_half))::BIGINT AS quantity_at_stop, {_TOTALS}
FROM {_SALES_SPLIT_AT_MIDPOINT} WHERE NOT is_late GROUP BY ALL
"""

# Each micro-batch covers one day of stream time per partition and uses the watermark set by
# earlier batches.
SALES_SUMMARY_LIVE_UPDATES_SQL = f"""
WITH reached AS (
    SELECT *, greatest(stream_time_ms, {epoch_millis_sql("record_ts")}) AS clock FROM {_SALES_WITH_STREAM_TIME}
),
sales AS (SELECT *, {floor_to_multiple_sql("clock", 86400000)} AS step FROM reached),
steps AS (SELECT step, lag(max(clock)) OVER (ORDER BY step) AS seen FROM sales GROUP BY step)
SELECT category, {_TOTALS}, window_start, window_start + 60000 AS window_end
FROM sales JOIN steps USING (step) WHERE coalesce(window_start + 120000 > seen, true)
GROUP BY category, window_start
"""

SALES_SUMMARY_BACKFILL_SQL = f"""
SELECT category, {_TOTALS}, minute AS window_start, minute + 60000 AS window_end
FROM {_STORED_SALES} GROUP BY category, minute
"""

SALES_HOPPING_WINDOWS_SQL = f"""
SELECT category, window_start, window_start + 300000 AS window_end, count(*) AS sale_count,
       {_TOTALS}
FROM (SELECT *, minute - 60000 * unnest(range(5)) AS window_start FROM {_STORED_SALES})
GROUP BY category, window_start
"""

CLOSED_PRODUCT_WINDOWS_SQL = f"""
SELECT product_id, window_start, window_start + 900000 AS window_end, count(*) AS sale_count,
       sum(quantity)::BIGINT AS total_quantity, min(price) AS low_price, max(price) AS high_price,
       first(price ORDER BY inserted_at, transaction_id) AS first_price,
       last(price ORDER BY inserted_at, transaction_id) AS last_price
FROM (SELECT *, {period_start_sql("inserted_at", 900000)} AS window_start FROM sales_transactions)
WHERE window_start + 960000 <= (SELECT max({epoch_millis_sql("inserted_at")}) FROM sales_transactions)
GROUP BY product_id, window_start
"""

LATE_SALES_SQL = f"""
SELECT log_partition, log_offset, category, quantity, window_start, stream_time_ms,
       stream_time_ms - window_start - 120000 AS overdue_ms
FROM {_SALES_WITH_STREAM_TIME} WHERE is_late
"""

SALES_CHANGELOG_SQL = f"""
SELECT log_partition, log_offset, category, (sum(quantity) OVER so_far)::BIGINT AS total_quantity,
       (sum(revenue) OVER so_far)::DOUBLE AS total_revenue, window_start,
       window_start + 60000 AS window_end
FROM {_SALES_WITH_STREAM_TIME} WHERE NOT is_late
WINDOW so_far AS (PARTITION BY category, window_start ORDER BY log_partition, log_offset)
"""

LATE_SALES_CORRECTIONS_SQL = f"""
SELECT category, window_start, count(*) FILTER (is_late) AS late_sales,
       (sum(quantity) FILTER (NOT is_late))::BIGINT AS published_quantity,
       (sum(revenue) FILTER (NOT is_late))::DOUBLE AS published_revenue, {_TOTALS}
FROM {_SALES_WITH_STREAM_TIME} GROUP BY category, window_start HAVING late_sales > 0
"""

GRACE_PERIOD_SWEEP_SQL = f"""
WITH sales AS {_SALES_WITH_STREAM_TIME}
SELECT grace_seconds, (SELECT count(*) FROM sales) - count(category) AS kept_sales,
       count(category) AS dropped_sales, coalesce(sum(revenue), 0)::DOUBLE AS dropped_revenue,
       count(DISTINCT (category, window_start)) FILTER (category IS NOT NULL) AS affected_windows
FROM (SELECT unnest([0, 30, 60, 120, 300, 900, 3600]) AS grace_seconds)
LEFT JOIN sales ON 1000 * grace_seconds <= stream_time_ms - window_start - 60000
GROUP BY grace_seconds
"""

WINDOW_CLOCK_COMPARISON_SQL = f"""
WITH records AS (
    SELECT category, quantity, {period_start_sql("record_ts", 60000)} AS published,
           {period_start_sql("inserted_at", 60000)} AS inserted
    FROM sales_feed WHERE category IS NOT NULL AND quantity IS NOT NULL AND inserted_at IS NOT NULL
)
SELECT category, window_start, coalesce(p.units, 0)::BIGINT AS published_quantity,
       coalesce(i.units, 0)::BIGINT AS inserted_quantity,
       coalesce(p.moved, 0) AS moved_in, coalesce(i.moved, 0) AS moved_out
FROM (SELECT category, published AS window_start, sum(quantity) AS units,
             count(*) FILTER (published != inserted) AS moved FROM records GROUP BY ALL) AS p
FULL JOIN (SELECT category, inserted AS window_start, sum(quantity) AS units,
                  count(*) FILTER (published != inserted) AS moved FROM records GROUP BY ALL) AS i
USING (category, window_start)
"""

SUMMARY_TABLE_UPSERT_SQL = f"""
SELECT category, total_quantity, total_revenue, window_start, window_end, log_offset
FROM {_COMPLETE_VERSIONS}
QUALIFY log_offset = max(log_offset) OVER (PARTITION BY category, window_start)
"""

SUMMARY_CHANGELOG_AUDIT_SQL = f"""
WITH versions AS (
    SELECT *, lag(total_quantity) OVER history AS quantity_before,
           lag(total_revenue) OVER history AS revenue_before
    FROM {_COMPLETE_VERSIONS}
    WINDOW history AS (PARTITION BY category, window_start ORDER BY log_offset)
),
findings AS (
    SELECT log_offset, 'incomplete' AS finding
    FROM summary_changelog ANTI JOIN versions USING (log_offset)
    UNION ALL SELECT log_offset, 'bad_window' FROM versions
    WHERE window_start % 60000 != 0 OR window_end != window_start + 60000
    UNION ALL SELECT log_offset, 'bad_key' FROM versions WHERE record_key IS DISTINCT FROM category
    UNION ALL SELECT log_offset, 'quantity_fell' FROM versions
    WHERE total_quantity < quantity_before
    UNION ALL SELECT log_offset, 'unchanged' FROM versions
    WHERE total_quantity = quantity_before AND total_revenue = revenue_before
)
SELECT log_offset, finding, category, window_start
FROM findings JOIN summary_changelog USING (log_offset)
"""

SUMMARY_ROLLUP_SQL = f"""
WITH kept AS (
    FROM {_COMPLETE_VERSIONS} WHERE isfinite(total_revenue)
    QUALIFY log_offset = max(log_offset) OVER (PARTITION BY category, window_start)
)
SELECT grain, period_start, category, count(*) AS minute_windows,
       sum(total_quantity)::BIGINT AS total_quantity, sum(total_revenue) AS total_revenue
FROM (
    SELECT 'hour' AS grain, {floor_to_multiple_sql("window_start", 3600000)} AS period_start, * FROM kept
    UNION ALL SELECT 'day', {floor_to_multiple_sql("window_start", 86400000)}, * FROM kept
)
GROUP BY grain, period_start, ROLLUP (category)
"""
