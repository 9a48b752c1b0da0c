"""DuckDB reference queries for the plans in `shop` that have exact results."""

from tilth.plans.shared_sql import epoch_millis_sql, period_start_sql

_SALES = (
    "(SELECT *, quantity * price::DECIMAL(28, 2) AS revenue FROM sales_transactions)"
)

TOP_PRODUCTS_HOURLY_SQL = f"""
SELECT category, hour_start,
       row_number() OVER (PARTITION BY category, hour_start ORDER BY exact DESC, product_id)::INT
           AS revenue_rank,
       product_id, total_quantity, exact::DOUBLE AS total_revenue
FROM (
    SELECT category, {period_start_sql("inserted_at", 3600000)} AS hour_start, product_id,
           sum(quantity)::BIGINT AS total_quantity, sum(revenue) AS exact
    FROM {_SALES} GROUP BY ALL
)
QUALIFY revenue_rank <= 3
"""

SALES_MINUTE_SERIES_SQL = f"""
WITH totals AS (
    SELECT category, {period_start_sql("inserted_at", 60000)} AS window_start, sum(quantity) AS units,
           sum(revenue) AS revenue
    FROM {_SALES} GROUP BY ALL
),
grid AS (
    SELECT *, day + 60000 * unnest(range(1440)) AS window_start
    FROM (SELECT DISTINCT category, {period_start_sql("inserted_at", 86400000)} AS day
          FROM sales_transactions)
)
SELECT category, window_start, coalesce(units, 0)::BIGINT AS total_quantity,
       coalesce(sum(units) OVER (
           PARTITION BY category ORDER BY window_start RANGE 840000 PRECEDING), 0)::BIGINT
           AS trailing_quantity,
       coalesce(sum(revenue) OVER (PARTITION BY category, day ORDER BY window_start), 0)::DOUBLE
           AS day_revenue
FROM grid LEFT JOIN totals USING (category, window_start)
"""

PRODUCT_PRICE_HISTORY_SQL = """
WITH marked AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (
        PARTITION BY product_id ORDER BY inserted_at, transaction_id) AS is_new
    FROM sales_transactions
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (
        PARTITION BY product_id ORDER BY inserted_at, transaction_id) AS version_no
    FROM marked
)
SELECT product_id, version_no, price, min(inserted_at) AS valid_from,
       lead(min(inserted_at)) OVER (PARTITION BY product_id ORDER BY version_no) AS valid_to,
       count(*) AS sale_count
FROM numbered GROUP BY product_id, version_no, price
"""

PRICE_OUTLIERS_SQL = """
SELECT transaction_id, inserted_at, product_id, price, usual_price,
       (quantity * (price::DECIMAL(28, 2) - usual_price))::DOUBLE AS revenue_effect
FROM sales_transactions
JOIN (
    SELECT product_id, list_sort(list(price))[(count(*) + 1) // 2] AS usual_price
    FROM sales_transactions WHERE price > 0 GROUP BY product_id HAVING count(*) >= 5
) USING (product_id)
WHERE price >= 5 * usual_price OR 5 * price <= usual_price
"""

PRODUCT_REVENUE_PARETO_SQL = f"""
SELECT product_id, exact::DOUBLE AS total_revenue, row_number() OVER ranking AS revenue_rank,
       (sum(exact) OVER ranking)::DOUBLE / (sum(exact) OVER ())::DOUBLE AS cumulative_share
FROM (SELECT product_id, sum(revenue) AS exact FROM {_SALES} GROUP BY product_id)
WHERE exact > 0
WINDOW ranking AS (ORDER BY exact DESC, product_id)
"""

MISFILED_CATEGORY_REVENUE_SQL = f"""
SELECT usual_category, category AS booked_category, count(*) AS sale_count,
       count(DISTINCT product_id) AS products, sum(revenue)::DOUBLE AS total_revenue
FROM {_SALES}
JOIN (
    SELECT product_id, category AS usual_category FROM sales_transactions
    GROUP BY product_id, category
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, category) = 1
) USING (product_id)
WHERE category != usual_category GROUP BY ALL
"""

PRICE_ELASTICITY_SQL = """
SELECT category, count(DISTINCT product_id) AS products, count(*) AS sale_count,
       sum(x * y) / sum(x * x) AS elasticity
FROM (
    SELECT category, product_id, ln(price) - avg(ln(price)) OVER product AS x,
           ln(quantity) - avg(ln(quantity)) OVER product AS y
    FROM sales_transactions WHERE quantity BETWEEN 1 AND 9 AND price >= 10 AND price < 200
    WINDOW product AS (PARTITION BY category, product_id)
    QUALIFY min(price) OVER product < max(price) OVER product
)
GROUP BY category HAVING count(*) >= 30
"""

HEAT_SALES_CORRELATION_SQL = f"""
WITH heat AS (
    SELECT {period_start_sql("record_ts", 3600000)} AS heat_hour, avg((temperature > 35)::INT) AS heat
    FROM sensor_telemetry WHERE isfinite(temperature) GROUP BY ALL
),
sold AS (
    SELECT category, {period_start_sql("inserted_at", 3600000)} AS sales_hour, sum(quantity) AS units
    FROM sales_transactions GROUP BY ALL
),
pairs AS (
    SELECT *, heat_hour + 3600000 * lag_hours AS sales_hour
    FROM (SELECT category, unnest(range(7))::INT AS lag_hours FROM sold GROUP BY category)
    LEFT JOIN heat ON true
)
SELECT category, lag_hours, count(heat) AS paired_hours,
       nullif(corr(heat, coalesce(units, 0)), 'nan') AS correlation
FROM pairs LEFT JOIN sold USING (category, sales_hour) GROUP BY ALL
"""

# Ground truth for evaluating the approximate results and the forecast.

SALES_OF_FORECAST_HOURS_SQL = f"""
WITH sales AS (
    SELECT *, {period_start_sql("inserted_at", 3600000)} AS sold FROM sales_transactions
    WHERE quantity BETWEEN 1 AND 9
)
SELECT category, hour_start, sum(if(sold = hour_start, quantity, 0))::BIGINT AS actual_quantity,
       sum(if(sold = hour_start - 86400000, quantity, 0))::BIGINT AS previous_day_quantity
FROM (SELECT *, epoch_ms(TIMESTAMP '2025-07-10') + 3600000 * unnest(range(24)) AS hour_start
      FROM sales)
GROUP BY ALL HAVING min(inserted_at) < TIMESTAMPTZ '2025-07-10 00:00:00+00'
"""

EXACT_DISTINCT_PRODUCTS_SQL = f"""
SELECT grain, period_start, category, count(*) AS records, count(DISTINCT product_id) AS products
FROM (
    SELECT 'hour' AS grain, {period_start_sql("record_ts", 3600000)} AS period_start, * FROM sales_feed
    UNION ALL SELECT 'day', {period_start_sql("record_ts", 86400000)}, * FROM sales_feed
)
WHERE category IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
"""

HOURLY_PUBLISH_LAGS_SQL = f"""
SELECT {period_start_sql("record_ts", 3600000)} AS hour_start,
       list({epoch_millis_sql("record_ts")} - {epoch_millis_sql("inserted_at")}) AS lags
FROM sales_feed WHERE inserted_at IS NOT NULL GROUP BY ALL
"""

RECORDS_PER_PRODUCT_SQL = """
SELECT product_id, count(*) AS records FROM sales_feed WHERE product_id IS NOT NULL GROUP BY ALL
"""
