"""DuckDB statements of the KPI tables over a table named invoice_lines.

They restate each report's rules independently of the Spark code and are
what the tests compare the Spark results with.
"""

from __future__ import annotations

from tillroll.operators.clean import CLEANED_LINES_SQL


def rnd_sql(expr: str, digits: int) -> str:
    """Half-to-even rounding of a double after scaling, as ``rnd`` does in Spark."""
    scale = f"CAST({10 ** digits} AS DOUBLE)"
    return f"(round_even(CAST(({expr}) AS DOUBLE) * {scale}, 0) / {scale})"


def pct_sql(num: str, den: str) -> str:
    return f"(CAST(100 AS DOUBLE) * CAST(({num}) AS DOUBLE) / CAST(nullif({den}, 0) AS DOUBLE))"


def ratio_sql(num: str, den: str) -> str:
    return f"(CAST(({num}) AS DOUBLE) / CAST(nullif({den}, 0) AS DOUBLE))"


def growth_sql(value: str, prev: str) -> str:
    return f"(CAST(100 AS DOUBLE) * (CAST(({value}) AS DOUBLE) / CAST(nullif({prev}, 0) AS DOUBLE) - CAST(1 AS DOUBLE)))"


POPULATIONS_SQL = f"""
lines AS ({CLEANED_LINES_SQL}),
sales AS (SELECT * FROM lines WHERE NOT is_cancelled),
known AS (SELECT * FROM sales WHERE customer_id <> 'GUEST'),
cancelled AS (SELECT * FROM lines WHERE is_cancelled)
"""

KPI_SUMMARY_SQL = f"""
WITH {POPULATIONS_SQL},
a AS (
  SELECT coalesce(sum(CASE WHEN NOT is_cancelled THEN revenue END), 0) AS rev,
         count(DISTINCT CASE WHEN NOT is_cancelled THEN invoice END) AS orders,
         count(DISTINCT CASE WHEN is_cancelled THEN invoice END) AS cinv,
         count(DISTINCT invoice) AS inv,
         coalesce(sum(CASE WHEN is_cancelled THEN abs_revenue END), 0) AS lost,
         count(DISTINCT CASE WHEN NOT is_cancelled AND customer_id <> 'GUEST' THEN customer_id END) AS customers,
         count(DISTINCT CASE WHEN NOT is_cancelled THEN description END) AS products
  FROM lines)
SELECT {rnd_sql('CAST(rev AS DOUBLE)', 2)} AS total_revenue,
       {rnd_sql(ratio_sql('CAST(rev AS DOUBLE)', 'orders'), 2)} AS average_order_value,
       {rnd_sql(pct_sql('cinv', 'inv'), 2)} AS cancellation_rate_pct,
       {rnd_sql('CAST(lost AS DOUBLE)', 2)} AS revenue_lost_to_cancellations,
       CAST(customers AS BIGINT) AS unique_customers, CAST(products AS BIGINT) AS unique_products,
       CAST(orders AS BIGINT) AS total_orders
FROM a
"""

CANCELLATION_SUMMARY_SQL = f"""
WITH {POPULATIONS_SQL},
a AS (
  SELECT count(DISTINCT invoice) AS total_invoices,
         count(DISTINCT CASE WHEN is_cancelled THEN invoice END) AS cancelled_invoices,
         CAST(coalesce(sum(CASE WHEN is_cancelled THEN abs_revenue END), 0) AS DOUBLE) AS revenue_lost,
         CAST(coalesce(sum(CASE WHEN NOT is_cancelled THEN revenue END), 0) AS DOUBLE) AS gross_revenue
  FROM lines)
SELECT CAST(total_invoices AS BIGINT) AS total_invoices, CAST(cancelled_invoices AS BIGINT) AS cancelled_invoices,
       {pct_sql('cancelled_invoices', 'total_invoices')} AS cancel_rate_pct,
       revenue_lost, gross_revenue, {pct_sql('revenue_lost', 'gross_revenue')} AS lost_pct_of_gross
FROM a
"""

MONTHLY_REVENUE_SQL = f"""
WITH {POPULATIONS_SQL}
SELECT year, month, CAST(sum(revenue) AS DOUBLE) AS revenue, printf('%04d-%02d', year, month) AS period
FROM sales WHERE invoicedate IS NOT NULL GROUP BY year, month
"""

MONTHLY_REVENUE_GROWTH_SQL = f"""
WITH m AS ({MONTHLY_REVENUE_SQL})
SELECT period, revenue, {growth_sql('revenue', 'lag(revenue) OVER (ORDER BY period)')} AS growth_pct FROM m
"""

MEAN_MONTHLY_GROWTH_SQL = f"""
WITH g AS ({MONTHLY_REVENUE_GROWTH_SQL})
SELECT CAST(count(*) AS BIGINT) AS months, CAST(count(growth_pct) AS BIGINT) AS growth_months,
       avg(growth_pct) AS mean_growth_pct FROM g
"""

PEAK_MONTH_SQL = f"""
WITH m AS ({MONTHLY_REVENUE_SQL})
SELECT period, revenue FROM m ORDER BY revenue DESC, period ASC LIMIT 1
"""

SEASONAL_UPLIFT_SQL = f"""
WITH m AS ({MONTHLY_REVENUE_SQL}),
a AS (SELECT avg(CASE WHEN month IN (11, 12) THEN revenue END) AS peak_mean,
             avg(CASE WHEN month BETWEEN 1 AND 6 THEN revenue END) AS base_mean,
             avg(revenue) AS overall_mean FROM m)
SELECT peak_mean, base_mean, overall_mean,
       {growth_sql('peak_mean', 'base_mean')} AS uplift_vs_base_pct,
       {growth_sql('peak_mean', 'overall_mean')} AS uplift_vs_overall_pct
FROM a
"""


def _monthly_kpis_sql(keys: str, partition: str) -> str:
    sel_keys = f"{keys}, " if keys else ""
    return f"""
WITH {POPULATIONS_SQL},
a AS (
  SELECT {sel_keys}year, month, CAST(sum(revenue) AS DOUBLE) AS revenue, count(DISTINCT invoice) AS orders,
         sum(quantity) AS items_sold, count(DISTINCT customer_id) AS unique_customers
  FROM sales WHERE invoicedate IS NOT NULL GROUP BY {sel_keys}year, month)
SELECT {sel_keys}year, month, {"" if keys else "strftime(make_date(year, month, 1), '%B') AS month_name,"}
       revenue, CAST(orders AS BIGINT) AS orders, CAST(items_sold AS BIGINT) AS items_sold,
       CAST(unique_customers AS BIGINT) AS unique_customers,
       {rnd_sql(ratio_sql('revenue', 'orders'), 2)} AS aov,
       {rnd_sql(growth_sql('revenue', f'lag(revenue) OVER ({partition} ORDER BY year, month)'), 2)} AS mom_growth,
       printf('%04d-%02d', year, month) AS period
FROM a
"""


MONTHLY_KPIS_SQL = _monthly_kpis_sql("", "")
MONTHLY_KPIS_BY_COUNTRY_SQL = _monthly_kpis_sql("country", "PARTITION BY country")

COUNTRY_SALES_SQL = f"""
WITH {POPULATIONS_SQL},
a AS (SELECT country, sum(revenue) AS rev, count(DISTINCT invoice) AS orders,
             count(DISTINCT customer_id) AS unique_customers, sum(quantity) AS items_sold
      FROM sales GROUP BY country)
SELECT country, CAST(rev AS DOUBLE) AS revenue, CAST(orders AS BIGINT) AS orders,
       CAST(unique_customers AS BIGINT) AS unique_customers, CAST(items_sold AS BIGINT) AS items_sold,
       {rnd_sql(ratio_sql('CAST(rev AS DOUBLE)', 'orders'), 2)} AS aov,
       {rnd_sql(pct_sql('CAST(rev AS DOUBLE)', 'CAST(sum(rev) OVER () AS DOUBLE)'), 2)} AS revenue_share
FROM a
"""

COUNTRY_CANCEL_RATE_SQL = f"""
WITH {POPULATIONS_SQL},
a AS (SELECT country, count(*) FILTER (WHERE is_cancelled) AS cancelled_lines, count(DISTINCT invoice) AS invoices
      FROM lines GROUP BY country)
SELECT country, CAST(cancelled_lines AS BIGINT) AS cancelled_lines, CAST(invoices AS BIGINT) AS invoices,
       {rnd_sql(pct_sql('cancelled_lines', 'invoices'), 2)} AS cancellation_rate
FROM a
"""

COUNTRY_KPIS_SQL = f"""
WITH s AS ({COUNTRY_SALES_SQL}), c AS ({COUNTRY_CANCEL_RATE_SQL})
SELECT s.*, c.cancellation_rate FROM s JOIN c USING (country)
"""

MARKET_SHARE_SQL = f"""
WITH {POPULATIONS_SQL}
SELECT 'United Kingdom' AS country,
       {pct_sql("CAST(coalesce(sum(CASE WHEN country = 'United Kingdom' THEN revenue END), 0) AS DOUBLE)",
                "CAST(coalesce(sum(revenue), 0) AS DOUBLE)")} AS share_pct
FROM sales
"""

TOP_COUNTRIES_SQL = f"""
WITH {POPULATIONS_SQL},
a AS (SELECT country, CAST(sum(revenue) AS DOUBLE) AS revenue FROM sales GROUP BY country)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, country) AS INTEGER) AS rank, country, revenue
FROM a ORDER BY rank LIMIT 12
"""

TOP_CANCEL_COUNTRIES_SQL = f"""
WITH {POPULATIONS_SQL},
a AS (SELECT country, count(DISTINCT invoice) AS total, count(*) FILTER (WHERE is_cancelled) AS cancelled
      FROM lines GROUP BY country),
b AS (SELECT country, CAST(total AS BIGINT) AS total, CAST(cancelled AS BIGINT) AS cancelled,
             {rnd_sql(pct_sql('cancelled', 'total'), 1)} AS cancel_rate FROM a)
SELECT CAST(row_number() OVER (ORDER BY cancel_rate DESC, country) AS INTEGER) AS rank, country, total, cancelled, cancel_rate
FROM b ORDER BY rank LIMIT 10
"""

PRODUCT_SALES_SQL = f"""
WITH {POPULATIONS_SQL},
a AS (SELECT stockcode, description, category, sum(revenue) AS rev, sum(quantity) AS qty_sold,
             count(DISTINCT invoice) AS orders, CAST(sum(price) AS DOUBLE) / count(price) AS mean_price
      FROM sales WHERE stockcode IS NOT NULL AND category IS NOT NULL
      GROUP BY stockcode, description, category)
SELECT stockcode, description, category, CAST(rev AS DOUBLE) AS revenue, CAST(qty_sold AS BIGINT) AS qty_sold,
       CAST(orders AS BIGINT) AS orders, {rnd_sql('mean_price', 2)} AS avg_price,
       {rnd_sql(pct_sql('CAST(rev AS DOUBLE)', 'CAST(sum(rev) OVER () AS DOUBLE)'), 4)} AS revenue_share
FROM a
"""

PRODUCT_CANCEL_RATE_SQL = f"""
WITH {POPULATIONS_SQL},
a AS (SELECT stockcode, count(*) AS line_count, count(*) FILTER (WHERE is_cancelled) AS cancelled_lines
      FROM lines GROUP BY stockcode)
SELECT stockcode, CAST(line_count AS BIGINT) AS line_count, CAST(cancelled_lines AS BIGINT) AS cancelled_lines,
       {rnd_sql(pct_sql('cancelled_lines', 'line_count'), 2)} AS cancel_rate
FROM a
"""

PRODUCT_KPIS_SQL = f"""
WITH p AS ({PRODUCT_SALES_SQL}), c AS ({PRODUCT_CANCEL_RATE_SQL})
SELECT p.stockcode, p.description, p.category, p.revenue, p.qty_sold, p.orders, p.avg_price,
       c.cancel_rate, p.revenue_share
FROM p JOIN c USING (stockcode)
"""

TOP_PRODUCTS_SQL = f"""
WITH {POPULATIONS_SQL},
a AS (SELECT description, CAST(sum(revenue) AS DOUBLE) AS revenue FROM sales GROUP BY description)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, description) AS INTEGER) AS rank, description, revenue
FROM a ORDER BY rank LIMIT 20
"""

TOP_CATEGORIES_SQL = f"""
WITH {POPULATIONS_SQL},
a AS (SELECT category, CAST(count(*) AS BIGINT) AS line_count FROM lines WHERE category IS NOT NULL GROUP BY category)
SELECT CAST(row_number() OVER (ORDER BY line_count DESC, category) AS INTEGER) AS rank, category, line_count
FROM a ORDER BY rank LIMIT 10
"""

CANCEL_WATCHLIST_SQL = f"""
WITH r AS ({PRODUCT_CANCEL_RATE_SQL})
SELECT CAST(row_number() OVER (ORDER BY cancel_rate DESC, line_count DESC, stockcode) AS INTEGER) AS rank,
       stockcode, line_count, cancel_rate, cancel_rate > 30 AS flagged
FROM r ORDER BY rank LIMIT 20
"""

CUSTOMER_SUMMARY_SQL = f"""
WITH {POPULATIONS_SQL}
SELECT customer_id, {rnd_sql('CAST(sum(revenue) AS DOUBLE)', 2)} AS total_revenue,
       CAST(count(DISTINCT invoice) AS BIGINT) AS total_orders, CAST(sum(quantity) AS BIGINT) AS total_items,
       min(invoicedate) AS first_purchase, max(invoicedate) AS last_purchase,
       {rnd_sql('CAST(sum(revenue) AS DOUBLE) / count(revenue)', 2)} AS avg_order_value
FROM known GROUP BY customer_id
"""

AVERAGE_CLV_SQL = f"""
WITH c AS ({CUSTOMER_SUMMARY_SQL})
SELECT CAST(count(*) AS BIGINT) AS customers,
       CAST(sum(CAST(total_revenue AS DECIMAL(38, 2))) AS DOUBLE) / nullif(count(*), 0) AS mean_clv
FROM c
"""

PURCHASE_FREQUENCY_SQL = f"""
WITH {POPULATIONS_SQL}
SELECT customer_id, CAST(count(DISTINCT invoice) AS BIGINT) AS orders FROM known GROUP BY customer_id
"""

REPEAT_RATE_SQL = f"""
WITH f AS ({PURCHASE_FREQUENCY_SQL}),
a AS (SELECT count(*) AS customers, count(*) FILTER (WHERE orders > 1) AS rep,
             count(*) FILTER (WHERE orders = 1) AS one FROM f)
SELECT CAST(customers AS BIGINT) AS customers, CAST(rep AS BIGINT) AS repeat_customers,
       CAST(one AS BIGINT) AS one_time_customers,
       coalesce({pct_sql('rep', 'customers')}, 0) AS repeat_rate_pct,
       coalesce({pct_sql('one', 'customers')}, 0) AS one_time_pct
FROM a
"""

ORDER_VALUES_SQL = f"""
WITH {POPULATIONS_SQL}
SELECT invoice, country, CAST(sum(revenue) AS DOUBLE) AS order_value FROM sales GROUP BY invoice, country
"""

WEEKDAY_HOUR_ORDERS_SQL = f"""
WITH {POPULATIONS_SQL},
d AS (SELECT CAST(isodow(invoicedate) AS INTEGER) AS day_index, hour, invoice FROM sales WHERE invoicedate IS NOT NULL),
cells AS (SELECT day_index, hour, count(DISTINCT invoice) AS n FROM d GROUP BY day_index, hour),
hours AS (SELECT DISTINCT hour FROM d),
days AS (SELECT CAST(i AS INTEGER) AS day_index FROM range(1, 8) t(i)),
seen AS (SELECT DISTINCT day_index FROM d)
SELECT days.day_index,
       ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][days.day_index] AS day_of_week,
       hours.hour,
       CAST(CASE WHEN days.day_index IN (SELECT day_index FROM seen) THEN coalesce(cells.n, 0) END AS BIGINT) AS orders
FROM days CROSS JOIN hours LEFT JOIN cells ON cells.day_index = days.day_index AND cells.hour = hours.hour
"""
