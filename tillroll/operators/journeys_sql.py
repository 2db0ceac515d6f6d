"""DuckDB statements of the customer journey reports over a table named invoice_lines."""

from __future__ import annotations

from tillroll.operators.baskets_sql import GOODS_SQL
from tillroll.operators.kpi_sql import MONTHLY_KPIS_BY_COUNTRY_SQL, POPULATIONS_SQL, pct_sql, rnd_sql
from tillroll.operators.segments_sql import RFM_MONTHLY_SNAPSHOTS_SQL, RFM_SEGMENTS_SQL

COHORT_RETENTION_SQL = f"""
WITH {POPULATIONS_SQL},
dated AS (SELECT *, date_trunc('month', invoicedate) AS start FROM known WHERE invoicedate IS NOT NULL),
firsts AS (SELECT customer_id, min(start) AS cohort FROM dated GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS size FROM firsts GROUP BY cohort),
grid AS (SELECT cohort, size, unnest(generate_series(CAST(cohort AS TIMESTAMP), (SELECT max(start) FROM dated)::TIMESTAMP,
                INTERVAL 1 MONTH)) AS month FROM sizes),
cells AS (SELECT cohort, start, count(DISTINCT customer_id) AS active, sum(revenue) AS revenue
          FROM dated JOIN firsts USING (customer_id) GROUP BY ALL)
SELECT strftime(g.cohort, '%Y-%m') AS cohort, strftime(g.month, '%Y-%m') AS period,
       CAST(date_diff('month', g.cohort, g.month) AS INTEGER) AS months_since, size AS cohort_size,
       coalesce(active, 0) AS active_customers, {rnd_sql(pct_sql('coalesce(active, 0)', 'size'), 2)} AS retention_pct,
       CAST(coalesce(revenue, 0) AS DOUBLE) AS revenue
FROM grid g LEFT JOIN cells c ON c.cohort = g.cohort AND c.start = g.month
"""

COUNTRY_MONTHLY_GROWTH_RANKING_SQL = f"""
WITH latest AS (SELECT * FROM ({MONTHLY_KPIS_BY_COUNTRY_SQL})
                QUALIFY row_number() OVER (PARTITION BY country ORDER BY period DESC) = 1)
SELECT CAST(row_number() OVER (ORDER BY mom_growth DESC NULLS LAST, country) AS INTEGER) AS rank,
       country, period, revenue, mom_growth
FROM latest
"""

PRODUCT_RETURN_LINES_SQL = f"""
WITH {POPULATIONS_SQL},
sold AS (SELECT customer_id, stockcode, invoicedate AS sale_date, min(invoice) AS sale_invoice
         FROM known WHERE invoicedate IS NOT NULL GROUP BY ALL)
SELECT c.invoice, c.stockcode, c.description, c.quantity, c.invoicedate, c.price, c.customer_id, c.country,
       c.abs_revenue, s.sale_date IS NOT NULL AS is_refund, s.sale_invoice, s.sale_date
FROM cancelled c ASOF LEFT JOIN sold s
  ON c.customer_id = s.customer_id AND c.stockcode = s.stockcode AND c.invoicedate > s.sale_date
"""

REVENUE_DRIVERS_SQL = f"""
WITH {POPULATIONS_SQL}, segments AS ({RFM_SEGMENTS_SQL}),
keyed AS (SELECT coalesce(s.segment, '') AS segment, coalesce(category, '') AS category,
                 coalesce(strftime(invoicedate, '%Y-%m'), '') AS period, is_cancelled, invoice, revenue, abs_revenue
          FROM lines LEFT JOIN segments s USING (customer_id))
SELECT segment, category, period, CAST(coalesce(sum(revenue) FILTER (NOT is_cancelled), 0) AS DOUBLE) AS revenue,
       count(DISTINCT invoice) FILTER (NOT is_cancelled) AS orders,
       CAST(coalesce(sum(abs_revenue) FILTER (is_cancelled), 0) AS DOUBLE) AS revenue_lost
FROM keyed GROUP BY CUBE (segment, category, period)
"""

REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH {POPULATIONS_SQL},
sold AS (SELECT strftime(invoicedate, '%Y-%m') AS period, stockcode, CAST(sum(revenue) AS DOUBLE) AS revenue,
                CAST(sum(quantity) AS BIGINT) AS units
         FROM sales WHERE invoicedate IS NOT NULL GROUP BY ALL),
months AS (SELECT period, lag(period) OVER (ORDER BY period) AS prev FROM (SELECT DISTINCT period FROM sold)),
before AS (SELECT m.period, stockcode, revenue, units FROM sold s JOIN months m ON s.period = m.prev),
now AS (SELECT s.* FROM sold s JOIN months m ON s.period = m.period WHERE m.prev IS NOT NULL),
pairs AS (SELECT period, stockcode,
                 CASE WHEN b.units IS NULL THEN 'new' WHEN n.units IS NULL THEN 'dropped' ELSE 'kept' END AS kind,
                 coalesce(b.revenue, 0) AS revenue_prev, coalesce(n.revenue, 0) AS revenue,
                 coalesce(b.units, 0) AS units_prev, coalesce(n.units, 0) AS units
          FROM before b FULL JOIN now n USING (period, stockcode))
SELECT *, round(revenue - revenue_prev, 4) AS change,
       CASE kind WHEN 'kept' THEN (units - units_prev) * revenue_prev / units_prev ELSE 0 END AS volume_effect,
       CASE kind WHEN 'kept' THEN round(revenue - revenue_prev, 4) - (units - units_prev) * revenue_prev / units_prev
            ELSE 0 END AS price_effect
FROM pairs
"""

WIN_BACK_LIST_SQL = f"""
WITH {POPULATIONS_SQL}, {GOODS_SQL},
segments AS ({RFM_SEGMENTS_SQL}), snapshots AS ({RFM_MONTHLY_SNAPSHOTS_SQL}),
good AS (SELECT customer_id, max(period) AS last_good_period FROM snapshots
         WHERE segment IN ('Champions', 'Loyal Customers') GROUP BY customer_id),
favourites AS (SELECT customer_id, stockcode AS favourite FROM goods GROUP BY customer_id, stockcode
               QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(DISTINCT invoice) DESC, stockcode) = 1)
SELECT CAST(row_number() OVER (ORDER BY monetary DESC, customer_id) AS INTEGER) AS rank, customer_id, segment, recency,
       monetary, last_good_period, favourite
FROM segments JOIN good USING (customer_id) LEFT JOIN favourites USING (customer_id)
WHERE segment IN ('At Risk', 'Lost')
"""
