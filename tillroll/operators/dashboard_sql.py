"""DuckDB statements of the dashboard slices and views over invoice_lines and dashboard_slices."""

from __future__ import annotations

from tillroll.operators.clean import _text_sql
from tillroll.operators.kpi_sql import POPULATIONS_SQL, growth_sql, pct_sql, ratio_sql, rnd_sql
from tillroll.operators.segments_sql import RFM_SEGMENTS_SQL

_CLEANED = (
    "invoice, stockcode, description, quantity, invoicedate, price, customer_id, country, year, month, month_name, "
    "quarter, day_of_week, hour, is_cancelled, revenue, abs_revenue, category"
)


def _norm_list(col: str) -> str:
    return f"CASE WHEN {col} IS NULL THEN NULL ELSE list_transform({col}, lambda x: {_text_sql('x')}) END"


_PERIOD = "CASE WHEN lt.year IS NOT NULL THEN printf('%04d-%02d', lt.year, lt.month) END"

SLICED_SQL = f"""
{POPULATIONS_SQL},
seg AS ({RFM_SEGMENTS_SQL}),
sl AS (SELECT slice_id, period_from, period_to, {_norm_list('countries')} AS countries,
              {_norm_list('categories')} AS categories, {_norm_list('segments')} AS segments
       FROM dashboard_slices),
lt AS (SELECT lines.*, seg.segment AS _segment FROM lines
       LEFT JOIN seg ON lines.customer_id = seg.customer_id AND lines.customer_id <> 'GUEST'),
sliced AS (
  SELECT sl.slice_id, lt.* FROM lt JOIN sl ON
        (sl.period_from IS NULL OR coalesce({_PERIOD} >= sl.period_from, false))
    AND (sl.period_to IS NULL OR coalesce({_PERIOD} <= sl.period_to, false))
    AND (sl.countries IS NULL OR coalesce(list_contains(sl.countries, lt.country), false))
    AND (sl.categories IS NULL OR coalesce(list_contains(sl.categories, lt.category), false))
    AND (sl.segments IS NULL OR coalesce(list_contains(sl.segments, lt._segment), false)))
"""

DASHBOARD_SLICE_LINES_SQL = f"""
WITH {SLICED_SQL}
SELECT CAST(slice_id AS BIGINT) AS slice_id, {_CLEANED} FROM sliced
"""

DASHBOARD_OVERVIEW_SQL = f"""
WITH {SLICED_SQL},
m AS (SELECT slice_id, year, month, CAST(sum(revenue) AS DOUBLE) AS revenue, count(DISTINCT invoice) AS orders,
             sum(quantity) AS items_sold, count(DISTINCT customer_id) AS unique_customers
      FROM sliced WHERE NOT is_cancelled AND invoicedate IS NOT NULL GROUP BY slice_id, year, month),
k AS (SELECT slice_id, coalesce(sum(revenue) FILTER (WHERE NOT is_cancelled), 0) AS srev,
             count(DISTINCT invoice) FILTER (WHERE NOT is_cancelled) AS total_orders,
             count(DISTINCT invoice) FILTER (WHERE is_cancelled) AS cinv, count(DISTINCT invoice) AS inv
      FROM sliced GROUP BY slice_id)
SELECT CAST(m.slice_id AS BIGINT) AS slice_id, year, month, printf('%04d-%02d', year, month) AS period, revenue,
       CAST(orders AS BIGINT) AS orders, CAST(items_sold AS BIGINT) AS items_sold,
       CAST(unique_customers AS BIGINT) AS unique_customers, {rnd_sql(ratio_sql('revenue', 'orders'), 2)} AS aov,
       {rnd_sql(growth_sql('revenue', 'lag(revenue) OVER (PARTITION BY m.slice_id ORDER BY year, month)'), 2)} AS mom_growth,
       {rnd_sql('CAST(srev AS DOUBLE)', 2)} AS total_revenue,
       {rnd_sql(ratio_sql('CAST(srev AS DOUBLE)', 'total_orders'), 2)} AS average_order_value,
       {rnd_sql(pct_sql('cinv', 'inv'), 2)} AS cancellation_rate_pct, CAST(total_orders AS BIGINT) AS total_orders
FROM m JOIN k USING (slice_id)
"""

DASHBOARD_GEOGRAPHY_SQL = f"""
WITH {SLICED_SQL},
g AS (SELECT slice_id, country, CAST(sum(revenue) AS DOUBLE) AS revenue, CAST(count(DISTINCT invoice) AS BIGINT) AS orders
      FROM sliced WHERE NOT is_cancelled GROUP BY slice_id, country)
SELECT CAST(slice_id AS BIGINT) AS slice_id, country, revenue, orders,
       CAST(row_number() OVER (PARTITION BY slice_id ORDER BY revenue DESC, country) AS INTEGER) AS rank,
       row_number() OVER (PARTITION BY slice_id ORDER BY revenue DESC, country) <= 10 AS top10
FROM g
"""

DASHBOARD_PRODUCTS_SQL = f"""
WITH {SLICED_SQL},
v AS (SELECT slice_id, stockcode, description, category, sum(revenue) AS rev FROM sliced
      WHERE NOT is_cancelled AND stockcode IS NOT NULL AND category IS NOT NULL
      GROUP BY slice_id, stockcode, description, category),
r AS (SELECT slice_id, stockcode, {rnd_sql(pct_sql('count(*) FILTER (WHERE is_cancelled)', 'count(*)'), 2)} AS cancel_rate
      FROM sliced GROUP BY slice_id, stockcode),
t AS (SELECT *, row_number() OVER (PARTITION BY slice_id ORDER BY rev DESC, stockcode, description, category) AS rank FROM v)
SELECT CAST(t.slice_id AS BIGINT) AS slice_id, CAST(rank AS INTEGER) AS rank, t.stockcode, description,
       CAST(rev AS DOUBLE) AS revenue, cancel_rate
FROM t JOIN r USING (slice_id, stockcode) WHERE rank <= 20
"""

DASHBOARD_SEGMENTS_SQL = f"""
WITH {SLICED_SQL},
c AS (SELECT slice_id, _segment, customer_id, sum(revenue) AS rev, count(DISTINCT invoice) AS orders FROM sliced
      WHERE NOT is_cancelled AND customer_id <> 'GUEST' AND _segment IS NOT NULL
      GROUP BY slice_id, _segment, customer_id)
SELECT CAST(slice_id AS BIGINT) AS slice_id, _segment AS segment, CAST(count(*) AS BIGINT) AS customers,
       {rnd_sql(ratio_sql('CAST(sum(rev) AS DOUBLE)', 'count(*)'), 2)} AS avg_revenue,
       {rnd_sql(ratio_sql('sum(orders)', 'count(*)'), 2)} AS avg_orders
FROM c GROUP BY slice_id, _segment
"""
