"""DuckDB statements of the basket reports over a table named invoice_lines."""

from __future__ import annotations

from tillroll.operators.kpi_sql import POPULATIONS_SQL

GOODS_SQL = """
goods AS (SELECT * FROM sales WHERE lower(description) NOT IN
  ('postage', 'dotcom postage', 'manual', 'bank charges', 'packing charge', 'amazon fee'))
"""

PRODUCT_AFFINITY_SQL = f"""
WITH {POPULATIONS_SQL}, {GOODS_SQL},
held AS (SELECT DISTINCT invoice, stockcode FROM goods),
n AS (SELECT count(DISTINCT invoice) AS n FROM held),
single AS (SELECT stockcode, count(*) AS orders FROM held GROUP BY stockcode),
pairs AS (SELECT a.stockcode AS antecedent, b.stockcode AS consequent, count(*) AS orders_both
          FROM held a JOIN held b ON a.invoice = b.invoice AND a.stockcode <> b.stockcode GROUP BY ALL)
SELECT antecedent, consequent, orders_both, orders_both / n AS support, orders_both / l.orders AS confidence,
       orders_both * n / (l.orders * r.orders) AS lift
FROM pairs, n JOIN single l ON l.stockcode = antecedent JOIN single r ON r.stockcode = consequent
WHERE 100 * orders_both >= n
"""

FIRST_BUYER_RECOMMENDATIONS_SQL = f"""
WITH {POPULATIONS_SQL}, affinity AS ({PRODUCT_AFFINITY_SQL}),
audience AS (SELECT customer_id, min(invoicedate) AS first_purchase FROM known
             GROUP BY customer_id HAVING count(DISTINCT invoice) = 1),
offers AS (SELECT k.customer_id, consequent AS stockcode, max(confidence) AS score
           FROM known k SEMI JOIN audience USING (customer_id) JOIN affinity ON antecedent = k.stockcode
           WHERE (k.customer_id, consequent) NOT IN (SELECT (customer_id, stockcode) FROM known) GROUP BY ALL)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, stockcode) AS INTEGER) AS rank,
       stockcode, score, first_purchase
FROM offers JOIN audience USING (customer_id) QUALIFY rank <= 3
"""

STRATEGIC_STOCK_LIST_SQL = f"""
WITH {POPULATIONS_SQL}, {GOODS_SQL},
dated AS (SELECT * FROM goods WHERE invoicedate IS NOT NULL),
span AS (SELECT date_diff('day', min(invoicedate), max(invoicedate)) + 1 AS days FROM dated),
products AS (SELECT stockcode, sum(revenue) AS money, CAST(sum(quantity) AS BIGINT) AS units FROM dated GROUP BY stockcode)
SELECT CAST(row_number() OVER (ORDER BY money DESC, stockcode) AS INTEGER) AS rank, stockcode,
       CAST(money AS DOUBLE) AS revenue, units, (42 * units + days - 1) // days AS safety_stock
FROM products, span QUALIFY rank <= 200
"""
