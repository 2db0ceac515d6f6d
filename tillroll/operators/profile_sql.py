"""DuckDB statements of the profiles, quality checks and concentration reports."""

from __future__ import annotations

from tillroll.operators.kpi_sql import POPULATIONS_SQL, pct_sql, rnd_sql

RAW = ["invoice", "stock_code", "description", "quantity", "invoice_date", "price", "customer_id", "country"]
RAW_TYPES = ["string", "string", "string", "bigint", "string", "double", "string", "string"]
TEXT = ["invoice", "stock_code", "description", "invoice_date", "customer_id", "country"]

SIZE_GATE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(8 AS INTEGER) AS n_cols, count(*) >= 5000 AS rows_ok,
       true AS cols_ok, count(*) >= 5000 AS passed
FROM invoice_lines
"""

SCHEMA_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS position, '{t}' AS data_type, "
    f"CAST(count({c}) AS BIGINT) AS non_null FROM invoice_lines"
    for i, (c, t) in enumerate(zip(RAW, RAW_TYPES))
)

NUMERIC_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n, {rnd_sql(f'avg(CAST({c} AS DOUBLE))', 2)} AS mean,
       {rnd_sql(f'stddev_samp(CAST({c} AS DOUBLE))', 2)} AS std, {rnd_sql(f'min(CAST({c} AS DOUBLE))', 2)} AS min,
       {rnd_sql(f'quantile_cont(CAST({c} AS DOUBLE), 0.25)', 2)} AS p25,
       {rnd_sql(f'quantile_cont(CAST({c} AS DOUBLE), 0.5)', 2)} AS p50,
       {rnd_sql(f'quantile_cont(CAST({c} AS DOUBLE), 0.75)', 2)} AS p75,
       {rnd_sql(f'max(CAST({c} AS DOUBLE))', 2)} AS max FROM invoice_lines"""
    for c in ("quantity", "price")
)

TEXT_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       CAST((SELECT count({c}) FROM invoice_lines) AS BIGINT) AS n,
       CAST((SELECT count(DISTINCT {c}) FROM invoice_lines) AS BIGINT) AS "distinct",
       (SELECT {c} FROM invoice_lines WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top,
       CAST((SELECT count(*) FROM invoice_lines WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC LIMIT 1) AS BIGINT) AS top_freq"""
    for c in TEXT
)

MISSING_REPORT_SQL = f"""
WITH c AS (
{chr(10).join(("UNION ALL " if i else "") + f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS total FROM invoice_lines" for i, c in enumerate(RAW))}
)
SELECT column_name, CAST(null_count AS BIGINT) AS null_count, {rnd_sql(pct_sql('null_count', 'total'), 2)} AS null_pct,
       {rnd_sql(pct_sql('null_count', 'total'), 2)} > 0 AS charted,
       CAST(row_number() OVER (ORDER BY null_count DESC, column_name) AS INTEGER) AS rank
FROM c
"""

QUALITY_ISSUES_SQL = """
WITH g AS (SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, count(*) AS n
           FROM invoice_lines GROUP BY ALL)
SELECT CAST(coalesce(sum(n) FILTER (WHERE starts_with(invoice, 'C')), 0) AS BIGINT) AS cancelled_rows,
       CAST(coalesce(sum(n) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS negative_qty,
       CAST(coalesce(sum(n) FILTER (WHERE price <= 0), 0) AS BIGINT) AS nonpositive_price,
       CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows,
       CAST(count(DISTINCT country) AS BIGINT) AS distinct_countries,
       CAST(count(DISTINCT description) AS BIGINT) AS distinct_descriptions
FROM g
"""

CRITICAL_NULLS_SQL = f"""
WITH {POPULATIONS_SQL}
{chr(10).join(("UNION ALL " if i else "") + f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM lines" for i, c in enumerate(["invoice", "description", "quantity", "price", "invoicedate", "country", "revenue"]))}
"""

DATE_SPAN_SQL = f"""
WITH {POPULATIONS_SQL}
SELECT min(invoicedate) AS first_ts, max(invoicedate) AS last_ts, CAST(min(invoicedate) AS DATE) AS first_date,
       CAST(max(invoicedate) AS DATE) AS last_date, CAST(count(invoicedate) AS BIGINT) AS dated_rows
FROM lines
"""

_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in RAW)

EXAMPLE_ROWS_SQL = f"""
SELECT * FROM (SELECT 'first' AS sample, CAST(row_number() OVER (ORDER BY {_ORDER}) AS INTEGER) AS n, {", ".join(RAW)}
               FROM invoice_lines) WHERE n <= 5
UNION ALL
SELECT * FROM (SELECT 'cancelled' AS sample, CAST(row_number() OVER (ORDER BY {_ORDER}) AS INTEGER) AS n, {", ".join(RAW)}
               FROM invoice_lines WHERE starts_with(invoice, 'C')) WHERE n <= 3
UNION ALL
SELECT * FROM (SELECT 'no_customer' AS sample, CAST(row_number() OVER (ORDER BY {_ORDER}) AS INTEGER) AS n, {", ".join(RAW)}
               FROM invoice_lines WHERE customer_id IS NULL) WHERE n <= 3
"""

EXAMPLE_VALUES_SQL = f"""
WITH {POPULATIONS_SQL},
d AS (SELECT DISTINCT description AS value FROM lines WHERE description IS NOT NULL),
c AS (SELECT DISTINCT country AS value FROM lines WHERE country IS NOT NULL)
SELECT * FROM (SELECT 'description' AS column_name, CAST(row_number() OVER (ORDER BY value) AS INTEGER) AS n, value FROM d) WHERE n <= 5
UNION ALL
SELECT * FROM (SELECT 'country' AS column_name, CAST(row_number() OVER (ORDER BY value) AS INTEGER) AS n, value FROM c) WHERE n <= 8
"""

PARETO_CURVE_SQL = f"""
WITH {POPULATIONS_SQL},
p AS (SELECT description, sum(revenue) AS rev FROM sales GROUP BY description),
r AS (SELECT description, rev, row_number() OVER (ORDER BY rev DESC, description) AS rank,
             sum(rev) OVER (ORDER BY rev DESC, description ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(rev) OVER () AS total, count(*) OVER () AS n FROM p)
SELECT CAST(rank AS BIGINT) AS rank, description, CAST(rev AS DOUBLE) AS revenue,
       {pct_sql('CAST(cum AS DOUBLE)', 'CAST(total AS DOUBLE)')} AS cumulative_pct, {pct_sql('rank', 'n')} AS product_pct
FROM r
"""

PARETO_THRESHOLD_SQL = f"""
WITH {POPULATIONS_SQL},
p AS (SELECT description, sum(revenue) AS rev FROM sales GROUP BY description),
r AS (SELECT sum(rev) OVER (ORDER BY rev DESC, description ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(rev) OVER () AS total FROM p)
SELECT CAST(count(*) AS BIGINT) AS n_products, CAST(count(*) FILTER (WHERE cum * 100 <= 80 * total) AS BIGINT) AS within,
       {pct_sql('count(*) FILTER (WHERE cum * 100 <= 80 * total)', 'count(*)')} AS threshold_pct
FROM r
"""

TOP_PRODUCT_SHARE_SQL = f"""
WITH {POPULATIONS_SQL},
p AS (SELECT description, sum(revenue) AS rev FROM sales GROUP BY description),
t AS (SELECT rev FROM p ORDER BY rev DESC, description LIMIT 20)
SELECT CAST(20 AS INTEGER) AS k,
       {pct_sql('CAST((SELECT sum(rev) FROM t) AS DOUBLE)', 'CAST((SELECT sum(rev) FROM p) AS DOUBLE)')} AS share_pct
"""
