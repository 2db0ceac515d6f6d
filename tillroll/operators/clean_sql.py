"""DuckDB statements of the population, BI extract, rejected rows and cleaning audit."""

from __future__ import annotations

from tillroll.operators.clean import _text_sql
from tillroll.operators.kpi_sql import POPULATIONS_SQL, pct_sql, rnd_sql

_RAW = "invoice, stock_code, description, quantity, invoice_date, price, customer_id, country"
_RENAMED = (
    "invoice, stock_code AS stockcode, description, quantity, invoice_date AS invoicedate, price, customer_id, country"
)
_VALID = "(coalesce(starts_with(invoice, 'C'), false) OR coalesce(quantity > 0 AND price > 0, false))"
_NOISE = f"({_text_sql('description')} IN ('?', '??', '???'))"

SELECT_POPULATION_SQL = f"""
WITH {POPULATIONS_SQL}
SELECT * FROM sales
"""

BI_EXTRACT_SQL = f"""
WITH {POPULATIONS_SQL}
SELECT invoice, stockcode, description, category, quantity, invoicedate, price, revenue, abs_revenue, customer_id,
       country, year, month, month_name, quarter, day_of_week, hour, is_cancelled
FROM lines
"""

REJECTED_LINES_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY {_RAW}) AS rn FROM invoice_lines),
d AS (SELECT * FROM r WHERE rn = 1)
SELECT {_RENAMED}, 'duplicate' AS reason FROM r WHERE rn > 1
UNION ALL
SELECT {_RENAMED}, CASE WHEN NOT {_VALID} THEN 'invalid' ELSE 'noise' END AS reason
FROM d WHERE NOT {_VALID} OR {_NOISE}
"""

CLEANING_AUDIT_SQL = f"""
WITH {POPULATIONS_SQL},
d AS (SELECT DISTINCT {_RAW} FROM invoice_lines),
f AS (SELECT *, {_VALID} AS valid, {_NOISE} AS noise,
             CASE WHEN regexp_full_match(invoice_date, '(\\d{{1,2}})/(\\d{{1,2}})/(\\d{{4}}) (\\d{{1,2}}):(\\d{{2}})')
                    THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')
                  WHEN regexp_full_match(invoice_date, '(\\d{{4}})-(\\d{{2}})-(\\d{{2}}) (\\d{{2}}):(\\d{{2}}):(\\d{{2}})')
                    THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS ts
      FROM d),
a AS (SELECT (SELECT count(*) FROM invoice_lines) AS raw_rows, count(*) AS after_dedupe,
             count(*) FILTER (WHERE ts IS NULL) AS null_dates,
             count(*) FILTER (WHERE coalesce(starts_with(invoice, 'C'), false)) AS cancelled_rows,
             count(*) FILTER (WHERE valid) AS after_validity,
             count(*) FILTER (WHERE valid AND customer_id IS NULL) AS guest_filled,
             count(*) FILTER (WHERE valid AND NOT noise) AS after_noise FROM f),
c AS (SELECT CAST(coalesce(sum(revenue) FILTER (WHERE NOT is_cancelled), 0) AS DOUBLE) AS gross_revenue,
             count(DISTINCT category) AS categories,
             count(*) FILTER (WHERE is_cancelled) AS cleaned_cancelled,
             count(*) FILTER (WHERE customer_id = 'GUEST') AS cleaned_guest FROM lines)
SELECT CAST(raw_rows AS BIGINT) AS raw_rows, CAST(after_dedupe AS BIGINT) AS after_dedupe,
       CAST(raw_rows - after_dedupe AS BIGINT) AS duplicates_removed, CAST(null_dates AS BIGINT) AS null_dates,
       CAST(cancelled_rows AS BIGINT) AS cancelled_rows, CAST(after_validity AS BIGINT) AS after_validity,
       CAST(after_dedupe - after_validity AS BIGINT) AS invalid_removed, CAST(guest_filled AS BIGINT) AS guest_filled,
       CAST(after_noise AS BIGINT) AS after_noise, CAST(after_validity - after_noise AS BIGINT) AS noise_removed,
       CAST(after_noise AS BIGINT) AS cleaned_rows, gross_revenue, CAST(categories AS BIGINT) AS categories,
       CAST(raw_rows - after_noise AS BIGINT) AS rows_removed,
       {rnd_sql(pct_sql('raw_rows - after_noise', 'raw_rows'), 1)} AS removed_pct,
       CAST(cleaned_cancelled AS BIGINT) AS cleaned_cancelled, CAST(cleaned_guest AS BIGINT) AS cleaned_guest
FROM a, c
"""
