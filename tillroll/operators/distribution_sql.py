"""DuckDB statements of the revenue distributions, correlations and OLS coefficients."""

from __future__ import annotations

from tillroll.operators.kpi_sql import POPULATIONS_SQL

CAPS_SQL = """
caps AS (SELECT quantile_cont(CAST(revenue AS DOUBLE), 0.99) AS cap_r,
                quantile_cont(CAST(quantity AS DOUBLE), 0.99) AS cap_q,
                quantile_cont(CAST(price AS DOUBLE), 0.99) AS cap_p FROM sales),
trimmed AS (SELECT sales.* FROM sales, caps
            WHERE CAST(revenue AS DOUBLE) <= cap_r AND CAST(quantity AS DOUBLE) <= cap_q
              AND CAST(price AS DOUBLE) <= cap_p)
"""

TRIMMED_SALES_LINES_SQL = f"""
WITH {POPULATIONS_SQL}, {CAPS_SQL}
SELECT * FROM trimmed
"""

CLIPPED_LINE_REVENUE_SQL = f"""
WITH {POPULATIONS_SQL}, {CAPS_SQL}
SELECT invoice, stockcode, CAST(revenue AS DOUBLE) AS revenue,
       least(greatest(CAST(revenue AS DOUBLE), 0), cap_r) AS clipped
FROM sales, caps
"""

LINE_REVENUE_DISTRIBUTION_SQL = f"""
WITH {POPULATIONS_SQL}
SELECT CAST(count(revenue) AS BIGINT) AS n, CAST(sum(revenue) AS DOUBLE) / nullif(count(revenue), 0) AS mean,
       quantile_cont(CAST(revenue AS DOUBLE), 0.5) AS median, quantile_cont(CAST(revenue AS DOUBLE), 0.99) AS p99
FROM sales
"""


def _histogram_sql(values: str, col: str, bins: int, count_name: str) -> str:
    return f"""
v AS ({values}),
r AS (SELECT CASE WHEN min({col}) = max({col}) THEN min({col}) - 0.5 ELSE min({col}) END AS lo,
             CASE WHEN min({col}) = max({col}) THEN max({col}) + 0.5 ELSE max({col}) END AS hi FROM v),
w AS (SELECT lo, hi, (hi - lo) / CAST({bins} AS DOUBLE) AS width FROM r),
b AS (SELECT least({bins}, CAST(floor(({col} - lo) / width) AS BIGINT) + 1) AS bin FROM v, w),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
g AS (SELECT CAST(i AS BIGINT) AS bin FROM range(1, {bins + 1}) t(i))
SELECT CAST(g.bin AS INTEGER) AS bin, lo + CAST(g.bin - 1 AS DOUBLE) * width AS bin_start,
       lo + CAST(g.bin AS DOUBLE) * width AS bin_end, CAST(coalesce(c.n, 0) AS BIGINT) AS {count_name}
FROM g CROSS JOIN w LEFT JOIN c ON c.bin = g.bin
"""


REVENUE_HISTOGRAM_SQL = f"""
WITH {POPULATIONS_SQL}, {CAPS_SQL},
{_histogram_sql("SELECT CAST(revenue AS DOUBLE) AS x FROM sales, caps WHERE CAST(revenue AS DOUBLE) <= cap_r", "x", 60, "count")}
"""

ORDER_FREQUENCY_HISTOGRAM_SQL = f"""
WITH {POPULATIONS_SQL},
f AS (SELECT customer_id, count(DISTINCT invoice) AS orders FROM known GROUP BY customer_id),
{_histogram_sql("SELECT CAST(least(orders, 30) AS DOUBLE) AS x FROM f", "x", 30, "customers")}
"""

REVENUE_BOX_STATS_SQL = f"""
WITH {POPULATIONS_SQL}, {CAPS_SQL},
v AS (SELECT least(greatest(CAST(revenue AS DOUBLE), 0), cap_r) AS x FROM sales, caps),
q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med, quantile_cont(x, 0.75) AS q3 FROM v),
wsk AS (SELECT min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS wl,
               max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS wh FROM v, q)
SELECT q1, med AS median, q3, q3 - q1 AS iqr, wl AS whisker_low, wh AS whisker_high,
       CAST((SELECT count(*) FROM v WHERE x < wl OR x > wh) AS BIGINT) AS outliers
FROM q, wsk
"""

_VARS = ["quantity", "price", "revenue", "month", "hour"]


def _corr_sql() -> str:
    parts = []
    for a in _VARS:
        for b in _VARS:
            xa, xb = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
            r = "1.0" if a == b else f"regr_sxy({xb}, {xa}) / sqrt(regr_sxx({xb}, {xa}) * regr_syy({xb}, {xa}))"
            parts.append(
                f"SELECT '{a}' AS x, '{b}' AS y, CAST(regr_count({xb}, {xa}) AS BIGINT) AS n, "
                f"CASE WHEN regr_count({xb}, {xa}) >= 2 AND regr_sxx({xb}, {xa}) > 0 AND regr_syy({xb}, {xa}) > 0 "
                f"THEN {r} END AS r FROM sales"
            )
    return "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = f"""
WITH {POPULATIONS_SQL}
{_corr_sql()}
"""

REVENUE_OLS_FIT_SQL = f"""
WITH {POPULATIONS_SQL}, {CAPS_SQL},
m AS (SELECT count(*) AS n, avg(CAST(quantity AS DOUBLE)) AS mq, avg(CAST(price AS DOUBLE)) AS mp,
             avg(CAST(revenue AS DOUBLE)) AS my,
             var_pop(CAST(quantity AS DOUBLE)) AS vq, var_pop(CAST(price AS DOUBLE)) AS vp,
             var_pop(CAST(revenue AS DOUBLE)) AS vy,
             covar_pop(CAST(quantity AS DOUBLE), CAST(price AS DOUBLE)) AS cqp,
             covar_pop(CAST(quantity AS DOUBLE), CAST(revenue AS DOUBLE)) AS cqy,
             covar_pop(CAST(price AS DOUBLE), CAST(revenue AS DOUBLE)) AS cpy
      FROM trimmed),
s AS (SELECT *, vq * vp - cqp * cqp AS det FROM m),
b AS (SELECT *, (cqy * vp - cpy * cqp) / det AS b1, (cpy * vq - cqy * cqp) / det AS b2 FROM s WHERE n >= 3),
f AS (SELECT *, my - b1 * mq - b2 * mp AS b0,
             1 - greatest(n * (vy - b1 * cqy - b2 * cpy), 0) / (n * vy) AS r2 FROM b)
SELECT term, coef, r2 AS r_squared, CAST(n AS BIGINT) AS n
FROM (SELECT 'const' AS term, b0 AS coef, r2, n FROM f
      UNION ALL SELECT 'quantity', b1, r2, n FROM f
      UNION ALL SELECT 'price', b2, r2, n FROM f)
"""
