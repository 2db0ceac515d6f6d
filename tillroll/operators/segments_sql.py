"""DuckDB statements of the RFM tables over a table named invoice_lines."""

from __future__ import annotations

from tillroll.operators.kpi_sql import POPULATIONS_SQL, ratio_sql, rnd_sql


def _score_sql(rank: str, n: str) -> str:
    return (
        f"CAST(CASE WHEN {n} <= 1 THEN 1 ELSE greatest(1, ceil(CAST(4 * ({rank} - 1) AS DOUBLE) / "
        f"CAST({n} - 1 AS DOUBLE))) END AS INTEGER)"
    )


def _segment_sql(score: str) -> str:
    return (
        f"CASE WHEN {score} >= 10 THEN 'Champions' WHEN {score} >= 8 THEN 'Loyal Customers' "
        f"WHEN {score} >= 6 THEN 'Potential Loyalists' WHEN {score} >= 4 THEN 'At Risk' ELSE 'Lost' END"
    )


def _scored_sql(rfm: str, group: str) -> str:
    """Score rows of ``rfm`` (group..., customer_id, recency, frequency, monetary) within ``group``."""
    part = f"PARTITION BY {group}" if group else ""
    gsel = f"{group}, " if group else ""
    join = f"USING ({group})" if group else "ON TRUE"
    return f"""
q AS (SELECT {gsel}quantile_cont(recency, [0.25, 0.5, 0.75]) AS e FROM {rfm} {"GROUP BY " + group if group else ""}),
r AS (
  SELECT {rfm}.*, q.e,
         row_number() OVER ({part} ORDER BY frequency, customer_id) AS f_rank,
         row_number() OVER ({part} ORDER BY monetary, customer_id) AS m_rank,
         count(*) OVER ({part}) AS n
  FROM {rfm} JOIN q {join}),
s AS (
  SELECT *, CAST(4 - (CASE WHEN recency > e[1] THEN 1 ELSE 0 END) - (CASE WHEN recency > e[2] THEN 1 ELSE 0 END)
                 - (CASE WHEN recency > e[3] THEN 1 ELSE 0 END) AS INTEGER) AS r_score,
         {_score_sql('f_rank', 'n')} AS f_score, {_score_sql('m_rank', 'n')} AS m_score
  FROM r),
scored AS (SELECT *, CAST(r_score + f_score + m_score AS INTEGER) AS rfm_score,
                  {_segment_sql('(r_score + f_score + m_score)')} AS segment FROM s)
"""


RFM_METRICS_SQL = f"""
WITH {POPULATIONS_SQL},
f AS (SELECT customer_id, max(invoicedate) AS last, count(DISTINCT invoice) AS frequency, sum(revenue) AS monetary
      FROM known GROUP BY customer_id HAVING max(invoicedate) IS NOT NULL),
snap AS (SELECT max(last) + INTERVAL 1 DAY AS snapshot FROM f)
SELECT customer_id, CAST((epoch_us(snapshot) - epoch_us(last)) // 86400000000 AS BIGINT) AS recency,
       CAST(frequency AS BIGINT) AS frequency, CAST(monetary AS DOUBLE) AS monetary
FROM f, snap
"""

RFM_SEGMENTS_SQL = f"""
WITH rfm AS ({RFM_METRICS_SQL}),
{_scored_sql('rfm', '')}
SELECT customer_id, recency, frequency, {rnd_sql('monetary', 2)} AS monetary, r_score, f_score, m_score,
       rfm_score, segment
FROM scored
"""

SEGMENT_SUMMARY_SQL = f"""
WITH seg AS ({RFM_SEGMENTS_SQL})
SELECT segment, CAST(count(*) AS BIGINT) AS customers,
       {rnd_sql(ratio_sql('CAST(sum(CAST(monetary AS DECIMAL(38, 2))) AS DOUBLE)', 'count(*)'), 2)} AS avg_revenue,
       {rnd_sql(ratio_sql('sum(frequency)', 'count(*)'), 2)} AS avg_orders,
       {rnd_sql(ratio_sql('sum(recency)', 'count(*)'), 2)} AS avg_recency
FROM seg GROUP BY segment
"""

SEGMENT_COUNTS_SQL = f"""
WITH seg AS ({RFM_SEGMENTS_SQL})
SELECT segment, CAST(count(*) AS BIGINT) AS customers FROM seg GROUP BY segment
"""

SEGMENT_MULTIPLE_SQL = f"""
WITH seg AS ({RFM_SEGMENTS_SQL}),
a AS (SELECT CAST(sum(CAST(monetary AS DECIMAL(38, 2))) FILTER (WHERE segment = 'Champions') AS DOUBLE)
               / nullif(count(*) FILTER (WHERE segment = 'Champions'), 0) AS mean_a,
             CAST(sum(CAST(monetary AS DECIMAL(38, 2))) FILTER (WHERE segment = 'At Risk') AS DOUBLE)
               / nullif(count(*) FILTER (WHERE segment = 'At Risk'), 0) AS mean_b
      FROM seg)
SELECT 'Champions' AS segment_a, 'At Risk' AS segment_b, mean_a, mean_b, mean_a / nullif(mean_b, 0) AS multiple FROM a
"""

SEGMENT_REVENUE_BY_MONTH_SQL = f"""
WITH {POPULATIONS_SQL},
seg AS ({RFM_SEGMENTS_SQL})
SELECT seg.segment, k.year, k.month, printf('%04d-%02d', k.year, k.month) AS period,
       CAST(sum(k.revenue) AS DOUBLE) AS revenue, CAST(count(DISTINCT k.invoice) AS BIGINT) AS orders,
       CAST(count(DISTINCT k.customer_id) AS BIGINT) AS customers
FROM known k JOIN seg USING (customer_id)
WHERE k.invoicedate IS NOT NULL
GROUP BY seg.segment, k.year, k.month
"""

RFM_MONTHLY_SNAPSHOTS_SQL = f"""
WITH {POPULATIONS_SQL},
d AS (SELECT *, year * 12 + month - 1 AS mi FROM known WHERE invoicedate IS NOT NULL),
months AS (SELECT DISTINCT mi FROM d),
cm AS (SELECT c.customer_id, m.mi FROM (SELECT customer_id, min(mi) AS first FROM d GROUP BY customer_id) c
       JOIN months m ON m.mi >= c.first),
rfm0 AS (
  SELECT cm.mi, cm.customer_id, max(d.invoicedate) AS last, count(DISTINCT d.invoice) AS frequency,
         sum(d.revenue) AS monetary
  FROM cm JOIN d ON d.customer_id = cm.customer_id AND d.mi <= cm.mi
  GROUP BY cm.mi, cm.customer_id),
rfm AS (
  SELECT printf('%04d-%02d', mi // 12, mi % 12 + 1) AS period, customer_id,
         CAST((epoch_us(make_timestamp((mi + 1) // 12, (mi + 1) % 12 + 1, 1, 0, 0, 0)) - epoch_us(last))
              // 86400000000 AS BIGINT) AS recency,
         CAST(frequency AS BIGINT) AS frequency, CAST(monetary AS DOUBLE) AS monetary
  FROM rfm0),
{_scored_sql('rfm', 'period')}
SELECT period, customer_id, recency, frequency, {rnd_sql('monetary', 2)} AS monetary, rfm_score, segment
FROM scored
"""
