"""Recency, frequency and monetary (RFM) scoring and the customer segments built on it.

The per-customer aggregate is one shuffle on customer_id (the heaviest
customer is collapsed by map-side partial aggregation). Quartile edges and
ranks over all customers come from the distributed helpers in
``ordering``: nothing is ranked in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import period_label
from tillroll.functions.numeric import money, ratio, rnd
from tillroll.operators.kpi import exact_mean
from tillroll.operators.ordering import exact_quantiles, with_row_number
from tillroll.session import cut_lineage

# Score bands of the summed R + F + M score (3..12) and their labels.
SEGMENT_BANDS = [(10, "Champions"), (8, "Loyal Customers"), (6, "Potential Loyalists"), (4, "At Risk"), (3, "Lost")]


def _elapsed_days(start: Column, end: Column) -> Column:
    """Whole days from start to end: elapsed time over 24 hours, rounded down."""
    # The difference of zone-free times has no clock changes in it, whatever the session's zone.
    return F.extract(F.lit("DAY"), end.cast("timestamp_ntz") - start.cast("timestamp_ntz")).cast("bigint")


def _customer_facts(known: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    keys = ["customer_id", *(extra_keys or [])]
    return known.groupBy(*keys).agg(
        F.max("invoicedate").alias("_last"),
        F.count_distinct("invoice").alias("frequency"),
        F.sum("revenue").alias("_monetary"),
    )


def rfm_metrics(known: DataFrame) -> DataFrame:
    """Recency (days to snapshot), frequency (orders) and monetary (revenue) per customer.

    snapshot = the latest dated known purchase + 1 day. Customers whose rows
    are all undated have no recency and are left out; undated rows of other
    customers still count in frequency and monetary.
    """
    facts = _customer_facts(known).where(F.col("_last").isNotNull())
    snapshot = facts.select(F.max("_last") + F.expr("INTERVAL 1 DAY")).scalar()
    return facts.select(
        "customer_id",
        _elapsed_days(F.col("_last"), snapshot).alias("recency"),
        "frequency",
        money(F.col("_monetary")).alias("monetary"),
    )


def rank_quartile_score(rank: Column, n: Column, q: int = 4) -> Column:
    """max(1, ceil(q * (rank - 1) / (n - 1))), in exact integer arithmetic; 1 when n = 1.

    Equals pandas ``qcut`` on ranks into q bins, which ``ntile`` does not when
    n mod q is 2 or 3.
    """
    num = F.lit(q) * (rank - 1)
    den = n - 1
    ceil_div = F.floor((num + den - 1) / den)
    return F.when(n <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), ceil_div)).cast("int")


def value_quartile_score(value: Column, edges: list[Column]) -> Column:
    """len(edges) + 1 minus the number of inner edges strictly below value (equal values, equal score)."""
    below = sum((F.when(value > e, F.lit(1)).otherwise(F.lit(0)) for e in edges), F.lit(0))
    return (F.lit(len(edges) + 1) - below).cast("int")


def segment_label(score: Column) -> Column:
    out = None
    for floor_, label in SEGMENT_BANDS:
        cond = score >= floor_
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def score_segments(rfm: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Add r/f/m scores, rfm_score and segment to rows of (group..., customer_id, recency, frequency, monetary).

    With ``group_cols`` the scoring runs independently inside each group
    (e.g. one snapshot per month); edges and ranks stay distributed.
    """
    g = list(group_cols or [])
    # One row per customer (and group), read by the quartiles, the sizes and both
    # rankings: stored once instead of re-aggregating the lines for each.
    rfm = cut_lineage(rfm)
    quart = exact_quantiles(rfm, "recency", [0.25, 0.5, 0.75], g)
    edges = quart.groupBy(*g).agg(
        *[F.max(F.when(F.col("p") == p, F.col("q"))).alias(f"_q{i}") for i, p in enumerate([0.25, 0.5, 0.75], 1)]
    )
    sizes = rfm.groupBy(*g).agg(F.count(F.lit(1)).alias("_n"))
    if g:
        # One row per group: few groups (months), joined by key.
        scored = rfm.join(edges, g, "left").join(sizes, g, "left")
        edge_cols = [F.col("_q1"), F.col("_q2"), F.col("_q3")]
        n = F.col("_n")
    else:
        scored = rfm
        edge_cols = [edges.select(f"_q{i}").scalar() for i in (1, 2, 3)]
        n = sizes.select("_n").scalar()
    scored = scored.withColumn("r_score", value_quartile_score(F.col("recency"), edge_cols))
    if g:
        scored = scored.withColumn("_size", n)
        n = F.col("_size")
    ranked = with_row_number(scored, ["frequency", "customer_id"], g, name="_f_rank")
    ranked = with_row_number(ranked, ["monetary", "customer_id"], g, name="_m_rank")
    size = F.col("_size") if g else n
    out = ranked.withColumns(
        {
            "f_score": rank_quartile_score(F.col("_f_rank"), size),
            "m_score": rank_quartile_score(F.col("_m_rank"), size),
        }
    )
    out = out.withColumn("rfm_score", (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int"))
    out = out.withColumn("segment", segment_label(F.col("rfm_score")))
    return out.drop("_f_rank", "_m_rank", "_q1", "_q2", "_q3", "_n", "_size")


def rfm_segments(known: DataFrame) -> DataFrame:
    """RFM scores and segment per known customer, ordered by customer_id as text."""
    scored = score_segments(rfm_metrics(known))
    return scored.select(
        "customer_id", "recency", "frequency", rnd(F.col("monetary"), 2).alias("monetary"),
        "r_score", "f_score", "m_score", "rfm_score", "segment",
    ).orderBy("customer_id")


def _exact_avg_2dp(col: str) -> Column:
    return exact_mean(F.col(col).cast("decimal(38,2)"))


def segment_summary(segments: DataFrame) -> DataFrame:
    """Customers and mean spend (the per-segment lifetime value), orders and recency."""
    agg = segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        _exact_avg_2dp("monetary").alias("_rev"),
        exact_mean(F.col("frequency")).alias("_orders"),
        exact_mean(F.col("recency")).alias("_recency"),
    )
    return agg.select(
        "segment", "customers",
        rnd(F.col("_rev"), 2).alias("avg_revenue"),
        rnd(F.col("_orders"), 2).alias("avg_orders"),
        rnd(F.col("_recency"), 2).alias("avg_recency"),
    ).orderBy(F.desc("avg_revenue"), "segment")


def segment_counts(segments: DataFrame) -> DataFrame:
    return segments.groupBy("segment").agg(F.count(F.lit(1)).alias("customers")).orderBy(F.desc("customers"), "segment")


def segment_multiple(segments: DataFrame, a: str = "Champions", b: str = "At Risk") -> DataFrame:
    money2 = F.col("monetary").cast("decimal(38,2)")
    agg = segments.agg(
        exact_mean(F.when(F.col("segment") == a, money2)).alias("mean_a"),
        exact_mean(F.when(F.col("segment") == b, money2)).alias("mean_b"),
    )
    return agg.select(
        F.lit(a).alias("segment_a"), F.lit(b).alias("segment_b"), "mean_a", "mean_b",
        ratio(F.col("mean_a"), F.col("mean_b")).alias("multiple"),
    )


def segment_revenue_by_month(known: DataFrame, segments: DataFrame) -> DataFrame:
    """Monthly revenue, orders and active customers per segment.

    Lines are first reduced to one row per (customer, month, invoice), so the
    join with the one-row-per-customer segment table moves invoices, not lines.
    """
    dated = known.where(F.col("invoicedate").isNotNull())
    per_invoice = dated.groupBy("customer_id", "year", "month", "invoice").agg(F.sum("revenue").alias("_rev"))
    joined = per_invoice.join(segments.select("customer_id", "segment"), "customer_id", "inner")
    agg = joined.groupBy("segment", "year", "month").agg(
        F.sum("_rev").alias("_rev"),
        F.count_distinct("invoice").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )
    return agg.select(
        "segment", "year", "month", period_label(F.col("year"), F.col("month")).alias("period"),
        money(F.col("_rev")).alias("revenue"), "orders", "customers",
    )


def rfm_monthly_snapshots(known: DataFrame) -> DataFrame:
    """RFM segments recomputed as of each month end present in the dated known lines.

    For month M the snapshot is midnight starting the next month and the data
    is every known line dated before it. Per customer, facts are reduced to
    one row per month (revenue, latest time, orders first seen that month);
    a customer's months from its first purchase are generated with
    ``sequence`` (no join of customers with months), and running totals per
    customer are windows over at most one row per month.
    """
    dated = known.where(F.col("invoicedate").isNotNull()).withColumn(
        "_mi", (F.col("year") * 12 + F.col("month") - 1).cast("int")
    )
    first_seen = dated.groupBy("customer_id", "invoice").agg(F.min("_mi").alias("_mi"))
    new_orders = first_seen.groupBy("customer_id", "_mi").agg(F.count(F.lit(1)).alias("_new_orders"))
    monthly = dated.groupBy("customer_id", "_mi").agg(
        F.sum("revenue").alias("_rev"), F.max("invoicedate").alias("_last")
    )
    facts = monthly.join(new_orders, ["customer_id", "_mi"], "left")
    months = dated.select("_mi").distinct()
    last_month = months.select(F.max("_mi")).scalar()
    starts = facts.groupBy("customer_id").agg(F.min("_mi").alias("_first"))
    grid = starts.select("customer_id", F.explode(F.sequence(F.col("_first"), last_month)).alias("_mi"))
    grid = grid.join(months, "_mi", "left_semi")
    filled = grid.join(facts, ["customer_id", "_mi"], "left")
    upto = Window.partitionBy("customer_id").orderBy("_mi").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = filled.select(
        "customer_id", "_mi",
        F.sum(F.coalesce(F.col("_new_orders"), F.lit(0))).over(upto).alias("frequency"),
        F.sum("_rev").over(upto).alias("_monetary"),
        F.max("_last").over(upto).alias("_last"),
    )
    year = F.floor(F.col("_mi") / 12).cast("int")
    month = (F.col("_mi") % 12 + 1).cast("int")
    next_year = F.floor((F.col("_mi") + 1) / 12).cast("int")
    next_month = ((F.col("_mi") + 1) % 12 + 1).cast("int")
    snapshot = F.make_timestamp_ntz(next_year, next_month, F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    rfm = cum.select(
        period_label(year, month).alias("period"),
        "customer_id",
        _elapsed_days(F.col("_last"), snapshot).alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        money(F.col("_monetary")).alias("monetary"),
    )
    scored = score_segments(rfm, ["period"])
    return scored.select(
        "period", "customer_id", "recency", "frequency", rnd(F.col("monetary"), 2).alias("monetary"),
        "rfm_score", "segment",
    )


def segment_transitions(snapshots: DataFrame) -> DataFrame:
    """Customers moving between segments from one month-end snapshot to the next.

    Input: rows of rfm_monthly_snapshots. One row per (period_from, period_to,
    from_segment, to_segment) with the number of customers; customers scored
    for the first time at period_to come from 'New'. The periods table holds
    one row per month, so the previous-period lookup is a tiny window; the two
    snapshots are joined on (customer, period), keys spread over customers.
    """
    periods = snapshots.select("period").distinct()
    prev = periods.select("period", F.lag("period").over(Window.orderBy("period")).alias("period_from"))
    to_rows = snapshots.select("period", "customer_id", F.col("segment").alias("to_segment")).join(prev, "period")
    to_rows = to_rows.where(F.col("period_from").isNotNull())
    from_rows = snapshots.select(
        F.col("period").alias("period_from"), "customer_id", F.col("segment").alias("from_segment")
    )
    moved = to_rows.join(from_rows, ["period_from", "customer_id"], "left")
    return moved.groupBy(
        "period_from",
        F.col("period").alias("period_to"),
        F.coalesce(F.col("from_segment"), F.lit("New")).alias("from_segment"),
        "to_segment",
    ).agg(F.count(F.lit(1)).alias("customers"))
