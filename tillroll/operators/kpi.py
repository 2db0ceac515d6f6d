"""Revenue, order and cancellation KPI tables by month, country, product and customer.

Every table is one hash aggregation (partial aggregation on the map side,
final on the reduce side). Exact distinct counts use Spark's distinct
rewrite; inputs are projected narrowly first because it expands rows once
per distinct column. Money is summed as exact decimals and turned into
double only for output and ratios. Windows without ``partitionBy`` appear
only over tables with one row per month or per country.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.functions.dates import period_label
from tillroll.functions.numeric import money, pct, ratio, rnd


def _is_sale() -> Column:
    return ~F.col("is_cancelled")


def _is_cancelled() -> Column:
    return F.col("is_cancelled")


def _sum0(col: Column) -> Column:
    """Sum that is 0, not null, over no rows."""
    return F.coalesce(F.sum(col), F.lit(0))


def exact_mean(col: Column) -> Column:
    """Mean of a decimal or integer column: exact sum, one double division."""
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def growth_pct(value: Column, prev: Column) -> Column:
    """100 * (value / prev - 1); null when prev is 0 or null."""
    return F.lit(100.0) * (F.try_divide(value, prev) - F.lit(1.0))


def kpi_summary(lines: DataFrame) -> DataFrame:
    """Headline KPI row over cleaned lines."""
    narrow = lines.select("invoice", "is_cancelled", "revenue", "abs_revenue", "customer_id", "description")
    agg = narrow.agg(
        _sum0(F.when(_is_sale(), F.col("revenue"))).alias("_rev"),
        F.count_distinct(F.when(_is_sale(), F.col("invoice"))).alias("total_orders"),
        F.count_distinct(F.when(_is_cancelled(), F.col("invoice"))).alias("_cancelled_invoices"),
        F.count_distinct(F.col("invoice")).alias("_invoices"),
        _sum0(F.when(_is_cancelled(), F.col("abs_revenue"))).alias("_lost"),
        F.count_distinct(F.when(_is_sale() & (F.col("customer_id") != S.GUEST), F.col("customer_id"))).alias("unique_customers"),
        F.count_distinct(F.when(_is_sale(), F.col("description"))).alias("unique_products"),
    )
    return agg.select(
        rnd(money(F.col("_rev")), 2).alias("total_revenue"),
        rnd(ratio(money(F.col("_rev")), F.col("total_orders")), 2).alias("average_order_value"),
        rnd(pct(F.col("_cancelled_invoices"), F.col("_invoices")), 2).alias("cancellation_rate_pct"),
        rnd(money(F.col("_lost")), 2).alias("revenue_lost_to_cancellations"),
        "unique_customers",
        "unique_products",
        "total_orders",
    )


def cancellation_summary(lines: DataFrame) -> DataFrame:
    narrow = lines.select("invoice", "is_cancelled", "revenue", "abs_revenue")
    agg = narrow.agg(
        F.count_distinct("invoice").alias("total_invoices"),
        F.count_distinct(F.when(_is_cancelled(), F.col("invoice"))).alias("cancelled_invoices"),
        money(_sum0(F.when(_is_cancelled(), F.col("abs_revenue")))).alias("revenue_lost"),
        money(_sum0(F.when(_is_sale(), F.col("revenue")))).alias("gross_revenue"),
    )
    return agg.select(
        "total_invoices",
        "cancelled_invoices",
        pct(F.col("cancelled_invoices"), F.col("total_invoices")).alias("cancel_rate_pct"),
        "revenue_lost",
        "gross_revenue",
        pct(F.col("revenue_lost"), F.col("gross_revenue")).alias("lost_pct_of_gross"),
    )


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Sales revenue per (year, month) with dated sales; undated sales are in no month."""
    dated = sales.where(F.col("invoicedate").isNotNull())
    agg = dated.groupBy("year", "month").agg(money(F.sum("revenue")).alias("revenue"))
    return agg.select("year", "month", "revenue", period_label(F.col("year"), F.col("month")).alias("period"))


def monthly_revenue_growth(sales: DataFrame) -> DataFrame:
    monthly = monthly_revenue(sales)
    w = Window.orderBy("period")
    return monthly.select(
        "period", "revenue", growth_pct(F.col("revenue"), F.lag("revenue").over(w)).alias("growth_pct")
    )


def mean_monthly_growth(sales: DataFrame) -> DataFrame:
    growth = monthly_revenue_growth(sales)
    return growth.agg(
        F.count(F.lit(1)).alias("months"),
        F.count("growth_pct").alias("growth_months"),
        F.avg("growth_pct").alias("mean_growth_pct"),
    )


def peak_month(sales: DataFrame) -> DataFrame:
    """The month with the greatest sales revenue; the earliest wins a tie."""
    return monthly_revenue(sales).orderBy(F.desc("revenue"), F.asc("period")).limit(1).select("period", "revenue")


def seasonal_uplift(sales: DataFrame, peak_months=(11, 12), base_months=(1, 2, 3, 4, 5, 6)) -> DataFrame:
    monthly = monthly_revenue(sales)
    agg = monthly.agg(
        F.avg(F.when(F.col("month").isin(list(peak_months)), F.col("revenue"))).alias("peak_mean"),
        F.avg(F.when(F.col("month").isin(list(base_months)), F.col("revenue"))).alias("base_mean"),
        F.avg("revenue").alias("overall_mean"),
    )
    return agg.select(
        "peak_mean",
        "base_mean",
        "overall_mean",
        growth_pct(F.col("peak_mean"), F.col("base_mean")).alias("uplift_vs_base_pct"),
        growth_pct(F.col("peak_mean"), F.col("overall_mean")).alias("uplift_vs_overall_pct"),
    )


def _customers(count_guest: bool) -> Column:
    """Distinct customers; the guest id counts as one customer unless ``count_guest`` is False."""
    cust = F.col("customer_id")
    return F.count_distinct(cust if count_guest else F.when(cust != S.GUEST, cust))


def _monthly_aggregates(dated_sales: DataFrame, keys: list[str], count_guest: bool = True) -> DataFrame:
    return dated_sales.groupBy(*keys, "year", "month").agg(
        F.sum("revenue").alias("_rev"),
        F.count_distinct("invoice").alias("orders"),
        F.sum("quantity").alias("items_sold"),
        _customers(count_guest).alias("unique_customers"),
    )


def monthly_totals(sales: DataFrame, count_guest: bool = True) -> DataFrame:
    """Revenue, orders, items and customers of each month with dated sales, from which its KPIs follow."""
    dated = sales.where(F.col("invoicedate").isNotNull()).select(
        "year", "month", "revenue", "invoice", "quantity", "customer_id"
    )
    return _monthly_aggregates(dated, [], count_guest)


def kpis_of_months(totals: DataFrame) -> DataFrame:
    """The monthly KPI table from ``monthly_totals``; growth compares with the previous month present (no gap filling)."""
    w = Window.orderBy("year", "month")
    revenue = money(F.col("_rev"))
    return totals.select(
        "year",
        "month",
        F.date_format(F.make_date("year", "month", F.lit(1)), "MMMM").alias("month_name"),
        revenue.alias("revenue"),
        "orders",
        F.col("items_sold").cast("bigint").alias("items_sold"),
        "unique_customers",
        rnd(ratio(revenue, F.col("orders")), 2).alias("aov"),
        rnd(growth_pct(revenue, F.lag(revenue).over(w)), 2).alias("mom_growth"),
        period_label(F.col("year"), F.col("month")).alias("period"),
    )


def monthly_kpis(sales: DataFrame, count_guest: bool = True) -> DataFrame:
    """Monthly KPI table."""
    return kpis_of_months(monthly_totals(sales, count_guest))


def monthly_kpis_by_country(sales: DataFrame) -> DataFrame:
    dated = sales.where(F.col("invoicedate").isNotNull()).select(
        "country", "year", "month", "revenue", "invoice", "quantity", "customer_id"
    )
    agg = _monthly_aggregates(dated, ["country"])
    w = Window.partitionBy("country").orderBy("year", "month")
    revenue = money(F.col("_rev"))
    return agg.select(
        "country",
        "year",
        "month",
        revenue.alias("revenue"),
        "orders",
        F.col("items_sold").cast("bigint").alias("items_sold"),
        "unique_customers",
        rnd(ratio(revenue, F.col("orders")), 2).alias("aov"),
        rnd(growth_pct(revenue, F.lag(revenue).over(w)), 2).alias("mom_growth"),
        period_label(F.col("year"), F.col("month")).alias("period"),
    )


def country_sales(sales: DataFrame, count_guest: bool = True) -> DataFrame:
    agg = sales.groupBy("country").agg(
        F.sum("revenue").alias("_rev"),
        F.count_distinct("invoice").alias("orders"),
        _customers(count_guest).alias("unique_customers"),
        F.sum("quantity").alias("items_sold"),
    )
    revenue = money(F.col("_rev"))
    # One row per country: a whole-table window here holds a few hundred rows.
    total = money(F.sum("_rev").over(Window.partitionBy()))
    return agg.select(
        "country",
        revenue.alias("revenue"),
        "orders",
        "unique_customers",
        F.col("items_sold").cast("bigint").alias("items_sold"),
        rnd(ratio(revenue, F.col("orders")), 2).alias("aov"),
        rnd(pct(revenue, total), 2).alias("revenue_share"),
    )


def country_cancel_rate(lines: DataFrame, numerator: str = "lines") -> DataFrame:
    """Cancelled lines per distinct invoice x 100; above 100 is possible by definition.

    ``numerator='invoices'`` counts distinct cancelled invoices instead, a rate
    bounded by 100 (the column keeps its name ``cancelled_lines``).
    """
    if numerator == "lines":
        cancelled = F.count_if(_is_cancelled())
    elif numerator == "invoices":
        cancelled = F.count_distinct(F.when(_is_cancelled(), F.col("invoice")))
    else:
        raise ValueError(f"numerator must be 'lines' or 'invoices', not {numerator!r}")
    agg = lines.groupBy("country").agg(
        cancelled.alias("cancelled_lines"),
        F.count_distinct("invoice").alias("invoices"),
    )
    return agg.select(
        "country", "cancelled_lines", "invoices",
        rnd(pct(F.col("cancelled_lines"), F.col("invoices")), 2).alias("cancellation_rate"),
    )


def country_kpis(lines: DataFrame) -> DataFrame:
    """Country sales figures beside the country cancellation rate, highest revenue first.

    One conditional aggregation over lines replaces the join of two grouped
    tables; countries with only cancellations are dropped by the HAVING step.
    """
    narrow = lines.select("country", "is_cancelled", "revenue", "invoice", "customer_id", "quantity")
    agg = narrow.groupBy("country").agg(
        F.count_if(_is_sale()).alias("_sales_lines"),
        F.sum(F.when(_is_sale(), F.col("revenue"))).alias("_rev"),
        F.count_distinct(F.when(_is_sale(), F.col("invoice"))).alias("orders"),
        F.count_distinct(F.when(_is_sale(), F.col("customer_id"))).alias("unique_customers"),
        F.sum(F.when(_is_sale(), F.col("quantity"))).alias("items_sold"),
        F.count_if(_is_cancelled()).alias("_cancelled_lines"),
        F.count_distinct("invoice").alias("_invoices"),
    ).where(F.col("_sales_lines") > 0)
    revenue = money(F.col("_rev"))
    total = money(F.sum("_rev").over(Window.partitionBy()))
    out = agg.select(
        "country",
        revenue.alias("revenue"),
        "orders",
        "unique_customers",
        F.col("items_sold").cast("bigint").alias("items_sold"),
        rnd(ratio(revenue, F.col("orders")), 2).alias("aov"),
        rnd(pct(revenue, total), 2).alias("revenue_share"),
        rnd(pct(F.col("_cancelled_lines"), F.col("_invoices")), 2).alias("cancellation_rate"),
    )
    return out.orderBy(F.desc("revenue"), F.asc("country"))


def market_share(sales: DataFrame, country: str = "United Kingdom") -> DataFrame:
    agg = sales.agg(
        _sum0(F.when(F.col("country") == country, F.col("revenue"))).alias("_c"),
        _sum0(F.col("revenue")).alias("_t"),
    )
    return agg.select(F.lit(country).alias("country"), pct(money(F.col("_c")), money(F.col("_t"))).alias("share_pct"))


def _ranked_top(df: DataFrame, k: int, order: list[Column], cols: list[str]) -> DataFrame:
    """First k rows in ``order`` with rank 1..k; ``order`` must be total."""
    top = df.orderBy(*order).limit(k)
    # At most k rows remain, so the rank window is tiny.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


def top_countries(sales: DataFrame, k: int = 12) -> DataFrame:
    per = sales.groupBy("country").agg(money(F.sum("revenue")).alias("revenue"))
    return _ranked_top(per, k, [F.desc("revenue"), F.asc("country")], ["country", "revenue"])


def top_cancel_countries(lines: DataFrame, k: int = 10) -> DataFrame:
    per = lines.groupBy("country").agg(
        F.count_distinct("invoice").alias("total"), F.count_if(_is_cancelled()).alias("cancelled")
    ).withColumn("cancel_rate", rnd(pct(F.col("cancelled"), F.col("total")), 1))
    return _ranked_top(per, k, [F.desc("cancel_rate"), F.asc("country")], ["country", "total", "cancelled", "cancel_rate"])


VARIANT = ["stockcode", "description", "category"]


def _product_groups(keyed: DataFrame) -> DataFrame:
    sums = keyed.groupBy(*VARIANT).agg(
        F.sum("revenue").alias("_rev"), F.sum("quantity").alias("qty_sold"), exact_mean(F.col("price")).alias("_mean_price")
    )
    # Only what tells orders apart is shuffled line by line, whole invoices side by side, where they compress well.
    bought = keyed.select("invoice", *VARIANT).repartition("invoice").distinct().groupBy(*VARIANT).agg(F.count("invoice").alias("orders"))
    # Both sides have one row per variant.
    bought = bought.select("orders", *[F.col(c).alias(f"_{c}") for c in VARIANT])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in VARIANT]
    return sums.join(bought, same).drop(*[f"_{c}" for c in VARIANT])


def product_sales(sales: DataFrame) -> DataFrame:
    """Sales KPIs per (stockcode, description, category) variant."""
    keyed = sales.where(F.col("stockcode").isNotNull() & F.col("category").isNotNull())
    agg = _product_groups(keyed)
    # The share's denominator is one global sum, run as a scalar subquery.
    total = money(keyed.select(F.sum("revenue")).scalar())
    revenue = money(F.col("_rev"))
    return agg.select(
        "stockcode",
        "description",
        "category",
        revenue.alias("revenue"),
        F.col("qty_sold").cast("bigint").alias("qty_sold"),
        "orders",
        rnd(F.col("_mean_price"), 2).alias("avg_price"),
        rnd(pct(revenue, total), 4).alias("revenue_share"),
    )


def product_cancel_rate(lines: DataFrame) -> DataFrame:
    agg = lines.groupBy("stockcode").agg(
        F.count(F.lit(1)).alias("line_count"), F.count_if(_is_cancelled()).alias("cancelled_lines")
    )
    return agg.select(
        "stockcode", "line_count", "cancelled_lines",
        rnd(pct(F.col("cancelled_lines"), F.col("line_count")), 2).alias("cancel_rate"),
    )


def product_kpis(lines: DataFrame) -> DataFrame:
    """Product variants beside their stock code's cancellation rate, highest revenue first.

    Both sides are aggregated before the join, so the join sees one row per
    variant and one per stock code; adaptive execution broadcasts the
    stock-code side when its measured size is small and sort-merges otherwise.
    """
    sales = lines.where(_is_sale())
    rates = product_cancel_rate(lines).select("stockcode", "cancel_rate")
    joined = product_sales(sales).join(rates, "stockcode", "inner")
    return joined.select(
        "stockcode", "description", "category", "revenue", "qty_sold", "orders", "avg_price",
        "cancel_rate", "revenue_share",
    ).orderBy(F.desc("revenue"), "stockcode", "description", "category")


def top_products(sales: DataFrame, k: int = 20) -> DataFrame:
    per = sales.groupBy("description").agg(money(F.sum("revenue")).alias("revenue"))
    return _ranked_top(per, k, [F.desc("revenue"), F.asc("description")], ["description", "revenue"])


def top_categories(lines: DataFrame, k: int = 10) -> DataFrame:
    per = lines.where(F.col("category").isNotNull()).groupBy("category").agg(F.count(F.lit(1)).alias("line_count"))
    return _ranked_top(per, k, [F.desc("line_count"), F.asc("category")], ["category", "line_count"])


def cancel_watchlist(lines: DataFrame, k: int = 20, flag_above: float = 30.0) -> DataFrame:
    rates = product_cancel_rate(lines)
    top = _ranked_top(rates, k, [F.desc("cancel_rate"), F.desc("line_count"), F.asc("stockcode")],
                      ["stockcode", "line_count", "cancel_rate"])
    return top.withColumn("flagged", F.col("cancel_rate") > F.lit(flag_above))


def customer_summary(known: DataFrame, per: str = "line") -> DataFrame:
    """Per known customer: revenue, orders, items, first and last purchase, mean value.

    ``avg_order_value`` is the mean revenue per line by default, as the
    published customer table computes it; ``per='order'`` gives revenue per order.
    """
    agg = known.groupBy("customer_id").agg(
        F.sum("revenue").alias("_rev"),
        F.count_distinct("invoice").alias("total_orders"),
        F.sum("quantity").alias("total_items"),
        F.min("invoicedate").alias("first_purchase"),
        F.max("invoicedate").alias("last_purchase"),
        exact_mean(F.col("revenue")).alias("_line_mean"),
    )
    mean = F.col("_line_mean") if per == "line" else ratio(money(F.col("_rev")), F.col("total_orders"))
    out = agg.select(
        "customer_id",
        rnd(money(F.col("_rev")), 2).alias("total_revenue"),
        "total_orders",
        F.col("total_items").cast("bigint").alias("total_items"),
        "first_purchase",
        "last_purchase",
        rnd(mean, 2).alias("avg_order_value"),
    )
    return out.orderBy(F.desc("total_revenue"), F.asc("customer_id"))


def average_clv(known: DataFrame) -> DataFrame:
    summary = customer_summary(known)
    exact = F.col("total_revenue").cast("decimal(38,2)")
    return summary.agg(F.count(F.lit(1)).alias("customers"), exact_mean(exact).alias("mean_clv"))


def purchase_frequency(known: DataFrame) -> DataFrame:
    return known.groupBy("customer_id").agg(F.count_distinct("invoice").alias("orders"))


def repeat_rate(known: DataFrame) -> DataFrame:
    agg = purchase_frequency(known).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("orders") > 1).alias("repeat_customers"),
        F.count_if(F.col("orders") == 1).alias("one_time_customers"),
    )
    return agg.select(
        "customers", "repeat_customers", "one_time_customers",
        F.coalesce(pct(F.col("repeat_customers"), F.col("customers")), F.lit(0.0)).alias("repeat_rate_pct"),
        F.coalesce(pct(F.col("one_time_customers"), F.col("customers")), F.lit(0.0)).alias("one_time_pct"),
    )


def order_values(sales: DataFrame) -> DataFrame:
    return sales.groupBy("invoice", "country").agg(money(F.sum("revenue")).alias("order_value"))


# English weekday names, Monday first.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def weekday_hour_orders(sales: DataFrame) -> DataFrame:
    """Distinct invoices per (weekday, hour) over dated sales, for the operations heat map.

    Rows: all seven weekdays times the hours that occur. An empty cell is 0,
    but a weekday without any dated sale is null in every cell.
    """
    dated = sales.where(F.col("invoicedate").isNotNull()).select(
        (F.weekday("invoicedate") + 1).cast("int").alias("day_index"), "hour", "invoice"
    )
    cells = dated.groupBy("day_index", "hour").agg(F.count_distinct("invoice").alias("_orders"))
    hours = cells.select("hour").distinct()
    grid = hours.select(F.explode(F.sequence(F.lit(1), F.lit(7))).alias("day_index"), "hour")
    filled = grid.join(cells, ["day_index", "hour"], "left")
    day_seen = F.max(F.col("_orders").isNotNull().cast("int")).over(Window.partitionBy("day_index"))
    names = F.array(*[F.lit(n) for n in WEEKDAYS])
    return filled.select(
        "day_index",
        F.element_at(names, F.col("day_index")).alias("day_of_week"),
        "hour",
        F.when(day_seen == 1, F.coalesce(F.col("_orders"), F.lit(0))).cast("bigint").alias("orders"),
    )
