"""What customers do after a purchase: come back in later months, return goods, or drive revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.functions.dates import period_label
from tillroll.functions.numeric import money, pct, rnd
from tillroll.operators.baskets import goods
from tillroll.operators.dashboard import attach_segments
from tillroll.operators.kpi import monthly_kpis_by_country
from tillroll.operators.ordering import with_row_number
from tillroll.session import cut_lineage


def _month_label(number: Column) -> Column:
    """'YYYY-MM' of a month counted from year 0."""
    return period_label(F.floor(number / 12), number % 12 + 1)


def cohort_retention(known: DataFrame) -> DataFrame:
    """Customers and revenue of each first-purchase month in every month since, idle months included."""
    month = (F.col("year") * 12 + F.col("month") - 1).alias("month")
    dated = known.where("invoicedate is not null")
    active = dated.groupBy("customer_id", month).agg(F.sum("revenue").alias("revenue"))
    active = active.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    # One row per cohort and active month from here on.
    cells = active.groupBy("cohort", "month").agg(F.count("*").alias("active"), F.sum("revenue").alias("revenue"))
    cells = cut_lineage(cells)
    sizes = cells.where("cohort = month").select("cohort", F.col("active").alias("cohort_size"))
    months = sizes.join(cells.agg(F.max("month").alias("last")))
    months = months.select("cohort", "cohort_size", F.explode(F.sequence("cohort", "last")).alias("month"))
    count = F.coalesce("active", F.lit(0))
    return months.join(cells, ["cohort", "month"], "left").select(
        _month_label(F.col("cohort")).alias("cohort"),
        _month_label(F.col("month")).alias("period"),
        (F.col("month") - F.col("cohort")).cast("int").alias("months_since"),
        "cohort_size",
        count.cast("bigint").alias("active_customers"),
        rnd(pct(count, F.col("cohort_size")), 2).alias("retention_pct"),
        F.coalesce(money(F.col("revenue")), F.lit(0.0)).alias("revenue"),
    )


def country_monthly_growth_ranking(sales: DataFrame) -> DataFrame:
    """Countries by the revenue growth of their latest month with sales; those without growth come last."""
    months = monthly_kpis_by_country(sales)
    latest = months.groupBy("country").agg(F.max(F.struct("period", "revenue", "mom_growth")).alias("latest"))
    order = Window.orderBy(F.desc_nulls_last("latest.mom_growth"), "country")
    return latest.select(F.row_number().over(order).alias("rank"), "country", "latest.*")


def product_return_lines(lines: DataFrame) -> DataFrame:
    """Cancelled lines beside the customer's latest earlier sale of the same product.

    Sales and cancellations of a customer and product are put in order of time, and each
    cancellation looks back to the last sale. Guests and undated lines have no match.
    """
    own = ["invoice", "stockcode", "description", "quantity", "invoicedate", "price", "customer_id", "country", "abs_revenue"]
    no_sale = F.lit(None).cast("struct<sale_date:timestamp_ntz,sale_invoice:string>")
    can_match = F.coalesce((F.col("customer_id") != S.GUEST) & F.col("invoicedate").isNotNull(), F.lit(False))
    cancelled = lines.where("is_cancelled").select(*own)
    sold = lines.where(~F.col("is_cancelled") & can_match)
    sold = sold.groupBy("customer_id", "stockcode", "invoicedate").agg(F.min("invoice").alias("sale_invoice"))

    returns = cancelled.where(can_match).select("customer_id", "stockcode", "invoicedate", F.struct(*own).alias("line"), no_sale.alias("sale"))
    sales = sold.select(
        "customer_id",
        "stockcode",
        "invoicedate",
        F.lit(None).cast(returns.schema["line"].dataType).alias("line"),
        F.struct(F.col("invoicedate").alias("sale_date"), "sale_invoice").alias("sale"),
    )
    # At equal times the cancellation comes first, so it only sees earlier sales.
    order = Window.partitionBy("customer_id", "stockcode").orderBy("invoicedate", F.col("line").isNull())
    latest = F.last("sale", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = returns.union(sales).withColumn("sale", latest).where("line is not null").select("line.*", "sale")
    return matched.union(cancelled.where(~can_match).select(*own, no_sale)).select(
        *own, F.col("sale").isNotNull().alias("is_refund"), "sale.sale_invoice", "sale.sale_date"
    )


def revenue_drivers(lines: DataFrame, segments: DataFrame) -> DataFrame:
    """Revenue, orders and cancelled revenue by segment, category and month, with all subtotals.

    A dimension that is null stands for all its values; an unknown value is the empty text.
    """
    period = period_label(F.col("year"), F.col("month")).alias("period")
    # Lines become one row per invoice and category before the subtotals multiply them.
    orders = lines.groupBy("customer_id", "invoice", "is_cancelled", "category", period).agg(
        F.sum("revenue").alias("revenue"), F.sum("abs_revenue").alias("abs_revenue")
    )
    dimensions = {"segment": "_segment", "category": "category", "period": "period"}
    keyed = attach_segments(orders, segments).select(
        *(F.coalesce(F.col(source), F.lit("")).alias(name) for name, source in dimensions.items()),
        F.when(~F.col("is_cancelled"), F.col("invoice")).alias("order"),
        F.when(~F.col("is_cancelled"), F.col("revenue")).alias("revenue"),
        F.when(F.col("is_cancelled"), F.col("abs_revenue")).alias("lost"),
    )
    sums = keyed.cube(*dimensions).agg(
        F.coalesce(money(F.sum("revenue")), F.lit(0.0)).alias("revenue"), F.coalesce(money(F.sum("lost")), F.lit(0.0)).alias("revenue_lost")
    )
    # An order is in one task with all subtotals it counts for, so that only their counts are shuffled.
    subtotals = [()]
    for name in dimensions:
        subtotals = [(*chosen, part) for chosen in subtotals for part in (F.col(name), F.lit(None).cast("string"))]
    subtotals = F.array(*[F.struct(*[part.alias(f"_{name}") for part, name in zip(chosen, dimensions)]) for chosen in subtotals])
    ordered = keyed.where("order is not null").select("order", *dimensions).repartition("order")
    counts = ordered.select("order", F.inline(subtotals)).distinct().groupBy(*[f"_{name}" for name in dimensions]).agg(F.count("*").alias("orders"))
    same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in dimensions]
    return sums.join(counts, same, "left").select(*dimensions, "revenue", F.coalesce("orders", F.lit(0)).alias("orders"), "revenue_lost")


def revenue_change_drivers(sales: DataFrame) -> DataFrame:
    """What each product added to the change in revenue from one month with sales to the next.

    The change of a product sold in both months is split into the effect of its units at the
    earlier price, and the rest, which is the effect of the price.
    """
    dated = sales.where("invoicedate is not null")
    month = (F.col("year") * 12 + F.col("month") - 1).alias("month")
    sold = cut_lineage(dated.groupBy(month, "stockcode").agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("units")))
    # A row per month, so the window is small. Months without a successor end the report.
    months = sold.select("month").distinct().withColumn("next", F.lead("month").over(Window.orderBy("month")))
    start = months.agg(F.min("month")).scalar()
    # Each product's month counts once for itself and once as the month before the next one.
    both = F.array(
        F.struct(F.col("month").alias("period"), F.lit(False).alias("earlier")),
        F.struct(F.col("next").alias("period"), F.lit(True).alias("earlier")),
    )
    sides = sold.join(F.broadcast(months), "month").select("stockcode", "revenue", "units", F.inline(both))
    sides = sides.where(F.col("period") > start)

    def total(value: str, earlier: bool) -> Column:
        return F.sum(F.when(F.col("earlier") == earlier, F.col(value)))

    pairs = sides.groupBy("period", "stockcode").agg(
        total("revenue", True).alias("_before"), total("revenue", False).alias("_now"),
        total("units", True).alias("_units_before"), total("units", False).alias("_units_now"),
    )
    kind = F.when(F.col("_before").isNull(), "new").when(F.col("_now").isNull(), "dropped").otherwise("kept")
    filled = pairs.select(
        _month_label(F.col("period")).alias("period"),
        "stockcode",
        kind.alias("kind"),
        *(F.coalesce(money(F.col(c)), F.lit(0.0)).alias(name) for c, name in (("_before", "revenue_prev"), ("_now", "revenue"))),
        *(F.coalesce(c, F.lit(0)).alias(name) for c, name in (("_units_before", "units_prev"), ("_units_now", "units"))),
        money(F.coalesce("_now", F.lit(0)) - F.coalesce("_before", F.lit(0))).alias("change"),
    )
    volume = (F.col("units") - F.col("units_prev")) * F.col("revenue_prev") / F.col("units_prev")
    volume = F.when(F.col("kind") == "kept", volume).otherwise(F.lit(0.0))
    price = F.when(F.col("kind") == "kept", F.col("change") - F.col("volume_effect")).otherwise(F.lit(0.0))
    return filled.withColumn("volume_effect", volume).withColumn("price_effect", price)


def win_back_list(known: DataFrame, segments: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Customers who are now At Risk or Lost and once were among the best, the most valuable first.

    ``favourite`` is the product on most of the customer's orders.
    """
    good = snapshots.where(F.col("segment").isin("Champions", "Loyal Customers"))
    good = good.groupBy("customer_id").agg(F.max("period").alias("last_good_period"))
    lapsed = segments.where(F.col("segment").isin("At Risk", "Lost")).join(good, "customer_id")
    lapsed = cut_lineage(lapsed.select("customer_id", "segment", "recency", "monetary", "last_good_period"))
    bought = goods(known).where("stockcode is not null").select("customer_id", "stockcode", "invoice")
    bought = bought.join(lapsed.select("customer_id"), "customer_id", "left_semi").distinct()
    orders = bought.groupBy("customer_id", "stockcode").agg((-F.count("*")).alias("orders"))
    favourites = orders.groupBy("customer_id").agg(F.min(F.struct("orders", "stockcode"))["stockcode"].alias("favourite"))
    ranked = with_row_number(lapsed.join(favourites, "customer_id", "left"), [F.desc("monetary"), "customer_id"], name="rank")
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "customer_id", "segment", "recency", "monetary", "last_good_period", "favourite"
    )
