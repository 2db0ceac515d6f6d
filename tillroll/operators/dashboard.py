"""The reporting dashboard's saved slices and the four views computed per slice.

A slice is a saved filter set: a period range, and lists of countries,
categories and RFM segments (null means no filter). Slices are joined to the
distinct combinations of the values that they name, not to the lines, and every
line then takes the ids of the slices that its combination passes. The views add
up lines with the same slices before they copy them to each slice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.functions.dates import period_label
from tillroll.functions.numeric import money, pct, ratio, rnd
from tillroll.operators.clean import clean_text
from tillroll.operators.kpi import exact_mean, growth_pct
from tillroll.session import cut_lineage

LIST_FILTERS = {"countries": "country", "categories": "category", "segments": "_segment"}
#: So many customers and their segments fit in the memory of every executor.
MOST_CUSTOMERS = 5_000_000


def normalised_slices(slices: DataFrame) -> DataFrame:
    """List values stripped and title-cased like the cleaned columns ('eire' -> 'Eire')."""
    lists = [F.transform(F.col(c), lambda x: clean_text(x)).alias(c) for c in LIST_FILTERS]
    return slices.select("slice_id", "period_from", "period_to", *lists)


def attach_segments(lines: DataFrame, segments: DataFrame) -> DataFrame:
    """Add ``_segment`` (the customer's RFM segment, null for guests and unscored customers).

    Up to MOST_CUSTOMERS are sent to every task, so that the lines stay where they are. With more, guest
    lines, the hottest key, skip the join entirely.
    """
    cols = lines.columns
    seg = segments.select("customer_id", F.col("segment").alias("_segment"))
    if seg.count() <= MOST_CUSTOMERS:
        return lines.join(F.broadcast(seg), "customer_id", "left").select(*cols, "_segment")
    guests = lines.where(F.col("customer_id") == S.GUEST).withColumn("_segment", F.lit(None).cast("string"))
    others = lines.where(F.col("customer_id") != S.GUEST).join(seg, "customer_id", "left")
    return guests.select(*cols, "_segment").unionByName(others.select(*cols, "_segment"))


def _line_period() -> Column:
    return F.when(F.col("year").isNotNull(), period_label(F.col("year"), F.col("month")))


# The line attributes that slice filters read.
DIMENSIONS = ["_period", "country", "category", "_segment"]


def passes_slice() -> Column:
    """Whether a combination of DIMENSIONS passes all filters of the slice beside it; a missing value passes none."""
    period = F.col("_period")
    tests = {"period_from": period >= F.col("period_from"), "period_to": period <= F.col("period_to")}
    tests |= {field: F.array_contains(field, F.col(column)) for field, column in LIST_FILTERS.items()}
    return reduce(lambda a, b: a & b, [F.col(f).isNull() | F.coalesce(t, F.lit(False)) for f, t in tests.items()])


def tag_slices(lines: DataFrame, slices: DataFrame, segments: DataFrame) -> DataFrame:
    """Lines passing at least one saved slice, with ``_segment`` and the array ``_slice_ids`` of those slices.

    A value that no slice lists passes the same slices as a missing one. The combinations of the others
    grow with the saved filters, not with the lines, and are sent to every task, so the lines stay where they are.
    """
    slices = cut_lineage(normalised_slices(slices))
    keyed = attach_segments(lines, segments).withColumn("_d_period", _line_period())
    for field, column in LIST_FILTERS.items():
        listed = slices.agg(F.array_distinct(F.flatten(F.collect_list(field)))).scalar()
        keyed = keyed.withColumn(f"_d{column}", F.when(F.array_contains(listed, F.col(column)), F.col(column)))
    keys = [f"_d{c}" for c in DIMENSIONS]
    # Stored first: the filters would otherwise move below the distinct, onto every line.
    combinations = cut_lineage(keyed.select(*keys).distinct()).toDF(*DIMENSIONS)
    passed = combinations.join(slices, passes_slice())
    ids = passed.groupBy(*[F.col(c).alias(f"_k{c}") for c in DIMENSIONS]).agg(F.sort_array(F.collect_set("slice_id")).alias("_slice_ids"))
    same = reduce(lambda a, b: a & b, [F.col(f"_d{c}").eqNullSafe(F.col(f"_k{c}")) for c in DIMENSIONS])
    return keyed.join(F.broadcast(cut_lineage(ids)), same).select(*lines.columns, "_segment", "_slice_ids")


def explode_slices(tagged: DataFrame) -> DataFrame:
    """One row per (slice, line) from lines tagged by tag_slices."""
    cols = [c for c in tagged.columns if c != "_slice_ids"]
    return tagged.select(F.explode("_slice_ids").alias("slice_id"), *cols)


def sliced_orders(tagged: DataFrame) -> DataFrame:
    """Revenue and units per slice, invoice, customer, country and month."""
    keys = ["invoice", "customer_id", "country", "year", "month", "is_cancelled", "_segment", "_slice_ids"]
    totals = [F.sum(c).alias(c) for c in ("revenue", "quantity")]
    return explode_slices(tagged.groupBy(*keys).agg(*totals))


def sliced_products(tagged: DataFrame) -> DataFrame:
    """Revenue and number of lines per slice and product variant."""
    keys = ["stockcode", "description", "category", "is_cancelled", "_slice_ids"]
    return explode_slices(tagged.groupBy(*keys).agg(F.sum("revenue").alias("revenue"), F.count("*").alias("lines")))


def dashboard_slice_lines(sliced: DataFrame) -> DataFrame:
    return sliced.select("slice_id", *S.CLEANED_COLUMNS)


def dashboard_overview(sliced: DataFrame) -> DataFrame:
    """Monthly trend and growth of each slice beside its headline KPI cards."""
    sales = sliced.where(~F.col("is_cancelled"))
    dated = sales.where(F.col("year").isNotNull())
    monthly = dated.groupBy("slice_id", "year", "month").agg(
        F.sum("revenue").alias("_rev"),
        F.count_distinct("invoice").alias("orders"),
        F.sum("quantity").alias("items_sold"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    w = Window.partitionBy("slice_id").orderBy("year", "month")
    revenue = money(F.col("_rev"))
    monthly = monthly.select(
        "slice_id", "year", "month", period_label(F.col("year"), F.col("month")).alias("period"),
        revenue.alias("revenue"), "orders", F.col("items_sold").cast("bigint").alias("items_sold"), "unique_customers",
        rnd(ratio(revenue, F.col("orders")), 2).alias("aov"),
        rnd(growth_pct(revenue, F.lag(revenue).over(w)), 2).alias("mom_growth"),
    )
    sale = ~F.col("is_cancelled")
    cards = sliced.groupBy("slice_id").agg(
        F.coalesce(F.sum(F.when(sale, F.col("revenue"))), F.lit(0)).alias("_srev"),
        F.count_distinct(F.when(sale, F.col("invoice"))).alias("total_orders"),
        F.count_distinct(F.when(F.col("is_cancelled"), F.col("invoice"))).alias("_cinv"),
        F.count_distinct("invoice").alias("_inv"),
    ).select(
        "slice_id",
        rnd(money(F.col("_srev")), 2).alias("total_revenue"),
        rnd(ratio(money(F.col("_srev")), F.col("total_orders")), 2).alias("average_order_value"),
        rnd(pct(F.col("_cinv"), F.col("_inv")), 2).alias("cancellation_rate_pct"),
        "total_orders",
    )
    return monthly.join(cards, "slice_id", "inner").select(
        "slice_id", "year", "month", "period", "revenue", "orders", "items_sold", "unique_customers", "aov",
        "mom_growth", "total_revenue", "average_order_value", "cancellation_rate_pct", "total_orders",
    )


def dashboard_geography(sliced: DataFrame, k: int = 10) -> DataFrame:
    sales = sliced.where(~F.col("is_cancelled"))
    per = sales.groupBy("slice_id", "country").agg(
        money(F.sum("revenue")).alias("revenue"), F.count_distinct("invoice").alias("orders")
    )
    rank = F.row_number().over(Window.partitionBy("slice_id").orderBy(F.desc("revenue"), F.asc("country")))
    return per.select("slice_id", "country", "revenue", "orders", rank.cast("int").alias("rank")).withColumn(
        "top10", F.col("rank") <= k
    )


def dashboard_products(sliced: DataFrame, k: int = 20) -> DataFrame:
    """Top k product variants of each slice by revenue, beside their stock code's cancellation rate.

    ``row_number() <= k`` per slice lets Spark apply a partial top-k per
    slice before the shuffle.
    """
    sales = sliced.where(~F.col("is_cancelled") & F.col("stockcode").isNotNull() & F.col("category").isNotNull())
    variants = sales.groupBy("slice_id", "stockcode", "description", "category").agg(F.sum("revenue").alias("_rev"))
    rates = sliced.groupBy("slice_id", "stockcode").agg(
        F.sum("lines").alias("_lines"),
        F.sum(F.when(F.col("is_cancelled"), F.col("lines")).otherwise(0)).alias("_cancelled"),
    ).select("slice_id", "stockcode", rnd(pct(F.col("_cancelled"), F.col("_lines")), 2).alias("cancel_rate"))
    order = [F.desc("_rev"), F.asc("stockcode"), F.asc("description"), F.asc("category")]
    rank = F.row_number().over(Window.partitionBy("slice_id").orderBy(*order))
    top = variants.withColumn("rank", rank).where(F.col("rank") <= k)
    return top.join(rates, ["slice_id", "stockcode"], "inner").select(
        "slice_id", F.col("rank").cast("int").alias("rank"), "stockcode", "description",
        money(F.col("_rev")).alias("revenue"), "cancel_rate",
    )


def dashboard_segments(sliced: DataFrame) -> DataFrame:
    """Customers, mean revenue and mean orders per RFM segment within each slice."""
    known = sliced.where(
        ~F.col("is_cancelled") & (F.col("customer_id") != S.GUEST) & F.col("_segment").isNotNull()
    )
    per_customer = known.groupBy("slice_id", "_segment", "customer_id").agg(
        F.sum("revenue").alias("_rev"), F.count_distinct("invoice").alias("_orders")
    )
    agg = per_customer.groupBy("slice_id", "_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        exact_mean(F.col("_rev")).alias("_mean_rev"),
        exact_mean(F.col("_orders")).alias("_mean_orders"),
    )
    return agg.select(
        "slice_id", F.col("_segment").alias("segment"), "customers",
        rnd(F.col("_mean_rev"), 2).alias("avg_revenue"), rnd(F.col("_mean_orders"), 2).alias("avg_orders"),
    )
