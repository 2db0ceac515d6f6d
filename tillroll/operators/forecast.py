"""How many units of each product will sell in the coming weeks.

The past is cut into blocks as long as the weeks to forecast. What a product sold in a block,
divided by all order lines of that block, is its share of the trade, free of the season. The
median of its shares over a year, which one bulk order does not move, is multiplied by the
order lines expected for the coming weeks: those of the same weeks a year ago, times the
growth since then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.baskets import goods
from tillroll.session import cut_lineage

DAYS = 42
#: Whole weeks, so that a window a year ago has the same days of the week.
YEAR_DAYS = 364
BLOCKS = 9


def _sold(amount: Column, first_day: int, days: int = DAYS) -> Column:
    """Sum over the rows that lie from ``first_day`` on, for ``days``, before the forecast starts."""
    inside = (F.col("age") >= first_day) & (F.col("age") < first_day + days)
    return F.coalesce(F.sum(F.when(inside, amount)), F.lit(0))


def demand_forecast(sales: DataFrame, held_out_days: int = DAYS) -> DataFrame:
    """Per product known by then, the units expected in the DAYS after a cutoff, and the units sold since.

    The cutoff lies ``held_out_days`` before the latest sale; with 0 the forecast is for the
    time to come. ``units_before`` and ``units_year_ago`` are the product's units in the weeks up
    to the cutoff and in the same weeks a year ago, to compare the forecast with. No later row has
    an effect on a forecast.
    """
    dated = goods(sales).where("invoicedate is not null").select("stockcode", "quantity", "invoicedate")
    end = dated.agg((F.max("invoicedate") - F.make_dt_interval(F.lit(held_out_days))).alias("cutoff"))
    elapsed = F.col("cutoff") - F.col("invoicedate")
    # Time after the cutoff has no age.
    age = F.when(F.col("invoicedate") <= F.col("cutoff"), F.extract(F.lit("DAY"), elapsed))
    aged = dated.join(F.broadcast(end)).select("stockcode", "quantity", age.alias("age"))

    line = F.lit(1)
    trade = aged.agg(
        F.array(*(_sold(line, b * DAYS) for b in range(BLOCKS))).alias("lines"),
        _sold(line, YEAR_DAYS - DAYS).alias("year_ago"),
        _sold(line, 0, YEAR_DAYS // 2).alias("half_year"),
        _sold(line, YEAR_DAYS, YEAR_DAYS // 2).alias("earlier_half_year"),
        F.max("age").alias("oldest"),
    )
    growth = F.when(F.col("oldest") >= YEAR_DAYS * 3 // 2 - 1, F.try_divide("half_year", "earlier_half_year"))
    expected = F.when(F.col("oldest") >= YEAR_DAYS - 1, F.col("year_ago") * F.coalesce(growth, F.lit(1.0)))
    trade = cut_lineage(trade.select("lines", F.coalesce(expected, F.col("lines")[0].cast("double")).alias("expected")))

    units = F.col("quantity")
    products = aged.groupBy("stockcode").agg(
        F.coalesce(F.sum(F.when(F.col("age").isNull(), units)), F.lit(0)).alias("units_sold"),
        F.array(*(_sold(units, b * DAYS) for b in range(BLOCKS))).alias("units"),
        _sold(units, 0).alias("units_before"),
        _sold(units, YEAR_DAYS - DAYS).alias("units_year_ago"),
        F.max("age").alias("first_sale"),
    )
    known = products.where("first_sale is not null").join(F.broadcast(trade))
    shares = F.zip_with("units", "lines", lambda sold, lines: F.coalesce(F.try_divide(sold, lines), F.lit(0.0)))
    # A new product is judged by the blocks since its first sale.
    blocks = F.least(F.floor(F.col("first_sale") / DAYS) + 1, F.lit(BLOCKS)).cast("int")
    shares = F.array_sort(F.slice(shares, 1, blocks))
    median = (shares[F.floor((blocks - 1) / 2).cast("int")] + shares[F.floor(blocks / 2).cast("int")]) / 2
    return known.select(
        "stockcode", "units_sold", (median * F.col("expected")).alias("forecast"), "units_before", "units_year_ago"
    )


def forecast_errors(tested: DataFrame) -> DataFrame:
    """Sum of absolute errors over all products: of the forecast, and of three simple ones."""
    methods = {"forecast": F.col("forecast"), "nothing": F.lit(0), "weeks before": F.col("units_before"), "year ago": F.col("units_year_ago")}
    errors = [F.struct(F.lit(name).alias("method"), F.abs(value - F.col("units_sold")).cast("double").alias("error")) for name, value in methods.items()]
    return tested.select(F.inline(F.array(*errors))).groupBy("method").agg(F.sum("error").alias("error"))
