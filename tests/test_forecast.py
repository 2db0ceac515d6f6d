"""Demand forecasts: better than simple ones, and blind to what happens after the cutoff."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import scale_dir
from tillroll.operators import forecast
from tillroll.operators.clean import clean_lines, select_population
from tillroll.plans import jobs
from tillroll.plans.store import read_published
from tillroll.sources.tables import read_invoice_lines


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_simple_ones(spark, scale):
    rows = jobs.demand_forecast(spark, scale_dir(scale)).toPandas()
    assert rows.stockcode.is_unique and (rows.forecast >= 0).all()
    errors = {r.method: r.error for r in read_published(spark, "demand_errors").collect()}
    assert errors["forecast"] == pytest.approx((rows.forecast - rows.units_sold).abs().sum())
    assert errors["nothing"] == rows.units_sold.sum()
    assert errors["forecast"] < min(errors["nothing"], errors["weeks before"], errors["year ago"]), errors
    assert read_published(spark, "next_demand").count() >= len(rows)


def test_later_quantities_change_no_forecast(spark):
    sales = select_population(clean_lines(read_invoice_lines(spark, scale_dir("odd"))), "sales").cache()
    end = sales.agg(F.max("invoicedate")).first()[0]
    late = F.col("invoicedate") > F.lit(end).cast("timestamp_ntz") - F.make_dt_interval(F.lit(42))
    other = sales.withColumn("quantity", F.when(late, F.col("quantity") * 7 + 1).otherwise(F.col("quantity")))
    first, second = (forecast.demand_forecast(s).select("stockcode", "forecast") for s in (sales, other))
    assert sorted(first.collect()) == sorted(second.collect())
    assert forecast.demand_forecast(sales.limit(0)).count() == 0
