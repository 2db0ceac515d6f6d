"""KPI reports against their DuckDB statements on the sf0.01 tables."""

from __future__ import annotations

import re

import pytest

from conftest import assert_same_rows, oracle_for, scale_dir
from tillroll.operators import kpi as K
from tillroll.operators import kpi_sql as Q
from tillroll.plans import jobs

CASES = {
    "kpi_summary": Q.KPI_SUMMARY_SQL,
    "cancellation_summary": Q.CANCELLATION_SUMMARY_SQL,
    "monthly_revenue": Q.MONTHLY_REVENUE_SQL,
    "monthly_revenue_growth": Q.MONTHLY_REVENUE_GROWTH_SQL,
    "mean_monthly_growth": Q.MEAN_MONTHLY_GROWTH_SQL,
    "peak_month": Q.PEAK_MONTH_SQL,
    "seasonal_uplift": Q.SEASONAL_UPLIFT_SQL,
    "monthly_kpis": Q.MONTHLY_KPIS_SQL,
    "monthly_kpis_by_country": Q.MONTHLY_KPIS_BY_COUNTRY_SQL,
    "country_sales": Q.COUNTRY_SALES_SQL,
    "country_cancel_rate": Q.COUNTRY_CANCEL_RATE_SQL,
    "country_kpis": Q.COUNTRY_KPIS_SQL,
    "market_share": Q.MARKET_SHARE_SQL,
    "top_countries": Q.TOP_COUNTRIES_SQL,
    "top_cancel_countries": Q.TOP_CANCEL_COUNTRIES_SQL,
    "product_sales": Q.PRODUCT_SALES_SQL,
    "product_cancel_rate": Q.PRODUCT_CANCEL_RATE_SQL,
    "product_kpis": Q.PRODUCT_KPIS_SQL,
    "top_products": Q.TOP_PRODUCTS_SQL,
    "top_categories": Q.TOP_CATEGORIES_SQL,
    "cancel_watchlist": Q.CANCEL_WATCHLIST_SQL,
    "customer_summary": Q.CUSTOMER_SUMMARY_SQL,
    "average_clv": Q.AVERAGE_CLV_SQL,
    "purchase_frequency": Q.PURCHASE_FREQUENCY_SQL,
    "repeat_rate": Q.REPEAT_RATE_SQL,
    "order_values": Q.ORDER_VALUES_SQL,
    "weekday_hour_orders": Q.WEEKDAY_HOUR_ORDERS_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, scale):
    folder = scale_dir(scale)
    got = getattr(jobs, name)(spark, folder).toPandas()
    want = oracle_for(folder).run(CASES[name])
    assert_same_rows(got, want)


def test_product_orders_are_counted_from_a_narrow_shuffle(spark):
    lines = spark.createDataFrame(
        [
            ("1", "A", "Red Cup", "Red", 2, 1.0), ("1", "A", "Red Cup", "Red", 3, 2.0), ("2", "A", "Red Cup", "Red", 1, None),
            ("2", "A", None, "Red", 1, 4.0), (None, "B", "Mug", "Mug", 1, 5.0), ("3", "B", "Mug", None, 1, 5.0),
        ],
        "invoice string, stockcode string, description string, category string, quantity bigint, p double",
    ).selectExpr("* except (p)", "cast(p as decimal(18,4)) as price", "cast(quantity * p as decimal(28,4)) as revenue")
    sales = K.product_sales(lines)
    plan = sales._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    by_invoice = re.findall(r"Exchange\s*\nInput \[(\d+)\][^\n]*\nArguments: hashpartitioning\(invoice#\d+, \d+\)", plan)
    assert by_invoice == ["4"]
    found = {(r.stockcode, r.description): (r.revenue, r.qty_sold, r.orders, r.avg_price) for r in sales.collect()}
    assert found == {("A", "Red Cup"): (8.0, 6, 2, 1.5), ("A", None): (4.0, 1, 1, 4.0), ("B", "Mug"): (5.0, 1, 0, 5.0)}
