"""Basket and customer journey reports against their DuckDB statements and small hand-made rows."""

from __future__ import annotations

import datetime

import pytest

from conftest import assert_same_rows, oracle_for, scale_dir
from test_plans import _plan
from tillroll.operators import journeys
from tillroll.operators import baskets_sql as B
from tillroll.operators import journeys_sql as J
from tillroll.plans import jobs

CASES = {
    "product_affinity": B.PRODUCT_AFFINITY_SQL,
    "first_buyer_recommendations": B.FIRST_BUYER_RECOMMENDATIONS_SQL,
    "strategic_stock_list": B.STRATEGIC_STOCK_LIST_SQL,
    "cohort_retention": J.COHORT_RETENTION_SQL,
    "country_monthly_growth_ranking": J.COUNTRY_MONTHLY_GROWTH_RANKING_SQL,
    "product_return_lines": J.PRODUCT_RETURN_LINES_SQL,
    "revenue_drivers": J.REVENUE_DRIVERS_SQL,
    "revenue_change_drivers": J.REVENUE_CHANGE_DRIVERS_SQL,
    "win_back_list": J.WIN_BACK_LIST_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, scale):
    folder = scale_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, folder).toPandas(), oracle_for(folder).run(CASES[name]))


def test_return_finds_the_latest_strictly_earlier_sale(spark):
    schema = (
        "invoice string, stockcode string, description string, quantity bigint, invoicedate timestamp_ntz,"
        " price decimal(18,4), customer_id string, country string, abs_revenue decimal(28,4), is_cancelled boolean"
    )

    def line(invoice, day, customer="7"):
        at = day and datetime.datetime(2022, 1, day)
        return (invoice, "A", "Mug", 1, at, None, customer, "Eire", None, invoice.startswith("C"))

    rows = [line("3", 2), line("2", 2), line("1", 1), line("9", 5), line("C1", 5), line("C2", 1), line("C3", None)]
    rows += [line("4", 1, "GUEST"), line("C4", 3, "GUEST"), line("C1", 5)]
    got = journeys.product_return_lines(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.invoice, r.is_refund, r.sale_invoice or "") for r in got) == [
        ("C1", True, "2"), ("C1", True, "2"), ("C2", False, ""), ("C3", False, ""), ("C4", False, ""),
    ]


def test_subtotals_of_orders_are_counted_without_a_distinct_count(spark):
    rows = [("7", "1", False, "Mug", 2022, 1, 2, 2), ("7", "1", False, "Jug", 2022, 1, 3, 3), ("7", "C2", True, "Mug", 2022, 1, -2, 2)]
    schema = "customer_id string, invoice string, is_cancelled boolean, category string, year int, month int, revenue int, abs_revenue int"
    segments = spark.createDataFrame([("7", "Lost")], "customer_id string, segment string")
    report = journeys.revenue_drivers(spark.createDataFrame(rows, schema), segments)
    assert "count(distinct" not in _plan(report)
    found = {(r.segment, r.category, r.period): (r.revenue, r.orders, r.revenue_lost) for r in report.collect()}
    assert found[None, None, None] == found["Lost", None, "2022-01"] == (5.0, 1, 2.0) and found[None, "Mug", None] == (2.0, 1, 2.0)
