"""Estimates within their stated bounds; published tables and reports are complete."""

from __future__ import annotations

import numpy as np

from conftest import scale_dir
from tillroll.operators.approx import approx_distinct_monthly
from tillroll.plans import jobs, reports


def test_approx_distinct_within_five_percent(spark):
    folder = scale_dir("sf0.01")
    est = jobs.approx_distinct_customers_monthly(spark, folder).toPandas().set_index(["year", "month"])
    exact = jobs.monthly_kpis(spark, folder).toPandas().set_index(["year", "month"])
    joined = est.join(exact, how="inner")
    assert len(joined) == len(exact) == len(est)
    assert (abs(joined.est_customers - joined.unique_customers) <= 0.05 * joined.unique_customers).all()
    assert (abs(joined.est_orders - joined.orders) <= 0.05 * joined.orders).all()


def test_small_months_are_counted_closely(spark):
    sales = spark.range(3000 * 15).selectExpr(
        "timestamp_ntz'2021-01-04 08:00' AS invoicedate", "int(id % 3000) AS year", "1 AS month",
        "concat('c', id) AS customer_id", "concat('i', id div 6000, '-', id % 3000) AS invoice",
    )
    got = approx_distinct_monthly(sales)
    assert got.where("abs(est_customers - 15) > 0.75 OR abs(est_orders - 8) > 0.4").count() == 0
    assert got.count() == 3000


def test_approx_quantiles_rank_error(spark):
    folder = scale_dir("sf0.01")
    got = jobs.approx_line_revenue_quantiles(spark, folder).toPandas()
    values = np.sort(jobs.select_population(spark, folder, "sales").select("revenue").toPandas().revenue.astype(float).to_numpy())
    n = len(values)
    for p, v in zip(got.p, got.revenue):
        lo = np.searchsorted(values, v, side="left") + 1
        hi = np.searchsorted(values, v, side="right")
        assert hi >= lo, "estimate must be a value of the data"
        target = p * n
        assert lo - 0.001 * n <= target <= hi + 0.001 * n


def test_approx_top_products_bounds(spark):
    folder = scale_dir("sf0.01")
    got = jobs.approx_top_products(spark, folder).toPandas()
    sales = jobs.select_population(spark, folder, "sales")
    per = sales.groupBy("description").sum("revenue").toPandas()
    per.columns = ["description", "rev"]
    per["rev"] = per.rev.astype(float)
    total = per.rev.sum()
    assert len(got) <= 20
    must = set(per.loc[per.rev > 0.01 * total, "description"])
    assert must <= set(got.description)
    merged = got.merge(per, on="description")
    assert (abs(merged.est_revenue - merged.rev) <= 0.001 * total).all()
    assert (merged.rev >= 0.005 * total).all()


def test_publish_manifest(spark):
    folder = scale_dir("sf0.001")
    manifest = jobs.publish_kpi_tables(spark, folder).toPandas().set_index("table_name")
    assert sorted(manifest.index) == [
        "bi_extract", "cleaned_lines", "country_kpis", "customer_summary", "kpi_summary",
        "monthly_kpis", "monthly_trends", "product_kpis", "rfm_segments",
    ]
    assert manifest.found.all()
    assert manifest.loc["monthly_kpis", "row_count"] == manifest.loc["monthly_trends", "row_count"]
    assert manifest.loc["cleaned_lines", "row_count"] == jobs.clean_invoice_lines(spark, folder).count()
    assert manifest.loc["bi_extract", "row_count"] == manifest.loc["cleaned_lines", "row_count"]
    assert manifest.loc["kpi_summary", "row_count"] == 1
    assert (manifest.size_kb > 0).all()


def test_reports_have_every_section(spark):
    folder = scale_dir("sf0.001")
    raw = {r.section for r in reports.raw_profile_report(spark, folder).select("section").distinct().collect()}
    assert raw == {"size_gate", "schema", "numeric_profile", "text_profile", "missing_values", "quality_issues", "example_rows"}
    stats = {r.section for r in reports.statistics_report(spark, folder).select("section").distinct().collect()}
    assert "revenue_ols" in stats and "uk_order_value_ttest" in stats and "correlation" in stats
    eda = reports.eda_report(spark, folder)
    assert eda.where("section = 'monthly_trend'").select("item").distinct().count() == jobs.monthly_kpis(spark, folder).count()


def test_gk_quantiles_rank_error(spark):
    from tillroll.operators.approx import approx_quantiles

    sales = jobs.select_population(spark, scale_dir("sf0.01"), "sales")
    got = approx_quantiles(sales).toPandas()
    values = np.sort(sales.select("revenue").toPandas().revenue.astype(float).to_numpy())
    n = len(values)
    for p, v in zip(got.p, got.revenue):
        lo = np.searchsorted(values, v, side="left") + 1
        hi = np.searchsorted(values, v, side="right")
        assert hi >= lo and lo - 0.001 * n <= p * n <= hi + 0.001 * n
