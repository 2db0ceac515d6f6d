"""Plan checks: hot-path reports stay in the JVM and read only what they need."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from conftest import scale_dir
from tillroll.functions.dates import parse_invoice_time
from tillroll.plans import jobs

JVM_ONLY = [
    "clean_invoice_lines",
    "kpi_summary",
    "monthly_kpis",
    "country_kpis",
    "product_kpis",
    "customer_summary",
    "rfm_segments",
    "pareto_curve",
    "dashboard_overview",
    "text_profile",
    "rejected_lines",
    "ingest_invoice_drops",
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_evaluation(spark, name):
    plan = _plan(getattr(jobs, name)(spark, scale_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, f"{name} evaluates Python: {node}"


def test_scan_is_pruned_and_filtered(spark):
    plan = _plan(jobs.monthly_kpis(spark, scale_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scans and all("description" not in s and "country" not in s for s in scans)
    assert "PushedFilters: [IsNotNull(is_cancelled), Not(EqualTo(is_cancelled,true)), IsNotNull(invoicedate)]" in plan


def test_top_k_per_slice_is_limited_before_the_shuffle(spark):
    plan = _plan(jobs.dashboard_products(spark, scale_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_times_are_cut_without_a_regular_expression_for_each_number(spark):
    texts = spark.range(1).select(F.col("id").cast("string").alias("text"))
    assert "split(" not in _plan(texts.select(parse_invoice_time(F.col("text")).alias("time")))
