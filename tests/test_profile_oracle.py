"""Profiles, quality checks and concentration reports against DuckDB."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, oracle_for, scale_dir
from tillroll.operators import profile_sql as Q
from tillroll.plans import jobs

CASES = {
    "size_gate": Q.SIZE_GATE_SQL,
    "schema_profile": Q.SCHEMA_PROFILE_SQL,
    "numeric_profile": Q.NUMERIC_PROFILE_SQL,
    "text_profile": Q.TEXT_PROFILE_SQL,
    "missing_report": Q.MISSING_REPORT_SQL,
    "quality_issues": Q.QUALITY_ISSUES_SQL,
    "critical_nulls": Q.CRITICAL_NULLS_SQL,
    "date_span": Q.DATE_SPAN_SQL,
    "example_rows": Q.EXAMPLE_ROWS_SQL,
    "example_values": Q.EXAMPLE_VALUES_SQL,
    "pareto_curve": Q.PARETO_CURVE_SQL,
    "pareto_threshold": Q.PARETO_THRESHOLD_SQL,
    "top_product_share": Q.TOP_PRODUCT_SHARE_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, scale):
    folder = scale_dir(scale)
    got = getattr(jobs, name)(spark, folder).toPandas()
    want = oracle_for(folder).run(CASES[name])
    assert_same_rows(got, want, rel=1e-9)


def test_pareto_curve_ends_at_100(spark):
    curve = jobs.pareto_curve(spark, scale_dir("sf0.01")).toPandas().sort_values("rank")
    assert curve.cumulative_pct.iloc[-1] == pytest.approx(100.0)
    assert curve.cumulative_pct.is_monotonic_increasing
    assert list(curve["rank"]) == list(range(1, len(curve) + 1))
