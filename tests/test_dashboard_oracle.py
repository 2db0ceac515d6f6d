"""Dashboard slices and views against DuckDB, including the odd tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, oracle_for, scale_dir
from test_plans import _plan
from tillroll.operators import clean as C
from tillroll.operators import dashboard as B
from tillroll.operators import dashboard_sql as Q
from tillroll.plans import jobs
from tillroll.sources.tables import read_dashboard_slices, read_invoice_lines

CASES = {
    "dashboard_slice_lines": Q.DASHBOARD_SLICE_LINES_SQL,
    "dashboard_overview": Q.DASHBOARD_OVERVIEW_SQL,
    "dashboard_geography": Q.DASHBOARD_GEOGRAPHY_SQL,
    "dashboard_products": Q.DASHBOARD_PRODUCTS_SQL,
    "dashboard_segments": Q.DASHBOARD_SEGMENTS_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, scale):
    folder = scale_dir(scale)
    got = getattr(jobs, name)(spark, folder).toPandas()
    want = oracle_for(folder).run(CASES[name])
    assert_same_rows(got, want)


def test_lines_are_not_shuffled_to_meet_their_slices(spark):
    folder = scale_dir("sf0.001")
    lines = C.clean_lines(read_invoice_lines(spark, folder)).localCheckpoint()
    segments = spark.createDataFrame([("12", "Lost")], "customer_id string, segment string")
    plan = _plan(B.tag_slices(lines, read_dashboard_slices(spark, folder), segments))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
