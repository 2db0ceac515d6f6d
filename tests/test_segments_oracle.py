"""RFM reports against their DuckDB statements."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, oracle_for, scale_dir
from tillroll.operators import segments_sql as Q
from tillroll.plans import jobs

CASES = {
    "rfm_metrics": Q.RFM_METRICS_SQL,
    "rfm_segments": Q.RFM_SEGMENTS_SQL,
    "segment_summary": Q.SEGMENT_SUMMARY_SQL,
    "segment_counts": Q.SEGMENT_COUNTS_SQL,
    "segment_multiple": Q.SEGMENT_MULTIPLE_SQL,
    "segment_revenue_by_month": Q.SEGMENT_REVENUE_BY_MONTH_SQL,
    "rfm_monthly_snapshots": Q.RFM_MONTHLY_SNAPSHOTS_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, scale):
    folder = scale_dir(scale)
    got = getattr(jobs, name)(spark, folder).toPandas()
    want = oracle_for(folder).run(CASES[name])
    assert_same_rows(got, want)


def test_segment_transitions_against_pandas(spark):
    folder = scale_dir("sf0.01")
    snaps = jobs.rfm_monthly_snapshots(spark, folder).toPandas()
    got = jobs.segment_transitions(spark, folder).toPandas()
    periods = sorted(snaps.period.unique())
    rows = []
    for a, b in zip(periods, periods[1:]):
        before = snaps[snaps.period == a].set_index("customer_id").segment
        after = snaps[snaps.period == b].set_index("customer_id").segment
        for cust, seg in after.items():
            rows.append((a, b, before.get(cust, "New"), seg))
    import pandas as pd

    want = pd.DataFrame(rows, columns=["period_from", "period_to", "from_segment", "to_segment"])
    want = want.groupby(list(want.columns)).size().reset_index(name="customers")
    assert_same_rows(got[list(want.columns)], want)
    assert got.customers.sum() == sum((snaps.period == p).sum() for p in periods[1:])
