"""Churn scores: outcomes against a plain computation, quality on customers the model has not seen."""

from __future__ import annotations

import datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from conftest import scale_dir
from tillroll.operators.churn import churn_scores
from tillroll.plans import jobs
from tillroll.plans.store import read_published


def _quality(score, churned):
    a, b = np.asarray(score)[churned], np.asarray(score)[~churned]
    return ((a[:, None] > b).mean() + (a[:, None] >= b).mean()) / 2


def test_scores_rank_customers_at_least_as_well_as_order_counts(spark):
    folder = scale_dir("sf0.01")
    got = jobs.churn_scores(spark, folder).toPandas().set_index("customer_id").sort_index()
    lines = jobs.select_population(spark, folder, "known").where("invoicedate IS NOT NULL").toPandas()
    cutoff = lines.invoicedate.max() - pd.Timedelta(days=90)
    before = lines[lines.invoicedate <= cutoff].groupby("customer_id")
    want = pd.DataFrame(
        {"recency": (cutoff - before.invoicedate.max()).dt.days, "frequency": before.invoice.nunique(), "monetary": before.revenue.sum().astype(float)}
    ).sort_index()
    want["churned"] = ~want.index.isin(lines[lines.invoicedate > cutoff].customer_id)
    pd.testing.assert_frame_equal(got[list(want)], want, check_dtype=False)
    assert got.churn_score.between(0, 1).all()
    quality = _quality(got.churn_score, got.churned.to_numpy())
    assert quality >= _quality(-got.frequency, got.churned.to_numpy()) - 0.05
    assert read_published(spark, "churn_quality").first().quality == pytest.approx(quality)
    assert read_published(spark, "churn_risk").count() == lines.customer_id.nunique()


def test_few_customers_and_none(spark):
    time = datetime.datetime(2022, 1, 1)
    kind = "customer_id string, invoice string, invoicedate timestamp_ntz, revenue decimal(28,4)"
    rows = [(f"c{i}", f"i{i}", time + datetime.timedelta(days=200 * (i == 0)), 5) for i in range(4)]
    got = churn_scores(spark.createDataFrame([(*r[:3], Decimal(r[3])) for r in rows], kind)).collect()
    assert {(r.customer_id, r.churned) for r in got} == {("c1", True), ("c2", True), ("c3", True)}
    assert churn_scores(spark.createDataFrame([], kind)).count() == 0
