"""Distribution and statistics reports: DuckDB statements and NumPy brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from conftest import assert_same_rows, oracle_for, scale_dir
from tillroll.operators import distribution_sql as Q
from tillroll.plans import jobs

CASES = {
    "trimmed_sales_lines": Q.TRIMMED_SALES_LINES_SQL,
    "clipped_line_revenue": Q.CLIPPED_LINE_REVENUE_SQL,
    "line_revenue_distribution": Q.LINE_REVENUE_DISTRIBUTION_SQL,
    "revenue_histogram": Q.REVENUE_HISTOGRAM_SQL,
    "order_frequency_histogram": Q.ORDER_FREQUENCY_HISTOGRAM_SQL,
    "revenue_box_stats": Q.REVENUE_BOX_STATS_SQL,
    "correlation_matrix": Q.CORRELATION_MATRIX_SQL,
    "revenue_ols_fit": Q.REVENUE_OLS_FIT_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, scale):
    folder = scale_dir(scale)
    got = getattr(jobs, name)(spark, folder).toPandas()
    want = oracle_for(folder).run(CASES[name])
    assert_same_rows(got, want, rel=1e-7)


def test_welch_against_brute_force(spark):
    folder = scale_dir("sf0.01")
    got = jobs.uk_order_value_ttest(spark, folder).toPandas().iloc[0]
    ov = jobs.order_values(spark, folder).toPandas()
    uk = ov.loc[ov.country == "United Kingdom", "order_value"].to_numpy()
    rest = ov.loc[ov.country != "United Kingdom", "order_value"].to_numpy()
    a, b = uk.var(ddof=1) / len(uk), rest.var(ddof=1) / len(rest)
    t = (uk.mean() - rest.mean()) / math.sqrt(a + b)
    df = (a + b) ** 2 / (a * a / (len(uk) - 1) + b * b / (len(rest) - 1))
    assert got.n_uk == len(uk) and got.n_other == len(rest)
    assert got.t == pytest.approx(t, rel=1e-8)
    assert got.df == pytest.approx(df, rel=1e-8)
    assert got.direction == ("higher" if uk.mean() > rest.mean() else "lower")
    assert got.significant == (got.p_value < 0.05)


def _trimmed_arrays(spark, folder):
    t = jobs.trimmed_sales_lines(spark, folder).select("revenue", "quantity", "price").toPandas().astype(float)
    return t.revenue.to_numpy(), np.column_stack([np.ones(len(t)), t.quantity.to_numpy(), t.price.to_numpy()])


def test_ols_inference_against_lstsq(spark):
    folder = scale_dir("sf0.01")
    y, X = _trimmed_arrays(spark, folder)
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    n, k = X.shape
    s2 = resid @ resid / (n - k)
    se = np.sqrt(np.diag(s2 * np.linalg.inv(X.T @ X)))
    got = jobs.ols_inference(spark, folder).toPandas().set_index("term").loc[["const", "quantity", "price"]]
    assert np.allclose(got.coef.to_numpy(), beta, rtol=1e-7)
    assert np.allclose(got.std_err.to_numpy(), se, rtol=1e-6)
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    assert got.r_squared.iloc[0] == pytest.approx(r2, rel=1e-8)
    assert (got.n == n).all() and (got.df_resid == n - 3).all()
    ll = -n / 2 * (math.log(2 * math.pi) + math.log(resid @ resid / n) + 1)
    assert got.log_likelihood.iloc[0] == pytest.approx(ll, rel=1e-8)


def test_ols_diagnostics_against_numpy(spark):
    folder = scale_dir("sf0.01")
    y, X = _trimmed_arrays(spark, folder)
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    e = y - X @ beta
    c = e - e.mean()
    m2, m3, m4 = (c ** 2).mean(), (c ** 3).mean(), (c ** 4).mean()
    got = jobs.ols_diagnostics(spark, folder).toPandas().iloc[0]
    assert got["skew"] == pytest.approx(m3 / m2 ** 1.5, rel=1e-6)
    assert got["kurtosis"] == pytest.approx(m4 / m2 ** 2, rel=1e-6)
    sv = np.linalg.svd(X, compute_uv=False)
    assert got.cond_no == pytest.approx(sv.max() / sv.min(), rel=1e-6)
    assert 0 <= got.durbin_watson <= 4


def _lines(spark, rows):
    return spark.createDataFrame(rows, "revenue double, quantity long, price double").repartition(5)
