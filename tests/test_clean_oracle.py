"""Cleaning, populations, rejected rows and the audit against DuckDB."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, oracle_for, scale_dir
from tillroll.operators import clean as C
from tillroll.operators import clean_sql as Q
from tillroll.plans import jobs
from tillroll.sources.tables import read_invoice_lines

CASES = {
    "select_population": Q.SELECT_POPULATION_SQL,
    "bi_extract": Q.BI_EXTRACT_SQL,
    "rejected_lines": Q.REJECTED_LINES_SQL,
    "cleaning_audit": Q.CLEANING_AUDIT_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, scale):
    folder = scale_dir(scale)
    got = getattr(jobs, name)(spark, folder).toPandas()
    want = oracle_for(folder).run(CASES[name])
    assert_same_rows(got, want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cleaned_lines_match_duckdb(spark, scale):
    folder = scale_dir(scale)
    got = jobs.clean_invoice_lines(spark, folder).toPandas()
    want = oracle_for(folder).con.sql("SELECT * FROM cleaned_lines_cache").df()
    assert_same_rows(got, want)


def test_rejected_plus_cleaned_is_raw(spark):
    folder = scale_dir("odd")
    raw = read_invoice_lines(spark, folder)
    assert C.rejected_lines(raw).count() + C.clean_lines(raw).count() == raw.count()


def test_populations_partition_the_lines(spark):
    folder = scale_dir("sf0.01")
    lines = jobs.clean_invoice_lines(spark, folder)
    sales, cancelled = (C.select_population(lines, w).count() for w in ("sales", "cancelled"))
    assert sales + cancelled == lines.count()
    with pytest.raises(ValueError):
        C.select_population(lines, "everyone")
