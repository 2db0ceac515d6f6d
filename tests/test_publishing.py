"""Published tables: one current version per name, months in partitions, refreshes that repeat."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, scale_dir
from tillroll.plans import jobs
from tillroll.operators import kpi
from tillroll.operators.clean import select_population
from tillroll.plans.store import publish_table, read_published
from tillroll.session import path_exists


def test_a_name_stands_for_its_latest_version(spark):
    publish_table(spark, spark.range(5), "published_numbers")
    earlier = spark.table("published_numbers")
    publish_table(spark, spark.range(3), "published_numbers")
    assert spark.table("published_numbers").count() == 3
    assert earlier.count() == 5


def test_a_table_without_rows_keeps_its_columns(spark):
    publish_table(spark, spark.range(0).selectExpr("id", "1 AS year"), "published_nothing", ("year",))
    assert spark.table("published_nothing").columns == ["id", "year"]
    assert spark.table("published_nothing").count() == 0


def test_another_session_finds_the_current_version(spark):
    paths = [publish_table(spark, spark.range(n), "published_again") for n in (4, 5, 6)]
    assert read_published(spark.newSession(), "published_again").count() == 6
    assert [path_exists(spark, p) for p in paths] == [False, True, True]
    failing = spark.range(3).selectExpr("raise_error('made up for the test') AS id")
    with pytest.raises(Exception, match="made up"):
        publish_table(spark, failing, "published_again")
    assert read_published(spark, "published_again").count() == 6


def test_month_filter_reads_only_its_partitions(spark):
    folder = scale_dir("odd")
    stored = jobs.cleaned_lines_partitioned(spark, folder)
    lines = jobs.clean_invoice_lines(spark, folder)
    assert_same_rows(stored.toPandas(), lines.toPandas())
    month = spark.table("cleaned_lines_partitioned").where("year = 2022 AND month = 3")
    assert month.count() == lines.where("year = 2022 AND month = 3").count() > 0
    assert {f.split("year=")[1].split("/part")[0] for f in month.select("invoice").inputFiles()} >= {"2022/month=3"}
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def test_daily_refresh_adds_the_landed_lines(spark):
    folder = scale_dir("sf0.001")
    counts = {r.table_name: r for r in jobs.daily_refresh(spark, folder).collect()}
    assert len(counts) == 9
    assert counts["cleaned_lines"].rows_before == jobs.clean_invoice_lines(spark, folder).count()
    assert counts["cleaned_lines"].rows_after == jobs.merge_cleaned_lines(spark, folder).count()
    assert spark.table("cleaned_lines").count() == counts["bi_extract"].rows_after
    sales = select_population(read_published(spark, "cleaned_lines"), "sales")
    assert_same_rows(read_published(spark, "monthly_kpis").toPandas(), kpi.monthly_kpis(sales).toPandas())
