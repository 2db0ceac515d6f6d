"""Composed runs: the published KPI tables, the three analysis reports and the full batch.

A report is a long table (section, item, metric, value) so sections of
different shapes sit in one result; each section is its own small
aggregate over the stored cleaned lines or the raw table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import clean as C
from tillroll.operators import concentration as P
from tillroll.operators import distribution as V
from tillroll.operators import kpi as K
from tillroll.operators import profile as R
from tillroll.operators import segments as G
from tillroll.operators import stats as T
from tillroll.plans.store import cleaned_lines, publish_table, store_table
from tillroll.session import output_path
from tillroll.sources.drops import parse_drops
from tillroll.sources.files import table_manifest
from tillroll.sources.tables import read_invoice_drops, read_invoice_lines
from tillroll.streaming.kpis import MONTHLY_KPIS
from tillroll.streaming.merge import CleanedLineStore
from tillroll.streaming.months import MonthTable


def as_long(df: DataFrame, section: str, item_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot a report table into (section, item, metric, value) rows, values as text."""
    items = list(item_cols)
    metrics = [c for c in df.columns if c not in items]
    item = F.concat_ws("|", *[F.col(c).cast("string") for c in items]) if items else F.lit("")
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value")) for m in metrics])
    return df.select(F.lit(section).alias("section"), item.alias("item"), F.explode(pairs).alias("_m")).select(
        "section", "item", "_m.metric", "_m.value"
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size gate, schema, numeric and text profiles, missing values, quality issues and sample rows."""
    raw = read_invoice_lines(spark, data_dir)
    return _union(
        [
            as_long(R.size_gate(raw), "size_gate"),
            as_long(R.schema_profile(raw), "schema", ["column_name"]),
            as_long(R.numeric_profile(raw), "numeric_profile", ["column_name"]),
            as_long(R.text_profile(raw), "text_profile", ["column_name"]),
            as_long(R.missing_report(raw), "missing_values", ["column_name"]),
            as_long(R.quality_issues(raw), "quality_issues"),
            as_long(R.example_rows(raw), "example_rows", ["sample", "n"]),
        ]
    )


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue distribution, top countries and products, monthly trend, heat map, frequency, cancellations."""
    lines = cleaned_lines(spark, data_dir)
    sales = C.select_population(lines, "sales")
    known = C.select_population(lines, "known")
    return _union(
        [
            as_long(V.line_revenue_distribution(sales), "line_revenue"),
            as_long(K.top_countries(sales), "top_countries", ["rank"]),
            as_long(K.top_products(sales), "top_products", ["rank"]),
            as_long(K.monthly_kpis(sales), "monthly_trend", ["period"]),
            as_long(K.peak_month(sales), "peak_month"),
            as_long(K.weekday_hour_orders(sales), "weekday_hour_orders", ["day_index", "hour"]),
            as_long(V.order_frequency_histogram(K.purchase_frequency(known)), "order_frequency", ["bin"]),
            as_long(K.repeat_rate(known), "repeat_rate"),
            as_long(K.cancellation_summary(lines), "cancellations"),
            as_long(K.top_cancel_countries(lines), "top_cancel_countries", ["rank"]),
        ]
    )


def statistics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations, UK-versus-rest t-test, revenue regression, RFM segments, Pareto and growth."""
    lines = cleaned_lines(spark, data_dir)
    sales = C.select_population(lines, "sales")
    known = C.select_population(lines, "known")
    trimmed = V.trim_outliers(sales)
    segments = G.rfm_segments(known)
    orders = K.order_values(sales)
    return _union(
        [
            as_long(T.correlation_matrix(sales), "correlation", ["x", "y"]),
            as_long(T.welch_test(orders, "order_value", F.col("country") == "United Kingdom"), "uk_order_value_ttest"),
            as_long(T.ols_inference(trimmed), "revenue_ols", ["term"]),
            as_long(G.segment_counts(segments), "segment_counts", ["segment"]),
            as_long(G.segment_summary(segments), "segment_summary", ["segment"]),
            as_long(G.segment_multiple(segments), "segment_multiple"),
            as_long(P.pareto_threshold(sales), "pareto_threshold"),
            as_long(P.top_k_share(sales), "top_product_share"),
            as_long(K.mean_monthly_growth(sales), "mean_monthly_growth"),
        ]
    )


def publish_tables(spark: SparkSession, lines: DataFrame, monthly: DataFrame | None = None) -> DataFrame:
    """Publish the cleaned lines and the report tables under their fixed names; return their manifest.

    ``lines`` should already be stored (it is read by every table); the
    monthly table is written twice because the dashboard loads it under two
    names. It can be given where it is kept current month by month.
    """
    known = C.select_population(lines, "known")
    if monthly is None:
        monthly = K.monthly_kpis(C.select_population(lines, "sales"))
    tables = {
        "cleaned_lines": lines,
        "kpi_summary": K.kpi_summary(lines),
        "monthly_kpis": monthly,
        "monthly_trends": monthly,
        "country_kpis": K.country_kpis(lines),
        "product_kpis": K.product_kpis(lines),
        "customer_summary": K.customer_summary(known),
        "rfm_segments": G.rfm_segments(known),
        "bi_extract": C.bi_extract(lines),
    }
    return table_manifest(spark, [(name, publish_table(spark, df, name)) for name, df in tables.items()])


def publish_kpi_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_tables(spark, cleaned_lines(spark, data_dir))


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all tables, merge the landed files into the cleaned lines and publish again.

    The monthly KPIs are computed again only for the months that the files touch. Unreadable
    records of the files go to a quarantine table. Returns the rows of each table before and after.
    """
    root = output_path(spark, "stores", f"daily-{uuid.uuid4().hex[:8]}")
    store = CleanedLineStore(spark, f"{root}/lines")
    store.create(read_invoice_lines(spark, data_dir))
    months = MonthTable(spark, f"{root}/by_month", MONTHLY_KPIS.derive, MONTHLY_KPIS.schema)
    months.refresh(store)
    before = publish_tables(spark, store.table(), K.kpis_of_months(months.table()))
    parsed, quarantine = parse_drops(read_invoice_drops(spark, data_dir))
    store_table(spark, quarantine, "drop_quarantine")
    months.refresh(store, store.merge_months(parsed)[1], batch_id=1)
    after = publish_tables(spark, store.table(), K.kpis_of_months(months.table()))
    return before.select("table_name", F.col("row_count").alias("rows_before")).join(
        after.select("table_name", F.col("row_count").alias("rows_after")), "table_name"
    )


def full_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean once, publish the KPI tables and the three reports; return the manifest of all outputs."""
    published = publish_kpi_tables(spark, data_dir)
    reports = {
        "raw_profile_report": raw_profile_report(spark, data_dir),
        "eda_report": eda_report(spark, data_dir),
        "statistics_report": statistics_report(spark, data_dir),
    }
    paths = [(name, publish_table(spark, df, name)) for name, df in reports.items()]
    return published.unionByName(table_manifest(spark, paths))
