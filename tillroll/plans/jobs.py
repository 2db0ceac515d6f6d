"""Runnable jobs: each takes a session and a data folder and returns its report.

A data folder holds the Parquet tables ``invoice_lines``, ``invoice_drops``
and ``dashboard_slices``. Jobs that store a table write it below the run's
own folder (see ``tillroll.session``) and return the stored copy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import approx as A
from tillroll.operators import baskets, churn
from tillroll.operators import clean as C
from tillroll.operators import kpi as K
from tillroll.operators import concentration as P
from tillroll.operators import dashboard as B
from tillroll.operators import distribution as V
from tillroll.operators import forecast, journeys
from tillroll.operators import profile as R
from tillroll.operators import segments as G
from tillroll.operators import stats as T
from tillroll.plans import reports
from tillroll.plans.store import cleaned_lines, data_key, derived_table, publish_table, store_table
from tillroll.session import cut_lineage, output_path
from tillroll.sources import drops as drops_source
from tillroll.streaming import ingest as ingest_stream
from tillroll.streaming import kpis as kpi_stream
from tillroll.streaming import merge as merge_ops
from tillroll.streaming.snapshots import read_latest_snapshot
from tillroll.sources.files import read_table_csv, write_table
from tillroll.sources.tables import read_dashboard_slices, read_invoice_drops, read_invoice_lines, read_table


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.select_population(cleaned_lines(spark, data_dir), "sales")


def _known(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.select_population(cleaned_lines(spark, data_dir), "known")


# Cleaning and populations


def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw lines and store the 18-column cleaned table."""
    return cleaned_lines(spark, data_dir)


def cleaned_lines_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned lines by year and month, so that a report on some months reads only those."""
    lines = cleaned_lines(spark, data_dir)
    # Ranges of time keep the files of a month few and split a busy month over several tasks.
    ordered = lines.repartitionByRange("year", "month", "invoicedate", "invoice")
    path = publish_table(spark, ordered, "cleaned_lines_partitioned", ("year", "month"))
    return spark.read.schema(lines.schema).parquet(path).select(*lines.columns)


def cleaned_csv_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned lines as headed CSV files and read them back with their types.

    The session's view ``cleaned_lines_csv`` moves to the new files once they are complete.
    """
    lines = cleaned_lines(spark, data_dir)
    path = output_path(spark, "csv", f"cleaned_lines-{uuid.uuid4().hex[:12]}")
    write_table(lines, path, "csv")
    reloaded = read_table_csv(spark, path, lines.schema)
    reloaded.createOrReplaceTempView("cleaned_lines_csv")
    return reloaded


def select_population(spark: SparkSession, data_dir: str, which: str = "sales") -> DataFrame:
    return C.select_population(cleaned_lines(spark, data_dir), which)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row the cleaning drops, with its reason, stored as a quarantine table."""
    return store_table(spark, C.rejected_lines(read_invoice_lines(spark, data_dir)), "rejected_lines")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cleaning_audit(read_invoice_lines(spark, data_dir))


def bi_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines in the dashboard's column order, stored as the BI extract."""
    return store_table(spark, C.bi_extract(cleaned_lines(spark, data_dir)), "bi_extract")


# Headline KPIs and the monthly trend


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.kpi_summary(cleaned_lines(spark, data_dir))


def cancellation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.cancellation_summary(cleaned_lines(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.monthly_revenue(_sales(spark, data_dir))


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.monthly_kpis(_sales(spark, data_dir))


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.monthly_revenue_growth(_sales(spark, data_dir))


def mean_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.mean_monthly_growth(_sales(spark, data_dir))


def peak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.peak_month(_sales(spark, data_dir))


def seasonal_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.seasonal_uplift(_sales(spark, data_dir))


def monthly_kpis_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.monthly_kpis_by_country(_sales(spark, data_dir))


# Countries


def country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.country_sales(_sales(spark, data_dir))


def country_cancel_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.country_cancel_rate(cleaned_lines(spark, data_dir))


def country_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country KPI table, stored ordered by revenue."""
    return store_table(spark, K.country_kpis(cleaned_lines(spark, data_dir)), "country_kpis")


def market_share(spark: SparkSession, data_dir: str, country: str = "United Kingdom") -> DataFrame:
    return K.market_share(_sales(spark, data_dir), country)


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.top_countries(_sales(spark, data_dir))


def top_cancel_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.top_cancel_countries(cleaned_lines(spark, data_dir))


# Products


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.product_sales(_sales(spark, data_dir))


def product_cancel_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.product_cancel_rate(cleaned_lines(spark, data_dir))


def product_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product KPI table, stored ordered by revenue."""
    return store_table(spark, K.product_kpis(cleaned_lines(spark, data_dir)), "product_kpis")


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.top_products(_sales(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.top_categories(cleaned_lines(spark, data_dir))


def cancel_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.cancel_watchlist(cleaned_lines(spark, data_dir))


# Customers and orders


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer table, stored ordered by revenue."""
    return store_table(spark, K.customer_summary(_known(spark, data_dir)), "customer_summary")


def average_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.average_clv(_known(spark, data_dir))


def purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.purchase_frequency(_known(spark, data_dir))


def repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.repeat_rate(_known(spark, data_dir))


def order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.order_values(_sales(spark, data_dir))


def weekday_hour_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.weekday_hour_orders(_sales(spark, data_dir))


# RFM segments


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.rfm_metrics(_known(spark, data_dir))


def _segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived_table(spark, data_dir, "rfm_segments", lambda: G.rfm_segments(_known(spark, data_dir)))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM segment table, stored ordered by customer id."""
    return _segments(spark, data_dir)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.segment_summary(_segments(spark, data_dir))


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.segment_counts(_segments(spark, data_dir))


def segment_multiple(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.segment_multiple(_segments(spark, data_dir))


def segment_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.segment_revenue_by_month(_known(spark, data_dir), _segments(spark, data_dir))


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived_table(spark, data_dir, "rfm_monthly_snapshots", lambda: G.rfm_monthly_snapshots(_known(spark, data_dir)))


def rfm_monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return _snapshots(spark, data_dir)


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers moving between RFM segments from each month-end to the next."""
    return G.segment_transitions(_snapshots(spark, data_dir))


# Baskets, stock and customer journeys


def _affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived_table(spark, data_dir, "product_affinity", lambda: baskets.product_affinity(_sales(spark, data_dir)))


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products often bought together, for bundles and shelf planning."""
    return _affinity(spark, data_dir)


def first_buyer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign list: what to offer each customer with a single order."""
    return baskets.first_buyer_recommendations(_known(spark, data_dir), _affinity(spark, data_dir))


def strategic_stock_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200 best-earning products and six weeks of their sales as safety stock."""
    return baskets.strategic_stock_list(_sales(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.cohort_retention(_known(spark, data_dir))


def country_monthly_growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.country_monthly_growth_ranking(_sales(spark, data_dir))


def product_return_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled lines told apart into refunds of an earlier sale and others."""
    return journeys.product_return_lines(cleaned_lines(spark, data_dir))


def revenue_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.revenue_drivers(cleaned_lines(spark, data_dir), _segments(spark, data_dir))


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and dropped products, volume and price behind each month's change in revenue."""
    return journeys.revenue_change_drivers(_sales(spark, data_dir))


def win_back_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign list: good customers of the past who are now lapsing, with their favourite product."""
    return journeys.win_back_list(_known(spark, data_dir), _segments(spark, data_dir), _snapshots(spark, data_dir))


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known customers before the last 90 days, whether they have bought since, and the risk predicted for them.

    Also publishes ``churn_quality``, how well the scores rank customers the model has not seen, and
    ``churn_risk``, the scores of all known customers as of the latest purchase.
    """
    known = _known(spark, data_dir)
    scores = store_table(spark, churn.churn_scores(known), "churn_scores")
    publish_table(spark, churn.ranking_quality(scores), "churn_quality")
    publish_table(spark, churn.current_churn_risk(known, scores), "churn_risk")
    return scores


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of each product in the last six weeks, beside what was to be expected before them.

    Also publishes ``demand_errors``, how far this forecast and three simple ones were off, and
    ``next_demand``, the units expected in the six weeks after the latest sale.
    """
    sales = _sales(spark, data_dir)
    tested = store_table(spark, forecast.demand_forecast(sales), "demand_forecast")
    publish_table(spark, forecast.forecast_errors(tested), "demand_errors")
    publish_table(spark, forecast.demand_forecast(sales, 0).select("stockcode", "forecast"), "next_demand")
    return tested.select("stockcode", "units_sold", "forecast")


# Distributions and statistics


def trimmed_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.trim_outliers(_sales(spark, data_dir))


def clipped_line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.clipped_line_revenue(_sales(spark, data_dir))


def line_revenue_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.line_revenue_distribution(_sales(spark, data_dir))


def revenue_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.revenue_histogram(_sales(spark, data_dir))


def revenue_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.revenue_box_stats(_sales(spark, data_dir))


def order_frequency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.order_frequency_histogram(K.purchase_frequency(_known(spark, data_dir)))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.correlation_matrix(_sales(spark, data_dir))


def uk_order_value_ttest(spark: SparkSession, data_dir: str, country: str = "United Kingdom") -> DataFrame:
    orders = K.order_values(_sales(spark, data_dir))
    return T.welch_test(orders, "order_value", F.col("country") == country)


def revenue_ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.ols_fit(V.trim_outliers(_sales(spark, data_dir)))


def ols_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.ols_inference(V.trim_outliers(_sales(spark, data_dir)))


def ols_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.ols_diagnostics(V.trim_outliers(_sales(spark, data_dir)))


# Revenue concentration


def pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pareto_curve(_sales(spark, data_dir))


def pareto_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pareto_threshold(_sales(spark, data_dir))


def top_product_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.top_k_share(_sales(spark, data_dir))


# Profiling of the raw export and checks of the cleaned lines


def size_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.size_gate(read_table(spark, data_dir, "invoice_lines"))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.schema_profile(read_table(spark, data_dir, "invoice_lines"))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.numeric_profile(read_invoice_lines(spark, data_dir))


def text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.text_profile(read_invoice_lines(spark, data_dir))


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.missing_report(read_invoice_lines(spark, data_dir))


def quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.quality_issues(read_invoice_lines(spark, data_dir))


def critical_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.critical_nulls(cleaned_lines(spark, data_dir))


def date_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.date_span(cleaned_lines(spark, data_dir))


def example_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.example_rows(read_invoice_lines(spark, data_dir))


def example_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.example_values(cleaned_lines(spark, data_dir))


# Dashboard views per saved slice


def _tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.tag_slices(cleaned_lines(spark, data_dir), read_dashboard_slices(spark, data_dir), _segments(spark, data_dir))


def dashboard_slice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.dashboard_slice_lines(B.explode_slices(_tagged(spark, data_dir)))


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.dashboard_overview(B.sliced_orders(_tagged(spark, data_dir)))


def dashboard_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.dashboard_geography(B.sliced_orders(_tagged(spark, data_dir)))


def dashboard_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.dashboard_products(B.sliced_products(_tagged(spark, data_dir)))


def dashboard_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.dashboard_segments(B.sliced_orders(_tagged(spark, data_dir)))


# Landed export files


def ingest_invoice_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every landed file; store parsed rows and quarantined records; return the parsed rows."""
    # Files are decoded and parsed once; both outputs are cut from the stored records.
    typed = cut_lineage(drops_source.typed_records(read_invoice_drops(spark, data_dir)))
    parsed, quarantine = drops_source.split_records(typed)
    store_table(spark, quarantine, "drop_quarantine")
    return store_table(spark, parsed, "drop_lines")


# Streams and merges of newly landed data. All files that wait are one batch: a batch reads the
# months it touches again, so one batch for each file would read a month once for every file of it.


def stream_invoice_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed files as a stream into the cleaned table; returns the cleaned rows written."""
    root = output_path(spark, "streams", "invoice_drops", data_key(data_dir, ("invoice_drops",)))
    lines_path, quarantine_path = f"{root}/lines", f"{root}/quarantine"
    source = ingest_stream.listing_table_stream(spark, data_dir, "invoice_drops")
    for q in ingest_stream.start_drop_ingest(source, lines_path, quarantine_path, f"{root}/checkpoints"):
        q.awaitTermination()
    return merge_ops.CleanedLineStore(spark, lines_path).table()


def stream_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPIs maintained by a streaming query over the raw lines; returns the latest snapshot."""
    root = output_path(spark, "streams", "monthly_kpis", data_key(data_dir))
    kpi_stream.start_report_query(kpi_stream.raw_lines_stream(spark, data_dir), kpi_stream.MONTHLY_KPIS, root).awaitTermination()
    return read_latest_snapshot(spark, f"{root}/snapshots", kpi_stream.MONTHLY_SCHEMA)


def stream_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline KPI row maintained by a streaming query over the raw lines."""
    root = output_path(spark, "streams", "kpi_summary", data_key(data_dir))
    kpi_stream.start_report_query(kpi_stream.raw_lines_stream(spark, data_dir), kpi_stream.KPI_SUMMARY, root).awaitTermination()
    return read_latest_snapshot(spark, f"{root}/snapshots", kpi_stream.SUMMARY_SCHEMA)


def merge_cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start from the cleaned invoice_lines, merge the landed files; return the table."""
    store = merge_ops.CleanedLineStore(spark, output_path(spark, "stores", f"cleaned_lines-{uuid.uuid4().hex[:8]}"))
    store.create(read_invoice_lines(spark, data_dir))
    merge_ops.merge_landed_files(store, read_invoice_drops(spark, data_dir))
    return store.table()


# Estimates for very large data


def approx_distinct_customers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_distinct_monthly(_sales(spark, data_dir))


def approx_line_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.sketched_quantiles(_sales(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_products_bounded(_sales(spark, data_dir))


# Composed runs

publish_kpi_tables = reports.publish_kpi_tables
daily_refresh = reports.daily_refresh
full_batch_run = reports.full_batch_run
raw_profile_report = reports.raw_profile_report
eda_report = reports.eda_report
statistics_report = reports.statistics_report
