"""Inputs at the edge: long quoted fields, tables stored as folders, few rows, clock changes."""

from __future__ import annotations

import datetime
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows, scale_dir
from tillroll import schema as S
from tillroll.operators import segments
from tillroll.plans import jobs


def _as_folders(name: str) -> str:
    """The small tables with invoice_lines and invoice_drops stored as folders of part files."""
    base = tempfile.mkdtemp(prefix="tillroll-folders-")
    for table in ("invoice_lines", "invoice_drops"):
        rows = pq.read_table(os.path.join(scale_dir(name), f"{table}.parquet"))
        os.makedirs(f"{base}/{table}.parquet")
        half = rows.num_rows // 2
        for i, part in enumerate((rows.slice(0, half), rows.slice(half))):
            pq.write_table(part, f"{base}/{table}.parquet/part-{i}.parquet")
    return base


def test_streams_read_folder_tables_and_keep_data_folders_apart(spark):
    for folder in (_as_folders("sf0.001"), scale_dir("odd")):
        assert_same_rows(jobs.stream_kpi_summary(spark, folder).toPandas(), jobs.kpi_summary(spark, folder).toPandas())


def test_recency_does_not_depend_on_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        # Clocks go forward on 2022-03-27: 24 hours and 15 minutes lie between the purchase and the snapshot.
        rows = [
            ("1", datetime.datetime(2022, 3, 26, 23, 45), "a", 1.0),
            ("2", datetime.datetime(2022, 3, 27, 0, 0), "b", 1.0),
        ]
        known = spark.createDataFrame(rows, "customer_id string, invoicedate timestamp_ntz, invoice string, revenue double")
        found = {r.customer_id: r.recency for r in segments.rfm_metrics(known).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == {"1": 1, "2": 1}


def test_size_gate_reports_a_missing_column(spark):
    folder = tempfile.mkdtemp(prefix="tillroll-seven-")
    rows = pq.read_table(os.path.join(scale_dir("sf0.001"), "invoice_lines.parquet")).drop_columns(["country"])
    pq.write_table(rows.set_column(0, "invoice", rows["invoice"].cast(pa.large_string())), f"{folder}/invoice_lines.parquet")
    assert jobs.size_gate(spark, folder).first().n_cols == 7
    assert jobs.schema_profile(spark, folder).count() == 7
