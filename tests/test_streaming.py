"""Streams and merges: the final result equals the batch result, across restarts and replays."""

from __future__ import annotations

import os
import re
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows, scale_dir
from tillroll.plans import jobs
from tillroll.plans.store import data_key
from tillroll.session import output_path


def _split_table(src: str, out_dir: str, name: str, parts: int, seed: int = 7) -> list[str]:
    """Write the table's rows, shuffled, as several Parquet files."""
    table = pq.read_table(src)
    order = np.random.default_rng(seed).permutation(table.num_rows)
    chunks = np.array_split(order, parts)
    paths = []
    for i, idx in enumerate(chunks):
        path = os.path.join(out_dir, f"{name}-{i:03d}.parquet")
        pq.write_table(table.take(idx), path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def staged():
    base = tempfile.mkdtemp(prefix="tillroll-stream-input-")
    landing = os.path.join(base, "all")
    os.makedirs(landing)
    _split_table(os.path.join(scale_dir("sf0.001"), "invoice_lines.parquet"), landing, "invoice_lines", 6)
    return landing


def test_waiting_files_are_one_batch(spark, staged):
    folder = tempfile.mkdtemp(prefix="tillroll-waiting-")
    os.makedirs(f"{folder}/invoice_lines.parquet")
    for f in os.listdir(staged):
        os.link(os.path.join(staged, f), f"{folder}/invoice_lines.parquet/{f}")
    got = jobs.stream_monthly_kpis(spark, folder).toPandas()
    assert_same_rows(got, jobs.monthly_kpis(spark, folder).toPandas())
    assert len(os.listdir(output_path(spark, "streams", "monthly_kpis", data_key(folder), "snapshots"))) == 1
