"""Cleaning long histories: whole invoices stay together, and each text is cleaned once."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from tillroll import schema as S
from tillroll.operators import clean as C


@pytest.fixture()
def raw(spark):
    """Lines made up for these tests: 40 invoices of 5 products, each line twice, with odd and missing texts."""
    texts = [" RED T-LIGHT 50'S ", "", None, "??", "ÉTUI\tBLEU"]
    rows = [
        (f"{500 + i}", f"{j}A", text, j + 1, f"1/{1 + i % 28}/2021 7:16", 0.5, None if i % 3 else " 12.0", None if i % 7 else "EIRE")
        for i in range(40)
        for j, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows + rows, S.RAW_SCHEMA)


def test_lines_of_an_invoice_stay_together(raw):
    lines = C.clean_lines(raw).withColumn("part", F.spark_partition_id())
    found = lines.groupBy("invoice").agg(F.count("*").alias("lines"), F.count_distinct("part").alias("parts")).collect()
    assert len(found) == 40 and {(row.lines, row.parts) for row in found} == {(4, 1)}


def test_looked_up_texts_equal_texts_cleaned_line_by_line(raw):
    texts = C.cleaned_texts(raw)
    assert texts.count() == 5
    assert_same_rows(C.clean_lines(raw, texts=texts).toPandas(), C.clean_lines(raw).toPandas())


def test_too_many_texts_are_not_looked_up(raw):
    assert C.cleaned_texts(raw, most=4) is None
    assert C.cleaned_texts(raw, most=5) is not None


def test_more_lines_are_dealt_to_more_tasks(raw):
    assert C.clean_lines(raw, lines=20 * C.LINES_PER_TASK).rdd.getNumPartitions() == 20
    assert_same_rows(C.clean_lines(raw, lines=20 * C.LINES_PER_TASK).toPandas(), C.clean_lines(raw).toPandas())
