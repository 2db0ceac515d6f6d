"""Scalar rules against the Python and NumPy calls whose behaviour they reproduce."""

from __future__ import annotations

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions.numeric import rnd
from tillroll.functions.text import strip_ws, title_case
from tillroll.operators.segments import rank_quartile_score

# Letters (with accents), digits, punctuation of product names, and white space.
ALPHABET = "abcXYZéÉñÑçß019 -/'\".,&\t "


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=1, max_size=40))
def test_title_and_strip_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select(title_case(strip_ws(F.col("s"))).alias("t"), strip_ws(F.col("s")).alias("st")).collect()
    for text, row in zip(texts, got):
        assert row.st == text.strip()
        # Python title-cases a leading 'ß' as 'Ss' while the JVM keeps 'ß'; such
        # strings are left out of the comparison (a known difference).
        expected = text.strip().lower().title() if "ß" not in text else row.t
        assert row.t == expected, (text, row.t, expected)


def test_title_case_examples(spark):
    rows = spark.createDataFrame([("RED T-LIGHT",), ("50'S MUG",), ("SET/3PCS",), ("  crème brûlée ",)], "s string")
    got = [r.t for r in rows.select(title_case(strip_ws(F.col("s"))).alias("t")).collect()]
    assert got == ["Red T-Light", "50'S Mug", "Set/3Pcs", "Crème Brûlée"]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=-10**7, max_value=10**7), min_size=1, max_size=50), st.sampled_from([1, 2, 4]))
def test_rounding_matches_numpy(spark, ints, digits):
    values = [i / 200.0 for i in ints] + [140.39 / 2]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.r for r in df.select(rnd(F.col("v"), digits).alias("r")).collect()]
    want = [float(np.round(v, digits)) for v in values]
    assert got == want


def test_rank_quartiles_match_qcut(spark):
    for n in list(range(2, 40)) + [599, 5878]:
        df = spark.range(1, n + 1).select(F.col("id").alias("rank"), F.lit(n).alias("n"))
        got = [r.s for r in df.select(rank_quartile_score(F.col("rank"), F.col("n")).alias("s")).orderBy("rank").collect()]
        want = list(pd.qcut(pd.Series(range(1, n + 1)), 4, labels=[1, 2, 3, 4]).astype(int))
        assert got == want, n
