"""Cheap estimates for very large data: distinct counts, quantiles and top products.

All three are single-pass aggregates with mergeable, bounded-size partial
states (HyperLogLog, KLL and Greenwald-Khanna sketches, per-key sums
that Spark's hash aggregation spills to disk), so executor memory does not
grow with the history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numeric import money

QUANTILE_PROBS = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]


def approx_distinct_monthly(sales: DataFrame, lg_registers: int = 14) -> DataFrame:
    """Estimated distinct customers and orders per month of dated sales, from HyperLogLog sketches.

    A sketch lists the hashes of up to some thousand values, so small months are counted nearly
    exactly. With 2 ** 14 registers the standard error of large ones is 0.8%.
    """
    dated = sales.where(F.col("invoicedate").isNotNull())
    return dated.groupBy("year", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_registers)).cast("double").alias("est_customers"),
        F.hll_sketch_estimate(F.hll_sketch_agg("invoice", lg_registers)).cast("double").alias("est_orders"),
    )


def approx_quantiles(sales: DataFrame, probs: Sequence[float] = QUANTILE_PROBS, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantiles of line revenue; rank error at most n / accuracy.

    Each answer is a value that occurs in the data.
    """
    probs = [float(p) for p in probs]
    agg = sales.agg(
        F.percentile_approx(F.col("revenue").cast("double"), F.array(*[F.lit(p) for p in probs]), accuracy).alias("_q")
    )
    return agg.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias("revenue"))).alias("_z")
    ).select(F.col("_z.p").alias("p"), F.col("_z.revenue").alias("revenue"))


def sketched_quantiles(sales: DataFrame, probs: Sequence[float] = QUANTILE_PROBS, k: int = 16_384) -> DataFrame:
    """Line-revenue quantiles in one pass, from mergeable KLL sketches of bounded size.

    Each task sketches its rows. The sketches are merged in two levels, first in groups as many
    as a group has members, so no task merges more than about the square root of their number.
    With this ``k`` the rank error is about 0.0002 of the rows. Each answer is a value of the data.
    """
    values = sales.select(F.col("revenue").cast("double").alias("revenue"), F.spark_partition_id().alias("part"))
    parts = values.groupBy("part").agg(F.kll_sketch_agg_double("revenue", k).alias("sketch"))
    groups = F.floor(F.sqrt(F.col("part"))).cast("int")
    merged = parts.groupBy(groups.alias("group")).agg(F.kll_merge_agg_double("sketch", k).alias("sketch"))
    total = merged.agg(F.kll_merge_agg_double("sketch", k).alias("sketch")).where(F.kll_sketch_get_n_double("sketch") > 0)
    answers = [F.struct(F.lit(float(p)).alias("p"), F.kll_sketch_get_quantile_double("sketch", F.lit(float(p))).alias("revenue")) for p in probs]
    return total.select(F.inline(F.array(*answers)))


def top_products_bounded(sales: DataFrame, k: int = 20, floor_share: float = 0.005) -> DataFrame:
    """Descriptions with the most sales revenue, at most k, none below ``floor_share`` of the total.

    The per-description sums are a distributed hash aggregation whose state
    is spread over reducers and spilled when large; the top k is taken with a
    per-partition bounded heap (TakeOrderedAndProject). The sums are exact,
    so the estimate error is 0.
    """
    per = sales.groupBy("description").agg(F.sum("revenue").alias("_rev"))
    total = per.select(F.sum("_rev")).scalar()
    top = per.orderBy(F.desc("_rev"), F.asc("description")).limit(k)
    kept = top.where(money(F.col("_rev")) >= F.lit(floor_share) * money(total))
    return kept.select("description", money(F.col("_rev")).alias("est_revenue"))
