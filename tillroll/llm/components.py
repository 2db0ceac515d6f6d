"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.store import store_table


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Rows (node, component) for every node of an edge, ``component`` the smallest node it is linked to.

    Each round links the neighbours of a node to its smallest neighbour, first the larger
    ones and then the smaller, until every component is a star around its smallest node.
    Long chains shrink by about half a round. Rounds are stored, so that a lost executor
    costs one round at most; nothing but the number and a checksum of the edges reaches
    the driver. Rows with a null and loops are ignored.
    """
    spark = edges.sparkSession
    low, high = F.least(a, b).alias("low"), F.greatest(a, b).alias("high")
    state = edges.where(F.col(a) != F.col(b)).select(high, low).distinct()
    before = None
    while True:
        state = store_table(spark, state, "components")
        now = state.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return state.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                state.select("low", "low").distinct()
            )
        before = now
        both = state.union(state.select("low", "high")).toDF("node", "other")
        nearest = both.groupBy("node").agg(F.min("other").alias("least"))
        nearest = nearest.select("node", F.least("node", "least").alias("least"))
        large = both.join(nearest, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        large = large.distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        state = small.union(least.select("high", F.col("least").alias("low"))).distinct()
