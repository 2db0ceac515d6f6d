"""Global ranks, running totals and exact quantiles without a single-partition window.

A window with no ``partitionBy`` moves every row into one task. That is fine
for months or countries, not for customers, products or line values. Here the
rows are range-partitioned and sorted on the full ordering key (tie-breaker
included, so a hot value cannot pile up in one partition), tagged with
``monotonically_increasing_id`` and checkpointed, which fixes each row's
partition and position. Per-partition counts or sums (one row per partition,
or per partition and group) then give each partition its offset, and the
rank or running total is offset + position within the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import cut_lineage

_POS_BITS = 33
_POS_MASK = (1 << _POS_BITS) - 1


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _tagged(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column]) -> DataFrame:
    ordered = df.orderBy(*_cols(group_cols), *_cols(order_cols))
    tagged = cut_lineage(ordered.withColumn("_seq", F.monotonically_increasing_id()))
    return tagged.withColumns(
        {
            "_part": F.shiftrightunsigned("_seq", _POS_BITS),
            "_pos": F.col("_seq").bitwiseAND(F.lit(_POS_MASK)),
        }
    )


def _block_join(rows: DataFrame, blocks: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    # blocks has one row per (partition, group) present: at most partitions + groups rows.
    keys = ["_part", *group_cols]
    renamed = blocks.select(*[F.col(k).alias(f"_b{k}") for k in keys], *[c for c in blocks.columns if c not in keys])
    cond = [rows[k].eqNullSafe(renamed[f"_b{k}"]) for k in keys]
    joined = rows.join(renamed, cond, "inner")
    return joined.drop(*[f"_b{k}" for k in keys])


def with_row_number(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    group_cols: Sequence[str] = (),
    name: str = "row_number",
) -> DataFrame:
    """Add 1-based ``name`` = row_number() over (partition by group_cols order by order_cols).

    ``order_cols`` must make the order total (end with a unique tie-breaker),
    otherwise equal rows get an arbitrary but consistent order.
    """
    g = list(group_cols)
    tagged = _tagged(df, g, order_cols)
    blocks = tagged.groupBy("_part", *g).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_start")
    )
    before = Window.partitionBy(*g).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = _block_join(tagged, blocks.drop("_n"), g)
    rank = F.col("_offset") + (F.col("_pos") - F.col("_start")) + F.lit(1)
    return joined.withColumn(name, rank.cast("bigint")).drop("_seq", "_part", "_pos", "_offset", "_start")


def with_running_total(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    value: str,
    group_cols: Sequence[str] = (),
    name: str = "running_total",
) -> DataFrame:
    """Add ``name`` = sum(value) over rows up to and including this one, in order.

    Exact when ``value`` is a decimal or integer column.
    """
    g = list(group_cols)
    tagged = _tagged(df, g, order_cols)
    blocks = tagged.groupBy("_part", *g).agg(F.sum(value).alias("_block_total"))
    before = Window.partitionBy(*g).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.sum("_block_total").over(before)).drop("_block_total")
    within = (
        Window.partitionBy("_part", *g)
        .orderBy("_pos")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = tagged.withColumn("_local", F.sum(value).over(within))
    joined = _block_join(local, blocks, g)
    total = F.coalesce(F.col("_offset"), F.lit(0).cast(joined.schema[value].dataType)) + F.col("_local")
    return joined.withColumn(name, total).drop("_seq", "_part", "_pos", "_offset", "_local")


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    interpolation: str = "linear",
    weight: str | None = None,
) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    A ``weight`` column tells how many times each row counts.

    With ``interpolation="nearest_rank"`` the answer is instead the value at
    1-based position ceil(p * n), always a value of the data.

    Returns one row per (group, p) with ``p`` and ``q``. The data is first
    reduced to (group, value, count) with a map-side-combined aggregate, so the
    cost follows the number of distinct values, and positions come from a
    distributed running count rather than from buffering values in one task.
    Groups without values are absent.
    """
    g = list(group_cols)
    counts = df.where(F.col(value).isNotNull()).groupBy(*g, value)
    counts = counts.agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_w"))
    cum = with_running_total(counts, [value], "_w", g, name="_cum")
    cum = cum.withColumn("_first", F.col("_cum") - F.col("_w"))
    totals = cum.groupBy(*g).agg(F.max("_cum").alias("_n"))
    prob_array = F.array(*[F.lit(float(p)) for p in probs])
    targets = totals.select(*g, "_n", F.explode(prob_array).alias("p"))
    if interpolation == "linear":
        targets = targets.withColumn("_h", (F.col("_n") - 1).cast("double") * F.col("p"))
    elif interpolation == "nearest_rank":
        nearest = F.greatest(F.ceil(F.col("_n").cast("double") * F.col("p")) - 1, F.lit(0))
        targets = targets.withColumn("_h", nearest.cast("double"))
    else:
        raise ValueError(f"unknown interpolation {interpolation!r}")
    targets = targets.withColumns(
        {"_lo": F.floor("_h").cast("bigint"), "_hi": F.ceil("_h").cast("bigint")}
    ).withColumn("_frac", F.col("_h") - F.col("_lo"))
    pairs = F.array(
        F.struct(F.lit(0).alias("side"), F.col("_lo").alias("k")),
        F.struct(F.lit(1).alias("side"), F.col("_hi").alias("k")),
    )
    sides = targets.select(
        *[F.col(c).alias(f"_s_{c}") for c in g], "p", "_frac", F.explode(pairs).alias("_t")
    ).select(*[f"_s_{c}" for c in g], "p", "_frac", "_t.side", "_t.k")
    # Two rows per (group, p): bounded by groups x probabilities, so the
    # ungrouped case broadcasts a handful of rows into a range join.
    cond = (F.col("_first") <= F.col("k")) & (F.col("k") < F.col("_cum"))
    for c in g:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_s_{c}"))
    hit = cum.join(F.broadcast(sides) if not g else sides, cond, "inner")
    picked = hit.select(*g, "p", "_frac", "side", F.col(value).cast("double").alias("_v"))
    out = picked.groupBy(*g, "p").agg(
        F.max(F.when(F.col("side") == 0, F.col("_v"))).alias("_lo_v"),
        F.max(F.when(F.col("side") == 1, F.col("_v"))).alias("_hi_v"),
        F.max("_frac").alias("_frac"),
    )
    q = F.col("_lo_v") + (F.col("_hi_v") - F.col("_lo_v")) * F.col("_frac")
    # groups x probabilities rows: stored once so every scalar lookup reads it cheaply.
    return cut_lineage(out.select(*g, "p", q.alias("q")))


def quantile_scalar(quantiles: DataFrame, p: float) -> Column:
    """The q of an ungrouped exact_quantiles() result for one p, as a scalar subquery."""
    return quantiles.where(F.col("p") == F.lit(float(p))).select("q").scalar()
