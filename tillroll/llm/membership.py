"""A small filter that keeps most rows without a partner out of a join's shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter has this many bits, 1 MB, whatever the size of the tables.
FILTER_BITS = 1 << 23


def free_name(rows: DataFrame, name: str) -> str:
    """A column name that the rows don't have yet."""
    taken = {c.lower() for c in rows.columns}
    while name in taken:
        name = f"_{name}"
    return name


def split_by_members(rows: DataFrame, key: str, members: DataFrame, member_key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` may be among the members' keys, and the rows whose key surely is not.

    Each member sets one bit, chosen by a hash of its key, and a row is a likely member
    when its bit is set. The more members there are, the more other rows are likely ones
    too, so a join must follow. Rows without a key are never members.
    """

    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(F.col(column)), F.lit(FILTER_BITS)) + 1

    part, set_bits = free_name(rows, "_part"), free_name(rows, "_bits")
    bits = members.select(place(member_key).alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias(part))
    bits = bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias(set_bits))
    at = F.bitmap_bit_position(place(key))
    byte = F.conv(F.hex(F.substring(set_bits, F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = byte.bitwiseAND(F.call_function("shiftleft", F.lit(1), (at % 8).cast("int"))) > 0
    is_set = F.coalesce(is_set & F.col(key).isNotNull(), F.lit(False))
    placed = rows.withColumn(part, F.bitmap_bucket_number(place(key))).join(F.broadcast(bits), part, "left")
    columns = [F.col(f"`{c}`") for c in rows.columns]
    return placed.where(is_set).select(*columns), placed.where(~is_set).select(*columns)


def likely_members(rows: DataFrame, key: str, members: DataFrame, member_key: str) -> DataFrame:
    """The rows that may find a partner among the members; none that has one is lost."""
    return split_by_members(rows, key, members, member_key)[0]
