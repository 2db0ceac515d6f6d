"""A Merkle manifest of a dataset: one root digest, and for every document the proof that it belongs to it.

The documents of a language are the leaves of a tree, in order of their ids. Two nodes
that follow each other become one, the digest of both; a last single node becomes the
digest of itself. The roots of the languages, in order of their names, are the leaves of
one more tree. A document's proof lists the sibling of each node between it and the root.

Proofs come from pointer jumping. Each node starts with its own sibling and a pointer to its
parent. A self-join then appends to each node what the node it points to has, which
doubles the distance of all pointers, until every leaf reaches the root. Only nodes whose
level is a multiple of the distance are still needed, so the tables shrink fast.

Null ids and languages are values of their own. Rows with the same id are leaves of their
own, ordered by their digests. A tree without leaves has no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.operators.ordering import with_row_number
from tillroll.plans.store import store_table

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: A task joins the nodes of so many levels at a time, over a block of 2 ** BLOCK_LEVELS of them.
BLOCK_LEVELS = 10
#: A sibling takes 33 bytes in a proof: its side and its digest. A node without one has a single byte.
LEFT, RIGHT, ALONE = b"L", b"R", b"-"

_NODES = "tree string, level int, place long, digest string, siblings binary"


def record_digest(fields: Sequence[str | Column] = FIELDS) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _climb(block: pd.DataFrame) -> pd.DataFrame:
    """Every node of a block with its sibling, and the nodes above it. The top node has no sibling yet."""
    tree, level, place = block["tree"].iloc[0], int(block["level"].iloc[0]), int(block["place"].min())
    nodes, found = list(block.sort_values("place")["digest"]), []
    # The root of a small tree is the top; a block of a larger one ends in a single node of the next round.
    for _ in range(int(block["levels"].iloc[0])):
        for i, node in enumerate(nodes):
            other = nodes[i ^ 1] if i ^ 1 < len(nodes) else None
            side = ALONE if other is None else (LEFT if i % 2 else RIGHT) + bytes.fromhex(other)
            found.append((tree, level, place + i, node, side))
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        level, place = level + 1, place // 2
    return pd.DataFrame([*found, (tree, level, place, nodes[0], None)], columns=["tree", "level", "place", "digest", "siblings"])


def _trees(leaves: DataFrame, sizes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes below the roots with their siblings, and the roots, of trees given as (tree, place, digest)."""
    spark = leaves.sparkSession
    depth = F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
    sizes = sizes.select(F.col("tree").alias("_tree"), depth.alias("_depth"))
    deepest = sizes.agg(F.max("_depth")).first()[0] or 0
    top = leaves.select("tree", F.lit(0).alias("level"), "place", "digest")
    nodes = roots = None
    for level in range(0, max(deepest, 1), BLOCK_LEVELS):
        levels = F.least(F.lit(BLOCK_LEVELS), F.col("_depth") - level)
        below = top.join(sizes, F.col("tree").eqNullSafe(F.col("_tree"))).withColumn("levels", levels).drop("_tree", "_depth")
        block = F.shiftright("place", BLOCK_LEVELS).alias("block")
        made = store_table(spark, below.groupBy("tree", block).applyInPandas(_climb, _NODES), "tree_nodes")
        made = made.join(sizes, F.col("tree").eqNullSafe(F.col("_tree")))
        done = made.where("siblings is null and level = _depth").select("tree", F.col("digest").alias("root"))
        top = made.where("siblings is null and level < _depth").select("tree", "level", "place", "digest")
        made = made.where("siblings is not null").select("tree", "level", "place", "siblings")
        nodes, roots = (made, done) if nodes is None else (nodes.union(made), roots.union(done))
    return _jump(nodes, deepest), roots


def _jump(nodes: DataFrame, deepest: int) -> DataFrame:
    """(tree, place, siblings) of the leaves, with the siblings of all nodes between a leaf and its root."""
    reach = 1
    while reach < deepest:
        far = nodes.where(F.col("level") % (2 * reach) == reach).select(
            F.col("tree").alias("_tree"), F.col("level").alias("_level"), F.col("place").alias("_place"), F.col("siblings").alias("_more")
        )
        parent = (F.col("_level") == F.col("level") + reach) & (F.col("_place") == F.shiftright("place", reach))
        near = nodes.where(F.col("level") % (2 * reach) == 0)
        joined = near.join(far, F.col("tree").eqNullSafe(F.col("_tree")) & parent, "left")
        siblings = F.concat("siblings", F.coalesce("_more", F.lit(b"")))
        nodes = store_table(nodes.sparkSession, joined.select("tree", "level", "place", siblings.alias("siblings")), "tree_proofs")
        reach *= 2
    return nodes.where("level = 0").drop("level")


def prove(leaves: DataFrame, tree: str = "lang", order: Sequence[str] = ("doc_id", "leaf")) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that have their digest in ``leaf``."""
    spark = leaves.sparkSession
    placed = store_table(spark, with_row_number(leaves, list(order), [tree], "_number"), "tree_leaves")
    rows = placed.select(F.col(tree).cast("string").alias("tree"), (F.col("_number") - 1).alias("place"), F.col("leaf").alias("digest"))
    sizes = store_table(spark, rows.groupBy("tree").agg(F.count("*").alias("size")), "tree_sizes")
    inner, subroots = _trees(rows, sizes)
    subroots = with_row_number(subroots, [F.asc_nulls_first("tree")], (), "_number")
    tops = subroots.select(F.lit("").alias("tree"), (F.col("_number") - 1).alias("place"), F.col("root").alias("digest"))
    outer, root = _trees(tops, tops.groupBy("tree").agg(F.count("*").alias("size")))
    above = subroots.join(outer.select((F.col("place") + 1).alias("_number"), "siblings"), "_number", "left")
    above = above.select(
        F.col("tree").alias("_top"), F.col("root").alias("subroot"), root.select("root").scalar().alias("root"), F.col("siblings").alias("_above")
    )
    above = store_table(spark, above, "tree_tops")
    inner = inner.toDF("_tree", "_place", "_siblings")
    own = F.col(tree).cast("string")
    proven = placed.join(inner, own.eqNullSafe(F.col("_tree")) & (F.col("_number") == F.col("_place") + 1), "left")
    proven = proven.join(above, own.eqNullSafe(F.col("_top")))
    proof = F.concat(F.coalesce("_siblings", F.lit(b"")), F.coalesce("_above", F.lit(b"")))
    return proven.select(*[F.col(f"`{c}`") for c in leaves.columns], "subroot", "root", proof.alias("proof"))


def steps(proof: bytes) -> Iterator[tuple[bytes, str]]:
    """(side, digest) of each sibling of a proof; the digest is empty where there is none."""
    at = 0
    while at < len(proof):
        side = proof[at : at + 1]
        end = at + (1 if side == ALONE else 33)
        yield side, proof[at + 1 : end].hex()
        at = end


@F.pandas_udf(StringType())
def proof_digest(proofs: pd.Series) -> pd.Series:
    """One digest of all siblings of a proof, from the leaf to the root."""
    return proofs.map(lambda proof: digest(*(other for _, other in steps(proof))))


@F.pandas_udf(StringType())
def fold(leaves: pd.Series, proofs: pd.Series) -> pd.Series:
    """The root that a leaf and its proof lead to. It is the manifest's root only if the row is unchanged."""

    def root(node: str, proof: bytes) -> str:
        for side, other in steps(proof):
            node = digest(other, node) if side == LEFT else digest(node, other)
        return node

    return pd.Series([root(*pair) for pair in zip(leaves, proofs)], dtype=object)
