"""Groups of near-duplicate documents, by MinHash bands, odd sketches and exact sets.

1. Every document becomes a set of word shingles, of which 192 MinHash samples are kept.
   Documents with the same set are one class, and only its first member goes on.
2. Documents that agree in a band of samples meet in a bucket. Each is compared with the
   bucket's first document through odd sketches: parity bitmaps of the samples, whose XOR
   shows how much two sets differ. Those that are not close to it are compared with one
   another as well, since two near-duplicates may both be unlike the first document.
   Documents that are far apart met by chance. The others form clusters.
3. Links are confirmed on full sets. In a cluster too large for one task, each document is
   first compared with the most similar first document of its buckets alone, which joins
   most of them. What is still apart is compared in blocks, two to a task: all documents
   outside the largest group with each other and with that group, never that group with itself.

A pair with a similarity of 0.8 misses all 32 bands with a chance of 6 in 100,000.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.membership import free_name, likely_members, split_by_members
from tillroll.llm.words import in_slices, lower_words, shingle_hashes, word_hashes
from tillroll.plans.store import store_table

SHINGLE_WORDS = 2
#: Documents are linked when their sets share at least this percentage of their union.
MIN_PERCENT = 80
BANDS, BAND_ROWS = 32, 6
SKETCH_LONGS = 8
#: Estimated similarity below which two documents of a bucket count as met by chance.
CLUSTER_SIMILARITY = 0.5
#: How far the estimate of a pair that is compared directly may lie below the similarity of links.
LINK_MARGIN = 0.15
#: Allowance for the error of estimates where one similarity is inferred from two others.
SKETCH_ERROR = 0.1
#: Members of buckets compared by one task: two blocks of at most about this many.
BUCKET_ROWS = 8_000
#: Text compared by one task: two blocks of at most about this many bytes.
BLOCK_BYTES = 1_000_000

_SAMPLES = BANDS * BAND_ROWS
_random = np.random.default_rng(20210104)
_FACTORS = (_random.integers(0, 1 << 32, _SAMPLES, dtype=np.uint32) | np.uint32(1))[:, None]
_SHIFTS = _random.integers(0, 1 << 32, _SAMPLES, dtype=np.uint32)[:, None]
_POSITIONS = _random.integers(0, 1 << 64, _SAMPLES, dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
SIGNATURE = "n_shingles long, set_id binary, bands array<long>, sketch array<long>"


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct shingle hashes of a text; empty without words."""
    return np.unique(shingle_hashes(word_hashes(lower_words(text)), size))


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of the hash functions over a non-empty set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    parts = (values[i : i + 2048] for i in range(0, len(values), 2048))
    return reduce(np.minimum, ((_FACTORS * part + _SHIFTS).min(axis=1) for part in parts))


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Fold the samples into a bitmap: each flips one bit, so that equal samples of two sets cancel in the XOR."""
    bits = 64 * SKETCH_LONGS
    at = ((samples.astype(np.uint64) + _POSITIONS) * _ODD) >> np.uint64(64 - bits.bit_length() + 1)
    odd = (np.bincount(at.astype(np.int64), minlength=bits) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64)


def band_keys(samples: np.ndarray) -> np.ndarray:
    rows = samples.reshape(BANDS, BAND_ROWS)
    return np.array([xxhash.xxh3_64_intdigest(r.tobytes(), seed=i) for i, r in enumerate(rows)], np.uint64).view(np.int64)


def sketch_similarity(a: Column, b: Column) -> Column:
    """Similarity of two sets estimated from the number of bits in which their odd sketches differ."""
    bits = 64 * SKETCH_LONGS
    differ = F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda t, x: t + x)
    left = F.greatest(F.lit(1.0) - 2.0 * differ / bits, F.lit(1.0 / bits))
    return 1.0 + F.log(left) * (bits / (4.0 * _SAMPLES))


def signatures(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Struct of set size, a digest of the set, band keys and odd sketch; null bands without words."""

    @F.pandas_udf(SIGNATURE)
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in in_slices(batches):
            rows = []
            for text in texts:
                found = shingle_set(text, size)
                if len(found):
                    samples = minhash(found)
                    digest = xxhash.xxh3_128_digest(found.tobytes())
                    rows.append((len(found), digest, band_keys(samples), odd_sketch(samples)))
                else:
                    rows.append((0, None, None, None))
            yield pd.DataFrame(rows, columns=["n_shingles", "set_id", "bands", "sketch"])

    return sign.asNondeterministic()(text)


def linked_members(docs: np.ndarray, sketches: np.ndarray, percent: int) -> list[tuple[int, int, float]]:
    """Rows (first, doc, similarity) that join the members of one bucket which may be linked.

    Each document in turn is compared with all later ones. Those that are almost equal to it need
    no turn of their own, since whatever is linked with them is similar to it too. Of the pairs
    found, those that join two groups are returned, and each document's most similar one.
    """
    similar = percent / 100 - LINK_MARGIN
    settled = similar + 1 - percent / 100 + SKETCH_ERROR
    order = np.argsort(docs)
    docs, sketches = docs[order], sketches[order]
    group, waiting = np.arange(len(docs)), np.ones(len(docs), bool)
    best, nearest = np.zeros(len(docs)), np.zeros(len(docs), np.int64)
    found = []
    for i in range(len(docs) - 1):
        if not waiting[i]:
            continue
        later = i + 1 + np.flatnonzero(waiting[i + 1 :])
        differ = np.bitwise_count(sketches[later] ^ sketches[i]).sum(axis=1, dtype=np.int64)
        bits = 64 * SKETCH_LONGS
        similarity = 1 + np.log(np.maximum(1 - 2 * differ / bits, 1 / bits)) * (bits / (4 * _SAMPLES))
        near = similarity >= similar
        if not near.any():
            continue
        later, similarity = later[near], similarity[near]
        waiting[later[similarity >= settled]] = False
        closer = similarity > best[later]
        best[later[closer]], nearest[later[closer]] = similarity[closer], i
        for j, value in zip(later.tolist(), similarity.tolist()):
            if group[j] != group[i]:
                found.append((int(docs[i]), int(docs[j]), value))
                group[group == group[j]] = group[i]
    known = np.flatnonzero(best)
    return found + list(zip(docs[nearest[known]].tolist(), docs[known].tolist(), best[known].tolist()))


def _pairs_behind_first(left: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Rows (first, doc, similarity) among the members (band, doc) that their bucket's first document left open.

    Small buckets share a task. Those of more than BUCKET_ROWS members are cut into blocks,
    and every two blocks meet in a task.
    """
    sizes = left.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    sizes = store_table(left.sparkSession, sizes, "open-buckets")
    n_tasks = (sizes.agg(F.sum("n")).first()[0] or 0) // BUCKET_ROWS + 1
    n_blocks = F.floor((F.col("n") - 1) / BUCKET_ROWS).cast("int") + 1
    placed = left.join(sizes, "band").select(
        "band",
        "doc",
        F.when(n_blocks > 1, F.col("band")).otherwise(F.pmod(F.xxhash64("band"), F.lit(n_tasks))).alias("part"),
        F.pmod(F.xxhash64("doc"), n_blocks).cast("int").alias("block"),
        n_blocks.alias("n_blocks"),
    )
    # Two blocks hold all pairs of their members, so a block is paired with itself only when it is alone.
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other")
    paired = placed.select("*", other).where("block != other or n_blocks = 1").join(sketches, "doc")
    paired = paired.select(
        "part", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "band", "doc", "sketch"
    )

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        order = np.argsort(rows.band.to_numpy(), kind="stable")
        bands, docs = rows.band.to_numpy()[order], rows.doc.to_numpy()[order]
        sketches = np.stack(rows.sketch.to_numpy())[order].view(np.uint64)
        starts = np.flatnonzero(np.diff(bands)) + 1
        found = set()
        for a, b in zip([0, *starts.tolist()], [*starts.tolist(), len(bands)]):
            found.update(linked_members(docs[a:b], sketches[a:b], percent))
        return pd.DataFrame(list(found), columns=["first", "doc", "similarity"]).astype(
            {"first": "int64", "doc": "int64", "similarity": "float64"}
        )

    return paired.groupBy("part", "low", "high").applyInPandas(link, "first long, doc long, similarity double")


def _near_pairs(classes: DataFrame, percent: int) -> DataFrame:
    """Rows (first, doc, similarity) of classes that may be linked, from buckets and odd sketches."""
    spark = classes.sparkSession
    buckets = classes.select("doc", F.explode("bands").alias("band"))
    first = buckets.groupBy("band").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    members = buckets.join(first.select("band", "first"), "band").where("doc != first").select("band", "first", "doc")
    members = store_table(spark, members, "bucket-members")
    sketches = classes.select("doc", "sketch")
    compared = members.select("first", "doc").distinct().join(sketches, "doc")
    compared = compared.join(sketches.toDF("first", "first_sketch"), "first")
    similarity = sketch_similarity(F.col("sketch"), F.col("first_sketch")).alias("similarity")
    near = compared.select("first", "doc", similarity).where(F.col("similarity") >= CLUSTER_SIMILARITY)
    near = store_table(spark, near, "first-pairs")

    settled = near.where(F.col("similarity") >= CLUSTER_SIMILARITY + 1 - percent / 100 + SKETCH_ERROR)
    left = members.join(settled, ["first", "doc"], "left_anti").select("band", "doc")
    return near.union(_pairs_behind_first(left, sketches, percent))


def are_linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _links_to_nearest(near: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) of documents with the most similar first document of their buckets."""
    nearest = near.groupBy("doc").agg(F.max_by("first", F.struct("similarity", -F.col("first"))).alias("first"))
    both = nearest.join(texts, "doc").join(texts.toDF("first", "first_text"), "first")

    @F.pandas_udf("boolean")
    def linked(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        before, known = None, shingle_set(None, size)
        for own, firsts in batches:
            found = []
            for text, first in zip(own, firsts):
                # The rows of one first document mostly follow one another.
                if first != before:
                    before, known = first, shingle_set(first, size)
                found.append(are_linked(shingle_set(text, size), known, percent))
            yield pd.Series(found, dtype=bool)

    return both.where(linked.asNondeterministic()("text", "first_text")).select(F.col("first").alias("a"), F.col("doc").alias("b"))


def link_block(
    ids: np.ndarray, texts: list[str], sides: np.ndarray, joined: np.ndarray, size: int, percent: int
) -> list[tuple[int, int]]:
    """Confirmed links between two blocks (sides 0 and 1), or within one, that join different groups.

    A document is compared with all others in one step, by marking its shingles in the
    concatenated sets. Links inside groups that are already joined, at first those with equal
    values in ``joined``, add nothing and are left out.
    """
    sets = [shingle_set(t, size) for t in texts]
    lengths = np.array([len(s) for s in sets])
    starts = np.cumsum(lengths) - lengths
    shingles = np.unique(np.concatenate(sets), return_inverse=True)[1]
    group = np.unique(joined, return_inverse=True)[1]
    marked = np.zeros(shingles.max() + 1, bool)
    links = []
    within = sides.min() == sides.max()
    for i in range(len(ids)):
        if not within and sides[i]:
            continue
        others = group != group[i]
        others &= (np.arange(len(ids)) > i) if within else (sides == 1)
        if not others.any():
            continue
        own = shingles[starts[i] : starts[i] + lengths[i]]
        marked[own] = True
        shared = np.add.reduceat(marked[shingles], starts, dtype=np.int64)
        marked[own] = False
        for j in np.flatnonzero(others & (100 * shared >= percent * (lengths + lengths[i] - shared))):
            if group[j] != group[i]:
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def _blocks(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Place the members (component, doc, n_bytes) of clusters that are not yet one group in blocks.

    Documents outside the largest group get the first blocks, numbered below ``n_open``. A
    cluster that fits in one block gets one.
    """
    known = groups.select(F.col("node").alias("doc"), F.col("component").alias("joined"))
    members = members.join(known, "doc", "left").withColumn("joined", F.coalesce("joined", "doc"))
    sizes = members.groupBy("component", "joined").agg(F.sum("n_bytes").alias("bytes"))
    plan = sizes.groupBy("component").agg(
        F.max_by("joined", F.struct("bytes", "joined")).alias("largest"),
        F.max("bytes").alias("largest_bytes"),
        F.sum("bytes").alias("bytes"),
        F.count("*").alias("n_groups"),
    )

    def blocks(size: Column) -> Column:
        return F.floor(size / F.lit(BLOCK_BYTES)).cast("int") + 1

    plan = plan.where("n_groups > 1").select(
        "component",
        "largest",
        blocks(F.col("bytes") - F.col("largest_bytes")).alias("n_open"),
        F.when(F.col("bytes") > BLOCK_BYTES, blocks(F.col("largest_bytes"))).otherwise(0).alias("n_largest"),
    )
    within = F.xxhash64("doc")
    settled = (F.col("joined") == F.col("largest")) & (F.col("n_largest") > 0)
    block = F.when(settled, F.col("n_open") + F.pmod(within, F.greatest("n_largest", F.lit(1)))).otherwise(F.pmod(within, "n_open"))
    others = F.when(settled, F.col("n_open")).otherwise(F.col("n_open") + F.col("n_largest"))
    return members.join(plan, "component").select(
        "component", "doc", "joined", block.cast("int").alias("block"), others.alias("n_others")
    )


def _links_in_blocks(placed: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) between different groups of each cluster."""
    paired = placed.join(texts, "doc").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_others") - 1)))
    paired = paired.select(
        "component",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        (F.col("block") > F.col("other")).cast("int").alias("side"),
        "doc",
        "joined",
        "text",
    )

    def link(block: pd.DataFrame) -> pd.DataFrame:
        ids, sides, joined = (block[c].to_numpy() for c in ("doc", "side", "joined"))
        found = link_block(ids, block.text.tolist(), sides, joined, size, percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return paired.groupBy("component", "low", "high").applyInPandas(link, "a long, b long")


def _links(docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that join all classes of documents (doc, text) which are near-duplicates of one another."""
    spark = docs.sparkSession
    near = store_table(spark, _near_pairs(classes, percent), "near-pairs")
    clusters = connected_components(near, "first", "doc").withColumnRenamed("node", "doc")
    texts = likely_members(docs, "doc", clusters, "doc").where("text is not null")
    members = clusters.join(classes, "doc").groupBy("component", "doc").agg(F.sum("n_bytes").alias("n_bytes"))
    members = store_table(spark, members, "cluster-members")

    large = members.groupBy("component").agg(F.sum("n_bytes").alias("bytes")).where(F.col("bytes") > BLOCK_BYTES)
    crowded = members.join(large, "component", "left_semi").select("doc")
    crowded = store_table(spark, near.join(crowded, "doc", "left_semi"), "crowded-pairs")
    nearest = store_table(spark, _links_to_nearest(crowded, texts, size, percent), "nearest-links")
    placed = _blocks(members, connected_components(nearest))
    return nearest.union(_links_in_blocks(placed, texts, size, percent))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = SHINGLE_WORDS,
    percent: int = MIN_PERCENT,
) -> DataFrame:
    """Per row: id, size of its shingle set, the group it belongs to and whether it is kept.

    The group is named after its smallest id, and that document is kept. Documents without
    words are linked with nothing. A row without an id has no group and is kept. Rows that
    repeat an id are one document as to groups, and all rows of a kept id are kept.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    signed = texts.select("doc", F.octet_length("text").alias("n_bytes"), signatures(F.col("text"), size).alias("s"))
    signed = store_table(spark, signed.select("doc", "n_bytes", "s.*"), "signatures")
    known = signed.where("doc is not null and set_id is not null")
    sets = known.groupBy("set_id").agg(F.min("doc").alias("doc"))
    classes = known.join(sets, ["set_id", "doc"]).dropDuplicates(["set_id"]).select("doc", "n_bytes", "bands", "sketch")

    links = _links(texts, classes, size, percent)
    copies = known.join(sets.withColumnRenamed("doc", "first"), "set_id").where("doc != first")
    links = links.union(copies.select("first", "doc"))
    groups = connected_components(links)

    joined = signed.join(groups, signed.doc == groups.node, "left")
    group = F.coalesce("component", "doc")
    return joined.select(
        F.col("doc").alias(id_col),
        "n_shingles",
        group.alias("component_id"),
        F.coalesce(F.col("doc") == group, F.lit(True)).alias("kept"),
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5) -> DataFrame:
    """The documents that ``near_duplicates`` keeps, with all their columns as they are."""
    found = near_duplicates(docs, id_col, text_col, size)
    copy = free_name(docs, "_dropped")
    dropped = found.where("not kept").select(F.col(id_col).alias(copy)).distinct()
    dropped = store_table(docs.sparkSession, dropped, "dropped-copies")
    likely, others = split_by_members(docs, id_col, dropped, copy)
    return others.union(likely.join(dropped, F.col(id_col) == F.col(copy), "left_anti"))
