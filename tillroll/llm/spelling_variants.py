"""Words that differ in one letter, and the form that most writers use.

Every word is a path in a trie of the words and in a trie of the reversed words. The nodes
of both are numbered. A word without its letter at some position is then a pair of numbers:
the node before the letter and the reversed node after it. Two words with the same pair
differ in that letter alone, and a word that is whole at that pair lacks the letter. So
plain joins of integers find all neighbours, and only them.

Nodes that a single word passes can't be in two pairs and get no number, which leaves few
rows. A pair has no more words than there are letters.

A word is a maximal run of letters, A-Z lower-cased. Null texts have none. Other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import count

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordering import with_row_number
from tillroll.plans.store import store_table

LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 5
MIN_COUNT = 3
#: A word's form is at least so many times as frequent.
FORM_RATIO = 2
#: A task passes its counts on when it holds so many words.
COUNTED_WORDS = 50_000
#: Nodes up to this depth are numbered by their letters. Words that share more letters are in the same partition.
SHALLOW = 2


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n) over all texts."""
    letters = re.compile(LETTERS)

    def table(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(letters.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > COUNTED_WORDS:
                    yield table(counts)
                    counts = Counter()
        yield table(counts)

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(partial, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _shared(a: str, b: str) -> int:
    """Letters that two words have in common from the start."""
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def _shallow(word: str) -> list[int]:
    """Numbers of the root and the first nodes of a word, the same in every partition."""
    path = [0]
    for letter in word[:SHALLOW]:
        path.append(path[-1] << 21 | ord(letter) + 1)
    return path


def trie_nodes(words: DataFrame, spelled: Column) -> DataFrame:
    """(rank, nodes): the numbers of the nodes on a word's path that other words may share, root first."""
    # Words in order pass a trie depth first: a word leaves the path of the one before where they part.
    start = F.substring("spelled", 1, SHALLOW + 1)
    ordered = words.select("rank", spelled.alias("spelled")).repartition(start).sortWithinPartitions("spelled")

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fresh = count((TaskContext.get().partitionId() + 1) << 44)
        rows = (row for batch in batches for row in zip(batch["rank"], batch["spelled"]))
        row, path, done = next(rows, None), [], []
        while row:
            (rank, word), row = row, next(rows, None)
            shared = _shared(word, row[1]) if row else 0
            path = _shallow(word) + path[SHALLOW + 1 :]
            path += [next(fresh) for _ in range(shared + 1 - len(path))]
            done.append((rank, path))
            path = path[: shared + 1]
            if len(done) == 10_000 or not row:
                yield pd.DataFrame(done, columns=["rank", "nodes"])
                done = []

    return ordered.mapInPandas(number, "rank long, nodes array<long>")


def _pairs(paths: DataFrame, skipped: int) -> DataFrame:
    """(before, after, rank, first) for every position at which ``skipped`` letters, 0 or 1, are left out.

    ``first`` is false inside a run of equal letters, where leaving out one or the other gives the same word.
    """
    rest = F.col("letters") - skipped
    low, high = F.greatest(F.lit(0), rest - F.size("back") + 1), F.least(rest, F.size("ahead") - 1)
    at = F.explode(F.when(low <= high, F.sequence(low, high)))
    placed = paths.select("*", rest.alias("rest"), at.alias("at"))
    first = (F.col("at") == 0) | (F.substring("word", F.col("at"), F.lit(1)) != F.substring("word", F.col("at") + 1, F.lit(1)))
    return placed.select(
        F.get("ahead", F.col("at")).alias("before"), F.get("back", F.col("rest") - F.col("at")).alias("after"), "rank", first.alias("first")
    )


def near_words(words: DataFrame) -> DataFrame:
    """(rank, n_near, best) of the words with neighbours, ``best`` being the lowest rank among them.

    ``words`` has a unique ``rank`` and a distinct ``word`` per row.
    """
    spark = words.sparkSession
    ahead = store_table(spark, trie_nodes(words, F.col("word")), "word_starts").withColumnRenamed("nodes", "ahead")
    back = store_table(spark, trie_nodes(words, F.reverse("word")), "word_ends").withColumnRenamed("nodes", "back")
    paths = words.select("rank", "word", F.char_length("word").alias("letters")).join(ahead, "rank").join(back, "rank")
    whole = _pairs(paths, 0).select("before", "after", F.col("rank").alias("whole"), F.lit(None).alias("lacking"))
    lacking = _pairs(paths, 1).select("before", "after", F.lit(None).alias("whole"), F.struct("rank", "first").alias("lacking"))
    met = whole.union(lacking).groupBy("before", "after").agg(
        F.max("whole").alias("whole"), F.array_sort(F.collect_list("lacking")).alias("lacking")
    )
    met = met.where(F.size("lacking") + F.col("whole").isNotNull().cast("int") > 1)
    longer = F.filter("lacking", lambda w: w["first"])

    def others(w: Column) -> Column:
        inserted = F.when(w["first"], F.col("whole"))
        best = F.when(F.get("lacking", F.lit(0))["rank"] == w["rank"], F.get("lacking", F.lit(1))["rank"]).otherwise(F.get("lacking", F.lit(0))["rank"])
        number = F.size("lacking") - 1 + inserted.isNotNull().cast("int")
        return F.struct(w["rank"].alias("rank"), number.alias("near"), F.least(best, inserted).alias("best"))

    shorter = F.struct(F.col("whole").alias("rank"), F.size(longer).alias("near"), F.get(longer, F.lit(0))["rank"].alias("best"))
    seen = F.concat(F.transform("lacking", others), F.when(F.col("whole").isNotNull(), F.array(shorter)).otherwise(F.array()))
    return met.select(F.inline(seen)).where("near > 0").groupBy("rank").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def _roots(links: DataFrame) -> DataFrame:
    """(rank, root) of the words with a form: where the chain of forms ends.

    Each round doubles the steps taken. A form is at least twice as frequent, so chains are short.
    """
    spark = links.sparkSession
    roots = links.select("rank", F.col("best").alias("root"))
    while True:
        roots = store_table(spark, roots, "word_roots")
        further = roots.select(F.col("rank").alias("root"), F.col("root").alias("_next"))
        roots = roots.join(further, "root", "left")
        if roots.where("_next is not null").isEmpty():
            return roots.select("rank", "root")
        roots = roots.select("rank", F.coalesce("_next", "root").alias("root"))


def spelling_variants(
    docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = FORM_RATIO
) -> DataFrame:
    """One row per frequent word: how often it occurs, how many words are near it, and its usual form.

    The form is the most frequent near word, the first in code-point order of equals, if it is
    ``ratio`` times as frequent as the word. ``root`` follows the forms to the last one.
    """
    spark = docs.sparkSession
    counted = count_words(docs, text_col).where((F.col("n") >= min_count) & (F.char_length("word") >= min_letters))
    words = store_table(spark, with_row_number(counted, [F.desc("n"), "word"], (), "rank"), "words")
    near = store_table(spark, near_words(words), "near_words")
    best = words.select(F.col("rank").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    linked = words.join(near, "rank").join(best, "best").where(F.col("form_n") >= ratio * F.col("n"))
    linked = store_table(spark, linked.select("rank", "best", "form", "form_n"), "word_forms")
    ends = words.select(F.col("rank").alias("root"), F.col("word").alias("_root"))
    forms = linked.join(_roots(linked), "rank").join(ends, "root").select("rank", "form", "form_n", "_root")
    return (
        words.join(near, "rank", "left")
        .join(forms, "rank", "left")
        .select(
            "word", "form", F.coalesce("_root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
        )
    )
