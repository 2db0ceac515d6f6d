"""Benchmark passages in training documents, found by multi-pattern search.

Every benchmark item gives windows of 13 consecutive words. The search follows Wu and
Manber with words as its alphabet: a table tells for each block of three words how far
the search may jump because no window can end sooner, blocks that end a window lead to
the bucket of windows with that suffix, and a direct comparison confirms them. On clean
text the search looks at about one block in eleven words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 13
BLOCK_WORDS = 3
#: Benchmark text searched for at once. A larger benchmark is searched for in several passes over the documents.
PASS_BYTES = 1_000_000
#: A document is contaminated when at least one word in this many is hit.
HIT_SHARE = 20

#: Bytes to themselves, A-Z to a-z, and all ASCII other than letters and digits to a space.
_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
FOUND = "n_words long, spans array<int>, items array<string>"


def search_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased; none for null."""
    return text.encode().translate(_TO_WORDS).split() if text else []


class WindowSearch:
    """Finds windows of one common length in a list of words."""

    def __init__(self, windows: dict[tuple[bytes, ...], set[str]]):
        self.items = windows
        self.length = len(next(iter(windows)))
        self.block = min(BLOCK_WORDS, self.length)
        self.jump = self.length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets = defaultdict(list)
        for window in windows:
            for end in range(self.block, self.length + 1):
                block = window[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.jump), self.length - end)
            self.buckets[window[-self.block :], window[: self.block]].append(window)

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, tuple[bytes, ...]]]:
        """(start, window) of every occurrence."""
        end, size, length = self.length, self.block, self.length
        shift, jump = self.shift.get, self.jump
        while end <= len(words):
            block = tuple(words[end - size : end])
            step = shift(block, jump)
            if step:
                end += step
                continue
            start = end - length
            for window in self.buckets.get((block, tuple(words[start : start + size])), ()):
                if tuple(words[start:end]) == window:
                    yield start, window
            end += 1


def build_searches(items: list[tuple[str, str | None]], size: int = WINDOW_WORDS) -> list[WindowSearch]:
    """One search per window length: items shorter than a window are a window of their own length."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = tuple(search_words(text))
        for start in range(max(1, len(words) - size + 1) if words else 0):
            window = words[start : start + size]
            by_length[len(window)][window].add(item)
    return [WindowSearch(dict(windows)) for _, windows in sorted(by_length.items())]


def merge_spans(spans: list[tuple[int, int]]) -> list[int]:
    """Sorted, disjoint [start, end) pairs as one flat list."""
    flat: list[int] = []
    for start, end in sorted(spans):
        if flat and start <= flat[-1]:
            flat[-1] = max(flat[-1], end)
        else:
            flat += [start, end]
    return flat


def _pass_over(items: list[tuple[str, str | None]]):
    """A column function that adds what these items hit to what earlier passes have found."""

    @F.pandas_udf(FOUND)
    def search(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        searches = build_searches(items)
        for texts, spans_before, items_before in batches:
            rows = []
            for text, old_spans, old_items in zip(texts, spans_before, items_before):
                words = search_words(text)
                spans = list(zip(old_spans[::2], old_spans[1::2]))
                found = set(old_items)
                for s in searches:
                    for start, window in s.occurrences(words):
                        spans.append((start, start + s.length))
                        found |= s.items[window]
                rows.append((len(words), np.array(merge_spans(spans), np.int32), sorted(found)))
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return search.asNondeterministic()


def _benchmark_passes(benchmark: DataFrame, item_col: str, text_col: str) -> list[list[tuple[str, str | None]]]:
    """The benchmark in parts of about PASS_BYTES, each small enough to send to every task."""
    items = benchmark.select(
        F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text")
    ).where("item is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = int(size // PASS_BYTES) + 1
    part = F.pmod(F.xxhash64("item", "text"), F.lit(passes))
    return [[tuple(r) for r in items.where(part == i).collect()] for i in range(passes)]


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> tuple[DataFrame, Column]:
    """The documents with a private column of findings, and that column.

    The struct holds the number of words, the hit words as flat [start, end) pairs and
    the ids of the items found, as text. Null or empty texts have no words and no hits,
    an empty benchmark hits nothing, and items without an id are left out. Each document
    is judged on its own, so repeated rows stay and no document moves between machines.
    """
    nothing = F.struct(
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<int>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    start = docs.select(row, nothing.alias("_found"))

    def one_pass(rows: DataFrame, items) -> DataFrame:
        search = _pass_over(items)
        found = search(F.col(f"_row.`{text_col}`"), F.col("_found.spans"), F.col("_found.items"))
        return rows.select("_row", found.alias("_found"))

    found = reduce(one_pass, _benchmark_passes(benchmark, item_col, item_text_col), start)
    return found, F.col("_found")


def _hit_words(found: Column) -> Column:
    """Hit words are the ends minus the starts of the spans."""
    signed = F.transform(found["spans"], lambda x, i: F.when(i % 2 == 1, x).otherwise(-x).cast("long"))
    return F.aggregate(signed, F.lit(0).cast("long"), lambda a, x: a + x)


def _contaminated(n_hit: Column, n_words: Column) -> Column:
    return (n_hit > 0) & (HIT_SHARE * n_hit >= n_words)


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: words, hit words, the items found (count and digest) and the verdict.

    ``items_sha256`` is the SHA-256 of the found item ids, sorted as text and joined by
    commas, which makes the finding comparable without listing it.
    """
    rows, found = benchmark_hits(docs, benchmark, text_col)
    counted = rows.select(
        F.col(f"_row.`{id_col}`").alias(id_col),
        found["n_words"].alias("n_words"),
        _hit_words(found).alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort(found["items"])), 256).alias("items_sha256"),
    )
    return counted.withColumn("contaminated", _contaminated(F.col("n_hit"), F.col("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that are not contaminated, with all their columns as they are."""
    rows, found = benchmark_hits(docs, benchmark, text_col)
    return rows.where(~_contaminated(_hit_words(found), found["n_words"])).select("_row.*")
