"""Training sequences with the same mixture of sources everywhere.

Each source is a queue of tokens, served by deficit round robin. Every window of some
sequences is due the same share of each queue. A queue gives the whole tokens it owes, the
places left over go to the queues that owe most, and what a queue still owes, or has given
too early, is carried to the next window. What is carried depends only on the number of
windows before, so each partition takes up the round where the one before leaves it, and
the texts never move.

Null texts count as empty. A null source is a source of its own. Rows with the same id are
documents of their own. Other columns are ignored.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillroll.llm.words import SLICE_ROWS
from tillroll.operators.ordering import with_running_total
from tillroll.plans.store import store_table

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 2048
#: Sequences of a window, in which each source has its share.
WINDOW_SEQUENCES = 16
#: A source with less than one in so many tokens shares a queue with the others like it.
MAX_QUEUES = 64
CACHED_WORDS = 400_000

#: Words of ASCII and accented Latin letters, nearly all in Western texts, need no normal form but lower case.
_PLAIN_WORD = re.compile("[!-~À-ÿ]+")
#: How the vocabulary splits them before it merges characters.
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-zß-öø-ÿ0-9]+")


def vocabulary_path(folder: str | None = None, name: str = VOCABULARY) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _ByteSigns(dict):
    """Code point -> the signs that stand for its bytes in the vocabulary."""

    def __missing__(self, code: int) -> str:
        signs = self[code] = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))[0][0]
        return signs


class _PartIds(dict):
    """Part of a word -> its token ids as bytes, two a token. It starts afresh when full, which bounds its memory."""

    def __init__(self, tokenizer: Tokenizer):
        self.model, self.signs = tokenizer.model, _ByteSigns()

    def __missing__(self, part: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        signs = part if part.isascii() else part.translate(self.signs)
        ids = self[part] = array("H", [token.id for token in self.model.tokenize(signs)]).tobytes()
        return ids


class WordIds(dict):
    """Word -> its token ids as bytes, likewise.

    This vocabulary drops white space, so the ids of a text are those of its words.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("the vocabulary must have ids below 65,536")
        self.parts = _PartIds(self.tokenizer)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        text = word.decode()
        if _PLAIN_WORD.fullmatch(text) and "<|" not in text:
            ids = b"".join(map(self.parts.__getitem__, _PARTS.findall(text.lower())))
        else:
            ids = array("H", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, text.encode().split())) if text else b""


@lru_cache(1)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def tokenise(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Each document's ids with the end id, and its place among those of its source in the same part of the table."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"), F.col(text_col).alias("text"))
    end = np.array([END_ID], np.uint16).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, given = word_ids(path), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                some = batch.slice(first, SLICE_ROWS)
                ids = [words.encode(text.as_py()) + end for text in some.column("text")]
                before = []
                for source, own in zip(some.column("source").to_pylist(), ids):
                    before.append(given[source])
                    given[source] += len(own) // 2
                yield pa.record_batch(
                    {
                        "doc_id": some.column("doc_id"),
                        "source": some.column("source"),
                        "part": pa.array([part] * len(ids), pa.int32()),
                        "before": pa.array(before, pa.int64()),
                        "tokens": pa.array([len(own) // 2 for own in ids], pa.int64()),
                        "ids": pa.array(ids, pa.binary()),
                    }
                )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {kind}, source string, part int, before long, tokens long, ids binary")


def dealt(queues: Sequence[int], tokens: int) -> list[int]:
    """How many of the first ``tokens`` tokens each queue has given, by its share of all tokens.

    At the end of a window each queue is due its share of the tokens so far, seldom a whole
    number. It has given the whole tokens; those owed the largest rest have given one more.
    """
    total = sum(queues)
    tokens = min(tokens, total)
    due = [divmod(tokens * queue, total) for queue in queues]
    given = [whole for whole, _ in due]
    most_owed = sorted(range(len(queues)), key=lambda q: -due[q][1])
    for q in most_owed[: tokens - sum(given)]:
        given[q] += 1
    return given


def cut(queues: Sequence[int], window: int, size: int, queue: int, first: int, tokens: int, ends=None) -> Iterator[tuple[int, int, int, int]]:
    """(start, length, sequence, offset) of the pieces of a document that stands at ``first`` in its queue."""
    ends = ends or (lambda n: dealt(queues, n * window))
    at, last = first, first + tokens
    n = max(0, first * sum(queues) // (queues[queue] * window) - 1)
    while at < last:
        before, after = ends(n), ends(n + 1)
        place = n * window + sum(after[:queue]) - sum(before[:queue]) + at - before[queue]
        stop = min(last, after[queue])
        while at < stop:
            sequence, offset = divmod(place, size)
            length = min(stop - at, size - offset)
            yield at - first, length, sequence, offset
            at, place = at + length, place + length
        n += 1


def pack(
    docs: DataFrame,
    path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    size: int = SEQUENCE_TOKENS,
    window_sequences: int = WINDOW_SEQUENCES,
) -> DataFrame:
    """The pieces of all documents: doc_id, start, length, doc_tokens, sequence_id, offset and ids.

    ``ids`` holds four bytes a token, the lowest first. All sequences but the last are full.
    """
    spark = docs.sparkSession
    stored = store_table(spark, tokenise(docs, path, id_col, text_col, source_col), "tokenised")
    parts = store_table(spark, stored.groupBy("part", "source").agg(F.sum("tokens").alias("tokens")), "source_tokens")
    sources = parts.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    # At most MAX_QUEUES sources can have so large a share.
    large = sources.where(F.col("tokens") * MAX_QUEUES >= total).orderBy(F.desc("tokens"), "source").collect()
    queues = [row.tokens for row in large]
    rest = total - sum(queues)
    if rest * MAX_QUEUES >= total or not queues:
        queues.append(rest)
        small = len(queues) - 1
    else:
        small = 0
        queues[0] += rest
    own = [F.when(F.col("source").eqNullSafe(row.source), q) for q, row in enumerate(large)]
    queued = parts.withColumn("queue", F.coalesce(*own, F.lit(small)))
    first = with_running_total(queued, ["part", "source"], "tokens", ["queue"], "_end").select(
        F.col("part").alias("_part"), F.col("source").alias("_source"), "queue", (F.col("_end") - F.col("tokens")).alias("_first")
    )
    first = store_table(spark, first, "queue_starts")
    same = (F.col("part") == F.col("_part")) & F.col("source").eqNullSafe(F.col("_source"))
    placed = stored.join(first, same).select("doc_id", "queue", (F.col("_first") + F.col("before")).alias("first"), "ids")
    window = size * window_sequences

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = lru_cache(1000)(lambda n: dealt(queues, n * window))
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                some = batch.slice(start, SLICE_ROWS)
                rows, owner, ids = [], [], []
                for i, (queue, at, own) in enumerate(zip(*(some.column(c).to_pylist() for c in ("queue", "first", "ids")))):
                    wide = np.frombuffer(own, np.uint16).astype("<u4")
                    for piece in cut(queues, window, size, queue, at, len(wide), ends):
                        rows.append((*piece, len(wide)))
                        owner.append(i)
                        ids.append(wide[piece[0] : piece[0] + piece[1]].tobytes())
                table = np.array(rows, np.int64).reshape(-1, 5)
                names = ("start", "length", "sequence_id", "offset", "doc_tokens")
                columns = {name: pa.array(table[:, i]) for i, name in enumerate(names)}
                yield pa.record_batch({"doc_id": some.column("doc_id").take(pa.array(owner, pa.int32())), **columns, "ids": pa.array(ids, pa.binary())})

    kind = stored.schema["doc_id"].dataType.simpleString()
    return placed.mapInArrow(
        pieces, f"doc_id {kind}, start long, length long, sequence_id long, offset long, doc_tokens long, ids binary"
    )


def sequences(pieces: DataFrame, size: int = SEQUENCE_TOKENS, pad_id: int = 0) -> DataFrame:
    """One row per sequence: its id, its token count and its ids, padded to ``size`` unless they are a power of two."""
    hexed = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    whole = pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), F.array_join(hexed["ids"], "").alias("ids"))
    padding = F.when(F.col("length").bitwiseAND(F.col("length") - 1) == 0, 0).otherwise(size - F.col("length"))
    pad = np.array([pad_id], "<u4").tobytes().hex()
    return whole.select("sequence_id", "length", F.unhex(F.concat("ids", F.repeat(F.lit(pad), padding.cast("int")))).alias("ids"))
