"""SentencePiece encoding with seeded merge dropout, and decoding.

Without dropout the result is the model's own segmentation. With dropout, each merge that
comes up for a word is skipped with the given probability, so a word is cut in many
ways across a corpus, which makes a model trained on it robust to spelling. Whether a
merge is skipped follows from a keyed hash of the seed, the text, the word's place in it and
the merge's turn, so a run can be repeated exactly on any number of machines.

Each occurrence of a word has draws of its own. Only what they have in common is remembered:
the plain segmentation, which holds wherever none of its merges is skipped, and the
segmentation for each set of skipped turns.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pandas as pd
import sentencepiece
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import in_slices, mix

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
DROPOUT = 0.1
#: Each merge has one draw, the 65th the first one again. The chance is kept to this many bits.
TURNS, CHANCE_BITS = 64, 8
CACHED_WORDS = 400_000
#: Texts are taken in groups of about this many characters.
GROUP_CHARS = 600_000
#: Longer words are segmented one by one, since in a round they would make a single merge.
LONG_WORD = 100

_NONE = np.iinfo(np.int64).max
#: The bits of the first 0, 1, 2, ... turns.
_FIRST_TURNS = [(1 << min(n, TURNS)) - 1 for n in range(LONG_WORD + 1)]


class MergeTable:
    """Pieces, merges and byte pieces of a SentencePiece BPE model."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = sp.vocab_size()
        self.ids: dict[str, int] = {}
        self.byte_ids = [0] * 256
        self.text: list[bytes] = []
        scores = np.full(self.size, -np.inf)
        for i in range(self.size):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = i
                self.text.append(bytes([value]))
            elif sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i):
                self.text.append(b"")
            else:
                self.ids[piece], scores[i] = i, sp.get_score(i)
                self.text.append(piece.replace(SPACE, " ").encode())
        if not any(self.byte_ids):
            raise ValueError("the model needs byte pieces, without which unknown characters are lost")
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("the model has pieces that span words")
        # Line breaks end a word too, unless a piece holds one.
        self.words = re.compile(" *[^ ]+| +" if any("\n" in p for p in self.ids) else " *[^ \n]+| +|\n")
        #: 0 for the piece that merges first; pieces of equal score share a rank.
        self.rank = np.unique(-scores, return_inverse=True)[1]
        self.first = np.full(0x110000, -1, np.int64)  # piece of each single character
        for piece, i in self.ids.items():
            if len(piece) == 1 and piece != SPACE:
                self.first[ord(piece)] = i
        self.first[ord(" ")] = self.ids.get(SPACE, -1)
        pairs = np.array(
            [
                (self.ids[piece[:cut]] * self.size + self.ids[piece[cut:]], i)
                for piece, i in self.ids.items()
                for cut in range(1, len(piece))
                if piece[:cut] in self.ids and piece[cut:] in self.ids
            ],
            np.int64,
        ).reshape(-1, 2)
        self.pair_keys, self.pair_merged = pairs[pairs[:, 0].argsort()].T.copy()

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Piece that each pair merges into, -1 for none."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == key) & (left >= 0) & (right >= 0), self.pair_merged[at], -1)

    def with_bytes(self, word: str, ids: list[int], starts: list[int]) -> list[int]:
        """Replace characters without a piece (id -1) by byte pieces."""
        if -1 not in ids:
            return ids
        return [x for i, at in zip(ids, starts) for x in ([i] if i >= 0 else map(self.byte_ids.__getitem__, word[at].encode()))]


def pack(ids: list[int]) -> bytes:
    return np.array(ids, np.int32).tobytes()


def skipped_turns(key: int, words: int, dropout: float) -> np.ndarray:
    """For each word of a text, a bit for each turn that is set with the given chance."""
    draws = np.zeros(words, np.uint64)
    place = np.arange(words, dtype=np.uint64) * np.uint64(CHANCE_BITS) + np.uint64(key)
    # Each binary digit of the chance, from the last, halves the chance so far and adds a half if it is set.
    for digit in range(CHANCE_BITS):
        coins = mix(place + np.uint64(digit))
        draws = draws | coins if round(dropout * 2**CHANCE_BITS) >> digit & 1 else draws & coins
    return draws


def segment_word(table: MergeTable, word: str, skipped: int = 0) -> list[int]:
    """Piece ids of one word, its merges taken from an agenda: best score first, leftmost among equals.

    A candidate is stale when one of its halves has since been merged away. A skipped
    candidate is gone, but its halves may still merge with their other neighbours. The bits of
    ``skipped`` tell which candidates are, in the order in which they come up.
    """
    turn = -1
    ids = table.first[np.frombuffer(word.encode("utf-32-le"), np.uint32)].tolist()
    after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
    agenda: list[tuple[int, int, int, int, int]] = []

    def propose(left: int, right: int) -> None:
        merged = int(table.merged(np.array([ids[left]]), np.array([ids[right]]))[0])
        if merged >= 0:
            heapq.heappush(agenda, (int(table.rank[merged]), left, merged, ids[left], ids[right]))

    for i in range(len(ids) - 1):
        propose(i, i + 1)
    while agenda:
        _, left, merged, was_left, was_right = heapq.heappop(agenda)
        right = after[left]
        if ids[left] != was_left or right >= len(ids) or right < 0 or ids[right] != was_right:
            continue
        turn += 1
        if skipped >> turn % TURNS & 1:
            continue
        ids[left], ids[right] = merged, None
        after[left], after[right] = after[right], -1
        if after[left] < len(ids):
            before[after[left]] = left
            propose(left, after[left])
        if before[left] >= 0:
            propose(before[left], left)
    starts = [i for i, piece in enumerate(ids) if piece is not None]
    return table.with_bytes(word, [ids[i] for i in starts], starts)


def segment_words(table: MergeTable, words: list[str], skipped: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """``segment_word`` for many words, as packed 32-bit ids, and the merges that each word has made.

    All agendas advance together: in each round every word makes or skips its best merge.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ids = table.first[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
    word = np.repeat(np.arange(len(words)), lengths)
    start = np.arange(len(ids)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    done = []

    def candidates(at: np.ndarray) -> np.ndarray:
        """Merge of the pieces at and after each index, -1 for none."""
        right = np.minimum(at + 1, len(ids) - 1)
        return np.where((at < right) & (word[at] == word[right]), table.merged(ids[at], ids[right]), -1)

    merged, turn = candidates(np.arange(len(ids))), 0
    while len(ids):
        index = np.arange(len(ids))
        order = np.where(merged >= 0, (table.rank[merged] << 32) | index, _NONE)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        best = np.minimum.reduceat(order, first)
        ended = np.repeat(best == _NONE, np.diff(first, append=len(ids)))
        done.append((word[ended], start[ended], ids[ended]))
        at = best[best != _NONE] & 0xFFFFFFFF
        skip = (skipped[word[at]] >> np.uint64(turn % TURNS)) & np.uint64(1) == 1
        merged[at[skip]] = -1
        at, turn = at[~skip], turn + 1
        ids[at] = merged[at]
        keep = ~ended
        keep[at + 1] = False
        moved = np.cumsum(keep) - 1
        ids, word, start, merged = ids[keep], word[keep], start[keep], merged[keep]
        at = moved[at]
        changed = np.concatenate([at, at[at > 0] - 1])
        merged[changed] = candidates(changed)
    word, start, ids = (np.concatenate(x) for x in zip(*done)) if done else (np.zeros(0, np.int64),) * 3
    order = np.argsort(word, kind="stable")
    pieces = np.bincount(word, minlength=len(words))
    ends = np.cumsum(pieces).tolist()
    ids = ids[order].astype(np.int32)
    packed = ids.tobytes()
    found = [packed[4 * a : 4 * b] for a, b in zip([0, *ends], ends)]
    for i in np.unique(word[order][ids < 0]).tolist():
        a, b = ends[i - 1] if i else 0, ends[i]
        found[i] = pack(table.with_bytes(words[i], ids[a:b].tolist(), start[order[a:b]].tolist()))
    return found, lengths - pieces


class TextEncoder:
    """Encodes texts word by word and remembers the segmentations of recent words."""

    def __init__(self, model: bytes, dropout: float = 0.0, seed: int = 0):
        self.table = MergeTable(model)
        self.dropout = dropout
        self.seed = seed
        self.plain: dict[str, bytes] = {}
        #: Word -> a bit for each merge of its plain segmentation.
        self.turns: dict[str, int] = {}
        self.varied: dict[tuple[str, int], bytes] = {}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each text, taking the texts in groups of bounded size."""
        out: list[np.ndarray] = []
        group: list[str] = []
        size = 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= GROUP_CHARS:
                out += self._encode_group(group)
                group, size = [], 0
        return out + self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> list[np.ndarray]:
        words = [self.table.words.findall(" " + t) if t else [] for t in texts]
        if len(self.plain) > CACHED_WORDS:
            self.plain.clear()
            self.turns.clear()
        if len(self.varied) > CACHED_WORDS:
            self.varied.clear()
        every = list(chain.from_iterable(words))
        self._learn(set(every))
        pieces = list(map(self.plain.__getitem__, every))
        if self.dropout and every:
            digest = xxhash.xxh3_64_intdigest
            skipped = np.concatenate([skipped_turns(digest(t.encode(), self.seed), len(w), self.dropout) for t, w in zip(texts, words)])
            turns = np.fromiter(map(self.turns.__getitem__, every), np.uint64, len(every))
            # The plain segmentation holds unless one of its merges is skipped.
            changed = np.flatnonzero(skipped & turns)
            # After a skip other merges can come up, so twice as many turns count as the plain merges take.
            turns = turns[changed]
            wide = np.where(turns >> np.uint64(TURNS // 2), ~np.uint64(0), turns * turns + np.uint64(2) * turns)
            places = changed.tolist()
            keys = list(zip(map(every.__getitem__, places), (skipped[changed] & wide).tolist()))
            self._vary(set(keys))
            for at, ids in zip(places, map(self.varied.__getitem__, keys)):
                pieces[at] = ids
        own = iter(pieces)
        return [np.frombuffer(b"".join(islice(own, len(w))), np.int32) for w in words]

    def _learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.plain]
        short = [w for w in new if len(w) <= LONG_WORD]
        ids, merges = segment_words(self.table, short, np.zeros(len(short), np.uint64))
        self.plain.update(zip(short, ids))
        self.turns.update(zip(short, (_FIRST_TURNS[n] for n in merges.tolist())))
        for w in new:
            if len(w) > LONG_WORD:
                self.plain[w], self.turns[w] = pack(segment_word(self.table, w)), _FIRST_TURNS[-1]

    def _vary(self, keys: set[tuple[str, int]]) -> None:
        new = [key for key in keys if key not in self.varied]
        short = [key for key in new if len(key[0]) <= LONG_WORD]
        skipped = np.array([turns for _, turns in short], np.uint64)
        self.varied.update(zip(short, segment_words(self.table, [w for w, _ in short], skipped)[0]))
        for key in new:
            if len(key[0]) > LONG_WORD:
                self.varied[key] = pack(segment_word(self.table, *key))

    def decode(self, ids: np.ndarray) -> str:
        """The text of the pieces, without the space that encoding puts in front."""
        return b"".join(map(self.table.text.__getitem__, ids.tolist())).decode(errors="replace")[1:]


def model_path(folder: str | None = None, name: str = MODEL) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_text(text: Column, model_path: str, dropout: float = DROPOUT, seed: int = 0) -> Column:
    """Piece ids of each text as ``array<int>``; none for a null or empty text.

    The model file is read where the job is planned and sent to the tasks.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = TextEncoder(model, dropout, seed)
        for texts in in_slices(batches):
            yield pd.Series(encoder.encode(texts.tolist()), dtype=object)

    return encode.asNondeterministic()(text)


def decode_ids(ids: Column, model_path: str) -> Column:
    """The text of piece ids; empty for null or no ids."""
    with open(model_path, "rb") as file:
        model = file.read()

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = TextEncoder(model)
        for batch in batches:
            yield pd.Series([encoder.decode(i) if i is not None else "" for i in batch], dtype=object)

    return decode.asNondeterministic()(ids)


def encode_documents(
    docs: DataFrame,
    model_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    dropout: float = DROPOUT,
    seed: int = 0,
) -> DataFrame:
    """One row per document: id, number of pieces and the piece ids."""
    encoded = docs.select(F.col(id_col), encode_text(F.col(text_col), model_path, dropout, seed).alias("piece_ids"))
    return encoded.select(id_col, F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids")
