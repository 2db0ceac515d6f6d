"""Words of a text and their hashes, shared by the operators that compare texts by words.

A word is a run of bytes other than the six ASCII white-space characters, which is
what ``bytes.split`` returns. Lower-casing touches A-Z only, so it never depends on
a locale or a Unicode version.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash

#: Texts handled at a time inside a batch, which keeps the results of long texts small.
SLICE_ROWS = 500
CACHED_WORDS = 100_000
_MIX_A = np.uint64(0x9E3779B97F4A7C15)
_MIX_B = np.uint64(0xC2B2AE3D27D4EB4F)


def in_slices(batches: Iterable[pd.Series]) -> Iterator[pd.Series]:
    """The same rows in the same order, a few hundred at a time."""
    for batch in batches:
        for start in range(0, max(len(batch), 1), SLICE_ROWS):
            yield batch.iloc[start : start + SLICE_ROWS]


class _WordHashes(dict):
    """word -> 64-bit hash; starts afresh when it holds CACHED_WORDS words, which bounds its memory."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def lower_words(text: str | None) -> list[bytes]:
    """The words of a text with A-Z lower-cased; none for null."""
    return text.encode().lower().split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * _MIX_A
    values = (values ^ (values >> np.uint64(29))) * _MIX_B
    return values ^ (values >> np.uint64(32))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words; a shorter text is a single run, no words are none."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    last = len(hashes) - size + 1
    runs = hashes[:last].copy()
    for i in range(1, size):
        runs = mix(runs) + hashes[i : i + last]
    return mix(runs + np.uint64(size))
