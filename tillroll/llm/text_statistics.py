"""Counts over one whole text that quality rules and the quality classifier share."""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

SYMBOLS = "#*$%&|<>"
ASCII_SPACE = " \t\n\v\f\r"


class TextCounts(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def count_text(text: str | None, words: list[bytes]) -> TextCounts:
    """Counts of a text whose words are given; all zero for null.

    ``word_chars`` are the code points inside words, ``n_dup_lines`` the lines with a
    word that equal an earlier line, ``n_repeat_words`` the words that lie in a window
    of three words found at least twice in the text.
    """
    if not text:
        return TextCounts(0, 0, 0, 0, 0)
    lines = [line for line in text.split("\n") if line.strip(ASCII_SPACE)]
    return TextCounts(
        len(words),
        len(text) - sum(map(text.count, ASCII_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """Number of words covered by windows of ``size`` words that occur twice or more."""
    windows = list(zip(*(words[i:] for i in range(size))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = end = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + size - max(start, end)
            end = start + size
    return covered
