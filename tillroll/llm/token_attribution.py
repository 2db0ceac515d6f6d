"""Token counts per section of a document, from one encoding of the whole text.

Encoding sections one by one gives other tokens than encoding the document, so their
counts would not add up to what a model reads. Here each text is encoded once, every
token keeps its character span, and an interval join hands the tokens to the sections.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import in_slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
#: A token that crosses a boundary goes to the section with its first character, or the one with most of it.
RULES = ("first", "most")


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def vocabulary_path(folder: str | None = None, name: str = VOCABULARY) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class OffsetEncoder:
    """Byte-level encoding with the byte span of every token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding(
            "sections", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = [len(token) for token in ranks]

    def token_ends(self, text: str) -> np.ndarray:
        """End of each token in bytes; it starts where the one before ends."""
        return np.cumsum(self.lengths[self.encoding.encode_to_numpy(text)])


def section_ends(text: str) -> np.ndarray:
    """Ends in bytes of the sections of a plain text: lines with their line break."""
    data = np.frombuffer(text.encode(), np.uint8)
    ends = np.flatnonzero(data == 10) + 1
    return ends if len(ends) and ends[-1] == len(data) else np.append(ends, len(data))


def tokens_per_section(ends: np.ndarray, sections: np.ndarray, rule: str = "most") -> np.ndarray:
    """Tokens of each section, given the ends of the tokens and of the sections.

    Under ``first`` a token belongs to the section holding its first byte. Under ``most``
    it belongs to the section holding the largest part of it, the earliest of equals.
    Each token counts once, so the counts add up to the tokens of the text.
    """
    if not len(ends):
        return np.zeros(len(sections), np.int64)
    starts = np.concatenate(([0], ends[:-1]))
    first = np.searchsorted(sections, starts, "right")
    owner = first
    if rule == "most":
        last = np.searchsorted(sections, ends, "left")
        owner = first.copy()
        for i in np.flatnonzero(last > first):
            inner = sections[first[i] : last[i]]
            parts = np.diff(np.concatenate(([starts[i]], inner, [ends[i]])))
            owner[i] += int(np.argmax(parts))
    return np.bincount(owner, minlength=len(sections))


def section_tokens(text: Column, ranks_path: str, rule: str = "most") -> Column:
    """Struct of the document's token count and the token count of each of its lines.

    A null or empty text has no tokens and no sections.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    ranks = read_ranks(ranks_path)

    @F.pandas_udf("n_tokens long, section_tokens array<int>")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = OffsetEncoder(ranks)
        for texts in in_slices(batches):
            counts = [
                tokens_per_section(encoder.token_ends(t), section_ends(t), rule) if t else np.zeros(0, np.int64)
                for t in texts
            ]
            yield pd.DataFrame(
                {"n_tokens": [int(c.sum()) for c in counts], "section_tokens": [c.astype(np.int32) for c in counts]}
            )

    return count.asNondeterministic()(text)


def count_section_tokens(
    docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", rule: str = "most"
) -> DataFrame:
    """One row per document: id, tokens of the whole text, number of sections and tokens of each."""
    counted = docs.select(F.col(id_col), section_tokens(F.col(text_col), ranks_path, rule).alias("_tokens"))
    return counted.select(
        id_col,
        F.col("_tokens.n_tokens").alias("n_tokens"),
        F.size("_tokens.section_tokens").alias("n_sections"),
        F.col("_tokens.section_tokens").alias("section_tokens"),
    )
