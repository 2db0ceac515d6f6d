"""Document quality scores from boosted trees over statistics of the whole text.

The statistics are computed once for all documents and stored. The trees are fitted on a
bounded sample of the labelled rows, at most MAX_TRAINING_ROWS, and then score the stored
statistics where they lie. Neither the label, nor the language, source or id of a document
enters its score, so equal texts score equally.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from tillroll.llm.text_statistics import count_text
from tillroll.llm.words import in_slices
from tillroll.plans.store import store_table

MAX_TRAINING_ROWS = 40_000
THRESHOLD = 0.7
#: Documents whose CRC-32 of the id leaves this remainder by HOLD_OUT_PARTS are kept for testing.
HOLD_OUT_PARTS, HOLD_OUT = 4, 2

_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_MARKS = b".,;:!?"
_ASCII = bytes(range(128))
FEATURES = (
    "log_words", "word_length", "symbols", "repeated_lines", "repeated_words", "distinct_words", "upper", "digits",
    "marks", "exclamations", "non_ascii", "bars", "line_words", "compression", "first_word_share",
)


def _without(data: bytes, drop: bytes) -> int:
    return len(data) - len(data.translate(None, drop))


def text_features(text: str | None, compressor) -> list[float]:
    """The statistics of one text in the order of FEATURES; all zero without words."""
    data = text.encode() if text else b""
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    counts, n, size = count_text(text, words), len(words), len(data)
    return [
        np.log(n),
        counts.word_chars / n,
        counts.n_symbols / n,
        counts.n_dup_lines / (data.count(b"\n") + 1),
        counts.n_repeat_words / n,
        len(set(words)) / n**0.9,
        _without(data, _UPPER) / size,
        _without(data, _DIGITS) / size,
        _without(data, _MARKS) / n,
        data.count(b"!") / n,
        (size - _without(data, _ASCII)) / size,
        data.count(b"|") / n,
        n / (data.count(b"\n") + 1),
        size / len(compressor.compress(data)),
        words.count(words[0]) / n,
    ]


def document_features(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compressor = zstandard.ZstdCompressor(level=3)
        for texts in in_slices(batches):
            yield pd.Series([np.array(text_features(t, compressor)) for t in texts], dtype=object)

    return features.asNondeterministic()(text)


def _held_out(id_col: str) -> Column:
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % HOLD_OUT_PARTS == HOLD_OUT, F.lit(False))


def fit_on_labels(features: DataFrame, labels: DataFrame, id_col: str, label_col: str) -> BoostedTrees:
    """Fit on at most about MAX_TRAINING_ROWS labelled rows, chosen by a hash of the id, never on held-out ones.

    Labels that are null are left out; a document labelled more than once counts with its mean, rounded.
    """
    known = labels.where(F.col(label_col).isNotNull() & ~_held_out(id_col)).groupBy(id_col)
    known = known.agg(F.round(F.avg(label_col)).alias("label"))
    rows = known.count()
    share = int(1_000_000 * min(1.0, MAX_TRAINING_ROWS / max(rows, 1)))
    chosen = known.where(F.pmod(F.xxhash64(F.col(id_col)), F.lit(1_000_000)) < share)
    sample = features.join(chosen, id_col).select("features", "label").toArrow()
    values = sample["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
    return fit_boosted_trees(values, sample["label"].to_numpy())


def score_documents(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> DataFrame:
    """Per document: id, whether it is held out from training, its score and the predicted label.

    Null and empty texts have all statistics at zero and get a score like any other.
    """
    statistics = docs.select(F.col(id_col), document_features(F.col(text_col)).alias("features"))
    features = store_table(docs.sparkSession, statistics, "text-statistics")
    trees = fit_on_labels(features, labels, id_col, label_col)

    @F.pandas_udf("double")
    def score(batch: pd.Series) -> pd.Series:
        values = np.stack(batch.to_numpy()) if len(batch) else np.zeros((0, len(FEATURES)))
        return pd.Series(trees.predict(values))

    scored = features.select(id_col, _held_out(id_col).alias("held_out"), score("features").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
