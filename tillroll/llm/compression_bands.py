"""Quality rules by compression: repetitive text shrinks too well, noise too little.

The zstandard ratio (bytes before / bytes after) of ordinary prose rises with its length,
because a longer text gives the compressor more to refer back to, and differs between
languages. So each language and length has its own band of accepted ratios, set from all
texts of the table at hand: around the median, as wide as the ratios of the lower half
spread. Long texts are also judged in fixed chunks: a text whose average looks fine but
which is repetitive or incompressible over a large part fails.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text_statistics import count_text
from tillroll.llm.words import in_slices
from tillroll.plans.store import store_table

#: (bytes, lowest ratio, highest ratio) accepted at that length, at zstandard level 3, where a table is too small to tell.
BANDS = (
    (256, 1.15, 1.98),
    (512, 1.25, 1.99),
    (1024, 1.40, 2.08),
    (2048, 1.60, 2.20),
    (4096, 1.78, 2.30),
    (8192, 1.92, 2.40),
    (16384, 2.02, 2.49),
    (32768, 2.08, 2.56),
    (65536, 2.12, 2.62),
)
#: Texts of a language and length, half a power of two wide, that are enough for a band of their own.
MIN_TEXTS = 30
#: They must also be one in so many of the table, which bounds the number of bands.
BAND_SHARE = 20_000
#: How far the band reaches below and above the median, in distances between the median and the lowest tenth.
BELOW, ABOVE = 6.0, 3.0
MIN_SPREAD = 0.03
CHUNK_BYTES = 4096
#: A text fails when more than this share of its whole chunks lies outside the band of that length.
BAD_CHUNK_SHARE = 0.25
LEVEL = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, ratio double, bad_chunk_share double"
)


#: Language -> its bands; those under None hold for all others.
Bands = dict[str | None, Sequence[tuple[float, float, float]]]


def accepted_ratios(n_bytes: int, bands=BANDS) -> tuple[float, float]:
    """Lowest and highest accepted ratio of a text of this many bytes.

    Beyond the longest texts of the bands, the highest ratio goes on rising as it did up to there.
    """
    sizes, lows, highs = zip(*bands)
    at, known = np.log2(max(n_bytes, 1)), np.log2(sizes)
    high = float(np.interp(at, known, highs))
    if at > known[-1] and len(known) > 1:
        high += max(0.0, (highs[-1] - highs[-2]) / (known[-1] - known[-2])) * (at - known[-1])
    return float(np.interp(at, known, lows)), high


def table_bands(text: Column, language: Column, docs: DataFrame) -> Bands:
    """The bands of each language and length, from the ratios of all texts. Equal texts count once."""

    @F.pandas_udf("n_bytes long, packed long")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        for texts in in_slices(batches):
            data = [t.encode() if t else b"" for t in texts]
            yield pd.DataFrame({"n_bytes": map(len, data), "packed": [len(compressor.compress(d)) for d in data]})

    sizes = docs.select(language.cast("string").alias("language"), measure.asNondeterministic()(text).alias("size"))
    sizes = sizes.select("language", "size.*").where("n_bytes > 0").distinct()
    length = F.round(2 * F.log2("n_bytes")).cast("int").alias("length")
    ratios = sizes.select("language", length, (F.col("n_bytes") / F.col("packed")).alias("ratio"))
    grouped = ratios.cube("language", "length").agg(
        F.grouping_id().alias("over"), F.count("*").alias("n"), F.percentile_approx("ratio", F.array(F.lit(0.1), F.lit(0.5)), 1000).alias("q")
    )
    grouped = store_table(docs.sparkSession, grouped.where(F.col("over").isin(0, 2, 3)), "compression_ratios")
    total = grouped.where("over = 3").agg(F.max("n")).first()[0] or 0
    enough = F.col("n") >= max(MIN_TEXTS, total / BAND_SHARE)
    bands: Bands = {}
    for row in grouped.where((F.col("over") != 3) & enough).orderBy("length").collect():
        if row.over == 0 and row.language is None:
            continue
        low, middle = row.q
        spread = max(middle - low, MIN_SPREAD)
        bands.setdefault(row.language, []).append((2 ** (row.length / 2), middle - BELOW * spread, middle + ABOVE * spread))
    return {None: BANDS} | {name: own for name, own in bands.items() if len(own) > 1}


def compression_verdict(data: bytes, compressor, bands=BANDS) -> tuple[bool, float, float]:
    """(kept, ratio of the whole, share of chunks outside their band) of one non-empty text."""
    ratio = len(data) / len(compressor.compress(data))
    chunks = [data[i : i + CHUNK_BYTES] for i in range(0, len(data) - CHUNK_BYTES + 1, CHUNK_BYTES)]
    low, high = accepted_ratios(CHUNK_BYTES, bands)
    bad = sum(not low <= CHUNK_BYTES / len(compressor.compress(c)) <= high for c in chunks)
    share = bad / len(chunks) if chunks else 0.0
    low, high = accepted_ratios(len(data), bands)
    return low <= ratio <= high and share <= BAD_CHUNK_SHARE, ratio, share


def quality_rules(text: Column, language: Column, bands: Bands) -> Column:
    """Struct of counts and the keep decision for a text column, whose language chooses the bands.

    ``base_failed`` marks texts under 50 words or with over half of their words in
    repeated three-word windows; ``kept`` is false for those, and otherwise tells
    whether the compression ratios lie in their bands. A null or empty text has zero
    counts, a ratio of 0 and is not kept. Rows are judged one by one, so repeated rows
    get equal results and no row is moved between machines.
    """

    @F.pandas_udf(RESULT)
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        for some in in_slices(pd.DataFrame({"text": t, "language": name}) for t, name in batches):
            rows = []
            for t, name in zip(some["text"], some["language"]):
                data = t.encode() if t else b""
                counts = count_text(t, data.split())
                failed = (
                    counts.n_words < MIN_WORDS
                    or 100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words
                )
                kept, ratio, share = compression_verdict(data, compressor, bands.get(name, bands[None])) if data else (False, 0.0, 0.0)
                rows.append((*counts, failed, kept and not failed, ratio, share))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(",")])

    return judge.asNondeterministic()(text, language.cast("string"))


def _rules(docs: DataFrame, text_col: str, language_col: str) -> Column:
    text = F.col(text_col)
    language = F.col(language_col) if language_col in docs.columns else F.lit(None)
    return quality_rules(text, language, table_bands(text, language, docs))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang") -> DataFrame:
    """One row per input row: the id and the columns of ``quality_rules``, with the bands of this table."""
    judged = docs.select(F.col(id_col), _rules(docs, text_col, language_col).alias("_rules"))
    return judged.select(id_col, "_rules.*")


def keep_good(docs: DataFrame, text_col: str = "text", language_col: str = "lang") -> DataFrame:
    """The rows whose text passes, with all their columns as they are."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    judged = docs.select(F.struct(*columns).alias("_row"), _rules(docs, text_col, language_col)["kept"].alias("_kept"))
    return judged.where("_kept").select("_row.*")


def rejected_by_length(judged: DataFrame, good: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The share of good texts that is rejected, by length as a power of two of words."""
    known = judged.join(good.select(id_col).distinct(), id_col).where("n_words > 0")
    length = F.floor(F.log2("n_words")).cast("int").alias("length")
    return known.groupBy(length).agg(F.count("*").alias("texts"), F.avg((~F.col("kept")).cast("double")).alias("rejected"))
