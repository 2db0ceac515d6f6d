"""Language of web pages from several kinds of evidence, joined by Bayes' rule.

The text gives a likelihood for each language from its character trigrams. The language
declared in the markup, the suffix of the address and the host's other pages add to it.
How far each of these can be trusted is counted on the pages themselves: a declaration
that the texts often contradict weighs little. Host counts are smoothed towards the
domain, and the domain's towards all pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.url_templates import host_of
from tillroll.llm.words import in_slices
from tillroll.plans.store import store_table

BUCKETS = 1 << 14
#: Trigram counts are fitted on about this many labelled texts of each language at most.
TEXTS_PER_LANGUAGE = 1_500
#: Neighbouring trigrams repeat each other, so a long text counts as this many independent ones.
INDEPENDENT_TRIGRAMS = 40
SMOOTHING = 5.0

_HIDDEN = re.compile(r"<!--.*?-->|<(script|style|nav|header|footer|aside)\b.*?</\1\s*>|<[^>]*>", re.S | re.I)
_DECLARED = r"(?i)<html\b[^>]*\slang\s*=\s*[\"']?([a-z]{2,3})"


def trigram_buckets(text: str) -> np.ndarray:
    """Bucket of each run of three characters of the lower-cased text, white space as one space."""
    codes = np.frombuffer(" ".join(text.lower().split()).encode("utf-32-le"), np.uint32)
    if len(codes) < 3:
        return np.zeros(0, np.int64)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F)
    return (mixed >> np.uint32(18)).astype(np.int64)


def visible_text(html: str) -> str:
    """Text between the tags, without scripts, styles, menus, page headers and footers."""
    return _HIDDEN.sub(" ", html)


def fit_trigrams(texts: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of each bucket in each, from a bounded sample of labelled texts.

    The sample is drawn per language by a hash of the row, so a rare language keeps all its texts
    however large the table is, and copies of a text are drawn one by one.
    """
    row = F.xxhash64(*(F.col(f"`{name}`") for name, kind in texts.dtypes if "map<" not in kind and "variant" not in kind))
    known = texts.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), row.alias("row"))
    known = known.where("text is not null and lang is not null")
    # Stored, so that its few rows are sent to the texts and the texts stay where they are.
    sizes = store_table(texts.sparkSession, known.groupBy("lang").agg(F.count("*").alias("texts")), "labelled-texts")
    draw = F.pmod("row", F.lit(1_000_000)) * F.col("texts") < TEXTS_PER_LANGUAGE * 1_000_000
    sample = known.join(sizes, "lang").where(draw).select("text", "lang")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.text, batch.lang):
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                total += np.bincount(trigram_buckets(text), minlength=BUCKETS)
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": at, "n": total[at]})

    counts = sample.mapInPandas(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    languages = sorted(found.lang.unique())
    table = np.full((len(languages), BUCKETS), 0.5)
    for i, lang in enumerate(languages):
        rows = found[found.lang == lang]
        table[i, rows.bucket.to_numpy()] += rows.n.to_numpy()
    return languages, np.log(table / table.sum(axis=1, keepdims=True))


def text_likelihood(html: Column, log_probs: np.ndarray) -> Column:
    """Log-likelihood of the visible text under each language; zeros when there is no text."""

    @F.pandas_udf("array<double>")
    def likelihood(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in in_slices(batches):
            rows = []
            for text in batch:
                buckets = trigram_buckets(visible_text(text)) if text else ()
                mean = log_probs[:, buckets].mean(axis=1) if len(buckets) else np.zeros(len(log_probs))
                rows.append(mean * min(len(buckets), INDEPENDENT_TRIGRAMS))
            yield pd.Series(rows, dtype=object)

    return likelihood.asNondeterministic()(html)


def _normalised(log_weights: list[Column]) -> list[Column]:
    """Probabilities that add up to one from log weights."""
    top = F.greatest(*log_weights) if len(log_weights) > 1 else log_weights[0]
    weights = [F.exp(w - top) for w in log_weights]
    return [w / sum(weights[1:], weights[0]) for w in weights]


def identify_languages(
    pages: DataFrame, texts: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Per page: host, declared language, the language of its text alone, the joint decision and its probability.

    ``texts`` has columns ``text`` and ``lang`` to learn from; without any the result has
    null languages. Pages without text or address are decided by the evidence that is left.
    A page's own text does not count among the other pages of its host.
    """
    languages, log_probs = fit_trigrams(texts)
    url, html = F.col(url_col), F.col(html_col)
    host = host_of(url)
    keys = {
        "host": host,
        "domain": F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1),
        "suffix": F.regexp_extract(host, r"\.([^.]+)$", 1),
        "declared": F.lower(F.nullif(F.regexp_extract(html, _DECLARED, 1), F.lit(""))),
    }
    keyed = [F.col(id_col), *(column.alias(name) for name, column in keys.items())]
    if not languages:
        missing = F.lit(None).cast("string")
        return pages.select(*keyed).select(
            id_col, "host", "declared", missing.alias("text_language"), missing.alias("language"), F.lit(0.0).alias("probability")
        )

    number = range(len(languages))
    read = pages.select(*keyed, text_likelihood(html, log_probs).alias("text"))
    alone = _normalised([F.col("text")[i] for i in number])
    read = read.select("*", *(p.alias(f"p{i}") for i, p in enumerate(alone)))
    read = store_table(pages.sparkSession, read, "page-languages")

    def counts(by: str, prefix: str) -> DataFrame:
        return read.groupBy(by).agg(*(F.sum(f"p{i}").alias(f"{prefix}{i}") for i in number))

    total = read.agg(*(F.coalesce(F.sum(f"p{i}"), F.lit(0.0)) for i in number)).first()
    rows = sum(total)
    overall = [(t + 1) / (rows + len(languages)) for t in total]

    domains = counts("domain", "d")
    hosts = counts("host", "h").withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1)).join(domains, "domain")
    joined = read.join(hosts.drop("domain"), "host")
    for name in ("declared", "suffix"):
        joined = joined.join(counts(name, name[0] * 2), name, "left")

    def smoothed(prefix: str, prior: list) -> list[Column]:
        """Share of each language among the other pages, pulled towards the prior."""
        others = [F.col(f"{prefix}{i}") - F.col(f"p{i}") for i in number]
        size = sum(others[1:], others[0])
        return [(n + SMOOTHING * p) / (size + SMOOTHING) for n, p in zip(others, prior)]

    host_prior = smoothed("h", smoothed("d", overall))

    def evidence(prefix: str, i: int) -> Column:
        """How much more often this value comes with the language than at all; 0 when the value is missing."""
        share = smoothed(prefix, overall)[i]
        return F.coalesce(F.log(share / overall[i]), F.lit(0.0))

    fused = [
        F.col("text")[i] + F.log(host_prior[i]) + evidence("dd", i) + evidence("ss", i) for i in number
    ]
    joined = joined.select(
        id_col, "host", "declared", F.array(*(f"p{i}" for i in number)).alias("alone"), F.array(*_normalised(fused)).alias("all")
    )
    names = F.array(*map(F.lit, languages))

    def best(column: str) -> Column:
        return F.element_at(names, F.array_position(column, F.array_max(column)).cast("int"))

    return joined.select(
        id_col,
        "host",
        "declared",
        best("alone").alias("text_language"),
        best("all").alias("language"),
        F.array_max("all").alias("probability"),
    )
