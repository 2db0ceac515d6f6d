"""Corpus jobs over one data folder: each reads whole tables and returns its full result.

Every job takes the Spark session and the folder that holds the tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    compression_bands,
    contamination,
    language_evidence,
    merge_dropout,
    mixture_packing,
    near_duplicates,
    quality_classifier,
    repeated_passages,
    token_attribution,
    url_templates,
    warc,
)
from tillroll.session import output_path, shared_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules for every document: counts, base failure and the compression verdict."""
    return compression_bands.judge_documents(_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it are benchmark passages."""
    return contamination.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document and of each of its lines, from one encoding of the whole text."""
    return token_attribution.count_section_tokens(
        _table(spark, data_dir, "documents"), token_attribution.vocabulary_path()
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives, then report each record as read back from them."""
    shared_dir(spark)
    folder = output_path(spark, f"archives-{uuid.uuid4().hex[:12]}")
    warc.write_archives(warc.page_records(_table(spark, data_dir, "pages")), folder)
    return warc.read_archives(spark, folder).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document from boosted trees, trained on the labelled rows outside the held-out quarter."""
    return quality_classifier.score_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as piece ids, with seeded merge dropout."""
    return merge_dropout.encode_documents(_table(spark, data_dir, "documents"), merge_dropout.model_path())


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address.

    The last number of a page's path is the id of the document it shows, and ``labels``
    marks the quality of some documents, which gives the labelled pages.
    """
    pages, labels = _table(spark, data_dir, "pages"), _table(spark, data_dir, "labels")
    shown = F.regexp_extract(url_templates.path_of(F.col("url")), r"/([0-9]{1,18})[^/0-9]*/?$", 1)
    quality = labels.where("quality is not null").groupBy("doc_id").agg(F.round(F.avg("quality")).alias("good"))
    labelled = pages.select("url", F.nullif(shown, F.lit("")).cast("long").alias("doc_id"))
    return url_templates.judge_urls(pages, labelled.join(quality, "doc_id").select("url", "good"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page, from its text, markup, address and host."""
    return language_evidence.identify_languages(_table(spark, data_dir, "pages"), _table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicates of every document, and which document of each group stays."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of 50 words or more that a document repeats from an earlier one."""
    return repeated_passages.repeated_passages(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document stands in the training sequences, with a checksum of its token ids."""
    packed = mixture_packing.pack(_table(spark, data_dir, "documents"), mixture_packing.vocabulary_path())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
