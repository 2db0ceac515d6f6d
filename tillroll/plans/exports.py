"""Clean export files one by one and keep the result of each at a lasting place.

Below a root folder, every conversion adds a version with three parts: the cleaned lines,
the quarantined records and the list of its files. A small file in ``commits`` makes the
version count, once all parts are complete. Of each export file the latest committed version
is the one that readers get, so converting a file again replaces its result and no other,
and a failed conversion changes nothing.
"""

from __future__ import annotations

import time
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.operators.clean import clean_lines
from tillroll.session import cut_lineage, replace_text
from tillroll.sources.drops import split_records, typed_records

LINES, QUARANTINE, FILES, COMMITS = "lines", "quarantine", "files", "commits"


def export_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """The export files below a folder as a binary-file listing, with paths relative to the folder."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", pattern).load(folder)
    inside = urlparse(folder).path.rstrip("/")
    start = F.instr("path", inside) + len(inside)
    return files.withColumn("path", F.substring("path", start, F.length("path")))


def convert_exports(spark: SparkSession, files: DataFrame, root: str) -> None:
    """Clean each export file by itself and save its lines below ``root`` in place of its earlier ones.

    Equal raw rows count once within a file. Records that can't be read go to quarantine
    with their path, line number and text.
    """
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    typed = cut_lineage(typed_records(files))
    parsed, quarantine = split_records(typed)
    lines = clean_lines(parsed.select("source_path", *S.RAW_COLUMNS), carry=("source_path",))
    # Lines of a file lie together, so that reading one file's result skips the others.
    lines.sortWithinPartitions("source_path").write.parquet(f"{root}/{LINES}/version={version}")
    quarantine.write.parquet(f"{root}/{QUARANTINE}/version={version}")
    files.select(F.col("path").alias("source_path")).write.parquet(f"{root}/{FILES}/version={version}")
    replace_text(spark, f"{root}/{COMMITS}/{version}", version)


def _read_current(spark: SparkSession, root: str, part: str) -> DataFrame:
    """The rows of a part that belong to the latest committed version of their file."""

    def versions(name: str) -> DataFrame:
        return spark.read.option("basePath", f"{root}/{name}").parquet(f"{root}/{name}/version=*")

    committed = spark.read.text(f"{root}/{COMMITS}").select(F.col("value").alias("version"))
    current = versions(FILES).join(committed, "version", "left_semi").groupBy("source_path").agg(F.max("version").alias("version"))
    rows = versions(part)
    return rows.join(current, ["source_path", "version"], "left_semi").select(*[c for c in rows.columns if c != "version"])


def read_converted(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned lines of every export file converted so far, by whichever session, with its ``source_path``."""
    return _read_current(spark, root, LINES)


def read_unreadable(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined records of every export file converted so far."""
    return _read_current(spark, root, QUARANTINE)
