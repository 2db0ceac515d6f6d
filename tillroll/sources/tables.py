"""Readers for the Parquet tables of a data folder.

Only the columns a job names are read: Catalyst prunes the Parquet scan to
them and pushes filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schema as S


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A table, stored as a file or as a folder of files, as a stream of its rows; new files add to it."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A stream reads single files only through a pattern; this one fits no other name.
    return reader.parquet(table_path(data_dir, name).removesuffix(".parquet") + "[.]parquet")


def read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw invoice lines, eight columns in export order, typed as the raw schema."""
    df = read_table(spark, data_dir, "invoice_lines")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in S.RAW_SCHEMA.fields])


def read_invoice_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed export files in binary-file listing shape: path, modificationTime, length, content."""
    return read_table(spark, data_dir, "invoice_drops").select("path", "modificationTime", "length", "content")


def read_dashboard_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dashboard_slices")


def input_signature(data_dir: str, name: str) -> str:
    """Size and modification time of a table, to tell input versions apart."""
    path = table_path(data_dir, name)
    if "://" in path:
        files = SparkSession.active().read.format("binaryFile").option("recursiveFileLookup", True).load(path)
        return "-".join(map(str, files.agg(F.count("*"), F.sum("length"), F.max("modificationTime")).first()))
    try:
        st = os.stat(path)
    except OSError:
        return "unknown"
    return f"{st.st_size}-{int(st.st_mtime)}"
