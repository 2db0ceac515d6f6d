"""Stored tables of a run: cleaned lines written once, report tables on request.

Downstream reports read the cleaned line table, not the raw export: the
cleaning (with its one shuffle) runs once per input version and run, and
every report starts from a Parquet scan with column pruning and pushed
filters. Tables are written below this run's own folder, so storing never
replaces a path the run did not create. Published tables outlast the run, at a fixed place.
"""

from __future__ import annotations

import hashlib
import json
import os
import threading
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.operators.clean import clean_lines, cleaned_texts
from tillroll.session import output_path, published_path, remove_path, replace_text
from tillroll.sources.tables import input_signature, read_invoice_lines

_lock = threading.Lock()
#: Names the current version of a published table, and its columns.
CURRENT = "current.txt"
_published: dict[tuple[str, str], list[str]] = {}
_derived: dict[tuple[str, str, str], str] = {}
_building: dict[tuple, threading.Lock] = {}


def data_key(data_dir: str, inputs: tuple[str, ...] = ()) -> str:
    """Names a data folder and the versions of the tables in it that a result is made from."""
    tables = ("invoice_lines", *inputs)
    sig = f"{os.path.abspath(data_dir)}|" + "|".join(input_signature(data_dir, t) for t in tables)
    return hashlib.sha1(sig.encode()).hexdigest()[:16]


def store_table(spark: SparkSession, df: DataFrame, name: str, key: str = "") -> DataFrame:
    """Write df as Parquet in a new folder under this run's folder and return the stored table.

    Without a key every call gets its own folder, so a DataFrame returned
    earlier never loses its files to a later call.
    """
    path = stored_path(spark, name, key or uuid.uuid4().hex[:12])
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def stored_path(spark: SparkSession, name: str, key: str) -> str:
    return output_path(spark, "tables", f"{name}-{key}")


def publish_table(spark: SparkSession, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write a new version of a published table, make it the current one, and return its path.

    All versions lie in ``tillroll-published/<name>`` below the shared folder. A small file there names
    the current one and is replaced in one step, so readers in any session see the earlier version
    or this one, never a mixture, and a failed write leaves the earlier one in place. The session's
    catalog gets a view of the same name.

    Of the versions that this run has published, the current one and the one before stay, for
    readers that have just opened it. Versions of other runs are never removed.
    """
    # Without rows there would be no partition, and so no file to tell the columns.
    if partition_by and df.isEmpty():
        partition_by = ()
    version = f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    path = published_path(spark, name, version)
    df.write.partitionBy(*partition_by).parquet(path)
    replace_text(spark, published_path(spark, name, CURRENT), f"{version} {df.schema.json()}")
    columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in df.schema)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{path}`")
    with _lock:
        mine = _published.setdefault((spark.sparkContext.applicationId, name), [])
        mine.append(path)
        old = [mine.pop(0) for _ in range(len(mine) - 2)]
    for earlier in old:
        remove_path(spark, earlier)
    return path


def read_published(spark: SparkSession, name: str) -> DataFrame:
    """The current version of a published table, whichever session published it."""
    version, schema = spark.read.text(published_path(spark, name, CURRENT), wholetext=True).first()[0].split(" ", 1)
    table = spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(published_path(spark, name, version))
    return table.select(*[f["name"] for f in json.loads(schema)["fields"]])


def _build_lock(slot: tuple) -> threading.Lock:
    with _lock:
        return _building.setdefault(slot, threading.Lock())


def derived_table(
    spark: SparkSession, data_dir: str, name: str, build: Callable[[], DataFrame], inputs: tuple[str, ...] = ()
) -> DataFrame:
    """A table derived from ``data_dir``'s invoice lines (and ``inputs``), built and stored once per run."""
    key = data_key(data_dir, inputs)
    slot = (spark.sparkContext.applicationId, name, key)
    with _build_lock(slot):
        path = _derived.get(slot)
        if path is None:
            stored = store_table(spark, build(), name, key)
            _derived[slot] = stored_path(spark, name, key)
            return stored
    return spark.read.parquet(path)


def cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned line table of ``data_dir``'s invoice_lines, cleaned once per run."""

    def build() -> DataFrame:
        raw = read_invoice_lines(spark, data_dir)
        return clean_lines(raw, texts=cleaned_texts(raw), lines=raw.count())

    return derived_table(spark, data_dir, "cleaned_lines", build)
