"""Deterministic, sharded WARC archives of web pages.

The same pages and settings always give the same files. Records are cut into key ranges
of about equal payload size, each range is written in key order by one task, and a new
file begins whenever the compressed size reaches its limit. Headers, lengths and digests
are made anew from the payload.

A task writes under a temporary name of its own and reports its files in a manifest that
Spark commits with the job, so the files of a lost or repeated task are never listed. A
second pass gives the listed files their final names; repeating it changes nothing.
"""

from __future__ import annotations

import base64
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.ordering import with_running_total
from tillroll.plans.store import store_table

#: Payloads under this size are never replaced by a reference to an equal one.
MIN_REVISIT_BYTES = 1000
SHARD_BYTES = 32 << 20
FILE_BYTES = 4 << 20
CAPTURE_DATE = "1970-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_BYTES = 1 << 20
_FIRST_KEY = -(1 << 63)

MANIFEST = "shard int, file string, temporary string, records long, compressed_bytes long"
RECORD = "key long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long"


def page_records(pages: DataFrame, key: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Rows of (key, url, payload, digest) to archive; a null payload is empty."""
    data = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    records = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), data.alias("payload"))
    return records.withColumn("digest", F.sha1("payload"))


def mark_revisits(records: DataFrame) -> DataFrame:
    """Add ``refers_to``: the record with the same payload to refer to, null for full records.

    Of equal payloads of MIN_REVISIT_BYTES or more, the record with the largest key is
    kept in full and the others refer to it. Rows without a key are written in full and
    nothing refers to them; rows that repeat the largest key are all full. The copies are
    found from digests and keys alone.
    """
    large = records.where(F.octet_length("payload") >= MIN_REVISIT_BYTES)
    latest = (
        large.groupBy("digest")
        .agg(F.max("key").alias("latest"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "latest")
    )
    # Stored first, so that few copies are sent to the pages instead of the pages to them.
    latest = store_table(records.sparkSession, latest, "repeated-payloads")
    other = (F.col("latest") != F.col("key")) & (F.octet_length("payload") >= MIN_REVISIT_BYTES)
    return records.join(latest, "digest", "left").withColumn("refers_to", F.when(other, F.col("latest"))).drop("latest")


def assign_shards(records: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add the ``shard`` of each record: consecutive key ranges of about ``shard_bytes`` of payload.

    The bytes of all smaller keys, added up in exact key order, tell the shard of a key. So
    the ranges are even however the keys are spread, and depend on the data alone, not on how
    Spark sampled or split it. Tasks look a key up among the first keys of the shards, which
    take 16 bytes for each ``shard_bytes`` of payload. A key with more than a shard of pages
    fills several, and its pages are spread by address and payload. Rows without a key come first.
    """
    spark = records.sparkSession
    key = F.coalesce("key", F.lit(_FIRST_KEY))
    sizes = records.groupBy(key.alias("place")).agg(F.sum(F.octet_length("payload") + 500).alias("bytes"))
    sizes = with_running_total(sizes, ["place"], "bytes", name="upto")
    sizes = sizes.select("place", "bytes", (F.col("upto") - F.col("bytes")).alias("before"))
    sizes = store_table(spark, sizes, "key-bytes")
    starts = sizes.groupBy(F.floor(F.col("before") / shard_bytes).alias("shard")).agg(F.min("place").alias("place"))
    starts = starts.orderBy("place").toPandas()
    first_keys, shards = starts.place.to_numpy(np.int64), starts.shard.to_numpy(np.int32)

    @F.pandas_udf("int")
    def look_up(places: pd.Series) -> pd.Series:
        return pd.Series(shards[np.searchsorted(first_keys, places.to_numpy(np.int64), "right") - 1])

    heavy = sizes.where(F.col("bytes") > shard_bytes)
    spread = F.pmod(F.xxhash64("url", "digest"), F.lit(1 << 20)) / F.lit(1 << 20)
    own = F.floor((F.col("before") + F.col("bytes") * spread) / shard_bytes).cast("int")
    placed = records.withColumn("shard", look_up(key)).join(F.broadcast(heavy), key == F.col("place"), "left")
    return placed.select(*records.columns, F.coalesce(own, "shard").alias("shard"))


@dataclass
class Page:
    key: int | None
    url: str | None
    payload: bytes
    digest: str
    refers_to: int | None


def _name(key: int | None) -> str:
    return f"<urn:page:{'' if key is None else key}>"


def _headers(first: str, fields: Iterable[tuple[str, object]]) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields), "", ""]).encode()


def _one_line(value: str) -> str:
    return "".join(c if c.isprintable() else f"%{ord(c):02X}" for c in value)


def encode_record(page: Page) -> bytes:
    """One WARC record. A revisit keeps the HTTP headers and leaves the payload out."""
    http = _headers(
        "HTTP/1.1 200 OK",
        [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(page.payload))],
    )
    revisit = page.refers_to is not None
    digest = base64.b32encode(bytes.fromhex(page.digest)).decode()
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", _name(page.key)),
        ("WARC-Date", CAPTURE_DATE),
        ("Content-Type", "application/http; msgtype=response"),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
    ]
    if page.url is not None:
        fields.append(("WARC-Target-URI", _one_line(page.url)))
    if revisit:
        fields += [("WARC-Refers-To", _name(page.refers_to)), ("WARC-Profile", _PROFILE)]
    block = http if revisit else http + page.payload
    return _headers("WARC/1.1", [*fields, ("Content-Length", len(block))]) + block + b"\r\n\r\n"


def compress_member(record: bytes) -> bytes:
    """A gzip member of its own for each record, without a time stamp, so that readers can seek."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


class _RollingWriter:
    """Writes records to files that are closed once they reach ``file_bytes``."""

    def __init__(self, folder: str, file_bytes: int):
        self.fs, self.root = pafs.FileSystem.from_uri(folder)
        self.attempt = uuid.uuid4().hex
        self.file_bytes = file_bytes
        self.files: list[tuple[int, str, str, int, int]] = []
        self.out = None
        self.shard = None

    def write(self, shard: int, page: Page) -> None:
        if shard != self.shard:
            self.close()
            self.shard, self.number = shard, 0
        if self.out is None:
            self.file = f"pages-{shard:06d}-{self.number:04d}.warc.gz"
            self.temporary = f"_temporary/{self.attempt}/{self.file}"
            path = posixpath.join(self.root, self.temporary)
            self.fs.create_dir(posixpath.dirname(path), recursive=True)
            self.out, self.records, self.size = self.fs.open_output_stream(path, compression=None), 0, 0
        member = compress_member(encode_record(page))
        self.out.write(member)
        self.records += 1
        self.size += len(member)
        if self.size >= self.file_bytes:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.files.append((self.shard, self.file, self.temporary, self.records, self.size))
            self.out = None
            self.number += 1


def _store_uri(folder: str) -> str:
    """The folder as Arrow names it; Spark's names for S3 stores are not known there."""
    for scheme in ("s3a://", "s3n://"):
        if folder.startswith(scheme):
            return "s3://" + folder.removeprefix(scheme)
    return folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"


def write_archives(
    records: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write page records below a new ``folder`` that all executors reach; return the manifest.

    The manifest is stored as ``folder/manifest`` and lists each file with its records
    and size. No records give an empty manifest.
    """
    spark = records.sparkSession
    uri = _store_uri(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = _RollingWriter(uri, file_bytes)
        for batch in batches:
            for row in batch.to_pylist():
                shard = row.pop("shard")
                writer.write(shard, Page(**row))
        writer.close()
        names = [c.split()[0] for c in MANIFEST.split(", ")]
        types = [pa.int32(), pa.string(), pa.string(), pa.int64(), pa.int64()]
        columns = list(zip(*writer.files)) or [[]] * len(names)
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    planned = mark_revisits(assign_shards(records, shard_bytes))
    columns = ("shard", "key", "url", "payload", "digest", "refers_to")
    ordered = planned.select(*columns).repartition("shard").sortWithinPartitions("shard", "key", "url", "digest")
    listed = f"{folder}/manifest"
    ordered.mapInArrow(write, MANIFEST).write.parquet(listed)
    manifest = spark.read.parquet(listed)
    _publish(manifest, uri)
    return manifest


def _publish(manifest: DataFrame, uri: str) -> None:
    """Give every listed file its final name; files already renamed are left alone."""

    def rename(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, root = pafs.FileSystem.from_uri(uri)
        for files in batches:
            for temporary, file in zip(files.temporary, files.file):
                source = posixpath.join(root, temporary)
                if fs.get_file_info(source).type != pafs.FileType.NotFound:
                    fs.move(source, posixpath.join(root, file))
            yield files[["file"]]

    manifest.select("temporary", "file").mapInPandas(rename, "file string").write.format("noop").mode(
        "overwrite"
    ).save()


def read_members(stream) -> Iterator[bytes]:
    """The records of a WARC file, one gzip member at a time."""
    unpacker, parts = zlib.decompressobj(31), []
    data = stream.read(_READ_BYTES)
    while data:
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(31), []
        data = data or stream.read(_READ_BYTES)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _key(name: str | None) -> int | None:
    digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of a record written by ``encode_record``."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _fields(head)
    block = rest[: int(warc["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    return warc, _fields(http), payload


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives that the manifest lists: headers, sizes and digest as stored."""
    uri = _store_uri(folder)
    names = [c.split()[0] for c in RECORD.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, root = pafs.FileSystem.from_uri(uri)
        for files in batches:
            for file in files.file:
                rows = []
                with fs.open_input_stream(posixpath.join(root, file), compression=None) as stream:
                    for record in read_members(stream):
                        warc, http, _ = parse_record(record)
                        digest = base64.b32decode(warc["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                        rows.append(
                            (
                                _key(warc["WARC-Record-ID"]),
                                warc.get("WARC-Target-URI"),
                                warc["WARC-Type"],
                                digest,
                                int(http["Content-Length"]),
                                _key(warc.get("WARC-Refers-To")),
                            )
                        )
                table = pd.DataFrame(rows, columns=names)
                yield table.astype({"key": "Int64", "refers_to": "Int64", "payload_bytes": "int64"})

    files = spark.read.parquet(f"{folder}/manifest").select("file")
    return files.repartition(spark.sparkContext.defaultParallelism, "file").mapInPandas(read, RECORD)
