"""Following a landing folder: how many records of each file are new, repeated or unreadable.

A row belongs to the first file that holds it, by the time the files were modified and then by
path. Files can arrive in another order, so a row changes its owner when an earlier file
arrives late. The distinct rows of every file are kept by the month of their date. Equal
rows have the same date, so a batch settles the owners again in the months it touches, and
nothing is held in memory between batches. Taking in a file twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll import schema as S
from tillroll.functions.dates import parse_invoice_time
from tillroll.session import cut_lineage
from tillroll.sources.drops import parse_drops, typed_records
from tillroll.streaming.merge import Months, in_months
from tillroll.streaming.months import MonthTable

_ROWS = "source_path string, modified timestamp, year int, month int, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in S.RAW_SCHEMA
)
_FILES = "path string, records bigint, quarantined bigint"
_OWNED = "year int, month int, source_path string, new_rows bigint"


class LandedRows:
    """The distinct parsed rows of each landed file, in folders by month."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def add(self, rows: DataFrame) -> Months:
        """Store rows that have their file and its time; returns the months they are dated in."""
        time = parse_invoice_time(F.col("invoice_date"))
        dated = rows.withColumns({"year": F.year(time).cast("int"), "month": F.month(time).cast("int")})
        dated = cut_lineage(dated.select("source_path", "modified", "year", "month", *S.RAW_COLUMNS).distinct())
        dated.repartitionByRange("year", "month", "source_path").write.mode("append").partitionBy("year", "month").parquet(self.path)
        return [tuple(row) for row in dated.select("year", "month").distinct().collect()]

    def table(self, months: Months | None = None) -> DataFrame:
        stored = self.spark.read.schema(_ROWS).parquet(self.path)
        return stored if months is None else stored.where(in_months(months))


def owned_rows(rows: DataFrame) -> DataFrame:
    """How many rows of each month belong to each file."""
    first = F.min(F.struct("modified", "source_path")).alias("_owner")
    owners = rows.groupBy("year", "month", *S.RAW_COLUMNS).agg(first)
    return owners.groupBy("year", "month", F.col("_owner.source_path").alias("source_path")).agg(F.count("*").alias("new_rows"))


def start_folder_load(files: DataFrame, root: str, available_now: bool = True) -> list[StreamingQuery]:
    """Take in a stream of landed files; ``root`` holds all that is stored, with the unreadable records in ``quarantine``."""
    spark = files.sparkSession
    rows = LandedRows(spark, f"{root}/rows")
    owned = MonthTable(spark, f"{root}/owned", owned_rows, _OWNED)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        typed = cut_lineage(typed_records(batch))
        counts = typed.groupBy(F.col("source_path").alias("path")).agg(
            F.count("*").alias("records"), F.count("reason").alias("quarantined")
        )
        landed = batch.select("path", F.col("modificationTime").alias("modified"))
        landed.join(counts, "path", "left").select(
            "path", F.coalesce("records", F.lit(0)).alias("records"), F.coalesce("quarantined", F.lit(0)).alias("quarantined")
        ).write.mode("append").parquet(f"{root}/files")
        parsed = typed.where("reason IS NULL").join(landed.withColumnRenamed("path", "source_path"), "source_path")
        owned.refresh(rows, rows.add(parsed), batch_id)

    writers = [
        files.writeStream.foreachBatch(take_in).option("checkpointLocation", f"{root}/checkpoints/rows"),
        parse_drops(files)[1].writeStream.format("parquet")
        .option("path", f"{root}/quarantine").option("checkpointLocation", f"{root}/checkpoints/quarantine"),
    ]
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return [writer.trigger(**trigger).start() for writer in writers]


def folder_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per file taken in so far: its records, and how many are unreadable, repeated and new.

    A row is repeated if its file or an earlier one holds an equal row before it.
    """
    files = spark.read.schema(_FILES).parquet(f"{root}/files").distinct()
    owned = MonthTable(spark, f"{root}/owned", owned_rows, _OWNED).table()
    new = owned.groupBy(F.col("source_path").alias("path")).agg(F.sum("new_rows").alias("_new"))
    new_rows = F.coalesce("_new", F.lit(0))
    return files.join(new, "path", "left").select(
        "path", "records", "quarantined", (F.col("records") - F.col("quarantined") - new_rows).alias("repeated"), new_rows.alias("new_rows")
    )
