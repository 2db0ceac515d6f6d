"""Continuous ingest of landed export files into the cleaned line table.

Landed files arrive as a stream of (path, modificationTime, length,
content) rows, either from Spark's ``binaryFile`` source over a landing
folder or from a Parquet listing table. Each batch is parsed and merged into
the stored cleaned lines, which adds only raw rows not seen before: they are
looked up in the months the batch falls in, so no state grows with the
history, and a line is accepted whatever its delay. A batch repeated after a
restart adds nothing. Unreadable records go to a file sink as quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources.drops import parse_drops
from tillroll.sources.tables import stream_table
from tillroll.streaming.merge import CleanedLineStore

DROPS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def landing_folder_stream(spark: SparkSession, landing_dir: str, max_files: int | None = None) -> DataFrame:
    """Files landing in a folder tree, as a binaryFile stream."""
    reader = spark.readStream.format("binaryFile").schema(DROPS_SCHEMA).option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(landing_dir)


def listing_table_stream(spark: SparkSession, folder: str, name: str = "invoice_drops", max_files: int | None = None) -> DataFrame:
    """Landed files listed by the table ``name`` in ``folder`` as a stream."""
    return stream_table(spark, folder, name, DROPS_SCHEMA, max_files)


def start_drop_ingest(
    drops: DataFrame,
    lines_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the cleaned-lines and quarantine queries over a stream of landed files.

    The lines are a ``CleanedLineStore`` at ``lines_path``.
    """
    store = CleanedLineStore(drops.sparkSession, lines_path)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        store.merge(parse_drops(batch)[0])

    root = checkpoint_dir.rstrip("/")
    writers = [
        drops.writeStream.foreachBatch(take_in).option("checkpointLocation", f"{root}/lines"),
        parse_drops(drops)[1].writeStream.format("parquet").option("path", quarantine_path).option("checkpointLocation", f"{root}/quarantine"),
    ]
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return [writer.trigger(**trigger).start() for writer in writers]
