"""Stream sources: order records and text lines arriving as files in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.sources.tables import ORDER_EVENTS, SCHEMAS, table_path
from rivulet.sources.text import LINE

# Bytes of files that one micro-batch of a table takes, so that a large table is read in parts.
BATCH_BYTES = 100 * 2**30


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    glob: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder``, read with a fixed schema (never inferred).

    ``glob`` limits the files taken (for example one table's name); ``max_files`` bounds a
    micro-batch.  Files are taken oldest first.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """The domain table ``name`` of ``folder`` read as a stream with its fixed schema.

    The table may be one Parquet file or a folder of part files.  The path is given as a
    glob (the last letter as a one-letter class), because the file source lists a glob's
    matches whether they are files or folders, while a plain path must be a folder.
    A micro-batch takes ``max_files`` files, or else files of ``BATCH_BYTES`` together.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false")
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = reader.option(*limit)
    base = table_path(folder, name)
    return reader.parquet(f"{base[:-1]}[{base[-1]}]")


def order_stream(spark: SparkSession, folder: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Order records arriving as Parquet files, typed by the order schema."""
    return file_stream(spark, folder, ORDER_EVENTS, glob, max_files)


def with_event_time(orders: DataFrame) -> DataFrame:
    """Add ``event_time``: ``create_time`` (epoch milliseconds) as a UTC timestamp."""
    return orders.withColumn("event_time", F.timestamp_millis("create_time"))


def line_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Text lines of files arriving in a watched folder, as one ``line`` column."""
    reader = spark.readStream.schema(LINE).option("lineSep", "\n")  # a carriage return is part of its line
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.text(folder)
