"""Small helpers for Arrow batches and for tables written between the steps of a job."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.session import new_run_dir


def with_columns(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """The batch with columns added at the end; columns of the same names are replaced."""
    kept = [i for i, name in enumerate(batch.schema.names) if name not in columns]
    return pa.RecordBatch.from_arrays(
        [*(batch.column(i) for i in kept), *columns.values()],
        names=[*(batch.schema.names[i] for i in kept), *columns],
    )


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    Later steps then start from files that every executor can reach, so a lost executor
    costs no recomputation of what came before.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Ids up to this number are sent to every task (a few tens of megabytes); more are joined by a shuffle.
SENT_IDS = 500_000


def with_ids(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Join documents to a stored table of one row per wanted ``doc_id``, without moving the texts if it is short."""
    short = wanted.limit(SENT_IDS + 1).count() <= SENT_IDS
    return docs.join(F.broadcast(wanted) if short else wanted, "doc_id")


# Bits of the table that tells rows to move from rows to leave, 8 MB whatever the data.
PLACES = 1 << 26


def perhaps_among(df: DataFrame, key: Column, ids: DataFrame, name: str) -> DataFrame:
    """Add ``name``: false only where ``key`` is not in the one column of ``ids``.

    The ids are hashed into a bit table of fixed size, so rows without a match need not be
    shuffled to find that out.
    """
    place = lambda c: F.pmod(F.xxhash64(c.cast("long")), F.lit(PLACES)) + 1
    here = place(F.col(ids.columns[0]))
    pieces = ids.groupBy(F.bitmap_bucket_number(here).alias("_piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(here)).alias("_bits"))
    at = F.bitmap_bit_position(place(key))
    byte = F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))
    bit = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (at % 8).cast("int")) == 1
    joined = df.join(F.broadcast(pieces), F.bitmap_bucket_number(place(key)) == F.col("_piece"), "left")
    return joined.withColumn(name, F.coalesce(bit, F.lit(False))).drop("_piece", "_bits")


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop the documents whose ``doc_id`` is in the one column of a stored table; columns stay as they are.

    Only rows that may have to go are joined, so the texts of all others stay in place.
    """
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))  # no name can clash
    told = perhaps_among(whole, F.col("doc.doc_id"), ids, "perhaps")
    found = F.col("doc.doc_id") == F.col(ids.columns[0])
    kept = told.where("not perhaps").union(told.where("perhaps").join(ids, found, "left_anti"))
    return kept.select(*(F.col("doc")[c].alias(c) for c in docs.columns))
