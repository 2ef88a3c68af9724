"""Exactly-once sinks: an append-only table and a table with one row per key.

The append sink is Spark's file sink: its commit log under the checkpoint lists the files
of every finished micro-batch, so a replayed batch never adds rows twice.

The keyed table is a plain Parquet table, cut into parts.  A micro-batch first writes the new
content of the parts it touches to a staging folder, then puts it in their place.  The table
changes only once staging is finished, and a replayed batch uses what is staged, so it leaves
the same table, whether its rows replace or add to those stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rivulet.functions.checks import fail_when
from rivulet.streaming.batches import committed, run_through, write_once
from rivulet.streaming.runner import run

# Parts of a keyed table whose keys have no natural order.
PARTS = 64


def append_table(
    stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, mode: str = "append",
    settings: dict[str, str] | None = None,
) -> StreamingQuery:
    """Append every final row of ``stream`` to the Parquet table at ``path``, exactly once.

    ``settings`` are SQL settings the query needs when it first starts (see ``run``).
    """
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode(mode)
    )
    return run(writer, trigger, settings=settings, spark=stream.sparkSession)


def _with_part(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("part", T.LongType())])


def replace_parts(rows: DataFrame, path: str) -> None:
    """Put ``rows`` in the place of all stored rows of the same ``part``; other parts stay."""
    writer = rows.hint("rebalance", "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("part").parquet(path)


def merge_by_key(rows: DataFrame, path: str, keys: list[str], batch_id: int, part: Column | None = None, added: bool = False) -> DataFrame:
    """Merge a micro-batch's rows into the keyed table at ``path``; returns all rows of the parts it touched.

    A row replaces the stored row of its key, or with ``added`` all values are added to it.
    """
    spark, values = rows.sparkSession, [c for c in rows.columns if c not in keys]
    schema, staging = _with_part(rows.schema), f"{path}-staged/{batch_id % 2}"
    staged = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]))
    of_batch = lambda: staged.parquet(staging).where(F.col("batch_id") == batch_id).drop("batch_id")
    if committed(spark, staging) and of_batch().limit(1).count():
        run_through(rows)
    else:
        rows = rows.withColumn("part", F.pmod(F.xxhash64(*keys), F.lit(PARTS)) if part is None else part.cast("long")).persist()
        both = rows.withColumn("_new", F.lit(1))
        if batch_id > 0:
            low, high = rows.agg(F.min("part"), F.max("part")).first()  # prunes the folders to read
            stored = spark.read.schema(schema).parquet(path).where(F.col("part").between(low, high))
            stored = stored.join(rows.select("part").distinct(), "part", "left_semi")
            both = both.unionByName(stored.select(*rows.columns, F.lit(0).alias("_new")))
        newest = F.max_by(F.struct(*values), "_new").alias("_v")
        merged = both.groupBy(*keys, "part").agg(*([F.sum(c).alias(c) for c in values] if added else [newest]))
        merged = merged.select(*keys, *(values if added else [F.col("_v")[c].alias(c) for c in values]), "part")
        merged.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(staging)
        rows.unpersist()
    replace_parts(of_batch(), path)
    return of_batch()


def keyed_table(
    stream: DataFrame, path: str, checkpoint: str, keys: list[str], trigger: dict | None = None, *,
    rows: Callable[[DataFrame], DataFrame] | None = None, part: Column | None = None, added: bool = False,
    after: Callable[[DataFrame], None] | None = None, mode: str = "update", stop_when_idle: bool = True,
) -> StreamingQuery:
    """Keep the Parquet table at ``path`` current: one row per key, merged micro-batch by micro-batch.

    ``rows`` turns a micro-batch into the rows to merge (default: as they are), which replace
    the stored ones or are ``added`` to them.  ``part`` says which part of the table a key
    belongs to; a micro-batch rewrites the parts it touches, so keys that change together
    should share parts.  ``after`` gets all rows of those parts, as often as a batch is replayed.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        touched = merge_by_key(rows(batch) if rows else batch, path, keys, batch_id, part, added)
        if after:
            after(touched)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).outputMode(mode)
    return run(writer, trigger, stop_when_idle=stop_when_idle)


def read_keyed(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The current rows of a keyed table."""
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    return spark.read.schema(_with_part(schema)).parquet(path).select(*schema.fieldNames())


def checked_arrivals(batch: DataFrame) -> DataFrame:
    """An update-mode micro-batch of ``first_arrivals``, with ``new`` for keys not seen before.

    Fails when a later file brought an earlier arrival of a key that is already counted.
    """
    message = F.concat(F.lit("files must land in the order of their records: earlier arrival of "), F.col(batch.columns[0]).cast("string"))
    checked = fail_when(batch, F.col("brought") > F.col("first_seen"), message)
    return checked.withColumn("new", F.col("first_seen") == F.col("last_seen")).drop("first_seen", "last_seen", "brought")


def new_keys(batch: DataFrame) -> DataFrame:
    """The rows of a micro-batch of ``first_arrivals`` whose key was not seen before."""
    return checked_arrivals(batch).where("new").drop("new")


def append_new_keys(
    stream: DataFrame, path: str, checkpoint: str, columns: list[str], trigger: dict | None = None
) -> StreamingQuery:
    """From an update-mode stream of ``first_arrivals``, append each key once to ``path``.

    A micro-batch writes only keys first seen in it into ``batch_id=N`` (overwritten on
    replay), so the table holds every key exactly once.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = new_keys(batch).select(*columns)
        write_once(new, f"{path}/batch_id={batch_id}", stateful=True)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).outputMode("update")
    return run(writer, trigger)
