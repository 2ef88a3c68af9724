"""Order-dependent stream jobs run as batch prefix scans inside ``foreachBatch``.

Each micro-batch is an ordinary DataFrame, so the bucketed scans of
``rivulet.operators.ordered`` apply to it unchanged.  What a batch needs from earlier
batches is small and carried in a table beside the output: the greatest value per feed,
each user's last few rows or total, or each word's count.  Every batch writes its rows once,
then merges what it carries into a plain table with one row per key.  A replayed batch keeps
the rows that were finished, and the table is merged from what was staged.
Micro-batches must follow the order column (files arrive in order); where that can be told
from the carried state, a batch that goes back fails.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from rivulet.operators.ordered import balanced_bucket, earlier_totals, last_n_stats, last_rows_per_key, number_per_key, prior_max, running_sum_global
from rivulet.streaming.batches import check_order, earlier_batch, run_once_per_batch, write_once
from rivulet.streaming.runner import run
from rivulet.streaming.sinks import merge_by_key, read_keyed

# Output rows of one key that a task makes at a time in a count window.
PIECE_ROWS = 1 << 16


def clamp_per_feed(
    orders: DataFrame, out: str, checkpoint: str, offsets_per_bucket: int = 1_000_000, trigger: dict | None = None
) -> None:
    """Stream form of the per-feed clamp: ``(feed, feed_offset, create_time, event_time)``.

    ``event_time`` is the greatest ``create_time`` on the row's feed up to its offset,
    over this and all earlier micro-batches.  Writes ``out/rows`` and carries
    ``out/_feed_max`` (one row per feed, cumulative) from batch to batch.
    """
    spark = orders.sparkSession

    def work(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("feed", "feed_offset", "create_time")
        bucket = F.floor(F.col("feed_offset") / F.lit(offsets_per_bucket)).cast("long")
        scanned = prior_max(rows, "create_time", ["feed_offset"], bucket, out="_e", by=["feed"], inclusive=True)
        before = earlier_batch(spark, f"{out}/_feed_max", batch_id)
        if before is not None:
            first = rows.groupBy("feed").agg(F.min("feed_offset").alias("first"))
            back = first.join(before, "feed").where(F.col("first") < F.col("last_offset")).first()
            check_order(back is None, batch_id, f"feed_offset on feed {back and back['feed']}")
            scanned = scanned.join(before.select("feed", F.col("seen_max").alias("_c")), "feed", "left")
        else:
            scanned = scanned.withColumn("_c", F.lit(None).cast("long"))
        result = scanned.select("feed", "feed_offset", "create_time", F.greatest("_e", "_c").alias("event_time"))
        result.write.mode("overwrite").parquet(f"{out}/rows/batch_id={batch_id}")
        maxes = rows.groupBy("feed").agg(F.max("create_time").alias("seen_max"), F.max("feed_offset").alias("last_offset"))
        if before is not None:
            both = maxes.unionByName(before.select(*maxes.columns)).groupBy("feed")
            maxes = both.agg(F.max("seen_max").alias("seen_max"), F.max("last_offset").alias("last_offset"))
        maxes.write.mode("overwrite").parquet(f"{out}/_feed_max/batch_id={batch_id}")

    run_once_per_batch(orders, out, checkpoint, work, "_feed_max", trigger)


def carried(spark: SparkSession, out: str, batch_id: int, schema: str) -> DataFrame:
    """What each key carried from earlier micro-batches: a table with one row per key."""
    return spark.createDataFrame([], schema) if batch_id == 0 else read_keyed(spark, f"{out}/_carried", schema)


def last_n_per_key(
    stream: DataFrame, out: str, checkpoint: str, key: str, value: str, order: list[str], time_col: str,
    keep: list[str], n: int = 5, trigger: dict | None = None,
) -> None:
    """Stream form of the count window over values: per row, count and sum of ``value`` over
    its key's last ``n`` rows in ``order``, across micro-batches.

    Writes ``keep`` columns plus ``n_last`` and ``sum_last`` to ``out/rows``.  The last
    ``n - 1`` rows of each key are carried; a batch reads only those of its own keys.
    """
    spark = stream.sparkSession
    fields = [c for c in dict.fromkeys([*order, value, *keep]) if c != key]

    def work(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(key, *fields).withColumn("_carried", F.lit(False))
        kinds = ", ".join(f"{c}: {batch.schema[c].dataType.simpleString()}" for c in fields)
        kind = f"{key} {batch.schema[key].dataType.simpleString()}, last_rows array<struct<{kinds}>>"
        tails = carried(spark, out, batch_id, kind)
        seen = batch.select(F.col(key).alias("_k")).distinct()
        mine = tails.join(seen, tails[key].eqNullSafe(seen["_k"]), "left_semi")
        rows = rows.unionByName(mine.select(key, F.explode("last_rows").alias("_r")).select(
            key, *[F.col("_r")[c].alias(c) for c in fields], F.lit(True).alias("_carried")
        ))
        rows = rows.persist()
        try:
            bucket = balanced_bucket(rows, F.unix_micros(time_col), min_buckets=1)
            stats = last_n_stats(rows, key, value, order, bucket, n)
            write_once(stats.where(~F.col("_carried")).select(*keep, "n_last", "sum_last"), f"{out}/rows/batch_id={batch_id}")
            new_tails = last_rows_per_key(rows, key, order, fields, bucket, n - 1)
            merge_by_key(new_tails, f"{out}/_carried", [key], batch_id)
        finally:
            rows.unpersist()

    run(stream.writeStream.foreachBatch(work).option("checkpointLocation", checkpoint), trigger)


def running_totals(
    windows: DataFrame, out: str, checkpoint: str, key: str = "user_id", group: str = "window_start",
    value: str = "total", trigger: dict | None = None,
) -> None:
    """Append each row of ``windows`` to ``out/rows`` with two totals so far, over all micro-batches.

    ``key_total`` sums ``value`` over the key's rows up to this one, ``all_total`` over all
    rows up to this one in the order of ``group``, then ``key`` (nulls first).  A key has one
    row a group, and micro-batches must bring groups in rising order, as closed windows do.
    Each key's total and one total of everything are carried from batch to batch.
    """
    spark = windows.sparkSession

    def work(batch: DataFrame, batch_id: int) -> None:
        before = earlier_batch(spark, f"{out}/_all", batch_id)
        total = 0 if before is None else before.first()["total"]
        so_far = W.partitionBy(key).orderBy(group).rowsBetween(W.unboundedPreceding, W.currentRow)
        rows = batch.select(group, key, value).withColumn("_sum", F.sum(value).over(so_far))
        kind = f"{key} {batch.schema[key].dataType.simpleString()}, key_total long"
        old = carried(spark, out, batch_id, kind).select(F.col(key).alias("_k"), F.col("key_total").alias("_old"))
        rows = rows.join(old, F.col(key).eqNullSafe(F.col("_k")), "left").drop("_k")
        rows = rows.withColumn("key_total", F.coalesce("_sum", F.lit(0)) + F.coalesce("_old", F.lit(0))).drop("_sum", "_old")
        rows = running_sum_global(rows, value, group, key, "all_total").withColumn("all_total", F.col("all_total") + F.lit(total))
        path = f"{out}/rows/batch_id={batch_id}"
        write_once(rows, path)
        rows = spark.read.schema(rows.schema).parquet(path)
        added = F.coalesce(F.sum(value), F.lit(0)) + F.lit(total)
        rows.agg(added.alias("total")).write.mode("overwrite").parquet(f"{out}/_all/batch_id={batch_id}")
        newest = rows.groupBy(key).agg(F.max_by("key_total", group).alias("key_total"))
        merge_by_key(newest, f"{out}/_carried", [key], batch_id)

    run(windows.writeStream.foreachBatch(work).option("checkpointLocation", checkpoint), trigger)


def sliding_count_window(
    keys: DataFrame, out: str, checkpoint: str, key: str, size: int = 5, slide: int = 1,
    trigger: dict | None = None,
) -> None:
    """On every ``slide``-th occurrence of a key, append ``(key, n)`` to ``out/rows``: how many of
    its last ``size`` occurrences exist, this one included.

    Every occurrence counts one, so the k-th gives ``min(k, size)`` and a count per key is all
    that is carried.  A frequent key's output rows are made in pieces, spread over all tasks.
    """
    spark = keys.sparkSession

    def work(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(key).agg(F.count(F.lit(1)).alias("_new"))
        old = carried(spark, out, batch_id, f"{key} {batch.schema[key].dataType.simpleString()}, seen long")
        old = old.select(F.col(key).alias("_k"), F.col("seen").alias("_old"))
        counts = counts.join(old, F.col(key).eqNullSafe(F.col("_k")), "left")
        counts = counts.select(key, F.coalesce("_old", F.lit(0)).cast("long").alias("_old"), "_new")
        first, last = F.floor(F.col("_old") / slide) + 1, F.floor((F.col("_old") + F.col("_new")) / slide)
        due = counts.select(key, first.alias("_first"), last.alias("_last")).where("_first <= _last")
        pieces = due.select(key, "_last", F.explode(F.sequence("_first", "_last", F.lit(PIECE_ROWS).cast("long"))).alias("_from"))
        until = F.least(F.col("_from") + F.lit(PIECE_ROWS - 1), F.col("_last"))
        shown = pieces.repartition(key, "_from").select(key, F.explode(F.sequence("_from", until)).alias("_at"))
        write_once(shown.select(key, F.least(F.col("_at") * slide, F.lit(size)).cast("long").alias("n")), f"{out}/rows/batch_id={batch_id}")
        newest = counts.select(key, (F.col("_old") + F.col("_new")).alias("seen"))
        merge_by_key(newest, f"{out}/_carried", [key], batch_id)

    run(keys.writeStream.foreachBatch(work).option("checkpointLocation", checkpoint), trigger)


def above_usual(
    stream: DataFrame, out: str, checkpoint: str, key: str, value: str, order: list[str], keep: list[str], factor: int, history: int,
    rows: Callable[[DataFrame], DataFrame] | None = None, trigger: dict | None = None,
) -> None:
    """Append to ``out/rows`` every row whose ``value`` is over ``factor`` times the mean of its key's earlier rows.

    ``(key, value, *keep, earlier_n, earlier_sum)``.  A row is judged once its key has at least
    ``history`` earlier rows, in this or any earlier micro-batch.  Rows without a key or value
    do not count.  ``order`` begins with a timestamp; a key carries only its number of rows and
    their sum.  ``rows`` turns a micro-batch of the stream (in update mode) into the rows to judge.
    """
    spark = stream.sparkSession

    def work(batch: DataFrame, batch_id: int) -> None:
        new = (rows(batch) if rows else batch).where(F.col(key).isNotNull() & F.col(value).isNotNull())
        new = new.select(key, value, *dict.fromkeys([*keep, *order])).persist()
        kind = f"{key} {new.schema[key].dataType.simpleString()}, n long, total long"
        judged = earlier_totals(new, key, value, order, balanced_bucket(new, F.unix_micros(order[0]), min_buckets=1))
        judged = judged.join(carried(spark, out, batch_id, kind), key, "left")
        n, total = F.col("earlier_n") + F.coalesce("n", F.lit(0)), F.col("earlier_sum") + F.coalesce("total", F.lit(0))
        judged = judged.select(key, value, *keep, n.alias("earlier_n"), total.alias("earlier_sum"))
        high = (F.col("earlier_n") >= history) & (F.col(value) * F.col("earlier_n") > factor * F.col("earlier_sum"))
        write_once(judged.where(high), f"{out}/rows/batch_id={batch_id}")
        added = new.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"))
        merge_by_key(added, f"{out}/_carried", [key], batch_id, added=True)
        new.unpersist()

    mode = "update" if rows else "append"
    run(stream.writeStream.foreachBatch(work).option("checkpointLocation", checkpoint).outputMode(mode), trigger)


PANES = "panes array<struct<pane: long, n: long, total: long, largest: long>>"


def count_windows(
    stream: DataFrame, out: str, checkpoint: str, key: str, value: str, order: list[str], size: int, slide: int,
    rows: Callable[[DataFrame], DataFrame] | None = None, trigger: dict | None = None,
) -> None:
    """After every ``slide``-th row of a key, append what its last ``size`` rows came to, to ``out/rows``.

    ``(key, number, n, total, largest)``: the row's number in ``order``, the rows covered, and
    the sum and maximum of their non-null ``value`` (a whole number).  ``order`` begins with a
    timestamp.  Rows are first added up in panes, as long as ``size`` and ``slide`` both allow;
    each pane then counts towards every window that covers it, so no window is computed from
    its rows and a hot key's panes and windows spread over all tasks.  A key carries its
    number of rows and the panes that later windows need.  ``rows`` turns a micro-batch of the
    stream (in update mode) into the rows to count.
    """
    spark, pane_rows = stream.sparkSession, math.gcd(size, slide)

    def work(batch: DataFrame, batch_id: int) -> None:
        new = (rows(batch) if rows else batch).where(F.col(key).isNotNull()).select(key, value, *order).persist()
        kind = f"{key} {new.schema[key].dataType.simpleString()}, seen long, {PANES}"
        old = carried(spark, out, batch_id, kind).join(new.select(key).distinct(), key, "left_semi")
        numbered = number_per_key(new, key, order, balanced_bucket(new, F.unix_micros(order[0]), min_buckets=1))
        number = F.col("number") + F.coalesce("seen", F.lit(0))
        pane = F.floor((number - 1) / pane_rows).alias("pane")
        fresh = numbered.join(old.select(key, "seen"), key, "left").groupBy(key, pane).agg(
            F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"), F.max(value).alias("largest"), F.max(number).alias("seen")
        )
        kept = old.select(key, F.lit(0).cast("long").alias("seen"), F.explode("panes").alias("p")).select(key, "p.*", "seen")
        merged = F.sum("n").alias("n"), F.sum("total").alias("total"), F.max("largest").alias("largest")
        panes = fresh.unionByName(kept).groupBy(key, "pane").agg(*merged, F.max("seen").alias("seen"))

        first = F.ceil((F.col("pane") + 1) * pane_rows / slide) * slide
        last = F.floor((F.col("pane") * pane_rows + size) / slide) * slide
        ends = F.when(first <= last, F.sequence(first, last, F.lit(slide).cast("long")))
        windows = panes.select(key, "n", "total", "largest", "seen", F.explode(ends).alias("number"))
        # A window is due when this batch brought its last row.
        due = windows.groupBy(key, "number").agg(*merged, F.max(F.col("seen") >= F.col("number")).alias("due")).where("due")
        write_once(due.select(key, "number", "n", "total", "largest"), f"{out}/rows/batch_id={batch_id}")

        seen = panes.groupBy(key).agg(F.max("seen").alias("seen"))
        needed = panes.drop("seen").join(seen, key).where(F.col("pane") * pane_rows + size > F.col("seen"))
        needed = needed.groupBy(key).agg(F.max("seen").alias("seen"), F.collect_list(F.struct("pane", "n", "total", "largest")).alias("panes"))
        merge_by_key(needed, f"{out}/_carried", [key], batch_id)
        new.unpersist()

    mode = "update" if rows else "append"
    run(stream.writeStream.foreachBatch(work).option("checkpointLocation", checkpoint).outputMode(mode), trigger)
