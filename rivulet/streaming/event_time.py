"""Event-time order streams: arrival-order watermarks, clamped time and closed windows.

A stream of order records runs in two stages.

1. *Annotate* (``annotate_arrivals``): each micro-batch is handed to ``foreachBatch`` as an
   ordinary DataFrame.  For every row it finds the greatest ``create_time`` of all rows
   that arrived before it, in this batch and every earlier one, with the bucketed prefix
   scan of ``rivulet.operators.ordered``.  The greatest value so far is carried from batch
   to batch in a one-row record per batch.  From it follow the row's watermark, whether
   it is late, and its clamped event time.  Late rows also go to a quarantine table.
   Batches are written to ``batch_id=N`` folders, the carried maximum last, which marks
   the batch done: a replayed batch that already finished is skipped, and a finished
   output folder is never replaced.
2. *Window* (``closed_windows`` and friends): the annotated rows are read back as a
   stream, and Spark's own watermark and windowed aggregation emit each window once, when
   the watermark passes its end, to an append-only table.
   For running totals (``closed_windows_running``) a third stream reads the closed windows
   back and carries each user's total, and that of all users, from batch to batch.

Micro-batches must follow arrival order: files land in the order their records arrived.  A
batch that goes back behind an earlier one fails.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators.event_time import DELAY_MS, WINDOW_MS, window_start_ms
from rivulet.operators.groups import arrow_schema, in_batches, rows_of
from rivulet.operators.ordered import ARRIVAL_ORDER, balanced_bucket, prior_max
from rivulet.sources.tables import ORDER_EVENTS
from rivulet.streaming import sinks
from rivulet.streaming.batches import check_order, earlier_batch, run_once_per_batch, write_once
from rivulet.streaming.ordered import running_totals
from rivulet.streaming.runner import run
from rivulet.streaming.state import first_arrivals, running_total_by_key

ANNOTATED = T.StructType(
    [
        *ORDER_EVENTS.fields,
        T.StructField("watermark", T.LongType()),
        T.StructField("late", T.BooleanType()),
        T.StructField("clamped_time", T.LongType()),
    ]
)

LATE_COLUMNS = ["feed", "feed_offset", "order_id", "user_id", "money", "create_time", "watermark"]


def annotate_batch(
    batch: DataFrame, carried: int | None, delay_ms: int = DELAY_MS, size_ms: int = WINDOW_MS
) -> DataFrame:
    """Annotate one batch of order records given the greatest earlier ``create_time``."""
    bucket = balanced_bucket(batch, F.unix_micros("arrival_time"))
    seen = prior_max(batch, "create_time", ARRIVAL_ORDER, bucket, out="_prior")
    prior = F.greatest(F.col("_prior"), F.lit(carried).cast("long"))
    end = window_start_ms(F.col("create_time"), size_ms) + F.lit(size_ms)
    return seen.select(
        *ORDER_EVENTS.fieldNames(),
        (prior - F.lit(delay_ms)).alias("watermark"),
        F.coalesce(end <= prior - F.lit(delay_ms), F.lit(False)).alias("late"),
        F.greatest(prior, F.col("create_time")).alias("clamped_time"),
    )


def annotate_arrivals(orders: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Run stage 1 over the order stream ``orders`` into ``out``.

    Writes ``out/rows`` (every record with watermark, late flag and clamped time),
    ``out/late`` (late records with the watermark they saw) and small bookkeeping folders.
    """
    spark = orders.sparkSession

    def work(batch: DataFrame, batch_id: int) -> None:
        before = earlier_batch(spark, f"{out}/_maxes", batch_id)
        carried, last = (None, None) if before is None else before.select("seen_max", "last_arrival").first()
        span = batch.agg(F.min(F.unix_micros("arrival_time")), F.max(F.unix_micros("arrival_time"))).first()
        check_order(None in (last, span[0]) or last <= span[0], batch_id, "arrival_time")
        path = f"{out}/rows/batch_id={batch_id}"
        write_once(annotate_batch(batch, carried), path)
        rows = spark.read.schema(ANNOTATED).parquet(path)
        write_once(rows.where("late").select(*LATE_COLUMNS), f"{out}/late/batch_id={batch_id}")
        # Cumulative, and written even for an empty batch, so the next batch reads one row.
        seen = F.greatest(F.max("clamped_time"), F.lit(carried).cast("long")).alias("seen_max")
        latest = F.greatest(F.lit(last).cast("long"), F.lit(span[1]).cast("long")).alias("last_arrival")
        rows.agg(seen).select("seen_max", latest).write.mode("overwrite").parquet(f"{out}/_maxes/batch_id={batch_id}")

    run_once_per_batch(orders, out, checkpoint, work, "_maxes", trigger)


def annotated_stream(spark: SparkSession, out: str) -> DataFrame:
    """Stage-1 rows of ``out`` read back as a stream."""
    return spark.readStream.schema(ANNOTATED).parquet(f"{out}/rows")


def read_late(spark: SparkSession, out: str) -> DataFrame:
    """The quarantine of late records written by stage 1."""
    schema = T.StructType([f for f in ANNOTATED.fields if f.name in LATE_COLUMNS])
    return spark.read.schema(schema).parquet(f"{out}/late").select(*LATE_COLUMNS)


def _windowed(rows: DataFrame, time_ms: str, delay_ms: int, size_ms: int) -> DataFrame:
    ts = rows.withColumn("_ts", F.timestamp_millis(time_ms)).withWatermark("_ts", f"{delay_ms} milliseconds")
    return ts.groupBy(F.window("_ts", f"{size_ms} milliseconds"), "user_id")


def closed_windows(
    spark: SparkSession, out: str, table: str, checkpoint: str, clamped: bool, delay_ms: int = DELAY_MS,
    size_ms: int = WINDOW_MS, trigger: dict | None = None,
) -> None:
    """Stage 2: append each closed window's ``(window_start, user_id, total)`` once to ``table``.

    With ``clamped`` windows follow the clamped event time and no row is late; otherwise
    they follow ``create_time`` and late rows are left out.
    """
    rows = annotated_stream(spark, out)
    if not clamped:
        rows = rows.where(~F.col("late"))
    sums = _windowed(rows, "clamped_time" if clamped else "create_time", delay_ms, size_ms).agg(
        F.coalesce(F.sum("money"), F.lit(0)).alias("total")
    )
    result = sums.select(F.unix_millis(F.col("window.start")).alias("window_start"), "user_id", "total")
    sinks.append_table(result, table, checkpoint, trigger)


WINDOW_STATS_SQL = """
SELECT user_id AS userId, count(1) AS totalCount, max(money) AS maxMoney, min(money) AS minMoney
FROM {view}
GROUP BY window(event_time, '{size_ms} milliseconds'), user_id
"""


def closed_window_stats_sql(
    spark: SparkSession, out: str, table: str, checkpoint: str, view: str = "clamped_orders",
    delay_ms: int = DELAY_MS, size_ms: int = WINDOW_MS, trigger: dict | None = None,
) -> None:
    """Stage 2 in SQL: register the clamped stream as a view with an event-time column and
    append count, largest and smallest amount per user and closed window (bounds not kept)."""
    rows = (
        annotated_stream(spark, out)
        .withColumn("event_time", F.timestamp_millis("clamped_time"))
        .withWatermark("event_time", f"{delay_ms} milliseconds")
    )
    rows.createOrReplaceTempView(view)
    stats = spark.sql(WINDOW_STATS_SQL.format(view=view, size_ms=size_ms))
    sinks.append_table(stats, table, checkpoint, trigger)


def closed_windows_running(
    spark: SparkSession, out: str, table: str, checkpoint: str, delay_ms: int = DELAY_MS,
    size_ms: int = WINDOW_MS, trigger: dict | None = None, value_state: bool = False, clamped: bool = False,
) -> None:
    """Running totals: after each closed window append the user's total so far, and that of
    all users, kept across micro-batches and restarts.  ``clamped`` is as in ``closed_windows``.

    By default the closed windows go to ``<table>-windows`` and a third stream reads them
    back and adds the totals (``running_totals``).  With ``value_state`` the total is a
    ``transformWithStateInPandas`` value state right after the windowed aggregation, in the
    same query, which calls Python for each user and micro-batch.
    """
    if not value_state:
        windows_table = f"{table}-windows"
        closed_windows(spark, out, windows_table, f"{checkpoint}/windows", clamped=clamped, delay_ms=delay_ms,
                       size_ms=size_ms, trigger=trigger)
        windows = spark.readStream.schema(WINDOW_TOTALS).parquet(windows_table)
        running_totals(windows, table, f"{checkpoint}/running", trigger=trigger)
        return
    rows = annotated_stream(spark, out).where(~F.col("late"))
    sums = _windowed(rows, "create_time", delay_ms, size_ms).agg(
        F.coalesce(F.sum("money"), F.lit(0)).alias("total")
    )
    windows = sums.select("user_id", F.unix_millis(F.col("window.start")).alias("window_start"), "total")
    running = running_total_by_key(windows, "user_id")
    sinks.append_table(running, table, checkpoint, trigger)


def first_stamped(spark: SparkSession, out: str, table: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Append each order id's first arrival, with its clamped time, once to ``table``.

    Redelivered orders move the clock too: where one comes later than the order itself, a row
    without an order tells its time.
    """
    firsts = first_arrivals(annotated_stream(spark, out), "order_id", ARRIVAL_ORDER, newest="clamped_time")
    newest = F.col("newest_clamped_time")
    tick = F.struct(*(newest.alias(f.name) if f.name == "clamped_time" else F.lit(None).cast(f.dataType).alias(f.name) for f in ANNOTATED))
    order = F.when(F.col("new"), F.struct(*ANNOTATED.fieldNames()))
    both = F.array_compact(F.array(order, F.when(~F.col("new") | (newest > F.col("clamped_time")), tick)))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = sinks.checked_arrivals(batch).select(F.inline(both))
        write_once(rows, f"{table}/batch_id={batch_id}", stateful=True)

    run(firsts.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).outputMode("update"), trigger)


def each_closed_window(
    rows: DataFrame, table: str, checkpoint: str, fn: Callable[[int, int, list[dict]], Iterator[tuple]], schema: str,
    delay_ms: int = DELAY_MS, size_ms: int = WINDOW_MS, trigger: dict | None = None,
) -> None:
    """As soon as a window of clamped time closes, hand each user's orders in it to ``fn``.

    ``fn(window_start, user_id, orders)`` gets them whole, once and in arrival order, and yields
    rows of ``schema``, which are appended once to ``table``.  Spark's state holds the orders of
    open windows only, and its watermark closes them.
    """
    order = F.when(F.col("order_id").isNotNull(), F.struct(*ARRIVAL_ORDER, "order_id", "money", "create_time"))
    held = _windowed(rows, "clamped_time", delay_ms, size_ms).agg(F.sort_array(F.collect_list(order)).alias("orders"))
    closed = held.where("user_id is not null").select(F.unix_millis("window.start").alias("window_start"), "user_id", "orders")
    out = arrow_schema(rows, schema)

    def hand_over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from in_batches((row for window in rows_of(batches) for row in fn(*window)), out)

    sinks.append_table(closed.mapInArrow(hand_over, schema), table, checkpoint, trigger)


WINDOW_TOTALS = T.StructType(
    [T.StructField("window_start", T.LongType()), T.StructField("user_id", T.LongType()), T.StructField("total", T.LongType())]
)
