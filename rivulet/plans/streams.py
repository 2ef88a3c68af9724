"""Streaming queries over the order records and the log text.

Each query treats a table's folder as the landing folder of a stream, runs the streaming
job until all present input is processed (``availableNow``, or a one-second processing-time
trigger for the restartable totals, which then checkpoint every second), and returns the
job's output table read back.

Checkpoints and outputs go to ``run_dir``.  A call that names the folder of an earlier call
of the same query goes on where that one stopped, even between two stages of a job: input
already counted is not read again, and the result covers all of it.  Without ``run_dir`` a
fresh folder under the session's shared folder is used, and the query starts from nothing.
For a job that never stops, the functions in ``rivulet.streaming`` take a trigger such as
``{"processingTime": "1 second"}``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window as W

from rivulet.functions.text import tokens
from rivulet.operators import event_time as event_time_windows
from rivulet.operators.ordered import ARRIVAL_ORDER
from rivulet.session import new_run_dir
from rivulet.sources.tables import ORDER_EVENTS
from rivulet.streaming import event_time, sinks, sources, state
from rivulet.streaming import ordered as stream_ordered

# How often a continuous deployment checkpoints progress and state.
CHECKPOINT_TRIGGER = {"processingTime": "1 second"}


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return sources.table_stream(spark, folder, "order_events")


def _log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return sources.table_stream(spark, folder, "log_lines")


def _append_and_read(spark: SparkSession, stream: DataFrame, name: str, run_dir: str | None) -> DataFrame:
    run_dir = run_dir or new_run_dir(spark, name)
    sinks.append_table(stream, f"{run_dir}/table", f"{run_dir}/checkpoint")
    return spark.read.schema(stream.schema).parquet(f"{run_dir}/table")


def _keep_and_read(
    spark: SparkSession, stream: DataFrame, name: str, keys: list[str], run_dir: str | None, trigger: dict | None = None,
    part: Column | None = None,
) -> DataFrame:
    run_dir = run_dir or new_run_dir(spark, name)
    sinks.keyed_table(stream, f"{run_dir}/table", f"{run_dir}/checkpoint", keys, trigger, part=part)
    return sinks.read_keyed(spark, f"{run_dir}/table", stream.schema)


def stream_order_ingest(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Order records ingested as a typed stream with an ``event_time`` timestamp column."""
    stream = sources.with_event_time(_orders(spark, folder)).select(
        "feed", "feed_offset", "order_id", "user_id", "money", "create_time", "event_time"
    )
    return _append_and_read(spark, stream, "stream_order_ingest", run_dir)


def stream_append_sink(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Orders above 5000 appended exactly once to a table."""
    stream = _orders(spark, folder).where(F.col("money") > 5000).select("feed", "feed_offset", "user_id", "money")
    return _append_and_read(spark, stream, "stream_append_sink", run_dir)


def user_totals_restartable(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Per user record count and money total, kept by a restartable streaming aggregation."""
    totals = _orders(spark, folder).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("money"), F.lit(0)).alias("total")
    )
    return _keep_and_read(spark, totals, "user_totals_restartable", ["user_id"], run_dir, CHECKPOINT_TRIGGER)


def order_checkpoint_totals(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Per user totals over 5-second processing-time (arrival) windows, with running totals.

    The streaming aggregation keeps window totals in checkpointed state, without a watermark:
    every record counts, however late its file lands.  Running totals per user are taken over
    the upserted window table, which holds one row per window and user.
    """
    windows = (
        _orders(spark, folder)
        .groupBy(F.window("arrival_time", "5 seconds"), "user_id")
        .agg(F.coalesce(F.sum("money"), F.lit(0)).alias("total"))
        .select(F.col("window.start").alias("window_start"), "user_id", "total")
    )
    table = _keep_and_read(spark, windows, "order_checkpoint_totals", ["window_start", "user_id"], run_dir, CHECKPOINT_TRIGGER,
                           part=F.unix_seconds(F.date_trunc("minute", "window_start")))
    w = W.partitionBy("user_id").orderBy("window_start").rowsBetween(W.unboundedPreceding, W.currentRow)
    return table.withColumn("running_total", F.sum("total").over(w))


def window_totals_upsert(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Per user 5-second event-time window totals, merged by key into a table each micro-batch."""
    windows = (
        _orders(spark, folder)
        .groupBy(event_time_windows.window_start_ms(F.col("create_time")).alias("window_start"), "user_id")
        .agg(F.sum("money").alias("total"))
    )
    minute = F.floor(F.col("window_start") / 60_000)
    return _keep_and_read(spark, windows, "window_totals_upsert", ["window_start", "user_id"], run_dir, part=minute)


def _first_arrivals_table(spark: SparkSession, folder: str, run_dir: str) -> str:
    firsts = state.first_arrivals(_orders(spark, folder), "order_id", ARRIVAL_ORDER)
    sinks.append_new_keys(firsts, f"{run_dir}/orders", f"{run_dir}/checkpoint-orders", ORDER_EVENTS.fieldNames())
    return f"{run_dir}/orders"


def order_dedup_stream(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Each order id once: its first arrival, appended to a table."""
    run_dir = run_dir or new_run_dir(spark, "order_dedup_stream")
    table = _first_arrivals_table(spark, folder, run_dir)
    return spark.read.schema(ORDER_EVENTS).parquet(table).select(*ORDER_EVENTS.fieldNames())


def user_totals_exactly_once(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Per user totals counting each order id once (its first arrival), kept in a table.

    Spark's state holds the order ids seen.  Each micro-batch adds up its new orders by user
    and adds them to the table, which holds one row per user.
    """
    run_dir = run_dir or new_run_dir(spark, "user_totals_exactly_once")
    totals = lambda batch: sinks.new_keys(batch).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("money"), F.lit(0)).alias("total")
    )
    firsts = state.first_arrivals(_orders(spark, folder), "order_id", ARRIVAL_ORDER)
    sinks.keyed_table(firsts, f"{run_dir}/table", f"{run_dir}/checkpoint", ["user_id"], rows=totals, added=True)
    return sinks.read_keyed(spark, f"{run_dir}/table", "user_id long, orders long, total long")


TOP_SPENDERS = "window_start long, place int, user_id long, orders long, total long"


def top_spenders_per_minute(
    spark: SparkSession, folder: str, run_dir: str | None = None, until_stopped: bool = False, top: int = 10
) -> DataFrame:
    """Each minute's ten highest-spending users, kept current in a table while orders arrive.

    Every order id counts once.  A micro-batch adds its new orders to the totals per minute and
    user, then ranks the minutes it touched anew, so a late order moves its minute's ranking.
    The call ends once the present input is used up, or runs until its query is stopped with
    ``until_stopped``; the ranking is then read from ``run_dir`` while it runs
    (``top_spenders_table``).
    """
    run_dir = run_dir or new_run_dir(spark, "top_spenders_per_minute")
    window_start = event_time_windows.window_start_ms(F.col("create_time"), 60_000).alias("window_start")
    totals = lambda batch: sinks.new_keys(batch).where("user_id is not null").groupBy(window_start, "user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("money"), F.lit(0)).alias("total")
    )
    place = F.row_number().over(W.partitionBy("window_start").orderBy(F.desc("total"), "user_id"))

    def rank(touched: DataFrame) -> None:
        ranked = touched.withColumn("place", place).where(F.col("place") <= top)
        sinks.replace_parts(ranked.select("window_start", "place", "user_id", "orders", "total", "part"), f"{run_dir}/ranking")

    firsts = state.first_arrivals(_orders(spark, folder), "order_id", ARRIVAL_ORDER)
    sinks.keyed_table(
        firsts, f"{run_dir}/totals", f"{run_dir}/checkpoint", ["window_start", "user_id"], CHECKPOINT_TRIGGER if until_stopped else None,
        rows=totals, added=True, part=F.col("window_start"), after=rank, stop_when_idle=not until_stopped,
    )
    return top_spenders_table(spark, run_dir)


def top_spenders_table(spark: SparkSession, run_dir: str) -> DataFrame:
    """The ranking that ``top_spenders_per_minute`` keeps in ``run_dir``, as it stands."""
    return sinks.read_keyed(spark, f"{run_dir}/ranking", TOP_SPENDERS)


def word_count_stream_restart(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Running word counts over a stream of log lines, upserted into a table."""
    counts = (
        _log_lines(spark, folder)
        .select(F.explode(tokens(F.col("line"))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return _keep_and_read(spark, counts, "word_count_stream_restart", ["word"], run_dir, CHECKPOINT_TRIGGER)


def stream_word_count_window(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """On every word occurrence, the count of that word's last five occurrences."""
    words = _log_lines(spark, folder).select(F.explode(tokens(F.col("line"))).alias("word"))
    run_dir = run_dir or new_run_dir(spark, "stream_word_count_window")
    stream_ordered.sliding_count_window(words, f"{run_dir}/out", f"{run_dir}/checkpoint", "word", size=5)
    return spark.read.schema("word string, n long").parquet(f"{run_dir}/out/rows").select("word", "n")


def stream_word_count_processing_time(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Word counts in 3-second tumbling wall-clock windows over a stream of log lines.

    Each micro-batch is stamped with the time it runs, so the window bounds depend on when
    the job runs; the counts summed over windows equal the plain word counts.
    """
    counts = (
        _log_lines(spark, folder)
        .select(F.current_timestamp().alias("seen_at"), F.explode(tokens(F.col("line"))).alias("word"))
        .withWatermark("seen_at", "3 seconds")
        .groupBy(F.window("seen_at", "3 seconds"), "word")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("window.start").alias("window_start"), "word", "n")
    )
    return _keep_and_read(spark, counts, "stream_word_count_processing_time", ["window_start", "word"], run_dir)


def _annotated(spark: SparkSession, folder: str, name: str, run_dir: str | None) -> str:
    run_dir = run_dir or new_run_dir(spark, name)
    event_time.annotate_arrivals(_orders(spark, folder), f"{run_dir}/annotated", f"{run_dir}/checkpoint-annotate")
    return run_dir


WINDOW_TOTALS = T.StructType(
    [T.StructField("window_start", T.LongType()), T.StructField("user_id", T.LongType()), T.StructField("total", T.LongType())]
)


def _running_totals(spark: SparkSession, run_dir: str) -> DataFrame:
    schema = "window_start long, user_id long, total long, key_total long, all_total long"
    return spark.read.schema(schema).parquet(f"{run_dir}/table/rows")


def order_window_sum_closed(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Closed 5-second window totals per user, late rows dropped, each window appended once."""
    run_dir = _annotated(spark, folder, "order_window_sum_closed", run_dir)
    event_time.closed_windows(spark, f"{run_dir}/annotated", f"{run_dir}/table", f"{run_dir}/checkpoint", clamped=False)
    return spark.read.schema(WINDOW_TOTALS).parquet(f"{run_dir}/table")


def late_order_quarantine(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Late order records, written to a side table while on-time rows feed the window totals."""
    run_dir = _annotated(spark, folder, "late_order_quarantine", run_dir)
    event_time.closed_windows(spark, f"{run_dir}/annotated", f"{run_dir}/table", f"{run_dir}/checkpoint", clamped=False)
    return event_time.read_late(spark, f"{run_dir}/annotated")


def order_window_totals(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Windows on clamped event time: window, per-user running and all-user running totals,
    all appended once when the window closes."""
    run_dir = _annotated(spark, folder, "order_window_totals", run_dir)
    event_time.closed_windows_running(
        spark, f"{run_dir}/annotated", f"{run_dir}/table", f"{run_dir}/checkpoint", clamped=True
    )
    return _running_totals(spark, run_dir).select(
        "window_start", "user_id", "total",
        F.col("key_total").alias("user_running_total"), F.col("all_total").alias("all_running_total"),
    )


def order_sql_window_stats(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """SQL statistics per user and closed window over the clamped order stream."""
    run_dir = _annotated(spark, folder, "order_sql_window_stats", run_dir)
    event_time.closed_window_stats_sql(spark, f"{run_dir}/annotated", f"{run_dir}/table", f"{run_dir}/checkpoint")
    schema = "userId long, totalCount long, maxMoney long, minMoney long"
    return spark.read.schema(schema).parquet(f"{run_dir}/table")


def order_running_total_per_user(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """After each closed window, the user's total so far, carried between micro-batches."""
    run_dir = _annotated(spark, folder, "order_running_total_per_user", run_dir)
    event_time.closed_windows_running(spark, f"{run_dir}/annotated", f"{run_dir}/table", f"{run_dir}/checkpoint")
    return _running_totals(spark, run_dir).select("window_start", "user_id", F.col("key_total").alias("running_total"))


def order_event_time_clamp_stream(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Stream form of the per-feed clamp: each record re-stamped with its feed's greatest
    create_time so far, with the per-feed maximum carried across micro-batches."""
    run_dir = run_dir or new_run_dir(spark, "order_event_time_clamp_stream")
    stream_ordered.clamp_per_feed(_orders(spark, folder), f"{run_dir}/out", f"{run_dir}/checkpoint")
    schema = "feed int, feed_offset long, create_time long, event_time long"
    return spark.read.schema(schema).parquet(f"{run_dir}/out/rows").select("feed", "feed_offset", "create_time", "event_time")


def order_count_window_stream(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Stream form of the last-five-orders window: count and money sum of each user's last
    five orders in arrival order, with each user's last four rows carried across micro-batches."""
    run_dir = run_dir or new_run_dir(spark, "order_count_window_stream")
    stream_ordered.last_n_per_key(
        _orders(spark, folder), f"{run_dir}/out", f"{run_dir}/checkpoint", "user_id", "money", ARRIVAL_ORDER,
        "arrival_time", keep=["feed", "feed_offset", "user_id"], n=5,
    )
    schema = "feed int, feed_offset long, user_id long, n_last long, sum_last long"
    return spark.read.schema(schema).parquet(f"{run_dir}/out/rows").select(
        "feed", "feed_offset", "user_id", F.col("n_last").alias("n"), F.col("sum_last").alias("total")
    )


def user_spending_trend(spark: SparkSession, folder: str, run_dir: str | None = None, size: int = 50, slide: int = 10) -> DataFrame:
    """After every ``slide``-th order of a user, what the user's last ``size`` orders came to.

    Every order id counts once, in arrival order, across micro-batches.
    """
    run_dir = run_dir or new_run_dir(spark, "user_spending_trend")
    firsts = state.first_arrivals(_orders(spark, folder), "order_id", ARRIVAL_ORDER)
    stream_ordered.count_windows(
        firsts, f"{run_dir}/out", f"{run_dir}/checkpoint", "user_id", "money", ARRIVAL_ORDER, size, slide, rows=sinks.new_keys
    )
    rows = spark.read.schema("user_id long, number long, n long, total long, largest long").parquet(f"{run_dir}/out/rows")
    return rows.select("user_id", F.col("number").alias("order_number"), "n", "total", "largest")


def unusual_order_alerts(spark: SparkSession, folder: str, run_dir: str | None = None, factor: int = 10, history: int = 10) -> DataFrame:
    """Orders of more than ``factor`` times what their user had spent on an order so far, for fraud checks.

    A user is judged from ``history`` earlier orders on.  Every order id counts once, in
    arrival order, and each alert is appended once to a table.
    """
    run_dir = run_dir or new_run_dir(spark, "unusual_order_alerts")
    firsts = state.first_arrivals(_orders(spark, folder), "order_id", ARRIVAL_ORDER)
    stream_ordered.above_usual(
        firsts, f"{run_dir}/out", f"{run_dir}/checkpoint", "user_id", "money", ARRIVAL_ORDER, ["order_id"], factor, history, rows=sinks.new_keys
    )
    rows = spark.read.schema("order_id string, user_id long, money long, earlier_n long, earlier_sum long").parquet(f"{run_dir}/out/rows")
    return rows.select("order_id", "user_id", "money", F.col("earlier_n").alias("earlier_orders"), F.col("earlier_sum").alias("earlier_total"))


def receipt(window_start: int, user: int, orders: list[dict]) -> Iterator[tuple]:
    """One receipt over a user's orders in a closed window."""
    yield window_start, user, [o["order_id"] for o in orders], sum(o["money"] or 0 for o in orders)


def order_receipts(
    spark: SparkSession, folder: str, run_dir: str | None = None,
    fn: Callable[[int, int, list[dict]], Iterator[tuple]] = receipt,
    schema: str = "window_start long, user_id long, order_ids array<string>, total long",
) -> DataFrame:
    """Each user's orders in a five-second window handed to ``fn`` once the window closes; here it writes a receipt.

    Windows follow the clamped event time, so no order is late, and every order id counts once.
    """
    run_dir = _annotated(spark, folder, "order_receipts", run_dir)
    event_time.first_stamped(spark, f"{run_dir}/annotated", f"{run_dir}/orders", f"{run_dir}/checkpoint-orders")
    rows = spark.readStream.schema(event_time.ANNOTATED).parquet(f"{run_dir}/orders")
    event_time.each_closed_window(rows, f"{run_dir}/table", f"{run_dir}/checkpoint", fn, schema)
    return spark.read.schema(schema).parquet(f"{run_dir}/table")
