"""Event-time windows, watermarks and lateness over order records, as batch jobs.

These are the exact, whole-table forms of what the streaming jobs compute incrementally.
A watermark follows the greatest event time seen so far in arrival order, less a delay;
a window is closed once the watermark reaches its end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from rivulet.operators.ordered import ARRIVAL_ORDER, balanced_bucket, prior_max, running_sum_global

WINDOW_MS = 5_000
DELAY_MS = 2_000


def window_start_ms(ms: Column, size_ms: int = WINDOW_MS) -> Column:
    """Start of the epoch-aligned, half-open tumbling window holding ``ms``."""
    return (F.floor(ms / F.lit(size_ms)) * F.lit(size_ms)).cast("long")


def arrival_bucket(df: DataFrame, min_buckets: int | None = None) -> Column:
    """Ordering buckets over arrival time with about as many rows in each (see ``balanced_bucket``)."""
    return balanced_bucket(df, F.unix_micros("arrival_time"), min_buckets=min_buckets)


def with_watermark_seen(df: DataFrame, delay_ms: int = DELAY_MS, size_ms: int = WINDOW_MS) -> DataFrame:
    """Add ``watermark`` (greatest earlier ``create_time`` less the delay) and ``late``.

    A row is late when its window's end is at or below the watermark it saw.  The first
    row sees no watermark and is never late.
    """
    seen = prior_max(df, "create_time", ARRIVAL_ORDER, arrival_bucket(df), out="_prior")
    end = window_start_ms(F.col("create_time"), size_ms) + F.lit(size_ms)
    wm = F.col("_prior") - F.lit(delay_ms)
    return (
        seen.withColumn("watermark", wm)
        .withColumn("late", F.coalesce(end <= wm, F.lit(False)))
        .drop("_prior")
    )


def with_clamped_time(df: DataFrame, out: str = "event_time") -> DataFrame:
    """Add ``out``: the greatest ``create_time`` of the row and every row before it."""
    return prior_max(df, "create_time", ARRIVAL_ORDER, arrival_bucket(df), out=out, inclusive=True)


def final_watermark(df: DataFrame, delay_ms: int = DELAY_MS) -> Column:
    """The watermark after all of ``df``: its greatest ``create_time`` less the delay.

    Returned as a scalar subquery, evaluated once and inlined, not joined to every row.
    """
    return df.select(F.max("create_time") - F.lit(delay_ms)).scalar()


def window_totals(df: DataFrame, time_ms: Column, size_ms: int = WINDOW_MS) -> DataFrame:
    """Per (window_start, user_id): sum of non-null money (null if none), count, max and min."""
    return (
        df.withColumn("window_start", window_start_ms(time_ms, size_ms))
        .groupBy("window_start", "user_id")
        .agg(
            F.sum("money").alias("total"),
            F.count(F.lit(1)).alias("records"),
            F.max("money").alias("max_money"),
            F.min("money").alias("min_money"),
        )
    )


def closed(windows: DataFrame, watermark: Column, size_ms: int = WINDOW_MS) -> DataFrame:
    """Windows whose end is at or below ``watermark``."""
    return windows.where(F.col("window_start") + F.lit(size_ms) <= watermark)


def closed_window_totals(orders: DataFrame) -> DataFrame:
    """Totals of closed windows, late rows dropped: ``(window_start, user_id, total)``."""
    on_time = with_watermark_seen(orders).where(~F.col("late"))
    sums = window_totals(on_time, F.col("create_time"))
    return closed(sums, final_watermark(orders)).select(
        "window_start", "user_id", F.coalesce("total", F.lit(0)).cast("long").alias("total")
    )


def user_running_total(windows: DataFrame, out: str = "running_total") -> DataFrame:
    """Per user, the sum of its window totals up to and including each window.

    One row per window and user, so the window per user is bounded by the time span.
    """
    w = W.partitionBy("user_id").orderBy("window_start").rowsBetween(W.unboundedPreceding, W.currentRow)
    return windows.withColumn(out, F.sum("total").over(w))


def all_users_running_total(windows: DataFrame, out: str = "running_total") -> DataFrame:
    """The total so far over all users, rows ordered by window_start then user_id (null first)."""
    return running_sum_global(windows, "total", "window_start", "user_id", out)


def sessions(orders: DataFrame, gap_ms: int = 60_000) -> DataFrame:
    """Each user's orders cut into sessions wherever more than ``gap_ms`` pass without one.

    ``(user_id, session_start, session_end, orders, total)``.  Orders within one cell of
    ``gap_ms`` always share a session, so they are first added up by user and cell, with a
    partial step: a user with a tenth of all orders brings no more rows to the step that looks
    for gaps than there are cells in the time span.
    """
    cells = orders.groupBy("user_id", F.floor(F.col("create_time") / gap_ms).alias("_cell")).agg(
        F.min("create_time").alias("session_start"), F.max("create_time").alias("session_end"),
        F.count(F.lit(1)).alias("orders"), F.sum("money").alias("total"),
    )
    in_time = W.partitionBy("user_id").orderBy("_cell")
    since = F.col("session_start") - F.lag("session_end").over(in_time)
    numbered = cells.withColumn("_new", F.when(since <= gap_ms, 0).otherwise(1)).withColumn("_session", F.sum("_new").over(in_time))
    return numbered.groupBy("user_id", "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("orders").alias("orders"), F.coalesce(F.sum("total"), F.lit(0)).alias("total"),
    ).drop("_session")
