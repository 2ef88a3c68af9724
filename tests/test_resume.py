"""Streaming queries called again with the same run folder go on where they stopped."""

import datetime as dt
import os
import random
import threading
import time
from functools import partial

import pytest

from rivulet.plans import streams
from rivulet.sources.tables import ORDER_EVENTS, SCHEMAS
from rivulet.streaming import sinks

START = dt.datetime(2026, 1, 1)


def land(spark, folder, part):
    """Add one file of made-up rows to both tables; later parts repeat some earlier order ids."""
    rng = random.Random(part)
    orders = []
    for k in range(60):
        at = part * 60 + k
        money = rng.choice([None, rng.randrange(10_000)])
        orders.append((0, at, START + dt.timedelta(seconds=at), f"o{rng.randrange(at + 1)}", rng.choice([None, 1, 2, 3]), money, at * 1000))
    lines = [("f", part * 9 + k, " ".join(rng.choices("abcde", k=6))) for k in range(9)]
    for name, rows, schema in (("order_events", orders, ORDER_EVENTS), ("log_lines", lines, SCHEMAS["log_lines"])):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def rows_of(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize(
    "query",
    [
        streams.user_totals_restartable,
        streams.order_checkpoint_totals,
        streams.window_totals_upsert,
        streams.word_count_stream_restart,
        streams.stream_append_sink,
        streams.user_totals_exactly_once,
        streams.top_spenders_per_minute,
        streams.order_receipts,
        partial(streams.user_spending_trend, size=6, slide=4),
        partial(streams.unusual_order_alerts, factor=2, history=3),
        partial(streams.user_spending_trend, size=3, slide=1),
    ],
)
def test_second_call_adds_what_is_new(spark, scratch, query):
    land(spark, scratch, 0)
    before = rows_of(query(spark, scratch, run_dir=f"{scratch}/run"))
    land(spark, scratch, 1)
    both = rows_of(query(spark, scratch, run_dir=f"{scratch}/run"))
    assert both == rows_of(query(spark, scratch)) != before
    assert rows_of(query(spark, scratch, run_dir=f"{scratch}/run")) == both


@pytest.mark.parametrize("query", [streams.user_totals_exactly_once, streams.top_spenders_per_minute])
@pytest.mark.parametrize("step", ["before", "after"])
def test_stop_inside_a_batch_counts_nothing_twice(spark, scratch, monkeypatch, query, step):
    land(spark, scratch, 0)
    query(spark, scratch, run_dir=f"{scratch}/run")
    land(spark, scratch, 1)
    replace = sinks.replace_parts

    def stop(rows, path):
        if step == "after":  # the table has changed, but the batch is not recorded as done
            replace(rows, path)
        raise RuntimeError("made-up failure")

    with monkeypatch.context() as patch:
        patch.setattr(sinks, "replace_parts", stop)
        with pytest.raises(Exception):
            query(spark, scratch, run_dir=f"{scratch}/run")
    assert rows_of(query(spark, scratch, run_dir=f"{scratch}/run")) == rows_of(query(spark, scratch))


def test_top_spenders_follow_the_stream_until_stopped(spark, scratch):
    land(spark, scratch, 0)
    run_dir = f"{scratch}/run"
    before = {q.id for q in spark.streams.active}
    worker = threading.Thread(target=streams.top_spenders_per_minute, args=(spark, scratch, run_dir, True))
    worker.start()

    def wait_for(expected):
        until = time.time() + 120
        while time.time() < until:
            try:
                if rows_of(streams.top_spenders_table(spark, run_dir)) == expected:
                    return True
            except Exception:  # not written yet, or just being replaced
                pass
            time.sleep(0.5)
        return False

    try:
        assert wait_for(rows_of(streams.top_spenders_per_minute(spark, scratch)))
        land(spark, scratch, 1)
        assert wait_for(rows_of(streams.top_spenders_per_minute(spark, scratch)))
        assert worker.is_alive()
    finally:
        for query in spark.streams.active:
            if query.id not in before:
                query.stop()
        worker.join(60)
    assert not worker.is_alive()
