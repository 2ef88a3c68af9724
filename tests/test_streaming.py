"""Streaming jobs fed one small file per micro-batch, including stops and restarts."""

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from rivulet.sources.tables import ORDER_EVENTS
from rivulet.streaming import event_time, sinks, sources, state
from rivulet.streaming import ordered as stream_ordered

BASE = dt.datetime(2026, 1, 1)
# Invented out-of-order orders: (seq, user, create_time, money); the last row closes windows.
EXAMPLE = [(0, 0, 1000, 10), (1, 1, 4000, 20), (2, 0, 6000, 30), (3, 0, 4500, 40), (4, 1, 8000, 50), (5, 0, 12000, 60), (6, 1, 2000, 70), (7, -1, 99000, 0)]


def land(spark, folder, rows, name):
    """Write rows as one Parquet file with a rising modification time."""
    df = spark.createDataFrame([(0, s, BASE + dt.timedelta(seconds=s), f"o{s}", u, m, ct) for s, u, ct, m in rows], ORDER_EVENTS)
    path = os.path.join(folder, name)
    df.coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            os.rename(os.path.join(path, f), os.path.join(folder, f"{name}.parquet"))
            t = 1_700_000_000 + len(os.listdir(folder))
            os.utime(os.path.join(folder, f"{name}.parquet"), (t, t))


def test_closed_windows_one_row_per_batch(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    for i, row in enumerate(EXAMPLE):
        land(spark, src, [row], f"b{i:02d}")
    orders = sources.order_stream(spark, src, max_files=1)
    event_time.annotate_arrivals(orders, f"{scratch}/ann", f"{scratch}/ck1")
    event_time.closed_windows(spark, f"{scratch}/ann", f"{scratch}/t", f"{scratch}/ck2", clamped=False)
    got = {(r["window_start"], r["user_id"]): r["total"] for r in spark.read.parquet(f"{scratch}/t").collect()}
    assert got == {(0, 0): 50, (0, 1): 20, (5000, 0): 30, (5000, 1): 50, (10000, 0): 60}
    late = [r["feed_offset"] for r in event_time.read_late(spark, f"{scratch}/ann").collect()]
    assert late == [6]
    event_time.closed_windows(spark, f"{scratch}/ann", f"{scratch}/tc", f"{scratch}/ck3", clamped=True)
    got = {(r["window_start"], r["user_id"]): r["total"] for r in spark.read.parquet(f"{scratch}/tc").collect()}
    assert got == {(0, 0): 10, (0, 1): 20, (5000, 0): 70, (5000, 1): 50, (10000, 0): 60, (10000, 1): 70}


@pytest.mark.parametrize("value_state", [False, True])
def test_running_totals_survive_restart(spark, scratch, value_state):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    for i, row in enumerate(EXAMPLE[:5]):
        land(spark, src, [row], f"b{i:02d}")

    def run_once():
        orders = sources.order_stream(spark, src, max_files=1)
        event_time.annotate_arrivals(orders, f"{scratch}/ann", f"{scratch}/ck1")
        event_time.closed_windows_running(spark, f"{scratch}/ann", f"{scratch}/t", f"{scratch}/ck2", value_state=value_state)
        table, total = ("t", "running_total") if value_state else ("t/rows", "key_total")
        return sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/{table}").select("window_start", "user_id", total).collect())

    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider, None)
    first = run_once()
    assert first == [(0, 0, 50), (0, 1, 20)]
    assert spark.conf.get(provider, None) == before
    for i, row in enumerate(EXAMPLE[5:], start=5):
        land(spark, src, [row], f"b{i:02d}")
    second = run_once()
    assert second == sorted([(0, 0, 50), (0, 1, 20), (5000, 0, 80), (5000, 1, 70), (10000, 0, 140)])
    assert run_once() == second


@pytest.mark.parametrize("trigger", [None, {"processingTime": "1 second"}])
def test_user_totals_restart_no_double_count(spark, scratch, trigger):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    for i, row in enumerate(EXAMPLE[:4]):
        land(spark, src, [row], f"b{i:02d}")

    def run_once():
        totals = sources.order_stream(spark, src, max_files=1).groupBy("user_id").agg(
            F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("money"), F.lit(0)).alias("total")
        )
        sinks.keyed_table(totals, f"{scratch}/t", f"{scratch}/ck", ["user_id"], trigger)
        rows = sinks.read_keyed(spark, f"{scratch}/t", totals.schema).collect()
        assert len(rows) == len({r["user_id"] for r in rows})
        return {r["user_id"]: (r["n"], r["total"]) for r in rows}

    assert run_once() == {0: (3, 80), 1: (1, 20)}
    for i, row in enumerate(EXAMPLE[4:], start=4):
        land(spark, src, [row], f"b{i:02d}")
    assert run_once() == {0: (4, 140), 1: (3, 140), -1: (1, 0)}
    assert run_once() == {0: (4, 140), 1: (3, 140), -1: (1, 0)}


def test_sliding_count_window_across_batches(spark, scratch):
    src = os.path.join(scratch, "words")
    os.makedirs(src)
    batches = [["a", "b", "a"], ["a"], ["a", "a", "a", "b"]]
    for i, ws in enumerate(batches):
        spark.createDataFrame([(w,) for w in ws], "word string").coalesce(1).write.parquet(f"{src}/part={i}")
    words = sources.file_stream(spark, src, spark.createDataFrame([], "word string").schema, max_files=1)
    stream_ordered.sliding_count_window(words, f"{scratch}/t", f"{scratch}/ck", "word", 5)
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/t/rows").select("word", "n").collect())
    assert got == sorted([("a", 1), ("a", 2), ("a", 3), ("a", 4), ("a", 5), ("a", 5), ("b", 1), ("b", 2)])


@pytest.mark.parametrize(("size", "slide"), [(1, 1), (3, 2), (4, 7)])
def test_sliding_count_window_matches_a_plain_count(spark, scratch, size, slide):
    batches = [["a"] * 5 + [None], ["b", "a", None], ["a"] * 9 + ["b"]]
    for i, ws in enumerate(batches):
        spark.createDataFrame([(w,) for w in ws], "word string").coalesce(1).write.parquet(f"{scratch}/words/part={i}")
    words = sources.file_stream(spark, f"{scratch}/words", spark.createDataFrame([], "word string").schema, max_files=1)
    stream_ordered.sliding_count_window(words, f"{scratch}/t", f"{scratch}/ck", "word", size, slide)
    seen, expected = {}, []
    for word in sum(batches, []):
        seen[word] = seen.get(word, 0) + 1
        if seen[word] % slide == 0:
            expected.append((word, min(seen[word], size)))
    got = [tuple(r) for r in spark.read.parquet(f"{scratch}/t/rows").select("word", "n").collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_file_of_earlier_arrivals_fails(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    land(spark, src, EXAMPLE[4:6], "b00")
    land(spark, src, EXAMPLE[:2], "b01")
    with pytest.raises(Exception, match="order of their records"):
        event_time.annotate_arrivals(sources.order_stream(spark, src, max_files=1), f"{scratch}/ann", f"{scratch}/ck1")
    with pytest.raises(Exception, match="order of their records"):
        stream_ordered.clamp_per_feed(sources.order_stream(spark, src, max_files=1), f"{scratch}/clamp", f"{scratch}/ck2")


def test_first_per_key_stream_keeps_first_arrival(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    land(spark, src, [(0, 1, 1000, 5), (1, 2, 1100, 6)], "b00")
    land(spark, src, [(2, 1, 1200, 5)], "b01")
    orders = sources.order_stream(spark, src, max_files=1).withColumn("order_id", F.when(F.col("feed_offset") == 2, "o0").otherwise(F.col("order_id")))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ORDER_EVENTS.fields)
    firsts = state.first_per_key_stream(orders, "order_id", ["arrival_time", "feed", "feed_offset"], schema)
    sinks.append_table(firsts, f"{scratch}/t", f"{scratch}/ck")
    got = sorted((r["order_id"], r["feed_offset"]) for r in spark.read.parquet(f"{scratch}/t").collect())
    assert got == [("o0", 0), ("o1", 1)]


def test_first_arrivals_append_each_key_once(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    land(spark, src, [(0, 1, 1000, 5), (1, 2, 1100, 6)], "b00")
    land(spark, src, [(2, 1, 1200, 5), (3, 3, 1300, 7)], "b01")

    def run_once():
        orders = sources.order_stream(spark, src, max_files=1).withColumn(
            "order_id", F.when(F.col("feed_offset") == 2, "o0").otherwise(F.col("order_id"))
        )
        firsts = state.first_arrivals(orders, "order_id", ["arrival_time", "feed", "feed_offset"])
        sinks.append_new_keys(firsts, f"{scratch}/t", f"{scratch}/ck", ORDER_EVENTS.fieldNames())
        return sorted((r["order_id"], r["feed_offset"]) for r in spark.read.schema(ORDER_EVENTS).parquet(f"{scratch}/t").collect())

    assert run_once() == [("o0", 0), ("o1", 1), ("o3", 3)]
    land(spark, src, [(4, 3, 1400, 7)], "b02")
    assert run_once() == [("o0", 0), ("o1", 1), ("o3", 3), ("o4", 4)]


def test_sliding_count_window_hot_word(spark, scratch):
    src = os.path.join(scratch, "hot")
    spark.createDataFrame([("hot",)] * 10_000 + [("cold",)] * 3, "word string").repartition(4).write.parquet(src)
    words = sources.file_stream(spark, src, spark.createDataFrame([], "word string").schema)
    stream_ordered.sliding_count_window(words, f"{scratch}/t", f"{scratch}/ck", "word", 5)
    got = {tuple(r[:2]): r[2] for r in spark.read.parquet(f"{scratch}/t/rows").groupBy("word", "n").count().collect()}
    assert got == {("hot", 1): 1, ("hot", 2): 1, ("hot", 3): 1, ("hot", 4): 1, ("hot", 5): 9_996, ("cold", 1): 1, ("cold", 2): 1, ("cold", 3): 1}


def test_stream_clamp_and_last_five_match_batch(spark, scratch):
    """Order records cut into arrival-ordered files give the batch answers across batches."""
    from test_ordered import make_orders

    from rivulet.operators import ordered as batch_ordered

    df, rows = make_orders(spark, n=300, seed=11)
    src = os.path.join(scratch, "src")
    ordered_rows = sorted(rows, key=lambda r: (r[2], r[0], r[1]))
    # Cut by arrival second; each cut is one file, landed in order.
    cuts = {}
    for r in ordered_rows:
        cuts.setdefault(r[2].second // 10, []).append(r)
    os.makedirs(src)
    for i, key in enumerate(sorted(cuts)):
        part = spark.createDataFrame(cuts[key], ORDER_EVENTS).coalesce(1)
        part.write.parquet(f"{scratch}/tmp{i}")
        for f in os.listdir(f"{scratch}/tmp{i}"):
            if f.endswith(".parquet"):
                target = os.path.join(src, f"b{i:02d}.parquet")
                os.rename(os.path.join(f"{scratch}/tmp{i}", f), target)
                os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
    orders = sources.order_stream(spark, src, max_files=1)
    stream_ordered.clamp_per_feed(orders, f"{scratch}/clamp", f"{scratch}/ck1", offsets_per_bucket=7)
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/clamp/rows").select("feed", "feed_offset", "create_time", "event_time").collect())
    exp = sorted(
        tuple(r) for r in batch_ordered.prior_max(
            df.select("feed", "feed_offset", "create_time"), "create_time", ["feed_offset"], F.lit(0), out="event_time", by=["feed"], inclusive=True
        ).collect()
    )
    assert got == exp
    stream_ordered.last_n_per_key(
        sources.order_stream(spark, src, max_files=1), f"{scratch}/last", f"{scratch}/ck2", "user_id", "money",
        ["arrival_time", "feed", "feed_offset"], "arrival_time", keep=["feed", "feed_offset", "user_id"],
    )
    got = sorted((tuple(r) for r in spark.read.parquet(f"{scratch}/last/rows").select("feed", "feed_offset", "user_id", "n_last", "sum_last").collect()), key=str)
    exp = batch_ordered.last_n_stats(df, "user_id", "money", ["arrival_time", "feed", "feed_offset"], F.lit(0), n=5)
    exp = sorted((tuple(r) for r in exp.select("feed", "feed_offset", "user_id", "n_last", "sum_last").collect()), key=str)
    assert got == exp


def test_running_total_all_users_stream(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    for i, row in enumerate(EXAMPLE):
        land(spark, src, [row], f"b{i:02d}")
    orders = sources.order_stream(spark, src, max_files=1)
    event_time.annotate_arrivals(orders, f"{scratch}/ann", f"{scratch}/ck1")
    event_time.closed_windows(spark, f"{scratch}/ann", f"{scratch}/t", f"{scratch}/ck2", clamped=True)
    windows = spark.readStream.schema(event_time.WINDOW_TOTALS).parquet(f"{scratch}/t")
    stream_ordered.running_totals(windows, f"{scratch}/all", f"{scratch}/ck3")
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/all/rows").select("window_start", "user_id", "all_total").collect())
    assert got == [(0, 0, 10), (0, 1, 30), (5000, 0, 100), (5000, 1, 150), (10000, 0, 210), (10000, 1, 280)]


@pytest.mark.parametrize("pieces", [2, 5])
def test_closed_windows_any_cut_equals_batch(spark, scratch, pieces):
    """However arrival-ordered input is cut into files, streams give the batch answers."""
    from test_ordered import make_orders

    from rivulet.operators import event_time as batch_event_time

    df, rows = make_orders(spark, n=240, seed=pieces)
    times = sorted({r[2] for r in rows})
    bounds = [times[len(times) * i // pieces] for i in range(1, pieces)]
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    for i in range(pieces):
        lo = bounds[i - 1] if i else None
        hi = bounds[i] if i < pieces - 1 else None
        part = [r for r in rows if (lo is None or r[2] >= lo) and (hi is None or r[2] < hi)]
        spark.createDataFrame(part, ORDER_EVENTS).coalesce(1).write.parquet(f"{scratch}/tmp{i}")
        for f in os.listdir(f"{scratch}/tmp{i}"):
            if f.endswith(".parquet"):
                target = os.path.join(src, f"b{i:02d}.parquet")
                os.rename(os.path.join(f"{scratch}/tmp{i}", f), target)
                os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
    orders = sources.order_stream(spark, src, max_files=1)
    event_time.annotate_arrivals(orders, f"{scratch}/ann", f"{scratch}/ck1")
    event_time.closed_windows(spark, f"{scratch}/ann", f"{scratch}/t", f"{scratch}/ck2", clamped=False)
    got = sorted((tuple(r) for r in spark.read.parquet(f"{scratch}/t").select("window_start", "user_id", "total").collect()), key=str)
    exp = sorted((tuple(r) for r in batch_event_time.closed_window_totals(df).collect()), key=str)
    assert got == exp
    late = sorted((tuple(r) for r in event_time.read_late(spark, f"{scratch}/ann").collect()), key=str)
    seen = batch_event_time.with_watermark_seen(df).where("late").select(*event_time.LATE_COLUMNS)
    assert late == sorted((tuple(r) for r in seen.collect()), key=str)
    event_time.closed_windows(spark, f"{scratch}/ann", f"{scratch}/tc", f"{scratch}/ck3", clamped=True)
    got = sorted((tuple(r) for r in spark.read.parquet(f"{scratch}/tc").select("window_start", "user_id", "total").collect()), key=str)
    sums = batch_event_time.window_totals(batch_event_time.with_clamped_time(df), F.col("event_time"))
    exp = batch_event_time.closed(sums, batch_event_time.final_watermark(df)).select(
        "window_start", "user_id", F.coalesce("total", F.lit(0)).alias("total")
    )
    assert got == sorted((tuple(r) for r in exp.collect()), key=str)


def test_replayed_batch_keeps_outputs_once(spark, scratch):
    """A job that dies after writing a batch's rows is replayed without duplicates."""
    from rivulet.streaming.batches import committed, run_once_per_batch, write_once

    src = os.path.join(scratch, "src")
    os.makedirs(src)
    for i, row in enumerate(EXAMPLE[:3]):
        land(spark, src, [row], f"b{i:02d}")
    crash_flag = os.path.join(scratch, "crash-once")
    open(crash_flag, "w").close()
    out = f"{scratch}/out"

    def work(batch, batch_id):
        write_once(batch.select("feed_offset", "money"), f"{out}/rows/batch_id={batch_id}")
        if batch_id == 1 and os.path.exists(crash_flag):
            os.remove(crash_flag)
            raise RuntimeError("made-up failure after the rows were written")
        batch.agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(f"{out}/_state/batch_id={batch_id}")

    def start():
        run_once_per_batch(sources.order_stream(spark, src, max_files=1), out, f"{scratch}/ck", work, "_state")

    with pytest.raises(Exception):
        start()
    first_files = sorted(os.listdir(f"{out}/rows/batch_id=1"))
    assert committed(spark, f"{out}/rows/batch_id=1") and not committed(spark, f"{out}/_state/batch_id=1")
    start()
    assert sorted(os.listdir(f"{out}/rows/batch_id=1")) == first_files
    got = sorted(r["feed_offset"] for r in spark.read.parquet(f"{out}/rows").collect())
    assert got == [0, 1, 2]


def test_running_totals_over_window_files(spark, scratch):
    """Per-user running totals across two micro-batches."""
    src = os.path.join(scratch, "windows")
    batches = [[(0, 0, 50), (0, 1, 20), (0, None, 5)], [(5000, 0, 30), (5000, 1, 50), (5000, None, 1), (10000, 0, 60)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, event_time.WINDOW_TOTALS).coalesce(1).write.parquet(f"{src}/part={i}")
    windows = sources.file_stream(spark, src, event_time.WINDOW_TOTALS, max_files=1)
    stream_ordered.running_totals(windows, f"{scratch}/t", f"{scratch}/ck")
    got = sorted((tuple(r) for r in spark.read.parquet(f"{scratch}/t/rows").select("window_start", "user_id", "key_total").collect()), key=str)
    assert got == sorted([(0, 0, 50), (0, 1, 20), (0, None, 5), (5000, 0, 80), (5000, 1, 70), (5000, None, 6), (10000, 0, 140)], key=str)


def test_merging_a_batch_again_changes_nothing(spark, scratch):
    path, schema = f"{scratch}/t", "user_id long, total long"
    table = lambda: {r["user_id"]: r["total"] for r in sinks.read_keyed(spark, path, frame([]).schema).collect()}
    frame = lambda rows: spark.createDataFrame(rows, schema)
    for added in (False, True):
        path = f"{scratch}/{added}"
        for batch_id, rows in enumerate([[(1, 5), (2, 7), (None, 1)], [(1, 9)], [(3, 1), (2, 8), (None, None)]]):
            for _ in range(2):
                touched = sinks.merge_by_key(frame(rows), path, ["user_id"], batch_id, added=added)
                assert {r[0] for r in rows} <= {r["user_id"] for r in touched.collect()}
        assert table() == ({1: 14, 2: 15, 3: 1, None: 1} if added else {1: 9, 2: 8, 3: 1, None: None})


def test_earlier_arrival_of_a_counted_order_fails(spark, scratch):
    os.makedirs(f"{scratch}/src")
    land(spark, f"{scratch}/src", [(5, 1, 1000, 5)], "b00")
    land(spark, f"{scratch}/src", [(2, 1, 1000, 5)], "b01")
    orders = sources.order_stream(spark, f"{scratch}/src", max_files=1).withColumn("order_id", F.lit("same"))
    firsts = state.first_arrivals(orders, "order_id", ["arrival_time", "feed", "feed_offset"])
    with pytest.raises(Exception, match="order of their records"):
        sinks.append_new_keys(firsts, f"{scratch}/t", f"{scratch}/ck", ORDER_EVENTS.fieldNames())


def test_reached_time_limit_raises(spark, scratch):
    from rivulet.streaming.runner import run

    rates = spark.readStream.format("rate").load()
    writer = rates.writeStream.format("noop").option("checkpointLocation", scratch)
    with pytest.raises(TimeoutError):
        run(writer, trigger={"processingTime": "1 second"}, timeout_s=2, stop_when_idle=False)


def test_missing_carried_state_raises(spark, scratch):
    from rivulet.streaming.batches import earlier_batch

    assert earlier_batch(spark, scratch, 0) is None
    with pytest.raises(RuntimeError):
        earlier_batch(spark, scratch + "/none", 3)
