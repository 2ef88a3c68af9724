"""Prefix scans checked against a brute-force pass over small, odd inputs."""

import datetime as dt
import random

from pyspark.sql import functions as F

from rivulet.operators import event_time, ordered
from rivulet.sources.tables import ORDER_EVENTS

BASE = dt.datetime(2026, 4, 6, 9, 0, 0)


def make_orders(spark, n=400, seed=7):
    """Invented order records: ties on arrival time, exact copies, nulls, a hot user."""
    rnd = random.Random(seed)
    rows, offsets = [], {0: 0, 1: 0}
    for i in range(n):
        feed = rnd.randint(0, 1)
        # Arrival never goes back as offsets rise; several records share an arrival time.
        arrival = BASE + dt.timedelta(milliseconds=(i * 150) // 250 * 250)
        ct = int(arrival.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) - rnd.choice([0, 300, 2500, 9000, 40_000, -1500])
        user = None if i % 37 == 0 else (8 if i % 3 == 0 else rnd.randint(1, 6))
        money = None if i % 41 == 0 else rnd.randint(0, 100)
        row = (feed, offsets[feed], arrival, f"o{i}", user, money, ct)
        offsets[feed] += 1
        rows.append(row)
        if i % 29 == 0:
            rows.append(row)
    return spark.createDataFrame(rows, ORDER_EVENTS), rows


def arrival_key(r):
    return (r[2], r[0], r[1])


def test_prior_max_matches_brute_force(spark):
    df, rows = make_orders(spark)
    got = {
        (r["feed"], r["feed_offset"]): r["prior_max"]
        for r in ordered.prior_max(df, "create_time", ordered.ARRIVAL_ORDER, ordered.balanced_bucket(df, F.unix_micros("arrival_time"), 30)).collect()
    }
    for r in rows:
        earlier = [x[6] for x in rows if arrival_key(x) < arrival_key(r)]
        assert got[(r[0], r[1])] == (max(earlier) if earlier else None)


def test_clamp_per_feed(spark):
    df, rows = make_orders(spark)
    got = ordered.prior_max(df, "create_time", ["feed_offset"], F.floor(F.col("feed_offset") / 7), out="e", by=["feed"], inclusive=True)
    for r in got.collect():
        exp = max(x[6] for x in rows if x[0] == r["feed"] and x[1] <= r["feed_offset"])
        assert r["e"] == exp and r["e"] >= r["create_time"]


def test_last_n_stats_matches_brute_force(spark):
    df, rows = make_orders(spark)
    got = ordered.last_n_stats(df, "user_id", "money", ordered.ARRIVAL_ORDER, ordered.balanced_bucket(df, F.unix_micros("arrival_time"), 50), n=5)
    seen = sorted(((r["user_id"], r["arrival_time"], r["feed"], r["feed_offset"], r["n_last"], r["sum_last"]) for r in got.collect()), key=str)
    exp = []
    by_user = {}
    for r in sorted(rows, key=arrival_key):
        by_user.setdefault(r[4], []).append(r)
    for user, rs in by_user.items():
        for i, r in enumerate(rs):
            frame = rs[max(0, i - 4): i + 1]
            vals = [x[5] for x in frame if x[5] is not None]
            exp.append((user, r[2], r[0], r[1], len(frame), sum(vals) if vals else None))
    assert seen == sorted(exp, key=str)


def test_running_sum_global(spark):
    rows = [(0, 2, 10), (0, None, 5), (5000, 1, 7), (5000, 3, 1), (10000, 2, 4)]
    df = spark.createDataFrame(rows, "window_start long, user_id long, total long")
    got = sorted((tuple(r) for r in event_time.all_users_running_total(df).select("window_start", "user_id", "running_total").collect()), key=str)
    assert got == sorted([(0, None, 5), (0, 2, 15), (5000, 1, 22), (5000, 3, 23), (10000, 2, 27)], key=str)


def test_buckets_stay_balanced_in_a_burst_and_with_a_stray_value(spark):
    rnd = random.Random(3)
    values = [0] + [10**12 + rnd.randrange(5_000) for _ in range(9_000)] + [rnd.randrange(10**12, 2 * 10**12) for _ in range(1_000)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v long")
    bucketed = df.withColumn("b", ordered.balanced_bucket(df, F.col("v"), 500, min_buckets=1)).collect()
    sizes = {}
    for r in bucketed:
        sizes[r["b"]] = sizes.get(r["b"], 0) + 1
    assert len(sizes) > 15 and max(sizes.values()) < 1_000
    in_order = [r["b"] for r in sorted(bucketed, key=lambda r: -1 if r["v"] is None else r["v"])]
    assert in_order == sorted(in_order)


def test_running_sum_of_one_group_holding_every_key(spark):
    rnd = random.Random(4)
    rows = [(0, k, rnd.choice([None, rnd.randrange(100)])) for k in [None, *rnd.sample(range(-500, 500), 300)]] + [(1, 5, 7), (1, -600, 2)]
    df = spark.createDataFrame(rows, "g long, k long, v long")
    got = {(r["g"], r["k"]): r["s"] for r in ordered.running_sum_global(df, "v", "g", "k", "s", slice_bits=4).collect()}
    total = 0
    for g, k, v in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        total += v or 0
        assert got[(g, k)] == total


def test_fixture_out_of_order_batch_forms(spark):
    """The out-of-order example: clamped windows, and windows with late rows dropped."""
    base = dt.datetime(2026, 1, 1)
    ex = [(0, 0, 1000, 10), (1, 1, 4000, 20), (2, 0, 6000, 30), (3, 0, 4500, 40), (4, 1, 8000, 50), (5, 0, 12000, 60), (6, 1, 2000, 70), (7, -1, 99000, 0)]
    df = spark.createDataFrame([(0, s, base + dt.timedelta(seconds=s), f"o{s}", u, m, ct) for s, u, ct, m in ex], ORDER_EVENTS)
    clamped = event_time.with_clamped_time(df)
    sums = event_time.window_totals(clamped, F.col("event_time"))
    got = {(r["window_start"], r["user_id"]): r["total"] for r in sums.collect() if r["user_id"] >= 0}
    assert got == {(0, 0): 10, (0, 1): 20, (5000, 0): 70, (5000, 1): 50, (10000, 0): 60, (10000, 1): 70}
    dropped = {(r["window_start"], r["user_id"]): r["total"] for r in event_time.closed_window_totals(df).collect()}
    assert dropped == {(0, 0): 50, (0, 1): 20, (5000, 0): 30, (5000, 1): 50, (10000, 0): 60}
