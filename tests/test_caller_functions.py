"""Jobs that hand rows to the caller's own functions: sorted groups, pairwise folds, stores."""

import os
import random

import pytest
from pyspark.sql import functions as F

from rivulet.operators import groups
from rivulet.operators.ranking import with_place
from rivulet.plans import orders
from rivulet.sources.keyed_store import FileStore, load_partitions


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_invoices_match_a_plain_loop(spark, data_dir, scale):
    rows = orders.order_events(spark, f"{data_dir}/{scale}").collect()
    firsts = {}
    for r in sorted(rows, key=lambda r: (r["arrival_time"], r["feed"], r["feed_offset"])):
        firsts.setdefault(r["order_id"], r)
    expected, last = {}, {}
    for r in firsts.values():
        user = r["user_id"]
        if user is None:
            continue
        if user not in last or last[user][6]:
            last[user] = [user, last[user][1] + 1 if user in last else 1, r["order_id"], None, 0, 0, False]
        bill = last[user]
        bill[3], bill[4], bill[5] = r["order_id"], bill[4] + 1, bill[5] + (r["money"] or 0)
        bill[6] = bill[5] >= 1000
        expected[bill[0], bill[1]] = bill
    got = orders.user_invoices(spark, f"{data_dir}/{scale}").collect()
    assert sorted(map(list, got)) == sorted(expected.values())


def test_each_group_is_whole_sorted_and_may_stay_unread(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, "a", "b", "c"]), i, None if i % 7 == 0 else i) for i in range(3000)]
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "k string, at int, value long").repartition(5)

    def first_two(key, group):
        yield key, next(group).at, (next(group).value or 0)

    def everything(key, group):
        seen = [r.at for r in group]
        yield key, len(seen), int(seen == sorted(seen))

    whole = {r["k"]: (r["n"], r["ok"]) for r in groups.each_group(df, "k", ["at"], everything, "k string, n int, ok long").collect()}
    assert whole == {k: (sum(r[0] == k for r in rows), 1) for k in [None, "a", "b", "c"]}
    assert groups.each_group(df, "k", ["at"], first_two, "k string, at int, value long").count() == 4
    assert groups.each_group(df.limit(0), "k", ["at"], everything, "k string, n int, ok long").count() == 0


@pytest.mark.parametrize("held", [1, 100_000])
def test_fold_merges_each_key_to_one_record(spark, held):
    rows = [("hot" if i % 3 else f"k{i % 50}", i) for i in range(5000)] + [(None, 7), (None, 8)]
    df = spark.createDataFrame(rows, "k string, n long").repartition(6)
    folded = groups.fold_by_key(df, "k", lambda r: {r.n}, lambda a, b: a | b, lambda k, s: (k, len(s), sum(s)), "k string, n long, total long", held)
    expected = {}
    for k, n in rows:
        expected.setdefault(k, set()).add(n)
    assert {r["k"]: (r["n"], r["total"]) for r in folded.collect()} == {k: (len(s), sum(s)) for k, s in expected.items()}


def test_places_match_sorting_all(spark):
    rng = random.Random(4)
    values = [rng.choice([5.0, rng.randrange(200) / 2, rng.random() * 100]) for _ in range(2000)]
    df = spark.createDataFrame(list(enumerate(values)), "i long, v double")
    got = {r["i"]: r["place"] for r in with_place(df, "v", F.floor("v")).collect()}
    assert got == {i: 1 + sum(w > v for w in values) for i, v in enumerate(values)}


def test_store_keeps_the_newest_after_a_failed_load(spark, scratch):
    """Records arrive in any order and twice; a partition that fails leaves its connection closed."""
    rows = [(i % 200, f"name {i}" if i % 5 else None, i // 200) for i in range(1000)]
    df = spark.createDataFrame(random.Random(5).sample(rows, len(rows)), "id long, name string, version int").repartition(4)
    store = FileStore(f"{scratch}/s.db", {"id": "INTEGER", "name": "TEXT", "version": "INTEGER"})
    store.create()
    log = f"{scratch}/log"

    def note(what):
        with open(log, "a") as file:
            file.write(what)

    def connect():
        note("o")
        return store.connect()

    def close(connection):
        note("c")
        store.close(connection)

    def fail_midway(connection, some):
        store.write(connection, some[: len(some) // 2])
        raise ValueError("made-up record that can't be written")

    with pytest.raises(Exception):
        load_partitions(df, connect, fail_midway, close)
    with open(log) as file:
        noted = file.read()
    assert noted.count("o") == noted.count("c") > 0
    os.truncate(log, 0)
    for _ in range(2):
        assert load_partitions(df, connect, store.write, close) == len(rows)
    with open(log) as file:
        assert file.read().count("o") <= 8
    newest = {i: (name, version) for i, name, version in sorted(rows, key=lambda r: r[2])}
    assert {r["id"]: (r["name"], r["version"]) for r in store.read(spark, "id long, name string, version int").collect()} == newest


def test_reading_an_empty_store(spark, scratch):
    store = FileStore(f"{scratch}/s.db", {"id": "INTEGER", "version": "INTEGER"})
    store.create()
    assert store.read(spark, "id long, version int").count() == 0
