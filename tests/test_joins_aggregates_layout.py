# Names, scores and words below are made up for the tests.
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rivulet.operators import aggregates, layout


def test_reduce_global_last_label_and_empty(spark):
    df = spark.createDataFrame([("a", 1, 1), ("b", 2, 2)], "w string, n int, seq int")
    assert [tuple(r) for r in aggregates.reduce_global(df, "w", "n", ["seq"], "w", "n").collect()] == [("b", 3)]
    assert aggregates.reduce_global(df.where("n > 5"), "w", "n", ["seq"], "w", "n").count() == 0


def test_group_sum_widens(spark):
    df = spark.createDataFrame([("java", 2**31 - 1), ("java", 1), ("scala", 1)], "word string, n int")
    got = {r["word"]: r["total"] for r in aggregates.group_sum(df, "word", "n").collect()}
    assert got == {"java": 2**31, "scala": 1}


def test_reduce_group_calls_the_function_once_with_the_whole_group(spark):
    rows = [(None if i % 4 == 3 else i % 4, float(i)) for i in range(60_000)]
    df = spark.createDataFrame(rows, "k int, v double").repartition(5)

    def extremes(parts):
        kept = pd.concat(list(parts))
        return pd.DataFrame({"k": kept["k"].iloc[:1].to_numpy(), "low": [kept["v"].min()], "high": [kept["v"].max()], "n": [len(kept)]})

    got = sorted(aggregates.reduce_group(df, "k", extremes, "k int, low double, high double, n long").collect(), key=lambda r: r.low)
    assert [tuple(r) for r in got] == [(k, float(i), 59_996.0 + i, 15_000) for i, k in enumerate([0, 1, 2, None])]


def test_exact_money_sum(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (None,), (0.3,)], "m double")
    assert df.agg(aggregates.exact_money_sum(F.col("m"))).first()[0] == 0.6


def test_order_stats_sql_matches_plain_python(spark):
    rng = random.Random(21)
    rows = [(f"user{rng.randrange(4)}", rng.randrange(2000) / 2) for _ in range(60)]
    money = {}
    for user, amount in rows:
        money.setdefault(user, []).append(amount)
    df = spark.createDataFrame(rows, "userName string, money double")
    got = {r["userName"]: tuple(r)[1:] for r in aggregates.order_stats_sql(df).collect()}
    assert got == {u: (sum(m), max(m), min(m), len(m)) for u, m in money.items()}


def test_hash_partition_colocates(spark):
    df = spark.createDataFrame([(1,)] * 7 + [(2,)] * 5 + [(None,)] * 3, "k int")
    census = layout.partition_census(layout.hash_partition(df, 2, F.col("k")), "k").collect()
    assert all(r["n_partitions"] == 1 for r in census)
    assert sorted(r["n"] for r in census) == [3, 5, 7]


def test_rebalance_spreads_evenly(spark):
    kept = spark.range(0, 101).where(F.col("id") > 8)
    spread = layout.rebalance(kept, 4)
    sizes = [r["c"] for r in spread.groupBy("pid").agg(F.count(F.lit(1)).alias("c")).collect()]
    assert sum(sizes) == 92 and len(sizes) == 4 and max(sizes) - min(sizes) <= 4
    assert spread.agg(F.sum("id")).first()[0] == 5014


def generated_words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("abc", k=2)) for _ in range(n)]


def test_sort_within_partitions_one_partition(spark):
    made = generated_words(22, 30)
    df = spark.createDataFrame([(w,) for w in made], "word string").coalesce(1)
    got = [r["word"] for r in layout.sort_within_partitions_desc(df, "word").collect()]
    assert got == sorted(made, reverse=True)


def test_union_keeps_duplicates(spark):
    left, right = generated_words(23, 12), generated_words(24, 15)
    a, b = (spark.createDataFrame([(w,) for w in made], "word string") for made in (left, right))
    assert sorted(r["word"] for r in a.unionByName(b).collect()) == sorted(left + right)
