import gzip
import os

import pytest
from pyspark.sql import functions as F

from rivulet.plans import logs


def test_words_sorted_writes_one_file_per_partition(spark, scratch):
    lines = spark.createDataFrame([(1, "b a c"), (2, "z y"), (3, "a a")], "line_no long, line string")
    target = os.path.join(scratch, "sorted")
    got = logs.sorted_words_by_line_parity(lines, out=target).orderBy("pid", "pos").collect()
    assert [(r["pid"], r["pos"], r["word"]) for r in got] == [
        (0, 1, "z"), (0, 2, "y"), (1, 1, "c"), (1, 2, "b"), (1, 3, "a"), (1, 4, "a"), (1, 5, "a"),
    ]
    files = sorted(f for f in os.listdir(target) if f.startswith("part-"))
    assert len(files) == 2
    contents = sorted(open(os.path.join(target, f)).read().split("\n")[:-1] for f in files)
    assert contents == [["c", "b", "a", "a", "a"], ["z", "y"]]


def test_words_are_sorted_once_and_repeated_in_place(spark, capsys):
    """The sort holds each distinct word once, however often the text repeats it."""
    lines = spark.range(25_001).selectExpr("2 * id as line_no", "if(id = 7, 'b a c', 'b') as line")
    got = logs.sorted_words_by_line_parity(lines)
    runs = got.groupBy("pid", "word").agg(F.min("pos"), F.max("pos"), F.count("*")).orderBy("word").collect()
    assert [tuple(r) for r in runs] == [(0, "a", 25_003, 25_003, 1), (0, "b", 2, 25_002, 25_001), (0, "c", 1, 1, 1)]
    got.explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan[plan.index("Sort [") :]


def test_tables_stored_as_part_file_folders(spark, data_dir, scratch):
    """A table may be one Parquet file or a folder of part files, for batch and stream reads."""
    from rivulet.plans import orders, streams

    source = f"{data_dir}/sf0.001/order_events.parquet"
    spark.read.parquet(source).repartition(3).write.parquet(os.path.join(scratch, "order_events.parquet"))
    expected = spark.read.parquet(source).where("money > 5000").count()
    assert streams.stream_append_sink(spark, scratch).count() == expected
    assert orders.user_money_sum(spark, scratch).count() == orders.user_money_sum(spark, f"{data_dir}/sf0.001").count()
