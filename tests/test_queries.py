"""Each query over the given tables against its expected-result SQL, run in DuckDB."""

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd
import pytest

from rivulet.plans import logs, streams

TABLES = ["order_events", "order_book", "students", "subjects", "scores", "roster_lines", "log_lines", "place_lines"]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def canon(df: pd.DataFrame):
    def cell(v):
        if isinstance(v, np.ndarray | list):
            return tuple(v)
        if v is None or (not isinstance(v, (list, str)) and pd.isna(v)):
            return None
        if isinstance(v, dt.date):
            v = pd.Timestamp(v)
            return v.tz_localize(None) if v.tzinfo else v
        if isinstance(v, float):
            return round(v, 6)
        return v.item() if hasattr(v, "item") else v

    return sorted((tuple(cell(v) for v in r) for r in df.itertuples(index=False, name=None)), key=str)


def test_wall_clock_word_windows_sum_to_word_count(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    windows = streams.stream_word_count_processing_time(spark, folder)
    assert windows.columns == ["window_start", "word", "n"]
    totals = {r["word"]: r["n"] for r in windows.groupBy("word").sum("n").withColumnRenamed("sum(n)", "n").collect()}
    exact = {w: n for w, n in duck(folder).execute(logs.WORD_COUNT_SQL).fetchall()}
    assert totals == exact


def test_rebalance_partitions_are_even(spark, data_dir):
    from pyspark.sql import functions as F

    from rivulet.operators import layout
    from rivulet.sources.tables import read_table

    kept = read_table(spark, f"{data_dir}/sf0.01", "order_events").where(F.col("money") > 8)
    sizes = [r["c"] for r in layout.rebalance(kept, 4).groupBy("pid").agg(F.count(F.lit(1)).alias("c")).collect()]
    n = sum(sizes)
    assert len(sizes) == 4 and n == kept.count()
    assert max(sizes) - min(sizes) <= 0.02 * n
