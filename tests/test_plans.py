"""Physical plans: partial aggregation, broadcasts, pruned scans, and where Python runs."""

import os

from pyspark.sql import functions as F

from rivulet.operators import aggregates
from rivulet.plans import orders
from rivulet.sources.tables import SCHEMAS


def plan_of(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def small_tables(spark, folder):
    # Made-up rows, enough to plan and run every query below.
    rows = {
        "log_lines": [("f1", 1, "a b a"), ("f1", 2, "hive spark")],
        "scores": [(1, 1, "x", 1, 50.0), (2, 2, "y", 2, 70.0)],
        "subjects": [(1, "Algebra"), (2, "Art")],
        "order_events": [(0, 0, None, "o0", 1, 5, 1000)],
    }
    for name, data in rows.items():
        df = spark.createDataFrame(data, SCHEMAS[name])
        if name == "order_events":
            df = df.withColumn("arrival_time", F.timestamp_millis(F.lit(2000)))
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_group_reduce_runs_python_and_group_sum_does_not(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 3.0), (2, 1.0)], "k int, v double")
    assert "InPandas" in plan_of(aggregates.reduce_group(df, "k", next, "k int, v double"))
    assert "InPandas" not in plan_of(aggregates.group_sum(df, "k", "v"))


def test_order_filters_reach_the_scan(spark, scratch):
    folder = small_tables(spark, scratch)
    plan = plan_of(orders.money_filter_rebalance(spark, folder))
    assert "PushedFilters: [IsNotNull(money), GreaterThan(money,8)]" in plan
