"""Partition layout: hash placement, round-robin spreading and per-partition sorting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_partition(df: DataFrame, n: int, key: Column) -> DataFrame:
    """Place rows in ``n`` partitions so that equal keys (null included) share one."""
    return df.repartition(n, key)


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Spread rows round-robin over ``n`` partitions and tag each with its partition index."""
    return df.repartition(n).withColumn("pid", F.spark_partition_id())


def partition_census(df: DataFrame, key: str) -> DataFrame:
    """Per key: its row count and the number of distinct partitions holding its rows."""
    return (
        df.withColumn("_pid", F.spark_partition_id())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("_pid").alias("n_partitions"))
    )


def sort_within_partitions_desc(df: DataFrame, col: str) -> DataFrame:
    """Sort each partition by ``col`` descending; with one partition this is a total order."""
    return df.sortWithinPartitions(F.col(col).desc())


# Rows are repeated in runs of at most this many, so a very large count builds no large array.
RUN = 10_000


def repeat_rows(df: DataFrame, times: str) -> DataFrame:
    """Each row as often as its column ``times`` says, in the place where it stands; ``times`` (from 1) is dropped."""
    runs = df.select("*", F.explode(F.sequence(F.lit(0), F.col(times) - 1, F.lit(RUN))).alias("_done"))
    in_run = F.sequence(F.lit(1), F.least(F.lit(RUN), F.col(times) - F.col("_done")))
    return runs.select(*df.columns, F.explode(in_run).alias("_copy")).drop(times, "_copy")


def number_within_partitions(df: DataFrame, pid: str = "pid", pos: str = "pos") -> DataFrame:
    """Tag each row with its partition index and its 1-based position inside the partition.

    The position comes from ``monotonically_increasing_id``, whose lower 33 bits count rows
    within a partition in their current order, so no further shuffle or sort is needed.
    """
    return df.select(
        F.spark_partition_id().alias(pid),
        ((F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))) + 1).alias(pos),
        *df.columns,
    )
