"""Places among all rows, without sorting all rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W


def with_place(df: DataFrame, value: str, bucket: Column, out: str = "place") -> DataFrame:
    """Add ``out``: 1 plus the number of rows with a greater ``value``; equal values share a place.

    Rows are first counted by distinct value.  ``bucket``, a whole number that never falls as
    ``value`` rises, cuts the values into ranges: each range is numbered in a task of its own,
    from the number of rows in the ranges above it.  Only one row a range meets in one task.
    ``value`` must not be null.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_b", bucket)
    above = W.rowsBetween(W.unboundedPreceding, -1)
    ranges = counts.groupBy("_b").agg(F.sum("_n").alias("_n"))
    ranges = ranges.select("_b", F.coalesce(F.sum("_n").over(above.orderBy(F.desc("_b"))), F.lit(0)).alias("_above"))
    inside = F.coalesce(F.sum("_n").over(above.partitionBy("_b").orderBy(F.desc(value))), F.lit(0))
    places = counts.withColumn("_inside", inside).join(ranges, "_b")
    places = places.select(F.col(value).alias("_v"), (1 + F.col("_above") + F.col("_inside")).alias(out))
    return df.join(places, df[value] == places["_v"]).drop("_v")
