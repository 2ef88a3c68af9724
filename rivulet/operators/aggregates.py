"""Grouped and global aggregation."""

from __future__ import annotations

from collections.abc import Callable
from typing import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_money_sum(col: Column) -> Column:
    """Sum of a double amount computed exactly to the cent and returned as double.

    Amounts carry at most two decimals; summing them as ``decimal(38,2)`` avoids the
    order-dependent rounding of a floating-point sum.
    """
    return F.sum(col.cast("decimal(20,2)")).cast("double")


def group_sum(df: DataFrame, key: str, value: str, out: str = "total") -> DataFrame:
    """Sum ``value`` per ``key`` (null key is one group; null values are skipped).

    Integer sums are ``bigint`` and never wrap; the plan has a partial aggregate on the
    map side, so a hot key does not concentrate rows before the shuffle.
    """
    return df.groupBy(key).agg(F.sum(value).alias(out))


def reduce_global(df: DataFrame, label: str, value: str, order: list[str], out_label: str, out_total: str) -> DataFrame:
    """Fold all rows into one: the ``label`` of the last row in ``order`` and the sum of ``value``.

    Empty input gives no row, unlike a bare global aggregate, which gives one null row.
    """
    folded = df.agg(
        F.max_by(F.col(label), F.struct(*order)).alias(out_label),
        F.sum(value).alias(out_total),
        F.count(F.lit(1)).alias("_rows"),
    )
    return folded.where(F.col("_rows") > 0).drop("_rows")


def reduce_group(df: DataFrame, key: str, fn: Callable[[Iterator[pd.DataFrame]], pd.DataFrame], schema: str) -> DataFrame:
    """Hand each group whole, once, to ``fn``, which returns the group's result rows.

    ``fn`` gets an iterator over the group's rows in pandas frames of bounded size, so a group
    need not fit in memory.  All rows of a group pass through one task: where partial results
    can be combined, ``group_sum`` and the built-in aggregates spread a hot group instead.
    """

    def whole_group(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield fn(rows)

    return df.groupBy(key).applyInPandas(whole_group, schema)


ORDER_STATS_SQL = """
SELECT userName,
       CAST(SUM(CAST(money AS DECIMAL(20, 2))) AS DOUBLE) AS totalMoney,
       MAX(money) AS maxMoney,
       MIN(money) AS minMoney,
       COUNT(1) AS totalCount
FROM {view}
GROUP BY userName
"""


def order_stats_sql(orders: DataFrame, view: str = "order_book_view") -> DataFrame:
    """Per-user total, largest, smallest amount and count, run as SQL over a named view.

    ``orders`` needs ``userName`` and ``money`` columns.  The view is session-scoped.
    """
    orders.createOrReplaceTempView(view)
    return orders.sparkSession.sql(ORDER_STATS_SQL.format(view=view))
