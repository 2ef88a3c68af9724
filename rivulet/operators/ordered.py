"""Running values over an explicit order, computed as parallel prefix scans.

A window with no ``partitionBy`` runs in a single task.  Instead, rows are cut into
buckets that follow the order (for arrival order, ranges of arrival time), each bucket is
summarised, the exclusive running value over that small per-bucket table is joined back,
and a window inside each bucket finishes the job.  Work stays spread over all buckets
and the only single-task step touches one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

# Arrival order of order records: when they arrived, then their source position.
ARRIVAL_ORDER = ["arrival_time", "feed", "feed_offset"]

# Rows aimed for in one ordering bucket; each bucket is sorted inside one task.
BUCKET_ROWS = 1_000_000
# Bucket bounds travel with the plan, so their number is bounded; beyond it buckets grow and sort on disk.
MOST_BUCKETS = 10_000
# Keys of 2**20 neighbouring numbers share a slice of a group in a running sum.
SLICE_BITS = 20


def balanced_bucket(
    df: DataFrame, value: Column, rows_per_bucket: int = BUCKET_ROWS, min_buckets: int | None = None
) -> Column:
    """Bucket number of ``value`` (a whole number), rising with it, with about as many rows in each bucket.

    Bounds are quantiles of the data, so neither a burst nor a stray value fills one bucket;
    only rows of exactly the same value must share one.  There are at least ``min_buckets``
    (default: twice the shuffle partitions, so that small inputs use every task slot) and at
    most ``MOST_BUCKETS``.  Nulls fall in the first bucket.  Reads one pruned column.
    """
    if min_buckets is None:
        min_buckets = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    buckets = min(MOST_BUCKETS, max(min_buckets, -(-df.count() // rows_per_bucket)))
    if buckets < 2:
        return F.lit(0)
    shares = [k / buckets for k in range(1, buckets)]
    found = df.agg(F.percentile_approx(value, shares, 10 * buckets)).first()[0]
    bounds = sorted(set(found or [0]))
    limits = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))))
    # Binary search for the number of bounds up to the value; past the end, ``get`` is null.
    return F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(limits, at + step - 1) <= value, at + step).otherwise(at)
    )


def prior_max(
    df: DataFrame,
    value: str,
    order: list[str],
    bucket: Column,
    out: str = "prior_max",
    by: list[str] = (),
    inclusive: bool = False,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows before this one in ``order``.

    With ``inclusive`` the row itself counts too (a running maximum).  ``by`` columns
    restart the scan per group.  ``bucket`` must never fall as ``order`` rises.  Rows that
    tie on every ``order`` column are exact copies here; they may see each other's value,
    which equals their own.  Without ``inclusive`` the result is null for a first row.
    """
    by = list(by)
    b = df.withColumn("_b", bucket)
    before = (
        b.groupBy(*by, "_b")
        .agg(F.max(value).alias("_bmax"))
        .select(
            *by,
            "_b",
            F.max("_bmax")
            .over(W.partitionBy(*by).orderBy("_b").rowsBetween(W.unboundedPreceding, -1))
            .alias("_before"),
        )
    )
    end = W.currentRow if inclusive else -1
    inside = W.partitionBy(*by, "_b").orderBy(*order).rowsBetween(W.unboundedPreceding, end)
    scanned = b.withColumn("_inside", F.max(value).over(inside))
    return (
        scanned.join(before, [*by, "_b"])
        .withColumn(out, F.greatest("_before", "_inside"))
        .drop("_b", "_before", "_inside")
    )


def running_sum_global(
    df: DataFrame, value: str, group: str, within: str, out: str, slice_bits: int = SLICE_BITS
) -> DataFrame:
    """Add ``out``: sum of ``value`` over all rows up to this one, ordered by ``group`` then ``within`` (nulls first).

    ``within`` is a whole number that a group holds at most once.  Each group is cut into
    slices of ``2 ** slice_bits`` neighbouring numbers, so no task sorts more rows than that
    at a time, even if one group holds every key.  The only single-task step sees one row a group.
    """
    first = F.lit(-(2**63)).cast("long")
    sliced = df.withColumn("_s", F.coalesce(F.shiftright(F.col(within).cast("long"), slice_bits), first))
    slices = sliced.groupBy(group, "_s").agg(F.sum(value).alias("_sum"))
    before = W.rowsBetween(W.unboundedPreceding, -1)
    earlier_groups = (
        df.groupBy(group)
        .agg(F.sum(value).alias("_gsum"))
        .select(group, F.sum("_gsum").over(before.orderBy(group)).alias("_groups"))
    )
    earlier = (
        slices.withColumn("_slices", F.sum("_sum").over(before.partitionBy(group).orderBy("_s")))
        .join(earlier_groups, group)
        .select(group, "_s", (F.coalesce("_groups", F.lit(0)) + F.coalesce("_slices", F.lit(0))).alias("_before"))
    )
    inside = W.partitionBy(group, "_s").orderBy(F.col(within).asc_nulls_first()).rowsBetween(W.unboundedPreceding, W.currentRow)
    return (
        sliced.withColumn("_inside", F.sum(value).over(inside))
        .join(earlier, [group, "_s"])
        .withColumn(out, F.col("_before") + F.coalesce("_inside", F.lit(0)))
        .drop("_s", "_before", "_inside")
    )


def last_rows_per_key(df: DataFrame, key: str, order: list[str], fields: list[str], bucket: Column, k: int) -> DataFrame:
    """Per key, an array of its last ``k`` rows in ``order`` (structs of ``fields``), oldest first.

    Each (key, bucket) split keeps its own last ``k`` rows first, so a hot key contributes
    at most ``k`` rows per bucket to the final per-key step.
    """
    desc = W.partitionBy(key, "_b").orderBy(*[F.col(c).desc() for c in order])
    per_bucket = (
        df.withColumn("_b", bucket)
        .withColumn("_r", F.row_number().over(desc))
        .where(F.col("_r") <= k)
        .select(key, F.struct(*fields).alias("_row"))
    )
    rows = per_bucket.groupBy(key).agg(F.array_sort(F.collect_list("_row")).alias("_all"))
    return rows.select(
        key, F.slice("_all", F.greatest(F.size("_all") - F.lit(k - 1), F.lit(1)), F.lit(k)).alias("last_rows")
    )


def last_n_stats(
    df: DataFrame, key: str, value: str, order: list[str], bucket: Column, n: int = 5
) -> DataFrame:
    """Add ``n_last`` and ``sum_last``: count and sum of ``value`` over each key's last ``n`` rows.

    The frame is the row itself and the ``n - 1`` rows of its key just before it in
    ``order``.  Rows are split by (key, bucket) so that a hot key spreads over many tasks;
    each split borrows the last ``n - 1`` rows of its key from earlier buckets (a halo),
    computed on a table with at most ``n - 1`` rows per key and bucket.
    """
    b = df.withColumn("_b", bucket).withColumn("_halo", F.lit(False))
    desc = W.partitionBy(key, "_b").orderBy(*[F.col(c).desc() for c in order])
    fields = [*order, value]
    tails = (
        b.withColumn("_r", F.row_number().over(desc))
        .where(F.col("_r") < n)
        .groupBy(key, "_b")
        .agg(F.collect_list(F.struct(*fields)).alias("_tail"))
    )
    earlier = W.partitionBy(key).orderBy("_b").rowsBetween(-(n - 1), -1)
    halos = tails.select(
        key,
        "_b",
        F.array_sort(F.flatten(F.collect_list("_tail").over(earlier))).alias("_all"),
    ).select(
        key,
        "_b",
        F.slice("_all", F.greatest(F.size("_all") - F.lit(n - 2), F.lit(1)), F.lit(n - 1)).alias("_prev"),
    ).where(F.size("_prev") > 0)
    halo_rows = halos.select(key, "_b", F.explode("_prev").alias("_p")).select(
        key, "_b", *[F.col("_p")[c].alias(c) for c in fields], F.lit(True).alias("_halo")
    )
    cols = [key, "_b", *fields, "_halo"]
    others = [c for c in df.columns if c not in (key, *fields)]
    rows = b.select(*cols, *others)
    padded = rows.unionByName(halo_rows, allowMissingColumns=True)
    frame = W.partitionBy(key, "_b").orderBy(*order).rowsBetween(-(n - 1), W.currentRow)
    return (
        padded.withColumn("n_last", F.count(F.lit(1)).over(frame))
        .withColumn("sum_last", F.sum(value).over(frame))
        .where(~F.col("_halo"))
        .drop("_b", "_halo")
    )


def number_per_key(df: DataFrame, key: str, order: list[str], bucket: Column, out: str = "number") -> DataFrame:
    """Add ``out``: the row's number among its key's rows in ``order``, from 1.  Rows without a key are left out.

    Rows are numbered by key and bucket, after the key's rows in the buckets before, so a hot
    key spreads over many tasks.
    """
    b = df.withColumn("_b", bucket)
    earlier = W.partitionBy(key).orderBy("_b").rowsBetween(W.unboundedPreceding, -1)
    before = b.groupBy(key, "_b").agg(F.count(F.lit(1)).alias("_n")).select(key, "_b", F.sum("_n").over(earlier).alias("_before"))
    inside = F.row_number().over(W.partitionBy(key, "_b").orderBy(*order))
    numbered = b.withColumn("_inside", inside).join(before, [key, "_b"])
    return numbered.withColumn(out, F.coalesce("_before", F.lit(0)) + F.col("_inside")).drop("_b", "_before", "_inside")


def earlier_totals(df: DataFrame, key: str, value: str, order: list[str], bucket: Column) -> DataFrame:
    """Add ``earlier_n`` and ``earlier_sum``: number and sum of ``value`` of the key's rows before this one in ``order``.

    Rows without a key are left out.  A key's rows are split by bucket, as in ``number_per_key``.
    """
    b = df.withColumn("_b", bucket)
    above = W.partitionBy(key).orderBy("_b").rowsBetween(W.unboundedPreceding, -1)
    parts = b.groupBy(key, "_b").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_sum"))
    parts = parts.select(key, "_b", F.sum("_n").over(above).alias("_n"), F.sum("_sum").over(above).alias("_sum"))
    inside = W.partitionBy(key, "_b").orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    rows = b.withColumn("earlier_n", F.count(F.lit(1)).over(inside)).withColumn("earlier_sum", F.sum(value).over(inside)).join(parts, [key, "_b"])
    both = lambda a, c: F.coalesce(a, F.lit(0)) + F.coalesce(c, F.lit(0))
    return rows.withColumns({"earlier_n": both("earlier_n", "_n"), "earlier_sum": both("earlier_sum", "_sum")}).drop("_b", "_n", "_sum")
