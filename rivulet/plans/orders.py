"""Batch queries over the order records (``order_events``) and the order export (``order_book``)."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from rivulet.functions.text import order_day
from rivulet.operators import aggregates, event_time, groups, joins, layout, ordered
from rivulet.operators.quarantine import write_quarantine
from rivulet.session import new_run_dir
from rivulet.sources.tables import read_table


def order_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_events")


def user_money_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Per user id (null is one user): total money, copies and redeliveries counted."""
    return aggregates.group_sum(order_events(spark, folder), "user_id", "money")


def order_reduce_global(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the id of the last order in arrival order and the money total."""
    return aggregates.reduce_global(
        order_events(spark, folder), "order_id", "money", ordered.ARRIVAL_ORDER, "last_order_id", "total"
    )


def order_first_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's first order record in arrival order, whole."""
    return joins.first_per_key(order_events(spark, folder), "user_id", ordered.ARRIVAL_ORDER)


def user_money_reduce_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per user name as stored: money total, exact to the cent."""
    book = read_table(spark, folder, "order_book")
    return book.groupBy("user_name").agg(aggregates.exact_money_sum(F.col("money")).alias("total"))


def order_user_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per user name: total, largest, smallest amount and order count, as SQL over a view."""
    book = read_table(spark, folder, "order_book").select(F.col("user_name").alias("userName"), "money")
    return aggregates.order_stats_sql(book)


def user_hash_partition(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """Hash-place orders by user into ``n`` partitions; per user, its rows and partitions used."""
    placed = layout.hash_partition(order_events(spark, folder).select("user_id"), n, F.col("user_id"))
    return layout.partition_census(placed, "user_id")


def money_filter_rebalance(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    """Orders with money above 8, spread round-robin over ``n`` tagged partitions; a summary row."""
    kept = order_events(spark, folder).select("money").where(F.col("money") > 8)
    spread = layout.rebalance(kept, n)
    return spread.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("money").alias("money_sum"),
        F.count_distinct("pid").cast("long").alias("n_partitions"),
    )


def order_window_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and 5-second event-time window: money total, nothing dropped as late."""
    sums = event_time.window_totals(order_events(spark, folder), F.col("create_time"))
    return sums.select("window_start", "user_id", "total")


def order_event_time_clamp(spark: SparkSession, folder: str, offsets_per_bucket: int = ordered.BUCKET_ROWS) -> DataFrame:
    """Each record re-stamped with the greatest create_time so far on its feed (feed_offset order)."""
    orders = order_events(spark, folder).select("feed", "feed_offset", "create_time")
    bucket = F.floor(F.col("feed_offset") / F.lit(offsets_per_bucket)).cast("long")
    return ordered.prior_max(
        orders, "create_time", ["feed_offset"], bucket, out="event_time", by=["feed"], inclusive=True
    )


def order_event_time_clamp_global(spark: SparkSession, folder: str) -> DataFrame:
    """Each record re-stamped with the greatest create_time of it and every record that
    arrived before it, over all feeds (the event time the windowed order jobs use)."""
    orders = order_events(spark, folder).select(*ordered.ARRIVAL_ORDER, "create_time")
    clamped = event_time.with_clamped_time(orders)
    return clamped.select("feed", "feed_offset", "create_time", "event_time")


def order_count_window_sum(spark: SparkSession, folder: str) -> DataFrame:
    """On every order: count and money sum of the user's last five orders in arrival order."""
    orders = order_events(spark, folder).select(*ordered.ARRIVAL_ORDER, "user_id", "money")
    # Users already spread the work; buckets only split a very busy user, so they are
    # sized by rows alone.
    stats = ordered.last_n_stats(
        orders, "user_id", "money", ordered.ARRIVAL_ORDER, event_time.arrival_bucket(orders, min_buckets=1), n=5
    )
    return stats.select(
        "feed", "feed_offset", "user_id", F.col("n_last").alias("n"), F.col("sum_last").alias("total")
    )


def feed_lateness_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: records, late records against the 2-second watermark, and arrival delays."""
    seen = event_time.with_watermark_seen(order_events(spark, folder).select(*ordered.ARRIVAL_ORDER, "create_time"))
    delay = F.unix_millis("arrival_time") - F.col("create_time")
    return seen.groupBy("feed").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("late").alias("late"),
        F.max(delay).alias("max_delay"),
        F.count_if(delay < 0).alias("negative_delay"),
    )


def late_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order records that arrived after their 5-second window closed, with the watermark they saw."""
    seen = event_time.with_watermark_seen(order_events(spark, folder))
    return seen.where("late").select(
        "feed", "feed_offset", "order_id", "user_id", "money", "create_time", "watermark"
    )


def closed_window_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Closed 5-second window totals per user, late rows dropped (batch form)."""
    return event_time.closed_window_totals(order_events(spark, folder))


def running_totals_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's total so far after each of its closed windows (batch form)."""
    windows = closed_window_totals(spark, folder)
    return event_time.user_running_total(windows).select("window_start", "user_id", "running_total")


def running_totals_all_users(spark: SparkSession, folder: str) -> DataFrame:
    """The total so far over all users after each closed window (batch form)."""
    windows = closed_window_totals(spark, folder)
    return event_time.all_users_running_total(windows).select("window_start", "user_id", "running_total")


def clamped_window_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Windows on clamped event time with window, per-user and all-user totals (batch form)."""
    orders = order_events(spark, folder)
    clamped = event_time.with_clamped_time(orders)
    sums = event_time.window_totals(clamped, F.col("event_time"))
    done = event_time.closed(sums, event_time.final_watermark(orders)).select(
        "window_start", "user_id", F.coalesce("total", F.lit(0)).cast("long").alias("total")
    )
    per_user = event_time.user_running_total(done, "user_running_total")
    return event_time.all_users_running_total(per_user, "all_running_total")


def counted_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each order once, by the first arrival of its id; orders without a user are left out."""
    firsts = joins.first_per_key(order_events(spark, folder), "order_id", ordered.ARRIVAL_ORDER)
    return firsts.where("user_id is not null")


def user_order_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's orders in sessions, parted by more than a minute without an order."""
    return event_time.sessions(counted_orders(spark, folder))


INVOICE_LEAST = 1_000


def invoices(user: int, orders: Iterator[tuple], least: int = INVOICE_LEAST) -> Iterator[tuple]:
    """Gather a user's orders, taken in order, into invoices of at least ``least``; the last may stay open."""
    number, n, total = 0, 0, 0
    for order in orders:
        if n == 0:
            number, first = number + 1, order.order_id
        n, total, last = n + 1, total + (order.money or 0), order.order_id
        if total >= least:
            yield user, number, first, last, n, total, True
            n, total = 0, 0
    if n:
        yield user, number, first, last, n, total, False


def user_invoices(
    spark: SparkSession, folder: str, fn: Callable[[int, Iterator[tuple]], Iterator[tuple]] = invoices,
    schema: str = "user_id long, invoice_no long, first_order_id string, last_order_id string, orders long, total long, closed boolean",
) -> DataFrame:
    """Each user's orders, whole and in arrival order, handed to ``fn``, which gathers them into invoices.

    ``fn`` gets the user and an iterator over the orders' rows and yields rows of ``schema``.
    """
    orders = counted_orders(spark, folder).select("user_id", *ordered.ARRIVAL_ORDER, "order_id", "money")
    return groups.each_group(orders, "user_id", ordered.ARRIVAL_ORDER, fn, schema)


def daily_revenue_report(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Per day: orders, customers, revenue, and revenue of the month so far, from the raw order export.

    Orders whose time can't be read are written to a table under ``quarantine`` (default: a
    fresh folder under the shared folder).
    """
    book = read_table(spark, folder, "order_book").dropDuplicates(["order_no"]).withColumn("order_date", order_day(F.col("create_time")))
    undated = book.where("order_date is null").drop("order_date")
    write_quarantine(undated, quarantine or new_run_dir(spark, "undated_orders"))
    days = book.where("order_date is not null").groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct(F.lower(F.trim("user_name"))).alias("customers"),
        F.coalesce(F.sum(F.col("money").cast("decimal(20,2)")), F.lit(0)).alias("revenue"),
    )
    month = W.partitionBy(F.trunc("order_date", "month")).orderBy("order_date").rowsBetween(W.unboundedPreceding, W.currentRow)
    return days.select(
        "order_date", "orders", "customers", F.col("revenue").cast("double").alias("revenue"),
        F.sum("revenue").over(month).cast("double").alias("month_to_date"),
    )


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the customers who first ordered in one week, how many ordered in each week since.

    Weeks are named by their Monday.  Every cohort has a row for every week up to the last one
    with an order.  Orders without a readable time or a customer's name are left out.
    """
    book = read_table(spark, folder, "order_book").dropDuplicates(["order_no"])
    named = book.select(F.lower(F.trim("user_name")).alias("customer"), F.trunc(order_day(F.col("create_time")), "week").alias("week"))
    weeks = named.where("customer <> '' and week is not null").groupBy("customer").agg(F.collect_set("week").alias("weeks"))
    active = weeks.select(F.array_min("weeks").alias("cohort"), F.explode("weeks").alias("week")).groupBy("cohort", "week").agg(F.count(F.lit(1)).alias("active"))
    cohorts = active.groupBy("cohort").agg(F.max(F.when(F.col("week") == F.col("cohort"), F.col("active"))).alias("customers"), F.max("week").alias("_last"))
    last = F.max("_last").over(W.partitionBy(F.lit(0)))  # over one row a week
    grid = cohorts.withColumn("_last", last).select("cohort", "customers", F.explode(F.expr("sequence(cohort, _last, interval 7 days)")).alias("week"))
    back = F.coalesce("active", F.lit(0)).alias("active")
    found = grid.join(active, ["cohort", "week"], "left").select("cohort", "week", "customers", back)
    return found.withColumn("retention", F.col("active") / F.col("customers"))


def order_record(order: tuple) -> dict:
    """A customer's master record after one order."""
    return {"names": {order.user_name: 1}, "orders": 1, "first": order.order_no, "last": order.order_no, "cents": order.cents or 0}


def merged_record(a: dict, b: dict) -> dict:
    """One master record of two."""
    return {
        "names": {n: a["names"].get(n, 0) + b["names"].get(n, 0) for n in a["names"] | b["names"]},
        "orders": a["orders"] + b["orders"], "cents": a["cents"] + b["cents"],
        "first": min(a["first"], b["first"]), "last": max(a["last"], b["last"]),
    }


def master_row(customer: str, record: dict) -> tuple:
    """The customer's row, with the spelling that most orders carry."""
    usual = min(record["names"], key=lambda name: (-record["names"][name], name))
    return customer, usual, len(record["names"]), record["orders"], record["first"], record["last"], record["cents"] / 100


def customer_master(spark: SparkSession, folder: str, merge: Callable[[dict, dict], dict] = merged_record) -> DataFrame:
    """One master record per customer, merged from the orders under all spellings of the name.

    ``merge`` is the pairwise fold: it makes one record of two, in any pairs and any order.
    """
    book = read_table(spark, folder, "order_book").dropDuplicates(["order_no"])
    cents = (F.col("money").cast("decimal(20,2)") * 100).cast("long").alias("cents")
    named = book.select(F.lower(F.trim("user_name")).alias("customer"), "user_name", "order_no", cents).where("customer != ''")
    schema = "customer string, usual_name string, spellings long, orders long, first_order long, last_order long, total double"
    return groups.fold_by_key(named, "customer", order_record, merge, master_row, schema)


# Expected-result SQL (DuckDB) for the order queries.  Arrival order is
# (arrival_time, feed, feed_offset); exact copies tie on it, so frames use GROUPS.
USER_MONEY_SUM_SQL = "SELECT user_id, sum(money)::BIGINT AS total FROM order_events GROUP BY user_id"

LAST_ORDER_AND_TOTAL_SQL = """
SELECT arg_max(order_id, (arrival_time, feed, feed_offset)) AS last_order_id, sum(money)::BIGINT AS total
FROM order_events HAVING count(*) > 0
"""

FIRST_ORDER_PER_USER_SQL = """
SELECT feed, feed_offset, arrival_time, order_id, user_id, money, create_time FROM order_events
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY arrival_time, feed, feed_offset) = 1
"""

USER_NAME_MONEY_SUM_SQL = """
SELECT user_name, sum(money::DECIMAL(20, 2))::DOUBLE AS total FROM order_book GROUP BY user_name
"""

USER_NAME_ORDER_STATS_SQL = """
SELECT user_name AS userName, sum(money::DECIMAL(20, 2))::DOUBLE AS totalMoney,
       max(money) AS maxMoney, min(money) AS minMoney, count(*) AS totalCount
FROM order_book GROUP BY user_name
"""

USER_ROWS_ONE_PARTITION_SQL = "SELECT user_id, count(*) AS n, 1::BIGINT AS n_partitions FROM order_events GROUP BY user_id"

MONEY_ABOVE_8_SUMMARY_SQL = """
SELECT count(*) AS n, sum(money)::BIGINT AS money_sum, least(count(*), 4)::BIGINT AS n_partitions
FROM order_events WHERE money > 8
"""

WINDOW_SUMS_SQL = """
SELECT (create_time // 5000) * 5000 AS window_start, user_id, sum(money)::BIGINT AS total
FROM order_events GROUP BY 1, 2
"""

FEED_CLAMPED_TIME_SQL = """
SELECT feed, feed_offset, create_time,
       max(create_time) OVER (PARTITION BY feed ORDER BY feed_offset
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS event_time
FROM order_events
"""

LAST_FIVE_PER_USER_SQL = """
SELECT feed, feed_offset, user_id, count(*) OVER w AS n, (sum(money) OVER w)::BIGINT AS total
FROM order_events
WINDOW w AS (PARTITION BY user_id ORDER BY arrival_time, feed, feed_offset ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

ORDERS_SEEN_WATERMARK_SQL = """
SELECT *, (create_time // 5000) * 5000 AS window_start,
       max(create_time) OVER (ORDER BY arrival_time, feed, feed_offset
                              GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS watermark
FROM order_events
"""

FEED_LATENESS_SQL = f"""
SELECT feed, count(*) AS records,
       count(*) FILTER (WHERE window_start + 5000 <= watermark) AS late,
       max(epoch_us(arrival_time) // 1000 - create_time) AS max_delay,
       count(*) FILTER (WHERE epoch_us(arrival_time) // 1000 - create_time < 0) AS negative_delay
FROM ({ORDERS_SEEN_WATERMARK_SQL}) GROUP BY feed
"""

LATE_ORDERS_SQL = f"""
SELECT feed, feed_offset, order_id, user_id, money, create_time, watermark
FROM ({ORDERS_SEEN_WATERMARK_SQL}) WHERE window_start + 5000 <= watermark
"""

CLOSED_WINDOW_SUMS_SQL = f"""
SELECT window_start, user_id, coalesce(sum(money), 0)::BIGINT AS total
FROM ({ORDERS_SEEN_WATERMARK_SQL})
WHERE watermark IS NULL OR window_start + 5000 > watermark
GROUP BY 1, 2
HAVING window_start + 5000 <= (SELECT max(create_time) - 2000 FROM order_events)
"""

CLOSED_RUNNING_PER_USER_SQL = f"""
SELECT window_start, user_id,
       (sum(total) OVER (PARTITION BY user_id ORDER BY window_start))::BIGINT AS running_total
FROM ({CLOSED_WINDOW_SUMS_SQL})
"""

CLOSED_RUNNING_ALL_USERS_SQL = f"""
SELECT window_start, user_id,
       (sum(total) OVER (ORDER BY window_start, user_id NULLS FIRST
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS running_total
FROM ({CLOSED_WINDOW_SUMS_SQL})
"""

CLAMPED_ORDERS_SQL = """
SELECT *, max(create_time) OVER (ORDER BY arrival_time, feed, feed_offset
                                 GROUPS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS event_time
FROM order_events
"""

GLOBAL_CLAMPED_TIME_SQL = f"""
SELECT feed, feed_offset, create_time, event_time FROM ({CLAMPED_ORDERS_SQL})
"""

CLAMPED_WINDOW_TOTALS_SQL = f"""
WITH w AS (
  SELECT (event_time // 5000) * 5000 AS window_start, user_id, coalesce(sum(money), 0)::BIGINT AS total
  FROM ({CLAMPED_ORDERS_SQL}) GROUP BY 1, 2
  HAVING window_start + 5000 <= (SELECT max(create_time) - 2000 FROM order_events))
SELECT window_start, user_id, total,
       (sum(total) OVER (PARTITION BY user_id ORDER BY window_start))::BIGINT AS user_running_total,
       (sum(total) OVER (ORDER BY window_start, user_id NULLS FIRST
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS all_running_total
FROM w
"""

CLAMPED_WINDOW_STATS_SQL = f"""
SELECT user_id AS userId, count(*) AS totalCount, max(money) AS maxMoney, min(money) AS minMoney
FROM ({CLAMPED_ORDERS_SQL})
GROUP BY (event_time // 5000) * 5000, user_id
HAVING (event_time // 5000) * 5000 + 5000 <= (SELECT max(create_time) - 2000 FROM order_events)
"""


def user_processing_time_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and 3-second processing-time (arrival) window: record count and money total."""
    return (
        order_events(spark, folder)
        .groupBy(F.window("arrival_time", "3 seconds"), "user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("money").alias("total"))
        .select(F.col("window.start").alias("window_start"), "user_id", "n", "total")
    )


PROCESSING_WINDOW_COUNTS_SQL = """
SELECT to_timestamp((epoch_us(arrival_time) // 3000000) * 3) AS window_start, user_id,
       count(*) AS n, sum(money)::BIGINT AS total
FROM order_events GROUP BY 1, 2
"""

ARRIVAL_WINDOW_TOTALS_SQL = """
WITH w AS (
  SELECT to_timestamp((epoch_us(arrival_time) // 5000000) * 5) AS window_start, user_id,
         coalesce(sum(money), 0)::BIGINT AS total
  FROM order_events GROUP BY 1, 2)
SELECT window_start, user_id, total,
       (sum(total) OVER (PARTITION BY user_id ORDER BY window_start))::BIGINT AS running_total
FROM w
"""

USER_COUNT_TOTALS_SQL = """
SELECT user_id, count(*) AS n, coalesce(sum(money), 0)::BIGINT AS total FROM order_events GROUP BY user_id
"""

DEDUP_USER_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT ON (order_id) * FROM order_events ORDER BY order_id, arrival_time, feed, feed_offset)
SELECT user_id, count(*) AS orders, coalesce(sum(money), 0)::BIGINT AS total FROM d GROUP BY user_id
"""

FIRST_ARRIVAL_PER_ORDER_SQL = """
SELECT feed, feed_offset, arrival_time, order_id, user_id, money, create_time FROM order_events
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrival_time, feed, feed_offset) = 1
"""

COUNTED_ORDERS_SQL = f"SELECT * FROM ({FIRST_ARRIVAL_PER_ORDER_SQL}) WHERE user_id IS NOT NULL"

TOP_SPENDERS_SQL = f"""
WITH totals AS (
  SELECT create_time // 60000 * 60000 AS window_start, user_id, count(*) AS orders, coalesce(sum(money), 0)::BIGINT AS total
  FROM ({COUNTED_ORDERS_SQL}) GROUP BY ALL
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY total DESC, user_id)::INT AS place, user_id, orders, total
FROM totals QUALIFY place <= 10
"""

ORDER_RECEIPTS_SQL = f"""
WITH stamped AS (
  SELECT * EXCLUDE create_time, max(create_time) OVER (ORDER BY arrival_time, feed, feed_offset ROWS UNBOUNDED PRECEDING) AS create_time
  FROM order_events
), kept AS ({COUNTED_ORDERS_SQL.replace("FROM order_events", "FROM stamped")})
SELECT create_time // 5000 * 5000 AS window_start, user_id, list(order_id ORDER BY arrival_time, feed, feed_offset) AS order_ids,
       coalesce(sum(money), 0)::BIGINT AS total
FROM kept GROUP BY 1, 2 HAVING window_start + 5000 <= (SELECT max(create_time) FROM order_events) - 2000
"""

SPENDING_TREND_SQL = f"""
SELECT user_id, row_number() OVER arrived AS order_number, count(*) OVER fifty AS n,
       (sum(money) OVER fifty)::BIGINT AS total, max(money) OVER fifty AS largest
FROM ({COUNTED_ORDERS_SQL})
WINDOW arrived AS (PARTITION BY user_id ORDER BY arrival_time, feed, feed_offset),
       fifty AS (PARTITION BY user_id ORDER BY arrival_time, feed, feed_offset ROWS 49 PRECEDING)
QUALIFY order_number % 10 = 0
"""

ORDER_ALERTS_SQL = f"""
SELECT order_id, user_id, money, earlier_orders, earlier_total::BIGINT AS earlier_total
FROM (SELECT *, count(*) OVER before AS earlier_orders, sum(money) OVER before AS earlier_total
      FROM ({COUNTED_ORDERS_SQL}) WHERE money IS NOT NULL
      WINDOW before AS (PARTITION BY user_id ORDER BY arrival_time, feed, feed_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
WHERE earlier_orders >= 10 AND money * earlier_orders > 10 * earlier_total
"""

ORDER_SESSIONS_SQL = f"""
WITH parted AS (
  SELECT *, CASE WHEN create_time - lag(create_time) OVER (PARTITION BY user_id ORDER BY create_time) <= 60000 THEN 0 ELSE 1 END AS starts
  FROM ({COUNTED_ORDERS_SQL})
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY create_time ROWS UNBOUNDED PRECEDING) AS session FROM parted
)
SELECT user_id, min(create_time) AS session_start, max(create_time) AS session_end, count(*) AS orders, coalesce(sum(money), 0)::BIGINT AS total
FROM numbered GROUP BY user_id, session
"""

DATED_ORDERS_SQL = """
SELECT *, CASE WHEN regexp_full_match(create_time, '(\\d{4}-\\d\\d-\\d\\d|\\d{4}/\\d\\d/\\d\\d) ([01]\\d|2[0-3]):[0-5]\\d(:[0-5]\\d)?')
               THEN try_cast(replace(create_time[1:10], '/', '-') AS DATE) END AS order_date
FROM (SELECT DISTINCT * FROM order_book)
"""

DAILY_REVENUE_SQL = f"""
WITH days AS (
  SELECT order_date, count(*) AS orders, count(DISTINCT lower(trim(user_name, ' '))) AS customers,
         coalesce(sum(money::DECIMAL(20, 2)), 0) AS revenue
  FROM ({DATED_ORDERS_SQL}) WHERE order_date IS NOT NULL GROUP BY order_date
)
SELECT order_date, orders, customers, revenue::DOUBLE AS revenue,
       (sum(revenue) OVER (PARTITION BY date_trunc('month', order_date) ORDER BY order_date))::DOUBLE AS month_to_date
FROM days
"""

CUSTOMER_RETENTION_SQL = f"""
WITH orders AS (
  SELECT lower(trim(user_name, ' ')) AS customer, date_trunc('week', order_date)::DATE AS week
  FROM ({DATED_ORDERS_SQL}) WHERE order_date IS NOT NULL AND trim(user_name, ' ') <> ''
), cohorts AS (SELECT customer, min(week) AS cohort FROM orders GROUP BY customer),
sizes AS (SELECT cohort, count(*) AS customers FROM cohorts GROUP BY cohort),
grid AS (SELECT cohort, customers, unnest(generate_series(cohort, (SELECT max(week) FROM orders), INTERVAL 7 DAY))::DATE AS week FROM sizes),
active AS (SELECT cohort, week, count(DISTINCT customer) AS active FROM orders JOIN cohorts USING (customer) GROUP BY ALL)
SELECT cohort, week, customers, coalesce(active, 0) AS active, coalesce(active, 0) / customers AS retention
FROM grid LEFT JOIN active USING (cohort, week)
"""

CUSTOMER_MASTER_SQL = """
WITH named AS (SELECT DISTINCT *, lower(trim(user_name, ' ')) AS customer FROM order_book),
spelled AS (SELECT customer, user_name, count(*) AS n FROM named GROUP BY ALL)
SELECT customer,
       (SELECT first(user_name ORDER BY n DESC, user_name) FROM spelled s WHERE s.customer = named.customer) AS usual_name,
       count(DISTINCT user_name) AS spellings, count(*) AS orders, min(order_no) AS first_order, max(order_no) AS last_order,
       coalesce(sum(money::DECIMAL(20, 2)), 0)::DOUBLE AS total
FROM named WHERE customer <> '' GROUP BY customer
"""

BIG_ORDERS_SQL = "SELECT feed, feed_offset, user_id, money FROM order_events WHERE money > 5000"

ORDERS_WITH_EVENT_TIME_SQL = """
SELECT feed, feed_offset, order_id, user_id, money, create_time, make_timestamp(create_time * 1000) AS event_time
FROM order_events
"""
