"""Planning ahead: expected demand, silent customers, open orders and orders entered twice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AHEAD = 3
MEMORY = 24


def demand_forecast(orders: DataFrame, lines: DataFrame, as_of: dt.date = dt.date(2024, 9, 30), ahead: int = AHEAD,
                    memory: int = MEMORY) -> DataFrame:
    """Units of each product to expect in each of the next ``ahead`` months: the median of its monthly
    demand over the last ``memory`` months, months without demand being 0.

    Quantities typed in the thousands move a mean for a year, but hardly a median.
    """
    day = F.lit(as_of)
    dated = orders.select("order_id", "order_date").distinct().where(F.col("order_date") <= day)
    age = F.months_between(F.trunc(day, "month"), F.trunc("order_date", "month")).cast("int")
    monthly = (lines.where("quantity > 0").join(dated, "order_id").groupBy("product_id", age.alias("age"))
               .agg(F.sum("quantity").alias("units")))
    recent = F.collect_list(F.when(F.col("age") < memory, F.col("units")))
    sorted_ = F.array_sort(F.concat("recent", F.array_repeat(F.lit(0).cast("long"), F.lit(memory) - F.size("recent"))))
    median = monthly.groupBy("product_id").agg(recent.alias("recent")).select(
        "product_id", ((sorted_[(memory - 1) // 2] + sorted_[memory // 2]) / 2.0).alias("expected_units"))
    months = F.explode(F.array(*[F.add_months(F.trunc(day, "month"), i) for i in range(1, ahead + 1)]))
    return median.select("product_id", months.alias("month"), "expected_units")


def customer_lapse_flags(orders: DataFrame, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Customers with their longest gap between two order days and their present silence; lapsed if
    the silence is the longer one. Orders after ``as_of`` are ignored."""
    days = orders.where(F.col("customer_code").isNotNull() & (F.col("order_date") <= F.lit(as_of))).select(
        "customer_code", "order_date").distinct()
    before = F.lag("order_date").over(Window.partitionBy("customer_code").orderBy("order_date"))
    found = days.withColumn("gap", F.datediff("order_date", before)).groupBy("customer_code").agg(
        F.count(F.lit(1)).alias("order_days"), F.max("order_date").alias("last_order_date"), F.max("gap").alias("longest_gap_days"))
    silent = F.datediff(F.lit(as_of), "last_order_date")
    return found.select("*", silent.alias("days_silent"), F.coalesce(silent > F.col("longest_gap_days"), F.lit(False)).alias("lapsed"))


def order_backlog(orders: DataFrame) -> DataFrame:
    """Orders received and shipped on each day, and those open and overdue at its end.

    Each order adds one to a count on the day it opens and takes it off on the day it ships, so days
    are running totals of a few changes, and one task sees one row per calendar day.
    """
    single = orders.select("order_id", "order_date", "required_date", "shipped_date").distinct()
    due = F.greatest("order_date", F.date_add("required_date", 1))
    due = F.when(F.col("required_date").isNotNull() & F.col("order_date").isNotNull(), due)

    def change(day: Column, **counts: int) -> Column:
        return F.struct(day.alias("day"), *[F.lit(counts.get(c, 0)).alias(c) for c in ("received", "shipped", "opened", "late")])

    def until_shipped(start: Column, count: str) -> list[Column]:
        open_ = F.col("shipped_date").isNull() | (F.col("shipped_date") > start)
        return [change(F.when(open_, start), **{count: 1}), change(F.when(open_, F.col("shipped_date")), **{count: -1})]
    changes = [change(F.col("order_date"), received=1), change(F.col("shipped_date"), shipped=1),
               *until_shipped(F.col("order_date"), "opened"), *until_shipped(due, "late")]
    daily = single.select(F.inline(F.array(*changes))).where("day IS NOT NULL").groupBy("day").agg(
        *[F.sum(c).alias(c) for c in ("received", "shipped", "opened", "late")])
    upto = Window.partitionBy(F.lit(0)).orderBy("day")
    return daily.select("day", "received", "shipped", F.sum("opened").over(upto).alias("open_orders"),
                        F.sum("late").over(upto).alias("overdue_orders")).where("received > 0 OR shipped > 0")


def _set_digest(*columns: str) -> list[Column]:
    """Size and two independent 64-bit digests of a set of rows, whatever their order."""
    return [F.count(F.lit(1)), F.bit_xor(F.xxhash64(*columns)), F.bit_xor(F.xxhash64(F.lit("again"), *columns))]


def suspected_double_orders(orders: DataFrame, lines: DataFrame, days: int = 7) -> DataFrame:
    """Orders with the same customer and products as an earlier one of at most ``days`` days before.

    Orders are compared by a digest of their product set. Time is cut into periods of ``days`` days,
    and an order is looked up among its own and the period before, so even a customer who always
    orders the same is dealt with by many tasks.
    """
    def digests(name: str, *columns: str) -> DataFrame:
        return (lines.select("order_id", *columns).distinct().groupBy("order_id")
                .agg(F.struct(*[d.alias(f"d{i}") for i, d in enumerate(_set_digest(*columns))]).alias(name)))
    dated = orders.where("customer_code IS NOT NULL").select("order_id", "customer_code", "order_date").distinct()
    known = (dated.join(digests("products", "product_id"), "order_id")
             .join(digests("amounts", "product_id", "quantity"), "order_id"))
    period = F.floor(F.unix_date("order_date") / max(days, 1))
    seen = known.withColumn("own", period).withColumn("period", F.explode(F.array(period, period + 1)))
    before = Window.partitionBy("customer_code", "products", "period").orderBy("order_date", "order_id")
    earlier = F.lag(F.struct("order_id", "order_date", "amounts")).over(before)
    apart = F.datediff("order_date", "earlier.order_date")
    return (seen.withColumn("earlier", earlier).where((F.col("own") == F.col("period")) & (apart <= days))
            .select("order_id", "customer_code", "order_date", F.col("earlier.order_id").alias("earlier_order_id"),
                    apart.alias("days_apart"), (F.col("amounts") == F.col("earlier.amounts")).alias("same_quantities")))


CUSTOMER_LAPSE_FLAGS_SQL = """
WITH d AS (SELECT DISTINCT customer_code, order_date FROM customer_orders WHERE customer_code IS NOT NULL AND order_date <= DATE '2024-12-31'),
g AS (SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_code ORDER BY order_date) AS gap FROM d),
c AS (SELECT customer_code, count(*) AS order_days, max(order_date) AS last_order_date, CAST(max(gap) AS INTEGER) AS longest_gap_days,
             CAST(DATE '2024-12-31' - max(order_date) AS INTEGER) AS days_silent FROM g GROUP BY customer_code)
SELECT *, coalesce(days_silent > longest_gap_days, false) AS lapsed FROM c
"""

ORDER_BACKLOG_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date, required_date, shipped_date FROM customer_orders),
d AS (SELECT order_date AS day FROM o UNION SELECT shipped_date FROM o WHERE shipped_date IS NOT NULL)
SELECT day, count(*) FILTER (WHERE order_date = day) AS received, count(*) FILTER (WHERE shipped_date = day) AS shipped,
       count(*) FILTER (WHERE order_date <= day AND (shipped_date IS NULL OR shipped_date > day)) AS open_orders,
       count(*) FILTER (WHERE order_date <= day AND (shipped_date IS NULL OR shipped_date > day) AND required_date < day) AS overdue_orders
FROM d, o GROUP BY day
"""

SUSPECTED_DOUBLE_ORDERS_SQL = """
WITH l AS (SELECT order_id, list_sort(list(DISTINCT product_id)) AS products,
                  list_sort(list(DISTINCT {'p': product_id, 'q': quantity})) AS amounts FROM order_lines GROUP BY order_id),
o AS (SELECT DISTINCT order_id, customer_code, order_date FROM customer_orders WHERE customer_code IS NOT NULL),
e AS (SELECT o.*, l.amounts, lag({'i': o.order_id, 'd': order_date, 'a': amounts}) OVER
             (PARTITION BY customer_code, products ORDER BY order_date, o.order_id) AS earlier FROM o JOIN l ON l.order_id = o.order_id)
SELECT order_id, customer_code, order_date, earlier.i AS earlier_order_id, CAST(order_date - earlier.d AS INTEGER) AS days_apart,
       amounts = earlier.a AS same_quantities FROM e WHERE order_date - earlier.d <= 7
"""
