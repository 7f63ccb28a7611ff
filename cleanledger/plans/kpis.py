"""Key performance indicators of the sales business.

Orders are counted once per order_id (repeated rows are identical copies);
line values are price x quantity x (1 - discount) as stored, NULL when an
operand is NULL, and NULLs are skipped in sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import sqltext
from ..functions.columns import line_value
from ..functions.stats import attach
from .analytics import unique_by, unique_orders


def _per_order(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_id").agg(F.sum(line_value()).alias("revenue"),
                                         F.sum("quantity").alias("units"))


def total_sales(lines: DataFrame) -> DataFrame:
    return lines.agg(F.sum(line_value()).alias("total_sales"), F.count(F.lit(1)).alias("line_count"))


def average_order_value(lines: DataFrame, orders: DataFrame, start: dt.date = dt.date(2023, 1, 1),
                        end: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """Sales of the orders dated in [start, end] divided by their number."""
    o = orders.select("order_id", "order_date").where(F.col("order_date").between(F.lit(start), F.lit(end))) \
        .select("order_id").distinct()
    j = o.join(_per_order(lines), "order_id", "left")
    a = j.agg(F.count(F.lit(1)).alias("order_count"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("sales"))
    return a.select("order_count", "sales",
                    F.try_divide(F.col("sales"), F.col("order_count").cast("double")).alias("average_order_value"))


def regional_sales(lines: DataFrame, orders: DataFrame, customers: DataFrame,
                   levels: tuple[str, ...] = ("country", "city")) -> DataFrame:
    """Sales by the customer's location (not the destination). Every account row of a
    code counts, so a code stored twice counts its lines twice."""
    per_order = lines.groupBy("order_id").agg(F.sum(line_value()).alias("v"))
    o = unique_orders(orders.select("order_id", "customer_code")).where(F.col("customer_code").isNotNull())
    per_customer = per_order.join(o, "order_id").groupBy("customer_code").agg(F.sum("v").alias("v"))
    acct = customers.select("customer_code", *levels)
    return per_customer.join(acct, "customer_code").groupBy(*levels).agg(F.sum("v").alias("sales"))


def on_time_rate(orders: DataFrame) -> DataFrame:
    """Share of orders shipped strictly before the required date; unshipped are not on time."""
    o = unique_orders(orders.select("order_id", "shipped_date", "required_date"))
    ok = F.coalesce(F.col("shipped_date") < F.col("required_date"), F.lit(False))
    a = o.agg(F.count(F.lit(1)).alias("order_count"), F.count_if(ok).alias("on_time_orders"))
    return a.select("order_count", "on_time_orders",
                    F.try_divide(F.col("on_time_orders").cast("double"), F.col("order_count").cast("double"))
                    .alias("on_time_rate"))


def average_processing_days(orders: DataFrame) -> DataFrame:
    o = unique_orders(orders.select("order_id", "order_date", "shipped_date")) \
        .where(F.col("order_date").isNotNull() & F.col("shipped_date").isNotNull())
    return o.agg(F.count(F.lit(1)).alias("shipped_orders"),
                 F.avg(F.datediff("shipped_date", "order_date").cast("double")).alias("average_processing_days"))


def freight_ratio(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Each order's freight as a share of its line revenue (NULL when undefined)."""
    o = unique_orders(orders.select("order_id", "freight"))
    j = o.join(_per_order(lines).select("order_id", "revenue"), "order_id", "left")
    return j.select("order_id", "revenue", "freight", F.try_divide(F.col("freight"), F.col("revenue")).alias("freight_ratio"))


def customer_lifetime_value(lines: DataFrame, orders: DataFrame) -> DataFrame:
    per_order = lines.groupBy("order_id").agg(F.sum(line_value()).alias("v"))
    o = unique_orders(orders.select("order_id", "customer_code")).where(F.col("customer_code").isNotNull())
    return per_order.join(o, "order_id").groupBy("customer_code").agg(
        F.sum("v").alias("lifetime_value"), F.countDistinct("order_id").alias("order_count"))


def retention_rate(orders: DataFrame) -> DataFrame:
    """Percent of ordering customers with at least two distinct orders."""
    per = orders.where(F.col("customer_code").isNotNull()).groupBy("customer_code") \
        .agg(F.countDistinct("order_id").alias("n"))
    a = per.agg(F.count(F.lit(1)).alias("ordering_customers"), F.count_if(F.col("n") >= 2).alias("repeat_customers"))
    return a.select("ordering_customers", "repeat_customers",
                    F.try_divide(100.0 * F.col("repeat_customers"), F.col("ordering_customers").cast("double"))
                    .alias("retention_rate"))


def employee_sales(lines: DataFrame, orders: DataFrame, staff: DataFrame) -> DataFrame:
    """Orders, units and sales value per employee with orders."""
    emp = unique_by(staff.select("employee_id", "first_name", "last_name"), "employee_id")
    o = unique_orders(orders.select("order_id", "employee_id")).where(F.col("employee_id").isNotNull())
    j = o.join(_per_order(lines), "order_id", "left")
    per = j.groupBy("employee_id").agg(F.count(F.lit(1)).alias("order_count"),
                                       F.sum("units").cast("bigint").alias("units"), F.sum("revenue").alias("sales"))
    return per.join(emp, "employee_id").select(
        "employee_id", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("employee_name"),
        "order_count", "units", "sales")


def kpi_overview(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Headline figures in one row: total sales, on-time rate and mean processing days."""
    return attach(attach(total_sales(lines), on_time_rate(orders)), average_processing_days(orders))


_LV = sqltext.line_value
_PER_ORDER = f"(SELECT order_id, sum({_LV()}) AS revenue, sum(quantity) AS units FROM order_lines GROUP BY order_id)"

TOTAL_SALES_SQL = f"SELECT sum({_LV()}) AS total_sales, count(*) AS line_count FROM order_lines"

AVERAGE_ORDER_VALUE_SQL = f"""
WITH o AS (SELECT DISTINCT order_id FROM customer_orders
           WHERE order_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'),
j AS (SELECT o.order_id, l.revenue FROM o LEFT JOIN {_PER_ORDER} l ON l.order_id = o.order_id)
SELECT count(*) AS order_count, coalesce(sum(revenue), 0)::DOUBLE AS sales,
       coalesce(sum(revenue), 0)::DOUBLE / NULLIF(count(*), 0) AS average_order_value FROM j
"""

REGIONAL_SALES_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, customer_code FROM customer_orders WHERE customer_code IS NOT NULL)
SELECT a.country, a.city, sum({_LV('l')}) AS sales
FROM order_lines l JOIN o ON l.order_id = o.order_id JOIN customer_accounts a ON a.customer_code = o.customer_code
GROUP BY a.country, a.city
"""

ON_TIME_RATE_SQL = """
WITH o AS (SELECT DISTINCT order_id, shipped_date, required_date FROM customer_orders)
SELECT count(*) AS order_count, count(*) FILTER (WHERE shipped_date < required_date) AS on_time_orders,
       CAST(count(*) FILTER (WHERE shipped_date < required_date) AS DOUBLE) / NULLIF(count(*), 0) AS on_time_rate
FROM o
"""

AVERAGE_PROCESSING_DAYS_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date, shipped_date FROM customer_orders
           WHERE order_date IS NOT NULL AND shipped_date IS NOT NULL)
SELECT count(*) AS shipped_orders, avg(date_diff('day', order_date, shipped_date)) AS average_processing_days FROM o
"""

KPI_OVERVIEW_SQL = f"""
SELECT * FROM ({TOTAL_SALES_SQL}) t, ({ON_TIME_RATE_SQL}) r, ({AVERAGE_PROCESSING_DAYS_SQL}) p
"""

FREIGHT_RATIO_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, freight FROM customer_orders)
SELECT o.order_id, l.revenue, o.freight, o.freight / NULLIF(l.revenue, 0) AS freight_ratio
FROM o LEFT JOIN {_PER_ORDER} l ON l.order_id = o.order_id
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, customer_code FROM customer_orders WHERE customer_code IS NOT NULL)
SELECT o.customer_code, sum({_LV('l')}) AS lifetime_value, count(DISTINCT o.order_id) AS order_count
FROM order_lines l JOIN o ON l.order_id = o.order_id GROUP BY o.customer_code
"""

RETENTION_RATE_SQL = """
WITH c AS (SELECT customer_code, count(DISTINCT order_id) AS n FROM customer_orders
           WHERE customer_code IS NOT NULL GROUP BY customer_code)
SELECT count(*) AS ordering_customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       CAST(100 AS DOUBLE) * count(*) FILTER (WHERE n >= 2) / NULLIF(count(*), 0) AS retention_rate FROM c
"""

EMPLOYEE_SALES_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, employee_id FROM customer_orders WHERE employee_id IS NOT NULL),
e AS (SELECT DISTINCT employee_id, first_name, last_name FROM staff)
SELECT e.employee_id, e.first_name || ' ' || e.last_name AS employee_name, count(*) AS order_count,
       CAST(sum(l.units) AS BIGINT) AS units, sum(l.revenue) AS sales
FROM o LEFT JOIN {_PER_ORDER} l ON l.order_id = o.order_id JOIN e ON e.employee_id = o.employee_id
GROUP BY e.employee_id, e.first_name, e.last_name
"""
