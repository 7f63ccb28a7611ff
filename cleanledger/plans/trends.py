"""Sales over time: growth by month, customers who come back, and recency, frequency and
spend scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import sqltext
from ..functions.columns import line_value, round_half_away
from ..functions.stats import select_ranks
from ..operators.features import customer_features
from ..session import new_output_dir
from ..sources.files import write_table


def order_sales(orders: DataFrame, lines: DataFrame, *columns: str) -> DataFrame:
    """One row per order with the named columns and ``sales``, the sum of its lines' values.

    Rows that share an order_id are identical. Orders without a line that has a value have NULL.
    """
    value = lines.groupBy(F.col("order_id").alias("of_order")).agg(F.sum(line_value()).alias("sales"))
    single = orders.select("order_id", *columns).distinct()
    return single.join(value, F.col("order_id") == F.col("of_order"), "left").drop("of_order")


def monthly_sales_trend(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders and sales per calendar month, and sales as a multiple of those of the month before
    and of the same month a year earlier. Months without orders are gaps that nothing bridges."""
    months = order_sales(orders, lines, "order_date").groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("sales").alias("sales"))

    def against(df: DataFrame, name: str, lag: int) -> DataFrame:
        earlier = months.select(F.add_months("month", lag).alias("then"), F.col("sales").alias("before"))
        return (df.join(earlier, F.col("month") == F.col("then"), "left")
                .withColumn(name, F.try_divide("sales", "before")).drop("then", "before"))
    return against(against(months, "to_previous_month", 1), "to_previous_year", 12)


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Of the customers who first ordered in a month, how many ordered in it and in each later one."""
    active = orders.where("customer_code IS NOT NULL AND order_date IS NOT NULL").select(
        "customer_code", F.trunc("order_date", "month").alias("month")).distinct()
    began = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_code")))
    apart = F.months_between("month", "cohort_month").cast("int")
    counts = began.groupBy("cohort_month", apart.alias("months_since")).agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (100.0 * F.col("active_customers") / F.col("cohort_size")).alias("retention_percent"))


def rfm_scores(orders: DataFrame, lines: DataFrame, levels: int = 5) -> DataFrame:
    """Scores from 1 to ``levels`` for each customer's recency, number of orders and spend.

    A score is ``levels`` times the share of customers who do no better, rounded up. It exceeds s
    exactly if the value reaches the one at rank s / levels of all customers, so ``levels`` - 1
    values per measure, selected over all of them, are all that is needed. Spend is added in
    decimals, so customers who spent the same have equal scores.
    """
    worth = F.coalesce(round_half_away(line_value(), 4), F.lit(0.0)).cast("decimal(38,4)")
    per_order = lines.groupBy("order_id").agg(F.sum(worth).alias("worth"))
    spend = (orders.select("order_id", "customer_code").distinct().join(per_order, "order_id")
             .groupBy("customer_code").agg(F.sum("worth").cast("double").alias("spend")))
    measured = customer_features(orders, lines).join(spend, "customer_code").select(
        "customer_code", "recency_days", F.col("total_orders").alias("order_count"), "spend",
        (-F.col("recency_days")).alias("recency"))
    measured = write_table(measured, new_output_dir(orders.sparkSession, "customer-measures"))
    names = {"recency_score": "recency", "frequency_score": "order_count", "monetary_score": "spend"}
    steps = select_ranks([(measured, {c: lambda n: [s * n // levels for s in range(1, levels)] for c in names.values()})])[0]

    def score(c: str) -> Column:
        n, values = steps[c]
        reached = [F.when(F.col(c) >= values[s * n // levels], 1).otherwise(0) for s in range(1, levels)] if n else []
        return sum(reached, F.lit(1)).cast("int")
    return measured.select("customer_code", "recency_days", "order_count", "spend", *[score(c).alias(name) for name, c in names.items()])


_ORDER_SALES = f"""SELECT o.*, s.sales FROM (SELECT DISTINCT * FROM customer_orders) o
    LEFT JOIN (SELECT order_id, sum({sqltext.LINE_VALUE}) AS sales FROM order_lines GROUP BY order_id) s ON s.order_id = o.order_id"""

MONTHLY_SALES_TREND_SQL = f"""
WITH m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS order_count, sum(sales) AS sales
           FROM ({_ORDER_SALES}) GROUP BY 1)
SELECT m.*, m.sales / NULLIF(p.sales, 0) AS to_previous_month, m.sales / NULLIF(y.sales, 0) AS to_previous_year
FROM m LEFT JOIN m p ON p.month + INTERVAL 1 MONTH = m.month LEFT JOIN m y ON y.month + INTERVAL 1 YEAR = m.month
"""

COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_code, CAST(date_trunc('month', order_date) AS DATE) AS month FROM customer_orders
           WHERE customer_code IS NOT NULL),
c AS (SELECT customer_code, min(month) AS cohort_month FROM a GROUP BY customer_code),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, any_value(cohort_size) AS cohort_size,
       count(*) AS active_customers, 100.0::DOUBLE * count(*) / any_value(cohort_size) AS retention_percent
FROM a JOIN c USING (customer_code) JOIN s USING (cohort_month) GROUP BY 1, 2
"""

RFM_SCORES_SQL = f"""
WITH spend AS (SELECT o.customer_code, CAST(sum(CAST(coalesce(round({sqltext.line_value('l')}, 4), 0) AS DECIMAL(38, 4))) AS DOUBLE) AS spend
               FROM (SELECT DISTINCT order_id, customer_code FROM customer_orders) o JOIN order_lines l ON l.order_id = o.order_id
               GROUP BY o.customer_code),
m AS (SELECT f.customer_code, f.recency_days, f.total_orders AS order_count, s.spend
      FROM {sqltext.customer_features()} f JOIN spend s ON s.customer_code = f.customer_code)
SELECT *, CAST(ceil(5 * cume_dist() OVER (ORDER BY recency_days DESC) - 1e-9) AS INTEGER) AS recency_score,
       CAST(ceil(5 * cume_dist() OVER (ORDER BY order_count) - 1e-9) AS INTEGER) AS frequency_score,
       CAST(ceil(5 * cume_dist() OVER (ORDER BY spend) - 1e-9) AS INTEGER) AS monetary_score FROM m
"""
