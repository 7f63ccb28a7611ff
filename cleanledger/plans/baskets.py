"""Products that customers order together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.stats import attach

# Products of one order that a task pairs with all others of the order.
PART_PRODUCTS = 500


def products_bought_together(lines: DataFrame, part_products: int = PART_PRODUCTS) -> DataFrame:
    """Every pair of products with an order in common: orders with both and with each, and lift, how
    much more often than by chance they meet.

    An order's products are dealt into parts of ``part_products``, and each part meets the whole
    order on its own, so the pairs of an order with very many products are made by many tasks.
    """
    baskets = lines.select("order_id", "product_id").distinct()
    parts = baskets.groupBy(F.col("order_id").alias("of_order")).agg(F.ceil(F.count(F.lit(1)) / part_products).alias("parts"))
    sized = baskets.join(parts, F.col("order_id") == F.col("of_order")).drop("of_order")
    one = sized.select("order_id", F.pmod(F.xxhash64("product_id"), "parts").alias("part"), F.col("product_id").alias("product_a"))
    all_ = sized.select("order_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                        F.col("product_id").alias("product_b"))
    pairs = (one.join(all_, ["order_id", "part"]).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    for side in "ab":
        pairs = pairs.join(per_product.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")),
                           f"product_{side}")
    counted = attach(pairs, parts.agg(F.count(F.lit(1)).alias("all_orders")))
    lift = F.col("orders_together").cast("double") * F.col("all_orders") / (F.col("orders_a") * F.col("orders_b"))
    return counted.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines),
c AS (SELECT product_id, count(*) AS orders FROM b GROUP BY product_id)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together, any_value(p.orders) AS orders_a,
       any_value(q.orders) AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (any_value(p.orders) * any_value(q.orders)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN c p ON p.product_id = x.product_id JOIN c q ON q.product_id = y.product_id GROUP BY x.product_id, y.product_id
"""
