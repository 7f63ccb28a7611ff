"""Derived features of orders, lines, customers and products."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import sqltext
from ..functions.columns import line_value as line_value_expr
from ..functions.columns import round_half_away
from ..functions.stats import attach, quantile_row


def calendar_columns(date: str = "order_date") -> list[Column]:
    """Year, month and full English weekday name of a date."""
    d = F.col(date)
    return [F.year(d).alias("order_year"), F.month(d).alias("order_month"), F.date_format(d, "EEEE").alias("order_weekday")]


def calendar_features(orders: DataFrame, date: str = "order_date") -> DataFrame:
    return orders.select("order_id", date, *calendar_columns(date))


def delivery_columns() -> list[Column]:
    """Days from order to shipment and 'Delayed' / 'On-Time' (unshipped counts as on time)."""
    late = F.col("shipped_date") > F.col("required_date")
    return [F.datediff("shipped_date", "order_date").alias("shipping_days"),
            F.when(late, "Delayed").otherwise("On-Time").alias("delivery_status")]


def delivery_features(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", *delivery_columns())


def delivery_status_counts(orders: DataFrame) -> DataFrame:
    return delivery_features(orders).groupBy("delivery_status").agg(F.count(F.lit(1)).alias("orders"))


def lateness_columns() -> list[Column]:
    """Late flag (false when a date is missing) and delay days floored at zero."""
    late = F.coalesce(F.col("shipped_date") > F.col("required_date"), F.lit(False))
    delay = F.datediff("shipped_date", "required_date")
    return [late.alias("late_shipment"), F.when(delay < 0, F.lit(0)).otherwise(delay).alias("delay_days")]


def late_shipments(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", *lateness_columns())


def with_line_value(lines: DataFrame, name: str = "line_value") -> DataFrame:
    """Adds price x quantity x (1 - discount), unrounded."""
    return lines.withColumn(name, line_value_expr())


def min_max_scale(df: DataFrame, cols: Sequence[str] = ("unit_price", "quantity"),
                  suffix: str = "_scaled") -> DataFrame:
    """Adds (x - min) / (max - min) per column; a constant column gives NULL."""
    stats = df.agg(*[a for c in cols for a in (F.min(F.col(c).cast("double")).alias(f"__{c}_min"),
                                               F.max(F.col(c).cast("double")).alias(f"__{c}_max"))])
    joined = attach(df, stats)
    scaled = [F.try_divide(F.col(c).cast("double") - F.col(f"__{c}_min"),
                           F.col(f"__{c}_max") - F.col(f"__{c}_min")).alias(f"{c}{suffix}") for c in cols]
    return joined.select(*df.columns, *scaled)


def customer_features(orders: DataFrame, lines: DataFrame, value: Column | None = None) -> DataFrame:
    """Per customer with lines: distinct orders, total spend, mean line value,
    and days from their last order to the dataset's last order. A line is worth
    ``value``, or else what its price, quantity and discount give.

    Lines are reduced to per-order sums before meeting the orders, so the
    join carries one row per order, and the hot customer's groups are
    combined map-side.
    """
    value = line_value_expr() if value is None else value
    per_order = (lines.groupBy("order_id").agg(F.sum(value).alias("value_sum"), F.count(value).alias("value_n"),
                                               F.count(F.lit(1)).alias("line_n")))
    joined = orders.select("order_id", "customer_code").where(F.col("customer_code").isNotNull()) \
        .join(per_order, "order_id")
    spend = joined.groupBy("customer_code").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.sum("value_sum").alias("spend"), F.sum("value_n").alias("valued_lines"))
    last = orders.where(F.col("customer_code").isNotNull()).groupBy("customer_code") \
        .agg(F.max("order_date").alias("last_order"))
    overall = orders.agg(F.max("order_date").alias("dataset_last"))
    out = attach(spend.join(last, "customer_code", "left"), overall)
    return out.select(
        "customer_code", "total_orders",
        round_half_away(F.coalesce(F.col("spend"), F.lit(0.0)), 2).alias("total_spend"),
        round_half_away(F.try_divide(F.col("spend"), F.col("valued_lines").cast("double")), 2)
        .alias("avg_line_value"),
        F.datediff("dataset_last", "last_order").alias("recency_days"))


def quantile_bins(df: DataFrame, col: str, labels: Sequence[str] = ("Low", "Medium", "High"),
                  out: str = "price_category", places: int = 9, method: str = "exact") -> DataFrame:
    """Label rows by equal-frequency bins of ``col`` (edges interpolated).

    Edges and values are rounded to ``places`` before comparing, so a value
    exactly on an edge lands the same way whatever the float noise; with
    repeated edges the lowest fitting label wins.
    """
    k = len(labels)
    edges = quantile_row(df, {col: [i / k for i in range(1, k)]}, method)
    joined = attach(df, edges.select(*[F.col(f"{col}__q{i}").alias(f"__e{i}") for i in range(k - 1)]))
    v = F.round(F.col(col).cast("double"), places)
    label = F.lit(labels[-1])
    for i in reversed(range(k - 1)):
        label = F.when(v <= F.round(F.col(f"__e{i}"), places), F.lit(labels[i])).otherwise(label)
    return joined.select(*df.columns, F.when(F.col(col).isNull(), F.lit(None)).otherwise(label).alias(out))


def price_tertiles(products: DataFrame) -> DataFrame:
    return quantile_bins(products, "unit_price").select("product_id", "unit_price", "price_category")


def merge_columns(df: DataFrame, parts: Sequence[str], out: str, sep: str = ", ",
                  defaults: Mapping[str, str] | None = None) -> DataFrame:
    """Join the parts in order with ``sep``, skipping NULLs (after defaults); NULL if all are NULL."""
    defaults = defaults or {}
    cols = [F.coalesce(F.col(p), F.lit(defaults[p])) if p in defaults else F.col(p) for p in parts]
    anyp = F.lit(False)
    for c in cols:
        anyp = anyp | c.isNotNull()
    return df.withColumn(out, F.when(anyp, F.concat_ws(sep, *cols)))


def merge_contact_columns(customers: DataFrame) -> DataFrame:
    """Phone then fax (or 'No Fax') as one contact; country, city, address as one location."""
    with_contact = merge_columns(customers, ["phone", "fax"], "contact", " / ", {"fax": "No Fax"})
    with_location = merge_columns(with_contact, ["country", "city", "address"], "location", ", ")
    return with_location.select("customer_code", "contact", "location")


# Readable production status for the 0/1 discontinued flag.
DISCONTINUED_LABELS = {0: "in production", 1: "discontinued"}


def label_codes(df: DataFrame, col: str, mapping: Mapping[int, str], out: str) -> DataFrame:
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return df.withColumn(out, F.try_element_at(m, F.col(col)))


def label_discontinued(products: DataFrame) -> DataFrame:
    return label_codes(products, "discontinued", DISCONTINUED_LABELS, "status") \
        .select("product_id", "discontinued", "status")


def popularity_class(products: DataFrame, lines: DataFrame, method: str = "exact") -> DataFrame:
    """Classes A (most popular) to D from quantity sold per unit of reorder level.

    ratio = sold / max(reorder_level, 1); classes split at the quartiles of
    ratio over all product rows. Lines are aggregated per product before the
    join, so the hot product is one row by then.
    """
    sold = lines.groupBy("product_id").agg(F.sum("quantity").alias("sold_raw"))
    p = products.select("product_id", "reorder_level").join(sold, "product_id", "left")
    p = p.select("product_id", F.coalesce(F.col("sold_raw"), F.lit(0)).cast("bigint").alias("sold"),
                 "reorder_level")
    p = p.withColumn("ratio", F.col("sold").cast("double")
                     / F.greatest(F.coalesce(F.col("reorder_level"), F.lit(1)), F.lit(1)).cast("double"))
    q = quantile_row(p, {"ratio": [0.25, 0.5, 0.75]}, method)
    joined = attach(p, q.select(*[F.col(f"ratio__q{i}").alias(f"__q{i + 1}") for i in range(3)]))
    r = F.col("ratio")
    cls = (F.when(r > F.col("__q3"), "A").when(r > F.col("__q2"), "B").when(r > F.col("__q1"), "C")
           .otherwise("D"))
    return joined.select("product_id", "sold", "ratio", cls.alias("popularity"))


def stock_status(products: DataFrame) -> DataFrame:
    """First match: Discontinued; OK (stock above reorder level); In Transit; Reorder."""
    s = (F.when(F.col("discontinued") == 1, "Discontinued")
         .when(F.col("units_in_stock") > F.col("reorder_level"), "OK")
         .when(F.col("units_on_order") > 0, "In Transit")
         .otherwise("Reorder"))
    return products.select("product_id", s.alias("stock_status"))


def discounted_price(products: DataFrame, rate: float = 0.2) -> DataFrame:
    """Name and price after the discount, rounded to a whole number, halves to even."""
    return products.select("product_name",
                           F.bround(F.col("unit_price") * F.lit(1.0 - rate), 0).alias("discounted_price"))


CALENDAR_FEATURES_SQL = """
SELECT order_id, order_date, CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month, dayname(order_date) AS order_weekday
FROM customer_orders
"""

DELIVERY_FEATURES_SQL = """
SELECT order_id, CAST(date_diff('day', order_date, shipped_date) AS INTEGER) AS shipping_days,
       CASE WHEN shipped_date > required_date THEN 'Delayed' ELSE 'On-Time' END AS delivery_status
FROM customer_orders
"""

LATE_SHIPMENTS_SQL = """
SELECT order_id, coalesce(shipped_date > required_date, false) AS late_shipment,
       CAST(CASE WHEN date_diff('day', required_date, shipped_date) < 0 THEN 0
                 ELSE date_diff('day', required_date, shipped_date) END AS INTEGER) AS delay_days
FROM customer_orders
"""

LINE_VALUE_SQL = "SELECT *, unit_price * quantity * (1 - discount) AS line_value FROM order_lines"

MIN_MAX_SCALE_SQL = """
WITH m AS (SELECT min(unit_price) AS a, max(unit_price) AS b, min(quantity) AS c, max(quantity) AS d FROM order_lines)
SELECT l.*, (l.unit_price - m.a) / NULLIF(m.b - m.a, 0) AS unit_price_scaled,
       CAST(l.quantity - m.c AS DOUBLE) / NULLIF(m.d - m.c, 0) AS quantity_scaled
FROM order_lines l, m
"""

CUSTOMER_FEATURES_SQL = "SELECT * FROM " + sqltext.customer_features()

PRICE_TERTILES_SQL = """
WITH e AS (SELECT quantile_cont(unit_price, 1 / 3) AS e1, quantile_cont(unit_price, 2 / 3) AS e2
           FROM catalog_products)
SELECT product_id, unit_price,
       CASE WHEN unit_price IS NULL THEN NULL WHEN round(unit_price, 9) <= round(e1, 9) THEN 'Low'
            WHEN round(unit_price, 9) <= round(e2, 9) THEN 'Medium' ELSE 'High' END AS price_category
FROM catalog_products, e
"""

_N = sqltext.nullify
MERGE_CONTACT_COLUMNS_SQL = f"""
WITH a AS (SELECT customer_code, {_N('phone')} AS phone, {_N('fax')} AS fax, {_N('country')} AS country,
                  {_N('city')} AS city, {_N('address')} AS address FROM customer_accounts)
SELECT customer_code, concat_ws(' / ', phone, coalesce(fax, 'No Fax')) AS contact,
       CASE WHEN country IS NULL AND city IS NULL AND address IS NULL THEN NULL
            ELSE concat_ws(', ', country, city, address) END AS location
FROM a
"""

LABEL_DISCONTINUED_SQL = """
SELECT product_id, discontinued,
       CASE discontinued WHEN 0 THEN 'in production' WHEN 1 THEN 'discontinued' END AS status
FROM catalog_products
"""

POPULARITY_CLASS_SQL = """
WITH s AS (SELECT product_id, sum(quantity) AS q FROM order_lines GROUP BY product_id),
p AS (SELECT p.product_id, CAST(coalesce(s.q, 0) AS BIGINT) AS sold,
             CAST(coalesce(s.q, 0) AS DOUBLE) / greatest(coalesce(p.reorder_level, 1), 1) AS ratio
      FROM catalog_products p LEFT JOIN s ON s.product_id = p.product_id),
q AS (SELECT quantile_cont(ratio, 0.25) AS q1, quantile_cont(ratio, 0.5) AS q2, quantile_cont(ratio, 0.75) AS q3
      FROM p)
SELECT product_id, sold, ratio,
       CASE WHEN ratio > q3 THEN 'A' WHEN ratio > q2 THEN 'B' WHEN ratio > q1 THEN 'C' ELSE 'D' END AS popularity
FROM p, q
"""

STOCK_STATUS_SQL = """
SELECT product_id, CASE WHEN discontinued = 1 THEN 'Discontinued' WHEN units_in_stock > reorder_level THEN 'OK'
                        WHEN units_on_order > 0 THEN 'In Transit' ELSE 'Reorder' END AS stock_status
FROM catalog_products
"""

DISCOUNTED_PRICE_SQL = "SELECT product_name, round_even(unit_price * 0.8, 0) AS discounted_price FROM catalog_products"

DELIVERY_STATUS_COUNTS_SQL = f"""
SELECT delivery_status, count(*) AS orders FROM ({DELIVERY_FEATURES_SQL}) GROUP BY delivery_status
"""
