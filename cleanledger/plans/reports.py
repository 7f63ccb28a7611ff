"""Business reports over orders, lines, products, customers and staff.

Lines are aggregated to the grain of the report before they meet a
dimension (aggregate before join), so repeated lines never inflate a count
taken from the other side, and a hot product or customer is a single row
by the time it is joined.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import sqltext
from ..functions.columns import DECIMAL_PATTERN, is_blank, line_value, round_half_away, strip_ws
from ..functions.stats import kth_largest
from ..session import checkpoint_root
from .analytics import unique_by, unique_orders

SHIP_FIELDS = (("ship_name", "company_name"), ("ship_address", "address"), ("ship_city", "city"),
               ("ship_region", "region"), ("ship_postal_code", "postal_code"), ("ship_country", "country"))


def on_order_by_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    per = products.groupBy("category_id").agg(F.sum("units_on_order").alias("total_units_on_order"))
    cats = unique_by(categories.select("category_id", "category_name"), "category_id")
    return per.join(cats, "category_id").select("category_id", "category_name", "total_units_on_order")


def freight_pivot(orders: DataFrame, carriers: DataFrame, shippers: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Freight summed per ship country, one column per shipper (pivot values given, so no extra pass)."""
    known = carriers.select(F.col("shipper_id").alias("ship_via")).where(F.col("ship_via").isNotNull()).distinct()
    rows = orders.join(known, "ship_via", "left_semi")
    p = rows.groupBy("ship_country").pivot("ship_via", list(shippers)).agg(F.sum("freight"))
    return p.select("ship_country", *[F.col(str(s)).alias(f"freight_via_{s}") for s in shippers])


def demand_vs_price(lines: DataFrame) -> DataFrame:
    return lines.groupBy("product_id").agg(F.sum("quantity").alias("total_quantity"),
                                           F.avg("unit_price").alias("avg_unit_price"),
                                           F.count(F.lit(1)).alias("line_count"))


def inventory_value_by_supplier(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    sup = suppliers.select("supplier_id").where(F.col("supplier_id").isNotNull()).distinct()
    per = products.where(F.col("supplier_id").isNotNull()).groupBy("supplier_id").agg(
        F.sum(F.col("units_in_stock").cast("double") * F.col("unit_price")).alias("inventory_value"),
        F.count(F.lit(1)).alias("product_rows"))
    return per.join(sup, "supplier_id", "left_semi")


def _per_order_value(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_id").agg(F.sum(line_value()).alias("lines_total"))


def revenue_by_country(lines: DataFrame, orders: DataFrame, start: dt.date = dt.date(2023, 1, 1),
                       end: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """Net line revenue per ship country for orders dated in [start, end]."""
    o = (orders.where(F.col("order_date").between(F.lit(start), F.lit(end)))
         .select("order_id", "ship_country").distinct())
    per = lines.groupBy("order_id").agg(F.sum(line_value()).alias("v"), F.count(F.lit(1)).alias("n"))
    return per.join(o, "order_id").groupBy("ship_country").agg(F.sum("v").alias("revenue"))


def warehouse_value(items: DataFrame) -> DataFrame:
    """Quantity x price over rows where both are plain decimal numbers, any approval."""
    q, p = strip_ws("unit_quantity"), strip_ws("unit_price")
    ok = q.rlike(DECIMAL_PATTERN) & p.rlike(DECIMAL_PATTERN)
    rows = items.where(F.coalesce(ok, F.lit(False)))
    return rows.agg(F.count(F.lit(1)).alias("counted_rows"),
                    F.coalesce(F.sum(q.cast("double") * p.cast("double")), F.lit(0.0)).alias("warehouse_value"))


def product_order_counts(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines per product name. Lines are counted per product first, then matched
    to every catalog row of that id (a product stored twice counts twice)."""
    per = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return per.join(products.select("product_id", "product_name"), "product_id") \
        .groupBy("product_name").agg(F.sum("n").cast("bigint").alias("line_count"))


def employee_order_counts(orders: DataFrame, staff: DataFrame) -> DataFrame:
    emp = unique_by(staff.select("employee_id", "last_name"), "employee_id")
    per = orders.select("employee_id", "order_id").where(F.col("employee_id").isNotNull()).distinct()
    return per.join(emp, "employee_id").groupBy("last_name").agg(F.countDistinct("order_id").alias("order_count"))


def preferred_accounts(customers: DataFrame) -> DataFrame:
    """One account per customer_code: the smallest by (company_name, address,
    city, phone) in binary order, NULLs last. A min_by aggregate, so a code
    stored many times is combined map-side."""
    order_key = F.struct(*[x for c in ("company_name", "address", "city", "phone")
                           for x in (F.col(c).isNull(), F.col(c))])
    return customers.where(F.col("customer_code").isNotNull()).groupBy("customer_code") \
        .agg(F.min_by(F.struct(*[c for c in customers.columns if c != "customer_code"]), order_key).alias("acct")) \
        .select("customer_code", "acct.*")


def default_ship_to(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Ship-to fields, taken from the customer's address where the order leaves them empty."""
    acct = preferred_accounts(customers).select("customer_code", *[F.col(a).alias(f"__a_{a}") for _, a in SHIP_FIELDS])
    j = orders.join(acct, "customer_code", "left")
    fields = [F.when(F.col(s).isNull() | is_blank(s), F.col(f"__a_{a}")).otherwise(F.col(s)).alias(s)
              for s, a in SHIP_FIELDS]
    return j.select("order_id", "customer_code", *fields)


def order_totals(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Each order's line total plus its freight, added once (NULL freight read as 0)."""
    per = _per_order_value(lines)
    o = unique_orders(orders.select("order_id", "freight"))
    j = o.join(per, "order_id", "left")
    lt = F.coalesce(F.col("lines_total"), F.lit(0.0))
    fr = F.coalesce(F.col("freight"), F.lit(0.0))
    return j.select("order_id", lt.alias("lines_total"), fr.alias("freight"), (lt + fr).alias("order_total"))


def invoice_lines(lines: DataFrame, orders: DataFrame, customers: DataFrame, order: int | None = None) -> DataFrame:
    """Invoice rows: each line with its order, the customer's phone, line total,
    freight and order total.

    The order total is a per-order aggregate (combined map-side); it and the
    customer's phone join the one-row-per-order side before that side meets the lines, so the only wide
    step over the lines is one equi-join on order_id. Unlike a window over
    order_id, that join can be split by AQE when one order holds a large share
    of all lines."""
    o = unique_orders(orders.select("order_id", "order_date", "customer_code", "freight"))
    ls = lines
    if order is not None:
        o = o.where(F.col("order_id") == F.lit(order))
        ls = ls.where(F.col("order_id") == F.lit(order))
    phone = preferred_accounts(customers).select("customer_code", "phone")
    totals = ls.groupBy("order_id").agg(F.sum(line_value()).alias("__lines_total"))
    o = o.join(phone, "customer_code", "left").join(totals, "order_id", "left")
    j = ls.join(o, "order_id")
    total = F.col("__lines_total")
    return j.select("order_id", "order_date", "customer_code", "phone", "product_id", "quantity", "unit_price",
                    "discount", line_value().alias("line_total"), "freight",
                    (F.coalesce(total, F.lit(0.0)) + F.coalesce(F.col("freight"), F.lit(0.0))).alias("order_total"))


def category_performance(lines: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product count and net sales per category, computed apart and then merged."""
    cats = unique_by(categories.select("category_id", "category_name"), "category_id")
    counts = products.where(F.col("category_id").isNotNull()).groupBy("category_id") \
        .agg(F.countDistinct("product_id").alias("product_count"))
    per_product = lines.groupBy("product_id").agg(F.sum(line_value()).alias("v"), F.count(F.lit(1)).alias("n"))
    sales = per_product.join(products.select("product_id", "category_id"), "product_id") \
        .groupBy("category_id").agg(F.sum("v").alias("net_raw"))
    out = cats.join(counts, "category_id", "left").join(sales, "category_id", "left")
    return out.select("category_id", "category_name",
                      F.coalesce("product_count", F.lit(0)).alias("product_count"),
                      round_half_away("net_raw", 4).alias("net_sales")) \
        .orderBy(F.col("net_sales").desc_nulls_last(), "category_id")


def customer_spend(lines: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Spend (each line rounded to 4 places, then summed) and distinct orders per known customer."""
    per_order = lines.groupBy("order_id").agg(F.sum(round_half_away(line_value(), 4)).alias("v"))
    o = unique_orders(orders.select("order_id", "customer_code")).where(F.col("customer_code").isNotNull())
    known = customers.select("customer_code").where(F.col("customer_code").isNotNull()).distinct()
    o = o.join(known, "customer_code", "left_semi")
    return per_order.join(o, "order_id").groupBy("customer_code").agg(
        F.sum("v").alias("spend"), F.countDistinct("order_id").alias("order_count"))


def customer_spend_tiers(lines: DataFrame, orders: DataFrame, customers: DataFrame,
                         lo: float = 10000, hi: float = 50000) -> DataFrame:
    s = customer_spend(lines, orders, customers)
    tier = F.when(F.col("spend") > hi, "high").when(F.col("spend").isNull() | (F.col("spend") < lo), "low") \
        .otherwise("medium")
    return s.select("customer_code", "spend", "order_count", tier.alias("tier")) \
        .orderBy(F.col("spend").desc_nulls_last(), "customer_code")


def customer_frequency(lines: DataFrame, orders: DataFrame, customers: DataFrame, grain: str = "line") -> DataFrame:
    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    o = unique_orders(orders.select("order_id", "customer_code")).where(F.col("customer_code").isNotNull())
    known = customers.select("customer_code").where(F.col("customer_code").isNotNull()).distinct()
    o = o.join(known, "customer_code", "left_semi")
    j = per_order.join(o, "order_id")
    if grain == "line":
        return j.groupBy("customer_code").agg(F.sum("n").cast("bigint").alias("frequency"))
    if grain == "order":
        return j.groupBy("customer_code").agg(F.countDistinct("order_id").alias("frequency"))
    raise ValueError("grain must be 'line' or 'order'")


def customer_frequency_tiers(lines: DataFrame, orders: DataFrame, customers: DataFrame, lo: int = 10,
                             hi: int = 50, grain: str = "line") -> DataFrame:
    f = customer_frequency(lines, orders, customers, grain)
    tier = F.when(F.col("frequency") > hi, "high").when(F.col("frequency") < lo, "low").otherwise("medium")
    return f.select("customer_code", "frequency", tier.alias("tier")) \
        .orderBy(F.col("frequency").desc(), "customer_code")


def top_percent(df: DataFrame, value: str, pct: float = 10) -> DataFrame:
    """Rows whose value is at least the k-th largest, k = ceil(C x pct / 100); ties kept.

    The values are checkpointed once to the session's checkpoint folder, so
    the selection passes read them instead of recomputing them; the cut comes
    from exact distributed selection, never from sorting every row into one
    task.
    """
    rows = df.where(F.col(value).isNotNull())
    checkpoint_root(rows.sparkSession)
    stored = rows.checkpoint()
    c = stored.count()
    if c == 0:
        return stored.limit(0)
    cut = kth_largest(stored, value, math.ceil(c * pct / 100.0))
    return stored.where(F.col(value) >= F.lit(cut))


def top_percent_by_spend(lines: DataFrame, orders: DataFrame, customers: DataFrame, pct: float = 10) -> DataFrame:
    s = customer_spend(lines, orders, customers).select("customer_code", "spend")
    return top_percent(s, "spend", pct).orderBy(F.col("spend").desc(), "customer_code")


def top_percent_by_frequency(lines: DataFrame, orders: DataFrame, customers: DataFrame, pct: float = 10,
                             grain: str = "line") -> DataFrame:
    f = customer_frequency(lines, orders, customers, grain)
    return top_percent(f, "frequency", pct).orderBy(F.col("frequency").desc(), "customer_code")


_LV = sqltext.line_value
_S = sqltext.strip
_ORDERS_OF_KNOWN = """(SELECT DISTINCT order_id, customer_code FROM customer_orders
    WHERE customer_code IN (SELECT customer_code FROM customer_accounts))"""

ON_ORDER_BY_CATEGORY_SQL = """
SELECT c.category_id, c.category_name, CAST(sum(p.units_on_order) AS BIGINT) AS total_units_on_order
FROM catalog_products p JOIN (SELECT DISTINCT category_id, category_name FROM product_categories) c
  ON p.category_id = c.category_id
GROUP BY c.category_id, c.category_name
"""

FREIGHT_PIVOT_SQL = """
SELECT ship_country, sum(freight) FILTER (WHERE ship_via = 1) AS freight_via_1,
       sum(freight) FILTER (WHERE ship_via = 2) AS freight_via_2,
       sum(freight) FILTER (WHERE ship_via = 3) AS freight_via_3
FROM customer_orders WHERE ship_via IN (SELECT shipper_id FROM carriers) GROUP BY ship_country
"""

DEMAND_VS_PRICE_SQL = """
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity, avg(unit_price) AS avg_unit_price,
       count(*) AS line_count
FROM order_lines GROUP BY product_id
"""

INVENTORY_VALUE_BY_SUPPLIER_SQL = """
SELECT supplier_id, sum(units_in_stock * unit_price) AS inventory_value, count(*) AS product_rows
FROM catalog_products WHERE supplier_id IN (SELECT supplier_id FROM supplier_firms) GROUP BY supplier_id
"""

REVENUE_BY_COUNTRY_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, order_date, ship_country FROM customer_orders
           WHERE order_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31')
SELECT o.ship_country, sum({_LV('l')}) AS revenue FROM order_lines l JOIN o ON l.order_id = o.order_id
GROUP BY o.ship_country
"""

WAREHOUSE_VALUE_SQL = f"""
SELECT count(*) AS counted_rows,
       coalesce(sum(CAST({_S('unit_quantity')} AS DOUBLE) * CAST({_S('unit_price')} AS DOUBLE)), 0)::DOUBLE
       AS warehouse_value
FROM intake_sheet
WHERE regexp_matches({_S('unit_quantity')}, '^[+-]?[0-9]+(\\.[0-9]+)?$')
  AND regexp_matches({_S('unit_price')}, '^[+-]?[0-9]+(\\.[0-9]+)?$')
"""

PRODUCT_ORDER_COUNTS_SQL = """
SELECT p.product_name, count(*) AS line_count
FROM order_lines l JOIN catalog_products p ON l.product_id = p.product_id GROUP BY p.product_name
"""

EMPLOYEE_ORDER_COUNTS_SQL = """
SELECT s.last_name, count(DISTINCT o.order_id) AS order_count
FROM customer_orders o JOIN (SELECT DISTINCT employee_id, last_name FROM staff) s ON o.employee_id = s.employee_id
GROUP BY s.last_name
"""


def _ship(field: str, account: str) -> str:
    return (f"CASE WHEN o.{field} IS NULL OR {sqltext.blank('o.' + field)} THEN a.{account} "
            f"ELSE o.{field} END AS {field}")


DEFAULT_SHIP_TO_SQL = f"""
SELECT o.order_id, o.customer_code, {', '.join(_ship(s, a) for s, a in SHIP_FIELDS)}
FROM customer_orders o LEFT JOIN {sqltext.preferred_accounts()} a ON o.customer_code = a.customer_code
"""

ORDER_TOTALS_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, freight FROM customer_orders),
l AS (SELECT order_id, sum({_LV()}) AS v FROM order_lines GROUP BY order_id)
SELECT o.order_id, coalesce(l.v, 0)::DOUBLE AS lines_total, coalesce(o.freight, 0)::DOUBLE AS freight,
       coalesce(l.v, 0) + coalesce(o.freight, 0) AS order_total
FROM o LEFT JOIN l ON l.order_id = o.order_id
"""

INVOICE_LINES_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, order_date, customer_code, freight FROM customer_orders),
t AS (SELECT order_id, sum({_LV()}) AS v FROM order_lines GROUP BY order_id)
SELECT l.order_id, o.order_date, o.customer_code, a.phone, l.product_id, l.quantity, l.unit_price, l.discount,
       {_LV('l')} AS line_total, o.freight, coalesce(t.v, 0) + coalesce(o.freight, 0) AS order_total
FROM order_lines l JOIN o ON l.order_id = o.order_id JOIN t ON t.order_id = l.order_id
LEFT JOIN {sqltext.preferred_accounts()} a ON a.customer_code = o.customer_code
"""

CATEGORY_PERFORMANCE_SQL = f"""
WITH c AS (SELECT DISTINCT category_id, category_name FROM product_categories),
pc AS (SELECT category_id, count(DISTINCT product_id) AS n FROM catalog_products GROUP BY category_id),
s AS (SELECT p.category_id, sum({_LV('l')}) AS v
      FROM order_lines l JOIN catalog_products p ON l.product_id = p.product_id GROUP BY p.category_id)
SELECT c.category_id, c.category_name, coalesce(pc.n, 0) AS product_count, round(s.v, 4) AS net_sales
FROM c LEFT JOIN pc ON pc.category_id = c.category_id LEFT JOIN s ON s.category_id = c.category_id
ORDER BY net_sales DESC NULLS LAST, c.category_id
"""

_SPEND = f"""(SELECT o.customer_code, sum(round({_LV('l')}, 4)) AS spend, count(DISTINCT o.order_id) AS order_count
    FROM order_lines l JOIN {_ORDERS_OF_KNOWN} o ON l.order_id = o.order_id GROUP BY o.customer_code)"""

CUSTOMER_SPEND_TIERS_SQL = f"""
SELECT customer_code, spend, order_count,
       CASE WHEN spend > 50000 THEN 'high' WHEN spend IS NULL OR spend < 10000 THEN 'low' ELSE 'medium' END AS tier
FROM {_SPEND} ORDER BY spend DESC NULLS LAST, customer_code
"""

_FREQUENCY = f"""(SELECT o.customer_code, count(*) AS frequency
    FROM order_lines l JOIN {_ORDERS_OF_KNOWN} o ON l.order_id = o.order_id GROUP BY o.customer_code)"""

CUSTOMER_FREQUENCY_TIERS_SQL = f"""
SELECT customer_code, frequency,
       CASE WHEN frequency > 50 THEN 'high' WHEN frequency < 10 THEN 'low' ELSE 'medium' END AS tier
FROM {_FREQUENCY} ORDER BY frequency DESC, customer_code
"""


def _top_percent_sql(source: str, value: str) -> str:
    return f"""
WITH s AS (SELECT customer_code, {value} FROM {source} WHERE {value} IS NOT NULL),
r AS (SELECT {value}, row_number() OVER (ORDER BY {value} DESC) AS rn FROM s),
k AS (SELECT CAST(ceil(count(*) * 10 / 100.0) AS BIGINT) AS k FROM s)
SELECT customer_code, {value} FROM s
WHERE {value} >= (SELECT r.{value} FROM r, k WHERE r.rn = k.k)
ORDER BY {value} DESC, customer_code
"""


TOP_PERCENT_BY_SPEND_SQL = _top_percent_sql(_SPEND, "spend")
TOP_PERCENT_BY_FREQUENCY_SQL = _top_percent_sql(_FREQUENCY, "frequency")
