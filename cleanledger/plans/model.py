"""What reports and pivot tables read: a star schema of finished tables, a cube with all
subtotals, and a log of what the preparation of orders changed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import sqltext
from ..functions.columns import nullify_text
from ..operators.cleaning import missing_numbers, tidy_text, title_sql
from ..operators.features import calendar_columns
from ..sources.tables import SCHEMAS
from ..sources.versions import replace_table
from . import finished as fin
from .trends import order_sales

CUBE = {"by_year": "order_year", "by_country": "ship_country", "by_carrier": "ship_via"}


def sales_cube(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders, sales and freight by year, country and carrier, with the subtotals of every subset.

    The cube is built from one row per combination, not from the orders, so its eight groupings
    cost little however many orders there are.
    """
    dims = {"order_year": F.year("order_date"), "ship_country": tidy_text(nullify_text("ship_country")), "ship_via": F.col("ship_via")}
    sold = order_sales(missing_numbers(orders), missing_numbers(lines), "order_date", "ship_country", "ship_via", "freight")
    cells = sold.groupBy(*[c.alias(n) for n, c in dims.items()]).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("sales").alias("sold"), F.sum("freight").alias("carried"))
    return cells.cube(*dims).agg(
        *[(F.grouping(c) == 0).alias(flag) for flag, c in CUBE.items()], F.sum("orders").alias("order_count"),
        F.sum("sold").alias("sales"), F.sum("carried").alias("freight")).select(*CUBE, *dims, "order_count", "sales", "freight")


def sales_star_schema(finished: Mapping[str, DataFrame], carriers: DataFrame, target: str) -> DataFrame:
    """Write the facts, one row per finished order line, and five dimension tables with one row per key.

    ``finished`` holds the finished order_lines, customer_orders, customer_accounts, catalog_products
    and staff. A link of the facts that its dimension lacks becomes NULL.
    """
    sources = {"customer_code": ("customers", finished["customer_accounts"]), "product_id": ("products", finished["catalog_products"]),
               "employee_id": ("staff", finished["staff"]), "shipper_id": ("carriers", carriers)}
    orders = finished["customer_orders"].select("order_id", "customer_code", "employee_id", F.col("ship_via").alias("shipper_id"),
                                                "order_date", "ship_country")
    facts = finished["order_lines"].join(orders, "order_id")
    for key, (name, df) in sources.items():
        rows = replace_table(df.where(F.col(key).isNotNull()).dropDuplicates([key]), f"{target}/{name}")
        facts = facts.join(rows.select(F.col(key).alias("found")), F.col(key) == F.col("found"), "left") \
            .withColumn(key, F.col("found")).drop("found")
    facts = replace_table(facts.select("order_id", "product_id", "customer_code", "employee_id", "shipper_id", "order_date", "ship_country",
                                       "unit_price", "quantity", "discount", "order_value"), f"{target}/order_lines")
    replace_table(facts.select("order_date").where("order_date IS NOT NULL").distinct().select("order_date", *calendar_columns()),
                  f"{target}/days")
    return facts


# The columns that hold a changed value, by its type.
VALUE_COLUMNS = {"text": T.StringType(), "number": T.DoubleType(), "date": T.DateType()}


def order_change_log(orders: DataFrame, finished_orders: DataFrame) -> DataFrame:
    """One row per order and column whose value the preparation changed, before and after.

    NaN counts as NULL, and freight differs if it is more than a billionth apart.
    """
    old = missing_numbers(orders).dropDuplicates(["order_id"]).select("order_id", F.struct(*orders.columns).alias("old"))
    both = old.join(finished_orders.select("order_id", F.struct(*orders.columns).alias("new")), "order_id")

    def change(f: T.StructField) -> Column:
        a, b = F.col(f"old.{f.name}"), F.col(f"new.{f.name}")
        changed = ~a.eqNullSafe(b)
        if isinstance(f.dataType, T.DoubleType):
            changed = F.coalesce(F.abs(a - b) > 1e-9, changed)
        values = [(c if f.dataType == t else F.lit(None)).cast(t).alias(f"{when}_{kind}")
                  for kind, t in VALUE_COLUMNS.items() for when, c in (("old", a), ("new", b))]
        return F.when(changed, F.struct(F.lit(f.name).alias("column_name"), *values))
    kept = [f for f in orders.schema.fields if f.dataType in VALUE_COLUMNS.values()]
    changes = F.filter(F.array(*[change(f) for f in kept]), F.isnotnull)
    return both.select("order_id", F.inline(changes))


SALES_CUBE_SQL = f"""
WITH s AS (SELECT order_id, sum({sqltext.LINE_VALUE}) FILTER (WHERE NOT isnan({sqltext.LINE_VALUE})) AS sales FROM order_lines GROUP BY order_id),
o AS (SELECT DISTINCT order_id, CAST(year(order_date) AS INTEGER) AS order_year, {title_sql('(' + sqltext.nullify('ship_country') + ')')} AS ship_country,
             ship_via, CASE WHEN NOT isnan(freight) THEN freight END AS freight FROM customer_orders)
SELECT grouping(order_year) = 0 AS by_year, grouping(ship_country) = 0 AS by_country, grouping(ship_via) = 0 AS by_carrier,
       order_year, ship_country, ship_via, count(*) AS order_count, sum(sales) AS sales, sum(freight) AS freight
FROM o LEFT JOIN s ON s.order_id = o.order_id GROUP BY CUBE (order_year, ship_country, ship_via)
"""


def _order_change_log_sql() -> str:
    parts = []
    for f in SCHEMAS["customer_orders"].fields:
        kind = next((k for k, t in VALUE_COLUMNS.items() if t == f.dataType), None)
        if kind is None:
            continue
        old = f"CASE WHEN NOT isnan(o.{f.name}) THEN o.{f.name} END" if kind == "number" else f"o.{f.name}"
        cells = ", ".join(f"{v if k == kind else 'NULL'} AS {w}_{k}" for k in VALUE_COLUMNS for w, v in (("old", old), ("new", f"n.{f.name}")))
        far = f"coalesce(abs(({old}) - n.{f.name}) > 1e-9, ({old}) IS DISTINCT FROM n.{f.name})" if kind == "number" \
            else f"o.{f.name} IS DISTINCT FROM n.{f.name}"
        parts.append(f"SELECT o.order_id, '{f.name}' AS column_name, {cells} FROM o JOIN n ON n.order_id = o.order_id WHERE {far}")
    return (f"WITH o AS (SELECT DISTINCT ON (order_id) * FROM customer_orders), n AS ({fin.FINISHED_ORDERS_SQL})\n"
            + "\nUNION ALL\n".join(parts))


ORDER_CHANGE_LOG_SQL = _order_change_log_sql()

SALES_STAR_SCHEMA_SQL = f"""
SELECT l.order_id, (SELECT any_value(product_id) FROM ({fin.FINISHED_PRODUCTS_SQL}) p WHERE p.product_id = l.product_id) AS product_id,
       (SELECT any_value(customer_code) FROM customer_accounts c WHERE c.customer_code = o.customer_code) AS customer_code,
       (SELECT any_value(employee_id) FROM staff s WHERE s.employee_id = o.employee_id) AS employee_id,
       (SELECT any_value(shipper_id) FROM carriers s WHERE s.shipper_id = o.ship_via) AS shipper_id,
       o.order_date, o.ship_country, l.unit_price, l.quantity, l.discount, l.order_value
FROM ({fin.FINISHED_ORDER_LINES_SQL}) l JOIN ({fin.FINISHED_ORDERS_SQL}) o ON o.order_id = l.order_id
"""
