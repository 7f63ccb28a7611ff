"""Publish tables and analytic views under fixed names that SQL can query."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import analytics as qa

# Published analytic views and the tables each is computed from.
VIEWS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "sales_detail": (qa.sales_detail, ("order_lines", "customer_orders", "catalog_products", "product_categories")),
    "ship_countries": (qa.ship_countries, ("customer_orders",)),
    "top_freight_orders": (qa.top_freight_orders, ("customer_orders",)),
    "top_freight_cities": (qa.top_freight_cities, ("customer_orders",)),
    "top_freight_city_orders": (qa.top_freight_city_orders, ("customer_orders",)),
    "top_employees": (qa.top_employees, ("staff", "customer_orders")),
    "employee_productivity": (qa.employee_productivity, ("staff", "customer_orders")),
    "top_employee_productivity": (qa.top_employee_productivity, ("staff", "customer_orders")),
    "category_price_analysis": (qa.category_price_analysis, ("catalog_products", "product_categories")),
    "quantity_discount_correlation": (qa.pearson_correlation, ("order_lines",)),
    "eta_by_employee": (qa.eta_by_employee, ("order_lines", "customer_orders")),
    "eta_by_country": (qa.eta_by_country, ("order_lines", "customer_orders")),
    "eta_by_shipper": (qa.eta_by_shipper, ("order_lines", "customer_orders")),
}


def register_views(spark: SparkSession, dataset: Mapping[str, DataFrame]) -> list[str]:
    """Register every table under its own name, then each view computed from
    the *registered* tables, so SQL over the names sees one consistent set.
    Reruns replace earlier registrations."""
    names = []
    for name, df in dataset.items():
        df.createOrReplaceTempView(name)
        names.append(name)
    for name, (fn, inputs) in VIEWS.items():
        if all(t in dataset for t in inputs):
            fn(*[spark.table(t) for t in inputs]).createOrReplaceTempView(name)
            names.append(name)
    return names


def publish_views(spark: SparkSession, dataset: Mapping[str, DataFrame]) -> DataFrame:
    """Register tables and views, then count each one as queried by name."""
    names = register_views(spark, dataset)
    parts = [spark.sql(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("view_name", F.col("row_count").cast("bigint").alias("row_count"))


def _views_sql() -> str:
    from .tables import SALES_TABLES
    parts = [f"SELECT '{t}' AS view_name, count(*) AS row_count FROM {t}" for t in SALES_TABLES]
    sql_of = {"quantity_discount_correlation": qa.PEARSON_CORRELATION_SQL}
    for name in VIEWS:
        sql = sql_of.get(name) or getattr(qa, name.upper() + "_SQL")
        parts.append(f"SELECT '{name}' AS view_name, count(*) AS row_count FROM ({sql})")
    return "\nUNION ALL\n".join(parts)


PUBLISH_VIEWS_SQL = _views_sql()
