"""The whole preparation of the sales dataset: raw tables in; finished tables, customer
features and a validation audit out.

The large tables are prepared as ``finished`` describes. The small reference tables lose missing
tokens, repeated rows and pictures and get their text and codes in one form. Customers are then
measured on the finished orders and lines, and the eleven row rules are run on the tables as given
and as finished. Every result is a table that the next run replaces.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import cleaning as C
from ..operators import features as FE
from ..operators import outliers as O
from ..operators import validation as V
from ..sources.versions import replace_table
from . import finished

# Category descriptions known by name.
CATEGORY_DESCRIPTIONS = {"Preserves": "Jams and spreads", "Spices": "Spices and salts", "Bakery": "Baked goods"}

SUPPLIER_PLACEHOLDER_COLUMNS = ("contact_name", "contact_title", "city", "region")


def _reference_tables(raw: Mapping[str, DataFrame], lookup: Mapping[str, str]) -> dict[str, DataFrame]:
    """Categories, carriers, regions and territories: described, tidied, coded and without repeats."""
    d = {n: C.nullify_tokens(C.drop_columns(raw[n], ["picture"])) for n in
         ("product_categories", "carriers", "territory_regions", "sales_territories", "staff_territories")}
    d["product_categories"] = C.fill_from_lookup(d["product_categories"], "description", "category_name", lookup).drop("filled")
    for t in ("sales_territories", "staff_territories"):
        d[t] = C.standardize_codes(d[t], "territory_id")
    return {n: C.normalize_text(df, exclude=("territory_id",)).distinct() for n, df in d.items()}


def clean_dataset(raw: Mapping[str, DataFrame], out_dir: str,
                  lookup: Mapping[str, str] = CATEGORY_DESCRIPTIONS) -> dict[str, DataFrame]:
    """Prepare every table of ``raw`` under ``out_dir``; returns the finished tables plus
    ``customer_features``, ``rule_summary`` (before and after) and ``invalid_records`` (after)."""
    d = {n: replace_table(df, f"{out_dir}/{n}") for n, df in _reference_tables(raw, lookup).items()}
    lines, orders = raw["order_lines"], raw["customer_orders"]
    d["customer_orders"] = finished.finished_orders(orders, f"{out_dir}/customer_orders")
    d["order_lines"] = finished.finished_order_lines(lines, orders, f"{out_dir}/order_lines")
    d["catalog_products"] = finished.finished_products(raw["catalog_products"], d["product_categories"], f"{out_dir}/catalog_products")
    d["customer_accounts"] = finished.finished_customers(raw["customer_accounts"], f"{out_dir}/customer_accounts")
    d["supplier_firms"] = finished.finished_suppliers(raw["supplier_firms"], f"{out_dir}/supplier_firms")
    d["staff"] = finished.finished_staff(raw["staff"], f"{out_dir}/staff")
    people = FE.customer_features(d["customer_orders"], d["order_lines"], F.col("order_value"))
    for measure in ("total_orders", "total_spend"):
        people = C.nullify_out_of_range(people, measure, 0, None, lo_inclusive=False)
    people = replace_table(people, f"{out_dir}/customer_measures")
    d["customer_features"] = replace_table(O.flag_outliers(people, ["total_orders", "total_spend"]), f"{out_dir}/customer_features")
    audit = {"rule_summary": V.validation_before_after(raw, d), "invalid_records": V.invalid_records(d, label="after")}
    return d | {n: replace_table(df, f"{out_dir}/audit/{n}") for n, df in audit.items()}


def deduplicate_dataset(raw: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write every table without its repeated rows, and report how many each lost."""
    report = []
    for name, df in raw.items():
        before, after = df.count(), replace_table(C.drop_repeated_rows(df), f"{out_dir}/{name}").count()
        report.append((name, before, before - after, after))
    return next(iter(raw.values())).sparkSession.createDataFrame(
        report, "table_name string, rows_before long, rows_removed long, rows_after long")


def cleaned_manifest(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column counts of the cleaned tables and of the audit."""
    parts = [df.agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                    F.lit(len(df.columns)).alias("column_count")) for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
