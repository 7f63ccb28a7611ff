"""Validation: rules over rows, key audits, checked appends and intake checks.

A rule names a table and a predicate that is true for a *bad* row; a NULL
operand never violates. Key rules ("its parent does not exist") are
evaluated against the distinct parent keys through a left join, so a child
row is never multiplied. All rules of a table are counted in one aggregate.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import sqltext
from ..functions.columns import MISSING_TOKENS, is_missing_text, null_safe, strip_ws
from ..functions.stats import attach


@dataclass(frozen=True)
class Rule:
    """``bad(df)`` is true for invalid rows; ``needs`` lists the columns it reads.

    ``parent`` = (table, column) and ``key`` make it a key rule: a row is bad
    when its non-NULL ``key`` matches no parent value.
    """

    table: str
    name: str
    needs: tuple[str, ...]
    bad: Callable[[], Column] | None = None
    parent: tuple[str, str] | None = None
    key: str | None = None


def _c(x: str) -> Column:
    return F.col(x)


RULES: tuple[Rule, ...] = (
    Rule("customer_orders", "shipped_before_order", ("shipped_date", "order_date"),
         lambda: _c("shipped_date") < _c("order_date")),
    Rule("customer_orders", "required_before_order", ("required_date", "order_date"),
         lambda: _c("required_date") < _c("order_date")),
    Rule("customer_orders", "shipped_after_required", ("shipped_date", "required_date"),
         lambda: _c("shipped_date") > _c("required_date")),
    Rule("customer_orders", "negative_freight", ("freight",), lambda: _c("freight") < 0),
    Rule("order_lines", "nonpositive_quantity", ("quantity",), lambda: _c("quantity") <= 0),
    Rule("order_lines", "negative_price", ("unit_price",), lambda: _c("unit_price") < 0),
    Rule("order_lines", "discount_out_of_range", ("discount",), lambda: (_c("discount") < 0) | (_c("discount") > 1)),
    Rule("order_lines", "unknown_order", ("order_id",), parent=("customer_orders", "order_id"), key="order_id"),
    Rule("catalog_products", "negative_stock", ("units_in_stock",), lambda: _c("units_in_stock") < 0),
    Rule("catalog_products", "negative_price", ("unit_price",), lambda: _c("unit_price") < 0),
    Rule("catalog_products", "unknown_category", ("category_id",),
         parent=("product_categories", "category_id"), key="category_id"),
)


def _usable(rule: Rule, dataset: Mapping[str, DataFrame]) -> bool:
    if rule.table not in dataset or not all(c in dataset[rule.table].columns for c in rule.needs):
        return False
    if rule.parent:
        t, c = rule.parent
        return t in dataset and c in dataset[t].columns
    return True


def _annotate(dataset: Mapping[str, DataFrame], table: str, rules: Sequence[Rule]) -> tuple[DataFrame, list[Column]]:
    """The table with one hidden marker per key rule, and each rule's bad-row predicate."""
    df = dataset[table]
    preds = []
    for i, r in enumerate(rules):
        if r.parent:
            pt, pc = r.parent
            keys = dataset[pt].select(F.col(pc).alias(f"__pk{i}")).where(F.col(f"__pk{i}").isNotNull()).distinct() \
                .withColumn(f"__hit{i}", F.lit(True))
            df = df.join(keys, F.col(r.key) == F.col(f"__pk{i}"), "left").drop(f"__pk{i}")
            preds.append(F.col(r.key).isNotNull() & F.col(f"__hit{i}").isNull())
        else:
            preds.append(null_safe(r.bad()))
    return df, preds


def _rules_by_table(dataset, rules):
    out: dict[str, list[Rule]] = {}
    for r in rules:
        if _usable(r, dataset):
            out.setdefault(r.table, []).append(r)
    return out


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def rule_summary(dataset: Mapping[str, DataFrame], rules: Sequence[Rule] = RULES, label: str = "raw") -> DataFrame:
    """One row per usable rule: label, table, rule, total rows and invalid count (zeros kept)."""
    parts = []
    for table, rs in _rules_by_table(dataset, rules).items():
        df, preds = _annotate(dataset, table, rs)
        a = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count_if(p).alias(f"__r{i}") for i, p in enumerate(preds)])
        rows = [F.struct(F.lit(label).alias("label"), F.lit(table).alias("table_name"), F.lit(r.name).alias("rule"),
                         F.col("__n").alias("total_rows"), F.col(f"__r{i}").alias("invalid_count"))
                for i, r in enumerate(rs)]
        parts.append(a.select(F.inline(F.array(*rows))))
    return _union(parts)


def invalid_records(dataset: Mapping[str, DataFrame], rules: Sequence[Rule] = RULES, label: str = "raw",
                    columns: Sequence[str] | None = None) -> DataFrame:
    """One row per (bad row, broken rule) with the row's own columns, tables stacked by column name."""
    parts = []
    for table, rs in _rules_by_table(dataset, rules).items():
        df, preds = _annotate(dataset, table, rs)
        own = dataset[table].columns
        failed = F.filter(F.array(*[F.when(p, F.lit(r.name)) for r, p in zip(rs, preds)]), lambda x: x.isNotNull())
        exploded = df.select(*own, F.explode(failed).alias("rule"))
        parts.append(exploded.select(F.lit(label).alias("label"), F.lit(table).alias("table_name"), "rule", *own))
    out = _union(parts)
    if columns is not None:
        out = out.select(*columns)
    return out


INVALID_RECORD_COLUMNS = (
    "label", "table_name", "rule", "order_id", "customer_code", "employee_id", "order_date", "required_date",
    "shipped_date", "ship_via", "freight", "ship_name", "ship_address", "ship_city", "ship_region",
    "ship_postal_code", "ship_country", "entered_at", "product_id", "unit_price", "quantity", "discount",
    "product_name", "supplier_id", "category_id", "quantity_per_unit", "units_in_stock", "units_on_order",
    "reorder_level", "discontinued",
)


def validation_before_after(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame],
                            rules: Sequence[Rule] = RULES) -> DataFrame:
    return rule_summary(before, rules, "before").unionByName(rule_summary(after, rules, "after"))


def range_checks(lines: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Violations per named range check and 'clean' / 'violations', plus an ALL row."""
    def one(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> DataFrame:
        a = df.agg(*[F.count_if(null_safe(p)).alias(n) for n, p in checks])
        return a.select(F.inline(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("violations"))
                                           for n, _ in checks])))
    parts = [
        one(lines, [("discount_range", (_c("discount") < 0) | (_c("discount") > 1))]),
        one(orders, [("freight_negative", _c("freight") < 0)]),
        one(products, [("stock_negative", _c("units_in_stock") < 0), ("on_order_negative", _c("units_on_order") < 0),
                       ("reorder_negative", _c("reorder_level") < 0)]),
        one(customers, [("customer_orders_nonpositive", _c("total_orders") <= 0),
                        ("customer_spend_nonpositive", _c("total_spend") <= 0)]),
    ]
    per = _union(parts)
    total = per.agg(F.lit("ALL").alias("check_name"), F.sum("violations").alias("violations"))
    out = per.unionByName(total)
    return out.withColumn("status", F.when(F.col("violations") == 0, "clean").otherwise("violations"))


def date_sequence_audit(orders: DataFrame) -> DataFrame:
    """Orders failing any date-order test, with one flag per test (a NULL date passes)."""
    f1 = null_safe(_c("shipped_date") < _c("order_date"))
    f2 = null_safe(_c("required_date") < _c("order_date"))
    f3 = null_safe(_c("shipped_date") > _c("required_date"))
    return orders.select("order_id", "order_date", "required_date", "shipped_date",
                         f1.alias("shipped_before_order"), f2.alias("required_before_order"),
                         f3.alias("shipped_after_required")) \
        .where(F.col("shipped_before_order") | F.col("required_before_order") | F.col("shipped_after_required"))


def date_sequence_counts(orders: DataFrame) -> DataFrame:
    a = date_sequence_audit(orders)
    return a.agg(*[F.count_if(F.col(c)).alias(c) for c in
                   ("shipped_before_order", "required_before_order", "shipped_after_required")])


def orphan_rows(child: DataFrame, parent: DataFrame, on: str, parent_on: str | None = None) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key (anti join; NULL keys never orphans)."""
    keys = parent.select(F.col(parent_on or on).alias("__pk")).where(F.col("__pk").isNotNull())
    return child.where(F.col(on).isNotNull()).join(keys, F.col(on) == F.col("__pk"), "left_anti")


def _orphan_counts(child, parent, on, parent_on, label_cols):
    o = orphan_rows(child, parent, on, parent_on)
    return o.agg(*label_cols, F.count(F.lit(1)).alias("orphan_rows"), F.countDistinct(on).alias("orphan_keys"))


def find_orphans(lines: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    a = _orphan_counts(lines, orders, "order_id", None, [F.lit("order_lines.order_id").alias("link")])
    b = _orphan_counts(products, categories, "category_id", None,
                       [F.lit("catalog_products.category_id").alias("link")])
    return a.unionByName(b)


def orphan_sample(child: DataFrame, parent: DataFrame, on: str, n: int = 5) -> DataFrame:
    return orphan_rows(child, parent, on).limit(n)


# Declared keys of the sales tables.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "customer_orders": ("order_id",), "order_lines": ("order_id", "product_id"),
    "catalog_products": ("product_id",), "product_categories": ("category_id",),
    "customer_accounts": ("customer_code",), "supplier_firms": ("supplier_id",), "staff": ("employee_id",),
    "carriers": ("shipper_id",), "territory_regions": ("region_id",), "sales_territories": ("territory_id",),
    "staff_territories": ("employee_id", "territory_id"),
}


def primary_key_audit(dataset: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] = PRIMARY_KEYS) -> DataFrame:
    """Per table: rows with a NULL key part, distinct repeated keys and the rows carrying them.

    A key repeated on a third of all rows is still one group of a hash
    aggregate, combined map-side.
    """
    parts = []
    for table, key in keys.items():
        if table not in dataset:
            continue
        df = dataset[table]
        anynull = F.lit(False)
        for k in key:
            anynull = anynull | F.col(k).isNull()
        nulls = df.agg(F.count_if(anynull).alias("null_key_rows"))
        groups = df.where(~anynull).groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        rep = groups.agg(F.count(F.lit(1)).alias("repeated_keys"),
                         F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("repeated_key_rows"))
        parts.append(attach_one(nulls, rep).select(F.lit(table).alias("table_name"),
                                                   F.lit(", ".join(key)).alias("key_columns"),
                                                   "null_key_rows", "repeated_keys", "repeated_key_rows"))
    return _union(parts)


def attach_one(a: DataFrame, b: DataFrame) -> DataFrame:
    """Side by side columns of two one-row frames."""
    return attach(a, b)


# The declared relationships: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("order_lines", "order_id", "customer_orders", "order_id"),
    ("order_lines", "product_id", "catalog_products", "product_id"),
    ("customer_orders", "customer_code", "customer_accounts", "customer_code"),
    ("customer_orders", "employee_id", "staff", "employee_id"),
    ("customer_orders", "ship_via", "carriers", "shipper_id"),
    ("catalog_products", "supplier_id", "supplier_firms", "supplier_id"),
    ("catalog_products", "category_id", "product_categories", "category_id"),
    ("staff", "reports_to", "staff", "employee_id"),
    ("sales_territories", "region_id", "territory_regions", "region_id"),
    ("staff_territories", "employee_id", "staff", "employee_id"),
    ("staff_territories", "territory_id", "sales_territories", "territory_id"),
)


def foreign_key_audit(dataset: Mapping[str, DataFrame],
                      links: Sequence[tuple[str, str, str, str]] = FOREIGN_KEYS,
                      no_parent: Mapping[tuple[str, str], object] | None = None) -> DataFrame:
    """Orphan rows and distinct orphan keys per relationship. NULL child keys pass,
    and so does a per-link "no parent" value when given (e.g. 0 for the head of staff)."""
    no_parent = no_parent or {}
    parts = []
    for ct, cc, pt, pc in links:
        if ct not in dataset or pt not in dataset:
            continue
        child = dataset[ct]
        if (ct, cc) in no_parent:
            child = child.where(~null_safe(F.col(cc) == F.lit(no_parent[(ct, cc)])))
        parts.append(_orphan_counts(child, dataset[pt], cc, pc, [
            F.lit(ct).alias("child_table"), F.lit(cc).alias("child_column"),
            F.lit(pt).alias("parent_table"), F.lit(pc).alias("parent_column")]))
    return _union(parts)


# Not-null and maximum-length rules of the text columns.
REQUIRED_TEXT = ("product_name", "category_name", "company_name", "last_name", "first_name",
                 "region_description", "territory_description")
LONG_TEXT_LIMITS = {"description": 255, "home_page": 255, "photo_path": 255, "notes": None}
DEFAULT_TEXT_LIMIT = 50


def column_constraint_audit(dataset: Mapping[str, DataFrame], required: Sequence[str] = REQUIRED_TEXT,
                            limits: Mapping[str, int | None] = LONG_TEXT_LIMITS,
                            default_limit: int = DEFAULT_TEXT_LIMIT,
                            tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Per text column: NOT NULL violations (NULL or missing token) and values longer than allowed."""
    parts = []
    for table, df in dataset.items():
        text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not text:
            continue
        aggs = []
        for i, c in enumerate(text):
            lim = limits.get(c, default_limit)
            aggs += [(F.count_if(is_missing_text(c, tokens)) if c in required else F.lit(0).cast("bigint"))
                     .alias(f"__n{i}"),
                     (F.count_if(F.char_length(c) > lim) if lim is not None else F.lit(0).cast("bigint"))
                     .alias(f"__l{i}")]
        a = df.agg(*aggs)
        rows = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                         F.col(f"__n{i}").alias("null_violations"), F.col(f"__l{i}").alias("length_violations"))
                for i, c in enumerate(text)]
        parts.append(a.select(F.inline(F.array(*rows))))
    return _union(parts)


def _key_presence(df: DataFrame, parent: DataFrame, col: str, parent_col: str, flag: str) -> DataFrame:
    keys = parent.select(F.col(parent_col).alias(f"__{flag}_k")).where(F.col(f"__{flag}_k").isNotNull()) \
        .distinct().withColumn(flag, F.lit(True))
    return df.join(keys, F.col(col) == F.col(f"__{flag}_k"), "left").drop(f"__{flag}_k")


def append_checked(target: DataFrame, batch: DataFrame, key: Sequence[str],
                   parents: Sequence[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """Status and reason for every batch row.

    reason, first that applies: 'missing key' (a key part NULL); 'duplicate key'
    (key used in the target or more than once in the batch, every copy
    rejected); then for each (reason, parent, column, parent column) the
    reason when the row's column matches no parent key. Key counts come from
    an aggregate joined back on the key, so a hot key never gathers in one
    window partition.
    """
    cols = batch.columns
    anynull = F.lit(False)
    for k in key:
        anynull = anynull | F.col(k).isNull()
    counts = batch.where(~anynull).groupBy(*key).agg(F.count(F.lit(1)).alias("__batch_n"))
    used = target.select(*key).where(~anynull).distinct().withColumn("__used", F.lit(True))
    df = batch.join(counts, list(key), "left").join(used, list(key), "left")
    reason = F.when(anynull, "missing key").when(
        F.coalesce(F.col("__used"), F.lit(False)) | (F.coalesce(F.col("__batch_n"), F.lit(0)) > 1), "duplicate key")
    for i, (why, parent, col, pcol) in enumerate(parents):
        df = _key_presence(df, parent, col, pcol, f"__p{i}")
        reason = reason.when(F.col(f"__p{i}").isNull(), why)
    return df.select(*cols, F.when(reason.isNull(), "accepted").otherwise("rejected").alias("status"),
                     reason.alias("reason"))


# Warehouse intake form rules.
APPROVALS = ("approved", "rejected", "pending")
INTAKE_COLUMNS = ("product_serial", "product_name", "category", "warehouse_row_code", "production_date",
                  "delivery_date", "unit_quantity", "unit_price", "quality_approval")


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def _iso_date(c: Column) -> Column:
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd"))))


def validate_intake(items: DataFrame, categories: DataFrame, qty_range: tuple[int, int] = (1, 10000)) -> DataFrame:
    """One row per intake row and failed rule, with the nine intake columns as given.

    Values are trimmed first; a NULL or empty field fails every rule on it.
    Serial uniqueness counts come from an aggregate joined back on the serial.
    """
    t = {c: strip_ws(c) for c in INTAKE_COLUMNS}
    serial_n = items.select(strip_ws("product_serial").alias("__s")).where(~_blank(F.col("__s"))) \
        .groupBy("__s").agg(F.count(F.lit(1)).alias("__serial_n"))
    cats = categories.select(F.lower(strip_ws("category_name")).alias("__cat")).where(F.col("__cat").isNotNull()) \
        .distinct().withColumn("__listed", F.lit(True))
    df = items.withColumn("__s", t["product_serial"]).join(serial_n, "__s", "left") \
        .withColumn("__c", F.lower(t["category"])).join(cats, F.col("__c") == F.col("__cat"), "left")
    prod, deliv = _iso_date(t["production_date"]), _iso_date(t["delivery_date"])
    qty, price = t["unit_quantity"], t["unit_price"]
    lo, hi = qty_range
    checks = [
        ("serial_format", ~null_safe(t["product_serial"].rlike(r"^[0-9]{8}$"))),
        ("serial_unique", _blank(t["product_serial"]) | (F.coalesce(F.col("__serial_n"), F.lit(0)) > 1)),
        ("name_present", _blank(t["product_name"])),
        ("category_listed", _blank(t["category"]) | F.col("__listed").isNull()),
        ("row_code", ~null_safe(t["warehouse_row_code"].rlike(r"^[A-Z][0-9]$"))),
        ("date_valid", prod.isNull() | deliv.isNull()),
        ("delivery_order", null_safe(deliv < prod)),
        ("quantity_whole", ~null_safe(qty.rlike(r"^[0-9]+$")
                                      & qty.try_cast("decimal(38,0)").between(lo, hi))),
        ("price_format", ~null_safe(price.rlike(r"^[0-9]+(\.[0-9]{1,2})?$") & (price.try_cast("double") > 0))),
        ("approval_listed", ~null_safe(F.lower(t["quality_approval"]).isin(*APPROVALS))),
    ]
    failed = F.filter(F.array(*[F.when(p, F.lit(n)) for n, p in checks]), lambda x: x.isNotNull())
    return df.select(*INTAKE_COLUMNS, F.explode(failed).alias("rule"))


def intake_failure_counts(failures: DataFrame) -> DataFrame:
    return failures.groupBy("rule").agg(F.count(F.lit(1)).alias("failures"))


_RULE_SQL: tuple[tuple[str, str, str], ...] = (
    ("customer_orders", "shipped_before_order", "shipped_date < order_date"),
    ("customer_orders", "required_before_order", "required_date < order_date"),
    ("customer_orders", "shipped_after_required", "shipped_date > required_date"),
    ("customer_orders", "negative_freight", "freight < 0"),
    ("order_lines", "nonpositive_quantity", "quantity <= 0"),
    ("order_lines", "negative_price", "unit_price < 0"),
    ("order_lines", "discount_out_of_range", "discount < 0 OR discount > 1"),
    ("order_lines", "unknown_order",
     "order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_orders p WHERE p.order_id = t.order_id)"),
    ("catalog_products", "negative_stock", "units_in_stock < 0"),
    ("catalog_products", "negative_price", "unit_price < 0"),
    ("catalog_products", "unknown_category",
     "category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_categories p WHERE p.category_id = t.category_id)"),
)


def _rule_summary_sql(label: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{label}' AS label, '{t}' AS table_name, '{r}' AS rule, count(*) AS total_rows, "
        f"count(*) FILTER (WHERE coalesce({cond}, false)) AS invalid_count FROM {t} t"
        for t, r, cond in _RULE_SQL)


RULE_SUMMARY_SQL = _rule_summary_sql("raw")
VALIDATION_BEFORE_AFTER_SQL = _rule_summary_sql("before") + "\nUNION ALL\n" + _rule_summary_sql("after")


def _invalid_records_sql() -> str:
    from ..sources.tables import SCHEMAS
    types = {}
    for t in ("customer_orders", "order_lines", "catalog_products"):
        for f in SCHEMAS[t].fields:
            types.setdefault(f.name, f.dataType)
    sql_type = {"bigint": "BIGINT", "string": "VARCHAR", "date": "DATE", "double": "DOUBLE", "int": "INTEGER",
                "timestamp_ntz": "TIMESTAMP"}
    parts = []
    for t, r, cond in _RULE_SQL:
        own = {f.name for f in SCHEMAS[t].fields}
        cols = [c if c in own else f"CAST(NULL AS {sql_type[types[c].simpleString()]}) AS {c}"
                for c in INVALID_RECORD_COLUMNS[3:]]
        parts.append(f"SELECT 'raw' AS label, '{t}' AS table_name, '{r}' AS rule, {', '.join(cols)} "
                     f"FROM {t} t WHERE coalesce({cond}, false)")
    return "\nUNION ALL\n".join(parts)


INVALID_RECORDS_SQL = _invalid_records_sql()

RANGE_CHECKS_SQL = f"""
WITH cf AS {sqltext.customer_features()},
c AS (
  SELECT 'discount_range' AS check_name, count(*) FILTER (WHERE discount < 0 OR discount > 1) AS violations
  FROM order_lines
  UNION ALL SELECT 'freight_negative', count(*) FILTER (WHERE freight < 0) FROM customer_orders
  UNION ALL SELECT 'stock_negative', count(*) FILTER (WHERE units_in_stock < 0) FROM catalog_products
  UNION ALL SELECT 'on_order_negative', count(*) FILTER (WHERE units_on_order < 0) FROM catalog_products
  UNION ALL SELECT 'reorder_negative', count(*) FILTER (WHERE reorder_level < 0) FROM catalog_products
  UNION ALL SELECT 'customer_orders_nonpositive', count(*) FILTER (WHERE total_orders <= 0) FROM cf
  UNION ALL SELECT 'customer_spend_nonpositive', count(*) FILTER (WHERE total_spend <= 0) FROM cf),
a AS (SELECT * FROM c UNION ALL SELECT 'ALL', CAST(sum(violations) AS BIGINT) FROM c)
SELECT check_name, violations, CASE WHEN violations = 0 THEN 'clean' ELSE 'violations' END AS status FROM a
"""

DATE_SEQUENCE_AUDIT_SQL = """
SELECT * FROM (
  SELECT order_id, order_date, required_date, shipped_date,
         coalesce(shipped_date < order_date, false) AS shipped_before_order,
         coalesce(required_date < order_date, false) AS required_before_order,
         coalesce(shipped_date > required_date, false) AS shipped_after_required
  FROM customer_orders)
WHERE shipped_before_order OR required_before_order OR shipped_after_required
"""

FIND_ORPHANS_SQL = """
SELECT 'order_lines.order_id' AS link, count(*) AS orphan_rows, count(DISTINCT order_id) AS orphan_keys
FROM order_lines l WHERE order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customer_orders o WHERE o.order_id = l.order_id)
UNION ALL
SELECT 'catalog_products.category_id', count(*), count(DISTINCT category_id)
FROM catalog_products p WHERE category_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_categories c WHERE c.category_id = p.category_id)
"""


def _pk_part(table: str, key: tuple[str, ...]) -> str:
    anynull = " OR ".join(f"{k} IS NULL" for k in key)
    cols = ", ".join(key)
    return f"""SELECT '{table}' AS table_name, '{', '.join(key)}' AS key_columns,
        (SELECT count(*) FROM {table} WHERE {anynull}) AS null_key_rows,
        (SELECT count(*) FROM (SELECT {cols} FROM {table} WHERE NOT ({anynull}) GROUP BY {cols} HAVING count(*) > 1))
        AS repeated_keys,
        (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM {table} WHERE NOT ({anynull})
         GROUP BY {cols} HAVING count(*) > 1)) AS repeated_key_rows"""


PRIMARY_KEY_AUDIT_SQL = "\nUNION ALL\n".join(_pk_part(t, k) for t, k in PRIMARY_KEYS.items())

FOREIGN_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{ct}' AS child_table, '{cc}' AS child_column, '{pt}' AS parent_table, '{pc}' AS parent_column, "
    f"count(*) AS orphan_rows, count(DISTINCT {cc}) AS orphan_keys FROM {ct} c WHERE {cc} IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM {pt} p WHERE p.{pc} = c.{cc})"
    for ct, cc, pt, pc in FOREIGN_KEYS)


def _constraint_sql() -> str:
    from ..sources.tables import SALES_TABLES, SCHEMAS
    parts = []
    for t in SALES_TABLES:
        for f in SCHEMAS[t].fields:
            if not isinstance(f.dataType, T.StringType):
                continue
            lim = LONG_TEXT_LIMITS.get(f.name, DEFAULT_TEXT_LIMIT)
            nulls = (f"count(*) FILTER (WHERE {sqltext.missing(f.name)})" if f.name in REQUIRED_TEXT
                     else "count(*) FILTER (WHERE false)")
            longs = (f"count(*) FILTER (WHERE length({f.name}) > {lim})" if lim is not None
                     else "count(*) FILTER (WHERE false)")
            parts.append(f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, {nulls} AS null_violations, "
                         f"{longs} AS length_violations FROM {t}")
    return "\nUNION ALL\n".join(parts)


COLUMN_CONSTRAINT_AUDIT_SQL = _constraint_sql()

APPEND_CHECKED_LINES_SQL = """
WITH c AS (SELECT order_id, product_id, count(*) AS n FROM order_lines
           WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY order_id, product_id),
r AS (SELECT l.*, CASE WHEN l.order_id IS NULL OR l.product_id IS NULL THEN 'missing key'
                       WHEN c.n > 1 THEN 'duplicate key'
                       WHEN NOT EXISTS (SELECT 1 FROM customer_orders o WHERE o.order_id = l.order_id)
                       THEN 'unknown order'
                       WHEN NOT EXISTS (SELECT 1 FROM catalog_products p WHERE p.product_id = l.product_id)
                       THEN 'unknown product' END AS reason
      FROM order_lines l LEFT JOIN c ON c.order_id = l.order_id AND c.product_id = l.product_id)
SELECT order_id, product_id, unit_price, quantity, discount,
       CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason
FROM r
"""


def _intake_sql() -> str:
    s = {c: sqltext.strip(c) for c in INTAKE_COLUMNS}

    def blank(c):
        return f"({s[c]} IS NULL OR {s[c]} = '')"

    def iso(c):
        return (f"CASE WHEN regexp_matches({s[c]}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
                f"THEN try_strptime({s[c]}, '%Y-%m-%d') END")

    rules = [
        ("serial_format", f"NOT coalesce(regexp_matches({s['product_serial']}, '^[0-9]{{8}}$'), false)"),
        ("serial_unique", f"{blank('product_serial')} OR (SELECT count(*) FROM intake_sheet i2 WHERE "
                          f"{sqltext.strip('i2.product_serial')} = {sqltext.strip('o.product_serial')}) > 1"),
        ("name_present", blank("product_name")),
        ("category_listed", f"{blank('category')} OR lower({s['category']}) NOT IN (SELECT "
                            f"lower({sqltext.strip('category_name')}) FROM product_categories "
                            f"WHERE category_name IS NOT NULL)"),
        ("row_code", f"NOT coalesce(regexp_matches({s['warehouse_row_code']}, '^[A-Z][0-9]$'), false)"),
        ("date_valid", f"{iso('production_date')} IS NULL OR {iso('delivery_date')} IS NULL"),
        ("delivery_order", f"coalesce({iso('delivery_date')} < {iso('production_date')}, false)"),
        ("quantity_whole", f"NOT coalesce(regexp_matches({s['unit_quantity']}, '^[0-9]+$') AND "
                           f"TRY_CAST({s['unit_quantity']} AS DECIMAL(38, 0)) BETWEEN 1 AND 10000, false)"),
        ("price_format", f"NOT coalesce(regexp_matches({s['unit_price']}, '^[0-9]+(\\.[0-9]{{1,2}})?$') AND "
                         f"TRY_CAST({s['unit_price']} AS DOUBLE) > 0, false)"),
        ("approval_listed", f"NOT coalesce(lower({s['quality_approval']}) IN ('approved', 'rejected', 'pending'), "
                            f"false)"),
    ]
    cols = ", ".join(INTAKE_COLUMNS)
    return "\nUNION ALL\n".join(f"SELECT {cols}, '{name}' AS rule FROM intake_sheet o WHERE {cond}"
                                 for name, cond in rules)


VALIDATE_INTAKE_SQL = _intake_sql()

INTAKE_FAILURE_COUNTS_SQL = f"SELECT rule, count(*) AS failures FROM ({VALIDATE_INTAKE_SQL}) GROUP BY rule"
