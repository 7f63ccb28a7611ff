"""Finished tables: the whole preparation of one raw table each, as later work uses it.

A step sees all rows and values that the step before leaves, so statistics describe the table
as it stands then. Tables that later steps measure are written in between. Each function makes
its result the table at ``target`` and keeps in that table's log how many rows each step removed
(``removed_duplicate``, ...) and how many values it filled (``filled_region``, ...) or emptied
(``emptied_shipped_date``, ...).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ..functions import sqltext
from ..functions.columns import strip_ws
from ..functions.partitions import spread
from ..operators import cleaning as C
from ..operators import features as FE
from ..operators import outliers as O
from ..session import new_output_dir
from ..sources.files import write_table
from ..sources.versions import replace_table

# Distance from a fence within which a value is no outlier.
FENCE_SLACK = 1e-9

STAFF_PLACEHOLDERS = {"first_name": "Unknown", "title_of_courtesy": "Unknown",
                      "photo_path": "No path available", "notes": "No notes available"}
SHIP_TEXT = ("ship_name", "ship_address", "ship_city", "ship_region", "ship_postal_code", "ship_country")


class Changes(Mapping[str, int]):
    """What a preparation removed, filled and emptied, counted while its tables are written.

    Rows are observed only between the last shuffle and the write, where Spark counts every
    partition once, even if an executor is lost and its work is repeated.
    """

    def __init__(self, raw: DataFrame) -> None:
        self._rows, self._seen = raw.count(), []

    def after(self, df: DataFrame, step: str | None = None, filled: Sequence[str] | Mapping[str, Column] = (),
              emptied: Mapping[str, Column] | None = None) -> DataFrame:
        """Watch ``df``: the rows that ``step`` left, and the values about to be filled or emptied."""
        if not isinstance(filled, Mapping):
            filled = {c: F.col(c).isNull() for c in filled}
        counts = {f"filled_{c}": cond for c, cond in filled.items()} | {f"emptied_{c}": cond for c, cond in (emptied or {}).items()}
        seen = Observation()
        self._seen.append((step, seen))
        return df.observe(seen, F.count(F.lit(1)).alias("rows"), *[F.count_if(cond).alias(n) for n, cond in counts.items()])

    def _counts(self) -> dict[str, int]:
        out, rows = {}, self._rows
        for step, seen in self._seen:
            found = dict(seen.get)
            left = found.pop("rows", 0)
            if step:
                out[f"removed_{step}"], rows = rows - left, left
            out |= found
        return out

    def __getitem__(self, name: str) -> int:
        return self._counts()[name]

    def __iter__(self):
        return iter(self._counts())

    def __len__(self) -> int:
        return len(self._counts())


def _between(df: DataFrame, name: str) -> DataFrame:
    return write_table(df, new_output_dir(df.sparkSession, name))


def finished_order_lines(lines: DataFrame, orders: DataFrame, target: str) -> DataFrame:
    """Order lines without duplicates, non-positive values, gaps and orphans, with their value,
    scaled price and quantity, and outlier flags.

    A line's value is worked out before discounts outside 0 to 1 are emptied, so those lines keep
    it. Orphans go last: until then they count in all statistics.
    """
    changes = Changes(lines)
    [known] = spread(lines.columns, C.missing_numbers(lines))
    known = changes.after(known.distinct(), "duplicate")
    known = changes.after(C.drop_nonpositive(known), "nonpositive", filled=("discount", "unit_price", "quantity"))
    known = _between(C.fill_constants(known, {"discount": 0}), "lines-known")
    valued = FE.min_max_scale(FE.with_line_value(C.impute_by_skew(known), "order_value"))
    valued = _between(C.nullify_out_of_range(valued, "discount", 0.0, 1.0), "lines-valued")
    flagged = O.flag_outliers(valued, ["unit_price", "quantity", "discount"], slack=FENCE_SLACK)
    flagged, known_orders = spread(["order_id"], flagged, orders.select("order_id"))
    return replace_table(changes.after(C.drop_orphans(flagged, known_orders, "order_id"), "orphan"), target, changes)


def finished_orders(orders: DataFrame, target: str) -> DataFrame:
    """One row per order with tidy ship-to text, calendar and delivery features, capped freight and
    repaired dates.

    Delivery features describe the dates as given, lateness those left after the repair.
    """
    changes = Changes(orders)
    single = changes.after(C.nullify_tokens(C.missing_numbers(orders).dropDuplicates(["order_id"])), "duplicate",
                           filled=("ship_region",))
    tidy = C.normalize_text(C.fill_constants(single, {"ship_region": "Unknown"}),
                            exclude=[c for c in orders.columns if c not in SHIP_TEXT])
    tidy = C.fill_constants(changes.after(tidy, filled=("ship_postal_code",)), {"ship_postal_code": "Unknown"})
    tidy = _between(C.repair_negatives(tidy.select("*", *FE.calendar_columns(), *FE.delivery_columns()), absolute=("freight",)),
                    "orders-tidy")
    capped = O.winsorize(tidy, "freight", out="capped").withColumn("freight", F.col("capped")).drop("capped")
    flagged = O.flag_outliers(capped, ["freight"], slack=FENCE_SLACK)
    early = {c: F.col(c) < F.col("order_date") for c in ("shipped_date", "required_date")}
    repaired = C.repair_date_order(changes.after(flagged, emptied=early))
    return replace_table(repaired.select("*", *FE.lateness_columns()), target, changes)


def finished_products(products: DataFrame, categories: DataFrame, target: str) -> DataFrame:
    """Products without duplicates and unknown categories, with price class, repaired stock figures
    and outlier flags."""
    changes = Changes(products)
    text = changes.after(C.nullify_tokens(C.missing_numbers(products)), filled=("quantity_per_unit",))
    text = _between(C.normalize_text(C.fill_constants(text, {"quantity_per_unit": "Not Specified"})), "products-text")
    single = _between(changes.after(text.distinct(), "duplicate"), "products-single")
    stock = C.repair_negatives(FE.quantile_bins(single, "unit_price"), zero=("units_in_stock", "units_on_order", "reorder_level"))
    flagged = O.flag_outliers(stock, ["units_in_stock", "reorder_level"], slack=FENCE_SLACK)
    return replace_table(changes.after(C.drop_orphans(flagged, categories, "category_id"), "unknown_category"), target, changes)


def finished_customers(accounts: DataFrame, target: str) -> DataFrame:
    """Customer accounts with default values, text in one form and no duplicates."""
    changes = Changes(accounts)
    text = changes.after(C.nullify_tokens(accounts), filled=("region", "fax"))
    text = _between(C.normalize_text(C.fill_constants(text, {"region": "Unknown", "fax": "No Fax"})), "customers-text")
    single = changes.after(text.distinct(), "duplicate", filled=("contact_title", "postal_code"))
    return replace_table(C.fill_constants(single, {"contact_title": "Unknown", "postal_code": "Unknown"}), target, changes)


def finished_suppliers(suppliers: DataFrame, target: str) -> DataFrame:
    """Suppliers with default values, text in one form and no duplicates. Web addresses stay as
    given; rows that differ only in their case or outer spaces are duplicates."""
    changes = Changes(suppliers)
    defaults = {"region": "Unknown", "fax": "No Fax", "home_page": "No Website"}
    text = changes.after(C.nullify_tokens(suppliers), filled=tuple(defaults))
    text = _between(C.normalize_text(C.fill_constants(text, defaults)), "suppliers-text")
    others = [c for c in text.columns if c != "home_page"]
    single = (text.groupBy(*others, F.lower(strip_ws("home_page")).alias("page")).agg(F.min("home_page").alias("home_page"))
              .select(*text.columns))
    single = changes.after(single, "duplicate", filled=("contact_name", "city"))
    return replace_table(C.fill_constants(single, {"contact_name": "Unknown", "city": "Unknown"}), target, changes)


def finished_staff(staff: DataFrame, target: str) -> DataFrame:
    """One row per employee with text in one form, defaults for gaps and placeholders, and real
    dates; photos are left out."""
    changes = Changes(staff)
    single = changes.after(C.nullify_tokens(C.drop_columns(staff, ["photo"]).dropDuplicates(["employee_id"])), "duplicate",
                           filled=("region", "reports_to"))
    text = C.normalize_text(C.fill_constants(single, {"region": "Unknown"}))
    text = C.fill_placeholders(changes.after(text, filled={c: C.is_placeholder(c) for c in STAFF_PLACEHOLDERS}), STAFF_PLACEHOLDERS)
    dated = C.standardize_dates(C.fill_constants(text, {"reports_to": 0}), ["birth_date", "hire_date"])
    return replace_table(dated.withColumn("extension", F.regexp_replace("extension", r"\.0$", "")), target, changes)


_N, _T = sqltext.nullify, C.title_sql


def _number(c: str) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN {c} END"


def _fences(table: str, c: str) -> str:
    return f"""(SELECT q1 - 1.5 * (q3 - q1) - 1e-9 AS lower, q3 + 1.5 * (q3 - q1) + 1e-9 AS upper FROM
        (SELECT quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q1, quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q3 FROM {table}))"""


FINISHED_ORDER_LINES_SQL = f"""
WITH known AS (
    SELECT order_id, product_id, unit_price, quantity, coalesce(discount, 0) AS discount
    FROM (SELECT DISTINCT order_id, product_id, {_number('unit_price')} AS unit_price, quantity,
                 {_number('discount')} AS discount FROM order_lines)
    WHERE NOT coalesce(unit_price <= 0, false) AND NOT coalesce(quantity <= 0, false)),
usual AS (SELECT CASE WHEN abs(skewness(unit_price)) > 1 THEN quantile_cont(unit_price, 0.5) ELSE avg(unit_price) END AS p,
                 CASE WHEN abs(skewness(quantity)) > 1 THEN quantile_cont(quantity, 0.5) ELSE avg(quantity) END AS q FROM known),
whole AS (SELECT order_id, product_id, coalesce(unit_price, p) AS unit_price,
                 coalesce(quantity, CAST(trunc(q) AS INTEGER)) AS quantity, discount FROM known, usual),
ends AS (SELECT min(unit_price) AS a, max(unit_price) AS b, min(quantity) AS c, max(quantity) AS d FROM whole),
valued AS (SELECT order_id, product_id, unit_price, quantity, CASE WHEN discount BETWEEN 0 AND 1 THEN discount END AS discount,
                  {sqltext.LINE_VALUE} AS order_value, (unit_price - a) / NULLIF(b - a, 0) AS unit_price_scaled,
                  CAST(quantity - c AS DOUBLE) / NULLIF(d - c, 0) AS quantity_scaled FROM whole, ends)
SELECT v.*, coalesce(v.unit_price < p.lower OR v.unit_price > p.upper, false) AS unit_price_is_outlier,
       coalesce(v.quantity < q.lower OR v.quantity > q.upper, false) AS quantity_is_outlier,
       coalesce(v.discount < d.lower OR v.discount > d.upper, false) AS discount_is_outlier
FROM valued v, {_fences('valued', 'unit_price')} p, {_fences('valued', 'quantity')} q, {_fences('valued', 'discount')} d
WHERE v.order_id IN (SELECT order_id FROM customer_orders)
"""

FINISHED_ORDERS_SQL = f"""
WITH single AS (SELECT DISTINCT ON (order_id) * FROM customer_orders),
given AS (SELECT * REPLACE (abs({_number('freight')}) AS freight, {_N('customer_code')} AS customer_code,
                            coalesce({_N('ship_region')}, 'Unknown') AS ship_region,
                            {', '.join(f"{_N(c)} AS {c}" for c in SHIP_TEXT if c != 'ship_region')}) FROM single),
ends AS (SELECT quantile_cont(freight, 0.05) AS lo, quantile_cont(freight, 0.95) AS hi FROM given),
capped AS (SELECT * REPLACE (CASE WHEN freight < lo THEN lo WHEN freight > hi THEN hi ELSE freight END AS freight,
                             {', '.join(f"{_T(c)} AS {c}" for c in SHIP_TEXT)}) FROM given, ends),
repaired AS (SELECT *, CASE WHEN required_date >= order_date THEN required_date END AS required,
                    CASE WHEN shipped_date >= order_date THEN shipped_date END AS shipped FROM capped)
SELECT order_id, customer_code, employee_id, order_date, required AS required_date, shipped AS shipped_date, ship_via, freight,
       ship_name, ship_address, ship_city, ship_region, coalesce(ship_postal_code, 'Unknown') AS ship_postal_code, ship_country,
       entered_at, CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       dayname(order_date) AS order_weekday, CAST(date_diff('day', order_date, shipped_date) AS INTEGER) AS shipping_days,
       CASE WHEN shipped_date > required_date THEN 'Delayed' ELSE 'On-Time' END AS delivery_status,
       coalesce(freight < f.lower OR freight > f.upper, false) AS freight_is_outlier,
       coalesce(shipped > required, false) AS late_shipment,
       CAST(greatest(date_diff('day', required, shipped), CASE WHEN shipped < required THEN 0 END) AS INTEGER) AS delay_days
FROM repaired, {_fences('capped', 'freight')} f
"""

FINISHED_PRODUCTS_SQL = f"""
WITH given AS (SELECT * REPLACE ({_N('product_name')} AS product_name,
                                 coalesce({_N('quantity_per_unit')}, 'Not Specified') AS quantity_per_unit,
                                 {_number('unit_price')} AS unit_price) FROM catalog_products),
single AS (SELECT DISTINCT * REPLACE ({_T('product_name')} AS product_name, {_T('quantity_per_unit')} AS quantity_per_unit) FROM given),
edges AS (SELECT round(quantile_cont(unit_price, 1 / 3), 9) AS e1, round(quantile_cont(unit_price, 2 / 3), 9) AS e2 FROM single),
stock AS (SELECT * EXCLUDE (e1, e2) REPLACE (greatest(units_in_stock, CASE WHEN units_in_stock < 0 THEN 0 END) AS units_in_stock,
                 greatest(units_on_order, CASE WHEN units_on_order < 0 THEN 0 END) AS units_on_order,
                 greatest(reorder_level, CASE WHEN reorder_level < 0 THEN 0 END) AS reorder_level),
                 CASE WHEN round(unit_price, 9) <= e1 THEN 'Low' WHEN round(unit_price, 9) <= e2 THEN 'Medium'
                      WHEN unit_price IS NOT NULL THEN 'High' END AS price_category FROM single, edges)
SELECT s.*, coalesce(s.units_in_stock < a.lower OR s.units_in_stock > a.upper, false) AS units_in_stock_is_outlier,
       coalesce(s.reorder_level < b.lower OR s.reorder_level > b.upper, false) AS reorder_level_is_outlier
FROM stock s, {_fences('stock', 'units_in_stock')} a, {_fences('stock', 'reorder_level')} b
WHERE s.category_id IN (SELECT category_id FROM product_categories)
"""

FINISHED_CUSTOMERS_SQL = f"""
WITH given AS (SELECT {', '.join(f"coalesce({_N(c)}, '{d}') AS {c}" if d else f"{_N(c)} AS {c}" for c, d in
                                 [(c, {'region': 'Unknown', 'fax': 'No Fax'}.get(c)) for c in C.ACCOUNT_COLUMNS])}
               FROM customer_accounts),
single AS (SELECT DISTINCT customer_code, {', '.join(f"{_T(c)} AS {c}" for c in C.ACCOUNT_COLUMNS[1:])} FROM given)
SELECT * REPLACE (coalesce(contact_title, 'Unknown') AS contact_title, coalesce(postal_code, 'Unknown') AS postal_code) FROM single
"""

_SUPPLIER_TEXT = C.SUPPLIER_COLUMNS[1:-1]
FINISHED_SUPPLIERS_SQL = f"""
WITH given AS (SELECT supplier_id, {', '.join(f"{_N(c)} AS {c}" for c in _SUPPLIER_TEXT if c not in ('region', 'fax'))},
                      coalesce({_N('region')}, 'Unknown') AS region, coalesce({_N('fax')}, 'No Fax') AS fax,
                      coalesce({_N('home_page')}, 'No Website') AS home_page FROM supplier_firms),
text AS (SELECT supplier_id, {', '.join(f"{_T(c)} AS {c}" for c in _SUPPLIER_TEXT)}, home_page FROM given),
single AS (SELECT supplier_id, {', '.join(_SUPPLIER_TEXT)}, min(home_page) AS home_page FROM text
           GROUP BY supplier_id, {', '.join(_SUPPLIER_TEXT)}, lower({sqltext.strip('home_page')}))
SELECT * REPLACE (coalesce(contact_name, 'Unknown') AS contact_name, coalesce(city, 'Unknown') AS city) FROM single
"""

_STAFF_TEXT = ("last_name", "first_name", "title", "title_of_courtesy", "address", "city", "region", "postal_code", "country",
               "home_phone", "extension", "notes")


def _filled(c: str, default: str) -> str:
    x = sqltext.strip(c)
    return f"CASE WHEN {x} IS NULL OR {x} IN ({sqltext.quoted(C.PLACEHOLDERS)}) THEN '{default}' ELSE {x} END AS {c}"


FINISHED_STAFF_SQL = f"""
WITH single AS (SELECT DISTINCT ON (employee_id) * EXCLUDE (photo) FROM staff),
given AS (SELECT * REPLACE ({', '.join(f"{_N(c)} AS {c}" for c in (*_STAFF_TEXT, 'birth_date', 'hire_date', 'photo_path')
                                       if c != 'region')}, coalesce({_N('region')}, 'Unknown') AS region) FROM single),
text AS (SELECT * REPLACE ({', '.join(f"{_T(c)} AS {c}" for c in _STAFF_TEXT)}) FROM given)
SELECT * REPLACE ({', '.join(_filled(c, d) for c, d in STAFF_PLACEHOLDERS.items())}, coalesce(reports_to, 0) AS reports_to,
                  {C.staff_date_sql('birth_date')}, {C.staff_date_sql('hire_date')},
                  regexp_replace(extension, '\\.0$', '') AS extension) FROM text
"""
