"""Cleaning operators: missing values, text, duplicates, ranges, dates, codes
and orphans. Each takes a DataFrame (plus parameters) and returns a lazy
DataFrame; reports are separate functions so callers choose what to compute.

All statistics-dependent fills read their statistics through one scalar
subquery (``stats.attach``). Medians are selected when an operator is called.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import sqltext
from ..functions.columns import (
    NUMBER_PATTERN, lpad_short, normalize_spaces, null_safe, nullify_text,
    parse_date, strip_ws, text_number, title_case,
)
from ..functions.stats import attach, quantile_row, sample_skewness
from ..sources.tables import SALES_TABLES, SCHEMAS, nullify_tokens

__all__ = [
    "nullify_tokens", "fill_from_lookup", "fill_constants", "fill_report", "fill_placeholders",
    "normalize_text", "dedupe_normalized", "drop_nonpositive", "nonpositive_rows", "drop_columns",
    "impute_by_skew", "imputation_report", "standardize_dates", "date_parse_report",
    "standardize_codes", "coerce_numeric", "nullify_out_of_range", "repair_negatives",
    "repair_date_order", "date_repair_report", "drop_orphans",
]

# Per-table defaults for missing values in the raw sales tables.
DEFAULT_FILLS: dict[str, dict[str, object]] = {
    "customer_accounts": {"region": "Unknown", "fax": "No Fax"},
    "customer_orders": {"ship_region": "Unknown", "ship_postal_code": "Unknown"},
    "supplier_firms": {"region": "Unknown", "fax": "No Fax", "home_page": "No Website"},
    "catalog_products": {"quantity_per_unit": "Not Specified"},
    "order_lines": {"discount": 0},
    "staff": {"reports_to": 0},
}

# Leftover placeholder spellings, compared after trimming (case-sensitive).
PLACEHOLDERS = ("", "nan", "Nan", "None", "<na>")
# Placeholders that survive title-casing and become NULL afterwards.
TITLED_PLACEHOLDERS = ("", "Nan", "None", "<Na>")

# Staff birth and hire dates: accepted layouts, tried in this order (month first).
STAFF_DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "yyyy/M/d", "M/d/yyyy", "d/M/yyyy",
                      "d.M.yyyy", "d MMM yyyy")

# Columns whose letters matter: identifiers, links, file paths, and dates still kept as text.
TEXT_EXCLUDE = ("customer_code", "home_page", "photo_path", "birth_date", "hire_date")


def _is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.StringType)


def fill_from_lookup(df: DataFrame, col: str, key: str, lookup: Mapping[str, str],
                     flag: str = "filled") -> DataFrame:
    """Fill NULLs of ``col`` from ``lookup`` keyed by the trimmed ``key``.

    The mapping is a parameter of bounded size, so it travels as a literal
    map inside the expression: no join, no shuffle. ``flag`` marks rows
    whose value was filled.
    """
    m = F.create_map(*[F.lit(x) for kv in lookup.items() for x in kv]) if lookup else \
        F.create_map().cast(T.MapType(T.StringType(), T.StringType()))
    found = F.try_element_at(m, strip_ws(key))
    original = F.col(col)
    return df.select(
        *[F.coalesce(original, found).alias(c) if c == col else F.col(c) for c in df.columns],
        (original.isNull() & found.isNotNull()).alias(flag))


def unmatched_lookup_keys(df: DataFrame, col: str, key: str, lookup: Mapping[str, str]) -> DataFrame:
    """Rows whose ``col`` is NULL and whose trimmed ``key`` the lookup lacks."""
    known = list(lookup)
    return df.where(F.col(col).isNull() & ~null_safe(strip_ws(key).isin(*known)))


def fill_constants(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs of the named columns with their defaults; nothing else changes."""
    return df.select(*[
        F.coalesce(F.col(c), F.lit(defaults[c]).cast(df.schema[c].dataType)).alias(c) if c in defaults
        else F.col(c) for c in df.columns])


def fill_report(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame],
                plan: Mapping[str, Mapping[str, object]] = DEFAULT_FILLS) -> DataFrame:
    """Missing counts before and after filling per (table, column), plus a TOTAL row.

    One aggregate per table and state; each reads only the filled columns.
    """
    parts = []
    for table, cols in plan.items():
        if table not in before or table not in after:
            continue
        names = [c for c in cols if c in before[table].columns]
        if not names:
            continue
        b = before[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in names])
        a = after[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in names])
        b_long = b.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing_before"))
                                              for c in names])))
        a_long = a.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing_after"))
                                              for c in names])))
        parts.append(b_long.join(a_long, "column_name").select(F.lit(table).alias("table_name"), "column_name",
                                                               "missing_before", "missing_after"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.withColumn("filled", F.col("missing_before") - F.col("missing_after"))
    total = out.agg(F.lit("TOTAL").alias("table_name"), F.lit(None).cast("string").alias("column_name"),
                    F.sum("missing_before").alias("missing_before"), F.sum("missing_after").alias("missing_after"),
                    F.sum("filled").alias("filled"))
    return out.unionByName(total)


def is_placeholder(c: str, placeholders: Sequence[str] = PLACEHOLDERS) -> Column:
    """True for NULL and for text that is a placeholder once trimmed."""
    return F.col(c).isNull() | strip_ws(c).isin(*placeholders)


def fill_placeholders(df: DataFrame, defaults: Sequence[str] | Mapping[str, str],
                      placeholders: Sequence[str] = PLACEHOLDERS) -> DataFrame:
    """Trim the named text columns; NULL and placeholder values become the column's default, which
    is 'Unknown' where only names are given."""
    if not isinstance(defaults, Mapping):
        defaults = dict.fromkeys(defaults, "Unknown")
    return df.select(*[F.when(is_placeholder(c, placeholders), F.lit(defaults[c])).otherwise(strip_ws(c)).alias(c)
                       if c in defaults else F.col(c) for c in df.columns])


def missing_numbers(df: DataFrame) -> DataFrame:
    """NaN becomes NULL in every floating-point column."""
    return df.select(*[F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name)
                       if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name) for f in df.schema.fields])


def tidy_text(c: str | Column, placeholders: Sequence[str] = TITLED_PLACEHOLDERS) -> Column:
    """Text trimmed, with single inner spaces and in title case; NULL if a placeholder is left."""
    # As the element of an array the text is worked out once, not for the comparison and again for the result.
    t = F.array(title_case(normalize_spaces(c)))
    return F.get(F.transform(t, lambda x: F.when(~x.isin(*placeholders), x)), F.lit(0))


def normalize_text(df: DataFrame, exclude: Sequence[str] = TEXT_EXCLUDE,
                   placeholders: Sequence[str] = TITLED_PLACEHOLDERS) -> DataFrame:
    """Trim, collapse inner white space and title-case every text column not excluded;
    leftover placeholders then become NULL. Idempotent."""
    return df.select(*[tidy_text(c, placeholders).alias(c) if _is_text(df, c) and c not in exclude else F.col(c)
                       for c in df.columns])


def dedupe_normalized(df: DataFrame, exclude: Sequence[str] = TEXT_EXCLUDE,
                      order_by: str | None = None) -> DataFrame:
    """Drop rows equal to another row after lower-casing and trimming text.

    Columns in ``exclude`` are compared as given. Without ``order_by`` any row
    of a group is kept (use it when rows of a group are equal after
    normalisation); with it, the row smallest by ``order_by`` is kept. Both
    are hash aggregates, combined map-side, so one huge group costs no more
    than many small ones.
    """
    text = [c for c in df.columns if _is_text(df, c) and c not in exclude]
    keyed = df.select("*", *[F.lower(strip_ws(c)).alias(f"__k_{c}") for c in text])
    key_names = [f"__k_{c}" if c in text else c for c in df.columns]
    if order_by is None:
        return keyed.dropDuplicates(key_names).select(*df.columns)
    kept = keyed.groupBy(*key_names).agg(F.min_by(F.struct(*df.columns), F.col(order_by)).alias("__row"))
    return kept.select("__row.*")


# Columns whose values count as the same only if they are equal as stored.
COMPARED_AS_STORED = ("customer_code", "birth_date", "hire_date")
# Links and paths, whose inner spaces count.
COMPARED_TRIMMED = ("home_page", "photo_path")


def _meaning(f: T.StructField) -> Column:
    """What a value is compared by."""
    c = F.col(f.name)
    if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
        return F.nanvl(c, F.lit(None).cast(f.dataType))
    if not isinstance(f.dataType, T.StringType) or f.name in COMPARED_AS_STORED:
        return c
    known = nullify_text(c)
    return F.lower(strip_ws(known) if f.name in COMPARED_TRIMMED else tidy_text(known))


def drop_repeated_rows(df: DataFrame) -> DataFrame:
    """One row of each group that says the same, however its text is cased or spaced; the row that
    stays keeps its stored values. Missing tokens and NaN count as NULL, and NULLs are equal.

    All text is compared by one SHA-256 digest and other values as they stand, so the rows move
    once to find their equals, not beside a second copy of themselves.
    """
    text = [f for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    real = [f for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    keys = {f"same_{f.name}": _meaning(f) for f in real}
    if text:
        keys["same_text"] = F.unhex(F.sha2(F.to_json(F.struct(*[_meaning(f).alias(f.name) for f in text])), 256))
    others = [f.name for f in df.schema.fields if f not in text + real]
    return df.select("*", *[k.alias(name) for name, k in keys.items()]).dropDuplicates([*others, *keys]).select(*df.columns)


def nonpositive_rows(df: DataFrame, cols: Sequence[str] = ("unit_price", "quantity")) -> DataFrame:
    """Rows where any named value is zero or less (NULL alone never qualifies)."""
    bad = F.lit(False)
    for c in cols:
        bad = bad | null_safe(F.col(c) <= 0)
    return df.where(bad)


def drop_nonpositive(df: DataFrame, cols: Sequence[str] = ("unit_price", "quantity")) -> DataFrame:
    """Remove rows with a value of zero or less in any named column; keep NULLs."""
    bad = F.lit(False)
    for c in cols:
        bad = bad | null_safe(F.col(c) <= 0)
    return df.where(~bad)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop the named columns that exist; a table without them is returned unchanged."""
    present = [c for c in cols if c in df.columns]
    return df.drop(*present) if present else df


def _imputation_stats(df: DataFrame, cols: Sequence[str], method: str) -> DataFrame:
    aggs = []
    for c in cols:
        aggs += [sample_skewness(c).alias(f"{c}__skew"), F.avg(F.col(c).cast("double")).alias(f"{c}__mean"),
                 F.count_if(F.col(c).isNull()).alias(f"{c}__nulls")]
    medians = quantile_row(df, {c: [0.5] for c in cols}, method).select(
        *[F.col(f"{c}__q0").alias(f"{c}__median") for c in cols])
    return attach(df.agg(*aggs), medians)


def _fill_value(c: str, integer: bool) -> Column:
    v = F.when(F.abs(F.col(f"{c}__skew")) > 1, F.col(f"{c}__median")).otherwise(F.col(f"{c}__mean"))
    return F.when(v >= 0, F.floor(v)).otherwise(F.ceil(v)).cast("double") if integer else v


def impute_by_skew(df: DataFrame, cols: Sequence[str] = ("unit_price", "quantity"),
                   integer_cols: Sequence[str] = ("quantity",), method: str = "exact") -> DataFrame:
    """Fill NULLs with the median when |sample skewness| > 1, else the mean.

    Integer columns get the fill value truncated toward zero.
    """
    stats = _imputation_stats(df, cols, method)
    joined = attach(df, stats)
    out = []
    for c in df.columns:
        if c in cols:
            fill = _fill_value(c, c in integer_cols).cast(df.schema[c].dataType)
            out.append(F.coalesce(F.col(c), fill).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def imputation_report(df: DataFrame, cols: Sequence[str] = ("unit_price", "quantity"),
                      integer_cols: Sequence[str] = ("quantity",), method: str = "exact") -> DataFrame:
    """Per column: skewness, method chosen, fill value and number of values filled."""
    stats = _imputation_stats(df, cols, method)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__skew").alias("skewness"),
                     F.when(F.abs(F.col(f"{c}__skew")) > 1, "median").otherwise("mean").alias("method"),
                     _fill_value(c, c in integer_cols).cast("double").alias("fill_value"),
                     F.col(f"{c}__nulls").alias("filled_count")) for c in cols]
    return stats.select(F.inline(F.array(*rows)))


def standardize_dates(df: DataFrame, cols: Sequence[str], formats: Sequence[str] = STAFF_DATE_FORMATS) -> DataFrame:
    """Text dates in mixed layouts become DATE; unreadable values become NULL."""
    return df.select(*[parse_date(c, formats).alias(c) if c in cols else F.col(c) for c in df.columns])


def date_parse_report(df: DataFrame, cols: Sequence[str], formats: Sequence[str] = STAFF_DATE_FORMATS) -> DataFrame:
    """Per column: values present before parsing that became NULL."""
    return df.agg(*[F.count_if(F.col(c).isNotNull() & parse_date(c, formats).isNull()).alias(c) for c in cols]) \
        .select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nullified"))
                                   for c in cols])))


def standardize_codes(df: DataFrame, col: str, width: int | None = 5) -> DataFrame:
    """Trim a code, drop a trailing '.0' and left-pad short values with zeros (never cut)."""
    fixed = F.regexp_replace(strip_ws(F.col(col).cast("string")), r"\.0$", "")
    if width:
        fixed = lpad_short(fixed, width)
    return df.select(*[fixed.alias(c) if c == col else F.col(c) for c in df.columns])


def coerce_numeric(df: DataFrame, cols: Sequence[str], drop: bool = False,
                   pattern: str = NUMBER_PATTERN) -> DataFrame:
    """Trimmed text that is a decimal number (optional exponent) becomes a double;
    anything else NULL. With ``drop`` rows with a NULL result are removed."""
    out = df.select(*[text_number(c, pattern).alias(c) if c in cols else F.col(c) for c in df.columns])
    return out.dropna(subset=list(cols)) if drop else out


def nullify_out_of_range(df: DataFrame, col: str, lo: float | None = 0.0, hi: float | None = 1.0,
                         lo_inclusive: bool = True, hi_inclusive: bool = True) -> DataFrame:
    """Values outside [lo, hi] (bounds optional, open or closed) become NULL."""
    x = F.col(col)
    ok = F.lit(True)
    if lo is not None:
        ok = ok & ((x >= lo) if lo_inclusive else (x > lo))
    if hi is not None:
        ok = ok & ((x <= hi) if hi_inclusive else (x < hi))
    return df.select(*[F.when(ok, x).alias(c) if c == col else F.col(c) for c in df.columns])


def repair_negatives(df: DataFrame, zero: Sequence[str] = (), absolute: Sequence[str] = ()) -> DataFrame:
    """Negative values in ``zero`` columns become 0; in ``absolute`` columns their
    absolute value. NULL stays NULL."""
    def fix(c: str) -> Column:
        x = F.col(c)
        if c in zero:
            return F.when(x < 0, F.lit(0).cast(df.schema[c].dataType)).otherwise(x)
        return F.abs(x)
    return df.select(*[fix(c).alias(c) if c in zero or c in absolute else F.col(c) for c in df.columns])


def repair_date_order(df: DataFrame, start: str = "order_date",
                      later: Sequence[str] = ("shipped_date", "required_date")) -> DataFrame:
    """Dates earlier than ``start`` become NULL; rows are kept."""
    return df.select(*[F.when(F.col(c) < F.col(start), F.lit(None)).otherwise(F.col(c)).alias(c)
                       if c in later else F.col(c) for c in df.columns])


def date_repair_report(df: DataFrame, start: str = "order_date",
                       later: Sequence[str] = ("shipped_date", "required_date")) -> DataFrame:
    return df.agg(*[F.count_if(F.col(c) < F.col(start)).alias(c) for c in later]).select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nullified")) for c in later])))


def drop_orphans(child: DataFrame, parent: DataFrame, on: str, parent_on: str | None = None) -> DataFrame:
    """Child rows whose key matches some parent key (semi join: a child row is
    kept once however many parents match; NULL keys never match)."""
    keys = parent.select(F.col(parent_on or on).alias("__pk")).where(F.col("__pk").isNotNull())
    return child.join(keys, F.col(on) == F.col("__pk"), "left_semi")


_S, _N = sqltext.strip, sqltext.nullify
ACCOUNT_COLUMNS = ("customer_code", "company_name", "contact_name", "contact_title", "address", "city", "region",
                    "postal_code", "country", "phone", "fax")
SUPPLIER_COLUMNS = ("supplier_id", "company_name", "contact_name", "contact_title", "address", "city", "region",
                     "postal_code", "country", "phone", "fax", "home_page")

NULLIFY_TOKENS_SQL = "SELECT " + ", ".join(f"{_N(c)} AS {c}" for c in ACCOUNT_COLUMNS) + " FROM customer_accounts"

_LOOKUP_SQL = "CASE " + " ".join(f"WHEN {_S('category_name')} = '{k}' THEN '{v}'"
                                 for k, v in {"Preserves": "Jams and spreads", "Spices": "Spices and salts",
                                              "Bakery": "Baked goods"}.items()) + " END"
FILL_CATEGORY_DESCRIPTIONS_SQL = f"""
SELECT category_id, category_name, coalesce(description, {_LOOKUP_SQL}) AS description,
       description IS NULL AND ({_LOOKUP_SQL}) IS NOT NULL AS filled
FROM product_categories
"""

FILL_CONSTANTS_SQL = "SELECT " + ", ".join(
    f"coalesce({_N(c)}, 'Unknown') AS {c}" if c == "region" else
    f"coalesce({_N(c)}, 'No Fax') AS {c}" if c == "fax" else f"{_N(c)} AS {c}"
    for c in ACCOUNT_COLUMNS) + " FROM customer_accounts"

FILL_PLACEHOLDERS_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {_S(c)} IS NULL OR {_S(c)} IN ('', 'nan', 'Nan', 'None', '<na>') THEN 'Unknown' ELSE {_S(c)} END AS {c}"
    if c in ("contact_name", "contact_title", "city", "region") else c
    for c in SUPPLIER_COLUMNS) + " FROM supplier_firms"


def title_sql(col: str) -> str:
    spaced = f"regexp_replace({_S(col)}, '{sqltext.WS}+', ' ', 'g')"
    titled = (f"array_to_string(list_transform(regexp_extract_all({spaced}, '(\\pL+|[^\\pL]+)'), "
              f"lambda r: upper(r[1]) || lower(r[2:])), '')")
    return f"CASE WHEN {titled} IN ('', 'Nan', 'None', '<Na>') THEN NULL ELSE {titled} END"


NORMALIZE_TEXT_SQL = "SELECT " + ", ".join(
    c if c == "customer_code" else f"{title_sql(c)} AS {c}" for c in ACCOUNT_COLUMNS) + " FROM customer_accounts"

DEDUPE_CUSTOMERS_SQL = f"SELECT DISTINCT * FROM ({NORMALIZE_TEXT_SQL})"



def _meaning_sql(f: T.StructField) -> str:
    if f.dataType.typeName() == "double":
        return f"CASE WHEN NOT isnan({f.name}) THEN {f.name} END"
    if f.dataType.typeName() != "string" or f.name in COMPARED_AS_STORED:
        return f.name
    known = f"({_N(f.name)})"
    return f"lower({_S(known) if f.name in COMPARED_TRIMMED else title_sql(known)})"


DEDUPLICATE_DATASET_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, count(*) AS rows_before, count(*) - (SELECT count(*) FROM (
        SELECT DISTINCT {", ".join(f"{_meaning_sql(f)} AS {f.name}" for f in SCHEMAS[t].fields)} FROM {t})) AS rows_removed,
    (SELECT count(*) FROM (SELECT DISTINCT {", ".join(f"{_meaning_sql(f)} AS {f.name}" for f in SCHEMAS[t].fields)} FROM {t}))
        AS rows_after FROM {t}""" for t in SALES_TABLES)

DROP_NONPOSITIVE_LINES_SQL = """
SELECT * FROM order_lines WHERE NOT coalesce(unit_price <= 0, false) AND NOT coalesce(quantity <= 0, false)
"""

DROP_IMAGE_COLUMNS_SQL = "SELECT category_id, category_name, description FROM product_categories"

IMPUTE_BY_SKEW_SQL = f"""
WITH base AS ({DROP_NONPOSITIVE_LINES_SQL}),
s AS (SELECT CASE WHEN abs(skewness(unit_price)) > 1 THEN quantile_cont(unit_price, 0.5) ELSE avg(unit_price) END AS fp,
             CASE WHEN abs(skewness(quantity)) > 1 THEN quantile_cont(quantity, 0.5) ELSE avg(quantity) END AS fq
      FROM base)
SELECT order_id, product_id, coalesce(unit_price, fp) AS unit_price,
       coalesce(quantity, CAST(trunc(fq) AS INTEGER)) AS quantity, discount
FROM base, s
"""


def staff_date_sql(col: str) -> str:
    x = _S(col)
    fmts = ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%Y/%m/%d", "%m/%d/%Y", "%d/%m/%Y", "%d.%m.%Y", "%d %b %Y")
    return "CAST(coalesce(" + ", ".join(f"try_strptime({x}, '{f}')" for f in fmts) + f") AS DATE) AS {col}"


STANDARDIZE_STAFF_DATES_SQL = f"""
SELECT employee_id, last_name, first_name, title, title_of_courtesy, {staff_date_sql('birth_date')},
       {staff_date_sql('hire_date')}, address, city, region, postal_code, country, home_phone, extension, notes,
       reports_to, photo_path
FROM staff
"""

STANDARDIZE_TERRITORY_CODES_SQL = f"""
WITH t AS (SELECT regexp_replace({_S('territory_id')}, '\\.0$', '') AS code, territory_description, region_id
           FROM sales_territories)
SELECT CASE WHEN length(code) < 5 THEN lpad(code, 5, '0') ELSE code END AS territory_id, territory_description,
       region_id
FROM t
"""

_NUM = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
COERCE_INTAKE_NUMBERS_SQL = f"""
SELECT product_serial,
       CASE WHEN regexp_matches({_S('unit_quantity')}, '{_NUM}') THEN CAST({_S('unit_quantity')} AS DOUBLE) END
       AS unit_quantity,
       CASE WHEN regexp_matches({_S('unit_price')}, '{_NUM}') THEN CAST({_S('unit_price')} AS DOUBLE) END AS unit_price
FROM intake_sheet
"""

NULLIFY_OUT_OF_RANGE_SQL = """
SELECT order_id, product_id, unit_price, quantity, CASE WHEN discount BETWEEN 0 AND 1 THEN discount END AS discount
FROM order_lines
"""

REPAIR_NEGATIVES_SQL = """
SELECT product_id, product_name, supplier_id, category_id, quantity_per_unit, unit_price,
       CASE WHEN units_in_stock < 0 THEN 0 ELSE units_in_stock END AS units_in_stock,
       CASE WHEN units_on_order < 0 THEN 0 ELSE units_on_order END AS units_on_order,
       CASE WHEN reorder_level < 0 THEN 0 ELSE reorder_level END AS reorder_level, discontinued
FROM catalog_products
"""

REPAIR_DATE_ORDER_SQL = """
SELECT order_id, customer_code, employee_id, order_date,
       CASE WHEN required_date < order_date THEN NULL ELSE required_date END AS required_date,
       CASE WHEN shipped_date < order_date THEN NULL ELSE shipped_date END AS shipped_date,
       ship_via, freight, ship_name, ship_address, ship_city, ship_region, ship_postal_code, ship_country, entered_at
FROM customer_orders
"""

DROP_ORPHAN_LINES_SQL = """
SELECT * FROM order_lines l WHERE EXISTS (SELECT 1 FROM customer_orders o WHERE o.order_id = l.order_id)
"""


def _fill_report_sql() -> str:
    parts = []
    for table, cols in DEFAULT_FILLS.items():
        for c in cols:
            text = isinstance(SCHEMAS[table][c].dataType, T.StringType)
            miss = sqltext.missing(c) if text else f"{c} IS NULL"
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                         f"count(*) FILTER (WHERE {miss}) AS missing_before, count(*) FILTER (WHERE false) "
                         f"AS missing_after, count(*) FILTER (WHERE {miss}) AS filled FROM {table}")
    body = "\nUNION ALL\n".join(parts)
    return (f"WITH r AS ({body})\nSELECT * FROM r\nUNION ALL\nSELECT 'TOTAL', NULL, "
            f"CAST(sum(missing_before) AS BIGINT), CAST(sum(missing_after) AS BIGINT), "
            f"CAST(sum(filled) AS BIGINT) FROM r")


FILL_REPORT_SQL = _fill_report_sql()

DATE_REPAIR_REPORT_SQL = """
SELECT 'shipped_date' AS column_name, count(*) FILTER (WHERE shipped_date < order_date) AS nullified
FROM customer_orders
UNION ALL
SELECT 'required_date', count(*) FILTER (WHERE required_date < order_date) FROM customer_orders
"""

REMOVED_NONPOSITIVE_LINES_SQL = """
SELECT * FROM order_lines WHERE coalesce(unit_price <= 0, false) OR coalesce(quantity <= 0, false)
"""
