"""Declared schemas of the raw sales tables and the readers that apply them.

Every table is read with its declared schema (never inferred), so a column's
type is the same on every run and at every scale.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ..functions.columns import MISSING_TOKENS, nullify_text

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def _text(*names: str) -> list[tuple[str, T.DataType]]:
    return [(n, _S) for n in names]


SCHEMAS: dict[str, T.StructType] = {
    "order_lines": _schema(("order_id", _L), ("product_id", _L), ("unit_price", _D),
                           ("quantity", _I), ("discount", _D)),
    "customer_orders": _schema(
        ("order_id", _L), ("customer_code", _S), ("employee_id", _L), ("order_date", T.DateType()),
        ("required_date", T.DateType()), ("shipped_date", T.DateType()), ("ship_via", _L),
        ("freight", _D), *_text("ship_name", "ship_address", "ship_city", "ship_region",
                                "ship_postal_code", "ship_country"),
        ("entered_at", T.TimestampNTZType())),
    "customer_accounts": _schema(*_text("customer_code", "company_name", "contact_name", "contact_title",
                                        "address", "city", "region", "postal_code", "country",
                                        "phone", "fax")),
    "catalog_products": _schema(
        ("product_id", _L), ("product_name", _S), ("supplier_id", _L), ("category_id", _L),
        ("quantity_per_unit", _S), ("unit_price", _D), ("units_in_stock", _I),
        ("units_on_order", _I), ("reorder_level", _I), ("discontinued", _I)),
    "product_categories": _schema(("category_id", _L), ("category_name", _S), ("description", _S),
                                  ("picture", T.BinaryType())),
    "supplier_firms": _schema(("supplier_id", _L), *_text(
        "company_name", "contact_name", "contact_title", "address", "city", "region",
        "postal_code", "country", "phone", "fax", "home_page")),
    "staff": _schema(("employee_id", _L), *_text(
        "last_name", "first_name", "title", "title_of_courtesy", "birth_date", "hire_date",
        "address", "city", "region", "postal_code", "country", "home_phone", "extension", "notes"),
        ("reports_to", _L), ("photo_path", _S), ("photo", T.BinaryType())),
    "carriers": _schema(("shipper_id", _L), ("company_name", _S), ("phone", _S)),
    "territory_regions": _schema(("region_id", _L), ("region_description", _S)),
    "sales_territories": _schema(("territory_id", _S), ("territory_description", _S), ("region_id", _L)),
    "staff_territories": _schema(("employee_id", _L), ("territory_id", _S)),
    "intake_sheet": _schema(*_text("product_serial", "product_name", "category", "warehouse_row_code",
                                   "production_date", "delivery_date", "unit_quantity", "unit_price",
                                   "quality_approval")),
}

# The eleven relational tables of the sales dataset (the intake sheet is separate).
SALES_TABLES = tuple(n for n in SCHEMAS if n != "intake_sheet")
ALL_TABLES = tuple(SCHEMAS)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema; raises if the file is absent."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def try_read_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    try:
        return read_table(spark, root, name)
    except AnalysisException:
        return None


def load_dataset(spark: SparkSession, root: str, names: Iterable[str] = SALES_TABLES) -> dict[str, DataFrame]:
    """Named tables of a folder; absent files are left out of the result."""
    out = {}
    for n in names:
        df = try_read_table(spark, root, n)
        if df is not None:
            out[n] = df
    return out


def nullify_tokens(df: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Blank text cells and missing-value tokens become NULL; other columns unchanged."""
    return df.select(*[
        nullify_text(F.col(f.name), tokens).alias(f.name) if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in df.schema.fields
    ])


# Text read as a date or time starts with a whole date; casts alone would also take '2019'.
WHOLE_DATE = r"^\s*[0-9]{4,}-[0-9]{1,2}-[0-9]{1,2}"


def _typed_text(c: Column, to: T.DataType) -> Column:
    """Text as a value of the declared type; NULL where it can't be read as one.

    Integers are read through a decimal, so '6.0' is 6, but '6.5' is no integer. NaN is missing."""
    if isinstance(to, (T.IntegerType, T.LongType)):
        n = F.trim(c).try_cast("decimal(38,10)")
        return F.when(n == F.floor(n), n.try_cast(to))
    if isinstance(to, (T.DateType, T.TimestampNTZType, T.TimestampType)):
        return F.when(c.rlike(WHOLE_DATE), c.try_cast(to))
    if isinstance(to, T.DoubleType):
        return F.nanvl(c.try_cast(to), F.lit(None).cast(to))
    return c.try_cast(to)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The declared columns in their declared types. Unreadable values become NULL, and so do
    columns that ``df`` lacks."""
    cols = []
    for f in schema.fields:
        if f.name not in df.columns:
            c = F.lit(None).cast(f.dataType)
        elif isinstance(df.schema[f.name].dataType, T.StringType):
            c = _typed_text(F.col(f"`{f.name}`"), f.dataType)
        else:
            c = F.col(f"`{f.name}`").try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def broken_line_files(spark: SparkSession, path: str) -> list[str]:
    """The files under ``path`` in which a quoted cell holds a line break.

    Quotes inside cells are doubled, so a whole record has an even number of quotes, and a
    line with an odd number starts or ends a cell that goes on over the line's end.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"))
    # The column gives paths as URIs, in which a blank is %20.
    return [unquote(r.file) for r in lines.where(quotes % 2 == 1).select("file").distinct().collect()]


def read_csv(spark: SparkSession, path: str, schema: T.StructType, tokens=MISSING_TOKENS) -> DataFrame:
    """A headed UTF-8 CSV file, or a folder of them, in the declared column types.

    Cells may be quoted, with inner quotes doubled, and may hold line breaks; a byte-order mark
    is skipped. Missing tokens and cells that can't be read as their type become NULL, columns
    are found by name in the header, and a file with only a header gives no rows.

    Files are first searched for cells with line breaks. Only those that have some are read by
    one task each; all others are split, however large they are.
    """
    def read(paths: str | list[str], multi_line: bool) -> DataFrame:
        raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
               .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(paths))
        return conform_schema(nullify_tokens(raw, tokens), schema)

    broken = broken_line_files(spark, path)
    if not broken:
        return read(path, False)
    names = spark.read.format("binaryFile").load(path).select("path")
    whole = [r.path for r in names.collect() if r.path not in set(broken)]
    return read(broken, True).unionByName(read(whole, False)) if whole else read(broken, True)


def load_csv_dataset(spark: SparkSession, folder: str, names: Iterable[str] = ALL_TABLES) -> dict[str, DataFrame]:
    """The named tables of a folder of delivered CSV files (``name.csv``, a file or a folder of
    parts) in their declared types. Binary columns are not delivered and left out."""
    return {n: read_csv(spark, os.path.join(folder, f"{n}.csv"), text_schema(n)) for n in names}


def text_schema(name: str) -> T.StructType:
    """The declared columns of a table that text files can hold."""
    return T.StructType([f for f in SCHEMAS[name].fields if not isinstance(f.dataType, T.BinaryType)])


def load_raw_dataset(spark: SparkSession, root: str, names: Iterable[str] = ALL_TABLES,
                     tokens=MISSING_TOKENS) -> tuple[dict[str, DataFrame], DataFrame]:
    """Read every named table with its schema, null out missing tokens, and
    return the tables plus a manifest (table_name, row_count, column_count).

    An absent table gives a manifest row with NULL counts instead of failing.
    """
    names = list(names)
    tables = {n: nullify_tokens(df, tokens) for n, df in load_dataset(spark, root, names).items()}
    parts = []
    for n in names:
        if n in tables:
            parts.append(tables[n].agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(n).alias("table_name"), "row_count",
                                 F.lit(len(tables[n].columns)).cast("int").alias("column_count")))
        else:
            parts.append(spark.range(1).select(F.lit(n).alias("table_name"),
                                               F.lit(None).cast("bigint").alias("row_count"),
                                               F.lit(None).cast("int").alias("column_count")))
    manifest = parts[0]
    for p in parts[1:]:
        manifest = manifest.unionByName(p)
    return tables, manifest


def dataset_of(spark: SparkSession, root: str, names: Iterable[str]) -> Mapping[str, DataFrame]:
    """Tables that must all exist (raises on an absent one)."""
    return {n: read_table(spark, root, n) for n in names}


LOAD_RAW_DATASET_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count, {len(SCHEMAS[n].fields)} AS column_count FROM {n}"
    for n in ALL_TABLES)

EXPORT_CLEANED_CSV_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in SALES_TABLES)
