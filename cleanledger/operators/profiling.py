"""Profiling: missing values, inferred types, identifier health, distribution shape.

Each table is profiled in one aggregate over all its columns; the wide
result row is turned into long (table, column) rows with ``inline``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import sqltext
from ..functions.columns import (
    DEFAULT_READER_TOKENS, INTEGER_PATTERN, LOOSE_NUMBER_PATTERN, MISSING_TOKENS, is_missing_text,
    round_half_away, strip_ws,
)
from ..functions.stats import attach, sample_excess_kurtosis, sample_skewness
from ..sources.tables import ALL_TABLES, SALES_TABLES, SCHEMAS


def type_name(dt: T.DataType) -> str:
    """Lower-case SQL name of a declared type."""
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    return dt.simpleString()


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _missing(f: T.StructField, tokens: Sequence[str] = MISSING_TOKENS):
    c = F.col(f.name)
    return is_missing_text(c, tokens) if isinstance(f.dataType, T.StringType) else c.isNull()


def missing_counts(dataset: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, column_name, row_count, missing_count, data_type for every column."""
    parts = []
    for name, df in dataset.items():
        fields = df.schema.fields
        flags = df.select(*[_missing(f).alias(f"__m{i}") for i, f in enumerate(fields)])
        a = flags.agg(F.count(F.lit(1)).alias("__rows"),
                      *[F.count_if(F.col(f"__m{i}")).alias(f"__m{i}") for i in range(len(fields))])
        rows = [F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                         F.col("__rows").alias("row_count"), F.col(f"__m{i}").alias("missing_count"),
                         F.lit(type_name(f.dataType)).alias("data_type")) for i, f in enumerate(fields)]
        parts.append(a.select(F.inline(F.array(*rows))))
    return _union(parts)


def _pct():
    return F.when(F.col("row_count") == 0, F.lit(0.0)).otherwise(
        100.0 * F.col("missing_count") / F.col("row_count"))


def missing_profile(dataset: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, missing cells, missing and available percent (2 places) and type per column."""
    m = missing_counts(dataset)
    return m.select("table_name", "column_name", "row_count", "missing_count",
                    round_half_away(_pct(), 2).alias("missing_pct"),
                    round_half_away(100.0 - _pct(), 2).alias("available_pct"), "data_type")


def completeness_bands(dataset: Mapping[str, DataFrame]) -> DataFrame:
    """High / Medium / Low bands of the unrounded missing and available shares."""
    m = missing_counts(dataset).withColumn("__p", _pct())
    miss = F.when(F.col("__p") > 30, "High").when(F.col("__p") > 10, "Medium").otherwise("Low")
    avail = F.when(100 - F.col("__p") > 90, "High").when(100 - F.col("__p") > 70, "Medium").otherwise("Low")
    return m.select("table_name", "column_name", round_half_away("__p", 2).alias("missing_pct"),
                    miss.alias("missing_band"), avail.alias("available_band"))


def profile_summary(dataset: Mapping[str, DataFrame]) -> DataFrame:
    m = missing_counts(dataset)
    return m.agg(F.count(F.lit(1)).alias("column_count"), F.countDistinct("table_name").alias("table_count"),
                 F.count_if(F.col("missing_count") == 0).alias("complete_columns"),
                 F.count_if(F.col("missing_count") > 0).alias("gap_columns"))


def high_missing_columns(dataset: Mapping[str, DataFrame], limit_pct: float = 30.0) -> DataFrame:
    """Columns whose unrounded missing percent is strictly above the limit; empty tables skipped."""
    m = missing_counts(dataset).where(F.col("row_count") > 0).withColumn("__p", _pct())
    return m.where(F.col("__p") > limit_pct).select(
        "table_name", "column_name", "missing_count", round_half_away("__p", 2).alias("missing_pct"))


def missing_audit(dataset: Mapping[str, DataFrame], tokens: Sequence[str] = DEFAULT_READER_TOKENS) -> DataFrame:
    """Missing cells per column, per table and overall, counting only exact ``tokens``
    (white-space-only text is not missing here)."""
    parts = []
    for name, df in dataset.items():
        fields = df.schema.fields
        def miss(f):
            c = F.col(f.name)
            return (c.isNull() | c.isin(*tokens)) if isinstance(f.dataType, T.StringType) else c.isNull()
        a = df.agg(*[F.count_if(miss(f)).alias(f"__m{i}") for i, f in enumerate(fields)])
        rows = [F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                         F.col(f"__m{i}").alias("missing_cells")) for i, f in enumerate(fields)]
        parts.append(a.select(F.inline(F.array(*rows))))
    cols = _union(parts)
    rolled = cols.rollup("table_name", "column_name").agg(
        F.sum("missing_cells").alias("missing_cells"), F.grouping_id().alias("__g"))
    level = F.when(F.col("__g") == 0, "column").when(F.col("__g") == 1, "table").otherwise("overall")
    return rolled.where(F.col("__g").isin(0, 1, 3)).select(
        level.alias("level"), "table_name", "column_name", F.col("missing_cells").cast("bigint").alias("missing_cells"))


BOOLEAN_WORDS = ("true", "false")


def infer_column_types(dataset: Mapping[str, DataFrame], tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """The narrowest type the values of each text column support, and each table's column count.

    Over trimmed values that are not missing: bigint if all are 64-bit integer
    literals, else double if all are numbers, else boolean if all are
    true/false in any case, else string. No values at all gives double.
    Non-text columns keep their declared type.

    Each value is trimmed once in a projection; the aggregate then only
    counts boolean columns, which keeps the generated code small.
    """
    parts = []
    for name, df in dataset.items():
        fields = df.schema.fields
        text = [(i, f) for i, f in enumerate(fields) if isinstance(f.dataType, T.StringType)]
        trimmed = df.select(*[F.when(~is_missing_text(f.name, tokens), strip_ws(f.name)).alias(f"__v{i}")
                              for i, f in text])
        flags = trimmed.select(*[x for i, _ in text for x in (
            F.col(f"__v{i}").isNotNull().alias(f"__n{i}"),
            (F.col(f"__v{i}").rlike(INTEGER_PATTERN) & F.col(f"__v{i}").try_cast("bigint").isNotNull())
            .alias(f"__i{i}"),
            F.col(f"__v{i}").rlike(LOOSE_NUMBER_PATTERN).alias(f"__d{i}"),
            F.lower(F.col(f"__v{i}")).isin(*BOOLEAN_WORDS).alias(f"__b{i}"))])
        aggs = [F.count_if(F.col(f"__{k}{i}")).alias(f"__{k}{i}") for i, _ in text for k in "nidb"]
        a = flags.agg(*aggs) if aggs else df.sparkSession.range(1)
        rows = []
        for i, f in enumerate(fields):
            if isinstance(f.dataType, T.StringType):
                n = F.col(f"__n{i}")
                t = (F.when(n == 0, "double").when(F.col(f"__i{i}") == n, "bigint")
                     .when(F.col(f"__d{i}") == n, "double").when(F.col(f"__b{i}") == n, "boolean")
                     .otherwise("string"))
            else:
                t = F.lit(type_name(f.dataType))
            rows.append(F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                                 t.alias("inferred_type"), F.lit(len(fields)).alias("column_count")))
        parts.append(a.select(F.inline(F.array(*rows))))
    return _union(parts)


def text_columns(dataset: Mapping[str, DataFrame]) -> DataFrame:
    """Columns whose values are neither numeric nor boolean: where text cleaning applies."""
    return infer_column_types(dataset).where(F.col("inferred_type") == "string").select("table_name", "column_name")


def id_audit(dataset: Mapping[str, DataFrame], suffix: str = "_id",
             text_ids: Sequence[str] = ("customer_code",), tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """For each identifier column: missing and non-numeric counts, PASS or FAIL, plus an ALL row."""
    parts = []
    for name, df in dataset.items():
        cols = [f for f in df.schema.fields if f.name.endswith(suffix) or f.name in text_ids]
        if not cols:
            continue
        aggs = []
        for i, f in enumerate(cols):
            c = F.col(f.name)
            miss = _missing(f, tokens)
            if isinstance(f.dataType, T.StringType) and f.name not in text_ids:
                nonnum = F.count_if(~miss & ~strip_ws(c).rlike(LOOSE_NUMBER_PATTERN))
            else:
                nonnum = F.lit(0).cast("bigint")
            aggs += [F.count_if(miss).alias(f"__n{i}"), nonnum.alias(f"__x{i}")]
        a = df.agg(*aggs)
        rows = [F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                         F.col(f"__n{i}").alias("null_count"), F.col(f"__x{i}").alias("non_numeric_count"))
                for i, f in enumerate(cols)]
        parts.append(a.select(F.inline(F.array(*rows))))
    per = _union(parts)
    status = F.when((F.col("null_count") == 0) & (F.col("non_numeric_count") == 0), "PASS").otherwise("FAIL")
    per = per.withColumn("status", status)
    total = per.agg(F.lit("ALL").alias("table_name"), F.lit(None).cast("string").alias("column_name"),
                    F.sum("null_count").alias("null_count"), F.sum("non_numeric_count").alias("non_numeric_count"),
                    F.when(F.count_if(F.col("status") == "FAIL") == 0, "PASS").otherwise("FAIL").alias("status"))
    return per.unionByName(total)


def distribution_shape(df: DataFrame, cols: Sequence[str] = ("unit_price", "quantity")) -> DataFrame:
    """Sample skewness and excess kurtosis before and after min-max scaling;
    'preserved' compares the skewness values rounded to 4 places."""
    mm = df.agg(*[x for c in cols for x in (F.min(F.col(c).cast("double")).alias(f"__{c}_mn"),
                                           F.max(F.col(c).cast("double")).alias(f"__{c}_mx"))])
    j = attach(df.select(*cols), mm)
    scaled = {c: F.try_divide(F.col(c).cast("double") - F.col(f"__{c}_mn"),
                              F.col(f"__{c}_mx") - F.col(f"__{c}_mn")) for c in cols}
    a = j.agg(*[x for c in cols for x in (
        sample_skewness(c).alias(f"{c}__sb"), sample_skewness(scaled[c]).alias(f"{c}__sa"),
        sample_excess_kurtosis(c).alias(f"{c}__kb"), sample_excess_kurtosis(scaled[c]).alias(f"{c}__ka"))])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__sb").alias("skew_before"),
                     F.col(f"{c}__sa").alias("skew_after"), F.col(f"{c}__kb").alias("kurt_before"),
                     F.col(f"{c}__ka").alias("kurt_after"),
                     F.coalesce(round_half_away(F.col(f"{c}__sb"), 4) == round_half_away(F.col(f"{c}__sa"), 4),
                                F.lit(False)).alias("preserved")) for c in cols]
    return a.select(F.inline(F.array(*rows)))


def _col_missing_sql(f: T.StructField) -> str:
    return sqltext.missing(f.name) if isinstance(f.dataType, T.StringType) else f"{f.name} IS NULL"


def _missing_counts_sql(tables) -> str:
    parts = []
    for name in tables:
        for f in SCHEMAS[name].fields:
            parts.append(f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count, "
                         f"count(*) FILTER (WHERE {_col_missing_sql(f)}) AS missing_count, "
                         f"'{type_name(f.dataType)}' AS data_type FROM {name}")
    return "(" + "\nUNION ALL\n".join(parts) + ")"


_PCT = "CASE WHEN row_count = 0 THEN 0.0 ELSE CAST(100.0 AS DOUBLE) * missing_count / row_count END"
_COUNTS_ALL = _missing_counts_sql(ALL_TABLES)

MISSING_PROFILE_SQL = f"""
SELECT table_name, column_name, row_count, missing_count, round({_PCT}, 2) AS missing_pct,
       round(100 - ({_PCT}), 2) AS available_pct, data_type FROM {_COUNTS_ALL}
"""

COMPLETENESS_BANDS_SQL = f"""
SELECT table_name, column_name, round(p, 2) AS missing_pct,
       CASE WHEN p > 30 THEN 'High' WHEN p > 10 THEN 'Medium' ELSE 'Low' END AS missing_band,
       CASE WHEN 100 - p > 90 THEN 'High' WHEN 100 - p > 70 THEN 'Medium' ELSE 'Low' END AS available_band
FROM (SELECT *, {_PCT} AS p FROM {_COUNTS_ALL})
"""

PROFILE_SUMMARY_SQL = f"""
SELECT count(*) AS column_count, count(DISTINCT table_name) AS table_count,
       count(*) FILTER (WHERE missing_count = 0) AS complete_columns,
       count(*) FILTER (WHERE missing_count > 0) AS gap_columns
FROM {_COUNTS_ALL}
"""

HIGH_MISSING_COLUMNS_SQL = f"""
SELECT table_name, column_name, missing_count, round(p, 2) AS missing_pct
FROM (SELECT *, {_PCT} AS p FROM {_COUNTS_ALL}) WHERE row_count > 0 AND p > 30
"""


def _audit_sql() -> str:
    parts = []
    for name in ALL_TABLES:
        for f in SCHEMAS[name].fields:
            cond = (f"{f.name} IS NULL OR {f.name} IN ({sqltext.quoted(DEFAULT_READER_TOKENS)})"
                    if isinstance(f.dataType, T.StringType) else f"{f.name} IS NULL")
            parts.append(f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, "
                         f"count(*) FILTER (WHERE {cond}) AS missing_cells FROM {name}")
    return "(" + "\nUNION ALL\n".join(parts) + ")"


MISSING_AUDIT_SQL = f"""
WITH c AS {_audit_sql()}
SELECT 'column' AS level, table_name, column_name, missing_cells FROM c
UNION ALL
SELECT 'table', table_name, NULL, CAST(sum(missing_cells) AS BIGINT) FROM c GROUP BY table_name
UNION ALL
SELECT 'overall', NULL, NULL, CAST(sum(missing_cells) AS BIGINT) FROM c
"""


def _infer_sql() -> str:
    parts = []
    for name in ALL_TABLES:
        fields = SCHEMAS[name].fields
        for f in fields:
            if isinstance(f.dataType, T.StringType):
                v = f"CASE WHEN {sqltext.missing(f.name)} THEN NULL ELSE {sqltext.strip(f.name)} END"
                typ = (f"(SELECT CASE WHEN n = 0 THEN 'double' WHEN i = n THEN 'bigint' WHEN d = n THEN 'double' "
                       f"WHEN b = n THEN 'boolean' ELSE 'string' END FROM (SELECT count(v) AS n, "
                       f"count(*) FILTER (WHERE regexp_matches(v, '{INTEGER_PATTERN}') "
                       f"AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS i, "
                       f"count(*) FILTER (WHERE regexp_matches(v, '{LOOSE_NUMBER_PATTERN}')) AS d, "
                       f"count(*) FILTER (WHERE lower(v) IN ('true', 'false')) AS b "
                       f"FROM (SELECT {v} AS v FROM {name})))")
            else:
                typ = f"'{type_name(f.dataType)}'"
            parts.append(f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, {typ} AS inferred_type, "
                         f"{len(fields)} AS column_count")
    return "\nUNION ALL\n".join(parts)


INFER_COLUMN_TYPES_SQL = _infer_sql()

TEXT_COLUMNS_SQL = f"SELECT table_name, column_name FROM ({INFER_COLUMN_TYPES_SQL}) WHERE inferred_type = 'string'"


def _id_audit_sql() -> str:
    parts = []
    for name in SALES_TABLES:
        for f in SCHEMAS[name].fields:
            if not (f.name.endswith("_id") or f.name == "customer_code"):
                continue
            if isinstance(f.dataType, T.StringType) and f.name != "customer_code":
                nonnum = (f"count(*) FILTER (WHERE NOT {sqltext.missing(f.name)} AND NOT "
                          f"regexp_matches({sqltext.strip(f.name)}, '{LOOSE_NUMBER_PATTERN}'))")
            else:
                nonnum = "CAST(0 AS BIGINT)"
            parts.append(f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, "
                         f"count(*) FILTER (WHERE {_col_missing_sql(f)}) AS null_count, {nonnum} AS non_numeric_count "
                         f"FROM {name}")
    return "\nUNION ALL\n".join(parts)


ID_AUDIT_SQL = f"""
WITH a AS ({_id_audit_sql()})
SELECT *, CASE WHEN null_count = 0 AND non_numeric_count = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM a
UNION ALL
SELECT 'ALL', NULL, CAST(sum(null_count) AS BIGINT), CAST(sum(non_numeric_count) AS BIGINT),
       CASE WHEN sum(null_count) = 0 AND sum(non_numeric_count) = 0 THEN 'PASS' ELSE 'FAIL' END FROM a
"""


def _shape_part(col: str) -> str:
    x = f"CAST({col} AS DOUBLE)"
    s = f"(({x} - m.mn) / NULLIF(m.mx - m.mn, 0))"
    return f"""SELECT '{col}' AS column_name, skewness({x}) AS skew_before, skewness({s}) AS skew_after,
        kurtosis({x}) AS kurt_before, kurtosis({s}) AS kurt_after,
        coalesce(round(skewness({x}), 4) = round(skewness({s}), 4), false) AS preserved
    FROM order_lines, (SELECT min({x}) AS mn, max({x}) AS mx FROM order_lines) m"""


DISTRIBUTION_SHAPE_SQL = "\nUNION ALL\n".join(_shape_part(c) for c in ("unit_price", "quantity"))
