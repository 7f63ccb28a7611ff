"""Outlier detection, treatment and flagging.

Statistics ignore NULLs; quantiles interpolate linearly at p x (n - 1) and
deviations are sample deviations; NaN counts as missing. Work is grouped per
table, so the number of scans does not follow the number of columns examined.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import sqltext, stats
from ..functions.columns import round_half_away
from ..functions.stats import attach

# The columns examined for outliers, as (table, column).
TARGETS: tuple[tuple[str, str], ...] = (
    ("order_lines", "unit_price"), ("order_lines", "quantity"), ("order_lines", "discount"),
    ("customer_orders", "freight"),
    ("catalog_products", "units_in_stock"), ("catalog_products", "units_on_order"),
    ("catalog_products", "reorder_level"),
    ("customer_features", "total_orders"), ("customer_features", "total_spend"),
)

# The columns flagged in place (units on order is examined but not flagged).
FLAG_TARGETS: tuple[tuple[str, str], ...] = tuple(t for t in TARGETS if t[1] != "units_on_order")

# The columns summarised as box plots.
BOX_TARGETS: tuple[tuple[str, str], ...] = (
    ("order_lines", "unit_price"), ("order_lines", "quantity"), ("order_lines", "discount"),
    ("customer_orders", "freight"), ("catalog_products", "unit_price"),
    ("catalog_products", "units_in_stock"), ("catalog_products", "units_on_order"),
    ("catalog_products", "reorder_level"),
)


def _by_table(targets: Sequence[tuple[str, str]]) -> dict[str, list[str]]:
    out: dict[str, list[str]] = {}
    for t, c in targets:
        out.setdefault(t, []).append(c)
    return out


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_x = stats.number


def fences(df: DataFrame, cols: Sequence[str], k: float = 1.5, method: str = "exact") -> DataFrame:
    """One row: q1, q3, iqr, lower and upper fence per column (prefix ``c__``);
    ``method`` as ``stats.quantile_rows``."""
    return _fences_of(stats.quantile_row(df, {c: [0.25, 0.75] for c in cols}, method), cols, k)


def _fences_of(quartiles: DataFrame, cols: Sequence[str], k: float) -> DataFrame:
    q = quartiles.select(
        *[x for c in cols for x in (F.col(f"{c}__q0").alias(f"{c}__q1"), F.col(f"{c}__q1").alias(f"{c}__q3"))])
    extra = []
    for c in cols:
        iqr = F.col(f"{c}__q3") - F.col(f"{c}__q1")
        extra += [iqr.alias(f"{c}__iqr"), (F.col(f"{c}__q1") - k * iqr).alias(f"{c}__lower"),
                  (F.col(f"{c}__q3") + k * iqr).alias(f"{c}__upper")]
    return q.select("*", *extra)


def _outside(c: str, slack: float = 0.0):
    return (_x(c) < F.col(f"{c}__lower") - slack) | (_x(c) > F.col(f"{c}__upper") + slack)


def _iqr_table(df: DataFrame, table: str, cols: Sequence[str], f: DataFrame) -> DataFrame:
    counted = attach(df.select(*cols), f).agg(
        *[F.first(F.col(f"{c}__{s}")).alias(f"{c}__{s}") for c in cols for s in ("q1", "q3", "iqr", "lower", "upper")],
        *[F.count_if(_outside(c)).alias(f"{c}__n") for c in cols])
    rows = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     *[F.col(f"{c}__{s}").alias(s) for s in ("q1", "q3", "iqr", "lower", "upper")],
                     F.col(f"{c}__n").alias("outlier_count")) for c in cols]
    return counted.select(F.inline(F.array(*rows)))


def iqr_outliers(dataset: Mapping[str, DataFrame], targets: Sequence[tuple[str, str]] = TARGETS,
                 k: float = 1.5, method: str = "exact") -> DataFrame:
    """Quartiles, IQR, fences at k x IQR and the count strictly outside, per target."""
    groups = [(t, cols) for t, cols in _by_table(targets).items() if t in dataset]
    quartiles = stats.quantile_rows([(dataset[t], {c: [0.25, 0.75] for c in cols}) for t, cols in groups], method)
    return _union([_iqr_table(dataset[t], t, cols, _fences_of(q, cols, k)) for (t, cols), q in zip(groups, quartiles)])


def approx_outlier_fences(dataset: Mapping[str, DataFrame], targets: Sequence[tuple[str, str]] = TARGETS,
                          k: float = 1.5) -> DataFrame:
    """As ``iqr_outliers`` but with sketch quartiles (rank error at most n / 10000),
    which take one pass over the data. Counts against the reported fences are exact."""
    return iqr_outliers(dataset, targets, k, method="approx")


def exact_outlier_fences(dataset: Mapping[str, DataFrame], targets: Sequence[tuple[str, str]] = TARGETS,
                         k: float = 1.5) -> DataFrame:
    """``iqr_outliers`` with exact quartiles, whatever its default method."""
    return iqr_outliers(dataset, targets, k, method="exact")


def zscore_table(df: DataFrame, table: str, cols: Sequence[str], z: float = 3.0) -> DataFrame:
    stats = df.agg(*[a for c in cols for a in (F.avg(_x(c)).alias(f"{c}__mean"),
                                               F.stddev_samp(_x(c)).alias(f"{c}__std"),
                                               F.count(_x(c)).alias(f"{c}__cnt"))])
    counted = attach(df.select(*cols), stats).agg(
        *[F.first(F.col(f"{c}__{s}")).alias(f"{c}__{s}") for c in cols for s in ("mean", "std", "cnt")],
        *[F.count_if((F.col(f"{c}__std") > 0) & (F.abs(_x(c) - F.col(f"{c}__mean")) > z * F.col(f"{c}__std")))
          .alias(f"{c}__n") for c in cols])
    rows = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__std").alias("std"),
                     F.col(f"{c}__n").alias("outlier_count"), F.col(f"{c}__cnt").alias("value_count"))
            for c in cols]
    return counted.select(F.inline(F.array(*rows)))


def zscore_outliers(dataset: Mapping[str, DataFrame], targets: Sequence[tuple[str, str]] = TARGETS,
                    z: float = 3.0) -> DataFrame:
    """Values more than z sample standard deviations from the mean; empty columns left out."""
    parts = [zscore_table(dataset[t], t, cols, z) for t, cols in _by_table(targets).items() if t in dataset]
    return _union(parts).where(F.col("value_count") > 0).drop("value_count")


def compare_outlier_methods(dataset: Mapping[str, DataFrame], targets: Sequence[tuple[str, str]] = TARGETS,
                            k: float = 1.5, z: float = 3.0, method: str = "exact") -> DataFrame:
    iqr = iqr_outliers(dataset, targets, k, method).select("table_name", "column_name",
                                                             F.col("outlier_count").alias("iqr_count"))
    zs = _union([zscore_table(dataset[t], t, cols, z) for t, cols in _by_table(targets).items() if t in dataset])
    zs = zs.select("table_name", "column_name", F.col("outlier_count").alias("z_count"))
    return iqr.join(zs, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "iqr_count", F.coalesce("z_count", F.lit(0)).alias("z_count"))


def winsorize(df: DataFrame, col: str = "freight", lo: float = 0.05, hi: float = 0.95,
              out: str = "freight_capped", method: str = "exact") -> DataFrame:
    """Clip to the lo and hi quantiles; NULL stays NULL."""
    q = stats.quantile_row(df, {col: [lo, hi]}, method)
    joined = attach(df, q.select(F.col(f"{col}__q0").alias("__lo"), F.col(f"{col}__q1").alias("__hi")))
    x = F.col(col)
    capped = (F.when(x < F.col("__lo"), F.col("__lo")).when(x > F.col("__hi"), F.col("__hi"))
              .otherwise(x.cast("double")))
    return joined.select(*df.columns, capped.alias(out))


def tail_outliers(dataset: Mapping[str, DataFrame],
                  specs: Sequence[tuple[str, str, str]] = (("order_lines", "quantity", "upper"),
                                                           ("catalog_products", "unit_price", "both")),
                  k: float = 1.5, method: str = "exact") -> DataFrame:
    """Fences and separate low and high counts; the low count only for side 'both'."""
    parts = []
    for table, col, side in specs:
        df = dataset[table]
        f = fences(df, [col], k, method)
        j = attach(df.select(col), f)
        low = F.count_if(_x(col) < F.col(f"{col}__lower"))
        high = F.count_if(_x(col) > F.col(f"{col}__upper"))
        agg = j.agg(F.first(f"{col}__lower").alias("lower"), F.first(f"{col}__upper").alias("upper"),
                    (low if side == "both" else F.lit(None).cast("bigint")).alias("low_count"),
                    high.alias("high_count"))
        parts.append(agg.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                F.lit(side).alias("side"), "lower", "upper", "low_count", "high_count",
                                ((F.coalesce("low_count", F.lit(0)) + F.col("high_count")) > 0).alias("has_outliers")))
    return _union(parts)


def extreme_values(df: DataFrame, col: str = "freight", n: int = 10) -> DataFrame:
    """The n largest (descending) and n smallest (ascending) non-NULL values.

    Each side is a top-n (partial top-n per partition, then one merge of at
    most n rows per partition); ranks are numbered over those n rows only.
    """
    v = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias(col))
    big = v.orderBy(F.col(col).desc()).limit(n).withColumn("side", F.lit("largest"))
    small = v.orderBy(F.col(col).asc()).limit(n).withColumn("side", F.lit("smallest"))
    w_big = Window.partitionBy("side").orderBy(F.col(col).desc())
    w_small = Window.partitionBy("side").orderBy(F.col(col).asc())
    big = big.select("side", F.row_number().over(w_big).alias("rank"), col)
    small = small.select("side", F.row_number().over(w_small).alias("rank"), col)
    return big.unionByName(small)


def outlier_impact(dataset: Mapping[str, DataFrame], targets: Sequence[tuple[str, str]] = TARGETS,
                   k: float = 1.5, method: str = "exact") -> DataFrame:
    """Mean and sample deviation before and after keeping values within the fences."""
    parts = []
    for t, cols in _by_table(targets).items():
        if t not in dataset:
            continue
        df = dataset[t]
        j = attach(df.select(*cols), fences(df, cols, k, method))
        aggs = []
        for c in cols:
            inside = F.when((_x(c) >= F.col(f"{c}__lower")) & (_x(c) <= F.col(f"{c}__upper")), _x(c))
            aggs += [F.avg(_x(c)).alias(f"{c}__mb"), F.avg(inside).alias(f"{c}__ma"),
                     F.stddev_samp(_x(c)).alias(f"{c}__sb"), F.stddev_samp(inside).alias(f"{c}__sa"),
                     F.count_if(_outside(c)).alias(f"{c}__r")]
        a = j.agg(*aggs)
        rows = [F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                         F.col(f"{c}__mb").alias("mean_before"), F.col(f"{c}__ma").alias("mean_after"),
                         (F.col(f"{c}__ma") - F.col(f"{c}__mb")).alias("mean_change"),
                         F.col(f"{c}__sb").alias("std_before"), F.col(f"{c}__sa").alias("std_after"),
                         (F.col(f"{c}__sa") - F.col(f"{c}__sb")).alias("std_change"),
                         F.col(f"{c}__r").alias("removed")) for c in cols]
        parts.append(a.select(F.inline(F.array(*rows))))
    return _union(parts)


def flag_outliers(df: DataFrame, cols: Sequence[str], k: float = 1.5, method: str = "exact",
                  suffix: str = "_is_outlier", slack: float = 0.0) -> DataFrame:
    """Adds one boolean per column: more than ``slack`` outside its fences (NULL gives false). Keeps
    every row."""
    j = attach(df, fences(df, cols, k, method))
    return j.select(*df.columns, *[F.coalesce(_outside(c, slack), F.lit(False)).alias(f"{c}{suffix}") for c in cols])


def outlier_flag_summary(dataset: Mapping[str, DataFrame], targets: Sequence[tuple[str, str]] = FLAG_TARGETS,
                         requested: Sequence[tuple[str, str]] = (), k: float = 1.5,
                         method: str = "exact") -> DataFrame:
    """Per flagged column: fences, count and percent of non-NULL values, and the decision."""
    spark = next(iter(dataset.values())).sparkSession
    wanted = list(targets) + [t for t in requested if t not in targets]
    present = [(t, c) for t, c in wanted if t in dataset and c in dataset[t].columns
               and isinstance(dataset[t].schema[c].dataType, T.NumericType)]
    parts = []
    for t, cols in _by_table(present).items():
        df = dataset[t]
        j = attach(df.select(*cols), fences(df, cols, k, method))
        a = j.agg(*[x for c in cols for x in (
            F.first(f"{c}__lower").alias(f"{c}__lower"), F.first(f"{c}__upper").alias(f"{c}__upper"),
            F.count_if(_outside(c)).alias(f"{c}__n"), F.count(_x(c)).alias(f"{c}__nn"))])
        rows = [F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                         F.col(f"{c}__lower").alias("lower"), F.col(f"{c}__upper").alias("upper"),
                         F.col(f"{c}__n").alias("outlier_count"),
                         round_half_away(F.try_divide(100.0 * F.col(f"{c}__n"), F.col(f"{c}__nn")), 2)
                         .alias("outlier_pct"),
                         F.when(F.col(f"{c}__nn") > 0, "Flagged and kept").otherwise("No numeric data")
                         .alias("decision")) for c in cols]
        parts.append(a.select(F.inline(F.array(*rows))))
    absent = [(t, c) for t, c in wanted if (t, c) not in present]
    if absent:
        schema = "table_name string, column_name string, lower double, upper double, " \
                 "outlier_count bigint, outlier_pct double, decision string"
        parts.append(spark.createDataFrame(
            [(t, c, None, None, 0, None,
              "No numeric data" if t in dataset and c in dataset[t].columns else "Column not found")
             for t, c in absent], schema))
    return _union(parts)


def histogram(df: DataFrame, col: str, bins: int = 25) -> DataFrame:
    """Equal-width counts from min to max; the last bin includes the maximum.

    All bins are returned (empty ones with 0); a constant column is one bin.
    The bin numbers come from ``spark.range`` and meet the counts in a join
    of at most ``bins`` rows on each side.
    """
    v = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("x"))
    mm = v.agg(F.min("x").alias("mn"), F.max("x").alias("mx"), F.count(F.lit(1)).alias("n"))
    j = attach(v, mm)
    width = (F.col("mx") - F.col("mn"))
    b = F.when(width == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("x") - F.col("mn")) / width * bins), F.lit(bins - 1)) + 1).cast("int")
    counts = j.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    spark = df.sparkSession
    frame = attach(spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")), mm) \
        .where((F.col("n") > 0) & ((F.col("mx") > F.col("mn")) | (F.col("bin") == 1)))
    w = (F.col("mx") - F.col("mn")) / bins
    return frame.join(counts, "bin", "left").select(
        "bin",
        F.when(F.col("mx") == F.col("mn"), F.col("mn")).otherwise(F.col("mn") + (F.col("bin") - 1) * w).alias("lower"),
        F.when(F.col("mx") == F.col("mn"), F.col("mx")).when(F.col("bin") == bins, F.col("mx"))
        .otherwise(F.col("mn") + F.col("bin") * w).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).alias("count"))


def freight_histogram(orders: DataFrame, bins: int = 25, method: str = "exact") -> DataFrame:
    before = histogram(orders, "freight", bins).select(F.lit("before").alias("stage"), "*")
    after = histogram(winsorize(orders, "freight", method=method), "freight_capped", bins) \
        .select(F.lit("after").alias("stage"), "*")
    return before.unionByName(after)


def box_summary(dataset: Mapping[str, DataFrame], targets: Sequence[tuple[str, str]] = BOX_TARGETS,
                method: str = "exact") -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and the count beyond them."""
    parts = []
    groups = [(t, cols) for t, cols in _by_table(targets).items() if t in dataset]
    rows = stats.quantile_rows([(dataset[t], {c: [0.25, 0.5, 0.75] for c in cols}) for t, cols in groups], method)
    for (t, cols), row in zip(groups, rows):
        df = dataset[t]
        q = row.select(
            *[x for c in cols for x in (F.col(f"{c}__q0").alias(f"{c}__q1"), F.col(f"{c}__q1").alias(f"{c}__med"),
                                        F.col(f"{c}__q2").alias(f"{c}__q3"))])
        q = q.select("*", *[x for c in cols for x in (
            (F.col(f"{c}__q1") - 1.5 * (F.col(f"{c}__q3") - F.col(f"{c}__q1"))).alias(f"{c}__lower"),
            (F.col(f"{c}__q3") + 1.5 * (F.col(f"{c}__q3") - F.col(f"{c}__q1"))).alias(f"{c}__upper"))])
        j = attach(df.select(*cols), q)
        a = j.agg(*[x for c in cols for x in (
            F.first(f"{c}__q1").alias(f"{c}__q1"), F.first(f"{c}__med").alias(f"{c}__med"),
            F.first(f"{c}__q3").alias(f"{c}__q3"),
            F.min(F.when(_x(c) >= F.col(f"{c}__lower"), _x(c))).alias(f"{c}__lw"),
            F.max(F.when(_x(c) <= F.col(f"{c}__upper"), _x(c))).alias(f"{c}__uw"),
            F.count_if(_outside(c)).alias(f"{c}__n"))])
        rows = [F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                         F.col(f"{c}__q1").alias("q1"), F.col(f"{c}__med").alias("median"),
                         F.col(f"{c}__q3").alias("q3"), F.col(f"{c}__lw").alias("lower_whisker"),
                         F.col(f"{c}__uw").alias("upper_whisker"), F.col(f"{c}__n").alias("outlier_count"))
                for c in cols]
        parts.append(a.select(F.inline(F.array(*rows))))
    return _union(parts)


_SOURCES = {"order_lines": "order_lines", "customer_orders": "customer_orders",
            "catalog_products": "catalog_products", "customer_features": "cf"}
_WITH_CF = "WITH cf AS " + sqltext.customer_features() + "\n"


def _fence_sql(table: str, col: str) -> str:
    src, x = _SOURCES[table], f"CAST({col} AS DOUBLE)"
    return f"""(SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
        FROM (SELECT quantile_cont({x}, 0.25) AS q1, quantile_cont({x}, 0.75) AS q3 FROM {src}))"""


def _iqr_part(table: str, col: str) -> str:
    src, x = _SOURCES[table], f"CAST({col} AS DOUBLE)"
    return f"""SELECT '{table}' AS table_name, '{col}' AS column_name, f.q1, f.q3, f.iqr, f.lower, f.upper,
        (SELECT count(*) FROM {src} WHERE {x} < f.lower OR {x} > f.upper) AS outlier_count
    FROM {_fence_sql(table, col)} f"""


def _z_part(table: str, col: str) -> str:
    src, x = _SOURCES[table], f"CAST({col} AS DOUBLE)"
    return f"""SELECT '{table}' AS table_name, '{col}' AS column_name, s.mean, s.std,
        (SELECT count(*) FROM {src} WHERE s.std > 0 AND abs({x} - s.mean) > 3 * s.std) AS outlier_count, s.n
    FROM (SELECT avg({x}) AS mean, stddev_samp({x}) AS std, count({x}) AS n FROM {src}) s"""


IQR_OUTLIERS_SQL = _WITH_CF + "\nUNION ALL\n".join(_iqr_part(t, c) for t, c in TARGETS)
EXACT_OUTLIER_FENCES_SQL = IQR_OUTLIERS_SQL


ZSCORE_OUTLIERS_SQL = (_WITH_CF + "SELECT table_name, column_name, mean, std, outlier_count FROM ("
                       + "\nUNION ALL\n".join(_z_part(t, c) for t, c in TARGETS) + ") WHERE n > 0")

COMPARE_OUTLIER_METHODS_SQL = (_WITH_CF + "SELECT i.table_name, i.column_name, i.outlier_count AS iqr_count, "
                               "CASE WHEN z.n > 0 THEN z.outlier_count ELSE 0 END AS z_count FROM ("
                               + "\nUNION ALL\n".join(_iqr_part(t, c) for t, c in TARGETS) + ") i JOIN ("
                               + "\nUNION ALL\n".join(_z_part(t, c) for t, c in TARGETS)
                               + ") z ON i.table_name = z.table_name AND i.column_name = z.column_name")

WINSORIZE_FREIGHT_SQL = """
WITH p AS (SELECT quantile_cont(freight, 0.05) AS lo, quantile_cont(freight, 0.95) AS hi FROM customer_orders)
SELECT order_id, freight,
       CASE WHEN freight < lo THEN lo WHEN freight > hi THEN hi ELSE freight END AS freight_capped
FROM customer_orders, p
"""

TAIL_OUTLIERS_SQL = f"""
SELECT 'order_lines' AS table_name, 'quantity' AS column_name, 'upper' AS side, f.lower, f.upper,
       CAST(NULL AS BIGINT) AS low_count,
       (SELECT count(*) FROM order_lines WHERE quantity > f.upper) AS high_count,
       (SELECT count(*) FROM order_lines WHERE quantity > f.upper) > 0 AS has_outliers
FROM {_fence_sql('order_lines', 'quantity')} f
UNION ALL
SELECT 'catalog_products', 'unit_price', 'both', f.lower, f.upper,
       (SELECT count(*) FROM catalog_products WHERE unit_price < f.lower),
       (SELECT count(*) FROM catalog_products WHERE unit_price > f.upper),
       (SELECT count(*) FROM catalog_products WHERE unit_price < f.lower OR unit_price > f.upper) > 0
FROM {_fence_sql('catalog_products', 'unit_price')} f
"""

EXTREME_VALUES_SQL = """
(SELECT 'largest' AS side, CAST(row_number() OVER (ORDER BY freight DESC) AS INTEGER) AS rank, freight
 FROM customer_orders WHERE freight IS NOT NULL ORDER BY freight DESC LIMIT 10)
UNION ALL
(SELECT 'smallest', CAST(row_number() OVER (ORDER BY freight) AS INTEGER), freight
 FROM customer_orders WHERE freight IS NOT NULL ORDER BY freight LIMIT 10)
"""


def _impact_part(table: str, col: str) -> str:
    src, x = _SOURCES[table], f"CAST({col} AS DOUBLE)"
    inside = f"{x} BETWEEN f.lower AND f.upper"
    return f"""SELECT '{table}' AS table_name, '{col}' AS column_name, avg({x}) AS mean_before,
        avg({x}) FILTER (WHERE {inside}) AS mean_after,
        avg({x}) FILTER (WHERE {inside}) - avg({x}) AS mean_change,
        stddev_samp({x}) AS std_before, stddev_samp({x}) FILTER (WHERE {inside}) AS std_after,
        stddev_samp({x}) FILTER (WHERE {inside}) - stddev_samp({x}) AS std_change,
        count(*) FILTER (WHERE {x} < f.lower OR {x} > f.upper) AS removed
    FROM {src}, {_fence_sql(table, col)} f"""


OUTLIER_IMPACT_SQL = _WITH_CF + "\nUNION ALL\n".join(_impact_part(t, c) for t, c in TARGETS)

FLAG_OUTLIERS_SQL = f"""
SELECT l.*, coalesce(l.unit_price < a.lower OR l.unit_price > a.upper, false) AS unit_price_is_outlier,
       coalesce(l.quantity < b.lower OR l.quantity > b.upper, false) AS quantity_is_outlier,
       coalesce(l.discount < c.lower OR l.discount > c.upper, false) AS discount_is_outlier
FROM order_lines l, {_fence_sql('order_lines', 'unit_price')} a, {_fence_sql('order_lines', 'quantity')} b,
     {_fence_sql('order_lines', 'discount')} c
"""


def _flag_summary_part(table: str, col: str) -> str:
    src, x = _SOURCES[table], f"CAST({col} AS DOUBLE)"
    return f"""SELECT '{table}' AS table_name, '{col}' AS column_name, f.lower, f.upper,
        count(*) FILTER (WHERE {x} < f.lower OR {x} > f.upper) AS outlier_count,
        round(100.0::DOUBLE * count(*) FILTER (WHERE {x} < f.lower OR {x} > f.upper) / NULLIF(count({x}), 0), 2)
        AS outlier_pct,
        CASE WHEN count({x}) > 0 THEN 'Flagged and kept' ELSE 'No numeric data' END AS decision
    FROM {src}, {_fence_sql(table, col)} f GROUP BY f.lower, f.upper"""


OUTLIER_FLAG_SUMMARY_SQL = _WITH_CF + "\nUNION ALL\n".join(_flag_summary_part(t, c) for t, c in FLAG_TARGETS)


def _box_part(table: str, col: str) -> str:
    src, x = _SOURCES[table], f"CAST({col} AS DOUBLE)"
    return f"""SELECT '{table}' AS table_name, '{col}' AS column_name, q.q1, q.median, q.q3,
        min({x}) FILTER (WHERE {x} >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
        max({x}) FILTER (WHERE {x} <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
        count(*) FILTER (WHERE {x} < q.q1 - 1.5 * (q.q3 - q.q1) OR {x} > q.q3 + 1.5 * (q.q3 - q.q1)) AS outlier_count
    FROM {src}, (SELECT quantile_cont({x}, 0.25) AS q1, quantile_cont({x}, 0.5) AS median,
                        quantile_cont({x}, 0.75) AS q3 FROM {src}) q
    GROUP BY q.q1, q.median, q.q3"""


BOX_SUMMARY_SQL = "\nUNION ALL\n".join(_box_part(t, c) for t, c in BOX_TARGETS)

FREIGHT_HISTOGRAM_SQL = """
WITH p AS (SELECT quantile_cont(freight, 0.05) AS lo, quantile_cont(freight, 0.95) AS hi FROM customer_orders),
v AS (SELECT 'before' AS stage, freight AS x FROM customer_orders WHERE freight IS NOT NULL
      UNION ALL
      SELECT 'after', CASE WHEN freight < lo THEN lo WHEN freight > hi THEN hi ELSE freight END
      FROM customer_orders, p WHERE freight IS NOT NULL),
m AS (SELECT stage, min(x) AS mn, max(x) AS mx FROM v GROUP BY stage),
b AS (SELECT v.stage, CASE WHEN m.mx = m.mn THEN 1
                           ELSE CAST(least(floor((v.x - m.mn) / (m.mx - m.mn) * 25), 24) + 1 AS INTEGER) END AS bin
      FROM v JOIN m ON v.stage = m.stage),
c AS (SELECT stage, bin, count(*) AS n FROM b GROUP BY stage, bin),
g AS (SELECT m.stage, r.bin, m.mn, m.mx FROM m, (SELECT CAST(range + 1 AS INTEGER) AS bin FROM range(25)) r
      WHERE m.mx > m.mn OR r.bin = 1)
SELECT g.stage, g.bin,
       CASE WHEN g.mx = g.mn THEN g.mn ELSE g.mn + (g.bin - 1) * ((g.mx - g.mn) / 25) END AS lower,
       CASE WHEN g.mx = g.mn OR g.bin = 25 THEN g.mx ELSE g.mn + g.bin * ((g.mx - g.mn) / 25) END AS upper,
       coalesce(c.n, 0) AS count
FROM g LEFT JOIN c ON c.stage = g.stage AND c.bin = g.bin
"""
