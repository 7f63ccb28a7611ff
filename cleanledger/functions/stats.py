"""Statistics shared by profiling, outlier, feature and analytics operators.

Global statistics are computed as one-row aggregates and attached to the rows
as a scalar subquery ("stats join"), so no unpartitioned window is needed.
Exact quantiles are the exception: they take a few counting passes when
called, each of which sends the driver one row per wanted rank.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .columns import col_of, round_half_away


def attach(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach the columns of a one-row statistics frame to every row.

    The statistics become one scalar subquery returning a struct: Spark runs
    the aggregate once and inlines its result, with no join and no shuffle
    of ``df``. The struct is expanded in a second projection so the
    subquery appears once in the plan.
    """
    s = stats.select(F.struct(*stats.columns).alias("s")).scalar()
    return df.select("*", s.alias("__stats")).select(*[F.col(f"`{c}`") for c in df.columns], "__stats.*")


def sample_skewness(c: str | Column) -> Column:
    """Bias-corrected sample skewness G1; NULL below 3 values, 0 if constant."""
    x = col_of(c).cast("double")
    n = F.count(x).cast("double")
    g1 = F.skewness(x)
    corrected = g1 * F.sqrt(n * (n - 1)) / (n - 2)
    return (F.when(n < 3, F.lit(None).cast("double"))
            .when(F.stddev_pop(x) == 0, F.lit(0.0))
            .otherwise(corrected))


def sample_excess_kurtosis(c: str | Column) -> Column:
    """Bias-corrected sample excess kurtosis G2; NULL below 4 values, 0 if constant."""
    x = col_of(c).cast("double")
    n = F.count(x).cast("double")
    g2 = F.kurtosis(x)
    corrected = ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))
    return (F.when(n < 4, F.lit(None).cast("double"))
            .when(F.stddev_pop(x) == 0, F.lit(0.0))
            .otherwise(corrected))


def number(c: str | Column) -> Column:
    """The column as double, NaN read as missing."""
    return F.nanvl(col_of(c).cast("double"), F.lit(None).cast("double"))


def approx_quantiles(c: str | Column, probs: Sequence[float], accuracy: int = 10000) -> list[Column]:
    """Quantiles from Spark's streaming sketch: each is a value of the column
    whose rank is within n / accuracy of the exact rank."""
    arr = F.percentile_approx(number(c), F.array(*[F.lit(float(p)) for p in probs]), accuracy)
    return [arr[i] for i in range(len(probs))]


# Slices per value range and counting pass of the exact selection.
SLICES = 1 << 14
LARGEST = sys.float_info.max


@dataclass
class _Range:
    """Values of one column between ``lo`` and ``hi`` that hold wanted ranks;
    ``below`` values of the column are smaller than ``lo``."""
    part: int
    col: str
    lo: float
    hi: float
    below: int
    ranks: list[int]

    def slice_of(self, v: Column) -> Column:
        """Number of the slice ``v`` falls in, rising with ``v``. Both ends have slices of
        their own, so every pass narrows the range, whatever the spacing of the values."""
        lo, hi = max(self.lo, -LARGEST) / 4, min(self.hi, LARGEST) / 4
        inner = F.floor((v / 4 - lo) / (hi - lo) * SLICES) if hi > lo else F.lit(0).cast("long")
        return F.when(v == self.lo, -1).when(v == self.hi, SLICES + 1).otherwise(inner)


def _narrowed(parts: Sequence[DataFrame], ranges: list[_Range]) -> list[_Range]:
    """One counting pass: the slice that holds each wanted rank, as a new range."""
    placed = []
    for part in sorted({r.part for r in ranges}):
        cells = []
        for col in sorted({r.col for r in ranges if r.part == part}):
            v, cell = number(col), F.lit(None)
            for i, r in enumerate(ranges):
                if (r.part, r.col) == (part, col):
                    cell = F.when(v.between(r.lo, r.hi), F.struct(F.lit(i).alias("range"), r.slice_of(v).alias("slice"),
                                                                  v.alias("v"))).otherwise(cell)
            cells.append(cell)
        placed.append(parts[part].select(F.explode(F.array(*cells)).alias("c")).where("c IS NOT NULL").select("c.*"))
    counts = reduce(DataFrame.unionAll, placed).groupBy("range", "slice").agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    upto = F.sum("n").over(Window.partitionBy("range").orderBy("slice"))
    wanted = F.array(*[F.array(*[F.lit(k - r.below).cast("long") for k in r.ranks]) for r in ranges])
    here = F.filter(wanted[F.col("range")], lambda k: (k >= F.col("upto") - F.col("n")) & (k < F.col("upto")))
    found = counts.withColumn("upto", upto).withColumn("ranks", here).where(F.size("ranks") > 0).collect()
    return [_Range(r.part, r.col, f["lo"], f["hi"], r.below + f["upto"] - f["n"], [k + r.below for k in f["ranks"]])
            for f in found for r in [ranges[f["range"]]]]


def select_ranks(parts: Sequence[tuple[DataFrame, Mapping[str, Callable[[int], Iterable[int]]]]]
                 ) -> list[dict[str, tuple[int, dict[int, float]]]]:
    """Exact values at wanted ranks of many columns of many tables, in shared passes.

    Each part names, per column, the 0-based ascending ranks wanted of its n
    values (NULL and NaN left out). The result holds n and the value per rank.
    The first pass finds counts and extremes; each further one counts the
    values of equal slices of every open range and keeps the slices that hold
    a wanted rank, until each holds a single value. A task holds at most
    SLICES + 2 counters per range, and the driver receives at most one row
    per wanted rank and pass, whatever the size of the table.
    """
    frames = [df for df, _ in parts]
    extremes = []
    for i, (df, specs) in enumerate(parts):
        row = df.agg(*[f(number(c)).alias(f"{name}{j}") for j, c in enumerate(specs)
                       for name, f in (("n", F.count), ("lo", F.min), ("hi", F.max))])
        extremes.append(row.select(F.inline(F.array(*[
            F.struct(F.lit(i).alias("part"), F.lit(c).alias("col"), F.col(f"n{j}").alias("n"),
                     F.col(f"lo{j}").alias("lo"), F.col(f"hi{j}").alias("hi")) for j, c in enumerate(specs)]))))
    out: list[dict[str, tuple[int, dict[int, float]]]] = [{} for _ in parts]
    ranges = []
    for e in reduce(DataFrame.unionAll, extremes).collect():
        out[e["part"]][e["col"]] = (e["n"], {})
        ranks = sorted(set(parts[e["part"]][1][e["col"]](e["n"]))) if e["n"] else []
        if ranks:
            ranges.append(_Range(e["part"], e["col"], e["lo"], e["hi"], 0, ranks))
    while ranges:
        for r in ranges:
            if r.lo == r.hi:
                out[r.part][r.col][1].update(dict.fromkeys(r.ranks, r.lo))
        ranges = [r for r in ranges if r.lo != r.hi]
        if ranges:
            ranges = _narrowed(frames, ranges)
    return out


def _neighbours(probs: Sequence[float]) -> Callable[[int], set[int]]:
    return lambda n: {min(math.floor(p * (n - 1)) + k, n - 1) for p in probs for k in (0, 1)}


def _interpolated(n: int, values: Mapping[int, float], p: float) -> float | None:
    if not n:
        return None
    at = p * (n - 1)
    low = math.floor(at)
    a, b = values[low], values[min(low + 1, n - 1)]
    return a if a == b else a + (at - low) * (b - a)


def quantile_rows(parts: Sequence[tuple[DataFrame, Mapping[str, Sequence[float]]]],
                  method: str = "exact") -> list[DataFrame]:
    """For each table, one row holding ``{column}__q{i}`` per column and probability.

    "exact" interpolates at position p x (n - 1) between values found by
    ``select_ranks``, whose passes run when this is called and serve all tables
    together; "approx" uses Spark's sketch and stays lazy. NaN counts as missing.
    """
    if method == "approx":
        return [df.agg(*[q.alias(f"{c}__q{i}") for c, probs in specs.items()
                         for i, q in enumerate(approx_quantiles(c, probs))]) for df, specs in parts]
    if method != "exact":
        raise ValueError(f"unknown quantile method {method!r}")
    found = select_ranks([(df, {c: _neighbours(probs) for c, probs in specs.items()}) for df, specs in parts])
    return [df.sparkSession.range(1).select(*[F.lit(_interpolated(*got[c], p)).cast("double").alias(f"{c}__q{i}")
                                              for c, probs in specs.items() for i, p in enumerate(probs)])
            for (df, specs), got in zip(parts, found)]


def quantile_row(df: DataFrame, specs: Mapping[str, Sequence[float]], method: str = "exact") -> DataFrame:
    """``quantile_rows`` of a single table."""
    return quantile_rows([(df, specs)], method)[0]


def order_statistics(df: DataFrame, col: str, ranks: Sequence[int]) -> list[float | None]:
    """Exact values at 0-based ascending ranks; NULL for each if the column has no value."""
    n, values = select_ranks([(df, {col: lambda n: ranks})])[0][col]
    return [values[r] if n else None for r in ranks]


def one_way_anova(df: DataFrame, value: str, group: str, label: str) -> DataFrame:
    """One-way analysis of variance of ``value`` across ``group``.

    One shuffle on the group key (partially aggregated map-side, so a hot
    group costs nothing extra), then the grand mean is attached to the k group
    rows: SSB = sum(n_g (mean_g - mean)^2), which stays exact when the group
    means are nearly equal; SSW is the pooled within-group sum of squares and
    SST = SSB + SSW.
    """
    rows = df.where(F.col(value).isNotNull() & F.col(group).isNotNull())
    x = F.col(value).cast("double")
    groups = rows.groupBy(group).agg(
        F.count(F.lit(1)).cast("double").alias("n_g"), F.avg(x).alias("mean_g"), F.var_pop(x).alias("var_g"))
    grand = groups.agg((F.sum(F.col("n_g") * F.col("mean_g")) / F.sum("n_g")).alias("mean"))
    apart = F.col("mean_g") - F.col("mean")
    parts = attach(groups, grand).agg(
        F.sum("n_g").alias("N"), F.count(F.lit(1)).cast("double").alias("k"),
        F.sum(F.col("n_g") * apart * apart).alias("ssb"),
        F.sum(F.col("n_g") * F.col("var_g")).alias("ssw"))
    ssb = F.col("ssb")
    ssw = F.col("ssw")
    sst = ssb + ssw
    eta = F.sqrt(F.try_divide(ssb, sst))
    f_stat = F.try_divide(F.try_divide(ssb, F.col("k") - 1), F.try_divide(ssw, F.col("N") - F.col("k")))
    return parts.select(
        F.lit(label).alias("relationship"),
        round_half_away(ssb, 4).alias("ss_between"),
        round_half_away(ssw, 4).alias("ss_within"),
        round_half_away(sst, 4).alias("ss_total"),
        round_half_away(eta, 4).alias("eta"),
        round_half_away(f_stat, 4).alias("f_statistic"),
    )


def kth_largest(df: DataFrame, col: str, k: int) -> float | None:
    """The k-th largest value (1-based; the smallest if there are fewer), by exact selection."""
    n, values = select_ranks([(df, {col: lambda n: [n - min(k, n)]})])[0][col]
    return next(iter(values.values())) if n else None
