"""Mixes the sources of a corpus to target weights, counted in words.

Each source gets a budget of words. Whole passes over the source use up most of
it; the rest is a subset-sum problem over the source's documents. Documents are
interchangeable when they have the same length, so the problem is stated on
counts per exact length: a proportional part of every length is taken, and a
bounded-knapsack dynamic programme over the remaining lengths spends what is
left of the budget. Where there are more lengths than it can hold, documents of the
others are taken first. Which documents of a length are taken follows from a seeded
hash, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .staging import staged
from .text import word_count

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
SEED = 17
# Rows of one source and length that are ranked by one task.
RANKED_ROWS = 1000
# The dynamic programme runs over this many lengths, spread over those that fit.
KNAPSACK_LENGTHS = 256
# Budget it is given; what is above goes to the longest documents first.
KNAPSACK_WORDS = 100_000


def word_targets(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS,
                 most: int = MOST_REPEATS) -> dict[str | None, float]:
    """Words to take from each source. Sources in code-point order, NULL last, have the
    given weights in turn and share the size of all; a target stops at ``most`` times its
    source's size, and what lies above is shared again by weight among the others."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, free, rest = {}, names, float(sum(sizes.values()))
    while free:
        unit = rest / sum(weight[s] for s in free)
        full = [s for s in free if unit * weight[s] > most * sizes[s]]
        if not full:
            return targets | {s: unit * weight[s] for s in free}
        for s in full:
            targets[s] = float(most * sizes[s])
            rest -= targets[s]
        free = [s for s in free if s not in targets]
    return targets


def knapsack(lengths: list[int], counts: list[int], budget: int) -> list[int]:
    """How many of each length to take so that their sum is the largest within ``budget``.

    Sums reachable so far are the bits of one integer; each length adds its count in
    powers of two, and the choice is read back from the last sum to the first.
    """
    reach, steps, limit = 1, [], (1 << (budget + 1)) - 1
    for i, (v, n) in enumerate(zip(lengths, counts)):
        n, k = min(n, budget // v), 1
        while n > 0:
            k = min(k, n)
            steps.append((i, k, reach))
            reach |= reach << (k * v) & limit
            n, k = n - k, 2 * k
    taken, at = [0] * len(lengths), reach.bit_length() - 1
    for i, k, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += k
            at -= k * lengths[i]
    return taken


def choose_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length (ascending, positive) to take for ``budget`` words."""
    total = int((lengths * counts).sum())
    taken = (counts * (budget / total)).astype(np.int64) if total else np.zeros_like(counts)
    rest = budget - int((lengths * taken).sum())
    for i in range(len(lengths) - 1, -1, -1):
        more = min(int(counts[i] - taken[i]), max(0, rest - KNAPSACK_WORDS) // int(lengths[i]))
        taken[i] += more
        rest -= more * int(lengths[i])
    open_ = np.flatnonzero((lengths <= rest) & (taken < counts))
    if len(open_):
        some = open_[np.unique(np.linspace(0, len(open_) - 1, KNAPSACK_LENGTHS).astype(int))]
        # Documents of the other lengths, in mixed order, leave no more than half of what these hold.
        held = int((lengths * (counts - taken))[some].sum())
        others = np.setdiff1d(open_, some)
        for i in others[np.argsort(others * 0.6180339887 % 1)]:
            more = min(int(counts[i] - taken[i]), max(0, rest - held // 2) // int(lengths[i]))
            taken[i] += more
            rest -= more * int(lengths[i])
        taken[some] += knapsack(lengths[some].tolist(), (counts - taken)[some].tolist(), rest)
    return taken


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS,
                seed: int = SEED) -> DataFrame:
    """``docs`` (doc_id, text, source and any other columns) with the columns size (words),
    source_size, target (words to take from the source), copies and taken (copies * size).

    The sources are the mix's own list, so their sizes and targets pass through the
    driver; everything else stays distributed. Texts without words have size 0 and get
    no copies. NULL is a source like others. Repeated rows are taken or left together.
    Columns that already have one of the new names are replaced.
    """
    added = ["size", "source_size", "target", "copies", "taken"]
    rows = docs.drop(*added).withColumn("size", word_count(F.col("text"))).withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), 1))
    sized = staged(rows.select("source", "size", "draw"), "document-sizes")
    lengths = staged(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "document-lengths")
    sizes = {r[0]: int(r[1]) for r in lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n"))).collect()}
    targets = word_targets(sizes, weights, most)

    def fit(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        source = key[0] if isinstance(key[0], str) else None
        part = part.sort_values("size").reset_index(drop=True)
        size, target, real = sizes[source], targets[source], part["size"].to_numpy() > 0
        passes = min(most, int(target // size)) if size else 0
        extra = np.zeros(len(part), np.int64)
        if passes < most and size:
            extra[real] = choose_lengths(part["size"].to_numpy()[real], part["n"].to_numpy()[real],
                                         round(target - passes * size))
        return part.assign(source_size=size, target=target, passes=np.where(real, passes, 0), extra=extra)

    plan = staged(lengths.groupBy("source").applyInPandas(
        fit, "source string, size long, n long, source_size long, target double, passes long, extra long"), "mix-plan")

    # The draw of the last document taken of each length: ranks are counted within ranges of
    # draws, so that a length shared by very many documents is ranked by many tasks.
    partly = plan.where("extra > 0 and extra < n").select(
        F.col("source").alias("of_source"), F.col("size").alias("of_size"), "extra",
        F.ceil(F.col("n") / RANKED_ROWS).cast("long").alias("ranges"))
    drawn = (sized
             .join(partly, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("size") == F.col("of_size")))
             .withColumn("range", F.floor(F.col("draw") / F.lit(2.0 ** 63) * F.col("ranges"))))
    group = ["source", "size"]
    before = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (drawn.groupBy(*group, "range").agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("source").alias("s"), F.col("size").alias("z"), F.col("range").alias("r"),
                      F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    ranked = drawn.withColumn("rank", F.row_number().over(Window.partitionBy(*group, "range").orderBy("draw")))
    cuts = (ranked.join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z"))
                        & (F.col("range") == F.col("r")))
            .where(F.col("before") + F.col("rank") <= F.col("extra")).groupBy(*group).agg(F.max("draw").alias("cut"))
            .select(F.col("source").alias("s"), F.col("size").alias("z"), "cut"))
    plan = (plan.join(cuts, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")), "left")
            .select(F.col("source").alias("of_source"), F.col("size").alias("of_size"), "source_size", "target", "passes",
                    F.when(F.col("extra") >= F.col("n"), F.lit(2 ** 63 - 1)).otherwise(F.coalesce("cut", F.lit(-1)))
                    .alias("cut")))
    plan = staged(plan, "mix-cuts")
    copies = F.col("passes") + (F.col("draw") <= F.col("cut")).cast("long")
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("size") == F.col("of_size")))
            .withColumn("copies", copies).withColumn("taken", F.col("copies") * F.col("size"))
            .select(*[c for c in docs.columns if c not in added], *added))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes from every document of ``documents``."""
    out = mix_sources(spark.read.parquet(table_path(folder, "documents")))
    return out.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
