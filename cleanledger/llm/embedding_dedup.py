"""Near-duplicate vectors by cosine, from tile products of int8 codes.

Each vector is scaled to length one and rounded to a multiple of its own step, 127
steps at most, and the length of its rounding error is kept. The product of two
codes then differs from the cosine by no more than the two error lengths allow:
with x = x' + e and y = y' + f,  |x.y - x'.y'| <= |e| |y'| + |f|  (as |x| = 1).
Only pairs whose bound reaches the threshold are computed in double precision, so
the outcome is that of comparing all pairs exactly.

Equal vectors are compared once, with their number as weight. The distinct ones
are dealt into blocks, and each pair of blocks is one task's product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .graph import components
from .staging import staged

THRESHOLD = 0.95
BLOCK_ROWS = 4096
# Rows of a product that are held at a time.
STRIP_ROWS = 512

LINK_SCHEMA = "a long, b long, links long"


def quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes, steps, error lengths and code lengths of unit vectors (one a row)."""
    step = np.maximum(np.abs(units).max(axis=1), 1e-30) / 127
    codes = np.rint(units / step[:, None]).astype(np.int8)
    near = codes * step[:, None]
    return codes, step, np.linalg.norm(units - near, axis=1), np.linalg.norm(near, axis=1)


def close_pairs(x: np.ndarray, y: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of all pairs of unit vectors whose cosine reaches ``threshold``.

    The integer products are formed by a floating-point matrix product, which is exact
    for them up to 1040 components and within the added slack beyond.
    """
    cx, sx, ex, nx = quantise(x)
    cy, sy, ey, ny = quantise(y)
    right, found = cy.astype(np.float32).T, []
    slack = 1e-6 + 1e-7 * x.shape[1] * (x.shape[1] > 1040)
    for i in range(0, len(x), STRIP_ROWS):
        s = slice(i, i + STRIP_ROWS)
        near = cx[s].astype(np.float32) @ right
        near *= sx[s, None].astype(np.float32)
        near *= sy.astype(np.float32)
        widest = ex[s] * ny.max() + ey.max()
        p, q = np.nonzero(near >= (threshold - widest - slack).astype(np.float32)[:, None])
        sure = near[p, q] + ex[s][p] * ny[q] + ey[q] + slack >= threshold
        p, q = p[sure] + i, q[sure]
        for k in range(0, len(p), 1 << 16):
            a, b = p[k:k + (1 << 16)], q[k:k + (1 << 16)]
            real = np.einsum("ij,ij->i", x[a], y[b]) >= threshold
            found.append((a[real], b[real]))
    return tuple(np.concatenate(v) for v in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


def _spanning(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 the smallest node of each one's component under the links (a, b)."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = np.minimum(new, new[new])
        if (new == low).all():
            return low
        low = new


def _compare(threshold: float):
    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = pa.Table.from_batches(list(tables))
        node, block, copies = (t.column(c).to_numpy() for c in ("node", "block", "copies"))
        x = np.stack(t.column("vector").to_numpy()).astype(np.float64)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        first = np.flatnonzero(block == t.column("tile_a")[0].as_py())
        second = np.flatnonzero(block == t.column("tile_b")[0].as_py())
        if len(first) and len(second):
            i, j = close_pairs(x[first], x[second], threshold)
            i, j = first[i], second[j]
            if block[first[0]] == block[second[0]]:
                i, j = i[i < j], j[i < j]
            links = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
            some = np.flatnonzero(links)
            low = _spanning(len(node), i, j)
            yield pa.RecordBatch.from_arrays([pa.array(node[some]), pa.array(node[low[some]]),
                                              pa.array(links[some].astype(np.int64))], names=["a", "b", "links"])
    return run


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding).

    Two vectors are linked if their cosine is at least ``threshold``. NULL and zero
    vectors and those with a NULL or non-finite component link with nothing, each being
    its own component; vectors of different lengths are never linked. Repeated rows
    count as vectors of their own. A row without an id takes part under no id: its
    component is that of the smallest id it reaches, and it is not kept.
    """
    v = F.col("embedding").cast("array<double>")
    usable = (F.col("embedding").isNotNull() & F.forall(v, lambda e: e.isNotNull() & ~F.isnan(e)
                                                         & (F.abs(e) < F.lit(float("inf"))))
              & F.exists(v, lambda e: e != 0))
    rows = vectors.select("vec_id", F.when(usable, v).alias("vector"))
    rows = rows.withColumn("key", F.when(F.col("vector").isNotNull(), F.sha2(F.to_json(F.struct("vector")), 256)))
    same = staged(rows.where("key is not null").groupBy("key")
                  .agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("low_id"), F.first("vector").alias("vector"))
                  .withColumn("node", F.xxhash64("key")), "distinct-vectors")
    blocks = max(1, math.ceil(same.count() / block_rows))
    dealt = same.select("node", "copies", "vector", F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int").alias("block"))
    tiles = (dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .withColumn("tile_a", F.least("block", "other")).withColumn("tile_b", F.greatest("block", "other"))
             .withColumn("width", F.size("vector")).drop("other"))
    found = staged(tiles.groupBy("tile_a", "tile_b", "width").applyInArrow(_compare(threshold), LINK_SCHEMA), "vector-links")
    links = found.groupBy(F.col("a").alias("linked")).agg(F.sum("links").alias("links"))
    stars = components(found.select("a", "b"))
    rooted = (same.select("key", "node", "copies", "low_id")
              .join(stars.withColumnRenamed("node", "child"), F.col("node") == F.col("child"), "left")
              .join(links, F.col("node") == F.col("linked"), "left")
              .select(F.col("key").alias("of_key"), "low_id", F.coalesce("root", "node").alias("root"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    lowest = rooted.groupBy("root").agg(F.min("low_id").alias("component_id"))
    groups = rooted.join(lowest, "root").select("of_key", "component_id", "n_links")
    groups = staged(groups, "vector-groups")
    return (rows.select("vec_id", "key").join(groups, F.col("key") == F.col("of_key"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every vector of ``embeddings``."""
    return link_vectors(spark.read.parquet(table_path(folder, "embeddings")))
