"""Exact top-k search by inner product, with the three-phase uniform threshold algorithm.

Vectors are cut into slices of their components, and each slice is a list of its own: it
scores every vector, but only its share of the inner product. A query is answered in
three phases:

1. Every slice names its best entries. Their whole scores are worked out, and the k-th best is
   a safe cutoff, since the answer can only be better.
2. An entry of the answer reaches the cutoff divided by the number of slices in at least one
   slice. Every slice hands over the entries that do. A block of vectors whose best entries
   together stay below the cutoff is not visited again.
3. Entries known from every slice are summed; the others are looked up.

Equal vectors are scored once. Queries meet the vectors block by block, so a task holds one
block of each, whatever the size of the table.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .staging import staged

MATCHES = 5
SCALE = 256
SLICES = 2
BLOCK_ROWS = 4096
QUERY_ROWS = 512

# Below this, sums of products are whole numbers that doubles hold exactly.
EXACT = 2.0 ** 53
# The cutoff of a query with fewer entries than it asks for: below any score.
NONE_YET = -(2 ** 62)

SCORED = "query long, node long, block int, slice int, score long"
TILE = ["query_block", "block", "slice", "width"]


def _codes(table: pa.Table) -> np.ndarray:
    return table.column("part").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def _products(queries: pa.Table, vectors: pa.Table) -> np.ndarray:
    """Inner products of two blocks, exact: by doubles where these hold every sum."""
    q, v = _codes(queries), _codes(vectors)
    most = [float(np.abs(a.astype(np.float64)).max(initial=0)) for a in (q, v)]
    if most[0] * most[1] * max(1, q.shape[1]) < EXACT:
        return (q.astype(np.float64) @ v.astype(np.float64).T).astype(np.int64)
    return q @ v.T


def _entries(queries: pa.Table, vectors: pa.Table, i: np.ndarray, j: np.ndarray, score: np.ndarray) -> pa.Table:
    block, part = (np.full(len(i), vectors.column(c)[0].as_py(), np.int32) for c in ("block", "slice"))
    return pa.table([queries.column("query").to_numpy()[i], vectors.column("node").to_numpy()[j], block, part, score],
                    names=["query", "node", "block", "slice", "score"])


def _best_entries(k: int):
    """The k best entries of a slice of a block for every query."""
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        score = _products(queries, vectors)
        n = min(k, score.shape[1])
        j = np.argpartition(-score, n - 1, axis=1)[:, :n].ravel()
        i = np.repeat(np.arange(len(score)), n)
        return _entries(queries, vectors, i, j, score[i, j])
    return run


def _sufficient_entries(slices: int):
    """All entries of a slice of a block that can belong to an entry at or above the cutoff."""
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        cutoff, elsewhere = (queries.column(c).to_numpy() for c in ("cutoff", "elsewhere"))
        least = np.maximum(-(-cutoff // slices), cutoff - elsewhere)
        score = _products(queries, vectors)
        i, j = np.nonzero(score >= least[:, None])
        return _entries(queries, vectors, i, j, score[i, j])
    return run


def _meeting(queries: DataFrame, vectors: DataFrame, work) -> DataFrame:
    """``work`` on each pair of a block of queries and a slice of a block of vectors."""
    def run(q: pa.Table, v: pa.Table) -> pa.Table:
        if q.num_rows and v.num_rows:
            return work(q, v)
        return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64())],
                        names=["query", "node", "block", "slice", "score"])
    return queries.groupBy(*TILE).cogroup(vectors.groupBy(*TILE)).applyInArrow(run, SCORED)


def _best_rows(scored: DataFrame, nodes: DataFrame, k: int) -> DataFrame:
    """The k best rows (query, vec_id, score, rank) of scored nodes, each standing for its equal vectors."""
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    copies = nodes.select(F.col("node").alias("of_node"), F.explode("ids").alias("vec_id"))
    return (scored.join(copies, F.col("node") == F.col("of_node")).select("query", "vec_id", "score")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))


def _looked_up(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Whole scores of (query, node) pairs."""
    a, b = (nodes.select(F.col("node").alias(f"of_{c}"), F.col("codes").alias(c)) for c in ("left", "right"))
    products = F.zip_with("left", "right", lambda x, y: x * y)
    return (pairs.join(a, F.col("query") == F.col("of_left")).join(b, F.col("node") == F.col("of_right"))
            .select("query", "node", F.aggregate(products, F.lit(0).cast("long"), lambda s, x: s + x).alias("score")))


def top_matches(vectors: DataFrame, asks: Column, k: int = MATCHES, scale: int = SCALE, slices: int = SLICES,
                block_rows: int = BLOCK_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """query_id, rank, vec_id and score: the ``k`` vectors with the largest inner product for each
    row of ``vectors`` (vec_id, embedding) for which ``asks`` holds, ties going to the smaller vec_id.

    Components become floor(scale x component) first, so scores are whole. A row is no match of
    itself. Rows without an id and those whose vector is NULL or holds a NULL or non-finite component
    take no part. An id counts once: of rows sharing one, the smallest vector stands. Vectors of
    different lengths are never compared, and a query with fewer than ``k`` others gets them all.
    An empty table gives an empty result. Scores must fit a long.
    """
    v = F.col("embedding").cast("array<double>")
    usable = F.col("vec_id").isNotNull() & F.forall(v, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < F.lit(float("inf"))))
    rows = staged(vectors.where(usable).select("vec_id", F.transform(v, lambda e: F.floor(e * scale)).alias("codes"),
                                               asks.alias("asks"))
                  .groupBy("vec_id").agg(F.min("codes").alias("codes"), F.bool_or("asks").alias("asks")), "search-rows")
    # A query may meet itself among its equals, so one row more than it asks for is kept throughout.
    first = Window.partitionBy("codes").orderBy("vec_id")
    nodes = staged(rows.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= k + 1).groupBy("codes")
                   .agg(F.min("vec_id").alias("node"), F.collect_list("vec_id").alias("ids")), "search-nodes")
    queries = staged(rows.where("asks").select("vec_id", F.col("codes").alias("asked"))
                     .join(nodes, F.col("asked") == F.col("codes")).select(F.col("vec_id").alias("query_id"), "node"),
                     "search-queries")
    asked = nodes.join(queries.select("node").distinct(), "node", "left_semi")
    blocks, query_blocks = max(1, math.ceil(nodes.count() / block_rows)), max(1, math.ceil(asked.count() / query_rows))

    cut = F.ceil(F.size("codes") / slices).cast("int")
    parts = F.explode(F.transform(F.sequence(F.lit(0), F.lit(slices - 1)), lambda s: F.struct(
        s.alias("slice"), F.slice("codes", s * cut + 1, cut).alias("part"))))
    sliced = nodes.select("node", F.size("codes").alias("width"), parts.alias("p")).select("node", "width", "p.*")
    block = F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int")
    query_block = F.pmod(F.xxhash64("node", F.lit("query")), F.lit(query_blocks)).cast("int")
    lists = staged(sliced.withColumn("block", block), "search-lists")
    terms = staged(sliced.join(asked.select("node"), "node", "left_semi")
                   .select(F.col("node").alias("query"), "width", "slice", "part", query_block.alias("query_block")),
                   "search-terms")
    tiles = lists.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))

    everywhere = terms.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    gathered = staged(_meeting(everywhere, tiles, _best_entries(k + 1)), "search-gathered")
    top = Window.partitionBy("query", "slice").orderBy(F.desc("score"), "node")
    named = (gathered.withColumn("nth", F.row_number().over(top)).where(F.col("nth") <= k + 1)
             .select("query", "node").distinct())
    cutoffs = (_best_rows(_looked_up(named, nodes), nodes, k + 1).where(F.col("rank") == k + 1)
               .select(F.col("query").alias("of_query"), F.col("score").alias("cutoff")))

    peaks = gathered.groupBy("query", "block", "slice").agg(F.max("score").alias("peak"))
    peaks = peaks.withColumn("elsewhere", F.sum("peak").over(Window.partitionBy("query", "block")) - F.col("peak"))
    due = (peaks.join(cutoffs, F.col("query") == F.col("of_query"), "left")
           .withColumn("cutoff", F.coalesce("cutoff", F.lit(NONE_YET)))
           .where((F.col("peak") >= F.col("cutoff") / slices) & (F.col("peak") + F.col("elsewhere") >= F.col("cutoff")))
           .select("query", "block", "slice", "cutoff", "elsewhere"))
    due = staged(due.join(terms, ["query", "slice"]), "search-due")
    collected = staged(_meeting(due, tiles.join(due.select(*TILE).distinct(), TILE, "left_semi"), _sufficient_entries(slices)),
                       "search-collected")

    known = collected.groupBy("query", "node").agg(F.sum("score").alias("score"), F.count(F.lit(1)).alias("lists"))
    whole = known.where(F.col("lists") == slices).select("query", "node", "score").unionByName(
        _looked_up(known.where(F.col("lists") < slices).select("query", "node"), nodes))
    best = staged(_best_rows(whole, nodes, k + 1).select("query", "vec_id", "score"), "search-best")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (queries.join(best, F.col("node") == F.col("query")).where(F.col("vec_id") != F.col("query_id"))
            .select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k))


def embedding_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The best matches of every 50th vector of ``embeddings`` among all its vectors."""
    return top_matches(spark.read.parquet(table_path(folder, "embeddings")), F.col("vec_id") % 50 == 0)
