"""K-means on integer vectors, each vector finding its centroid by the threshold algorithm.

Every dimension has a list of the centroids sorted by their value there. From a
vector's own value each list is walked outward, nearest centroid first. A centroid
met for the first time gets its whole distance. The frontier, the squared gaps of the
last centroids met summed over all lists, is the least any unmet centroid can have, so
the walk ends once the frontier is above the best distance (not at it: an unmet
centroid may still tie and have the smaller number).

All sums are whole numbers, so the outcome does not depend on how rows are dealt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .staging import staged

CENTROIDS = 8
ROUNDS = 10
DIMENSIONS = 64
SCALE = 1024
SEED = 3
# Vectors that walk their lists together; bounds the memory of a task.
WALK_ROWS = 2048

FAR = np.iinfo(np.int64).max


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; ties go to the smaller number."""
    order = np.argsort(centroids, axis=0, kind="stable")
    lists, (k, dims) = np.take_along_axis(centroids, order, axis=0), centroids.shape
    cluster, distance = np.zeros(len(vectors), np.int32), np.zeros(len(vectors), np.int64)
    across = np.arange(dims)
    for start in range(0, len(vectors), WALK_ROWS):
        rows = np.arange(start, min(start + WALK_ROWS, len(vectors)))
        x = vectors[rows]
        right = np.stack([np.searchsorted(lists[:, d], x[:, d]) for d in range(dims)], axis=1)
        left = right - 1
        known = np.full((len(rows), k), FAR)
        while len(rows):
            gap_left = np.where(left >= 0, x - lists[np.maximum(left, 0), across], FAR)
            gap_right = np.where(right < k, lists[np.minimum(right, k - 1), across] - x, FAR)
            go_left = gap_left <= gap_right
            met = np.zeros(known.shape, bool)
            met[np.arange(len(rows))[:, None], order[np.where(go_left, left, right), across]] = True
            i, c = np.nonzero(met & (known == FAR))
            known[i, c] = np.square(x[i] - centroids[c]).sum(axis=1)
            best = known.min(axis=1)
            done = (np.square(np.minimum(gap_left, gap_right)).sum(axis=1) > best) | (known != FAR).all(axis=1)
            cluster[rows[done]], distance[rows[done]] = known[done].argmin(axis=1), best[done]
            left, right = left - go_left, right + ~go_left
            rows, x, known, left, right = (a[~done] for a in (rows, x, known, left, right))
    return cluster, distance


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("codes").flatten().to_numpy().reshape(batch.num_rows, -1)


def _cluster_sums(centroids: np.ndarray):
    """Per task and centroid: number and componentwise sum of the vectors nearest to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            x = _matrix(batch)
            cluster, _ = nearest_centroids(x, centroids)
            np.add.at(sums, cluster, x)
            counts += np.bincount(cluster, minlength=len(centroids))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(centroids), dtype=np.int32)), pa.array(counts),
                                          pa.array(list(sums), pa.list_(pa.int64()))], names=["cluster", "n", "sums"])
    return run


def _assignments(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest_centroids(_matrix(batch), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])
    return run


def _moved(kept: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the floor of their vectors' mean, or unmoved if they have none."""
    sums = (kept.select("codes").mapInArrow(_cluster_sums(centroids), "cluster int, n long, sums array<long>")
            .select("cluster", "n", F.posexplode("sums").alias("dim", "value"))
            .groupBy("cluster", "dim").agg(F.sum("n").alias("n"), F.sum("value").alias("value")).where("n > 0"))
    out = centroids.copy()
    for r in sums.collect():                # at most one row per centroid and dimension
        out[r["cluster"], r["dim"]] = r["value"] // r["n"]
    return out


def cluster_vectors(vectors: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, dims: int = DIMENSIONS,
                    scale: int = SCALE, seed: int = SEED) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia and centroid_sha256 of every usable
    row of ``vectors`` (vec_id, embedding).

    A row is usable if its vector has exactly ``dims`` components, none NULL or non-finite;
    others are left out. Components become floor(scale x component). The first centroids are
    the vectors whose ``seed:vec_id`` has the smallest SHA-256. Repeated rows count as vectors of
    their own, and a NULL id is kept but starts no cluster unless nothing else is left. With fewer
    than ``k`` vectors there are as many clusters; an empty table gives an empty result.
    Squared distances must fit a long.
    """
    v = F.col("embedding").cast("array<double>")
    usable = (F.size(v) == dims) & F.forall(v, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < F.lit(float("inf"))))
    kept = staged(vectors.where(usable).select("vec_id", F.transform(v, lambda e: F.floor(e * scale)).alias("codes")),
                  "vector-codes")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(draw.asc_nulls_last(), "codes").limit(k).collect()
    centroids = np.array([r["codes"] for r in first], np.int64).reshape(-1, dims)
    for _ in range(rounds if first else 0):
        moved = _moved(kept, centroids)
        if (moved == centroids).all():
            break
        centroids = moved
    assigned = staged(kept.mapInArrow(_assignments(centroids), "vec_id long, cluster int, distance long") if first
                      else kept.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")),
                      "vector-clusters")
    spread = {r["cluster"]: r["d"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    digest = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    facts = kept.sparkSession.createDataFrame(
        [(c, d, sum(spread.values()), digest[c]) for c, d in spread.items()],
        "number int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (assigned.join(F.broadcast(facts), F.col("cluster") == F.col("number"))
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster, squared distance and inertia of every usable vector of ``embeddings``."""
    return cluster_vectors(spark.read.parquet(table_path(folder, "embeddings")))
