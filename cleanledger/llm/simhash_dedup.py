"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

A fingerprint's bit is set if more than half of the document's word shingles
have it set in their 64-bit hash. Fingerprints that differ in at most ``radius``
bits are linked, and linked documents form groups.

Two fingerprints within the radius agree on at least one of radius + 1 bit
blocks, so the distinct fingerprints are dealt into shards by block value. Each
shard is searched with a BK-tree: a node's children are keyed by their integer
Hamming distance to it, and a search follows only edges within the radius of
its own distance. A shard's tree goes to the tasks that search it and to no
other, and has a bounded size: a block value shared by many fingerprints is
searched in tiles.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..sources.tables import table_path
from .graph import components
from .staging import staged
from .text import with_row_key
from .tiles import map_groups, tiled

SHINGLE = 3
RADIUS = 2
SEED = 42
TREE_SIZE = 2048


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in more than half of ``hashes``."""
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 16384):
        part = hashes[i:i + 16384]
        ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """Fingerprint of a text's word shingles, A-Z lower-cased; 0 without words."""
    words = text.encode("utf-8").lower().split() if text else []
    if not words:
        return 0
    if len(words) < shingle:
        return xxh64_intdigest(b" ".join(words), SEED)
    runs = zip(*(words[i:] for i in range(shingle)))
    n = len(words) - shingle + 1
    return majority_bits(np.fromiter((xxh64_intdigest(b" ".join(r), SEED) for r in runs), np.uint64, n))


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))
    return run(text)


class BKTree:
    """Distinct 64-bit numbers, each node's children keyed by Hamming distance to it."""

    def __init__(self, values: list[int]):
        self.values = values
        self.children: list[dict[int, int]] = [{} for _ in values]
        for i in range(1, len(values)):
            at, v = 0, values[i]
            while (nxt := self.children[at].setdefault((v ^ values[at]).bit_count(), i)) != i:
                at = nxt

    def within(self, value: int, radius: int) -> list[int]:
        """Positions of the values at most ``radius`` bits from ``value``."""
        found, open_nodes = [], [0]
        while open_nodes:
            at = open_nodes.pop()
            d = (value ^ self.values[at]).bit_count()
            if d <= radius:
                found.append(at)
            open_nodes += [c for k, c in self.children[at].items() if d - radius <= k <= d + radius]
        return found


def root_of(parent: list[int], i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def _search(radius: int):
    def search(group: pa.Table) -> pa.RecordBatch | None:
        """Links every fingerprint of a shard to one representative of its neighbours."""
        values = [v & (2 ** 64 - 1) for v in group.column("fp").to_pylist()]
        tree, parent = BKTree(values), list(range(len(values)))
        for i, v in enumerate(values):
            for j in tree.within(v, radius):
                a, b = root_of(parent, i), root_of(parent, j)
                parent[max(a, b)] = min(a, b)
        links = [(i, r) for i in range(len(values)) if (r := root_of(parent, i)) != i]
        if not links:
            return None
        fps = group.column("fp").to_numpy()
        a, b = (fps[list(x)] for x in zip(*links))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
    return search


def bit_blocks(fp: Column, blocks: int) -> Column:
    """Array of structs (block, bits): the fingerprint cut into nearly equal bit ranges."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    return F.array(*[F.struct(F.lit(i).alias("block"),
                              F.shiftrightunsigned(fp, a).bitwiseAND(F.lit(2 ** (b - a) - 1)).alias("bits"))
                     for i, (a, b) in enumerate(zip(edges, edges[1:]))])


def link_fingerprints(fps: DataFrame, radius: int, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links (a, b) that connect exactly the distinct fingerprints ``fp`` which a chain
    of steps of at most ``radius`` bits connects."""
    shards = fps.select("fp", F.inline(bit_blocks(F.col("fp"), radius + 1)))
    return map_groups(tiled(shards, ["block", "bits"], "fp", tree_size), ["block", "bits", "tile_a", "tile_b"],
                      _search(radius), "a long, b long")


def fingerprint_groups(prints: DataFrame, radius: int) -> DataFrame:
    """group_fp, root (the same for all fingerprints of a group) and component_id (the
    smallest doc_id of the group) for every distinct fp of ``prints`` (doc_id, fp)."""
    distinct = staged(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    stars = components(link_fingerprints(distinct.select("fp"), radius))
    rooted = (distinct.join(stars, F.col("fp") == F.col("node"), "left")
              .select("fp", "first_id", F.coalesce("root", "fp").alias("root")))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return staged(rooted.join(lowest, "root").select(F.col("fp").alias("group_fp"), "root", "component_id"), "groups")


def group_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """doc_id, fp (the fingerprint as a long) and component_id, the smallest doc_id of the
    document's group, for every row of ``docs`` (doc_id, text).

    Texts without words (NULL, empty or blank) have fingerprint zero and are linked like
    any other; texts shorter than a shingle count as one shingle. Repeated rows fall in
    one group. A group whose ids are all NULL has a NULL component_id.
    """
    prints = staged(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fp")), "fingerprints")
    groups = fingerprint_groups(prints, radius)
    return prints.join(groups, F.col("fp") == F.col("group_fp")).select("doc_id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """The row of ``docs`` (doc_id, text and any other columns) with the smallest doc_id of
    each near-duplicate group. NULL is the smallest id; among equal ids the text decides,
    and of rows repeated in both one stays."""
    prints = staged(with_row_key(docs).select("row_id", "row_text_hash", "doc_id",
                                              fingerprint(F.col("text"), shingle).alias("fp")), "fingerprints")
    groups = fingerprint_groups(prints, radius)
    kept = (prints.join(groups, F.col("fp") == F.col("group_fp")).groupBy("root", "row_id", "row_text_hash")
            .agg(F.count(F.lit(1)).alias("times"))
            .groupBy("root").agg(F.min(F.struct("row_id", "row_text_hash", "times")).alias("first"))
            .select("first.*"))
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce("doc_id", F.lit(-(2 ** 63))).alias("row_id"),
                       F.xxhash64("text").alias("row_text_hash")).join(staged(kept, "kept"), ["row_id", "row_text_hash"])
    once = rows.where("times = 1").unionAll(rows.where("times > 1").dropDuplicates(["row_id", "row_text_hash"]))
    return once.select("doc.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate group of every document of ``documents``."""
    out = group_near_duplicates(spark.read.parquet(table_path(folder, "documents")))
    return out.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
