"""Connected components of a link table, by alternating stars.

Each round links every node's larger neighbours to the node's smallest
neighbour, then every node and its smaller neighbours to the smallest of them
(Kiveris et al., "Connected Components in MapReduce and Beyond"). Only
aggregates and joins run, so no component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import staged


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: long) that is not itself the
    smallest of its component; root is the smallest node reachable. Self links and
    NULLs are ignored."""
    cur = staged(links.where(F.col("a") != F.col("b"))
                 .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    seen = _fingerprint(cur)
    while seen[0]:
        ends = cur.unionAll(cur.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = staged(ends.groupBy("node").agg(F.min("root").alias("low"))
                     .select(F.col("node").alias("hub"), F.least("node", "low").alias("low")), "links")
        big = staged(cur.join(low, cur["root"] == low["hub"]).select("node", F.col("low").alias("root")).distinct(),
                     "links")
        low = staged(big.groupBy("node").agg(F.min("root").alias("low")).withColumnRenamed("node", "hub"), "links")
        nxt = (big.join(low, big["node"] == low["hub"]).where(F.col("root") != F.col("low"))
               .select(F.col("root").alias("node"), F.col("low").alias("root"))
               .unionAll(low.select(F.col("hub").alias("node"), F.col("low").alias("root"))).distinct())
        cur = staged(nxt, "links")
        now = _fingerprint(cur)
        if now == seen:
            break
        seen = now
    return cur
