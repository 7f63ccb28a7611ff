"""Merkle manifest of a dataset: one digest that stands for all rows, and for every row
the proof that it is part of it.

Rows are leaves of one tree per group (language, say), in id order, and the groups' roots
are the leaves of a last tree. Consecutive nodes are hashed together in runs of eight.

Blocks of 512 consecutive leaves hash their own subtree. Their roots are then swapped like
in a butterfly network: in each round aligned runs of eight blocks (then of eight such runs,
and so on) exchange their digests, and every block hashes the common ancestor itself. So after
the last round each block knows the root and all siblings on the way there, without a pass
back down the tree, and no task ever holds more than one run or block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import staged

FANOUT = 8
BLOCK_LEVELS = 3
BLOCK = FANOUT ** BLOCK_LEVELS

PROOF = "array<struct<before:string,after:string>>"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 over the fields: each as its length in bytes, a colon and its text, or '-' if NULL."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in text]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest and the siblings of its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all siblings of a proof, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def placed(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Columns place (from 0, by ``order`` within ``tree``) and size (rows of the tree).

    Rows are sorted over range partitions and numbered where they lie; only the number of
    rows per partition and tree is summed up, so a tree may span any number of tasks.
    """
    keys = [F.col(c).asc_nulls_first() for c in (tree, *order)]
    lying = staged(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                   .withColumn("at", F.monotonically_increasing_id()), "sorted-leaves")
    lying = lying.withColumn("partition", F.shiftright("at", 33))
    runs = lying.groupBy(F.col(tree).alias("run_tree"), F.col("partition").alias("run_partition")).agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("run_tree")
    runs = (runs.withColumn("upto", F.sum("n").over(whole.orderBy("run_partition")))
            .withColumn("size", F.sum("n").over(whole)))
    return (lying.join(runs, F.col(tree).eqNullSafe(F.col("run_tree")) & (F.col("partition") == F.col("run_partition")))
            .withColumn("place", F.col("at") - F.col("first") + F.col("upto") - F.col("n"))
            .select(*rows.columns, "place", "size"))


def _step(level: Column, at: Column) -> Column:
    """Siblings of node ``at`` of a level: those of its run before it and after it, joined."""
    inside = at % FANOUT
    return F.struct(F.array_join(F.slice(level, at - inside + 1, inside), "").alias("before"),
                    F.array_join(F.slice(level, at + 2, FANOUT - 1 - inside), "").alias("after"))


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(level) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(level, i * FANOUT + 1, FANOUT), ""), 256))


def _block_steps(leaf: Column) -> Column:
    """Proof steps of a block's leaf inside the block; a small tree has fewer levels."""
    steps = [F.when(F.col("size") > FANOUT ** i, _step(F.col(f"level{i}"), F.floor(leaf / FANOUT ** i).cast("int")))
             for i in range(BLOCK_LEVELS)]
    return F.filter(F.array(*steps), F.isnotnull)


def swapped(parts: DataFrame, tree: str) -> DataFrame:
    """Adds proof, and turns digest into the root, for subtree roots (tree, place, size, digest).

    In a round of width w, place p meets the places that differ from it only in the digit
    p / w % 8. Where the last run of a tree is short, its members send their digest to several
    places each, so that every place hears of every run.
    """
    largest = parts.agg(F.max("size")).first()[0] or 0
    parts, width = parts.withColumn("proof", F.array().cast(PROOF)), 1
    while width < largest:
        open_ = F.col("size") > width
        run, member = F.floor(F.col("place") / width), F.col("place") % width
        members = F.least(F.lit(width), F.col("size") - run * width)
        sent = parts.withColumn("run", run).withColumn(
            "slot", F.explode(F.when(open_, F.sequence(member, F.lit(width - 1).cast("long"), members))
                              .otherwise(F.array(member))))
        group = Window.partitionBy(tree, F.floor(F.col("run") / FANOUT), "slot")
        heard = sent.withColumn("heard", F.collect_list(F.struct("run", "digest")).over(group)).where(
            F.col("slot") == member).withColumn("heard", F.array_sort("heard"))
        side = {name: F.array_join(F.transform(F.filter("heard", keep), lambda s: s["digest"]), "") for name, keep in
                (("before", lambda s: s["run"] < F.col("run")), ("after", lambda s: s["run"] > F.col("run")))}
        step = F.struct(*[s.alias(name) for name, s in side.items()])
        parts = (heard.withColumn("step", step)
                 .withColumn("digest", F.when(open_, F.sha2(F.concat("step.before", "digest", "step.after"), 256))
                             .otherwise(F.col("digest")))
                 .withColumn("proof", F.when(open_, F.concat("proof", F.array("step"))).otherwise(F.col("proof")))
                 .drop("run", "slot", "heard", "step"))
        width *= FANOUT
    return parts


def build_manifest(leaves: DataFrame, tree: str = "lang", order: str = "doc_id") -> DataFrame:
    """Adds subroot, root and proof to every row of ``leaves`` (leaf: its digest, hex).

    Leaves stand by ``order``, NULL first, in the tree of their ``tree`` value; the trees' roots stand
    by that value, NULL first. Both sort by bytes. Rows that share an id stand by digest, so repeated
    rows change the root but not from run to run. A tree of one leaf has that leaf as its root. An
    empty table gives an empty result. Other columns (of types that can be sorted) are kept; ones
    called subroot, root or proof are replaced.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    rows = leaves.select(F.col(tree).alias("tree"), F.col(order).alias("id"), "leaf", F.struct(*kept).alias("row"))
    blocks = (placed(rows, "tree", ["id", "leaf"])
              .groupBy("tree", "size", F.floor(F.col("place") / BLOCK).alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct(F.col("place"), F.col("leaf"), F.col("row")))).alias("entries"))
              .withColumn("level0", F.col("entries.leaf")))
    for i in range(BLOCK_LEVELS):
        blocks = blocks.withColumn(f"level{i + 1}", F.when(F.col("size") > FANOUT ** i, _parents(F.col(f"level{i}")))
                                   .otherwise(F.col(f"level{i}")))
    blocks = staged(blocks, "manifest-blocks")
    upper = swapped(blocks.select(F.col("tree").alias("of_tree"), F.col("block").alias("place"),
                                  F.ceil(F.col("size") / BLOCK).alias("size"),
                                  F.col(f"level{BLOCK_LEVELS}")[0].alias("digest")), "of_tree")
    upper = staged(upper.select("of_tree", "place", F.col("digest").alias("subroot"), F.col("proof").alias("upper")),
                   "manifest-subroots")
    trees = placed(upper.where("place = 0").select(F.lit(0).alias("all"), "of_tree", "subroot"), "all", ["of_tree"])
    top = staged(swapped(trees.withColumnRenamed("subroot", "digest"), "all").select(
        F.col("of_tree").alias("top_tree"), F.col("digest").alias("root"), F.col("proof").alias("top")), "manifest-root")
    items = F.transform("entries", lambda e, i: F.struct(e["row"].alias("row"), _block_steps(i).alias("lower")))
    return (blocks.join(upper, F.col("tree").eqNullSafe(F.col("of_tree")) & (F.col("block") == F.col("place")))
            .join(top, F.col("tree").eqNullSafe(F.col("top_tree")))
            .select("subroot", "root", "upper", "top", F.explode(items).alias("item"))
            .select("item.row.*", "subroot", "root", F.concat("item.lower", "upper", "top").alias("proof")))
