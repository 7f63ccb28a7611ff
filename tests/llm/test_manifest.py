"""The dataset manifest against a plain Merkle tree; all rows are made up here."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cleanledger.llm.manifest import build_manifest, folded, leaf_digest, proof_digest, swapped


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of the nodes and each one's siblings, (before, after) per level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            start = i - i % 8
            proofs[leaf].append(("".join(nodes[start:i]), "".join(nodes[i + 1:start + 8])))
        nodes, at = [sha("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)], [i // 8 for i in at]
    return nodes[0], proofs


@pytest.fixture(scope="module")
def rows():
    """Trees of 1, 8, 9, 512, 513 and 1,100 leaves, one without a name, with repeated rows and ids."""
    sizes = {None: 9, "a": 1, "b": 8, "é": 513, "z": 1100, "B": 512, "": 70, "c": 2, "d": 3}
    out = [(i * 7 % 5003, f"text {i} {lang}", lang, None, "x") for lang, n in sizes.items() for i in range(n)]
    return out + [out[0], out[0], (out[0][0], "other", None, None, "y"), (None, None, "b", None, None), (None, None, None, None, None)]


def test_manifest_equals_plain_tree(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, root string, tree string").repartition(7)
    leaves = df.withColumn("leaf", leaf_digest(F.col("doc_id"), F.col("text")))
    built = build_manifest(leaves)
    assert built.columns == ["doc_id", "text", "lang", "tree", "leaf", "subroot", "root", "proof"]
    trees = defaultdict(list)
    for i, text, lang, *_ in rows:
        leaf = sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text)))
        trees[lang].append((i is not None, i or 0, leaf))
    langs = sorted(trees, key=lambda g: (g is not None, (g or "").encode()))
    subs = {g: plain_tree([leaf for *_, leaf in sorted(trees[g])]) for g in langs}
    root, tops = plain_tree([subs[g][0] for g in langs])
    want = Counter((leaf, g, subs[g][0], root, sha("".join(b + a for b, a in proof + top)))
                   for g, top in zip(langs, tops) for (*_, leaf), proof in zip(sorted(trees[g]), subs[g][1]))
    got = built.select("leaf", "lang", "subroot", "root", proof_digest(F.col("proof")), folded(F.col("leaf"), F.col("proof"))).collect()
    assert all(r[5] == r[3] for r in got)
    assert Counter(tuple(r[:5]) for r in got) == want


def test_every_part_hears_of_every_run(spark):
    sizes = [1, 2, 8, 9, 63, 65, 130, 520]
    parts = [(n, place, n, sha(f"{n} {place}")) for n in sizes for place in range(n)]
    got = swapped(spark.createDataFrame(parts, "tree long, place long, size long, digest string"), "tree").collect()
    assert len(got) == len(parts)
    want = {n: plain_tree([d for t, _, _, d in parts if t == n]) for n in sizes}
    for r in got:
        assert (r.digest, [tuple(s) for s in r.proof]) == (want[r.tree][0], want[r.tree][1][r.place])


def test_changed_leaf_does_not_lead_to_the_root(spark):
    df = spark.createDataFrame([(i, sha(str(i)), "en") for i in range(20)], "doc_id long, leaf string, lang string")
    wrong = F.when(F.col("doc_id") == 4, F.sha2(F.lit("changed"), 256)).otherwise(F.col("leaf"))
    bad = build_manifest(df).where(folded(wrong, F.col("proof")) != F.col("root")).collect()
    assert [r.doc_id for r in bad] == [4]


def test_empty_table(spark):
    assert build_manifest(spark.createDataFrame([], "doc_id long, leaf string, lang string")).collect() == []
