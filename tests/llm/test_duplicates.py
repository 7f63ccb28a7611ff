"""Passage, document, vector and line de-duplication against brute-force versions."""

from __future__ import annotations

import random
import time
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest
from cleanledger.llm.embedding_dedup import link_vectors
from cleanledger.llm.graph import components
from cleanledger.llm.simhash_dedup import BKTree, group_near_duplicates, keep_one_per_group, link_fingerprints
from cleanledger.llm.staging import staged
from cleanledger.llm.substring_dedup import remove_repeated_passages


def groups_of(n, pairs):
    low = list(range(n))

    def root(i):
        while low[i] != i:
            i = low[i]
        return i

    for a, b in pairs:
        a, b = root(a), root(b)
        low[max(a, b)] = min(a, b)
    return [root(i) for i in range(n)]


def test_repeated_passages_equal_brute_force(docs, no_docs):
    rows = [(r.doc_id, (r.text or "").encode().split()) for r in docs.collect()]
    starts = Counter(tuple(w[i:i + 35]) for _, w in rows for i in range(len(w) - 34))
    want = Counter()
    for doc_id, w in rows:
        gone = {j for i in range(len(w) - 34) if starts[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        want[doc_id, len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()] += 1
    got = remove_repeated_passages(docs).collect()
    assert Counter(tuple(r[:4]) for r in got) == want
    assert sum(r.n_removed for r in got) > 500
    assert all(f.length >= 35 for r in got for f in r.factors)
    assert remove_repeated_passages(no_docs).count() == 0


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_document_groups_equal_brute_force(docs, no_docs):
    rows = docs.select("doc_id", "text").collect()
    fps = [plain_simhash(r.text) for r in rows]
    near = [(i, j) for i in range(len(fps)) for j in range(i) if (fps[i] ^ fps[j]).bit_count() <= 2]
    group = groups_of(len(fps), near)
    low = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None)
           for g in set(group)}
    got = Counter((r.doc_id, r.fp & (2 ** 64 - 1), r.component_id) for r in group_near_duplicates(docs).collect())
    assert got == Counter((r.doc_id, f, low[g]) for r, f, g in zip(rows, fps, group))
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(group))
    assert group_near_duplicates(no_docs).count() == keep_one_per_group(no_docs).count() == 0


def test_search_tree_and_tiles_lose_no_link(spark):
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    values = {centre} | {centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(150)}
    values = sorted(values | {rng.getrandbits(64) for _ in range(150)})
    tree = BKTree(values)
    for v in values[::7]:
        assert sorted(tree.within(v, 5)) == [i for i, w in enumerate(values) if (v ^ w).bit_count() <= 5]
    signed = [v - 2 ** 64 if v >> 63 else v for v in values]
    fps = spark.createDataFrame([(v,) for v in signed], "fp long")
    found = components(link_fingerprints(fps, 2, tree_size=16)).collect()
    order = {v: i for i, v in enumerate(sorted(signed))}
    near = [(order[a], order[b]) for a in signed for b in signed if a < b
            and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2]
    want = groups_of(len(signed), near)
    assert {order[r.node]: order[r.root] for r in found} == {i: g for i, g in enumerate(want) if i != g}


def test_components_of_a_long_chain(spark):
    ids = list(range(200))
    random.Random(1).shuffle(ids)
    links = spark.createDataFrame([*zip(ids, ids[1:]), (500, 501), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {i: 0 for i in range(1, 200)} | {501: 500}


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 16))
    x = np.concatenate([base, base[:20] + rng.normal(size=(20, 16)) * 0.12, base[:5], base[:8] * 3]).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None, *[1.0] * 15], None),
           (904, [float("inf")] * 16, 1), (905, [1.0, 2.0], 1), (906, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    group = groups_of(len(x), np.argwhere(close).tolist())
    want = {i: (int(close[i].sum()), g, g == i) for i, g in enumerate(group)} | {r[0]: (0, r[0], True) for r in odd}
    for block_rows in (4096, 16):
        got = {r.vec_id: tuple(r[1:]) for r in link_vectors(table, block_rows=block_rows).collect()}
        assert got == want
    assert link_vectors(table.limit(0)).count() == 0


def plain_edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_steps_leave_no_shuffle_files(spark):
    """A written step needs its shuffle no more, so the disk holds one step's at a time."""
    def shuffle_files():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {f for f in files.mkString("\n").split("\n") if "shuffle_" in f}

    before = shuffle_files()
    rows = staged(spark.range(1000).repartition(7), "repartitioned")
    for _ in range(50):
        left = {f for f in shuffle_files() - before if f.endswith(".data")}
        if not left:
            break
        time.sleep(0.1)
    assert not left
    assert rows.count() == 1000
