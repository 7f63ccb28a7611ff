"""Source mixing, sequence packing and the archive audit."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cleanledger.llm.packing import pack_documents, pack_lengths, read_tokenizer
from cleanledger.llm.source_mix import choose_lengths, knapsack, mix_sources, word_targets
from cleanledger.llm.warc_audit import audit_replicas, record_hashes, warc_record


def test_targets_share_out_what_small_sources_cannot_take():
    got = word_targets({"a": 10, "b": 1000, "c": 990, None: 0})
    assert got["a"] == 30 and got[None] == 0
    assert math.isclose(sum(got.values()), 2000)
    assert math.isclose(got["b"], 2 * got["c"])
    assert word_targets({}) == {} and word_targets({None: 0}) == {None: 0.0}


def test_knapsack_finds_the_largest_sum():
    assert knapsack([3, 5], [2, 1], 10) == [1, 1]
    assert knapsack([3, 5], [3, 2], 11) == [2, 1]
    assert knapsack([7], [4], 6) == [0]


def test_many_lengths_with_few_documents_meet_the_budget():
    for most, each in ((630, 1), (900, 2), (3000, 1)):
        lengths = np.arange(1, most + 1)
        counts = np.full(most, each)
        whole = int((lengths * counts).sum())
        for budget in (whole // 50, whole // 2, min(100_000, whole), whole - 7, whole):
            taken = choose_lengths(lengths, counts, budget)
            assert ((taken >= 0) & (taken <= counts)).all()
            assert (lengths * taken).sum() == budget


def test_mix_meets_its_targets(docs, no_docs):
    got = mix_sources(docs).toPandas()
    assert set(docs.columns) - {"size"} <= set(got.columns)
    sizes = [len((t or "").encode().split()) for t in got["text"]]
    assert got["size"].tolist() == sizes
    assert (got["taken"] == got["copies"] * got["size"]).all() and (got["copies"] <= 3).all()
    for _, part in got.groupby("source", dropna=False):
        assert part["source_size"].iloc[0] == part["size"].sum()
        assert abs(part["taken"].sum() - part["target"].iloc[0]) <= part["size"].max()
    again = mix_sources(docs.repartition(3)).toPandas()
    keys = ["doc_id", "size", "taken"]
    assert again[keys].sort_values(keys).fillna(-1).values.tolist() == got[keys].sort_values(keys).fillna(-1).values.tolist()
    assert mix_sources(no_docs).count() == 0


def test_patterns_use_every_length_and_waste_little():
    rng = np.random.default_rng(3)
    histogram = np.zeros(2049, np.int64)
    np.add.at(histogram, np.clip(rng.lognormal(5.7, 0.8, 50_000).astype(int), 1, 2048), 1)
    plan, used = pack_lengths(histogram), Counter()
    for pattern, n in plan:
        assert sum(v * k for v, k in pattern.items()) <= 2048
        for v, k in pattern.items():
            used[v] += n * k
    assert used == Counter({v: int(n) for v, n in enumerate(histogram) if n})
    assert sum(n for _, n in plan) <= 1.01 * (histogram * np.arange(2049)).sum() / 2048
    assert pack_lengths(np.zeros(9, np.int64)) == []


def test_packed_pieces_give_back_the_token_ids(docs, no_docs):
    model = read_tokenizer()
    whole, want = Tokenizer.from_str(model), Counter()
    for r in docs.collect():
        ids = np.array([*whole.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        for k in range(0, len(ids), 256):
            part = ids[k:k + 256]
            want[r.doc_id, k // 256, k, len(part), zlib.crc32(part.tobytes())] += 1
    got = pack_documents(docs, model, capacity=256, with_ids=True).collect()
    assert Counter(tuple(r[:5]) for r in got) == want
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in got)
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256
    assert pack_documents(no_docs, model).count() == 0


def test_audit_finds_exactly_the_damage(spark):
    rows = [(str(i % 3), (i // 3) * 9000, f"<p>page {i}</p>" * 5) for i in range(120)]
    pages = spark.createDataFrame(rows + [("4", 0, None), (None, 5, "lost"), ("5", None, "lost")],
                                  "archive string, offset long, html string")
    good = pages.withColumn("record", warc_record(F.lit("http://a.example/"), F.col("html"), F.col("offset")))
    assert audit_replicas(good, good).count() == 0
    place = F.concat_ws("/", "archive", "offset")
    bad = (good.where(place != "1/9000").withColumn("record", F.when(place == "2/18000", F.lit(b"WARC/1.1"))
                                                    .otherwise(F.col("record")))
           .unionAll(good.where(place == "0/0").withColumn("offset", F.lit(7).cast("long"))))
    got = {(r.archive, r.offset): r.problem for r in audit_replicas(good, bad).collect()}
    assert got == {("1", 9000): "missing", ("2", 18000): "changed", ("0", 7): "extra"}
    assert audit_replicas(good, good.limit(0)).count() == 121
    record = bytes(good.where(place == "0/0").first().record)
    head, body = record.split(b"\r\n\r\n", 1)
    assert head.startswith(b"WARC/1.1\r\n") and f"Content-Length: {len(body) - 4}".encode() in head


def test_audit_sees_every_row_of_a_shared_place(spark):
    """Of five made-up records at one place, each is changed in turn."""
    rows = [("a", 0, f"record {i}".encode()) for i in range(5)]
    schema = "archive string, offset long, record binary"
    hashes = set()
    for changed in range(-1, 5):
        now = [(a, o, r + b"!" * (i == changed)) for i, (a, o, r) in enumerate(rows)]
        found = [record_hashes(spark.createDataFrame(x, schema)).first().hash for x in (now, now[::-1])]
        assert found[0] == found[1]
        hashes.add(found[0])
    assert len(hashes) == 6
