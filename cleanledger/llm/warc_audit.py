"""Fixity audit of WARC archives: finds where two replicas differ.

A replica is a table of records (archive, offset, record). Every record is hashed
where it is read, and only hashes travel. In each archive the record hashes are
combined over ordered ranges of offsets, those over ranges sixteen times as wide,
and so on: a Merkle tree whose nodes cover the same ranges in every replica, even
where records are missing. The audit compares the top nodes and descends only into
ranges that differ, down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import staged

LEAF_BYTES = 1 << 16
FAN_OUT = 16
# 64 KiB leaves and four levels above them make one top node per 4 GiB of an archive.
LEVELS = 4
ARCHIVE_RECORDS = 1000
CRLF = "\r\n"


def warc_record(url: Column, body: Column, key: Column, date: str = "2024-01-01T00:00:00Z") -> Column:
    """A WARC/1.1 resource record as binary: header fields, blank line, body, two line ends.
    NULL urls and bodies are written as empty. The record id follows from ``key``."""
    digest = F.sha2(F.concat_ws("\x1f", key.cast("string"), url), 256)
    uuid = F.concat_ws("-", *[F.substring(digest, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    content = F.coalesce(body, F.lit("")).cast("binary")
    head = F.concat(F.lit(f"WARC/1.1{CRLF}WARC-Type: resource{CRLF}WARC-Record-ID: <urn:uuid:"), uuid,
                    F.lit(f">{CRLF}WARC-Date: {date}{CRLF}WARC-Target-URI: "), F.coalesce(url, F.lit("")),
                    F.lit(f"{CRLF}Content-Type: text/html{CRLF}WARC-Block-Digest: sha256:"), F.sha2(content, 256),
                    F.lit(f"{CRLF}Content-Length: "), F.octet_length(content).cast("string"), F.lit(CRLF * 2))
    return F.concat(head.cast("binary"), content, F.lit(CRLF * 2).cast("binary"))


def record_hashes(replica: DataFrame) -> DataFrame:
    """archive, offset, bytes and hash of each record. Several rows for one place (archive
    and offset) count as one record whose hash covers all of them: it is made from the sums
    of their hashes' 32-bit parts, which do not depend on the order."""
    parts = [F.sum(F.conv(F.substring("hash", i, 8), 16, 10).cast("long")) for i in range(1, 65, 8)]
    return (replica.select("archive", "offset", F.octet_length("record").cast("long").alias("bytes"),
                           F.sha2(F.coalesce("record", F.lit("").cast("binary")), 256).alias("hash"))
            .where(F.col("archive").isNotNull() & F.col("offset").isNotNull())
            .groupBy("archive", "offset").agg(F.max("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"),
                                              F.min("hash").alias("low"), F.concat_ws(":", *parts).alias("sums"))
            .select("archive", "offset", "bytes", F.when(F.col("rows") == 1, F.col("low")).otherwise(
                F.sha2(F.concat_ws(":", "rows", "sums"), 256)).alias("hash")))


def merkle_levels(hashes: DataFrame, levels: int = LEVELS, name: str = "merkle") -> list[DataFrame]:
    """Tables (archive, node, hash) from the leaf ranges up. A node's hash covers its
    children's places and hashes in order; it has ``FAN_OUT`` children at most, or as
    many records as fit in a leaf range."""
    def combined(below: DataFrame, place: str, width: int) -> DataFrame:
        return (below.groupBy("archive", F.floor(F.col(place) / width).alias("node"))
                .agg(F.sort_array(F.collect_list(F.struct(F.col(place).alias("place"), "hash"))).alias("parts"))
                .select("archive", "node", F.sha2(F.to_json("parts"), 256).alias("hash")))

    out = [staged(combined(hashes, "offset", LEAF_BYTES), name)]
    for _ in range(levels):
        out.append(staged(combined(out[-1], "node", FAN_OUT), name))
    return out


def _differing(a: DataFrame, b: DataFrame, place: str, inside: DataFrame | None, width: int) -> DataFrame:
    """Places of an archive whose hashes differ or that only one side has, within the
    ranges ``inside``."""
    if inside is not None:
        near = inside.withColumnRenamed("node", "above")
        a, b = (x.withColumn("above", F.floor(F.col(place) / width)).join(near, ["archive", "above"], "left_semi")
                .drop("above") for x in (a, b))
    both = a.alias("a").join(b.alias("b"), ["archive", place], "full")
    return both.where(~F.col("a.hash").eqNullSafe(F.col("b.hash")))


def audit_replicas(original: DataFrame, replica: DataFrame, levels: int = LEVELS) -> DataFrame:
    """One row per record of two replicas (archive, offset, record) that differs: archive,
    offset, problem (changed, missing or extra in ``replica``), original_bytes and
    replica_bytes. Equal replicas, empty ones included, give no rows. Records without an
    archive or offset have no place and are left out; a NULL record counts as empty.
    """
    hashes = [staged(record_hashes(x), "record-hashes") for x in (original, replica)]
    trees = [merkle_levels(h, levels) for h in hashes]
    found = None
    for a, b in zip(*(reversed(t) for t in trees)):
        found = staged(_differing(a, b, "node", found, FAN_OUT).select("archive", "node"), "differing-ranges")
    damage = _differing(*hashes, "offset", found, LEAF_BYTES)
    problem = (F.when(F.col("b.hash").isNull(), "missing").when(F.col("a.hash").isNull(), "extra").otherwise("changed"))
    return damage.select("archive", "offset", problem.alias("problem"), F.col("a.bytes").alias("original_bytes"),
                         F.col("b.bytes").alias("replica_bytes"))
