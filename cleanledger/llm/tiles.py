"""Deals rows that share a key into groups of bounded size, so that near
neighbours under a hot key are still compared, by many tasks.

A key with at most ``size`` rows is one group. A larger one is cut into parts
of about that size, and each pair of parts (a part with itself included) is a
group: every two rows of the key meet in at least one group, and none holds
more than about twice ``size`` rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import staged


def tiled(rows: DataFrame, keys: list[str], member: str, size: int) -> DataFrame:
    """``rows`` with columns tile_a and tile_b; keys and tile columns name a group."""
    large = staged(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("key_rows")).where(F.col("key_rows") > size)
                   .select(*keys, F.ceil(F.col("key_rows") / size).cast("int").alias("parts")), "large-keys")
    part = F.pmod(F.xxhash64(member, F.lit("part")), F.col("parts")).cast("int")
    other = F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0)))
                      .otherwise(F.sequence(F.lit(0), F.col("parts") - 1)))
    return (rows.join(large, keys, "left").withColumn("part", F.coalesce(part, F.lit(0))).withColumn("other", other)
            .withColumn("tile_a", F.least("part", "other")).withColumn("tile_b", F.greatest("part", "other"))
            .drop("parts", "part", "other"))


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``group_id``, in tables that never part a group."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None and rest.num_rows:
            table = pa.concat_tables([rest, table]).combine_chunks()
        ids = table.column("group_id").to_numpy()
        cuts = (ids[1:] != ids[:-1]).nonzero()[0]
        last = int(cuts[-1]) + 1 if len(cuts) else 0
        if last:
            yield table.slice(0, last)
        rest = table.slice(last)
    if rest is not None and rest.num_rows:
        yield rest


def by_group(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` dealt to tasks by a hash of ``keys``, the column group_id, and sorted by it."""
    return rows.withColumn("group_id", F.xxhash64(*keys)).repartition("group_id").sortWithinPartitions("group_id")


def map_groups(rows: DataFrame, keys: list[str], work: Callable[[pa.Table], pa.RecordBatch | None],
               schema: str) -> DataFrame:
    """``work`` on the rows of each group with two rows or more.

    Each task walks its groups one after another; that costs far less than a function
    call per group from Spark when most groups have one row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            ids = table.column("group_id").to_numpy()
            cuts = [0, *((ids[1:] != ids[:-1]).nonzero()[0] + 1).tolist(), len(ids)]
            for i, j in zip(cuts, cuts[1:]):
                if j - i > 1 and (out := work(table.slice(i, j - i))) is not None:
                    yield out

    return by_group(rows, keys).mapInArrow(run, schema)
