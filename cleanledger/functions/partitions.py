"""Partition counts that follow the size of a table."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

# Rows that a task groups, sorts or joins.
ROWS_PER_TASK = 1_000_000


def spread(keys: Sequence[str], *tables: DataFrame) -> list[DataFrame]:
    """The tables with rows of equal keys together, all dealt alike, for a step that groups or joins by ``keys``.

    The session's number of shuffle partitions is fixed, so a task's share grows with the tables.
    Once the largest has more than ``ROWS_PER_TASK`` rows for each, there are as many partitions
    as its rows need; smaller tables are left to Spark.
    """
    needed = math.ceil(max(df.count() for df in tables) / ROWS_PER_TASK)
    if needed <= int(tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return list(tables)
    return [df.repartition(needed, *keys) for df in tables]
