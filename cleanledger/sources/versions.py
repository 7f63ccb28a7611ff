"""Tables that each run replaces.

A target is a folder that holds one subfolder per version of the table and ``log``, a small
table naming them. A version is written first and named in the log afterwards, so readers see
the old table until the new one is whole. Nothing is overwritten or deleted: runs in other
processes, or on other machines, replace each other's tables, and a query still reading the
old version is not disturbed. Old versions can be removed once nobody reads them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "version long, folder string, row_count long, counts map<string,long>, written_at timestamp"


def write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` as Parquet and return its number of rows, counted on the way."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return seen.get.get("rows", 0)


def table_log(spark: SparkSession, target: str) -> DataFrame:
    """Every version of a table: number, folder, rows, what its run counted, and when."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{target}/log")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def current_version(spark: SparkSession, target: str) -> Row | None:
    """The log entry of the table as it stands; None if it was never written."""
    return table_log(spark, target).orderBy(F.desc("version"), F.desc("written_at"), F.desc("folder")).first()


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """The table as it stands."""
    now = current_version(spark, target)
    if now is None:
        raise FileNotFoundError(f"no table was written to {target}")
    return spark.read.parquet(f"{target}/{now.folder}")


def _name_version(spark: SparkSession, target: str, folder: str, rows: int, counts: Mapping[str, int]) -> None:
    last = current_version(spark, target)
    entry = spark.createDataFrame([((last.version if last else 0) + 1, folder, rows, dict(counts))],
                                  "version long, folder string, row_count long, counts map<string,long>")
    entry.withColumn("written_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{target}/log")


def replace_table(df: DataFrame, target: str, counts: Mapping[str, int] | None = None) -> DataFrame:
    """Make ``df`` the table at ``target`` and return it read back. ``df`` may read the version it
    replaces. ``counts`` (what the run removed or filled, say) is kept in the log."""
    spark, folder = df.sparkSession, f"v-{uuid.uuid4().hex[:12]}"
    rows = write_counted(df, f"{target}/{folder}")
    _name_version(spark, target, folder, rows, counts or {})
    return spark.read.schema(df.schema).parquet(f"{target}/{folder}")


def create_and_append(df: DataFrame, target: str) -> DataFrame:
    """Replace the table at ``target`` by an empty one of the same columns, append ``df`` to it,
    and return it read back. Its log entry then holds the number of rows."""
    spark, folder = df.sparkSession, f"v-{uuid.uuid4().hex[:12]}"
    df.limit(0).write.mode("errorifexists").parquet(f"{target}/{folder}")
    _name_version(spark, target, folder, 0, {})
    df.write.mode("append").parquet(f"{target}/{folder}")
    table = spark.read.schema(df.schema).parquet(f"{target}/{folder}")
    _name_version(spark, target, folder, table.count(), {})
    return table
