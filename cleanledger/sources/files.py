"""Writers: CSV export, replicated and clustered order tables.

Every writer targets a new folder the caller names and fails if anything is
already there. Tables that later runs replace are in ``versions``.
"""

from __future__ import annotations

import math
import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _same_or_inside(a: str, b: str) -> bool:
    a, b = os.path.abspath(a.replace("file:", "")), os.path.abspath(b.replace("file:", ""))
    return a == b or a.startswith(b.rstrip("/") + "/") or b.startswith(a.rstrip("/") + "/")


def input_paths(df: DataFrame) -> list[str]:
    try:
        return list(df.inputFiles())
    except Exception:
        return []


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_binary(df: DataFrame) -> DataFrame:
    return df.drop(*[f.name for f in df.schema.fields if isinstance(f.dataType, T.BinaryType)])


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV with standard quoting (doubled quotes, quoted line breaks),
    padding kept, to a folder that must not exist yet."""
    for src in input_paths(df):
        if _same_or_inside(src, path):
            raise ValueError(f"refusing to write {path}: it holds an input of this table")
    (df.write.mode("errorifexists").option("header", True).option("escape", '"').option("quote", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_back_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_csv`` with the schema it was written with.

    An unquoted empty field is NULL and a quoted empty field is the empty
    string, so NULLs and empty text both survive the round trip.
    """
    return (spark.read.schema(schema).option("header", True).option("escape", '"').option("quote", '"')
            .option("multiLine", True).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).option("nullValue", None).csv(path))


def export_dataset_csv(spark: SparkSession, dataset: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write each table as headed CSV under ``folder`` (binary columns dropped),
    then read each back with its schema; returns (table_name, row_count)."""
    parts = []
    for name, df in dataset.items():
        out = drop_binary(df)
        path = os.path.join(folder, name)
        write_csv(out, path)
        back = read_back_csv(spark, path, out.schema)
        parts.append(back.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    return res


# Rows a task writes as one file.
ROWS_PER_FILE = 2_000_000


def _files(rows: int) -> int:
    return max(1, math.ceil(rows / ROWS_PER_FILE))


def _repeated(df: DataFrame, times: int) -> DataFrame:
    """Every row ``times`` times, where it sits."""
    return df.select("*", F.explode(F.sequence(F.lit(1), F.lit(times))).alias("__copy")).drop("__copy")


def replicate_rows(df: DataFrame, factors: Sequence[int] = (10, 10, 7)) -> DataFrame:
    """Every row repeated prod(factors) times unchanged (keys are not renumbered).

    The rows are dealt out evenly before they are repeated, so that only 1/prod(factors) of
    the output is moved and each task makes about ``ROWS_PER_FILE`` rows. The splits of the
    input can't serve for that: a file with few row groups leaves most of its splits empty.
    """
    times = math.prod(factors)
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, _files(df.count() * times))
    return _repeated(df.repartition(tasks), times)


# The key sets that lookups of orders filter on: by employee and period, by destination, by
# customer and period, and by customer alone.
ORDER_LOOKUP_KEYS = (("employee_id", "order_date"), ("ship_country", "ship_city", "freight"),
                     ("customer_code", "order_date"), ("customer_code",))

def write_clustered(df: DataFrame, path: str, keys: Sequence[str], partitions: int | None = None,
                    partition_by: Sequence[str] | None = None, factors: Sequence[int] = ()) -> DataFrame:
    """Rewrite ``df`` range-clustered and sorted on ``keys`` (NULLs first).

    Each output file covers its own key range and is sorted inside, so the
    Parquet min/max statistics let filters on leading keys skip files and
    row groups. A hash of the whole row is the last range key: rows sharing
    one hot key value spread over several files instead of one task, and the
    hash is deterministic, so a retried task writes the same split. There is
    one file per ``ROWS_PER_FILE`` rows unless ``partitions`` says otherwise.
    With ``factors`` the table written is ``replicate_rows(df, factors)``:
    equal rows belong side by side, so each row is moved and sorted once and
    repeated in its place. Returns the table as read back.
    """
    spark, times = df.sparkSession, math.prod(factors)
    n = partitions or _files(df.count() * times)
    order = [F.col(k).asc_nulls_first() for k in keys]
    tie = F.xxhash64(*[F.col(c) for c in df.columns]).alias("__tie")
    clustered = df.select("*", tie).repartitionByRange(n, *order, F.col("__tie")) \
        .sortWithinPartitions(*order).drop("__tie")
    if times != 1:
        clustered = _repeated(clustered, times)
    w = clustered.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return spark.read.schema(df.schema).parquet(path) if not partition_by else spark.read.parquet(path)


def approved_items(items: DataFrame) -> DataFrame:
    """Intake rows approved for stock: quality_approval exactly 'Approved'."""
    return items.where(F.col("quality_approval") == "Approved")


APPROVED_ITEMS_TABLE_SQL = "SELECT * FROM intake_sheet WHERE quality_approval = 'Approved'"

REPLICATE_ORDERS_SQL = """
SELECT * EXCLUDE (copy_no) FROM (SELECT *, unnest(range(700)) AS copy_no FROM customer_orders)
"""

WRITE_CLUSTERED_ORDERS_SQL = "SELECT * FROM customer_orders"
