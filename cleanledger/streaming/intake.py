"""Checked intake of new orders as a stream.

Orders arrive as Parquet files in a landing folder, delivery after delivery. Each row is
accepted once or quarantined with a reason:

* ``missing key``: order_id is NULL;
* ``duplicate key``: an earlier row (by ``entered_at``, here or in any earlier batch) has the
  same order_id;
* ``unknown customer``: customer_code is NULL or matches no account.

A batch takes all files that have landed since the last one and is decided by joins: with its
own earliest row per order, with the ids of earlier batches, and with the accounts. Its rows go
to a new folder, and a log then names the folder with the stream and batch it belongs to. A
batch that Spark replays after a crash is in the log already, or its first try was never
named; either way every row counts once, and nothing is deleted or overwritten.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..session import new_output_dir
from ..sources.files import write_table
from ..sources.tables import SCHEMAS

ORDER_SCHEMA = SCHEMAS["customer_orders"]
RESULT_SCHEMA = T.StructType(ORDER_SCHEMA.fields + [
    T.StructField("status", T.StringType()), T.StructField("reason", T.StringType())])
LOG_SCHEMA = "stream string, batch long, folder string"


def decided(batch: DataFrame, accounts: DataFrame, seen: DataFrame) -> DataFrame:
    """Every row of ``batch`` (order columns and row_tag, unique) with status and reason; ``seen``
    holds the order ids of earlier batches.

    Rows without an id are set apart first, so they never meet in one task. The earliest row of
    an order is found by an aggregate, not by sorting all its rows.
    """
    keyed = batch.where("order_id IS NOT NULL")
    first = keyed.groupBy("order_id").agg(F.min(F.struct("entered_at", "row_tag")).alias("first"))
    before = seen.join(first, "order_id", "left_semi").distinct().withColumn("before", F.lit(True))
    known = accounts.select("customer_code").where("customer_code IS NOT NULL").distinct().withColumn("known", F.lit(True))
    rows = keyed.join(first.join(before, "order_id", "left"), "order_id").join(known, "customer_code", "left")
    reason = (F.when(F.col("before") | (F.col("row_tag") != F.col("first.row_tag")), "duplicate key")
              .when(F.col("known").isNull(), "unknown customer"))
    out = rows.withColumn("reason", reason).select(*ORDER_SCHEMA.names, "reason").unionByName(
        batch.where("order_id IS NULL").withColumn("reason", F.lit("missing key")).select(*ORDER_SCHEMA.names, "reason"))
    return out.withColumn("status", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")).select(*RESULT_SCHEMA.names)


def intake_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """The folder of every batch taken in so far."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(os.path.join(out_dir, "log"))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def intake_results(spark: SparkSession, out_dir: str, status: str | None = None) -> DataFrame:
    """Every row taken in, with status and reason; or the table of accepted orders, or the
    quarantine table of rejected ones."""
    folders = [os.path.join(out_dir, r.folder) for r in intake_log(spark, out_dir).select("folder").collect()]
    if not folders:
        return spark.createDataFrame([], RESULT_SCHEMA)
    found = spark.read.schema(RESULT_SCHEMA).option("basePath", out_dir).parquet(*folders).select(*RESULT_SCHEMA.names)
    return found if status is None else found.where(F.col("status") == status)


def take_in(batch: DataFrame, stream: str, number: int, accounts: DataFrame, out_dir: str) -> None:
    """Decide a batch and add its rows to the results, unless the log says it was done before."""
    spark = batch.sparkSession
    if not intake_log(spark, out_dir).where((F.col("stream") == stream) & (F.col("batch") == number)).isEmpty():
        return
    tagged = write_table(batch.withColumn("row_tag", F.monotonically_increasing_id()), new_output_dir(spark, "intake-batch"))
    ids = tagged.agg(F.min("order_id").alias("low"), F.max("order_id").alias("high")).first()
    seen = intake_results(spark, out_dir).select("order_id").where(F.col("order_id").between(ids.low, ids.high))
    folder = f"batch={number}-{uuid.uuid4().hex[:12]}"
    decided(tagged, accounts, seen).write.partitionBy("status").parquet(os.path.join(out_dir, folder))
    spark.createDataFrame([(stream, number, folder)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(out_dir, "log"))


def start_order_intake(spark: SparkSession, landing: str, accounts: DataFrame, out_dir: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start (or resume from ``checkpoint``) the intake of the files under ``landing``.

    A batch takes all files that have landed, so rows of one delivery are always judged together,
    however many files it has. With ``available_now`` the query ends once they are taken in;
    otherwise it looks for new files every ten seconds.
    """
    def decide(batch: DataFrame, number: int) -> None:
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        take_in(batch, stream, number, accounts, out_dir)
    writer = (spark.readStream.schema(ORDER_SCHEMA).parquet(landing).writeStream.foreachBatch(decide)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Rejected rows per month of entry and reason."""
    month = F.trunc(F.col("entered_at").cast("date"), "month")
    return quarantine.groupBy(month.alias("delivery_month"), "reason").agg(F.count(F.lit(1)).alias("rejected_rows"))
