"""The order intake batch by batch, on orders made up here."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cleanledger.streaming import intake

ROW = dict.fromkeys(intake.ORDER_SCHEMA.names)


def order(order_id, customer, minute):
    return tuple((ROW | {"order_id": order_id, "customer_code": customer,
                         "entered_at": dt.datetime(2020, 1, 1, 0, minute)}).values())


BATCHES = [[order(1, "A", 5), order(1, "A", 3), order(1, "A", 3), order(2, "X", 1), order(None, "A", 1), order(None, None, 1)],
           [order(2, "A", 9), order(3, "A", 9), order(1, "A", 9), order(4, None, 9)],
           [order(4, "A", 12), order(9, "A", 12)]]
WANT = Counter({(1, 3, None): 1, (1, 3, "duplicate key"): 1, (1, 5, "duplicate key"): 1, (2, 1, "unknown customer"): 1,
                (None, 1, "missing key"): 2, (2, 9, "duplicate key"): 1, (3, 9, None): 1, (1, 9, "duplicate key"): 1,
                (4, 9, "unknown customer"): 1, (4, 12, "duplicate key"): 1, (9, 12, None): 1})


@pytest.fixture(scope="module")
def accounts(spark):
    return spark.createDataFrame([("A",), ("A",), (None,)], "customer_code string")


def reasons(df) -> Counter:
    return Counter((r.order_id, r.entered_at.minute, r.reason) for r in df.collect())


def test_replayed_batches_add_nothing(spark, accounts, tmp_path, monkeypatch):
    out = str(tmp_path / "out")
    for i, rows in enumerate(BATCHES):
        batch = spark.createDataFrame(rows, intake.ORDER_SCHEMA)
        if i == 1:                  # a crash after the rows were written, before the log named them
            with monkeypatch.context() as m:
                m.setattr(intake.uuid, "uuid4", lambda: (_ for _ in ()).throw(RuntimeError("stopped")))
                with pytest.raises(RuntimeError):
                    intake.take_in(batch, "s", i, accounts, out)
            intake.decided(batch.withColumn("row_tag", F.monotonically_increasing_id()), accounts,
                           batch.select("order_id").limit(0)).write.parquet(f"{out}/batch=1-unfinished")
        for _ in range(2):
            intake.take_in(batch, "s", i, accounts, out)
    assert reasons(intake.intake_results(spark, out)) == WANT
    assert reasons(intake.intake_results(spark, out, "accepted")) == {k: n for k, n in WANT.items() if k[2] is None}


def test_stream_restarts_between_deliveries(spark, accounts, tmp_path):
    landing, out, checkpoint = (str(tmp_path / x) for x in ("landing", "out", "checkpoint"))
    for rows in BATCHES:
        spark.createDataFrame(rows, intake.ORDER_SCHEMA).repartition(3).write.mode("append").parquet(landing)
        intake.start_order_intake(spark, landing, accounts, out, checkpoint).awaitTermination()
    intake.start_order_intake(spark, landing, accounts, out, checkpoint).awaitTermination()
    assert reasons(intake.intake_results(spark, out)) == WANT
    summary = {(r.delivery_month, r.reason): r.rejected_rows for r in
               intake.quarantine_summary(intake.intake_results(spark, out, "rejected")).collect()}
    first = dt.date(2020, 1, 1)
    assert summary == {(first, "duplicate key"): 5, (first, "missing key"): 2, (first, "unknown customer"): 2}


def test_nothing_taken_in_yet(spark, tmp_path):
    assert intake.intake_results(spark, str(tmp_path)).count() == 0
