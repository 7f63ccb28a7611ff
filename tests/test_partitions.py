"""Tables are dealt over more partitions as they grow, with the same results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cleanledger.functions import partitions
from cleanledger.plans import analytics, finished


@pytest.fixture
def sales(spark):
    orders = spark.range(600).select(F.col("id").alias("order_id"), (F.col("id") % 5).alias("employee_id"), (F.col("id") % 3).alias("ship_via"))
    lines = spark.range(3000).select((F.col("id") % 700).alias("order_id"), (F.col("id") % 11).alias("product_id"), F.lit(2.5).alias("unit_price"),
                                     (F.col("id") % 9 + 1).cast("int").alias("quantity"), (F.col("id") % 4 / 10).cast("double").alias("discount"))
    return lines, orders.unionAll(orders)


def test_only_large_tables_are_spread(spark, monkeypatch, sales):
    lines, orders = sales
    assert partitions.spread(["order_id"], lines, orders) == [lines, orders]
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 50)
    for df in partitions.spread(["order_id"], lines, orders):
        per_task = df.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
        assert per_task[0] < 200 and per_task[1] == df.count()


@pytest.mark.parametrize("query", [analytics.eta_by_employee, analytics.eta_by_shipper])
def test_variance_is_the_same_over_more_partitions(monkeypatch, sales, query):
    want = query(*sales).first()
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 50)
    got = query(*sales)
    assert got.first() == want
    assert "REPARTITION_BY_NUM" in got._jdf.queryExecution().executedPlan().toString()


def test_finished_lines_are_the_same_over_more_partitions(monkeypatch, sales, tmp_path):
    lines, orders = sales
    want = finished.finished_order_lines(lines.unionAll(lines), orders, str(tmp_path / "few"))
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 50)
    got = finished.finished_order_lines(lines.unionAll(lines), orders, str(tmp_path / "many"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
