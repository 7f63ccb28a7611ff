"""The demand forecast against a plain median on rows made up here, and against what followed on
the given tables; and laws of the reporting model."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict
from statistics import median

import duckdb
import pytest
from cleanledger.plans import planning


def month_before(day: dt.date, n: int) -> dt.date:
    at = day.year * 12 + day.month - 1 - n
    return dt.date(at // 12, at % 12 + 1, 1)


def test_forecast_is_the_median_month(spark):
    rng, as_of = random.Random(8), dt.date(2024, 9, 30)
    orders = [(i, dt.date(2021, 1, 1) + dt.timedelta(rng.randrange(1500))) for i in range(600)]
    lines = [(rng.randrange(650), rng.randrange(6), rng.choice([None, -3, 1, 5, 40, 9000])) for _ in range(1500)]
    demand, when = defaultdict(int), dict(orders)
    for order, product, units in lines:
        if order in when and when[order] <= as_of and units is not None and units > 0:
            demand[product, when[order].replace(day=1)] += units
    want = {(p, dt.date(2024, m, 1)): float(median(demand.get((p, month_before(as_of, i)), 0) for i in range(24)))
            for p, _ in list(demand) for m in (10, 11, 12)}
    got = planning.demand_forecast(spark.createDataFrame(orders + orders[:9], "order_id long, order_date date"),
                                   spark.createDataFrame(lines, "order_id long, product_id long, quantity int"), as_of)
    assert {(r[0], r[1]): r[2] for r in got.collect()} == want
