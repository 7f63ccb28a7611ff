"""What cleaning removed or found, compared with plain SQL."""

from __future__ import annotations

import pytest
from cleanledger.functions.columns import parse_date, round_half_away
from cleanledger.plans.analytics import HIRE_DATE_FORMATS

from .conftest import odd_dir, sf_dir


@pytest.fixture(params=["sf0.001", "odd"])
def root(request):
    return odd_dir() if request.param == "odd" else sf_dir(request.param)


def test_only_midnight_is_a_hire_date_and_large_values_round(spark):
    df = spark.createDataFrame([("2020-01-02 08:15:00",), ("2020-01-02 00:00:00",), ("2020-01-02",)], "t string")
    got = [r[0] for r in df.select(parse_date("t", HIRE_DATE_FORMATS)).collect()]
    assert got[0] is None and str(got[1]) == str(got[2]) == "2020-01-02"
    large = spark.createDataFrame([(2e15,), (0.12345,)], "x double").select(round_half_away("x", 4)).collect()
    assert [r[0] for r in large] == [2e15, 0.1235]
