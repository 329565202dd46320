"""Laws of the research jobs."""

import datetime as dt
import random

import pytest

from barsmith.plans import research


def day(i):
    return dt.date(2025, 1, 1) + dt.timedelta(days=i)


def test_risk_shares_add_up_and_ignore_later_returns(spark):
    r = random.Random(3)
    rets = [(day(i), s, r.gauss(0, 0.02) if r.random() < 0.9 else None) for i in range(40) for s in "ABC"]
    weights = spark.createDataFrame([(day(30), "A", 0.6), (day(30), "B", 0.4), (day(30), "C", -1.0)], "as_of date, symbol string, weight double")
    formation = spark.createDataFrame([(day(30),)], "as_of date")

    def shares(rows):
        frame = spark.createDataFrame(rows, "date date, symbol string, ret double")
        return {x.symbol: x.risk_share for x in research.risk_shares(weights, frame, formation).collect()}

    whole = shares(rets)
    assert sum(whole.values()) == pytest.approx(1)
    assert shares([x for x in rets if x[0] <= day(30)]) == pytest.approx(whole)


def test_volatility_model_is_found_only_if_unique(spark):
    r = random.Random(4)
    rows = [(a := r.random(), b := r.random(), c := r.random(), 0.1 + 0.5 * a + 0.3 * b - 0.2 * c) for _ in range(50)]
    columns = "day double, week double, month double, next double"
    model = research.fit_volatility(spark.createDataFrame(rows, columns))
    assert model == pytest.approx({"intercept": 0.1, "day": 0.5, "week": 0.3, "month": -0.2})
    assert research.fit_volatility(spark.createDataFrame([(a, a, c, n) for a, _, c, n in rows], columns)) is None
    assert research.fit_volatility(spark.createDataFrame([], columns)) is None
