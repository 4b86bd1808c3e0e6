"""Fact sheets of made-up closes against plain Python."""

import datetime as dt
import statistics

import pytest

from stocklake import schemas
from stocklake.plans.performance import report

D = [dt.date(2026, 3, 1) + dt.timedelta(days=i) for i in range(12)]
CLOSES = {"FALLS": [10.0, 20.0, 20.0, 15.0, 10.0, 10.0, 19.0, 20.0, 30.0], "UP": [1.0, 2.0, 4.0], "DOWN": [8.0, None, 4.0, 2.0],
          "TWO": [5.0, 4.0], "ONE": [5.0, 0.0, float("nan")]}


def run(spark, rates, closes=CLOSES):
    rows = [(t, D[i], None, None, None, c, 1) for t, values in closes.items() for i, c in enumerate(values)]
    series = spark.createDataFrame([("DFF", d, r) for d, r in rates], schemas.MACRO_SERIES)
    return {r.ticker: r for r in report(spark.createDataFrame(rows, schemas.DAILY_BARS), series).collect()}


def test_falls_and_recoveries(spark):
    got = run(spark, [(D[0], 2.52)])
    assert {t: tuple(r)[6:] for t, r in got.items()} == {
        "FALLS": (-0.5, D[2], D[4], D[7]), "UP": (0.0, None, None, None), "DOWN": (-0.75, D[0], D[3], None),
        "TWO": (pytest.approx(-0.2), D[0], D[1], None)}
    assert got["DOWN"].total_return == -0.75 and (got["DOWN"].first_date, got["DOWN"].last_date) == (D[0], D[3])
    assert got["UP"].volatility == 0 and got["UP"].sharpe is None and got["TWO"].volatility is None and got["TWO"].sharpe is None


def test_reward_over_the_rate_known_on_each_day(spark):
    got = run(spark, [(D[0], 2.52), (D[3], None), (D[5], 5.04), (D[11], 99.0)])["FALLS"]
    closes = CLOSES["FALLS"]
    returns = [b / a - 1 for a, b in zip(closes, closes[1:])]
    excess = [r - (2.52 if i < 5 else 5.04) / 25200 for i, r in enumerate(returns, 1)]
    assert got.volatility == pytest.approx(statistics.stdev(returns) * 252 ** 0.5)
    assert got.sharpe == pytest.approx(statistics.mean(excess) / statistics.stdev(excess) * 252 ** 0.5)
    late = run(spark, [(D[2], 2.52)])["FALLS"]
    assert late.sharpe is None and late.volatility == got.volatility
