"""Backtest and index over a few made-up candles."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from stocklake import schemas
from stocklake.plans import portfolios

DAYS = [dt.date(2026, 3, day) for day in range(1, 12)]


def candles(spark, closes):
    rows = [(t, DAYS[i], None, None, None, c, 1) for t, values in closes.items() for i, c in enumerate(values) if c != "none"]
    return spark.createDataFrame(rows, schemas.DAILY_BARS)


# eleven tickers, so that two are held; B misses the day after the first ranking, C has an unusable close
CLOSES = {"A": [10.0, 10.0, 10.0, 10.0, 10.0, 20.0, 30.0, 15.0], "B": [10.0, 10.0, 10.0, 10.0, 10.0, 20.0, "none", 40.0],
          "C": [10.0, 0.0, None, float("inf"), 10.0, 90.0, 10.0, 10.0], **{f"F{i}": [10.0] * 8 for i in range(10)}}


def test_backtest_by_hand(spark):
    got = portfolios.backtest(candles(spark, CLOSES)).orderBy("date").collect()
    assert [r.date for r in got] == [DAYS[5], DAYS[6]]
    first, second = got
    # A and B doubled; A then gained half, B had no candle on the next trading day
    assert (first.candidates, first.held, first.strategy_return) == (12, 2, 0.25)
    assert first.market_return == pytest.approx(0.5 / 12) and first.strategy_growth == pytest.approx(1.25)
    # A tripled and then halved; of the flat tickers the first by name is held too
    assert (second.candidates, second.held, second.strategy_return) == (11, 2, -0.25)
    assert second.strategy_growth == pytest.approx(1.25 * 0.75)
    assert second.market_growth == pytest.approx((1 + 0.5 / 12) * (1 - 0.5 / 11))


def test_later_candles_do_not_change_what_is_held(spark):
    early = portfolios.candidates(candles(spark, {t: c[:7] for t, c in CLOSES.items()})).select("date", "ticker", "momentum")
    late = portfolios.candidates(candles(spark, CLOSES)).where(F.col("date") < DAYS[6]).select("date", "ticker", "momentum")
    assert sorted(early.collect()) == sorted(late.collect())


def index(spark, caps):
    daily = candles(spark, {"A": [10.0, 11.0, "none", 11.0, 22.0], "B": [10.0, 20.0, 10.0, 10.0, 10.0], "C": [1.0, 2.0, 3.0, 4.0, 5.0]})
    snapshots = spark.createDataFrame([(s, d, None, None, None, c, None) for s, d, c in caps], schemas.FUNDAMENTALS)
    return [tuple(r) for r in portfolios.index_levels(portfolios.weighted_returns(daily, snapshots)).orderBy("date").collect()]


# B's larger value of the first day counts; what lands on the day of a return is too late for it
CAPS = [("A", DAYS[0], 300.0), ("B", DAYS[0], 50.0), ("B", DAYS[0], 100.0), ("B", DAYS[0], None), ("B", DAYS[3], 300.0),
        ("B", DAYS[4], 9e9), ("C", DAYS[0], 0.0), ("C", DAYS[0], float("nan"))]


def test_index_by_hand(spark):
    want = [(0, None, 100.0), (2, (300 * 0.1 + 100 * 1.0) / 400, 132.5), (1, -0.5, 66.25), (2, 0.0, 66.25), (2, 0.5, 99.375)]
    assert [pytest.approx(w) for w in want] == [g[1:] for g in index(spark, CAPS)]


def test_repeats_and_currency_change_nothing(spark):
    once = index(spark, CAPS)
    assert once == index(spark, CAPS + CAPS)
    for a, b in zip(once, index(spark, [(s, d, c and c * 7) for s, d, c in CAPS])):
        assert a[1:] == pytest.approx(b[1:])


def risk(returns, weights):
    """Mean of the portfolio's variance and of its variance without correlation."""
    x, w = np.array(returns), np.array(weights)
    return (np.var(w @ x, ddof=1) + w ** 2 @ np.var(x, axis=1, ddof=1)) / 2


@pytest.mark.parametrize("tickers, days", [(2, 2), (6, 30), (60, 8), (300, 19)])
def test_no_move_of_weight_lowers_the_risk(spark, tickers, days):
    draw = np.random.default_rng(tickers)
    x = draw.normal(0, 0.01, days) * draw.normal(1, 0.5, (tickers, 1)) + draw.normal(0, 0.02, (tickers, days)) * draw.lognormal(0, 1, (tickers, 1))
    histories = spark.createDataFrame([(f"{i:03}", r.tolist()) for i, r in enumerate(x)], "ticker string, returns array<double>")
    weights = np.array([r.weight for r in portfolios.minimum_variance(histories).orderBy("ticker").collect()])
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-9)
    # by convexity the smallest risk is at least this one less the steepest gain of any single ticker
    slope = np.cov(x) @ weights + np.var(x, axis=1, ddof=1) * weights
    assert slope @ weights - slope.min() <= 1e-3 * risk(x, weights)


def test_return_histories_need_every_common_date(spark):
    closes = {"A": [10.0, 20.0, 10.0, 20.0], "B": [1.0, 1.0, 2.0, 3.0], "flat": [5.0] * 4, "gap": [5.0, 6.0, "none", 7.0], "once": ["none"] * 3 + [4.0],
              "A2": ["none"] * 2 + [0.0, None]}
    got = {r.ticker: r.returns for r in portfolios.return_histories(candles(spark, closes)).collect()}
    assert got == {"A": [1.0, -0.5, 1.0], "B": [0.0, 1.0, 0.5]}
    assert portfolios.minimum_variance(portfolios.return_histories(candles(spark, {"A": [1.0, 2.0]}))).count() == 0
