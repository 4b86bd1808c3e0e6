"""Indicators on closes whose averages are easy to work out by hand."""

import datetime as dt

import pytest

from stocklake import schemas
from stocklake.plans.indicators import indicators

START = dt.date(2026, 1, 1)


def run(spark, **closes):
    rows = [(t, START + dt.timedelta(days=2 * i), None, None, None, c, 1) for t, values in closes.items() for i, c in enumerate(values)]
    out = indicators(spark.createDataFrame(rows, schemas.DAILY_BARS)).orderBy("ticker", "date").collect()
    return {t: [r for r in out if r.ticker == t] for t in closes}


def test_by_hand(spark):
    got = run(spark, UP=[float(i) for i in range(1, 22)], FLAT=[5.0] * 16, GAP=[1.0, None, 2.0], SAW=[10.0, 11.0] * 8, ONE=[3.0])
    up = got["UP"]
    assert [r.sma_5 for r in up[:6]] == [None] * 4 + [3.0, 4.0] and [r.sma_20 for r in up[18:]] == [None, 10.5, 11.5]
    assert up[0].ema_12 == up[0].ema_26 == 1.0
    assert up[1].ema_12 == pytest.approx(1 + 2 / 13) and up[2].ema_26 == pytest.approx(1 + 2 / 27 + (2 - 2 / 27) * 2 / 27)
    assert [r.rsi_14 for r in up] == [None] * 14 + [100.0] * 7
    assert [(r.ema_12, r.rsi_14) for r in got["FLAT"]] == [(5.0, None)] * 16
    assert [r.close for r in got["GAP"]] == [1.0, 2.0]
    saw = got["SAW"]  # seven rises and seven falls of 1, then a rise
    assert saw[14].rsi_14 == pytest.approx(50) and saw[15].rsi_14 == pytest.approx(100 * (13 * 0.5 + 1) / 14 / ((13 * 0.5 + 1) / 14 + 13 * 0.5 / 14))
    assert [tuple(r)[3:] for r in got["ONE"]] == [(None, None, 3.0, 3.0, None)]


def test_later_candles_change_nothing_before_them(spark):
    closes = [50 + (i * 37 % 11) - i / 7 for i in range(40)]
    whole, part = run(spark, A=closes)["A"], run(spark, A=closes[:25])["A"]
    assert whole[:25] == part
