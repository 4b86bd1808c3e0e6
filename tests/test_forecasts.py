"""Volatility forecasts: no look-ahead, and better than repeating the last day."""

import datetime as dt
import math

import pytest

from stocklake.plans import risk


def test_forecast_is_the_geometric_mean_so_far(spark):
    start = dt.date(2026, 1, 1)
    rows = [("A", start + dt.timedelta(days=i), float(2 ** (i % 3))) for i in range(30)] + [("B", start, 0.0), ("B", start, 1.0)]
    volatility = spark.createDataFrame(rows, "ticker string, date date, realized_vol double")
    got = risk.forecasts(volatility).orderBy("date").collect()
    assert [r.date for r in got] == [r[1] for r in rows[4:30]]
    for i, r in enumerate(got, 4):
        month = [math.log(v) for _, _, v in rows[max(0, i - 21):i + 1]]
        assert r.forecast == pytest.approx(math.exp(sum(month) / len(month)))
        assert (r.next_date, r.next_vol) == (rows[i + 1][1:] if i < 29 else (None, None))
    early = risk.forecasts(volatility.where("date < '2026-01-20'")).orderBy("date").collect()
    assert [r.forecast for r in early] == [r.forecast for r in got[:len(early)]]


def test_forecast_beats_the_last_day(spark, data_root):
    rows = risk.volatility_forecast(spark, str(data_root / "sf0.01")).where("next_vol IS NOT NULL").collect()
    error = lambda c: sum(math.log(r[c] / r.next_vol) ** 2 for r in rows)
    assert len(rows) >= 300 and error("forecast") < 0.7 * error("realized_vol")
