"""Versions of daily candles against candles rebuilt for every moment."""

import datetime as dt
import random

from stocklake import schemas
from stocklake.operators.candles import candle_versions, daily_candles
from stocklake.plans import candles

VALUES = ["open", "high", "low", "close", "volume"]
DAY = dt.datetime(2026, 3, 2)


def landed(spark, rows):
    return spark.createDataFrame([(t, ts, o, h, l, c, v, at, "15m", ts.date()) for t, ts, at, o, h, l, c, v in rows], schemas.BARS)


def known_at(versions, moment):
    return sorted(((r.ticker, r.date, *[r[c] for c in VALUES]) for r in versions
                   if r.known_from <= moment and (r.known_to is None or r.known_to > moment)), key=repr)


def test_every_moment_matches_a_rebuilt_candle(spark):
    draw = random.Random(5)
    price = lambda: draw.choice([None, 1.0, 2.0, 3.0])
    rows = [(draw.choice("AB"), DAY + dt.timedelta(days=draw.randrange(2), minutes=15 * draw.randrange(4)), DAY + dt.timedelta(hours=draw.randrange(12)),
             price(), price(), price(), price(), draw.randrange(3)) for _ in range(250)]
    versions = candle_versions(landed(spark, rows + rows[:40])).collect()
    for hour in range(12):
        moment = DAY + dt.timedelta(hours=hour)
        rebuilt = daily_candles(landed(spark, [r for r in rows if r[2] <= moment])).select("ticker", "date", *VALUES)
        assert known_at(versions, moment) == sorted(map(tuple, rebuilt.collect()), key=repr)
    series = {}
    for r in sorted(versions, key=lambda r: (r.ticker, r.date, r.known_from)):
        before = series.get((r.ticker, r.date))
        assert before is None or (before.known_to == r.known_from and [before[c] for c in VALUES] != [r[c] for c in VALUES])
        series[r.ticker, r.date] = r
    assert all(r.known_to is None for r in series.values())


def test_a_return_to_earlier_values_is_a_new_version(spark):
    at = [DAY + dt.timedelta(hours=h) for h in range(4)]
    rows = [("A", DAY, at[i], c, c, c, c, 1) for i, c in enumerate([5.0, 6.0, 6.0, 5.0])]
    got = candle_versions(landed(spark, rows)).orderBy("known_from").collect()
    assert [(r.known_from, r.known_to, r.close) for r in got] == [(at[0], at[1], 5.0), (at[1], at[3], 6.0), (at[3], None, 5.0)]


def test_newest_versions_are_the_daily_candles(spark, data_root):
    for folder in ("sf0.001", "odd"):
        path = str(data_root / folder)
        newest = candles.candle_history(spark, path).where("known_to IS NULL").select("ticker", "date", *VALUES)
        assert sorted(newest.collect(), key=repr) == sorted(candles.daily_candle_rollup(spark, path).collect(), key=repr)


def test_landings_are_shuffled_once(spark):
    plan = candle_versions(landed(spark, [("A", DAY, DAY, 1.0, 1.0, 1.0, 1.0, 1)]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
