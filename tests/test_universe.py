"""Coverage of tickers that only one table knows.  All rows are made up for the test."""

import datetime as dt

from stocklake import schemas
from stocklake.plans.universe import coverage, freshness

T = dt.datetime(2026, 3, 2, 12)


def test_every_ticker_is_covered(spark):
    master = spark.createDataFrame([("A", *[None] * 7), ("A", *[None] * 7), (None, *[None] * 7)], schemas.TICKERS)
    bars = spark.createDataFrame([(t, "15m", None, None, None, None, None, None, T, T.date()) for t in ("A", "B", "B")], schemas.BAR_FEED)
    funds = spark.createDataFrame([("A", "{}", None, T), ("C", None, "timeout", T), ("C", "{}", "late", T), ("a", "{", None, T)], schemas.FUNDAMENTAL_FEED)
    assert sorted(map(tuple, coverage(master, bars, funds).collect())) == [
        ("A", True, 1, 1, T), ("B", False, 2, 0, T), ("C", False, 0, 0, None), ("a", False, 0, 1, None)]
    assert list(map(tuple, freshness(master, bars, funds).collect())) == [("A", T, T)]
