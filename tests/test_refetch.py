"""Stretches of missing bars over a few made-up landings."""

import datetime as dt

from stocklake import schemas
from stocklake.plans.quality import incomplete_stretches, landed_days

DAYS = [dt.date(2026, 3, day) for day in (2, 3, 4, 5, 6)]  # Monday to Friday


def hourly(ticker, day, without=(), early=()):
    """The seven hourly bars of a day, each landed when it ended; those in ``early`` a minute before."""
    for i in range(7):
        if i not in without:
            start = dt.datetime.combine(day, dt.time(9, 30)) + dt.timedelta(hours=i)
            end = start + dt.timedelta(hours=5, minutes=30 if i == 6 else 60)  # in UTC
            yield ticker, "1h", f"{start}-05:00", 1.0, 1.0, 1.0, 1.0, 1.0, end - dt.timedelta(minutes=i in early), day


def test_runs_between_complete_days(spark):
    rows = [r for day in DAYS for r in hourly("A", day)]
    rows += [*hourly("B", DAYS[0], without=[2, 3]), *hourly("B", DAYS[2]), *hourly("B", DAYS[3], early=[6])]
    rows += [r for day in DAYS for r in hourly("other", day, without=[0])]
    feed = spark.createDataFrame(rows + rows[:20], schemas.BAR_FEED)
    master = spark.createDataFrame([(t, *[None] * 7) for t in ("A", "B", "B", "C", None)], schemas.TICKERS)
    got = sorted(tuple(r) for r in incomplete_stretches(landed_days(feed), master).collect())
    never = [(t, "15m", DAYS[0], DAYS[4], 5, 130) for t in "ABC"]
    assert got == sorted([*never, ("B", "1h", DAYS[0], DAYS[1], 2, 9), ("B", "1h", DAYS[3], DAYS[4], 2, 8), ("C", "1h", DAYS[0], DAYS[4], 5, 35)])
    assert incomplete_stretches(landed_days(feed.limit(0)), master).count() == 0
