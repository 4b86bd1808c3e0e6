"""The research panel never looks ahead.  All rows are made up for the test."""

import datetime as dt

import pytest

from stocklake import schemas
from stocklake.plans import research

D = [dt.date(2026, 3, day) for day in range(1, 10)]


def at(day, hour=12):
    return dt.datetime(2026, 3, day, hour)


CANDLES = [("AAA", D[1], 1.0, 1.0, 1.0, 10.0, 5), ("AAA", D[3], 1.0, 1.0, 1.0, None, 6), ("AAA", D[7], 1.0, 1.0, 1.0, 12.0, 7),
           ("BBB", D[3], 1.0, 1.0, 1.0, 20.0, 8)]
SNAPSHOTS = [("AAA", D[0], 1.0, 0.5, 9.0, 100.0, None), ("AAA", D[3], 1.0, 0.6, None, 110.0, None), ("AAA", D[3], None, 0.7, 8.0, 120.0, None),
             ("BBB", D[7], 1.0, 1.0, 1.0, 1.0, None)]
INDEX = [("^VIX", "2026-02-27T00:00:00-05:00", 20.0, at(1)), ("^VIX", "2026-03-03T00:00:00-05:00", 21.0, at(3)),
         ("^VIX", "2026-03-03T00:00:00-05:00", 22.0, at(4)), ("^VIX", "2026-03-02T00:00:00-05:00", 99.0, at(4, 13)),
         ("^VIX", "2026-03-04T00:00:00-05:00", float("nan"), at(8)), ("OTHER", "2026-03-09T00:00:00-05:00", 1.0, at(1))]
# GDP: published, a newer observation, then that one withdrawn; CPI: revised; DFF: unreadable at first
MACRO = [("GDP", D[0], "100", at(2)), ("GDP", D[1], " 101.5 ", at(4)), ("GDP", D[1], ".", at(8)), ("CPIAUCSL", D[0], "3", at(1)),
         ("CPIAUCSL", D[0], "4", at(4, 1)), ("CPIAUCSL", D[0], "5", at(4, 2)), ("DFF", D[0], "N/A", at(1)), ("DFF", D[0], "2.5", at(8)),
         ("XS1", D[0], "7", at(1))]


def panel(spark, index=INDEX, macro=MACRO, snapshots=SNAPSHOTS):
    index_rows = [(s, d, c, c, c, c, 0.0, 0.0, 0.0, t) for s, d, c, t in index]
    rows = research.panel(spark.createDataFrame(CANDLES, schemas.DAILY_BARS), spark.createDataFrame(snapshots, schemas.FUNDAMENTALS),
                          spark.createDataFrame(index_rows, schemas.INDEX_FEED), spark.createDataFrame(macro, schemas.MACRO_FEED))
    return {(r.ticker, r.date): tuple(r)[2:] for r in rows.collect()}


def test_values_known_on_each_day(spark):
    assert panel(spark) == {
        ("AAA", D[1]): (10.0, 5, 0.5, 9.0, 100.0, 20.0, 100.0, 3.0, None),
        ("AAA", D[3]): (None, 6, 0.6, None, 110.0, 22.0, 101.5, 5.0, None),
        ("AAA", D[7]): (12.0, 7, 0.6, None, 110.0, None, 100.0, 5.0, 2.5),
        ("BBB", D[3]): (20.0, 8, None, None, None, 22.0, 101.5, 5.0, None)}


@pytest.mark.parametrize("day", [5, 9])
def test_later_landings_change_nothing_before_them(spark, day):
    before = panel(spark)
    after = panel(spark, INDEX + [("^VIX", "2026-03-01T00:00:00-05:00", 1.0, at(day)), ("^VIX", "2026-04-01T00:00:00-05:00", 2.0, at(day))],
                  MACRO + [("GDP", D[0], "1", at(day)), ("GDP", D[1], "2", at(day)), ("DFF", D[8], "3", at(day))],
                  SNAPSHOTS + [("AAA", D[day - 1], 9.0, 9.0, 9.0, 9.0, 9.0)])
    assert {k: v for k, v in after.items() if k[1].day < day} == {k: v for k, v in before.items() if k[1].day < day}
    assert (after != before) == (day == 5)


def test_nothing_landed(spark):
    assert set(panel(spark, [], [], []).values()) == {(c[5], c[6], *[None] * 7) for c in CANDLES}
