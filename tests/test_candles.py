import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from stocklake import schemas
from stocklake.operators import candles

# Bars below are made up for the test.

DAY = dt.date(2024, 3, 4)
LANDED = dt.datetime(2024, 3, 4, 21, 0)


def bar(ticker, hhmm, o, h, l, c, v, fetched=LANDED):
    hh, mm = map(int, hhmm.split(":"))
    return (ticker, dt.datetime(2024, 3, 4, hh, mm), o, h, l, c, v, fetched, "15m", DAY)


GOLDEN = [
    bar("AAA", "09:30", 10.0, 11.0, 9.0, 10.5, 100),
    bar("AAA", "09:45", 10.5, 15.0, 7.0, 12.0, 200),
    bar("AAA", "10:00", 12.0, 13.0, 11.0, 12.5, 300),
    bar("BBB", "09:30", 20.0, 21.0, 19.0, 20.5, None),
    bar("CCC", "09:30", 5.0, 6.0, 4.0, 5.0, 10),
    bar("CCC", "09:45", 5.0, 7.0, 3.0, 5.0, 10),
    bar("DDD", "09:30", 1.0, 2.0, 1.0, 2.0, 50),
    bar("DDD", "09:30", 1.0, 2.0, 1.0, 2.0, 50),
    bar("DDD", "09:45", 2.0, 3.0, 2.0, 3.0, 60),
]


def rows_of(df, cols=("ticker", "open", "high", "low", "close", "volume")):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_daily_candles_golden(spark):
    df = spark.createDataFrame(GOLDEN, schemas.BARS)
    assert rows_of(candles.daily_candles(df)) == [
        ("AAA", 10.0, 15.0, 7.0, 12.5, 600), ("BBB", 20.0, 21.0, 19.0, 20.5, None),
        ("CCC", 5.0, 7.0, 3.0, 5.0, 20), ("DDD", 1.0, 3.0, 1.0, 3.0, 110)]


def test_edge_rollup_golden(spark):
    df = spark.createDataFrame(GOLDEN, schemas.BARS)
    assert rows_of(candles.edge_rollup(candles.day_edges(df))) == [
        ("AAA", 10.0, 11.0, 9.0, 10.5, 100), ("AAA", 12.0, 13.0, 11.0, 12.5, 300),
        ("BBB", 20.0, 21.0, 19.0, 20.5, None), ("CCC", 5.0, 7.0, 3.0, 5.0, 20),
        ("DDD", 1.0, 2.0, 1.0, 2.0, 50), ("DDD", 2.0, 3.0, 2.0, 3.0, 60)]


def test_edge_rows_numbering(spark):
    df = spark.createDataFrame(GOLDEN, schemas.BARS)
    got = sorted((r.ticker, r.ts.strftime("%H:%M"), r.rn_open, r.rn_close)
                 for r in candles.edge_rows(candles.day_edges(df)).collect())
    assert got == [("AAA", "09:30", 1, 3), ("AAA", "10:00", 3, 1), ("BBB", "09:30", 1, 1),
                   ("CCC", "09:30", 1, 2), ("CCC", "09:45", 2, 1),
                   ("DDD", "09:30", 1, 2), ("DDD", "09:45", 3, 1)]


def test_newest_landing_wins_and_revises(spark):
    early = dt.datetime(2024, 3, 4, 14, 50)
    rows = [bar("EEE", "09:30", 1.0, 1.5, 0.9, 1.2, 10, early),   # still forming when first fetched
            bar("EEE", "09:30", 1.0, 2.0, 0.5, 1.8, 40, LANDED),
            bar("EEE", "09:45", 1.8, None, 1.7, None, 5, LANDED)]  # odd row: NULL high and close
    got = rows_of(candles.daily_candles(spark.createDataFrame(rows, schemas.BARS)))
    assert got == [("EEE", 1.0, 2.0, 0.5, None, 45)]


def brute_force_daily(rows):
    newest = {}
    for r in rows:
        key = (r[0], r[1])
        rank = (r[7], *[(v is not None, v if v is not None else 0) for v in (r[5], r[3], r[4], r[2], r[6])])
        if key not in newest or rank > newest[key][0]:
            newest[key] = (rank, r)
    days = {}
    for _, r in newest.values():
        days.setdefault(r[0], []).append(r)
    out = []
    for t, rs in days.items():
        rs.sort(key=lambda r: r[1])
        highs = [r[3] for r in rs if r[3] is not None]
        lows = [r[4] for r in rs if r[4] is not None]
        out.append((t, rs[0][2], max(highs) if highs else None, min(lows) if lows else None, rs[-1][5],
                    sum(r[6] for r in rs)))
    return sorted(out)


price = st.one_of(st.none(), st.sampled_from([1.0, 2.0, 3.5]))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["A", "B"]), st.sampled_from(["09:30", "09:45", "10:00"]),
                          price, price, price, price, st.integers(0, 5), st.integers(0, 3)), min_size=1, max_size=25))
def test_daily_candles_match_brute_force(spark, raw):
    rows = [bar(t, hhmm, o, h, l, c, v, LANDED + dt.timedelta(minutes=f)) for t, hhmm, o, h, l, c, v, f in raw]
    df = spark.createDataFrame(rows, schemas.BARS)
    for parts in (1, 3):
        assert rows_of(candles.daily_candles(df.repartition(parts))) == brute_force_daily(rows)
