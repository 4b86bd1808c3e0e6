"""Price alerts, whatever the batches and their order, equal those worked out row by row at the end."""

import datetime as dt
import random

import pytest

from stocklake import schemas
from stocklake.sources.landed import read_table
from stocklake.streaming import alerts
from stocklake.streaming.bars import closed_rows
from stocklake.streaming.common import open_feed, start_batches

MASTER = [("A", *[None] * 7), ("B", *[None] * 7)]


def landing(ticker, day, slot, close, fetched_day=None, hour=23):
    """A made-up bar of a March day, fetched after it had ended."""
    ts = dt.datetime(2026, 3, day, 9, 30) + dt.timedelta(minutes=15 * slot)
    return (ticker, "15m", ts.isoformat(), close, close, close, close, 1.0, dt.datetime(2026, 3, fetched_day or day, hour), ts.date())


def by_rows(closed):
    """(ticker, date, ts, close, prev_close, change) from (ticker, date, ts, fetched_at, close) rows."""
    newest = {}
    for ticker, date, ts, fetched, close in closed:
        newest[ticker, ts] = max(newest.get((ticker, ts), ((fetched, close is not None, close or 0), date)), ((fetched, close is not None, close or 0), date))
    bars = sorted((t, date, ts, close if known else None) for (t, ts), ((_, known, close), date) in newest.items())
    last = {(t, date): close for t, date, _, close in bars}
    out = {}
    for t, date, ts, close in bars:
        before = [c for (u, d), c in sorted(last.items()) if u == t and d < date and c is not None and c > 0]
        if before and close is not None and (t, date) not in out and abs(close / before[-1] - 1) >= 0.05:
            out[t, date] = (t, date, ts, close, before[-1], close / before[-1] - 1)
    return sorted(out.values())


def found(df):
    return sorted(map(tuple, df.collect()))


def keep(spark, keeper, batches):
    master = spark.createDataFrame(MASTER, schemas.TICKERS)
    seen = []
    for i, rows in enumerate(batches):
        closed = closed_rows(spark.createDataFrame(rows, schemas.BAR_FEED), master)
        keeper(closed, i)
        seen += [(r.ticker, r.date, r.ts, r.fetched_at, r.close) for r in closed.collect()]
        yield closed, by_rows(seen)


def test_late_bars_move_and_remove_alerts(spark, tmp_path):
    keeper = alerts.AlertKeeper(str(tmp_path))
    batches = [
        [landing("A", 2, 0, 100.0), landing("A", 3, 0, 104.0), landing("A", 3, 1, 106.0), landing("A", 3, 2, 120.0), landing("B", 3, 0, 50.0)],
        [landing("A", 3, 0, 95.0, 4)],                                       # an earlier bar of the day takes the alert
        [landing("A", 6, 0, 120.0)],                                         # no alert: same as the close before
        [landing("A", 5, 0, None), landing("A", 4, 0, 0.0)],                 # a close of 0 is far off, but nothing is compared with it
        [landing("A", 3, 2, 110.0, 8)],                                      # a revised last bar raises one on the 6th
        [landing("A", 2, 0, 110.0, 9), landing("A", 3, 0, 110.0, 9), landing("A", 3, 1, 110.0, 9)],  # and these remove that of the 3rd
        [landing("A", 5, 1, 119.0, 9)],                                      # a new day in between removes that of the 6th
    ]
    sizes = []
    for closed, want in keep(spark, keeper, batches):
        assert found(keeper.alerts(spark)) == want
        sizes.append([r[1].day for r in want])
    assert sizes == [[3], [3], [3], [3, 4], [3, 4, 6], [4, 6], [4, 5]]
    keeper(closed, 6)  # a replayed batch
    assert found(keeper.alerts(spark)) == want


def test_any_order(spark, tmp_path):
    draw = random.Random(4)
    rows = [landing(t, day, slot, draw.choice([None, 0.0, 95.0, 100.0, 103.0, 106.0]), day + draw.randint(0, 9), draw.randint(20, 23))
            for t in "AB" for day in (2, 3, 4, 5) for slot in range(3) for _ in range(2)]
    draw.shuffle(rows)
    keeper = alerts.AlertKeeper(str(tmp_path))
    for _, want in keep(spark, keeper, [rows[i::6] for i in range(6)]):
        assert found(keeper.alerts(spark)) == want


@pytest.mark.parametrize("stop", [True, False])
def test_stream_over_the_landing_with_restart(spark, data_root, tmp_path, stop):
    base, run = str(data_root / "sf0.001"), str(tmp_path / "run")
    master = read_table(spark, base, "ticker_master")
    read_table(spark, base, "bar_feed").repartition(3, "Close").write.parquet(str(tmp_path / "landing"))
    if stop:
        landed = open_feed(spark, base, "bar_feed", schemas.BAR_FEED, str(tmp_path / "landing"), 1)
        query = start_batches(closed_rows(landed, master), alerts.AlertKeeper(run), f"{run}/_checkpoints/alerts",
                              available_now=False, processing_time="1 second")
        while not [p for p in query.recentProgress if p["numInputRows"]]:
            query.awaitTermination(1)
        query.stop()
    got = found(alerts.stream_price_alerts(spark, base, landing=str(tmp_path / "landing"), run=run, max_files_per_trigger=1))
    closed = closed_rows(read_table(spark, base, "bar_feed"), master).select("ticker", "date", "ts", "fetched_at", "close")
    assert got == by_rows(map(tuple, closed.collect())) and got
