"""Streams over a landing folder equal their batch twins, across micro-batches and restarts."""

import pytest
from pyspark.sql import functions as F

from stocklake import schemas
from stocklake.operators.candles import daily_candles
from stocklake.plans import bars, fundamentals, index
from stocklake.sinks import tables
from stocklake.sources.landed import read_table
from stocklake.streaming import bars as stream_bars
from stocklake.streaming import fundamentals as stream_funds
from stocklake.streaming import index as stream_index
from stocklake.streaming.common import open_feed, run_to_end, start_batches


def land_in_parts(spark, base, name, folder, parts, order_col="fetched_at"):
    """Write a table into ``parts`` landing files in arrival order, one per micro-batch."""
    df = read_table(spark, base, name)
    df.repartitionByRange(parts, order_col).write.parquet(folder)
    return folder


def as_set(df):
    return sorted(map(lambda r: tuple(map(repr, r)), df.collect()))


@pytest.fixture(scope="module")
def base(data_root):
    return str(data_root / "sf0.001")


def test_intraday_stream_with_restart(spark, base, tmp_path):
    landing = land_in_parts(spark, base, "bar_feed", str(tmp_path / "landing"), 4)
    master = read_table(spark, base, "ticker_master")
    run = tmp_path / "run"
    # first run stops after two files; the restart picks up the rest from the checkpoint
    landed = open_feed(spark, base, "bar_feed", schemas.BAR_FEED, landing, max_files_per_trigger=1)
    q1, q2 = stream_bars.start_intraday(landed, master, str(run / "bars"), str(run / "rejects"),
                                        str(run / "ck"), available_now=False, processing_time="1 second")
    for q in (q1, q2):
        while q.lastProgress is None or (q.recentProgress and len([p for p in q.recentProgress if p["numInputRows"]]) < 2):
            q.awaitTermination(1)
        q.stop()
    got = stream_bars.stream_intraday_bars(spark, base, landing=landing, run=str(run), max_files_per_trigger=1)
    want = bars.intraday_rows(read_table(spark, base, "bar_feed"), master).select(*schemas.BAR_COLUMNS)
    assert as_set(got) == as_set(want)
    # running again over the same landing adds nothing
    again = stream_bars.stream_intraday_bars(spark, base, landing=landing, run=str(run), max_files_per_trigger=1)
    assert again.count() == want.count()


def test_candle_stream_equals_batch_and_replay_is_harmless(spark, base, tmp_path):
    landing = land_in_parts(spark, base, "bar_feed", str(tmp_path / "landing"), 3)
    master = read_table(spark, base, "ticker_master")
    got = stream_bars.stream_daily_candles(spark, base, landing=landing, run=str(tmp_path / "run"),
                                           max_files_per_trigger=1)
    closed = stream_bars.closed_rows(read_table(spark, base, "bar_feed"), master)
    want = daily_candles(closed).select(*schemas.DAILY_BARS.names)
    assert as_set(got) == as_set(want)
    # replaying one batch through the handler changes nothing
    closer = stream_bars.CandleCloser(str(tmp_path / "run" / "bar_state"), str(tmp_path / "run" / "daily_bars"))
    closer(closed.limit(50), 999)
    again = tables.read_stored(spark, closer.candles_path, schemas.DAILY_BARS)
    assert as_set(again) == as_set(want)


def test_index_stream_out_of_order(spark, base, tmp_path):
    landing = land_in_parts(spark, base, "index_feed", str(tmp_path / "landing"), 3, order_col="Close")
    got = stream_index.stream_index_upsert(spark, base, landing=landing, run=str(tmp_path / "run"),
                                           max_files_per_trigger=1)
    want = index.merge_index(read_table(spark, base, "index_history"), index.run_bars(read_table(spark, base, "index_feed")))
    assert as_set(got) == as_set(want)


def test_fundamentals_and_lookup_streams(spark, base, tmp_path):
    landing = land_in_parts(spark, base, "fundamental_feed", str(tmp_path / "landing"), 2)
    got = stream_funds.stream_fundamentals(spark, base, landing=landing, run=str(tmp_path / "run"),
                                           max_files_per_trigger=1)
    want = fundamentals.snapshot_rows(read_table(spark, base, "fundamental_feed"), read_table(spark, base, "ticker_master"))
    assert as_set(got) == as_set(want)
    req_landing = land_in_parts(spark, base, "lookup_requests", str(tmp_path / "req"), 2, order_col="request_id")
    answers = stream_funds.stream_symbol_lookup(spark, base, landing=req_landing, run=str(tmp_path / "run2"),
                                                max_files_per_trigger=1)
    want = fundamentals.symbol_lookup(spark, base)
    assert as_set(answers) == as_set(want)


def test_candle_stream_restart_from_checkpoint(spark, base, tmp_path):
    landing = land_in_parts(spark, base, "bar_feed", str(tmp_path / "landing"), 4)
    master = read_table(spark, base, "ticker_master")
    run = tmp_path / "run"
    closer = stream_bars.CandleCloser(str(run / "bar_state"), str(run / "daily_bars"))
    rows = stream_bars.closed_rows(open_feed(spark, base, "bar_feed", schemas.BAR_FEED, landing, 1), master)
    first = start_batches(rows, closer, str(run / "_checkpoints" / "candles"), available_now=False,
                          processing_time="1 second")
    while not [p for p in first.recentProgress if p["numInputRows"]]:
        first.awaitTermination(1)
    first.stop()
    got = stream_bars.stream_daily_candles(spark, base, landing=landing, run=str(run), max_files_per_trigger=1)
    closed = stream_bars.closed_rows(read_table(spark, base, "bar_feed"), master)
    assert as_set(got) == as_set(daily_candles(closed).select(*schemas.DAILY_BARS.names))


@pytest.mark.parametrize("stream, batch", [
    (stream_bars.stream_intraday_bars, bars.intraday_bar_load),
    (stream_funds.stream_fundamentals, fundamentals.fundamentals_snapshot_load),
    (stream_funds.stream_symbol_lookup, None), (stream_index.stream_index_upsert, index.index_upsert),
    (stream_bars.stream_daily_candles, None)])
def test_streams_read_tables_of_one_file_and_of_many(spark, base, tmp_path, stream, batch):
    for name in ("bar_feed", "ticker_master", "fundamental_feed", "fundamentals_history", "index_feed", "index_history", "lookup_requests"):
        read_table(spark, base, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    many = as_set(stream(spark, str(tmp_path)))
    assert many and many == as_set(stream(spark, base))
    if batch:
        assert many == as_set(batch(spark, base).select(*stream(spark, base).columns))


def test_a_new_batch_under_an_old_id_is_not_a_replay(spark, base, tmp_path):
    rows = stream_bars.closed_rows(read_table(spark, base, "bar_feed"), read_table(spark, base, "ticker_master"))
    first, second = [r["date"] for r in rows.select("date").distinct().orderBy("date").limit(2).collect()]
    closer = stream_bars.CandleCloser(str(tmp_path / "state"), str(tmp_path / "candles"))
    for date in (first, second, second):
        closer(rows.where(F.col("date") == date), 0)
    stored = tables.read_stored(spark, closer.candles_path, schemas.DAILY_BARS)
    assert as_set(stored) == as_set(daily_candles(rows.where(F.col("date").isin(first, second))).select(*schemas.DAILY_BARS.names))
