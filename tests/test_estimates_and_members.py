"""Queries without reference SQL, checked against brute-force answers on the landed tables."""

import datetime as dt
import math

import pandas as pd
import pytest

from stocklake.plans import bars, constituents, fundamentals, quality


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def test_active_tickers_within_five_percent(spark, folder):
    feed = pd.read_parquet(f"{folder}/bar_feed.parquet")
    exact = feed.groupby("date")["ticker"].nunique()
    got = {r.date: r.tickers for r in quality.approx_active_tickers_per_day(spark, folder).collect()}
    assert set(got) == set(exact.index)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    return positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_volume_quantiles_rank_error(spark, folder):
    compact = bars.latest_revision(bars.read_table(spark, folder, "bar_feed")).toPandas()
    for r in quality.approx_bar_volume_quantiles(spark, folder).collect():
        vols = compact.loc[(compact.interval == r.interval) & compact.volume.notna(), "volume"].tolist()
        assert r.rows == len(vols)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert rank_ok(vols, q, v)


def test_sector_median_rank_error(spark, folder):
    feed, master = fundamentals._feed(spark, folder)
    latest = fundamentals._latest_loaded_with_sector(spark, folder).toPandas()
    latest = latest[latest.pe_ratio.notna() & ~latest.pe_ratio.isna()]
    for r in fundamentals.approx_sector_pe_median(spark, folder).collect():
        group = latest[(latest.sector == r.sector) if r.sector is not None else latest.sector.isna()]
        vals = [v for v in group.pe_ratio if not math.isnan(v)]
        assert r.companies == len(vals)
        assert rank_ok(vals, 0.5, r.median_pe)


# Listing pages below are made up for the test.
def page(rows):
    body = "".join(f"<tr><td>{t}</td><td>{c}</td><td>{s}</td><td>i</td><td>l</td><td>d</td><td>k</td><td>f</td></tr>"
                   for t, c, s in rows)
    return f"<table id='constituents'><tr><th>h</th></tr>{body}</table>"


def test_changes_and_current_members(spark):
    t0 = dt.datetime(2026, 2, 15)
    pages = spark.createDataFrame([
        (1, "https://x.example.net/list/a?rev=0", t0, page([("AAA", "A Co", "Tech"), ("BBB", "B Co", "Energy")])),
        (2, "https://x.example.net/list/a?rev=1", t0 + dt.timedelta(days=14),
         page([("AAA", "A Corp", "Tech"), ("CCC", "C Co", "Energy"), ("CCC", "C dup", "Energy")])),
        (3, "https://x.example.net/list/a?rev=err", t0 + dt.timedelta(days=20), "<h1>unavailable</h1>"),
        (4, "https://x.example.net/list/b?rev=0", t0, page([("ZZZ", "Z Co", "Utilities")])),
        (5, "https://x.example.net/list/c?rev=0", t0, page([("YYY", "Y Co", "Utilities")])),
        (6, "https://x.example.net/list/c?rev=1", t0 + dt.timedelta(days=1),
         "<table id='constituents'><tr><th>h</th></tr><tr><td>short</td></tr></table>"),
    ], "page_id long, url string, fetched_at timestamp_ntz, html string")
    parsed = constituents.member_table_rows(pages)
    changes = sorted((r.page_id, r.change, r.ticker, r.old_company, r.new_company)
                     for r in constituents.changes(pages, parsed).collect())
    assert changes == [(2, "added", "CCC", None, "C Co"), (2, "removed", "BBB", "B Co", None),
                       (2, "renamed", "AAA", "A Co", "A Corp"), (6, "removed", "YYY", "Y Co", None)]
    current = sorted((r.list_url, r.ticker, r.page_id, r.company)
                     for r in constituents.current(pages, parsed).collect())
    assert current == [("https://x.example.net/list/a", "AAA", 2, "A Corp"),
                       ("https://x.example.net/list/a", "CCC", 2, "C Co"),
                       ("https://x.example.net/list/b", "ZZZ", 4, "Z Co")]


def test_constituents_load_on_landed_pages(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.01")
    pages = constituents.read_table(spark, folder, "constituent_pages")
    stored = constituents.read_table(spark, folder, "ticker_master")
    done = constituents.load_members(pages, stored, str(tmp_path / "tickers"), report=str(tmp_path / "no_table"))
    inserted = done.inserted
    assert done.pages_without_table == 1
    merged = spark.read.parquet(str(tmp_path / "tickers"))
    assert merged.count() == stored.count() + inserted
    old = {tuple(r) for r in stored.collect()}
    assert old <= {tuple(r) for r in merged.collect()}
    keyed = [r.ticker for r in merged.collect() if r.ticker is not None and tuple(r) not in old]
    assert len(keyed) == len(set(keyed))
    assert not set(keyed) & {r.ticker for r in stored.collect()}


def test_stock_report_cards(spark, data_root):
    folder = str(data_root / "sf0.01")
    cards = {r.request_id: r for r in fundamentals.stock_report(spark, folder).collect()}
    answers = {r.request_id: r for r in fundamentals.symbol_lookup(spark, folder).collect()}
    assert set(cards) == set(answers)
    for rid, a in answers.items():
        c = cards[rid]
        if a.error:
            assert c.error == "Stock not found" and c.revenue_text is None and c.pe_text is None
            continue
        money = "$" if a.revenue is None else "$" + (f"{a.revenue:,.3f}".rstrip("0").rstrip(".")
                                                     if not math.isnan(a.revenue) else "NaN")
        assert c.revenue_text == money
        if a.pe_ratio is None:
            assert c.pe_text is None
        elif not math.isnan(a.pe_ratio):
            from decimal import ROUND_HALF_UP, Decimal
            assert c.pe_text == str(Decimal(a.pe_ratio).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_hourly_load_on_clean_tables(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.001")
    feed = pd.read_parquet(f"{folder}/bar_feed.parquet")
    master = pd.read_parquet(f"{folder}/ticker_master.parquet")
    expected = feed[(feed.interval == "1h") & feed.ticker.isin(set(master.ticker.dropna()))]
    got = bars.hourly_bar_load(spark, folder)
    assert got.count() == len(expected)
    want_null = int(expected.Volume.isna().sum())
    assert got.where("volume IS NULL").count() == want_null


def test_sector_daily_returns_brute_force(spark, data_root):
    from stocklake.plans import candles
    folder = str(data_root / "sf0.01")
    rets = candles.daily_returns(spark, folder).toPandas()
    master = pd.read_parquet(f"{folder}/ticker_master.parquet")
    sectors = master.dropna(subset=["ticker"]).groupby("ticker")["sector"].min()
    rets = rets[rets.daily_return.notna()].copy()
    rets["sector"] = rets.ticker.map(sectors)
    want = {}
    for (day, sector), g in rets.groupby(["date", rets.sector.fillna("\0")]):
        want[(day, None if sector == "\0" else sector)] = (len(g), g.daily_return.mean(),
                                                           int((g.daily_return > 0).sum()),
                                                           int((g.daily_return < 0).sum()))
    got = {(r.date, r.sector): (r.tickers, r.avg_return, r.gainers, r.losers)
           for r in candles.sector_daily_returns(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (n, avg, up, down) in want.items():
        assert got[k][0] == n and abs(got[k][1] - avg) < 1e-12 and got[k][2:] == (up, down)
