"""Slopes, volatility and correlations against NumPy on made-up prices."""

import datetime as dt
import math

import numpy as np
import pytest

from stocklake import schemas
from stocklake.plans import risk

DAYS = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(40)]
DRAW = np.random.default_rng(3)


def test_slopes(spark):
    """B always moves twice as much as A; C skips a market day, D trades for two days only."""
    moves = DRAW.normal(0, 0.02, 12)
    series = {"A": np.cumprod([100, *(1 + moves)]), "B": np.cumprod([50, *(1 + 2 * moves)]), "C": np.cumprod([10, *(1 - moves)]), "D": [1.0, 2.0, 3.0]}
    rows = [(t, DAYS[i], None, None, None, float(c), 1) for t, closes in series.items() for i, c in enumerate(closes) if (t, i) != ("C", 5)]
    levels = [20 + i % 4 for i in range(13)]
    sessions = spark.createDataFrame([(DAYS[i], float(v) if i != 7 else None) for i, v in enumerate(levels)], "session_date date, close double")
    daily = spark.createDataFrame(rows, schemas.DAILY_BARS)
    got = {r.ticker: r for r in risk.betas(daily, sessions).collect()}
    used = {t: {i: c[i] / c[i - 1] - 1 for i in range(1, len(c)) if t != "C" or i not in (5, 6)} for t, c in series.items()}
    market = {i: np.mean([u[i] for u in used.values() if i in u]) for i in range(1, 13)}
    for t, r in used.items():
        assert got[t].days == len(r)
        with_index = [i for i in r if i not in (7, 8)]
        assert got[t].vix_days == len(with_index)
        if t == "D":
            assert got[t].market_beta is None and got[t].vix_beta is None
            continue
        assert got[t].market_beta == pytest.approx(np.polyfit([market[i] for i in r], list(r.values()), 1)[0])
        assert got[t].vix_beta == pytest.approx(np.polyfit([levels[i] - levels[i - 1] for i in with_index], [r[i] for i in with_index], 1)[0])
    again = {r.ticker: r for r in risk.betas(daily.orderBy("close"), sessions).collect()}
    assert all(again[t].market_beta == (None if t == "D" else pytest.approx(got[t].market_beta)) for t in got)


def test_a_constant_index_has_no_slope(spark):
    rows = [("A", DAYS[i], None, None, None, float(c), 1) for i, c in enumerate([1, 2, 4, 8, 16])]
    sessions = spark.createDataFrame([(d, 20.0) for d in DAYS[:5]], "session_date date, close double")
    got = risk.betas(spark.createDataFrame(rows, schemas.DAILY_BARS), sessions).first()
    assert (got.days, got.market_beta, got.vix_days, got.vix_beta) == (4, None, 4, None)


@pytest.mark.parametrize("factor", [1.0, 1000.0])
def test_volatility(spark, factor):
    def bar(ticker, day, slot, close):
        return ticker, dt.datetime.combine(DAYS[day], dt.time(9, 30)) + dt.timedelta(minutes=15 * slot), close and close * factor
    bars = [bar("A", 0, 0, 100.0), bar("A", 0, 3, 110.0), bar("A", 0, 1, None), bar("A", 0, 2, -5.0), bar("A", 0, 4, 99.0), bar("A", 1, 0, 50.0),
            bar("B", 1, 0, 7.0), bar("B", 1, 1, 7.0)]
    sessions = spark.createDataFrame([(DAYS[0], 18.5)], "session_date date, close double")
    got = risk.intraday_volatility(spark.createDataFrame(bars, "ticker string, ts timestamp_ntz, close double"), sessions).orderBy("ticker").collect()
    want = 100 * math.sqrt(252 * (math.log(1.1) ** 2 + math.log(0.9) ** 2))
    assert [tuple(r) for r in got] == [("A", DAYS[0], 2, pytest.approx(want), 18.5), ("B", DAYS[1], 1, 0.0, None)]


@pytest.mark.parametrize("block", [256, 2])
def test_peers(spark, block):
    """Every pair worked out alone, for one block and for many; X and Y copy each other, Z never changes, L has few days."""
    common = DRAW.normal(0, 1, 30)
    series = {f"T{i}": common * i / 5 + DRAW.normal(0, 1, 30) for i in range(9)}
    series |= {"X": common.copy(), "Y": common.copy(), "Z": np.full(30, 0.1), "L": common[:9], "ALONE": common, "NONE": common}
    rows = [(t, DAYS[i], float(v)) for t, values in series.items() for i, v in enumerate(values) if (len(t) + i * 7 + ord(t[-1])) % 9 or t == "Z"]
    rows += [("T1", DAYS[35], math.nan), ("T1", DAYS[36], None), ("T1", DAYS[37], math.inf)]
    group = {t: {"ALONE": "other", "NONE": None}.get(t, "same") for t in series}
    master = spark.createDataFrame([(t, None, None, g, None, None, None, None) for t, g in group.items()]
                                   + [("X", None, None, "zz later", None, None, None, None), (None, None, None, "same", None, None, None, None)], schemas.TICKERS)
    got = sorted(map(tuple, risk.peers(spark.createDataFrame(rows, "ticker string, date date, daily_return double"), master, block).collect()))
    values = {t: {d: v for u, d, v in rows if u == t and v is not None and math.isfinite(v)} for t in series}
    want = []
    for t in series:
        found = []
        for u in series:
            days = sorted(values[t].keys() & values[u].keys())
            a, b = [values[t][d] for d in days], [values[u][d] for d in days]
            if t != u and group[t] and group[t] == group[u] and len(days) >= 10 and len(set(a)) > 1 and len(set(b)) > 1:
                found.append((-round(np.corrcoef(a, b)[0, 1], 12), u, len(days)))
        want += [(t, rank, u, n, pytest.approx(-c, abs=1e-9)) for rank, (c, u, n) in enumerate(sorted(found)[:5], 1)]
    assert got == sorted(want, key=lambda r: r[:2])
    pairs = {(t, u): (n, c) for t, _, u, n, c in got}
    assert all(pairs[u, t] == pairs[t, u] for t, u in pairs if (u, t) in pairs)
