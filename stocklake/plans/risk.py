"""How stocks move: with the market and the volatility index, within a day, and with each other."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocklake.plans.bars import latest_revision
from stocklake.plans.candles import returns, stored_daily
from stocklake.plans.index import session_bars
from stocklake.plans.portfolios import is_price
from stocklake.sources.landed import read_table

# Functions of this module travel with their tasks, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Trading days of a year, for yearly percentages.
YEAR = 252
# Fewest days of a slope, fewest common days of two peers, and peers listed for each stock.
SLOPE_DAYS, PEER_DAYS, PEERS = 3, 10, 5
# Days that a volatility forecast averages (a trading month), and earlier days that it needs.
FORECAST_DAYS, EARLIER_DAYS = 22, 4
# Tickers compared at once: a block of this many against another.
BLOCK = 256


def is_finite(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))


def slope(y: str, x: str) -> Column:
    """Least-squares slope of ``y`` on ``x``; NULL with too few rows or when ``x`` never changes."""
    both = F.when(F.col(x).isNotNull(), F.col(y))
    return F.when((F.count(both) >= SLOPE_DAYS) & (F.min(x) < F.max(x)), F.regr_slope(y, x))


def betas(daily: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each ticker's slope on the mean return of all stocks and on the change of the volatility index.

    Only returns from one trading day to the next count; ``daily`` is read more than once
    and should be a stored table.
    """
    before = Window.orderBy("date")  # one row a trading day
    calendar = daily.select("date").distinct().select("date", F.lag("date").over(before).alias("prev_date"))
    rows = returns(daily).where(is_finite("daily_return")).join(calendar, ["date", "prev_date"], "left_semi").select("ticker", "date", "daily_return")
    closes = sessions.select("session_date", "close")
    moves = (calendar.join(closes.toDF("date", "now"), "date").join(closes.toDF("prev_date", "then"), "prev_date")
             .select("date", (F.col("now") - F.col("then")).alias("vix")))
    market = rows.groupBy("date").agg(F.avg("daily_return").alias("market")).join(moves, "date", "left")
    return rows.join(market, "date").groupBy("ticker").agg(
        F.count(F.lit(1)).alias("days"), slope("daily_return", "market").alias("market_beta"),
        F.count("vix").alias("vix_days"), slope("daily_return", "vix").alias("vix_beta"))


def stock_betas(spark: SparkSession, base_dir: str) -> DataFrame:
    return betas(stored_daily(spark, base_dir), session_bars(read_table(spark, base_dir, "index_feed")))


def intraday_volatility(bars15: DataFrame, sessions: DataFrame) -> DataFrame:
    """Yearly volatility in percent from the log returns between a day's successive bars, beside the index of that session."""
    day = Window.partitionBy("ticker", "date").orderBy("ts")  # at most a session's bars
    steps = bars15.where(is_price("close")).select("ticker", F.to_date("ts").alias("date"), "ts", "close").select(
        "ticker", "date", F.log(F.col("close") / F.lag("close").over(day)).alias("step"))
    days = steps.groupBy("ticker", "date").agg(F.count("step").alias("returns"), F.sum(F.col("step") * F.col("step")).alias("squares"))
    index = sessions.select(F.col("session_date").alias("date"), F.col("close").alias("vix_close"))
    return days.where("returns > 0").join(index, "date", "left").select(
        "ticker", "date", "returns", (100 * F.sqrt(YEAR * F.col("squares"))).alias("realized_vol"), "vix_close")


def realized_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    bars15 = latest_revision(read_table(spark, base_dir, "bar_feed").where(F.col("interval") == "15m"))
    return intraday_volatility(bars15, session_bars(read_table(spark, base_dir, "index_feed")))


def forecasts(volatility: DataFrame) -> DataFrame:
    """Each ticker's expected volatility on its next trading day, beside what it then was.

    A day's realised volatility is a noisy reading of a slowly moving level, so the
    geometric mean of the last month foretells the next day better than the last day does.
    Only days up to the forecast's own enter it.
    """
    own = Window.partitionBy("ticker").orderBy("date")  # a ticker's trading days
    level = F.exp(F.avg(F.log("realized_vol")).over(own.rowsBetween(1 - FORECAST_DAYS, Window.currentRow)))
    days = volatility.where(F.col("realized_vol") > 0).select(
        "ticker", "date", "realized_vol", level.alias("forecast"), F.lead("date").over(own).alias("next_date"),
        F.lead("realized_vol").over(own).alias("next_vol"), F.row_number().over(own).alias("day"))
    return days.where(F.col("day") > EARLIER_DAYS).drop("day")


def volatility_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecasts(realized_volatility(spark, base_dir))


def correlations(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common days and Pearson correlation of each column of ``x`` with each of ``y``; NaN marks missing days.

    All pairs come from a few matrix products.  Where they leave little of a variance, rounding
    could hide that a side never changes, so such pairs are worked out on their own.
    """
    has_x, has_y = (~np.isnan(m) for m in (x, y))
    a, b = (np.nan_to_num(m - np.nanmean(m, axis=0)) for m in (x, y))  # means near 0 keep the sums below exact
    in_x, in_y = has_x.astype(float), has_y.astype(float)
    days = in_x.T @ in_y
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_a, sum_b, squares_a, squares_b = a.T @ in_y, in_x.T @ b, (a * a).T @ in_y, in_x.T @ (b * b)
        spread_a, spread_b = squares_a - sum_a ** 2 / days, squares_b - sum_b ** 2 / days
        out = (a.T @ b - sum_a * sum_b / days) / np.sqrt(spread_a * spread_b)
    doubtful = (days >= PEER_DAYS) & ~((spread_a > 1e-6 * squares_a) & (spread_b > 1e-6 * squares_b))
    for i, j in np.argwhere(doubtful):
        common = has_x[:, i] & has_y[:, j]
        p, q = x[common, i], y[common, j]
        varies = p.min() < p.max() and q.min() < q.max()
        p, q = p - p.mean(), q - q.mean()
        out[i, j] = p @ q / np.sqrt((p @ p) * (q @ q)) if varies else np.nan
    return days.astype(int), np.clip(out, -1, 1)


def _closest(rows: pd.DataFrame) -> pd.DataFrame:
    """The closest peers that the tickers of one block have in another, seen from both sides."""
    wide = rows.pivot(index="date", columns="ticker", values="daily_return")
    block_of = rows.drop_duplicates("ticker").set_index("ticker")["block"]
    low, high = rows["low"].iloc[0], rows["high"].iloc[0]
    left, right = (wide[sorted(block_of.index[block_of == b])] for b in (low, high))
    days, found = correlations(left.to_numpy(float), right.to_numpy(float))
    usable = (days >= PEER_DAYS) & ~np.isnan(found)
    if low == high:  # each pair once, whichever side asks
        usable &= np.triu(np.ones_like(usable), 1)
    i, j = np.nonzero(usable)
    pairs = pd.DataFrame({"ticker": left.columns[i], "peer": right.columns[j], "days": days[i, j], "correlation": found[i, j]})
    sides = pd.concat([pairs, pairs.rename(columns={"ticker": "peer", "peer": "ticker"})])
    order = sides.assign(closeness=-sides["correlation"].round(12)).sort_values(["ticker", "closeness", "peer"])
    return order.groupby("ticker").head(PEERS)[["ticker", "peer", "days", "correlation"]]


def peers(daily_returns: DataFrame, ticker_master: DataFrame, block: int = BLOCK) -> DataFrame:
    """The stocks of the same sub-industry whose daily returns are most correlated with each ticker's.

    The tickers of a sub-industry are dealt over blocks, and each pair of blocks is one
    task, so a large sub-industry is spread and no task holds more than two blocks.  A task
    passes on at most ``PEERS`` peers for each ticker.  Equal correlations (to 12 decimals) go by peer.
    """
    groups = (ticker_master.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(F.min("sub_industry").alias("sub_industry"))
              .where(F.col("sub_industry").isNotNull()))
    blocks = groups.groupBy("sub_industry").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    dealt = groups.join(blocks, "sub_industry").select(
        "ticker", "sub_industry", F.pmod(F.xxhash64("ticker"), F.col("blocks")).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    rows = daily_returns.where(is_finite("daily_return")).select("ticker", "date", "daily_return").join(dealt, "ticker").select(
        "*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    closest = rows.groupBy("sub_industry", "low", "high").applyInPandas(
        _closest, "ticker string, peer string, days long, correlation double")
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(F.round("correlation", 12).desc(), "peer"))
    return closest.withColumn("rank", rank).where(F.col("rank") <= PEERS).select("ticker", "rank", "peer", "days", "correlation")


def return_peers(spark: SparkSession, base_dir: str) -> DataFrame:
    return peers(returns(stored_daily(spark, base_dir)), read_table(spark, base_dir, "ticker_master"))
