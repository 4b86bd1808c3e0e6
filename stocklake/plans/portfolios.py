"""What groups of stocks would have earned: a momentum strategy and a capitalisation-weighted index."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocklake.operators.asof import asof_latest
from stocklake.plans.candles import stored_daily
from stocklake.plans.fundamentals import snapshot_rows
from stocklake.session import work_path
from stocklake.sinks import tables
from stocklake.sources.landed import read_table

# Functions of this module travel with their tasks, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Candles between a close and the one its momentum is measured from, and the held share of candidates (one in ...).
LOOK_BACK, HELD_ONE_IN = 5, 10
# Level of the index on its first date.
BASE_LEVEL = 100.0
# How far the risk of the minimum-variance portfolio may lie above the smallest possible one.
RISK_GAP = 1e-10


def is_price(c: str):
    """A finite number above 0."""
    return (F.col(c) > 0) & (F.col(c) < float("inf"))


def trading_days(daily: DataFrame) -> DataFrame:
    """``date`` and ``next_day`` of every date with candles; one row for each trading day."""
    return daily.select("date").distinct().select("date", F.lead("date").over(Window.orderBy("date")).alias("next_day"))


def candidates(daily: DataFrame) -> DataFrame:
    """Candles with a momentum, and what holding them until the next trading day returned.

    A ticker without a candle on the market's next trading day returns 0.
    """
    priced = daily.where(is_price("close")).select("ticker", "date", "close")
    own = Window.partitionBy("ticker").orderBy("date")
    series = priced.select("ticker", "date", (F.col("close") / F.lag("close", LOOK_BACK).over(own) - 1).alias("momentum"),
                           F.lead("date").over(own).alias("own_next"),
                           (F.lead("close").over(own) / F.col("close") - 1).alias("own_return"))
    dated = series.where(F.col("momentum").isNotNull()).join(trading_days(priced).where(F.col("next_day").isNotNull()), "date")
    return dated.select("ticker", "date", "momentum", F.when(F.col("own_next") == F.col("next_day"), F.col("own_return"))
                        .otherwise(0.0).alias("next_return"))


def backtest(daily: DataFrame) -> DataFrame:
    """Each day's return of the strongest tenth of all candidates, and of all of them, with running growth.

    ``daily`` is read twice and should be a stored table.  A day's window holds one row
    for each listed company.
    """
    ranked = candidates(daily).select(
        "date", "next_return", F.row_number().over(Window.partitionBy("date").orderBy(F.desc("momentum"), "ticker")).alias("rank"),
        F.count(F.lit(1)).over(Window.partitionBy("date")).alias("candidates"))
    held = F.col("rank") <= F.ceil(F.col("candidates") / HELD_ONE_IN)
    days = ranked.groupBy("date").agg(
        F.count(F.lit(1)).alias("candidates"), F.count_if(held).alias("held"),
        F.avg(F.when(held, F.col("next_return"))).alias("strategy_return"), F.avg("next_return").alias("market_return"))
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row a trading day
    return days.select("*", *[F.product(1 + F.col(f"{name}_return")).over(so_far).alias(f"{name}_growth") for name in ("strategy", "market")])


def momentum_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    return backtest(stored_daily(spark, base_dir))


def weighted_returns(daily: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each candle's ``daily_return`` and the ``weight`` its company had: the market capitalisation known on the previous candle's date.

    Both are NULL where they don't exist.
    """
    own = Window.partitionBy("ticker").orderBy("date")
    priced = daily.where(is_price("close")).select(
        "ticker", F.col("date").alias("day"), (F.col("close") / F.lag("close").over(own) - 1).alias("daily_return"),
        F.lag("date").over(own).alias("date"))
    caps = (snapshots.where(is_price("market_cap")).groupBy(F.col("symbol").alias("ticker"), "date")
            .agg(F.max("market_cap").alias("weight")))
    return asof_latest(priced, caps, by=["ticker"], on="date", right_cols=["weight"], right_on_as="cap_date").select(
        "ticker", F.col("day").alias("date"), "daily_return", "weight")


def index_levels(returns: DataFrame) -> DataFrame:
    """The index over ``weighted_returns``: a day without members leaves the level unchanged."""
    member = F.col("daily_return").isNotNull() & F.col("weight").isNotNull()
    days = returns.groupBy("date").agg(
        F.count_if(member).alias("members"),
        (F.sum(F.when(member, F.col("weight") * F.col("daily_return"))) / F.sum(F.when(member, F.col("weight")))).alias("index_return"))
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row a trading day
    return days.withColumn("level", BASE_LEVEL * F.product(1 + F.coalesce("index_return", F.lit(0.0))).over(so_far))


def cap_weighted_index(spark: SparkSession, base_dir: str) -> DataFrame:
    snapshots = snapshot_rows(read_table(spark, base_dir, "fundamental_feed"), read_table(spark, base_dir, "ticker_master"))
    return index_levels(weighted_returns(stored_daily(spark, base_dir), snapshots))


def return_histories(daily: DataFrame) -> DataFrame:
    """``ticker`` and its ``returns`` on all common dates, oldest first.

    Common dates are those on which at least half of the tickers with any return have
    one.  Tickers that lack one of them, or always return the same, are left out.
    ``daily`` is read more than once and should be a stored table.
    """
    own = Window.partitionBy("ticker").orderBy("date")
    steps = (daily.where(is_price("close")).select("ticker", "date", (F.col("close") / F.lag("close").over(own) - 1).alias("step"))
             .where(F.col("step").isNotNull()))
    tickers = steps.select("ticker").distinct().count()
    common = steps.groupBy("date").agg(F.count(F.lit(1)).alias("tickers")).where(F.col("tickers") * 2 >= tickers)
    dates = common.count()
    history = F.transform(F.sort_array(F.collect_list(F.struct("date", "step"))), lambda day: day["step"])  # one number a trading day
    histories = steps.join(common, "date", "left_semi").groupBy("ticker").agg(history.alias("returns"))
    return histories.where((F.lit(dates) >= 2) & (F.size("returns") == dates) & (F.array_min("returns") < F.array_max("returns")))


def _amounts(returns: pd.Series, u: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scaled deviations of each ticker, its variance, and how much of it to hold at ``u``."""
    x = np.stack(returns.to_numpy())
    z = (x - x.mean(axis=1, keepdims=True)) / np.sqrt(x.shape[1] - 1)
    variance = (z * z).sum(axis=1)
    return z, variance, np.maximum(0, 1 - z @ u) / variance


def minimum_variance(histories: DataFrame) -> DataFrame:
    """Weights, none negative and 1 in total, of the portfolio whose return varies least.

    Risk is the mean of the portfolio's variance and of the variance it would have if the
    tickers moved independently; the second part keeps the answer unique when there are
    more tickers than days.

    The best weights follow from one number ``u`` for each day: a ticker is held as far as its
    returns do not move along with ``u``, and ``u`` is what the holdings then return.  Newton's
    method finds it.  Each step is one job that sums over all tickers, with results as
    large as days times days, and ends once the risk is proven to be within ``RISK_GAP``
    of the smallest.  ``histories`` is read at every step and should be a stored table.
    """
    first = histories.select(F.size("returns").alias("days")).first()
    if first is None:
        return histories.select("ticker", F.lit(None).cast("double").alias("weight"))
    days = first.days

    def totals(u: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, float, float]:
        """Cost, gradient and curvature at ``u``, the amount held in all, and the risk's distance from the smallest."""
        def add(batches):
            total = np.zeros(days * days + days + 2)
            for batch in batches:
                z, variance, held = _amounts(batch["returns"], u)
                active = z[held > 0] / np.sqrt(variance[held > 0])[:, None]
                total += np.concatenate([(active.T @ active).ravel(), held @ z, [held.sum(), held ** 2 @ variance]])
            yield pd.DataFrame({"cell": np.arange(len(total)), "value": total})

        cells = histories.select("returns").mapInPandas(add, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
        total = cells.toPandas().sort_values("cell")["value"].to_numpy()
        moves, (amount, alone) = total[days * days:-2], total[-2:]
        cost = (u @ u + alone) / 2
        gap = 2 * cost * (moves @ moves + alone) / amount ** 2 - 1 if amount > 0 else np.inf
        return cost, u - moves, np.eye(days) + total[:days * days].reshape(days, days), amount, gap

    u = np.zeros(days)
    cost, gradient, curvature, amount, gap = totals(u)
    while gap > RISK_GAP:
        step, size = -np.linalg.solve(curvature, gradient), 1.0
        while (tried := totals(u + size * step))[0] > cost + 1e-4 * size * (gradient @ step) and size > 1e-9:
            size /= 2
        if size <= 1e-9:
            raise ArithmeticError(f"no better weights found; the risk may be {gap:.1e} above the smallest")
        u = u + size * step
        cost, gradient, curvature, amount, gap = tried

    def weigh(batches):
        for batch in batches:
            yield pd.DataFrame({"ticker": batch["ticker"], "weight": _amounts(batch["returns"], u)[2] / amount})

    return histories.mapInPandas(weigh, "ticker string, weight double")


def minimum_variance_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    target = f"{work_path(spark, 'return-histories')}/histories"
    tables.write_new(return_histories(stored_daily(spark, base_dir)), target)
    return minimum_variance(spark.read.parquet(target))
