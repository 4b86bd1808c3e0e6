"""Daily and hourly candles and the market reports built on them.

Input is the stored intraday bars: 15-minute bars of universe tickers, repeats
kept.  Every report that needs one value per bar takes the newest landing of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocklake import schemas
from stocklake.functions.times import hhmm, minute_of_day
from stocklake.operators import candles
from stocklake.operators.asof import asof_latest
from stocklake.operators.latest import newest_per_key
from stocklake.plans.bars import intraday_rows, latest_revision
from stocklake.session import work_path
from stocklake.sinks import tables
from stocklake.sources.landed import read_table


def rollup_daily(bars: DataFrame, target: str) -> None:
    """Write one daily candle per (ticker, date) to ``target``, partitioned by date.

    Only dates present in ``bars`` are replaced, so rerunning a day, or a late
    landing of an old day, is idempotent and other days stay as stored.
    """
    daily = tables.cluster_for_write(candles.daily_candles(bars), ["date"])   # one candle per ticker a day
    tables.overwrite_partitions(daily, target, partition_by=["date"])


def sector_of(ticker_master: DataFrame) -> DataFrame:
    """One sector per ticker: the smallest non-NULL sector among its master rows."""
    return (ticker_master.where(F.col("ticker").isNotNull())
            .groupBy("ticker").agg(F.min("sector").alias("sector")))


def _stored_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return intraday_rows(read_table(spark, base_dir, "bar_feed"), read_table(spark, base_dir, "ticker_master"))


def _daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return candles.daily_candles(_stored_bars(spark, base_dir))


def stored_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily candles as a table in storage, for jobs that read them more than once."""
    target = f"{work_path(spark, 'daily-candles')}/daily_bars"
    rollup_daily(_stored_bars(spark, base_dir), target)
    return tables.read_stored(spark, target, schemas.DAILY_BARS)


def daily_candle_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roll the stored intraday bars up into the daily candle table and read it back."""
    return stored_daily(spark, base_dir)


def candle_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store every version of each daily candle, so that past decisions can be replayed on the candles known then."""
    versions = candles.candle_versions(_stored_bars(spark, base_dir))
    target = f"{work_path(spark, 'candle-history')}/candle_history"
    tables.write_new(tables.cluster_for_write(versions, ["date"]), target, partition_by=["date"])
    return tables.read_stored(spark, target, schemas.CANDLE_HISTORY)


def daily_edge_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the rollup of each day's first and last bars to the daily table.

    Kept for parity with the historic daily table, which was filled this way: it
    re-appends all history on every run and ignores midday highs, lows and
    volume.  ``daily_candle_rollup`` is the correct candle.
    """
    edges = candles.day_edges(_stored_bars(spark, base_dir))
    target = f"{work_path(spark, 'edge-rollup')}/daily_bars"
    tables.append(tables.cluster_for_write(candles.edge_rollup(edges), ["date"]), target, partition_by=["date"])
    return tables.read_stored(spark, target, schemas.DAILY_BARS)


def day_edge_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return candles.edge_rows(candles.day_edges(_stored_bars(spark, base_dir)))


def _compact15(spark: SparkSession, base_dir: str) -> DataFrame:
    bar_feed = read_table(spark, base_dir, "bar_feed")
    return latest_revision(bar_feed.where(F.col("interval") == F.lit("15m")))


def hourly_resample(spark: SparkSession, base_dir: str) -> DataFrame:
    return candles.hourly_candles(_compact15(spark, base_dir)).select(
        "ticker", "ts", "open", "high", "low", "close", "volume", "bars")


FIELDS = ["open", "high", "low", "close", "volume"]


def reconcile_intervals(compact: DataFrame) -> DataFrame:
    """Hourly bars whose fields disagree with hourly candles built from 15-minute bars.

    Unpaired bars are ignored.  Two values differ when exactly one is NULL or when
    they differ by more than 1e-9 of the larger magnitude.
    """
    pairs = candles.hourly_pairs(compact)
    cells = F.array(*[F.struct(F.lit(c).alias("field"), F.col("hourly")[c].alias("hourly_value"),
                               F.col("resampled")[c].alias("resampled_value")) for c in FIELDS])
    long = pairs.select("ticker", "ts", F.inline(cells))
    a, b = F.col("hourly_value"), F.col("resampled_value")
    differ = ((a.isNull() != b.isNull())
              | (a.isNotNull() & b.isNotNull() & (F.abs(a - b) > F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b)))))
    return long.where(differ)


def interval_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconcile_intervals(latest_revision(read_table(spark, base_dir, "bar_feed")))


def vwap(bars15: DataFrame) -> DataFrame:
    """Volume-weighted average typical price per ticker-day over qualifying bars
    (high, low, close present and volume above zero)."""
    ok = (F.col("high").isNotNull() & F.col("low").isNotNull() & F.col("close").isNotNull()
          & (F.col("volume") > 0))
    typical = (F.col("high") + F.col("low") + F.col("close")) / 3
    daily = (bars15.withColumn("date", F.to_date("ts"))
             .groupBy("ticker", "date")
             .agg(F.sum(F.when(ok, typical * F.col("volume"))).alias("_pv"),
                  F.sum(F.when(ok, F.col("volume"))).alias("volume")))
    return daily.select("ticker", "date", (F.col("_pv") / F.col("volume")).alias("vwap"),
                        F.col("volume").cast("long").alias("volume"))


def daily_vwap(spark: SparkSession, base_dir: str) -> DataFrame:
    return vwap(_compact15(spark, base_dir))


def returns(daily: DataFrame) -> DataFrame:
    """Close-to-close return against the ticker's previous candle (missing days skipped)."""
    w = Window.partitionBy("ticker").orderBy("date")
    out = daily.select("ticker", "date", "close",
                       F.lag("date").over(w).alias("prev_date"), F.lag("close").over(w).alias("prev_close"))
    ret = F.when(F.col("prev_close") != 0, F.col("close") / F.col("prev_close") - 1)
    return out.withColumn("daily_return", ret)


def daily_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return returns(_daily(spark, base_dir))


def top_volume(daily: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most traded tickers of each day (volume descending, ticker ascending).

    ``row_number() <= n`` lets Spark keep only ``n`` rows per day in each partition
    before the exchange.
    """
    w = Window.partitionBy("date").orderBy(F.col("volume").desc(), F.col("ticker").asc())
    ranked = daily.select("date", "ticker", "volume", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= n).select("date", "rank", "ticker", "volume")


def top_volume_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_volume(_daily(spark, base_dir))


def volume_by_sector(daily: DataFrame, ticker_master: DataFrame) -> DataFrame:
    joined = daily.join(sector_of(ticker_master), on="ticker", how="left")
    return joined.groupBy("date", "sector").agg(F.count(F.lit(1)).alias("tickers"),
                                                F.sum("volume").cast("long").alias("volume"))


def sector_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return volume_by_sector(_daily(spark, base_dir), read_table(spark, base_dir, "ticker_master"))


def market_summary(daily: DataFrame) -> DataFrame:
    o, c = F.col("open"), F.col("close")
    return daily.groupBy("date").agg(
        F.count(F.lit(1)).alias("tickers"),
        F.count_if(c > o).alias("advancers"),
        F.count_if(c < o).alias("decliners"),
        F.count_if(c == o).alias("unchanged"),
        F.sum("volume").cast("long").alias("total_volume"))


def daily_market_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return market_summary(_daily(spark, base_dir))


def enrich_with_fundamentals(daily: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Attach to each candle the ticker's latest snapshot dated on or before its day."""
    per_day = newest_per_key(snapshots, ["symbol", "date"], schemas.MEASURES)
    right = per_day.withColumnRenamed("symbol", "ticker").select("ticker", "date", "eps", "pe_ratio", "market_cap")
    left = daily.select("ticker", "date", "close", "volume")
    out = asof_latest(left, right, by=["ticker"], on="date", right_cols=["eps", "pe_ratio", "market_cap"],
                      right_on_as="snapshot_date")
    return out.select("ticker", "date", "close", "volume", "snapshot_date", "eps", "pe_ratio", "market_cap")


def daily_candles_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    from stocklake.plans.fundamentals import snapshot_rows
    snapshots = snapshot_rows(read_table(spark, base_dir, "fundamental_feed"),
                              read_table(spark, base_dir, "ticker_master"))
    return enrich_with_fundamentals(_daily(spark, base_dir), snapshots)


def volume_profile(bars15: DataFrame) -> DataFrame:
    """Per ticker and session slot ('09:30' .. '15:45'): bars, volume and the slot's share
    of the ticker's session volume over all days.

    Bars off the 15-minute session grid and bars without volume are left out.
    The share is NULL when the ticker traded no volume at all.  The window runs
    over at most 26 slots per ticker.
    """
    minutes = minute_of_day("ts")
    on_grid = (F.second("ts") == 0) & (minutes >= 570) & (minutes < 960) & (minutes % 15 == 0)
    # Off-grid bars form a NULL slot dropped after aggregating; testing an aggregate keeps
    # the optimizer from copying the time arithmetic into the scan filter.
    rows = bars15.where(F.col("volume").isNotNull()).withColumn("slot", F.when(on_grid, hhmm("ts")))
    slots = rows.groupBy("ticker", "slot").agg(
        F.count(F.lit(1)).alias("bars"), F.sum("volume").cast("long").alias("volume"),
        F.max(F.col("slot").isNotNull()).alias("_on_grid"))
    slots = slots.where(F.col("_on_grid")).drop("_on_grid")
    total = F.sum("volume").over(Window.partitionBy("ticker"))
    return slots.withColumn("share", F.when(total > 0, F.col("volume") / total))


def bar_volume_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return volume_profile(_compact15(spark, base_dir)).select("ticker", "slot", "bars", "volume", "share")


def sector_returns(daily: DataFrame, ticker_master: DataFrame) -> DataFrame:
    """Per day and sector: tickers with a close-to-close return, their average return,
    and how many rose and fell.  Sector as in ``sector_of``; no sector is its own group."""
    r = returns(daily).where(F.col("daily_return").isNotNull())
    joined = r.join(sector_of(ticker_master), on="ticker", how="left")
    ret = F.col("daily_return")
    return joined.groupBy("date", "sector").agg(
        F.count(F.lit(1)).alias("tickers"), F.avg(ret).alias("avg_return"),
        F.count_if(ret > 0).alias("gainers"), F.count_if(ret < 0).alias("losers"))


def sector_daily_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return sector_returns(_daily(spark, base_dir), read_table(spark, base_dir, "ticker_master"))


def snapshot_staleness(daily: DataFrame, snapshots: DataFrame) -> DataFrame:
    """For each daily candle, the date of the ticker's latest loaded fundamentals snapshot on
    or before that day and its age in days (NULL when there is none yet)."""
    per_day = snapshots.select("symbol", "date").distinct().withColumnRenamed("symbol", "ticker")
    left = daily.select("ticker", "date")
    out = asof_latest(left, per_day.withColumn("_has", F.lit(True)), by=["ticker"], on="date",
                      right_cols=["_has"], right_on_as="snapshot_date")
    return out.select("ticker", "date", "snapshot_date",
                      F.datediff("date", "snapshot_date").alias("days_stale"))


def fundamentals_staleness(spark: SparkSession, base_dir: str) -> DataFrame:
    from stocklake.plans.fundamentals import snapshot_rows
    snapshots = snapshot_rows(read_table(spark, base_dir, "fundamental_feed"),
                              read_table(spark, base_dir, "ticker_master"))
    return snapshot_staleness(_daily(spark, base_dir), snapshots)
