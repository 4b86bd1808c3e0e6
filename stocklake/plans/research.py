"""The research panel: daily candles beside everything else that was known on the day.

A study that joins tables by observation date alone looks into the future: figures are
published late and revised later.  Here every value comes only from rows that had
landed by the end of the candle's date.
"""

from __future__ import annotations

import heapq
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocklake import schemas
from stocklake.functions.numbers import nan_to_null
from stocklake.operators.asof import asof_latest
from stocklake.operators.latest import newest_per_key
from stocklake.plans.candles import enrich_with_fundamentals, stored_daily
from stocklake.plans.fundamentals import snapshot_rows
from stocklake.plans.index import index_rows
from stocklake.plans.macro import plain_decimal
from stocklake.session import work_path
from stocklake.sinks import tables
from stocklake.sources.landed import read_table

# Functions of this module travel with their tasks, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Panel columns of the macroeconomic series.
SERIES = {"GDP": "gdp", "CPIAUCSL": "cpi", "DFF": "fed_funds"}
PANEL = schemas.StructType([schemas.StructField(name, dtype) for name, dtype in [
    ("ticker", schemas.S), ("date", schemas.DT), ("close", schemas.D), ("volume", schemas.L), ("eps", schemas.D),
    ("pe_ratio", schemas.D), ("market_cap", schemas.D), ("vix_close", schemas.D), ("gdp", schemas.D), ("cpi", schemas.D),
    ("fed_funds", schemas.D)]])


def known_index(index_feed: DataFrame) -> DataFrame:
    """``vix_close`` as known from each landing date on: the latest session landed so far."""
    rows = index_rows(index_feed).select(F.to_date("fetched_at").alias("date"), "session_date", "fetched_at",
                                         nan_to_null("Close").alias("close"))
    newest = newest_per_key(rows, ["date"], ["session_date", "fetched_at", "close"])
    # one row for each landing date, so a single task holds them easily
    so_far = F.max(F.struct("session_date", "fetched_at", "close")).over(
        Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return newest.select("date", so_far["close"].alias("vix_close"))


def _replay(landings: pd.DataFrame) -> pd.DataFrame:
    """One series' latest readable observation after each of its landing dates.

    ``landings`` holds (landed, observed, value); a later landing replaces the value of its
    observation date, and an unreadable one withdraws it.
    """
    current, latest_first, out = {}, [], []
    for landed, rows in landings.sort_values("landed").groupby("landed"):
        for observed, value in zip(rows["observed"], rows["value"]):
            current[observed] = value
            if not pd.isna(value):
                heapq.heappush(latest_first, -observed)
        while latest_first and pd.isna(current[-latest_first[0]]):
            heapq.heappop(latest_first)
        out.append((landed, current[-latest_first[0]] if latest_first else None))
    return pd.DataFrame({"series_id": landings["series_id"].iloc[0], "date": [d for d, _ in out],
                         "value": pd.array([v for _, v in out], "Float64")})


def known_macro(macro_feed: DataFrame) -> DataFrame:
    """Each requested series' latest observation as known from each landing date on.

    Of an observation date's landings only those that change its value are replayed, so a
    series that is sent again in full every day costs one row for each observation.
    """
    rows = macro_feed.where(F.col("series_id").isin(*SERIES)).select(
        "series_id", F.col("date").alias("observed"), F.to_date("fetched_at").alias("landed"), "fetched_at", "value")
    newest = newest_per_key(rows, ["series_id", "observed", "landed"], ["fetched_at", "value"])
    read = newest.select("series_id", F.unix_date("observed").alias("observed"), "landed", plain_decimal("value").alias("value"))
    before = Window.partitionBy("series_id", "observed").orderBy("landed")
    changed = (read.withColumn("first", F.row_number().over(before) == 1)
               .withColumn("same", F.col("value").eqNullSafe(F.lag("value").over(before))).where(F.col("first") | ~F.col("same")))
    return (changed.select("series_id", "observed", "landed", "value").groupBy("series_id")
            .applyInPandas(_replay, "series_id string, date date, value double"))


def market_context(days: DataFrame, index_feed: DataFrame, macro_feed: DataFrame) -> DataFrame:
    """For each of ``days``: the volatility index and macroeconomic values that had landed by then."""
    columns = {"vix": "vix_close", **SERIES}
    known = known_macro(macro_feed).unionByName(
        known_index(index_feed).select(F.lit("vix").alias("series_id"), "date", F.col("vix_close").alias("value")))
    grid = days.select("date", F.explode(F.array(*[F.lit(s) for s in columns])).alias("series_id"))
    values = asof_latest(grid, known, by=["series_id"], on="date", right_cols=["value"], right_on_as="landed")
    return values.groupBy("date").agg(*[F.max(F.when(F.col("series_id") == s, F.col("value"))).alias(c) for s, c in columns.items()])


def panel(daily: DataFrame, snapshots: DataFrame, index_feed: DataFrame, macro_feed: DataFrame) -> DataFrame:
    """One row for each candle of ``daily`` with the fundamentals, index and macro values known on its date.

    A snapshot is dated by its landing, so the latest one on or before the candle's date is
    the one that was known.  ``daily`` is read twice and should be a stored table.
    """
    context = market_context(daily.select("date").distinct(), index_feed, macro_feed)
    return enrich_with_fundamentals(daily, snapshots).join(context, "date", "left").select(*PANEL.names)


def point_in_time_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the panel over all stored candles, partitioned by date, and read it back."""
    feeds = {name: read_table(spark, base_dir, name) for name in ("fundamental_feed", "ticker_master", "index_feed", "macro_feed")}
    rows = panel(stored_daily(spark, base_dir), snapshot_rows(feeds["fundamental_feed"], feeds["ticker_master"]),
                 feeds["index_feed"], feeds["macro_feed"])
    target = f"{work_path(spark, 'research-panel')}/panel"
    tables.write_new(tables.cluster_for_write(rows, ["date"]), target, partition_by=["date"])
    return tables.read_stored(spark, target, PANEL)
