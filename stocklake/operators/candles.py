"""Candle building: daily and hourly rollups of bars.

A candle is open of the earliest bar, highest high, lowest low, close of the
latest bar and total volume.  ``min_by``/``max_by`` on the bar time and plain
``max``/``min``/``sum`` are all hash aggregates with map-side partial results,
so a rollup is one exchange of at most one row per group per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklake.functions.times import minute_of_day
from stocklake.operators.latest import newest_version_per_key

BAR_TIE_BREAK = ["close", "high", "low", "open", "volume"]


def newest_landing(bars: DataFrame, keys: Sequence[str] = ("ticker", "ts")) -> DataFrame:
    """One row per bar: the greatest ``fetched_at``, ties to the greatest
    (close, high, low, open, volume), NULLs losing."""
    return newest_version_per_key(bars, keys, "fetched_at", BAR_TIE_BREAK)


def candle_aggregates(ts: str = "ts") -> list[Column]:
    return [
        F.min_by("open", ts).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", ts).alias("close"),
        F.sum("volume").cast("long").alias("volume"),
    ]


def daily_candles(bars: DataFrame) -> DataFrame:
    """One candle per (ticker, date of ts) from stored bars, newest landing of each bar.

    Deduplication keys include ``date`` (a function of ``ts``), so the second
    aggregation needs no wider partitioning than the first made.
    """
    newest = newest_landing(bars.select("ticker", "date", "ts", "fetched_at", *BAR_TIE_BREAK),
                            keys=("ticker", "date", "ts"))
    return newest.groupBy("ticker", "date").agg(*candle_aggregates())


def candle_versions(bars: DataFrame) -> DataFrame:
    """Every version of each daily candle with the time it was current.

    ``known_from`` is the landing that first gave the candle these values, ``known_to``
    the start of its next version (NULL for the newest).  Landings that change nothing
    make no version.

    Each bar is first reduced to the landings that changed it.  A changed bar then stands
    in the candle at every later change of its day until it changes again, so a day costs
    its bars times its changes, about what the polls of that day landed.  One shuffle by
    ticker and day and one sort within it serve all steps.
    """
    values = [F.col(c) for c in ("open", "high", "low", "close", "volume")]
    landings = bars.select("ticker", "date", "ts", "fetched_at", *BAR_TIE_BREAK).repartition("ticker", "date")
    bar = Window.partitionBy("ticker", "date", "ts").orderBy("fetched_at", *BAR_TIE_BREAK)
    # of the landings of one moment the greatest counts, which is the last
    last = ~F.col("fetched_at").eqNullSafe(F.lead("fetched_at").over(bar))
    changes = (landings.withColumn("_last", last).where("_last")
               .withColumn("_values", F.struct(*values))
               .withColumn("_before", F.lag("_values").over(bar))
               .where(~F.col("_values").eqNullSafe(F.col("_before")))
               .withColumn("_until", F.lead("fetched_at").over(bar)))
    day = Window.partitionBy("ticker", "date")
    moments = F.filter("_moments",
                       lambda t: (t >= F.col("fetched_at")) & (F.col("_until").isNull() | (t < F.col("_until"))))
    states = (changes.withColumn("_moments", F.collect_set("fetched_at").over(day))
              .select("ticker", "date", "ts", *values, F.explode(moments).alias("known_from"))
              .groupBy("ticker", "date", "known_from").agg(*candle_aggregates()))
    candle = day.orderBy("known_from")
    versions = (states.withColumn("_values", F.struct(*values))
                .withColumn("_before", F.lag("_values").over(candle))
                .where(~F.col("_values").eqNullSafe(F.col("_before"))))
    return versions.select("ticker", "date", "known_from", F.lead("known_from").over(candle).alias("known_to"), *values)


def day_edges(bars: DataFrame) -> DataFrame:
    """Per (ticker, date): the first and last bar rows, how many rows share each of
    their times, and the number of rows of the day.

    Rows are numbered by ts; rows with equal ts are ordered latest ``fetched_at``
    first, then greatest (close, high, low, open, volume), NULLs last, in both
    directions.  So the first row is the best row at the earliest ts and the last
    row the best row at the latest ts.  Two aggregations with map-side combining
    (per bar time, then per day) replace two sorted windows over every row.
    """
    payload = ["fetched_at", "open", "high", "low", "close", "volume"]
    best = F.struct(*[F.col(c).alias(f"_t{i}") for i, c in enumerate(["fetched_at", *BAR_TIE_BREAK])],
                    F.struct(*payload).alias("row"))
    per_time = bars.groupBy("ticker", "date", "ts").agg(F.max(best)["row"].alias("row"),
                                                       F.count(F.lit(1)).alias("k"))
    edge = F.struct(F.col("ts"), F.col("row"), F.col("k"))
    return per_time.groupBy("ticker", "date").agg(
        F.min(edge).alias("first"), F.max(edge).alias("last"), F.sum("k").alias("rows"))


def _flat(edge, rn_open, rn_close):
    return F.struct(edge["ts"].alias("ts"), *[edge["row"][c].alias(c) for c in
                                              ["fetched_at", "open", "high", "low", "close", "volume"]],
                    rn_open.cast("int").alias("rn_open"), rn_close.cast("int").alias("rn_close"))


def edge_rows(edges: DataFrame) -> DataFrame:
    """Each ticker-day's first and last rows with their numbers from the open and
    from the close; when every row of the day shares one time, the first row is
    also the last and is given once."""
    n, f, l = F.col("rows"), F.col("first"), F.col("last")
    first = _flat(f, F.lit(1), n - f["k"] + 1)
    last = _flat(l, n - l["k"] + 1, F.lit(1))
    rows = F.when(f["ts"] == l["ts"], F.array(first)).otherwise(F.array(first, last))
    return edges.select("ticker", "date", F.inline(rows))


def edge_rollup(edges: DataFrame) -> DataFrame:
    """The rollup that aggregates only each day's first and last rows, grouped by
    their (open, close, volume), NULL equal to NULL.

    Edge rows that agree on those three merge into one row with the larger high,
    the smaller low and both volumes summed; otherwise each edge row stands
    alone.  Midday extremes never enter.  Computed per day without a further
    shuffle.
    """
    f, l = F.col("first")["row"], F.col("last")["row"]
    same = (f["open"].eqNullSafe(l["open"]) & f["close"].eqNullSafe(l["close"])
            & f["volume"].eqNullSafe(l["volume"]))

    def candle(open_, high, low, close, volume):
        return F.struct(open_.alias("open"), high.alias("high"), low.alias("low"),
                        close.alias("close"), volume.alias("volume"))

    single = candle(f["open"], f["high"], f["low"], f["close"], f["volume"])
    merged = candle(f["open"], F.greatest(f["high"], l["high"]), F.least(f["low"], l["low"]), f["close"],
                    f["volume"] + l["volume"])
    other = candle(l["open"], l["high"], l["low"], l["close"], l["volume"])
    rows = (F.when(F.col("first")["ts"] == F.col("last")["ts"], F.array(single))
            .when(same, F.array(merged))
            .otherwise(F.array(single, other)))
    return edges.select("ticker", "date", F.inline(rows))


SESSION_OPEN_MINUTE = 9 * 60 + 30    # 09:30
SESSION_CLOSE_MINUTE = 16 * 60       # 16:00


def session_hour_start(ts: str = "ts") -> Column:
    """Start of the session-aligned hour (09:30, 10:30, ..., 15:30) holding ``ts``;
    NULL before 09:30 or at or after 16:00.

    Built from the wall-clock fields, so the result does not depend on the
    session time zone (no daylight-saving shifts).
    """
    t = F.col(ts)
    minutes = minute_of_day(t)
    start = F.lit(SESSION_OPEN_MINUTE) + F.floor((minutes - SESSION_OPEN_MINUTE) / 60).cast("int") * 60
    hour_start = F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), (start / 60).cast("int"),
                                      start % 60, F.lit(0))
    in_session = (minutes >= SESSION_OPEN_MINUTE) & (minutes < SESSION_CLOSE_MINUTE)
    return F.when(in_session, hour_start)


def hourly_candles(bars15: DataFrame) -> DataFrame:
    """Hourly candles built from 15-minute bars, aligned to the session open.

    Bars outside the session fall into a NULL hour group that is dropped after
    aggregating.  The drop tests an aggregate (``_in_session``) rather than the
    hour key, so the optimizer keeps it above the aggregation instead of pushing
    a copy of the time arithmetic (and whatever produced ``ts``) down to the scan.
    """
    hour = session_hour_start("ts")
    bucketed = bars15.withColumn("_hour", hour)
    out = bucketed.groupBy("ticker", "_hour").agg(
        *candle_aggregates(), F.count(F.lit(1)).cast("int").alias("bars"),
        F.max(F.col("_hour").isNotNull()).alias("_in_session"))
    return out.where(F.col("_in_session")).drop("_in_session").withColumnRenamed("_hour", "ts")


def hourly_pairs(compact: DataFrame) -> DataFrame:
    """Per (ticker, hour start): the stored hourly bar next to the hourly candle built
    from the 15-minute bars of that hour, from one pass over both intervals.

    ``compact`` holds one row per (ticker, interval, ts).  Hourly bars keep their
    own start as the hour; 15-minute bars go to their session hour.  Only hours
    with both an hourly bar and at least one 15-minute bar are kept.
    """
    is_hour = F.col("interval") == F.lit("1h")
    is_quarter = F.col("interval") == F.lit("15m")
    hour = F.when(is_hour, F.col("ts")).when(is_quarter, session_hour_start("ts"))
    q_ts = F.when(is_quarter, F.col("ts"))

    def quarter(c):
        return F.when(is_quarter, F.col(c))

    def hourly(c):
        return F.when(is_hour, F.col(c))

    grouped = compact.withColumn("_hour", hour).groupBy("ticker", "_hour").agg(
        F.struct(F.min_by(quarter("open"), q_ts).alias("open"), F.max(quarter("high")).alias("high"),
                 F.min(quarter("low")).alias("low"), F.max_by(quarter("close"), q_ts).alias("close"),
                 F.sum(quarter("volume")).cast("double").alias("volume")).alias("resampled"),
        F.struct(*[F.max(hourly(c)).cast("double").alias(c) for c in ["open", "high", "low", "close", "volume"]])
        .alias("hourly"),
        F.count_if(is_hour).alias("_hourly_bars"), F.count_if(is_quarter).alias("_quarter_bars"),
        F.max(F.col("_hour").isNotNull()).alias("_in_hour"))
    paired = grouped.where(F.col("_in_hour") & (F.col("_hourly_bars") > 0) & (F.col("_quarter_bars") > 0))
    return paired.select("ticker", F.col("_hour").alias("ts"), "hourly", "resampled")
