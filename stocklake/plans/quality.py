"""Data-quality reports over the bar landing and the stored bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocklake.functions.times import micros_between, minute_of_day, utc_instant, wall_clock
from stocklake.plans.bars import intraday_rows, latest_revision
from stocklake.session import work_path
from stocklake.sinks import tables
from stocklake.sources.landed import in_universe, read_table, universe

SANITY_RULES = ["null_price", "non_positive", "high_below_low", "high_below_body", "low_above_body"]


def candle_rule_breaks(bars: DataFrame) -> DataFrame:
    """Bars breaking basic candle rules, with every broken rule named in order.

    Comparisons with a NULL operand do not fire.
    """
    o, h, l, c = (F.col(x) for x in ["open", "high", "low", "close"])
    prices = [o, h, l, c]

    def fires(cond):
        return F.coalesce(cond, F.lit(False))

    checks = [
        F.greatest(*[p.isNull() for p in prices]),
        F.greatest(*[fires(p <= 0) for p in prices]),
        fires(h < l),
        fires(h < o) | fires(h < c),
        fires(l > o) | fires(l > c),
    ]
    rules = F.filter(F.array(*[F.when(chk, F.lit(name)) for chk, name in zip(checks, SANITY_RULES)]),
                     lambda x: x.isNotNull())
    out = bars.select("ticker", "ts", "fetched_at", "open", "high", "low", "close", rules.alias("rules"))
    return out.where(F.size("rules") > 0)


def bar_sanity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine stored bars that break candle rules into their own table."""
    stored = intraday_rows(read_table(spark, base_dir, "bar_feed"), read_table(spark, base_dir, "ticker_master"))
    target = f"{work_path(spark, 'quarantine')}/bar_quarantine"
    tables.write_new(candle_rule_breaks(stored), target)
    return spark.read.parquet(target)


# Expected 15-minute session bar times, 09:30 to 15:45.
SESSION_TIMES = [f"{(570 + 15 * i) // 60:02d}:{(570 + 15 * i) % 60:02d}" for i in range(26)]


def session_gaps(bars15: DataFrame) -> DataFrame:
    """Per ticker-day: how many of the 26 session bars are present, and which are missing.

    Presence is a 26-bit mask OR-ed in a hash aggregate, so no per-group lists are built.
    """
    minutes = minute_of_day("ts")
    slot = (minutes - 570) / 15
    on_grid = (F.second("ts") == 0) & (minutes >= 570) & (minutes < 960) & (minutes % 15 == 0)
    bit = F.when(on_grid, F.call_function("shiftleft", F.lit(1).cast("long"), slot.cast("int"))).otherwise(F.lit(0).cast("long"))
    days = bars15.groupBy("ticker", F.to_date("ts").alias("date")).agg(F.bit_or(bit).alias("_mask"))
    times = F.array(*[F.lit(t) for t in SESSION_TIMES])
    missing = F.filter(times, lambda t, i: F.call_function("shiftright", F.col("_mask"), i).bitwiseAND(1) == 0)
    present = F.bit_count("_mask").cast("int")
    return days.select("ticker", "date", present.alias("bars_present"), (F.lit(26) - present).alias("bars_missing"),
                       missing.alias("missing_times"))


def bar_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    compact = latest_revision(read_table(spark, base_dir, "bar_feed").where(F.col("interval") == F.lit("15m")))
    return session_gaps(compact)


# Session bars of each interval: how many, minutes from one start to the next, and minutes of the last one.
SESSION_BARS = {"15m": (26, 15, 15), "1h": (7, 60, 30)}
# Stand for complete days before and after all trading days.
BEFORE_ALL, AFTER_ALL = "0001-01-01", "9999-12-31"


def landed_days(bar_feed: DataFrame) -> DataFrame:
    """Per ticker, interval and day, the number of session bars that landed finished and with a close.

    A landing before the end of its bar shows a bar still forming.  Every day with a
    readable row is listed, also with no such bar.
    """
    rows = bar_feed.where(wall_clock("Datetime").isNotNull()).select(
        "ticker", "interval", "fetched_at", "Close", wall_clock("Datetime").alias("ts"), utc_instant("Datetime").alias("start"))
    since_open = minute_of_day("ts") - 570
    slot = F.lit(None).cast("int")
    length = F.lit(None).cast("int")
    for interval, (bars, step, last) in SESSION_BARS.items():
        is_slot = (F.col("interval") == interval) & (since_open % step == 0) & since_open.between(0, (bars - 1) * step)
        slot = F.when(is_slot, (since_open / step).cast("int")).otherwise(slot)
        length = F.when(is_slot, F.when(since_open == (bars - 1) * step, last).otherwise(step)).otherwise(length)
    finished = F.col("fetched_at") >= F.timestamp_add("MINUTE", length, F.col("start"))
    usable = (F.date_trunc("minute", "ts") == F.col("ts")) & finished & F.col("Close").isNotNull() & ~F.isnan("Close")
    bit = F.when(usable, F.call_function("shiftleft", F.lit(1), slot)).otherwise(0)
    return rows.groupBy("ticker", "interval", F.to_date("ts").alias("date")).agg(F.bit_count(F.bit_or(bit)).cast("long").alias("bars"))


def incomplete_stretches(days: DataFrame, ticker_master: DataFrame) -> DataFrame:
    """The longest runs of trading days on which a universe ticker lacks session bars.

    ``days`` is what ``landed_days`` returns; it is read twice and should be a stored
    table.  A run is what lies between two complete days, so days on which nothing
    landed need no rows of their own.
    """
    ends = F.explode(F.array(*[F.lit(d).cast("date") for d in (BEFORE_ALL, AFTER_ALL)])).alias("date")
    spark = days.sparkSession
    in_order = Window.orderBy("date")  # one row for each trading day
    calendar = (days.select("date").distinct().unionByName(spark.range(1).select(ends))
                .select("date", F.row_number().over(in_order).cast("long").alias("number"),
                        F.lag("date").over(in_order).alias("day_before"), F.lead("date").over(in_order).alias("day_after")))
    expected = F.create_map(*[F.lit(x) for interval, (bars, *_) in SESSION_BARS.items() for x in (interval, bars)])
    borders = (universe(ticker_master).select("ticker", F.explode(F.array(*map(F.lit, SESSION_BARS))).alias("interval"))
               .select("ticker", "interval", ends, expected[F.col("interval")].cast("long").alias("bars")))
    landed = in_universe(days.where(F.col("interval").isin(*SESSION_BARS)), ticker_master)
    rows = (landed.unionByName(borders).join(calendar, "date")
            .withColumn("complete", F.col("bars") == expected[F.col("interval")]))
    series = Window.partitionBy("ticker", "interval").orderBy("date")  # a ticker's trading days
    run = F.count_if("complete").over(series.rowsBetween(Window.unboundedPreceding, -1))
    # each run ends with the complete day after it, and starts after the one that ended the run before
    runs = (rows.withColumn("run", F.coalesce(run, F.lit(0))).groupBy("ticker", "interval", "run").agg(
        F.sum(F.when(~F.col("complete"), F.col("bars")).otherwise(0)).alias("landed"),
        F.max(F.struct("number", "day_before", "day_after")).alias("next")))
    last = F.lag("next").over(Window.partitionBy("ticker", "interval").orderBy("run"))
    found = runs.withColumn("last", last).withColumn("days", F.col("next.number") - F.col("last.number") - 1).where("days > 0")
    return found.select("ticker", "interval", F.col("last.day_after").alias("start_date"), F.col("next.day_before").alias("end_date"),
                        "days", (F.col("days") * expected[F.col("interval")] - F.col("landed")).alias("missing_bars"))


def refetch_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which stretches of price history to fetch again, for every universe ticker and both intervals."""
    target = f"{work_path(spark, 'landed-days')}/landed_days"
    tables.write_new(landed_days(read_table(spark, base_dir, "bar_feed")), target)
    return incomplete_stretches(spark.read.parquet(target), read_table(spark, base_dir, "ticker_master"))


INTERVAL_MINUTES = {"15m": 15, "1h": 60}


def late_arrivals(bar_feed: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Bars whose first landing came more than ``max_delay_hours`` after the bar ended."""
    length = F.when(F.col("interval") == "15m", F.lit(15)).when(F.col("interval") == "1h", F.lit(60))
    rows = bar_feed.where(wall_clock("Datetime").isNotNull()).select(
        "ticker", "interval", wall_clock("Datetime").alias("ts"), "fetched_at",
        F.timestamp_add("MINUTE", length, utc_instant("Datetime")).alias("_end"))
    bars = rows.groupBy("ticker", "interval", "ts").agg(F.min("fetched_at").alias("first_fetched_at"),
                                                        F.min("_end").alias("_end"))
    delay = micros_between("first_fetched_at", "_end") / F.lit(3_600_000_000.0)
    out = bars.select("ticker", "interval", "ts", "first_fetched_at", delay.alias("delay_hours"))
    return out.where(F.col("delay_hours") > max_delay_hours)


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_arrivals(read_table(spark, base_dir, "bar_feed"))


def revisions(bar_feed: DataFrame) -> DataFrame:
    """Bars landed with at least two distinct (Open, High, Low, Close, Volume) versions."""
    rows = bar_feed.where(wall_clock("Datetime").isNotNull()).select(
        "ticker", "interval", wall_clock("Datetime").alias("ts"), "fetched_at",
        F.struct("Open", "High", "Low", "Close", "Volume").alias("_version"))
    per_version = rows.groupBy("ticker", "interval", "ts", "_version").agg(
        F.count(F.lit(1)).alias("n"), F.min("fetched_at").alias("lo"), F.max("fetched_at").alias("hi"))
    bars = per_version.groupBy("ticker", "interval", "ts").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("n").alias("landings"),
        F.min("lo").alias("first_fetched_at"), F.max("hi").alias("last_fetched_at"))
    return bars.where(F.col("versions") >= 2)


def bar_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return revisions(read_table(spark, base_dir, "bar_feed"))


def active_tickers(bar_feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct tickers per landing date (HyperLogLog++, ~1% error)."""
    return bar_feed.groupBy("date").agg(F.approx_count_distinct("ticker", rsd).alias("tickers"))


def approx_active_tickers_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return active_tickers(read_table(spark, base_dir, "bar_feed"))


def volume_quantiles(compact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile bar volume per interval."""
    v = F.col("volume")
    q = F.percentile_approx(v, F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy)
    out = compact.where(v.isNotNull()).groupBy("interval").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return out.select("interval", "rows", *[F.col("_q")[i].cast("double").alias(n)
                                            for i, n in enumerate(["p50", "p90", "p99"])])


def approx_bar_volume_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return volume_quantiles(latest_revision(read_table(spark, base_dir, "bar_feed")))
