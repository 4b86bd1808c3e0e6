"""Price-bar ingestion: clean landed bars into the stored bars table.

The landing holds every provider response as it came: each poll resends the
whole session, so one bar lands many times, and a few rows carry unreadable
times, NaN prices or fractional volume.  The jobs here keep the landing's
repeats (the stored table is an append log of what was fetched) and leave
deduplication to the readers that need one value per bar.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stocklake import schemas
from stocklake.functions.numbers import nan_to_null, volume_or_null, volume_or_zero
from stocklake.functions.times import format_iso, wall_clock
from stocklake.operators.latest import newest_version_per_key
from stocklake.operators.wide import union_frames
from stocklake.session import work_path
from stocklake.sinks import tables
from stocklake.sources.landed import in_universe, read_table

PRICE_COLUMNS = ["open", "high", "low", "close"]
# Newest landing first; equal landings prefer the greatest values, NULLs losing.
BAR_TIE_BREAK = ["close", "high", "low", "open", "volume"]


def landed_bars(bar_feed: DataFrame, ticker_master: DataFrame, interval: str) -> DataFrame:
    """Landed rows of one bar interval whose ticker is in the universe."""
    return in_universe(bar_feed.where(F.col("interval") == F.lit(interval)), ticker_master)


def bar_columns(df: DataFrame, volume) -> DataFrame:
    """Landed rows in the stored bar layout (``volume`` is the missing-volume rule)."""
    ts = wall_clock("Datetime")
    return df.select(
        "ticker", ts.alias("ts"),
        *[nan_to_null(src).alias(dst) for src, dst in
          zip(["Open", "High", "Low", "Close"], PRICE_COLUMNS)],
        volume("Volume").alias("volume"), "fetched_at", "interval", F.to_date(ts).alias("date"))


def tag_readability(landed: DataFrame) -> DataFrame:
    """Adds ``reason``: NULL for a readable time, else why the row is rejected."""
    return landed.withColumn(
        "reason",
        F.when(F.col("Datetime").isNull(), F.lit("missing time"))
        .when(wall_clock("Datetime").isNull(), F.lit("unreadable time")))


def clean_bars(landed: DataFrame, missing_volume_as_zero: bool = True) -> DataFrame:
    """Readable landed rows in the stored bar layout.

    ``ts`` is the written wall clock with the offset dropped, NaN prices become
    NULL and volume is truncated toward zero; missing volume is 0 on the
    intraday path and NULL on the hourly path.
    """
    volume = volume_or_zero if missing_volume_as_zero else volume_or_null
    return bar_columns(landed.where(wall_clock("Datetime").isNotNull()), volume)


def intraday_rows(bar_feed: DataFrame, ticker_master: DataFrame) -> DataFrame:
    """The rows an intraday load stores: readable 15-minute bars of universe tickers."""
    return clean_bars(landed_bars(bar_feed, ticker_master, "15m"))


def rejected_rows(bar_feed: DataFrame, ticker_master: DataFrame) -> DataFrame:
    """Landed 15-minute rows of universe tickers the intraday load rejects, with the reason."""
    tagged = tag_readability(landed_bars(bar_feed, ticker_master, "15m"))
    return tagged.where(F.col("reason").isNotNull())


def load_counts(bar_feed: DataFrame, ticker_master: DataFrame) -> DataFrame:
    """One row: 15-minute rows read, stored and rejected by one intraday load, and rows
    whose ticker is outside the universe.  One scan, one small aggregate."""
    intraday = bar_feed.where(F.col("interval") == F.lit("15m"))
    tickers = ticker_master.where(F.col("ticker").isNotNull()).select("ticker").distinct()
    flagged = intraday.join(tickers.withColumn("_member", F.lit(True)), on="ticker", how="left")
    member = F.coalesce(F.col("_member"), F.lit(False))
    readable = wall_clock("Datetime").isNotNull()
    return flagged.agg(
        F.count_if(member).alias("rows_read"),
        F.count_if(member & readable).alias("rows_stored"),
        F.count_if(member & ~readable).alias("rows_rejected"),
        F.count_if(~member).alias("rows_outside_universe"))


@dataclass
class LoadReport:
    """What one load did: rows read, stored and rejected, and where they went."""
    rows_read: int
    rows_stored: int
    rows_rejected: int
    target: str
    rejects: str | None = None
    failed_runs: tuple = ()


def load_intraday(bar_feed: DataFrame, ticker_master: DataFrame, target: str,
                  rejects: str) -> LoadReport:
    """Append cleaned 15-minute bars of universe tickers to ``target``.

    Rows with a missing or unreadable time go to ``rejects`` with the reason;
    all others are appended, repeats kept, partitioned by interval and date.
    Counts are gathered while the rows are written (``observe``), not by a
    second pass.  An empty input leaves both tables untouched.
    """
    landed = landed_bars(bar_feed, ticker_master, "15m")
    if landed.isEmpty():
        return LoadReport(0, 0, 0, target, rejects)
    tagged = tag_readability(landed)
    good = bar_columns(tagged.where(F.col("reason").isNull()), volume_or_zero)
    bad = tagged.where(F.col("reason").isNotNull())
    seen_good, seen_bad = Observation("stored"), Observation("rejected")
    good = good.observe(seen_good, F.count(F.lit(1)).alias("n"))
    bad = bad.observe(seen_bad, F.count(F.lit(1)).alias("n"))
    good = tables.cluster_for_write(good, ["interval", "date"])
    tables.append(good, target, partition_by=["interval", "date"])
    tables.append(bad, rejects)
    stored, rejected = seen_good.get["n"], seen_bad.get["n"]
    return LoadReport(stored + rejected, stored, rejected, target, rejects)


def failed_hourly_runs(landed: DataFrame) -> list:
    """Days whose run has a row with a missing or unreadable time; at most one value per calendar day."""
    failed = landed.where(wall_clock("Datetime").isNull()).select("date").distinct()
    return sorted(r["date"] for r in failed.collect())


def hourly_rows(bar_feed: DataFrame, ticker_master: DataFrame, failed: list) -> DataFrame:
    """Stored-bar rows of all hourly runs but the ``failed`` ones."""
    landed = landed_bars(bar_feed, ticker_master, "1h")
    return bar_columns(landed.where(~F.col("date").isin(failed)), volume_or_null)


def load_hourly(bar_feed: DataFrame, ticker_master: DataFrame, target: str) -> LoadReport:
    """Append every universe ticker's hourly bars to ``target``, all or nothing per run.

    A run fetches one day.  A missing or unreadable time anywhere in a run fails
    that run: none of its rows are stored, and the report names its day.  Other
    runs are unaffected.  Missing volume stays NULL on this path.
    """
    failed = failed_hourly_runs(landed_bars(bar_feed, ticker_master, "1h"))
    rows = tables.cluster_for_write(hourly_rows(bar_feed, ticker_master, failed), ["interval", "date"])
    seen = Observation("hourly")
    tables.create_if_absent(bar_feed.sparkSession, target, schemas.BARS, partition_by=["interval", "date"])
    tables.append(rows.observe(seen, F.count(F.lit(1)).alias("n")), target,
                  partition_by=["interval", "date"])
    n = seen.get["n"]
    return LoadReport(n, n, 0, target, failed_runs=tuple(failed))


def latest_revision(bar_feed: DataFrame) -> DataFrame:
    """The newest landed version of every bar, both intervals, all tickers.

    One row per (ticker, interval, ts): greatest ``fetched_at``, ties to the
    greatest (close, high, low, open, volume); ``landings`` counts every readable
    landing of the bar, repeats included.  Volume stays NULL when missing.
    """
    bars = clean_bars(bar_feed, missing_volume_as_zero=False).drop("date")
    out = newest_version_per_key(bars, ["ticker", "interval", "ts"], "fetched_at", BAR_TIE_BREAK, count_as="landings")
    return out.select(*schemas.COMPACT_BARS.names)


# ---- jobs over a folder of tables -------------------------------------------------

def _inputs(spark: SparkSession, base_dir: str):
    return read_table(spark, base_dir, "bar_feed"), read_table(spark, base_dir, "ticker_master")


def intraday_bar_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run one intraday load into an empty table and return the stored rows."""
    bar_feed, ticker_master = _inputs(spark, base_dir)
    run = work_path(spark, "intraday-bars")
    report = load_intraday(bar_feed, ticker_master, f"{run}/bars", f"{run}/bar_rejects")
    return tables.read_stored(spark, report.target, schemas.BARS)


def bar_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    bar_feed, ticker_master = _inputs(spark, base_dir)
    return rejected_rows(bar_feed, ticker_master).select(*schemas.BAR_REJECTS.names)


def bar_load_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_counts(*_inputs(spark, base_dir))


def hourly_bar_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run one hourly load into an empty table and return the stored rows."""
    bar_feed, ticker_master = _inputs(spark, base_dir)
    report = load_hourly(bar_feed, ticker_master, f"{work_path(spark, 'hourly-bars')}/bars")
    return tables.read_stored(spark, report.target, schemas.BARS)


# Escapes of characters that end a line; '%' itself comes first, so that escapes stay unambiguous.
LINE_ESCAPES = {"%": "%25", "\n": "%0A", "\r": "%0D"}
EMPTY = "%"


def _one_line(column: str):
    """Text with line breaks escaped, and a mark for empty text."""
    escaped = F.col(column)
    for character, escape in LINE_ESCAPES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(escape))
    return F.when(F.col(column) == "", F.lit(EMPTY)).otherwise(escaped)


def _many_lines(column: str):
    """The text that ``_one_line`` escaped."""
    plain = F.col(column)
    for character, escape in reversed(LINE_ESCAPES.items()):
        plain = F.replace(plain, F.lit(escape), F.lit(character))
    return F.when(F.col(column) == EMPTY, F.lit("")).otherwise(plain)


def stage_csv(df: DataFrame, staging: str) -> DataFrame:
    """Stage stored bars as CSV in the folder ``staging`` and read them back.

    The new copy (one header line, no index column) replaces an earlier one, which is gone
    before the first row is written: a failed write fails the job and leaves nothing that
    could be read as if new.  ``df`` must not read from ``staging``.  Timestamps carry
    microseconds on both sides of the round trip; an I/O error or a row that does not
    parse fails the job.

    Text keeps its spaces; line breaks and empty text are written as escapes, so
    every row is one line and a large file can be split.
    """
    options = {"header": "true", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
               "dateFormat": "yyyy-MM-dd", "nullValue": "", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    text = [f.name for f in schemas.BARS.fields if f.dataType == schemas.S]
    df.select(*schemas.BAR_COLUMNS).withColumns({c: _one_line(c) for c in text}).write.mode("overwrite").options(**options).csv(staging)
    spark = df.sparkSession
    staged = spark.read.schema(schemas.BARS).options(**options, mode="FAILFAST").csv(staging)
    return staged.withColumns({c: _many_lines(c) for c in text})


def bar_csv_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    bar_feed, ticker_master = _inputs(spark, base_dir)
    return stage_csv(intraday_rows(bar_feed, ticker_master), f"{work_path(spark, 'bar-staging')}/csv")


def bar_export(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Export the stored bars of both intervals as one table with ISO time text.

    An earlier export at ``target`` is replaced; without a target each run gets its own folder.
    """
    bar_feed, ticker_master = _inputs(spark, base_dir)
    failed = failed_hourly_runs(landed_bars(bar_feed, ticker_master, "1h"))
    stored = union_frames([intraday_rows(bar_feed, ticker_master), hourly_rows(bar_feed, ticker_master, failed)])
    target = target or f"{work_path(spark, 'bar-export')}/bars"
    tables.write_new(stored.select("ticker", "interval", format_iso("ts").alias("timestamp"), *PRICE_COLUMNS, "volume"), target)
    return spark.read.parquet(target)


def bar_latest_revision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compact the landing to the newest version of every bar and store it
    partitioned by interval and date."""
    compact = latest_revision(read_table(spark, base_dir, "bar_feed"))
    target = f"{work_path(spark, 'compact-bars')}/bars"
    # one row per bar: a day's compacted bars are bounded by tickers x bars per session
    dated = tables.cluster_for_write(compact.withColumn("date", F.to_date("ts")), ["interval", "date"])
    tables.write_new(dated, target, partition_by=["interval", "date"])
    stored = schemas.StructType(schemas.COMPACT_BARS.fields + [schemas.StructField("date", schemas.DT)])
    return tables.read_stored(spark, target, stored).select(*schemas.COMPACT_BARS.names)
