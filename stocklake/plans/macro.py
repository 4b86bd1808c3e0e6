"""Macroeconomic series: GDP, consumer prices and the federal funds rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklake import schemas
from stocklake.functions.text import strip_text
from stocklake.operators.asof import asof_latest
from stocklake.operators.latest import newest_per_key
from stocklake.session import work_path
from stocklake.sinks import tables
from stocklake.sources.landed import read_table

# The series the service requests: quarterly GDP, monthly CPI (all urban
# consumers) and the daily effective federal funds rate.
REQUESTED_SERIES = ["GDP", "CPIAUCSL", "DFF"]
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def plain_decimal(c) -> F.Column:
    """Trimmed text read as a plain decimal (sign, digits, optional fraction); NULL otherwise.

    Missing markers ('.', '', 'NaN') and grouped numbers ('1,234.5') are not numbers here.
    """
    text = strip_text(c)
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def series_table(macro_feed: DataFrame, series=REQUESTED_SERIES) -> DataFrame:
    """One row per (series, date): the newest landing (ties to the greatest value text)."""
    rows = macro_feed.where(F.col("series_id").isin(*series))
    newest = newest_per_key(rows.select("series_id", "date", "fetched_at", "value"),
                            ["series_id", "date"], ["fetched_at", "value"])
    return newest.select("series_id", "date", plain_decimal("value").alias("value"))


def macro_series_load(spark: SparkSession, base_dir: str) -> DataFrame:
    target = f"{work_path(spark, 'macro')}/macro_series"
    tables.write_new(series_table(read_table(spark, base_dir, "macro_feed")), target, partition_by=["series_id"])
    return tables.read_stored(spark, target, schemas.MACRO_SERIES)


def latest_values(series: DataFrame) -> DataFrame:
    """Each series' latest readable observation."""
    known = series.where(F.col("value").isNotNull())
    return newest_per_key(known, ["series_id"], ["date"])


def macro_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_values(series_table(read_table(spark, base_dir, "macro_feed"))).select("series_id", "date", "value")


def align_to_days(series: DataFrame, days: DataFrame, series_ids=REQUESTED_SERIES) -> DataFrame:
    """For each day and series, the latest readable observation on or before the day.

    Each day is repeated once per requested series by a generator (not a join),
    then an as-of join carries observations forward per series.
    """
    grid = days.select("date", F.explode(F.array(*[F.lit(s) for s in series_ids])).alias("series_id"))
    obs = series.where(F.col("value").isNotNull()).select("series_id", "date", "value")
    out = asof_latest(grid, obs, by=["series_id"], on="date", right_cols=["value"], right_on_as="obs_date")
    return out.where(F.col("obs_date").isNotNull()).select("date", "series_id", "obs_date", "value")


def macro_asof_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    days = read_table(spark, base_dir, "bar_feed").select("date").distinct()
    return align_to_days(series_table(read_table(spark, base_dir, "macro_feed")), days)
