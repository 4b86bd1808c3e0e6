"""Company fundamentals: daily snapshots from landed property bags, and lookups.

Each daily run lands one JSON property bag per ticker.  A snapshot keeps five
measures under their provider keys; a key that is absent or does not hold a JSON
number gives NULL in that measure only.  Lookups answer with a symbol's newest
snapshot, resolving same-day reruns deterministically.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from stocklake import schemas
from stocklake.functions.formatting import format_money, format_ratio
from stocklake.functions.json_fields import json_object_keys_or_null, number_fields
from stocklake.functions.text import strip_text
from stocklake.operators.latest import newest_per_key, top_one
from stocklake.session import work_path
from stocklake.sinks import tables
from stocklake.sources.landed import in_universe, read_table

# Provider keys of the five stored measures, in stored column order.
MEASURE_KEYS = {
    "revenue": "totalRevenue",
    "eps": "trailingEps",
    "pe_ratio": "trailingPE",
    "market_cap": "marketCap",
    "debt_to_equity": "debtToEquity",
}
# Error text of a lookup whose symbol has no stored snapshot.
NOT_FOUND = "Stock not found"


def _is_object(payload="payload"):
    return json_object_keys_or_null(payload).isNotNull()


def skip_reason():
    """Why a response yields no snapshot; NULL when it yields one."""
    return (F.when(F.col("error").isNotNull(), F.lit("fetch error"))
            .when(F.col("payload").isNull(), F.lit("no payload"))
            .when(~_is_object(), F.lit("malformed payload")))


def snapshots_from(responses: DataFrame) -> DataFrame:
    """One snapshot row per usable response: symbol, run date and five measures."""
    usable = responses.where(F.col("error").isNull() & F.col("payload").isNotNull() & _is_object())
    parsed = usable.select("ticker", "fetched_at", number_fields("payload", list(MEASURE_KEYS.values())).alias("m"))
    return parsed.select(F.col("ticker").alias("symbol"), F.to_date("fetched_at").alias("date"),
                         *[F.col("m")[key].alias(name) for name, key in MEASURE_KEYS.items()])


def snapshot_rows(fundamental_feed: DataFrame, ticker_master: DataFrame) -> DataFrame:
    """Snapshot rows of universe tickers, repeats and same-day reruns kept."""
    return snapshots_from(in_universe(fundamental_feed, ticker_master))


def skipped_responses(fundamental_feed: DataFrame, ticker_master: DataFrame) -> DataFrame:
    responses = in_universe(fundamental_feed, ticker_master)
    return (responses.withColumn("reason", skip_reason()).where(F.col("reason").isNotNull())
            .select("ticker", "fetched_at", "reason", "error"))


@dataclass
class SnapshotLoad:
    """What one fundamentals load did."""
    appended: int
    skipped: int
    target: str
    skipped_path: str | None


def load_snapshots(fundamental_feed: DataFrame, ticker_master: DataFrame, target: str,
                   skipped_path: str | None = None) -> SnapshotLoad:
    """Create ``target`` if absent, then append the run's snapshot rows.

    Responses that yield no snapshot are written to ``skipped_path`` with ticker
    and reason.  An empty batch leaves the table untouched.
    """
    spark = fundamental_feed.sparkSession
    tables.create_if_absent(spark, target, schemas.FUNDAMENTALS)
    skipped = 0
    if skipped_path:
        seen_skipped = Observation("skipped")
        tables.append(skipped_responses(fundamental_feed, ticker_master)
                      .observe(seen_skipped, F.count(F.lit(1)).alias("n")), skipped_path)
        skipped = seen_skipped.get["n"]
    rows = snapshot_rows(fundamental_feed, ticker_master)
    if rows.isEmpty():
        return SnapshotLoad(0, skipped, target, skipped_path)
    seen = Observation("snapshots")
    tables.append(rows.observe(seen, F.count(F.lit(1)).alias("n")), target)
    return SnapshotLoad(seen.get["n"], skipped, target, skipped_path)


def _feed(spark, base_dir):
    return read_table(spark, base_dir, "fundamental_feed"), read_table(spark, base_dir, "ticker_master")


def fundamentals_snapshot_load(spark: SparkSession, base_dir: str) -> DataFrame:
    run = work_path(spark, "fundamentals")
    done = load_snapshots(*_feed(spark, base_dir), f"{run}/fundamentals", skipped_path=f"{run}/skipped")
    return tables.read_stored(spark, done.target, schemas.FUNDAMENTALS)


def failed_fetch_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return skipped_responses(*_feed(spark, base_dir))


def feed_audit(fundamental_feed: DataFrame) -> DataFrame:
    """Per run date: responses landed, usable, failed, malformed, empty, and the
    number of measure keys present with a value that is not a JSON number."""
    keys = json_object_keys_or_null("payload")
    failed = F.col("error").isNotNull() | F.col("payload").isNull()
    malformed = ~failed & keys.isNull()
    ok = ~failed & keys.isNotNull()
    values = number_fields("payload", list(MEASURE_KEYS.values()))
    bad_values = sum(
        (F.array_contains(F.col("_keys"), key) & F.col("_values")[key].isNull()).cast("int")
        for key in MEASURE_KEYS.values())
    rows = fundamental_feed.select(
        F.to_date("fetched_at").alias("date"), failed.alias("_failed"), malformed.alias("_malformed"),
        ok.alias("_ok"), F.when(ok, keys).alias("_keys"), F.when(ok, values).alias("_values"))
    return rows.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_ok").alias("ok"),
        F.count_if("_failed").alias("failed"),
        F.count_if("_malformed").alias("malformed"),
        F.count_if(F.col("_ok") & (F.size("_keys") == 0)).alias("empty"),
        F.sum(F.when(F.col("_ok"), bad_values).otherwise(0)).cast("long").alias("non_numeric"))


def fundamental_feed_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_audit(read_table(spark, base_dir, "fundamental_feed"))


# ---- snapshots and lookups ----------------------------------------------------------

def dedup_daily(snapshots: DataFrame) -> DataFrame:
    """One snapshot per (symbol, date): the greatest measures in column order wins."""
    return newest_per_key(snapshots, ["symbol", "date"], schemas.MEASURES).select(*schemas.FUNDAMENTALS.names)


def latest_per_symbol(snapshots: DataFrame) -> DataFrame:
    """Each symbol's newest snapshot: greatest date, then greatest measures in order,
    NULLs last and NaN above every number."""
    return newest_per_key(snapshots, ["symbol"], ["date", *schemas.MEASURES]).select(*schemas.FUNDAMENTALS.names)


def latest_for(snapshots: DataFrame, symbol: str) -> DataFrame:
    """The newest snapshot of one symbol, matched exactly and passed as a value."""
    return top_one(snapshots.where(F.col("symbol") == F.lit(symbol)), ["date", *schemas.MEASURES])


def _history(spark, base_dir):
    return read_table(spark, base_dir, "fundamentals_history")


def latest_fundamentals(spark: SparkSession, base_dir: str, symbol: str = "ZXQ") -> DataFrame:
    return latest_for(_history(spark, base_dir), symbol)


def latest_fundamentals_all(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_per_symbol(_history(spark, base_dir))


def fundamentals_daily_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedup_daily(_history(spark, base_dir))


def answer_lookups(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each request with its symbol's newest snapshot, or the error 'Stock not found'.

    Symbols match exactly: no trimming, case folding or rewriting, and NULL
    matches nothing.  The latest-snapshot side has one row per symbol.
    """
    return answer_from_latest(requests, latest_per_symbol(snapshots))


def answer_from_latest(requests: DataFrame, latest: DataFrame) -> DataFrame:
    """``answer_lookups`` against an already reduced table of one snapshot per symbol."""
    latest = latest.withColumnRenamed("symbol", "_matched")
    joined = requests.join(latest, requests["symbol"] == latest["_matched"], "left")
    found = F.col("_matched").isNotNull()
    return joined.select("request_id", "symbol", "date", *schemas.MEASURES,
                         F.when(~found, F.lit(NOT_FOUND)).alias("error"))


def symbol_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return answer_lookups(read_table(spark, base_dir, "lookup_requests").select("request_id", "symbol"),
                          _history(spark, base_dir))


def report_cards(answers: DataFrame) -> DataFrame:
    """Format lookup answers as display cards: money with '$' and grouping, P/E with
    two decimals."""
    found = F.col("error").isNull()
    return answers.select(
        "request_id", "symbol", "date",
        F.when(found, format_money("revenue")).alias("revenue_text"), "eps",
        F.when(found, format_ratio("pe_ratio")).alias("pe_text"),
        F.when(found, format_money("market_cap")).alias("market_cap_text"), "debt_to_equity", "error")


def stock_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_cards(symbol_lookup(spark, base_dir))


def miss_causes(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count lookups that found nothing, by the first cause that explains the miss:
    NULL symbol, surrounding white space, letter case, '.' written for '-', or unknown."""
    known = snapshots.select(F.col("symbol").alias("_key")).distinct()
    s = F.col("symbol")
    trimmed = strip_text(s)
    candidates = {
        "exact": s,
        "whitespace": trimmed,
        "case": F.upper(trimmed),
        "dot": F.replace(F.upper(trimmed), F.lit("."), F.lit("-")),
    }
    df = requests.select("request_id", "symbol", *[c.alias(f"_{name}") for name, c in candidates.items()])
    for name in candidates:
        flag = known.select(F.col("_key").alias(f"_{name}"), F.lit(True).alias(f"hit_{name}"))
        df = df.join(flag, on=f"_{name}", how="left")
    cause = (F.when(s.isNull(), F.lit("null"))
             .when(F.col("hit_whitespace"), F.lit("whitespace"))
             .when(F.col("hit_case"), F.lit("case"))
             .when(F.col("hit_dot"), F.lit("dot"))
             .otherwise(F.lit("unknown")))
    misses = df.where(F.col("hit_exact").isNull())
    return misses.groupBy(cause.alias("cause")).agg(F.count(F.lit(1)).alias("requests"))


def lookup_miss_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return miss_causes(read_table(spark, base_dir, "lookup_requests"), _history(spark, base_dir))


def most_requested(requests: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most requested symbols, exactly as sent; ties by symbol ascending."""
    counts = (requests.where(F.col("symbol").isNotNull()).groupBy("symbol")
              .agg(F.count(F.lit(1)).alias("requests")))
    top = counts.orderBy(F.col("requests").desc(), F.col("symbol").asc()).limit(n)
    w = Window.orderBy(F.col("requests").desc(), F.col("symbol").asc())
    return top.select(F.row_number().over(w).alias("rank"), "symbol", "requests")


def top_requested_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    return most_requested(read_table(spark, base_dir, "lookup_requests"))


def measure_changes(snapshots: DataFrame) -> DataFrame:
    """Days on which any measure changed from the symbol's previous stored day.

    NULL differs from a number, NULL equals NULL and NaN equals NaN.
    """
    daily = dedup_daily(snapshots)
    w = Window.partitionBy("symbol").orderBy("date")
    prev = daily.select("symbol", "date", *schemas.MEASURES,
                        F.lag("date").over(w).alias("prev_date"),
                        *[F.lag(m).over(w).alias(f"_prev_{m}") for m in schemas.MEASURES])
    changed = F.array_compact(F.array(*[
        F.when(~F.col(m).eqNullSafe(F.col(f"_prev_{m}")), F.lit(m)) for m in schemas.MEASURES]))
    out = prev.where(F.col("prev_date").isNotNull()).select("symbol", "date", "prev_date", changed.alias("changed"))
    return out.where(F.size("changed") > 0)


def fundamentals_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return measure_changes(_history(spark, base_dir))


def _latest_loaded_with_sector(spark, base_dir):
    from stocklake.plans.candles import sector_of
    feed, master = _feed(spark, base_dir)
    latest = latest_per_symbol(snapshot_rows(feed, master))
    return latest.join(sector_of(master).withColumnRenamed("ticker", "symbol"), on="symbol", how="left")


def largest_per_sector(latest_with_sector: DataFrame, n: int = 5) -> DataFrame:
    cap = F.col("market_cap")
    rows = latest_with_sector.where(cap.isNotNull() & ~F.isnan(cap))
    w = Window.partitionBy("sector").orderBy(cap.desc(), F.col("symbol").asc())
    ranked = rows.select("sector", F.row_number().over(w).alias("rank"), "symbol", "market_cap", "date")
    return ranked.where(F.col("rank") <= n)


def top_market_cap_per_sector(spark: SparkSession, base_dir: str) -> DataFrame:
    return largest_per_sector(_latest_loaded_with_sector(spark, base_dir))


def sector_pe_median(latest_with_sector: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median P/E per sector; the rank error is at most 1/accuracy of n."""
    pe = F.col("pe_ratio")
    rows = latest_with_sector.where(pe.isNotNull() & ~F.isnan(pe))
    return rows.groupBy("sector").agg(F.count(F.lit(1)).alias("companies"),
                                      F.percentile_approx(pe, 0.5, accuracy).alias("median_pe"))


def approx_sector_pe_median(spark: SparkSession, base_dir: str) -> DataFrame:
    return sector_pe_median(_latest_loaded_with_sector(spark, base_dir))
