"""Corrections for symbol lookups that found nothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocklake.functions.text import normalize_ticker, strip_text
from stocklake.sources.landed import read_table


def shortened(c: str) -> Column:
    """Hashes of the text and of every text that leaves out one of its characters.

    Two texts that one insertion, deletion or replacement turns into each other always share one.
    """
    places = F.when(F.length(c) > 0, F.sequence(F.lit(1), F.length(c))).otherwise(F.array().cast("array<int>"))
    left_out = F.transform(places, lambda i: F.xxhash64(F.concat(F.substring(F.col(c), F.lit(1), i - 1), F.substring(F.col(c), i + 1, F.length(c)))))
    return F.array_distinct(F.array_append(left_out, F.xxhash64(c)))


def suggest(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The stored symbols at most one edit away from each requested text that is not stored itself.

    Requested texts are trimmed, put in upper case and written with '-' for '.' first;
    only the nearest symbols are given.  Both sides are indexed by their ``shortened`` texts, so
    only likely neighbours are compared.  Texts more than one character longer than every stored symbol
    can have no neighbour and are not indexed.
    """
    stored = snapshots.select(F.col("symbol").alias("suggestion")).distinct()
    asked = requests.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(F.count(F.lit(1)).alias("requests"))
    missed = (asked.join(stored, asked["symbol"] == stored["suggestion"], "left_anti")
              .withColumn("text", normalize_ticker(F.upper(strip_text("symbol")))))
    lengths = stored.select(F.explode(F.array(*[F.length("suggestion") + d for d in (-1, 0, 1)])).alias("length")).distinct()
    near_length = missed.withColumn("length", F.length("text")).join(lengths, "length", "left_semi")
    pairs = (near_length.withColumn("key", F.explode(shortened("text")))
             .join(stored.withColumn("key", F.explode(shortened("suggestion"))), "key")
             .select("symbol", "suggestion", "requests", F.levenshtein("text", "suggestion").alias("distance")).where("distance <= 1").distinct())
    nearest = F.min("distance").over(Window.partitionBy("symbol"))
    return pairs.withColumn("nearest", nearest).where("distance = nearest").select("symbol", "suggestion", "distance", "requests")


def symbol_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    return suggest(read_table(spark, base_dir, "lookup_requests"), read_table(spark, base_dir, "fundamentals_history"))
