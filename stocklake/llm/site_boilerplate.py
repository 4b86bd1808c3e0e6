"""Removal of lines that a web site repeats over its pages.

A line is boilerplate relative to its own site: the pages of a host that contain it
are divided by all pages of the host, and lines above a ratio are dropped.  Only
column expressions are used.  A host has few such lines (at most the mean number of
lines on its pages, divided by the ratio), so they are joined to the pages as one
small array per host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklake.llm import corpus

HIDDEN = r"(?is)<!--.*?-->|<script\b.*?</script\s*+>|<style\b.*?</style\s*+>|<head\b.*?</head\s*+>"
INLINE = r"(?i)</?(?:a|b|i|em|strong|span|sup|sub|u|code|small|font)(?:\s[^>]*+)?>"
ENTITIES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}


def host(url: Column) -> Column:
    """The host of a URL in lower case; URLs without one share the host ''."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^/]*//(?:[^/@]*@)?([^/:?#]*)", 1))


def visible_lines(html: Column) -> Column:
    """The lines of text a page shows: each block of its markup, and each line inside one, trimmed and not empty."""
    text = F.regexp_replace(F.regexp_replace(F.regexp_replace(html, HIDDEN, "\n"), INLINE, ""), "<[^>]*+>", "\n")
    for entity, character in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return F.filter(F.transform(F.split(text, r"[\r\n]++"), lambda line: F.trim(line)), lambda line: line != "")


def drop_boilerplate(pages: DataFrame, max_ratio: float = 0.05, min_pages: int = 3) -> DataFrame:
    """``page_id``, ``host``, ``n_lines``, ``n_dropped`` and the remaining ``text`` of every page.

    A line is dropped if more than ``max_ratio`` of the host's pages contain it, and at
    least ``min_pages``, so that small sites keep their text.  A null or empty page has no
    lines and an empty text; a repeated row counts as a page of its own; other columns are
    ignored; an empty table gives an empty result.
    """
    lines = pages.select("page_id", host(F.col("url")).alias("host"),
                         visible_lines(F.coalesce("html", F.lit(""))).alias("lines"))
    containing = (lines.select("host", F.explode(F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))).alias("line"))
                  .groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages))
    totals = pages.select(host(F.col("url")).alias("host")).groupBy("host").agg(F.count("*").alias("n_pages"))
    repeated = (containing.join(totals, "host").where(F.col("n") > max_ratio * F.col("n_pages"))
                .groupBy("host").agg(F.collect_list("line").alias("repeated")))
    kept = F.filter("lines", lambda line: ~F.array_contains(F.coalesce("repeated", F.array().cast("array<long>")), F.xxhash64(line)))
    return (lines.join(repeated, "host", "left").select("page_id", "host", "lines", kept.alias("kept"))
            .select("page_id", "host", F.size("lines").alias("n_lines"), (F.size("lines") - F.size("kept")).alias("n_dropped"),
                    F.array_join("kept", "\n").alias("text")))


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The text of every web page without the lines its site repeats."""
    return drop_boilerplate(corpus.read(spark, folder, "pages"))
