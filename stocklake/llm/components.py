"""Connected components of a graph whose links are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _nearest(links: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` with ``low``, the smallest of ``a`` and all its ``b``."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(lowest, "a").withColumn("low", F.least("a", "low"))


def connected(links: DataFrame) -> DataFrame:
    """``node``, ``root``: the smallest node of its component for every node that isn't the root itself.

    ``links`` holds pairs ``a``, ``b`` of numbers in either order.  Each round hangs the
    neighbours of every node on the smallest one among them, first the larger
    neighbours, then the smaller ones; a few rounds leave every component a star.  Rounds
    start from checkpoints in shared storage.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    state = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _nearest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        near = _nearest(larger)
        smaller = near.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(near.select("a", F.col("low").alias("b")))
        links = smaller.where("a != b").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
