"""Interleaving sources so that the corpus follows target weights at every point.

The corpus is a sequence of slots, each for one block of text from one source.  A
source with weight *w* gets its block number *j* released at slot ``j / w`` and due by
``(j + 1) / w``; the released block with the earliest deadline goes first (Pfair
scheduling).  After any number of slots every source then has its share to within
less than one block.

The schedule repeats after a period in which every source has a whole number of slots.
One period is worked out, and every block of every source finds its slot from it.
Weights with a common denominator are kept exactly; others are rounded to a slot of
the period, which is at least ``PERIOD`` long and grows with the number of sources.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from fractions import Fraction
from math import floor, lcm

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocklake.llm import corpus

#: Fewest slots of a period, and fewest for each source.
PERIOD, SLOTS_EACH = 10_000, 4
#: Rows of a source that are ordered together in one task.
BUCKET_ROWS = 4096


def period_for(weights: Mapping[str, float]) -> int:
    """Slots of a period: where a period of about that length can hold the weights exactly, it does."""
    least, total = max(PERIOD, SLOTS_EACH * len(weights)), sum(map(Fraction, weights.values()))
    common = 1
    for w in weights.values():
        part = Fraction(w) / total
        simple = part.limit_denominator(least)
        common = lcm(common, simple.denominator)
        if common > least or abs(simple - part) > 1e-15:
            return least
    return -(-least // common) * common


def whole_shares(weights: Mapping[str, float], period: int) -> dict[str, int]:
    """Slots per period of each source: its exact share rounded down or up, but at least one."""
    shares, left, total = {}, period, sum(weights.values())
    ascending = sorted(weights, key=lambda s: (weights[s], s))
    while ascending and weights[ascending[0]] * left < total * (1 - 1e-12):
        total -= weights[ascending[0]]
        shares[ascending.pop(0)], left = 1, left - 1
    exact = {s: left * weights[s] / total for s in ascending}
    shares |= {s: max(1, floor(x + 1e-9)) for s, x in exact.items()}
    for s in sorted(exact, key=lambda s: (shares[s] - exact[s], s))[:period - sum(shares.values())]:
        shares[s] += 1
    return shares


def schedule(shares: Mapping[str, int]) -> list[tuple[str, int]]:
    """Source and block number of every slot of one period."""
    period = sum(shares.values())
    release = lambda s, j: j * period // shares[s]
    deadline = lambda s, j: -(-(j + 1) * period // shares[s])
    waiting = [(0, s, 0) for s in sorted(shares)]
    ready: list[tuple[int, str, int]] = []
    slots = []
    for now in range(period):
        while waiting and waiting[0][0] <= now:
            _, s, j = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline(s, j), s, j))
        _, s, j = heapq.heappop(ready)
        slots.append((s, j))
        if j + 1 < shares[s]:
            heapq.heappush(waiting, (max(release(s, j + 1), now + 1), s, j + 1))
    return slots


def target_weights(sizes: Mapping[str, float], exponent: float = 0.5) -> dict[str, float]:
    """Weights between the sources' own proportions (``exponent`` 1) and equal ones (0)."""
    return {s: max(1.0, n) ** exponent for s, n in sizes.items()}


def mix(documents: DataFrame, weights: Mapping[str, float] | None = None, block_chars: int = 20_000) -> DataFrame:
    """``documents`` with their ``slot`` in the mixed corpus and their ``place`` in the slot.

    A source's documents follow each other in a fixed random order and are cut into blocks
    of ``block_chars`` characters; a document belongs to the block in which it starts.
    ``weights`` gives positive target weights by source; by default they are the square
    roots of the sources' sizes.  No document is dropped or repeated: when a source has run
    out, its slots stay empty and the others keep their proportions.

    Documents without a source form a source of their own, named ''; sources without a
    weight follow after the mixture, their ``slot`` being null.  Null and empty texts take
    no room.  Columns named ``slot`` or ``place`` are replaced.  An empty table gives an empty result.
    """
    names = [c for c in documents.columns if c.lower() not in ("slot", "place")]
    text = corpus.text_or_empty()
    keyed = documents.select(F.struct(*names).alias("row"), F.coalesce("source", F.lit("")).alias("origin"),
                             F.length(text).cast("long").alias("chars"), F.xxhash64("doc_id", text).alias("key"))
    sizes = keyed.groupBy("origin").agg(F.count("*").alias("rows"), F.sum("chars").alias("chars"))
    rows = sizes.collect()  # one row per source
    wanted = target_weights({r.origin: r.chars for r in rows}) if weights is None else weights
    present = {r.origin: wanted[r.origin] for r in rows if wanted.get(r.origin, 0) > 0}
    period = period_for(present) if present else PERIOD
    shares = whole_shares(present, period) if present else {}
    spark = documents.sparkSession
    slots = spark.createDataFrame([(s, j, at) for at, (s, j) in enumerate(schedule(shares))], "origin string, turn int, at int")
    share = spark.createDataFrame(list(shares.items()), "origin string, share int")

    # the random key's leading part cuts each source into buckets that one task can order;
    # sums per bucket say how much text of the source lies before it
    buckets = max(1, max((r.rows for r in rows), default=1) // BUCKET_ROWS)
    bucketed = keyed.withColumn("bucket", F.floor((F.shiftrightunsigned("key", 1) / F.lit(2.0 ** 63)) * buckets).cast("int"))
    earlier = Window.partitionBy("origin").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (bucketed.groupBy("origin", "bucket").agg(F.sum("chars").alias("chars"))
              .select("origin", "bucket", F.coalesce(F.sum("chars").over(earlier), F.lit(0)).alias("before"))
              .join(share, "origin", "left"))
    within = Window.partitionBy("origin", "bucket").orderBy(F.shiftrightunsigned("key", 1), "key")
    start = F.col("before") + F.sum("chars").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("chars")
    placed = (bucketed.join(before, ["origin", "bucket"]).withColumn("start", start)
              .withColumn("block", F.floor(F.col("start") / block_chars)))
    turned = placed.withColumn("turn", (F.col("block") % F.col("share")).cast("int"))
    slot = F.floor(F.col("block") / F.col("share")) * period + F.col("at")
    return (turned.join(slots, ["origin", "turn"], "left")
            .select("row.*", slot.alias("slot"), F.col("start").alias("place")))


def in_order(mixed: DataFrame) -> DataFrame:
    """Sorted by slot; writing the result keeps the order over its files."""
    return mixed.orderBy(F.col("slot").asc_nulls_last(), "place", "doc_id")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document stands in the mixture of all sources."""
    return mix(corpus.read(spark, folder, "documents").select("doc_id", "source", "text")).select("doc_id", "source", "slot", "place")
