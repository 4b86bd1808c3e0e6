"""Groups of documents that are copies of each other, exact or slightly edited.

A document is the sequence of its runs of five words, each labelled with how often it
occurred before.  Order MinHash: under each of several hash functions the few labelled
runs with the smallest hashes are put back into text order and make one sketch, so
documents share sketches if they share most runs in the same order.  Documents with a
common sketch are candidates; aligning their runs within a band of positions confirms
those whose similarity (aligned runs, divided by the runs of both) reaches a threshold.

Large groups stay cheap: exact copies are represented by one of them, and the documents
of a sketch are first compared with a few leaders among them.  That joins most copies.
Where a sketch still holds documents of several classes, all links between the classes
are found from the runs that they share: similar documents have one in common among
their rarest.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklake.llm import corpus
from stocklake.llm.components import connected

RUN = 5
#: Hash functions, and labelled runs per sketch.
SKETCHES, RUNS_PER_SKETCH = 16, 4
#: Texts with at most so many runs also get so many sketches of one run: a single edit changes much of a short text.
FEW_RUNS, SHORT_SKETCHES = 40, 8
_ODD = np.random.default_rng(20).integers(1, 2**63, SKETCHES + 2 * RUN + 2, np.uint64) | np.uint64(1)
MULTIPLIERS, WORD_FACTORS, ORDER_FACTORS = _ODD[:SKETCHES], _ODD[SKETCHES:SKETCHES + RUN], _ODD[SKETCHES + RUN:]
#: Numbers that are hashed at once for a long text.
CELLS = 1 << 21


@lru_cache(maxsize=300_000)
def _word(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * ORDER_FACTORS[0]
    return x ^ (x >> np.uint64(29))


def labelled_runs(text: str) -> np.ndarray:
    """A hash for each run of five words (all words, if there are fewer), distinct for repeated runs."""
    words = np.fromiter(map(_word, text.lower().split()), np.uint64)
    if not len(words):
        return words
    n = max(1, len(words) - RUN + 1)
    runs = _mixed(sum(words[k:k + n] * WORD_FACTORS[k] for k in range(min(RUN, len(words)))))
    order = np.argsort(runs, kind="stable")
    ranked = runs[order]
    repeats = np.arange(n) - np.searchsorted(ranked, ranked)
    if repeats.any():
        labels = np.empty(n, np.uint64)
        labels[order] = repeats
        runs = np.where(labels > 0, _mixed(runs + labels * ORDER_FACTORS[1]), runs)
    return runs


def sketches(runs: np.ndarray) -> np.ndarray:
    """One number per hash function: its smallest labelled runs, in text order."""
    if not len(runs):
        return np.zeros(0, np.int64)
    out = [_sketches(runs, some, min(RUNS_PER_SKETCH, len(runs)))
           for some in np.array_split(MULTIPLIERS, min(SKETCHES, 1 + SKETCHES * len(runs) // CELLS))]
    if len(runs) <= FEW_RUNS:
        out = [np.unique(np.concatenate([*out, _sketches(runs, MULTIPLIERS[:SHORT_SKETCHES], 1)]))]
    return np.concatenate(out).view(np.int64)


def _sketches(runs: np.ndarray, multipliers: np.ndarray, few: int) -> np.ndarray:
    hashed = _mixed(runs[None, :] * multipliers[:, None])
    smallest = np.argpartition(hashed, few - 1, axis=1)[:, :few] if few < len(runs) else np.tile(np.arange(few), (len(multipliers), 1))
    chosen = runs[np.sort(smallest, axis=1)]
    return _mixed((chosen * ORDER_FACTORS[2:2 + few]).sum(axis=1, dtype=np.uint64) + multipliers)


def similarity(left: np.ndarray, right: np.ndarray, least: float) -> float:
    """Aligned runs divided by the runs of both texts; 0 if that is below ``least``.

    The alignment keeps the order of both texts.  Texts so similar differ by a limited
    number of runs, so a run is only aligned with those within that many positions.
    """
    total = len(left) + len(right)
    needed = least * total / (1 + least)
    _, at_left, at_right = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    near = np.abs(at_left - at_right) <= max(len(left), len(right)) - needed + 1
    if near.sum() < needed - 1e-9:
        return 0.0
    places = at_right[near][np.argsort(at_left[near])]
    aligned = len(places)
    if (np.diff(places) < 0).any():
        ends: list[int] = []  # the lowest end of an increasing sequence of each length
        for place in places.tolist():
            at = bisect_left(ends, place)
            ends[at:at + 1] = [place]
        aligned = len(ends)
    return aligned / (total - aligned) if aligned >= needed - 1e-9 else 0.0


def sketch_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``content`` (equal for equal words) and the ``sketches`` of every whole text."""

    def rows(batches: Iterator[list]) -> Iterator[dict]:
        for ids, texts in batches:
            content = [xxhash.xxh3_128_digest(" ".join(t.lower().split())) for t in texts]
            yield {"doc_id": ids, "content": content, "sketches": [sketches(labelled_runs(t)) for t in texts]}
        _word.cache_clear()  # the worker goes on to other stages, which need its memory

    return corpus.map_rows(documents.select(F.col("doc_id").cast("long"), corpus.text_or_empty().alias("text")), rows,
                           "doc_id long, content binary, sketches array<long>")


def confirmed(pairs: DataFrame, documents: DataFrame, least: float) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of documents whose texts are at least that similar."""
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), corpus.text_or_empty().alias("text"))
    both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))

    def rows(batches: Iterator[list]) -> Iterator[dict]:
        runs = lru_cache(maxsize=64)(labelled_runs)
        for left, right, left_texts, right_texts in batches:
            links = [(a, b) for a, b, x, y in zip(left, right, left_texts, right_texts) if similarity(runs(x), runs(y), least)]
            yield {"a": [a for a, _ in links], "b": [b for _, b in links]}
        _word.cache_clear()

    return corpus.map_rows(both.select("a", "b", "text_a", "text_b"), rows, "a long, b long")


def unsettled(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """``doc`` and ``root`` of the documents that share a sketch with a document of another class."""
    members = (shared.join(roots, F.col("doc") == F.col("node"), "left")
               .select("sketch", "doc", F.coalesce("root", "doc").alias("root")))
    mixed = members.groupBy("sketch").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return members.join(mixed, "sketch", "left_semi").select("doc", "root").distinct()


def member_runs(members: DataFrame, documents: DataFrame) -> DataFrame:
    """The ``members`` (``doc``, ``root``) with the labelled ``runs`` of their texts."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc"), corpus.text_or_empty().alias("text"))

    def rows(batches: Iterator[list]) -> Iterator[dict]:
        for docs, roots, some in batches:
            yield {"doc": docs, "root": roots, "runs": [labelled_runs(t).view(np.int64) for t in some]}
        _word.cache_clear()

    return corpus.store(corpus.map_rows(members.join(texts, "doc").select("doc", "root", "text"), rows,
                                        "doc long, root long, runs array<long>"), "runs")


def confirmed_by_runs(pairs: DataFrame, members: DataFrame, least: float) -> DataFrame:
    """Like ``confirmed``, for pairs of ``members`` whose runs are stored already."""
    both = (pairs.join(members.select(F.col("doc").alias("a"), F.col("runs").alias("runs_a")), "a")
            .join(members.select(F.col("doc").alias("b"), F.col("runs").alias("runs_b")), "b"))

    def rows(batches: Iterator[list]) -> Iterator[dict]:
        for left, right, left_runs, right_runs in batches:
            links = [(a, b) for a, b, x, y in zip(left, right, left_runs, right_runs)
                     if similarity(x, y, least)]
            yield {"a": [a for a, _ in links], "b": [b for _, b in links]}

    return corpus.map_rows(both.select("a", "b", "runs_a", "runs_b"), rows, "a long, b long")


def pairs_between_classes(members: DataFrame, least: float) -> DataFrame:
    """Pairs ``a``, ``b`` of ``members`` (``doc``, ``root``, ``runs``) with different roots, among them all that are similar enough.

    The runs of every document are put into one common order, rarest first.  If the first
    run that two documents share stands too late in either, the runs from there on are too
    few for the similarity; so only the front of each document is searched.
    """
    each = members.select("doc", "root", F.size("runs").alias("size"), F.explode("runs").alias("run"))
    # runs of a single class come first in the order and link nothing, so only their number matters
    common = (each.groupBy("run").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
              .where("low < high").select("run", "n", "low"))
    ordered = (each.join(common, "run").groupBy("doc", "root", "size")
               .agg(F.sort_array(F.collect_list(F.struct("n", "run", "low"))).alias("common")))
    front = (ordered.select("doc", "root", "size", F.size("common").alias("m"), F.posexplode("common").alias("at", "it"))
             .select("doc", "root", "size", (F.col("m") - F.col("at")).alias("rest"), "it.run", "it.low")
             .where(F.col("rest") >= least * F.col("size") - 1e-9))
    x, y = front.where("root > low").alias("x"), front.drop("low").alias("y")
    enough = F.least("x.rest", "y.rest") >= least / (1 + least) * (F.col("x.size") + F.col("y.size")) - 1e-9
    return (x.join(y, "run").where(F.col("x.root") > F.col("y.root")).where(enough)
            .select(F.greatest("x.doc", "y.doc").alias("a"), F.least("x.doc", "y.doc").alias("b")).distinct())


def group_duplicates(documents: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id`` and ``class_id`` of every document: the smallest doc_id among its exact and near copies.

    Near copies are linked if their similarity is at least ``least``, and links chain.
    Case and white space don't count.  Null, empty and blank texts are copies of each
    other; texts under five words are near copies only if their words are equal; repeated
    rows share a class; other columns are ignored; an empty table gives an empty result.
    """
    stored = corpus.store(sketch_documents(documents), "sketches")
    distinct = stored.groupBy("content").agg(F.min("doc_id").alias("doc"), F.min_by("sketches", "doc_id").alias("sketches"))
    shared = distinct.select("doc", F.explode("sketches").alias("sketch"))
    leaders = (shared.groupBy("sketch").agg(F.count("*").alias("n"), F.min("doc").alias("first"), F.max("doc").alias("last"),
                                            F.min_by("doc", F.xxhash64("doc")).alias("any"))
               .where("n > 1").select("sketch", F.explode(F.array_distinct(F.array("first", "last", "any"))).alias("leader")))
    pairs = (shared.join(leaders, "sketch").where("doc != leader")
             .select(F.greatest("doc", "leader").alias("a"), F.least("doc", "leader").alias("b")).distinct())
    links = corpus.store(confirmed(pairs, documents, least), "links")
    members = member_runs(corpus.store(unsettled(shared, connected(links)), "unsettled"), documents)
    more = confirmed_by_runs(pairs_between_classes(members, least), members, least)
    roots = connected(links.unionAll(more))
    classes = (distinct.select("content", "doc").join(roots, F.col("doc") == F.col("node"), "left")
               .select("content", F.coalesce("root", "doc").alias("class_id")))
    return stored.select("doc_id", "content").join(classes, "content").select("doc_id", "class_id")


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document."""
    return group_duplicates(corpus.read(spark, folder, "documents"))
