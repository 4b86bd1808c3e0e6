"""Benchmark passages in training documents, also edited ones.

Pairs of neighbouring words of each test item that are rare in the corpus serve as
seeds.  Where a document contains a seed, and enough other pairs of the item near it,
the words there are aligned with the item (Smith-Waterman), and the alignment's score
tells a copy, exact or edited, from chance.

Every edit costs a copy score and breaks at most a few pairs, so a copy that scores
enough still has a known number of them (``least_pairs``).  Only so many of the most
frequent pairs are left out as seeds that each such copy keeps one.

Seeds and items travel to the tasks in blocks of bounded size, so a benchmark of any
size works; the documents themselves are never shuffled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklake.llm import corpus

WORD = re.compile(r"\w+")
#: Words of a seed, and of the shortest items that are looked for.
SEED_WORDS, MIN_WORDS = 2, 3
#: Alignment scores of equal words, of other pairs and of gaps.
MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5
#: Characters of benchmark text that travel to the tasks at once.
BLOCK_CHARS = 20_000_000


def words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def least_pairs(size: int, min_score: float) -> int:
    """Pairs of neighbouring words that every copy of an item of ``size`` words keeps if it scores ``min_score``.

    With m equal words and k edits the score is m - k / 2, and at least m - k - 1 pairs
    stay whole.  As m is at most ``size``, that is 2 * min_score * size - size - 1 or more.
    Items of up to five words can score 0.6 without a whole pair; such copies are not found.
    """
    return max(1, math.ceil((2 * min_score - 1) * size - 1 - 1e-9))


class Items:
    """Test items as word numbers, and where each of their word sequences occurs."""

    def __init__(self, rows: list[tuple[int, str]]):
        self.ids = [i for i, _ in rows]
        split = [words(t) for _, t in rows]
        self.vocabulary = {w: n for n, w in enumerate(sorted(set().union(*split)), 1)} if split else {}
        self.words = [np.array([self.vocabulary[w] for w in ws], np.int64) for ws in split]
        seeds = [self.sequences(w if len(w) >= MIN_WORDS else w[:0]) for w in self.words]
        self.pairs = [s.tolist() for s in seeds]
        item = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        offset = np.concatenate([np.arange(len(s)) for s in seeds]) if seeds else np.zeros(0, np.int64)
        self._place(np.concatenate(seeds) if seeds else np.zeros(0, np.int64), item, offset)

    def _place(self, seeds: np.ndarray, item: np.ndarray, offset: np.ndarray) -> None:
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.item, self.offset = seeds[order], item[order], offset[order]

    def sequences(self, numbers: np.ndarray) -> np.ndarray:
        """A code for every SEED_WORDS neighbouring words, -1 where one isn't in the vocabulary."""
        n = len(numbers) - SEED_WORDS + 1
        if n < 1:
            return np.zeros(0, np.int64)
        parts = [numbers[k:k + n] for k in range(SEED_WORDS)]
        codes = reduce(lambda code, part: code * (len(self.vocabulary) + 1) + part, parts)
        return np.where(np.minimum.reduce(parts) > 0, codes, -1)

    def numbers(self, text: str) -> np.ndarray:
        get = self.vocabulary.get
        return np.array([get(w, 0) for w in words(text)], np.int64)

    def hits(self, codes: np.ndarray) -> np.ndarray:
        """Positions in ``codes`` that hold a seed."""
        if not len(self.seeds):
            return np.zeros(0, np.int64)
        at = np.searchsorted(self.seeds, codes).clip(max=len(self.seeds) - 1)
        return np.flatnonzero(self.seeds[at] == codes)

    def keep_rare(self, counts: dict[int, int], min_score: float) -> None:
        """Keep the seeds of each item that fewest documents contain, so many that no copy scoring ``min_score`` is without one."""
        seen = np.array([counts.get(s, 0) for s in self.seeds.tolist()], np.int64)
        order = np.lexsort((self.offset, seen, self.item))
        order = order[seen[order] > 0]  # what no document contains finds nothing
        item = self.item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        spare = np.array([least_pairs(len(w), min_score) - 1 for w in self.words], np.int64)
        kept = np.sort(order[rank < np.bincount(item, minlength=len(self.ids))[item] - spare[item]])
        self._place(self.seeds[kept], self.item[kept], self.offset[kept])


def alignment(item: np.ndarray, passage: np.ndarray) -> float:
    """Best local alignment score of two word sequences, as a share of what a full copy of ``item`` gets."""
    slope = GAP * np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1), 0.0
    for word in item:
        step = np.maximum(row + GAP, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(step - slope) + slope  # gaps along the passage
        best = max(best, row.max())
    return best / (MATCH * len(item))


def overlaps(items: Items, text: str, min_score: float) -> dict[int, float]:
    """Items found in ``text`` and their best scores."""
    numbers = items.numbers(text)
    codes = items.sequences(numbers)
    windows = set()
    for at in items.hits(codes).tolist():
        first, last = np.searchsorted(items.seeds, codes[at]), np.searchsorted(items.seeds, codes[at], "right")
        for item, offset in zip(items.item[first:last].tolist(), items.offset[first:last].tolist()):
            size = len(items.words[item])
            windows.add((item, (at - offset + size // 2) // size))  # where the copy would start, in item lengths
    found: dict[int, float] = {}
    for item, where in windows:
        size = len(items.words[item])
        added = size + int(2 * (1 - min_score) * size)  # words that a copy may have, with insertions
        first, last = max(0, where * size - added), where * size + size // 2 + added + 1
        near = set(codes[first:last].tolist())
        if sum(map(near.__contains__, items.pairs[item])) < least_pairs(size, min_score):
            continue
        score = alignment(items.words[item], numbers[first:last])
        if score >= min_score:
            found[item] = max(score, found.get(item, 0.0))
    return found


def find_overlaps(documents: DataFrame, benchmark: DataFrame, min_score: float = 0.6) -> DataFrame:
    """``doc_id``, ``item_id`` and ``score`` for every document that contains a copy of a test item.

    ``score`` is 1 for a full exact copy (case and punctuation don't count).  Null and
    empty texts contain nothing; items of fewer than MIN_WORDS words are not looked for;
    repeated documents or items give repeated rows; other columns are ignored; empty
    tables give an empty result.
    """
    spark = documents.sparkSession
    slim = documents.select(F.col("doc_id").cast("long"), corpus.text_or_empty().alias("text"))
    tests = benchmark.select(F.col("item_id").cast("long"), corpus.text_or_empty().alias("text"))
    blocks = 1 + (tests.agg(F.sum(F.length("text") + 8)).first()[0] or 0) // BLOCK_CHARS

    def search(block: int) -> DataFrame:
        mine = tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = Items(sorted(map(tuple, mine.collect())))  # BLOCK_CHARS on average
        every = spark.sparkContext.broadcast(items)  # sent before the rare seeds are chosen, so tasks see all

        def count(batches: Iterator[list]) -> Iterator[dict]:
            total = np.zeros(len(every.value.seeds), np.int64)
            for _, texts in batches:
                for text in texts:
                    codes = every.value.sequences(every.value.numbers(text))
                    total[np.searchsorted(every.value.seeds, np.unique(codes[every.value.hits(codes)]))] += 1
            some = np.flatnonzero(total)
            yield {"seed": every.value.seeds[some], "n": total[some]}

        counts = corpus.map_rows(slim, count, "seed long, n long").groupBy("seed").agg(F.sum("n"))
        items.keep_rare(dict(map(tuple, counts.collect())), min_score)  # a number for each seed of the block at most
        rare = spark.sparkContext.broadcast(items)

        def align(batches: Iterator[list]) -> Iterator[dict]:
            for ids, texts in batches:
                found = [(i, rare.value.ids[item], score) for i, text in zip(ids, texts)
                         for item, score in overlaps(rare.value, text, min_score).items()]
                yield {name: [f[k] for f in found] for k, name in enumerate(("doc_id", "item_id", "score"))}

        return corpus.map_rows(slim, align, "doc_id long, item_id long, score double")

    return reduce(DataFrame.unionAll, map(search, range(blocks)))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document contains, with the score of the copy."""
    return find_overlaps(corpus.read(spark, folder, "documents"), corpus.read(spark, folder, "benchmark"))
