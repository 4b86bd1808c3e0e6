"""Toxicity scores that see through leetspeak, spaced-out and stretched words.

A disguised word is a noisy message: somebody meant a word, and the disguise turned
letters into digits or symbols, repeated them or put separators between them.  Every
suspicious piece of text becomes a lattice of the letters that it may stand for, and a
Viterbi search picks the reading that is most likely under a character model of the whole
corpus.  The restored text is then scored by words, and beginnings of words, that
labelled toxic documents have and others have not.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklake.llm import corpus
from stocklake.llm.quality_classifier import held_out

#: Letters that a digit or symbol may stand for.
SUBSTITUTES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i"}
#: Logarithms of how likely writers change a letter, stretch it or leave it as it is.
CHANGED, STRETCHED, KEPT = -2.0, -1.0, -0.1
#: Classes of characters in the language model: other characters, a to z, Latin letters with marks, other letters, digits.
MARKED = "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
OTHER, FOREIGN, DIGIT, CLASSES = 0, 60, 61, 64
CODE = {**{c: i for i, c in enumerate("abcdefghijklmnopqrstuvwxyz" + MARKED, 1)}, **{c: DIGIT for c in "0123456789"}}

LETTER = r"[^\W\d_]"
#: Pieces that may be disguised: single letters with separators, letters mixed with digits or symbols, stretched letters.
SUSPICIOUS = re.compile(
    rf"(?<![^\W_]){LETTER}(?:([ .*_-])[\w@$!])(?:\1[\w@$!])+(?![^\W_])"
    rf"|[\w@$!]*(?:[01345789@$!]{LETTER}|{LETTER}[01345789]|({LETTER})\2\2)[\w@$]*")
#: Signs of such pieces, which are much faster to look for; most texts have none.
SIGNS = [re.compile(p) for p in (rf"[01345789@$!](?={LETTER})|[01345789](?<={LETTER}.)", r"(.)\1\1(?<![\W\d_])",
                                 rf"(?<![^\W_]){LETTER}([ .*_-])[\w@$!]\1[\w@$!]")]
WORD = re.compile(rf"{LETTER}+")
#: Lengths of the word beginnings that count as evidence besides whole words.
STEMS = (4, 5, 6)
#: Longest piece that is searched as a whole; longer ones are cut there, each part with the last letters of the one before.
LONGEST_PIECE = 200
#: Characters counted at once, and documents whose words are held at once.
SLICE, BATCH_TEXTS = 1 << 20, 200


def class_table() -> np.ndarray:
    """The class of every character up to U+FFFF; the few beyond are looked up as the last of these."""
    table = np.full(1 << 16, OTHER, np.uint8)
    table[[i for i in range(128, 1 << 16) if chr(i).isalpha()]] = FOREIGN
    for character, code in CODE.items():
        table[ord(character)] = code
    return table


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    return class_table()


def count_trigrams(texts: Iterable[str]) -> np.ndarray:
    """How often each three classes follow each other in the lower-case texts."""
    joined, total = "  ".join(["", *texts, ""]), np.zeros(CLASSES ** 3, np.int64)
    for at in range(0, len(joined) - 2, SLICE):
        characters = np.frombuffer(joined[at:at + SLICE + 2].lower().encode("utf-32-le", "replace"), "<u4")
        codes = _classes()[np.minimum(characters, (1 << 16) - 1)].astype(np.int32)
        total += np.bincount((codes[:-2] * CLASSES + codes[1:-1]) * CLASSES + codes[2:], minlength=CLASSES ** 3)
    return total


def language_model(documents: DataFrame) -> np.ndarray:
    """Log probabilities of a character class after two others, from every text of ``documents``.

    Tasks add up their own counts; at most 64³ sums reach the driver.
    """

    def rows(batches: Iterator[list]) -> Iterator[dict]:
        total = np.zeros(CLASSES ** 3, np.int64)
        for texts, in batches:
            total += count_trigrams(texts)
        seen = np.flatnonzero(total)
        yield {"trigram": seen, "times": total[seen]}

    found = (corpus.map_rows(documents.select(corpus.text_or_empty().alias("text")), rows, "trigram int, times long")
             .groupBy("trigram").agg(F.sum("times").alias("times")).toPandas())
    counts = np.zeros(CLASSES ** 3)
    counts[found["trigram"].to_numpy(int)] = found["times"]
    counts = counts.reshape(CLASSES, CLASSES, CLASSES)
    # digits among letters are what is to be undone, so codes and disguises in the corpus must not make them likely
    counts[DIGIT], counts[:, DIGIT], counts[:, :, DIGIT] = 0, 0, 0
    # rare contexts lean on the shorter one
    single = (counts.sum(axis=(0, 1)) + 1) / (counts.sum() + CLASSES)
    pairs = counts.sum(axis=0) + 5 * single
    pairs /= pairs.sum(axis=1, keepdims=True)
    triples = counts + 5 * pairs
    return np.log(triples / triples.sum(axis=2, keepdims=True)).astype(np.float32)


class Restorer:
    """Replaces disguised words of a text by their most likely readings."""

    def __init__(self, model: np.ndarray):
        self._model = model.tolist()
        self.decode = lru_cache(maxsize=100_000)(self._decode)

    def restore(self, text: str) -> str:
        """The lower-case text with every suspicious piece decoded."""
        text = text.lower()
        return SUSPICIOUS.sub(self._piece, text) if any(sign.search(text) for sign in SIGNS) else text

    def _piece(self, match: re.Match) -> str:
        piece = match.group()
        if match.group(1):
            piece = piece.replace(match.group(1), "")
        return "".join(self.decode(piece[i:i + LONGEST_PIECE]) for i in range(0, len(piece), LONGEST_PIECE))

    def _decode(self, piece: str) -> str:
        """Viterbi search; a state is the classes of the last two letters, with its best score and reading."""
        model, best = self._model, {(OTHER, OTHER): (0.0, "")}
        for run in re.finditer(r"(.)\1*", piece, re.DOTALL):
            options = readings(run.group())
            step: dict = {}
            for (a, b), (score, text) in best.items():
                for letters, cost in options:
                    x, y, total = a, b, score + cost
                    for letter in letters:
                        z = CODE.get(letter, FOREIGN if letter.isalpha() else OTHER)
                        total += model[x][y][z]
                        x, y = y, z
                    if (x, y) not in step or total > step[x, y][0]:
                        step[x, y] = (total, text + letters)
            best = step
        return max((score + model[a][b][OTHER], text) for (a, b), (score, text) in best.items())[1]


@lru_cache(maxsize=10_000)
def readings(run: str) -> tuple[tuple[str, float], ...]:
    """What a run of one repeated character may stand for: itself, other letters, and one or two instead of many."""
    character, n = run[0], len(run)
    letters = [(character, KEPT), *((c, CHANGED) for c in SUBSTITUTES.get(character, ""))]
    lengths = [(n, KEPT)] if n < 3 else [(1, STRETCHED), (2, STRETCHED), (n, n * CHANGED)]
    return tuple((c * k, a * k + b) for c, a in letters for k, b in lengths)


def words_of(text: str) -> list[str]:
    """The different words of a restored text."""
    return list(set(WORD.findall(text)))


def evidence_of(word: str) -> list[str]:
    """The word and its beginnings, which a star ends."""
    return [word, *(f"{word[:n]}*" for n in STEMS if len(word) > n)]


class Evidence(NamedTuple):
    """For words and beginnings of words, the share of toxic documents among those that have them."""
    shares: dict[str, float]
    otherwise: float


def family(words: list[str]) -> int:
    """The smallest hash of five words in a row: nearly always the same for edited copies of a text."""
    runs = (" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4)))
    return min(map(xxhash.xxh3_64_intdigest, runs)) >> 1


def training_words(documents: DataFrame, labels: DataFrame, restorer_model, sample: int) -> DataFrame:
    """``family``, ``toxic`` and ``evidence`` of the labelled documents outside the held-out quarter.

    Of more than ``sample`` labelled documents, those with the smallest id hashes are taken.
    Copies, also edited ones, mostly count once, or the rare words of a text with many copies would seem telling.
    """
    known = (labels.where(F.col("toxic").isin(0, 1) & ~held_out()).select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    texts = (documents.select(F.col("doc_id").cast("long"), corpus.text_or_empty().alias("text"))
             .join(F.broadcast(known), "doc_id").select("toxic", "text"))

    def rows(batches: Iterator[list]) -> Iterator[dict]:
        restorer = Restorer(restorer_model.value)
        for toxic, texts in batches:
            for at in range(0, len(texts), BATCH_TEXTS):
                words = [WORD.findall(restorer.restore(t)) for t in texts[at:at + BATCH_TEXTS]]
                yield {"family": list(map(family, words)), "toxic": toxic[at:at + BATCH_TEXTS],
                       "evidence": [list({e for w in set(ws) for e in evidence_of(w)}) for ws in words]}

    return corpus.store(corpus.map_rows(texts, rows, "family long, toxic int, evidence array<string>").dropDuplicates(["family", "toxic"]),
                        "toxicity-sample")


def fit(trained: DataFrame, prior_strength: float = 8, most: int = 50_000) -> Evidence:
    """Learn which words mark toxic documents.

    The share of toxic documents with a word is drawn towards the overall share, as if
    ``prior_strength`` average documents had it too.  Among thousands of rare words some
    are in toxic documents by chance, so a word counts only if chance would not be
    expected to give one of all these words such a share (by the Chernoff bound), and if
    most documents with it (nine in ten for a beginning) are toxic.  Of the words in toxic documents, only the ``most``
    frequent are looked at.  Without labelled documents of
    both kinds every document scores the same.
    """
    totals = {r["toxic"]: r["count"] for r in trained.groupBy("toxic").count().collect()}
    average = totals.get(1, 0) / max(1, sum(totals.values()))
    if len(totals) < 2:
        return Evidence({}, average)
    long = trained.select("family", "toxic", F.explode("evidence").alias("word"))
    in_toxic = (long.where("toxic = 1").groupBy("word").agg(F.count("*").alias("with")).where("with > 1")
                .orderBy(F.desc("with"), "word").limit(most))
    in_clean = long.where("toxic = 0").join(F.broadcast(in_toxic), "word").groupBy("word").agg(F.count("*").alias("without"))
    with_word, without_word = F.col("with"), F.coalesce("without", F.lit(0))
    documents = with_word + without_word
    share = (with_word + prior_strength * average) / (documents + prior_strength)
    least = F.when(F.endswith("word", F.lit("*")), 9).otherwise(1)  # a beginning also speaks for words never seen
    surprise = (with_word * F.log(with_word / documents / average)
                + F.when(without_word > 0, without_word * F.log(without_word / documents / (1 - average))).otherwise(0))
    counted = corpus.store(in_toxic.join(in_clean, "word", "left").select("word", share.alias("share"), surprise.alias("surprise"),
                                                                      (with_word > without_word * least).alias("mostly_toxic")), "word-shares")
    telling = counted.where((F.col("surprise") > math.log(max(1, counted.count()))) & F.col("mostly_toxic"))
    explained = long.where("toxic = 1").join(F.broadcast(telling), "word").select("family").distinct().count()
    return Evidence({r["word"]: r["share"] for r in telling.collect()},
                    (totals[1] - explained + average) / (sum(totals.values()) - explained + 1))


class WordShares(dict):
    """The strongest evidence of a word, worked out when the word is first met."""

    def __init__(self, evidence: Evidence):
        super().__init__()
        self.evidence = evidence

    def __missing__(self, word: str) -> float:
        if len(self) > 500_000:
            self.clear()
        shares = self.evidence.shares
        self[word] = best = max((shares[e] for e in evidence_of(word) if e in shares), default=self.evidence.otherwise)
        return best


def classify(documents: DataFrame, labels: DataFrame, threshold: float = 0.3, sample: int = 50_000) -> DataFrame:
    """Score every row of ``documents`` from 0 to 1; ``predicted`` is 1 from ``threshold`` up.

    The character model is counted over all texts.  The words are learnt from at most
    ``sample`` labelled documents outside the held-out quarter.  A document scores as its
    strongest word, and one without such words, like an empty or null text, as the documents
    that none of them explains.  Repeated rows give repeated rows, documents without a label are scored
    too, an empty table gives an empty result, and other columns are ignored.
    """
    corpus.ship_package(documents.sparkSession)
    context = documents.sparkSession.sparkContext
    model = context.broadcast(language_model(documents))
    evidence = context.broadcast(fit(training_words(documents, labels, model, sample)))

    def rows(batches: Iterator[list]) -> Iterator[dict]:
        restorer, shares = Restorer(model.value), WordShares(evidence.value)
        for ids, texts in batches:
            yield {"doc_id": ids, "score": [max(map(shares.__getitem__, words_of(restorer.restore(t))), default=shares.evidence.otherwise)
                                            for t in texts]}

    scored = corpus.map_rows(documents.select(F.col("doc_id").cast("long"), corpus.text_or_empty().alias("text")), rows,
                             "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    return classify(corpus.read(spark, folder, "documents"), corpus.read(spark, folder, "labels"))
