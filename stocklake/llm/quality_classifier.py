"""Quality scores of documents from a regularised quadratic discriminant.

Each text is reduced to a few transformed statistics.  For good and bad labelled
documents apart, their mean and covariance are fitted, the covariance shrunk
towards its diagonal.  A document's score compares its log density under both,
from Mahalanobis distances through Cholesky factors that are computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklake.llm import corpus

#: Added to shares before their logarithm, so that a share of 0 stays finite.
FLOOR = 2e-3
CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".,;:?'\"()-", "mark": b"!",
           "symbol": b"#$%&*+/<=>@[\\]^_`{|}~", "space": b" ", "line": b"\n"}
BYTE_CLASS = np.zeros((256, len(CLASSES)))
for _i, _members in enumerate(CLASSES.values()):
    BYTE_CLASS[list(_members), _i] = 1
#: Shares of these classes in ordinary prose.  Every text counts as if so many more bytes and words of it
#: were there, so that a few words aren't judged by one comma.
PROSE, PROSE_BYTES, PROSE_WORDS = np.array([0.02, 0.002, 0.02, 0.0, 0.0, 0.15, 0.002]), 150, 25
N_STATISTICS = len(CLASSES) + 4


def statistics(text: str) -> np.ndarray:
    """Logarithms of character-class shares, of word length, and of how much words repeat."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    shares = (np.bincount(data, minlength=256) @ BYTE_CLASS + PROSE * PROSE_BYTES) / (len(data) + PROSE_BYTES)
    words = text.split()
    n = len(words) + PROSE_WORDS
    repeats = sum(map(str.__eq__, words, words[1:])) / n
    pairs = (len(set(zip(words, words[1:]))) + PROSE_WORDS) / n
    distinct = np.log(len(set(words)) + PROSE_WORDS) / np.log(n)
    rest = (np.log((len(data) + PROSE_BYTES) / n), distinct, np.log(repeats + FLOOR), pairs)
    return np.concatenate([np.log(shares + FLOOR), rest])


def document_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the ``statistics`` of every whole text; nothing but the text is looked at."""

    def rows(batches: Iterator[list]) -> Iterator[dict]:
        for ids, texts in batches:
            yield {"doc_id": ids, "statistics": [statistics(t) for t in texts]}

    return corpus.map_rows(documents.select(F.col("doc_id").cast("long"), corpus.text_or_empty().alias("text")), rows,
                           "doc_id long, statistics array<double>")


class Gaussian(NamedTuple):
    mean: np.ndarray
    inverse_factor: np.ndarray
    log_scale: float

    def log_density(self, x: np.ndarray) -> np.ndarray:
        return self.log_scale - 0.5 * np.square((x - self.mean) @ self.inverse_factor.T).sum(axis=1)


class Discriminant(NamedTuple):
    good: Gaussian
    bad: Gaussian
    log_odds: float

    def score(self, x: np.ndarray) -> np.ndarray:
        margin = self.log_odds + self.good.log_density(x) - self.bad.log_density(x)
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def gaussian(n: float, total: np.ndarray, products: np.ndarray, shrinkage: float) -> Gaussian:
    """Fit from a class's count, sums and sums of products."""
    mean = total / n
    covariance = products / n - np.outer(mean, mean)
    spread = np.diag(np.diag(covariance).clip(0) + 1e-2)
    factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * spread + 1e-6 * np.eye(len(mean)))
    return Gaussian(mean, np.linalg.inv(factor), -np.log(np.diag(factor)).sum())


def fit(labelled: DataFrame, shrinkage: float = 0.1) -> Discriminant:
    """Fit on all rows of ``labelled`` (``statistics``, ``quality`` 0 or 1).

    Each task adds up its rows; only sums reach the driver, as many for any number of
    rows.  Rows with a null or other ``quality`` are ignored.  Without rows of both
    classes there is nothing to tell apart, and every document scores 0.5.
    """

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for quality, group in frame.groupby("quality"):
                x = np.column_stack([np.ones(len(group)), np.array(group["statistics"].tolist())])
                yield pd.DataFrame({"quality": quality, "cell": np.arange(x.shape[1] ** 2), "value": (x.T @ x).ravel()})

    corpus.ship_package(labelled.sparkSession)
    cells = (labelled.where(F.col("quality").isin(0, 1)).select("quality", "statistics")
             .mapInPandas(sums, "quality int, cell int, value double").groupBy("quality", "cell").agg(F.sum("value").alias("value"))
             .toPandas().sort_values("cell"))
    moments = {q: g["value"].to_numpy().reshape(N_STATISTICS + 1, -1) for q, g in cells.groupby("quality")}
    if len(moments) < 2:
        flat = Gaussian(np.zeros(N_STATISTICS), np.zeros((N_STATISTICS, N_STATISTICS)), 0.0)
        return Discriminant(flat, flat, 0.0)
    bad, good = (gaussian(m[0, 0], m[0, 1:], m[1:, 1:], shrinkage) for m in (moments[0], moments[1]))
    return Discriminant(good, bad, float(np.log(moments[1][0, 0] / moments[0][0, 0])))


def score(statistics_table: DataFrame, model: Discriminant, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` up)."""

    def rows(batches: Iterator[list]) -> Iterator[dict]:
        for ids, values in batches:
            yield {"doc_id": ids, "score": model.score(np.array(values))}

    scored = corpus.map_rows(statistics_table.select("doc_id", "statistics"), rows, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def held_out() -> Column:
    """Documents whose labels are kept for testing: a fixed quarter, by id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def fit_on_labels(stored: DataFrame, labels: DataFrame) -> Discriminant:
    """A model from the ``stored`` statistics of all labelled documents outside the held-out quarter."""
    known = labels.select(F.col("doc_id").cast("long"), "quality").where(F.col("quality").isNotNull() & ~held_out())
    return fit(stored.join(known, "doc_id"))


def classify(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``documents`` with a model fitted on ``labels`` outside the held-out quarter.

    A null or empty text has the statistics of an empty text and is scored like any
    other; repeated rows give repeated rows; documents without a label are scored too;
    an empty table gives an empty result.
    """
    stored = corpus.store(document_statistics(documents), "statistics")
    return score(stored, fit_on_labels(stored, labels)).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def accepted(documents: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of ``documents``, with all their columns, whose text scores at least ``threshold``."""
    model = fit_on_labels(corpus.store(document_statistics(documents), "statistics"), labels)

    @F.pandas_udf("double")
    def text_score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics(t) for t in texts])) if len(texts) else [], dtype=float)

    return documents.where(text_score(corpus.text_or_empty()) >= threshold)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and decision for every document."""
    return classify(corpus.read(spark, folder, "documents"), corpus.read(spark, folder, "labels"))
