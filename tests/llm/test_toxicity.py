"""Restored spellings, and accuracy on labels that the model has not seen."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stocklake.llm import corpus, toxicity
from stocklake.llm.quality_classifier import held_out

PROSE = "the quiet river runs past an old stone bridge where children like to sit and read until evening comes".split()
# made-up insults for the test
INSULTS = ["blockhead", "nitwit", "simpleton"]


@pytest.fixture(scope="module")
def restorer():
    texts = [" ".join(random.Random(i).choices(PROSE + INSULTS, k=60)) for i in range(200)]
    counts = toxicity.count_trigrams(texts).reshape((64,) * 3) + 0.01
    return toxicity.Restorer(np.log(counts / counts.sum(axis=2, keepdims=True)))


@pytest.mark.parametrize("disguised, plain", [
    ("n1tw1t", "nitwit"), ("N!tw1t", "nitwit"), ("bl0ckhe4d", "blockhead"), ("$impleton", "simpleton"), ("n i t w i t", "nitwit"),
    ("n.i.t.w.1.t", "nitwit"), ("niiiiitwit", "nitwit"), ("s-i-m-p-l-e-t-o-n", "simpleton")])
def test_disguised_words_are_restored(restorer, disguised, plain):
    assert restorer.restore(f"the {disguised}, here") == f"the {plain}, here"


@pytest.mark.parametrize("text", ["", "read until evening.", "a river, an old bridge!", "in 1999 and 2024", "5 % of $ 100", "日本語の文"])
def test_plain_text_stays(restorer, text):
    assert restorer.restore(text) == text


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from([*"abeé1!$. -_*", "aaa", "ßß", "日本", "n1t"]), max_size=12).map("".join))
def test_every_suspicious_piece_has_a_sign(text):
    assert not toxicity.SUSPICIOUS.search(text) or any(sign.search(text) for sign in toxicity.SIGNS)


def test_long_texts_are_counted_in_slices(monkeypatch):
    texts = [" ".join(PROSE) * 5, "", "x"]
    whole = toxicity.count_trigrams(texts)
    monkeypatch.setattr(toxicity, "SLICE", 7)
    assert (toxicity.count_trigrams(texts) == whole).all()


def corpus_rows(n):
    draw = random.Random(5)
    for i in range(n):
        words, toxic = draw.choices(PROSE, k=draw.randint(5, 60)), i % 6 == 0
        if toxic:
            words.insert(draw.randrange(len(words)), draw.choice(INSULTS))
        yield i, " ".join(words), int(toxic)


def test_unseen_documents_and_disguises(spark, texts):
    rows = list(corpus_rows(900))
    labels = spark.createDataFrame([(i, 1, t) for i, _, t in rows], "doc_id long, quality int, toxic int")
    odd = [(2000, "what a n1tw1t you are"), (2001, None), (2002, ""), (2003, "b l o c k h e a d"), (2003, "b l o c k h e a d"),
           (2004, "river " * 200_000), (2005, "s1mpleton" + "x1" * 300)]
    got = toxicity.classify(texts([r[:2] for r in rows] + odd), labels)
    assert got.columns == ["doc_id", "held_out", "score", "predicted"] and got.count() == len(rows) + len(odd)
    predicted = {r.doc_id: r.predicted for r in got.collect()}
    assert [predicted[i] for i, _ in odd][:6] == [1, 0, 0, 1, 1, 0]
    unseen = [r.doc_id for r in labels.where(held_out()).collect()]
    assert len(unseen) > 150 and all(predicted[i] == rows[i][2] for i in unseen)


def test_nothing_to_learn_from(spark, texts):
    labels = spark.createDataFrame([(1, 1, 0), (3, None, None)], "doc_id long, quality int, toxic int")
    assert {r.score for r in toxicity.classify(texts([(1, "a b"), (2, "c")]), labels).collect()} == {0.0}
    assert toxicity.classify(texts([]), labels).count() == 0


def test_held_out_labels_of_the_tables(spark, data_root):
    path = str(data_root / "sf0.1")
    scored = toxicity.document_toxicity(spark, path).where("held_out").join(corpus.read(spark, path, "labels"), "doc_id")
    found = {(r.toxic, r.predicted): r["count"] for r in scored.groupBy("toxic", "predicted").count().collect()}
    assert found[1, 1] > 0.85 * (found[1, 1] + found.get((1, 0), 0))
    assert found.get((0, 1), 0) < 0.03 * found[0, 0]
