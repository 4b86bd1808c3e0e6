"""The audit against a plain run of the filters, one document after the other, in every order."""

import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from stocklake.llm import corpus, filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failures(rows):
    """Failed filters of each (doc_id, text, source) row, by their definitions."""
    ids = defaultdict(list)
    for i, text, _ in rows:
        if i is not None:
            ids[text or ""].append(i)
    for i, text, _ in rows:
        text = text or ""
        words = WORD.findall(text)
        failed = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                  "E": i is not None and min(ids[text]) < i}
        yield {f for f in failed if failed[f]}


def by_brute_force(rows, labels):
    failed, want = list(failures(rows)), Counter()
    parts = {r[2] or "" for r in rows}
    shapley = Counter()
    for order in map("".join, permutations("ABCDE")):
        alive = list(range(len(rows)))
        for step, f in enumerate(order, 1):
            gone = [k for k in alive if f in failed[k]]
            gone_before = set(range(len(rows))) - set(alive)
            alive = [k for k in alive if f not in failed[k]]
            for k, (i, _, source) in enumerate(rows):
                key, part = (source or "", order, step), source or ""
                good, toxic = labels.get(i, (0, 0))
                want[key, "kept"] += k in alive
                want[key, "removed"] += k in gone
                want[key, "redundant"] += f in failed[k] and k in gone_before
                want[key, "unique"] += failed[k] == {f}
                want[key, "good"] += k in gone and good == 1
                want[key, "toxic"] += k in gone and toxic == 1
                shapley[part, f] += k in gone
    return sorted((part, order, step, *[want[(part, order, step), c] for c in ("kept", "removed", "redundant", "unique", "good", "toxic")],
                   shapley[part, f]) for part in parts for order in map("".join, permutations("ABCDE")) for step, f in enumerate(order, 1))


def words(n, start=0):
    return " ".join(f"w{k}" for k in range(start, start + n))


def test_equals_brute_force(spark):
    rows = [(1, words(60), "a"), (2, words(60), "b"), (9, words(60), "a"), (3, None, "a"), (4, "", None), (5, "SHOUT # " * 80, "b"),
            (6, words(49), "b"), (7, words(50), "b"), (8, "a\x1cb   " + words(48), "b"), (10, words(70) + " |", "a"),
            (10, words(70) + " |", "a"), (11, words(70) + " |", "a"), (None, words(60), "a"), (12, ("x " * 35) + words(64), "a"),
            (13, "É" * 3000 + " " + words(55), ""), (14, words(30000), "long")]
    labels = {1: (1, 0), 9: (0, 1), 6: (1, 1), 5: (None, None), 99: (1, 1)}
    documents = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, source string, mask int, part int")
    known = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    got = sorted(map(tuple, filter_audit.audit(documents, known).collect()))
    assert got == by_brute_force(rows, labels)
    assert filter_audit.audit(documents.limit(0), known).count() == 0


def test_a_full_filter_changes_nothing(spark, monkeypatch):
    """With far too few cells every text is compared, and only real repeats count."""
    monkeypatch.setattr(filter_audit, "CELLS_PER_TEXT", 0)
    documents = spark.createDataFrame([(i, f"text {i % 7}", "s") for i in range(20)], "doc_id long, text string, source string")
    flags = filter_audit.document_flags(documents)
    masks = filter_audit.with_repeats(flags, documents).select("doc_id", "mask").collect()
    assert {i for i, mask in masks if mask & filter_audit.REPEATED} == set(range(7, 20))


def test_unique_texts_are_cleared_without_comparison(spark):
    hashes = spark.range(50_000).selectExpr("xxhash64(id) text_hash")
    test = filter_audit.repeat_test(hashes.union(hashes.limit(100)))
    passed = hashes.where(test("text_hash")).count()
    assert 100 <= passed < 2_000


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables(spark, data_root, folder):
    path = str(data_root / folder)
    documents, labels = (corpus.read(spark, path, t) for t in ("documents", "labels"))
    rows = [tuple(r) for r in documents.select("doc_id", "text", "source").collect()]
    known = {r.doc_id: (r.quality, r.toxic) for r in labels.collect()}
    got = filter_audit.filter_interactions(spark, path).where("filter_order = 'CEABD'")
    want = [r for r in by_brute_force(rows, known) if r[1] == "CEABD"]
    assert sorted(map(tuple, got.collect())) == want
