import numpy as np
import pytest
from pyspark.sql import functions as F

from stocklake.llm import benchmark_overlap, corpus, quality_classifier, site_boilerplate, source_mixing, top_k_search


def brute_force(rows, k):
    out = []
    for q, v in rows:
        if q % 20 == 0:
            scores = sorted((-int(np.dot(v, w)), i) for i, w in rows if i != q)[:k]
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return sorted(out)


@pytest.mark.parametrize("n, spread", [(15, 60), (700, 60), (700, 1)])
def test_top_k_equals_brute_force_with_ties(spark, n, spread):
    rng = np.random.default_rng(n)
    rows = [(i, rng.integers(-spread, spread + 1, 6).tolist()) for i in range(n)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<int>")
    got = top_k_search.search(vectors, vectors.where("vec_id % 20 = 0"), 20)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 20)


def test_one_large_component_hides_no_difference(spark):
    """Scores of about 10**14, in which the last digits decide."""
    rng = np.random.default_rng(1)
    rows = [(i, [10 ** 7 + int(rng.integers(3)), *rng.integers(-9, 10, 5).tolist()]) for i in range(400)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = top_k_search.search(vectors, vectors.where("vec_id % 20 = 0"), 20)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 20)


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [0.5, -0.01]), (1, None), (2, [float("nan"), 1.0]), (3, [None, 1.0]), (4, [float("inf"), 1.0]), (5, [1.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert sorted(map(tuple, top_k_search.scaled_vectors(df).collect())) == [(0, [32, -1]), (5, [64, 64])]
    assert top_k_search.search(*[top_k_search.scaled_vectors(df.limit(0))] * 2).count() == 0


def test_schedule_deviates_by_less_than_a_block():
    shares = source_mixing.whole_shares({"a": 5, "b": 3, "c": 1.7, "d": 0.01}, 997)
    done = dict.fromkeys(shares, 0)
    for slot, (source, block) in enumerate(source_mixing.schedule(shares), 1):
        assert done[source] == block
        done[source] += 1
        assert all(abs(done[s] - slot * shares[s] / 997) < 1 for s in shares)
    assert done == shares


@pytest.mark.parametrize("weights", [{"a": 1 / 3, "b": 2 / 3}, {"a": 0.1, "b": 0.2, "c": 0.7}, {f"s{i}": i for i in range(1, 21)}])
def test_exact_weights_hold_over_many_periods(weights):
    period, total = source_mixing.period_for(weights), sum(weights.values())
    shares = source_mixing.whole_shares(weights, period)
    assert all(abs(1000 * (shares[s] - period * w / total)) < 1e-3 for s, w in weights.items())


def test_other_weights_are_rounded_to_one_slot():
    weights = {f"s{i}": (i + 1) ** 0.5 for i in range(20)} | {"rare": 1e-9}
    shares = source_mixing.whole_shares(weights, 10_000)
    assert sum(shares.values()) == 10_000 and shares["rare"] == 1
    assert all(abs(shares[s] - 10_000 * w / sum(weights.values())) <= 1 for s, w in weights.items())


def test_any_number_of_sources(spark):
    docs = spark.range(20_000).selectExpr("id doc_id", "concat('s', id) source", "'text' text")
    got = source_mixing.mix(docs).agg(F.count("slot"), F.countDistinct("slot")).first()
    assert tuple(got) == (20_000, 20_000)


def test_mixing_keeps_every_document(spark):
    rows = [(i, "x" * (i % 50), None if i % 7 == 0 else f"s{i % 3}", 1) for i in range(500)] + [(1000, None, "s0", 1), (1000, None, "s0", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot_size int")
    mixed = source_mixing.mix(docs, {"s0": 2, "s1": 1, "": 1}, block_chars=100).collect()
    assert sorted(r.doc_id for r in mixed) == sorted(r[0] for r in rows)
    assert all((r.slot is None) == (r.source == "s2") for r in mixed)
    owner = {}
    assert all(owner.setdefault(r.slot, r.source) == r.source for r in mixed if r.slot is not None)
    assert source_mixing.mix(docs.limit(0)).count() == 0
    clashing = source_mixing.mix(docs.withColumns({"slot": F.lit(-1), "Place": F.lit(-1)}), {"s0": 2, "s1": 1, "": 1}, block_chars=100)
    assert sorted(r.doc_id for r in source_mixing.in_order(clashing).collect()) == sorted(r.doc_id for r in mixed)


def test_boilerplate_is_relative_to_the_site(spark):
    page = "<head><title>t</title></head><p>Menu &amp; more</p><script>x</script><p>own <b>text</b> {}</p>"
    rows = [(i, f"https://A.example/{i}", page.format(i)) for i in range(10)]
    rows += [(20 + i, "http://b.example", f"<p>Menu &amp; more</p>{i}") for i in range(2)] + [(30, None, None)]
    got = {r.page_id: (r.host, r.n_dropped, r.text) for r in
           site_boilerplate.drop_boilerplate(spark.createDataFrame(rows, "page_id long, url string, html string"), 0.5).collect()}
    assert got[3] == ("a.example", 1, "own text 3") and got[20] == ("b.example", 0, "Menu & more\n0") and got[30] == ("", 0, "")


def test_copies_of_test_items_are_found(spark, texts):
    item = [f"word{i}" for i in range(30)]
    edited = [w for i, w in enumerate(item) if i % 9 != 4]
    filler = " ".join(f"other{i}" for i in range(300))
    docs = texts([(1, f"{filler} {' '.join(item)}. {filler}"), (2, f"{filler} {' '.join(edited).upper()}"), (3, filler), (4, None),
                  (5, " ".join(item[:8])), (6, "")])
    tests = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in benchmark_overlap.find_overlaps(docs, tests).collect()}
    assert set(got) == {(1, 7), (2, 7)} and got[1, 7] == 1 and got[2, 7] < 1
    assert benchmark_overlap.find_overlaps(docs, tests.limit(0)).count() == 0


def test_edited_copies_are_found_without_the_original(spark, texts):
    """The corpus holds only edited copies; all words are made up for the test."""
    filler = " ".join(f"other{i}" for i in range(100))
    sizes = (30, 40, 55)
    items = {n: [f"item{n}word{i}" for i in range(n)] for n in sizes}
    swapped = {n: " ".join("new" if i % 5 == 4 else w for i, w in enumerate(ws)) for n, ws in items.items()}
    widened = {n: " ".join(w + " new" * (i % 2) for i, w in enumerate(ws)) for n, ws in items.items()}
    docs = texts([(n, f"{filler} {swapped[n]} {filler}") for n in sizes] + [(100 + n, f"{filler} {widened[n]}") for n in sizes])
    tests = spark.createDataFrame([(n, " ".join(ws)) for n, ws in items.items()], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in benchmark_overlap.find_overlaps(docs, tests).collect()}
    assert set(got) == {(n, n) for n in sizes} | {(100 + n, n) for n in sizes} and min(got.values()) > 0.7


def test_quality_on_held_out_labels(spark, data_root):
    folder = str(data_root / "sf0.01")
    scored = quality_classifier.document_quality(spark, folder)
    held = scored.where("held_out").join(corpus.read(spark, folder, "labels"), "doc_id")
    right, total = held.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert total > 50 and right > 0.97


def test_quality_without_labels_or_text(spark, texts):
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert {r.score for r in quality_classifier.classify(texts([(1, None), (2, ""), (3, "a b")]), labels).collect()} == {0.5}
