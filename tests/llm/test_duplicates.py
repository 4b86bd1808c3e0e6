import random
from itertools import combinations

from stocklake.llm.components import connected
from stocklake.llm.near_duplicates import group_duplicates, labelled_runs, member_runs, pairs_between_classes, similarity, sketches


def prose(seed, n=200):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]


def test_exact_and_edited_copies_share_a_class(texts):
    rows, text = [], prose(1)
    for i in range(40):  # edited copies of one text
        copy = list(text)
        copy[(i * 5) % 200] = f"edit{i}"
        rows.append((100 + i, " ".join(copy)))
    rows += [(50, " ".join(text)), (60, " ".join(text).upper()), (70, "  ".join(text) + "\n")]
    rows += [(i, " ".join(prose(i))) for i in range(2, 12)]
    half = prose(99, 100)  # a shared passage alone makes no copy
    rows += [(200 + i, " ".join(half + prose(200 + i, 100))) for i in range(20)]
    rows += [(300, None), (301, ""), (302, " \n"), (303, "two words"), (304, "Two Words"), (305, "two more"), (305, "two more")]
    got = {r.doc_id: r.class_id for r in group_duplicates(texts(rows)).collect()}
    want = {i: i for i, _ in rows} | {i: 50 for i in (50, 60, 70, *range(100, 140))} | {301: 300, 302: 300, 304: 303}
    assert got == want


def edited_texts():
    """Copies of two texts with one to eight edits, some of them cut short, and odd rows."""
    rng, rows = random.Random(3), []
    for i in range(120):
        copy = prose(i % 2)
        for _ in range(rng.randint(1, 8)):
            copy[rng.randrange(200)] = f"edit{rng.randrange(30)}"
        rows.append((i, " ".join(copy[:rng.choice([200, 200, 180, 165])])))
    return rows + [(120, None), (121, "a b c"), (122, "a b c"), (123, "a " * 50), (124, "a " * 55)]


def test_search_between_classes_finds_every_similar_pair(spark, texts):
    rows = edited_texts()
    runs = {i: labelled_runs(t or "") for i, t in rows}
    similar = {(b, a) for a, b in combinations(runs, 2) if len(runs[a]) and similarity(runs[a], runs[b], 0.8)}
    members = spark.createDataFrame([(i, i) for i in runs], "doc long, root long")
    found = {tuple(r) for r in pairs_between_classes(member_runs(members, texts(rows)), 0.8).collect()}
    assert len(similar) > 100 and similar <= found
    assert len(found) < 0.8 * len(list(combinations(runs, 2)))

    one_class = members.selectExpr("doc", "0L AS root")
    assert pairs_between_classes(member_runs(one_class, texts(rows)), 0.8).count() == 0


def test_classes_equal_those_of_all_pairs(spark, texts):
    rows = edited_texts()
    runs = {i: labelled_runs(t or "") for i, t in rows}
    links = [(a, b) for a, b in combinations(runs, 2) if len(runs[a]) and similarity(runs[a], runs[b], 0.8)]
    want = {i: i for i in runs} | {r.node: r.root for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {r.doc_id: r.class_id for r in group_duplicates(texts(rows)).collect()} == want


def test_similarity_keeps_order_and_counts_repeats():
    words = prose(5)
    runs = lambda w: labelled_runs(" ".join(w))
    assert similarity(runs(words), runs(words), 0.8) == 1
    assert similarity(runs(words), runs(words[100:] + words[:100]), 0.8) == 0
    one_edit = words[:50] + ["new"] + words[51:]
    assert similarity(runs(words), runs(one_edit), 0.8) == 191 / 201
    assert len(set(runs(["a"] * 50).tolist())) == 46


def test_empty_table(texts):
    assert group_duplicates(texts([])).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(10, 40)]
    star = [(100, i) for i in range(101, 130)]
    got = {r.node: r.root for r in connected(spark.createDataFrame(chain + star + [(5, 5)], "a long, b long")).collect()}
    assert got == {i: 10 for i in range(11, 41)} | {i: 100 for i in range(101, 130)}


def test_short_texts_with_an_added_word_share_a_sketch():
    for i in range(3000):
        text = " ".join(f"{i}word{k}" for k in range(8))
        assert set(sketches(labelled_runs(text)).tolist()) & set(sketches(labelled_runs(f"{text} more")).tolist())
