"""Suggestions against the plain edit distance between all pairs.  Symbols are made up for the test."""

import random

from stocklake import schemas
from stocklake.plans.suggestions import suggest


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def run(spark, asked, stored):
    requests = spark.createDataFrame([(i, s, None) for i, s in enumerate(asked)], schemas.LOOKUP_REQUESTS)
    snapshots = spark.createDataFrame([(s, None, None, None, None, None, None) for s in stored], schemas.FUNDAMENTALS)
    return sorted(map(tuple, suggest(requests, snapshots).collect()))


def test_equals_all_pairs(spark):
    draw = random.Random(2)
    stored = ["".join(draw.choices("ABé-", k=draw.randint(1, 5))) for _ in range(60)] + ["😀X", "abc"]
    asked = ["".join(draw.choices("aABé.-  ", k=draw.randint(0, 6))) for _ in range(300)] + ["😀", "x😀X", "abc", None, "A" * 5000, "", " "]
    want = []
    for text in {t for t in asked if t is not None and t not in stored}:
        plain = text.strip().upper().replace(".", "-")
        near = {s: distance(plain, s) for s in set(stored) if abs(len(s) - len(plain)) < 2}
        best = min(near.values(), default=9)
        want += [(text, s, best, asked.count(text)) for s, d in near.items() if d == best < 2]
    assert run(spark, asked, stored) == sorted(want)


def test_outer_white_space_changes_nothing(spark):
    got = run(spark, ["AB.C", "\tAB.C  ", "AB.C", "zzzz"], ["AB-C", "AB-D"])
    assert got == [("\tAB.C  ", "AB-C", 0, 1), ("AB.C", "AB-C", 0, 2)]
