"""Property checks: merges are idempotent, the edge rollup gives one or two rows per day,
and results do not depend on partitioning."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from stocklake import schemas
from stocklake.operators import candles
from stocklake.operators.merge import insert_new, upsert

# Rows are generated for the test.

keys = st.one_of(st.none(), st.sampled_from(["A", "B", "C", "D"]))


def as_bag(df):
    return sorted(map(lambda r: tuple(map(repr, r)), df.collect()))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(keys, st.integers(0, 3)), max_size=8),
       st.dictionaries(st.sampled_from(["A", "B", "E"]), st.integers(0, 3), max_size=3))
def test_merges_idempotent_for_non_null_keys(spark, target_rows, source_map):
    target = spark.createDataFrame(target_rows, "k string, v int")
    source = spark.createDataFrame(list(source_map.items()), "k string, v int")
    once = upsert(target, source, "k")
    assert as_bag(upsert(once, source, "k")) == as_bag(once)
    added = insert_new(target, source, "k")
    merged = target.unionByName(added)
    assert insert_new(merged, source, "k").count() == 0


DAY = dt.date(2024, 3, 4)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["X", "Y"]), st.integers(0, 3), st.sampled_from([1.0, 2.0, None]),
                          st.integers(0, 2), st.integers(0, 2)), min_size=1, max_size=20))
def test_edge_rollup_one_or_two_rows_per_day(spark, raw):
    rows = [(t, dt.datetime(2024, 3, 4, 9, 30 + 15 * slot % 30, 0) + dt.timedelta(hours=slot // 2),
             p, p, p, p, v, dt.datetime(2024, 3, 4, 21, f), "15m", DAY) for t, slot, p, v, f in raw]
    df = spark.createDataFrame(rows, schemas.BARS)
    edges = candles.day_edges(df)
    out = candles.edge_rollup(edges)
    per_day = {}
    for r in out.collect():
        per_day[r.ticker] = per_day.get(r.ticker, 0) + 1
    assert set(per_day) == {r[0] for r in rows}
    assert all(n in (1, 2) for n in per_day.values())
    assert as_bag(candles.edge_rollup(candles.day_edges(df.repartition(3)))) == as_bag(out)
    total = sum(r[6] for r in rows)
    daily = candles.daily_candles(df)
    assert sum(r.volume for r in daily.collect()) <= total
