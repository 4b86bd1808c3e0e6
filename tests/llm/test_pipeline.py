"""Every stage of the pipeline on a few documents made up for the test."""

import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from stocklake.llm import corpus
from stocklake.llm.quality_classifier import held_out

STAGES = dict(corpus_pipeline.STAGES)
WORDS = [f"{a}{b}" for a in ("re", "con", "st", "pla", "mer", "tol", "vi") for b in ("ding", "tan", "ber", "low", "mine", "sort", "ken")]


def prose(seed, n=80):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + ("," if draw.random() < 0.08 else "." if draw.random() < 0.08 else "") for _ in range(n))


def junk(seed):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS[:3]).upper() + "$%&" for _ in range(80))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    item = prose("item", 40)
    rows = [(i, junk(i) if i % 4 == 0 else prose(i), "en", f"s{i % 3}", 0) for i in range(200)]
    rows += [(300, prose(1), "en", "s1", 0), (301, prose(2) + " more", "en", "s1", 0), (302, f"{prose(400)} {item} {prose(401)}", "en", "s0", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(df):
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_stages(spark, folder):
    docs = corpus.read(spark, folder, "documents")
    good = STAGES["good quality"](spark, docs, folder)
    assert good.columns == docs.columns and ids(docs) - ids(good) == set(range(0, 200, 4))
    assert ids(docs.where(held_out())) & set(range(0, 200, 4))
    single = STAGES["one per duplicate group"](spark, docs, folder)
    assert single.columns == docs.columns and ids(docs) - ids(single) == {300, 301}
    clean = STAGES["without benchmark items"](spark, docs, folder)
    assert clean.columns == docs.columns and ids(docs) - ids(clean) == {302}
    mixed = STAGES["mixed sources"](spark, docs, folder)
    assert mixed.columns == docs.columns and sorted(mixed.collect()) == sorted(docs.collect())


def test_tokens_follow_the_written_order(spark, folder):
    docs = corpus.store(corpus.read(spark, folder, "documents").orderBy(-corpus.F.col("doc_id")), "reversed")
    got = sorted(STAGES["packed tokens"](spark, docs, folder).collect(), key=lambda r: r.start)
    written = sorted(docs.collect(), key=lambda r: -r.doc_id)
    tokenizer = corpus.load_tokenizer(open(corpus.tokenizer_file("byte_bpe_50k.json"), encoding="utf-8").read())
    tokens = [tokenizer.encode(r.text, add_special_tokens=False).ids + [0] for r in written]
    assert [(r.doc_id, r.n_tokens, r.ids_crc32) for r in got] == [(d.doc_id, len(t), zlib.crc32(np.array(t, "<u4").tobytes())) for d, t in zip(written, tokens)]


def test_whole_run(spark, folder):
    kept = set(range(200)) - set(range(0, 200, 4))
    assert ids(corpus_pipeline.run(spark, folder)) == kept
