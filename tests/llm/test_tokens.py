import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stocklake.llm import corpus
from stocklake.llm.token_counts import CountingTransducer, count_tokens
from stocklake.llm.token_sequences import PieceEncoder, read_sequences, write_sequences

PARTS = st.sampled_from(["word", "it's", "É", "é", "ΣΑΣ", " ", "  ", "\n", "\r\n", "\t", "\x1c", "\x85", "\xa0", "　", "12",
                         "!?", "<|endoftext|>", "😀", "\x00", "İ"])
TEXTS = st.lists(PARTS, max_size=12).map("".join)


def library(name):
    text = Path(corpus.tokenizer_file(name)).read_text(encoding="utf-8")
    return text, corpus.load_tokenizer(text)


WORDS, BYTES = library("word_bpe_49k.json"), library("byte_bpe_50k.json")
MACHINE, ENCODER = CountingTransducer(WORDS[0]), PieceEncoder(BYTES[0])


@settings(max_examples=500, deadline=None)
@given(TEXTS, st.integers(1, 9))
def test_counts_equal_the_library_however_texts_are_cut(text, chunk):
    assert MACHINE.count(text, chunk) == len(WORDS[1].encode(text, add_special_tokens=False).ids)


@settings(max_examples=500, deadline=None)
@given(st.lists(TEXTS | st.lists(st.sampled_from(["a", "it's", "\n", " ", "b"]), max_size=9).map(" ".join), min_size=1, max_size=5))
def test_ids_equal_the_library(texts):
    assert [ids.tolist() for ids in ENCODER.encode(texts)] == [BYTES[1].encode(t, add_special_tokens=False).ids for t in texts]


def test_count_rows(texts):
    got = count_tokens(texts([(1, None), (2, ""), (3, "é a"), (3, "é a")]), corpus.tokenizer_file("word_bpe_49k.json")).collect()
    assert sorted(map(tuple, got)) == [(1, 0, 0), (2, 0, 0), (3, 4, 2), (3, 4, 2)]


@pytest.mark.parametrize("length", [4, 2048])
def test_files_hold_every_document_in_order(spark, texts, tmp_path, length):
    rows = [(9, "the end"), (2, None), (5, "a longer text of some more words " * 40), (7, ""), (1, "one")]
    folder = str(tmp_path)
    parts = write_sequences(texts(rows), corpus.tokenizer_file("byte_bpe_50k.json"), folder, length=length)
    want, start, stream = [], 0, []
    for i, t in sorted(rows):
        ids = BYTES[1].encode(t or "", add_special_tokens=False).ids + [0]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start, stream = start + len(ids), stream + ids
    assert sorted(map(tuple, read_sequences(parts, folder).collect())) == want
    kept = []
    for part in parts.orderBy("part").collect():
        with pa.memory_map(f"{folder}/{part.tokens_file}") as source:
            for k in range((file := pa.ipc.open_file(source)).num_record_batches):
                batch = file.get_batch(k)
                assert batch.schema.field("tokens").type.list_size == length
                kept += [t for t, real in zip(batch["tokens"].flatten().to_pylist(), batch["mask"].flatten().to_pylist()) if real]
    assert kept == stream


def test_no_documents_no_files(texts, tmp_path):
    parts = write_sequences(texts([]), corpus.tokenizer_file("byte_bpe_50k.json"), str(tmp_path))
    assert parts.count() == 0 and read_sequences(parts, str(tmp_path)).count() == 0


def test_python_workers_free_what_another_operator_kept():
    built = []

    @corpus.kept_between_tasks(maxsize=1)
    def table(name):
        built.append(name)
        return name

    for operator in ("tokens", "tokens", "duplicates", "tokens"):
        corpus.start_task(operator)
        if operator == "tokens":
            table("pieces")
    assert built == ["pieces", "pieces"]  # kept for the second task, freed for the duplicates


def test_long_texts_reach_python_in_small_batches(texts):
    def sizes(batches):
        for ids, some in batches:
            yield {"n": [sum(map(len, some))]}

    documents = texts([(i, "long text " * 100_000) for i in range(24)]).coalesce(1)
    before = documents.sparkSession.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    stored = corpus.store(corpus.map_rows(documents.select("doc_id", "text"), sizes, "n long"), "sizes")
    found = [r["n"] for r in stored.collect()]
    assert sum(found) == 24_000_000 and max(found) < 12_000_000
    assert documents.sparkSession.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before
