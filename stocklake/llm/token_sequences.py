"""Documents as token ids in Arrow files of equal-length sequences.

Each part of the corpus is an Arrow IPC file: record batches whose ``tokens``,
``mask`` and ``ends`` columns are fixed-size lists, so sequence *k* of a memory-mapped file is
one slice, read without copying or decoding.  Documents follow each other without
gaps; only the last sequence of a part is padded.  ``mask`` is false for padding, and
``ends`` marks the last token of each document; both take one bit per token.  A second
small file lists the part's document ids in the same order.
"""

from __future__ import annotations

import re
import uuid
import zlib
from array import array
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocklake.llm import corpus
from stocklake.session import work_path

PARTS = "part int, tokens_file string, ids_file string, n_documents long, n_tokens long, n_sequences long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"
#: Unicode white space, as a class of a regular expression.
SPACE = r"\t-\r \x85\xa0  -     　"
#: Tokens never continue from text into the white space after it, so a text can be cut there.
PIECES = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Marks the first piece of a text, which has no space before it.
START = "\0"
#: Texts in which splitting at spaces does not give such pieces: with white space in a row, or with ``START`` itself.
ODD_SPACE = r"[\s\x0b\x1c-\x1f\x85\p{Z}][\s\x0b\x1c-\x1f\x85\p{Z}]|\x00"
#: Characters encoded at once; sequences of a record batch; pieces kept per Python worker, and the longest that is kept.
BATCH_CHARACTERS, BATCH_SEQUENCES, MAX_PIECES, LONGEST_KEPT = 4_000_000, 256, 800_000, 48


class PieceEncoder:
    """Encodes texts piece by piece and keeps the ids of pieces it has met.

    The different pieces of a batch are numbered first, so each is looked up once, and
    array operations then put the ids in the order of the texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = corpus.load_tokenizer(tokenizer_json)
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._ids: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        plain = pc.invert(pc.match_substring_regex(pa.array(texts, pa.large_string()), ODD_SPACE)).to_pylist()
        # a line end takes the place of the space before a word, so it stays with its word
        marked = pa.array([START + t.replace("\n", " \n") for t, is_plain in zip(texts, plain) if is_plain], pa.large_string())
        words = pc.split_pattern(marked, " ")
        common = iter(self._join(words.flatten(), words.offsets.to_numpy()))
        out = []
        for text, is_plain in zip(texts, plain):
            pieces = [] if is_plain else [START + p for p in PIECES.findall(text)]
            out.append(next(common) if is_plain else self._join(pa.array(pieces, pa.large_string()), np.array([0, len(pieces)]))[0])
        return out

    def _join(self, pieces: pa.Array, offsets: np.ndarray) -> list[np.ndarray]:
        """The ids of each run of ``pieces`` between two ``offsets``."""
        numbered = pieces.dictionary_encode()
        ids = self._look_up(numbered.dictionary.to_pylist())
        table, sizes = np.frombuffer(b"".join(ids), self.dtype), np.fromiter(map(len, ids), np.int64, len(ids)) // self.dtype.itemsize
        which = numbered.indices.to_numpy()
        counts = sizes[which]
        ends = np.concatenate([[0], np.cumsum(counts)])
        # an id's place in the table: where its piece starts there, and how far the id is into the piece
        places = np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], counts) + np.arange(ends[-1])
        return np.split(table[places], ends[offsets[1:-1]])

    def _look_up(self, pieces: list[str]) -> list[bytes]:
        known = self._ids
        new = [p for p in pieces if p not in known]
        encoded = self._tokenizer.encode_batch_fast([spelled(p) for p in new], add_special_tokens=False)
        known.update((p, array(self.dtype.char, e.ids).tobytes()) for p, e in zip(new, encoded))
        ids = list(map(known.__getitem__, pieces))
        for p in new:
            if len(p) > LONGEST_KEPT:
                del known[p]
        if len(known) > MAX_PIECES:  # those in use are likely to come again
            self._ids = {p: known[p] for p in pieces if p in known}
        return ids


def spelled(piece: str) -> str:
    """What a piece stands for: itself after ``START`` or with its line end, else itself after a space."""
    return piece[1:] if piece[:1] == START else piece if piece[:1] == "\n" else " " + piece


def batches_of(texts: list[str]) -> Iterator[list[str]]:
    """Texts in a row that together have about ``BATCH_CHARACTERS``."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= BATCH_CHARACTERS:
            yield texts[first:i + 1]
            first, size = i + 1, 0
    if first < len(texts):
        yield texts[first:]


@corpus.kept_between_tasks(maxsize=2)
def encoder(tokenizer_json: str) -> PieceEncoder:
    return PieceEncoder(tokenizer_json)


def file_system(uri: str):
    """The file system of ``uri`` and the path in it."""
    from pyarrow import fs
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


def sequence_schema(length: int, dtype: np.dtype) -> pa.Schema:
    return pa.schema([("tokens", pa.list_(pa.from_numpy_dtype(dtype), length)),
                      ("mask", pa.list_(pa.bool_(), length)), ("ends", pa.list_(pa.bool_(), length))])


class SequenceWriter:
    """Cuts a stream of documents into sequences and writes full record batches."""

    def __init__(self, sink, length: int, dtype: np.dtype):
        self.length, self.dtype, self.schema = length, dtype, sequence_schema(length, dtype)
        self._file = pa.ipc.new_file(sink, self.schema)
        self._tokens, self._ends, self._held = [], [], 0
        self.n_tokens = self.n_sequences = 0

    def add(self, ids: np.ndarray, end_id: int) -> None:
        tokens = np.append(ids, self.dtype.type(end_id))
        ends = np.zeros(len(tokens), bool)
        ends[-1] = True
        self._tokens.append(tokens)
        self._ends.append(ends)
        self._held += len(tokens)
        self.n_tokens += len(tokens)
        if self._held >= BATCH_SEQUENCES * self.length:
            self._flush(self._held // self.length)

    def _flush(self, sequences: int, padding: int = 0) -> None:
        tokens, ends = np.concatenate(self._tokens), np.concatenate(self._ends)
        mask = np.arange(len(tokens)) < len(tokens) - padding
        for first in range(0, sequences, BATCH_SEQUENCES):
            span = slice(first * self.length, min(first + BATCH_SEQUENCES, sequences) * self.length)
            self._file.write_batch(pa.record_batch(
                [pa.FixedSizeListArray.from_arrays(pa.array(x[span]), self.length) for x in (tokens, mask, ends)],
                schema=self.schema))
        rest = sequences * self.length
        self._tokens, self._ends, self._held = [tokens[rest:]], [ends[rest:]], len(tokens) - rest
        self.n_sequences += sequences

    def close(self) -> None:
        if self._held:
            gap = -self._held % self.length
            self._tokens.append(np.zeros(gap, self.dtype))
            self._ends.append(np.zeros(gap, bool))
            self._flush((self._held + gap) // self.length, gap)
        self._file.close()


def write_sequences(documents: DataFrame, tokenizer_path: str, folder: str, order_by: Sequence[str] = ("doc_id",),
                    length: int = 2048, end_id: int = 0) -> DataFrame:
    """Encode every whole text, append ``end_id`` to each document and write the sequence files.

    Returns the stored list of parts, in the order of ``order_by``.  Each task writes
    files under names of its own and reports them only when they are complete, so the
    files of a lost or repeated task are never listed.  A null text counts as empty
    (its document is just the end id); repeated rows are written repeatedly; an empty
    table gives no parts.  Columns other than ``doc_id``, ``text`` and the order are
    ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))

    def write(batches: Iterator[list]) -> Iterator[dict]:
        from pyspark import TaskContext
        batches = iter(batches)
        if (first := next(batches, None)) is None:
            return
        encode = encoder(shared.value)
        part = TaskContext.get().partitionId()
        files, at = file_system(folder)
        files.create_dir(at, recursive=True)
        name = f"part-{part:06d}-{uuid.uuid4().hex[:8]}"
        n_documents = 0
        id_schema = pa.schema([("doc_id", pa.int64())])
        with files.open_output_stream(f"{at}/{name}.tokens.arrow") as sink, \
                files.open_output_stream(f"{at}/{name}.ids.arrow") as id_sink, pa.ipc.new_file(id_sink, id_schema) as id_file:
            sequences = SequenceWriter(sink, length, encode.dtype)
            while first is not None:
                ids, texts = first
                for some in batches_of(texts):
                    for tokens in encode.encode(some):
                        sequences.add(tokens, end_id)
                id_file.write_batch(pa.record_batch([pa.array(ids, pa.int64())], schema=id_schema))
                n_documents += len(ids)
                first = next(batches, None)
            sequences.close()
        yield {"part": [part], "tokens_file": [f"{name}.tokens.arrow"], "ids_file": [f"{name}.ids.arrow"],
               "n_documents": [n_documents], "n_tokens": [sequences.n_tokens], "n_sequences": [sequences.n_sequences]}

    text = corpus.text_or_empty()
    keys = [f"order_{i}" for i in range(len(order_by))]
    # the text's hash orders documents that share a key, so a repeated task writes the same sequence
    ordered = (documents.select(F.col("doc_id").cast("long").alias("id"), text.alias("body"), F.xxhash64(text).alias("tie"),
                                *[F.col(c).alias(k) for c, k in zip(order_by, keys)])
               .repartitionByRange(*keys, "tie").sortWithinPartitions(*keys, "tie"))
    return corpus.store(corpus.map_rows(ordered.select("id", "body"), write, PARTS), "token-parts")


def read_sequences(parts: DataFrame, folder: str) -> DataFrame:
    """Per document, from the files: where its ids start in the whole corpus, how many they are
    (with the end id), and their CRC-32 as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[list]) -> Iterator[dict]:
        files, at = file_system(folder)
        for rows in batches:
            for tokens_file, ids_file, start in zip(*rows):
                with files.open_input_file(f"{at}/{ids_file}") as source, pa.ipc.open_file(source) as ids:
                    doc_ids = ids.read_all()["doc_id"].combine_chunks()
                sizes, sums, size, crc = [], [], 0, 0
                with files.open_input_file(f"{at}/{tokens_file}") as source, pa.ipc.open_file(source) as sequences:
                    for i in range(sequences.num_record_batches):
                        batch = sequences.get_batch(i)
                        tokens, mask, ends = (batch[c].flatten().to_numpy(zero_copy_only=False) for c in ("tokens", "mask", "ends"))
                        wide, begin = memoryview(tokens.astype("<u4")).cast("B"), 0
                        for end in (np.flatnonzero(ends) + 1).tolist():
                            sums.append(zlib.crc32(wide[4 * begin:4 * end], crc))
                            sizes.append(size + end - begin)
                            begin, size, crc = end, 0, 0
                        rest = int(np.count_nonzero(mask[begin:]))
                        size, crc = size + rest, zlib.crc32(wide[4 * begin:4 * (begin + rest)], crc)
                starts = start + np.cumsum([0, *sizes[:-1]]) if sizes else []
                yield {"doc_id": doc_ids, "start": pa.array(starts, pa.int64()), "n_tokens": sizes, "ids_crc32": sums}

    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = parts.select("tokens_file", "ids_file", F.coalesce(before, F.lit(0)).alias("start"))  # one row for each file
    return corpus.map_rows(files.repartition(max(1, parts.count())), read, DOCUMENTS)


def encode_documents(documents: DataFrame, tokenizer_path: str, order_by: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Write the sequence files under the shared work folder and describe each document from them."""
    folder = work_path(documents.sparkSession, "token-sequences")
    return read_sequences(write_sequences(documents, tokenizer_path, folder, order_by), folder)


def document_token_sequences(spark: SparkSession, folder: str, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """Every document's place, length and checksum in the token files, in ascending order of doc_id."""
    return encode_documents(corpus.read(spark, folder, "documents"), corpus.tokenizer_file(tokenizer))
