"""Token counts of whole texts from a compiled counting transducer.

A tokenizer whose tokens never span white space can be run as a deterministic
transducer: it stands between two pieces of text or inside one, a piece moves it
on, and the transition for that piece is annotated with the number of tokens it
emits.  Transitions are compiled when a piece is first met, from the tokenizer's
own vocabulary, and kept, so the frequent words of a corpus are tokenized once.

Long texts are cut into chunks at any character.  What a chunk does to the
machine is a small state map: the piece it continues (head), the tokens of the
pieces that lie wholly inside, and the piece it leaves open (tail).  Two
neighbouring maps compose into one, and composing is associative, so the maps of
a text can be combined pairwise in a tree, as a parallel prefix scan does.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklake.llm import corpus

COUNTS = "doc_id long, n_bytes long, n_tokens long"
#: Characters of a chunk, transitions kept per Python worker, and the longest piece that is kept.
CHUNK_CHARS, MAX_TRANSITIONS, LONGEST_KEPT = 1 << 16, 800_000, 48


class StateMap(NamedTuple):
    """What a chunk does: ``tail`` is None while the chunk lies inside one piece, all of it in ``head``."""

    head: str
    tokens: int
    tail: str | None


class CountingTransducer:
    """Counts tokens; white space other than a space or line break stays inside a piece,
    where the tokenizer itself deals with it."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = corpus.load_tokenizer(tokenizer_json)
        self._emitted: dict[str, int] = {"": 0}

    def compile(self, pieces: Iterable[str]) -> dict[str, int]:
        """Transitions for ``pieces`` that the machine doesn't have yet."""
        new = list(pieces)
        encoded = self._tokenizer.encode_batch_fast(new, add_special_tokens=False)
        return {piece: len(e) for piece, e in zip(new, encoded)}

    def emitted(self, pieces: list[str]) -> int:
        """Tokens that the transitions of ``pieces`` emit in total."""
        known = self._emitted
        missing = set(pieces).difference(known)
        if not missing:
            return sum(map(known.__getitem__, pieces))
        fresh = self.compile(missing)
        total = sum(fresh[p] if p in fresh else known[p] for p in pieces)
        if len(known) + len(fresh) > MAX_TRANSITIONS:
            known.clear()
            known[""] = 0
        known.update((p, n) for p, n in fresh.items() if len(p) <= LONGEST_KEPT)
        return total

    def state_map(self, chunk: str) -> StateMap:
        pieces = chunk.replace("\n", " ").split(" ")
        if len(pieces) == 1:
            return StateMap(chunk, 0, None)
        return StateMap(pieces[0], self.emitted(pieces[1:-1]), pieces[-1])

    def compose(self, left: StateMap, right: StateMap) -> StateMap:
        """The map of two neighbouring chunks."""
        if left.tail is None:
            return StateMap(left.head + right.head, right.tokens, right.tail)
        if right.tail is None:
            return StateMap(left.head, left.tokens, left.tail + right.head)
        return StateMap(left.head, left.tokens + self.emitted([left.tail + right.head]) + right.tokens, right.tail)

    def count(self, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
        maps = [self.state_map(text[i:i + chunk_chars]) for i in range(0, len(text), chunk_chars)] or [StateMap("", 0, None)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        whole = maps[0]
        return whole.tokens + self.emitted([whole.head, whole.tail or ""])


@corpus.kept_between_tasks(maxsize=2)
def transducer(tokenizer_json: str) -> CountingTransducer:
    """One machine per Python worker, so later tasks find its transitions compiled."""
    return CountingTransducer(tokenizer_json)


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, UTF-8 bytes and tokens of every whole text, without special tokens around it.

    The tokenizer must drop white space, as word-level BPE with word ends does.  A
    special token's string inside a text counts as the library takes it.  A null or
    empty text has 0 bytes and 0 tokens; repeated rows give repeated rows; other
    columns are ignored; an empty table gives an empty result.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def rows(batches: Iterator[list]) -> Iterator[dict]:
        machine = transducer(shared.value)
        for ids, sizes, texts in batches:
            yield {"doc_id": ids, "n_bytes": sizes, "n_tokens": [machine.count(t) for t in texts]}

    text = corpus.text_or_empty()
    slim = documents.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long"), text.alias("text"))
    return corpus.map_rows(slim, rows, COUNTS)


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str = "word_bpe_49k.json",
                          context_tokens: int = 2048) -> DataFrame:
    """Token count of every document, and whether it exceeds a model's context."""
    counts = count_tokens(corpus.read(spark, folder, "documents"), corpus.tokenizer_file(tokenizer))
    return counts.withColumn("over_limit", F.col("n_tokens") > context_tokens)
