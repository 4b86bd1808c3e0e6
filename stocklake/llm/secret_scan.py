"""Secrets in texts, also inside nested encodings.

Each text is scanned for credentials, then unwrapped layer by layer: URL and
Unicode escapes, base64 runs and compressed data.  Every new layer is scanned
and unwrapped in its turn, until nothing new appears; a layer seen before is not
followed again, so encodings that produce each other end.  What is found in a layer
is reported at its place in the original text.

Decoded bytes are read as Latin-1: credentials and all encodings consist of ASCII
characters, so they show whatever else the data holds, and every byte keeps its place.
"""

from __future__ import annotations

import binascii
import bz2
import hashlib
import lzma
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote_to_bytes

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklake.llm import corpus, spans

KINDS = ("assign", "access", "hex")
SPANS = "doc_id long, spans array<struct<kind: string, start: long, end: long, base: boolean, layer: int>>"
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
ESCAPE = re.compile(r"((?:%[0-9A-Fa-f]{2})+)|\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|&#x([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});")
#: Base64 lines that follow each other; only the last may be short, if nothing follows it on its line.
LINE = r"[A-Za-z0-9+/_-]"
BREAK = r"[\x20\t]*(?:\r?\n|(?:\\r)?\\n)[\x20\t]*"
BASE64 = re.compile(rf"""{LINE}{{16,}}(?:{BREAK}{LINE}{{16,}})*(?:{BREAK}{LINE}{{1,15}}(?=={{0,2}}[\x20\t]*(?:[\r\n"'<\\]|\Z)))?={{0,2}}""")
BASE64_LINE = re.compile(rf"(?:\A|{BREAK})({LINE}+)")
STANDARD = str.maketrans("-_", "+/")
#: Larger inflated data is scanned in pieces of this size, which overlap.
PIECE, OVERLAP = 1 << 26, 1 << 24
#: Bytes that are inflated at once.
STEP = 1 << 16
#: A zlib header is a multiple of 31; its second byte has a bit for preset dictionaries, which can't be known here.
ZLIB = [chr(c) + chr(f) for c in range(0x08, 0x80, 0x10) for f in range(256) if (c * 256 + f) % 31 == 0 and not f & 0x20]
COMPRESSED = {"\x1f\x8b\x08": lambda: zlib.decompressobj(31), "BZh": bz2.BZ2Decompressor, "\xfd7zXZ": lzma.LZMADecompressor,
              **dict.fromkeys(ZLIB, zlib.decompressobj)}
HEADER = re.compile("|".join(map(re.escape, COMPRESSED)))


class Layer(NamedTuple):
    """A decoded text and, for each of its characters, where it starts and ends in the original."""

    text: str
    starts: np.ndarray | range
    ends: np.ndarray | range
    depth: int


def same_place(text: str, start: int, end: int, depth: int) -> Layer:
    """A layer whose characters all come from the same part of the original."""
    return Layer(text, np.broadcast_to(np.int64(start), len(text)), np.broadcast_to(np.int64(end), len(text)), depth)


def in_one_place(layer: Layer) -> bool:
    return layer.starts[0] == layer.starts[-1] and layer.ends[0] == layer.ends[-1]


def matches(text: str) -> Iterator[tuple[str, int, int]]:
    """Leftmost non-overlapping matches of each kind that look like real credentials."""
    lower = text.lower()
    if any(word in lower for word in ("passw", "secret", "token", "api")):
        yield from (("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12)
    if "AKIA" in text:
        yield from (("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18)
    yield from (("hex", *m.span()) for m in HEX.finditer(text))


def byte_encoding(text: str) -> str:
    """How to read percent-encoded bytes: as UTF-8, or one character each where some are no such text, as in compressed data."""
    try:
        for m in ESCAPE.finditer(text):
            if m[1]:
                unquote_to_bytes(m[1]).decode()
        return "utf-8"
    except ValueError:
        return "latin-1"


def unescape(m: re.Match, encoding: str) -> str:
    """The text of one run of escapes; what doesn't decode stays as it is."""
    try:
        if m[1]:
            return unquote_to_bytes(m[1]).decode(encoding)
        return chr(int(m[5]) if m[5] else int(m[2] or m[3] or m[4], 16))
    except (ValueError, OverflowError):
        return m[0]


def without_escapes(layer: Layer) -> Layer | None:
    pieces, starts, ends, at = [], [], [], 0
    encoding = byte_encoding(layer.text)
    for m in ESCAPE.finditer(layer.text):
        if (decoded := unescape(m, encoding)) == m[0]:
            continue
        first, last = m.span()
        pieces += [layer.text[at:first], decoded]
        starts += [layer.starts[at:first], np.full(len(decoded), layer.starts[first])]
        ends += [layer.ends[at:first], np.full(len(decoded), layer.ends[last - 1])]
        at = last
    if not pieces:
        return None
    text = "".join([*pieces, layer.text[at:]])
    if in_one_place(layer):
        return same_place(text, layer.starts[0], layer.ends[0], layer.depth + 1)
    return Layer(text, np.concatenate([*starts, layer.starts[at:]]),
                 np.concatenate([*ends, layer.ends[at:]]), layer.depth + 1)


def from_base64(layer: Layer) -> Iterator[Layer]:
    """What each base64 run holds, read from each of its first four characters, as the data may start after others.

    A decoded character's place is the line, or the two lines, that it comes from.
    """
    for m in BASE64.finditer(layer.text):
        lines = [line.span(1) for line in BASE64_LINE.finditer(m[0].rstrip("="))]
        run = "".join(m[0][a:b] for a, b in lines).translate(STANDARD)
        if len(lines) > 1:
            sizes = [b - a for a, b in lines]
            starts = np.repeat([layer.starts[m.start() + a] for a, _ in lines], sizes)
            ends = np.repeat([layer.ends[m.start() + b - 1] for _, b in lines[:-1]] + [layer.ends[m.end() - 1]], sizes)
        for shift in range(4):
            part = run[shift:len(run) - ((len(run) - shift) % 4 == 1)]
            text = binascii.a2b_base64(part + "=" * (-len(part) % 4)).decode("latin-1")
            if len(lines) > 1:
                at = shift + np.arange(len(text)) * 4 // 3  # each byte comes from this character and the next
                yield Layer(text, starts[at], ends[at + 1], layer.depth + 1)
            else:
                yield same_place(text, layer.starts[m.start()], layer.ends[m.end() - 1], layer.depth + 1)


def without_zeros(layer: Layer) -> Layer:
    """The text of characters that take two or four bytes each."""
    text = layer.text.replace("\0", "")
    if in_one_place(layer):
        return same_place(text, layer.starts[0], layer.ends[0], layer.depth)
    kept = np.flatnonzero(np.frombuffer(layer.text.encode("utf-32-le", "surrogatepass"), np.uint32))
    return Layer(text, layer.starts[kept], layer.ends[kept], layer.depth)


def inflated(text: str, at: int) -> Iterator[bytes]:
    """Inflated data, step by step, of the compressed data at ``at`` and of what directly continues it; returns where it ends.

    Of broken data, the steps before the damage come out.
    """
    end = at + 1
    while header := HEADER.match(text, at):
        machine = COMPRESSED[header[0]]()
        while not machine.eof:
            try:
                data = text[at:at + STEP].encode("latin-1", "replace")
                if not data:
                    return end
                at += len(data)
                more = True
                while more and not machine.eof:
                    out = machine.decompress(data, STEP)
                    yield out
                    data = getattr(machine, "unconsumed_tail", b"")
                    more = data or len(out) == STEP or not getattr(machine, "needs_input", True)
            except (zlib.error, OSError, lzma.LZMAError, EOFError):
                return end
        at = end = at - len(machine.unused_data)
    return end


def from_compressed(layer: Layer) -> Iterator[Layer]:
    """What compressed data anywhere in a decoded layer holds, in overlapping pieces if it is large."""
    at = 0
    while header := HEADER.search(layer.text, at):
        place = layer.starts[header.start()], layer.ends[-1], layer.depth + 1
        steps, held, fresh = inflated(layer.text, header.start()), bytearray(), False
        while True:
            try:
                out = next(steps)
            except StopIteration as stop:
                at = stop.value
                break
            held += out
            fresh = fresh or bool(out)
            if len(held) >= PIECE:
                yield same_place(held.decode("latin-1"), *place)
                del held[:-OVERLAP]
                fresh = False
        if fresh:
            yield same_place(held.decode("latin-1"), *place)


def unwrapped(layer: Layer) -> Iterator[Layer]:
    """The layers directly inside ``layer``."""
    if any(c in layer.text for c in ("%", "\\", "&#")) and (plain := without_escapes(layer)):
        yield plain
    yield from from_base64(layer)
    if layer.depth:
        yield from from_compressed(layer)
        if 3 * layer.text.count("\0") > len(layer.text):
            yield without_zeros(layer)


def scan(text: str) -> list[dict]:
    """All findings in ``text``, by start, then kind, then end."""
    found = {(start, KINDS.index(kind), end): 0 for kind, start, end in matches(text)}
    base = set(found)
    work = [unwrapped(Layer(text, range(len(text)), range(1, len(text) + 1), 0))]
    seen = set()
    while work:
        if not (new := next(work[-1], None)):
            work.pop()
            continue
        if not new.text:
            continue
        key = (hashlib.blake2b(new.text.encode("utf-8", "surrogatepass"), digest_size=16).digest(), int(new.starts[0]))
        if key in seen:
            continue
        seen.add(key)
        for kind, start, end in matches(new.text):
            found.setdefault((int(new.starts[start]), KINDS.index(kind), int(new.ends[end - 1])), new.depth)
        work.append(unwrapped(new))
    return [{"kind": KINDS[k], "start": start, "end": end, "base": (start, k, end) in base, "layer": layer}
            for (start, k, end), layer in sorted(found.items())]


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the ``spans`` of every whole text.

    Spans are in code points of the original text; ``base`` marks those readable without
    decoding, and ``layer`` counts the decodings before a finding showed.  A null or empty
    text has no spans; repeated rows give repeated rows; other columns are ignored; an
    empty table gives an empty result.
    """

    def rows(batches: Iterator[list]) -> Iterator[dict]:
        for ids, texts in batches:
            yield {"doc_id": ids, "spans": [scan(t) for t in texts]}

    return corpus.map_rows(documents.select(F.col("doc_id").cast("long"), corpus.text_or_empty().alias("text")), rows, SPANS)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, checksum and places of the secrets in every document."""
    return spans.digest(find_secrets(corpus.read(spark, folder, "documents")), KINDS)
