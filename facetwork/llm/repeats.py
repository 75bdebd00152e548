"""Find every string of fixed length that also starts earlier in a corpus.

Works on sequences of symbols (words or bytes), one per document.  Documents
are taken in chunks of consecutive ids.  Each chunk sends the hashes of its
strings, once each, to buckets; a bucket answers with one bit per hash.  So no
string, however common, gives more than one entry per chunk, and nothing larger
than a chunk or a bucket is held in memory.

Hashing every string of every document would cost too much, so anchors come
first.  An anchor is a shorter string at a position that belongs to a difference
cover of some period: for any two positions, some offset below the period puts
both into the cover.  Two equal strings therefore share an anchor at the same
offset, and only strings around an anchor that occurs twice are hashed whole.
Documents that equal an earlier one are settled in the same step.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Difference covers: every distance modulo the period is a difference of two members.
COVERS = {13: (0, 1, 3, 9), 57: (0, 1, 3, 13, 32, 36, 43, 52)}
# Documents with ids in one range of this length form a chunk.
CHUNK_IDS = 512
_BASE, _BASE2 = 0x9E3779B97F4A7C15, 0x85EBCA6B
_ROWS = "bucket int, chunk long, data binary"


@dataclass(frozen=True)
class Search:
    """What to look for: strings of `window` symbols, by anchors at a cover of `period`."""

    window: int
    period: int
    symbols: Callable[[bytes], np.ndarray]  # of a text, as 64-bit hashes
    buckets: int

    @property
    def anchor(self) -> int:
        return self.window - self.period + 1


_POWERS: dict[tuple[int, int], np.ndarray] = {}


def _powers(base: int, bits: int, n: int) -> np.ndarray:
    """The first n powers of an odd number modulo 2**bits, kept for the next chunk."""
    x = _POWERS.get((base, bits), np.zeros(0))
    if len(x) < n:
        x = np.full(n + n // 8, base, f"u{bits // 8}")
        x[0] = 1
        _POWERS[base, bits] = np.multiply.accumulate(x, out=x)
    return _POWERS[base, bits][:n]


class Chunk:
    """The symbols of some documents end to end, with hashes of all strings in them."""

    def __init__(self, texts: list[bytes | None], search: Search):
        parts = [search.symbols(t or b"") for t in texts]
        self.search = search
        self.sizes = np.array([len(p) for p in parts], np.int64)
        s = np.concatenate([*parts, np.zeros(0, "u8")])
        self.sums, self.back = [], []
        for base, bits, x in ((_BASE, 64, s), (_BASE2, 32, (s >> np.uint64(32)).astype("u4"))):
            total = np.zeros(len(s) + 1, x.dtype)
            np.cumsum(x * _powers(base, bits, len(s) + 1)[:-1], out=total[1:], dtype=x.dtype)
            self.sums.append(total)
            self.back.append(_powers(pow(base, -1, 1 << bits), bits, len(s) + 1))
        ends = np.cumsum(self.sizes)
        self.at = np.arange(len(s), dtype=np.int32) - np.repeat(ends - self.sizes, self.sizes).astype(np.int32)
        self.left = np.repeat(ends, self.sizes).astype(np.int32) - np.arange(len(s), dtype=np.int32)

    def strings(self, places: np.ndarray, length: int | np.ndarray, short: bool = False) -> Strings:
        """Distinct strings of the length at these places, by 64 bits within a bucket, or by half of them."""
        h, h2 = ((total[places + length] - total[places]) * back[places] for total, back in zip(self.sums, self.back))
        bucket = h2.astype("u8") * np.uint64(self.search.buckets) >> np.uint64(32)
        return Strings(places, h >> np.uint64(32) if short else h, bucket.astype("u2" if self.search.buckets < 1 << 16 else "u4"))

    def documents(self) -> Strings:
        """Distinct documents that are long enough to be cut."""
        long = self.sizes >= self.search.window
        return self.strings((np.cumsum(self.sizes) - self.sizes)[long], self.sizes[long])

    def anchors(self) -> Strings:
        cover = np.zeros(self.search.period, bool)
        cover[list(COVERS[self.search.period])] = True
        places = np.flatnonzero(cover[self.at % self.search.period] & (self.left >= self.search.anchor))
        # Short hashes will do: a chance match only means a few more whole strings to compare.
        return self.strings(places, self.search.anchor, short=True)

    def around(self, anchors: np.ndarray) -> np.ndarray:
        """Starts of all whole windows that hold one of the anchors within the period."""
        change = np.zeros(len(self.at) + 1, np.int32)
        np.add.at(change, anchors + 1, -1)
        np.add.at(change, anchors - np.minimum(self.at[anchors], self.search.period - 1), 1)
        return np.flatnonzero((np.cumsum(change[:-1]) > 0) & (self.left >= self.search.window))

    def covered(self, windows: np.ndarray) -> np.ndarray:
        """Which symbols the windows cover."""
        change = np.zeros(len(self.at) + 1, np.int32)
        change[windows] += 1
        change[windows + self.search.window] -= 1
        return np.cumsum(change[:-1]) > 0


class Strings:
    """Strings at places, sorted into buckets and by hash, each distinct one once."""

    def __init__(self, places: np.ndarray, h: np.ndarray, bucket: np.ndarray):
        order = np.argsort(h, kind="stable")
        order = order[np.argsort(bucket[order], kind="stable")]
        h, bucket = h[order], bucket[order]
        self.places = places[order]
        self.first = np.ones(len(h), bool)
        self.first[1:] = (h[1:] != h[:-1]) | (bucket[1:] != bucket[:-1])
        self.h, self.bucket = h[self.first], bucket[self.first]

    def requests(self, chunk: int, first_bucket: int = 0) -> Iterator[tuple[int, int, bytes]]:
        edges = np.flatnonzero(np.r_[True, self.bucket[1:] != self.bucket[:-1], True]) if len(self.h) else [0]
        for a, b in zip(edges, edges[1:]):
            yield first_bucket + int(self.bucket[a]), chunk, pack(self.h[a:b])

    def marked(self, replies: dict[int, bytes], first_bucket: int = 0) -> np.ndarray:
        """For every place, the bit that the buckets gave to its string."""
        edges = np.flatnonzero(np.r_[True, self.bucket[1:] != self.bucket[:-1], True]) if len(self.h) else [0]
        bits = [np.unpackbits(np.frombuffer(replies[first_bucket + int(self.bucket[a])], np.uint8), count=b - a) for a, b in zip(edges, edges[1:])]
        return np.concatenate([*bits, np.zeros(0, np.uint8)]).astype(bool)[np.cumsum(self.first) - 1]


def pack(h: np.ndarray) -> bytes:
    """Sorted hashes as differences, with their bytes apart: the high bytes hold little and are compressed."""
    steps = np.diff(h, prepend=np.uint64(0)).astype("<u8")
    dense = (int(h[-1]) // len(h)).bit_length() // 8 if len(h) else 0
    planes = steps.view(np.uint8).reshape(-1, 8).T
    coder = zlib.compressobj(1, strategy=zlib.Z_HUFFMAN_ONLY)
    return coder.compress(planes[dense:].tobytes()) + coder.flush() + planes[:dense].tobytes()


def unpack(data: bytes) -> np.ndarray:
    coder = zlib.decompressobj()
    sparse = coder.decompress(data)
    # Eight bytes make a hash, so what is left uncompressed completes them.
    planes = np.frombuffer(coder.unused_data + sparse, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype="u8")


def _rows(rows: list[tuple[int, int, bytes]]) -> pa.Table:
    return pa.table({"bucket": pa.array([r[0] for r in rows], pa.int32()), "chunk": pa.array([r[1] for r in rows], pa.int64()),
                     "data": pa.array([r[2] for r in rows], pa.binary())})


def _answer(anywhere: int) -> Callable[[pa.Table], pa.Table]:
    """One bit per hash: an earlier chunk has it too, or, in buckets below `anywhere`, any other chunk."""
    def run(t: pa.Table) -> pa.Table:
        t = t.select(["bucket", "chunk", "data"]).sort_by("chunk")
        if t["bucket"][0].as_py() < 0:
            return t
        parts = [unpack(d) for d in t["data"].to_pylist()]
        h = np.concatenate(parts)
        order = np.argsort(h, kind="stable")
        same = h[order[1:]] == h[order[:-1]]
        found = np.zeros(len(h), bool)
        found[order[1:]] = same
        if t["bucket"][0].as_py() < anywhere:
            found[order[:-1]] |= same
        edges = np.cumsum([0, *map(len, parts)])
        return t.set_column(2, "data", pa.array([np.packbits(found[a:b]).tobytes() for a, b in zip(edges, edges[1:])], pa.binary()))
    return run


def _read(t: pa.Table) -> tuple[int, pa.Table]:
    return t["chunk"][0].as_py(), t.sort_by([("id", "ascending"), ("text", "ascending")])


def remove_repeats(docs: DataFrame, search: Search, finish: Callable[[list[bytes | None], np.ndarray, np.ndarray], dict[str, pa.Array]],
                   schema: str, id_col: str, text_col: str) -> DataFrame:
    """(id, and what `finish` makes) of every document.

    `finish` gets the texts of a chunk, their numbers of symbols, and for every
    symbol whether a repeated string covers it.  Order is that of the ids, then
    of the texts where ids repeat; null ids come last.
    """
    texts = docs.select(F.coalesce(F.floor(F.col(id_col) / CHUNK_IDS), F.lit((1 << 63) - 1)).cast("long").alias("chunk"),
                        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    by_chunk = texts.groupBy("chunk")

    def ask_anchors(t: pa.Table) -> pa.Table:
        chunk, t = _read(t)
        c = Chunk(t["text"].to_pylist(), search)
        return _rows([*c.anchors().requests(chunk), *c.documents().requests(chunk, search.buckets)])

    def ask_windows(t: pa.Table, replies: pa.Table) -> pa.Table:
        if not t.num_rows:
            return _rows([])
        chunk, t = _read(t)
        c = Chunk(t["text"].to_pylist(), search)
        anchors = c.anchors()
        again = np.r_[~anchors.first[1:], False] | ~anchors.first if len(anchors.first) else anchors.first
        known = dict(zip(replies["bucket"].to_pylist(), replies["data"].to_pylist()))
        windows = c.around(anchors.places[again | anchors.marked(known)])
        documents = c.documents()
        starts = documents.places[~documents.first | documents.marked(known, search.buckets)]
        copied = np.zeros(len(c.at), bool)
        for start in starts:
            copied[start:start + c.left[start]] = True
        windows = windows[~copied[windows]]
        asked = np.zeros(len(c.at), bool)
        asked[windows] = True
        # Notes to this chunk itself, passed through: which windows were asked about, and what lies in copied documents.
        return _rows([(-1, chunk, np.packbits(asked).tobytes()), (-2, chunk, np.packbits(copied).tobytes()),
                      *c.strings(windows, search.window).requests(chunk)])

    def cut(t: pa.Table, replies: pa.Table) -> pa.Table:
        if not t.num_rows:
            return pa.table({"id": pa.array([], pa.int64())} | finish([], np.zeros(0, int), np.zeros(0, bool)))
        _, t = _read(t)
        c = Chunk(t["text"].to_pylist(), search)
        known = dict(zip(replies["bucket"].to_pylist(), replies["data"].to_pylist()))
        asked, copied = (np.unpackbits(np.frombuffer(known[note], np.uint8), count=len(c.at)).astype(bool) for note in (-1, -2))
        windows = c.strings(np.flatnonzero(asked), search.window)
        covered = copied | c.covered(windows.places[~windows.first | windows.marked(known)])
        return pa.table({"id": t["id"]} | finish(t["text"].to_pylist(), c.sizes, covered))

    asked = by_chunk.applyInArrow(ask_anchors, _ROWS)
    anchors = asked.groupBy("bucket").applyInArrow(_answer(anywhere=search.buckets), _ROWS)
    asked = by_chunk.cogroup(anchors.groupBy("chunk")).applyInArrow(ask_windows, _ROWS)
    # Notes need no answer; spread them over their chunks.
    place = F.when(F.col("bucket") < 0, -1 - F.col("chunk")).otherwise(F.col("bucket").cast("long"))
    windows = asked.groupBy(place.alias("place")).applyInArrow(_answer(anywhere=0), _ROWS)
    return by_chunk.cogroup(windows.groupBy("chunk")).applyInArrow(cut, f"id long, {schema}")


def bucket_count(docs: DataFrame, text_col: str, bytes_per_bucket: int) -> int:
    """Buckets so that each gets the hashes of about so many bytes of text."""
    total = docs.agg(F.sum(F.octet_length(F.col(text_col).cast("string")))).first()[0] or 0
    return 1 + total // bytes_per_bucket
