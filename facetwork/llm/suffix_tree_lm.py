"""Score texts with a probabilistic suffix tree learnt from a corpus.

The symbols are words, and one end per text.  A context is the one or two words
before a word.  It becomes a state of the tree if the words that follow it
differ enough from those that follow the next shorter context.  A word's
probability is that under the longest state that ends before it, smoothed by
those of the shorter states.

Whether a context differs is judged on words that it has not seen: each
occurrence in the training texts is predicted from all others.  Where the word
followed the context elsewhere too, this gains over the shorter context; where
it did not, only the mass set aside for new words is left, which loses.  States
are contexts whose gains outweigh their losses.

The tree grows with the corpus, so nothing holds all of it: buckets of hashed
word sequences do.  Chunks of documents send each distinct sequence once, and
get back how often it occurs; then they send what each occurrence gains, and get
back which contexts are states.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from facetwork.llm.repeats import pack, unpack

END = b"\n"
# Text that is scored together, and text whose word sequences fill one bucket.
_CHUNK_BYTES = 8 << 20
_BUCKET_BYTES = 40 << 20
# Gains travel as whole numbers of this part of a nat.
_STEPS = 16
_SEQUENCE_BITS = 35
_BASE = np.uint64(0x9E3779B97F4A7C15)
_ROWS = "place long, chunk long, keys binary, data array<binary>"


def tokens(text: bytes | None) -> list[bytes]:
    """Words, A-Z lower-cased, and the end mark."""
    return [*(text or b"").lower().split(), END]


def distinct(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values, and for every place which of them stands there."""
    order = np.argsort(h)
    h = h[order]
    new = np.ones(len(h), bool)
    new[1:] = h[1:] != h[:-1]
    which = np.empty(len(h), "i4")
    which[order] = np.cumsum(new, dtype="i4") - 1
    return h[new], which


def _numbers_to_bytes(x: np.ndarray) -> bytes:
    """Non-negative integers, most of them small: as many bytes as the largest needs, those of one rank together, compressed."""
    width = max(1, (int(x.max(initial=0)).bit_length() + 7) // 8)
    coder = zlib.compressobj(1, strategy=zlib.Z_RLE)
    parts = [coder.compress((x >> 8 * i).astype(np.uint8).tobytes()) for i in range(width)]
    return b"".join([bytes([width]), *parts, coder.flush()])


def _bytes_to_numbers(data: bytes) -> np.ndarray:
    ranks = np.frombuffer(zlib.decompress(data[1:]), np.uint8).reshape(data[0], -1)
    out = ranks[0].astype("i8")
    for i, rank in enumerate(ranks[1:], 1):
        out |= rank.astype("i8") << 8 * i
    return out


def _table(rows: list[tuple[int, int, bytes | None, list[bytes]]]) -> pa.Table:
    kinds = {"place": pa.int64(), "chunk": pa.int64(), "keys": pa.binary(), "data": pa.list_(pa.binary())}
    return pa.table({name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(kinds.items())})


class Sequences:
    """The distinct word sequences of one length in a chunk, in the order of their hashes."""

    def __init__(self, h: np.ndarray, starts_in_text: np.ndarray, length: int, buckets: int):
        # Single words, whose counts are reported, are told apart by 56 bits within a bucket.  Others get 35: a bucket has some
        # five million, so one in 7,000 that the training texts lack is taken for another that they have.
        drop = max(0, 64 - (56 if length == 1 else _SEQUENCE_BITS) - (buckets - 1).bit_length())
        self.keys, which = distinct(h[starts_in_text] >> np.uint64(drop))
        self.at = np.full(len(h), -1, "i4")
        self.at[starts_in_text] = which
        bucket = (self.keys >> np.uint64(32 - drop)) * np.uint64(buckets) >> np.uint64(32)
        self.edges = np.searchsorted(bucket, np.arange(buckets + 1))
        self.first_place = (length - 1) * buckets

    def count(self, places: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(self.at[places], weights, len(self.keys))

    def ask(self, chunk: int, wanted: np.ndarray, *values: np.ndarray, drop: int = 0) -> Iterator[tuple[int, int, bytes, list[bytes]]]:
        """A row for every bucket with wanted sequences, and their values; buckets of single words are always asked."""
        for b, (start, end) in enumerate(zip(self.edges, self.edges[1:])):
            mine = start + np.flatnonzero(wanted[start:end])
            if len(mine) or not self.first_place:
                yield self.first_place + b, chunk, pack(self.keys[mine] >> np.uint64(drop)), [_numbers_to_bytes(v[mine]) for v in values]


class Chunk:
    """Some texts as sequences of one to depth + 1 words, each filed under its last word."""

    def __init__(self, t: pa.Table, depth: int, buckets: int):
        words = [tokens(x) for x in t["text"].to_pylist()]
        self.sizes = np.array([len(x) for x in words], "i8")
        h = np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(words)), "u8", int(self.sizes.sum()))
        del words
        self.before = np.arange(len(h)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        self.learnt = np.repeat(~np.array(t["held_out"].to_pylist(), bool), self.sizes)
        self.levels, g = [], h
        for length in range(1, depth + 2):
            if length > 1:
                g = np.r_[np.uint64(0), g[:-1]] * _BASE + h
            self.levels.append(Sequences(g, self.before >= length - 1, length, buckets))

    def contexts(self, n: list[np.ndarray], total: int, length: int, places: np.ndarray) -> tuple[np.ndarray, ...]:
        """For words with so many before them: which context it is, and how often it occurs, with the word and without
        its first word, and both."""
        context = self.levels[length - 1].at[places - 1]
        shorter = n[length - 2][self.levels[length - 2].at[places - 1]] if length > 1 else np.full(len(places), total)
        # A longer sequence is never more common than its parts; only one taken for another could seem so.
        n_context = np.minimum(n[length - 1][context], shorter)
        n_word = n[length - 1][self.levels[length - 1].at[places]]
        n_both = np.minimum(np.minimum(n[length][self.levels[length].at[places]], n_context), n_word)
        return context, n_context, n_both, shorter, n_word

    def open_contexts(self, n: list[np.ndarray], length: int) -> np.ndarray:
        """Which contexts of this length may be states: not those seen once, or twice with different words."""
        places = np.flatnonzero(self.learnt & (self.before >= length))
        places = places[n[length][self.levels[length].at[places]] == 1]
        new = np.zeros(len(n[length - 1]), bool)
        new[self.levels[length - 1].at[places - 1]] = True
        return n[length - 1] > 1 + new


def add_counts(t: pa.Table) -> pa.Table:
    """Answer every chunk with how often its sequences occur in all; before them go the totals of the bucket."""
    keys = [unpack(k) for k in t["keys"].to_pylist()]
    found, which = distinct(np.concatenate(keys))
    n = np.bincount(which, np.concatenate([_bytes_to_numbers(d[0]) for d in t["data"].to_pylist()]), len(found)).astype("i8")
    totals = np.array([n.sum(), (n > 0).sum(), (n == 1).sum()])
    edges = np.cumsum([0, *map(len, keys)])
    return _table([(place, chunk, None, [_numbers_to_bytes(totals), _numbers_to_bytes(n[which[a:b]])])
                   for place, chunk, a, b in zip(t["place"].to_pylist(), t["chunk"].to_pylist(), edges, edges[1:])])


def new_word_share(gain: np.ndarray, again: np.ndarray, new: np.ndarray, least_gain: float) -> np.ndarray:
    """Which contexts are states, as the share of 255 that they leave to shorter states; zero for the others.

    `gain` is the log-likelihood won on words that follow the context elsewhere
    too, which are `again` in number; `new` is the number of the others.
    """
    share = (new + 0.5) / (again + new + 1)
    won = gain + again * np.log(1 - share) + new * np.log(share)
    return np.where(won > least_gain, np.clip(np.ceil(255 * share), 1, 255), 0).astype("i8")


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", held_out_col: str = "held_out",
                depth: int = 2, least_gain: float = 2.0) -> DataFrame:
    """Score every whole text with a tree, and a base of word counts, learnt from those not held out.

    Contexts have up to `depth` words, and become states if they win more than
    `least_gain` nats on words predicted from the other occurrences.  Words that
    training texts lack count as one, as likely as all words seen once.

    Returns the id, held_out, n_tokens (words and one end), n_known (tokens
    that training texts have), train_tokens, base_score (log10 probability by
    single token counts, 0.1 added to each and to one unknown token) and score
    (log10 probability by the tree).  Null and empty texts are just an end; a
    null in held_out counts as true.  Null ids are kept, repeated rows stay
    repeated, other columns are ignored, and an empty table gives an empty
    result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(held_out_col), F.lit(True)).alias("held_out"),
                       F.col(text_col).cast("string").cast("binary").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // _BUCKET_BYTES

    def ask_counts(t: pa.Table) -> pa.Table:
        c, chunk = Chunk(t, depth, buckets), t["chunk"][0].as_py()
        return _table([row for level in c.levels
                       for row in level.ask(chunk, np.ones(len(level.keys), bool), level.count(c.learnt & (level.at >= 0)))])

    def read_counts(replies: pa.Table, c: Chunk) -> tuple[np.ndarray, list[np.ndarray], dict[int, list[bytes]]]:
        """Training words, distinct ones and those seen once; counts of the chunk's sequences; all replies by place."""
        by_place = dict(zip(replies["place"].to_pylist(), replies["data"].to_pylist()))
        n = [np.concatenate([np.zeros(0, "i8"), *[_bytes_to_numbers(by_place[p][1]) for p in range(s.first_place, s.first_place + buckets) if p in by_place]])
             for s in c.levels]
        return sum(_bytes_to_numbers(by_place[p][0]) for p in range(buckets)), n, by_place

    def ask_states(t: pa.Table, replies: pa.Table) -> pa.Table:
        if not t.num_rows:
            return _table([])
        c, chunk = Chunk(t, depth, buckets), t["chunk"][0].as_py()
        (total, _, _), n, _ = read_counts(replies, c)
        rows = []
        for length in range(1, depth + 1):
            places = np.flatnonzero(c.learnt & (c.before >= length))
            context, n_context, n_both, n_shorter, n_word = c.contexts(n, total, length, places)
            again = n_both > 1
            won = np.log((n_both[again] - 1) / (n_context[again] - 1) * (n_shorter[again] - 1) / (n_word[again] - 1))
            m = len(n[length - 1])
            won = np.rint(_STEPS * np.bincount(context[again], won, m)).astype("i8")
            rows += c.levels[length - 1].ask(chunk, c.open_contexts(n, length), np.maximum(won, 0), np.maximum(-won, 0),
                                             np.bincount(context[again], minlength=m), np.bincount(context[~again], minlength=m),
                                             drop=56 - _SEQUENCE_BITS if length == 1 else 0)
        return _table(rows)

    def find_states(t: pa.Table) -> pa.Table:
        keys, data = [unpack(k) for k in t["keys"].to_pylist()], t["data"].to_pylist()
        found, which = distinct(np.concatenate(keys))
        won, lost, again, new = (np.bincount(which, np.concatenate([_bytes_to_numbers(d[i]) for d in data]), len(found)) for i in range(4))
        share = new_word_share((won - lost) / _STEPS, again, new, least_gain)
        edges = np.cumsum([0, *map(len, keys)])
        # Places below zero tell these answers from the counts.
        return _table([(-1 - place, chunk, None, [_numbers_to_bytes(share[which[a:b]])])
                       for place, chunk, a, b in zip(t["place"].to_pylist(), t["chunk"].to_pylist(), edges, edges[1:])])

    def score(t: pa.Table, replies: pa.Table) -> pa.Table:
        names = ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
        kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        if not t.num_rows:
            return pa.table([pa.array([], k) for k in kinds], names)
        c = Chunk(t, depth, buckets)
        (total, kinds_of_words, once), n, by_place = read_counts(replies, c)
        count = n[0][c.levels[0].at]
        base = np.log10((count + 0.1) / (total + 0.1 * (kinds_of_words + 1)))
        unseen = max(once, 1)
        p = np.where(count > 0, count, unseen) / (total + unseen)
        for length in range(1, depth + 1):
            first = c.levels[length - 1].first_place
            share = np.zeros(len(n[length - 1]))
            share[c.open_contexts(n, length)] = np.concatenate(
                [np.zeros(0), *[_bytes_to_numbers(by_place[-1 - b][0]) for b in range(first, first + buckets) if -1 - b in by_place]]) / 255
            places = np.flatnonzero(c.before >= length)
            places = places[share[c.levels[length - 1].at[places - 1]] > 0]
            context, n_context, n_both, *_ = c.contexts(n, total, length, places)
            p[places] = (1 - share[context]) * n_both / np.maximum(n_context, 1) + share[context] * p[places]
        text = np.repeat(np.arange(len(c.sizes)), c.sizes)
        add = lambda values: np.bincount(text, values, len(c.sizes))
        return pa.table([t["id"], t["held_out"], pa.array(c.sizes), pa.array(add(count > 0).astype("i8")),
                         pa.array(np.full(len(c.sizes), total)), pa.array(add(base)), pa.array(add(np.log10(p)))], names)

    # Texts are dealt by hash, so that neither long texts nor null ids gather in one chunk.
    by_chunk = docs.select(F.pmod(F.xxhash64("id", "text"), F.lit(1 + size // _CHUNK_BYTES)).alias("chunk"), "*").groupBy("chunk")
    counts = by_chunk.applyInArrow(ask_counts, _ROWS).groupBy("place").applyInArrow(add_counts, _ROWS)
    states = by_chunk.cogroup(counts.groupBy("chunk")).applyInArrow(ask_states, _ROWS).groupBy("place").applyInArrow(find_states, _ROWS)
    return by_chunk.cogroup(states.unionByName(counts).groupBy("chunk")).applyInArrow(
        score, "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double") \
        .withColumnRenamed("id", id_col)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model learnt from nine tenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 10 == 0))
