"""Find words that repeat with a period, such as a stuck generator's "and then and then and then".

A run is a stretch of words with a smallest period that neither neighbouring
word continues.  Runs of at least four copies are found through a grammar: the
word ids are re-paired, which replaces repeated pairs of symbols by new symbols,
over and over, until each document is one symbol.  Every run crosses the middle
of the smallest symbol that holds it whole.  So the runs across a symbol's
middle are computed once, however often the symbol occurs, then moved to all its
places, where only the longest stretches count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least so many copies of its period, and so many words.
COPIES, LEAST_WORDS = 4, 6
#: Documents are re-paired together up to about so many words.
GROUP_WORDS = 1 << 18

_PRIME = np.uint64((1 << 31) - 1)
_BASES = (1_284_865_837, 1_812_433_253)
_RUNS = "array<struct<start:long,length:long,period:long>>"


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(1, "u8")
    while len(out) < n:
        step = np.uint64(pow(base, len(out), int(_PRIME)))
        out = np.concatenate([out, out * step % _PRIME])
    return out[:n]


class Words:
    """Word ids end to end, with hashes that compare any two stretches at once."""

    def __init__(self, ids: np.ndarray):
        self.ids = ids
        self.powers = [_powers(b, len(ids) + 1) for b in _BASES]
        value = (ids + 1).astype("u8")
        self.sums = [np.concatenate([np.zeros(1, "u8"), np.cumsum(value * p[:-1] % _PRIME)]) % _PRIME for p in self.powers]

    def equal(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """Whether the stretches of this length from a and from b, further right, agree."""
        same = np.ones(len(a), bool)
        for total, power in zip(self.sums, self.powers):
            left, right = (total[x + length] + _PRIME - total[x] for x in (a, b))
            same &= left % _PRIME * power[b - a] % _PRIME == right % _PRIME
        return same

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How far the words agree from a and b on, or backwards before them, up to a limit each."""
        got = np.zeros(len(a), np.int64)
        step = 1 << int(most.max(initial=0)).bit_length()
        while step := step >> 1:
            rows = np.flatnonzero(got + step <= most)
            shift = -got[rows] - step if back else got[rows]
            got[rows[self.equal(a[rows] + shift, b[rows] + shift, step)]] += step
        return got


def _runs_across(words: Words, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """(symbol, start, end, period) of the runs over the middles of symbols, as far as they reach inside them.

    Of four copies, two lie on one side of the middle.  Each period is tried
    there by two words first; stretches that pass are measured by their hashes.
    """
    found = []
    ids, quarter = words.ids, (end - start) // COPIES * (end - start >= LEAST_WORDS)
    for left in (True, False):
        tries = np.minimum(quarter, (middle - start if left else end - middle) // 2)
        symbol = np.repeat(np.arange(len(start)), tries)
        period = np.arange(len(symbol)) - np.repeat(np.cumsum(tries) - tries, tries) + 1
        first = middle[symbol] - (period if left else 0)
        second = first + period
        near, far = (-1, -period) if left else (0, period - 1)
        passed = np.flatnonzero(ids[first + near] == ids[second + near])
        passed = passed[(ids[first + far] == ids[second + far])[passed]]
        symbol, period, first, second = symbol[passed], period[passed], first[passed], second[passed]
        a = first - words.common(first, second, first - start[symbol], back=True)
        b = second + words.common(first, second, end[symbol] - second)
        long = b - a >= np.maximum(LEAST_WORDS, COPIES * period)
        found.append(np.stack([symbol[long], a[long], b[long], period[long]]))
    return _smallest_periods(*np.concatenate(found, axis=1))


def _smallest_periods(symbol: np.ndarray, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each stretch once, with the smallest of its periods."""
    order = np.lexsort((period, end, start, symbol))
    x = np.stack([symbol, start, end, period])[:, order]
    new = np.ones(len(order), bool)
    new[1:] = (x[:3, 1:] != x[:3, :-1]).any(0)
    return tuple(x[:, new])


def _maximal(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
    """The stretches that no longer one of the same period holds."""
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = np.cumsum(np.diff(period, prepend=0) > 0) * (end.max(initial=0) + 1) + end
    new = np.ones(len(order), bool)
    new[1:] = reach[1:] > np.maximum.accumulate(reach)[:-1]
    start, end, period = start[new], end[new], period[new]
    return _smallest_periods(np.zeros_like(start), start, end, period)[1:]


def _chosen_pairs(symbols: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of pairs to replace in one round, and which pair stands there.

    The most frequent pairs come first, by powers of two; a pair is replaced
    where no better one overlaps it.  Pairs that occur once are all alike.
    Where like pairs overlap, every other one is taken.
    """
    places = np.flatnonzero(joined)
    _, pair, count = np.unique(symbols[places] << 32 | symbols[places + 1], return_inverse=True, return_counts=True)
    often = count > 1
    # Multiplying by an odd number shuffles the pairs within their class of frequency.
    value = np.where(often, np.frexp(count)[1].astype(np.int64) << 40 | np.arange(len(count)) * 0x9E3779B1 & 0xFFFFFFFF, 0)
    rank = np.full(len(symbols) + 1, -1)
    rank[places + 1] = value[pair]
    run_start = np.maximum.accumulate(np.where(rank[1:] != rank[:-1], np.arange(len(symbols)), 0))
    own = rank[places + 1]
    after = np.append(rank, -1)[places + 2]
    take = (own >= rank[places]) & (own >= after) & ((places - run_start[places]) % 2 == 0)
    return places[take], pair[take]


def find_runs(ids: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of all runs in documents that lie end to end, in order of start and end."""
    words, found = Words(ids), [np.zeros((3, 0), np.int64)]
    symbols, start, end = ids.astype(np.int64), np.arange(len(ids)), np.arange(len(ids)) + 1
    fresh = int(ids.max(initial=0)) + 1
    while (joined := document[start[1:]] == document[start[:-1]]).any():
        places, pair = _chosen_pairs(symbols, joined)
        order = np.argsort(pair, kind="stable")
        places, pair = places[order], pair[order]
        new = np.r_[True, pair[1:] != pair[:-1]]
        first, symbol = np.flatnonzero(new), np.cumsum(new) - 1
        from_, middle, to = start[places[first]], start[places[first] + 1], end[places[first] + 1]
        which, a, b, period = _runs_across(words, from_, middle, to)
        times = np.diff(np.r_[first, len(places)])[which]
        run = np.repeat(np.arange(len(which)), times)
        nth = np.arange(len(run)) - np.repeat(np.cumsum(times) - times, times)
        moved = start[places[first[which][run] + nth]] - from_[which][run]
        found.append(np.stack([a[run] + moved, b[run] + moved, period[run]]))
        symbols[places], end[places] = fresh + symbol, end[places + 1]
        fresh += len(first)
        left = np.ones(len(symbols), bool)
        left[places + 1] = False
        symbols, start, end = symbols[left], start[left], end[left]
    return _maximal(*np.concatenate(found, axis=1))


def _groups(texts: list[bytes | None]) -> Iterator[list[list[bytes]]]:
    """The words of the texts, some documents at a time."""
    group, size = [], 0
    for text in texts:
        group.append((text or b"").split())
        size += len(group[-1])
        if size >= GROUP_WORDS:
            yield group
            group, size = [], 0
    yield group


def _runs_and_rest(group: list[list[bytes]]) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Numbers of words, runs, and what is left of each document of a group."""
    sizes = np.array([len(w) for w in group], np.int64)
    edges = np.concatenate([[0], np.cumsum(sizes)])
    ids = pa.array([w for words in group for w in words], pa.binary()).dictionary_encode().indices.to_numpy()
    start, end, period = find_runs(ids, np.repeat(np.arange(len(group)), sizes))
    change = np.zeros(len(ids) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    kept = np.cumsum(change[:-1]) == 0
    owner = np.searchsorted(edges, start, side="right") - 1
    texts = [b" ".join(w if own.all() else [x for x, k in zip(w, own) if k])
             for w, own in zip(group, np.split(kept, edges[1:-1]))]
    fields = [pa.array(x.astype(np.int64)) for x in (start - edges[owner], end - start, period)]
    offsets = np.searchsorted(owner, np.arange(len(group) + 1))
    runs = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
    return pa.array(sizes), runs, pa.array(texts, pa.binary()).cast(pa.string())


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, runs, collapsed) of every document.

    Words are parted by ASCII white space.  `runs` has the start (a word's
    number, from 0), length and smallest period of each run, in words, in order
    of start, then length.  `collapsed` is the text without the words that
    repeat an earlier one of their run, single spaces between words.  Null and
    empty texts have no words, no runs and an empty `collapsed`.  Ids are passed
    on as they are, null and repeated ones too; other columns are ignored.  A
    document is held whole by one task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            done = 0
            for group in _groups(b.column(1).cast(pa.binary()).to_pylist()):
                if group:
                    yield pa.RecordBatch.from_arrays([b.column(0)[done:done + len(group)], *_runs_and_rest(group)], ["id", "n_words", "runs", "collapsed"])
                done += len(group)

    found = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(run, f"id long, n_words long, runs {_RUNS}, collapsed string")
    return found.withColumnRenamed("id", id_col)
