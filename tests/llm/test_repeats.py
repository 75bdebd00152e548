import random

import numpy as np
import pytest

from facetwork.llm import repeats
from facetwork.llm.repeated_bytes import cut_repeated_bytes
from facetwork.llm.repeated_passages import cut_repeated_passages


def brute(docs, window, split):
    """Covered symbols of every document, in order of id then text."""
    seen, out = set(), []
    for _, text in docs:
        s = split(text or "")
        cut = [False] * len(s)
        for i in range(len(s) - window + 1):
            w = tuple(s[i:i + window])
            if w in seen:
                cut[i:i + window] = [True] * window
            seen.add(w)
        out.append((s, cut))
    return out


def _docs(seed):
    rng = random.Random(seed)
    passages = [[rng.choice("abcdefgh") * rng.randint(1, 3) + rng.choice("éx") for _ in range(rng.randint(15, 60))] for _ in range(6)]
    docs = []
    for i in range(60):
        words = []
        for _ in range(rng.randint(0, 5)):
            p = rng.choice(passages)
            a = rng.randint(0, 10)
            words += p[a:a + rng.randint(5, 60)] if rng.random() < 0.7 else [str(rng.random()) for _ in range(rng.randint(1, 30))]
        docs.append((i * 3, " ".join(words)))
    docs += [(200, None), (201, ""), (202, " \n"), (203, "ab " * 3000), (204, docs[5][1]), (204, docs[5][1])]
    return docs


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("chunk", [7, 10_000])
def test_cuts_equal_brute_force(spark, monkeypatch, seed, chunk):
    monkeypatch.setattr(repeats, "CHUNK_IDS", chunk)
    monkeypatch.setattr("facetwork.llm.repeated_passages._BUCKET_BYTES", 3000)
    monkeypatch.setattr("facetwork.llm.repeated_bytes._BUCKET_BYTES", 3000)
    docs = _docs(seed)
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, chunk string, id int").repartition(5)
    got = sorted((r.id, r.kept, r.n_words, r.n_removed) for r in cut_repeated_passages(df).collect())
    want = [(i, " ".join(w for w, c in zip(s, cut) if not c), len(s), sum(cut))
            for (i, _), (s, cut) in zip(docs, brute(docs, 20, lambda t: [w.decode() for w in t.encode().split()]))]
    assert got == sorted(want)
    got = sorted((r.id, bytes(r.kept), r.n_bytes, sum(s.length for s in r.removed)) for r in cut_repeated_bytes(df).collect())
    want = [(i, bytes(b for b, c in zip(s, cut) if not c), len(s), sum(cut))
            for (i, _), (s, cut) in zip(docs, brute(docs, 100, lambda t: t.encode()))]
    assert got == sorted(want)


def test_null_ids_come_last_and_empty_table(spark):
    text = " ".join(map(str, range(30)))
    df = spark.createDataFrame([(None, text), (5, text)], "doc_id long, text string")
    assert {r.id: r.n_removed for r in cut_repeated_passages(df).collect()} == {5: 0, None: 30}
    assert cut_repeated_passages(df.limit(0)).count() == cut_repeated_bytes(df.limit(0)).count() == 0


def test_covers_reach_every_distance():
    for period, cover in repeats.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_hashes_survive_packing():
    h = np.sort(np.random.default_rng(1).integers(0, 1 << 64, 1000, dtype=np.uint64))
    assert (repeats.unpack(repeats.pack(h)) == h).all() and len(repeats.unpack(repeats.pack(h[:0]))) == 0
