import random

import pytest
from xxhash import xxh64_intdigest

from facetwork.llm import simhash_dedup as sd
from facetwork.operators.components import connected_components


def brute_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hs = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hs) > len(hs))


def brute_components(nodes, linked):
    comp = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if comp[a] != comp[b] and linked(a, b):
                    low = min(comp[a], comp[b])
                    comp[a] = comp[b] = low
                    changed = True
    return comp


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one TWO", "Ä b c d É\x0bf g", "a b c " * 40000])
def test_fingerprint_equals_direct_count(text):
    assert sd.text_fingerprint(text.encode() if text is not None else None) == brute_fingerprint(text)


def _groups(spark, rows, schema="doc_id long, text string, fp string, id string", **kw):
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], schema)
    return {r.doc_id: (r.fingerprint, r.component_id) for r in sd.near_duplicate_groups(df, **kw).collect()}


def test_groups_equal_brute_force_with_odd_rows(spark):
    rng = random.Random(3)
    vocab = [f"w{i}" for i in range(30)]
    rows = [(0, None), (1, ""), (2, "one"), (3, "ONE")]
    for i in range(4, 60):
        base = rows[rng.randrange(len(rows))][1] if rng.random() < 0.6 else None
        words = base.split() if base else [rng.choice(vocab) for _ in range(rng.randint(5, 200))]
        words[rng.randrange(len(words))] = "edit" if words else ""
        rows.append((i, " ".join(words)))
    fps = {i: brute_fingerprint(t) for i, t in rows}
    want = brute_components(list(fps), lambda a, b: (fps[a] ^ fps[b]).bit_count() <= 2)
    got = _groups(spark, rows)
    assert got == {i: (f"{fps[i]:016x}", want[i]) for i in fps}


@pytest.mark.parametrize("radius", [1, 2, 3])
@pytest.mark.parametrize("crowd", [0, 10**9])
def test_links_join_all_fingerprints_within_the_radius(spark, monkeypatch, radius, crowd):
    monkeypatch.setattr(sd, "PAIRED_BUCKET", crowd)
    rng = random.Random(radius)
    fps = {rng.getrandbits(64) for _ in range(40)}
    for f in list(fps):
        for _ in range(3):
            for b in rng.sample(range(64), rng.randint(1, radius + 1)):
                f ^= 1 << b
            fps.add(f)
    fps = sorted(fps)
    signed = [(i, f - (1 << 64) if f >> 63 else f) for i, f in enumerate(fps)]
    links = sd.fingerprint_links(spark.createDataFrame(signed, "id long, fp long"), radius)
    got = {r.node: r.component for r in connected_components(links).collect()}
    want = brute_components(range(len(fps)), lambda a, b: (fps[a] ^ fps[b]).bit_count() <= radius)
    assert {i: got.get(i, i) for i in range(len(fps))} == want


def test_thresholds_add_up_and_skip_costly_partitions():
    assert sd.allocate_thresholds([[0, 9, 99, 999], [0, 1, 2, 3]], 2) == (3, [-1, 2])
    assert sd.allocate_thresholds([[0, 5, 99, 999], [0, 1, 200, 300], [0, 2, 300, 400]], 2) == (8, [0, 0, 0])


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 500), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == dict.fromkeys(range(201), 0)


def test_empty_table_and_repeated_rows(spark):
    assert _groups(spark, []) == {}
    df = spark.createDataFrame([(7, "a b"), (7, "a b"), (None, "a b")], "doc_id long, text string")
    got = sorted(map(tuple, sd.near_duplicate_groups(df).select("doc_id", "component_id").collect()), key=str)
    assert got == [(7, 7), (7, 7), (None, None)]
