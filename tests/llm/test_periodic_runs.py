import random

import numpy as np
import pytest

from facetwork.llm import periodic_runs as pr


def brute_runs(words):
    """Every period tried on every stretch."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(6, 4 * q):
                found.setdefault((start, end - start), q)
            # The next stretch of this period starts after the word that broke this one.
            start = max(start + 1, end - q + 1)
    return sorted((s, n, q) for (s, n), q in found.items())


def brute_rest(words):
    dropped = {i for s, n, q in brute_runs(words) for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def odd_texts():
    rng = random.Random(7)
    texts = [None, "", " \t\n", "one", "a " * 5, "a " * 6, "\x0ba a\x0ca a a\ra ", "A a a a a a", "ü x " * 9,
             "a b " * 500 + "c " + "a b " * 500, ("a " * 7 + "b ") * 6]
    for _ in range(150):
        alphabet = "abcdefgh"[:rng.randint(1, 8)]
        text = [rng.choice(alphabet) for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            at, q = rng.randrange(len(text) + 1), rng.randint(1, 9)
            copy = (text[at:at + q] or ["z"]) * rng.randint(2, 7)
            text[at:at] = copy[:len(copy) - rng.randint(0, 2)]
        texts.append(" ".join(text))
    # The Thue-Morse word has no long runs, yet fools simple hashes.
    return [*texts, " ".join("ab"[i.bit_count() % 2] for i in range(3000)), "x " * 4000]


def test_runs_and_what_is_left_equal_brute_force(spark):
    rows = [(i if i != 5 else None, t, i, "x") for i, t in enumerate(odd_texts())]
    rows += rows[:12]
    got = pr.periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, n_words int, runs string")).collect()
    want = []
    for i, text, *_ in rows:
        words = text.encode().split() if text else []
        words = [w.decode() for w in words]
        want.append((i, len(words), brute_runs(words), brute_rest(words)))
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(((r.doc_id, r.n_words, sorted(map(tuple, r.runs)), r.collapsed) for r in got), key=key) == sorted(want, key=key)


@pytest.mark.parametrize("size", [1, 100, 10**6])
def test_groups_of_documents_do_not_change_runs(monkeypatch, size):
    monkeypatch.setattr(pr, "GROUP_WORDS", size)
    texts = [t and t.encode() for t in odd_texts()]
    got = [r for g in pr._groups(texts) if g for r in pr._runs_and_rest(g)[1].to_pylist()]
    assert [[tuple(x.values()) for x in r] for r in got] == [brute_runs((t or b"").split()) for t in texts]


def test_a_symbol_is_made_of_every_repeated_pair():
    ids = np.array([1, 2, 1, 2, 3, 1, 2])
    places, pair = pr._chosen_pairs(ids, np.ones(6, bool))
    assert list(places) == [0, 2, 5] and len(set(pair)) == 1
