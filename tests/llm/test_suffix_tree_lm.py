import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from facetwork.llm import suffix_tree_lm as lm


def _cut(text):
    return [*("".join(c.lower() if c.isascii() else c for c in text or "")).encode().split(), None]


def _grams(texts, depth):
    n = Counter()
    for t in texts:
        w = _cut(t)
        n[()] += len(w)
        n.update(tuple(w[i:i + k]) for k in range(1, depth + 2) for i in range(len(w) - k + 1))
    return n


def _states(texts, n, depth, least_gain):
    """Contexts that are states, with the share they leave to shorter ones, by walking all training texts."""
    won, again, new = defaultdict(float), Counter(), Counter()
    for t in texts:
        w = _cut(t)
        for i in range(len(w)):
            for d in range(1, min(i, depth) + 1):
                c = tuple(w[i - d:i])
                both = c + (w[i],)
                if n[both] > 1:
                    won[c] += math.log((n[both] - 1) / (n[c] - 1) * (n[c[1:]] - 1) / (n[both[1:]] - 1))
                    again[c] += 1
                else:
                    new[c] += 1
    out = {}
    for c in {*again, *new}:
        share = (new[c] + 0.5) / (again[c] + new[c] + 1)
        if won[c] + again[c] * math.log(1 - share) + new[c] * math.log(share) > least_gain:
            out[c] = math.ceil(255 * share) / 255
    return out


def _probability(n, states, before, word):
    """Under the longest state that ends the words before, by recursion to the next shorter one."""
    for d in range(len(before), 0, -1):
        c = tuple(before[-d:])
        if c in states:
            return (1 - states[c]) * n[c + (word,)] / n[c] + states[c] * _probability(n, states, before[len(before) - d + 1:], word)
    unseen = max(sum(v == 1 for g, v in n.items() if len(g) == 1), 1)
    return (n[(word,)] or unseen) / (n[()] + unseen)


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_scores_equal_those_of_a_tree_built_by_hand(spark, monkeypatch, depth):
    monkeypatch.setattr(lm, "_BUCKET_BYTES", 900)
    monkeypatch.setattr(lm, "_CHUNK_BYTES", 700)
    lines = ["the cat sat on the mat", "The dog sat on a log", "le chat est sur le lit", "le chien est sur le lit", "one two three four five six"]
    texts = [(f"{lines[i % 5]} {lines[i * i % 5]} w{i % 7}", i % 4 == 0) for i in range(60)]
    texts += [("A b\x0bc", False), ("a B é", False), (None, False), ("", True), ("a zz É", True), ("a " * 300, True), ("b", None), ("A b\x0bc", False)]
    rows = [(i * 700 if i else None, t, h, "x") for i, (t, h) in enumerate(texts)]
    got = {r.doc_id: r for r in lm.score_texts(
        spark.createDataFrame(rows, "doc_id long, text string, held_out boolean, score string"), depth=depth).collect()}
    learnt = [t for t, h in texts if h is False]
    n = _grams(learnt, depth)
    states = _states(learnt, n, depth, 2.0)
    assert {len(c) for c in states} == set(range(1, depth + 1))
    v = sum(len(g) == 1 for g in n)
    assert len(got) == len(rows)
    for i, t, h, _ in rows:
        r, w = got[i], _cut(t)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (h is not False, len(w), sum((x,) in n for x in w), n[()])
        assert math.isclose(r.base_score, sum(math.log10((n[(x,)] + 0.1) / (n[()] + 0.1 * (v + 1))) for x in w), rel_tol=1e-9)
        want = sum(math.log10(_probability(n, states, w[max(0, k - depth):k], x)) for k, x in enumerate(w))
        assert math.isclose(r.score, want, rel_tol=1e-9)


def test_sequences_taken_for_others_leave_scores_finite(spark, sf001, monkeypatch):
    monkeypatch.setattr(lm, "_SEQUENCE_BITS", 16)
    scores = [r.score for r in lm.scored_documents(spark, sf001).select("score").collect()]
    assert all(math.isfinite(x) and x <= 0 for x in scores)


def test_empty_table_and_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "a b", True)], "doc_id long, text string, held_out boolean")
    assert lm.score_texts(df.limit(0)).count() == 0
    assert lm.score_texts(df).first().n_known == 0


def test_repeated_rows_and_null_ids_stay(spark):
    df = spark.createDataFrame([(None, "a b", False)] * 3 + [(1, "a b", False)] * 2, "doc_id long, text string, held_out boolean")
    assert lm.score_texts(df).groupBy("doc_id").count().orderBy("doc_id").collect() == [(None, 3), (1, 2)]


def test_predicts_held_out_texts_better_than_word_counts(spark, sf001):
    r = lm.scored_documents(spark, sf001).where("held_out").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    print(r)
    assert r[0] > r[1] + 0.05 * r[2]
