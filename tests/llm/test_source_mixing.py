import math
import random
from collections import defaultdict

from facetwork.llm import source_mixing as sm


def _docs(spark, sizes):
    rng = random.Random(2)
    rows = [(i, s, " ".join(["w"] * rng.randint(1, 9)), 1) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, mix_pass int")


def test_exponent_meets_entropy_and_repetition_limit(spark):
    shares = [0.7, 0.2, 0.09, 0.01]
    df = spark.createDataFrame([(s,) for s in shares], "share double")

    def state(a):
        w = [s ** a for s in shares]
        w = [x / sum(w) for x in w]
        return -sum(x * math.log(x) for x in w) / math.log(4), max(x / s for x, s in zip(w, shares))

    even = sm.choose_exponent(df, 1.0, 0.9, 1e9)
    assert abs(state(even)[0] - 0.9) < 1e-6
    limited = sm.choose_exponent(df, 1.0, 0.9, 3.0)
    assert limited > even and abs(state(limited)[1] - 3.0) < 1e-4
    assert sm.choose_exponent(df, 1.0, 0.0, 1e9) > 1 - 1e-6


def test_blocks_hold_the_target_weights(spark):
    docs = _docs(spark, {"big": 6000, "mid": 900, None: 300})
    plan = {r.source: r for r in sm.plan_mixture(docs, blocks=4).collect()}
    rows = sm.mix_sources(docs, blocks=4).collect()
    total = sum(r.tokens for r in plan.values())
    got, seen = defaultdict(int), set()
    for r in rows:
        got[r.source, r.mix_block] += len(r.text.split()) + 1
        seen.add((r.doc_id, r.mix_pass))
    assert len(seen) == len(rows)
    for source, p in plan.items():
        quota = p.weight * total
        assert quota - 10 <= sum(got[source, b] for b in range(1, 5)) <= quota
        assert all(abs(got[source, b] - quota / 4) <= 10 for b in range(1, 5))
        passes = [sum(r.source == source and r.mix_pass == k for r in rows) for k in range(p.passes)]
        assert all(n == sum(1 for d in rows if d.source == source and d.mix_pass == 0) for n in passes[:-1])


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, None, None, 1), (1, "a", "", 1), (1, "a", "", 1), (2, "a", "x " * 50000, 1)],
                               "doc_id long, source string, text string, mix_pass int")
    assert sm.mix_sources(df).columns == ["doc_id", "source", "text", "mix_pass", "mix_block", "mix_place"]
    assert sm.mix_sources(df, evenness=0.0, blocks=1).count() == 4
    assert sm.mix_sources(df.limit(0)).count() == 0


def test_columns_of_any_name_and_type_are_kept(spark):
    rows = [(i, "a", f"word {i}", i, f"p{i}", {"k": i}, [i]) for i in range(9)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, _key long, _pass string, extra map<string,int>, row array<int>")
    got = sm.mix_sources(df, blocks=1).where("mix_pass = 0").collect()
    assert got and all(tuple(r)[:7] == rows[r.doc_id] for r in got)
