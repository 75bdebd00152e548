import hashlib
import random

from pyspark.sql import functions as F

from facetwork.llm import term_fingerprints as tf


def test_fingerprint_equals_direct_vote_and_odd_rows(spark):
    texts = [None, "", " \n", "One two\x0bone", "é " + "long" * 9, "a " * 70000 + "b", "One two\x0bone"]
    df = spark.createDataFrame([(i if i else None, t, "x", 1) for i, t in enumerate(texts)],
                               "doc_id long, text string, fp string, place int")
    got = {r.doc_id: r for r in tf.term_fingerprints(df, ["doc_id"]).collect()}
    assert len(got) == len(texts)
    words = {w for t in texts if t for w in t.lower().split()}
    hashes = {r.w: r.h for r in spark.createDataFrame([(w,) for w in words], "w string")
              .select("w", F.xxhash64("w").alias("h")).collect()}
    for i, t in enumerate(texts):
        terms = {w for w in (t or "").lower().split()}
        total = sum(min(len(w), 12) for w in terms)
        want = sum(1 << b for b in range(64)
                   if 2 * sum(min(len(w), 12) for w in terms if hashes[w] >> b & 1) > total)
        row = got[i or None]
        assert row.fp & (1 << 64) - 1 == want
        assert row.n_chars == len(t or "") and row.text_sha256 == hashlib.sha256((t or "").encode()).hexdigest()
    assert got[3].fp == got[6].fp


def test_repeated_rows_stay_and_empty_table(spark):
    df = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "c")], "doc_id long, text string")
    assert tf.term_fingerprints(df, ["doc_id"]).count() == 3
    assert tf.term_fingerprints(df.limit(0), ["doc_id"]).count() == 0


def test_block_tables_find_everything_in_the_radius(spark):
    rng = random.Random(5)
    fps = [rng.getrandbits(64) for _ in range(60)]
    for f in fps[:40]:
        for b in rng.sample(range(64), rng.randint(1, 5)):
            f ^= 1 << b
        fps.append(f)
    df = spark.createDataFrame([(f - (1 << 64) if f >> 63 else f,) for f in fps], "fp long")
    for radius in (0, 1, 3):
        got = {(a & (1 << 64) - 1, b & (1 << 64) - 1) for a, b in tf.within_radius(df, df, radius).collect()}
        want = {(a, b) for a in fps for b in fps if (a ^ b).bit_count() <= radius}
        assert got == want
        near = {r.fp & (1 << 64) - 1 for r in tf.has_neighbour(df, radius).collect()}
        assert near == {a for a, b in want if a != b}


def test_rows_of_permuted_tables_are_not_broadcast(spark):
    df = spark.range(50).select(F.xxhash64("id").alias("fp"))
    for found in (tf.within_radius(df, df), tf.has_neighbour(df)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
