import random
from itertools import combinations

from facetwork.llm import decontamination as dc

WORDS = [f"w{i}" for i in range(5000)]


def _case():
    rng = random.Random(1)
    items = [(i, [rng.choice(WORDS) for _ in range(rng.randint(12, 50))]) for i in range(20)]
    docs, want = [], set()
    for d in range(120):
        words = [rng.choice(WORDS) for _ in range(rng.randint(0, 300))]
        if d % 3 == 0:
            i, item = items[rng.randrange(20)]
            copy = list(item)
            for k in range(5, len(copy), 12) if d % 2 else ():
                copy[k] = "changed"
            at = rng.randint(0, len(words))
            words[at:at] = copy
            want.add((d, i))
        elif d % 3 == 1:
            words += items[d % 20][1][:7]
        docs.append((d, " ".join(words).capitalize() + "!", "x", "y"))
    return docs, [(i, ", ".join(t)) for i, t in items], want


def test_finds_exact_and_edited_passages_and_nothing_else(spark):
    docs, items, want = _case()
    docs += [(None, None, "x", "y"), (900, "", "x", "y"), (901, docs[0][1], "x", "y"), (None, docs[0][1], "x", "y"), docs[0]]
    df = spark.createDataFrame(docs, "doc_id long, text string, hash string, item_id string")
    bench = spark.createDataFrame([*items, (None, None), (77, "short item"), items[0]], "item_id long, text string")
    got = [(r.id, r.item_id) for r in dc.find_leaks(df, bench).collect()]
    first = next(i for d, i in want if d == 0)
    assert len(got) == len(set(got)) and set(got) == want | {(901, first), (None, first)}
    kept = dc.drop_leaks(df, bench)
    assert kept.columns == df.columns
    assert kept.count() == len(docs) - len(want) - 3


def test_short_items_with_changed_words_and_whole_copies(spark):
    item = WORDS[:15]
    edited = [f"x{i}" if i in (5, 10) else w for i, w in enumerate(item)]
    docs = [(pad, " ".join(["pad"] * pad + edited + WORDS[50:60])) for pad in range(4)]
    docs += [(10 + pad, " ".join(["pad"] * 4 * pad + WORDS[100:109])) for pad in range(3)]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(WORDS[100:109]))], "item_id long, text string")
    got = {tuple(r)[:1] + tuple(r)[2:] for r in dc.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()}
    assert got == {(pad, 1, 13, 15) for pad in range(4)} | {(10 + pad, 2, 9, 9) for pad in range(3)}


def test_every_placement_of_changed_words_is_found(spark):
    docs, items = [], []
    for size in (6, 7, 8, 12, 15):
        item = [f"s{size}w{i}" for i in range(size)]
        items.append((size, " ".join(item)))
        for changed in combinations(range(size), size // 5 if size > 7 else 0):
            words = ["x" if i in changed else w for i, w in enumerate(item)]
            docs.append((size * 1000 + len(docs), " ".join(["pad"] * (len(docs) % 4) + words + ["pad"])))
    found = dc.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.id, r.item_id) for r in found.collect()} == {(d, next(s for s, _ in items if f"s{s}w" in t)) for d, t in docs}


def test_longest_overlap_equals_trying_all_stretches(spark):
    rng, rows = random.Random(3), []
    for i in range(400):
        item = [f"a{k}" for k in range(rng.randint(1, 30))]
        rows.append((i, [w if rng.random() < rng.choice([0.5, 0.8]) else "b" for w in item], item, 0))
    df = spark.createDataFrame(rows, "id long, doc array<string>, item array<string>, shift int")
    for r in df.select("doc", "item", dc._longest_overlap("doc", "item", "shift").alias("o")).collect():
        equal = [x == y for x, y in zip(r.doc, r.item)]
        tried = [(sum(equal[a:b]), a - b) for a in range(len(equal)) for b in range(a + 1, len(equal) + 1)
                 if 5 * sum(equal[a:b]) >= 4 * (b - a)]
        same, length = max(tried, default=(0, 0))
        assert r.o.same == same and (not same or r.o.length == -length)


def test_shuffled_joins_give_the_same(spark, monkeypatch):
    docs, items, want = _case()
    monkeypatch.setattr(dc, "BROADCAST_ROWS", -1)
    df = spark.createDataFrame(docs, "doc_id long, text string, hash string, item_id string")
    assert {(r.id, r.item_id) for r in dc.find_leaks(df, spark.createDataFrame(items, "item_id long, text string")).collect()} == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j k")], "doc_id long, text string")
    bench = docs.withColumnRenamed("doc_id", "item_id")
    assert dc.find_leaks(docs.limit(0), bench).count() == dc.find_leaks(docs, bench.limit(0)).count() == 0
    assert dc.find_leaks(docs, bench).count() == 1
