import os

import numpy as np
from pyspark.sql import functions as F

from facetwork.llm import language_id as li


def _models():
    texts = {"aa": "banana bandana abba anna", "bb": "kiki tiktik kit ikki"}
    counts = {x: np.unique(li.pack(li.letters(t)), return_counts=True) for x, t in texts.items()}
    return li.fit_models(counts)


def test_probabilities_of_next_characters_add_up():
    m = _models()
    letters = m.grams[0]
    for history in ("ban", "  k", "xyz", " an"):
        h = np.uint64(sum(ord(c) << 16 * (3 - i) for i, c in enumerate(history)))
        lp = li.log_probabilities(m, np.r_[h | letters, h | np.uint64(0x4E00)])
        assert np.allclose(np.exp(lp.astype(float)).sum(0), 1, atol=1e-4)


def test_letters_are_lower_cased_and_joined_by_single_spaces():
    read = lambda t: "".join(map(chr, li.letters(t).astype(int)))
    assert read("A1, b!!\nÉ") == " a b é" and read("12 .") == "" and read("") == "" and len(li.letters("𐐀")) == 2


def test_long_texts_are_scored_whole():
    m = _models()
    n, loss = li.text_losses(m, ["banana " * 100_000, None, "kit", "", "banana " * 100_000 + "kiki " * 300_000])
    best, score, _ = li.judge(m, n, loss)
    assert [m.langs[b] for b in best[[0, 2, 4]]] == ["aa", "bb", "bb"] and n[1] == n[3] == 0
    assert np.isclose(loss[0, 0], -li.log_probabilities(m, li.pack(li.letters("banana " * 100_000)))[:, 0].sum(dtype=float))


def test_odd_rows_and_extra_columns(spark):
    texts = {"kiki tiktik kit": "bb", "banana bandana": "aa", None: "und", "": "und", "12 !": "und"}
    df = spark.createDataFrame([(None, t, x if x != "und" else "aa", "x") for t, x in texts.items()] * 30,
                               "doc_id long, text string, lang string, lang_pred string")
    m = li.train(df)
    rows = li.predict(df, m).collect()
    assert len(rows) == 150 and all(r.lang_pred == texts[r.text] for r in rows)
    assert li.train(df.limit(0)) is None and li.predict(df.limit(0), m).count() == 0
    assert {r.lang_pred for r in li.predict(df, None).collect()} == {"und"}


def test_held_out_accuracy_and_rejection(spark, sf001):
    rows = li.predicted_languages(spark, sf001).join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r.lang_pred == r.lang for r in rows) / len(rows) > 0.97
    assert sum(r.accepted for r in rows) / len(rows) > 0.99
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    noise = spark.createDataFrame([("zqxjv wkzzq xxqj vvkz qqqq jjxz " * 20,)], "text string")  # made-up letter soup
    assert not li.predict(noise, li.train(docs)).first().lang_accepted
