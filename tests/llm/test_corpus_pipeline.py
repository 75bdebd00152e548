import os
import sys

from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline as cp


def test_every_stage_takes_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, n = docs.columns, docs.count()
    sizes = {}
    for name, stage in cp.STAGES:
        before = docs
        docs = stage(spark, docs, sf001).checkpoint()
        sizes[name] = docs.count()
        if name != "source_mixing":
            assert docs.columns == columns
        if name == "personal_data":
            changed = docs.join(before.select("doc_id", F.col("text").alias("old")), "doc_id").where("text != old").count()
            assert 0 < changed < 0.3 * n and docs.where(F.length("text") != F.col("n_chars")).count() == 0
    assert sizes["language_id"] >= 0.99 * n
    assert 0.6 * n < sizes["near_dedup"] < sizes["language_id"]
    assert 0.9 * sizes["near_dedup"] < sizes["decontamination"] < sizes["near_dedup"]
    assert sizes["personal_data"] == sizes["decontamination"]
    assert docs.where("mix_block is null").count() == 0


def test_odd_documents_run_through(spark, data_root):
    assert cp.run(spark, os.path.join(data_root, "odd")).count() > 0
