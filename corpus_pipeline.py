"""From raw documents to a training mixture, in five stages.

Every stage is a function (spark, docs, data_dir) over what the stage before it
kept.  `run` writes each result as Parquet below the shared working folder and
reads it back, so a lost executor or a failed stage never costs earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetwork.llm.decontamination import drop_leaks
from facetwork.llm.language_id import predict, train
from facetwork.llm.simhash_dedup import near_duplicate_groups
from facetwork.llm.source_mixing import mix_sources
from facetwork.llm.surrogates import replace_personal_data, surrogate_key
from facetwork.session import new_work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts in no language that the labelled documents teach; fill in missing languages."""
    judged = predict(docs, train(docs)).where("lang_accepted")
    return judged.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of smallest id of every group of near copies; those without an id stay."""
    copies = near_duplicate_groups(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return drop_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def replace_people(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data."""
    return replace_personal_data(docs, surrogate_key(spark)) \
        .withColumn("n_chars", F.when(F.col("n_replaced") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))) \
        .select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the documents out in blocks of flattened source weights."""
    return mix_sources(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", replace_people),
    ("source_mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the mixture."""
    docs, work = spark.read.parquet(f"{data_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
