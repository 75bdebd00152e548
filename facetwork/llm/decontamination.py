"""Find benchmark passages in training text, tolerating substituted words.

Fixed masks pick five words out of a short window and ignore the others.  Items
and documents are hashed at every position, so a passage that agrees in four
fifths of its words always meets in a hash; the words around each hit are then
compared one by one.  Everything is built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words that count (1) and words that may differ (0).  Wherever a fifth of 8 to 15 words differs, one mask finds five equal
# ones; a longer stretch has a part of that length that agrees as well as the whole.
MASKS = ("111101", "1100111", "11010011")
# Largest number of rows that are broadcast; larger tables are joined by shuffling.
BROADCAST_ROWS = 1_000_000


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _windows(words: str) -> Column:
    """(mask, hash, at) of every mask at every position."""
    def of_mask(k: int, mask: str) -> Column:
        last = F.size(words) - len(mask)
        places = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.struct(F.lit(k).alias("mask"), F.xxhash64(
            *[F.get(words, i + j) for j, bit in enumerate(mask) if bit == "1"]).alias("hash"), i.alias("at")))
    return F.concat(*[of_mask(k, mask) for k, mask in enumerate(MASKS)])


def _small(df: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast if it has few rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _longest_overlap(doc: str, item: str, shift: str) -> Column:
    """Matching words and length of the longest stretch that agrees in four fifths of its words.

    The item is laid over the document at `shift`.  A stretch lies between two
    of its gaps: the words that differ, and both ends of the item.  With gap k at
    word d, the stretch from gap a to gap b agrees well enough if d - 5 k is at b
    at least what it is at a, less 4.  So gaps are sorted by that level, and each
    is paired with the best start among those before it.
    """
    size = F.size(item)
    differ = F.filter(F.sequence(F.lit(0), size - 1), lambda i: ~F.coalesce(F.get(item, i) == F.get(doc, i + F.col(shift)), F.lit(False)))
    gaps = F.concat(F.array(F.lit(-1)), differ, F.array(size))

    # The difference of two such codes has the matching words in its upper half, and less the length in its lower one.
    def mark(is_end: int) -> Column:
        return F.transform(gaps, lambda d, k: F.struct((d - 5 * k - 4 * (1 - is_end)).alias("level"), F.lit(is_end).alias("is_end"),
                                                       ((d - k).cast("long") * (1 << 32) - d).alias("code")))

    def step(acc: Column, x: Column) -> Column:
        end = x["is_end"] == 1
        return F.struct(F.when(end, acc["start"]).otherwise(F.least(acc["start"], x["code"])).alias("start"),
                        F.when(end, F.greatest(acc["best"], x["code"] - acc["start"])).otherwise(acc["best"]).alias("best"))

    def result(acc: Column) -> Column:
        same = F.shiftright(acc["best"] + (1 << 31), 32)
        return F.struct(same.cast("int").alias("same"), (same * (1 << 32) - acc["best"] - 1).cast("int").alias("length"))

    none = F.struct(F.lit(1 << 62).alias("start"), F.lit(0).cast("long").alias("best"))
    return F.aggregate(F.array_sort(F.concat(mark(0), mark(1))), none, step, result)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text", min_words: int = 10) -> DataFrame:
    """(id, text_key, item_id, matched_words, overlap_words): benchmark items found in documents.

    An overlap counts if at least `min_words` words match at the same places
    and four fifths of its words do; of items too short for that, four fifths
    of the item have to match.  All such overlaps of eight words or more are
    found.  Items of six or seven words are found as whole copies, shorter ones
    never: phrases that short turn up by themselves.  Null texts count as
    empty; null ids are kept; documents equal in id and text are reported once
    per item; other columns are ignored; empty tables give an empty result.
    `text_key` is a hash of the text that tells repeated ids apart.
    """
    items = benchmark.select(F.col(item_id_col).alias("item_id"), _words(F.col(item_text_col)).alias("item")).distinct() \
        .withColumn("item_key", F.xxhash64("item_id", "item")).checkpoint()
    seeds = items.select("item_key", F.inline(_windows("item"))).withColumnRenamed("at", "item_at").checkpoint()
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col).cast("string")).alias("text_key"),
                        _words(F.col(text_col)).alias("words"))
    hits = texts.select("text_key", F.inline(_windows("words"))).join(_small(seeds), ["mask", "hash"]) \
        .select("text_key", "item_key", (F.col("at") - F.col("item_at")).alias("shift")).distinct().checkpoint()
    found = texts.join(_small(hits), "text_key").join(_small(items), "item_key") \
        .select("id", "text_key", "item_id", F.least(F.lit(min_words), F.when(F.size("item") < 8, F.size("item")).otherwise(F.ceil(F.size("item") * 4 / 5))).alias("needed"),
                _longest_overlap("words", "item", "shift").alias("o"))
    return found.where("o.same >= needed").groupBy("id", "text_key", "item_id").agg(
        F.max(F.struct("o.same", "o.length")).alias("o")) \
        .select("id", "text_key", "item_id", F.col("o.same").alias("matched_words"), F.col("o.length").alias("overlap_words"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents, all columns and repeats kept, without those that find_leaks reports."""
    leaks = find_leaks(docs, benchmark, id_col, text_col, **options).select(
        F.col("id").alias("_leak_id"), F.col("text_key").alias("_leak_key")).distinct().checkpoint()
    same = docs[id_col].eqNullSafe(F.col("_leak_id")) & (F.xxhash64(docs[text_col].cast("string")) == F.col("_leak_key"))
    return docs.join(_small(leaks), same, "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents, one row per document and item."""
    leaks = find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return leaks.select(F.col("id").alias("doc_id"), "item_id", "matched_words", "overlap_words")
