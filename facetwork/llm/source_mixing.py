"""Mix sources to target weights within a token budget.

Source shares are raised to a power between 0 (all equal) and 1 (as found).
The power is bisected to reach a target entropy, and raised again where small
sources would be repeated too often.  Each source is then laid out as shuffled
passes over its documents and cut into blocks that hold its quota, so every
block of the mixture has the target weights.  Everything is built-in Spark
expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# One job tries all points that the next halvings could reach.
_HALVINGS, _JOBS = 7, 4
# Quotas are floating-point; this much over one is still within it.
_ROUNDING = 1e-9
# Documents per slice when running totals are formed.
_SLICE_DOCS = 2000
# Largest number of sources that are broadcast; more are joined by shuffling.
BROADCAST_SOURCES = 50_000


def token_count(text: Column) -> Column:
    """Words of a text and one end mark."""
    bare = F.btrim(F.coalesce(text.cast("string"), F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return (F.when(bare == "", 0).otherwise(F.size(F.split(bare, r"[ \t-\r]+"))) + 1).cast("long")


def _bisect(sources: DataFrame, budget: float, holds: Callable[[float, float], bool]) -> tuple[float, float]:
    """Bracket the exponent up to which holds(evenness, repeats) is true; both fall as it rises."""
    low, high = 0.0, 1.0
    for _ in range(_JOBS):
        points = [low + (high - low) * k / (1 << _HALVINGS) for k in range(1, (1 << _HALVINGS) + 1)]
        power = F.pow("share", "a")
        rows = sources.select("share", F.explode(F.array(*map(F.lit, points))).alias("a")).groupBy("a").agg(
            F.sum(power).alias("z"), F.sum(power * F.log("share")).alias("s"), F.count("*").alias("n"),
            F.max(power / F.col("share")).alias("most")).select(
            "a", F.when(F.col("n") < 2, 1.0).otherwise((F.log("z") - F.col("a") * F.col("s") / F.col("z")) / F.log("n")),
            F.lit(budget) * F.col("most") / F.col("z")).orderBy("a").collect()
        met = [a for a, evenness, repeats in rows if holds(evenness, repeats)]
        step = (high - low) / (1 << _HALVINGS)
        low = max(met, default=low)
        high = min(high, low + step)
    return low, high


def choose_exponent(sources: DataFrame, budget: float, evenness: float, max_repeats: float) -> float:
    """Largest exponent that reaches the entropy, unless a larger one is needed to keep to the repetition limit.

    `sources` has a positive `share` per row.  `evenness` is the target entropy
    as a part of the largest possible one, `budget` the token budget as a
    multiple of all tokens, `max_repeats` how often a source may be passed over.
    """
    return max(_bisect(sources, budget, lambda e, r: e >= evenness)[0],
               _bisect(sources, budget, lambda e, r: r > max_repeats)[1])


def _order(e: str = "_pass") -> Column:
    """Place of a document in a pass over its source: a fresh permutation each time."""
    return F.shiftrightunsigned(F.xxhash64("_key", F.col(e)), 1)


def plan_mixture(docs: DataFrame, source_col: str = "source", text_col: str = "text", budget: float = 1.0,
                 evenness: float = 0.985, max_repeats: float = 4.0, blocks: int = 16) -> DataFrame:
    """Per source: tokens, share, weight, passes, and where each block starts in its passes."""
    sized = docs.select(F.col(source_col).alias("source"), _document_key(docs), token_count(F.col(text_col)).alias("size")).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("tokens"), F.count("*").alias("docs"))
    everything = F.broadcast(totals.agg(F.sum("tokens").alias("all")))
    sources = totals.crossJoin(everything).withColumn("share", F.col("tokens") / F.col("all")).checkpoint()
    if sources.isEmpty():
        return sources.select("source", "tokens", "share", F.lit(0.0).alias("weight"), F.lit(0).alias("passes"),
                              F.array().cast("array<struct<_pass:int,_place:bigint,block:int>>").alias("starts"))
    exponent = choose_exponent(sources, budget, evenness, max_repeats)
    power = F.pow("share", F.lit(exponent))
    weighted = sources.crossJoin(F.broadcast(sources.agg(F.sum(power).alias("z")))) \
        .withColumn("weight", power / F.col("z")).withColumn("quota", F.col("weight") * F.col("all") * budget) \
        .withColumn("passes", F.ceil(F.col("quota") / F.col("tokens") - _ROUNDING).cast("int")).checkpoint()

    known = _small(weighted.select(F.col("source").alias("_source"), "tokens", "docs", "quota", "passes"))
    laid = sized.join(known, F.col("source").eqNullSafe(F.col("_source"))) \
        .withColumn("_pass", F.explode(F.sequence(F.lit(0), F.col("passes") - 1))).withColumn("_place", _order()) \
        .withColumn("slice", F.floor(F.col("_place") / 2.0 ** 63 * F.ceil(F.col("docs") / _SLICE_DOCS)))
    of_slice = ["source", "_pass", "slice"]
    slices = laid.groupBy(*of_slice).agg(F.sum("size").alias("in_slice")).withColumn(
        "before", F.sum("in_slice").over(Window.partitionBy("source", "_pass").orderBy("slice")) - F.col("in_slice"))
    slices = slices.select(*[F.col(c).alias(f"{c}_") for c in of_slice], "before")
    within = Window.partitionBy(*of_slice).orderBy("_place").rangeBetween(Window.unboundedPreceding, 0)
    through = F.col("_pass") * F.col("tokens") + F.col("before") + F.col("in_place")
    starts = laid.withColumn("in_place", F.sum("size").over(within)) \
        .join(slices, F.col("source").eqNullSafe(F.col("source_")) & (F.col("_pass") == F.col("_pass_")) & (F.col("slice") == F.col("slice_"))) \
        .withColumn("block", F.least(F.ceil(through * blocks / F.col("quota") - _ROUNDING), F.lit(blocks + 1)).cast("int")) \
        .groupBy("source", "block").agg(F.min(F.struct("_pass", "_place")).alias("at")) \
        .groupBy("source").agg(F.array_sort(F.collect_list(F.struct("at._pass", "at._place", "block"))).alias("starts"))
    return weighted.join(starts.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))) \
        .select("source", "tokens", "share", "weight", "passes", "starts").checkpoint()


def _document_key(docs: DataFrame) -> Column:
    """A hash of all columns, so that only equal rows share a place; maps are hashed as JSON."""
    columns = [(F.col(f"`{f.name}`"), "map<" in f.dataType.simpleString()) for f in docs.schema.fields]
    return F.xxhash64(*[F.to_json(F.struct(c)) if has_map else c for c, has_map in columns]).alias("_key")


def _small(sources: DataFrame) -> DataFrame:
    return F.broadcast(sources) if sources.count() <= BROADCAST_SOURCES else sources


def mix_sources(docs: DataFrame, source_col: str = "source", text_col: str = "text", budget: float = 1.0,
                evenness: float = 0.985, max_repeats: float = 4.0, blocks: int = 16) -> DataFrame:
    """The mixture: every document as often as its source's quota asks, with its block and place.

    Adds mix_pass (from 0), mix_block (from 1) and mix_place (order within the
    block, shuffled over all sources), replacing columns of those names.  No
    source exceeds its share of the budget, which is a multiple of all tokens;
    it can fall short by less than a document.  A null source is a source of
    its own, null and empty texts count one token, equal rows share a place
    and are taken or left together, and an empty table gives an empty result.
    """
    docs = docs.drop("mix_pass", "mix_block", "mix_place")
    plan = plan_mixture(docs, source_col, text_col, budget, evenness, max_repeats, blocks)
    plan = _small(plan.select(F.col("source").alias("_source"), F.col("passes").alias("_passes"), F.col("starts").alias("_starts")))
    here = F.struct("_pass", "_place")
    started = F.filter("_starts", lambda s: F.struct(s["_pass"].alias("_pass"), s["_place"].alias("_place")) <= here)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(source_col).alias("source"), _document_key(docs))
    return rows.join(plan, F.col("source").eqNullSafe(F.col("_source"))) \
        .withColumn("_pass", F.explode(F.sequence(F.lit(0), F.col("_passes") - 1))).withColumn("_place", _order()) \
        .withColumn("_block", F.element_at(started, -1)["block"]).where(F.col("_block") <= blocks) \
        .select("row.*", F.col("_pass").alias("mix_pass"), F.col("_block").alias("mix_block"),
                F.xxhash64("_place", "_block").alias("mix_place"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents make up a mixture of flattened source weights as large as the corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "source", token_count(F.col("text")).alias("n_tokens"),
                                    "mix_pass", "mix_block", "mix_place")
