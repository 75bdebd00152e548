"""SimHash fingerprints of documents from weighted terms, and a radius search over them.

Everything is built-in Spark expressions.  Votes are counted two bits at a
time: a hash is shifted and masked so that two of its bits land in the two
halves of a long, and 32 sums then hold all 64 counts.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
_LANES = 1 | 1 << 32
# A term votes with its length, up to this: short words are the common ones.
MAX_TERM_WEIGHT = 12


def term_fingerprints(docs: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """One row per document: its keys, n_chars, text_sha256 and fingerprint `fp` (a long).

    Terms are the distinct lower-cased words of the whole text.  Each votes on
    every bit with its weight, for where its hash has a one and against where
    it has a zero.  Equal texts have equal fingerprints; null, empty and blank
    texts have fingerprint zero, n_chars counts code points.  Null keys are
    kept, repeated rows stay repeated, other columns are ignored, and an empty
    table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    terms = F.array_distinct(F.split(F.lower(text), r"[ \t-\r]+"))
    rows = docs.select(*keys, F.length(text).cast("long").alias("n_chars"), F.sha2(text, 256).alias("text_sha256"),
                       terms.alias("terms")) \
        .select(*keys, "n_chars", "text_sha256", F.posexplode("terms").alias("place", "term"))
    weight = F.least(F.length("term"), F.lit(MAX_TERM_WEIGHT)).cast("long")
    h = F.xxhash64("term")
    votes = [F.sum(F.shiftrightunsigned(h, k).bitwiseAND(F.lit(_LANES)) * weight).alias(f"v{k}") for k in range(32)]
    counted = rows.groupBy(*keys, "n_chars", "text_sha256").agg(
        F.sum(weight).alias("total"), F.count_if(F.col("place") == 0).alias("copies"), *votes)

    def bit(k: int) -> Column:
        ones = F.shiftrightunsigned(F.col(f"v{k % 32}"), 32) if k >= 32 else F.col(f"v{k}").bitwiseAND(0xFFFFFFFF)
        return F.when(2 * ones > F.col("total"), F.lit(1 << k if k < 63 else -(1 << 63))).otherwise(F.lit(0))

    fp = bit(0)
    for k in range(1, BITS):
        fp = fp.bitwiseOR(bit(k))
    return counted.select(*keys, "n_chars", "text_sha256", fp.cast("long").alias("fp"), "copies") \
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("copy", "copies")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, from 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def block_tables(radius: int) -> list[int]:
    """Masks of the permuted tables: every choice of blocks that can be free of differences.

    The bits are cut into twice as many blocks as may differ.  Two fingerprints
    within the radius agree on at least half of the blocks, so they meet in the
    table whose key those blocks are.
    """
    blocks = max(2, 2 * radius)
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    keys = [sum(c) for c in combinations(masks, blocks - radius)]
    return [m - (1 << BITS) if m >> 63 else m for m in keys]


def _tables(fp: str, radius: int) -> Column:
    """One row per permuted table.

    Spark's size estimates leave out that this multiplies rows, and it would
    broadcast the result as if it were small.  So joins of these rows ask for a
    merge join.
    """
    return F.inline(F.array(*[F.struct(F.lit(i).alias("part"), F.col(fp).bitwiseAND(F.lit(m)).alias("key"))
                              for i, m in enumerate(block_tables(radius))]))


def within_radius(queries: DataFrame, index: DataFrame, radius: int = 3) -> DataFrame:
    """Distinct (fp, found) pairs: every indexed fingerprint within `radius` bits of a queried one.

    Both tables need a column `fp`; repeated and null fingerprints add nothing.
    """
    q = queries.select("fp").distinct().select("fp", _tables("fp", radius))
    x = index.select(F.col("fp").alias("found")).distinct().select("found", _tables("found", radius))
    return q.join(x.hint("merge"), ["part", "key"]).where(F.bit_count(F.col("fp").bitwiseXOR(F.col("found"))) <= radius) \
        .select("fp", "found").distinct()


def has_neighbour(fps: DataFrame, radius: int = 3) -> DataFrame:
    """The distinct fingerprints that have another one within `radius` bits.

    Looks for a first neighbour only, so large groups do not turn into pairs.
    """
    q = fps.select("fp").distinct()
    tables = q.select("fp", _tables("fp", radius))
    other = tables.select(F.col("fp").alias("found"), F.col("part").alias("part2"), F.col("key").alias("key2"))
    near = (F.col("part") == F.col("part2")) & (F.col("key") == F.col("key2")) & (F.col("fp") != F.col("found")) \
        & (F.bit_count(F.col("fp").bitwiseXOR(F.col("found"))) <= radius)
    return tables.join(other.hint("merge"), near, "left_semi").select("fp").distinct()
