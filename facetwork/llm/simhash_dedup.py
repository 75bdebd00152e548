"""Near-duplicate groups by SimHash, searched with a generalised pigeonhole.

Every text gets a 64-bit fingerprint of its word shingles.  The 64 bits are
grouped into partitions of correlated bits; each partition gets its own
threshold, chosen by dynamic programming over estimated candidate counts, so
that two fingerprints within the radius must agree within the threshold of at
least one partition.  Those keys are probed, candidates verified, and verified
links joined into groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from facetwork.operators.components import connected_components

SHINGLE_SEED = 42
BITS = 64
# A key shared by more fingerprints than this is searched through midpoints
# instead of pairs; both ways are exact.
PAIRED_BUCKET = 128


def text_fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """Majority bits of the XXH64 hashes of a text's word shingles, unsigned; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 15):
        block = hashes[i:i + (1 << 15)]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(id, fp): the fingerprint of every text as a long (bits kept, sign free)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = np.array([text_fingerprint(t, shingle_words) for t in b.column(1).cast(pa.binary()).to_pylist()], "u8")
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fps.view("i8"))], ["id", "fp"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(run, "id long, fp long")


def bit_statistics(fps: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have both bit i and bit j set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, both = 0, np.zeros((BITS, BITS))
        for b in batches:
            fp = b.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            x = np.unpackbits(fp.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            n, both = n + len(fp), both + x.T @ x
        if n:
            k = np.arange(BITS * BITS + 1)
            yield pa.RecordBatch.from_arrays([pa.array(k), pa.array(np.r_[both.ravel(), n].astype("i8"))], ["k", "n"])

    got = dict(fps.select("fp").mapInArrow(run, "k long, n long").groupBy("k").agg(F.sum("n")).collect())
    if not got:
        return 0, np.zeros((BITS, BITS))
    return got[BITS * BITS], np.array([got[k] for k in range(BITS * BITS)], float).reshape(BITS, BITS)


def correlated_partitions(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into equal partitions, each grown around a bit by strongest correlation."""
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    corr = np.abs((both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread))
    free, out = set(range(BITS)), []
    for i in range(parts):
        size = (BITS - sum(map(len, out))) // (parts - i)
        group = [min(free, key=lambda b: (abs(p[b] - 0.5), b))]
        free -= set(group)
        while len(group) < size:
            best = max(free, key=lambda b: (corr[b, group].mean(), -b))
            group.append(best)
            free.discard(best)
        out.append(sorted(group))
    return out


def allocate_thresholds(costs: list[list[float]], radius: int) -> tuple[float, list[int]]:
    """Cheapest thresholds (from -1, skipped, upwards) that add up to radius - partitions + 1.

    `costs[i][t + 1]` is the estimated cost of partition i at threshold t.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for row in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for t, c in enumerate(row, -1):
                if total + t not in step or cost + c < step[total + t][0]:
                    step[total + t] = (cost + c, [*chosen, t])
        best = step
    return best[radius - len(costs) + 1]


def _mask(bits: list[int]) -> int:
    """The bits as a signed 64-bit mask."""
    return int(np.array([sum(1 << b for b in bits)], "u8").view("i8")[0])


def plan_partitions(fps: DataFrame, radius: int) -> list[tuple[list[int], int]]:
    """Partitions with their thresholds, the cheapest over every partition count up to radius + 1.

    Exact agreements per partition are counted over all fingerprints; the cost
    of a looser threshold follows from how often each of its bits differs.
    """
    n, both = bit_statistics(fps)
    p = np.diag(both) / max(n, 1)
    same = np.maximum(p * p + (1 - p) * (1 - p), 1e-9)
    choices = {m: correlated_partitions(n, both, m) for m in range(max(1, (radius + 2) // 2), radius + 2)}
    groups = [(m, i, bits) for m, parts in choices.items() for i, bits in enumerate(parts)]
    keyed = fps.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), F.col("fp").bitwiseAND(F.lit(_mask(bits))).alias("key"))
        for k, (_, _, bits) in enumerate(groups)])).alias("x")).select("x.*")
    pairs = dict(keyed.groupBy("k", "key").count().groupBy("k")
                 .agg(F.sum(F.col("count").cast("double") * (F.col("count") - 1)) / 2).collect())
    plans = []
    for m, parts in choices.items():
        costs = []
        for i, bits in enumerate(parts):
            agree = pairs.get(groups.index((m, i, bits)), 0.0) + 1e-3 * n
            odds = (1 - same[bits]) / same[bits]
            loose, keys, row = 1.0, 1.0, [0.0]
            near, ways = 1.0, 1.0
            for t in range(radius + 1):
                row.append(agree * loose + 4.0 * n * keys)
                near, ways = near * odds.sum() / (t + 1), ways * (len(bits) - t) / (t + 1)
                loose, keys = loose + near, keys + ways
            costs.append(row)
        cost, thresholds = allocate_thresholds(costs, radius)
        plans.append((cost, list(zip(parts, thresholds))))
    return min(plans, key=lambda x: x[0])[1]


def _flips(bits: list[int], most: int) -> list[int]:
    """Signed masks that flip at most so many of the bits."""
    masks = {0}
    for _ in range(most):
        masks |= {m ^ (1 << b) for m in masks for b in bits}
    return [int(x) for x in np.array(sorted(m for m in masks), "u8").view("i8")]


def _keys_within(part: int, bits: list[int], threshold: int) -> Column:
    """Every key of a partition that differs from the fingerprint's own in at most so many bits."""
    own = F.col("fp").bitwiseAND(F.lit(_mask(bits)))
    return F.transform(F.array(*[F.lit(m) for m in _flips(bits, threshold)]),
                       lambda m: F.struct(F.lit(part).alias("part"), own.bitwiseXOR(m).alias("key")))


def fingerprint_links(fps: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between ids of distinct fingerprints that join all within the radius.

    `fps` has unique `fp` with one `id` each.  Pairs that share a partition key
    are verified.  Keys shared by very many fingerprints would give a square of
    pairs; their members are linked through the points half-way between them
    instead, which finds the same groups with a fixed number of rows each.
    """
    parts = [(bits, t) for bits, t in plan_partitions(fps, radius) if t >= 0]
    entry = F.array(*[F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(_mask(bits))).alias("key"))
                      for i, (bits, _) in enumerate(parts)])
    probe = F.flatten(F.array(*[_keys_within(i, bits, t) for i, (bits, t) in enumerate(parts)]))
    entries = fps.select("fp", "id", F.inline(entry))
    probes = fps.select(F.col("fp").alias("fp2"), F.col("id").alias("id2"), F.inline(probe))
    crowded = entries.groupBy("part", "key").count().where(F.col("count") > PAIRED_BUCKET) \
        .select("part", "key").checkpoint()
    few = entries.join(crowded, ["part", "key"], "left_anti")
    pairs = few.join(probes, ["part", "key"]).where(
        (F.col("fp") < F.col("fp2")) & (F.bit_count(F.col("fp").bitwiseXOR(F.col("fp2"))) <= radius)) \
        .select(F.col("id").alias("a"), F.col("id2").alias("b"))
    if crowded.isEmpty():
        return pairs
    members = probes.join(crowded, ["part", "key"], "left_semi").select(
        F.col("fp2").alias("fp"), F.col("id2").alias("id")).distinct()
    return pairs.union(_midpoint_links(members, radius))


def _midpoint_links(fps: DataFrame, radius: int) -> DataFrame:
    """Links through shared points: two fingerprints within 2r bits share a point within r of both.

    With an odd radius one side reaches one bit further than the other.
    """
    near, far = radius // 2, radius - radius // 2
    point = lambda r: F.explode(F.transform(F.array(*[F.lit(m) for m in _flips(list(range(BITS)), r)]),
                                            lambda m: F.col("fp").bitwiseXOR(m))).alias("point")
    reached = fps.select("id", point(near))
    first = reached.groupBy("point").agg(F.min("id").alias("a"))
    other = reached if near == far else fps.select("id", point(far))
    return other.join(first, "point").where("id != a").select("a", F.col("id").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """(id, fingerprint, component_id) of every document.

    Fingerprints that differ in at most `radius` bits are linked, and the
    component is the smallest id reachable over links.  Null, empty and blank
    texts have fingerprint zero, linked like any other; a text of fewer words
    than a shingle is one shingle.  Rows with a null id get a null component;
    repeated rows stay repeated; other columns are ignored; an empty table
    gives an empty result.
    """
    found = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    fps = found.where("id is not null").groupBy("fp").agg(F.min("id").alias("id")).checkpoint()
    groups = connected_components(fingerprint_links(fps, radius))
    named = fps.join(groups, fps.id == groups.node, "left").select(
        "fp", F.coalesce("component", "id").alias("component_id"))
    return found.join(named, "fp", "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, two differing bits."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
