"""Near-duplicate embeddings: every pair above a cosine, found by walking a cover tree against itself.

Vectors are scaled to length one, where a cosine is a distance.  A tree holds
them: every node has a centre, the exact radius that covers all vectors below
it, and children whose centres are spread by half the distance, and half of that,
as often as it takes.  Pairs of nodes are then compared from the top.  If their
radii show that no vector of one can be near any of the other, the pair is
dropped; if they show that all are, it is counted whole; else their children are
compared.  Only leaves, which hold a bounded number of vectors, are multiplied
out, each pair of them in a task.

Large nodes are dealt over many tasks, and links are counted, not listed: a group
of near copies gives each vector its number of links, and one link that ties it
to the group.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetwork.operators.components import connected_components

#: Most vectors of a leaf, and most children of a node.
LEAF, FAN = 4096, 64
#: Distances are compared with this much to spare; leaves decide what is closer to the limit.
SPARE = 1e-6


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows, each scaled by a power of two so that squares neither overflow nor vanish."""
    x = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks] or [np.zeros(0)])
    x = x.astype(float).reshape(len(column), len(x) // max(1, len(column)))
    return np.ldexp(x, -np.frexp(np.abs(x).max(1, initial=0))[1][:, None])


def _units(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1)[:, None]


def spread_centres(x: np.ndarray, most: int) -> np.ndarray:
    """Rows that lie apart by half the unit radius, then by half of that, and so on, until there are enough."""
    nearest, radius = np.linalg.norm(x - x[0], axis=1), 1.0
    chosen = [0]
    while len(chosen) < most and nearest.max() > 0:
        radius /= 2
        while len(chosen) < most and len(far := np.flatnonzero(nearest > radius)):
            chosen.append(int(far[0]))
            nearest = np.minimum(nearest, np.linalg.norm(x - x[far[0]], axis=1))
    return np.array(chosen)


def _centres(t: pa.Table) -> pa.Table:
    x = _units(_matrix(t.sort_by("order")["v"]))
    x = x[spread_centres(x, t["fan"][0].as_py())]
    return pa.table({"cell": pa.array([t["cell"][0].as_py()] * len(x)), "child": pa.array(range(len(x)), pa.int32()), "centre": pa.array(list(x))})


def _nearest(t: pa.Table, centres: pa.Table) -> pa.Table:
    centres = centres.sort_by("child")
    c = np.stack(centres["centre"].to_numpy())
    x = _units(_matrix(t["v"])).reshape(len(t), c.shape[1])  # a part may have got no vectors
    child = np.argmax(x @ c.T, axis=1)
    cell = centres["cell"][0].as_py()
    return pa.table({"node": t["node"], "v": t["v"], "n": t["n"], "parent": t["cell"], "child": pa.array(child, pa.int32()),
                     "cell": pa.array([f"{cell}/{k}" for k in child], pa.string()), "far": pa.array(np.linalg.norm(x - c[child], axis=1))})


def _grow(vectors: DataFrame, leaf: int) -> tuple[DataFrame, DataFrame]:
    """The vectors by leaf, and all nodes below the roots: (cell, parent, centre, radius, n, member)."""
    kind = vectors.schema["v"].dataType.simpleString()
    done, nodes, level = [], [], 0
    while True:
        large = vectors.groupBy("cell").agg(F.count("*").alias("size"), F.min("node").alias("first")) \
            .where(F.col("size") > leaf).checkpoint()
        if large.isEmpty():
            return reduce(DataFrame.union, done, vectors), reduce(DataFrame.union, nodes) if nodes else None
        done.append(vectors.join(large, "cell", "left_anti").select(vectors.columns))
        fan = F.least(F.lit(FAN), 2 * F.ceil(F.col("size") / leaf))
        order = F.xxhash64("node", F.lit(level))
        rows = vectors.join(large.withColumn("fan", fan.cast("int")), "cell")
        # Some eight candidates for each centre, from all over the node.
        some = rows.where((F.pmod(order, F.floor(F.col("size") / (8 * F.col("fan"))) + 1) == 0) | (F.col("node") == F.col("first")))
        centres = some.select("cell", "fan", "v", order.alias("order")).groupBy("cell") \
            .applyInArrow(_centres, "cell string, child int, centre array<double>").checkpoint()
        parts = F.ceil(F.col("size") / leaf)
        dealt = rows.select("cell", F.pmod(order, parts).alias("part"), "node", "v", "n")
        copies = centres.join(large, "cell").select("cell", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"), "child", "centre")
        moved = dealt.groupBy("cell", "part").cogroup(copies.groupBy("cell", "part")).applyInArrow(
            _nearest, f"node long, v {kind}, n long, parent string, child int, cell string, far double").checkpoint()
        sizes = moved.groupBy("parent", "child", "cell").agg(F.max("far").alias("radius"), F.sum("n").alias("n"), F.min("node").alias("member"))
        nodes.append(sizes.join(centres.withColumnRenamed("cell", "parent"), ["parent", "child"])
                     .select("cell", "parent", "centre", "radius", "n", "member").checkpoint())
        vectors, level = moved.select(vectors.columns), level + 1


def _walk(tree: DataFrame | None, roots: DataFrame, reach: float) -> tuple[DataFrame, DataFrame | None]:
    """Pairs of leaves (a, b) to multiply out, and pairs of nodes whose vectors are all linked, a <= b."""
    pairs = roots.select(F.col("cell").alias("a"), F.col("cell").alias("b"))
    if tree is None:
        return pairs, None
    ends = tree.join(tree.select(F.col("parent").alias("cell")).distinct(), "cell", "left_anti").withColumn("leaf", F.lit(True))
    small = roots.join(tree.select(F.col("parent").alias("cell")), "cell", "left_anti")
    inner = tree.join(ends, "cell", "left_anti").withColumn("leaf", F.lit(False))
    # A leaf stands for itself where the other node of its pair has children.
    below = ends.union(inner).union(ends.withColumn("parent", F.col("cell"))).checkpoint()
    leaves = [small.select(F.col("cell").alias("a"), F.col("cell").alias("b"))]
    whole, pairs = [], pairs.join(small.select(F.col("cell").alias("a")), "a", "left_anti")
    side = lambda s: below.select(*[F.col(c).alias(f"{c}_{s}") for c in below.columns])
    apart = F.sqrt(F.aggregate(F.zip_with("centre_a", "centre_b", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x))
    while not pairs.isEmpty():
        met = pairs.join(side("a"), F.col("a") == F.col("parent_a")).join(side("b"), F.col("b") == F.col("parent_b")) \
            .where("a != b or cell_a <= cell_b").withColumn("apart", apart).withColumn("radii", F.col("radius_a") + F.col("radius_b")) \
            .where(F.col("apart") - F.col("radii") <= reach + SPARE) \
            .withColumn("all", F.col("apart") + F.col("radii") <= reach - SPARE).checkpoint()
        both = F.col("leaf_a") & F.col("leaf_b")
        named = lambda df, *more: df.select(F.col("cell_a").alias("a"), F.col("cell_b").alias("b"), *more)
        whole.append(named(met.where("all"), "n_a", "n_b", "member_a", "member_b"))
        leaves.append(named(met.where(~F.col("all") & both)))
        pairs = named(met.where(~F.col("all") & ~both))
    return reduce(DataFrame.union, leaves), reduce(DataFrame.union, whole) if whole else None


def _joined(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Labels after linking i with j; each label is the smallest place of its group."""
    while len(i):
        a, b = label[i], label[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]
    return label


def linked(x: np.ndarray, y: np.ndarray, cosine: float) -> np.ndarray:
    """Which rows of x and y reach the cosine; where rounding could decide, from the products of the rows themselves."""
    got = _units(x) @ _units(y).T
    link = got >= cosine
    i, j = np.nonzero(np.abs(got - cosine) < 1e-12)
    dot = lambda a, b: np.einsum("ij,ij->i", a, b)
    link[i, j] = dot(x[i], y[j]) / np.sqrt(dot(x[i], x[i]) * dot(y[j], y[j])) >= cosine
    return link


def _compare(cosine: float) -> Callable[[pa.Table], pa.Table]:
    """Links of the vectors of two leaves, or of one with itself: their number, and a vector to which each is tied."""
    def run(t: pa.Table) -> pa.Table:
        t = t.sort_by("side")
        x, n, second = _matrix(t["v"]), t["n"].to_numpy(), t["side"].to_numpy()
        cut = int(np.searchsorted(second, 1))
        other = slice(cut if cut < len(x) else 0, len(x))
        count, label = np.zeros(len(x), np.int64), np.arange(len(x))
        for a in range(0, cut, 1024):
            rows = slice(a, min(a + 1024, cut))
            link = linked(x[rows], x[other], cosine)
            count[rows] += link @ n[other]
            if other.start:
                count[other] += n[rows] @ link
            i, j = np.nonzero(link)
            label = _joined(label, i + a, j + other.start)
        node = t["node"].to_numpy()
        some = count > 0
        return pa.table({"node": node[some], "links": count[some], "tied": node[label[some]]})
    return run


def _usable(v: Column) -> Column:
    """Vectors with a direction: no null or non-finite component, and one that is not zero."""
    good = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(v, good) & F.exists(v, lambda x: x != 0), F.lit(False))


def embedding_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9,
                     leaf: int = LEAF) -> DataFrame:
    """(id, n_links, component_id, kept) of every row.

    Two rows are linked if the cosine of their vectors, in double precision, is
    at least `cosine` (over 0).  `n_links` counts the other rows linked to a row, the
    component is the smallest id that links lead to, and `kept` tells whether
    that is the row's own.  Copies of a vector are linked to each other.
    Vectors that are null, empty or zero, or hold a null or a number that is not
    finite, link with nothing, nor do vectors of different lengths.  Rows with a
    null id link like others, but do not name a component, and are not kept; a
    repeated id stays on each of its rows.  Other columns are ignored.
    """
    kind = vectors.schema[vector_col].dataType.elementType.simpleString()
    v = F.col(vector_col) if kind == "float" else F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), v.alias("v")).withColumn("usable", _usable(F.col("v")))
    distinct = rows.where("usable").groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("n")) \
        .withColumn("node", F.monotonically_increasing_id()).checkpoint()
    placed, tree = _grow(distinct.select("node", "v", "n", F.size("v").cast("string").alias("cell")), leaf)
    reach = float(np.sqrt(2 - 2 * cosine))
    pairs, whole = _walk(tree, distinct.select(F.size("v").cast("string").alias("cell")).distinct(), reach)
    pairs = pairs.checkpoint()
    members = placed.select("node", "v", "n", "cell")
    sides = pairs.join(members, F.col("a") == F.col("cell")).select("a", "b", F.lit(0).alias("side"), "node", "v", "n").union(
        pairs.where("a != b").join(members, F.col("b") == F.col("cell")).select("a", "b", F.lit(1).alias("side"), "node", "v", "n"))
    found = sides.groupBy("a", "b").applyInArrow(_compare(cosine), "node long, links long, tied long").checkpoint()
    if whole is not None and not whole.isEmpty():
        found = found.union(_whole_links(placed, whole)).checkpoint()
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("tied").alias("b")))
    named = distinct.select("node", "id", "v").join(groups, "node", "left").join(counts, "node") \
        .select("v", "id", F.coalesce("component", "node").alias("component"), "links").checkpoint()
    least = named.groupBy("component").agg(F.min("id").alias("least"))
    results = named.join(least, "component").select(F.col("v").alias("w"), "links", "least")
    out = rows.where("usable").join(results, F.col("v") == F.col("w")).select("id", (F.col("links") - 1).alias("n_links"), "least").union(
        rows.where("not usable").select("id", F.lit(0).cast("long"), "id"))
    return out.select(F.col("id").alias(id_col), "n_links", F.col("least").alias("component_id"),
                      F.coalesce(F.col("id") == F.col("least"), F.lit(False)).alias("kept"))


def _whole_links(placed: DataFrame, whole: DataFrame) -> DataFrame:
    """(node, links, tied) from pairs of tree nodes whose vectors are all linked with each other."""
    sums = whole.select(F.col("a").alias("cell"), F.col("n_b").alias("n"), F.col("member_a").alias("member")).union(
        whole.where("a != b").select("b", "n_a", "member_b")).groupBy("cell").agg(F.sum("n").alias("links"), F.min("member").alias("tied"))
    steps = F.split("cell", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda k: F.array_join(F.slice(steps, F.lit(1), k), "/"))
    below = placed.select("node", F.explode(above).alias("cell")).join(sums, "cell").select("node", "links", "tied")
    return below.union(whole.where("a != b").select("member_a", F.lit(0).cast("long"), "member_b"))


def grouped_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, from a cosine of 0.9."""
    return embedding_groups(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
