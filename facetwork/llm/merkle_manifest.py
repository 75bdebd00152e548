"""A Merkle tree over a dataset: one root that vouches for every row, and a short proof for each.

Rows are leaves.  The leaves of each group, in order, are hashed in runs of
three until one node is left, the group's subroot; the subroots, in order of
their groups, are hashed likewise into the root.

Each group is cut into aligned blocks of leaves, which hold whole subtrees.  A
builder takes one block and appends every node to a log when it is complete,
children first.  Where a node stands in such a log follows from the sizes of
the subtrees before it, so a proof reads its siblings by position and no node
stores a link.  The tops of the blocks are the leaves of the next tier, until
one tier has a single top.  No task holds more than a block.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetwork.operators.ordering import global_row_number

#: A node is the hash of so many consecutive nodes below it.
FAN = 3
#: Levels that one builder closes: its block has FAN ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 6

_PROOF = "array<struct<before:string,after:string>>"
_SIBLINGS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def row_digest(*columns: str | Column) -> Column:
    """Hex SHA-256 of a row: every value with its length in bytes before it, `-` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def completion_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes up to a level, each appended when the last leaf below it is there."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]

    def add(level: int, node: str) -> None:
        log.append(node)
        waiting[level].append(node)
        if level < levels and len(waiting[level]) == FAN:
            close(level)

    def close(level: int) -> None:
        run, waiting[level] = waiting[level], []
        add(level + 1, sha256("".join(run).encode()).hexdigest())

    for leaf in leaves:
        add(0, leaf)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return log


def log_positions(level: int, i: np.ndarray, n: int, levels: int) -> np.ndarray:
    """Where the i-th nodes of a level stand in the completion log of n leaves.

    Before a node come its own subtree and every node to the left of it: on the
    levels up to its own all that end with it or earlier, above that those that
    ended before it began.
    """
    end = np.minimum((i + 1) * FAN ** level, n)
    return sum(-(-end // FAN ** low) for low in range(level + 1)) + sum(i // FAN ** (high - level) for high in range(level + 1, levels + 1)) - 1


def levels_above(n: int) -> int:
    """Levels above n leaves until one node is left."""
    level = 0
    while (n - 1) // FAN ** level:
        level += 1
    return level


def _block_proofs(log: list[str], n: int, levels: int, above: list[dict]) -> pa.Array:
    """For each of n leaves the siblings on every level, then those above the block."""
    texts, at = [""], []
    leaf = np.arange(n)
    for level in range(levels):
        size = -(-n // FAN ** level)
        own = np.arange(size)
        nodes = [log[p] for p in log_positions(level, own, n, levels)]
        starts = own // FAN * FAN
        first = len(texts)
        texts += ["".join(nodes[s:k]) for s, k in zip(starts, own)] + ["".join(nodes[k + 1:s + FAN]) for s, k in zip(starts, own)]
        at += [first + leaf // FAN ** level, first + size + leaf // FAN ** level]
    for x in above:
        texts += [x["before"], x["after"]]
        at += [np.full(n, len(texts) - 2), np.full(n, len(texts) - 1)]
    depth = len(at) // 2
    known = pa.array(texts, pa.string())
    side = lambda k: known.take(pa.array(np.stack(at[k::2], 1).ravel() if at else np.zeros(0, int)))
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * depth, pa.int32()), pa.StructArray.from_arrays([side(0), side(1)], ["before", "after"]))


def _in_block(t: pa.Table, block_levels: int) -> tuple[pa.Table, int]:
    """The leaves in order, and the levels to close: all of a builder's, or up to the top of a tree that fits into one block."""
    return t.sort_by("place"), levels_above(len(t)) if t["alone"][0].as_py() else block_levels


def _build(block_levels: int) -> Callable[[pa.Table], pa.Table]:
    def run(t: pa.Table) -> pa.Table:
        t, levels = _in_block(t, block_levels)
        log = completion_log(t["leaf"].to_pylist(), levels)
        return pa.table({"tree": t["tree"][:1], "block": t["block"][:1], "leaf": pa.array(log[-1:]), "log": pa.array(["".join(log)])})
    return run


def _prove(extra: list[str], block_levels: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(t: pa.Table, logs: pa.Table) -> pa.Table:
        t, levels = _in_block(t, block_levels)
        text, above = logs["log"][0].as_py(), logs["above"][0].as_py()
        log = [text[i:i + 64] for i in range(0, len(text), 64)]
        return pa.table({**{c: t[c] for c in extra}, "proof": _block_proofs(log, len(t), levels, above).cast(_SIBLINGS)})
    return run


def _trees(leaves: DataFrame, extra: list[str], block_levels: int) -> tuple[DataFrame, DataFrame]:
    """(tree, top) and the leaves with their `proof` inside their tree.

    `leaves` has `tree`, `place` (from 0 without gaps in each tree) and `leaf`.
    """
    block = FAN ** block_levels
    many = leaves.groupBy("tree").count().where(F.col("count") > block).select("tree", F.lit(True).alias("many")).checkpoint()
    placed = leaves.withColumn("block", F.floor(F.col("place") / block))
    placed = placed.join(many, "tree", "left").withColumn("alone", F.col("many").isNull()).drop("many")
    logs = placed.select("tree", "block", "place", "leaf", "alone").groupBy("tree", "block") \
        .applyInArrow(_build(block_levels), "tree string, block long, leaf string, log string").checkpoint()
    nothing = F.array().cast(_PROOF)
    if many.isEmpty():
        tops, above = logs.select("tree", F.col("leaf").alias("top")), logs.select("tree", "block", "log", nothing.alias("above"))
    else:
        whole = logs.join(many, "tree", "left_anti")
        rest = logs.join(many, "tree", "left_semi").select("tree", F.col("block").alias("place"), "leaf")
        tops, upper = _trees(rest, ["tree", "place"], block_levels)
        tops = tops.union(whole.select("tree", F.col("leaf").alias("top")))
        above = logs.join(upper.withColumnRenamed("place", "block"), ["tree", "block"], "left").select(
            "tree", "block", "log", F.coalesce("proof", nothing).alias("above"))
    kept = leaves.select(*extra, nothing.alias("proof")).schema
    return tops, placed.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(_prove(extra, block_levels), kept)


def _numbered(df: DataFrame, by: list[str]) -> DataFrame:
    """`place` of every row in its tree, from 0, in order of `by`."""
    ranked = global_row_number(df, [F.col("tree"), *[F.col(c) for c in by]], "place").checkpoint()
    first = ranked.groupBy("tree").agg(F.min("place").alias("first"))
    return ranked.join(first, "tree").withColumn("place", F.col("place") - F.col("first")).drop("first")


def manifest(leaves: DataFrame, group: str, order: list[str], leaf: str = "leaf", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Every row with `subroot`, `root` and `proof`, the sibling digests from its leaf up to the root.

    `leaves` has a hex digest per row in column `leaf`, a `group`, and columns
    that put the rows of a group in order; all its columns are kept, unless
    named like one of the three new ones, which replaces it.  Groups are in bytewise
    order, null first.  Rows equal in `order` follow their digests, so the root
    does not depend on how the table was stored; repeated rows are leaves of
    their own.  An empty table gives no rows.
    """
    fields = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    # The row travels as one struct, so no column of it can clash with those used here.
    row = F.struct(*[F.col(f"`{c}`") for c in fields]).alias("row")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    packed = leaves.select(tree.alias("tree"), F.col(leaf).alias("leaf"), row)
    keys = [f"row.`{c}`" for c in order]
    subroots, proofs = _trees(_numbered(packed, [*keys, "leaf"]), ["tree", "row"], block_levels)
    subroots = subroots.checkpoint()
    groups = _numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("member"), F.col("top").alias("leaf")), ["member"])
    roots, paths = _trees(groups, ["member", "leaf"], block_levels)
    ends = paths.crossJoin(F.broadcast(roots.select(F.col("top").alias("root")))).select(
        F.col("member").alias("tree"), F.col("leaf").alias("subroot"), "root", F.col("proof").alias("rest")).checkpoint()
    return proofs.join(ends, "tree").select("row.*", "subroot", "root", F.concat("proof", "rest").alias("proof"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, x: F.sha2(F.concat(x["before"], node, x["after"]), 256))


def siblings_digest(proof: Column) -> Column:
    """Hex SHA-256 of all sibling digests of a proof, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda x: F.concat(x["before"], x["after"])), ""), 256)
