import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from facetwork.llm import merkle_manifest as mm

SCHEMA = "doc_id long, source string, text string, place string, proof string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def brute_tree(nodes):
    """Top of a tree, and every leaf's siblings from the bottom up."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(at):
            run = i // 3 * 3
            proofs[k].append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + 3])))
        nodes = [h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
        at = [i // 3 for i in at]
    return nodes[0], proofs


def brute(rows):
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {}
    for r in rows:
        leaves.setdefault(r[1], []).append((r[0] is not None, r[0] or 0, h(*map(value, r[:3]))))
    groups = sorted(leaves, key=lambda s: (s is not None, (s or "").encode()))
    tops = {s: brute_tree([x[2] for x in sorted(leaves[s])]) for s in groups}
    root, paths = brute_tree([tops[s][0] for s in groups])
    return sorted((leaf, tops[s][0], root, tuple(proof + path))
                  for s, path in zip(groups, paths) for (_, _, leaf), proof in zip(sorted(leaves[s]), tops[s][1]))


def built(spark, rows, **kw):
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    df = df.withColumn("leaf", mm.row_digest("doc_id", "source", "text"))
    return mm.manifest(df, "source", ["doc_id"], **kw)


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_roots_and_proofs_equal_a_tree_built_level_by_level(spark, levels):
    rng = random.Random(levels)
    sizes = {None: 4, "": 1, "a": 40, "b": 9, "ü": 10, "z": 3}
    rows = [(i * 7 + rng.randrange(7), s, rng.choice([None, "", "x\ny", "long " * 5000])) for s, n in sizes.items() for i in range(n)]
    rows += [(None, "a", "no id"), (None, "a", "no id"), (5, "b", "same id"), (5, "b", "other text")]
    rng.shuffle(rows)
    got = built(spark, rows, block_levels=levels).cache()
    assert got.where(mm.folded(F.col("leaf"), F.col("proof")) != F.col("root")).isEmpty()
    assert got.where(mm.folded(F.lit(h("forged")), F.col("proof")) == F.col("root")).isEmpty()
    got = got.collect()
    assert sorted((r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in got) == brute(rows)
    assert {r.place for r in got} == {"x"}


def test_one_row_is_its_own_root_and_no_rows_give_none(spark):
    (row,) = built(spark, [(1, None, None)]).collect()
    assert row.leaf == row.subroot == row.root and row.proof == []
    assert built(spark, []).isEmpty()


@pytest.mark.parametrize("n", [1, 2, 3, 4, 9, 10, 26, 27, 28, 80])
def test_positions_in_the_log_follow_from_subtree_sizes(n):
    leaves = [h(str(i)) for i in range(n)]
    levels = mm.levels_above(n)
    log = mm.completion_log(leaves, levels)
    nodes = leaves
    for level in range(levels + 1):
        at = mm.log_positions(level, np.arange(len(nodes)), n, levels)
        assert [log[i] for i in at] == nodes
        nodes = [h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    assert log[-1] == brute_tree(leaves)[0]
