import math

import numpy as np
import pytest

from facetwork.llm import cover_tree_links as ct

SCHEMA = "vec_id long, embedding array<double>, n_links string, cell string"


def brute(rows, cosine=0.9):
    """Every pair of rows compared, then labels spread until nothing changes."""
    usable = [v is not None and len(v) > 0 and all(x is not None and math.isfinite(x) for x in v) and any(v) for _, v in rows]
    near = [[i != j and usable[i] and usable[j] and len(a) == len(b)
             and np.dot(a, b) / math.sqrt(np.dot(a, a) * np.dot(b, b)) >= cosine for j, (_, b) in enumerate(rows)]
            for i, (_, a) in enumerate(rows)]
    label = [i for i, _ in rows]
    low = lambda ids: min((i for i in ids if i is not None), default=None)
    while label != (new := [low([label[i], *[label[j] for j, n in enumerate(near[i]) if n]]) for i in range(len(rows))]):
        label = new
    return [(i, sum(near[k]), label[k], i is not None and i == label[k]) for k, (i, _) in enumerate(rows)]


def got(spark, rows, **kw):
    df = spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA)
    return [tuple(r) for r in ct.embedding_groups(df, **kw).collect()]


KEY = lambda r: (r[0] is None, r[0] or 0, r[1:2], str(r))


@pytest.mark.parametrize("leaf", [4, 30, 4096])
def test_links_and_components_equal_brute_force(spark, leaf):
    rng = np.random.default_rng(leaf)
    tight, loose = rng.normal(size=8), rng.normal(size=8)
    vectors = [tight + rng.normal(size=8) * 0.02 for _ in range(40)]
    vectors += [loose + rng.normal(size=8) * 0.35 for _ in range(60)]
    vectors += list(rng.normal(size=(60, 8))) + [tight * 3] * 15 + [tight * 3 + 1e-9]
    rows = [(int(i), [float(x) for x in v]) for i, v in zip(rng.permutation(len(vectors)) + 10, vectors)]
    rows += [(0, None), (1, []), (2, [0.0] * 8), (3, [1.0, None] * 4), (4, [math.nan] + [1.0] * 7), (5, [math.inf] + [1.0] * 7),
             (6, [1.0, 2.0]), (7, [2.0, 4.0]), (8, rows[0][1]), (8, rows[-1][1]), (None, rows[3][1])]
    assert sorted(got(spark, rows, leaf=leaf), key=KEY) == sorted(brute(rows), key=KEY)


def test_the_limit_itself_is_a_link_at_any_length(spark):
    a, b = [10.0, 0.0, 0.0, 0.0], [9.0, 3.0, 3.0, 1.0]
    # The third lies just below the limit.
    rows = [(1, a), (2, [x * 2.0 ** -900 for x in b]), (3, [-9.0 + 1e-12, 3.0, 3.0, 1.0]), (4, [-x for x in a])]
    assert sorted(got(spark, rows)) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True)]


def test_no_rows_give_none(spark):
    assert got(spark, []) == []


def test_centres_keep_their_distance():
    x = ct._units(np.random.default_rng(1).normal(size=(500, 3)))
    c = x[ct.spread_centres(x, 20)]
    apart = np.linalg.norm(c[:, None] - c[None], axis=2)[np.triu_indices(20, 1)]
    assert len(c) == 20 and apart.min() > 0.25
