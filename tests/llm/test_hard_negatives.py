"""Hard negatives agree with a search through all pairs, and score bounds lose nothing."""

import numpy as np

from larkspur.llm import hard_negatives as mining


def _expected(rows, every):
    result = set()
    for a_id, a_label, a in rows:
        if a_id % every:
            continue
        scored = sorted((-int(np.dot(a, v)), i, label) for i, label, v in rows if i != a_id)
        for p_score, p_id, _ in [s for s in scored if s[2] == a_label][:5]:
            fits = [s for s in scored if s[2] != a_label and -80 * p_score <= -100 * s[0] <= -100 * p_score][:5]
            result |= {(a_id, p_id, n, i, -p_score, -score) for n, (score, i, _) in enumerate(fits, 1)}
    return result


def test_negatives_agree_with_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(mining, "ANCHORS_AT_ONCE", 10)
    monkeypatch.setattr(mining, "_ROWS", 30)
    rng = np.random.default_rng(8)
    centres = rng.integers(-40, 40, (6, 5))
    vectors = centres[rng.integers(0, 6, 300)] + rng.integers(-3, 4, (300, 5))
    rows = [(i, int(rng.integers(3)), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(300 + i, 1, rows[0][2]) for i in range(8)] + [(400, 7, [0] * 5), (408, 0, [-9] * 5)]
    odd = [(500, None, [1] * 5), (504, 1, None), (508, 1, [1, None, 1, 1, 1]), (None, 1, [1] * 5)]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, embedding array<long>, rank string")
    found = mining.hard_negatives(df.repartition(3), lambda vec_id: vec_id % 4 == 0)
    expected = _expected(rows, 4)
    assert found.count() == len(expected) > 500
    assert {tuple(r) for r in found.collect()} == expected
    assert mining.hard_negatives(df.limit(0), lambda vec_id: vec_id % 4 == 0).count() == 0


def test_bounds_spare_scores_but_lose_none(monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.integers(-500, 500, (5, 16)).astype(float)
    points = centres[rng.integers(0, 5, 60)] + rng.integers(-2, 3, (60, 16))
    rows = centres[rng.integers(0, 5, 200)] + rng.integers(-2, 3, (200, 16))
    parents, edges, levels = mining.spanning_tree(points)
    tree = mining.AnchorTree(np.arange(60), None, None, points, parents, edges, levels)
    exact = rows @ points.T
    low, high = np.quantile(exact, [0.9, 0.95], axis=0)
    scored = []
    einsum = np.einsum
    monkeypatch.setattr(mining.np, "einsum", lambda *a: scored.append(len(a[1])) or einsum(*a))
    monkeypatch.setattr(mining, "_DENSE", 0)
    row, anchor, score = mining.scores_in_range(tree, rows, np.ones(exact.shape, dtype=bool), low, high)
    wanted = np.nonzero((exact >= low) & (exact <= high))
    assert set(zip(row, anchor)) == set(zip(*wanted)) and (score == exact[row, anchor]).all()
    assert sum(scored) < exact.size / 2
