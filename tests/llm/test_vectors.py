"""Near-duplicate vectors against comparing all pairs."""

import math

import numpy as np
import pytest

from hotcube.llm.vectors import near_vectors, nearest_cells


def brute_force(rows, similarity=0.98):
    """Links and smallest reachable id of every row, in order."""
    def unit(v):
        ok = v and all(x is not None and math.isfinite(x) for x in v) and any(v)
        return np.array(v, float) / np.linalg.norm(v) if ok else None

    units = [unit(v) for _, v, _ in rows]
    near = [[j for j, (_, _, other) in enumerate(rows)
             if i != j and label is not None and label == other and units[i] is not None and units[j] is not None
             and len(units[i]) == len(units[j]) and units[i] @ units[j] >= similarity]
            for i, (_, _, label) in enumerate(rows)]
    root = [r[0] for r in rows]
    changed = True
    while changed:
        changed = False
        for i, others in enumerate(near):
            low = min([root[i], *(root[j] for j in others)])
            changed |= low != root[i]
            root[i] = low
    return sorted((r[0], len(n), c, r[0] == c) for r, n, c in zip(rows, near, root))


def planted(rng, n, width, labels=3):
    centres = rng.normal(size=(n // 8, width))
    rows = []
    for k in range(n):
        noise = rng.normal(size=width) * rng.choice([0, 0.03, 0.1, 0.13, 0.2, 1])
        rows.append((k, [float(x) for x in np.float32(centres[rng.integers(len(centres))] + noise)], int(rng.integers(labels))))
    return rows


@pytest.mark.parametrize("width,codewords,block", [(16, 2, 1024), (64, 9, 1024), (33, 4, 40)])
def test_links_equal_comparing_all_pairs(spark, width, codewords, block):
    rows = planted(np.random.default_rng(width), 900, width)
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5),
                         codewords=codewords, block=block)
    wanted = brute_force(rows)
    assert sum(n for _, n, _, _ in wanted) > 1000
    assert sorted(tuple(r) for r in found.collect()) == wanted


def test_rows_without_a_direction_or_label_stand_alone(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], 2), (4, [1.0, 0.0], None), (5, [0.0, 0.0], 1), (6, None, 1),
            (7, [1.0, None], 1), (8, [nan, 1.0], 1), (9, [inf, 1.0], 1), (10, [], 1), (11, [1.0, 0.0, 0.0], 1),
            (12, [1.0, 0.0], 1), (12, [1.0, 0.0], 1), (13, [1e-30, 0.0], 1), (14, [-0.0, 5.0], 7), (15, [0.0, 5.0], 7)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert sorted(tuple(r) for r in near_vectors(docs).collect()) == brute_force(rows)
    named = docs.selectExpr("vec_id as n_links", "embedding as copies", "label as node", "'x' as vec_id")
    again = near_vectors(named, vec_id="n_links", vector="copies", label="node")
    assert sorted(tuple(r) for r in again.collect()) == brute_force(rows)
    assert near_vectors(docs.limit(0)).count() == 0


def test_rows_without_an_id_are_linked(spark):
    rows = [(None, [1.0, 2.0], 1), (None, [1.0, 2.0], 1), (4, [1.0, 2.0], 1), (None, [5.0, -2.0], 1)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        (None, 2, 4, False), (None, 2, 4, False), (4, 2, 4, True), (None, 0, None, True)]))


def test_cells_are_visited_from_the_nearest_on():
    rng = np.random.default_rng(3)
    first, second = rng.random(7) * 4, rng.random(5) * 4
    sums = [first[c // 5] ** 2 + second[c % 5] ** 2 for c in nearest_cells(first, second, 0)]
    assert len(sums) == 35 and sums == sorted(sums)
    assert 1 < len(list(nearest_cells(first, second, 0.3))) < 35
