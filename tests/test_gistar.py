"""Gi* scoring on small cubes, checked against closed-form cases and a dense NumPy calculation."""

import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hotcube.grid import DEFAULT_GRID, Shape
from hotcube.operators.cube import grid_stats
from hotcube.operators.gistar import score_cube, top_k

SCHEMA = "lat_idx int, lon_idx int, t_idx int, point_count long"


def cube(spark, cells):
    return spark.createDataFrame([(*k, v) for k, v in cells.items()], SCHEMA)


def numpy_scores(cells, shape: Shape, radius=(1, 1, 1)):
    x = np.zeros((shape.n_lat, shape.n_lon, shape.n_t))
    for (i, j, k), v in cells.items():
        x[i, j, k] = v
    n = x.size
    mean = x.sum() / n
    s = math.sqrt(max((x ** 2).sum() / n - mean ** 2, 0.0))
    out = {}
    r0, r1, r2 = radius
    for i in range(shape.n_lat):
        for j in range(shape.n_lon):
            for k in range(shape.n_t):
                block = x[max(i - r0, 0):i + r0 + 1, max(j - r1, 0):j + r1 + 1, max(k - r2, 0):k + r2 + 1]
                w = block.size
                den = math.sqrt((n * w - w * w) / (n - 1)) * s if n > 1 else 0.0
                z = (block.sum() - mean * w) / den if den > 0 else None
                out[(i, j, k)] = (int(block.sum()), w, z)
    return out


def scored(spark, cells, shape=DEFAULT_GRID.shape, **kw):
    rows = score_cube(cube(spark, cells), shape, **kw).collect()
    return {(r["lat_idx"], r["lon_idx"], r["t_idx"]): r for r in rows}


def test_one_interior_point(spark):
    top = top_k(score_cube(cube(spark, {(25, 26, 14): 1}), DEFAULT_GRID.shape), 50).orderBy("rank").collect()
    assert [round(r["z_score"], 6) for r in top[:27]] == [50.248641] * 27
    assert (top[0]["lat_idx"], top[0]["lon_idx"], top[0]["t_idx"]) == (24, 25, 13)
    assert (top[26]["lat_idx"], top[26]["lon_idx"], top[26]["t_idx"]) == (26, 27, 15)
    assert (top[27]["lat_idx"], top[27]["lon_idx"], top[27]["t_idx"], round(top[27]["z_score"], 6)) == (0, 0, 0, -0.010831)
    assert (top[49]["lat_idx"], top[49]["lon_idx"], top[49]["t_idx"], round(top[49]["z_score"], 6)) == (0, 0, 15, -0.013266)


def test_corner_point(spark):
    s = scored(spark, {(0, 0, 0): 1})
    expect = {(0, 0, 0): (92.325511, 8), (0, 0, 1): (75.381253, 12), (0, 1, 1): (61.545828, 18),
              (1, 1, 1): (50.248641, 27)}
    for cell, (z, w) in expect.items():
        assert round(s[cell]["z_score"], 6) == z and s[cell]["nbr_size"] == w


def test_large_count_does_not_overflow(spark):
    counts = cube(spark, {(25, 26, 14): 46341})
    st_row = grid_stats(counts, DEFAULT_GRID.shape).first()
    assert int(st_row["sum_sq"]) == 46341 ** 2
    assert round(st_row["stddev"], 7) == 177.4475592
    s = scored(spark, {(25, 26, 14): 46341})
    assert round(s[(25, 26, 14)]["z_score"], 6) == 50.248641


def test_ramp(spark):
    shape = Shape(4, 4, 4)
    cells = {(i, j, k): 16 * i + 4 * j + k + 1 for i in range(4) for j in range(4) for k in range(4)}
    counts = cube(spark, cells)
    st_row = grid_stats(counts, shape).first()
    assert st_row["mean"] == 32.5 and round(st_row["stddev"], 6) == 18.472953
    s = scored(spark, cells, shape)
    assert s[(0, 0, 0)]["nbr_sum"] == 92 and round(s[(0, 0, 0)]["z_score"], 6) == -3.410391
    best = top_k(score_cube(counts, shape), 1).first()
    assert (best["lat_idx"], best["lon_idx"], best["t_idx"], best["nbr_sum"]) == (3, 2, 2, 918)
    assert round(best["z_score"], 6) == 4.972365


def test_block_covering_grid_is_null(spark):
    s = scored(spark, {(0, 0, 0): 3, (2, 1, 0): 1}, Shape(3, 3, 3))
    assert s[(1, 1, 1)]["nbr_size"] == 27 and s[(1, 1, 1)]["z_score"] is None


def test_no_points(spark):
    empty = spark.createDataFrame([], SCHEMA)
    st_row = grid_stats(empty, DEFAULT_GRID.shape).first()
    assert (st_row["total"], st_row["mean"], st_row["stddev"]) == (0, 0.0, 0.0)
    scores = score_cube(empty, DEFAULT_GRID.shape)
    assert scores.count() == 68200
    assert scores.where(F.col("z_score").isNotNull()).count() == 0
    assert top_k(scores, 50).count() == 0


def test_neighbourhood_sizes_of_default_grid(spark):
    s = score_cube(cube(spark, {(3, 3, 3): 2}), DEFAULT_GRID.shape)
    sizes = {r["nbr_size"]: r["count"] for r in s.groupBy("nbr_size").count().collect()}
    assert sizes == {8: 8, 12: 480, 18: 9306, 27: 58406}


def test_sum_law(spark, sf001):
    from hotcube import queries
    s = queries.gi_star(spark, sf001)
    a = s.agg(F.sum("nbr_sum"), F.sum(F.col("point_count") * F.col("nbr_size"))).first()
    assert a[0] == a[1]


cells_st = st.dictionaries(
    st.tuples(st.integers(0, 4), st.integers(0, 4), st.integers(0, 3)), st.integers(1, 50), max_size=12)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cells=cells_st, n_lat=st.integers(1, 5), n_lon=st.integers(1, 5), n_t=st.integers(1, 4),
       r=st.integers(0, 2), s=st.integers(0, 1))
def test_matches_numpy(spark, cells, n_lat, n_lon, n_t, r, s):
    shape = Shape(n_lat, n_lon, n_t)
    cells = {k: v for k, v in cells.items() if k[0] < n_lat and k[1] < n_lon and k[2] < n_t}
    want = numpy_scores(cells, shape, (r, r, s))
    got = scored(spark, cells, shape, radius=(r, r, s))
    assert set(got) == set(want)
    for cell, (x, w, z) in want.items():
        row = got[cell]
        assert row["nbr_sum"] == x and row["nbr_size"] == w
        if z is None:
            assert row["z_score"] is None
        else:
            assert row["z_score"] == pytest.approx(z, rel=1e-9, abs=1e-9)


def test_grouped_equals_separate(spark):
    a = {(1, 1, 1): 4, (2, 2, 2): 1}
    b = {(0, 0, 0): 2, (3, 1, 2): 7, (3, 2, 2): 1}
    shape = Shape(4, 3, 3)
    rows = [("a", *k, v) for k, v in a.items()] + [("b", *k, v) for k, v in b.items()]
    grouped = spark.createDataFrame(rows, "g string, " + SCHEMA)
    out = {(r["g"], r["lat_idx"], r["lon_idx"], r["t_idx"]): r["z_score"]
           for r in score_cube(grouped, shape, keys=["g"]).collect()}
    for g, cells in (("a", a), ("b", b)):
        want = numpy_scores(cells, shape)
        for cell, (_, _, z) in want.items():
            assert out[(g, *cell)] == pytest.approx(z, rel=1e-9)


def test_exact_top_k_falls_back_to_dense(spark):
    from hotcube.operators.gistar import exact_top_k
    one = cube(spark, {(25, 26, 14): 1})
    want = [tuple(r) for r in top_k(score_cube(one, DEFAULT_GRID.shape), 50).select(
        "rank", "lat_idx", "lon_idx", "t_idx", "z_score").orderBy("rank").collect()]
    got = [tuple(r) for r in exact_top_k(one, DEFAULT_GRID.shape, k=50).select(
        "rank", "lat_idx", "lon_idx", "t_idx", "z_score").orderBy("rank").collect()]
    assert got == want and len(got) == 50


def test_exact_top_k_per_group(spark):
    from hotcube.operators.gistar import exact_top_k
    rng = np.random.default_rng(5)
    rows = [("busy", int(i), int(j), int(t), int(rng.integers(1, 9)))
            for i, j, t in {(int(a), int(b), int(c)) for a, b, c in rng.integers(0, [6, 6, 5], size=(60, 3))}]
    rows.append(("sparse", 2, 2, 2, 3))
    counts = spark.createDataFrame(rows, "g string, " + SCHEMA)
    shape = Shape(6, 6, 5)
    want = sorted(tuple(r) for r in top_k(score_cube(counts, shape, keys=["g"]), 10, keys=["g"]).select(
        "g", "rank", "lat_idx", "lon_idx", "t_idx", "z_score").collect())
    got = sorted(tuple(r) for r in exact_top_k(counts, shape, keys=["g"], k=10).select(
        "g", "rank", "lat_idx", "lon_idx", "t_idx", "z_score").collect())
    assert got == want
