"""Analyses on the test tables, checked by laws and by brute-force recomputation."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hotcube import queries as Q
from hotcube.grid import DEFAULT_GRID
from hotcube.plans import analyses as an
from hotcube.plans.hotspots import hotspots, hotspots_from_lines, line_counts


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def trips(spark, sf001):
    return spark.read.parquet(f"{sf001}/taxi_trips.parquet")


@pytest.fixture(scope="module")
def lines(spark, sf001):
    return spark.read.parquet(f"{sf001}/trip_lines.parquet")


def _top_cells(df):
    return [(r["lat_idx"], r["lon_idx"], r["t_idx"], round(r["z_score"], 9)) for r in df.orderBy("rank").collect()]


def _labelled_to_idx(df):
    return [(r["lat_cell"] - 4050, r["lon_cell"] + 7425, r["t_idx"], round(r["z_score"], 9))
            for r in df.orderBy("rank").collect()]


def test_count_laws(spark, sf001, lines):
    counts = line_counts(lines)
    total = counts.agg(F.sum("point_count")).first()[0]
    assert total == Q.clip_envelope(spark, sf001).count()
    hist = an.cell_count_histogram(counts).collect()
    assert sum(r["cells"] for r in hist) == 68200
    assert sum(r["cells"] * r["point_count"] for r in hist) == total
    roll = {r["level"]: r for r in an.cell_rollup(counts).where(F.col("level") == "all").collect()}
    assert roll["all"]["point_count"] == total
    per_day = an.occupied_cells_per_day(counts).collect()
    assert len(per_day) == 31 and sum(r["points"] for r in per_day) == total


def test_rollup_levels(lines):
    counts = line_counts(lines)
    out = an.cell_rollup(counts)
    levels = {r["level"]: r["count"] for r in out.groupBy("level").count().collect()}
    assert levels["cell"] == counts.count() and levels["all"] == 1
    assert levels["day"] == counts.select("t_idx").distinct().count()


def test_presets(spark, sf001, trips):
    dims = {r["preset_id"]: r for r in Q.grid_dimensions(spark, sf001).collect()}
    assert (dims[1]["n_lat"], dims[1]["n_lon"], dims[1]["n_cells"]) == (40, 55, 68200)
    assert (dims[8]["valid"], dims[8]["problem"]) == (False, "lat_box")
    assert (dims[9]["valid"], dims[9]["problem"]) == (False, "cell")
    assert (dims[5]["n_lat"], dims[5]["n_lon"], dims[5]["n_t"]) == (3, 3, 3)
    assert dims[4]["n_cells"] == 60480
    allp = Q.hotspots_all_presets(spark, sf001)
    assert allp.where(F.col("preset_id").isin(8, 9)).count() == 0
    assert _top_cells(allp.where(F.col("preset_id") == 1)) == _labelled_to_idx(hotspots(trips))


def test_multiscale_first_size_equals_default(trips):
    out = an.multiscale_hotspots(trips)
    assert _top_cells(out.where(F.col("cell_deg") == 0.01)) == _labelled_to_idx(hotspots(trips, k=20))
    assert {r[0]: r[1] for r in out.groupBy("cell_deg").count().collect()} == {0.01: 20, 0.02: 20, 0.04: 20}


def test_vendor_and_month_cubes_equal_filtered_runs(trips):
    by_vendor = an.hotspots_by_vendor(trips)
    assert _top_cells(by_vendor.where(F.col("vendor_id") == 2)) == \
        _labelled_to_idx(hotspots(trips.where(F.col("vendor_id") == 2)))
    monthly = an.monthly_hotspots(trips)
    march = trips.where((F.year("pickup_ts") == 2015) & (F.month("pickup_ts") == 3))
    assert _top_cells(monthly.where(F.col("month") == F.to_date(F.lit("2015-03-01")))) == _labelled_to_idx(hotspots(march))


def test_passenger_weights_of_one_equal_counts(trips):
    ones = trips.withColumn("passenger_count", F.lit(1))
    assert _sorted(an.passenger_weighted_hotspots(ones)) == _sorted(hotspots(trips))


def test_dedup_ignores_repeats(lines):
    from hotcube.plans.hotspots import dedup_hotspots
    once = dedup_hotspots(lines)
    tripled = lines.unionByName(lines).unionByName(lines)
    assert _sorted(dedup_hotspots(tripled)) == _sorted(once)


def test_repeating_every_line_keeps_scores(lines):
    assert _top_cells_l(hotspots_from_lines(lines.unionByName(lines))) == _top_cells_l(hotspots_from_lines(lines))


def _top_cells_l(df):
    return [(r["lat_cell"], r["lon_cell"], r["t_idx"], round(r["z_score"], 9)) for r in df.orderBy("rank").collect()]


def test_daily_spatial_matches_numpy(lines):
    counts = line_counts(lines)
    out = an.daily_spatial_gi(counts).where(F.col("t_idx") == 3).collect()
    x = np.zeros((40, 55))
    for r in counts.where(F.col("t_idx") == 3).collect():
        x[r["lat_idx"], r["lon_idx"]] = r["point_count"]
    n, mean = x.size, x.mean()
    s = math.sqrt(max((x ** 2).mean() - mean ** 2, 0))
    for r in out:
        i, j = r["lat_idx"], r["lon_idx"]
        block = x[max(i - 1, 0):i + 2, max(j - 1, 0):j + 2]
        w = block.size
        z = (block.sum() - mean * w) / (math.sqrt((n * w - w * w) / (n - 1)) * s)
        assert r["nbr_size"] == w and r["z_score"] == pytest.approx(z, rel=1e-9)


def test_sparse_top_equals_dense_when_exact(trips):
    sparse = an.sparse_hotspots(trips).orderBy("rank").collect()
    assert all(r["exact"] for r in sparse)
    dense = an.hotspots_elapsed_days(trips).orderBy("rank").collect()
    assert [(r["lat_idx"] + 4050, r["lon_idx"] - 7425, r["t_idx"], round(r["z_score"], 9)) for r in sparse] == \
        [(r["lat_cell"], r["lon_cell"], r["t_idx"], round(r["z_score"], 9)) for r in dense]


def test_significance(spark, sf001):
    rows = Q.significant_cells(spark, sf001).collect()
    assert rows
    for r in rows[:200]:
        assert r["p_value"] == pytest.approx(math.erfc(abs(r["z_score"]) / math.sqrt(2)), rel=1e-12)
        assert r["kind"] == ("hot" if r["z_score"] > 0 else "cold")
        assert r["confidence"] == (99 if abs(r["z_score"]) >= 2.576 else 95 if abs(r["z_score"]) >= 1.96 else 90)


def test_sketches_within_bounds(spark, sf001, lines):
    counts = line_counts(lines)
    values = sorted(r[0] for r in counts.select("point_count").collect())
    n = len(values)
    for r in Q.approx_count_quantiles(spark, sf001).collect():
        positions = [i + 1 for i, v in enumerate(values) if v == r["point_count"]]
        assert positions and min(abs(p - r["p"] * n) for p in positions) <= 0.01 * n + 1
    exact = {tuple(r[:3]): r[3] for r in counts.collect()}
    total = sum(exact.values())
    heavy = {tuple(r[:3]): r[3] for r in Q.approx_heavy_cells(spark, sf001).collect()}
    for cell, c in exact.items():
        if c >= 0.001 * total:
            assert cell in heavy
    for cell, est in heavy.items():
        assert exact[cell] >= 0.0009 * total and abs(est - exact[cell]) <= 0.0001 * total
    per_day = {r["t_idx"]: r["occupied"] for r in an.occupied_cells_per_day(counts).collect()}
    for r in Q.approx_occupied_cells(spark, sf001).collect():
        assert abs(r["occupied"] - per_day[r["t_idx"]]) <= 0.05 * per_day[r["t_idx"]]


def test_elapsed_days_labels(trips):
    from datetime import date
    for r in an.hotspots_elapsed_days(trips).collect():
        assert (r["day"] - date(2015, 1, 1)).days == r["t_idx"]


def test_churn_statuses(trips):
    monthly = an.monthly_hotspots(trips)
    churn = an.hotspot_churn(monthly).collect()
    for r in churn:
        assert r["status"] == ("stayed" if r["rank_m1"] and r["rank_m2"] else "entered" if r["rank_m2"] else "left")
    assert sum(1 for r in churn if r["rank_m1"]) == 50


def test_grid_default_sizes():
    assert DEFAULT_GRID.shape.n_cells == 68200
    coarse = DEFAULT_GRID.with_(cell_deg=0.02)
    assert (coarse.n_lat, coarse.n_lon) == (20, 28)
    coarser = DEFAULT_GRID.with_(cell_deg=0.04)
    assert (coarser.n_lat, coarser.n_lon) == (10, 14)
