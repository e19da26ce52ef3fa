"""Analyses built on the scored cube: slices, rankings, reports and multi-cube studies.

Every function takes DataFrames (and plain parameters) and returns a lazy
DataFrame.  Multi-cube studies (per vendor, per month, per day, per preset,
per cell size) score all their cubes in one job, keyed by the group column.
"""

from __future__ import annotations

import logging
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hotcube.functions import cells as C
from hotcube.grid import DEFAULT_GRID, GridSpec, Shape, elapsed_days_grid, preset_from_row
from hotcube.operators.cube import CELL, cell_counts, dense_cube, grid_stats
from hotcube.operators.gistar import exact_top_k, score_cube, top_k
from hotcube.operators.points import label_cells
from hotcube.plans.hotspots import (HOTSPOT_COLUMNS, ranked_hotspots, score_grid,
                                    trip_counts)
from hotcube.plans.multigrid import distinct_points_in_any_grid, grid_dims_frame, multi_grid_cells
from hotcube.sources.trips import trip_points

log = logging.getLogger(__name__)

# Two-sided significance levels of the standard normal: |z| at 90, 95 and 99 % confidence.
Z_90, Z_95, Z_99 = 1.645, 1.960, 2.576


# ---------------------------------------------------------------- grid-wide figures

def grid_mean(counts: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    return grid_stats(counts, grid.shape).select("n_cells", "total", "mean")


def grid_stddev(counts: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    return grid_stats(counts, grid.shape).select("n_cells", "sum_sq", "stddev")


def cell_count_histogram(counts: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """How many grid cells hold each count, 0 included when any cell is empty.

    Built from the occupied cells alone: the zero bucket is n minus their number.
    """
    occupied = counts.groupBy("point_count").agg(F.count(F.lit(1)).alias("cells"))
    empty = counts.agg((F.lit(grid.n_cells) - F.count(F.lit(1))).alias("cells")) \
        .select(F.lit(0).cast("long").alias("point_count"), "cells").where(F.col("cells") > 0)
    return occupied.unionByName(empty).select(F.col("point_count").cast("long"),
                                              F.col("cells").cast("long"))


def occupied_cells_per_day(counts: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    days = counts.sparkSession.range(grid.n_steps).select(F.col("id").cast("int").alias("t_idx"))
    per_day = counts.groupBy("t_idx").agg(
        F.count(F.when(F.col("point_count") > 0, 1)).alias("occupied"),
        F.sum("point_count").alias("points"), F.max("point_count").alias("max_count"))
    out = days.join(per_day, "t_idx", "left")
    return out.select("t_idx", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                 for c in ("occupied", "points", "max_count")])


def cell_rollup(counts: DataFrame) -> DataFrame:
    """Cell, location, day and grand totals in one grouping-sets aggregate."""
    agg = counts.groupingSets([["lat_idx", "lon_idx", "t_idx"], ["lat_idx", "lon_idx"], ["t_idx"], []],
                              "lat_idx", "lon_idx", "t_idx")
    out = agg.agg(F.sum("point_count").cast("long").alias("point_count"),
                  F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, "cell").when(F.col("gid") == 1, "location")
              .when(F.col("gid") == 6, "day").otherwise("all"))
    return out.select(level.alias("level"), "lat_idx", "lon_idx", "t_idx", "point_count")


# ---------------------------------------------------------------- slices

def count_slice(counts: DataFrame, t: int = 0, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    return dense_cube(counts, grid.shape).where(F.col("t_idx") == t).select("lat_idx", "lon_idx", "point_count")


def score_slice(scores: DataFrame, t: int = 14) -> DataFrame:
    """One day of an already scored cube (the filter runs after scoring)."""
    return scores.where(F.col("t_idx") == t).select(
        "lat_idx", "lon_idx", "z_score", F.round("z_score", 2).alias("z_2dp"))


def as_matrix(plane: DataFrame, value: str, n_lon: int, dtype: str) -> DataFrame:
    """One row per lat_idx, one column ``lon_J`` per longitude index."""
    wide = plane.groupBy("lat_idx").pivot("lon_idx", list(range(n_lon))).agg(F.first(value))
    return wide.select(F.col("lat_idx").cast("int"),
                       *[F.col(str(j)).cast(dtype).alias(f"lon_{j}") for j in range(n_lon)])


def count_slice_matrix(counts: DataFrame, t: int = 0, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    return as_matrix(count_slice(counts, t, grid), "point_count", grid.n_lon, "bigint")


def score_slice_matrix(scores: DataFrame, t: int = 14, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    return as_matrix(score_slice(scores, t), "z_2dp", grid.n_lon, "double")


# ---------------------------------------------------------------- rankings

def top_coldspots(scores: DataFrame, k: int = 50) -> DataFrame:
    return top_k(scores, k, ascending=True).select("rank", *CELL, "z_score")


def daily_top_hotspots(scores: DataFrame, k: int = 5) -> DataFrame:
    return top_k(scores, k, keys=["t_idx"]).select("t_idx", "rank", "lat_idx", "lon_idx", "z_score")


@F.pandas_udf(T.DoubleType())
def two_sided_p(z: pd.Series) -> pd.Series:
    """2·(1 - Φ(|z|)) = erfc(|z| / √2) by its continued fraction, which is exact to double precision from |z| = 1.6 on."""
    x, rest = z.abs().to_numpy() / math.sqrt(2.0), 0.0
    for k in range(200, 0, -1):
        rest = k / 2 / (x + rest)
    return pd.Series(np.exp(-x * x) / (math.sqrt(math.pi) * (x + rest)))


def significant_cells(scores: DataFrame) -> DataFrame:
    z = F.col("z_score")
    sig = scores.where(z.isNotNull() & (F.abs(z) >= Z_90))
    conf = F.when(F.abs(z) >= Z_99, 99).when(F.abs(z) >= Z_95, 95).otherwise(90)
    return sig.select(*CELL, "z_score", two_sided_p(z).alias("p_value"),
                      F.when(z > 0, "hot").otherwise("cold").alias("kind"), conf.alias("confidence"))


def busiest_cells(counts: DataFrame, hot: DataFrame, k: int = 50, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Top k cells by raw count; ``hot`` are labelled hot spots (at most k rows, broadcast)."""
    order = [F.col("point_count").desc(), *[F.col(c).asc() for c in CELL]]
    top = counts.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    hot_cells = hot.select((F.col("lat_cell") - grid.lat_label_offset).cast("int").alias("lat_idx"),
                           (F.col("lon_cell") - grid.lon_label_offset).cast("int").alias("lon_idx"),
                           "t_idx", F.lit(True).alias("in_top_hotspots"))
    out = top.join(F.broadcast(hot_cells), CELL, "left")
    return out.select(F.col("rank").cast("int"), *CELL, "point_count",
                      F.coalesce("in_top_hotspots", F.lit(False)).alias("in_top_hotspots"))


def hotspot_report(scores: DataFrame, k: int = 50, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    top = top_k(scores, k)
    return label_cells(top, grid).select(*HOTSPOT_COLUMNS, "point_count", "total", "mean", "stddev")


def hotspot_day_profile(scores: DataFrame, k: int = 50, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Every day of each top-k location: its count, whether it is hot that day, its best rank."""
    top = top_k(scores, k).select("rank", *CELL, "point_count")
    locs = top.groupBy("lat_idx", "lon_idx").agg(F.min("rank").cast("int").alias("best_rank"))
    grid_rows = locs.select("lat_idx", "lon_idx", "best_rank",
                            F.explode(F.sequence(F.lit(0), F.lit(grid.n_steps - 1))).alias("t_idx"))
    hot = top.select(*CELL, F.lit(True).alias("is_hot"))
    # Only this bounded set of cells (k locations × n_t days) is looked up in the scored cube.
    counts = scores.select(*CELL, "point_count")
    out = grid_rows.join(counts, CELL, "left").join(hot, CELL, "left")
    return out.select(*CELL, F.coalesce("point_count", F.lit(0)).cast("long").alias("point_count"),
                      F.coalesce("is_hot", F.lit(False)).alias("is_hot"), "best_rank")


# ---------------------------------------------------------------- variants of the composed query

def hotspots_elapsed_days(trips: DataFrame, start: str = "2015-01-01 00:00:00", days: int = 181,
                          k: int = 50) -> DataFrame:
    grid = elapsed_days_grid(start, days)
    top = label_cells(exact_top_k(trip_counts(trips, grid), grid.shape, k=k).select("rank", *CELL, "z_score"), grid)
    day = F.date_add(F.to_date(F.lit(start[:10])), F.col("t_idx"))
    return top.select("rank", "lat_cell", "lon_cell", "t_idx", day.alias("day"), "z_score")


def sparse_hotspots(trips: DataFrame, grid: GridSpec | None = None, k: int = 50) -> DataFrame:
    """Top k scoring only cells whose block holds a point; ``exact`` says whether it equals the dense top k."""
    grid = grid or elapsed_days_grid()
    scores = score_cube(trip_counts(trips, grid), grid.shape, dense=False)
    top = top_k(scores, k)
    whole = Window.partitionBy()
    exact = (F.count(F.lit(1)).over(whole) == k) & (F.min("z_score").over(whole) >= 0)
    return top.select(F.col("rank").cast("int"), *CELL, "z_score", exact.alias("exact"))


def dropoff_hotspots(trips: DataFrame, grid: GridSpec = DEFAULT_GRID, k: int = 50) -> DataFrame:
    return ranked_hotspots(trip_counts(trips, grid, which="dropoff"), grid, k)


def passenger_weighted_hotspots(trips: DataFrame, grid: GridSpec = DEFAULT_GRID, k: int = 50) -> DataFrame:
    return ranked_hotspots(trip_counts(trips, grid, weight="passenger_count"), grid, k)


def custom_neighborhood_gi(counts: DataFrame, r: int = 2, s: int = 1, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    if r < 0 or s < 0:
        raise ValueError("block radii must be >= 0")
    scores = score_cube(counts, grid.shape, radius=(r, r, s))
    return scores.select(*CELL, "nbr_size", "nbr_sum", "z_score")


def daily_spatial_gi(counts: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Each day scored on its own latitude × longitude plane with a 3 × 3 block."""
    planes = counts.select(F.col("t_idx").alias("day"), "lat_idx", "lon_idx",
                           F.lit(0).alias("t_idx"), "point_count")
    spark = counts.sparkSession
    dims = spark.range(grid.n_steps).select(F.col("id").cast("int").alias("day"),
                                            F.lit(grid.n_lat).alias("n_lat"), F.lit(grid.n_lon).alias("n_lon"),
                                            F.lit(1).alias("n_t"))
    scores = score_cube(planes, dims, keys=["day"], radius=(1, 1, 0))
    return scores.select("lat_idx", "lon_idx", F.col("day").cast("int").alias("t_idx"),
                         "nbr_size", "nbr_sum", "z_score")


# ---------------------------------------------------------------- per-group cubes

def hotspots_by_vendor(trips: DataFrame, grid: GridSpec = DEFAULT_GRID, k: int = 50) -> DataFrame:
    counts = trip_counts(trips, grid, keys=("vendor_id",))
    top = exact_top_k(counts, grid.shape, keys=["vendor_id"], k=k)
    return top.select("vendor_id", "rank", *CELL, "z_score")


def monthly_hotspots(trips: DataFrame, grid: GridSpec = DEFAULT_GRID, k: int = 50) -> DataFrame:
    """Each calendar month of pickups forms its own day-of-month cube."""
    with_month = trips.withColumn("month", F.trunc(F.col("pickup_ts").cast("date"), "month"))
    counts = trip_counts(with_month, grid, keys=("month",))
    top = exact_top_k(counts, grid.shape, keys=["month"], k=k)
    return top.select("month", "rank", *CELL, "z_score")


def hotspot_churn(monthly: DataFrame, m1: str = "2015-01", m2: str = "2015-02") -> DataFrame:
    def month_rows(m, name):
        first = F.to_date(F.lit(f"{m}-01"))
        return monthly.where(F.col("month") == first).select(*CELL, F.col("rank").alias(name))
    both = month_rows(m1, "rank_m1").join(month_rows(m2, "rank_m2"), CELL, "full")
    status = (F.when(F.col("rank_m1").isNotNull() & F.col("rank_m2").isNotNull(), "stayed")
               .when(F.col("rank_m2").isNotNull(), "entered").otherwise("left"))
    return both.select(*CELL, status.alias("status"), F.col("rank_m1").cast("int"), F.col("rank_m2").cast("int"))


def hotspot_persistence(monthly: DataFrame) -> DataFrame:
    return monthly.groupBy("lat_idx", "lon_idx").agg(
        F.countDistinct("month").cast("int").alias("months_hot"),
        F.countDistinct("month", "t_idx").cast("int").alias("days_hot"),
        F.max("z_score").alias("best_z"), F.min("month").alias("first_month"))


def multiscale_hotspots(trips: DataFrame, sizes=(0.01, 0.02, 0.04), k: int = 20,
                        base: GridSpec = DEFAULT_GRID) -> DataFrame:
    grids = {float(c): base.with_(cell_deg=c, name=f"cell_{c}") for c in sizes}
    points = distinct_points_in_any_grid(trip_points(trips), grids)
    cells = multi_grid_cells(points, grids, "cell_deg", "double")
    counts = cell_counts(cells, keys=["cell_deg"])
    dims = grid_dims_frame(trips.sparkSession, grids, "cell_deg", "double")
    top = exact_top_k(counts, dims, keys=["cell_deg"], k=k)
    return top.select("cell_deg", "rank", *CELL, "z_score")


# ---------------------------------------------------------------- grid presets

def _exact_ceil_div(a, b):
    q0 = F.floor(a / b).cast("decimal(10,0)")  # few enough digits for an exact product
    q1 = F.when(a - q0 * b < 0, q0 - 1).otherwise(q0)
    return q1 + F.when(a - q1 * b > 0, 1).otherwise(0)


def grid_dimensions(presets: DataFrame) -> DataFrame:
    """Validate each preset and derive its axis sizes in exact decimal arithmetic."""
    def dec(c):
        return F.col(c).cast("string").cast("decimal(22,18)")
    axis = F.col("time_axis")
    problem = (F.when(~(F.col("lat_min") < F.col("lat_max")), "lat_box")
                .when(~(F.col("lon_min") < F.col("lon_max")), "lon_box")
                .when(~(F.col("cell_deg") > 0), "cell")
                .when(F.col("n_steps") < 1, "steps")
                .when(F.col("top_k") < 1, "top_k")
                .when(~axis.isin("day_of_month", "elapsed_days", "elapsed_hours"), "axis")
                .when((axis != "day_of_month") & F.col("start_ts").isNull(), "start"))
    valid = problem.isNull()
    n_lat = _exact_ceil_div(dec("lat_max") - dec("lat_min"), dec("cell_deg"))
    n_lon = _exact_ceil_div(dec("lon_max") - dec("lon_min"), dec("cell_deg"))
    out = presets.select(
        "preset_id", valid.alias("valid"), problem.alias("problem"),
        F.when(valid, n_lat).cast("int").alias("n_lat"), F.when(valid, n_lon).cast("int").alias("n_lon"),
        F.when(valid, F.col("n_steps")).cast("int").alias("n_t"))
    return out.withColumn("n_cells", (F.col("n_lat").cast("long") * F.col("n_lon") * F.col("n_t")))


def valid_presets(presets: DataFrame) -> dict[int, GridSpec]:
    """The valid presets as grid specs (a small configuration table read on the driver).

    Invalid presets are logged with the check they fail.
    """
    checked = presets.join(grid_dimensions(presets), "preset_id").collect()
    grids = {}
    for row in checked:
        if row["valid"]:
            grids[int(row["preset_id"])] = preset_from_row(row)
        else:
            log.warning("grid preset %s (%s) is invalid: %s", row["preset_id"], row["preset_name"], row["problem"])
    return grids


def hotspots_all_presets(trips: DataFrame, presets: DataFrame) -> DataFrame:
    """Each valid preset's own top k, all presets scored in one job."""
    grids = valid_presets(presets)
    spark = trips.sparkSession
    dims = grid_dims_frame(spark, grids, "preset_id")
    if not grids:
        return dims.select("preset_id", F.lit(1).alias("rank"), *[F.lit(0).alias(c) for c in CELL],
                           F.lit(0.0).alias("z_score")).where(F.lit(False))
    cells = multi_grid_cells(distinct_points_in_any_grid(trip_points(trips), grids), grids, "preset_id")
    counts = cell_counts(cells, keys=["preset_id"])
    top = exact_top_k(counts, dims, keys=["preset_id"], k="top_k")
    return top.select("preset_id", F.col("rank").cast("int"), *CELL, "z_score")


def preset_grid(presets: DataFrame, name: str) -> GridSpec:
    rows = presets.where(F.col("preset_name") == name).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one grid preset named {name!r}, found {len(rows)}")
    return preset_from_row(rows[0])


def hourly_hotspots(trips: DataFrame, presets: DataFrame, name: str = "core_hourly") -> DataFrame:
    grid = preset_grid(presets, name)
    top = exact_top_k(trip_counts(trips, grid), grid.shape, k=grid.top_k)
    hour = F.timestamp_add("HOUR", F.col("t_idx"), C.wallclock(grid.start_ts))
    return top.select(F.col("rank").cast("int"), *CELL, hour.alias("hour_start"), "z_score")


__all__ = [n for n in dir() if not n.startswith("_")] + ["Shape"]
