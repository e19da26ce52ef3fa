"""Approximate summaries of points and cell counts, built on Spark's sketches.

* quantiles of the per-cell counts: ``percentile_approx`` (a Greenwald-Khanna
  style summary merged across tasks);
* distinct occupied locations per day: ``approx_count_distinct``
  (HyperLogLog++) over the raw points, with no exact distinct shuffle;
* heavy cells: ``approx_top_k``, a frequent-items summary of bounded size that
  is merged across tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcube.grid import DEFAULT_GRID, GridSpec

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def cell_id(grid: GridSpec = DEFAULT_GRID):
    """A cell as one long: (lat_idx · n_lon + lon_idx) · n_t + t_idx."""
    return ((F.col("lat_idx").cast("long") * grid.n_lon + F.col("lon_idx")) * grid.n_steps + F.col("t_idx"))


def approx_count_quantiles(counts: DataFrame, ps=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """One row per p: a count value whose rank is within about N/accuracy of p·N."""
    q = counts.agg(F.percentile_approx("point_count", list(ps), accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"), F.col("q").alias("v"))
    return q.select(F.inline(pairs)).select(F.col("p").cast("double"), F.col("v").cast("long").alias("point_count"))


def approx_occupied_cells(cells: DataFrame, rsd: float = 0.01, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Per day index with points, the approximate number of distinct occupied locations."""
    loc = F.col("lat_idx").cast("long") * grid.n_lon + F.col("lon_idx")
    return cells.groupBy("t_idx").agg(F.approx_count_distinct(loc, rsd).cast("long").alias("occupied"))


def approx_heavy_cells(cells: DataFrame, share: float = 0.001, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Cells holding about ``share`` of all points or more, with estimated counts, in one pass.

    The summary tracks 40 cells for each that can be heavy, which keeps every
    estimate within a tenth of ``share`` above the true count: no heavy cell is
    missed, and none with under 0.9 · ``share`` is reported.
    """
    heavy = math.ceil(1 / (0.9 * share))
    found = cells.select(cell_id(grid).alias("cell")).agg(
        F.expr(f"approx_top_k(cell, {heavy}, {40 * heavy})").alias("top"), F.count(F.lit(1)).alias("n"))
    per_lat = grid.n_lon * grid.n_steps
    return found.select("n", F.inline("top").alias("cell", "est_count")).where(F.col("est_count") >= F.lit(share) * F.col("n")).select(
        (F.col("cell") / per_lat).cast("int").alias("lat_idx"),
        ((F.col("cell") / grid.n_steps).cast("long") % grid.n_lon).cast("int").alias("lon_idx"),
        (F.col("cell") % grid.n_steps).cast("int").alias("t_idx"), F.col("est_count").cast("long"))
