"""Cube operators: cell counts, grid statistics, the dense grid and neighbourhood sums.

The count cube is kept **sparse** (occupied cells only) until the very end:

* ``cell_counts`` is one hash aggregate with a map-side partial step, so even a
  cell holding a third of all points costs one row per map task before the
  shuffle.  Its output is bounded by the number of grid cells, not by the input.
* ``grid_stats`` needs only sums over occupied cells (empty cells add nothing to
  Σx or Σx²) and divides by the full cell count ``n``.
* ``neighbour_contributions`` fans every occupied cell out to the cells of its
  block (27 for 3 × 3 × 3).  Unioned with one zero row per grid cell and
  grouped once, this yields the dense cube *and* the neighbourhood sums in a
  single shuffle, with no join against the grid.

``dims`` is a :class:`~hotcube.grid.Shape` (one grid; sizes become literals) or
a DataFrame ``keys + (n_lat, n_lon, n_t)`` (one grid per group, all scored in
the same job).
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcube.functions import cells as C
from hotcube.grid import Shape

CELL = ["lat_idx", "lon_idx", "t_idx"]
DIMS = ["n_lat", "n_lon", "n_t"]


def cell_counts(cells: DataFrame, keys=(), weight: str | None = None) -> DataFrame:
    """Points per occupied cell: ``keys + CELL + point_count``.

    With ``weight`` each point adds that column's value (null adds 0) instead of one.
    """
    if weight is None:
        agg = F.count(F.lit(1))
    else:
        agg = F.sum(F.coalesce(F.col(weight).cast("long"), F.lit(0)))
    return cells.groupBy(*keys, *CELL).agg(agg.cast("long").alias("point_count"))


def with_dims(df: DataFrame, dims, keys=()) -> DataFrame:
    """Attach ``n_lat``, ``n_lon``, ``n_t`` to every row."""
    if isinstance(dims, Shape):
        return df.withColumns({"n_lat": F.lit(dims.n_lat), "n_lon": F.lit(dims.n_lon),
                               "n_t": F.lit(dims.n_t)})
    return df.join(dims.select(*keys, *DIMS), list(keys))


def _stat_columns(n: Column, total: Column, sum_sq: Column) -> dict[str, Column]:
    mean = total / n
    var = sum_sq.cast("double") / n - mean * mean
    return {"mean": mean, "stddev": F.sqrt(F.greatest(var, F.lit(0.0)))}


def grid_stats(counts: DataFrame, dims, keys=()) -> DataFrame:
    """Per grid: ``n_cells``, ``total``, exact ``sum_sq``, ``mean`` and population ``stddev``.

    Empty cells count as zeros: the mean is Σx / n over all n cells and the
    deviation is sqrt(Σx² / n - mean²), a tiny negative radicand taken as 0.
    """
    sq = F.col("point_count").cast("decimal(38,0)")
    sums = counts.groupBy(*keys).agg(
        F.sum("point_count").cast("long").alias("total"),
        F.sum(sq * sq).cast("decimal(38,0)").alias("sum_sq"))
    if isinstance(dims, Shape):
        base = sums.withColumns({"n_lat": F.lit(dims.n_lat), "n_lon": F.lit(dims.n_lon),
                                 "n_t": F.lit(dims.n_t)})
    else:
        base = dims.select(*keys, *DIMS).join(sums, list(keys), "left")
    n = (F.col("n_lat").cast("long") * F.col("n_lon") * F.col("n_t")).alias("n_cells")
    base = base.select(*keys, *DIMS, n,
                       F.coalesce("total", F.lit(0).cast("long")).alias("total"),
                       F.coalesce("sum_sq", F.lit(0).cast("decimal(38,0)")).alias("sum_sq"))
    return base.withColumns(_stat_columns(F.col("n_cells"), F.col("total"), F.col("sum_sq")))


CELLS_PER_TASK = 2_000_000


def grid_cells(spark, dims, keys=()) -> DataFrame:
    """Every cell of the grid(s): ``keys + CELL``.

    A single grid is a range of cell ids split into tasks of about
    ``CELLS_PER_TASK`` cells, so a small grid does not become thousands of
    empty tasks on a large cluster and a very fine grid still spreads out.
    """
    if isinstance(dims, Shape):
        per_lat = dims.n_lon * dims.n_t
        parts = max(1, -(-dims.n_cells // CELLS_PER_TASK))
        ids = spark.range(0, dims.n_cells, 1, parts)
        return ids.select(
            F.expr(f"id div {per_lat}").cast("int").alias("lat_idx"),
            F.expr(f"(id div {dims.n_t}) % {dims.n_lon}").cast("int").alias("lon_idx"),
            F.expr(f"id % {dims.n_t}").cast("int").alias("t_idx"))
    # One row per (group, lat_idx) first, spread over tasks, then the other axes.
    rows = dims.select(*keys, *DIMS, F.explode(F.sequence(F.lit(0), F.col("n_lat") - 1)).alias("lat_idx"))
    rows = rows.repartition(*keys, "lat_idx")
    rows = rows.select(*keys, "lat_idx", "n_t",
                       F.explode(F.sequence(F.lit(0), F.col("n_lon") - 1)).alias("lon_idx"))
    rows = rows.select(*keys, "lat_idx", "lon_idx",
                       F.explode(F.sequence(F.lit(0), F.col("n_t") - 1)).alias("t_idx"))
    return rows.select(*keys, F.col("lat_idx").cast("int"), F.col("lon_idx").cast("int"),
                       F.col("t_idx").cast("int"))


def block_offsets(radius=(1, 1, 1)) -> list[tuple[int, int, int]]:
    r_lat, r_lon, r_t = radius
    return list(product(range(-r_lat, r_lat + 1), range(-r_lon, r_lon + 1), range(-r_t, r_t + 1)))


def neighbour_contributions(counts: DataFrame, dims, keys=(), radius=(1, 1, 1)) -> DataFrame:
    """Each occupied cell's count sent to every in-grid cell of its block.

    Rows: ``keys + CELL + own + nbr``; ``own`` is the count only on the cell itself.
    Summing ``nbr`` per target cell gives the neighbourhood sum X; off-grid
    positions are skipped (no wrap-around).
    """
    offs = F.array(*[F.struct(F.lit(a).alias("d_lat"), F.lit(b).alias("d_lon"), F.lit(c).alias("d_t"))
                     for a, b, c in block_offsets(radius)])
    src = with_dims(counts, dims, keys)
    fan = src.select(*keys, *CELL, "point_count", *DIMS, F.inline(offs))
    tgt = {
        "lat_idx": F.col("lat_idx") + F.col("d_lat"),
        "lon_idx": F.col("lon_idx") + F.col("d_lon"),
        "t_idx": F.col("t_idx") + F.col("d_t"),
    }
    in_grid = (tgt["lat_idx"].between(0, F.col("n_lat") - 1)
               & tgt["lon_idx"].between(0, F.col("n_lon") - 1)
               & tgt["t_idx"].between(0, F.col("n_t") - 1))
    is_self = (F.col("d_lat") == 0) & (F.col("d_lon") == 0) & (F.col("d_t") == 0)
    return fan.where(in_grid).select(
        *keys,
        *[v.cast("int").alias(k) for k, v in tgt.items()],
        F.when(is_self, F.col("point_count")).otherwise(F.lit(0)).cast("long").alias("own"),
        F.col("point_count").cast("long").alias("nbr"))


def neighbourhood_cube(counts: DataFrame, dims, keys=(), radius=(1, 1, 1), dense=True) -> DataFrame:
    """``keys + CELL + point_count + nbr_sum`` for every cell (dense) or every reached cell."""
    contrib = neighbour_contributions(counts, dims, keys, radius)
    if dense:
        zeros = grid_cells(counts.sparkSession, dims, keys).withColumns(
            {"own": F.lit(0).cast("long"), "nbr": F.lit(0).cast("long")})
        contrib = contrib.unionByName(zeros)
    return contrib.groupBy(*keys, *CELL).agg(
        F.sum("own").cast("long").alias("point_count"),
        F.sum("nbr").cast("long").alias("nbr_sum"))


def dense_cube(counts: DataFrame, dims, keys=()) -> DataFrame:
    """Every grid cell with its count, 0 where empty."""
    zeros = grid_cells(counts.sparkSession, dims, keys).withColumn("point_count", F.lit(0).cast("long"))
    return (counts.select(*keys, *CELL, "point_count").unionByName(zeros)
            .groupBy(*keys, *CELL).agg(F.sum("point_count").cast("long").alias("point_count")))


def block_size_column(dims, radius=(1, 1, 1)) -> Column:
    if isinstance(dims, Shape):
        return C.block_size(dims.n_lat, dims.n_lon, dims.n_t, radius)
    return C.block_size("n_lat", "n_lon", "n_t", radius)
