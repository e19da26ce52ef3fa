"""Getis-Ord Gi* scoring and ranking.

With ``n`` grid cells, ``x`` a cell's count, ``W`` the number of in-grid cells
in its block and ``X`` their point sum::

    mean = Σx / n,  S = sqrt(Σx² / n - mean²)
    z = (X - mean·W) / (sqrt((n·W - W²) / (n - 1)) · S)

This is Gi* with binary weights (Σw² = Σw = W); see Getis and Ord (1992) and
Ord and Getis (1995).  ``z`` is null, never NaN or infinite, when the
denominator is 0: no points, all counts equal, or a block covering the grid.

Statistics of a single grid are one row (a global aggregate), broadcast to the
cell rows.  Per-group statistics are joined on the group keys (one row per
group, so adaptive execution broadcasts them at run time).  The counts feed
both the statistics and the neighbourhood sums, so they are checkpointed once
(they hold at most one row per grid cell): the input is scanned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotcube.grid import Shape
from hotcube.session import materialize
from hotcube.operators.cube import (CELL, DIMS, block_size_column, grid_stats,
                                    neighbourhood_cube)

STAT_COLUMNS = ["n_cells", "total", "sum_sq", "mean", "stddev"]


def attach_stats(cells: DataFrame, stats: DataFrame, dims, keys=()) -> DataFrame:
    """Add the grid statistics (and, for per-group grids, the axis sizes) to every cell row."""
    if keys:
        return cells.join(stats, list(keys))
    # A global aggregate is exactly one row, so broadcasting it is safe at any scale.
    return cells.crossJoin(F.broadcast(stats.select(*STAT_COLUMNS)))


def gi_parts(nbr_sum: Column, nbr_size: Column, n: Column, mean: Column, stddev: Column) -> dict[str, Column]:
    w = nbr_size.cast("long")
    numerator = nbr_sum - mean * w
    spread = F.try_divide((n * w - w * w).cast("double"), (n - 1).cast("double"))
    denominator = F.sqrt(spread) * stddev
    z = F.when(denominator > 0, numerator / denominator)
    return {"numerator": numerator, "denominator": denominator, "z_score": z}


def score_cube(counts: DataFrame, dims, keys=(), radius=(1, 1, 1), dense: bool = True,
               stats: DataFrame | None = None) -> DataFrame:
    """Gi* for every cell of the grid(s).

    ``counts`` holds ``keys + CELL + point_count`` for occupied cells.  ``dims``
    is a Shape (with ``keys``: the same shape for every group that has points)
    or a DataFrame ``keys + n_lat, n_lon, n_t`` naming every group.  With
    ``dense`` every grid cell is scored (empty cells included, as they may be
    hot spots); otherwise only cells whose block holds a point, which is all a
    top-k needs when its k-th score is not negative (every other cell has X = 0
    and so a negative score).  ``stats`` are the grid's statistics if ``counts`` are only those of a part of it.

    Columns: ``keys + CELL + point_count, nbr_size, nbr_sum, numerator,
    denominator, z_score`` and the grid statistics.
    """
    keys = list(keys)
    counts = materialize(counts)
    if keys and isinstance(dims, Shape):
        # Same shape for every group that has points.
        dims = counts.select(*keys).distinct().withColumns(
            {"n_lat": F.lit(dims.n_lat), "n_lon": F.lit(dims.n_lon), "n_t": F.lit(dims.n_t)})
    stats = grid_stats(counts, dims, keys) if stats is None else stats
    cube = neighbourhood_cube(counts, dims, keys, radius, dense)
    cube = attach_stats(cube, stats, dims, keys)
    w = block_size_column(dims, radius)
    cube = cube.withColumn("nbr_size", w)
    parts = gi_parts(F.col("nbr_sum"), F.col("nbr_size"), F.col("n_cells"), F.col("mean"), F.col("stddev"))
    extra = DIMS if keys else []
    return cube.select(*keys, *CELL, "point_count", "nbr_size", "nbr_sum",
                       *[v.alias(k) for k, v in parts.items()], *STAT_COLUMNS, *extra)


def rank_order(ascending: bool = False, z: str = "z_score") -> list[Column]:
    first = F.col(z).asc() if ascending else F.col(z).desc()
    return [first, F.col("lat_idx").asc(), F.col("lon_idx").asc(), F.col("t_idx").asc()]


def top_k(scores: DataFrame, k: int | str = 50, keys=(), ascending: bool = False,
          z: str = "z_score", largest_k: int | None = None) -> DataFrame:
    """The ``k`` highest (or lowest) non-null scores, ``rank`` from 1, ties in cell order.

    Without ``keys`` this plans as one ``TakeOrderedAndProject``; with keys it is a
    row number per group, which Spark limits per group before the shuffle when
    ``k`` is a literal.  ``k`` may name a per-row column (a per-group limit); ``largest_k`` then
    gives Spark the literal bound.
    """
    keys = list(keys)
    order = rank_order(ascending, z)
    scored = scores.where(F.col(z).isNotNull())
    if not keys:
        top = scored.orderBy(*order).limit(int(k))
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    if not isinstance(k, str):
        return ranked.where(F.col("rank") <= int(k))
    if largest_k is not None:
        ranked = ranked.where(F.col("rank") <= int(largest_k))
    return ranked.where(F.col("rank") <= F.col(k))


def exact_top_k(counts: DataFrame, dims, keys=(), k: int | str = 50) -> DataFrame:
    """The dense top k of each grid, computed from the cells near points wherever that is exact.

    Cells that no point reaches have X = 0 and so a negative score; a top k of
    the reached cells is therefore the dense top k whenever it has k rows and
    its k-th score is not negative.  Groups where that does not hold (few
    points, or a k larger than the reached cells) are scored densely, so the
    result always equals :func:`top_k` of the dense cube, while the work grows
    with the occupied cells instead of the grid size.  ``k`` may name a
    per-group column of ``dims``.
    """
    keys = list(keys)
    counts = materialize(counts)
    sparse = score_cube(counts, dims, keys, dense=False)
    largest_k = None
    if isinstance(k, str):
        limits = dims.select(*keys, k)
        largest_k = limits.agg(F.max(k)).first()[0]
        sparse = sparse.join(F.broadcast(limits), keys)
    top = materialize(top_k(sparse, k, keys, largest_k=largest_k))
    need = F.col(k) if isinstance(k, str) else F.lit(int(k))
    if not keys:
        check = top.agg(F.count(F.lit(1)).alias("n"), F.min("z_score").alias("low")).first()
        if check["n"] == int(k) and check["low"] is not None and check["low"] >= 0:
            return top
        return top_k(score_cube(counts, dims, keys), k)
    groups = (dims.select(*keys, *([k] if isinstance(k, str) else [])) if not isinstance(dims, Shape)
              else counts.select(*keys).distinct())
    summary = top.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("z_score").alias("low"))
    verdict = groups.join(summary, keys, "left").where(
        F.col("n").isNull() | (F.col("n") < need) | (F.col("low") < 0)).select(*keys)
    redo = verdict.collect()
    if not redo:
        return top
    # A small set of group keys (at most the number of grids) is scored densely.
    redo_keys = counts.sparkSession.createDataFrame(redo, verdict.schema)
    dense_counts = counts.join(F.broadcast(redo_keys), keys, "left_semi")
    dense_dims = dims if isinstance(dims, Shape) else dims.join(F.broadcast(redo_keys), keys, "left_semi")
    dense = score_cube(dense_counts, dense_dims, keys)
    if isinstance(k, str):
        dense = dense.join(F.broadcast(dims.select(*keys, k)), keys)
    kept = top.join(F.broadcast(redo_keys), keys, "left_anti")
    return kept.unionByName(top_k(dense, k, keys, largest_k=largest_k), allowMissingColumns=True)
