"""Step-by-step Gi* parts for chosen cells.

The statistics are those of the whole cube; only the neighbourhood sums of the
probed cells are computed, by sending each occupied cell's count to the probes
within its block (a join on the probe set, which is bounded by the caller).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcube.grid import DEFAULT_GRID, GridSpec
from hotcube.operators.cube import CELL, grid_stats, neighbour_contributions
from hotcube.operators.gistar import attach_stats, gi_parts
from hotcube.session import materialize
from hotcube.functions.cells import block_size


def cell_probe(counts: DataFrame, probes: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """One row per distinct in-grid probe: nbr_size, nbr_sum, numerator, denominator, z_score."""
    shape = grid.shape
    counts = materialize(counts)
    inside = (F.col("lat_idx").between(0, shape.n_lat - 1) & F.col("lon_idx").between(0, shape.n_lon - 1)
              & F.col("t_idx").between(0, shape.n_t - 1))
    cells = probes.select(*[F.col(c).cast("int") for c in CELL]).where(inside).distinct()
    reached = neighbour_contributions(counts, shape).join(cells, CELL, "left_semi") \
        .groupBy(*CELL).agg(F.sum("nbr").cast("long").alias("nbr_sum"))
    rows = cells.join(reached, CELL, "left").withColumn("nbr_sum", F.coalesce("nbr_sum", F.lit(0).cast("long")))
    rows = attach_stats(rows, grid_stats(counts, shape), shape)
    rows = rows.withColumn("nbr_size", block_size(shape.n_lat, shape.n_lon, shape.n_t))
    parts = gi_parts(F.col("nbr_sum"), F.col("nbr_size"), F.col("n_cells"), F.col("mean"), F.col("stddev"))
    return rows.select(*CELL, "nbr_size", "nbr_sum", *[v.alias(k) for k, v in parts.items()])
