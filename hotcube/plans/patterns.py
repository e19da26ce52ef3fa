"""Studies beside the ranking: where trips from hot spots go, how clustered a grid is, and surges.

Each reduces the trips to counts per cell first; everything after that is bounded
by the grid, however many trips there are.
"""

from __future__ import annotations

from fractions import Fraction
from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcube.functions import cells as C
from hotcube.grid import DEFAULT_GRID, GridSpec, elapsed_days_grid
from hotcube.operators.cube import CELL, block_size_column, cell_counts, neighbourhood_cube, with_dims
from hotcube.operators.gistar import top_k
from hotcube.operators.points import label_cells
from hotcube.plans.analyses import valid_presets
from hotcube.plans.hotspots import score_grid, trip_counts
from hotcube.plans.multigrid import distinct_points_in_any_grid, grid_dims_frame, multi_grid_cells
from hotcube.session import materialize
from hotcube.sources.trips import trip_cells, trip_points


def hotspot_flows(trips: DataFrame, grid: GridSpec = DEFAULT_GRID, k: int | None = None) -> DataFrame:
    """Destinations of the trips that start in each hot spot, with their share of its trips.

    Trips that end at an unknown place or outside the box count in the share's divisor only.
    """
    ends = trip_cells(trips, grid, keep=("dropoff_lat", "dropoff_lon"))
    inside = C.inside_grid_box(grid, "dropoff_lat", "dropoff_lon")
    to = {"to_lat": C.axis_index("dropoff_lat", F.lit(grid.lat_min), F.lit(grid.cell_deg), grid.n_lat),
          "to_lon": C.axis_index("dropoff_lon", F.lit(grid.lon_min), F.lit(grid.cell_deg), grid.n_lon)}
    flows = materialize(ends.select(*CELL, *(F.when(inside, v).alias(c) for c, v in to.items()))
                        .groupBy(*CELL, *to).agg(F.count("*").alias("trips")))
    counts = flows.groupBy(*CELL).agg(F.sum("trips").alias("point_count"))
    top = top_k(score_grid(counts, grid), grid.top_k if k is None else k).select("rank", *CELL)
    found = flows.join(top, CELL).join(counts, CELL).where("to_lat is not null")
    return label_cells(found, grid).select(
        F.col("rank").cast("int"), "lat_cell", "lon_cell", "t_idx",
        (F.col("to_lat") + grid.lat_label_offset).cast("int").alias("to_lat_cell"),
        (F.col("to_lon") + grid.lon_label_offset).cast("int").alias("to_lon_cell"),
        "trips", (F.col("trips") / F.col("point_count")).alias("share"))


def _neighbour_moments(grid: GridSpec) -> tuple[int, int]:
    """Sums of the number of neighbours, and of its square, over all cells of a grid."""
    blocks = squares = 1
    for size in (grid.n_lat, grid.n_lon, grid.n_steps):
        blocks *= 3 * size - 2
        squares *= 9 * size - 10 if size > 1 else 1
    return blocks - grid.n_cells, squares - 2 * blocks + grid.n_cells


def _expected_spread(n: int, s0: int, squares: int) -> float | None:
    """Standard deviation of Moran's I if counts lay at random; none where all cells are neighbours."""
    if s0 == n * (n - 1):
        return None
    return sqrt(Fraction(2 * n * n * s0 - 4 * n * squares + 3 * s0 * s0, (n * n - 1) * s0 * s0) - Fraction(1, (n - 1) ** 2))


def grid_autocorrelation(trips: DataFrame, presets: DataFrame) -> DataFrame:
    """Moran's I of the cell counts of every valid grid preset, and its z-score.

    With T points in n cells, the sum over neighbours expands into sums over
    occupied cells and the grid's number of neighbours, so no empty cell is made.
    All sums are whole numbers; the only rounding is in the last division.
    """
    spark, key, grids = trips.sparkSession, "preset_id", valid_presets(presets)
    rows = [(p, g.n_cells, (m := _neighbour_moments(g))[0], _expected_spread(g.n_cells, *m)) for p, g in grids.items()]
    known = spark.createDataFrame(rows, "preset_id int, n_cells long, s0 long, spread double")
    if not grids:
        return known.select(key, "n_cells", F.lit(0).cast("long").alias("points"), F.col("spread").alias("moran_i"),
                            F.col("spread").alias("z_score"))
    dims = grid_dims_frame(spark, grids, key)
    counts = cell_counts(multi_grid_cells(distinct_points_in_any_grid(trip_points(trips), grids), grids, key), keys=[key])
    cube = with_dims(neighbourhood_cube(counts, dims, [key], dense=False), dims, [key]).where("point_count > 0")
    exact = lambda c: c.cast("decimal(38,0)")
    x = exact(F.col("point_count"))
    sums = cube.groupBy(key).agg(
        F.sum("point_count").alias("points"), F.sum(x * x).alias("squares"),
        F.sum(x * exact(F.col("nbr_sum") - F.col("point_count"))).alias("products"),
        F.sum(x * exact(block_size_column(dims) - 1)).alias("reached"))
    n, s0, total = exact(F.col("n_cells")), exact(F.col("s0")), exact(F.col("points"))
    above = n * n * F.col("products") - 2 * n * total * F.col("reached") + total * total * s0
    below = n * F.col("squares") - total * total
    moran = F.when(below > 0, above.cast("double") / (F.col("s0").cast("double") * below.cast("double")))
    return known.join(sums, key, "left").select(
        key, "n_cells", F.coalesce("points", F.lit(0).cast("long")).alias("points"), moran.alias("moran_i"), "spread").select(
        key, "n_cells", "points", "moran_i",
        F.when(F.col("n_cells") > 1, (F.col("moran_i") + 1 / (F.col("n_cells") - 1)) / F.col("spread")).alias("z_score"))


def _surge_score(c: Column, e: Column, n: Column) -> Column:
    """Log-likelihood ratio of ``c`` points where ``e`` of ``n`` are expected."""
    rest = F.when(c < n, (n - c) * F.log((n - c) / (n - e))).otherwise(0.0)
    return F.when(c > e, c * F.log(c / e) + rest).otherwise(0.0)


def pickup_surges(trips: DataFrame, grid: GridSpec | None = None, radius: int = 3, days: int = 7) -> DataFrame:
    """The strongest surge around each location: a block of places and days with more points than both explain.

    A block that starts on a day without points near the centre is never the best one,
    since leaving that day out scores as much or more; so only other starts are tried.
    """
    grid = grid or elapsed_days_grid()
    counts = materialize(trip_counts(trips, grid))
    steps = F.array(*[F.lit(d) for d in range(-radius, radius + 1)])
    around = (counts.withColumn("d_lat", F.explode(steps)).withColumn("d_lon", F.explode(steps))
              .select((F.col("lat_idx") + F.col("d_lat")).alias("lat_idx"), (F.col("lon_idx") + F.col("d_lon")).alias("lon_idx"),
                      "t_idx", "point_count", F.greatest(F.abs("d_lat"), F.abs("d_lon")).alias("away"))
              .where(F.col("lat_idx").between(0, grid.n_lat - 1) & F.col("lon_idx").between(0, grid.n_lon - 1)))
    near = around.groupBy(*CELL).agg(*[
        F.sum(F.when(F.col("away") <= r, F.col("point_count")).otherwise(0)).alias(f"c{r}") for r in range(radius + 1)])
    by_day = counts.groupBy("t_idx").agg(F.sum("point_count").alias("points"))
    spans = (by_day.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
             .groupBy((F.col("t_idx") - F.col("back")).alias("t_idx"))
             .agg(*[F.sum(F.when(F.col("back") < n, F.col("points")).otherwise(0)).alias(f"b{n}") for n in range(1, days + 1)]))
    place = "partition by lat_idx, lon_idx"  # at most one row per day
    sums = near.select(
        *CELL, *[F.expr(f"sum(c{r}) over ({place})").alias(f"a{r}") for r in range(radius + 1)],
        *[F.expr(f"sum(c{r}) over ({place} order by t_idx range between current row and {n - 1} following)").alias(f"c{r}_{n}")
          for r in range(radius + 1) for n in range(1, days + 1)])
    blocks = F.array(*[
        F.struct(F.lit(-r).alias("r"), F.lit(-n).alias("n"), F.col(f"c{r}_{n}").alias("c"),
                 ((F.col(f"a{r}").cast("decimal(19,0)") * F.col(f"b{n}").cast("decimal(19,0)")).cast("double")
                  / F.col("total")).alias("e"))
        for r in range(radius + 1) for n in range(1, days + 1)])
    scored = (sums.join(spans, "t_idx").crossJoin(by_day.agg(F.sum("points").alias("total")))
              .select(*CELL, "total", F.inline(blocks)).where(F.col("t_idx") - F.col("n") <= grid.n_steps)
              .withColumn("score", _surge_score(F.col("c"), F.col("e"), F.col("total"))).where("score > 0"))
    best = scored.groupBy("lat_idx", "lon_idx").agg(
        F.max(F.struct("score", "r", "n", (-F.col("t_idx")).alias("t"), "c", "e")).alias("b"))
    first = F.date_add(F.to_date(C.wallclock(grid.start_ts)), -F.col("b.t"))
    return best.select("lat_idx", "lon_idx", (-F.col("b.r")).alias("radius"), first.alias("first_day"),
                       F.date_add(first, -F.col("b.n") - 1).alias("last_day"), F.col("b.c").alias("point_count"),
                       F.col("b.e").alias("expected"), F.col("b.score").alias("score"))
