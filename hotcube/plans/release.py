"""Trip counts that can be published: no row covers fewer than a given number of trips."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcube.functions import cells as C
from hotcube.grid import GridSpec
from hotcube.operators.points import clip_envelope
from hotcube.session import materialize
from hotcube.sources.trips import trip_points

#: Cell size in degrees and unit of time, from the finest level on.
LEVELS = ((0.01, "hour"), (0.02, "day"), (0.04, "month"))


def period_start(ts: Column, unit: str) -> Column:
    """First instant of the hour, day or month, by the wall clock."""
    day = F.to_date(ts)
    if unit == "month":
        return F.trunc(day, "month").cast("timestamp_ntz")
    start = day.cast("timestamp_ntz")
    return start + F.make_dt_interval(hours=F.hour(ts)) if unit == "hour" else start


def anonymous_trip_release(trips: DataFrame, least: int = 5, levels=LEVELS) -> DataFrame:
    """Trips by origin, destination and time, each as detailed as possible with at least ``least`` trips in every row.

    Groups that are too small go on to the next, coarser level; what is still too
    small after the last one is withheld.  Trips with the same groups on all levels
    are counted once at the start, and only those counts move on.
    """
    grids = {f"level{k}": (GridSpec(cell_deg=cell), unit) for k, (cell, unit) in enumerate(levels)}
    box = GridSpec()
    ends = clip_envelope(clip_envelope(trip_points(trips, keep=("trip_id", "dropoff_lat", "dropoff_lon")), box),
                         box, "dropoff_lat", "dropoff_lon")

    def group(grid: GridSpec, unit: str) -> Column:
        axis = {"lat": (grid.lat_min, grid.n_lat), "lon": (grid.lon_min, grid.n_lon)}
        index = lambda column, name: C.axis_index(column, F.lit(axis[name][0]), F.lit(grid.cell_deg), axis[name][1])
        return F.struct(F.lit(grid.cell_deg).alias("cell_deg"),
                        *(index(prefix + name, name).alias(f"{end}_{name}_idx")
                          for end, prefix in (("from", ""), ("to", "dropoff_")) for name in axis),
                        period_start(F.col("ts"), unit).alias("period_start"))

    once = ends.select("trip_id", *(group(*g).alias(name) for name, g in grids.items())).dropDuplicates(["trip_id"])
    left, published = materialize(once.groupBy(*grids).agg(F.count("*").alias("n"))), []
    for name in grids:
        sizes = materialize(left.groupBy(name).agg(F.sum("n").alias("trips")))
        published.append(sizes.where(F.col("trips") >= least).select(f"{name}.*", "trips"))
        left = materialize(left.join(sizes.where(F.col("trips") < least), name, "left_semi"))
    return reduce(DataFrame.unionByName, published)
