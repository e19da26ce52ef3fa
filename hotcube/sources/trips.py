"""Typed trip tables and the shared events table as point sources.

A point source yields ``ts, lat, lon`` plus id columns.  Typed trips may hold
re-delivered copies of a row (same ``trip_id``, identical values); hot-spot
analyses count each ``trip_id`` once.  The copies are removed *after* clipping
and binning, on the narrow ``(trip_id, cell)`` rows, so the de-duplication
shuffle moves a few integers per trip rather than whole records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcube.grid import DEFAULT_GRID, GridSpec
from hotcube.operators.points import CELL, to_cells


def trip_points(trips: DataFrame, which: str = "pickup", keep=("trip_id",)) -> DataFrame:
    """``keep + ts, lat, lon`` of the pickup (or drop-off), rows with any of them null skipped."""
    ts, lat, lon = f"{which}_ts", f"{which}_lat", f"{which}_lon"
    return (trips.where(F.col(ts).isNotNull() & F.col(lat).isNotNull() & F.col(lon).isNotNull())
            .select(*keep, F.col(ts).alias("ts"), F.col(lat).alias("lat"), F.col(lon).alias("lon")))


def trip_cells(trips: DataFrame, grid: GridSpec = DEFAULT_GRID, which: str = "pickup",
               keep=()) -> DataFrame:
    """One row per distinct ``trip_id`` inside the grid: ``trip_id + keep + CELL``."""
    points = trip_points(trips, which, keep=("trip_id", *keep))
    return to_cells(points, grid, keep=("trip_id", *keep)).dropDuplicates(["trip_id"])


def event_points(events: DataFrame) -> DataFrame:
    """Points synthesised from the shared ``events`` table by a fixed rule.

    With a = (event_id·7919 + user_id·31) mod 10007 and
    b = (event_id·104729 + user_id·17) mod 10009, coordinates in millionths of a
    degree come from the first matching rule: event_id mod 50 = 0 → (0, 0);
    click or view → (40735000 + 4a, -74005000 + 4b); purchase →
    (40635000 + 2a, -73795000 + 2b); otherwise (40480000 + 44a, -74270000 + 59b).
    Rows whose needed values are null give no point.
    """
    e, u = F.col("event_id"), F.col("user_id")
    a = (e * 7919 + u * 31) % 10007
    b = (e * 104729 + u * 17) % 10009
    kind = F.col("event_type")
    noise = (e % 50) == 0
    lat_micro = (F.when(noise, F.lit(0))
                  .when(kind.isin("click", "view"), 40735000 + 4 * a)
                  .when(kind == "purchase", 40635000 + 2 * a)
                  .otherwise(40480000 + 44 * a))
    lon_micro = (F.when(noise, F.lit(0))
                  .when(kind.isin("click", "view"), -74005000 + 4 * b)
                  .when(kind == "purchase", -73795000 + 2 * b)
                  .otherwise(-74270000 + 59 * b))
    pts = events.select(e.alias("trip_id"), F.col("ts").cast("timestamp_ntz").alias("ts"),
                        (lat_micro.cast("double") / 1e6).alias("lat"),
                        (lon_micro.cast("double") / 1e6).alias("lon"))
    return pts.where(F.col("ts").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
                     & F.col("trip_id").isNotNull())


__all__ = ["CELL", "event_points", "trip_cells", "trip_points"]
