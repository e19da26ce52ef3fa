"""Point-level operators: clip to the box, bin to cells, label cells.

Each takes and returns a DataFrame.  Inputs carry ``ts``, ``lat`` and ``lon``
(plus any id columns, which are passed through).  All are narrow
transformations: no shuffle, and the clip predicate reaches a Parquet scan as
pushed filters when the points come straight from a typed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcube.functions import cells as C
from hotcube.grid import DEFAULT_GRID, GridSpec

CELL = ["lat_idx", "lon_idx", "t_idx"]


def clip_envelope(points: DataFrame, grid: GridSpec = DEFAULT_GRID,
                  lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Keep rows inside the closed box; NaN, null and out-of-box points are dropped."""
    return points.where(C.inside_grid_box(grid, lat, lon))


def bin_space(points: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Add ``lat_idx`` and ``lon_idx`` (expects clipped points)."""
    return points.withColumns({
        "lat_idx": C.axis_index("lat", F.lit(grid.lat_min), F.lit(grid.cell_deg), grid.n_lat),
        "lon_idx": C.axis_index("lon", F.lit(grid.lon_min), F.lit(grid.cell_deg), grid.n_lon),
    })


def bin_time(points: DataFrame, grid: GridSpec = DEFAULT_GRID, ts: str = "ts") -> DataFrame:
    """Add ``t_idx`` and drop points whose step falls outside the axis.

    On the default ``day_of_month`` axis every timestamp has a step in 0..30.
    """
    out = points.withColumn("t_idx", C.time_index(grid, ts))
    if grid.time_axis != "day_of_month" or grid.n_steps < 31:
        out = out.where(F.col("t_idx").between(0, grid.n_steps - 1))
    return out


def to_cells(points: DataFrame, grid: GridSpec = DEFAULT_GRID, keep=()) -> DataFrame:
    """Clip, then bin in space and time; keeps ``keep`` columns next to the cell."""
    binned = bin_time(bin_space(clip_envelope(points, grid), grid), grid)
    return binned.select(*keep, *CELL)


def label_cells(cells: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Replace ``lat_idx``/``lon_idx`` by the output labels ``lat_cell``/``lon_cell``."""
    cols = [c for c in cells.columns]
    labels = C.label_columns(grid)
    out = []
    for c in cols:
        if c == "lat_idx":
            out.append(labels["lat_cell"].alias("lat_cell"))
        elif c == "lon_idx":
            out.append(labels["lon_cell"].alias("lon_cell"))
        else:
            out.append(F.col(c))
    return cells.select(*out)


def cell_index_columns(grid: GridSpec = DEFAULT_GRID) -> dict:
    """``lat_idx``, ``lon_idx``, ``t_idx`` expressions of a point (valid for points inside the box)."""
    return {
        "lat_idx": C.axis_index("lat", F.lit(grid.lat_min), F.lit(grid.cell_deg), grid.n_lat),
        "lon_idx": C.axis_index("lon", F.lit(grid.lon_min), F.lit(grid.cell_deg), grid.n_lon),
        "t_idx": C.time_index(grid, "ts"),
    }


def assign_cells(points: DataFrame, grid: GridSpec = DEFAULT_GRID, keep=("line_id",)) -> DataFrame:
    """Tag every point with its cell and label, or nulls and ``inside = false``."""
    inside = C.inside_grid_box(grid, "lat", "lon")
    lat_idx = C.axis_index("lat", F.lit(grid.lat_min), F.lit(grid.cell_deg), grid.n_lat)
    lon_idx = C.axis_index("lon", F.lit(grid.lon_min), F.lit(grid.cell_deg), grid.n_lon)
    t_idx = C.time_index(grid, "ts")
    if grid.time_axis != "day_of_month" or grid.n_steps < 31:
        inside = inside & t_idx.between(0, grid.n_steps - 1)
    inside = F.coalesce(inside, F.lit(False))
    return points.select(
        *keep,
        inside.alias("inside"),
        F.when(inside, lat_idx).alias("lat_idx"),
        F.when(inside, lon_idx).alias("lon_idx"),
        F.when(inside, t_idx).alias("t_idx"),
        F.when(inside, lat_idx + grid.lat_label_offset).cast("int").alias("lat_cell"),
        F.when(inside, lon_idx + grid.lon_label_offset).cast("int").alias("lon_cell"),
    )
