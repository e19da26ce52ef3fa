"""Column expressions that place points on a grid and describe cells.

Binning follows the double-precision rule: subtract the box minimum, divide by
the cell size, round down, and cap at the last cell.  No scaling, rounding or
epsilon comes first, so a point that lies exactly on a grid line may fall in
the lower cell (40.75 and 40.76 both give latitude index 25 on the default grid),
and the north-east corner of the closed box lands in the last cell.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hotcube.grid import GridSpec

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def inside_box(lat, lon, lat_min, lat_max, lon_min, lon_max) -> Column:
    """Closed box test; NaN and null fail."""
    lat, lon = col(lat), col(lon)
    return (lat.between(lat_min, lat_max) & lon.between(lon_min, lon_max)
            & ~F.isnan(lat) & ~F.isnan(lon))


def inside_grid_box(grid: GridSpec, lat="lat", lon="lon") -> Column:
    return inside_box(lat, lon, F.lit(grid.lat_min), F.lit(grid.lat_max),
                      F.lit(grid.lon_min), F.lit(grid.lon_max))


def axis_index(value, minimum, cell, size) -> Column:
    """floor((value - minimum) / cell) in doubles, capped at size - 1."""
    raw = F.floor((col(value) - minimum) / cell)
    return F.least(raw, F.lit(size) - 1 if isinstance(size, int) else size - 1).cast("int")


def floor_div(a: Column, unit: int) -> Column:
    """Exact floor division of a long by a positive constant."""
    return ((a - F.pmod(a, F.lit(unit))) / F.lit(unit)).cast("long")


def wallclock(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def elapsed_steps(ts, start, unit_micros: int) -> Column:
    """Whole steps from ``start`` to ``ts``, rounded down (negative before start)."""
    diff = F.timestamp_diff("MICROSECOND", col(start), col(ts))
    return floor_div(diff, unit_micros)


def time_index(grid: GridSpec, ts="ts") -> Column:
    """Time index of a timestamp on the grid's time axis (may fall outside 0..n_steps-1)."""
    if grid.time_axis == "day_of_month":
        return (F.dayofmonth(col(ts)) - 1).cast("int")
    unit = MICROS_PER_DAY if grid.time_axis == "elapsed_days" else MICROS_PER_HOUR
    return elapsed_steps(ts, wallclock(grid.start_ts), unit).cast("int")


def time_index_by_axis(ts, axis, start) -> Column:
    """Time index for a per-row axis name and start, as stored in a preset table."""
    ts = col(ts)
    return (F.when(col(axis) == "day_of_month", F.dayofmonth(ts) - 1)
             .when(col(axis) == "elapsed_days", elapsed_steps(ts, start, MICROS_PER_DAY))
             .when(col(axis) == "elapsed_hours", elapsed_steps(ts, start, MICROS_PER_HOUR))
            ).cast("long")


def block_extent(idx, size, radius: int) -> Column:
    """Number of in-grid positions within ``radius`` of ``idx`` on one axis."""
    idx = col(idx)
    size = F.lit(size) if isinstance(size, int) else col(size)
    return F.least(idx + radius, size - 1) - F.greatest(idx - radius, F.lit(0)) + 1


def block_size(n_lat, n_lon, n_t, radius=(1, 1, 1)) -> Column:
    """Cells in the block around (lat_idx, lon_idx, t_idx), itself included.

    27 inside, 18 on a face, 12 on an edge and 8 at a corner for the 3 × 3 × 3 block.
    """
    r_lat, r_lon, r_t = radius
    return (block_extent("lat_idx", n_lat, r_lat) * block_extent("lon_idx", n_lon, r_lon)
            * block_extent("t_idx", n_t, r_t)).cast("int")


def label_columns(grid: GridSpec) -> dict[str, Column]:
    """Cell labels: the south-west corner in cell units (hundredths of a degree by default)."""
    return {
        "lat_cell": (F.col("lat_idx") + grid.lat_label_offset).cast("int"),
        "lon_cell": (F.col("lon_idx") + grid.lon_label_offset).cast("int"),
    }
