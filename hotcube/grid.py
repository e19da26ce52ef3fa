"""Analysis grids: a closed latitude/longitude box cut into square cells, plus a time axis.

A :class:`GridSpec` is an immutable description of one grid.  Axis sizes are
derived in exact decimal arithmetic on the shortest decimal form of each bound,
so the default box (latitude 40.50 to 40.90, longitude -74.25 to -73.70, 0.01°
cells) has 40 × 55 cells, not the 41 × 56 a naive "extent / cell + 1" suggests.

:class:`Shape` is the part of a grid the scoring code needs (the three axis
sizes).  Scoring functions accept either a ``Shape`` for a single grid, whose
sizes become literals in the plan, or a DataFrame of per-group sizes, which lets
many grids (per vendor, per month, per preset...) be scored in one Spark job.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace
from datetime import datetime
from decimal import Decimal

TIME_AXES = ("day_of_month", "elapsed_days", "elapsed_hours")


def _dec(x: float) -> Decimal:
    # repr() gives the shortest decimal string that round-trips to x.
    return Decimal(repr(float(x)))


def ceil_div(a: Decimal, b: Decimal) -> int:
    q, r = divmod(a, b)
    return int(q) + (1 if r > 0 else 0)


@dataclass(frozen=True)
class Shape:
    """Axis sizes of a grid: latitude cells, longitude cells, time steps."""

    n_lat: int
    n_lon: int
    n_t: int

    @property
    def n_cells(self) -> int:
        return self.n_lat * self.n_lon * self.n_t


@dataclass(frozen=True)
class GridSpec:
    """A closed box, a square cell edge in degrees, and a time axis.

    ``time_axis`` is ``day_of_month`` (day of month minus one; months fold
    together), ``elapsed_days`` or ``elapsed_hours`` (whole steps since
    ``start_ts``, rounded down).  ``start_ts`` is wall-clock text
    ``YYYY-MM-DD HH:MM:SS`` or a naive ``datetime``.
    """

    lat_min: float = 40.50
    lat_max: float = 40.90
    lon_min: float = -74.25
    lon_max: float = -73.70
    cell_deg: float = 0.01
    time_axis: str = "day_of_month"
    start_ts: str | None = None
    n_steps: int = 31
    top_k: int = 50
    name: str = field(default="reference", compare=False)

    def __post_init__(self):
        if isinstance(self.start_ts, datetime):
            object.__setattr__(self, "start_ts", self.start_ts.strftime("%Y-%m-%d %H:%M:%S"))
        problem = self.problem()
        if problem is not None:
            raise ValueError(f"invalid grid {self.name!r}: check {problem!r} failed")

    def problem(self) -> str | None:
        """Name of the first failing validity check, or None when the grid is valid."""
        if not self.lat_min < self.lat_max:
            return "lat_box"
        if not self.lon_min < self.lon_max:
            return "lon_box"
        if not self.cell_deg > 0:
            return "cell"
        if self.n_steps < 1:
            return "steps"
        if self.top_k < 1:
            return "top_k"
        if self.time_axis not in TIME_AXES:
            return "axis"
        if self.time_axis != "day_of_month" and self.start_ts is None:
            return "start"
        return None

    @property
    def n_lat(self) -> int:
        return ceil_div(_dec(self.lat_max) - _dec(self.lat_min), _dec(self.cell_deg))

    @property
    def n_lon(self) -> int:
        return ceil_div(_dec(self.lon_max) - _dec(self.lon_min), _dec(self.cell_deg))

    @property
    def shape(self) -> Shape:
        return Shape(self.n_lat, self.n_lon, self.n_steps)

    @property
    def n_cells(self) -> int:
        return self.shape.n_cells

    @property
    def lat_label_offset(self) -> int:
        """Box minimum over the cell size, rounded: 4050 on the default grid."""
        return int((_dec(self.lat_min) / _dec(self.cell_deg)).to_integral_value())

    @property
    def lon_label_offset(self) -> int:
        """-7425 on the default grid."""
        return int((_dec(self.lon_min) / _dec(self.cell_deg)).to_integral_value())

    def with_(self, **changes) -> "GridSpec":
        return replace(self, **changes)


DEFAULT_GRID = GridSpec()

# Axis sizes of the default grid, stated for readers: 40 × 55 × 31 = 68,200 cells.
assert DEFAULT_GRID.shape == Shape(40, 55, 31) and DEFAULT_GRID.n_cells == 68_200
assert (DEFAULT_GRID.lat_label_offset, DEFAULT_GRID.lon_label_offset) == (4050, -7425)


def elapsed_days_grid(start_ts: str = "2015-01-01 00:00:00", n_days: int = 181, **kw) -> GridSpec:
    """Default box with a time axis of whole days since ``start_ts``."""
    return GridSpec(time_axis="elapsed_days", start_ts=start_ts, n_steps=n_days,
                    name=kw.pop("name", "elapsed_days"), **kw)


def preset_from_row(row) -> GridSpec:
    """Build a GridSpec from a row of a grid-preset table (raises when invalid)."""
    start = row["start_ts"]
    return GridSpec(
        lat_min=row["lat_min"], lat_max=row["lat_max"], lon_min=row["lon_min"],
        lon_max=row["lon_max"], cell_deg=row["cell_deg"], time_axis=row["time_axis"],
        start_ts=start, n_steps=row["n_steps"], top_k=row["top_k"], name=row["preset_name"],
    )


def is_finite(x: float) -> bool:
    return x is not None and math.isfinite(x)
