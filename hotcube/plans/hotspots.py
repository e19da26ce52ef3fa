"""Composed hot-spot analyses: points in, scored cubes and ranked hot spots out.

All functions are ``DataFrame → DataFrame`` compositions; nothing is
collected.  The shape of every plan is::

    points → clip → bin → count (shuffle 1, partial + final aggregate) → checkpoint
           ├→ sums of x and x² (one row per grid) ───────────────── broadcast ─┐
           └→ fan-out to block cells ∪ one zero row per grid cell → sum (shuffle 2) ┴→ z → top-k

Both consumers read the checkpointed counts (at most one row per grid cell),
so the input is scanned once, and every stage after the first works on at
most (block size × occupied cells + grid cells) rows, however large the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcube.grid import DEFAULT_GRID, GridSpec
from hotcube.operators.cube import CELL, cell_counts
from hotcube.operators.gistar import score_cube, top_k
from hotcube.operators.points import label_cells, to_cells
from hotcube.operators.quality import text_digest
from hotcube.sources.lines import PARSED, parse_trips
from hotcube.sources.trips import event_points, trip_cells

HOTSPOT_COLUMNS = ["rank", "lat_cell", "lon_cell", "t_idx", "z_score"]


def line_cells(lines: DataFrame, grid: GridSpec = DEFAULT_GRID, keep=()) -> DataFrame:
    """Parsed, clipped and binned trip lines: ``line_id + keep + CELL``."""
    extra = tuple(c for c in keep if c not in PARSED)
    return to_cells(parse_trips(lines, keep=extra), grid, keep=("line_id", *keep))


def line_counts(lines: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Occupied cells of the trip lines, a repeated line counting each time."""
    return cell_counts(line_cells(lines, grid))


def trip_counts(trips: DataFrame, grid: GridSpec = DEFAULT_GRID, which: str = "pickup",
                keys=(), weight: str | None = None) -> DataFrame:
    """Occupied cells of typed trips, each trip_id once."""
    keep = tuple(keys) + ((weight,) if weight else ())
    return cell_counts(trip_cells(trips, grid, which, keep=keep), keys=keys, weight=weight)


def event_counts(events: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    return cell_counts(to_cells(event_points(events), grid, keep=("trip_id",)))


def score_grid(counts: DataFrame, grid: GridSpec = DEFAULT_GRID, radius=(1, 1, 1),
               dense: bool = True) -> DataFrame:
    """Gi* for every cell of one grid (see :func:`hotcube.operators.gistar.score_cube`)."""
    return score_cube(counts, grid.shape, radius=radius, dense=dense)


def ranked_hotspots(counts: DataFrame, grid: GridSpec = DEFAULT_GRID, k: int | None = None) -> DataFrame:
    """The labelled top k of one grid: ``rank, lat_cell, lon_cell, t_idx, z_score``."""
    k = grid.top_k if k is None else k
    top = top_k(score_grid(counts, grid), k)
    return label_cells(top.select("rank", *CELL, "z_score"), grid).select(*HOTSPOT_COLUMNS)


def hotspots(trips: DataFrame, grid: GridSpec = DEFAULT_GRID, k: int | None = None) -> DataFrame:
    """Typed trips in, ranked Gi* hot spots of the grid out."""
    return ranked_hotspots(trip_counts(trips, grid), grid, k)


def hotspots_from_lines(lines: DataFrame, grid: GridSpec = DEFAULT_GRID, k: int | None = None) -> DataFrame:
    """Raw trip lines in (rejected lines skipped), ranked hot spots out."""
    return ranked_hotspots(line_counts(lines, grid), grid, k)


def event_hotspots(events: DataFrame, grid: GridSpec = DEFAULT_GRID, k: int | None = None) -> DataFrame:
    """Hot spots of the points derived from the events table."""
    return ranked_hotspots(event_counts(events, grid), grid, k)


def dedup_hotspots(lines: DataFrame, grid: GridSpec = DEFAULT_GRID, k: int | None = None) -> DataFrame:
    """Hot spots of the trip lines, lines with identical text counting once.

    Equal texts lie in equal cells, so lines are clipped first and only the digest
    and cell of those inside the box are compared, with a map-side partial step.
    """
    cells = line_cells(lines.withColumn("text", text_digest()), grid, keep=("text",))
    return ranked_hotspots(cell_counts(cells.select("text", *CELL).distinct()), grid, k)
