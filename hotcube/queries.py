"""Ready-made queries over a folder of tables.

Each function takes a SparkSession and the folder that holds the Parquet
tables ``trip_lines``, ``taxi_trips``, ``trip_corrections``, ``grid_presets``
and ``events`` (any subset a query needs), and returns a DataFrame.  Queries
that write tables (ingest, stored cubes, streams) put them in a fresh folder
under the session's ``spark.checkpoint.dir`` and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.grid import DEFAULT_GRID
from hotcube.operators import quality as qual
from hotcube.operators import sketches
from hotcube.operators.cube import CELL, dense_cube as dense_cube_of
from hotcube.operators.gistar import top_k
from hotcube.operators.points import bin_space as bin_space_of
from hotcube.operators.points import bin_time as bin_time_of
from hotcube.operators.points import clip_envelope as clip_of
from hotcube.operators.points import label_cells as label_of
from hotcube.plans import analyses as an, patterns, release, significance
from hotcube.plans import hotspots as hs
from hotcube.session import materialize, work_dir
from hotcube.sources import lines as src
from hotcube.sources.sinks import read_hotspots
from hotcube.sources.sinks import write_hotspots as write_hotspots_file
from hotcube.streaming import cells as stream


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def _lines(spark, tables):
    return table(spark, tables, "trip_lines")


def _trips(spark, tables):
    return table(spark, tables, "taxi_trips")


def _line_counts(spark, tables):
    return hs.line_counts(_lines(spark, tables))


def _line_scores(spark, tables):
    return hs.score_grid(_line_counts(spark, tables))


# ---------------------------------------------------------------- scan and parse

def scan_trips(spark, tables):
    return src.scan_lines(_lines(spark, tables))


def parse_trips(spark, tables):
    return src.parse_trips(_lines(spark, tables))


def parse_rejects(spark, tables):
    return src.parse_rejects(_lines(spark, tables))


def parse_strict(spark, tables):
    return src.parse_strict(_lines(spark, tables))


def clip_envelope(spark, tables):
    return clip_of(src.parse_trips(_lines(spark, tables)))


def bin_time(spark, tables):
    return bin_time_of(clip_of(src.parse_trips(_lines(spark, tables)))).select("line_id", "t_idx")


def bin_space(spark, tables):
    return bin_space_of(clip_of(src.parse_trips(_lines(spark, tables)))).select("line_id", "lat_idx", "lon_idx")


def trip_cell_assignment(spark, tables):
    return qual.trip_cell_assignment(src.parse_trips(_lines(spark, tables)))


# ---------------------------------------------------------------- cube and statistic

def cell_counts(spark, tables):
    return _line_counts(spark, tables)


def grid_mean(spark, tables):
    return an.grid_mean(_line_counts(spark, tables))


def grid_stddev(spark, tables):
    return an.grid_stddev(_line_counts(spark, tables))


def dense_cube(spark, tables):
    return dense_cube_of(_line_counts(spark, tables), DEFAULT_GRID.shape)


def neighborhood_sum(spark, tables):
    return _line_scores(spark, tables).select(*CELL, "nbr_sum")


def neighborhood_size(spark, tables):
    return _line_scores(spark, tables).select(*CELL, "nbr_size")


def gi_numerator(spark, tables):
    return _line_scores(spark, tables).select(*CELL, "numerator")


def gi_denominator(spark, tables):
    return _line_scores(spark, tables).select(*CELL, "denominator")


def gi_star(spark, tables):
    return _line_scores(spark, tables).select(*CELL, "point_count", "nbr_size", "nbr_sum", "z_score")


def top_hotspots(spark, tables):
    return top_k(_line_scores(spark, tables), 50).select("rank", *CELL, "z_score")


def label_cells(spark, tables):
    top = top_k(_line_scores(spark, tables), 50).select("rank", *CELL, "z_score")
    return label_of(top).select(*hs.HOTSPOT_COLUMNS)


def top_coldspots(spark, tables):
    return an.top_coldspots(_line_scores(spark, tables))


def daily_top_hotspots(spark, tables):
    return an.daily_top_hotspots(_line_scores(spark, tables))


def significant_cells(spark, tables):
    return an.significant_cells(_line_scores(spark, tables))


def hotspots_controlled(spark, tables):
    return significance.hotspots_controlled(_line_scores(spark, tables))


def hotspot_report(spark, tables):
    return an.hotspot_report(_line_scores(spark, tables))


def hotspot_day_profile(spark, tables):
    return an.hotspot_day_profile(_line_scores(spark, tables))


def busiest_cells(spark, tables):
    counts = materialize(_line_counts(spark, tables))
    return an.busiest_cells(counts, hs.ranked_hotspots(counts))


def count_slice(spark, tables):
    return an.count_slice(_line_counts(spark, tables))


def score_slice(spark, tables):
    return an.score_slice(_line_scores(spark, tables))


def count_slice_matrix(spark, tables):
    return an.count_slice_matrix(_line_counts(spark, tables))


def score_slice_matrix(spark, tables):
    return an.score_slice_matrix(_line_scores(spark, tables))


def cell_count_histogram(spark, tables):
    return an.cell_count_histogram(materialize(_line_counts(spark, tables)))


def occupied_cells_per_day(spark, tables):
    return an.occupied_cells_per_day(_line_counts(spark, tables))


def cell_rollup(spark, tables):
    return an.cell_rollup(_line_counts(spark, tables))


def custom_neighborhood_gi(spark, tables):
    return an.custom_neighborhood_gi(_line_counts(spark, tables))


def daily_spatial_gi(spark, tables):
    return an.daily_spatial_gi(_line_counts(spark, tables))


# ---------------------------------------------------------------- composed queries

def hotspots(spark, tables):
    return hs.hotspots(_trips(spark, tables))


def event_hotspots(spark, tables):
    return hs.event_hotspots(table(spark, tables, "events"))


def write_hotspots(spark, tables):
    path = f"{work_dir(spark, 'write-hotspots')}/hotspots.csv"
    write_hotspots_file(hs.hotspots_from_lines(_lines(spark, tables)), path)
    return read_hotspots(spark, path)


def dedup_hotspots(spark, tables):
    return hs.dedup_hotspots(_lines(spark, tables))


def dropoff_hotspots(spark, tables):
    return an.dropoff_hotspots(_trips(spark, tables))


def passenger_weighted_hotspots(spark, tables):
    return an.passenger_weighted_hotspots(_trips(spark, tables))


def hotspots_elapsed_days(spark, tables):
    return an.hotspots_elapsed_days(_trips(spark, tables))


def sparse_hotspots(spark, tables):
    return an.sparse_hotspots(_trips(spark, tables))


def hotspots_by_vendor(spark, tables):
    return an.hotspots_by_vendor(_trips(spark, tables))


def monthly_hotspots(spark, tables):
    return an.monthly_hotspots(_trips(spark, tables))


def hotspot_churn(spark, tables):
    return an.hotspot_churn(an.monthly_hotspots(_trips(spark, tables)))


def hotspot_persistence(spark, tables):
    return an.hotspot_persistence(an.monthly_hotspots(_trips(spark, tables)))


def multiscale_hotspots(spark, tables):
    return an.multiscale_hotspots(_trips(spark, tables))


def grid_dimensions(spark, tables):
    return an.grid_dimensions(table(spark, tables, "grid_presets"))


def hotspots_all_presets(spark, tables):
    return an.hotspots_all_presets(_trips(spark, tables), table(spark, tables, "grid_presets"))


def hourly_hotspots(spark, tables):
    return an.hourly_hotspots(_trips(spark, tables), table(spark, tables, "grid_presets"))


# ---------------------------------------------------------------- sketches

def approx_count_quantiles(spark, tables):
    return sketches.approx_count_quantiles(_line_counts(spark, tables))


def approx_occupied_cells(spark, tables):
    return sketches.approx_occupied_cells(hs.line_cells(_lines(spark, tables)))


def approx_heavy_cells(spark, tables):
    return sketches.approx_heavy_cells(hs.line_cells(_lines(spark, tables)))


# ---------------------------------------------------------------- feed quality


def duplicate_lines(spark, tables):
    return qual.duplicate_lines(_lines(spark, tables))


def late_lines(spark, tables):
    return qual.late_lines(src.parse_trips(_lines(spark, tables), keep=("source_file", "received_at")))


def daily_trip_counts(spark, tables):
    return qual.daily_trip_counts(_lines(spark, tables))


def coordinate_quality(spark, tables):
    return qual.coordinate_quality(_trips(spark, tables))


# ---------------------------------------------------------------- corrections


# ---------------------------------------------------------------- stored tables


# ---------------------------------------------------------------- streams

def _line_stream(spark, tables):
    # A pattern, since a stream takes the path of a single file only as one; the table may also be a folder of files.
    return stream.line_stream(spark, f"{tables.rstrip('/')}/{{trip_lines.parquet}}")


def stream_cell_counts(spark, tables):
    return stream.stream_cell_counts(_line_stream(spark, tables), work_dir(spark, "stream-counts"))


def stream_hotspots(spark, tables):
    return stream.stream_hotspots(_line_stream(spark, tables), work_dir(spark, "stream-hotspots"))


def stream_parse_rejects(spark, tables):
    return stream.stream_parse_rejects(_line_stream(spark, tables), work_dir(spark, "stream-rejects"))


def stream_threshold_alerts(spark, tables):
    return stream.stream_threshold_alerts(_line_stream(spark, tables), work_dir(spark, "stream-alerts"))


def stream_windowed_counts(spark, tables):
    return stream.stream_windowed_counts(_line_stream(spark, tables), work_dir(spark, "stream-windowed"))


# ---------------------------------------------------------------- flows, clustering and surges

def hotspot_flows(spark, tables):
    return patterns.hotspot_flows(_trips(spark, tables))


def grid_autocorrelation(spark, tables):
    return patterns.grid_autocorrelation(_trips(spark, tables), table(spark, tables, "grid_presets"))


def pickup_surges(spark, tables):
    return patterns.pickup_surges(_trips(spark, tables))


# ---------------------------------------------------------------- demand over time


# ---------------------------------------------------------------- places compared


def anonymous_trip_release(spark, tables):
    return release.anonymous_trip_release(_trips(spark, tables))
