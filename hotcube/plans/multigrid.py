"""Several grids in one pass: every point is tested against a small set of grid specs.

The specs (presets, cell sizes) are configuration, so they enter the plan as a
literal array of structs.  Each point is expanded by a generator into one row
per spec, clipped and binned with that row's parameters, and all grids are
then counted and scored together, keyed by the spec id.  The input is scanned
once and no join against the spec table is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hotcube.functions import cells as C
from hotcube.grid import GridSpec

SPEC_FIELDS = ["g_lat_min", "g_lat_max", "g_lon_min", "g_lon_max", "g_cell", "g_n_lat", "g_n_lon",
               "g_n_t", "g_axis", "g_start"]


def spec_array(grids: dict, key_type: str) -> F.Column:
    def one(key, g: GridSpec):
        return F.struct(
            F.lit(key).cast(key_type).alias("g_key"),
            F.lit(g.lat_min).alias("g_lat_min"), F.lit(g.lat_max).alias("g_lat_max"),
            F.lit(g.lon_min).alias("g_lon_min"), F.lit(g.lon_max).alias("g_lon_max"),
            F.lit(g.cell_deg).alias("g_cell"), F.lit(g.n_lat).alias("g_n_lat"),
            F.lit(g.n_lon).alias("g_n_lon"), F.lit(g.n_steps).alias("g_n_t"),
            F.lit(g.time_axis).alias("g_axis"),
            (C.wallclock(g.start_ts) if g.start_ts else F.lit(None).cast("timestamp_ntz")).alias("g_start"))
    return F.array(*[one(k, g) for k, g in grids.items()])


def multi_grid_cells(points: DataFrame, grids: dict, key: str, key_type: str = "int",
                     keep=("trip_id",)) -> DataFrame:
    """``key + keep + CELL`` for each point inside each grid of ``grids`` (key value → spec)."""
    rows = points.select(*keep, "ts", "lat", "lon", F.inline(spec_array(grids, key_type)))
    inside = C.inside_box("lat", "lon", F.col("g_lat_min"), F.col("g_lat_max"),
                          F.col("g_lon_min"), F.col("g_lon_max"))
    t = C.time_index_by_axis("ts", "g_axis", F.col("g_start"))
    binned = rows.where(inside).select(
        F.col("g_key").alias(key), *keep,
        C.axis_index("lat", F.col("g_lat_min"), F.col("g_cell"), F.col("g_n_lat")).alias("lat_idx"),
        C.axis_index("lon", F.col("g_lon_min"), F.col("g_cell"), F.col("g_n_lon")).alias("lon_idx"),
        t.alias("t_idx"), F.col("g_n_t"))
    return (binned.where(F.col("t_idx").between(0, F.col("g_n_t") - 1))
            .select(key, *keep, "lat_idx", "lon_idx", F.col("t_idx").cast("int")))


def distinct_points_in_any_grid(points: DataFrame, grids: dict) -> DataFrame:
    """Points inside at least one grid's box, each trip_id once.

    The box test is a disjunction of literal ranges that reaches the scan; the
    de-duplication then shuffles each trip once, before it is expanded into
    one row per grid.
    """
    inside = None
    for g in grids.values():
        box = C.inside_box("lat", "lon", F.lit(g.lat_min), F.lit(g.lat_max), F.lit(g.lon_min), F.lit(g.lon_max))
        inside = box if inside is None else inside | box
    return points.where(inside).dropDuplicates(["trip_id"])


def grid_dims_frame(spark: SparkSession, grids: dict, key: str, key_type: str = "int") -> DataFrame:
    """``key, n_lat, n_lon, n_t, top_k`` for each grid (a handful of literal rows)."""
    schema = T.StructType([
        T.StructField(key, T.DoubleType() if key_type == "double" else T.IntegerType()),
        T.StructField("n_lat", T.IntegerType()), T.StructField("n_lon", T.IntegerType()),
        T.StructField("n_t", T.IntegerType()), T.StructField("top_k", T.IntegerType())])
    rows = [(k, g.n_lat, g.n_lon, g.n_steps, g.top_k) for k, g in grids.items()]
    return spark.createDataFrame(rows, schema)
