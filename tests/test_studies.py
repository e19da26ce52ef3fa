"""Adaptive grids, samples, region peaks, exact preset sizes and the windowed stream."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from hotcube.plans.analyses import grid_dimensions, two_sided_p
from hotcube.streaming.cells import LINE_SCHEMA, line_stream, stream_windowed_counts


def test_preset_sizes_are_exact_to_the_last_decimal(spark, sf0001):
    preset = spark.read.parquet(f"{sf0001}/grid_presets.parquet").where("preset_name = 'reference'")
    size = lambda width: grid_dimensions(preset.withColumns({"lat_min": F.lit(0.0), "lat_max": F.lit(width), "cell_deg": F.lit(0.1)})).first()["n_lat"]
    assert (size(0.3), size(0.300000000000001), size(0.299999999999999)) == (3, 4, 3)


def test_windows_follow_the_wall_clock_and_ignore_future_pickups(spark, scratch):
    def line(k, pickup):
        return (k, "f.csv", datetime(2015, 3, 1), f"1,{pickup},{pickup},1,1.0,-73.985,40.745,1,N,-73.98,40.75,1,5,0,0,0,0,0,5")

    for k, pickups in enumerate([["2051-01-01 00:10:00", "2015-02-10 00:30:00"], ["2015-02-10 23:30:00", "2015-02-11 12:00:00"]]):
        rows = [line(10 * k + i, p) for i, p in enumerate(pickups)]
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = stream_windowed_counts(line_stream(spark, f"{scratch}/feed", files_per_batch=1), f"{scratch}/out").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted((r["day_start"], r["point_count"]) for r in found) == [(datetime(2015, 2, 10), 2), (datetime(2015, 2, 11), 1)]


def test_two_sided_p_equals_the_error_function(spark):
    z = [1.645, -1.7, 1.96, 2.576, -5.0, 12.0, 37.0, 60.0]
    found = spark.createDataFrame([(v,) for v in z], "z double").select("z", two_sided_p(F.col("z")).alias("p")).collect()
    for r in found:
        assert r["p"] == pytest.approx(math.erfc(abs(r["z"]) / math.sqrt(2)), rel=1e-12, abs=1e-300)
