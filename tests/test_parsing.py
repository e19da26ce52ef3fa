"""Typing raw lines: the cases of a real feed, including malformed ones.

The lines below are made up for the tests.
"""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hotcube.grid import DEFAULT_GRID
from hotcube.operators.points import assign_cells
from hotcube.sources.lines import parse_lines, parse_rejects, parse_strict, parse_trips, scan_lines, scan_text

CASES = [
    # line, expected cell (lat_idx, lon_idx, t_idx) or reject reason / "clipped"
    ("1,2015-01-15 19:05:39,x,1,1.0,-73.985,40.755", (25, 26, 14)),
    ("1,2015-01-01 00:00:00,x,1,1.0,-74.25,40.50", (0, 0, 0)),
    ("1,2015-01-31 23:59:59,x,1,1.0,-73.70,40.90", (39, 54, 30)),
    ("1,2015-01-15 08:00:00,x,1,1.0,-73.98,40.76", (25, 26, 14)),
    ("1,2015/01/15 08:00:00,x,1,1.0,-73.985,40.755", (25, 26, 14)),
    ("1,2014-06-15 08:00:00,x,1,1.0,-73.985,40.755", (25, 26, 14)),
    ("1,2015-01-15T08:00:00,x,1,1.0,-73.985,40.755", (25, 26, 14)),
    ("1, 2015-01-15 08:00:00.250 ,x,1,1.0, -73.985 ,40.755\r", (25, 26, 14)),
    ("1,2015-01-15 08:00:00,x,1,1.0,-7.3985e1,4.0755E+1", (25, 26, 14)),
    ("1,2015-01-15 08:00:00,x,1,1.0,0,0", "clipped"),
    ("1,2015-01-15 08:00:00,x,1,1.0,-73.985,40.9001", "clipped"),
    ("1,2015-01-15 08:00:00,x,1,1.0,NaN,NaN", "clipped"),
    ("vendor,pickup,dropoff,riders,miles,lon,lat", "bad_time"),
    ("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,pickup_longitude,"
     "pickup_latitude,RateCodeID", "bad_time"),
    ("1,2015-01-15 08:00:00,x", "too_few_fields"),
    ("", "too_few_fields"),
    ("   ", "too_few_fields"),
    ("1,2015-01-15 08:00:00,x,1,1.0,,,x", "bad_coordinate"),
    ("1,2015-01-15 08:00:00,x,1,1.0,-73.98x,40.75", "bad_coordinate"),
    ("1,01/15/2015 08:00:00,x,1,1.0,-73.985,40.755", "bad_time"),
    ("1,2015-02-31 08:00:00,x,1,1.0,-73.985,40.755", "bad_time"),
    ("1,2015-13-01 08:00:00,x,1,1.0,-73.985,40.755", "bad_time"),
    ("1,2015-01-15 24:00:00,x,1,1.0,-73.985,40.755", "bad_time"),
    ("1,2015-01-15,x,1,1.0,-73.985,40.755", "bad_time"),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i, "f.csv", line) for i, (line, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "line_id long, source_file string, line string")


def test_every_case(spark, lines):
    parsed = {r["line_id"]: r for r in parse_lines(lines).collect()}
    cells = {r["line_id"]: r for r in assign_cells(parse_trips(lines), DEFAULT_GRID).collect()}
    for i, (line, expected) in enumerate(CASES):
        if isinstance(expected, tuple):
            c = cells[i]
            assert c["inside"], line
            assert (c["lat_idx"], c["lon_idx"], c["t_idx"]) == expected, line
        elif expected == "clipped":
            assert parsed[i]["reject_reason"] is None and not cells[i]["inside"], line
        else:
            assert parsed[i]["reject_reason"] == expected, line


def test_labels_of_default_grid(spark, lines):
    c = {r["line_id"]: r for r in assign_cells(parse_trips(lines), DEFAULT_GRID).collect()}
    assert (c[0]["lat_cell"], c[0]["lon_cell"]) == (4075, -7399)


def test_fraction_and_blanks(spark, lines):
    row = parse_trips(lines).where(F.col("line_id") == 7).first()
    assert row["ts"] == datetime(2015, 1, 15, 8, 0, 0, 250000)
    assert row["lon"] == -73.985 and row["lat"] == 40.755


def test_trips_and_rejects_partition_the_lines(spark, lines):
    ok = {r["line_id"] for r in parse_trips(lines).collect()}
    bad = {r["line_id"] for r in parse_rejects(lines).collect()}
    assert ok.isdisjoint(bad) and ok | bad == set(range(len(CASES)))


def test_strict_fails_on_bad_line(spark, lines):
    with pytest.raises(Exception, match="unparseable trip line"):
        parse_strict(lines).collect()
    good = lines.where(F.col("line_id") < 9)
    assert parse_strict(good).count() == 9


def test_scan_text_keeps_lines_whole(spark, scratch):
    # Made-up feed file with a trailing carriage return and a blank line.
    path = f"{scratch}/feed"
    import os
    os.makedirs(path)
    with open(f"{path}/yellow_2015-01_00000.csv", "w", newline="") as fh:
        fh.write("VendorID,a,b\n1,2015-01-15 19:05:39,x,1,1.0,-73.985,40.755\r\n\n  \n")
    scanned = scan_text(spark, path).orderBy("line_id").collect()
    assert [r["value"] for r in scanned] == ["VendorID,a,b", "1,2015-01-15 19:05:39,x,1,1.0,-73.985,40.755\r", "", "  "]
    assert {r["source_file"] for r in scanned} == {f"file:{path}/yellow_2015-01_00000.csv"}


def test_scan_lines_keeps_every_row(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/trip_lines.parquet")
    scanned = scan_lines(lines)
    assert scanned.count() == lines.count()
    assert scanned.where(F.col("value") != F.col("value")).count() == 0
