"""Feed and trip quality operators on small rows built here."""

from pyspark.sql import functions as F

from hotcube.operators import quality
from hotcube.operators.quality import copies_of_trips, duplicate_lines, source_file_quality, validate_trips


def test_copies_are_regenerated_in_groups(spark, monkeypatch):
    monkeypatch.setattr(quality, "COPIES_TOGETHER", 3)
    rows = [(7, 40.75, -73.98)] * 10 + [(8, 40.70, -73.90)]
    trips = spark.createDataFrame(rows, "trip_id long, pickup_lat double, pickup_lon double")
    out = copies_of_trips(trips).collect()
    sevens = sorted(r["copy_no"] for r in out if r["trip_id"] == 7)
    assert sevens == list(range(1, 11)) and [r["copy_no"] for r in out if r["trip_id"] == 8] == [1]


def test_validate_flags_each_copy_once(spark):
    rows = [(1, "2015-01-05 10:00:00", 40.75, -73.98)] * 3 + [(2, None, 40.75, -73.98), (3, "2015-01-05 10:00:00",
                                                                                      float("nan"), -73.9),
                                                              (4, "2015-01-05 10:00:00", 0.0, 0.0),
                                                              (5, "2015-01-05 10:00:00", None, -73.9)]
    trips = spark.createDataFrame(rows, "trip_id long, pickup_ts string, pickup_lat double, pickup_lon double") \
        .withColumn("pickup_ts", F.col("pickup_ts").cast("timestamp_ntz"))
    out = validate_trips(trips).collect()
    by_id = {}
    for r in out:
        by_id.setdefault(r["trip_id"], []).append(r)
    assert sorted(r["duplicate"] for r in by_id[1]) == [False, True, True] and all(r["valid"] for r in by_id[1])
    assert by_id[2][0]["reason"] == "null_time" and by_id[3][0]["reason"] == "nan_point"
    assert by_id[4][0]["reason"] == "outside_box" and by_id[5][0]["reason"] == "null_point"


def test_repeated_lines_and_file_report(spark):
    # Made-up feed lines: a header in two files, one trip sent twice, a short row.
    rows = [(1, "a.csv", "VendorID,x"), (2, "a.csv", "1,2015-01-15 19:05:39,x,1,1.0,-73.985,40.755"),
            (3, "b.csv", "VendorID,x"), (4, "b.csv", "1,2015-01-15 19:05:39,x,1,1.0,-73.985,40.755"),
            (5, "b.csv", "1,2015-01-15 19:05:39,x"), (6, "b.csv", "1,2015-01-15 19:05:39,x,1,1.0,-75,40.7"),
            (7, "b.csv", "  ")]
    lines = spark.createDataFrame(rows, "line_id long, source_file string, line string")
    dups = {r["line"]: r for r in duplicate_lines(lines).collect()}
    assert set(dups) == {"VendorID,x", "1,2015-01-15 19:05:39,x,1,1.0,-73.985,40.755"}
    assert dups["VendorID,x"]["first_line_id"] == 1 and dups["VendorID,x"]["files"] == 2
    rep = {r["source_file"]: r for r in source_file_quality(lines).collect()}
    a, b = rep["a.csv"], rep["b.csv"]
    assert (a["lines"], a["headers"], a["rejected"], a["kept"], a["repeated"]) == (2, 1, 1, 1, 0)
    assert (b["lines"], b["headers"], b["bad_time"], b["too_few_fields"], b["outside"], b["kept"], b["repeated"]) == \
        (5, 1, 0, 3, 1, 1, 2)
    for r in rep.values():
        assert r["lines"] == r["rejected"] + r["outside"] + r["kept"]
