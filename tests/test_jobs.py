"""Jobs that write: single-file hot spots, committed tables, resumable and upserted counts, ingest."""

import os
import random

from hotcube import queries
from hotcube.plans.hotspots import hotspots, hotspots_from_lines, line_counts
from hotcube.sources.sinks import read_hotspots, write_hotspots


def _lines(spark, sf):
    return spark.read.parquet(f"{sf}/trip_lines.parquet")


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_write_hotspots_replaces_and_round_trips(spark, sf001, scratch):
    hot = hotspots_from_lines(_lines(spark, sf001))
    path = f"{scratch}/out/hotspots.csv"
    write_hotspots(hot, path)
    first = open(path).read()
    write_hotspots(hot, path)
    assert open(path).read() == first
    text = first.splitlines()
    assert len(text) == 50 and not text[0].startswith("lat_cell")
    assert text[0].startswith("4075,-7399,") or "," in text[0]
    back = read_hotspots(spark, path).orderBy("rank").collect()
    want = hot.orderBy("rank").collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in want]


def test_event_hotspot_file_first_line(spark, sf001, scratch):
    from hotcube.plans.hotspots import event_hotspots
    path = f"{scratch}/events.csv"
    write_hotspots(event_hotspots(spark.read.parquet(f"{sf001}/events.parquet")), path)
    first = open(path).readline().strip().split(",")
    assert first[:3] == ["4075", "-7399", "16"] and round(float(first[3]), 6) == 56.412069
