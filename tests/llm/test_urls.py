"""URL filters against replaying every change before every capture."""

import random
from datetime import date, timedelta

from pyspark.sql import functions as F

from hotcube.llm.urls import filtered, url_patterns

ENTRIES = "list string, pattern string, day date, change string"
CAPTURES = "page_id long, url string, fetched_on date"


def test_patterns_of_an_address(spark):
    urls = spark.createDataFrame([("HTTP://me@Blog.Example.com:80/a//b/?x=/c#d",), ("nonsense",), (None,), ("ftp://x",)], "url string")
    found = [r[0] for r in urls.select(url_patterns(F.col("url"))).collect()]
    assert found[0] == ["blog.example.com", "example.com", "com", "blog.example.com/a", "blog.example.com/a/b"]
    assert found[1] == [] and not found[2] and found[3] == ["x"]


def test_captures_see_the_lists_of_their_day(spark):
    rng, start = random.Random(12), date(2024, 1, 1)
    patterns = ["a.com", "b.a.com", "b.a.com/x", "b.a.com/x/y", "c.org"]
    entries = [(rng.choice("LM"), rng.choice(patterns), start + timedelta(rng.randint(0, 30)), rng.choice(["add", "remove"]))
               for _ in range(60)]
    captures = [(k, f"http://{rng.choice([*patterns, 'd.net'])}", start + timedelta(rng.randint(-2, 35))) for k in range(300)]
    found = {r["page_id"]: r for r in filtered(spark.createDataFrame(captures, CAPTURES),
                                               spark.createDataFrame(entries, ENTRIES)).collect()}
    assert len(found) == 300
    for page, url, day in captures:
        place, active = url.removeprefix("http://"), set()
        for name in "LM":
            for pattern in patterns:
                past = [(e[2], e[3]) for e in entries if e[:2] == (name, pattern) and e[2] <= day]
                host = place.split("/")[0]
                hit = place == pattern or place.startswith(pattern + "/") or "/" not in pattern and (
                    host == pattern or host.endswith("." + pattern))
                if hit and past and max(past)[1] == "add":
                    active.add(name)
        assert (set(found[page]["lists"]), found[page]["blocked"]) == (active, bool(active))


def test_entries_match_the_addresses_they_were_copied_from(spark):
    day, places = date(2024, 1, 1), ["A.com/About/Us", "a.com/news/", "B.org/", "b.org//x//Y/", "c.net/Q"]
    captures = [(k, f"http://{place}", day) for k, place in enumerate(places)] + [(9, "http://c.net/q", day)]
    entries = [("L", place, day, "add") for place in places]
    found = filtered(spark.createDataFrame(captures, CAPTURES), spark.createDataFrame(entries, ENTRIES)).collect()
    assert {r["page_id"]: r["patterns"] for r in found} == {
        0: ["a.com/About/Us"], 1: ["a.com/news"], 2: ["b.org"], 3: ["b.org", "b.org/x/Y"], 4: ["c.net/Q"], 9: []}


def test_odd_rows(spark):
    captures = [(1, None, date(2024, 1, 1)), (2, "http://a.com", None), (3, "http://a.com", date(2024, 1, 1)),
                (3, "http://a.com", date(2024, 1, 1)), (None, "http://a.com", date(2023, 1, 1))]
    entries = [("L", "A.com", date(2024, 1, 1), "add"), ("L", None, date(2024, 1, 1), "add"), ("L", "a.com", None, "remove")]
    rows = spark.createDataFrame(captures, CAPTURES)
    found = filtered(rows, spark.createDataFrame(entries, ENTRIES)).collect()
    assert sorted((r["page_id"] or 0, r["blocked"]) for r in found) == [(0, False), (1, False), (2, False), (3, True), (3, True)]
    assert filtered(rows.limit(0), spark.createDataFrame([], ENTRIES)).count() == 0
    assert filtered(rows, spark.createDataFrame([], ENTRIES)).where("blocked").count() == 0
