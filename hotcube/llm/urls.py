"""URL filters whose lists change over time.

A list entry names a domain (with all below it) or the start of a path, and the
day on which it was added or removed.  The entries become intervals in which a
pattern was on a list.  Every capture is held against the entries that were
active on the day it was fetched, whatever the lists say today.

Only built-in DataFrame functions are used.  Changes are merged by pattern and
day before they are shuffled, so a pattern has at most one interval per day and
list.  A capture looks its patterns up by equality, which a busy host does not
multiply.

Edge cases: an entry counts from its day on; of several changes on one day the
one named last in sorted order (``remove`` after ``add``) holds.  Entries without
a pattern or day are ignored.  Captures without a URL or day match nothing.
Repeated captures are judged one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotcube.llm.scratch import stored


def url_host(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))


def url_patterns(url: Column) -> Column:
    """All patterns that would match a URL: its host, the domains above it, and the starts of its path."""
    labels = F.split(url_host(url), r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    steps = F.filter(F.split(path, "/"), lambda s: s != "")
    starts = F.transform(steps, lambda _, i: F.concat_ws("/", url_host(url), F.array_join(F.slice(steps, F.lit(1), i + 1), "/")))
    return F.array_distinct(F.filter(F.concat(domains, starts), lambda p: p != ""))


def entry_pattern(entry: Column) -> Column:
    """A list entry in the form that ``url_patterns`` gives: the host in lower case, the path without empty steps."""
    parts = F.split(entry, "/")
    return F.concat_ws("/", F.lower(parts[0]), F.filter(F.slice(parts, 2, F.size(parts)), lambda s: s != ""))


def active_intervals(entries: DataFrame) -> DataFrame:
    """``pattern, list, since, until``: when each pattern was on each list; ``until`` is exclusive or null.

    ``entries`` has ``list``, ``pattern``, ``day`` and ``change`` (``add`` or ``remove``).
    """
    days = entries.where("pattern is not null and day is not null").groupBy(
        "list", entry_pattern(F.col("pattern")).alias("pattern"), "day").agg(F.max("change").alias("change"))
    following = Window.partitionBy("pattern", "list").orderBy("day")
    return (days.withColumn("until", F.lead("day").over(following)).where("change = 'add'")
            .select("pattern", "list", F.col("day").alias("since"), "until"))


def filtered(captures: DataFrame, entries: DataFrame, page_id: str = "page_id", url: str = "url",
             fetched: str = "fetched_on") -> DataFrame:
    """One row per capture: ``page_id, url, fetched_on``, the ``lists`` and ``patterns`` that held then, and ``blocked``."""
    rows = stored(captures.select(F.monotonically_increasing_id().alias("row"), F.col(page_id).alias("page_id"),
                                  F.col(url).alias("url"), F.col(fetched).cast("date").alias("fetched_on")), "captures")
    known = active_intervals(entries).groupBy("pattern").agg(
        F.collect_list(F.struct("list", "since", "until")).alias("intervals"))
    asked = rows.select("row", "fetched_on", F.explode(url_patterns(F.col("url"))).alias("pattern"))
    active = F.filter("intervals", lambda i: (i["since"] <= F.col("fetched_on"))
                      & (i["until"].isNull() | (F.col("fetched_on") < i["until"])))
    found = (asked.join(known, "pattern").select("row", "pattern", F.transform(active, lambda i: i["list"]).alias("lists"))
             .where(F.size("lists") > 0).groupBy("row")
             .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("lists")))).alias("lists"),
                  F.array_sort(F.collect_list("pattern")).alias("patterns")))
    none = F.array().cast("array<string>")
    return rows.join(found, "row", "left").select(
        "page_id", "url", "fetched_on", F.coalesce("lists", none).alias("lists"), F.coalesce("patterns", none).alias("patterns"),
        F.col("lists").isNotNull().alias("blocked"))
