"""Joining rows to the one row that describes their group, when a group may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups with more than one in so many of all rows are looked up by broadcast; there are never more groups than this.
LARGE = 10_000


def with_group(rows: DataFrame, groups: DataFrame, key: str, size: str, row: str) -> DataFrame:
    """Left join of ``rows`` to ``groups`` on ``key``, spread evenly over tasks whatever the groups' sizes.

    ``groups`` has one row per ``key`` and tells in ``size`` how many rows the
    group has.  The few large groups reach their rows by broadcast.  Those rows,
    and rows without a key, take part in the shuffle for all others under a hash
    of ``row``.
    """
    names = [c for c in groups.columns if c != key]
    total = groups.agg(F.sum(size)).first()[0] or 0
    found = F.struct(*names).alias("group")
    large = groups.where(F.col(size) > total / LARGE)
    rows = rows.join(F.broadcast(large.select(key, found.alias("large"))), key, "left")
    spread = F.col("large").isNotNull() | F.col(key).isNull()
    rows = rows.withColumns({"spread": spread, "dealt": F.when(spread, F.xxhash64(row)).otherwise(F.xxhash64(key))})
    others = groups.where(F.col(size) <= total / LARGE).select(
        F.col(key).alias("of"), F.lit(False).alias("spread"), F.xxhash64(key).alias("dealt"), found)
    same = (rows["dealt"] == others["dealt"]) & (rows["spread"] == others["spread"]) & (rows[key] == others["of"])
    joined = rows.join(others, same, "left").drop("spread", "dealt", "of")
    return joined.withColumn("group", F.coalesce("large", "group")).select(
        *(c for c in joined.columns if c not in ("large", "group")), *(F.col(f"group.{c}").alias(c) for c in names))
