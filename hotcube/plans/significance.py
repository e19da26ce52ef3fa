"""Which hot cells stay significant when every cell of the grid is tested at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotcube.operators.cube import CELL
from hotcube.plans.analyses import Z_90, two_sided_p
from hotcube.session import materialize


def smallest_ratios(levels: DataFrame, tests: int) -> DataFrame:
    """``p, q_value``: for each distinct p, the least of ``tests * p / i`` from there on.

    ``levels`` has ``p`` and ``n``, the number of tests with that p; ``i`` is how
    many tests have a p no larger.  Rows are dealt in ranges of p; each task adds up
    its own range, and sums over whole ranges (one row each) link them.
    """
    ranged = materialize(levels.repartitionByRange("p").withColumn("part", F.spark_partition_id()))
    parts = ranged.groupBy("part").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    upward, downward = (Window.partitionBy("part").orderBy(order) for order in (F.asc("p"), F.desc("p")))
    ratio = ranged.join(F.broadcast(before), "part").select(
        "part", "p", (tests * F.col("p") / (F.col("before") + F.sum("n").over(upward))).alias("ratio"))
    later = Window.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    beyond = ratio.groupBy("part").agg(F.min("ratio").alias("least")).select("part", F.min("least").over(later).alias("beyond"))
    return ratio.join(F.broadcast(beyond), "part").select(
        "p", F.least(F.min("ratio").over(downward), "beyond").alias("q_value"))


def hotspots_controlled(scores: DataFrame, false_share: float = 0.05) -> DataFrame:
    """Hot cells of which at most ``false_share`` are expected to be there by chance.

    The step-up rule of Benjamini and Hochberg over all scored cells, hot and
    cold.  ``q_value`` is the least share at which a cell would be listed.  Cells
    whose own p exceeds the share can neither be listed nor lower a listed cell's
    q_value, so only the others are ranked.
    """
    if not 0 < false_share <= 0.1:
        raise ValueError("the share of false discoveries must be above 0 and at most 0.1")
    scored = materialize(scores.where("z_score is not null").select(*CELL, "z_score"))
    strong = scored.where(F.abs("z_score") >= Z_90).withColumn("p", two_sided_p("z_score")).where(F.col("p") <= false_share)
    strong = materialize(strong)
    found = smallest_ratios(strong.groupBy("p").agg(F.count("*").alias("n")), scored.count())
    return strong.where("z_score > 0").join(found.where(F.col("q_value") <= false_share), "p").select(*CELL, "z_score", "q_value")
