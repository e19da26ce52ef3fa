"""Session helpers: where shared scratch data goes, and how small results are pinned.

Reliable checkpoints and the work folders of jobs live under the directory the
session names in ``spark.checkpoint.dir`` (a shared file system on a cluster).
Only a single-machine (``local``) session without that setting gets a fresh
folder of its own; a cluster session without it is an error.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory; registers ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for checkpoints and job state")
        # A single-machine session has no shared storage to name; a fresh folder of its own serves.
        configured = tempfile.mkdtemp(prefix="hotcube-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint directory for one run of a job."""
    return f"{checkpoint_dir(spark).rstrip('/')}/hotcube-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it as a reliable checkpoint.

    Used for small intermediate results (cell counts, bounded by the number of
    grid cells) that several branches of a plan read: the input is scanned once,
    and the lineage is cut, so a lost executor never forces a rescan of the raw data.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_parts(df: DataFrame, column: str) -> Callable[[str], DataFrame]:
    """Compute ``df`` once and keep it in a folder per value of the text ``column``; returns how to read one value's rows.

    Reading one value touches its folder alone, however many others there are.
    """
    path, part = work_dir(df.sparkSession, "parts"), "part_of_rows"
    # Digests make folder names of fixed length, whatever the text.
    kept = df.withColumn(part, F.sha2(column, 256))
    kept.hint("rebalance", part).write.partitionBy(part).parquet(path)
    stored = df.sparkSession.read.schema(kept.schema).parquet(path)
    return lambda value: stored.where(F.col(part) == F.sha2(F.lit(value), 256)).select(*df.columns)


#: Rows of a lookup table that every task may hold in memory.
LOOKUP_ROWS = 200_000


def lookup(df: DataFrame) -> DataFrame:
    """One side of a join, computed once: sent to all tasks if it is small, so the other side need not move."""
    held = materialize(df)
    return F.broadcast(held) if held.count() <= LOOKUP_ROWS else held
