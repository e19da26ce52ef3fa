"""Writing ranked hot spots as one headerless CSV file.

The hot spots are at most k rows, so they are moved into one task by a
``repartition(1)`` after the top-k (a bounded set; the shuffle boundary keeps
the stages before it parallel), written next to the target,
and the single part file is renamed onto the target path, replacing any
earlier file.  Doubles are written by Spark's CSV writer with Java's
round-trip formatting, so each score reads back as the same double.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_COLUMNS = ["lat_cell", "lon_cell", "t_idx", "z_score"]
CSV_SCHEMA = T.StructType([T.StructField("lat_cell", T.IntegerType()), T.StructField("lon_cell", T.IntegerType()),
                           T.StructField("t_idx", T.IntegerType()), T.StructField("z_score", T.DoubleType())])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_hotspots(hot: DataFrame, path: str) -> str:
    """Write ``lat_cell,lon_cell,t_idx,z_score`` lines in rank order to the file ``path``."""
    spark = hot.sparkSession
    target, fs = _fs(spark, path)
    staging = f"{path}.__staging-{uuid.uuid4().hex[:12]}"
    (hot.repartition(1).sortWithinPartitions("rank").select(*CSV_COLUMNS)
        .write.mode("overwrite").option("header", "false").csv(staging))
    stage_path, _ = _fs(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(stage_path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part file in {staging}, found {len(parts)}")
    _replace(spark, parts[0], target)
    fs.delete(stage_path, True)  # the staging folder was made by this call
    return path


def _replace(spark: SparkSession, src, dst) -> None:
    """Rename ``src`` onto ``dst``, atomically replacing an existing file."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    ctx = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), conf)
    gateway = spark.sparkContext._gateway
    opts = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    ctx.rename(src, dst, opts)


def read_hotspots(spark: SparkSession, path: str) -> DataFrame:
    """Read a hot-spot CSV back; ``rank`` is the line number from 1."""
    rows = spark.read.schema(CSV_SCHEMA).option("header", "false").csv(path)
    ordered = rows.withColumn("_pos", F.monotonically_increasing_id())
    return ordered.select(F.row_number().over(Window.orderBy("_pos")).alias("rank"), *CSV_COLUMNS)
