"""Structured Streaming jobs over a feed of trip lines.

The stream source is any streaming DataFrame of lines (``line_id,
source_file, received_at, line``), for example Parquet or text files landing in
a folder.  Each micro-batch is parsed, clipped and binned exactly like the
batch jobs.

Each micro-batch writes a folder of its own, named by its number, for the running
counts, the hot spots and the alerts.  It starts from the counts of the batch
before it.  A batch that is replayed after a restart overwrites its folders with
the same contents, so no line is lost or counted twice.  The running counts are
bounded by the number of grid cells, whatever the volume of the stream; folders
of earlier batches can be removed at any time, except those of alerts.

The quarantine of rejected lines is a plain append to a Parquet file sink,
which is exactly-once through its own commit log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hotcube.grid import DEFAULT_GRID, GridSpec
from hotcube.operators.cube import CELL
from hotcube.plans.hotspots import HOTSPOT_COLUMNS, line_cells, line_counts, ranked_hotspots
from hotcube.plans.jobs import COUNT_SCHEMA, summed
from hotcube.sources import folders
from hotcube.sources.lines import parse_rejects

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("source_file", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()), T.StructField("line", T.StringType())])
ALERT_SCHEMA = "lat_idx int, lon_idx int, t_idx int, alert_line_id long, alerted_at timestamp_ntz"
WINDOW_SCHEMA = "day_start timestamp_ntz, lat_idx int, lon_idx int, t_idx int, point_count long"


def line_stream(spark: SparkSession, folder: str, name_glob: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet files of lines landing in ``folder`` as a stream, oldest files first.

    ``name_glob`` keeps only matching file names; ``files_per_batch`` bounds
    the size of a micro-batch.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


@dataclass
class CellCountSink:
    """foreachBatch handler keeping running cell counts, and optionally hot spots and alerts."""

    spark: SparkSession
    root: str
    grid: GridSpec = DEFAULT_GRID
    hotspots: bool = False
    alert_threshold: int | None = None
    k: int | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        before = folders.newest(self.spark, f"{self.root}/counts", before=batch_id)
        if self.alert_threshold:
            new = first_crossings(batch, before, self.alert_threshold, self.grid)
            folders.write(new, f"{self.root}/alerts", batch_id)
        counts = line_counts(batch, self.grid)
        now = folders.write(counts if before is None else summed(before.unionByName(counts)), f"{self.root}/counts", batch_id)
        if self.hotspots:
            folders.write(ranked_hotspots(now, self.grid, self.k), f"{self.root}/hotspots", batch_id)

    def counts(self) -> DataFrame:
        found = folders.newest(self.spark, f"{self.root}/counts")
        return found if found is not None else self.spark.createDataFrame([], COUNT_SCHEMA)

    def top(self) -> DataFrame:
        found = folders.newest(self.spark, f"{self.root}/hotspots")
        return found if found is not None else ranked_hotspots(self.counts(), self.grid, self.k)

    def alerts(self) -> DataFrame:
        return folders.everything(self.spark, f"{self.root}/alerts", ALERT_SCHEMA)


def first_crossings(batch: DataFrame, stored: DataFrame | None, threshold: int,
                    grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Cells whose running count reaches ``threshold`` within this batch, with the line that does it.

    Within a cell the batch's points are numbered in arrival order; the point
    numbered ``threshold - stored count`` is the crossing.  The row-number
    filter has a literal bound, so Spark keeps at most ``threshold`` rows per
    cell in each task before the shuffle, even for a very hot cell.
    """
    pts = line_cells(batch, grid, keep=("received_at",))
    order = Window.partitionBy(*CELL).orderBy("received_at", "line_id")
    first = pts.withColumn("n", F.row_number().over(order)).where(F.col("n") <= threshold)
    if stored is None:
        joined = first.withColumn("before", F.lit(0).cast("long"))
    else:
        before = stored.select(*CELL, F.col("point_count").alias("before"))
        joined = first.join(before, CELL, "left").withColumn("before", F.coalesce("before", F.lit(0)))
    hit = joined.where((F.col("before") < threshold) & (F.col("before") + F.col("n") == threshold))
    return hit.select(*CELL, F.col("line_id").alias("alert_line_id"), F.col("received_at").alias("alerted_at"))


def run_cell_stream(lines: DataFrame, root: str, grid: GridSpec = DEFAULT_GRID, hotspots: bool = False,
                    alert_threshold: int | None = None, k: int | None = None):
    """Run the stream over everything available now; returns the sink handler (tables under ``root``)."""
    sink = CellCountSink(lines.sparkSession, root, grid, hotspots, alert_threshold, k)
    query = (lines.writeStream.foreachBatch(sink)
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return sink


def stream_cell_counts(lines: DataFrame, root: str, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    return run_cell_stream(lines, root, grid).counts().select(*CELL, "point_count")


def stream_hotspots(lines: DataFrame, root: str, grid: GridSpec = DEFAULT_GRID, k: int | None = None) -> DataFrame:
    return run_cell_stream(lines, root, grid, hotspots=True, k=k).top().select(*HOTSPOT_COLUMNS)


def stream_threshold_alerts(lines: DataFrame, root: str, threshold: int = 20,
                            grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    return run_cell_stream(lines, root, grid, alert_threshold=threshold).alerts()


def stream_parse_rejects(lines: DataFrame, root: str) -> DataFrame:
    """Append rejected lines to a Parquet quarantine; exactly once across restarts."""
    rejects = parse_rejects(lines)
    query = (rejects.writeStream.format("parquet")
             .option("path", f"{root}/rejects").option("checkpointLocation", f"{root}/_checkpoint_rejects")
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return lines.sparkSession.read.schema(rejects.schema).parquet(f"{root}/rejects")


def stream_windowed_counts(lines: DataFrame, root: str, watermark: str = "3 days",
                           grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Daily point counts per cell by pickup time; lines behind the watermark are dropped.

    The aggregation runs in update mode: each micro-batch appends the new totals
    of the (day, cell) windows it touched.  Totals only grow, so a window's highest
    one is its count, also when a batch is replayed after a restart.  Windows older
    than the watermark are closed and their state is dropped, so a line whose pickup
    is older than the watermark when it arrives no longer changes any count.
    """
    # A pickup dated after its line arrived is a mistake; it must not move the watermark past good lines.
    pts = line_cells(lines, grid, keep=("ts", "received_at")).where("ts <= received_at")
    # Event-time operators need a zoned timestamp: the wall clock is taken as UTC, whatever the session zone.
    pts = pts.withColumn("event_time", F.expr("timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01', ts))"))
    daily = (pts.withWatermark("event_time", watermark)
             .groupBy(F.window("event_time", "1 day").alias("day"), *CELL)
             .agg(F.count(F.lit(1)).alias("point_count")))
    day_start = F.expr("TIMESTAMP_NTZ'1970-01-01' + make_dt_interval(0, 0, 0, unix_seconds(day.start))")
    out = daily.select(day_start.alias("day_start"), *CELL, "point_count")
    totals = f"{root}/windowed"
    lines.sparkSession.createDataFrame([], WINDOW_SCHEMA).write.mode("append").parquet(totals)
    query = (out.writeStream.outputMode("update").foreachBatch(lambda batch, _: batch.write.mode("append").parquet(totals))
             .option("checkpointLocation", f"{root}/_checkpoint_windowed")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return (lines.sparkSession.read.schema(WINDOW_SCHEMA).parquet(totals)
            .groupBy("day_start", *CELL).agg(F.max("point_count").alias("point_count")))
