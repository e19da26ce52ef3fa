"""Data-quality operators for raw feeds and typed trips.

Duplicate detection compares the SHA-256 digests of whole lines.  Each step groups by
the digest with a map-side partial aggregate, so a text repeated millions of
times (a header, a re-sent batch) costs one row per map task, never one task
holding all copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcube.functions import cells as C
from hotcube.functions.parsing import BAD_COORDINATE, BAD_TIME, TOO_FEW_FIELDS
from hotcube.grid import DEFAULT_GRID, GridSpec
from hotcube.operators.points import assign_cells
from hotcube.session import lookup
from hotcube.sources.lines import parse_lines

HEADER_PATTERN = r"^\s*VendorID,"
FILE_MONTH_PATTERN = r"yellow_(\d{4}-\d{2})"


def text_digest(line: str = "line") -> Column:
    """SHA-256 of a line, which stands for its text wherever lines are grouped: 32 bytes move instead of the text."""
    return F.unhex(F.sha2(F.col(line), 256))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank line text that occurs more than once: copies, first line_id, files.

    Texts are counted by digest.  Only the first line of each repeated text is
    then fetched, so the texts of all other lines never move.
    """
    texts = lines.where(~F.col("line").rlike(r"^\s*$"))
    per_file = texts.groupBy(text_digest().alias("text"), "source_file").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_id").alias("first"))
    repeated = per_file.groupBy("text").agg(
        F.sum("n").alias("copies"), F.min("first").alias("first_line_id"),
        F.count(F.lit(1)).cast("int").alias("files")).where(F.col("copies") >= 2).drop("text")
    return texts.select(F.col("line_id").alias("first_line_id"), "line").join(lookup(repeated), "first_line_id").select(
        "first_line_id", "line", "copies", "files")


def source_file_quality(lines: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Per source file: lines, headers, rejects by reason, points outside and inside the box, repeats.

    Totals come from one aggregate with a row per file.  A text is new where its
    smallest line_id is, and repeated elsewhere; so a file's repeats are its lines
    less the texts that are new in it.  Law: lines = rejected + outside + kept.
    """
    reason, inside = F.col("reject_reason"), C.inside_grid_box(grid, "lat", "lon")
    totals = parse_lines(lines).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line").rlike(HEADER_PATTERN)).alias("headers"),
        F.count_if(reason.isNotNull()).alias("rejected"),
        *(F.count_if(reason == r).alias(r) for r in (TOO_FEW_FIELDS, BAD_TIME, BAD_COORDINATE)),
        F.count_if(reason.isNull() & ~inside).alias("outside"),
        F.count_if(reason.isNull() & inside).alias("kept"))
    first = F.min(F.struct("line_id", "source_file"))["source_file"].alias("source_file")
    new = lines.groupBy(text_digest().alias("text")).agg(first).groupBy("source_file").agg(F.count(F.lit(1)).alias("new"))
    return totals.join(new, "source_file", "left").select(
        *totals.columns, (F.col("lines") - F.coalesce("new", F.lit(0))).alias("repeated"))


def daily_trip_counts(lines: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    parsed = parse_lines(lines).where(F.col("reject_reason").isNull())
    inside = C.inside_grid_box(grid, "lat", "lon")
    return parsed.groupBy(F.to_date("ts").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("parsed"), F.count(F.when(inside, 1)).alias("inside"))


def late_lines(parsed: DataFrame) -> DataFrame:
    """Parsed lines (with source_file and received_at) whose pickup month precedes the file's month."""
    file_month = F.to_date(F.concat(F.regexp_extract("source_file", FILE_MONTH_PATTERN, 1), F.lit("-01")))
    rows = parsed.withColumn("file_month", file_month).where(F.col("file_month").isNotNull())
    months = ((F.year("file_month") * 12 + F.month("file_month"))
              - (F.year("ts") * 12 + F.month("ts")))
    lag = C.floor_div(F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("received_at")), C.MICROS_PER_DAY)
    return rows.where(months > 0).select("line_id", "source_file", "ts", months.cast("int").alias("months_late"),
                                         lag.cast("int").alias("lag_days"))


def trip_cell_assignment(parsed: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    return assign_cells(parsed, grid, keep=("line_id",))


def coordinate_quality(trips: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    lat, lon = F.col("pickup_lat"), F.col("pickup_lon")
    inside = C.inside_grid_box(grid, "pickup_lat", "pickup_lon")
    swapped = C.inside_grid_box(grid, "pickup_lon", "pickup_lat")
    cls = (F.when(lat.isNull() | lon.isNull(), "null_point")
            .when(F.isnan(lat) | F.isnan(lon), "nan_point")
            .when((lat == 0) & (lon == 0), "zero_point")
            .when(inside, "inside").when(swapped, "swapped").otherwise("outside"))
    classes = ["null_point", "nan_point", "zero_point", "inside", "swapped", "outside"]
    return trips.withColumn("cls", cls).groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(F.col("cls") == c, 1)).alias(c) for c in classes])


#: Copies of a trip that are written out together.
COPIES_TOGETHER = 1000


def copies_of_trips(trips: DataFrame) -> DataFrame:
    """Every row, numbered among its copies: the first row of each trip has ``copy_no`` 1.

    Copies of a trip are identical, so they are counted by one aggregate over
    all columns (with a map-side partial step, so even a trip delivered millions
    of times costs one row per task).  Further copies are then written out again,
    in groups that are spread over tasks.
    """
    columns = trips.columns
    per_trip = trips.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    groups = F.sequence(F.lit(0), F.expr(f"(_n - 2) div {COPIES_TOGETHER}"))
    further = per_trip.where("_n > 1").select("*", F.explode(groups).alias("_group")).repartition("trip_id", "_group")
    first = F.col("_group") * COPIES_TOGETHER + 2
    numbers = F.explode(F.sequence(first, F.least(F.col("_n"), first + (COPIES_TOGETHER - 1)))).alias("copy_no")
    return per_trip.select(*columns, F.lit(1).cast("long").alias("copy_no")).unionByName(further.select(*columns, numbers))


def validate_trips(trips: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Every row with ``valid``, the first failing check as ``reason``, and ``duplicate``.

    Exactly one row per trip_id has ``duplicate = false``; the copies of a
    re-delivered row are identical, so which one is kept does not matter.
    """
    lat, lon = F.col("pickup_lat"), F.col("pickup_lon")
    reason = (F.when(F.col("pickup_ts").isNull(), "null_time")
               .when(lat.isNull() | lon.isNull(), "null_point")
               .when(F.isnan(lat) | F.isnan(lon), "nan_point")
               .when(~C.inside_grid_box(grid, "pickup_lat", "pickup_lon"), "outside_box"))
    rows = copies_of_trips(trips)
    return rows.select(*trips.columns, reason.alias("reason"), (F.col("copy_no") > 1).alias("duplicate")) \
        .withColumn("valid", F.col("reason").isNull())
