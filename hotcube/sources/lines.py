"""Raw trip feeds: read text lines, type them, and quarantine the lines that fail.

A feed is a folder of comma-separated text files.  ``scan_text`` reads it with
Spark's text source, one row per line, nothing trimmed (the line separator is
``\\n`` only, so a trailing carriage return stays part of the line).  A table
that already holds lines (``line_id, source_file, received_at, line``) can be
used directly.

``parse_lines`` adds the typed fields and a rejection reason in one projection;
``parse_trips`` and ``parse_rejects`` are its two halves, which together hold
every line exactly once.  ``parse_strict`` fails the job at the first bad line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.functions.parsing import parsed_columns

PARSED = ["line_id", "ts", "lon", "lat"]
REJECTED = ["line_id", "source_file", "line", "reason"]


def scan_text(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """One row per line of the text files under ``path``: ``line_id, source_file, value``.

    ``source_file`` is the full path, so files of one name in different folders stay apart.
    ``line_id`` increases with the position of the line within its file split.
    """
    raw = spark.read.option("lineSep", line_sep).text(path)
    return raw.select(F.monotonically_increasing_id().alias("line_id"),
                      F.col("_metadata.file_path").alias("source_file"),
                      F.col("value"))


def scan_lines(lines: DataFrame) -> DataFrame:
    """A line table seen as a text scan: ``line_id, source_file, value``, every row kept."""
    return lines.select("line_id", "source_file", F.col("line").alias("value"))


def as_line_table(scan: DataFrame) -> DataFrame:
    """The inverse of :func:`scan_lines`: a text scan as a line table."""
    cols = [F.col("line_id"), F.col("source_file")]
    if "received_at" in scan.columns:
        cols.append(F.col("received_at"))
    return scan.select(*cols, F.col("value").alias("line"))


def parse_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Every line with ``ts, lon, lat`` (null when rejected) and ``reject_reason``.

    The fields are computed in one projection (where code generation shares
    the common sub-expressions) and then passed through a one-element
    generator: filters on them (rejects, the box) cannot be pushed below a
    generator, so the regular expressions run once per line instead of once per
    reference to a field.
    """
    fields = parsed_columns(F.col(line))
    computed = lines.select("*", *[v.alias(f"_p_{k}") for k, v in fields.items()])
    barrier = F.inline(F.array(F.struct(*[F.col(f"_p_{k}").alias(k) for k in fields])))
    return computed.select(*lines.columns, barrier)


def parse_trips(lines: DataFrame, keep=()) -> DataFrame:
    """Lines that parse: ``line_id, ts, lon, lat`` (+ ``keep`` columns of the line table)."""
    parsed = parse_lines(lines)
    return parsed.where(F.col("reject_reason").isNull()).select(*PARSED, *keep)


def parse_rejects(lines: DataFrame) -> DataFrame:
    """Lines that do not parse, unchanged, with the first failing check as ``reason``."""
    parsed = parse_lines(lines)
    return (parsed.where(F.col("reject_reason").isNotNull())
            .select("line_id", "source_file", "line", F.col("reject_reason").alias("reason")))


def parse_strict(lines: DataFrame) -> DataFrame:
    """Like :func:`parse_trips`, but the job fails at the first line that does not parse.

    The check is a filter, so it runs whenever any row is produced, and a write
    of the result aborts with nothing committed.
    """
    parsed = parse_lines(lines)
    message = F.concat(F.lit("unparseable trip line "), F.col("line_id").cast("string"),
                       F.lit(": "), F.col("reject_reason"))
    guard = F.when(F.col("reject_reason").isNull(), F.lit(True)).otherwise(F.raise_error(message))
    return parsed.where(guard).select(*PARSED)
