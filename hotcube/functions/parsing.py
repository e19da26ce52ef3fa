"""Column expressions that type raw comma-separated trip lines.

Everything here is a built-in Spark expression, so parsing runs inside
whole-stage code generation on the executors.  A line is split at most into
eight parts (the seven fields we use and the untouched rest), which keeps the
cost of very long lines with trailing free text linear and small.

Rules:

* a line needs at least 7 comma-separated fields (blank lines have one);
* each used field is stripped of surrounding white space and control characters;
* field 1 is a year-first calendar date-time ``YYYY-MM-DD`` + blank or ``T`` +
  ``HH:MM:SS`` with an optional fraction, ``/`` allowed in place of ``-``;
  impossible dates (``2015-02-30``, month 13) fail;
* fields 5 (longitude) and 6 (latitude) are decimal numbers, sign and exponent
  allowed, or ``NaN``, which is kept;
* a failing line gets the reason of the first failing check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field positions, counted from 0.
TIME_FIELD = 1
LON_FIELD = 5
LAT_FIELD = 6
MIN_FIELDS = 7

# Reasons a line is rejected, in the order the checks run.
TOO_FEW_FIELDS = "too_few_fields"
BAD_TIME = "bad_time"
BAD_COORDINATE = "bad_coordinate"

# Leading or trailing white space (ASCII or Unicode) and control characters.
STRIP_PATTERN = r"^[\s\p{Cc}\p{Z}]+|[\s\p{Cc}\p{Z}]+$"
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?$"
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def strip_field(c: Column) -> Column:
    return F.regexp_replace(c, STRIP_PATTERN, "")


def split_fields(line: Column) -> Column:
    """At most 8 parts: fields 0-6 and the remainder of the line, unsplit."""
    return F.split(line, ",", MIN_FIELDS + 1)


def parse_time(text: Column) -> Column:
    """Year-first wall-clock text → TIMESTAMP_NTZ, null when not a real date-time."""
    t = F.translate(strip_field(text), "/", "-")
    return F.when(t.rlike(TIME_PATTERN), F.translate(t, "T", " ").try_cast("timestamp_ntz"))


def parse_number(text: Column) -> Column:
    """Decimal text or ``NaN`` → DOUBLE, null when empty or not a number."""
    t = strip_field(text)
    return (F.when(t == "NaN", F.lit(float("nan")))
             .when(t.rlike(NUMBER_PATTERN), t.try_cast("double")))


def parsed_columns(line: Column) -> dict[str, Column]:
    """``ts``, ``lon``, ``lat`` and ``reject_reason`` of a raw line.

    Callers select these next to the line's own id columns; rows with a null
    ``reject_reason`` parsed, the others carry the first failing check.
    """
    fields = split_fields(line)
    ts = parse_time(F.get(fields, TIME_FIELD))
    lon = parse_number(F.get(fields, LON_FIELD))
    lat = parse_number(F.get(fields, LAT_FIELD))
    reason = (F.when(F.size(fields) < MIN_FIELDS, F.lit(TOO_FEW_FIELDS))
               .when(ts.isNull(), F.lit(BAD_TIME))
               .when(lon.isNull() | lat.isNull(), F.lit(BAD_COORDINATE)))
    return {"ts": ts, "lon": lon, "lat": lat, "reject_reason": reason}
