"""Date and time expressions over zone-less timestamps.

Stored times are ``timestamp_ntz`` so that no session time zone shifts them; the helpers here
never convert zones except where a parsed text carries an explicit UTC offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp text: ISO date, optionally a space or 'T' and a time with optional seconds and
# up to six fraction digits, optionally 'Z' or a +HH:MM / -HH:MM offset.
TIMESTAMP_TEXT = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[ T](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?))?"
    r"(Z|([+-])(\d{2}):(\d{2}))?\z"
)


def day_bucket(ts: Column) -> Column:
    """Calendar day of a zone-less timestamp."""
    return F.to_date(ts)


def week_bucket(ts: Column) -> Column:
    """Monday of the timestamp's calendar week, as a date (weeks start on Monday)."""
    return F.trunc(F.to_date(ts), "week")


def parse_timestamp_text(text: Column) -> tuple[Column, Column]:
    """Parse timestamp text into (timestamp_ntz, unparseable flag).

    Offsets and 'Z' convert the time to UTC. Null text gives (null, false); any other text that
    does not match the accepted forms, or names an impossible date or time, gives (null, true).
    """
    date_part = F.regexp_extract(text, TIMESTAMP_TEXT, 1)
    time_part = F.regexp_extract(text, TIMESTAMP_TEXT, 2)
    zone = F.regexp_extract(text, TIMESTAMP_TEXT, 3)
    sign = F.regexp_extract(text, TIMESTAMP_TEXT, 4)
    off_h = F.regexp_extract(text, TIMESTAMP_TEXT, 5)
    off_m = F.regexp_extract(text, TIMESTAMP_TEXT, 6)
    matches = text.rlike(TIMESTAMP_TEXT)
    local = F.concat(date_part, F.lit(" "),
                     F.when(time_part == "", F.lit("00:00:00")).otherwise(time_part))
    parsed = local.try_cast("timestamp_ntz")
    offset_seconds = F.when(zone.isin("", "Z"), F.lit(0)).otherwise(
        F.when(sign == "-", F.lit(-1)).otherwise(F.lit(1))
        * (off_h.cast("int") * 3600 + off_m.cast("int") * 60))
    utc = parsed - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), offset_seconds.cast("decimal(18,6)"))
    value = F.when(matches, utc)
    unparseable = text.isNotNull() & value.isNull()
    return value, unparseable


def file_date(file_name: Column) -> Column:
    """The eight digits after the last '_' of the name's stem, or null; no calendar check."""
    stem = F.regexp_replace(file_name, r"\.[^.]*$", "")
    tail = F.regexp_extract(stem, r"_([^_]*)$", 1)
    return F.when(stem.contains("_") & tail.rlike(r"^[0-9]{8}$"), tail)


def iso_date_from_compact(text: Column, pattern: str = "yyyyMMdd") -> Column:
    """Date text in ``pattern`` (a Spark datetime pattern, default year-month-day digits) to
    'YYYY-MM-DD' text; null when the text is not a real calendar date in that pattern."""
    d = F.try_to_date(text, pattern)
    return F.date_format(d, "yyyy-MM-dd")
