"""Parsing of raw export send times into UTC timestamps.

Accepted forms, after trimming white space:

1. ``YYYY-MM-DD`` then ``T`` or one space, ``HH:MM:SS``, an optional fraction of
   1 to 6 digits and an optional offset ``Z`` or ``+HH:MM``/``-HH:MM``.  Text
   without an offset is UTC.
2. ``A/B/YYYY HH:MM`` or ``A/B/YYYY HH:MM:SS``, read month first when ``A`` is at
   most 12 and day first otherwise.

Cheap character tests pick the one format each row can match, so every row is
parsed once by ``try_to_timestamp``, which rejects impossible dates and times.
Text without an offset gets an explicit ``Z``, which makes the instant
independent of the session time zone.  Anything else gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from samovar.functions.text import trim_ws

# Accepted layouts, as Spark datetime patterns (a fraction of 1 to 6 digits is optional).
ISO_T_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
ISO_SPACE_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"
MONTH_FIRST_FORMAT = "MM/dd/yyyy HH:mm[:ss]XXX"
DAY_FIRST_FORMAT = "dd/MM/yyyy HH:mm[:ss]XXX"
OFFSET_AT_END = r"(?:Z|[+-][0-9]{2}:[0-9]{2})$"


def parse_send_time(col: Column | str) -> Column:
    """Parse raw send-time text to a UTC ``timestamp``; NULL when it does not parse."""
    raw = F.col(col) if isinstance(col, str) else col
    # Text between a digit and a digit or Z has nothing to trim, which is quickly told.
    digit = lambda c: c.between("0", "9")
    last = F.substring(raw, -1, 1)
    s = F.when(digit(F.substring(raw, 1, 1)) & (digit(last) | (last == "Z")), raw).otherwise(trim_ws(raw))
    iso_text = F.when(s.rlike(OFFSET_AT_END), s).otherwise(F.concat(s, F.lit("Z")))
    iso = F.when(
        F.substring(s, 11, 1) == "T", F.try_to_timestamp(iso_text, F.lit(ISO_T_FORMAT))
    ).otherwise(F.try_to_timestamp(iso_text, F.lit(ISO_SPACE_FORMAT)))
    slash_text = F.concat(s, F.lit("Z"))
    first = F.substring(s, 1, 2).try_cast("int")
    slash = F.when(
        first <= 12, F.try_to_timestamp(slash_text, F.lit(MONTH_FIRST_FORMAT))
    ).otherwise(F.try_to_timestamp(slash_text, F.lit(DAY_FIRST_FORMAT)))
    return (
        F.when(F.substring(s, 5, 1) == "-", iso)
        .when(F.substring(s, 3, 1) == "/", slash)
    )


def shift_hours(col: Column | str, hours: int) -> Column:
    """Add a fixed number of hours, with no zone or daylight rules."""
    c = F.col(col) if isinstance(col, str) else col
    return c + F.make_dt_interval(F.lit(0), F.lit(hours))


def utc_date(col: Column | str) -> Column:
    """Date of a timestamp read in UTC, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))


def utc_hour(col: Column | str) -> Column:
    """Hour of day, 0 to 23, of a timestamp read in UTC, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.pmod(F.floor(F.unix_seconds(c) / F.lit(3600)), F.lit(24)).cast("int")
