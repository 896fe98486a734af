"""Date and time functions as Column expressions.

All arithmetic here is on ``timestamp_ntz`` (wall time as stored), so results
do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def timestamp_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` plus the fraction only if nonzero, trailing zeros removed."""
    return ts.cast("timestamp_ntz").cast("string")


def date_text(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM-dd")


def millis_text(ts: Column) -> Column:
    """The value truncated to milliseconds, always three fraction digits."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSS")


def run_id(ts: Column) -> Column:
    """The underscore run id used in landing file names, truncated to the second."""
    return F.date_format(ts, "yyyy_MM_dd_HH_mm_ss")


def epoch_micros(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", epoch(), ts)


def from_epoch_millis(ms: Column) -> Column:
    """Milliseconds since 1970-01-01 as UTC wall time (timestamp_ntz)."""
    return F.timestamp_add("MILLISECOND", ms, epoch())


def from_epoch_seconds(s: Column) -> Column:
    return F.timestamp_add("SECOND", s, epoch())


def truncate_millis(ts: Column) -> Column:
    """Truncate a timestamp_ntz to whole milliseconds (towards the past)."""
    micros = epoch_micros(ts)
    return F.timestamp_add("MICROSECOND", micros - F.pmod(micros, F.lit(1000)), epoch())


def day_start(ts: Column) -> Column:
    return F.to_date(ts).cast("timestamp_ntz")


def hour_start(ts: Column) -> Column:
    return F.timestamp_add("HOUR", F.hour(ts), day_start(ts))


def minutes_between(start: Column, end: Column) -> Column:
    """``end - start`` in minutes, with fractions (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(60_000_000.0)


def is_black_friday(ts: Column) -> Column:
    """True on the last Friday of November: a November Friday after the 23rd."""
    d = F.to_date(ts)
    return (F.month(d) == 11) & (F.dayofweek(d) == 6) & (F.dayofmonth(d) > 23)


def business_interval(ts: Column, day_start_hour: int = 9) -> tuple[Column, Column]:
    """(start, end) of the business interval containing ``ts``.

    On Black Friday the interval is the whole hour; on any other day it is the
    one-day interval from ``day_start_hour`` o'clock to the same hour the next
    day.  Starts are inclusive, ends exclusive.
    """
    shifted = F.timestamp_add("HOUR", F.lit(-day_start_hour), ts)
    day = F.timestamp_add("HOUR", F.lit(day_start_hour), day_start(shifted))
    bf = is_black_friday(ts)
    start = F.when(bf, hour_start(ts)).otherwise(day)
    end = F.when(bf, F.timestamp_add("HOUR", F.lit(1), start)).otherwise(
        F.timestamp_add("DAY", F.lit(1), start))
    return start, end


# A 12-hour clock time (h:mm then AM/PM, any case, an optional space) or a
# 24-hour clock time (H:mm).
CLOCK_12H = r"^([0-9]{1,2}):([0-9]{2}) ?([AaPp][Mm])$"
CLOCK_24H = r"^([0-9]{1,2}):([0-9]{2})$"


def parse_clock_time(text: Column) -> Column:
    """Coerce clock text to ``HH:mm:ss`` as a relational TIME column would.

    Surrounding white space is removed.  ``h:mm AM``/``PM`` takes hours 1..12
    (12 AM is 00); ``H:mm`` takes hours 0..23; minutes are 00..59.  Anything
    else, and null, gives null.
    """
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    h12 = F.regexp_extract(t, CLOCK_12H, 1).try_cast("int")
    m12 = F.regexp_extract(t, CLOCK_12H, 2).try_cast("int")
    pm = F.upper(F.regexp_extract(t, CLOCK_12H, 3)) == "PM"
    hour12 = F.pmod(h12, F.lit(12)) + F.when(pm, 12).otherwise(0)
    ok12 = t.rlike(CLOCK_12H) & h12.between(1, 12) & m12.between(0, 59)
    h24 = F.regexp_extract(t, CLOCK_24H, 1).try_cast("int")
    m24 = F.regexp_extract(t, CLOCK_24H, 2).try_cast("int")
    ok24 = t.rlike(CLOCK_24H) & h24.between(0, 23) & m24.between(0, 59)
    return (F.when(ok12, F.format_string("%02d:%02d:00", hour12, m12))
             .when(ok24, F.format_string("%02d:%02d:00", h24, m24)))
