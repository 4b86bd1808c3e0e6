"""Reading provider time text.

Providers write bar times as ``YYYY-MM-DD``, ``T`` or one space, ``HH:MM:SS`` and an
optional ``+HH:MM``/``-HH:MM`` offset.  Stored bars keep the written wall clock and
drop the offset; questions about *when* a bar happened use the instant instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([+-]([01][0-9]|2[0-3]):[0-5][0-9])?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(c) -> Column:
    """The written date and time as TIMESTAMP_NTZ, offset dropped; NULL when unreadable.

    The pattern fixes the layout (so every field is plain digits); building the
    timestamp from the fields rejects dates and times that do not exist (hour 25,
    February 30, second 60).  This is cheaper than a general string cast.
    """
    c = _col(c)

    def field(pos: int, width: int) -> Column:
        return F.substring(c, pos, width).cast("int")

    second = field(18, 2)
    built = F.try_make_timestamp_ntz(field(1, 4), field(6, 2), field(9, 2), field(12, 2), field(15, 2), second)
    return F.when(c.rlike(TIME_TEXT) & (second < 60), built)


def offset_minutes(c) -> Column:
    """The written UTC offset in minutes (0 when none is written)."""
    c = _col(c)
    off = F.substring(c, 20, 6)
    minutes = (F.substring(off, 2, 2).try_cast("int") * 60 + F.substring(off, 5, 2).try_cast("int"))
    return (F.when(c.rlike(TIME_TEXT) & (F.length(c) == 25),
                   F.when(F.substring(off, 1, 1) == "-", -minutes).otherwise(minutes))
            .otherwise(F.lit(0)))


def utc_instant(c) -> Column:
    """The written time as a UTC wall clock (offset applied; no offset means UTC)."""
    return F.timestamp_add("MINUTE", -offset_minutes(c), wall_clock(c))


def session_date(c) -> Column:
    """The calendar date written in the first ten characters of a time text."""
    return F.substring(_col(c), 1, 10).try_cast("date")


def micros_between(later, earlier) -> Column:
    """Microseconds from ``earlier`` to ``later`` (TIMESTAMP_NTZ), whatever the session zone."""
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later))


def minute_of_day(c) -> Column:
    """Minutes since midnight of a wall-clock time (field extraction, zone independent)."""
    c = _col(c)
    return F.hour(c) * 60 + F.minute(c)


def hhmm(c) -> Column:
    """The wall-clock time as 'HH:MM'."""
    c = _col(c)
    return F.format_string("%02d:%02d", F.hour(c), F.minute(c))


def format_iso(c, with_zone: bool = False) -> Column:
    """A timestamp as ISO-8601 text, ``yyyy-MM-ddTHH:mm:ss``; with ``with_zone`` the
    session zone's offset is appended (for zone-aware timestamps)."""
    if with_zone:
        return F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ssxxx")
    # A zone-less timestamp prints its own wall clock; formatting through the session
    # zone would move wall clocks that do not exist there (the spring-forward hour).
    return F.replace(_col(c).cast("timestamp_ntz").cast("string"), F.lit(" "), F.lit("T"))


def run_date(as_of=None) -> Column:
    """The date a run stamps on its rows: ``as_of`` when given, else today's date.

    Jobs that must be reproducible pass ``as_of`` explicitly instead of reading the clock.
    """
    return F.lit(as_of).cast("date") if as_of is not None else F.current_date()
