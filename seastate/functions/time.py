"""Zone-free time functions on ``TIMESTAMP_NTZ`` columns holding UTC.

Spark's ``date_trunc`` and ``date_format`` route naive times through the
session time zone, which moves wall-clock times around daylight-saving
changes. Everything here is built from expressions that ignore the session
zone, so results are the same whichever zone a cluster runs in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default zone for local wall-clock columns of the marts.
DEFAULT_LOCAL_ZONE = "America/Los_Angeles"
# File-name stamp of a pull, e.g. 20240115T113000Z (UTC).
PULL_STAMP_FORMAT = "yyyyMMdd'T'HHmmss'Z'"



def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_floor(ts: Column | str) -> Column:
    """Truncate a naive timestamp to the start of its hour."""
    ts = _col(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a naive timestamp, as a DATE."""
    return F.trunc(_col(ts).cast("date"), "month")


def instant_to_utc_ntz(ts: Column | str) -> Column:
    """A zone-aware instant as naive UTC wall-clock time, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), _epoch_ntz())


def utc_to_local(ts: Column | str, zone: str | Column = DEFAULT_LOCAL_ZONE) -> Column:
    """Naive UTC time as naive wall-clock time in ``zone``, following daylight saving.

    Autumn wall-clock times repeat, so never join or deduplicate on the result.
    """
    zone_col = zone if isinstance(zone, Column) else F.lit(zone)
    return F.convert_timezone(F.lit("UTC"), zone_col, _col(ts))


MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a naive UTC time, zone-free.

    ``timestamp_diff`` and casts to ``TIMESTAMP`` read naive times in the
    session zone, which shifts differences that span a daylight-saving
    change. Whole days (a date cast and ``datediff``) plus the clock fields
    are pure arithmetic on the wall-clock value.
    """
    ts = _col(ts)
    days = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    micros = (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    return (days * (24 * MICROS_PER_HOUR) + F.hour(ts).cast("long") * MICROS_PER_HOUR
            + F.minute(ts).cast("long") * MICROS_PER_MINUTE + micros)


def _whole_units(start: Column | str, end: Column | str, unit_micros: int) -> Column:
    diff = epoch_micros(end) - epoch_micros(start)
    # Floor division on whole numbers: exact, unlike a double quotient.
    return ((diff - F.pmod(diff, F.lit(unit_micros))) / F.lit(unit_micros)).cast("long")


def lead_hours(issued: Column | str, valid: Column | str) -> Column:
    """Hour boundaries crossed from ``issued`` to ``valid`` (negative when earlier).

    10:59 to 11:00 is one hour: whole days between the two dates times 24,
    plus the difference of the hour fields, so minutes never matter.
    """
    i, v = _col(issued), _col(valid)
    return (F.datediff(v.cast("date"), i.cast("date")).cast("long") * 24
            + F.hour(v).cast("long") - F.hour(i).cast("long"))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end``, rounded down."""
    return _whole_units(start, end, MICROS_PER_MINUTE)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Whole hours from ``start`` to ``end``, rounded down."""
    return _whole_units(start, end, MICROS_PER_HOUR)


def parse_pull_stamp(stamp: Column | str) -> Column:
    """Read a ``yyyyMMddTHHmmssZ`` stamp as naive UTC; NULL when malformed."""
    s = _col(stamp)
    pattern = r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})Z$"
    part = [F.regexp_extract(s, pattern, i).try_cast("int") for i in range(1, 7)]
    return F.when(s.rlike(pattern), F.try_make_timestamp_ntz(*part))


def format_pull_stamp(ts: Column | str) -> Column:
    """Format a naive UTC time as a ``yyyyMMddTHHmmssZ`` stamp, zone-free."""
    ts = _col(ts)
    return F.format_string("%04d%02d%02dT%02d%02d%02dZ", F.year(ts), F.month(ts),
                           F.dayofmonth(ts), F.hour(ts), F.minute(ts),
                           F.second(ts))
