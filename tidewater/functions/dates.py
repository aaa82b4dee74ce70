"""Date and time expressions. Instants are TIMESTAMP; wall-clock times are TIMESTAMP_NTZ."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

ColumnOrName = Column | str

# Sentinels that mark an open (current) history version.
OPEN_END_DATE = dt.date(9999, 12, 31)
OPEN_END_TS = dt.datetime(9999, 12, 31, 0, 0, 0)

# Parts of the day by local hour, as used by the time-of-day dimension:
# morning 6-11, midday 12-13, afternoon 14-17, evening 18-22, otherwise night.
PARTS_OF_DAY = [("morning", 6, 11), ("midday", 12, 13), ("afternoon", 14, 17), ("evening", 18, 22)]
NIGHT = "night"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: ColumnOrName) -> Column:
    """Integer yyyymmdd key of a date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_weekday(d: ColumnOrName) -> Column:
    """ISO weekday, Monday 1 to Sunday 7."""
    return (F.weekday(_col(d)) + 1).cast("int")


def day_name(d: ColumnOrName) -> Column:
    """English day name without padding."""
    return F.date_format(_col(d), "EEEE")


def month_name(d: ColumnOrName) -> Column:
    """English month name without padding."""
    return F.date_format(_col(d), "MMMM")


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    wall = F.convert_timezone(None, F.lit("UTC"), _col(ts).cast("timestamp_ntz"))
    return F.to_date(wall)


def local_hour(ts: ColumnOrName, zone: str) -> Column:
    """Hour of an instant on the wall clock of ``zone`` (for example Europe/Tallinn)."""
    wall = F.convert_timezone(None, F.lit(zone), _col(ts).cast("timestamp_ntz"))
    return F.hour(wall)


def part_of_day(hour: ColumnOrName) -> Column:
    """Label of the part of day an hour falls into."""
    h = _col(hour)
    expr = None
    for label, lo, hi in PARTS_OF_DAY:
        cond = h.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(NIGHT)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole seconds from ``start`` to ``end`` (truncated), for NTZ or instant columns."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def parse_instant(c: ColumnOrName) -> Column:
    """ISO 8601 text with ``Z`` or an offset, read as an instant; NULL when unparseable."""
    return F.try_to_timestamp(_col(c))
