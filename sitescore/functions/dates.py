"""Date and time parsing for the crime exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# month/day/four-digit-year, as the SF export writes dates.
MDY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# HH:mm with hour 0-23 and minute 0-59.
HHMM_SHAPE = r"^([01][0-9]|2[0-3]):[0-5][0-9]$"


def parse_mdy(c: Column | str) -> Column:
    """Month/day/four-digit year to a date; null unless a real calendar date."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(MDY_SHAPE), F.try_to_date(c, "M/d/yyyy"))


def wall_clock(date: Column | str, time: Column | str) -> Column:
    """Local date and time of an incident, without a time zone; null unless both are real."""
    time = F.col(time) if isinstance(time, str) else time
    minutes = F.when(time.rlike(HHMM_SHAPE), F.substring(time, 4, 2).cast("int"))
    return parse_mdy(date).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour_of_day(time), minutes)


def hour_of_day(c: Column | str) -> Column:
    """Hour of an ``HH:mm`` time, null when the text is not a valid time."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(HHMM_SHAPE), F.substring(c, 1, 2).cast("int"))
