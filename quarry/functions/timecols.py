"""UTC calendar fields computed from epoch microseconds.

`date_format` and casts follow the session time zone; these helpers do not, so a
job gives the same dates and hours whatever zone the caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp; NULL stays NULL."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_hour_of_day(ts: Column) -> Column:
    micros = F.unix_micros(ts)
    return F.floor(F.pmod(micros, F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast("int")


def utc_date_text(ts: Column) -> Column:
    """`yyyy-MM-dd` in UTC."""
    return F.date_format(utc_date(ts), "yyyy-MM-dd")


def utc_hour_text(ts: Column) -> Column:
    """`yyyy-MM-dd HH:00:00` in UTC."""
    return F.when(ts.isNotNull(),
                  F.format_string("%s %02d:00:00", utc_date_text(ts), utc_hour_of_day(ts)))
