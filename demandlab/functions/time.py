"""Day arithmetic on zone-less timestamps.

A snapshot day D stands for its midnight when compared with a timestamp.
Windows in this library are expressed through two columns derived from a
timestamp: its calendar date and whether it lies exactly on midnight. An
event at midnight closes the previous day's closed window as well as opening
its own day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def lit_date(day: dt.date) -> Column:
    return F.lit(day).cast("date")


def midnight(day: dt.date) -> Column:
    """Literal zone-less timestamp of the midnight that starts ``day``."""
    return F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")


def date_of(ts: Column) -> Column:
    return F.to_date(ts)


def at_midnight(ts: Column) -> Column:
    """True when the timestamp is exactly 00:00:00."""
    return ts == F.to_date(ts).cast("timestamp_ntz")


def first_midnight_at_or_after(ts: Column) -> Column:
    """The date whose midnight is the first one at or after ``ts``."""
    day = F.to_date(ts)
    return F.when(at_midnight(ts), day).otherwise(F.date_add(day, 1))


def date_array(days) -> Column:
    """Array literal of dates, used to fan rows out to snapshot days."""
    return F.array(*[lit_date(d) for d in sorted(set(days))])


def weekday(day: Column) -> Column:
    """Weekday with Sunday = 1 ... Saturday = 7."""
    return F.dayofweek(day)
