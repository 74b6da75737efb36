"""Time helpers that do not depend on the session time zone.

Event times are wall-clock values (``timestamp_ntz``).  Instants read from
``timestamp`` columns are turned into UTC wall-clock values by arithmetic on
epoch microseconds, so the result is the same whatever the session zone is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

EPOCH_NTZ = "1970-01-01 00:00:00"
# Cursor given to a server whose history holds no event.
FLOOR_TIME = "2001-01-01 00:00:00"


def ntz(value: str | dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal from text or a naive datetime."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(value).cast("timestamp_ntz")


def utc_wall(col: str | Column) -> Column:
    """UTC wall-clock ``timestamp_ntz`` of an instant (``timestamp``) column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), ntz(EPOCH_NTZ))


def add_minutes(col: str | Column, minutes: Column | int) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    m = minutes if isinstance(minutes, Column) else F.lit(minutes)
    return F.timestamp_add("MINUTE", m, c)


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds for two ``timestamp_ntz`` values."""
    return F.timestamp_diff("MICROSECOND", start, end)


def truncate_ntz(col: str | Column, unit_micros: int) -> Column:
    """Floor a ``timestamp_ntz`` to a whole multiple of ``unit_micros`` since the epoch.

    Plain arithmetic on wall-clock values: unlike ``date_trunc`` the result
    stays ``timestamp_ntz`` and never depends on the session time zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    epoch = ntz(EPOCH_NTZ)
    micros = F.timestamp_diff("MICROSECOND", epoch, c)
    return F.timestamp_add("MICROSECOND", micros - F.pmod(micros, F.lit(unit_micros)), epoch)


HOUR_MICROS = 3_600_000_000
