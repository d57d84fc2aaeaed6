"""Arithmetic on timezone-naive timestamps (TIMESTAMP_NTZ).

Several built-ins, such as `date_trunc` and `timestampdiff`, convert through the session time zone
and shift timestamps that fall in a daylight saving gap. These helpers do not.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, expr, make_dt_interval, trunc

from skyledger.functions.columns import ColumnOrName, column
from skyledger.functions.exact import floor_div

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND

_EPOCH = datetime(1970, 1, 1)


def timestamp(dt: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal."""
    return expr(f"TIMESTAMP_NTZ '{dt.isoformat(sep=' ')}'")


def epoch_micros(ts: ColumnOrName) -> Column:
    elapsed = column(ts) - timestamp(_EPOCH)
    return call_function("div", elapsed, expr("INTERVAL 1 MICROSECOND"))


def from_epoch_micros(micros: Column) -> Column:
    elapsed = make_dt_interval(secs=micros.cast("decimal(19, 0)") / MICROS_PER_SECOND)
    return timestamp(_EPOCH) + elapsed


def epoch_hours(ts: ColumnOrName) -> Column:
    """Return whole hours since the Unix epoch, for window range frames and time differences."""
    return floor_div(epoch_micros(ts), MICROS_PER_HOUR)


def plus_hours(ts: ColumnOrName, hours: Column | int) -> Column:
    return column(ts) + expr("INTERVAL 1 HOUR") * hours


def at_hour(day: ColumnOrName, hour: Column | int) -> Column:
    """Return the start of the given hour on the calendar date of `day`."""
    return plus_hours(column(day).cast("date").cast("timestamp_ntz"), hour)


def truncate_to_hour(ts: ColumnOrName) -> Column:
    """Truncate `ts` to the start of its hour."""
    return at_hour(ts, F.hour(ts))


def with_hour(ts: ColumnOrName, hour: ColumnOrName) -> Column:
    """Replace the hour of `ts`, keeping its date, minutes and seconds."""
    return plus_hours(ts, column(hour) - F.hour(ts))


def month_start(ts: ColumnOrName) -> Column:
    return trunc(column(ts).cast("date"), "month")
