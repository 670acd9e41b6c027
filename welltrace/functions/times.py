"""Send-time text: written as local wall-clock seconds, parsed without a zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from welltrace.columns import SEND_TIME_FORMAT

_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"


def send_time_text(ts: Column | None = None) -> Column:
    """A timestamp (default: the query's current time) as ``yyyy-MM-dd HH:mm:ss``."""
    if ts is None:
        ts = F.current_timestamp()
    return F.date_format(ts, SEND_TIME_FORMAT)


def parse_send_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (space or ``T``) to TIMESTAMP_NTZ; else null.

    Staying in TIMESTAMP_NTZ keeps results independent of the session time
    zone; impossible dates such as February 30 give null.
    """
    normal = F.regexp_replace(text, "T", " ")
    return F.when(text.rlike(_SHAPE), normal.try_cast("timestamp_ntz"))


def hour_of(ts: Column) -> Column:
    """The clock hour of a TIMESTAMP_NTZ, whatever the session's time zone."""
    return F.concat(F.substring(ts.cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")


def utc_micros(ts: Column, zone: str = "+00:00") -> Column:
    """Microseconds since 1970 of a TIMESTAMP_NTZ that was read off a clock in ``zone``, an offset from UTC."""
    return F.unix_micros(F.concat(ts.cast("string"), F.lit(zone)).cast("timestamp"))
