"""Wire codecs for record keys and values, and time-text formats."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def long_to_bytes(col: Column | str) -> Column:
    """A 64-bit integer as exactly 8 bytes, big-endian two's complement."""
    return F.unhex(F.lpad(F.hex(_c(col).cast("bigint")), 16, "0"))


def bytes_to_long(col: Column | str) -> Column:
    """Inverse of :func:`long_to_bytes`; null unless the value has 8 bytes."""
    c = _c(col)
    return F.when(F.octet_length(c) == 8, F.conv(F.hex(c), 16, -10).cast("bigint"))


def utf8_bytes(col: Column | str) -> Column:
    """A string as its UTF-8 bytes."""
    return F.encode(_c(col), "UTF-8")


def millis_text(col: Column | str) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss.SSS`` (fraction truncated to ms)."""
    return F.date_format(_c(col), "yyyy-MM-dd HH:mm:ss.SSS")


def micros_text(col: Column | str) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    return F.date_format(_c(col), "yyyy-MM-dd HH:mm:ss.SSSSSS")


def utc_wall_clock(col: Column | str) -> Column:
    """An instant (``timestamp``) as its UTC wall-clock ``timestamp_ntz``,
    whatever the session time zone is. It never passes through local time, in
    which an hour comes twice when clocks go back."""
    seconds = F.unix_micros(_c(col)).cast("decimal(18,0)") * F.lit(Decimal("0.000001"))
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
