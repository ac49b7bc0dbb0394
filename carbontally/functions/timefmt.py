"""Time labels on zone-less (wall-clock) timestamps.

All of these work on the stored wall-clock value itself and give the same
answer whatever the session time zone is. Spark's ``date_trunc`` and
``date_format`` pass a zone-less value through the session zone, which moves
wall-clock times that fall in a daylight-saving gap; field extraction and
microsecond arithmetic on zone-less values do not.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MINUTE_US = 60_000_000


def _epoch() -> Column:
    return F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def _micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", _epoch(), ts)


def _pad(n, width: int) -> Column:
    return F.lpad(n.cast("string"), width, "0")


def month_of(ts) -> Column:
    """Calendar month of a wall-clock timestamp as ``yyyy-MM`` text.

    Text order of the labels equals calendar order, so ``month >= '2024-01'``
    is a range predicate that Parquet statistics can serve.
    """
    return F.concat(_pad(F.year(ts), 4), F.lit("-"), _pad(F.month(ts), 2))


def minute_of(ts) -> Column:
    """Start of the timestamp's minute, as a zone-less timestamp."""
    return F.timestamp_add("MICROSECOND", -F.pmod(_micros(ts), F.lit(_MINUTE_US)), ts)


def millis(ts) -> Column:
    """Cut a timestamp to millisecond precision, as the raw table stores it."""
    return F.timestamp_add("MICROSECOND", -F.pmod(_micros(ts), F.lit(1000)), ts)


def utc_now() -> Column:
    """The current instant as a UTC wall-clock (zone-less) timestamp."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(F.current_timestamp()), _epoch())


def iso_utc_millis(ts) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` text of a UTC wall-clock timestamp."""
    ms = F.floor(F.pmod(_micros(ts), F.lit(1_000_000)) / 1000)
    return F.concat(
        _pad(F.year(ts), 4), F.lit("-"), _pad(F.month(ts), 2), F.lit("-"), _pad(F.dayofmonth(ts), 2),
        F.lit("T"), _pad(F.hour(ts), 2), F.lit(":"), _pad(F.minute(ts), 2), F.lit(":"),
        _pad(F.second(ts), 2), F.lit("."), _pad(ms, 3), F.lit("Z"))


def seconds_between(start, end) -> Column:
    """Elapsed seconds with millisecond resolution, as a double."""
    return F.timestamp_diff("MILLISECOND", start, end).cast("double") / F.lit(1000.0)


def floor_rate(count, start, end) -> Column:
    """``floor(count / seconds)``; null when the interval is not positive."""
    s = seconds_between(start, end)
    return F.when(s > 0, F.floor(count.cast("double") / s).cast("bigint"))
