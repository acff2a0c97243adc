"""Time arithmetic on microseconds since the epoch.

All calendar fields are derived with integer arithmetic on
``unix_micros(ts)``.  The results are therefore in UTC whatever the session
time zone is, and they round down correctly before 1970.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999999Z,
# the bounds of Spark's timestamp type.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799.999999


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts) -> Column:
    """Microseconds since 1970-01-01 UTC."""
    return F.unix_micros(_col(ts))


def int_div(a: Column, b) -> Column:
    """Integral division (``a div b``), truncating toward zero."""
    return F.call_function("div", a, F.lit(b) if not isinstance(b, Column) else b)


def floor_div(a: Column, b: int) -> Column:
    """Integral division rounding toward negative infinity, for ``b > 0``."""
    return int_div(a - F.pmod(a, F.lit(b)), b)


def bucket_of(ts, seconds: int) -> Column:
    """Index of the half-open, epoch-aligned interval of ``seconds`` holding ``ts``."""
    return floor_div(micros(ts), int(seconds) * MICROS_PER_SECOND)


def bucket_start(bucket, seconds: int) -> Column:
    """Start instant of a bucket index."""
    return F.timestamp_micros(_col(bucket) * F.lit(int(seconds) * MICROS_PER_SECOND))


def bucket_end(bucket, seconds: int) -> Column:
    """Exclusive end instant of a bucket index."""
    return F.timestamp_micros((_col(bucket) + 1) * F.lit(int(seconds) * MICROS_PER_SECOND))


def truncate_to(ts, unit_micros: int) -> Column:
    """Start of the epoch-aligned unit (minute, hour, ...) holding ``ts``."""
    m = micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(unit_micros)))


def utc_date(ts) -> Column:
    """Calendar date of ``ts`` in UTC."""
    return F.date_from_unix_date(floor_div(micros(ts), MICROS_PER_DAY).cast("int"))


def utc_calendar(ts) -> dict[str, Column]:
    """Year, month, day, hour and minute of ``ts`` in UTC, as ``INT`` columns."""
    m = micros(ts)
    d = utc_date(ts)
    return {
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "day": F.dayofmonth(d).cast("int"),
        "hour": int_div(F.pmod(m, F.lit(MICROS_PER_DAY)), MICROS_PER_HOUR).cast("int"),
        "minute": int_div(F.pmod(m, F.lit(MICROS_PER_HOUR)), MICROS_PER_MINUTE).cast("int"),
    }


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in (fractional) seconds."""
    return (micros(later) - micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def seconds_decimal_to_ts(dec: Column) -> Column:
    """Timestamp from epoch seconds held as ``DECIMAL(38,6)``.

    Null when the instant falls outside Spark's timestamp range.
    """
    lo = F.lit(MIN_EPOCH_SECONDS).cast("decimal(38,6)")
    hi = F.lit(str(MAX_EPOCH_SECONDS)).cast("decimal(38,6)")
    us = F.try_multiply(dec, F.lit(MICROS_PER_SECOND).cast("decimal(7,0)")).try_cast("long")
    return F.when(dec.between(lo, hi), F.timestamp_micros(us))


def seconds_text_to_ts(text: Column) -> Column:
    """Timestamp from decimal epoch seconds given as text, rounded half up to the microsecond."""
    return seconds_decimal_to_ts(text.try_cast("decimal(38,6)"))


def epoch_seconds_text(ts) -> Column:
    """Exact decimal epoch seconds of ``ts`` with six fraction digits, as text."""
    return (micros(ts).cast("decimal(38,0)") / F.lit(MICROS_PER_SECOND)).cast("decimal(38,6)").cast("string")
