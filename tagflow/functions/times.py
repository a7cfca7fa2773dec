"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US = 1_000_000
HOUR_US = 3600 * US
DAY_US = 86400 * US

# ISO-8601 date-time text accepted from the feeds: date, optional time with
# any fraction, optional Z or +hh:mm / +hhmm / +hh offset.
ISO_TIME = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|z|[+-]\d{2}(:?\d{2})?)?\z"
_HAS_OFFSET = r"(Z|z|[+-]\d{2}(:?\d{2})?)\z"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(c) -> Column:
    """Microseconds since the epoch."""
    return F.unix_micros(col(c))


def from_micros(c) -> Column:
    return F.timestamp_micros(col(c))


def floor_to(c, step_us: int, origin_us: int = 0) -> Column:
    """Start of the fixed-width bucket holding a timestamp."""
    m = micros(c) - F.lit(origin_us)
    return F.timestamp_micros(m - F.pmod(m, F.lit(step_us)) + F.lit(origin_us))


def bucket_index(c, step_us: int, origin_us: int = 0) -> Column:
    """Index k of the bucket [origin + k*step, origin + (k+1)*step)."""
    m = micros(c) - F.lit(origin_us)
    return F.floor(m / F.lit(step_us)).cast("long")


def bucket_start(k, step_us: int, origin_us: int = 0) -> Column:
    return F.timestamp_micros(col(k) * F.lit(step_us) + F.lit(origin_us))


def utc_hour(c) -> Column:
    return floor_to(c, HOUR_US)


def hour_number(c) -> Column:
    """Hours since the epoch."""
    return F.floor(micros(c) / F.lit(HOUR_US)).cast("long")


def utc_day(c) -> Column:
    """Calendar date in UTC."""
    return F.date_from_unix_date(F.floor(micros(c) / F.lit(DAY_US)).cast("int"))


def seconds_between(later, earlier) -> Column:
    return (micros(later) - micros(earlier)) / F.lit(float(US))


def parse_iso_time(text) -> Column:
    """ISO-8601 text to a UTC timestamp; text without an offset is UTC.

    Returns null for anything that is not such a time.  Fractions are kept to
    the microsecond.
    """
    t = col(text)
    with_zone = F.when(t.rlike(_HAS_OFFSET), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_TIME), with_zone.try_cast("timestamp")).otherwise(F.lit(None).cast("timestamp"))


def as_timestamp(value: str) -> Column:
    """A UTC timestamp literal from ISO text."""
    return F.lit(value).cast("timestamp") if value.endswith("Z") else F.lit(value + "Z").cast("timestamp")
